"""Data-quality checks that stand in for the declared constraints.

Parquet tables do not enforce keys, uniqueness, references or value
checks, so each constraint becomes a job that returns its violations.
Every check aggregates before it joins: key counts are grouped first, so a
hot key costs one partial-aggregate row per task, not a skewed join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.facts import distinct_pairs
from cinelake.schemas import FOREIGN_KEYS, MAX_RATING, PRIMARY_KEYS, REQUIRED_COLUMNS, UNIQUE_COLUMNS
from cinelake.tables import Tables


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_not_null(t: Tables) -> DataFrame:
    """Null count of every required column, one scan per table, zero counts kept."""
    by_table: dict[str, list[str]] = {}
    for table, col in REQUIRED_COLUMNS:
        by_table.setdefault(table, []).append(col)
    parts = []
    for table, cols in by_table.items():
        counts = t[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("null_rows"))
                         for c in cols])
        parts.append(counts.select(F.inline(rows)))
    return _union(parts)


def check_primary_key(t: Tables) -> DataFrame:
    """Key values held by more than one stored row, per table; keys with a null part are skipped."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        df = t[table].where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
        dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        key2 = F.col(key[1]) if len(key) > 1 else F.lit(None)
        parts.append(dup.select(F.lit(table).alias("table_name"), F.col(key[0]).cast("bigint").alias("key1"),
                                key2.cast("bigint").alias("key2"), "copies"))
    return _union(parts)


def check_unique(t: Tables) -> DataFrame:
    """Non-null values of the unique columns held by two or more rows, compared exactly."""
    parts = []
    for table, col in UNIQUE_COLUMNS:
        dup = (t[table].where(F.col(col).isNotNull()).groupBy(col)
               .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))
        parts.append(dup.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                F.col(col).cast("string").alias("value"), "copies"))
    return _union(parts)


def check_foreign_key(t: Tables) -> DataFrame:
    """Distinct child values without a parent row, with the number of stored rows holding each."""
    parts = []
    for child, col, parent in FOREIGN_KEYS:
        counts = (t[child].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("missing_id"))
                  .agg(F.count(F.lit(1)).alias("child_rows")))
        missing = counts.join(t[parent].select(F.col("id").alias("missing_id")), "missing_id", "left_anti")
        parts.append(missing.select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                                    "missing_id", "child_rows"))
    return _union(parts)


def check_rating_range(t: Tables) -> DataFrame:
    """Distinct stored ratings above 5.0; zero and negative ratings are valid."""
    over = t.ratings.where(F.col("rating") > F.lit(MAX_RATING).cast("decimal(2,1)"))
    return distinct_pairs(over).select("user_id", "movie_id", "rating", "rated_date")


def ratings_missing_history(t: Tables) -> DataFrame:
    """Rated pairs, any rating value, with no watch history row for the same pair."""
    watched = t.watch_history.select("user_id", "movie_id")
    missing = t.ratings.join(watched, ["user_id", "movie_id"], "left_anti")
    return distinct_pairs(missing).select("user_id", "movie_id", "rated_date")


def report_targets(spark: SparkSession) -> DataFrame:
    """Every (check, target) pair of the integrity report, 42 rows."""
    rows = [("not_null", f"{table}.{col}") for table, col in REQUIRED_COLUMNS]
    rows += [("primary_key", table) for table in PRIMARY_KEYS]
    rows += [("unique", f"{table}.{col}") for table, col in UNIQUE_COLUMNS]
    rows += [("foreign_key", f"{child}.{col}") for child, col, _ in FOREIGN_KEYS]
    rows += [("rating_range", "ratings.rating"), ("missing_history", "ratings")]
    return spark.createDataFrame(rows, "check string, target string")


def integrity_report(t: Tables) -> DataFrame:
    """One violation count per check and target; targets without violations report 0."""
    nn = check_not_null(t).select(F.lit("not_null").alias("check"),
                                  F.concat_ws(".", "table_name", "column_name").alias("target"),
                                  F.col("null_rows").alias("violations"))
    pk = check_primary_key(t).groupBy(F.col("table_name").alias("target")).agg(
        F.count(F.lit(1)).alias("violations")).select(F.lit("primary_key").alias("check"), "target", "violations")
    uq = check_unique(t).groupBy(F.concat_ws(".", "table_name", "column_name").alias("target")).agg(
        F.count(F.lit(1)).alias("violations")).select(F.lit("unique").alias("check"), "target", "violations")
    fk = check_foreign_key(t).groupBy(F.concat_ws(".", "child_table", "child_column").alias("target")).agg(
        F.sum("child_rows").alias("violations")).select(F.lit("foreign_key").alias("check"), "target", "violations")
    rr = check_rating_range(t).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("rating_range").alias("check"), F.lit("ratings.rating").alias("target"), "violations")
    mh = ratings_missing_history(t).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("missing_history").alias("check"), F.lit("ratings").alias("target"), "violations")
    found = _union([nn, pk, uq, fk, rr, mh])
    targets = report_targets(t.users.sparkSession)
    return (targets.join(found, ["check", "target"], "left")
            .select("check", "target", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS null_rows "
    f"FROM {table}" for table, col in REQUIRED_COLUMNS)

CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {key[0]} AS key1, "
    f"{key[1] if len(key) > 1 else 'CAST(NULL AS BIGINT)'} AS key2, count(*) AS copies FROM {table} "
    f"WHERE {' AND '.join(k + ' IS NOT NULL' for k in key)} GROUP BY ALL HAVING count(*) > 1"
    for table, key in PRIMARY_KEYS.items())

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS value, count(*) AS copies FROM {table} "
    f"WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1" for table, col in UNIQUE_COLUMNS)

CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, {col} AS missing_id, count(*) AS child_rows "
    f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL) "
    f"GROUP BY {col}" for child, col, parent in FOREIGN_KEYS)

CHECK_RATING_RANGE_SQL = "SELECT DISTINCT user_id, movie_id, rating, rated_date FROM ratings WHERE rating > 5.0"

RATINGS_MISSING_HISTORY_SQL = """
SELECT DISTINCT r.user_id, r.movie_id, r.rated_date FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM watch_history w WHERE w.user_id = r.user_id AND w.movie_id = r.movie_id)
"""

INTEGRITY_REPORT_SQL = (
    "SELECT 'not_null' AS \"check\", table_name || '.' || column_name AS target, null_rows AS violations FROM ("
    + CHECK_NOT_NULL_SQL + ") a UNION ALL "
    + " UNION ALL ".join(
        f"SELECT 'primary_key', '{table}', (SELECT count(*) FROM ({CHECK_PRIMARY_KEY_SQL}) p "
        f"WHERE p.table_name = '{table}')" for table in PRIMARY_KEYS)
    + " UNION ALL "
    + " UNION ALL ".join(
        f"SELECT 'unique', '{table}.{col}', (SELECT count(*) FROM ({CHECK_UNIQUE_SQL}) u "
        f"WHERE u.table_name = '{table}' AND u.column_name = '{col}')" for table, col in UNIQUE_COLUMNS)
    + " UNION ALL "
    + " UNION ALL ".join(
        f"SELECT 'foreign_key', '{child}.{col}', (SELECT coalesce(sum(child_rows), 0) FROM ({CHECK_FOREIGN_KEY_SQL}) f "
        f"WHERE f.child_table = '{child}' AND f.child_column = '{col}')" for child, col, _ in FOREIGN_KEYS)
    + " UNION ALL SELECT 'rating_range', 'ratings.rating', (SELECT count(*) FROM (" + CHECK_RATING_RANGE_SQL + ") r)"
    + " UNION ALL SELECT 'missing_history', 'ratings', (SELECT count(*) FROM (" + RATINGS_MISSING_HISTORY_SQL + ") m)"
)
