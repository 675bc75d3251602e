"""Load an export of all tables into empty ones that enforce every declared constraint.

Parents load before their children, and a table with several unique columns
accepts its rows one after the other: a row is refused if one that was
accepted earlier holds one of its values, and a refused row blocks nobody.
That order is kept without going through the rows one by one.  In each round
all rows load that come first under each of their values, and those that
share a value with them are refused.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.schemas import FOREIGN_KEYS, MAX_RATING, PRIMARY_KEYS, REQUIRED_COLUMNS, SCHEMAS, UNIQUE_COLUMNS
from cinelake.session import cut_lineage
from cinelake.tables import Tables

LOAD_ORDER = ("genre", "users", "movie", "user_follows", "movie_genre", "ratings", "watch_history", "watchlist")


def first_come(rows: DataFrame, uniques: list[list[str]]) -> DataFrame:
    """``rows`` with ``loaded``: accepted in the order of their columns, where no accepted row may share a unique value.

    The rows must differ from each other, and unique values must not be null.
    Rounds go on until every row is decided; only rows that share a value
    with an undecided earlier one take more than one.
    """
    waiting, decided = rows.withColumn("_order", F.struct(*rows.columns)), []
    while True:
        checked = waiting
        for i, key in enumerate(uniques):
            checked = checked.join(waiting.groupBy(*key).agg(F.min("_order").alias(f"_first_{i}")), key)
        is_first = reduce(lambda a, b: a & b, [F.col("_order").eqNullSafe(F.col(f"_first_{i}")) for i in range(len(uniques))])
        checked = cut_lineage(checked.select(*rows.columns, "_order", is_first.alias("loaded")))
        accepted, others = checked.where("loaded"), checked.where("NOT loaded").drop("loaded")
        for i, key in enumerate(uniques):
            others = others.join(accepted.select(*key, F.lit(True).alias(f"_taken_{i}")).distinct(), key, "left")
        taken = F.coalesce(*[F.col(f"_taken_{i}") for i in range(len(uniques))], F.lit(False))
        others = cut_lineage(others.select(*rows.columns, "_order", taken.alias("_taken")))
        decided += [accepted.drop("_order"), others.where("_taken").select(*rows.columns, F.lit(False).alias("loaded"))]
        waiting = others.where("NOT _taken").drop("_taken")
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, decided)


def check_rows(rows: DataFrame, name: str, loaded: Tables) -> DataFrame:
    """The distinct ``rows`` of table ``name`` with their number of ``copies`` and the ``reason`` for refusing them, or null.

    ``loaded`` holds the tables already loaded, to which references must
    lead.  Of copies, the first loads; the caller refuses the others.
    """
    columns = SCHEMAS[name].fieldNames()
    checked = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    missing = [F.col(c).isNull() for table, c in REQUIRED_COLUMNS if table == name]
    reasons = [F.when(reduce(lambda a, b: a | b, missing), F.lit("not_null"))]
    if name == "ratings":
        reasons.append(F.when(F.col("rating") > F.lit(MAX_RATING).cast("decimal(2,1)"), F.lit("rating_range")))
    for i, (_, column, parent) in enumerate(k for k in FOREIGN_KEYS if k[0] == name):
        parents = loaded[parent].select(F.col("id").alias(column), F.lit(True).alias(f"_found_{i}"))
        checked = checked.join(parents, column, "left")
        reasons.append(F.when(F.col(f"_found_{i}").isNull(), F.lit("foreign_key")))
    checked = cut_lineage(checked.select(*columns, "copies", F.coalesce(*reasons).alias("reason")))
    uniques = [list(PRIMARY_KEYS[name])] + [[c] for table, c in UNIQUE_COLUMNS if table == name]
    sound = first_come(checked.where("reason IS NULL").drop("reason"), uniques)
    return checked.where("reason IS NOT NULL").unionByName(
        sound.select(*columns, "copies", F.when(~F.col("loaded"), F.lit("duplicate")).alias("reason")))


def loaded_rows(checked: DataFrame) -> DataFrame:
    return checked.where("reason IS NULL").drop("reason", "copies")


def refused_rows(checked: DataFrame) -> DataFrame:
    """Refused rows with their reason and ``refused_rows``, how many stored rows each stands for."""
    refused = checked.where("reason IS NOT NULL").withColumnRenamed("copies", "refused_rows")
    copies = checked.where("reason IS NULL AND copies > 1").withColumn("reason", F.lit("duplicate")) \
        .withColumn("copies", F.col("copies") - 1).withColumnRenamed("copies", "refused_rows")
    return refused.unionByName(copies)


def refusal_report(refused: dict[str, DataFrame]) -> DataFrame:
    """Refused rows per table, key and reason; ``key2`` is null for tables whose key is one column."""
    parts = []
    for name, rows in refused.items():
        key = [F.col(k).cast("bigint") for k in PRIMARY_KEYS[name]] + [F.lit(None).cast("bigint")]
        parts.append(rows.groupBy(F.lit(name).alias("table_name"), key[0].alias("key1"), key[1].alias("key2"), "reason")
                     .agg(F.sum("refused_rows").alias("refused_rows")))
    return reduce(DataFrame.unionByName, parts)
