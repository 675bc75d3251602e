"""Common views of the fact tables: valid ratings and distinct rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.schemas import MAX_RATING


def distinct_pairs(df: DataFrame, *key: str) -> DataFrame:
    """One row per key; rows of the fact tables that share a key are identical copies."""
    return df.dropDuplicates(list(key or ("user_id", "movie_id")))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct stored ratings that respect the 5.0 upper bound (there is no lower bound)."""
    return distinct_pairs(ratings.where(F.col("rating") <= F.lit(MAX_RATING).cast("decimal(2,1)")))


def tenths(col: Column | str) -> Column:
    """A DECIMAL(2,1) rating as an exact whole number of tenths."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * 10).cast("bigint")


def exact_mean(sum_tenths: Column, count: Column) -> Column:
    """Mean rating from an exact integer sum of tenths.

    Both operands are exact integers, so equal fractions give equal doubles
    and the order of distinct fractions is kept; this is the value used for
    ranking and reported as the mean.
    """
    return sum_tenths.cast("double") / (count.cast("double") * F.lit(10.0))


def existing(df: DataFrame, col: str, parent: DataFrame, parent_col: str = "id") -> DataFrame:
    """Rows of ``df`` whose ``col`` has a parent row (a semi join)."""
    keys = parent.select(F.col(parent_col).alias("_parent_key"))
    return df.join(keys, F.col(col) == F.col("_parent_key"), "left_semi")


def exclude_seen(candidates: DataFrame, *seen: DataFrame, key: tuple[str, ...] = ("user_id", "movie_id")) -> DataFrame:
    """Candidates whose (user, movie) has no row in any of the ``seen`` tables (NOT EXISTS)."""
    out = candidates
    for table in seen:
        out = out.join(table.select(*key), list(key), "left_anti")
    return out


def default_timestamp(df: DataFrame, name: str, now: dt.datetime) -> DataFrame:
    """Fill an omitted timestamp column with ``now``; an explicit NULL stays NULL."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(now).cast("timestamp_ntz"))
