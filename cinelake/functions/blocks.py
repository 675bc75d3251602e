"""Joins whose heavy keys are spread over many tasks by design."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that a task meets from either side.
BLOCK_ROWS = 5_000
# Rows of one key, and of all keys, that a task gets in a join with a few rows per key.
SPREAD_ROWS = 200_000
TASK_ROWS = 1_000_000


def join_in_blocks(left: DataFrame, right: DataFrame, key: str, left_item: str, right_item: str) -> DataFrame:
    """Inner join on ``key``; where it has many rows, each pair of blocks is joined on its own.

    A key's rows are dealt to blocks of about ``BLOCK_ROWS`` by a hash of the
    item, and each block is repeated once for every block of the other side.
    Keys with few rows have one block and are not repeated.
    """
    count = lambda df, name: df.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias(name))
    blocks = count(left, "_left_blocks").join(count(right, "_right_blocks"), key)
    all_of = lambda name: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(name) - 1))
    own = lambda item, name: F.pmod(F.xxhash64(item), F.col(name))
    a = left.join(blocks, key).select(*left.columns, own(left_item, "_left_blocks").alias("_i"), all_of("_right_blocks").alias("_j"))
    b = right.join(blocks, key).select(*right.columns, own(right_item, "_right_blocks").alias("_j"), all_of("_left_blocks").alias("_i"))
    return a.join(b, [key, "_i", "_j"]).drop("_i", "_j")


def join_spread(many: DataFrame, few: DataFrame, key: str, item: str, counted: DataFrame) -> DataFrame:
    """Inner join on ``key`` of a table with very frequent keys and one with a few rows per key.

    ``counted`` holds at least the keys of ``many``.  A key with more than
    ``SPREAD_ROWS`` rows there is dealt to several groups by a hash of
    ``item``, and its few rows are repeated for each.  At most one key per
    ``SPREAD_ROWS`` rows is that frequent, so every task gets their list.
    The number of tasks grows with the rows, so that an aggregation right
    after the join holds a bounded number of them.
    """
    groups = F.broadcast(counted.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > SPREAD_ROWS)
                         .select(key, F.ceil(F.col("_n") / SPREAD_ROWS).alias("_groups")))
    n = F.coalesce("_groups", F.lit(1).cast("bigint"))
    a = many.join(groups, key, "left").select(*many.columns, F.pmod(F.xxhash64(item), n).alias("_i"))
    b = few.join(groups, key, "left").select(*few.columns, F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1)).alias("_i"))
    tasks = max(many.sparkSession.sparkContext.defaultParallelism, -(-counted.count() // TASK_ROWS))
    return a.repartition(tasks, key, "_i").join(b.repartition(tasks, key, "_i"), [key, "_i"]).drop("_i")
