"""Mix sources of text by weight: how often each document is taken, so that every source gives its share of words.

A document's hash decides when its turn comes, so a source's budget is a
threshold on hashes.  It is found without sorting: words are summed by source
and range of hashes, the range in which the budget ends is cut into finer
ranges, and so on until a single document is left at the edge.  A larger
budget only ever adds documents, which keeps mixes of different size nested.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cinelake.llm.text import map_texts, utf8, words
from cinelake.session import cut_lineage

# Times that a document may be repeated.
MOST_REPEATS = 3
# A range of hashes is cut into two to the power of this many finer ones.
RANGE_BITS = 12
HASH_BITS = 60

SIZE = StructType([StructField("size", LongType())])


def measure(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``size``, the text's number of words between ASCII white space (null: 0)."""
    return map_texts(docs, text, SIZE, lambda texts: [pa.array(np.diff(words(*utf8(texts))[2]))], keep)


def share_out(sources: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: the words that each is to give.

    Together they give as many words as they hold, in proportion to their
    weights.  No target passes ``most`` times the source's size; what is
    left over goes to the others by weight.  Sources without weight or words
    get 0.  There is one row for each source, so all of them fit one window.
    """
    most_words = F.col("source_size") * most
    by_room = Window.orderBy(F.when(F.col("weight") > 0, most_words / F.col("weight")).asc_nulls_last(), "weight")
    before, everything = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = lambda value, taken: F.sum(value).over(everything) - F.coalesce(F.sum(taken).over(before), F.lit(0))
    weighed = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0)
    # Sources reach their limit in the order of their room; the first that doesn't sets the words for a unit of weight.
    level = sources.withColumn("_words", left("source_size", F.when(F.col("weight") > 0, most_words).otherwise(0))) \
        .withColumn("_weight", left(weighed, weighed)).withColumn("_at", F.row_number().over(by_room))
    free = (F.col("weight") > 0) & (F.col("_words") * F.col("weight") <= most_words * F.col("_weight"))
    first = F.min(F.when(free, F.struct("_at", "_words", "_weight"))).over(everything)
    target = F.when(~(F.col("weight") > 0) | F.col("weight").isNull(), 0.0) \
        .when(first.isNull() | (F.col("_at") < first["_at"]), most_words.cast("double")) \
        .otherwise(first["_words"] * F.col("weight") / first["_weight"])
    return level.withColumn("target", target.cast("double")).drop("_words", "_weight", "_at")


def _same_source(left: DataFrame, right: DataFrame, *more: Column) -> DataFrame:
    """Inner join on the source, null included; ``right`` has a row or two for each source."""
    on = F.col("source").eqNullSafe(F.col("_source"))
    for condition in more:
        on &= condition
    return left.join(right.withColumnRenamed("source", "_source"), on).drop("_source")


def hash_limits(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source, the hash (``_limit``) below which its documents add up to about ``_rest`` words.

    The sum misses the budget by half of one document at most, or half of
    those that share all bits of their hash.
    """
    done = []
    edge = budgets.select("source", "_rest", F.lit(0).cast("bigint").alias("_range"))
    for bits in range(HASH_BITS - RANGE_BITS, -1, -RANGE_BITS):
        inside = _same_source(sized.where("size > 0"), edge, F.shiftright("_hash", bits + RANGE_BITS) == F.col("_range"))
        sums = inside.groupBy("source", "_rest", F.shiftright("_hash", bits).alias("_range")).agg(
            F.sum("size").alias("_size"), F.count(F.lit(1)).alias("_docs"))
        upto = F.sum("_size").over(Window.partitionBy("source").orderBy("_range"))
        edge = cut_lineage(sums.withColumn("_upto", upto).where("_upto > _rest AND _upto - _size <= _rest")
                           .withColumn("_rest", F.expr("_rest - (_upto - _size)")))
        settled = (F.col("_docs") == 1) | (F.col("_rest") == 0) | F.lit(bits == 0)
        nearer = F.when(F.col("_rest") * 2 >= F.col("_size"), 1).otherwise(0)
        done.append(edge.where(settled).select("source", F.shiftleft(F.col("_range") + nearer, bits).alias("_limit")))
        edge = edge.where(~settled).select("source", "_rest", "_range")
        if edge.isEmpty():
            break
    limits = done[0]
    for part in done[1:]:
        limits = limits.unionByName(part)
    return limits


def mix(sized: DataFrame, weights: DataFrame, key: str = "doc_id", most: int = MOST_REPEATS) -> DataFrame:
    """``sized`` (key, source, size) with source_size, target and ``taken``, the words the mix takes of each document.

    ``weights`` (source, weight) has one row for each source; null is a
    source, too, and one without a row gives nothing.  A source gives all of
    its documents as often as its target allows, and those with the
    smallest hashes once more.  The choice depends on the keys alone, so it
    is the same in each run; rows with the same key are taken together.
    """
    sized = sized.withColumn("_hash", F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = totals.join(weights.withColumnRenamed("source", "_source"),
                          F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    targets = share_out(weighed, most).withColumn(
        "_times", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    targets = cut_lineage(targets.withColumn("_rest", F.greatest(F.lit(0.0), F.expr("target - _times * source_size"))))
    limits = hash_limits(sized, targets)
    plan = targets.join(limits.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "_rest", "weight")
    once_more = F.when(F.col("_hash") < F.coalesce("_limit", F.lit(0)), 1).otherwise(0)
    return _same_source(sized, plan).withColumn("taken", F.col("size") * (F.col("_times") + once_more)) \
        .drop("_hash", "_times", "_limit")


def repeating_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, 1, 2, ... for the distinct sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source").distinct().select("source", ((place - 1) % cycle + 1).alias("weight"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = cut_lineage(measure(docs, keep=["doc_id", "source"]))
    mixed = mix(sized, repeating_weights(sized))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
