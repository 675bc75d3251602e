"""Prepare raw documents for training a language model.

``run`` takes the table ``documents`` through the stages in order.  Each
stage reads all rows that the one before has kept, and its result is written
before the next begins, so a lost executor costs one stage's tasks at most.
All stages but the last return the columns of ``documents``.

1. Language: texts without an identifiable language go, and ``lang`` is set.
2. Near copies: of each group, the text with the smallest id stays.
3. Benchmarks: texts that hold a benchmark item go.
4. Personal data: each e-mail address, IP address, card and phone number is
   replaced by its kind.
5. Packing: the texts' tokens are laid out in training sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import decontamination, language_id, ngram_join, packing, personal_data
from cinelake.session import cut_lineage


def _with_row(docs: DataFrame) -> DataFrame:
    """The text, and all other columns in one, so that their names can't clash with new ones."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")


def _columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a language, and set ``lang`` to the one found.

    A text in several languages stays, under the one that holds most of its letters.
    The labels given with the documents train the model.  Without any label
    no language can be found, and all texts with a letter are kept as they are.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(_with_row(docs), model, keep=["row", "text"])
    kept = found.where(F.col("lang_pred") != language_id.UNKNOWN)
    return _columns(kept.withColumn("row", F.col("row").withField("lang", F.col("lang_pred"))), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the text with the smallest id of each group of near copies.

    Different texts that share an id are told apart, and their hashes come
    after all ids; of rows with the same id and text, one stays.  Rows
    without an id can't be named, so all of them stay, as do all rows with a null or
    empty text.
    """
    shared = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    rows = docs.select("doc_id", "text", F.struct("*").alias("row")).join(
        ngram_join.small_keys(shared).withColumn("_shared", F.lit(True)), "doc_id", "left")
    own = F.lit(1 << 62) + F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 61))
    rows = rows.select(F.when(F.col("_shared"), own).otherwise(F.col("doc_id").cast("bigint")).alias("key"), "text", "row")
    groups = ngram_join.similar_groups(rows, "key").where("key IS NOT NULL").groupBy("key").agg(
        F.min("component_id").alias("first"), F.count(F.lit(1)).alias("n"))
    other = cut_lineage(groups.where("first != key OR n > 1"))
    single = rows.join(ngram_join.small_keys(other.select("key")), "key", "left_anti").select("row")
    copies = rows.join(ngram_join.small_keys(other.where("first = key").select("key")), "key", "left_semi")
    return single.unionByName(copies.dropDuplicates(["key"]).select("row")).select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that hold an item of the table ``benchmark``, exactly or with a few words changed.

    Null and empty texts hold none, and repeated rows are judged alike.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_leaks(_with_row(docs), items, keep=["row", "text"])
    return _columns(found.where(F.size("leaks") == 0), docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and bring ``n_chars`` in line with the text.

    No row is dropped; null and empty texts stay as they are.
    """
    return personal_data.redact(docs, personal_data.train(docs)).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all texts' tokens in sequences of 4,096, by the tokenizer in ``$TOKENIZER_DIR``."""
    return packing.tokenize_and_pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("benchmarks", drop_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over ``{sf_dir}/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs


# The stages that drop documents, and why they do.
REASONS = {
    "language": "no language identified",
    "near_copies": "near copy of a kept document",
    "benchmarks": "holds a benchmark item",
}


def survivors_by_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each dropping stage does to each source: (source, step, stage, reason, entered, dropped, dropped_share).

    A crawl can thus be judged before it is trained on.  Each source of
    ``documents`` has a row for every such stage, also if nothing of it is
    left to enter; then ``dropped_share`` is null.  Documents without a source
    count together under null.  A document counts once, where it is dropped.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    stages = [(name, stage) for name, stage in STAGES if name in REASONS]
    per_source = lambda rows, step: rows.groupBy("source").agg(F.count(F.lit(1)).alias("n")).withColumn("after", F.lit(step))
    counts = per_source(docs, 0)
    for step, (_, stage) in enumerate(stages, 1):
        docs = cut_lineage(stage(spark, docs, sf_dir))
        counts = counts.unionByName(per_source(docs, step))
    left = [F.coalesce(F.sum(F.when(F.col("after") == i, F.col("n"))), F.lit(0)).alias(f"left_{i}") for i in range(len(stages) + 1)]
    rows = [F.struct(F.lit(i).alias("step"), F.lit(name).alias("stage"), F.lit(REASONS[name]).alias("reason"),
                     F.col(f"left_{i - 1}").alias("entered"), (F.col(f"left_{i - 1}") - F.col(f"left_{i}")).alias("dropped"))
            for i, (name, _) in enumerate(stages, 1)]
    return counts.groupBy("source").agg(*left).select("source", F.inline(F.array(*rows))).withColumn(
        "dropped_share", F.try_divide("dropped", "entered"))
