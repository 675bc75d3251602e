"""Phrases whose words belong together, mined from whole corpora with exact counts.

The first pass finds which phrases can be frequent at all.  Each task counts
the hashes of its n-grams and passes on one summary for each hash partition.
A partition merges its summaries by the rule of Misra and Gries: when more
n-grams are held than the capacity, all counts drop until enough reach zero.
As the capacity exceeds the partition's mass over the threshold, no frequent
n-gram is ever lost.  The second pass counts the survivors exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.packed import packed, parts_of, unpacked
from cinelake.llm.text import hashes, mixed, runs, slices, utf8
from cinelake.session import cut_lineage

LONGEST = 4
LEAST = 30
FIRST = 2000
CONTAINED_PERCENT = 80
UNKNOWN = "und"

# Bytes of text for each hash partition, and those handled at once by a task.
PART_BYTES = 8 << 20
SLICE_BYTES = 3 << 20
# Counters a merged summary may hold, in multiples of mass over threshold: two lose half of the threshold at most.
CAPACITY = 2
GRAM_BYTES = 5
# Shares in which a language's phrases are ranked first.
SHARES = 200
# Phrases whose letters a task gathers at once.
PHRASES = 100_000
# The survivors' filter: bits of a partition, and all partitions' bytes together.
PART_BITS = 1 << 18
FILTER_BYTES = 32 << 20

BREAKS = b".,;:!?\n\x0b\x0c\r"
_KIND = np.ones(256, np.int8)  # 1 for bytes of words, 0 for spaces, -1 between pieces
_KIND[list(b" \t")] = 0
_KIND[list(BREAKS)] = -1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Grams:
    """The n-grams of some texts: ``hashed[n - 1][i]`` is that of ``n`` words from word ``i`` on, where ``valid``."""

    def __init__(self, texts: pa.Array, langs: list[str], longest: int):
        self.data, offsets = utf8(texts)
        kinds = _KIND[self.data]
        self.starts, self.ends = runs(kinds == 1, offsets)
        self.text = np.searchsorted(offsets, self.starts, side="right") - 1
        piece = np.cumsum(kinds == -1)[self.starts] + self.text if len(self.starts) else self.starts
        seeds = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
        word = hashes(self.data, self.starts, self.ends)
        gram = mixed(word + np.array([seeds[lang] for lang in langs], np.uint64)[self.text])
        self.hashed, self.valid = [gram], [np.ones(len(gram), bool)]
        for n in range(1, longest):
            gram = mixed(gram[:-1] * np.uint64(3) + word[n:])
            self.hashed.append(gram)
            self.valid.append(piece[n:] == piece[:len(gram)])

    def phrases(self, first: np.ndarray, n: int) -> pa.Array:
        """The words from ``first`` on, ``n`` for each, in small letters and joined by single spaces."""
        at = (first[:, None] + np.arange(n)).ravel()
        sizes = self.ends[at] - self.starts[at] + 1
        stops = np.cumsum(sizes)
        where = np.repeat(self.starts[at] - (stops - sizes), sizes) + np.arange(stops[-1] if len(stops) else 0)
        out = _LOWER[self.data[np.minimum(where, len(self.data) - 1)]]
        out[stops - 1] = 32
        keep = np.ones(len(out), bool)
        keep[stops[n - 1::n] - 1] = False
        offsets = np.concatenate([[0], stops[n - 1::n] - np.arange(1, len(first) + 1)]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(out[keep])).cast(pa.string())


def gram_keys(hashed: np.ndarray, parts: int) -> np.ndarray:
    """The hash partition, followed by the hash's low 40 bits."""
    low = np.uint64((1 << 8 * GRAM_BYTES) - 1)
    return parts_of(hashed, parts).astype(np.uint64) << np.uint64(8 * GRAM_BYTES) | hashed & low


def in_bytes(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same counts in single bytes; a key with a larger one is repeated."""
    times = (counts + 254) // 255
    small = np.full(times.sum(), 255)
    small[np.cumsum(times) - 1] = counts - 255 * (times - 1)
    return np.repeat(keys, times), small


def within(grams: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """A summary cut to ``capacity`` counters, and by how much every count was lowered for that."""
    if len(grams) <= capacity:
        return grams, counts, 0
    lowered = int(np.partition(counts, -capacity - 1)[-capacity - 1])
    keep = counts > lowered
    return grams[keep], counts[keep] - lowered, lowered


def merge_summaries(summaries: Iterator[tuple[np.ndarray, np.ndarray]], capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """One summary of all, and the most that any count in it can be too low."""
    grams, counts, error = np.empty(0, np.uint64), np.empty(0, np.int64), 0
    waiting, size = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray, int]:
        together = np.concatenate([grams, *[g for g, _ in waiting]])
        found, place = np.unique(together, return_inverse=True)
        sums = np.zeros(len(found), np.int64)
        np.add.at(sums, place, np.concatenate([counts, *[c for _, c in waiting]]))
        return within(found, sums, capacity)

    for summary in summaries:
        waiting.append(summary)
        size += len(summary[0])
        if size > capacity:
            grams, counts, lowered = merged()
            error += lowered
            waiting, size = [], 0
    grams, counts, lowered = merged()
    return grams, counts, error + lowered


def frequent_filter(docs: DataFrame, least: int, longest: int) -> tuple[np.ndarray, int]:
    """A bit for each n-gram that may occur ``least`` times, in ``parts`` equal pages, and the number of pages.

    ``docs`` has the columns lang and text, without nulls.  The filter has
    a fixed largest size.  Where a corpus outgrows it, more n-grams pass for
    nothing, which costs time but changes no result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    bits = min(PART_BITS, FILTER_BYTES * 8 // parts // 8 * 8 or 8)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text", SLICE_BYTES):
                found = Grams(some.column("text"), some.column("lang").to_pylist(), longest)
                keys = gram_keys(np.concatenate([h[v] for h, v in zip(found.hashed, found.valid)]), parts)
                keys, counts = in_bytes(*np.unique(keys, return_counts=True))
                part = (keys >> np.uint64(8 * GRAM_BYTES)).astype(np.int64)
                first = np.flatnonzero(np.diff(part, prepend=-1))
                yield pa.RecordBatch.from_arrays([
                    pa.array(part[first]),
                    pa.array([packed(k, GRAM_BYTES) for k in np.split(keys, first[1:])[:len(first)]], pa.binary()),
                    pa.array([packed(c, 1) for c in np.split(counts, first[1:])[:len(first)]], pa.binary())],
                    names=["part", "grams", "counts"])

    def survivors(table: pa.Table) -> pa.Table:
        counts = lambda: (unpacked(c.as_py(), 1).astype(np.int64) for c in table.column("counts"))
        grams = (unpacked(g.as_py(), GRAM_BYTES) for g in table.column("grams"))
        capacity = CAPACITY * (sum(int(c.sum()) for c in counts()) // least + 1)
        held, lower, error = merge_summaries(zip(grams, counts()), capacity)
        page = np.zeros(bits, bool)
        page[filter_places(held[lower + error >= least], bits)] = True
        return pa.table({"part": table.column("part")[:1], "page": pa.array([np.packbits(page).tobytes()], pa.binary())})

    summaries = docs.mapInArrow(summarise, "part long, grams binary, counts binary")
    pages = summaries.groupBy("part").applyInArrow(survivors, "part long, page binary").collect()
    whole = np.zeros((parts, bits // 8), np.uint8)
    for row in pages:
        whole[row["part"]] = np.frombuffer(row["page"], np.uint8)
    return whole, parts


def filter_places(grams: np.ndarray, bits: int) -> np.ndarray:
    """The bit of each n-gram in its partition's page."""
    low = grams & np.uint64((1 << 8 * GRAM_BYTES) - 1)
    return (low * np.uint64(bits) >> np.uint64(8 * GRAM_BYTES)).astype(np.int64)


def count_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, words, n): exact counts of all phrases of 1 to ``longest`` words found ``least`` times in a language.

    The empty phrase, with 0 words, stands for all word occurrences.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    pages, parts = frequent_filter(docs, least, longest)
    bits = pages.shape[1] * 8
    shared = docs.sparkSession.sparkContext.broadcast(pages)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = shared.value.ravel()

        def passes(hashed: np.ndarray) -> np.ndarray:
            bit = parts_of(hashed, parts) * bits + filter_places(hashed, bits)
            return (flat[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool)

        for batch in batches:
            for some in slices(batch, "text", SLICE_BYTES):
                langs = some.column("lang").to_pylist()
                found = Grams(some.column("text"), langs, longest)
                names = np.array(langs, object)
                totals = np.bincount(found.text, minlength=len(langs))
                yield rows(names, pa.array([""] * len(langs)), 0, totals)
                alive = np.ones(len(found.starts) + 1, bool)
                for n, (hashed, valid) in enumerate(zip(found.hashed, found.valid), 1):
                    alive = alive[:-1] & alive[1:] & valid  # both phrases of one word less are frequent
                    at = np.flatnonzero(alive)
                    at = at[passes(hashed[at])]
                    alive = np.zeros(len(hashed), bool)
                    alive[at] = True
                    _, first, counts = np.unique(hashed[at], return_index=True, return_counts=True)
                    for i in range(0, len(first), PHRASES):
                        some_at = at[first[i:i + PHRASES]]
                        yield rows(names[found.text[some_at]], found.phrases(some_at, n), n, counts[i:i + PHRASES])

    def rows(langs: np.ndarray, phrases: pa.Array, n: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), phrases, pa.array(np.full(len(langs), n, np.int32)),
                                           pa.array(counts.astype(np.int64))], names=["lang", "phrase", "words", "n"])

    counted = docs.mapInArrow(count, "lang string, phrase string, words int, n long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("words") == 0) | (F.col("n") >= least))


def _words(phrase: str, first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, size), " ")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, first: int = FIRST) -> DataFrame:
    """Each language's ``first`` phrases by how firmly their words hold together, from the columns lang and text.

    A phrase found ``a`` times is cut in two where its parts, found ``l`` and
    ``r`` times, are most common elsewhere.  Its score is the share
    2a / (l + r) in millionths.  Phrases that mostly occur inside a longer
    one are left out.  Null languages count as ``und``, null texts as empty.
    """
    counts = cut_lineage(count_phrases(docs, least, longest))
    found = counts.where("words >= 2").select("lang", "phrase", "words", F.col("n").alias("a"))
    of = lambda side, n: counts.where("words >= 1").select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "*", _words("phrase", 1, F.col("k")).alias("_left"), _words("phrase", F.col("k") + 1, F.col("words")).alias("_right"))
    scored = cuts.join(of("_left", "l"), ["lang", "_left"]).join(of("_right", "r"), ["lang", "_right"]).withColumn(
        "score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = found.where("words >= 3").withColumn("_size", F.explode(F.sequence(F.lit(2), F.col("words") - 1))).withColumn(
        "_from", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("_size") + 1)))
    longer = inside.groupBy("lang", _words("phrase", F.col("_from"), F.col("_size")).alias("phrase")).agg(F.max("a").alias("_longer"))
    own = best.join(longer, ["lang", "phrase"], "left").where(
        F.col("_longer").isNull() | (F.col("_longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * CONTAINED_PERCENT))

    # A language's phrases are first ranked in shares, so that its last ranking has a bounded number of rows.
    for share in ("_share", F.lit(0)):
        order = Window.partitionBy("lang", share).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        own = own.withColumn("_share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))) \
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    total = counts.where("words = 0").select("lang", "n")
    return own.join(total, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l",
                                             "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2,000 collocations of each language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
