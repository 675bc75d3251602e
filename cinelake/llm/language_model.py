"""Score texts with a word n-gram model smoothed by deleted interpolation.

The probability of a word mixes its relative frequency after the word before,
its relative frequency anywhere, and a uniform share.  How they are mixed
depends on how often the word before was seen.  The weights are learned by
expectation-maximisation on held-out counts: each block of texts is judged by
the counts of all other blocks.

Counts are exact and come from the whole corpus, and neither vocabulary nor
counts ever lie in one place.  Each block asks for the n-grams that it holds,
partitions of the n-grams add up what the blocks have counted, and answer each
block where others knew an n-gram as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.packed import packed, parts_of, unpacked
from cinelake.llm.text import hashes, mixed, utf8, words
from cinelake.session import cut_lineage

# Text of one block, and so of what a task holds.
BLOCK_BYTES = 4_000_000
# Blocks of a small corpus; with one alone, there would be no others to judge it by.
LEAST_BLOCKS = 8
# Ends each text, and stands before its first word.
END = np.uint64(0x2545F4914F6CDD1D)
# Word pairs are told apart by so many bytes, besides their partition; single words by all 8.
PAIR_BYTES = 5

# Held-out counts and shares are summed up in steps of a quarter power of two, up to 2 ** 64.
STEPS = 4
LEVELS = 64 * STEPS
CONTEXT_BUCKETS = 40
EM_ROUNDS = 60
# Tokens scored at once, besides the rest of a text that has begun; each takes some hundred bytes.
SCORED_TOKENS = 1 << 17

REQUESTS = "_part bigint, _block bigint, words binary, word_counts binary, pairs binary, pair_counts binary"
CELL = "array<struct<context:int,pair:int,word:int,n:bigint>>"
_CELL = pa.list_(pa.struct([("context", pa.int32()), ("pair", pa.int32()), ("word", pa.int32()), ("n", pa.int64())]))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens and of the tokens before them, and where each text begins."""
    data, offsets = utf8(texts)
    starts, ends, first = words(data, offsets)
    own = np.insert(hashes(data, starts, ends), first[1:], END)
    begin = first + np.arange(len(first))
    return own, np.concatenate([[END], own[:-1]]), begin


def pair_hashes(own: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mixed(mixed(before) + own * np.uint64(3))


def count_distinct(hashed: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, how often each occurs where ``learned`` is true, and each token's place among them."""
    order = np.argsort(hashed)
    ordered = hashed[order]
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(ordered), np.int64)
    place[order] = np.cumsum(new) - 1
    distinct = ordered[new]
    return distinct, np.bincount(place[learned], minlength=len(distinct)), place


class Mixture:
    """Weights of the pair, word and uniform shares for each frequency bucket of the word before."""

    def __init__(self, cells: np.ndarray, train_tokens: int, vocabulary: int):
        """Learn from held-out tokens, counted as rows of (context bucket, pair level, word level, tokens).

        A pair's level is its share of the context's count, in quarter
        powers of one half, and a word's level its count in quarter powers
        of two.  ``LEVELS`` stands for none.
        """
        self.train_tokens, self.vocabulary = train_tokens, vocabulary
        self.weights = np.tile([0.0, 0.0, 1.0] if not train_tokens else [0.0, 0.5, 0.5], (CONTEXT_BUCKETS, 1))
        if not len(cells):
            return
        bucket, pair, word, n = cells.T
        power = 2.0 ** (np.arange(LEVELS) / STEPS)
        shares = np.stack([np.append(1 / power, 0)[pair], np.append(power / train_tokens, 0)[word],
                           np.full(len(n), 1 / (vocabulary + 1))], axis=1)
        seen = np.unique(bucket)
        self.weights[seen] = 1 / 3
        for _ in range(EM_ROUNDS):
            expected = self.weights[bucket] * shares
            expected *= (n / expected.sum(axis=1))[:, None]
            total = np.stack([np.bincount(bucket, e, CONTEXT_BUCKETS) for e in expected.T], axis=1) + [0, 1e-3, 1e-3]
            self.weights[seen] = (total / total.sum(axis=1, keepdims=True))[seen]
        # A bucket without a held-out token takes the weights of the nearest one that has some.
        self.weights = self.weights[seen[np.abs(seen[:, None] - np.arange(CONTEXT_BUCKETS)).argmin(axis=0)]]
        if seen[0]:
            self.weights[0] = [0.0, *self.weights[0, 1:] / self.weights[0, 1:].sum()]  # no pair follows an unseen word

    def log10(self, context: np.ndarray, pair: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The log10 probability of tokens, from the counts of the word before, of both and of the token."""
        weights = self.weights[context_bucket(context)]
        return np.log10(weights[:, 0] * pair / np.maximum(context, 1) + weights[:, 1] * word / max(self.train_tokens, 1)
                        + weights[:, 2] / (self.vocabulary + 1))


def context_bucket(count: np.ndarray) -> np.ndarray:
    """0 for an unseen context, then one bucket for each power of two."""
    return np.minimum(np.ceil(np.log2(count + 1)), CONTEXT_BUCKETS - 1).astype(np.int64)


def _level(ratio: np.ndarray) -> np.ndarray:
    """Quarter powers of two, for ratios from 1; 0 has the level ``LEVELS``."""
    return np.where(ratio > 0, np.rint(STEPS * np.log2(np.maximum(ratio, 1))), LEVELS).astype(np.int64)


def add_up(table: pa.Table) -> pa.Table:
    """Total one partition's counts, and tell every block where they differ from its own.

    An answer has a bit for each n-gram that the block has asked for, in the
    same order, and the totals of those whose bit is set.
    """
    rows = table.to_pylist()
    columns = {}
    for name, count, size in (("words", "word_counts", 8), ("pairs", "pair_counts", PAIR_BYTES)):
        keys = [unpacked(r[name], size) for r in rows]
        own = np.concatenate([unpacked(r[count]) for r in rows]).astype(np.int64)
        distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(where, own, len(distinct)).astype(np.int64)[where]
        at = np.concatenate([[0], np.cumsum([len(k) for k in keys])])
        changed = [total[a:b] != own[a:b] for a, b in zip(at, at[1:])]
        columns[name] = [np.packbits(c).tobytes() for c in changed]
        columns[count] = [packed(total[a:b][c]) for a, b, c in zip(at, at[1:], changed)]
    return _requests([r["_part"] for r in rows], [r["_block"] for r in rows], columns)


def _requests(part: list[int], block: list[int], columns: dict[str, list[bytes]]) -> pa.Table:
    return pa.table([pa.array(part, pa.int64()), pa.array(block, pa.int64()),
                     *(pa.array(columns[k], pa.binary()) for k in ("words", "word_counts", "pairs", "pair_counts"))],
                    names=["_part", "_block", "words", "word_counts", "pairs", "pair_counts"])


class Block:
    """The tokens of a block of texts with their counts in the block's learned texts."""

    def __init__(self, table: pa.Table, parts: int):
        self.own, before, self.begin = tokens(table["_text"].combine_chunks())
        self.learns = np.repeat(np.asarray(table["_learned"]), np.diff(self.begin))
        self.grams = {}
        for name, hashed in (("words", self.own), ("pairs", pair_hashes(self.own, before))):
            distinct, counts, place = count_distinct(hashed, self.learns)
            self.grams[name] = distinct, counts, place, np.searchsorted(parts_of(distinct, parts), np.arange(parts + 1))

    def totals(self, name: str, counts: str, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count in all learned texts, and in those of other blocks."""
        _, own, place, at = self.grams[name]
        total = own.copy()
        for row in answers:
            a, b = at[row["_part"]], at[row["_part"] + 1]
            changed = np.unpackbits(np.frombuffer(row[name], np.uint8), count=b - a).astype(bool)
            total[a:b][changed] = unpacked(row[counts])
        return total[place], (total - own)[place]


def score_counted(batches: Iterator[pa.RecordBatch], mixture: Mixture) -> Iterator[pa.RecordBatch]:
    """Replace each text's counts, in the second and third column, by its score in the last one."""
    for batch in batches:
        offsets = np.asarray(batch.column(1).offsets).astype(np.int64)[:-1]
        pieces = (offsets - offsets[:1]) // SCORED_TOKENS
        cuts = [*np.flatnonzero(np.diff(pieces, prepend=-1)), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            piece = batch.slice(a, b - a)
            begin = np.asarray(piece.column(1).offsets).astype(np.int64)
            begin = begin - begin[0]
            word, pair = (np.asarray(piece.column(k).flatten()) for k in (1, 2))
            context = np.concatenate([[0], word[:-1]])
            context[begin[:-1]] = word[begin[1:] - 1]
            scores = np.add.reduceat(mixture.log10(context, pair, word), begin[:-1])
            yield pa.RecordBatch.from_arrays([piece.column(0), *piece.columns[3:], pa.array(scores)],
                                             names=["_key", "_learned", "n_tokens", "n_known", "_log_counts", "score"])


def score_texts(docs: DataFrame, learned: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, learned, n_tokens, n_known, train_tokens, base_score, score) of each row of ``docs``.

    The model learns from the rows in which the column ``learned`` is true;
    null is false.  Tokens are the words that white space separates, with
    A-Z read as a-z, and one end of text; a null text has its end only.
    ``n_known`` counts tokens that occur in learned texts, ``train_tokens``
    all tokens of those.  ``base_score`` is the text's log10 probability by
    single words with one added to each count, ``score`` that of the model.
    Without learned texts, both are 0.
    """
    source = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(learned), F.lit(False)).alias("_learned"),
                         F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    parts = int((source.agg(F.sum(F.octet_length("_text"))).first()[0] or 0) // BLOCK_BYTES) + LEAST_BLOCKS
    blocks = source.withColumn("_block", F.pmod(F.xxhash64("_key", "_text"), F.lit(parts))).repartition("_block")

    def ask(table: pa.Table) -> pa.Table:
        block = Block(table, parts)
        columns = {}
        for name, count, width in (("words", "word_counts", 8), ("pairs", "pair_counts", PAIR_BYTES)):
            distinct, counts, _, at = block.grams[name]
            columns[name] = [packed(distinct[a:b], width) for a, b in zip(at, at[1:])]
            columns[count] = [packed(counts[a:b]) for a, b in zip(at, at[1:])]
        return _requests(list(range(parts)), [table["_block"][0].as_py()] * parts, columns)

    key_type = source.schema["_key"].dataType.simpleString()
    counted_schema = (f"_key {key_type}, _learned boolean, n_tokens bigint, n_known bigint, _log_counts double, "
                      f"_distinct double, _words array<bigint>, _pairs array<bigint>, _cells {CELL}")

    def look_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, parts)
        rows = answers.to_pylist()
        word, other_word = block.totals("words", "word_counts", rows)
        pair, other_pair = block.totals("pairs", "pair_counts", rows)
        begin = block.begin
        # The token before; a text's first follows an end, and each text has one.
        other_context = np.concatenate([[0], other_word[:-1]])
        other_context[begin[:-1]] = other_word[begin[1] - 1]
        cells = np.stack([context_bucket(other_context),
                          _level(np.where(other_pair > 0, other_context / np.maximum(other_pair, 1), 0)),
                          _level(other_word)])[:, block.learns]
        found, n = np.unique((cells[0] * (LEVELS + 1) + cells[1]) * (LEVELS + 1) + cells[2], return_counts=True)
        rest, word_level = np.divmod(found, LEVELS + 1)
        context, pair_level = np.divmod(rest, LEVELS + 1)
        cell = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (context, pair_level, word_level)]
                                          + [pa.array(n)], names=["context", "pair", "word", "n"])
        per_text = lambda x: pa.array(np.add.reduceat(x, begin[:-1]))
        listed = lambda x: pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(x))
        ends = np.full(len(begin), len(found), np.int32)  # the block's cells go with its first text
        ends[0] = 0
        return pa.table([table["_key"], table["_learned"], pa.array(np.diff(begin)), per_text((word > 0).astype(np.int64)),
                         per_text(np.log10(word + 1.0)), per_text(block.learns / np.maximum(word, 1)), listed(word),
                         listed(pair), pa.ListArray.from_arrays(pa.array(ends), cell).cast(_CELL)],
                        names=[c.split()[0] for c in counted_schema.split(", ")])

    answers = blocks.groupBy("_block").applyInArrow(ask, REQUESTS).groupBy("_part").applyInArrow(add_up, REQUESTS)
    counted = cut_lineage(blocks.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(look_up, counted_schema))

    # Each learned word's tokens add up to one distinct word.
    total = counted.where("_learned").agg(F.sum("n_tokens"), F.sum("_distinct")).first()
    train_tokens, vocabulary = total[0] or 0, round(total[1] or 0)
    cells = counted.select(F.inline("_cells")).groupBy("context", "pair", "word").agg(F.sum("n")).collect()
    mixture = Mixture(np.array([tuple(r) for r in cells], np.int64), train_tokens, vocabulary)

    scored = counted.select("_key", "_words", "_pairs", "_learned", "n_tokens", "n_known", "_log_counts").mapInArrow(
        lambda batches: score_counted(batches, mixture),
        f"_key {key_type}, _learned boolean, n_tokens bigint, n_known bigint, _log_counts double, score double")
    divisor = float(np.log10(train_tokens + vocabulary + 1))
    return scored.select(F.col("_key").alias(key), F.col("_learned").alias(learned), "n_tokens", "n_known",
                         F.lit(train_tokens).cast("bigint").alias("train_tokens"),
                         (F.col("_log_counts") - F.col("n_tokens") * divisor).alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of the six sevenths that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(docs.withColumn("learned", ~held_out), "learned")
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
