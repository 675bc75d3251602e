"""Language identification that labels the spans of mixed-language texts.

Each word is scored per language by smoothed letter-trigram probabilities.
The scripts seen with a language in training narrow a word's candidates,
and a Viterbi pass with a penalty for every change of language turns word
scores into spans.  A text's language is the one whose spans hold most of
its letters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.text import map_texts, runs, slices
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

UNKNOWN = "und"
# Letter trigrams are hashed into so many counters per language.
BUCKETS = 1 << 16
# Log-likelihood that a change of language must gain.
SWITCH_PENALTY = 12.0
# A language writes in a script if at least this share of its training words does.
SCRIPT_SHARE = 0.01
# Evidence of one word, at most: no single odd word outweighs its neighbours.
WORD_LIMIT = 8.0

# First code point of each script range, with the script's number; 0 is everything else.
SCRIPTS = ("other", "latin", "greek", "cyrillic", "armenian", "hebrew", "arabic", "indic", "thai", "georgian",
           "hangul", "kana", "han")
SCRIPT_STARTS = (
    (0x0000, 1), (0x0370, 2), (0x0400, 3), (0x0530, 4), (0x0590, 5), (0x0600, 6), (0x0780, 0), (0x0900, 7),
    (0x0E00, 8), (0x0E80, 0), (0x10A0, 9), (0x1100, 10), (0x1200, 0), (0x1E00, 1), (0x1F00, 2), (0x2000, 0),
    (0x3040, 11), (0x3100, 0), (0x3400, 12), (0xA000, 0), (0xAC00, 10), (0xD7B0, 0), (0xF900, 12), (0xFB00, 1),
    (0xFB1D, 5), (0xFB50, 6), (0xFE00, 0), (0xFE70, 6), (0xFF00, 0), (0xFF21, 1), (0xFF66, 11), (0xFFA0, 10),
    (0xFFE0, 0), (0x20000, 12), (0x34000, 0))

SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()),
                   StructField("lang", StringType())])
LABELS = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                     StructField("spans", ArrayType(SPAN))])


@cache
def _letters() -> np.ndarray:
    """Lower-case form of every letter, 0 for other code points."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x34000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def _words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Trigram keys of all letters, the words' starts and ends, their scripts, and where texts begin."""
    whole = texts.to_pylist()
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in whole], dtype=np.int64)])
    points = np.frombuffer("".join(whole).encode("utf-32-le", "surrogatepass"), np.uint32)
    low = _letters()[points]
    starts, ends = runs(low > 0, offsets)
    before = np.concatenate([np.zeros(1, np.uint32), low])[:-1]
    after = np.concatenate([low, np.zeros(1, np.uint32)])[1:]
    before[starts] = 0
    after[ends - 1] = 0
    keys = (before * np.uint32(0x9E3779B1) ^ low * np.uint32(0x85EBCA6B)) * np.uint32(0xC2B2AE35) + after
    keys = (keys * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    where, script = np.array(SCRIPT_STARTS).T
    scripts = script[np.searchsorted(where, points[starts], side="right") - 1]
    return keys, starts, ends, scripts, offsets


class LanguageModel:
    """Log-probabilities of letter trigrams and the scripts of each learned language."""

    def __init__(self, languages: list[str], trigrams: np.ndarray, scripts: np.ndarray):
        """``trigrams`` counts letters per (language, bucket), ``scripts`` words per (language, script)."""
        self.languages = languages
        share = (trigrams + 0.5) / (trigrams.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
        self.scores = np.ascontiguousarray(np.log(share).T.astype(np.float32))
        self.allowed = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)

    def word_scores(self, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, scripts: np.ndarray) -> np.ndarray:
        """Per word and language, the log-likelihood relative to the best language, within limits."""
        letters = np.zeros(len(keys) + 1, bool)
        letters[starts] = True
        letters[ends] ^= True
        inside = np.logical_xor.accumulate(letters)[:-1]
        begin = np.concatenate([[0], np.cumsum(ends - starts)[:-1]])
        picked = self.scores[keys[inside]]
        scores = np.add.reduceat(picked, begin, axis=0)
        allowed = self.allowed.T[scripts]
        allowed |= ~allowed.any(axis=1, keepdims=True)
        scores = np.where(allowed, scores, -np.inf)
        scores -= scores.max(axis=1, keepdims=True)
        return np.maximum(scores, -WORD_LIMIT)

    def label(self, texts: pa.Array) -> list[pa.Array]:
        """The columns of ``LABELS`` for each text."""
        n = len(texts)
        keys, starts, ends, scripts, offsets = _words(texts)
        if not len(starts) or not self.languages:
            spans = pa.array([[] for _ in range(n)], pa.list_(_arrow_span()))
            return [pa.array([UNKNOWN] * n), pa.array([0.0] * n), spans]
        first = np.searchsorted(starts, offsets)
        best = viterbi(self.word_scores(keys, starts, ends, scripts), first, SWITCH_PENALTY)
        doc = np.repeat(np.arange(n), np.diff(first))
        letters = np.zeros((n, len(self.languages)))
        np.add.at(letters, (doc, best), ends - starts)
        total = letters.sum(axis=1)
        top = letters.argmax(axis=1)
        known = total > 0
        names = np.array([*self.languages, UNKNOWN], object)
        new = np.ones(len(best), bool)
        new[1:] = (best[1:] != best[:-1]) | (doc[1:] != doc[:-1])
        opens = np.flatnonzero(new)
        closes = np.concatenate([opens[1:], [len(best)]]) - 1
        spans = pa.StructArray.from_arrays(
            [pa.array((starts[opens] - offsets[doc[opens]]).astype(np.int32)),
             pa.array((ends[closes] - offsets[doc[opens]]).astype(np.int32)), pa.array(names[best[opens]], pa.string())],
            names=["start", "end", "lang"])
        at = np.searchsorted(doc[opens], np.arange(n + 1)).astype(np.int32)
        return [pa.array(names[np.where(known, top, len(self.languages))], pa.string()),
                pa.array(np.where(known, letters.max(axis=1) / np.maximum(total, 1), 0.0)),
                pa.ListArray.from_arrays(pa.array(at), spans)]


def _arrow_span() -> pa.DataType:
    return pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word when every change within a text costs ``penalty``.

    ``first`` holds each text's first word, with the number of words at the
    end.  All texts advance one word per step, longest first, so a step is
    a few operations on the texts that still have words.
    """
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    begin = first[:-1][order]
    active = np.searchsorted(-count[order], -np.arange(count.max(initial=0)), side="left")
    small = np.min_scalar_type(scores.shape[1])
    came = np.empty(scores.shape, small)
    total = np.zeros((len(count), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=small)
    for step, n in enumerate(active):
        at = begin[:n] + step
        now = total[:n]
        top = now.argmax(axis=1)
        changed = now.max(axis=1, keepdims=True) - np.float32(penalty)
        stay = now >= changed
        came[at] = np.where(stay, own, top[:, None])
        now = np.where(stay, now, changed) + scores[at]
        total[:n] = now - now.max(axis=1, keepdims=True)
    state = total.argmax(axis=1)
    best = np.empty(len(scores), np.int64)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = begin[:n] + step
        best[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return best


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row of ``docs`` that has a text and a language.

    Tasks count hashed trigrams, so what reaches the driver is at most
    ``BUCKETS`` numbers for each language, whatever the corpus holds.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "_text"):
                keys, starts, ends, scripts, offsets = _words(part.column(0))
                codes = part.column(1).dictionary_encode()
                names = codes.dictionary.to_pylist()
                own = np.asarray(codes.indices, dtype=np.int64)
                word_doc = np.searchsorted(offsets, starts, side="right") - 1
                size = BUCKETS + len(SCRIPTS)
                found = np.bincount(own[word_doc] * size + BUCKETS + scripts, minlength=len(names) * size)
                lengths = ends - starts
                at = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(
                    lengths.sum()) if len(starts) else np.empty(0, np.int64)
                found += np.bincount(np.repeat(own[word_doc], lengths) * size + keys[at], minlength=len(names) * size)
                for k, name in enumerate(names):
                    totals[name] = totals.get(name, 0) + found[k * size:(k + 1) * size]
        for name, found in totals.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at.astype(np.int32)),
                 pa.array(found[at].astype(np.int64))], names=["lang", "bucket", "n"])

    labelled = docs.select(F.col(text).cast("string").alias("_text"), F.col(lang).cast("string").alias("_lang")).where(
        F.col("_text").isNotNull() & F.col("_lang").isNotNull())
    counts = (labelled.mapInArrow(count, "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS + len(SCRIPTS)))
    row = np.searchsorted(np.array(languages, object), counts["lang"].to_numpy(object)) if languages else []
    table[row, counts["bucket"].to_numpy(int)] = counts["n"].to_numpy(float)
    return LanguageModel(languages, table[:, :BUCKETS], table[:, BUCKETS:])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text",
             keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans``.

    ``score`` is the share of the text's letters in spans of its language.
    ``spans`` holds start and end (exclusive, in code points) and language
    of each span.  A text that is null or has no letter is ``und`` with
    score 0 and no spans, as is every text when nothing was learned.
    Columns of these names in the input are replaced; ``keep`` names the
    input columns to return, all by default.
    """
    return map_texts(docs, text, LABELS, model.label, keep)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from the two thirds that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs.where(~F.coalesce(held_out, F.lit(False))))
    found = identify(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")), model,
                     keep=["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score")
