"""Arrow batches of texts as flat numpy arrays, and the map step that uses them.

A batch's texts lie in one UTF-8 buffer, so words, hashes and n-grams of
thousands of documents come from a few array operations.  Work is done in
slices of bounded size; only a single longer text makes a slice larger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

# Bytes of text handled at once by a task.
SLICE_BYTES = 1 << 21
# Bytes that are hashed at once.
HASHED_BYTES = 1 << 19
# Words are runs of bytes other than these; UTF-8 never uses them inside a character.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(WHITE_SPACE)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def map_texts(docs: DataFrame, text: str, added: StructType,
              compute: Callable[[pa.Array], list[pa.Array]], keep: Sequence[str] | None = None,
              slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with the ``added`` columns, which ``compute`` derives from slices of the text column.

    A null text is handed over as an empty one.  An input column whose name
    equals an added one (in any case) is replaced.  ``keep`` names the input
    columns to return, all by default; long texts are worth leaving out.
    """
    new = {f.name.lower() for f in added}
    kept = [c for c in docs.columns if c.lower() not in new and (keep is None or c in keep)]
    own = "_text"
    while own in {c.lower() for c in kept} | new:
        own += "_"
    # A text column that is returned as well crosses over to Python only once.
    again = kept.index(text) if text in kept and docs.schema[text].dataType == StringType() else None
    own_text = [F.col(f"`{text}`").cast("string").alias(own)] if again is None else []
    source = docs.select(*[F.col(f"`{c}`") for c in kept], *own_text)
    schema = StructType([*source.schema.fields[:len(kept)], *added.fields])
    arrow = to_arrow_schema(StructType(added.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if again is not None:
                batch = pa.RecordBatch.from_arrays([*batch.columns, batch.column(again)], names=[*batch.schema.names, own])
            for part in slices(batch, own, slice_bytes):
                texts = part.column(part.num_columns - 1)
                columns = [a.cast(f.type) for a, f in zip(compute(texts), arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], names=schema.names)

    return source.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose texts hold at most ``limit`` bytes together, or one row; nulls become empty."""
    where = batch.schema.get_field_index(text)
    filled = pc.fill_null(batch.column(where), "")
    batch = batch.set_column(where, text, filled)
    ends = np.cumsum(np.asarray(pc.binary_length(filled), dtype=np.int64))
    first = 0
    while first < len(ends):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(first, last - first)
        first = last


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins (with the total length at the end)."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values that don't cross an offset."""
    first = mask.copy()
    first[1:] &= ~mask[:-1]
    last = mask.copy()
    last[:-1] &= ~mask[1:]
    inner = offsets[(offsets > 0) & (offsets < len(mask))]
    first[inner] = mask[inner]
    last[inner - 1] = mask[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and each text's first word (with their number at the end)."""
    starts, ends = runs(_IS_WORD[data], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte range, with A-Z read as a-z by default; ranges must be in order.

    Differences of one running polynomial sum give every range's value, and
    the inverse power moves it to the range's own start.  Sums run over
    ``HASHED_BYTES`` at a time.
    """
    out = np.empty(len(starts), np.uint64)
    cuts = np.append(np.unique(np.searchsorted(starts, np.arange(0, len(data), HASHED_BYTES))), len(starts))
    for a, b in zip(cuts, cuts[1:]):
        if a == b:
            continue
        base = starts[a]
        part = data[base:ends[b - 1]]
        if len(_powers[0]) < len(part) + 1:
            for i, factor in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
                steps = np.full(len(part) + 1024, factor, np.uint64)
                steps[0] = 1
                _powers[i] = np.multiply.accumulate(steps)
        values = (_LOWER[part] if lower else part).astype(np.uint64)
        values += np.uint64(1)
        values *= _powers[0][:len(part)]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values, out=total[1:])
        out[a:b] = (total[ends[a:b] - base] - total[starts[a:b] - base]) * _powers[1][starts[a:b] - base]
    return mixed(out)


def word_ngrams(hashed: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-word windows of each text, and each text's first window (with their number at the end).

    A text with fewer than ``n`` words, but at least one, has one window of all its words.
    """
    count = np.diff(first)
    windows = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(windows)])
    at = np.repeat(first[:-1] - begin[:-1], windows) + np.arange(begin[-1])
    short = np.repeat(np.where(count >= n, n, count), windows)
    out = short.astype(np.uint64)
    padded = np.concatenate([hashed, np.zeros(n, np.uint64)])
    for k in range(n):
        odd = np.uint64((0xD6E8FEB86659FD93 * (2 * k + 1)) % (1 << 64) | 1)
        value = padded[at + k]
        value[short <= k] = 0
        out = mixed(out * np.uint64(3) + value * odd)
    return out, begin
