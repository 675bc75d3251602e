"""Group spelling variants: words that differ from a more frequent one by a single inserted, deleted or replaced letter.

Two words are a single edit apart if their common prefix and suffix together
reach the longer one's length less one.  Comparing all words is not needed:
the edit lies in one stretch of the word, and everything around the stretch
is equal.  So words are brought together by what surrounds each of a few
stretches, and only such groups are compared, as dense blocks of padded
code-point matrices.  Where many words share their surroundings, the stretch
is halved until the groups are small.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.session import cut_lineage

LEAST_LETTERS = 7
LEAST_COUNT = 2
# A word's form is so many times as frequent as the word.
TIMES_AS_FREQUENT = 10

# Stretches of a word in which the edit is looked for.
STRETCHES = 4
# Words sharing the surroundings of a stretch that are compared without halving it.
GROUP_WORDS = 1024
# Words of a block, and letters compared at once.
BLOCK_WORDS = 64
TILE_LETTERS = 4_000_000
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 1_000_000


def count_words(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in small letters, that are long and frequent enough."""
    letters = re.compile("[a-zÀ-ÿ]{%d,}" % least_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(known, pa.string()), pa.array(known.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    known.update(letters.findall(value.as_buffer().to_pybytes().lower().decode()))
                    if len(known) > COUNTED_WORDS:
                        yield counted()
                        known.clear()
        yield counted()

    counted = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _surroundings(start: Column | str, end: Column | str) -> Column:
    """Hash of what a word holds before and after a stretch of the longer word of a pair."""
    after = F.col("longer") - F.col(end)
    return F.xxhash64("longer", start, F.expr(f"left(word, {start})"), F.when(after > 0, F.right("word", after)))


def stretches(words: DataFrame) -> DataFrame:
    """Each word under the surroundings of every stretch in which it may differ from an equally long or longer or shorter one."""
    length = F.char_length("word")
    bound = lambda i: F.floor(F.col("longer") * i / STRETCHES).cast("int")
    cut = words.withColumn("longer", F.explode(F.array(length, length + 1))).withColumn(
        "_i", F.explode(F.sequence(F.lit(0), F.lit(STRETCHES - 1)))).select(
        "word", "n", "longer", bound(F.col("_i")).alias("start"), bound(F.col("_i") + 1).alias("end"))
    parts = cut.where("start < end").withColumn("key", _surroundings("start", "end"))
    while True:
        crowded = cut_lineage(parts.where("end - start > 1").groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
                              .where(F.col("_n") > GROUP_WORDS).select("key"))
        if crowded.isEmpty():
            return parts
        middle = F.expr("(start + end) div 2").cast("int")
        halves = parts.where("end - start > 1").join(crowded, "key", "left_semi").withColumn("_half", F.explode(F.array(
            F.struct(F.col("start").alias("a"), middle.alias("b")), F.struct(middle.alias("a"), F.col("end").alias("b")))))
        halves = halves.select("word", "n", "longer", F.col("_half.a").alias("start"), F.col("_half.b").alias("end"))
        rest = parts.where("end - start = 1").unionByName(
            parts.where("end - start > 1").join(crowded, "key", "left_anti"))
        parts = cut_lineage(rest.unionByName(halves.withColumn("key", _surroundings("start", "end"))))


def letter_matrices(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the words from the left and from the right, padded with different numbers, and their lengths."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    width = int(sizes.max(initial=1))
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = np.arange(width) < sizes[:, None]
    left = np.zeros((len(words), width), np.uint32)
    left[inside] = points
    right = np.zeros((len(words), width), np.uint32)
    right[inside[:, ::-1]] = points
    return left, right, sizes


def compare_tiles(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, a: np.ndarray,
                  b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Single edits between the rows of paired blocks ``a`` and ``b``, whose indices are -1 where padded.

    Returns the two words' rows and the length of their common prefix.
    """
    longest = np.maximum(sizes[a][:, :, None], sizes[b][:, None, :])

    def shared(matrix: np.ndarray) -> np.ndarray:
        differ = matrix[a][:, :, None, :] != matrix[b][:, None, :, :]
        return np.where(differ.any(-1), differ.argmax(-1), longest)

    prefix = shared(left)
    near = (prefix + shared(right[:, ::-1]) >= longest - 1) & (a[:, :, None] >= 0) & (b[:, None, :] > a[:, :, None])
    tile, i, j = np.nonzero(near)
    return a[tile, i], b[tile, j], prefix[tile, i, j]


def single_edits(words: list[str], keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of the words of one key that are a single edit apart, and their common prefix; ``keys`` are in order.

    Groups of about the same size are stacked into one tensor; larger ones
    are cut into blocks, and each two blocks are a tile.
    """
    left, right, sizes = letter_matrices(words)
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    count = np.diff(np.append(first, len(keys)))
    room = 2
    while room <= BLOCK_WORDS:
        some = (count > room // 2) & (count <= room) & (count > 1)
        rows = np.arange(room)
        block = np.where(rows < count[some][:, None], first[some][:, None] + rows, -1)
        step = max(1, TILE_LETTERS // (room * room * left.shape[1]))
        for at in range(0, len(block), step):
            yield compare_tiles(left, right, sizes, block[at:at + step], block[at:at + step])
        room *= 2
    for begin, size in zip(first[count > BLOCK_WORDS], count[count > BLOCK_WORDS]):
        rows = np.arange(-(-size // BLOCK_WORDS) * BLOCK_WORDS)
        blocks = np.where(rows < size, begin + rows, -1).reshape(-1, BLOCK_WORDS)
        a, b = np.triu_indices(len(blocks))
        step = max(1, TILE_LETTERS // (BLOCK_WORDS * BLOCK_WORDS * left.shape[1]))
        for at in range(0, len(a), step):
            yield compare_tiles(left, right, sizes, blocks[a[at:at + step]], blocks[b[at:at + step]])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of different words a single edit apart, in both directions.

    ``words`` has distinct values in ``word``, and ``n``.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("key").to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if last or waiting and waiting[-1].column("key")[-1].as_py() != keys[0]:
                yield from found(waiting + [batch.slice(0, last)])
                waiting = []
            waiting.append(batch.slice(last))
        yield from found(waiting)

    def found(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not sum(part.num_rows for part in parts):
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        keys, longer, start, end, n = (table.column(c).to_numpy() for c in ("key", "longer", "start", "end", "n"))
        single = np.diff(keys, prepend=~keys[:1], append=~keys[-1:]) != 0
        paired = np.flatnonzero(~(single[:-1] & single[1:]))
        words = table.column("word").take(pa.array(paired)).to_pylist()
        size = np.fromiter(map(len, words), np.int64, len(words))
        # Words of similar length lie together, so that one very long word doesn't pad all others.
        classes = length_class(longer[paired])
        for span in (np.flatnonzero(classes == c) for c in np.unique(classes)):
            own = paired[span]
            for a, b, prefix in single_edits([words[i] for i in span], keys[own]):
                # Each pair counts once: in the stretch where it first differs, under its longer word's length.
                once = (np.maximum(size[span[a]], size[span[b]]) == longer[own[a]]) \
                    & (prefix >= start[own[a]]) & (prefix < end[own[a]])
                a, b = span[a[once]], span[b[once]]
                both = np.concatenate([a, b]), np.concatenate([b, a])
                names = [pa.array([words[i] for i in side], pa.string()) for side in both]
                counts = [pa.array(n[paired[side]]) for side in both]
                yield pa.RecordBatch.from_arrays([names[0], counts[0], names[1], counts[1]],
                                                 names=["word", "n", "near", "near_n"])

    together = stretches(words).repartition("key").sortWithinPartitions("key")
    return together.mapInArrow(compare, "word string, n long, near string, near_n long")


def length_class(sizes: np.ndarray) -> np.ndarray:
    """Words of one class are at most twice as long as each other."""
    return np.log2(np.maximum(sizes, 1)).astype(np.int64)


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word ends up when forms are followed; each round doubles the steps taken."""
    paths = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = cut_lineage(paths.join(onward, "root", "left"))
        paths = longer.select("word", F.coalesce("_next", "root").alias("root"))
        if longer.where("_next IS NOT NULL").isEmpty():
            return paths


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each frequent word of the texts with its number of near words, the form it may be a misspelling of, and the root.

    Columns: word, form, root, n, n_near, form_n.  A word's form is its most
    frequent near word, the first in code-point order among equals, if that
    is ten times as frequent as the word; else null.  Following forms leads
    to the root, which is the word itself if it has no form.  Null and empty
    texts have no words, and other columns don't matter.
    """
    words = cut_lineage(count_words(docs, text))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    frequent = -F.col("best.n") >= F.col("n") * TIMES_AS_FREQUENT
    known = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.word")).alias("form"),
        F.when(frequent, -F.col("best.n")).alias("form_n")))
    roots = follow_forms(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
