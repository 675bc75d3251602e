"""Find benchmark items inside documents, also when some of their words were changed.

Documents and items are compared as sequences of words.  Every window of a
document that has an item's size, or is cut short by the document's end, and
has enough word pairs of items, is embedded by a random walk: each step outputs
the current word, and a hash of it decides whether to move on.  Sequences a few
edits apart soon walk in step again, so most of their outputs agree.  Sampling
a few steps gives a signature, and enough repetitions make a match of close
sequences nearly certain.  Over a long item the walks drift apart, so it is
looked up by pieces, of which at least one holds no more than its share of
the edits.  An exact alignment of the whole item then decides.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from cinelake.llm.text import hashes, map_texts, mixed, runs, utf8

# Share of an item's words that may be inserted, dropped or replaced.
EDIT_SHARE = 0.2
# Shorter items can't be told from ordinary phrases inside a line, so only a whole line or text can equal them.
LEAST_WORDS = 8
# Outputs that make up a signature, and the share of outputs that differ after the allowed edits.
SAMPLED = 5
DIFFERING = 0.4
RECALL = 0.95
# Signatures taken from one random walk.
PER_WALK = 4
# Items whose sizes fall into the same steps share their windows.
SIZE_STEP = 4
# Words of a piece; items less than twice as long are not cut.
PIECE_WORDS = 20
# Text of the items that is broadcast at once; more items take more passes over the documents.  The index takes up to
# 25 times as much memory in each worker.
ITEM_BYTES = 6_000_000

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
# Texts in these characters have no spaces, so each is a word: U+3040 to U+9FFF, and Thai and Lao.
_IDEOGRAPHS = 0x3040, 0x9FFF
_THAI_LAO = 0x0E00, 0x0EFF
# Their punctuation and the full-width forms: U+3000 to U+303F and U+FF00 to U+FFEF.
_SIGNS = ((0x3000, 0x303F), (0xFF00, 0xFFEF))
_PAD = np.uint64(0x5851F42D4C957F2D)
_FILTER_BITS = 22


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of letters and digits, and single characters of scripts without spaces."""
    letters = _WORD[data]
    at = np.flatnonzero((data[:-2] & 0xF0) == 0xE0) if len(data) > 2 else np.empty(0, np.int64)  # characters of three bytes
    if not len(at):
        return runs(letters, offsets)
    point = (data[at].astype(np.int32) & 15) << 12 | (data[at + 1].astype(np.int32) & 63) << 6 | data[at + 2] & 63
    between = lambda bounds: (point >= bounds[0]) & (point <= bounds[1])
    signs = at[between(_SIGNS[0]) | between(_SIGNS[1])]
    for k in range(3):
        letters[signs + k] = False
    single = at[between(_IDEOGRAPHS) | between(_THAI_LAO)]
    return runs(letters, np.unique(np.concatenate([offsets, single, single + 3])))


def _pairs(words: np.ndarray) -> np.ndarray:
    """A place in the filter for each two words in a row."""
    return mixed(words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(64 - _FILTER_BITS)


def repetitions(recall: float = RECALL) -> int:
    """Signatures needed for one to match with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (1 - DIFFERING) ** SAMPLED))


def signatures(words: np.ndarray, at: np.ndarray, size: int, repeats: int, held: np.ndarray | int) -> np.ndarray:
    """Signatures [window, repetition] of the windows of ``size`` words that begin at ``at``.

    Of each window, the first ``held`` words are its text's, and padding follows.
    """
    steps = 3 * size
    out = np.zeros((repeats, len(at)), np.uint64)
    for walk in range(-(-repeats // PER_WALK)):
        rng = np.random.default_rng([size, walk])
        own = range(walk * PER_WALK, min((walk + 1) * PER_WALK, repeats))
        sampled = {r: set(rng.choice(2 * size, SAMPLED, replace=False).tolist()) for r in own}
        moves = rng.integers(1, 1 << 63, steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        last = max(max(s) for s in sampled.values())
        position = np.zeros(len(at), np.int64)
        for step in range(last + 1):
            word = np.where(position < held, words[np.minimum(at + position, len(words) - 1)], _PAD)
            for r in own:
                if step in sampled[r]:
                    out[r] = mixed(out[r] + word * np.uint64(2 * r + 1))
            position += ((word * moves[step]) >> np.uint64(63)).astype(np.int64)
    return out.T


def alignment(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits that turn ``item`` into a part of ``words``, and that part's start and end."""
    cost = np.zeros(len(words) + 1, np.int64)
    begin = np.arange(len(words) + 1)
    position = np.arange(len(words) + 1)
    for i, word in enumerate(item, 1):
        replaced = np.concatenate([[i], cost[:-1] + (words != word)])
        dropped = cost + 1
        use = replaced <= dropped
        new = np.where(use, replaced, dropped)
        source = np.where(use, np.concatenate([[0], begin[:-1]]), begin)
        # An inserted word costs one step to the right: the best start of such a run is a running minimum.
        level = (new - position) * (len(words) + 1) + (len(words) - position)
        best = np.minimum.accumulate(level)
        came = len(words) - best % (len(words) + 1)
        cost, begin = new[came] + position - came, source[came]
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


def _sequences(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each place on."""
    out = np.full(len(at), size, np.uint64)
    for k in range(size):
        out = mixed(out * np.uint64(3) + words[at + k])
    return out


class ItemIndex:
    """Signatures and words of a bounded set of benchmark items."""

    def __init__(self, ids: list, texts: list[str | None], edit_share: float = EDIT_SHARE, recall: float = RECALL):
        self.repeats = repetitions(recall)
        self.edit_share = edit_share
        self.ids, self.items = [], []
        data, offsets = utf8(pa.array([t or "" for t in texts], pa.large_string()))
        starts, ends = split_words(data, offsets)
        hashed = hashes(data, starts, ends)
        first = np.searchsorted(starts, offsets)
        self.short: dict[int, dict[int, list[int]]] = {}  # by number of words and their hash: short items
        for k, id_ in enumerate(ids):
            size = int(first[k + 1] - first[k])
            if size:
                if size < LEAST_WORDS:
                    mark = int(_sequences(hashed, first[k:k + 1], size)[0])
                    self.short.setdefault(size, {}).setdefault(mark, []).append(len(self.items))
                self.ids.append(id_)
                self.items.append(hashed[first[k]:first[k + 1]])
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        # By size of the windows: sorted signatures, and for each its item and where in the item it begins.
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        members: dict[int, list[tuple[int, int, int]]] = {}  # by size: item, begin and length of what is looked up
        for k, item in enumerate(self.items):
            if len(item) < LEAST_WORDS:
                continue
            self.known[_pairs(item)] = True
            if len(item) >= 2 * PIECE_WORDS:
                begins = {*range(0, len(item) - PIECE_WORDS, PIECE_WORDS), len(item) - PIECE_WORDS}
                members.setdefault(PIECE_WORDS, []).extend((k, begin, PIECE_WORDS) for begin in begins)
                continue
            # A text may lack an item's first words, so a match can begin at any of the next.
            size = max(len(item) // SIZE_STEP * SIZE_STEP, LEAST_WORDS)
            members.setdefault(size, []).extend((k, n, len(item) - n) for n in range(int(edit_share * len(item)) + 1))
        first = np.cumsum([0, *map(len, self.items)])
        for size, own in members.items():
            item, begin, length = np.array(own, np.int64).T
            marks = signatures(np.concatenate(self.items), first[item] + begin, size, self.repeats, np.minimum(length, size)).ravel()
            order = np.argsort(marks, kind="stable")
            source = order // self.repeats
            self.by_size[size] = marks[order], item[source].astype(np.int32), begin[source].astype(np.int32)

    def leaks(self, texts: pa.Array) -> list[list[tuple[int, int, int, int]]]:
        """(item, start, end, edits) of the items found in each text; places in code points."""
        out: list[list[tuple[int, int, int, int]]] = [[] for _ in range(len(texts))]
        data, offsets = utf8(texts)
        starts, ends = split_words(data, offsets)
        if not len(starts) or not self.items:
            return out
        words = hashes(data, starts, ends)
        first = np.searchsorted(starts, offsets)
        left = np.repeat(first[1:], np.diff(first)) - np.arange(len(starts))  # words to the text's end
        known = np.concatenate([[0], np.cumsum(self.known[_pairs(words)], dtype=np.int32)])
        pairs: set[tuple[int, int, int]] = set()
        for size, (marks, owner, begins) in self.by_size.items():
            # Each edit breaks two word pairs at most, so a match keeps the others.
            least = size - 1 - 2 * int(self.edit_share * (size + SIZE_STEP))
            inner = known[size - 1:] - known[:max(len(known) - size + 1, 0)]
            at = np.flatnonzero((inner >= least) & (left[:len(inner)] >= size))
            # An item with dropped words may end its text before the window is full.  A dropped word
            # breaks one pair and takes one away, so the same number is kept.
            short = np.arange(max(size - int(self.edit_share * size), 1), size)
            last = (first[1:, None] - short)[np.diff(first)[:, None] >= short]
            last = last[known[last + left[last] - 1] - known[last] >= least]
            at = np.concatenate([at, last])
            made = signatures(words, at, size, self.repeats, np.minimum(left[at], size))
            low = np.searchsorted(marks, made)
            hit = marks[np.minimum(low, len(marks) - 1)] == made
            for window, r in zip(*np.nonzero(hit)):
                k = low[window, r]
                while k < len(marks) and marks[k] == made[window, r]:
                    pairs.add((int(owner[k]), int(at[window]), int(begins[k])))
                    k += 1
        whole = self.whole_lines(data, starts, words, first) if self.short else []
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]) if pairs or whole else None
        covered: dict[int, int] = {}  # by item: up to where its last match reaches
        for k, at, begins_at in sorted(pairs):
            if at < covered.get(k, 0):
                continue
            item = self.items[k]
            slack = int(self.edit_share * len(item))
            doc = int(np.searchsorted(first, at, side="right")) - 1
            whole_at = at - begins_at  # where the item begins if nothing before the match was dropped or added
            lo, hi = max(first[doc], whole_at - slack, covered.get(k, 0)), min(first[doc + 1], whole_at + len(item) + slack)
            if np.count_nonzero(np.isin(item, words[lo:hi])) < len(item) - slack:
                continue  # each of the item's words that is missing here is an edit
            edits, begin, end = alignment(item, words[lo:hi])
            if 0 < edits <= slack:
                # The stretch may have cut the match off, by no more words than there are edits.
                lo, hi = max(first[doc], lo + begin - edits, covered.get(k, 0)), min(first[doc + 1], lo + end + edits)
                edits, begin, end = alignment(item, words[lo:hi])
            if edits <= slack:
                covered[k] = lo + end
                base = points[offsets[doc]]
                out[doc].append((k, int(points[starts[lo + begin]] - base), int(points[ends[lo + end - 1]] - base), edits))
        for k, begin, end in whole:
            doc = int(np.searchsorted(first, begin, side="right")) - 1
            base = points[offsets[doc]]
            out[doc].append((k, int(points[starts[begin]] - base), int(points[ends[end - 1]] - base), 0))
        return [sorted(found, key=lambda m: (m[1], m[0])) for found in out]

    def whole_lines(self, data: np.ndarray, starts: np.ndarray, words: np.ndarray,
                    first: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, first word, end) of the short items that a whole line or text equals."""
        lines = np.searchsorted(starts, np.flatnonzero((data == 10) | (data == 13)))
        lines = np.unique(np.concatenate([first, lines]))
        begin, end = (np.concatenate([lines[a], first[a]]) for a in (slice(None, -1), slice(1, None)))
        found = set()
        for size, items in self.short.items():
            at = begin[end - begin == size]
            marks = _sequences(words, at, size)
            for i in np.flatnonzero(np.isin(marks, np.fromiter(items, np.uint64))):
                found.update((k, int(at[i]), int(at[i]) + size) for k in items[int(marks[i])])
        return sorted(found)


def find_leaks(docs: DataFrame, items: DataFrame, item_key: str = "item_id", text: str = "text",
               keep: Sequence[str] | None = None, edit_share: float = EDIT_SHARE,
               recall: float = RECALL) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items in each text, with start, end (code points) and word edits.

    Case and punctuation don't count.  A null or empty text, or one without
    an item, has an empty array.  Items with fewer than ``LEAST_WORDS`` words are
    found where a whole line or text equals them, and those without a word
    never.  Equal items are all reported.
    Items are broadcast in parts of about ``ITEM_BYTES`` of text, each with a
    pass over ``docs``.  An input column of the name ``leaks`` is replaced;
    ``keep`` names the input columns to return, all by default.
    """
    leak = StructType([StructField("item_id", items.schema[item_key].dataType), StructField("start", IntegerType()),
                       StructField("end", IntegerType()), StructField("edits", IntegerType())])
    kind = pa.list_(to_arrow_type(leak))
    items = items.select(F.col(item_key).alias("_id"), F.col(text).cast("string").alias("_text"))
    parts = -(-(items.agg(F.sum(F.octet_length("_text"))).first()[0] or 0) // ITEM_BYTES) or 1
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != "leaks"]
    names = [f"_leaks_{part}" for part in range(parts)]
    for part, name in enumerate(names):
        rows = items.where(F.pmod(F.xxhash64("_id", "_text"), F.lit(parts)) == part).orderBy("_id", "_text").collect()
        index = ItemIndex([r["_id"] for r in rows], [r["_text"] for r in rows], edit_share, recall)
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def find(texts: pa.Array, shared=shared) -> list[pa.Array]:
            ids = shared.value.ids
            return [pa.array([[{"item_id": ids[k], "start": s, "end": e, "edits": n} for k, s, e, n in found]
                              for found in shared.value.leaks(texts)], kind)]

        docs = map_texts(docs, text, StructType([StructField(name, ArrayType(leak))]), find,
                         [*kept, *names[:part], *([text] if part < parts - 1 else [])])
    return docs.select(*[F.col(f"`{c}`") for c in kept], F.concat(*names).alias("leaks"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a document holds a benchmark item."""
    found = find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                       spark.read.parquet(f"{folder}/benchmark.parquet"), keep=["doc_id"])
    return found.select("doc_id", F.inline("leaks"))
