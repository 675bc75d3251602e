"""Exact n-gram Jaccard join: link texts that share most of their word n-grams.

Each text is a set of n-gram hashes in one global order, frequent ones last.
Two sets that are similar enough have one of their first members in common.
So these members make groups, each around its smallest id, and only sets of
one group are compared:

1. by outlines, which count a set's members in a few bins and so bound what
   two sets can share;
2. in a prefix tree of whole sets, for the few that outlines leave together.
   A probe walks down the tree, carries the overlap along shared paths and
   leaves a subtree as soon as what is left can't reach the threshold.

Equal sets are one from the start, and within a group only links between sets
that aren't connected yet are looked for.  So neither copies nor near copies
are ever expanded into all pairs.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from cinelake.functions.components import connected_components
from cinelake.llm.packed import packed, parts_of, unpacked
from cinelake.llm.text import hashes, map_texts, slices, utf8, word_ngrams, words
from cinelake.session import cut_lineage

WORDS = 5
PERCENT = 75

# Counters for the n-grams' frequency; the table's size is fixed, however large the corpus.
COUNTERS = 1 << 20
# A task reports a counter that is so many times fuller than its average, and holds so many n-grams.
STANDS_OUT = 4
LEAST_REPORTED = 16
# The high bits of an ordered n-gram hold its frequency class.
CLASS_BITS = 6
# First members of the sets that one task groups.
BLOCK_NGRAMS = 500_000
# Numbers (n-grams or outlines) of the sets that one task compares.
GROUP_NUMBERS = 2_000_000
# An outline has two to the power of this many bins at least.
LEAST_BITS = 5
# Tree nodes hold at most so many n-grams, so that a hopeless path ends soon.
SEGMENT = 64
# Sets of a group that are compared with all others before its largest component is set apart.
FULL_PROBES = 8
# Ids up to this number (16 MB) are broadcast to pick rows; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000

REQUESTS = "_part bigint, _block bigint, grams binary, low binary, more binary"
LINKS = "src bigint, dst bigint"


def ngram_sets(texts: pa.Array, n: int, classes: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ordered n-grams of all texts in a row, and where each text's begin."""
    data, offsets = utf8(texts)
    starts, ends, first = words(data, offsets)
    grams, begin = word_ngrams(hashes(data, starts, ends), first, n)
    if classes is not None:
        rank = classes[grams >> np.uint64(64 - COUNTERS.bit_length() + 1)].astype(np.uint64)
        grams = (rank << np.uint64(64 - CLASS_BITS)) | (grams >> np.uint64(CLASS_BITS))
    text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(begin)))


def frequency_classes(docs: DataFrame, text: str = "text", n: int = WORDS) -> np.ndarray:
    """The frequency class of each counter: 0 for ordinary n-grams, more for frequent ones.

    Tasks report only the few counters that stand out, so at most
    ``COUNTERS`` numbers reach the driver.  The classes order the join and
    never change its result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch, "_text"):
                grams, _ = ngram_sets(part.column(0), n, None)
                table += np.bincount((grams >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64),
                                     minlength=COUNTERS)
        at = np.flatnonzero(table >= max(LEAST_REPORTED, STANDS_OUT * table.mean()))
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(table[at])], names=["at", "n"])

    rows = (docs.select(F.col(text).cast("string").alias("_text")).mapInArrow(count, "at int, n bigint")
            .groupBy("at").agg(F.sum("n").alias("n")).toPandas())
    classes = np.zeros(COUNTERS, np.uint8)
    classes[rows["at"].to_numpy(int)] = np.minimum(np.log2(rows["n"].to_numpy(float) + 1), (1 << CLASS_BITS) - 1)
    return classes


def reaches(overlap: int, a: int, b: int, percent: int) -> bool:
    """Whether sets of sizes ``a`` and ``b`` with this overlap are similar enough."""
    return 100 * overlap >= percent * (a + b - overlap)


def first_members(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many first members a set has to show: any similar set has one of them among its own."""
    return size - -(-size * percent // 100) + 1


def first_of_smaller(size: np.ndarray, percent: int) -> np.ndarray:
    """How many suffice for the smaller set of a pair, which has to share more of its members."""
    return size - -(-2 * size * percent // (100 + percent)) + 1


class Node(NamedTuple):
    """A path that some sets share: its n-grams, the shortest and longest of the sets, and the rank after the last of them."""

    grams: np.ndarray
    shortest: int
    longest: int
    stop: int
    starts: list[int]  # first rank below each child; sets of lower rank end here
    children: list[Node]


class PrefixTree:
    """Ordered sets that share the path of their common beginning.

    A probe is led only to sets that have one of their first members in
    common with it, at places that leave enough members to share.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.order = order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        self.root = Node(np.empty(0, np.uint64), 0, 0, len(sets), [], [])
        work = [(self.root, 0, 0)]
        while work:
            parent, lo, depth = work.pop()
            while lo < parent.stop:
                first = sets[order[lo]]
                if len(first) == depth:
                    lo += 1
                    continue
                hi = lo + 1
                while hi < parent.stop and sets[order[hi]][depth] == first[depth]:
                    hi += 1
                last = sets[order[hi - 1]]
                limit = min(len(first), len(last), depth + SEGMENT)
                differ = np.flatnonzero(first[depth:limit] != last[depth:limit])
                end = depth + int(differ[0]) if len(differ) else limit
                sizes = [len(sets[m]) for m in order[lo:hi]]
                node = Node(first[depth:end], min(sizes), max(sizes), hi, [], [])
                parent.starts.append(lo)
                parent.children.append(node)
                work.append((node, lo, end))
                lo = hi
        self.size = np.array([len(sets[m]) for m in order])
        lead = first_members(self.size, percent)
        rank = np.repeat(np.arange(len(sets)), lead)
        left = self.size[rank] - np.arange(len(rank)) + np.repeat(np.cumsum(lead) - lead, lead)
        grams = np.concatenate([sets[m][:n] for m, n in zip(order, lead.tolist())])
        by_gram = np.argsort(grams, kind="stable")
        self.grams, self.rank, self.left = grams[by_gram], rank[by_gram], left[by_gram]

    def candidates(self, probe: np.ndarray) -> list[int]:
        """Ranks of the sets that a first member doesn't rule out: from it on, both have enough members left."""
        size = len(probe)
        lead = probe[:first_members(size, self.percent)]
        begin = np.searchsorted(self.grams, lead)
        count = np.searchsorted(self.grams, lead, side="right") - begin
        at = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        left = np.minimum(self.left[at], np.repeat(size - np.arange(len(lead)), count))
        rank = self.rank[at]
        return np.unique(rank[(100 + self.percent) * left >= self.percent * (size + self.size[rank])]).tolist()

    def similar(self, probe: np.ndarray, skip: Callable[[int], bool]) -> Iterator[int]:
        """Members similar to ``probe``; sets for which ``skip`` is true are passed over."""
        size, percent = len(probe), self.percent
        ranks = self.candidates(probe)
        work = [(self.root, 0, 0, 0, len(ranks))]
        while work:
            node, overlap, depth, lo, hi = work.pop()
            while lo < hi:
                below = bisect_right(node.starts, ranks[lo]) - 1
                if below < 0:
                    member = self.order[ranks[lo]]
                    if reaches(overlap, size, depth, percent) and not skip(member):
                        yield member
                    lo += 1
                    continue
                child = node.children[below]
                segment = child.grams
                at = np.searchsorted(probe, segment)
                shared = overlap + int(np.count_nonzero(probe[np.minimum(at, size - 1)] == segment))
                end = depth + len(segment)
                ahead = size - int(np.searchsorted(probe, segment[-1], side="right"))
                next_ = bisect_left(ranks, child.stop, lo, hi)
                # At best, all that is left of the shorter of both is shared.
                if reaches(shared + min(ahead, child.longest - end), size, max(child.shortest, end), percent):
                    work.append((child, shared, end, lo, next_))
                lo = next_


def tree_matches(sets: list[np.ndarray], targets: list[int], percent: int) -> Callable:
    """Matches of whole sets, by a prefix tree over the targets."""
    tree = PrefixTree([sets[i] for i in targets], percent)
    return lambda i, skip: tree.similar(sets[i], skip)


def outlines(grams: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each set's size and its members' counts in bins of one byte, and where each outline begins.

    The number of bins is a power of two and at least a quarter of the size,
    so that a bin holds few members.  Eight bins make a number.  If a bin
    had 255 members or more, all bins of the set are full.
    """
    size = np.diff(first)
    bits = np.maximum(np.ceil(np.log2(np.maximum(size, 1) / 4)).astype(np.int64), LEAST_BITS)
    begin = np.concatenate([[0], np.cumsum(8 + (1 << bits))])
    spread = grams * np.uint64(0xD6E8FEB86659FD93)
    bin_ = (spread >> np.repeat(64 - bits, size).astype(np.uint64)).astype(np.int64)
    count = np.bincount(np.repeat(begin[:-1] + 8, size) + bin_, minlength=begin[-1])
    for i in np.unique(np.searchsorted(begin, np.flatnonzero(count >= 255), side="right") - 1):
        count[begin[i] + 8:begin[i + 1]] = 255
    out = count.astype(np.uint8).view(np.int64)
    out[begin[:-1] // 8] = size
    return out, begin // 8


def outline_matches(sets: list[np.ndarray], targets: list[int], percent: int) -> Callable:
    """Sets that may be similar: at best, they share the smaller count of every bin.

    Neighbouring bins add up to one of an outline with half as many.  Similar
    sets differ by one halving at most.
    """
    size = np.array([int(x[0]) for x in sets])
    bins = [x[1:].view(np.uint8).astype(np.int16) for x in sets]
    half = lambda x: x.reshape(*x.shape[:-1], -1, 2).sum(axis=-1, dtype=np.int16)
    by_length: dict[int, list[int]] = {}
    for k, i in enumerate(targets):
        by_length.setdefault(len(bins[i]), []).append(k)
    tables = {n: (np.array(ks), np.array([bins[targets[k]] for k in ks])) for n, ks in by_length.items()}
    halves = {n: half(table) for n, (_, table) in tables.items()}

    def matches(i: int, skip: Callable[[int], bool]) -> Iterator[int]:
        n = len(bins[i])
        for m, table, own in ((n, tables, bins[i]), (n // 2, tables, half(bins[i])), (2 * n, halves, bins[i])):
            if m in tables:
                ks = tables[m][0]
                counts = table[m][1] if table is tables else table[m]
                other = size[np.array(targets)[ks]]
                shared = np.minimum(counts, own).sum(axis=1, dtype=np.int64)
                full = (tables[m][1][:, 0] == 255) | (bins[i][0] == 255)
                shared = np.where(full, np.minimum(other, size[i]), np.minimum(shared, np.minimum(other, size[i])))
                for k in ks[100 * shared >= percent * (other + size[i] - shared)].tolist():
                    if not skip(k):
                        yield k
    return matches


def link_group(ids: list[int], targets: list[int], probes: list[int], matches: Callable) -> Iterable[tuple[int, int]]:
    """Links that connect all sets of a group which matching pairs of a probe and a target connect.

    If all sets are both, the first few probes mostly connect nearly all of
    them.  Members of that one component needn't be compared with each
    other, so only the others go on.
    """
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    whole = targets == probes
    settled = None
    for count, i in enumerate(probes):
        if whole and count == FULL_PROBES:
            settled = Counter(map(find, targets)).most_common(1)[0][0]
        if settled is not None and find(i) == find(settled):
            continue
        for k in matches(i, lambda k: find(targets[k]) == find(i)):
            j = targets[k]
            if find(i) != find(j):
                root[find(j)] = find(i)
                yield ids[i], ids[j]


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """(key, n_shingles, component_id) of each row of ``docs``.

    Two texts are linked if ``100 * shared >= percent * united`` holds for
    their sets of distinct ``n``-word sequences, with A-Z read as a-z; fewer
    words count as one sequence.  ``component_id`` is the smallest key
    reachable over links.  A null text, or one without words, has no links.
    Keys must be whole numbers.  A row without a key belongs to the component
    of equal texts, or to none (null), and links nothing itself.  Different
    texts under one key may count as linked.  ``percent`` must be 50 or more,
    as sets are only compared with those of up to twice their size.
    """
    if percent < 50:
        raise ValueError("percent must be 50 or more")
    source = docs.select(F.col(key).cast("bigint").alias("_key"), F.col(text).cast("string").alias("_text"))
    classes = docs.sparkSession.sparkContext.broadcast(frequency_classes(source, "_text", n))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int, int]] = set()
        for batch in batches:
            for part in slices(batch, "_text"):
                grams, first = ngram_sets(part.column(1), n, classes.value)
                size = np.diff(first)
                prints = [np.diff(np.concatenate([[np.uint64(0)], np.cumsum(g)])[first]).view(np.int64) for g in
                          (grams * np.uint64(0x9E3779B97F4A7C15),
                           (grams ^ (grams >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93))]
                # Of equal sets, a task hands on the members of one alone.
                new = np.zeros(len(size), bool)
                for i, mark in enumerate(zip(size.tolist(), prints[0].tolist(), prints[1].tolist())):
                    if mark[0] and part.column(0)[i].is_valid and mark not in seen:
                        seen.add(mark)
                        new[i] = True
                # Similar sets share one of so many first members.
                lead = np.where(new, first_members(size, percent), 0)
                begin = np.concatenate([[0], np.cumsum(lead)])
                at = np.repeat(first[:-1] - begin[:-1], lead) + np.arange(begin[-1])
                drawn, at_outline = outlines(grams, first)
                width = np.diff(at_outline)
                drawn = drawn[np.repeat(new, width)]
                at_outline = np.concatenate([[0], np.cumsum(width * new)])
                listed = lambda offsets, x: pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(x))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(size), *map(pa.array, prints), listed(begin, grams[at].view(np.int64)),
                     listed(at_outline, drawn)],
                    names=["_key", "n_shingles", "_set_a", "_set_b", "_first", "_outline"])

    described = cut_lineage(source.mapInArrow(
        describe, "_key bigint, n_shingles bigint, _set_a bigint, _set_b bigint, _first array<bigint>, _outline array<bigint>"))
    same = ["n_shingles", "_set_a", "_set_b"]
    classes_of = cut_lineage(described.where("n_shingles > 0 AND _key IS NOT NULL").groupBy(*same).agg(
        F.min("_key").alias("_class")))
    distinct = described.where(F.size("_first") > 0)

    grouped = cut_lineage(_share_first(distinct, percent))
    near = connected_components(_join_groups(grouped, _pick(distinct.select("_key", F.col("_outline").alias("_set")), grouped),
                                             outline_matches, percent))
    near = cut_lineage(near.select(F.col("component").alias("_leader"), F.col("node").alias("_key")))

    def whole(texts: pa.Array) -> list[pa.Array]:
        grams, begin = ngram_sets(texts, n, classes.value)
        return [pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(grams.view(np.int64)))]

    sets = map_texts(_pick(source, near), "_text", StructType([StructField("_set", ArrayType(LongType()))]), whole,
                     keep=["_key"])
    links = _join_groups(near, sets, tree_matches, percent).unionByName(
        distinct.join(classes_of, same).where("_key != _class").select(F.col("_key").alias("src"), F.col("_class").alias("dst")))
    found = connected_components(links)
    return (described.select("_key", *same).join(classes_of, same, "left")
            .join(found, F.col("_class") == F.col("node"), "left")
            .select(F.col("_key").alias(key), "n_shingles", F.coalesce("component", "_class", "_key").alias("component_id")))


def small_keys(keys: DataFrame) -> DataFrame:
    """Written-out rows of single ids, marked for broadcast if there are few enough."""
    keys = cut_lineage(keys)
    return F.broadcast(keys) if keys.count() <= BROADCAST_IDS else keys


def _pick(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Rows whose _key is among ``members``."""
    return rows.join(small_keys(members.select("_key").distinct()), "_key", "left_semi")


def _share_first(distinct: DataFrame, percent: int) -> DataFrame:
    """(_leader, _key) for each set and each of its first members that may link it to another set.

    Another set must have the member too, and one of them so early that it
    can be the smaller set of a similar pair.  So pages of one template, each with enough
    words of its own, don't meet at all.

    The leader is the smallest key that has the member.  Blocks of sets ask
    for their members with the smallest key of their own, so even a member
    that very many sets share reaches its partition once for each block.
    """
    parts = int((distinct.agg(F.sum(F.size("_first"))).first()[0] or 0) // BLOCK_NGRAMS) + 1
    blocks = distinct.select("_key", "n_shingles", "_set_a", "_set_b", "_first", F.pmod("_set_a", F.lit(parts)).alias("_block")).repartition(
        "_block")

    def members(table: pa.Table) -> tuple[np.ndarray, ...]:
        """Distinct members in order, the keys that have them, where each member's keys begin, and whether one has it early."""
        table = table.combine_chunks().sort_by([(c, "ascending") for c in ("_set_a", "_set_b", "_key")])
        a, b = (np.asarray(table[c]) for c in ("_set_a", "_set_b"))
        new = np.ones(len(a), bool)  # several tasks may have handed on the same set
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        table = table.filter(pa.array(new)).combine_chunks()
        lists = table["_first"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        grams = np.asarray(lists.flatten()).view(np.uint64)
        grams = (grams << np.uint64(CLASS_BITS)) | (grams >> np.uint64(64 - CLASS_BITS))  # spreads over the partitions
        count = np.diff(np.asarray(lists.offsets))
        keys = np.repeat(np.asarray(table["_key"]), count)
        place = np.arange(len(keys)) - np.repeat(np.cumsum(count) - count, count)
        early = place < np.repeat(first_of_smaller(np.asarray(table["n_shingles"]), percent), count)
        order = np.lexsort((keys, grams))
        grams, keys = grams[order], keys[order]
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        return grams[first], keys, first, np.logical_or.reduceat(early[order], first)

    def ask(table: pa.Table) -> pa.Table:
        grams, keys, first, early = members(table)
        low, high = keys[first], keys[np.append(first[1:], len(keys)) - 1]
        at = np.searchsorted(parts_of(grams, parts), np.arange(parts + 1))
        cut = lambda x: pa.array([packed(x[a:b]) for a, b in zip(at, at[1:])], pa.binary())
        return pa.table([pa.array(range(parts), pa.int64()), pa.array([table["_block"][0].as_py()] * parts, pa.int64()),
                         cut(grams), cut(low), cut((high != low) + 2 * early)], names=["_part", "_block", "grams", "low", "more"])

    def answer(table: pa.Table) -> pa.Table:
        """Whether the member may link its sets, and the smallest key of all that have it."""
        rows = table.to_pylist()
        grams, low, more = (np.concatenate([unpacked(r[c]) for r in rows]) for c in ("grams", "low", "more"))
        found, where, count = np.unique(grams, return_inverse=True, return_counts=True)
        least = np.full(len(found), np.iinfo(np.int64).max)
        np.minimum.at(least, where, low.view(np.int64))
        early = np.zeros(len(found), bool)
        early[where[more >= 2]] = True
        shared = ((count > 1)[where] | (more % 2 > 0)) & early[where]
        at = np.concatenate([[0], np.cumsum([len(r["grams"]) // 8 for r in rows])])
        leaders = [packed(least[where[a:b]][shared[a:b]]) for a, b in zip(at, at[1:])]
        return pa.table([table["_part"], table["_block"], pa.array([np.packbits(shared[a:b]).tobytes() for a, b in zip(at, at[1:])]),
                         pa.array(leaders, pa.binary()), pa.array([b""] * len(rows), pa.binary())], names=table.column_names)

    def group(table: pa.Table, answers: pa.Table) -> pa.Table:
        grams, keys, first, _ = members(table)
        at = np.searchsorted(parts_of(grams, parts), np.arange(parts + 1))
        leader, shared = np.zeros(len(grams), np.int64), np.zeros(len(grams), bool)
        for row in answers.to_pylist():
            a, b = at[row["_part"]], at[row["_part"] + 1]
            shared[a:b] = np.unpackbits(np.frombuffer(row["grams"], np.uint8), count=b - a)
            leader[a:b][shared[a:b]] = unpacked(row["low"]).view(np.int64)
        count = np.diff(np.append(first, len(keys)))
        keep = np.repeat(shared, count)
        pairs = np.unique(np.stack([np.repeat(leader, count)[keep], keys[keep]]), axis=1)
        return pa.table([pa.array(pairs[0]), pa.array(pairs[1])], names=["_leader", "_key"])

    answers = blocks.groupBy("_block").applyInArrow(ask, REQUESTS).groupBy("_part").applyInArrow(answer, REQUESTS)
    return blocks.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(group, "_leader bigint, _key bigint").distinct()


def _join_groups(grouped: DataFrame, sets: DataFrame, matcher: Callable, percent: int) -> DataFrame:
    """Links within each group (_leader, _key), whose sets (_key, _set) are compared in bounded parts.

    A group that fits into one part is joined whole.  A larger one is split
    into blocks, and its leader's set is compared with each.  Only members
    not linked to the leader are then compared with all blocks.
    """
    sets = cut_lineage(sets)
    sized = grouped.join(sets.select("_key", F.size("_set").alias("_size")), "_key")
    blocks = sized.groupBy("_leader").agg(F.ceil(F.sum("_size") / GROUP_NUMBERS).alias("_blocks"), F.sum("_size").alias("_n"))
    blocks = cut_lineage(blocks)
    tasks = int((blocks.agg(F.sum("_n")).first()[0] or 0) // GROUP_NUMBERS) + 1
    placed = grouped.join(blocks, "_leader").withColumn("_block", F.pmod(F.xxhash64("_key"), F.col("_blocks")))
    columns = ["_leader", "_block", "_probes", "_key", "_target", "_probe"]

    def join(table: pa.Table) -> pa.Table:
        """Join the sets of equal (_leader, _block, _probes); a row is a target, a probe or both."""
        table = table.sort_by([(c, "ascending") for c in columns[:4]]).combine_chunks()
        codes = np.array([np.asarray(table[c]) for c in columns[:3]])
        bounds = np.flatnonzero(np.any(np.diff(codes, axis=1, prepend=codes[:, :1] - 1), axis=0))
        keys = np.asarray(table["_key"]).tolist()
        target, probe = (np.asarray(table[c].combine_chunks().cast(pa.uint8())) for c in ("_target", "_probe"))
        lists = table["_set"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        numbers, at = np.asarray(lists.flatten()).view(np.uint64), np.asarray(lists.offsets)
        at = at - at[0]
        links = []
        for lo, hi in zip(bounds, [*bounds[1:], len(keys)]):
            targets, probes = (np.flatnonzero(x[lo:hi]).tolist() for x in (target, probe))
            if targets and probes and hi > lo + 1:
                own = [numbers[at[i]:at[i + 1]] for i in range(lo, hi)]
                links += link_group(keys[lo:hi], targets, probes, matcher(own, targets, percent))
        src, dst = zip(*links) if links else ((), ())
        return pa.table([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    def run(rows: DataFrame) -> DataFrame:
        part = F.pmod(F.xxhash64("_leader", "_block", "_probes"), F.lit(tasks)).alias("_part")
        return cut_lineage(rows.join(sets, "_key").select(part, *columns, "_set").groupBy("_part").applyInArrow(join, LINKS))

    def role(rows: DataFrame, target: bool, probe: bool, probes="_probes", key="_key") -> DataFrame:
        number = F.lit(probes).cast("bigint") if isinstance(probes, int) else F.col(probes)
        return rows.select("_leader", "_block", number.alias("_probes"), F.col(key).alias("_key"),
                           F.lit(target).alias("_target"), F.lit(probe).alias("_probe"))

    small = role(placed.where("_blocks = 1"), True, True, probes=0)
    split = blocks.where("_blocks > 1")
    if split.isEmpty():
        return run(small)
    large = cut_lineage(placed.where("_blocks > 1 AND _key != _leader"))
    all_blocks = split.select("_leader", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)).alias("_block"))
    near = run(small.unionByName(role(all_blocks, False, True, probes=-1, key="_leader"))
               .unionByName(role(large, True, False, probes=-1)))
    linked = near.select(F.col("src").alias("_leader"), F.col("dst").alias("_key"))
    apart = cut_lineage(large.join(linked, ["_leader", "_key"], "left_anti").withColumnRenamed("_block", "_probes"))
    probes = role(apart.select("_leader", "_probes", "_key").join(all_blocks, "_leader"), False, True)
    facing = apart.select("_leader", "_probes").distinct()
    return near.unionByName(run(probes.unionByName(role(large.join(facing, "_leader"), True, False))))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
