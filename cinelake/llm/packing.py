"""Tokenise documents and pack them into sequences of a fixed length, with few gaps.

Packing is hierarchical.  Each task tokenises its documents and packs the
pieces best-fit.  Nearly all sequences end up full and are final.  Each task
passes on its emptiest ones, which are then packed as whole items, some tasks'
together, round after round, until one group is left.  The pieces' lengths
are all that a group holds, and it holds a bounded number of sequences.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from cinelake.llm.text import hashes, slices, utf8, words
from cinelake.session import cut_lineage

CAPACITY = 4096
END_ID = 1
# Groups whose underfull sequences are packed together in one round.
FANOUT = 16
# Bytes of text tokenised at once; the more there are, the fewer distinct words each holds for its length.
TEXT_BYTES = 3 << 20
# Distinct words whose ids a worker remembers (about 30 MB); past these it starts afresh.
CACHED_WORDS = 800_000
# Words that the tokenizer takes at once; what it returns for each is far larger than the word's ids.
WORDS_AT_ONCE = 2_000
# Words of small Latin letters (a-z, U+00DF to U+00FF without the division sign) in UTF-8, and signs that follow words.
PLAIN = re.compile(b"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
SIGNS = b".,;:!?)"

PLACES = [StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType()),
          StructField("ids_crc32", LongType()), StructField("sequence_id", LongType()),
          StructField("offset", LongType()), StructField("_group", LongType()), StructField("_open", BooleanType())]


class WordTokenizer:
    """Ids of texts for tokenizers that never join characters across ASCII white space.

    Such a text's ids are those of its words in a row, so each distinct word
    is tokenised once.  Its ids are remembered in flat arrays under the word's
    hash, which take a fraction of the memory of a dictionary.  What the
    tokenizer does with signs after a word, and with words of small Latin
    letters, is tried once; if it allows, a word and its signs are known
    apart, and plain words skip the steps that wouldn't change them.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.plain = Tokenizer.from_file(file), Tokenizer.from_file(file)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.forget()
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        capitals, small = (ids(" ".join(map(chr, range(a, a + 26)))) for a in (ord("A"), ord("a")))
        self.fold = bytes.lower if capitals == small else bytes  # words that differ in A-Z alone then share an entry
        letters = "".join(map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)]))
        tried = ["a", "word", "straße", "tokenization", *(letters[i:i + 3] for i in range(len(letters)))]
        self.has_plain = all(self.plain.encode(w, add_special_tokens=False).ids == ids(w) for w in tried)
        self.signs = SIGNS if all(ids(w + s) == ids(w) + ids(s) for w in tried for s in (".", ",", "?!", ");", "...")) else b""

    def forget(self) -> None:
        """Start without any known word."""
        self.known = np.empty(0, np.uint64)  # hashes in order
        self.begin, self.size = np.empty(0, np.int64), np.empty(0, np.int32)  # where each one's ids are
        self.ids = np.empty(0, "<u4")

    def remember(self, hashed: np.ndarray, size: np.ndarray, ids: np.ndarray) -> None:
        """Add words by their hashes; ``ids`` holds those of all of them in a row."""
        known = np.concatenate([self.known, hashed])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(size) - size])[order]
        self.size = np.concatenate([self.size, size.astype(np.int32)])[order]
        self.ids = np.concatenate([self.ids, ids])

    def is_new(self, hashed: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.ones(len(hashed), bool)
        return self.known[np.minimum(np.searchsorted(self.known, hashed), len(self.known) - 1)] != hashed

    def recall(self, hashed: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the known words ``hashed[which]`` in a row, and how many each has."""
        at = np.searchsorted(self.known, hashed)
        size = self.size[at].astype(np.int64)[which]
        before = np.cumsum(size) - size
        return self.ids[np.repeat(self.begin[at][which] - before, size) + np.arange(size.sum())], size

    def tokenize(self, new: Iterable[bytes]) -> None:
        """Remember the ids of words, except those known already."""
        new = list(new)
        ends = np.cumsum([len(w) for w in new], dtype=np.int64)
        starts = np.concatenate([[0], ends])[:-1]
        hashed = hashes(np.frombuffer(b"".join(new), np.uint8), starts, ends, False)
        plain, other = [], []
        for i in np.flatnonzero(self.is_new(hashed)).tolist():
            (plain if self.has_plain and PLAIN.fullmatch(new[i]) else other).append(i)
        size, ids = [], array("I")
        for tokenizer, some in ((self.plain, plain), (self.tokenizer, other)):
            for at in range(0, len(some), WORDS_AT_ONCE):
                part = [new[i].decode() for i in some[at:at + WORDS_AT_ONCE]]
                for found in tokenizer.encode_batch_fast(part, add_special_tokens=False):
                    own = found.ids
                    size.append(len(own))
                    ids.extend(own)
        self.remember(hashed[plain + other], np.array(size, np.int64), np.array(ids, "<u4"))

    def learn(self, hashed: np.ndarray, new: list[bytes]) -> None:
        """Remember the ids of new words, whose hashes are given."""
        # Signs are only cut from a plain word, so that what is left can't join them in another way.
        ends = [(i, stem, w[len(stem):]) for i, w in enumerate(new)
                if (stem := w.rstrip(self.signs)) != w and PLAIN.fullmatch(stem)]
        cut = [i for i, _, _ in ends]
        whole = set(new).difference([new[i] for i in cut])
        self.tokenize(whole.union([stem for _, stem, _ in ends], [sign for _, _, sign in ends]))
        if not ends:
            return
        parts = [part for _, *both in ends for part in both]
        stops = np.cumsum([len(p) for p in parts], dtype=np.int64)
        pieces = hashes(np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], stops])[:-1], stops, False)
        ids, size = self.recall(pieces, np.arange(len(pieces)))
        self.remember(hashed[cut], size.reshape(-1, 2).sum(axis=1), ids)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers; no text may be null."""
        data, offsets = utf8(texts)
        starts, ends, first = words(data, offsets)
        hashed, at, which = np.unique(hashes(data, starts, ends, self.fold == bytes.lower), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self.forget()
        new = self.is_new(hashed)
        if new.any():
            spans = zip(starts[at[new]].tolist(), ends[at[new]].tolist())
            self.learn(hashed[new], [self.fold(data[a:b].tobytes()) for a, b in spans])
        ids, size = self.recall(hashed, which)
        bounds = (np.concatenate([[0], np.cumsum(size)])[first] * 4).tolist()
        ids = ids.tobytes()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]


@cache
def _tokenizer(file: str) -> WordTokenizer:
    return WordTokenizer(file)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin that still has room."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    count = 0
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_ = capacity, count
            count += 1
        bins[i], offsets[i] = bin_, capacity - room
        left = room - length
        if left:
            by_room[left].append(bin_)
            rooms |= 1 << left
    return bins, offsets


def still_open(loads: np.ndarray, capacity: int) -> np.ndarray:
    """Which bins another group could help to fill: those at most half full, and the emptiest others.

    Best-fit leaves at most one bin that is half full or less, and two
    fuller ones never fit together.  A round therefore brings each bin at
    most ``FANOUT - 1`` others to place, and as many partners are enough.
    """
    keep = loads <= capacity // 2
    emptiest = np.argsort(loads, kind="stable")[:FANOUT]
    keep[emptiest] |= loads[emptiest] < capacity
    return keep


def tokenize_and_pack(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                      capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    A document is its token ids and then ``end_id``; null counts as empty.
    Only a document longer than ``capacity`` is cut, and only its last piece
    may be shorter.  Columns: ``key``, piece (from 0), start (ids of the
    document before it), length, ids_crc32, sequence_id and offset.  The
    tokenizer must split at ASCII white space, and its file must be found
    under the same path on every machine.  Other columns are left out;
    repeated keys are packed as separate documents.
    """
    source = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))
    schema = StructType([source.schema["_key"], *PLACES])
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId()
        keys, parts = [], []
        encode = _tokenizer(tokenizer_file).encode
        row = 0
        for batch in batches:
            for part in slices(batch, "_text", TEXT_BYTES):
                keys.append(part.column(0))
                for ids in encode(part.column(1)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        parts.append((row, piece, at // 4, len(own) // 4, zlib.crc32(own)))
                    row += 1
        if not parts:
            return
        doc, piece, start, length, crc = np.array(parts, np.int64).T
        bins, offsets = best_fit(length, capacity)
        is_open = still_open(np.bincount(bins, length).astype(np.int64), capacity)[bins]
        all_keys = pa.concat_arrays(keys).take(pa.array(doc))
        yield pa.RecordBatch.from_arrays(
            [all_keys, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc),
             pa.array((group << 32) + bins), pa.array(offsets), pa.array(np.full(len(doc), group)),
             pa.array(is_open)], names=schema.names)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        """Pack whole sequences as items; a merged sequence takes the first one's id."""
        loads = rows.groupby("sequence_id")["length"].sum().sort_index()
        bins, offsets = best_fit(loads.to_numpy(), capacity)
        ids = loads.index.to_numpy()
        first = np.full(bins.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, bins, ids)
        at = np.searchsorted(ids, rows["sequence_id"])
        is_open = still_open(np.bincount(bins, loads).astype(np.int64), capacity)
        return rows.assign(sequence_id=first[bins[at]], offset=rows["offset"] + offsets[at], _open=is_open[bins[at]])

    packed = cut_lineage(source.mapInArrow(pack, schema))
    groups = (packed.agg(F.max("_group")).first()[0] or 0) + 1
    done = []
    while groups > 1:
        done.append(packed.where(~F.col("_open")))
        groups = -(-groups // FANOUT)
        packed = cut_lineage(packed.where("_open").withColumn("_group", F.floor(F.col("_group") / FANOUT))
                             .groupBy("_group").applyInPandas(merge, schema))
    for part in done:
        packed = packed.unionByName(part)
    return packed.select(F.col("_key").alias(key), *[f.name for f in PLACES[:-2]])


def pack_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents in sequences of 4,096 tokens, by default of the word tokenizer in ``$TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return tokenize_and_pack(docs, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
