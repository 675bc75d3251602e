"""Greedy word-piece token counts, without building the pieces.

A vocabulary becomes an automaton that reads a word byte by byte.  Where the
longest match ends, failure links lead to the state of what is left, and the
number of tokens completed on the way is stored with the transition.  A word
thus costs one table step per byte, however its pieces overlap.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from cinelake.llm.text import map_texts, utf8, words

# Marks the beginning of a word in the vocabulary.
WORD_START = "▁"
COUNTS = StructType([StructField("n_tokens", LongType())])


class LongestMatch:
    """Counts greedy longest-match pieces of words over a vocabulary.

    Every single byte counts as a piece too, so any word can be split.
    """

    def __init__(self, pieces: Iterable[bytes], prefix: bytes = b""):
        """``prefix`` is put before each word, as the vocabulary's mark of a word's beginning."""
        children: list[dict[int, int]] = [{}]
        token = [False]
        for piece in [*(bytes([b]) for b in range(256)), *pieces]:
            at = 0
            for byte in piece:
                if byte not in children[at]:
                    children[at][byte] = len(children)
                    children.append({})
                    token.append(False)
                at = children[at][byte]
            token[at] = bool(piece)
        order = [0]
        for node in order:
            order.extend(children[node].values())

        # fail: the state that is left once `done` tokens of the node's string are complete.
        fail, done = [0] * len(children), [0] * len(children)
        for node in order:
            for byte, child in children[node].items():
                if token[child]:
                    done[child] = 1
                    continue
                back, popped = fail[node], done[node]
                while byte not in children[back]:
                    back, popped = fail[back], popped + done[back]
                fail[child], done[child] = children[back][byte], popped

        # A node without children is a token, so reaching it is to be at the root with one more token.
        inner = [node for node in order if children[node] or node == 0]
        row = {node: i for i, node in enumerate(inner)}
        self.step = np.zeros((len(inner), 256), np.uint32)
        self.rest = np.zeros(len(inner), np.int64)
        for i, node in enumerate(inner):
            if node:
                back = fail[node]
                while back not in row:  # a leaf: its token is complete as well
                    done[node] += done[back]
                    back = fail[back]
                if int((self.step[row[back]] & np.uint32(255)).max()) + done[node] > 255:
                    raise ValueError("a piece of the vocabulary is made of more than 255 others")
                self.step[i] = self.step[row[back]] + np.uint32(done[node])
                self.rest[i] = done[node] + self.rest[row[back]]
            for byte, child in children[node].items():
                self.step[i, byte] = row[child] << 8 if child in row else 1
        self.step = self.step.ravel()
        self.first, self.before = 0, 0
        for byte in prefix:
            value = int(self.step[self.first * 256 + byte])
            self.first, self.before = value >> 8, self.before + (value & 255)

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word ``data[start:end]``; all words advance together, longest first."""
        length = ends - starts
        order = np.argsort(-length, kind="stable")
        active = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")
        at = starts[order]
        state = np.full(len(at), self.first, np.int64)
        pieces = np.full(len(at), self.before, np.int64)
        for k, n in enumerate(active):
            value = self.step[(state[:n] << 8) + data[at[:n] + k]]
            pieces[:n] += value & np.uint32(255)
            state[:n] = value >> np.uint32(8)
        out = np.empty(len(at), np.int64)
        out[order] = pieces + self.rest[state]
        return out


def read_pieces(model_file: str) -> list[bytes]:
    """The ordinary pieces of a SentencePiece vocabulary file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [model.id_to_piece(i).encode() for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]


def count_tokens(docs: DataFrame, matcher: LongestMatch, text: str = "text",
                 keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``: pieces of the text's words, 0 if it is null or has none.

    Words are what white space separates.  The automaton is broadcast; its
    size depends on the vocabulary alone.  An input column of the name
    ``n_tokens`` is replaced; ``keep`` names the input columns to return, all
    by default.
    """
    shared = docs.sparkSession.sparkContext.broadcast(matcher)

    def count(texts: pa.Array) -> list[pa.Array]:
        data, offsets = utf8(texts)
        starts, ends, first = words(data, offsets)
        total = np.concatenate([[0], np.cumsum(shared.value.count(data, starts, ends))])
        return [pa.array(total[first[1:]] - total[first[:-1]])]

    return map_texts(docs, text, COUNTS, count, keep)


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents, by default with the 32,000-piece vocabulary in ``$TOKENIZER_DIR``."""
    model_file = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    matcher = LongestMatch(read_pieces(model_file), WORD_START.encode())
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, matcher, keep=["doc_id"])
