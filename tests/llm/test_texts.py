"""Word splitting, hashing and token counting on small texts with odd rows."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from cinelake.llm import token_counts
from cinelake.llm.text import hashes, utf8, word_ngrams, words

TEXTS = ["The cat  sat\non\tthe mat", None, "", "   ", "é à ü", "one", "THE CAT", "a\x0bb\x0cc\rd", "x" * 5000, "the cat"]


def split(text):
    return re.findall("[^ \t-\r]+", text or "")


def arrays(texts=TEXTS):
    data, offsets = utf8(pa.array([t or "" for t in texts]))
    return data, offsets, *words(data, offsets)


def test_words_match_the_pattern():
    data, _, starts, ends, first = arrays()
    raw = data.tobytes()
    for i, text in enumerate(TEXTS):
        assert [raw[s:e].decode() for s, e in zip(starts[first[i]:first[i + 1]], ends[first[i]:first[i + 1]])] == split(text)


def test_hashes_depend_on_the_word_alone():
    data, _, starts, ends, first = arrays()
    found = hashes(data, starts, ends).tolist()
    flat = [w.encode().lower() for t in TEXTS for w in split(t)]
    assert len(set(zip(found, flat))) == len(set(found)) == len(set(flat))
    assert found[first[6]:first[7]] == found[first[9]:]  # capitals don't count


def test_ngrams_of_short_and_long_texts():
    texts = ["a b c d e f", "a b c d e", "a b", "", "b a", "a b c d e f"]
    data, _, starts, ends, first = arrays(texts)
    grams, begin = word_ngrams(hashes(data, starts, ends), first, 5)
    assert np.diff(begin).tolist() == [2, 1, 1, 0, 1, 2]
    assert grams[0] == grams[2] == grams[5] and grams[3] != grams[4]


def test_sliced_arrays_keep_their_place():
    whole = pa.array(["one two", "three", "four five six"])
    data, offsets = utf8(whole.slice(1, 2))
    assert data.tobytes() == b"threefour five six" and offsets.tolist() == [0, 5, 18]


def greedy(word: bytes, pieces: set[bytes]) -> int:
    count = at = 0
    while at < len(word):
        at += max(n for n in range(1, len(word) - at + 1) if n == 1 or word[at:at + n] in pieces)
        count += 1
    return count


def test_longest_match_equals_greedy_search():
    rng = np.random.default_rng(5)
    for _ in range(60):
        pieces = {bytes(rng.choice(list(b"abc"), rng.integers(1, 6)).tolist()) for _ in range(9)}
        matcher = token_counts.LongestMatch(pieces)
        own = [bytes(rng.choice(list(b"abcd"), rng.integers(1, 15)).tolist()) for _ in range(40)]
        at = np.cumsum([0, *map(len, own)])
        data = np.frombuffer(b"".join(own), np.uint8)
        assert matcher.count(data, at[:-1], at[1:]).tolist() == [greedy(w, pieces) for w in own]


def test_token_counts_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, N_TOKENS int")
    matcher = token_counts.LongestMatch([b"_the", b"at", b"_c"], b"_")
    found = token_counts.count_tokens(docs, matcher).orderBy("doc_id")
    assert found.columns == ["doc_id", "text", "n_tokens"]
    assert [r["n_tokens"] for r in found.collect()] == [
        sum(greedy(b"_" + w.encode(), {b"_the", b"at", b"_c"}) for w in split(t)) for t in TEXTS]
    assert token_counts.count_tokens(docs.limit(0), matcher).count() == 0
