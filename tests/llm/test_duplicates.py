"""The exact n-gram join against a comparison of all pairs, with and without splitting of groups."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cinelake.llm import ngram_join


def brute_force(texts: dict, percent: int = 75) -> dict:
    sets = {}
    for key, text in texts.items():
        words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}


def corpus() -> dict:
    """Made-up texts: copies, near copies of one text, chains of edits, shared passages and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 4)))
    base = [word() for _ in range(80)]
    passage = [word() for _ in range(30)]
    texts = [None, "", " \n", "one", "ONE", "one two", "two one", "a b c d e", "A b c d e f"]
    texts += [" ".join(base)] * 6
    for _ in range(40):
        near = list(base)
        for _ in range(rng.randint(1, 4)):
            near[rng.randrange(80)] = word()
        texts.append("\t".join(near))
    step = [word() for _ in range(60)]
    for _ in range(12):
        step[rng.randrange(60)] = word()
        texts.append(" ".join(step))
    texts += [" ".join([*passage, *(word() for _ in range(rng.randint(2, 60)))]) for _ in range(30)]
    rng.shuffle(texts)
    return dict(enumerate(texts, 100))


@pytest.mark.parametrize("numbers", [2_000_000, 400])
def test_groups_equal_all_pairs(spark, monkeypatch, numbers):
    monkeypatch.setattr(ngram_join, "GROUP_NUMBERS", numbers)
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", numbers)
    texts = corpus()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_groups(docs).collect()}
    assert found == brute_force(texts)


def test_no_rows_and_missing_keys(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, component_id string")
    assert ngram_join.similar_groups(empty).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (None, "x"), (7, "a b c d e f")],
                                 "doc_id long, text string")
    found = sorted(map(tuple, ngram_join.similar_groups(docs).collect()), key=str)
    assert found == [(7, 2, 7), (7, 2, 7), (None, 1, None), (None, 2, 7)]


def test_template_pages_are_told_apart_without_comparing_pairs(spark):
    """Pages that share 160 words: linked if both have few words of their own, and only then looked at."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    template = [word() for _ in range(160)]
    texts = {i: " ".join(template + [word() for _ in range(rng.randint(15, 60))]) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_groups(docs).collect()}
    assert found == brute_force(texts)

    own = np.uint64(1 << 40)  # a page's own members come first, as they are rare
    sets = [np.concatenate([np.arange(n, dtype=np.uint64) + np.uint64(1000 * i), own + np.arange(160, dtype=np.uint64)])
            for i, n in enumerate(rng.choices(range(15, 61), k=200))]
    tree = ngram_join.PrefixTree(sets, 75)
    for i, probe in enumerate(sets):
        similar = {j for j, other in enumerate(sets) if 100 * 160 >= 75 * (len(probe) + len(other) - 160)} | {i}
        assert set(tree.similar(probe, lambda j: False)) == similar == {tree.order[r] for r in tree.candidates(probe)}
