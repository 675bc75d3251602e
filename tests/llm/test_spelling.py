"""Near words against a comparison of all pairs, and forms and roots against following them one by one."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cinelake.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def made_up_words(seed, letters, sizes, count):
    """Random words of few letters, so that many are close to each other."""
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.choice(sizes))) for _ in range(count)})


@pytest.mark.parametrize("letters, sizes, group", [("ab", range(1, 9), 8), ("abé\U0001f600", [1, 2, 5, 6, 7], 3), ("ab", [30, 31], 1000)])
def test_near_words_equal_all_pairs(spark, monkeypatch, letters, sizes, group):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group)
    words = made_up_words(1, letters, sizes, 400) + ["z" * 3000, "z" * 3001, "z" * 1500 + "y" + "z" * 1500]
    if sizes == [30, 31]:
        words += [w[:15] + w[16:] for w in words[:100]] + [w[:-1] + "é" for w in words[:100]]
        words = sorted(set(words))
    counted = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = [tuple(r) for r in spelling.near_words(counted).collect()]
    expected = {(a, i, b, j) for i, a in enumerate(words) for j, b in enumerate(words) if i != j and one_edit(a, b)}
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_large_groups_are_cut_into_blocks(spark):
    words = [f"{a}{b}prefix" for a in map(chr, range(97, 123)) for b in map(chr, range(97, 112))]
    counted = spark.createDataFrame([(w, 1) for w in words], "word string, n long").coalesce(1)
    near = Counter(r["word"] for r in spelling.near_words(counted).select("word").collect())
    assert set(near.values()) == {25 + 14} and len(near) == len(words)


def test_forms_and_roots(spark):
    texts = ["Elephants " * 2000, "elephant, " * 200, "ELEPHAN1 elephan1 elephan elephan", "elephanÿ " * 3, None, "", "giraffe",
             "straße-straßen " * 2, "Übergröße übergröße " * 2, "short short", "zebrafish zebrafishy zebrafishy " * 3]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(4)
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    assert found == {
        "elephants": (None, "elephants", 2000, 1, None),
        "elephant": ("elephants", "elephants", 200, 3, 2000),
        "elephan": ("elephant", "elephants", 4, 2, 200),
        "elephanÿ": ("elephant", "elephants", 3, 2, 200),
        "straßen": (None, "straßen", 2, 0, None),
        "Übergröße": (None, "Übergröße", 2, 1, None),
        "übergröße": (None, "übergröße", 2, 1, None),
        "zebrafish": (None, "zebrafish", 3, 1, None),
        "zebrafishy": (None, "zebrafishy", 6, 1, None),
    }


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).collect() == []
