"""Phrase counts and collocations against a plain count of all phrases; summaries against their guarantee."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from cinelake.llm import collocations

SCHEMA = "lang string, text string, phrase string"


def expected(rows, least, longest, first):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(zip(*[words[i:] for i in range(n)]))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        ranked = []
        for phrase, a in frequent.items():
            inside = any(100 * b >= 80 * a and len(q) > len(phrase) and
                         any(q[i:i + len(phrase)] == phrase for i in range(len(q))) for q, b in frequent.items())
            if not inside:
                cuts = [(2000000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(phrase), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:first], 1):
            out.append((lang, rank, phrase, -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_texts(seed):
    rng = random.Random(seed)
    words = ["new", "York", "é", "été", "naïve", "Ab", "b", "of", "the", "…", "x y", "日本"]
    rows = []
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", " ", "  ", "\t", ", ", ". ", "\r\n", "!"])
                       for _ in range(rng.randint(0, 40)))
        rows.append((rng.choice(["en", "de", None, "und", ""]), text))
    return rows + [("en", None), ("en", ""), ("en", " \t "), (None, "new york " * 3000), ("one", "word")]


def test_collocations_equal_a_plain_count(spark):
    rows = made_up_texts(1)
    docs = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA).repartition(5)
    found = collocations.collocations(docs, least=8, first=40)
    assert [f.dataType.simpleString() for f in found.schema] == ["string", "bigint", "string", *["bigint"] * 5]
    assert sorted(map(tuple, found.collect())) == expected(rows, 8, 4, 40)


def test_small_filters_change_nothing(spark, monkeypatch):
    rows = made_up_texts(2)
    docs = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)
    monkeypatch.setattr(collocations, "FILTER_BYTES", 2)
    monkeypatch.setattr(collocations, "PART_BYTES", 4000)
    monkeypatch.setattr(collocations, "CAPACITY", 1)
    assert sorted(map(tuple, collocations.collocations(docs, 8, 4, 30).collect())) == expected(rows, 8, 4, 30)


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_merged_summaries_keep_each_frequent_gram():
    rng = np.random.default_rng(3)
    for least in (5, 20, 60):
        grams = (rng.zipf(1.3, 20_000) % 5_000).astype(np.uint64)
        parts = [np.unique(part, return_counts=True) for part in np.split(grams, 50)]
        capacity = len(grams) // least + 1
        held, lower, error = collocations.merge_summaries(iter(parts), capacity)
        true = Counter(grams.tolist())
        assert error < least and len(held) <= capacity
        assert {g for g, n in true.items() if n >= least} <= set(held[lower + error >= least].tolist())
        assert all(n <= true[g] <= n + error for g, n in zip(held.tolist(), lower.tolist()))
