"""Mixes by weight against targets found one source after another, and a plain search for each limit."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cinelake.llm import mixing


def expected_targets(sizes, weights, most=3):
    """Share all words by weight; sources above their limit stop there, and the others share what is left."""
    target, free, left = dict.fromkeys(sizes, 0.0), {s for s in sizes if weights[s] > 0}, sum(sizes.values())
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if unit * weights[s] > most * sizes[s]}
        for s in full or free:
            target[s] = most * sizes[s] if full else unit * weights[s]
        if not full:
            break
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def test_targets(spark):
    rng = random.Random(1)
    for _ in range(6):
        sizes = {f"s{i}": rng.choice([0, 1, 10, rng.randint(1, 5000), 100_000]) for i in range(rng.randint(1, 9))}
        weights = {s: rng.choice([0, 1, 1, 2, 3, 50]) for s in sizes}
        found = mixing.share_out(spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes],
                                                       "source string, source_size long, weight long"))
        assert {r["source"]: r["target"] for r in found.collect()} == pytest.approx(expected_targets(sizes, weights))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "a", "B", "é", "\U0001f600", None, ""]),
             " \t".join(["w x"] * rng.choice([0, 1, 5, 20, 60]))) for i in range(3000)]
    return rows + [(5000, "long", "word\n" * 50_000), (5001, "blank", None), (5002, "blank", "  "), (5003, "a", None)]


def test_sources_come_near_their_targets(spark, rows):
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, source string, text string, taken int").repartition(7)
    sized = mixing.measure(docs, keep=["doc_id", "source"])
    mixed = mixing.mix(sized, mixing.repeating_weights(sized)).select("doc_id", "source", "size", "source_size", "target", "taken")
    found = mixed.collect()
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, _, t in rows}
    assert {r["doc_id"]: r["size"] for r in found} == words and len(found) == len(rows)

    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in found:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        longest[r["source"]] = max(longest[r["source"]], r["size"])
        assert r["taken"] in [k * r["size"] for k in range(4)]
    ordered = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    target = expected_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(ordered)})
    for r in found:
        assert (r["source_size"], r["target"]) == (sizes[r["source"]], pytest.approx(target[r["source"]]))
    for s in sizes:
        assert abs(taken[s] - target[s]) <= longest[s] / 2


def test_larger_budgets_only_add_documents_and_runs_agree(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sized = mixing.measure(docs, keep=["doc_id", "source"])
    taken = []
    for weight in (1, 2, 2):
        weights = spark.createDataFrame([("a", weight), ("B", 1), (None, 1)], "source string, weight int")
        taken.append({r["doc_id"]: r["taken"] for r in mixing.mix(sized.repartition(weight + 2), weights).collect()})
    assert taken[1] == taken[2]
    in_a = [i for i, s, _ in rows if s == "a"]
    assert all(taken[0][i] <= taken[1][i] for i in in_a)
    assert not any(taken[0][i] for i, s, _ in rows if s in ("long", ""))


def test_repeated_keys_and_no_rows(spark):
    sized = spark.createDataFrame([(1, "a", 10)] * 50 + [(2, "a", 10), (None, "b", 3), (None, None, 4)],
                                  "doc_id long, source string, size long")
    found = mixing.mix(sized, mixing.repeating_weights(sized))
    assert found.count() == 53 and len({(r["doc_id"], r["taken"]) for r in found.where("source = 'a'").collect()}) == 2
    assert mixing.mix(sized.limit(0), mixing.repeating_weights(sized.limit(0))).count() == 0
