"""Misspelt titles and core numbers against plain searches, and rows that loads must not store twice."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cinelake.operators import graph, title_search
from cinelake.sources.tables_io import append_table
from cinelake.tables import Tables


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_misspelt_titles_equal_comparing_all(spark):
    rng = random.Random(1)
    title = lambda: "".join(rng.choice("abé\U0001f600 ") for _ in range(rng.choice([0, 1, 2, 3, 5, 7, 8, 12])))
    stored = [title() for _ in range(90)] + ["", "The Wild Wood " * 60, "Amélie", "Amelie"]
    asked = {"request": [title() for _ in range(150)] + [None, "The Wild Wood " * 59 + "The Wlid Wood ", "Amlie", "Amélei"],
             "dump": [title() for _ in range(150)] + ["", "Amelíe"]}
    frame = lambda rows: spark.createDataFrame([(t, 1) for t in rows], "title string, source int")
    found = title_search.misspelt_titles({s: frame(rows) for s, rows in asked.items()}, frame(stored))
    expected = set()
    for source, rows in asked.items():
        for text in {t for t in rows if t is not None} - set(stored):
            distance = {s: edits(text, s) if abs(len(text) - len(s)) <= 2 else 9 for s in set(stored)}
            nearest = min(distance.values())
            expected |= {(source, text, s, nearest) for s, n in distance.items() if n == nearest <= 2}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected and expected


def test_titles_with_a_common_beginning_do_not_meet(spark):
    letters = lambda i: "".join(chr(97 + i // 7 ** k % 7 * 3) for k in range(4)) * 5
    frame = lambda rows: spark.createDataFrame([(t,) for t in rows], "text string")
    stored, asked = (frame([f"The Northern Frontier of {letters(i)}" for i in range(a, a + 1000)]) for a in (0, 1000))
    keys = lambda df, growths: title_search._keyed(df, 2, growths).select("_key")
    assert keys(asked, range(-2, 3)).join(keys(stored, range(1)), "_key").count() < 1000


def peel(nodes, edges):
    """Core numbers by taking away a node with the fewest neighbours, again and again."""
    near = {n: set() for n in nodes}
    for a, b in edges:
        if a != b and a in near and b in near:
            near[a].add(b)
            near[b].add(a)
    core, k = {}, 0
    while near:
        n = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[n]))
        core[n] = k
        for other in near.pop(n):
            near[other].discard(n)
    return core


def test_cores_equal_peeling(spark):
    rng = random.Random(2)
    nodes = list(range(1, 160))
    edges = {(rng.choice(nodes[:40]), rng.choice(nodes[:130])) for _ in range(700)} | {(n, n + 1) for n in range(130, 150)}
    edges |= {(1, 1), (5, 999)} | {(b, a) for a, b in list(edges)[:100]}
    t = Tables(users=spark.createDataFrame([(n,) for n in nodes], "id long"),
               user_follows=spark.createDataFrame(sorted(edges), "follower_id long, followed_id long"))
    assert {r["user_id"]: r["core"] for r in graph.follow_cores(t).collect()} == peel(nodes, edges)
    empty = t.replace(user_follows=t.user_follows.limit(0))
    assert {r["core"] for r in graph.follow_cores(empty).collect()} == {0}


def test_follow_edges_stay_in_place_while_cores_settle(spark, monkeypatch):
    plans, cut = [], graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().sparkPlan().toString()) or cut(df))
    t = Tables(users=spark.range(1, 30), user_follows=spark.range(1, 29).select(
        F.col("id").alias("follower_id"), (F.col("id") + 1).alias("followed_id")))
    assert {r["core"] for r in graph.follow_cores(t).collect()} == {1}
    assert len(plans) > 2 and all("InMemoryTableScan" in p for p in plans)


def test_appended_rows_without_a_time_get_the_present_one(spark, scratch_dir):
    now = dt.datetime(2024, 5, 6, 7, 8)
    t = Tables(users=spark.createDataFrame([(1,)], "id long"), movie=spark.createDataFrame([(1,), (2,)], "id long"),
               watchlist=spark.createDataFrame([], "user_id long, movie_id long, added_at timestamp_ntz"))
    rows = spark.createDataFrame([(1, 1)], "user_id long, movie_id long")
    append_table(rows, f"{scratch_dir}/w", "watchlist", t, now=now)
    append_table(spark.createDataFrame([(1, 2, None)], t.watchlist.schema), f"{scratch_dir}/w", "watchlist", t, now=now)
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/w").collect()
    assert {r["movie_id"]: r["added_at"] for r in stored} == {1: now, 2: None}
