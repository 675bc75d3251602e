"""Approximate, sampled and iterative results against brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from cinelake.operators import analytics
from cinelake.plans import jobs
from cinelake.tables import Tables
from tests.conftest import data_dir
from tests.oracle import duck

SCALE = "odd"


def test_approx_distinct_watchers_within_five_percent(spark):
    folder = data_dir(SCALE)
    got = dict(jobs.approx_distinct_watchers(spark, folder).collect())
    exact = dict(duck(folder).execute(
        "SELECT movie_id, count(DISTINCT user_id) FROM watch_history GROUP BY movie_id").fetchall())
    assert set(got) == set(exact)
    for movie, n in exact.items():
        assert math.floor(0.95 * n) <= got[movie] <= math.ceil(1.05 * n), (movie, n, got[movie])


def test_no_task_holds_the_watcher_sketches_of_many_movies(spark):
    watches = spark.range(40_000).select((F.col("id") % 20_000).alias("movie_id"), F.col("id").alias("user_id"))
    got = analytics.approx_distinct_watchers(Tables(watch_history=watches)).withColumn("task", F.spark_partition_id())
    rows = got.groupBy("task").agg(F.count(F.lit(1)), F.min("watchers"), F.max("watchers")).collect()
    assert sum(r[1] for r in rows) == 20_000 and max(r[1] for r in rows) < 5_000
    assert all(1 <= r[2] <= r[3] <= 3 for r in rows)


def test_approx_rating_quantiles_rank_error(spark):
    folder = data_dir(SCALE)
    got = {r["name"]: r for r in jobs.approx_rating_quantiles(spark, folder).collect()}
    rows = duck(folder).execute("""
        WITH vr AS (SELECT DISTINCT user_id, movie_id, rating FROM ratings WHERE rating <= 5.0),
        l AS (SELECT DISTINCT mg.movie_id, g.name FROM movie_genre mg JOIN genre g ON g.id = mg.genre_id)
        SELECT l.name, list(vr.rating ORDER BY vr.rating) FROM vr JOIN l ON l.movie_id = vr.movie_id GROUP BY l.name
    """).fetchall()
    assert set(got) == {name for name, _ in rows}
    for name, values in rows:
        n = len(values)
        assert got[name]["n_ratings"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            value = got[name][col]
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions, (name, col, value)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9, (name, col)


def test_sample_is_reproducible_and_near_one_percent(spark):
    folder = data_dir("sf0.1")
    a = jobs.sampled_watch_history(spark, folder)
    rows = a.collect()
    assert sorted(rows) == sorted(jobs.sampled_watch_history(spark, folder).collect())
    total = duck(folder).execute("SELECT count(*) FROM (SELECT DISTINCT * FROM watch_history)").fetchone()[0]
    assert abs(len(rows) - 0.01 * total) <= 3 * math.sqrt(0.0099 * total) + 1
    assert len(set(rows)) == len(rows)


def _union_find_components(users, edges):
    parent = {u: u for u in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for u in users:
        groups[find(u)].append(u)
    return {u: (min(g), len(g)) for g in groups.values() for u in g}


def test_follow_components_match_union_find(spark):
    folder = data_dir(SCALE)
    con = duck(folder)
    users = [r[0] for r in con.execute("SELECT id FROM users").fetchall()]
    edges = con.execute("SELECT follower_id, followed_id FROM user_follows").fetchall()
    want = _union_find_components(users, edges)
    got = {r["user_id"]: (r["component_id"], r["component_size"])
           for r in jobs.follow_components(spark, folder).collect()}
    assert got == want


def test_follow_influence_rank_fixed_point(spark):
    folder = data_dir(SCALE)
    con = duck(folder)
    users = sorted({r[0] for r in con.execute("SELECT id FROM users").fetchall()})
    idx = {u: i for i, u in enumerate(users)}
    edges = {(a, b) for a, b in con.execute("SELECT follower_id, followed_id FROM user_follows").fetchall()
             if a != b and a in idx and b in idx}
    n = len(users)
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        inflow = np.zeros(n)
        for a, b in edges:
            inflow[idx[b]] += r[idx[a]] / out[idx[a]]
        nxt = 0.15 / n + 0.85 * (inflow + r[out == 0].sum() / n)
        if np.max(np.abs(nxt - r) / nxt) < 1e-13:
            r = nxt
            break
        r = nxt
    got = {row["user_id"]: row["rank"] for row in jobs.follow_influence_rank(spark, folder).collect()}
    assert set(got) == set(users)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for u in users:
        assert abs(got[u] - r[idx[u]]) <= 1e-4 * r[idx[u]], u
