"""Random small catalogs with a hot user, checked against plain Python brute force.

User 1 holds about a third of all ratings and is followed by most users;
rows repeat, some ids dangle, some movies have no year, a future year or no
genre.  The all-users operators bound their candidates, so these tests
check that the bound never loses a row.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.operators import graph, recommend
from cinelake.tables import Tables

AS_OF = dt.date(2024, 12, 31)


def make_catalog(seed: int) -> dict[str, list[tuple]]:
    # Made-up catalog rows for the test.
    rnd = random.Random(seed)
    n_users, n_movies = 30, 40
    users = [(u, f"user{u}", f"u{u}@x", "h") for u in range(1, n_users + 1)]
    years = [rnd.choice([None, 2026] + list(range(1990, 2025))) for _ in range(n_movies)]
    movie = [(m, f"M{m % 7}", years[m - 1], 90) for m in range(1, n_movies + 1)]
    genre = [(g, f"G{g}") for g in range(1, 6)]
    links = sorted({(m, rnd.randint(1, 5)) for m in range(1, n_movies + 1) for _ in range(rnd.randint(0, 2))})
    links.append((3, 99))
    ratings = {}
    for m in range(1, n_movies + 1):
        ratings[(1, m)] = Decimal(rnd.choice(["1.0", "2.5", "3.5", "4.0", "5.0"]))
    for _ in range(80):
        u, m = rnd.randint(2, n_users + 2), rnd.randint(1, n_movies + 2)
        ratings[(u, m)] = Decimal(rnd.choice(["0.5", "1.5", "3.0", "4.5", "5.0", "6.5", "-1.0"]))
    ts = lambda: dt.datetime(2020, 1, 1) + dt.timedelta(hours=rnd.randint(0, 20000))
    rating_rows = [(u, m, r, ts()) for (u, m), r in ratings.items()]
    rating_rows += rnd.sample(rating_rows, 10)
    history = [(u, m, ts()) for (u, m) in rnd.sample(sorted(ratings), 60)]
    history += [(rnd.randint(1, n_users), rnd.randint(1, n_movies), None) for _ in range(20)]
    history = list({(u, m): (u, m, w) for u, m, w in history}.values())
    history += history[:5]
    watchlist = list({(rnd.randint(1, n_users), rnd.randint(1, n_movies)): None for _ in range(30)})
    watchlist = [(u, m, ts()) for u, m in watchlist]
    follows = {(u, 1) for u in range(2, n_users + 1) if rnd.random() < 0.8}
    follows |= {(rnd.randint(1, n_users), rnd.randint(1, n_users + 1)) for _ in range(40)}
    follows.add((5, 5))
    return {"users": users, "movie": movie, "genre": genre, "movie_genre": links, "ratings": rating_rows,
            "watch_history": history, "watchlist": watchlist,
            "user_follows": [(a, b, ts()) for a, b in sorted(follows)]}


def tables(spark, rows) -> Tables:
    return Tables(**{name: spark.createDataFrame(data, schemas.SCHEMAS[name]) for name, data in rows.items()})


def favourites(rows):
    names = dict(rows["genre"])
    links = defaultdict(set)
    for m, g in rows["movie_genre"]:
        if g in names:
            links[m].add(names[g])
    sums = defaultdict(lambda: [0, 0])
    for u, m, r, _ in set(rows["ratings"]):
        if r <= 5:
            for name in links[m]:
                sums[(u, name)][0] += int(r * 10)
                sums[(u, name)][1] += 1
    best = {}
    for (u, name), (s, n) in sums.items():
        key = (-(s / (10 * n)), name)
        if u not in best or key < best[u]:
            best[u] = key
    return {u: k[1] for u, k in best.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_movie_recommend_all_brute_force(spark, seed):
    rows = make_catalog(seed)
    fav = favourites(rows)
    genre_ids = {name: g for g, name in rows["genre"]}
    seen = {(u, m) for u, m, _ in rows["watch_history"]} | {(u, m) for u, m, _ in rows["watchlist"]}
    movies = {m: (title, year) for m, title, year, _ in rows["movie"]}
    want = set()
    for u, *_ in rows["users"]:
        if u not in fav:
            continue
        cands = sorted({m for m, g in rows["movie_genre"] if g == genre_ids[fav[u]] and m in movies
                        and movies[m][1] is not None and movies[m][1] <= AS_OF.year and (u, m) not in seen},
                       key=lambda m: (-movies[m][1], m))
        want |= {(u, i + 1, m, movies[m][0], movies[m][1]) for i, m in enumerate(cands[:10])}
    got = {tuple(r) for r in recommend.movie_recommend_all(tables(spark, rows), AS_OF).collect()}
    assert got == want


@pytest.mark.parametrize("seed", [1, 2])
def test_recommend_by_followed_all_brute_force(spark, seed):
    rows = make_catalog(seed)
    users = {u for u, *_ in rows["users"]}
    movies = {m: title for m, title, *_ in rows["movie"]}
    watched = {(u, m) for u, m, _ in rows["watch_history"]}
    items = defaultdict(list)
    for u, m, r, _ in set(rows["ratings"]):
        if r <= 5 and m in movies:
            items[u].append((m, r))
    want = set()
    for a, b, _ in rows["user_follows"]:
        if a in users and b in users:
            cands = sorted(((m, r) for m, r in items[b] if (a, m) not in watched), key=lambda x: (-x[1], x[0]))
            want |= {(a, b, i + 1, m, movies[m], r) for i, (m, r) in enumerate(cands[:10])}
    got = {tuple(r) for r in recommend.recommend_by_followed_all(tables(spark, rows)).collect()}
    assert got == want


@pytest.mark.parametrize("seed", [1, 2])
def test_follow_feed_brute_force(spark, seed):
    rows = make_catalog(seed)
    users = {u for u, *_ in rows["users"]}
    movies = {m: title for m, title, *_ in rows["movie"]}
    items = defaultdict(list)
    for u, m, r, ts in set(rows["ratings"]):
        if r <= 5 and ts is not None and m in movies:
            items[u].append((ts, m, r))
    feeds = defaultdict(list)
    for a, b, _ in set(rows["user_follows"]):
        if a != b and a in users and b in users:
            feeds[a] += [(ts, b, m, r) for ts, m, r in items[b]]
    want = set()
    for a, feed in feeds.items():
        feed.sort(key=lambda x: (-x[0].timestamp(), x[1], x[2]))
        want |= {(a, i + 1, b, m, movies[m], r, ts) for i, (ts, b, m, r) in enumerate(feed[:10])}
    got = {tuple(r) for r in recommend.follow_feed(tables(spark, rows)).collect()}
    assert got == want


@pytest.mark.parametrize("seed", [1, 2])
def test_follow_suggestions_brute_force(spark, seed):
    rows = make_catalog(seed)
    users = {u for u, *_ in rows["users"]}
    edges = {(a, b) for a, b, _ in rows["user_follows"] if a != b and a in users and b in users}
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    want = set()
    for u in users:
        score = defaultdict(int)
        for w in out[u]:
            for v in out[w]:
                if v != u and v not in out[u]:
                    score[v] += 1
        ranked = sorted(score.items(), key=lambda x: (-x[1], x[0]))[:10]
        want |= {(u, i + 1, v, s) for i, (v, s) in enumerate(ranked)}
    got = {tuple(r) for r in graph.follow_suggestions(tables(spark, rows)).collect()}
    assert got == want


@pytest.mark.parametrize("paths", [0, 3, 30])
def test_follow_suggestions_through_hubs(spark, monkeypatch, paths):
    t = tables(spark, make_catalog(3))
    plain = sorted(map(tuple, graph.follow_suggestions(t).collect()))
    monkeypatch.setattr(graph, "HUB_PATHS", paths)
    assert plain and sorted(map(tuple, graph.follow_suggestions(t).collect())) == plain


def test_joins_in_blocks_equal_plain_joins(spark, monkeypatch):
    from cinelake.functions import blocks

    left = spark.range(300).select((F.col("id") * F.col("id") % 7).alias("k"), F.col("id").alias("a"))
    right = spark.range(200).select((F.col("id") % 5).alias("k"), F.col("id").alias("b"))
    plain = sorted(map(tuple, left.join(right, "k").collect()))
    for rows in (5_000, 9):
        monkeypatch.setattr(blocks, "BLOCK_ROWS", rows)
        assert sorted(map(tuple, blocks.join_in_blocks(left, right, "k", "a", "b").collect())) == plain


def test_spread_joins_equal_plain_joins(spark, monkeypatch):
    from cinelake.functions import blocks

    many = spark.range(400).select(F.when(F.col("id") < 300, 0).otherwise(F.col("id") % 5).alias("k"), F.col("id").alias("a"))
    few = spark.range(9).select((F.col("id") % 4).alias("k"), F.col("id").alias("b"))
    monkeypatch.setattr(blocks, "SPREAD_ROWS", 20)
    joined = blocks.join_spread(many, few, "k", "a", many)
    assert sorted(map(tuple, joined.select("k", "a", "b").collect())) == sorted(map(tuple, many.join(few, "k").select("k", "a", "b").collect()))
    assert joined.where("k = 0").select(F.spark_partition_id()).distinct().count() > 1
