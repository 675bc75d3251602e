"""A hand-sized catalog with known answers for the recommenders, views, rating calls and cascades."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.operators import  recommend
from cinelake.tables import Tables

AS_OF = dt.date(2024, 6, 30)


def jan(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


MOVIES = [(1, "Alpha", 2001, 100), (2, "Bravo", 2010, 95), (3, "Charlie", 2020, None), (4, "Delta", 2030, 120),
          (5, "Echo", None, 90), (6, "Twin", 1990, 80), (7, "Twin", 2015, 110), (8, "Foxtrot", 2024, 105),
          (9, "Golf", 2020, 88), (10, "Hotel", 2005, 70)]
LINKS = [(1, 3), (2, 2), (2, 3), (3, 3), (4, 3), (5, 3), (6, 1), (7, 2), (8, 3), (9, 3)]
RATINGS = [(1, 1, "5.0", jan(1)), (2, 1, "2.0", jan(3)), (1, 2, "4.0", jan(2)), (2, 3, "4.5", jan(3)),
           (2, 4, "1.0", jan(4)), (1, 6, "3.0", jan(2)), (3, 6, "4.0", jan(5)), (2, 7, "4.5", jan(5)),
           (3, 7, "4.0", jan(6)), (4, 10, "5.0", jan(7))]


@pytest.fixture(scope="module")
def t(spark):
    # Made-up users, passwords and catalog rows for the test.
    users = spark.createDataFrame([(1, "ana", "a@x", "h1"), (2, "ben", "b@x", "h2"), (3, "cy", "c@x", "h3"),
                                   (4, "dee", "d@x", "h4")], schemas.USERS)
    rows = [(u, m, Decimal(r), ts) for u, m, r, ts in RATINGS]
    return Tables(
        users=users,
        genre=spark.createDataFrame([(1, "Action"), (2, "Comedy"), (3, "Drama")], schemas.GENRE),
        movie=spark.createDataFrame(MOVIES, schemas.MOVIE),
        movie_genre=spark.createDataFrame(LINKS, schemas.MOVIE_GENRE),
        ratings=spark.createDataFrame(rows, schemas.RATINGS),
        watch_history=spark.createDataFrame([(u, m, ts) for u, m, _, ts in RATINGS], schemas.WATCH_HISTORY),
        watchlist=spark.createDataFrame([(1, 3, jan(1))], schemas.WATCHLIST),
        user_follows=spark.createDataFrame([(1, 2, jan(1)), (3, 3, jan(1)), (4, 1, None)], schemas.USER_FOLLOWS),
    )


def test_favourite_genres(t):
    assert dict(recommend.highest_rated_genre_all(t).collect()) == {1: "Drama", 2: "Comedy", 3: "Action", 4: None}
    assert recommend.highest_rated_genre(t, 3).collect()[0]["name"] == "Action"
    assert recommend.highest_rated_genre(t, None).collect()[0]["name"] is None


@pytest.mark.parametrize("user,want", [(1, [("Foxtrot", 2024), ("Golf", 2020)]), (2, [("Bravo", 2010)]),
                                       (3, []), (4, [])])
def test_movie_recommend(t, user, want):
    got = [(r["title"], r["release_year"]) for r in recommend.movie_recommend(t, user, AS_OF).orderBy("rank").collect()]
    assert got == want


@pytest.mark.parametrize("follower,followed,want", [
    ("ana", "ben", [(2, "Charlie", "4.5"), (2, "Twin", "4.5"), (2, "Delta", "1.0")]),
    ("dee", "ana", [(1, "Alpha", "5.0"), (1, "Bravo", "4.0"), (1, "Twin", "3.0")]),
    ("ben", "ana", []), ("cy", "cy", [])])
def test_recommend_by_followed_rating(t, follower, followed, want):
    got = recommend.recommend_by_followed_rating(t, follower, followed).orderBy("rank").collect()
    assert [(r["user_id"], r["title"], str(r["rating"])) for r in got] == want


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i, u, title, None if r is None else Decimal(r), jan(9)) for i, (u, title, r) in enumerate(rows, 1)],
        schemas.RATING_REQUESTS)


def test_append_table_validates_before_writing(spark, t, scratch_dir):
    from cinelake.sources.tables_io import append_table
    new = spark.createDataFrame([(1, 8, Decimal("4.0"), jan(9)), (1, 1, Decimal("3.0"), jan(9)),
                                 (2, 9, Decimal("6.0"), None), (3, 9, Decimal("2.0"), None),
                                 (99, 9, Decimal("2.0"), None), (2, None, Decimal("2.0"), None)],
                                "user_id long, movie_id long, rating decimal(2,1), rated_date timestamp_ntz")
    with pytest.raises(ValueError):
        append_table(new, f"{scratch_dir}/ratings", "ratings", t)
    rejected = append_table(new, f"{scratch_dir}/ratings", "ratings", t, on_error="reject")
    assert {(r["user_id"], r["movie_id"]): r["reason"] for r in rejected.collect()} == {
        (1, 1): "duplicate_key", (2, 9): "rating_range", (99, 9): "unknown_user_id", (2, None): "null_required"}
    written = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/ratings")
    assert sorted((r["user_id"], r["movie_id"]) for r in written.collect()) == [(1, 8), (3, 9)]
    genres = spark.createDataFrame([(7, "Drama"), (8, "New")], schemas.GENRE)
    assert [r["reason"] for r in append_table(genres, f"{scratch_dir}/genre", "genre", t, "reject").collect()] == ["duplicate_name"]


def test_checks_find_planted_violations(spark, t):
    from cinelake.operators import integrity
    users = spark.createDataFrame([(1, "ana", "a@x", None), (2, "ana", None, "h"), (3, "Ana", "a@x", "h")],
                                  "id long, username string, email string, password string")
    broken = t.replace(users=users, **{n: spark.createDataFrame([], schemas.SCHEMAS[n])
                                       for n in ("user_follows", "watch_history", "watchlist")})
    nulls = {(r["table_name"], r["column_name"]): r["null_rows"] for r in integrity.check_not_null(broken).collect()}
    assert {k for k, n in nulls.items() if n} == {("users", "email"), ("users", "password")}
    assert sorted(tuple(r) for r in integrity.check_unique(broken).collect()) == [
        ("users", "email", "a@x", 2), ("users", "username", "ana", 2)]


def test_components_of_a_long_shuffled_chain(spark, t):
    import random

    from cinelake.operators import graph
    ids = list(range(1, 10_001))
    random.Random(5).shuffle(ids)
    users = spark.range(1, 10_003).select("id", *[F.lit("x").alias(c) for c in ("username", "email", "password")])
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "follower_id long, followed_id long").withColumn(
        "followed_at", F.lit(None).cast("timestamp_ntz"))
    found = graph.follow_components(Tables(users=users, user_follows=edges)).groupBy("component_id", "component_size").count()
    assert sorted(tuple(r) for r in found.collect()) == [(1, 10_000, 10_000), (10_001, 1, 1), (10_002, 1, 1)]


def test_default_timestamp_keeps_explicit_nulls(spark):
    from cinelake.functions.facts import default_timestamp
    df = spark.createDataFrame([(1, 2, None)], schemas.WATCH_HISTORY)
    assert default_timestamp(df, "watched_at", jan(9)).first()["watched_at"] is None
    filled = default_timestamp(df.drop("watched_at"), "watched_at", jan(9))
    assert filled.first()["watched_at"] == jan(9)


def test_near_tie_means_are_ranked_exactly(spark):
    # Made-up ratings: genre B's mean is higher only in the fifth decimal place; rounded means would tie.
    genre = spark.createDataFrame([(1, "A"), (2, "B")], schemas.GENRE)
    links = [(m, 1) for m in range(1, 202)] + [(m, 2) for m in range(301, 501)]
    rows = [(9, m, Decimal("4.1") if m == 1 else Decimal("4.0"), jan(1)) for m in range(1, 202)]
    rows += [(9, m, Decimal("4.1") if m == 301 else Decimal("4.0"), jan(1)) for m in range(301, 501)]
    t = Tables(users=spark.createDataFrame([(9, "zed", "z@x", "h")], schemas.USERS), genre=genre,
               movie_genre=spark.createDataFrame(links, schemas.MOVIE_GENRE),
               ratings=spark.createDataFrame(rows, schemas.RATINGS))
    assert recommend.highest_rated_genre(t, 9).first()["name"] == "B"
    assert dict(recommend.highest_rated_genre_all(t).collect()) == {9: "B"}
