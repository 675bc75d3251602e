"""Laws the jobs promise: reruns add nothing, cascades leave no orphans, one call equals the all-at-once form."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinelake.operators import recommend
from cinelake.plans import jobs
from cinelake.tables import load_tables
from tests.conftest import data_dir

SCALE = "odd"
AS_OF = dt.date(2024, 12, 31)


def test_give_rating_rerun_adds_nothing(spark, scratch_dir):
    folder = data_dir(SCALE)
    first = jobs.give_rating(spark, folder, out=scratch_dir).collect()
    accepted = sum(1 for r in first if r["outcome"] == "accepted")
    assert accepted > 0
    second = jobs.give_rating(spark, folder, out=scratch_dir).collect()
    assert not any(r["outcome"] == "accepted" for r in second)
    layer = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/ratings")
    assert layer.count() == accepted
    stored = load_tables(spark, folder).ratings.select("user_id", "movie_id")
    assert layer.join(stored, ["user_id", "movie_id"], "left_semi").count() == 0


@pytest.mark.parametrize("job", ["add_to_watch_history", "load_genres", "link_movie_genres"])
def test_rerun_after_append_returns_nothing(spark, scratch_dir, job):
    folder = data_dir(SCALE)
    first = getattr(jobs, job)(spark, folder, out=scratch_dir).count()
    assert first > 0
    assert getattr(jobs, job)(spark, folder, out=scratch_dir).count() == 0


def test_load_movies_ids_continue_without_gaps(spark, scratch_dir):
    folder = data_dir(SCALE)
    top = load_tables(spark, folder).movie.agg(F.max("id")).first()[0]
    ids = sorted(r["id"] for r in jobs.load_movies(spark, folder, out=scratch_dir).select("id").collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_ingest_catalog_is_repeatable(spark, scratch_dir):
    folder = data_dir(SCALE)
    a = jobs.ingest_catalog(spark, folder, out=f"{scratch_dir}/a").collect()
    b = jobs.ingest_catalog(spark, folder, out=f"{scratch_dir}/b").collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    for name in ("movie", "genre", "movie_genre"):
        x = spark.read.parquet(f"{scratch_dir}/a/{name}")
        y = spark.read.parquet(f"{scratch_dir}/b/{name}")
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_single_calls_equal_all_at_once(spark):
    t = load_tables(spark, data_dir(SCALE))
    everyone = recommend.movie_recommend_all(t, AS_OF).collect()
    favourites = dict(recommend.highest_rated_genre_all(t).collect())
    users = sorted(favourites)[:6] + [u for u, g in favourites.items() if g is None][:2]
    for user in users:
        one = recommend.movie_recommend(t, user, AS_OF).collect()
        assert [tuple(r) for r in one] == sorted(
            (r["rank"], r["movie_id"], r["title"], r["release_year"]) for r in everyone if r["user_id"] == user)
        assert recommend.highest_rated_genre(t, user).first()["name"] == favourites[user]
    names = dict(t.users.select("id", "username").collect())
    edges = recommend.recommend_by_followed_all(t).collect()
    pairs = sorted({(r["follower_id"], r["user_id"]) for r in edges})[:6]
    for follower, followed in pairs:
        one = recommend.recommend_by_followed_rating(t, names[follower], names[followed]).collect()
        want = sorted((r["rank"], r["user_id"], r["movie_id"], r["title"], r["rating"]) for r in edges
                      if r["follower_id"] == follower and r["user_id"] == followed)
        assert [tuple(r) for r in one] == want


def test_recommendations_do_not_depend_on_partitioning(spark):
    t = load_tables(spark, data_dir(SCALE))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = recommend.movie_recommend_all(t, AS_OF).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = recommend.movie_recommend_all(t, AS_OF).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_no_recommendation_is_already_seen(spark):
    t = load_tables(spark, data_dir(SCALE))
    seen = t.watch_history.select("user_id", "movie_id").unionByName(t.watchlist.select("user_id", "movie_id"))
    recs = recommend.movie_recommend_all(t, AS_OF)
    assert recs.join(seen, ["user_id", "movie_id"], "left_semi").count() == 0
    followed = recommend.recommend_by_followed_all(t).withColumnRenamed("follower_id", "watcher")
    watched = t.watch_history.select(F.col("user_id").alias("watcher"), "movie_id")
    assert followed.join(watched, ["watcher", "movie_id"], "left_semi").count() == 0
