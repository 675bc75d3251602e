"""Judge the recommenders offline: recommend from what was known at a past date, and see what was watched later."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.ids import dense_positions
from cinelake.operators.recommend import FOLLOWED_CTES, K, MOVIE_RECOMMEND_ALL_SQL, movie_recommend_all, \
    recommend_by_followed_all
from cinelake.session import cut_lineage
from cinelake.tables import Tables

# The time of each activity; users, movies and genres have none and count as always known.
TIMES = {"ratings": "rated_date", "watch_history": "watched_at", "watchlist": "added_at", "user_follows": "followed_at"}


def known_before(t: Tables, cutoff: dt.date) -> Tables:
    """The tables as they stood when ``cutoff`` began; activity without a time is left out."""
    start = F.lit(cutoff).cast("timestamp_ntz")
    return t.replace(**{name: t[name].where(F.col(time) < start) for name, time in TIMES.items()})


def most_watched_for_all(t: Tables, k: int = K) -> DataFrame:
    """For each user, the ``k`` stored movies with the most watchers that the user hasn't watched; ties by smaller id.

    Nobody misses more of the first positions than they have watched, so a
    user reads only ``k`` positions and one more for each movie watched.  The
    first ``k`` reach all users by a broadcast of ``k`` rows.
    """
    watched = t.watch_history.select("user_id", "movie_id").distinct()
    watchers = watched.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    stored = watchers.join(t.movie.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
    places = dense_positions(stored, [], [F.desc("n"), F.asc("movie_id")]).select("movie_id", "pos")
    seen = watched.join(t.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    upto = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("x"))
    pos = lambda first, last: F.explode(F.sequence(F.lit(first), last)).alias("pos")
    first = t.users.select(F.col("id").alias("user_id")).distinct().select("user_id", pos(1, F.lit(k)))
    later = upto.select("user_id", pos(k + 1, F.lit(k) + F.col("x")))
    given = first.join(F.broadcast(places.where(F.col("pos") <= k)), "pos").unionByName(later.join(places, "pos"))
    unseen = given.join(seen, ["user_id", "movie_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy("pos")
    return unseen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "movie_id")


def recommender_backtest(t: Tables, cutoff: dt.date) -> DataFrame:
    """Users served, recommendations and later watches of both recommenders and of the most watched movies."""
    known = known_before(t, cutoff)
    given = {"genre": movie_recommend_all(known, cutoff).select("user_id", "movie_id"),
             "followed": recommend_by_followed_all(known).select(F.col("follower_id").alias("user_id"), "movie_id").distinct(),
             "popular": most_watched_for_all(known)}
    pairs = reduce(DataFrame.unionByName, [df.withColumn("recommender", F.lit(name)) for name, df in given.items()])
    later = t.watch_history.where(F.col("watched_at") >= F.lit(cutoff).cast("timestamp_ntz")).select(
        "user_id", "movie_id", F.lit(1).alias("hit")).distinct()
    per_user = pairs.join(later, ["user_id", "movie_id"], "left").groupBy("recommender", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("hit").alias("hits"))
    totals = cut_lineage(per_user.groupBy("recommender").agg(
        F.count(F.lit(1)).alias("users_served"), F.sum("n").alias("n_recommended"), F.sum("hits").alias("n_hits")))
    names = t.users.sparkSession.createDataFrame([(name,) for name in given], "recommender string")
    counts = names.join(totals, "recommender", "left").fillna(0)
    return counts.withColumn("hit_rate", F.when(F.col("n_recommended") > 0, F.col("n_hits") / F.col("n_recommended")))


_KNOWN_SQL = ", ".join(f"{name} AS (SELECT * FROM main.{name} WHERE {time} < TIMESTAMP '{{cutoff}}')" for name, time in TIMES.items())

RECOMMENDER_BACKTEST_SQL = f"""
WITH {_KNOWN_SQL},
w AS (SELECT DISTINCT user_id, movie_id FROM watch_history),
p AS (SELECT movie_id, count(*) AS n FROM w WHERE movie_id IN (SELECT id FROM movie) GROUP BY movie_id),
pairs AS (
  SELECT 'genre' AS recommender, user_id, movie_id FROM ({MOVIE_RECOMMEND_ALL_SQL.replace("{as_of_year}", "{cutoff_year}")}) g
  UNION ALL SELECT DISTINCT 'followed', follower_id, movie_id FROM (WITH {FOLLOWED_CTES} SELECT * FROM ranked WHERE rk <= {{k}}) f
  UNION ALL SELECT 'popular', user_id, movie_id FROM (
    SELECT u.id AS user_id, p.movie_id, row_number() OVER (PARTITION BY u.id ORDER BY p.n DESC, p.movie_id) AS rk
    FROM users u CROSS JOIN p WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.user_id = u.id AND w.movie_id = p.movie_id)) m
  WHERE rk <= {{k}}),
hits AS (SELECT pairs.*, EXISTS (SELECT 1 FROM main.watch_history h WHERE h.user_id = pairs.user_id
           AND h.movie_id = pairs.movie_id AND h.watched_at >= TIMESTAMP '{{cutoff}}') AS hit FROM pairs)
SELECT r.recommender, count(DISTINCT user_id), count(user_id), count(*) FILTER (WHERE hit),
       count(*) FILTER (WHERE hit) / nullif(count(user_id), 0)
FROM (VALUES ('genre'), ('followed'), ('popular')) r(recommender) LEFT JOIN hits ON hits.recommender = r.recommender
GROUP BY r.recommender
"""
