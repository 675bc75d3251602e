"""What leaves the catalog: each user's own record, and changes of the recommendations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.tables import Tables

LISTS = {"ratings": ("ratings", ["rating", "rated_date"]), "watches": ("watch_history", ["watched_at"]),
         "listed": ("watchlist", ["added_at"])}


def user_data_export(t: Tables) -> DataFrame:
    """One record per stored user with all distinct rows about them; passwords are never read.

    Movie rows carry the movie's title, or null if the movie no longer
    exists.  Lists ascend by id and are empty, not null, for users without rows.
    """
    records = t.users.select(F.col("id").alias("user_id"), "username", "email").dropDuplicates(["user_id"])
    titles = t.movie.select(F.col("id").alias("movie_id"), "title").dropDuplicates(["movie_id"])

    def with_list(records: DataFrame, rows: DataFrame, item, name: str) -> DataFrame:
        lists = rows.groupBy("user_id").agg(F.array_sort(F.collect_list(item)).alias(name))
        return records.join(lists, "user_id", "left").withColumn(name, F.coalesce(name, F.array().cast(lists.schema[name].dataType)))

    for name, (table, values) in LISTS.items():
        rows = t[table].select("user_id", "movie_id", *values).distinct().join(titles, "movie_id", "left")
        records = with_list(records, rows, F.struct("movie_id", "title", *values), name)
    edges = t.user_follows.select("follower_id", "followed_id").distinct()
    for name, own, other in (("follows", "follower_id", "followed_id"), ("followers", "followed_id", "follower_id")):
        records = with_list(records, edges.select(F.col(own).alias("user_id"), other), F.col(other), name)
    return records


def known_before(t: Tables, since: dt.date) -> Tables:
    """The tables without activity at or after the start of ``since``; rows without a time stay."""
    start = F.lit(dt.datetime.combine(since, dt.time())).cast("timestamp_ntz")
    times = {"ratings": "rated_date", "watch_history": "watched_at", "watchlist": "added_at"}
    return t.replace(**{name: t[name].where(F.col(time).isNull() | (F.col(time) < start)) for name, time in times.items()})


def recommendation_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(user_id, movie_id, old_rank, new_rank) wherever the ranks differ; null means not recommended."""
    ranks = lambda df, name: df.select("user_id", "movie_id", F.col("rank").cast("int").alias(name))
    return (ranks(old, "old_rank").join(ranks(new, "new_rank"), ["user_id", "movie_id"], "full")
            .where(~F.col("old_rank").eqNullSafe(F.col("new_rank"))))
