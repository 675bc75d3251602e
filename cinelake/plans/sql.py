"""Make the catalog callable from Spark SQL.

Registers the stored tables (users without the password column), the three
views and four read-only functions under their names:

* ``highest_rated_genre(user_id)`` returns a genre name;
* ``movie_recommend(user_id)`` and ``get_ids(follower, followed)`` and
  ``recommend_by_followed_rating(follower, followed)`` are table functions.

The functions filter results computed for everyone at once (favourite
genres, genre recommendations and follow recommendations), which can be
materialised in ``store`` so that each call is a filtered read instead of a
fresh all-users plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import recommend, views
from cinelake.operators.recommend import follow_edges
from cinelake.tables import Tables

TABLES = ("users", "user_follows", "movie", "ratings", "genre", "movie_genre", "watch_history", "watchlist")

FUNCTIONS = (
    """CREATE OR REPLACE TEMPORARY FUNCTION highest_rated_genre(uid BIGINT)
       RETURNS STRING
       RETURN (SELECT max(name) FROM catalog_favourite_genres WHERE user_id = uid)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION movie_recommend(uid BIGINT)
       RETURNS TABLE (rank INT, movie_id BIGINT, title STRING, release_year INT)
       RETURN SELECT rank, movie_id, title, release_year FROM catalog_genre_recommendations WHERE user_id = uid""",
    """CREATE OR REPLACE TEMPORARY FUNCTION get_ids(follower STRING, followed STRING)
       RETURNS TABLE (follower_id BIGINT, followed_id BIGINT)
       RETURN SELECT follower_id, followed_id FROM catalog_named_edges
              WHERE follower_name = follower AND followed_name = followed""",
    """CREATE OR REPLACE TEMPORARY FUNCTION recommend_by_followed_rating(follower STRING, followed STRING)
       RETURNS TABLE (rank INT, user_id BIGINT, movie_id BIGINT, title STRING, rating DECIMAL(2,1))
       RETURN SELECT rank, user_id, movie_id, title, rating FROM catalog_followed_recommendations
              WHERE follower_name = follower AND followed_name = followed""",
)


def _named(df: DataFrame, t: Tables, id_col: str, name_col: str) -> DataFrame:
    names = t.users.select(F.col("id").alias(id_col), F.col("username").alias(name_col))
    return df.join(names, id_col)


def register_sql(spark: SparkSession, t: Tables, as_of: dt.date, store: str | None = None) -> list[str]:
    """Register tables, views and functions; returns the registered names."""
    for name in TABLES:
        df = t[name].drop("password") if name == "users" else t[name]
        df.createOrReplaceTempView(name)
    views.recent_watches(t).createOrReplaceTempView("recent_watches")
    views.movie_genre_view(t).createOrReplaceTempView("movie_genre_view")
    views.user_rated_movies(t).createOrReplaceTempView("user_rated_movies")
    edges = _named(_named(follow_edges(t, self_follows=True), t, "follower_id", "follower_name"),
                   t, "followed_id", "followed_name")
    followed = _named(_named(recommend.recommend_by_followed_all(t), t, "follower_id", "follower_name"),
                      t, "user_id", "followed_name")
    derived = {
        "catalog_favourite_genres": recommend.favourite_genres(t),
        "catalog_genre_recommendations": recommend.movie_recommend_all(t, as_of),
        "catalog_named_edges": edges,
        "catalog_followed_recommendations": followed,
    }
    for name, df in derived.items():
        if store:
            df.write.mode("overwrite").parquet(f"{store}/{name}")
            df = spark.read.parquet(f"{store}/{name}")
        df.createOrReplaceTempView(name)
    for statement in FUNCTIONS:
        spark.sql(statement)
    return [*TABLES, "recent_watches", "movie_genre_view", "user_rated_movies", *derived,
            "highest_rated_genre", "movie_recommend", "get_ids", "recommend_by_followed_rating"]
