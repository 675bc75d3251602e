"""Merge movies that are stored several times, with everything that refers to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import normalize_title
from cinelake.tables import Tables

# Tables that refer to movies: the other column of their key and the time of a row, if it has one.
REFERRING = {"ratings": ("user_id", "rated_date"), "watch_history": ("user_id", "watched_at"),
             "watchlist": ("user_id", "added_at"), "movie_genre": ("genre_id", None)}


def same_title_merges(movie: DataFrame) -> DataFrame:
    """(movie_id, kept_id): movies whose titles differ only in case, spacing or Unicode form, into the smallest id."""
    titles = movie.groupBy("title").agg(F.min("id").alias("first_id"))
    normal = titles.select("title", "first_id", normalize_title(F.col("title")).alias("normalized"))
    kept = normal.groupBy("normalized").agg(F.min("first_id").alias("kept_id"))
    return (movie.join(normal.join(kept, "normalized").select("title", "kept_id"), "title")
            .where("id != kept_id").select(F.col("id").alias("movie_id"), "kept_id").distinct())


def merge_movies(t: Tables, merges: DataFrame) -> dict[str, DataFrame]:
    """``movie`` and the tables that refer to it, without the ids given up in ``merges`` (movie_id, kept_id).

    Of rows that then share a key, the earliest stays; one without a time
    yields to one with a time, and ties go to the smallest former movie id.
    Ids that ``merges`` doesn't name stay as they are, also if no such movie
    exists.  An id that is kept must not be given up itself.
    """
    given_up = merges.select(F.col("movie_id").alias("_given_up"), "kept_id")
    merged = {"movie": t.movie.join(given_up, F.col("id") == F.col("_given_up"), "left_anti")}
    for name, (other, time) in REFERRING.items():
        rows = t[name].join(given_up, F.col("movie_id") == F.col("_given_up"), "left")
        values = [c for c in t[name].columns if c not in (other, "movie_id")]
        order = ([F.col(time).isNull().alias("_untimed"), F.col(time).alias("_time")] if time else [])
        first = F.min(F.struct(*order, F.col("movie_id").alias("_former"), *values)).alias("_row")
        merged[name] = (rows.groupBy(other, F.coalesce("kept_id", "movie_id").alias("_movie")).agg(first)
                        .select(*[F.col("_movie").alias(c) if c == "movie_id" else F.col(c) if c == other
                                  else F.col(f"_row.{c}") for c in t[name].columns]))
    return merged


def references(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows that refer to movies in one form: (table_name, movie_id, ref_id, rating, noted_at)."""
    def rows(name: str, other: str, time: str | None) -> DataFrame:
        rating = F.col("rating") if name == "ratings" else F.lit(None)
        return tables[name].select(F.lit(name).alias("table_name"), "movie_id", F.col(other).alias("ref_id"),
                                   rating.cast("decimal(2,1)").alias("rating"),
                                   (F.col(time) if time else F.lit(None)).cast("timestamp_ntz").alias("noted_at"))
    return reduce(DataFrame.unionByName, (rows(name, *columns) for name, columns in REFERRING.items()))
