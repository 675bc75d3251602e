"""Bring a catalog built from one title dump up to date with a later, complete dump.

The catalog remembers every title that ever had a movie id, also those that
were removed since.  So ids are never given out twice, and a title that
comes back gets its old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.ids import assign_ids
from cinelake.functions.text import MISSING, genre_tokens
from cinelake.operators.ingest import _WS_SQL, _ACCEPTED_SQL, CLEAN_TITLES_SQL, accepted_titles, clean_titles

VALUES = ("title", "release_year", "runtime", "genres")


def valid_titles(clean: DataFrame) -> DataFrame:
    """Cleaned rows with a valid year and runtime, once for each title key; genres are distinct names in order."""
    names = F.filter(genre_tokens(F.col("genres")), lambda name: name != F.lit(MISSING))
    return accepted_titles(clean).withColumn("genres", F.array_sort(F.array_distinct(names))).dropDuplicates(["tconst"])


def first_catalog(raw: DataFrame) -> DataFrame:
    """The catalog of a first dump: movie ids 1, 2, ... by title key."""
    titles = assign_ids(valid_titles(clean_titles(raw)), ["tconst"], 0, "movie_id")
    return titles.select("tconst", "movie_id", *VALUES, F.lit(False).alias("removed"))


def update_catalog(catalog: DataFrame, raw: DataFrame) -> DataFrame:
    """``catalog`` after the later dump ``raw``, with each title's ``change``.

    added: in the dump, but not in the catalog; removed: no longer a movie of
    the dump; changed: another title, year, runtime or set of genres;
    unchanged: all others, also those whose new row is invalid.  The change
    is null for titles that were removed before.  Added titles continue the
    ids by title key.  Applying the same dump again changes nothing.
    """
    clean = clean_titles(raw)
    listed = clean.select("tconst", F.lit(True).alias("_listed")).distinct()
    old = catalog.select("tconst", "movie_id", "removed", F.struct(*VALUES).alias("_old"))
    new = valid_titles(clean).select("tconst", F.struct(*VALUES).alias("_new"))
    known = F.col("movie_id").isNotNull() & ~F.col("removed")
    change = (F.when(~F.coalesce(known, F.lit(False)), F.when(F.col("_new").isNotNull(), "added"))
              .when(F.col("_listed").isNull(), "removed")
              .when(F.col("_new").isNotNull() & ~F.col("_new").eqNullSafe(F.col("_old")), "changed")
              .otherwise("unchanged"))
    both = old.join(new, "tconst", "full").join(listed, "tconst", "left").select(
        "tconst", "movie_id", change.alias("change"), F.coalesce("_new", "_old").alias("_now"), "_old")
    # A removed title keeps its last values, as does one that is listed no more as a valid movie.
    both = both.withColumn("_now", F.when(F.col("change").isin("added", "changed"), F.col("_now")).otherwise(F.col("_old")))
    last = catalog.agg(F.max("movie_id")).scalar()
    added = assign_ids(both.where("movie_id IS NULL").drop("movie_id"), ["tconst"], last, "movie_id")
    return both.where("movie_id IS NOT NULL").unionByName(added).select(
        "tconst", "movie_id", "change", "_now.*",
        F.coalesce(F.col("change") == "removed", F.lit(True)).alias("removed"))


def genre_names(catalog: DataFrame) -> DataFrame:
    return catalog.where("NOT removed").select(F.explode("genres").alias("name")).distinct()


def extend_genres(genre: DataFrame, catalog: DataFrame) -> DataFrame:
    """``genre`` with the catalog's new names after it; existing ids stay."""
    new = genre_names(catalog).join(genre, "name", "left_anti")
    return genre.unionByName(assign_ids(new, ["name"], genre.agg(F.max("id")).scalar()).select("id", "name"))


def catalog_tables(catalog: DataFrame, genre: DataFrame) -> dict[str, DataFrame]:
    """The movie, genre and movie_genre tables of the catalog as it stands."""
    current = catalog.where("NOT removed")
    named = current.select("movie_id", F.explode("genres").alias("name")).join(genre, "name")
    return {"movie": current.select(F.col("movie_id").alias("id"), "title", "release_year", "runtime"), "genre": genre,
            "movie_genre": named.select("movie_id", F.col("id").alias("genre_id"))}


_TITLES_SQL = f"""
SELECT DISTINCT tconst, title, release_year, runtime, coalesce(list_sort(list_distinct(list_filter(list_transform(
       string_split(genres, ','), lambda g: trim(g, {_WS_SQL})), lambda g: g <> '\\N'))), []) AS genres
FROM ({_ACCEPTED_SQL}) a
"""

UPDATE_CATALOG_SQL = f"""
WITH a AS (SELECT *, row_number() OVER (ORDER BY tconst) AS movie_id FROM ({_TITLES_SQL}) t),
b AS ({_TITLES_SQL.replace("title_basics", "title_basics_next")}),
listed AS (SELECT DISTINCT tconst FROM ({CLEAN_TITLES_SQL.replace("title_basics", "title_basics_next")}) c),
x AS (SELECT coalesce(a.tconst, b.tconst) AS tconst, a.movie_id,
             CASE WHEN a.tconst IS NULL THEN 'added'
                  WHEN a.tconst NOT IN (SELECT tconst FROM listed) THEN 'removed'
                  WHEN b.tconst IS NOT NULL AND (a.title, a.release_year, a.runtime, a.genres)
                       IS DISTINCT FROM (b.title, b.release_year, b.runtime, b.genres) THEN 'changed'
                  ELSE 'unchanged' END AS change,
             b.tconst IS NOT NULL AS newer, a, b
      FROM a FULL JOIN b ON a.tconst = b.tconst)
SELECT tconst, coalesce(movie_id, (SELECT count(*) FROM a) + row_number() OVER (PARTITION BY movie_id IS NULL ORDER BY tconst)),
       change, CASE WHEN newer THEN b.title ELSE a.title END, CASE WHEN newer THEN b.release_year ELSE a.release_year END,
       CASE WHEN newer THEN b.runtime ELSE a.runtime END, CASE WHEN newer THEN b.genres ELSE a.genres END
FROM x
"""
