"""Runnable jobs over a folder of catalog tables.

Every function here takes a SparkSession and the folder that holds the
tables as ``{name}.parquet`` files, runs one operator with the job's
parameters and returns the result as a DataFrame.  Jobs whose purpose is
to produce a table write it to a fresh folder under the session's shared
checkpoint folder (or under ``out`` when given) and return the written
rows, so the caller reads materialised data rather than re-running the
plan.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import analytics, backtest, catalog_update, exports, graph, histories, ingest, integrity, \
    learned, maintenance, merge, ratings, recommend, restore, similarity, title_search, views
from cinelake.plans import nightly
from cinelake.schemas import SCHEMAS
from cinelake.sources.files import read_title_dump, write_csv
from cinelake.streaming import delays as delay_stream
from cinelake.streaming import genres as genre_stream
from cinelake.streaming import history as history_stream
from cinelake.streaming import requests as request_stream
from cinelake.streaming.common import read_batches, read_if_present, run_to_end, stream_table
from cinelake.session import cut_lineage, work_dir
from cinelake.sources.tables_io import append_table
from cinelake.tables import Tables, load_tables

# Snapshot date of the catalog: the recommenders treat movies up to this
# year as released.  Pass ``as_of=datetime.date.today()`` for live runs.
AS_OF = dt.date(2024, 12, 31)
# Time stamped on rows that jobs add (history rows, for instance).
NOW = dt.datetime(2025, 1, 1, 0, 0, 0)
# The user whose one-call results the lookup jobs show.
USER_ID = 1
# Default ids removed by the delete jobs.
DELETE_USER_IDS = (1, 2, 3)
DELETE_MOVIE_IDS = (1, 2, 3)
DELETE_GENRE_IDS = (1, 2)
# First day whose rating requests the second of two nights applies.
SPLIT = dt.date(2024, 1, 1)
# Date up to which the recommenders know everything when they are judged by later watches.
CUTOFF = dt.date(2024, 1, 1)
# First day of the activity that recommendation changes are reported for.
SINCE = dt.date(2024, 12, 1)
# Fewest valid ratings a movie needs to enter the top-rated list.
MIN_RATINGS = 20


def write_result(spark: SparkSession, df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``out`` (or a fresh work folder) and return the written rows."""
    path = out or work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---- views and lookups ------------------------------------------------------

def recent_watches(spark: SparkSession, path: str) -> DataFrame:
    return views.recent_watches(load_tables(spark, path))


def movie_genre_view(spark: SparkSession, path: str) -> DataFrame:
    return views.movie_genre_view(load_tables(spark, path))


def user_rated_movies(spark: SparkSession, path: str) -> DataFrame:
    return views.user_rated_movies(load_tables(spark, path))


def _followed_pair(spark: SparkSession, path: str, followed_id: int = USER_ID) -> tuple[str | None, str | None]:
    """Usernames of ``followed_id`` and of its follower with the smallest id."""
    t = load_tables(spark, path)
    row = (t.user_follows.where((F.col("followed_id") == followed_id) & (F.col("follower_id") != followed_id))
           .join(t.users.select(F.col("id").alias("follower_id"), F.col("username").alias("a")), "follower_id")
           .join(t.users.select(F.col("id").alias("followed_id"), F.col("username").alias("b")), "followed_id")
           .orderBy("follower_id").select("a", "b").first())
    return (row["a"], row["b"]) if row else (None, None)


def get_ids(spark: SparkSession, path: str, follower: str | None = None, followed: str | None = None) -> DataFrame:
    """Edge lookup; by default for the lowest-id follower of user 1."""
    if follower is None and followed is None:
        follower, followed = _followed_pair(spark, path)
    return views.get_ids(load_tables(spark, path), follower, followed)


def movies_by_title(spark: SparkSession, path: str, title: str | None = None) -> DataFrame:
    """Title lookup; by default for the title shared by the most movies."""
    t = load_tables(spark, path)
    if title is None:
        row = (t.movie.groupBy("title").count()
               .orderBy(F.desc("count"), "title").select("title").first())
        title = row["title"] if row else None
    return views.movies_by_title(t, title)


def released_movies(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return views.released_movies(load_tables(spark, path), as_of)


def user_ratings(spark: SparkSession, path: str, user_id: int = USER_ID) -> DataFrame:
    return views.user_ratings(load_tables(spark, path), user_id)


def movies_in_genre(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Genre lookup; by default for the genre with the smallest id."""
    t = load_tables(spark, path)
    if name is None:
        row = t.genre.orderBy("id").select("name").first()
        name = row["name"] if row else None
    return views.movies_in_genre(t, name)


def unwatched_watchlist(spark: SparkSession, path: str) -> DataFrame:
    return views.unwatched_watchlist(load_tables(spark, path))


# ---- recommendations --------------------------------------------------------

def recommender_backtest(spark: SparkSession, path: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Recommend from what was known at ``cutoff`` and count what was watched later."""
    return backtest.recommender_backtest(load_tables(spark, path), cutoff)


def recommendation_changes(spark: SparkSession, path: str, since: dt.date = SINCE, as_of: dt.date = AS_OF,
                           out: str | None = None) -> DataFrame:
    """Bring the stored genre recommendations up to date and publish only what changed.

    The recommendations that the last run left in ``out`` are the old ones;
    the first run builds them from the activity before ``since``.
    """
    root = out or work_dir(spark, "recommendation_changes")
    t = load_tables(spark, path)
    new = cut_lineage(recommend.movie_recommend_all(t, as_of))
    old = read_if_present(spark, f"{root}/recommendations", new.schema)
    if old.isEmpty():
        old = recommend.movie_recommend_all(exports.known_before(t, since), as_of)
    changes = write_result(spark, exports.recommendation_changes(old, new), "changes", f"{root}/changes")
    new.write.mode("overwrite").parquet(f"{root}/recommendations")
    return changes


def genre_avg_ratings(spark: SparkSession, path: str) -> DataFrame:
    return recommend.genre_avg_ratings(load_tables(spark, path))


def highest_rated_genre(spark: SparkSession, path: str, user_id: int = USER_ID) -> DataFrame:
    return recommend.highest_rated_genre(load_tables(spark, path), user_id)


def highest_rated_genre_all(spark: SparkSession, path: str) -> DataFrame:
    return recommend.highest_rated_genre_all(load_tables(spark, path))


def movie_recommend(spark: SparkSession, path: str, user_id: int = USER_ID, as_of: dt.date = AS_OF) -> DataFrame:
    return recommend.movie_recommend(load_tables(spark, path), user_id, as_of)


def movie_recommend_all(spark: SparkSession, path: str, as_of: dt.date = AS_OF,
                        out: str | None = None) -> DataFrame:
    """Write the genre recommendations table for every user."""
    recs = recommend.movie_recommend_all(load_tables(spark, path), as_of)
    return write_result(spark, recs, "movie_recommend_all", out)


def recommend_by_followed_rating(spark: SparkSession, path: str, follower: str | None = None,
                                 followed: str | None = None) -> DataFrame:
    """Followed-user recommendations; by default for the lowest-id follower of user 1."""
    if follower is None and followed is None:
        follower, followed = _followed_pair(spark, path)
    return recommend.recommend_by_followed_rating(load_tables(spark, path), follower, followed)


def recommend_by_followed_all(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the followed-user recommendations table for every edge."""
    recs = recommend.recommend_by_followed_all(load_tables(spark, path))
    return write_result(spark, recs, "recommend_by_followed_all", out)


def cold_start_users(spark: SparkSession, path: str) -> DataFrame:
    return recommend.cold_start_users(load_tables(spark, path))


def recommendation_coverage(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return recommend.recommendation_coverage(load_tables(spark, path), as_of)


def followed_recommendation_coverage(spark: SparkSession, path: str) -> DataFrame:
    return recommend.followed_recommendation_coverage(load_tables(spark, path))


def follow_feed(spark: SparkSession, path: str) -> DataFrame:
    return recommend.follow_feed(load_tables(spark, path))


def sql_parameters() -> dict[str, object]:
    """The job parameters, for filling in the DuckDB check SQL of each query."""
    return {"as_of_year": AS_OF.year, "user_id": USER_ID, "k": recommend.K, "min_ratings": MIN_RATINGS,
            "now": NOW.isoformat(sep=" "), "cutoff": CUTOFF.isoformat(), "cutoff_year": CUTOFF.year,
            "user_ids": ", ".join(map(str, DELETE_USER_IDS)),
            "movie_ids": ", ".join(map(str, DELETE_MOVIE_IDS)),
            "genre_ids": ", ".join(map(str, DELETE_GENRE_IDS))}


# ---- integrity ----------------------------------------------------------------

def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_not_null(load_tables(spark, path))


def check_primary_key(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_primary_key(load_tables(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_unique(load_tables(spark, path))


def check_foreign_key(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_foreign_key(load_tables(spark, path))


def check_rating_range(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_rating_range(load_tables(spark, path))


def ratings_missing_history(spark: SparkSession, path: str) -> DataFrame:
    return integrity.ratings_missing_history(load_tables(spark, path))


def integrity_report(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the integrity report table: one violation count per check and target."""
    return write_result(spark, integrity.integrity_report(load_tables(spark, path)), "integrity_report", out)


# ---- maintenance --------------------------------------------------------------

def dedupe_ratings(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write ratings with every stored row once to a new location."""
    return write_result(spark, maintenance.dedupe_ratings(load_tables(spark, path)), "ratings_deduped", out)


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], name: str, out: str | None = None) -> str:
    """Write each table to ``{out}/{table}`` and return ``out``."""
    root = out or work_dir(spark, name)
    for table, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{table}")
    return root


def delete_users(spark: SparkSession, path: str, ids=DELETE_USER_IDS, out: str | None = None) -> DataFrame:
    """Delete users with cascades; write the five tables and return rows removed per table."""
    kept, removed = maintenance.delete_users(load_tables(spark, path), ids)
    write_tables(spark, kept, "delete_users", out)
    return removed


def delete_movies(spark: SparkSession, path: str, ids=DELETE_MOVIE_IDS, out: str | None = None) -> DataFrame:
    """Delete movies with cascades; write the five tables and return rows removed per table."""
    kept, removed = maintenance.delete_movies(load_tables(spark, path), ids)
    write_tables(spark, kept, "delete_movies", out)
    return removed


def delete_genres(spark: SparkSession, path: str, ids=DELETE_GENRE_IDS, out: str | None = None) -> DataFrame:
    """Delete genres and their links; write both tables and return rows removed per table."""
    kept, removed = maintenance.delete_genres(load_tables(spark, path), ids)
    write_tables(spark, kept, "delete_genres", out)
    return removed


def purge_orphans(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the child tables without dangling rows and return rows removed per reference."""
    kept, removed = maintenance.purge_orphans(load_tables(spark, path))
    write_tables(spark, kept, "purge_orphans", out)
    return removed


# ---- analytics ------------------------------------------------------------------


def movie_rating_stats(spark: SparkSession, path: str) -> DataFrame:
    return analytics.movie_rating_stats(load_tables(spark, path))


def genre_popularity(spark: SparkSession, path: str) -> DataFrame:
    return analytics.genre_popularity(load_tables(spark, path))


def user_activity_summary(spark: SparkSession, path: str) -> DataFrame:
    return analytics.user_activity_summary(load_tables(spark, path))


def genre_cooccurrence(spark: SparkSession, path: str) -> DataFrame:
    return analytics.genre_cooccurrence(load_tables(spark, path))


def runtime_stats_by_genre(spark: SparkSession, path: str) -> DataFrame:
    return analytics.runtime_stats_by_genre(load_tables(spark, path))


def decade_genre_counts(spark: SparkSession, path: str) -> DataFrame:
    return analytics.decade_genre_counts(load_tables(spark, path))


def watchlist_conversion(spark: SparkSession, path: str) -> DataFrame:
    return analytics.watchlist_conversion(load_tables(spark, path))


def monthly_activity(spark: SparkSession, path: str) -> DataFrame:
    return analytics.monthly_activity(load_tables(spark, path))


def daily_active_users(spark: SparkSession, path: str) -> DataFrame:
    return analytics.daily_active_users(load_tables(spark, path))


def retention_cohorts(spark: SparkSession, path: str) -> DataFrame:
    return analytics.retention_cohorts(load_tables(spark, path))


def watch_sessions(spark: SparkSession, path: str) -> DataFrame:
    return analytics.watch_sessions(load_tables(spark, path))


def user_rating_bias(spark: SparkSession, path: str) -> DataFrame:
    return analytics.user_rating_bias(load_tables(spark, path))


def approx_distinct_watchers(spark: SparkSession, path: str) -> DataFrame:
    return analytics.approx_distinct_watchers(load_tables(spark, path))


def approx_rating_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return analytics.approx_rating_quantiles(load_tables(spark, path))


def sampled_watch_history(spark: SparkSession, path: str) -> DataFrame:
    return analytics.sampled_watch_history(load_tables(spark, path))


def user_watch_time(spark: SparkSession, path: str) -> DataFrame:
    return analytics.user_watch_time(load_tables(spark, path))


def genre_rating_trends(spark: SparkSession, path: str) -> DataFrame:
    return analytics.genre_rating_trends(load_tables(spark, path))


def top_rated_movies(spark: SparkSession, path: str, k: int = 10, min_ratings: int = MIN_RATINGS) -> DataFrame:
    return analytics.top_rated_movies(load_tables(spark, path), k, min_ratings)


# ---- follow graph -------------------------------------------------------------------

def most_followed_users(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    return graph.most_followed_users(load_tables(spark, path), k)


def mutual_follows(spark: SparkSession, path: str) -> DataFrame:
    return graph.mutual_follows(load_tables(spark, path))


def follow_suggestions(spark: SparkSession, path: str) -> DataFrame:
    return graph.follow_suggestions(load_tables(spark, path))


def follow_components(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the component of every user."""
    return write_result(spark, graph.follow_components(load_tables(spark, path)), "follow_components", out)


def follow_cores(spark: SparkSession, path: str) -> DataFrame:
    return graph.follow_cores(load_tables(spark, path))


def follow_influence_rank(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the PageRank of every user."""
    return write_result(spark, graph.follow_influence_rank(load_tables(spark, path)), "follow_influence_rank", out)


# ---- catalog ingest -----------------------------------------------------------------

def _dump(spark: SparkSession, path: str) -> DataFrame:
    return read_title_dump(spark, f"{path.rstrip('/')}/title_basics.parquet")


def _append(df: DataFrame, folder: str) -> DataFrame:
    """Append ``df`` to the table layer at ``folder`` as one new run folder; return the appended rows."""
    path = f"{folder}/run-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _layered(spark: SparkSession, path: str, out: str | None, names: tuple[str, ...]) -> Tables:
    """The stored tables plus any rows earlier runs appended under ``out``."""
    t = load_tables(spark, path)
    if not out:
        return t
    for name in names:
        t = t.with_rows(name, read_if_present(spark, f"{out}/{name}", SCHEMAS[name], recursiveFileLookup="true"))
    return t


def clean_titles(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Keep exact ``movie`` rows of the dump; write the cleaned movies file (title, year, runtime, genres)."""
    clean = ingest.clean_titles(_dump(spark, path))
    write_csv(clean.select("title", "year", "runtime", "genres"), out or work_dir(spark, "movies_csv"))
    return clean


def extract_genres(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Distinct genre names of the dump's movies; write them as a one-column file without header."""
    names = ingest.extract_genres(ingest.clean_titles(_dump(spark, path)))
    write_csv(names, out or work_dir(spark, "genres_csv"), header=False)
    return names


def title_dump_rejects(spark: SparkSession, path: str) -> DataFrame:
    return ingest.title_dump_rejects(ingest.clean_titles(_dump(spark, path)))


def title_id_map(spark: SparkSession, path: str) -> DataFrame:
    return ingest.title_id_map(load_tables(spark, path).movie)


def shared_titles(spark: SparkSession, path: str) -> DataFrame:
    return ingest.shared_titles(load_tables(spark, path).movie)


def title_variants(spark: SparkSession, path: str) -> DataFrame:
    return ingest.title_variants(load_tables(spark, path).movie)


def misspelt_titles(spark: SparkSession, path: str) -> DataFrame:
    """Nearest stored titles of the unknown ones in the rating requests and the title dump."""
    t = load_tables(spark, path)
    return title_search.misspelt_titles({"request": t.rating_requests, "dump": ingest.clean_titles(_dump(spark, path))}, t.movie)


def load_movies(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Append the dump's valid movie rows to ``movie`` with new ids; quarantine the rest."""
    root = out or work_dir(spark, "load_movies")
    clean = ingest.clean_titles(_dump(spark, path))
    ingest.title_dump_rejects(clean).write.mode("overwrite").parquet(f"{root}/movie_quarantine")
    t = _layered(spark, path, out, ("movie",))
    new = _append(ingest.load_movies(clean, t.movie), f"{root}/movie_source")
    append_table(new, f"{root}/movie", "movie", t)
    return new


def load_genres(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Append genre names not seen before, refusing to write a name twice."""
    root = out or work_dir(spark, "load_genres")
    t = _layered(spark, path, out, ("genre",))
    new = cut_lineage(ingest.load_genres(ingest.clean_titles(_dump(spark, path)), t.genre))
    append_table(new, f"{root}/genre", "genre", t)
    return new


def link_movie_genres(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Append new title-resolved genre links to ``movie_genre``; report unmatched titles and tokens."""
    root = out or work_dir(spark, "link_movie_genres")
    t = _layered(spark, path, out, ("movie", "genre", "movie_genre"))
    pairs, unmatched = ingest.link_movie_genres(ingest.clean_titles(_dump(spark, path)), t.movie, t.genre,
                                                t.movie_genre)
    unmatched.write.mode("overwrite").parquet(f"{root}/link_rejects")
    pairs = cut_lineage(pairs)
    append_table(pairs, f"{root}/movie_genre", "movie_genre", t)
    return pairs


def ingest_catalog(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Rebuild movie, genre and movie_genre from the dump; a rerun replaces them."""
    root = out or work_dir(spark, "ingest_catalog")
    built = ingest.ingest_catalog(_dump(spark, path))
    for name in ("movie", "genre", "movie_genre", "quarantine"):
        built[name].write.mode("overwrite").parquet(f"{root}/{name}")
    return built["catalog"]


def update_catalog(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Build the catalog from the first title dump, bring it up to date with the next one and write its tables."""
    root = out or work_dir(spark, "update_catalog")
    later = read_title_dump(spark, f"{path.rstrip('/')}/title_basics_next.parquet")
    start = cut_lineage(catalog_update.first_catalog(_dump(spark, path)))
    genre = ingest.assign_ids(catalog_update.genre_names(start), ["name"], 0).select("id", "name")
    catalog = write_result(spark, catalog_update.update_catalog(start, later), "catalog", f"{root}/catalog")
    for name, table in catalog_update.catalog_tables(catalog, cut_lineage(catalog_update.extend_genres(genre, catalog))).items():
        table.write.mode("overwrite").parquet(f"{root}/{name}")
    rejects = ingest.title_dump_rejects(ingest.clean_titles(later)).withColumn("reason", F.concat(F.lit("invalid_"), "field"))
    rejects.write.mode("overwrite").parquet(f"{root}/quarantine")
    return catalog.where("change IS NOT NULL").select("tconst", "movie_id", "change", *catalog_update.VALUES)


def restore_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load the stored tables into new ones that keep every constraint; report the refused rows."""
    root = out or work_dir(spark, "restore_tables")
    exported, loaded, refused = load_tables(spark, path), Tables(), {}
    for name in restore.LOAD_ORDER:
        checked = cut_lineage(restore.check_rows(exported[name], name, loaded))
        loaded = loaded.replace(**{name: write_result(spark, restore.loaded_rows(checked), name, f"{root}/{name}.parquet")})
        refused[name] = write_result(spark, restore.refused_rows(checked), name, f"{root}/refused/{name}")
    return restore.refusal_report(refused)


# ---- ratings --------------------------------------------------------------------------

def resolve_names(spark: SparkSession, path: str) -> DataFrame:
    return ratings.resolve_names(load_tables(spark, path))


def give_rating(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Apply the stored rating requests as one batch.

    The outcomes are written first and everything else derives from the
    written copy, so the appends cannot see themselves.  History is
    appended before ratings: a retry after a failure between the two finds
    the history rows present and adds only the ratings.
    """
    root = out or work_dir(spark, "give_rating")
    t = _layered(spark, path, out, ("ratings", "watch_history"))
    outcomes = _append(ratings.rating_outcomes(t), f"{root}/rating_outcomes")
    return _store_outcomes(t, outcomes, root)


def _store_outcomes(t: Tables, outcomes: DataFrame, root: str) -> DataFrame:
    parts = ratings.split_outcomes(t, outcomes)
    append_table(parts["watch_history"], f"{root}/watch_history", "watch_history", t)
    append_table(parts["ratings"], f"{root}/ratings", "ratings", t)
    _append(parts["rejects"], f"{root}/rating_rejects")
    return parts["outcomes"]


def repair_rejected_requests(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Apply the stored requests, then those rejected only because a name or title is spelt differently."""
    root = out or work_dir(spark, "repair_rejected_requests")
    t = _layered(spark, path, root, ("ratings", "watch_history"))
    outcomes = _append(ratings.rating_outcomes(t), f"{root}/rating_outcomes")
    _store_outcomes(t, outcomes, root)
    t = _layered(spark, path, root, ("ratings", "watch_history"))
    repaired = _append(ratings.repair_rejected(t, outcomes), f"{root}/repaired_outcomes")
    return _store_outcomes(t, repaired, f"{root}").select("request_id", "user_id", "movie_id", "rating", "outcome")


def merge_movies(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Merge movies with the same normalised title; write all tables and return the rows that refer to movies."""
    root = out or work_dir(spark, "merge_movies")
    t = load_tables(spark, path)
    merged = merge.merge_movies(t, cut_lineage(merge.same_title_merges(t.movie)))
    return merge.references({name: write_result(spark, rows, name, f"{root}/{name}.parquet") for name, rows in merged.items()})


def add_to_watch_history(spark: SparkSession, path: str, now: dt.datetime = NOW, out: str | None = None) -> DataFrame:
    """Append history rows for rated pairs that have none, stamped ``now``."""
    root = out or work_dir(spark, "add_to_watch_history")
    t = _layered(spark, path, out, ("watch_history",))
    return _append(ratings.add_to_watch_history(t, now), f"{root}/watch_history")


# ---- streams ----------------------------------------------------------------------------
# Each stream job reads a stored table as a stream source, runs until
# everything available is processed, and returns the final result.

def _table_stream(spark: SparkSession, path: str, name: str) -> DataFrame:
    return stream_table(spark, path, name, SCHEMAS[name])


def stream_watch_history(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Run the rating trigger over the ratings feed; return the history rows it appended."""
    root = out or work_dir(spark, "stream_watch_history")
    run_to_end(history_stream.stream_watch_history(
        load_tables(spark, path), _table_stream(spark, path, "ratings"), f"{root}/watch_history",
        f"{root}/_checkpoint"))
    return read_batches(spark, f"{root}/watch_history", SCHEMAS["watch_history"]).drop("batch_id")


def _logged_feed(spark: SparkSession, path: str, root: str) -> str:
    """Log the request feed from where the last run stopped; return the log's folder."""
    run_to_end(request_stream.stream_requests(_table_stream(spark, path, "rating_requests"), f"{root}/requests",
                                              f"{root}/_checkpoint"))
    return f"{root}/requests"


def watch_to_rating_delay(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Match watches with ratings of the following 24 hours while both stream in."""
    root = out or work_dir(spark, "watch_to_rating_delay")
    run_to_end(delay_stream.stream_delays(_table_stream(spark, path, "watch_history"), _table_stream(spark, path, "ratings"),
                                          root, f"{root}/_checkpoint"))
    return delay_stream.stored_delays(spark, root)


def stream_give_rating(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Apply the rating request feed as a stream; return every request's outcome."""
    root = out or work_dir(spark, "stream_give_rating")
    return request_stream.settle_ratings(load_tables(spark, path), _logged_feed(spark, path, root), f"{root}/settled")


def stream_requests_per_hour(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Count the request feed per hour as it streams; write and return the final counts."""
    root = out or work_dir(spark, "stream_requests_per_hour")
    counts = request_stream.hourly_requests(spark, _logged_feed(spark, path, root))
    return write_result(spark, counts, "hourly_requests", f"{root}/hourly_requests")


def stream_trending_titles(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Each day's five most-requested titles from the request feed."""
    root = out or work_dir(spark, "stream_trending_titles")
    return request_stream.trending_titles(spark, _logged_feed(spark, path, root))


def stream_favourite_genre(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Keep favourite genres current over the ratings feed; return the current favourites."""
    root = out or work_dir(spark, "stream_favourite_genre")
    run_to_end(genre_stream.stream_favourite_genre(
        load_tables(spark, path), _table_stream(spark, path, "ratings"), root, f"{root}/_checkpoint"))
    return genre_stream.current_favourites(spark, root)


# ---- similarity and learned model ------------------------------------------------------

def similar_movies(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write each movie's ten most similar movies."""
    return write_result(spark, similarity.similar_movies(load_tables(spark, path)), "similar_movies", out)


def watched_together(spark: SparkSession, path: str, min_share: float = histories.MIN_SHARE) -> DataFrame:
    return histories.watched_together(load_tables(spark, path).watch_history, min_share)


def next_watch(spark: SparkSession, path: str) -> DataFrame:
    return histories.next_watch(load_tables(spark, path).watch_history)


def taste_neighbours(spark: SparkSession, path: str) -> DataFrame:
    return histories.taste_neighbours(load_tables(spark, path).watch_history)


def learned_rating_model(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Train the rating model, save it, and return predictions for the held-out pairs."""
    root = out or work_dir(spark, "learned_rating_model")
    held, _ = learned.learned_rating_model(load_tables(spark, path), f"{root}/model")
    return write_result(spark, held, "held_out_predictions", f"{root}/held_out_predictions")


def learned_recommend_all(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Train the rating model on all valid ratings and write each user's top ten unseen movies."""
    root = out or work_dir(spark, "learned_recommend_all")
    t = load_tables(spark, path)
    model = learned.fit(learned.model_ratings(t))
    model.save(f"{root}/model")
    model = learned.RatingModel.load(spark, f"{root}/model")
    return write_result(spark, learned.learned_recommend_all(t, model), "recommendations", f"{root}/recommendations")


# ---- exports -------------------------------------------------------------------------

def user_data_export(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write every user's record, in order of the id so that reading one user's skips the rest."""
    records = exports.user_data_export(load_tables(spark, path))
    return write_result(spark, records.repartitionByRange("user_id").sortWithinPartitions("user_id"), "user_data_export", out)


# ---- SQL surface and the scheduled refresh ---------------------------------------------

def register_sql(spark: SparkSession, path: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """Register tables, views and functions; return every user's favourite genre through SQL."""
    from cinelake.plans.sql import register_sql as register
    register(spark, load_tables(spark, path), as_of, out or work_dir(spark, "sql_store"))
    return spark.sql("SELECT u.id AS user_id, highest_rated_genre(u.id) AS name FROM users u")


def nightly_refresh(spark: SparkSession, path: str, as_of: dt.date = AS_OF, out: str | None = None,
                    earlier: tuple[str, ...] = ()) -> DataFrame:
    """Ingest the stored title dump, apply the stored requests and rebuild the recommendation tables.

    ``earlier`` names the ``out`` folders of the nights before, whose rows count as stored.
    """
    t = load_tables(spark, path)
    for night in earlier:
        t = nightly.with_night(t, night)
    return nightly.nightly_refresh(spark, t, _dump(spark, path), t.rating_requests, as_of,
                                   out or work_dir(spark, "nightly"))


def consecutive_nights(spark: SparkSession, path: str, split: dt.date = SPLIT, as_of: dt.date = AS_OF,
                       out: str | None = None) -> DataFrame:
    """Refresh on two nights in a row; return the recommendations after the second.

    The first night takes the title dump and the requests made before
    ``split``, the second the titles that are new in the next dump and all
    other requests.
    """
    root = out or work_dir(spark, "nights")
    t = load_tables(spark, path)
    dump = _dump(spark, path)
    new_titles = read_title_dump(spark, f"{path.rstrip('/')}/title_basics_next.parquet").join(dump, "tconst", "left_anti")
    early = F.coalesce(F.col("requested_at") < F.lit(split).cast("timestamp_ntz"), F.lit(False))
    nightly.nightly_refresh(spark, t, dump, t.rating_requests.where(early), as_of, f"{root}/night_1")
    nightly.nightly_refresh(spark, nightly.with_night(t, f"{root}/night_1"), new_titles, t.rating_requests.where(~early),
                            as_of, f"{root}/night_2")
    return spark.read.parquet(f"{root}/night_2/movie_recommendations")
