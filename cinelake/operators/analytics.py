"""Catalog and activity analytics: rating statistics, genre profiles and activity over time.

All aggregations run on distinct fact rows (a batch loaded twice must not
count twice) and group before they join, so the hot movie or a prolific
user reaches the shuffle as one partial-aggregate row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.blocks import join_spread
from cinelake.functions.facts import distinct_pairs, exact_mean, tenths, valid_ratings
from cinelake.operators.recommend import genre_links
from cinelake.tables import Tables

# Movies whose watcher sketches a task holds at once.
SKETCHES_PER_TASK = 4_000


def _movie_ids(t: Tables) -> DataFrame:
    return t.movie.select(F.col("id").alias("movie_id"))


def movie_rating_stats(t: Tables) -> DataFrame:
    """Per existing movie with valid ratings: count, exact mean, minimum and maximum."""
    per = (valid_ratings(t.ratings).groupBy("movie_id")
           .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum(tenths("rating")).alias("sum_tenths"),
                F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating")))
    return (per.join(t.movie.select(F.col("id").alias("movie_id"), "title"), "movie_id")
            .select("movie_id", "title", "n_ratings",
                    exact_mean(F.col("sum_tenths"), F.col("n_ratings")).alias("avg_rating"),
                    "min_rating", "max_rating"))


def top_rated_movies(t: Tables, k: int = 10, min_ratings: int = 20) -> DataFrame:
    """The ``k`` best mean ratings among movies with at least ``min_ratings`` valid ratings."""
    stats = movie_rating_stats(t).where(F.col("n_ratings") >= min_ratings)
    order = [F.desc("avg_rating"), F.desc("n_ratings"), F.asc("movie_id")]
    top = stats.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "movie_id", "title", "n_ratings", "avg_rating")


def genre_popularity(t: Tables) -> DataFrame:
    """Per genre: linked movies, valid ratings, raters, mean rating and watchers."""
    links = genre_links(t).join(_movie_ids(t), "movie_id", "left_semi").select("movie_id", "genre_id")
    n_movies = links.groupBy("genre_id").agg(F.count(F.lit(1)).alias("n_movies"))
    valid = valid_ratings(t.ratings).select("user_id", "movie_id", tenths("rating").alias("tenths"))
    rated = join_spread(valid, links, "movie_id", "user_id", t.ratings)
    ratings = rated.groupBy("genre_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                            F.sum("tenths").alias("sum_tenths"),
                                            F.countDistinct("user_id").alias("n_raters"))
    watchers = (join_spread(t.watch_history.select("user_id", "movie_id"), links, "movie_id", "user_id", t.watch_history)
                .select("genre_id", "user_id").distinct()
                .groupBy("genre_id").agg(F.count(F.lit(1)).alias("n_watchers")))
    genre = t.genre.select(F.col("id").alias("genre_id"), "name")
    zero = F.lit(0).cast("bigint")
    return (genre.join(n_movies, "genre_id", "left").join(ratings, "genre_id", "left")
            .join(watchers, "genre_id", "left")
            .select("genre_id", "name",
                    F.coalesce("n_movies", zero).alias("n_movies"),
                    F.coalesce("n_ratings", zero).alias("n_ratings"),
                    F.coalesce("n_raters", zero).alias("n_raters"),
                    exact_mean(F.col("sum_tenths"), F.col("n_ratings")).alias("avg_rating"),
                    F.coalesce("n_watchers", zero).alias("n_watchers")))


def user_activity_summary(t: Tables) -> DataFrame:
    """One activity profile per stored user, zero counts when nothing exists.

    All five relations are tagged and unioned, made distinct per (user,
    kind, other id) and pivoted by a second aggregation, so the whole
    profile costs two shuffles instead of five joins.
    """
    def tag(df: DataFrame, user: str, other: str, kind: str, ts: Column) -> DataFrame:
        return df.select(F.col(user).alias("user_id"), F.lit(kind).alias("kind"),
                         F.col(other).alias("other_id"), ts.alias("ts"))

    events = (tag(t.ratings, "user_id", "movie_id", "rated", F.col("rated_date"))
              .unionByName(tag(t.watch_history, "user_id", "movie_id", "watched", F.col("watched_at")))
              .unionByName(tag(t.watchlist, "user_id", "movie_id", "listed", F.col("added_at")))
              .unionByName(tag(t.user_follows, "follower_id", "followed_id", "following",
                               F.lit(None).cast("timestamp_ntz")))
              .unionByName(tag(t.user_follows, "followed_id", "follower_id", "followers",
                               F.lit(None).cast("timestamp_ntz"))))
    distinct = events.groupBy("user_id", "kind", "other_id").agg(F.max("ts").alias("ts"))
    kinds = ("rated", "watched", "listed", "following", "followers")
    profile = distinct.groupBy("user_id").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in kinds], F.max("ts").alias("last_active"))
    users = t.users.select(F.col("id").alias("user_id"), "username")
    return users.join(profile, "user_id", "left").select(
        "user_id", "username", *[F.coalesce(f"n_{k}", F.lit(0)).cast("bigint").alias(f"n_{k}") for k in kinds],
        "last_active")


def genre_cooccurrence(t: Tables) -> DataFrame:
    """Pairs of genre names given to the same existing movie, with the number of such movies.

    A movie has at most one link per genre, so its pairs are bounded by the
    square of the (fixed) number of genres.
    """
    links = genre_links(t).join(_movie_ids(t), "movie_id", "left_semi").select("movie_id", "name").distinct()
    a = links.select("movie_id", F.col("name").alias("name_a"))
    b = links.select("movie_id", F.col("name").alias("name_b"))
    return (a.join(b, "movie_id").where(F.col("name_a") < F.col("name_b"))
            .groupBy("name_a", "name_b").agg(F.countDistinct("movie_id").alias("n_movies")))


def _movie_names(t: Tables) -> DataFrame:
    """(movie_id, name) for existing movies and existing genres, each pair once."""
    return genre_links(t).select("movie_id", "name").distinct().join(_movie_ids(t), "movie_id", "left_semi")


def runtime_stats_by_genre(t: Tables) -> DataFrame:
    """Runtime count, range, exact median and mean per genre over movies with a runtime."""
    runtimes = t.movie.where(F.col("runtime").isNotNull()).select(F.col("id").alias("movie_id"), "runtime")
    per = _movie_names(t).join(runtimes, "movie_id")
    return per.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_movies"), F.min("runtime").alias("min_runtime"),
        F.max("runtime").alias("max_runtime"),
        F.percentile(F.col("runtime"), F.lit(0.5)).cast("double").alias("median_runtime"),
        F.avg("runtime").cast("double").alias("avg_runtime"))


def decade_genre_counts(t: Tables) -> DataFrame:
    """Distinct linked movies per release decade and genre name; unknown years drop out."""
    years = t.movie.where(F.col("release_year").isNotNull()).select(
        F.col("id").alias("movie_id"), (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade"))
    return (years.join(_movie_names(t), "movie_id")
            .groupBy("decade", "name").agg(F.countDistinct("movie_id").alias("n_movies")))


def watchlist_conversion(t: Tables) -> DataFrame:
    """Per month of listing: entries, entries watched at or after listing, and their share."""
    entries = distinct_pairs(t.watchlist.where(F.col("added_at").isNotNull()))
    watched = t.watch_history.where(F.col("watched_at").isNotNull()).select(
        F.col("user_id").alias("w_user"), F.col("movie_id").alias("w_movie"), "watched_at")
    after = entries.join(watched, (F.col("user_id") == F.col("w_user")) & (F.col("movie_id") == F.col("w_movie"))
                         & (F.col("watched_at") >= F.col("added_at")), "left_semi")
    flagged = entries.join(after.select("user_id", "movie_id").withColumn("converted", F.lit(1)),
                           ["user_id", "movie_id"], "left")
    per = flagged.groupBy(F.trunc("added_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_added"), F.count("converted").alias("n_watched_after"))
    return per.select("month", "n_added", "n_watched_after",
                      (F.col("n_watched_after") / F.col("n_added")).cast("double").alias("conversion"))


def monthly_activity(t: Tables) -> DataFrame:
    """Per calendar month: distinct ratings, distinct watches and active users."""
    r = distinct_pairs(t.ratings.where(F.col("rated_date").isNotNull())).select(
        "user_id", F.trunc("rated_date", "month").alias("month"), F.lit(1).alias("is_rating"))
    w = distinct_pairs(t.watch_history.where(F.col("watched_at").isNotNull())).select(
        "user_id", F.trunc("watched_at", "month").alias("month"), F.lit(0).alias("is_rating"))
    return (r.unionByName(w).groupBy("month")
            .agg(F.sum("is_rating").cast("bigint").alias("n_ratings"),
                 F.sum(1 - F.col("is_rating")).cast("bigint").alias("n_watches"),
                 F.countDistinct("user_id").alias("active_users")))


def daily_active_users(t: Tables) -> DataFrame:
    """Per day of watching: distinct watching users and distinct watches."""
    w = distinct_pairs(t.watch_history.where(F.col("watched_at").isNotNull()))
    return w.groupBy(F.to_date("watched_at").alias("day")).agg(
        F.countDistinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("n_watches"))


def retention_cohorts(t: Tables) -> DataFrame:
    """Users by month of first watch, and how many of them watch in each later month."""
    active = (t.watch_history.where(F.col("watched_at").isNotNull())
              .select("user_id", F.trunc("watched_at", "month").alias("month")).distinct())
    cohort = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (active.join(cohort, "user_id")
               .select("cohort_month",
                       F.months_between("month", "cohort_month").cast("int").alias("month_offset"), "user_id")
               .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_users")))
    return offsets.join(sizes, "cohort_month").select("cohort_month", "month_offset", "active_users", "cohort_size")


def watch_sessions(t: Tables, gap_hours: int = 4) -> DataFrame:
    """Viewing sessions per user: a gap of more than ``gap_hours`` starts a new one.

    A user's watches are distinct movies, so one window partition holds at
    most one row per catalog movie.
    """
    w = distinct_pairs(t.watch_history.where(F.col("watched_at").isNotNull()))
    order = Window.partitionBy("user_id").orderBy("watched_at", "movie_id")
    gap = F.col("watched_at") - F.lag("watched_at").over(order)
    starts = w.withColumn("new", F.when(gap.isNull() | (gap > F.expr(f"INTERVAL {gap_hours} HOURS")), 1)
                          .otherwise(0))
    numbered = starts.withColumn("session", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "session").agg(
        F.min("watched_at").alias("session_start"), F.max("watched_at").alias("session_end"),
        F.count(F.lit(1)).alias("n_watches")).drop("session")


def user_rating_bias(t: Tables) -> DataFrame:
    """Each user's mean valid rating and its difference from the global mean."""
    valid = valid_ratings(t.ratings).select("user_id", tenths("rating").alias("tenths"))
    glob = valid.agg(exact_mean(F.sum("tenths"), F.count(F.lit(1)))).scalar()
    per = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("tenths").alias("s"))
    mean = exact_mean(F.col("s"), F.col("n_ratings"))
    return per.select("user_id", "n_ratings", mean.alias("user_mean"), (mean - glob).alias("bias"))


def approx_distinct_watchers(t: Tables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct watchers per movie (1% standard error by default).

    A movie's sketch takes about 13 KB however few its watchers are.  So the
    watches move, not the sketches, and each task gets a bounded number of
    movies.
    """
    watches = t.watch_history.select("movie_id", "user_id")
    movies = watches.agg(F.approx_count_distinct("movie_id")).first()[0]
    parts = max(watches.sparkSession.sparkContext.defaultParallelism, movies // SKETCHES_PER_TASK + 1)
    return watches.repartition(parts, "movie_id").groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("watchers"))


def approx_rating_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of valid ratings per genre.

    ``percentile_approx`` keeps a bounded sketch per genre; its rank error is
    at most ``n / accuracy``.
    """
    rated = valid_ratings(t.ratings).select("movie_id", "rating").join(
        genre_links(t).select("movie_id", "name"), "movie_id")
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return rated.groupBy("name").agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("q")).select(
        "name", "n_ratings", F.col("q")[0].cast("decimal(2,1)").alias("p50"),
        F.col("q")[1].cast("decimal(2,1)").alias("p90"))


def sampled_watch_history(t: Tables, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of distinct watch history rows.

    Each row is kept when a seeded 64-bit hash of its values falls below
    ``fraction``, so the sample does not depend on partitioning or task
    order, and copies of a row are kept or dropped together.  The filter runs
    before the de-duplication, which then shuffles only the sample.
    """
    cols = ["user_id", "movie_id", "watched_at"]
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return distinct_pairs(t.watch_history.where(u < F.lit(fraction))).select(*cols)


def user_watch_time(t: Tables) -> DataFrame:
    """Per user and calendar month: distinct movies watched and the minutes they run.

    Watches of movies that no longer exist or have no runtime count as
    watched but add no minutes.
    """
    w = distinct_pairs(t.watch_history.where(F.col("watched_at").isNotNull()))
    runtimes = t.movie.select(F.col("id").alias("movie_id"), "runtime")
    return (w.join(runtimes, "movie_id", "left")
            .groupBy("user_id", F.trunc("watched_at", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_watched"), F.sum("runtime").cast("bigint").alias("minutes_watched")))


def genre_rating_trends(t: Tables) -> DataFrame:
    """Per genre name and month of rating: valid distinct ratings and their exact mean."""
    rated = (valid_ratings(t.ratings.where(F.col("rated_date").isNotNull()))
             .select("movie_id", F.trunc("rated_date", "month").alias("month"), tenths("rating").alias("t"))
             .join(genre_links(t).select("movie_id", "name"), "movie_id"))
    return rated.groupBy("name", "month").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("t").alias("s")).select(
        "name", "month", "n_ratings", exact_mean(F.col("s"), F.col("n_ratings")).alias("avg_rating"))


MOVIE_RATING_STATS_SQL = """
WITH vr AS (SELECT DISTINCT user_id, movie_id, rating FROM ratings WHERE rating <= 5.0)
SELECT m.id AS movie_id, m.title, count(*) AS n_ratings, CAST(CAST(sum(vr.rating * 10) AS BIGINT) AS DOUBLE) / (count(*) * 10.0) AS avg_rating,
       min(vr.rating) AS min_rating, max(vr.rating) AS max_rating
FROM vr JOIN movie m ON m.id = vr.movie_id GROUP BY m.id, m.title
"""

TOP_RATED_MOVIES_SQL = """
WITH s AS (""" + MOVIE_RATING_STATS_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n_ratings, avg_rating
FROM s WHERE n_ratings >= {min_ratings} ORDER BY rank LIMIT {k}
"""

GENRE_POPULARITY_SQL = """
WITH l AS (SELECT DISTINCT mg.movie_id, mg.genre_id FROM movie_genre mg
           WHERE mg.movie_id IN (SELECT id FROM movie) AND mg.genre_id IN (SELECT id FROM genre)),
vr AS (SELECT DISTINCT user_id, movie_id, rating FROM ratings WHERE rating <= 5.0),
r AS (SELECT l.genre_id, count(*) AS n_ratings, count(DISTINCT vr.user_id) AS n_raters,
             CAST(CAST(sum(vr.rating * 10) AS BIGINT) AS DOUBLE) / (count(*) * 10.0) AS avg_rating
      FROM vr JOIN l ON l.movie_id = vr.movie_id GROUP BY l.genre_id),
w AS (SELECT l.genre_id, count(DISTINCT wh.user_id) AS n_watchers FROM watch_history wh
      JOIN l ON l.movie_id = wh.movie_id GROUP BY l.genre_id),
m AS (SELECT genre_id, count(*) AS n_movies FROM l GROUP BY genre_id)
SELECT g.id AS genre_id, g.name, coalesce(m.n_movies, 0) AS n_movies, coalesce(r.n_ratings, 0) AS n_ratings,
       coalesce(r.n_raters, 0) AS n_raters, r.avg_rating, coalesce(w.n_watchers, 0) AS n_watchers
FROM genre g LEFT JOIN m ON m.genre_id = g.id LEFT JOIN r ON r.genre_id = g.id LEFT JOIN w ON w.genre_id = g.id
"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT u.id AS user_id, u.username,
  (SELECT count(DISTINCT movie_id) FROM ratings r WHERE r.user_id = u.id) AS n_rated,
  (SELECT count(DISTINCT movie_id) FROM watch_history w WHERE w.user_id = u.id) AS n_watched,
  (SELECT count(DISTINCT movie_id) FROM watchlist l WHERE l.user_id = u.id) AS n_listed,
  (SELECT count(DISTINCT followed_id) FROM user_follows f WHERE f.follower_id = u.id) AS n_following,
  (SELECT count(DISTINCT follower_id) FROM user_follows f WHERE f.followed_id = u.id) AS n_followers,
  greatest((SELECT max(rated_date) FROM ratings r WHERE r.user_id = u.id),
           (SELECT max(watched_at) FROM watch_history w WHERE w.user_id = u.id),
           (SELECT max(added_at) FROM watchlist l WHERE l.user_id = u.id)) AS last_active
FROM users u
"""

GENRE_COOCCURRENCE_SQL = """
WITH l AS (SELECT DISTINCT mg.movie_id, g.name FROM movie_genre mg JOIN genre g ON g.id = mg.genre_id
           WHERE mg.movie_id IN (SELECT id FROM movie))
SELECT a.name AS name_a, b.name AS name_b, count(DISTINCT a.movie_id) AS n_movies
FROM l a JOIN l b ON a.movie_id = b.movie_id AND a.name < b.name GROUP BY a.name, b.name
"""

RUNTIME_STATS_BY_GENRE_SQL = """
WITH l AS (SELECT DISTINCT mg.movie_id, g.name FROM movie_genre mg JOIN genre g ON g.id = mg.genre_id)
SELECT l.name, count(*) AS n_movies, min(m.runtime) AS min_runtime, max(m.runtime) AS max_runtime,
       CAST(median(m.runtime) AS DOUBLE) AS median_runtime, avg(m.runtime) AS avg_runtime
FROM l JOIN movie m ON m.id = l.movie_id WHERE m.runtime IS NOT NULL GROUP BY l.name
"""

DECADE_GENRE_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT mg.movie_id, g.name FROM movie_genre mg JOIN genre g ON g.id = mg.genre_id)
SELECT CAST(floor(m.release_year / 10) * 10 AS INTEGER) AS decade, l.name, count(DISTINCT m.id) AS n_movies
FROM movie m JOIN l ON l.movie_id = m.id WHERE m.release_year IS NOT NULL GROUP BY ALL
"""

WATCHLIST_CONVERSION_SQL = """
WITH e AS (SELECT DISTINCT user_id, movie_id, added_at FROM watchlist WHERE added_at IS NOT NULL)
SELECT CAST(date_trunc('month', added_at) AS DATE) AS month, count(*) AS n_added,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM watch_history w WHERE w.user_id = e.user_id
                                      AND w.movie_id = e.movie_id AND w.watched_at >= e.added_at)) AS n_watched_after,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM watch_history w WHERE w.user_id = e.user_id
                                      AND w.movie_id = e.movie_id AND w.watched_at >= e.added_at)) AS DOUBLE)
         / count(*) AS conversion
FROM e GROUP BY 1
"""

MONTHLY_ACTIVITY_SQL = """
WITH r AS (SELECT DISTINCT user_id, movie_id, CAST(date_trunc('month', rated_date) AS DATE) AS month
           FROM ratings WHERE rated_date IS NOT NULL),
w AS (SELECT DISTINCT user_id, movie_id, CAST(date_trunc('month', watched_at) AS DATE) AS month
      FROM watch_history WHERE watched_at IS NOT NULL),
a AS (SELECT user_id, month, 1 AS is_rating FROM r UNION ALL SELECT user_id, month, 0 FROM w)
SELECT month, sum(is_rating) AS n_ratings, sum(1 - is_rating) AS n_watches, count(DISTINCT user_id) AS active_users
FROM a GROUP BY month
"""

DAILY_ACTIVE_USERS_SQL = """
WITH w AS (SELECT DISTINCT user_id, movie_id, watched_at FROM watch_history WHERE watched_at IS NOT NULL)
SELECT CAST(watched_at AS DATE) AS day, count(DISTINCT user_id) AS active_users, count(*) AS n_watches
FROM w GROUP BY 1
"""

RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', watched_at) AS DATE) AS month
           FROM watch_history WHERE watched_at IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM a GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       count(DISTINCT a.user_id) AS active_users, s.cohort_size
FROM a JOIN c ON c.user_id = a.user_id JOIN s ON s.cohort_month = c.cohort_month GROUP BY 1, 2, 4
"""

WATCH_SESSIONS_SQL = """
WITH w AS (SELECT DISTINCT user_id, movie_id, watched_at FROM watch_history WHERE watched_at IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(watched_at) OVER (PARTITION BY user_id ORDER BY watched_at, movie_id) IS NULL
                       OR watched_at - lag(watched_at) OVER (PARTITION BY user_id ORDER BY watched_at, movie_id)
                          > INTERVAL 4 HOUR THEN 1 ELSE 0 END AS new FROM w),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY watched_at, movie_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT user_id, min(watched_at) AS session_start, max(watched_at) AS session_end, count(*) AS n_watches
FROM s GROUP BY user_id, session
"""

USER_RATING_BIAS_SQL = """
WITH vr AS (SELECT DISTINCT user_id, movie_id, rating FROM ratings WHERE rating <= 5.0),
g AS (SELECT CAST(CAST(sum(rating * 10) AS BIGINT) AS DOUBLE) / (count(*) * 10.0) AS m FROM vr)
SELECT user_id, count(*) AS n_ratings, CAST(CAST(sum(rating * 10) AS BIGINT) AS DOUBLE) / (count(*) * 10.0) AS user_mean,
       CAST(CAST(sum(rating * 10) AS BIGINT) AS DOUBLE) / (count(*) * 10.0) - (SELECT m FROM g) AS bias
FROM vr GROUP BY user_id
"""

USER_WATCH_TIME_SQL = """
WITH w AS (SELECT DISTINCT user_id, movie_id, watched_at FROM watch_history WHERE watched_at IS NOT NULL)
SELECT w.user_id, CAST(date_trunc('month', w.watched_at) AS DATE) AS month, count(*) AS n_watched,
       sum(m.runtime) AS minutes_watched
FROM w LEFT JOIN movie m ON m.id = w.movie_id GROUP BY 1, 2
"""

GENRE_RATING_TRENDS_SQL = """
WITH vr AS (SELECT DISTINCT user_id, movie_id, rating, rated_date FROM ratings
            WHERE rating <= 5.0 AND rated_date IS NOT NULL),
l AS (SELECT DISTINCT mg.movie_id, g.name FROM movie_genre mg JOIN genre g ON g.id = mg.genre_id)
SELECT l.name, CAST(date_trunc('month', vr.rated_date) AS DATE) AS month, count(*) AS n_ratings,
       CAST(CAST(sum(vr.rating * 10) AS BIGINT) AS DOUBLE) / (count(*) * 10.0) AS avg_rating
FROM vr JOIN l ON l.movie_id = vr.movie_id GROUP BY 1, 2
"""
