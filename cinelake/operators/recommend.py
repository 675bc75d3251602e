"""Favourite genres and the two rule-based recommenders.

``movie_recommend`` suggests the newest released movies of a user's
favourite genre that the user has neither watched nor listed.
``recommend_by_followed_rating`` suggests a followed user's best-rated
movies that the follower has not watched.  Each has a one-call form and a
form for every user or edge at once; the all-at-once forms bound the
candidates each user can need instead of joining every user to every movie.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.blocks import join_spread
from cinelake.functions.facts import distinct_pairs, exact_mean, exclude_seen, existing, tenths, valid_ratings
from cinelake.functions.ids import dense_positions
from cinelake.operators.views import as_text, get_ids
from cinelake.tables import Tables

K = 10  # rows per recommendation call


def genre_links(t: Tables) -> DataFrame:
    """Distinct (movie_id, genre_id, name) links whose genre exists."""
    genre = t.genre.select(F.col("id").alias("genre_id"), "name")
    return t.movie_genre.select("movie_id", "genre_id").distinct().join(genre, "genre_id")


def genre_avg_ratings(t: Tables, ratings: DataFrame | None = None) -> DataFrame:
    """Each user's exact mean rating per genre over valid, distinct ratings.

    A rating counts fully in every genre of its movie.  The aggregation is
    split into a partial and a final step, so a prolific user never lands
    in one task with all their rows; neither does a very popular movie.
    """
    r = valid_ratings(t.ratings if ratings is None else ratings).select("user_id", "movie_id", tenths("rating").alias("tenths"))
    links = genre_links(t)
    per = ((join_spread(r, links, "movie_id", "user_id", t.ratings) if ratings is None else r.join(links, "movie_id"))
           .groupBy("user_id", "name")
           .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("tenths").alias("sum_tenths")))
    return per.select("user_id", "name", "n_ratings",
                      exact_mean(F.col("sum_tenths"), F.col("n_ratings")).alias("avg_rating"))


def _best_genre() -> Column:
    """Highest mean first, then the smallest name: the minimum of (-mean, name)."""
    return F.min(F.struct(F.negative("avg_rating").alias("neg"), F.col("name").alias("name")))


def highest_rated_genre(t: Tables, user_id: int | Column | None) -> DataFrame:
    """Exactly one row: the user's favourite genre name, or NULL when there is none."""
    uid = user_id if isinstance(user_id, Column) else F.lit(user_id).cast("bigint")
    mine = t.ratings.where(F.col("user_id") == uid)
    avg = genre_avg_ratings(t, mine)
    return avg.agg(_best_genre().alias("best")).select(F.col("best.name").alias("name"))


def favourite_genres(t: Tables) -> DataFrame:
    """(user_id, name) for every user id that has a favourite genre, stored user or not."""
    avg = genre_avg_ratings(t)
    return avg.groupBy("user_id").agg(_best_genre().alias("best")).select(
        "user_id", F.col("best.name").alias("name"))


def highest_rated_genre_all(t: Tables) -> DataFrame:
    """The favourite genre of every stored user, NULL when the user has none."""
    users = t.users.select(F.col("id").alias("user_id"))
    return users.join(favourite_genres(t), "user_id", "left").select("user_id", "name")


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of a small result in ``order``, numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def _released(t: Tables, as_of: dt.date) -> DataFrame:
    return t.movie.where(F.col("release_year") <= F.lit(as_of.year)).select(
        F.col("id").alias("movie_id"), "title", "release_year")


def movie_recommend(t: Tables, user_id: int | None, as_of: dt.date, k: int = K) -> DataFrame:
    """Up to ``k`` newest released movies of the user's favourite genre, unseen and unlisted.

    No favourite genre gives no rows; there is no fallback.
    """
    uid = F.lit(user_id).cast("bigint")
    fav = highest_rated_genre(t, uid)
    genre_ids = t.genre.join(fav, "name").select(F.col("id").alias("genre_id"))
    linked = t.movie_genre.join(genre_ids, "genre_id").select("movie_id")
    seen = (t.watchlist.where(F.col("user_id") == uid).select("movie_id")
            .unionByName(t.watch_history.where(F.col("user_id") == uid).select("movie_id")))
    cands = (_released(t, as_of).join(linked, "movie_id", "left_semi")
             .join(seen, "movie_id", "left_anti"))
    ranked = _ranked(cands, [F.desc("release_year"), F.asc("movie_id")], k)
    return ranked.select(F.col("rank").cast("int"), "movie_id", "title", "release_year")


def _seen(t: Tables) -> DataFrame:
    """Distinct (user_id, movie_id) pairs that are watched or listed."""
    return (t.watch_history.select("user_id", "movie_id")
            .unionByName(t.watchlist.select("user_id", "movie_id")).distinct())


def movie_recommend_all(t: Tables, as_of: dt.date, k: int = K) -> DataFrame:
    """``movie_recommend`` for every stored user at once.

    Each genre's released movies are ranked once by (year desc, id) into a
    position.  A user can lose at most ``x`` candidates, the number of
    movies of their favourite genre they have seen, so the first ``k + x``
    positions always hold their top ``k``.  Everyone reads the first ``k``,
    which are few enough for every task; only the ``x`` later ones are joined
    by position.  So the work is linear in users plus seen pairs instead of
    users times catalog.
    """
    users = t.users.select(F.col("id").alias("user_id"))
    genre = t.genre.select(F.col("id").alias("genre_id"), "name")
    fav = favourite_genres(t).join(users, "user_id", "left_semi").join(genre, "name").select(
        "user_id", "genre_id")
    released = _released(t, as_of)
    links = t.movie_genre.select("movie_id", "genre_id").distinct().join(genre.select("genre_id"), "genre_id")
    positions = dense_positions(links.join(released, "movie_id"), ["genre_id"],
                                [F.desc("release_year"), F.asc("movie_id")])
    seen = _seen(t)
    seen_in_fav = (seen.join(fav, "user_id")
                   .join(positions.select("genre_id", "movie_id"), ["genre_id", "movie_id"], "left_semi")
                   .groupBy("user_id").agg(F.count(F.lit(1)).alias("x")))
    first = fav.join(positions.where(F.col("pos") <= k), "genre_id")
    later = fav.join(seen_in_fav, "user_id").select(
        "user_id", "genre_id", F.explode(F.sequence(F.lit(k + 1), F.lit(k) + F.col("x"))).alias("pos"))
    cands = exclude_seen(first.unionByName(later.join(positions, ["genre_id", "pos"])), seen)
    per_user = Window.partitionBy("user_id").orderBy("pos")
    return (cands.withColumn("rank", F.row_number().over(per_user))
            .where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "movie_id", "title", "release_year"))


def _valid_items(t: Tables) -> DataFrame:
    """Valid distinct ratings of existing movies."""
    return existing(valid_ratings(t.ratings), "movie_id", t.movie).select("user_id", "movie_id", "rating")


def recommend_by_followed_rating(t: Tables, follower: str | Column | None, followed: str | Column | None,
                                 k: int = K) -> DataFrame:
    """Up to ``k`` of the followed user's best-rated movies that the follower has not watched.

    Only when the directed edge exists.  Listing, release year and low
    ratings exclude nothing; ``user_id`` is the followed user.
    """
    edge = get_ids(t, as_text(follower), as_text(followed))
    items = _valid_items(t).join(edge.withColumnRenamed("followed_id", "user_id"), "user_id")
    watched = t.watch_history.select(F.col("user_id").alias("follower_id"), "movie_id")
    cands = items.join(watched, ["follower_id", "movie_id"], "left_anti")
    titled = cands.join(t.movie.select(F.col("id").alias("movie_id"), "title"), "movie_id")
    ranked = _ranked(titled, [F.desc("rating"), F.asc("movie_id")], k)
    return ranked.select(F.col("rank").cast("int"), "user_id", "movie_id", "title", "rating")


def follow_edges(t: Tables, self_follows: bool) -> DataFrame:
    """Distinct follow edges with both ends stored."""
    e = t.user_follows.select("follower_id", "followed_id").distinct()
    if not self_follows:
        e = e.where(F.col("follower_id") != F.col("followed_id"))
    return existing(existing(e, "follower_id", t.users), "followed_id", t.users)


def recommend_by_followed_all(t: Tables, k: int = K) -> DataFrame:
    """``recommend_by_followed_rating`` for every stored edge, self-follows included.

    Each followed user's items are ranked once (users nobody follows are
    skipped).  An edge can lose at most
    as many items as the follower has watches, so only the first
    ``k + watches`` positions (capped at the item count) are generated for
    it; a heavily followed user is therefore never multiplied by their
    whole rating list.
    """
    edges = follow_edges(t, self_follows=True)
    followed = edges.select(F.col("followed_id").alias("user_id")).distinct()
    items = _valid_items(t).join(followed, "user_id", "left_semi")
    order = Window.partitionBy("user_id").orderBy(F.desc("rating"), F.asc("movie_id"))
    ranked = items.withColumn("pos", F.row_number().over(order))
    n_items = items.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_items"))
    watched = distinct_pairs(t.watch_history.select("user_id", "movie_id"))
    n_watched = watched.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_watched"))
    bound = F.least(F.lit(k) + F.coalesce("n_watched", F.lit(0)), F.col("n_items"))
    wanted = (edges
              .join(n_items.withColumnRenamed("user_id", "followed_id"), "followed_id")
              .join(n_watched.withColumnRenamed("user_id", "follower_id"), "follower_id", "left")
              .select("follower_id", F.col("followed_id").alias("user_id"),
                      F.explode(F.sequence(F.lit(1), bound)).alias("pos")))
    cands = (wanted.join(ranked, ["user_id", "pos"])
             .join(watched.withColumnRenamed("user_id", "follower_id"), ["follower_id", "movie_id"], "left_anti"))
    per_edge = Window.partitionBy("follower_id", "user_id").orderBy("pos")
    top = cands.withColumn("rank", F.row_number().over(per_edge)).where(F.col("rank") <= k)
    titles = t.movie.select(F.col("id").alias("movie_id"), "title")
    return top.join(titles, "movie_id").select(
        "follower_id", "user_id", F.col("rank").cast("int"), "movie_id", "title", "rating")


def cold_start_users(t: Tables) -> DataFrame:
    """Stored users without a favourite genre, with their number of distinct ratings."""
    counts = distinct_pairs(t.ratings.select("user_id", "movie_id")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"))
    users = t.users.select(F.col("id").alias("user_id"), "username")
    return (users.join(favourite_genres(t), "user_id", "left_anti")
            .join(counts, "user_id", "left")
            .select("user_id", "username", F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings")))


def recommendation_coverage(t: Tables, as_of: dt.date, recs: DataFrame | None = None, k: int = K) -> DataFrame:
    """One row: users served, distinct movies recommended and their share of the released catalog.

    The catalog counts released movies linked to an existing genre, the only
    movies the genre recommender can reach.
    """
    recs = movie_recommend_all(t, as_of, k) if recs is None else recs
    genre_ids = t.genre.select(F.col("id").alias("genre_id"))
    linked = t.movie_genre.join(genre_ids, "genre_id", "left_semi").select("movie_id")
    released = _released(t, as_of).join(linked, "movie_id", "left_semi")
    n_released = released.agg(F.count(F.lit(1))).scalar()
    served = recs.agg(F.countDistinct("user_id").alias("users_served"),
                      F.countDistinct("movie_id").alias("movies_recommended"))
    return served.select(
        "users_served", "movies_recommended", n_released.cast("bigint").alias("released_movies"),
        (F.col("movies_recommended").cast("double") / F.nullif(n_released, F.lit(0)).cast("double"))
        .alias("coverage"))


def follow_feed(t: Tables, k: int = K) -> DataFrame:
    """Per follower, the ``k`` latest valid ratings made by the users they follow.

    Only each followed user's own ``k`` latest items can reach any feed, so
    they are cut per followed user (partially, before the shuffle) before
    the edges fan them out.
    """
    edges = follow_edges(t, self_follows=False)
    dated = valid_ratings(t.ratings.where(F.col("rated_date").isNotNull())).select(
        F.col("user_id").alias("followed_id"), "movie_id", "rating", "rated_date")
    movies = t.movie.select(F.col("id").alias("movie_id")).distinct()
    items = (join_spread(dated, movies, "movie_id", "followed_id", t.ratings)
             .join(edges.select("followed_id").distinct(), "followed_id", "left_semi"))
    own = Window.partitionBy("followed_id").orderBy(F.desc("rated_date"), F.asc("movie_id"))
    latest = items.withColumn("r", F.row_number().over(own)).where(F.col("r") <= k).drop("r")
    feed = edges.join(latest, "followed_id")
    order = Window.partitionBy("follower_id").orderBy(F.desc("rated_date"), F.asc("followed_id"), F.asc("movie_id"))
    top = feed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    titles = t.movie.select(F.col("id").alias("movie_id"), "title")
    return top.join(titles, "movie_id").select(
        "follower_id", F.col("rank").cast("int"), "followed_id", "movie_id", "title", "rating", "rated_date")


# Favourite genre per user id: highest exact mean over valid distinct ratings, ties by name.
def followed_recommendation_coverage(t: Tables) -> DataFrame:
    """Per follower, their edges and how many of them still yield an unwatched recommendation."""
    useful = recommend_by_followed_all(t, k=1).select("follower_id", F.col("user_id").alias("followed_id"),
                                                      F.lit(True).alias("useful"))
    return (follow_edges(t, self_follows=True).join(useful, ["follower_id", "followed_id"], "left").groupBy("follower_id")
            .agg(F.count(F.lit(1)).alias("n_followed"), F.count("useful").alias("n_with_recommendations")))


FAVOURITE_GENRE_CTES = """
vr AS (SELECT DISTINCT user_id, movie_id, rating FROM ratings WHERE rating <= 5.0),
links AS (SELECT DISTINCT mg.movie_id, g.name FROM movie_genre mg JOIN genre g ON g.id = mg.genre_id),
gavg AS (SELECT vr.user_id, l.name, count(*) AS n_ratings, CAST(sum(vr.rating * 10) AS BIGINT) AS s
         FROM vr JOIN links l ON l.movie_id = vr.movie_id GROUP BY vr.user_id, l.name),
best AS (SELECT user_id, name FROM (
           SELECT user_id, name, row_number() OVER (
             PARTITION BY user_id ORDER BY CAST(s AS DOUBLE) / n_ratings DESC, name) AS rn FROM gavg) x
         WHERE rn = 1)
"""

GENRE_AVG_RATINGS_SQL = "WITH " + FAVOURITE_GENRE_CTES + """
SELECT user_id, name, n_ratings, CAST(s AS DOUBLE) / (n_ratings * 10.0) AS avg_rating FROM gavg
"""

HIGHEST_RATED_GENRE_ALL_SQL = "WITH " + FAVOURITE_GENRE_CTES + """
SELECT u.id AS user_id, b.name FROM users u LEFT JOIN best b ON b.user_id = u.id
"""

HIGHEST_RATED_GENRE_SQL = "WITH " + FAVOURITE_GENRE_CTES + """
SELECT (SELECT name FROM best WHERE user_id = {user_id}) AS name
"""

# Every genre recommendation, by brute force: all candidates of every user, ranked.
MOVIE_RECOMMEND_ALL_SQL = "WITH " + FAVOURITE_GENRE_CTES + """,
cand AS (
  SELECT b.user_id, m.id AS movie_id, m.title, m.release_year
  FROM best b JOIN users u ON u.id = b.user_id
  JOIN genre g ON g.name = b.name JOIN movie_genre mg ON mg.genre_id = g.id JOIN movie m ON m.id = mg.movie_id
  WHERE m.release_year <= {as_of_year}
    AND NOT EXISTS (SELECT 1 FROM watchlist w WHERE w.user_id = b.user_id AND w.movie_id = m.id)
    AND NOT EXISTS (SELECT 1 FROM watch_history w WHERE w.user_id = b.user_id AND w.movie_id = m.id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY release_year DESC, movie_id) AS rk FROM cand)
SELECT user_id, CAST(rk AS INTEGER) AS rank, movie_id, title, release_year FROM ranked WHERE rk <= {k}
"""

MOVIE_RECOMMEND_SQL = """
SELECT rank, movie_id, title, release_year FROM (""" + MOVIE_RECOMMEND_ALL_SQL + """) a WHERE user_id = {user_id}
"""

FOLLOWED_CTES = """
e AS (SELECT DISTINCT follower_id, followed_id FROM user_follows
      WHERE follower_id IN (SELECT id FROM users) AND followed_id IN (SELECT id FROM users)),
items AS (SELECT DISTINCT r.user_id, r.movie_id, r.rating FROM ratings r
          WHERE r.rating <= 5.0 AND r.movie_id IN (SELECT id FROM movie)),
c AS (SELECT e.follower_id, i.user_id, i.movie_id, i.rating FROM e JOIN items i ON i.user_id = e.followed_id
      WHERE NOT EXISTS (SELECT 1 FROM watch_history w WHERE w.user_id = e.follower_id AND w.movie_id = i.movie_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY follower_id, user_id ORDER BY rating DESC, movie_id) AS rk
           FROM c)
"""

RECOMMEND_BY_FOLLOWED_ALL_SQL = "WITH " + FOLLOWED_CTES + """
SELECT r.follower_id, r.user_id, CAST(r.rk AS INTEGER) AS rank, r.movie_id, m.title, r.rating
FROM ranked r JOIN movie m ON m.id = r.movie_id WHERE r.rk <= {k}
"""

RECOMMEND_BY_FOLLOWED_RATING_SQL = "WITH " + FOLLOWED_CTES + """
SELECT CAST(r.rk AS INTEGER) AS rank, r.user_id, r.movie_id, m.title, r.rating
FROM ranked r JOIN movie m ON m.id = r.movie_id
WHERE r.rk <= {k} AND r.user_id = {user_id} AND r.follower_id = (
  SELECT min(f.follower_id) FROM user_follows f
  WHERE f.followed_id = {user_id} AND f.follower_id <> {user_id}
    AND f.follower_id IN (SELECT id FROM users) AND {user_id} IN (SELECT id FROM users))
"""

FOLLOWED_RECOMMENDATION_COVERAGE_SQL = "WITH recs AS (" + RECOMMEND_BY_FOLLOWED_ALL_SQL + """),
e AS (SELECT DISTINCT follower_id, followed_id FROM user_follows
      WHERE follower_id IN (SELECT id FROM users) AND followed_id IN (SELECT id FROM users))
SELECT e.follower_id, count(*) AS n_followed,
       count(*) FILTER (WHERE (e.follower_id, e.followed_id) IN (SELECT (follower_id, user_id) FROM recs)) AS n_with_recommendations
FROM e GROUP BY 1
"""

COLD_START_USERS_SQL = "WITH " + FAVOURITE_GENRE_CTES + """
SELECT u.id AS user_id, u.username,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM ratings) r WHERE r.user_id = u.id) AS n_ratings
FROM users u WHERE u.id NOT IN (SELECT user_id FROM best)
"""

RECOMMENDATION_COVERAGE_SQL = """
WITH recs AS (""" + MOVIE_RECOMMEND_ALL_SQL + """),
rel AS (SELECT count(*) AS n FROM movie m WHERE m.release_year <= {as_of_year}
        AND m.id IN (SELECT mg.movie_id FROM movie_genre mg JOIN genre g ON g.id = mg.genre_id))
SELECT (SELECT count(DISTINCT user_id) FROM recs) AS users_served,
       (SELECT count(DISTINCT movie_id) FROM recs) AS movies_recommended,
       rel.n AS released_movies,
       CASE WHEN rel.n = 0 THEN NULL
            ELSE CAST((SELECT count(DISTINCT movie_id) FROM recs) AS DOUBLE) / rel.n END AS coverage
FROM rel
"""

FOLLOW_FEED_SQL = """
WITH e AS (SELECT DISTINCT follower_id, followed_id FROM user_follows
           WHERE follower_id <> followed_id
             AND follower_id IN (SELECT id FROM users) AND followed_id IN (SELECT id FROM users)),
items AS (SELECT DISTINCT r.user_id, r.movie_id, r.rating, r.rated_date FROM ratings r
          WHERE r.rating <= 5.0 AND r.rated_date IS NOT NULL AND r.movie_id IN (SELECT id FROM movie)),
f AS (SELECT e.follower_id, i.user_id AS followed_id, i.movie_id, i.rating, i.rated_date,
             row_number() OVER (PARTITION BY e.follower_id ORDER BY i.rated_date DESC, i.user_id, i.movie_id) AS rk
      FROM e JOIN items i ON i.user_id = e.followed_id)
SELECT f.follower_id, CAST(f.rk AS INTEGER) AS rank, f.followed_id, f.movie_id, m.title, f.rating, f.rated_date
FROM f JOIN movie m ON m.id = f.movie_id WHERE f.rk <= {k}
"""
