"""What watch histories have in common: sets watched together, what comes next, and users of the same taste."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.blocks import join_in_blocks
from cinelake.functions.ids import dense_positions
from cinelake.session import cut_lineage

# Share of all users who must have watched a set of movies completely.
MIN_SHARE = 0.01
# Users with fewer movies have no neighbours.
LEAST_MOVIES = 5
SIMILARITY = 0.4
# A pair of users becomes a candidate if the first movies of one band agree.  Each band orders all movies
# at random and takes a history's first three.  Similar histories have at least three movies in common, and
# with 120 bands, 96 percent of the pairs that are just similar enough agree somewhere, and more of the others.
BANDS = 120
FIRST = 3


def histories(watch_history: DataFrame) -> DataFrame:
    """(user_id, movies): each user's distinct movies in ascending order."""
    return (watch_history.where("user_id IS NOT NULL AND movie_id IS NOT NULL").groupBy("user_id")
            .agg(F.array_sort(F.collect_set("movie_id")).alias("movies")))


def watched_together(watch_history: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """All sets of three or more movies that at least ``min_share`` of the users have watched completely.

    Sets grow from frequent movies only, each task holding the part of the
    histories that can contain its own sets.  The share is taken as the
    decimal number it is written as, so a set with exactly that share counts.
    """
    users = cut_lineage(histories(watch_history))
    total = users.count()
    if not total:
        return users.select("movies", F.lit(0).cast("bigint").alias("n_users"))
    least = max(1, math.ceil(Fraction(str(min_share)) * total))
    # Half a user less keeps the learner's own rounding away from the limit.
    model = FPGrowth(itemsCol="movies", minSupport=(least - 0.5) / total).fit(users)
    return (model.freqItemsets.where(F.size("items") >= 3)
            .select(F.array_sort("items").alias("movies"), F.col("freq").alias("n_users")))


def next_watch(watch_history: DataFrame) -> DataFrame:
    """Predict each user's last watch from all earlier ones: (user_id, movie_id, predicted_id).

    Three guesses compete: the movies that most often followed the user's last
    two watches, that most often followed the last one, and that were watched
    most often at all, each without what the user has watched.  The one with
    the largest share of its cases wins, less one standard deviation of its
    count, so rare histories back off to wider ones.  The last watch of each
    user with two or more is held out; watches without a time are left out.
    """
    order = Window.partitionBy("user_id").orderBy("watched_at", "movie_id")
    before = lambda n: F.lag("movie_id", n).over(order)
    watches = cut_lineage(
        watch_history.select("user_id", "movie_id", "watched_at").dropna().distinct()
        .select("user_id", "movie_id", before(1).alias("last"), before(2).alias("second_last"),
                F.lead("movie_id").over(order).isNull().alias("final")))
    is_held = F.col("final") & F.col("last").isNotNull()
    held, train = watches.where(is_held).drop("final"), watches.where(~is_held).drop("final")
    seen = train.select("user_id", "movie_id").distinct()
    guesses = reduce(DataFrame.unionByName, (_first_unseen(train, held, seen, context)
                                             for context in (["second_last", "last"], ["last"], [])))
    best = guesses.groupBy("user_id").agg(F.max(F.struct("share", F.negative("next").alias("next"))).alias("best"))
    return held.join(best, "user_id").select("user_id", "movie_id", F.negative("best.next").alias("predicted_id"))


def _first_unseen(train: DataFrame, held: DataFrame, seen: DataFrame, context: list[str]) -> DataFrame:
    """(user_id, next, share): the most frequent movie after the user's ``context`` that the user hasn't seen.

    Movies are numbered within each context, most frequent first.  A user's
    seen movies take some of these numbers, and the first free one is the
    answer.  So a user costs as many rows as they have watches, however many
    movies there are.
    """
    context = context or ["anything"]
    train, held = (df.withColumn("anything", F.lit(True)) for df in (train, held))
    counted = cut_lineage(train.dropna(subset=context).groupBy(*context, F.col("movie_id").alias("next")).agg(
        F.count(F.lit(1)).alias("n")))
    cases = counted.groupBy(*context).agg(F.sum("n").alias("cases"))
    places = cut_lineage(dense_positions(counted, context, [F.desc("n"), F.asc("next")]).select(*context, "next", "n", "pos"))
    users = held.select("user_id", *context).dropna()
    taken = (users.join(seen, "user_id").withColumnRenamed("movie_id", "next").join(places, [*context, "next"])
             .select("user_id", "pos"))
    in_order = F.row_number().over(Window.partitionBy("user_id").orderBy("pos"))
    free = (taken.withColumn("_in_order", (F.col("pos") == in_order).cast("bigint"))
            .groupBy("user_id").agg(F.sum("_in_order").alias("_taken")))
    found = (users.join(free, "user_id", "left").withColumn("pos", F.coalesce("_taken", F.lit(0)) + 1)
             .join(places, [*context, "pos"]).join(cases, context))
    return found.select("user_id", "next", ((F.col("n") - F.sqrt("n")) / F.col("cases")).alias("share"))


def _band_keys(movies: str, bands: int) -> Column:
    """One number for each band, from the movies that come first in the band's own random order.

    They are different movies, so one that nearly everyone has watched never makes two histories agree alone.
    """
    first = lambda band: F.slice(F.array_sort(F.transform(movies, lambda m: F.xxhash64(m, band))), 1, FIRST)
    return F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda band: F.xxhash64(band, first(band)))


def taste_neighbours(watch_history: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS) -> DataFrame:
    """Pairs of users who share at least ``similarity`` of the movies that either has watched.

    Signatures of a few movies each find the candidates, whose movies are then
    compared exactly: every returned pair is right, and a few percent of the
    pairs near the limit may be missing.  Equal histories are looked up once,
    and only the result names all users who have them.
    """
    users = cut_lineage(histories(watch_history).where(F.size("movies") >= LEAST_MOVIES))
    sets = cut_lineage(users.groupBy("movies").agg(F.min("user_id").alias("set_id"), F.count(F.lit(1)).alias("n")))
    keys = cut_lineage(sets.select("set_id", F.explode(_band_keys("movies", bands)).alias("key")))
    side = lambda name: keys.select("key", F.col("set_id").alias(name))
    candidates = join_in_blocks(side("a"), side("b"), "key", "a", "b").where("a < b").select("a", "b").distinct()

    of = lambda name: sets.select(F.col("set_id").alias(name), F.col("movies").alias(f"movies_{name}"))
    common = F.size(F.array_intersect("movies_a", "movies_b")).cast("bigint")
    near = (candidates.join(of("a"), "a").join(of("b"), "b").withColumn("common_movies", common)
            .withColumn("similarity", F.col("common_movies") / (F.size("movies_a") + F.size("movies_b") - F.col("common_movies")))
            .where(F.col("similarity") >= similarity).select("a", "b", "common_movies", "similarity"))
    equal = sets.where("n > 1").select(F.col("set_id").alias("a"), F.col("set_id").alias("b"),
                                       F.size("movies").cast("bigint").alias("common_movies"), F.lit(1.0).alias("similarity"))
    members = users.join(sets, "movies").select("set_id", "user_id")
    member = lambda name: members.select(F.col("set_id").alias(name), F.col("user_id").alias(f"user_{name}"))
    return (near.unionByName(equal).join(member("a"), "a").join(member("b"), "b")
            .where("a != b OR user_a < user_b")
            .select(F.least("user_a", "user_b").alias("user_a"), F.greatest("user_a", "user_b").alias("user_b"),
                    "common_movies", "similarity"))
