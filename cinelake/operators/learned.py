"""A learned rating model and the recommendations it ranks.

The model is the regularised baseline predictor: a global mean plus a
per-user and a per-movie offset, fitted by alternating least squares on
the offsets (each half-step is one grouped aggregation).  Users and movies
without training ratings get a zero offset, so every pair gets a
prediction.  On these ratings a latent-factor model fitted to the
remaining residuals did not lower the held-out error, so the baseline terms
are the whole model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.facts import distinct_pairs, existing, valid_ratings
from cinelake.functions.ids import dense_positions
from cinelake.session import cut_lineage
from cinelake.tables import Tables


@dataclass
class RatingModel:
    """Global mean, movie offsets (movie_id, movie_bias) and user offsets (user_id, user_bias)."""

    mean: float
    movie_bias: DataFrame
    user_bias: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with a ``predicted`` column; unseen users or movies use a zero offset."""
        return (pairs.join(self.movie_bias, "movie_id", "left").join(self.user_bias, "user_id", "left")
                .withColumn("predicted", F.lit(self.mean) + F.coalesce("movie_bias", F.lit(0.0))
                            + F.coalesce("user_bias", F.lit(0.0)))
                .drop("movie_bias", "user_bias"))

    def save(self, path: str) -> None:
        spark = self.movie_bias.sparkSession
        spark.createDataFrame([(self.mean,)], "mean double").write.mode("overwrite").parquet(f"{path}/mean")
        self.movie_bias.write.mode("overwrite").parquet(f"{path}/movie_bias")
        self.user_bias.write.mode("overwrite").parquet(f"{path}/user_bias")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "RatingModel":
        mean = spark.read.parquet(f"{path}/mean").first()["mean"]
        return RatingModel(mean, spark.read.parquet(f"{path}/movie_bias"), spark.read.parquet(f"{path}/user_bias"))


def model_ratings(t: Tables) -> DataFrame:
    """Valid distinct ratings of stored users and movies, as doubles."""
    r = existing(existing(valid_ratings(t.ratings), "user_id", t.users), "movie_id", t.movie)
    return r.select("user_id", "movie_id", "rating", F.col("rating").cast("double").alias("y"))


def is_held_out() -> F.Column:
    """The fixed evaluation split: pairs whose id sum is a multiple of ten."""
    return (F.col("user_id") + F.col("movie_id")) % 10 == 0


def fit(train: DataFrame, reg: float = 5.0, sweeps: int = 2) -> RatingModel:
    """Fit the offsets by alternating regularised means of the residuals."""
    train = train.select("user_id", "movie_id", "y")
    mean = train.agg(F.avg("y")).first()[0] or 0.0
    user_bias = train.select("user_id").distinct().withColumn("user_bias", F.lit(0.0))
    movie_bias = None
    for _ in range(sweeps):
        movie_bias = (train.join(user_bias, "user_id")
                      .groupBy("movie_id").agg((F.sum(F.col("y") - mean - F.col("user_bias"))
                                                / (F.count(F.lit(1)) + reg)).alias("movie_bias")))
        movie_bias = cut_lineage(movie_bias)
        user_bias = (train.join(movie_bias, "movie_id")
                     .groupBy("user_id").agg((F.sum(F.col("y") - mean - F.col("movie_bias"))
                                              / (F.count(F.lit(1)) + reg)).alias("user_bias")))
        user_bias = cut_lineage(user_bias)
    return RatingModel(mean, movie_bias, user_bias)


def learned_rating_model(t: Tables, model_path: str | None = None) -> tuple[DataFrame, RatingModel]:
    """Train on all but the held-out pairs and predict the held-out ones."""
    data = model_ratings(t)
    model = fit(data.where(~is_held_out()))
    if model_path:
        model.save(model_path)
        model = RatingModel.load(data.sparkSession, model_path)
    held = model.predict(data.where(is_held_out()).select("user_id", "movie_id", "rating"))
    return held.select("user_id", "movie_id", "rating", "predicted"), model


def learned_recommend_all(t: Tables, model: RatingModel, k: int = 10) -> DataFrame:
    """Per stored user, the ``k`` stored movies with the highest prediction that they have not seen.

    Seen means rated or watched.  A user's offset shifts all of their
    predictions equally, so movies rank by their offset (then id) for every
    user; movies are ranked once, and a user who has seen ``x`` movies needs
    only the first ``k + x`` positions.
    """
    movies = t.movie.select(F.col("id").alias("movie_id"), "title")
    ranked = dense_positions(
        movies.join(model.movie_bias, "movie_id", "left").withColumn("movie_bias", F.coalesce("movie_bias", F.lit(0.0))),
        [], [F.desc("movie_bias"), F.asc("movie_id")]).drop("movie_bias")
    seen = distinct_pairs(t.ratings.select("user_id", "movie_id").unionByName(
        t.watch_history.select("user_id", "movie_id")))
    seen = existing(seen, "movie_id", t.movie)
    users = t.users.select(F.col("id").alias("user_id"))
    n_seen = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("x"))
    wanted = users.join(n_seen, "user_id", "left").select(
        "user_id", F.explode(F.sequence(F.lit(1), F.lit(k) + F.coalesce("x", F.lit(0)))).alias("pos"))
    cands = wanted.join(ranked, "pos").join(seen, ["user_id", "movie_id"], "left_anti")
    per_user = Window.partitionBy("user_id").orderBy("pos")
    top = cands.withColumn("rank", F.row_number().over(per_user)).where(F.col("rank") <= k)
    return model.predict(top.select("user_id", "movie_id", "title", "rank")).select(
        "user_id", F.col("rank").cast("int"), "movie_id", "title", "predicted")
