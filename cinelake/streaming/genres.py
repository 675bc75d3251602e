"""Favourite genres kept current while ratings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinelake.functions.blocks import join_spread
from cinelake.functions.facts import exact_mean, tenths
from cinelake.operators.recommend import FAVOURITE_GENRE_CTES, genre_links
from cinelake.schemas import MAX_RATING
from cinelake.session import cut_lineage, restrict_to_keys
from cinelake.streaming.common import read_batches, write_batch
from cinelake.tables import Tables

PAIRS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType())])
TOTALS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("n", T.LongType()), T.StructField("sum_tenths", T.LongType())])
FAVOURITES = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("name", T.StringType())])


def _best(totals: DataFrame) -> DataFrame:
    mean = exact_mean(F.sum("sum_tenths"), F.sum("n"))
    per = totals.groupBy("user_id", "name").agg(mean.alias("avg"))
    return per.groupBy("user_id").agg(F.min(F.struct(F.negative("avg"), F.col("name"))).alias("b")).select(
        "user_id", F.col("b.name").alias("name"))


def stream_favourite_genre(t: Tables, ratings_stream: DataFrame, sink: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Update per-(user, genre) rating totals and the favourites of the users they touch.

    A rated pair counts once over the whole stream: each batch drops pairs
    that earlier batches counted (``pairs`` is the de-duplication state,
    kept as a table) and adds its sums and counts to ``totals``.  The
    favourite of every user seen in the batch is recomputed from all totals
    and written under the batch id; the latest row per user is current.
    """
    spark = ratings_stream.sparkSession
    links = cut_lineage(genre_links(t).select("movie_id", "name"))

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = (batch.where(F.col("rating") <= F.lit(MAX_RATING).cast("decimal(2,1)"))
                 .dropDuplicates(["user_id", "movie_id"]))
        seen = restrict_to_keys(read_batches(spark, f"{sink}/pairs", PAIRS, before=batch_id).drop("batch_id"),
                                fresh, ["user_id", "movie_id"])
        valid = fresh.join(seen, ["user_id", "movie_id"], "left_anti")
        write_batch(valid.select("user_id", "movie_id"), f"{sink}/pairs", batch_id)
        counted = read_batches(spark, f"{sink}/pairs", PAIRS).where(F.col("batch_id") == batch_id)
        rated = valid.join(counted.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_semi")
        delta = (join_spread(rated.select("user_id", "movie_id", tenths("rating").alias("t")), links, "movie_id", "user_id", counted)
                 .groupBy("user_id", "name").agg(F.count(F.lit(1)).alias("n"), F.sum("t").alias("sum_tenths")))
        write_batch(delta, f"{sink}/totals", batch_id)
        touched = read_batches(spark, f"{sink}/totals", TOTALS).where(F.col("batch_id") == batch_id).select(
            "user_id").distinct()
        totals = restrict_to_keys(
            read_batches(spark, f"{sink}/totals", TOTALS).where(F.col("batch_id") <= batch_id), touched, ["user_id"])
        write_batch(_best(totals), f"{sink}/favourites", batch_id)

    writer = ratings_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_favourites(spark: SparkSession, sink: str) -> DataFrame:
    """The latest favourite written for each user."""
    fav = read_batches(spark, f"{sink}/favourites", FAVOURITES)
    latest = Window.partitionBy("user_id").orderBy(F.desc("batch_id"))
    return fav.withColumn("r", F.row_number().over(latest)).where(F.col("r") == 1).select("user_id", "name")


STREAM_FAVOURITE_GENRE_SQL = "WITH " + FAVOURITE_GENRE_CTES + "SELECT user_id, name FROM best"
