"""Streams over the rating request feed: applying requests, hourly counts and trending titles.

All three keep the feed itself as their state: each micro-batch appends its
distinct requests to a log, and the results follow from the whole log.  So
requests may arrive in any order, however late and however often, and a batch
that Spark repeats after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.operators.ratings import rating_outcomes, split_outcomes
from cinelake.schemas import SCHEMAS
from cinelake.streaming.common import read_if_present
from cinelake.tables import Tables


def stream_requests(requests_stream: DataFrame, log: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's distinct requests to ``log``.

    Batches neither read earlier ones nor hold any state, so their cost does
    not grow with the feed's age.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(["request_id"]).write.mode("append").parquet(log)

    writer = requests_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def logged_requests(spark: SparkSession, log: str) -> DataFrame:
    """Every request received so far, once, in the columns of ``rating_requests``."""
    return read_if_present(spark, log, SCHEMAS["rating_requests"]).dropDuplicates(["request_id"])


def settle_ratings(t: Tables, log: str, out: str) -> DataFrame:
    """Apply all logged requests with the batch rules; return one outcome per request.

    A request that arrives late can have a lower id than one already received
    for the same pair, and the lowest id wins.  So decisions are made for the
    log as a whole, against the ratings and history that the feed started
    from.  The results replace those of the run before: ``ratings`` and
    ``watch_history`` rows that the feed adds, each pair once, and
    ``rejects`` with their reason.
    """
    spark = t.ratings.sparkSession
    rating_outcomes(t, logged_requests(spark, log)).write.mode("overwrite").parquet(f"{out}/rating_outcomes")
    parts = split_outcomes(t, spark.read.parquet(f"{out}/rating_outcomes"))
    for name in ("watch_history", "ratings", "rejects"):
        parts[name].write.mode("overwrite").parquet(f"{out}/{name}")
    return parts["outcomes"]


def hourly_requests(spark: SparkSession, log: str) -> DataFrame:
    """Requests, distinct usernames and requests without a rating per hour of request time."""
    return logged_requests(spark, log).groupBy(F.date_trunc("hour", "requested_at").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct("username").alias("n_users"),
        F.count_if(F.col("rating").isNull()).alias("n_no_rating"))


def trending_titles(spark: SparkSession, log: str, k: int = 5) -> DataFrame:
    """Each day's ``k`` most-requested titles, ties by title."""
    totals = logged_requests(spark, log).groupBy(F.to_date("requested_at").alias("day"), "title").agg(
        F.count(F.lit(1)).alias("n_requests"))
    order = Window.partitionBy("day").orderBy(F.desc("n_requests"), F.asc("title"))
    return (totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "title", "n_requests"))


STREAM_REQUESTS_PER_HOUR_SQL = """
SELECT date_trunc('hour', requested_at) AS hour, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT username) AS n_users,
       count(DISTINCT request_id) FILTER (WHERE rating IS NULL) AS n_no_rating
FROM rating_requests GROUP BY 1
"""

STREAM_TRENDING_TITLES_SQL = """
WITH c AS (SELECT CAST(requested_at AS DATE) AS day, title, count(DISTINCT request_id) AS n
           FROM rating_requests GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, title) AS rk FROM c)
SELECT day, CAST(rk AS INTEGER) AS rank, title, n AS n_requests FROM r WHERE rk <= 5
"""
