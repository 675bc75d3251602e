"""How soon users rate what they have watched, from two streams that arrive in any order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinelake.streaming.common import read_batches, write_batch

# The longest time between a watch and a rating that belongs to it.
LONGEST = dt.timedelta(hours=24)

EVENTS = T.StructType([T.StructField("kind", T.StringType()), T.StructField("user_id", T.LongType()),
                       T.StructField("movie_id", T.LongType()), T.StructField("at", T.TimestampNTZType()),
                       T.StructField("month", T.IntegerType())])
DELAYS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType()),
                       T.StructField("watched_at", T.TimestampNTZType()), T.StructField("rated_date", T.TimestampNTZType()),
                       T.StructField("delay_seconds", T.LongType())])


def _month(at: Column) -> Column:
    return F.year(at) * 12 + F.month(at)


def events(watches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Both streams as one; rows without a time match nothing and are left out."""
    event = lambda df, kind, at: df.select(F.lit(kind).alias("kind"), "user_id", "movie_id", F.col(at).alias("at"))
    both = event(watches, "watch", "watched_at").unionByName(event(ratings, "rating", "rated_date"))
    return both.dropna().withColumn("month", _month(F.col("at")))


def match(watches: DataFrame, ratings: DataFrame, longest: dt.timedelta = LONGEST) -> DataFrame:
    """Watches with a rating of the same user and movie at most ``longest`` later."""
    w = watches.select("user_id", "movie_id", F.col("at").alias("watched_at"))
    r = ratings.select("user_id", "movie_id", F.col("at").alias("rated_date"))
    return (w.join(r, ["user_id", "movie_id"])
            .where((F.col("rated_date") >= F.col("watched_at")) & (F.col("rated_date") <= F.col("watched_at") + F.lit(longest)))
            .withColumn("delay_seconds", F.expr("timestampdiff(SECOND, watched_at, rated_date)")))


def stream_delays(watches: DataFrame, ratings: DataFrame, out: str, checkpoint: str,
                  longest: dt.timedelta = LONGEST, available_now: bool = True) -> StreamingQuery:
    """Write each match of a watch and a rating once, to ``out/delays``.

    What has arrived is kept in ``out/events`` by month, not in memory, and
    nothing is ever too late.  A batch reads only the months that its own
    events can match.  It drops events that came before, so a match is found
    exactly when its second half first arrives.
    """
    spark = watches.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().persist()
        try:
            reach = F.array(*[_month(F.col("at") + F.lit(d)) for d in (-longest, dt.timedelta(0), longest)])
            months = [r[0] for r in batch.select(F.explode(reach)).distinct().collect()]  # a dozen for each year
            earlier = read_batches(spark, f"{out}/events", EVENTS, before=batch_id).drop("batch_id").where(
                F.col("month").isin(months))
            new = batch.join(earlier, batch.columns, "left_anti")
            # Neighbouring months share tasks, and a month with many events is split.
            new.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(f"{out}/events/batch_id={batch_id}")
        finally:
            batch.unpersist()
        new = spark.read.schema(EVENTS).parquet(f"{out}/events/batch_id={batch_id}")
        of = lambda rows, kind: rows.where(F.col("kind") == kind)
        found = (match(of(new, "watch"), of(new.unionByName(earlier), "rating"), longest)
                 .unionByName(match(of(earlier, "watch"), of(new, "rating"), longest)))
        write_batch(found, f"{out}/delays", batch_id)

    writer = events(watches, ratings).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored_delays(spark: SparkSession, out: str) -> DataFrame:
    """All matches found so far."""
    return read_batches(spark, f"{out}/delays", DELAYS).drop("batch_id")


WATCH_TO_RATING_DELAY_SQL = """
SELECT DISTINCT w.user_id, w.movie_id, w.watched_at, r.rated_date,
       CAST(floor((epoch_us(r.rated_date) - epoch_us(w.watched_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM watch_history w JOIN ratings r USING (user_id, movie_id)
WHERE r.rated_date >= w.watched_at AND r.rated_date <= w.watched_at + INTERVAL 24 HOUR
"""
