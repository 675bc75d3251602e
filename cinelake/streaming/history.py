"""The rating trigger as a stream: mark rated movies watched as ratings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.operators.ratings import add_to_watch_history
from cinelake.schemas import WATCH_HISTORY
from cinelake.session import restrict_to_keys
from cinelake.streaming.common import read_batches, write_batch
from cinelake.tables import Tables


def stream_watch_history(t: Tables, ratings_stream: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append a history row for each newly rated valid pair that has none.

    The static history plus the rows this stream already appended is the
    only state: a pair repeated in a later batch, or arriving late, finds
    its row there and adds nothing.  Rows are stamped with the batch time.
    """
    spark = ratings_stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        added = read_batches(spark, sink, WATCH_HISTORY, before=batch_id).drop("batch_id")
        history = restrict_to_keys(t.watch_history.unionByName(added), batch, ["user_id", "movie_id"])
        users = restrict_to_keys(t.users.select("id"), batch.select(F.col("user_id").alias("id")), ["id"])
        movies = restrict_to_keys(t.movie.select("id"), batch.select(F.col("movie_id").alias("id")), ["id"])
        current = t.replace(watch_history=history, users=users, movie=movies)
        rows = add_to_watch_history(current, now=None, ratings=batch)
        write_batch(rows.withColumn("watched_at", F.localtimestamp()), sink, batch_id)

    writer = ratings_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
