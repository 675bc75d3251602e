"""Shared pieces of the streaming jobs: sources, per-batch sinks and run helpers.

Sinks are folders with one sub-folder per micro-batch (``batch_id=N``).
A batch overwrites only its own sub-folder, so a batch that Spark replays
after a failure replaces its earlier partial output instead of adding to
it; together with the offsets in the checkpoint this makes every sink
exactly-once.  A batch reads the output of earlier batches only, which is
what makes the replay compute the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def read_if_present(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Parquet rows under ``path``, or none if nothing was written there yet; other errors are raised."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """The files of a stored table as a stream; the table is a folder of files or a single file."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.getFileStatus(path).isDirectory():
        return read_stream(spark, path.toString(), schema)
    return read_stream(spark, folder.rstrip("/"), schema, pattern=f"{name}.parquet")


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``pattern``), oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Replace this batch's part of ``sink``."""
    df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def read_batches(spark: SparkSession, sink: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows written to ``sink`` by earlier batches (all batches when ``before`` is None)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    df = read_if_present(spark, f"{sink}/batch_id=*", full, basePath=sink)
    return df if before is None else df.where(F.col("batch_id") < before)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
