"""Session-level helpers: shared output folders, lineage cuts and key filters."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor can
    reach.  Only a local session without the setting gets a fresh folder of
    its own, which is then registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="cinelake-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for the outputs of one job run."""
    return f"{checkpoint_root(spark)}/cinelake/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder and read it back.

    One job writes the rows; the returned DataFrame scans the written
    files, so its plan is flat, it carries size statistics for join
    planning, and a lost executor re-reads files instead of recomputing
    the lineage.  (``DataFrame.checkpoint`` would compute an unpersisted
    plan twice: once to count it and once to write it.)
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/cinelake/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def restrict_to_keys(big: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``big`` whose ``cols`` occur in ``keys``; Spark broadcasts the keys if their bytes allow it."""
    return big.join(keys.select(*cols).distinct(), cols, "left_semi")
