"""A lazy container for the catalog tables.

``Tables`` maps table names to DataFrames.  ``load_tables`` reads each table
from ``{folder}/{name}.parquet`` the first time it is used, with the declared
schema, so that a job only touches the files it needs and Parquet pushdown
and column pruning apply.  ``with_rows`` layers appended rows on top of a
table, which is how a job sees its own earlier appends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cinelake.schemas import SCHEMAS


class Tables:
    """Named DataFrames, loaded on first access."""

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        self._loader = loader
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(f"table {name!r} is not available")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy in which the given tables are swapped for new DataFrames."""
        out = Tables(self._loader, **self._frames)
        out._frames.update(frames)
        return out

    def with_rows(self, name: str, rows: DataFrame) -> "Tables":
        """A copy in which ``rows`` are appended to table ``name``."""
        return self.replace(**{name: self[name].unionByName(rows)})


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema when it has one."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Tables stored as ``{folder}/{name}.parquet``, read lazily."""
    folder = folder.rstrip("/")
    return Tables(lambda name: read_table(spark, f"{folder}/{name}.parquet", name))
