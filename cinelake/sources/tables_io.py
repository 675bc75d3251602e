"""Checked appends to stored tables.

Parquet tables enforce no keys or checks, so ``append_table`` validates the
new rows before anything is written: required columns must be filled, keys
and unique values must not repeat stored or other new ones, referenced users,
movies and genres must exist, and ratings must not exceed 5.0.  With ``on_error="raise"`` a violation stops the append;
with ``on_error="reject"`` the violating rows are returned with a reason
and only the clean rows are written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from cinelake.functions.facts import default_timestamp
from cinelake.schemas import FOREIGN_KEYS, MAX_RATING, PRIMARY_KEYS, REQUIRED_COLUMNS, SCHEMAS, UNIQUE_COLUMNS
from cinelake.session import cut_lineage
from cinelake.tables import Tables


def conform(df: DataFrame, name: str, now: dt.datetime | None = None) -> DataFrame:
    """Select and cast ``df`` to the declared schema of table ``name``; an omitted time is ``now``."""
    schema = SCHEMAS[name]
    for field in schema.fields:
        if field.dataType == TimestampNTZType():
            df = default_timestamp(df, field.name, now or dt.datetime.now())
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_violations(new: DataFrame, name: str, t: Tables) -> DataFrame:
    """``new`` with ``reason``: the first declared constraint that a row would break in ``t``, or null."""
    other = lambda cols, source: (source.join(new.select(*cols), cols, "left_semi").select(*cols).distinct())
    checks = [(F.col(c).isNull(), "null_required") for table, c in REQUIRED_COLUMNS if table == name]
    if name == "ratings":
        checks.append((F.col("rating") > F.lit(MAX_RATING).cast("decimal(2,1)"), "rating_range"))
    checked = new
    uniques = [(list(PRIMARY_KEYS[name]), "duplicate_key")]
    uniques += [([c], f"duplicate_{c}") for table, c in UNIQUE_COLUMNS if table == name]
    for i, (cols, reason) in enumerate(uniques):
        repeated = new.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*cols)
        taken = repeated.unionByName(other(cols, t[name].select(*cols))).distinct().withColumn(f"_taken_{i}", F.lit(True))
        checked = checked.join(taken, cols, "left")
        checks.append((F.col(f"_taken_{i}"), reason))
    for i, (_, col, parent) in enumerate(k for k in FOREIGN_KEYS if k[0] == name):
        found = other([col], t[parent].select(F.col("id").alias(col))).withColumn(f"_found_{i}", F.lit(True))
        checked = checked.join(found, col, "left")
        checks.append((F.col(f"_found_{i}").isNull(), f"unknown_{col}"))
    reason = F.coalesce(*[F.when(broken, F.lit(text)) for broken, text in checks])
    return checked.select(*new.columns, reason.alias("reason"))


def append_table(df: DataFrame, folder: str, name: str, t: Tables, on_error: str = "raise",
                 now: dt.datetime | None = None) -> DataFrame:
    """Validate ``df`` as rows of table ``name`` in ``t`` and append them under ``folder``.

    A time column that ``df`` lacks is filled with ``now``; a null time stays null.

    Returns the rejected rows with their reason, none if everything was
    written.  Each append lands in its own run folder, so a reader of
    ``folder`` sees it whole or not at all.
    """
    if on_error not in ("raise", "reject"):
        raise ValueError(f"unknown on_error {on_error!r}")
    checked = cut_lineage(with_violations(conform(df, name, now), name, t))
    bad = checked.where(F.col("reason").isNotNull())
    if on_error == "raise" and not bad.isEmpty():
        raise ValueError(f"rows for {name} break a declared constraint ({bad.first()['reason']}); nothing was written")
    checked.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{folder}/run-{uuid.uuid4().hex[:12]}")
    return bad
