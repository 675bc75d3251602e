"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("users", "user_follows", "movie", "ratings", "genre", "movie_genre", "watch_history",
          "watchlist", "title_basics", "title_basics_next", "rating_requests")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def _close(a, b) -> bool:
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q) for p, q in zip(a[1], b[1]))
    return a == b


def _key(row):
    return tuple((k, round(v, 6) if k == "n" and v is not None and not math.isnan(v) else v)
                 if v is not None else ("z", "") for k, v in row)


def assert_same(spark_rows, duck_rows, ordered: bool = False, columns=None):
    """Rows equal as multisets (or as sequences when ``ordered``), numbers within 1e-9."""
    left = [tuple(_norm(v) if v is not None else (None, None) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) if v is not None else (None, None) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs expected {len(right)}"
    if not ordered:
        left = sorted(left, key=lambda r: repr(_key(r)))
        right = sorted(right, key=lambda r: repr(_key(r)))
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: widths differ"
        assert all(_close(p, q) for p, q in zip(a, b)), f"row {i} differs:\n spark {a}\n expected {b}"
