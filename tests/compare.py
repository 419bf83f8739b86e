"""Comparing Spark results with DuckDB formulations as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

INPUT_TABLES = ("messages", "tx_outbox", "tx_windows", "log_windows", "post_windows",
                "tx_window_updates")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def normalise(rows, places: int = 3) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, folder: str, places: int = 3) -> None:
    """``df`` and the SQL over ``folder`` hold the same multiset of rows."""
    expected = duck(folder).execute(sql).fetchall()
    got = spark_rows(df)
    e, g = normalise(expected, places), normalise(got, places)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}")
