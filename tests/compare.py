"""Multiset comparison of Spark results with DuckDB statements of the expected rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every Parquet table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bin", bytes(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 6))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value)) if abs(value) < 2**53 else ("int", value)
    return ("v", value)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str) -> int:
    """Assert that ``df`` and ``sql`` give the same columns and multiset of rows."""
    names, expected = duckdb_rows(folder, sql)
    got_names, got = spark_rows(df)
    assert [n.lower() for n in got_names] == [n.lower() for n in names]
    a = Counter(tuple(_norm(v) for v in r) for r in got)
    b = Counter(tuple(_norm(v) for v in r) for r in expected)
    if a != b:
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; extra {extra}; missing {missing}")
    return len(got)
