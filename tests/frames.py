"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("trip_records", "taxi_zones", "trip_messages", "flow_updates")


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    e, a = Counter(expected), Counter(actual)
    missing, extra = list((e - a).elements()), list((a - e).elements())
    if not missing and not extra:
        return ""
    return (f"{len(expected)} expected vs {len(actual)} rows; missing {len(missing)}: {missing[:limit]}; "
            f"unexpected {len(extra)}: {extra[:limit]}")


def assert_same_rows(df, con, sql: str) -> None:
    """Same column names in order and the same multiset of rows."""
    cols, expected = duck_rows(con, sql)
    assert list(df.columns) == list(cols), f"columns {df.columns} != {cols}"
    problem = diff(expected, spark_rows(df))
    assert not problem, problem
