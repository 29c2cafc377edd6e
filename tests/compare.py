"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("drive_days", "drive_models", "svm_classifiers", "report_lines", "events")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dict):
        return tuple((k, _norm(x, places)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, places)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, places: int = 6) -> Counter:
    return Counter(tuple(_norm(x, places) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str, places: int = 6) -> Counter:
    return Counter(tuple(_norm(x, places) for x in r) for r in con.execute(sql).fetchall())


def diff(df, con, sql: str, places: int = 6):
    """(spark-only rows, duckdb-only rows) as Counters; both empty when equal."""
    a, b = rows_of_spark(df, places), rows_of_duck(con, sql, places)
    return a - b, b - a
