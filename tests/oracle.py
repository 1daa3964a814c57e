"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per ``<table>.parquet`` of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value == value else "nan"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def compare(df, con, sql: str) -> list[str]:
    """Differences between the DataFrame and the statement (empty when they agree)."""
    problems = []
    columns, expected = duckdb_rows(con, sql)
    if [c.lower() for c in df.columns] != [c.lower() for c in columns]:
        problems.append(f"columns differ: spark {df.columns} duckdb {columns}")
    actual = spark_rows(df)
    if actual != expected:
        missing = expected - actual
        extra = actual - expected
        problems.append(
            f"rows differ: spark {sum(actual.values())} duckdb {sum(expected.values())}; "
            f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}")
    return problems
