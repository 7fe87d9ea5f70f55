"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("tenant_profiles", "staged_files", "review_rows", "sensor_rows", "topic_messages", "run_log")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(round(x, 3) if isinstance(x, float) else x)) for x in row)


def _same(x, y) -> bool:
    """Equal values; floats may differ in the last digits, as sums depend on the order of their parts."""
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(map(_same, x, y))
    if isinstance(x, float) or isinstance(y, float):
        return x == y or (isinstance(x, (int, float)) and isinstance(y, (int, float)) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9))
    return x == y


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def diff(df, con, sql, limit: int = 5) -> str:
    """'' when equal, else a short description of the difference."""
    a = spark_rows(df)
    b = sql_rows(con, sql)
    cols = df.columns
    if len(a) == len(b) and all(map(_same, a, b)):
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return (f"columns={cols} spark={len(a)} sql={len(b)}\n only spark: {only_a}\n only sql: {only_b}")
