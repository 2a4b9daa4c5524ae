"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("pixel_lines", "adjacency_lines", "matrix_cells", "xy_readings", "staff", "depts", "matrix_shapes")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return repr(row)


def same_multiset(a: list[tuple], b: list[tuple], unordered_lists: bool = False) -> bool:
    if unordered_lists:
        a = [tuple(tuple(sorted(x, key=str)) if isinstance(x, tuple) else x for x in r) for r in a]
        b = [tuple(tuple(sorted(x, key=str)) if isinstance(x, tuple) else x for x in r) for r in b]
    return sorted(a, key=_key) == sorted(b, key=_key)
