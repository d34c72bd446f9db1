"""Helpers for comparing a Spark job with a DuckDB statement of its result."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = (
    "registration_log",
    "user_experience",
    "offer_history",
    "offer_store",
    "scored_batches",
    "offer_lookups",
    "feature_catalog",
    "customer",
    "orders",
    "events",
    "nation",
    "region",
)


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, str):
        return _norm(v.item(), digits)
    if isinstance(v, str):
        s = v.strip()
        if s.startswith("{") and s.endswith("}"):
            try:
                return json.dumps(json.loads(s), sort_keys=True)
            except ValueError:
                return v
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str, digits: int = 9, columns: list | None = None):
    """The Spark result equals the DuckDB result as multisets of rows (after rounding)."""
    cols, expected = duck(data_dir, sql)
    if columns is not None:
        df = df.select(*columns)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = normalise(spark_rows(df), digits)
    exp = normalise(expected, digits)
    if got != exp:
        gs, es = set(got), set(exp)
        missing = [r for r in exp if r not in gs][:5]
        extra = [r for r in got if r not in es][:5]
        raise AssertionError(
            f"rows differ: spark={len(got)} duckdb={len(exp)}\nonly in duckdb: {missing}\nonly in spark: {extra}"
        )
