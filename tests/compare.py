"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("customer_details", "purchases", "feedback", "landed_objects", "run_events", "ops_metrics", "tone_labels", "file_bodies")


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        v = v.values()
    if isinstance(v, (list, tuple, type({}.values()))):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def counted(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in rec) for rec in rows)


def expected_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def diff(spark_df, expected: tuple[list[str], list[tuple]], limit: int = 5) -> str:
    """Empty when equal as multisets over the Spark columns; else a short report."""
    cols = list(spark_df.columns)
    names, rows = expected
    missing = [c for c in cols if c not in names]
    if missing:
        return f"columns missing from expected result: {missing}"
    idx = [names.index(c) for c in cols]
    got = counted(tuple(r) for r in spark_df.collect())
    want = counted(tuple(r[i] for i in idx) for r in rows)
    if got == want:
        return ""
    extra = list((got - want).items())[:limit]
    lacking = list((want - got).items())[:limit]
    return (
        f"rows: got {sum(got.values())} want {sum(want.values())}\n"
        f"unexpected: {extra}\nmissing: {lacking}"
    )
