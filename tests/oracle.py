"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["gyms", "calendar_days", "members", "staging_visits", "visit_facts", "hotel_docs", "social_nodes",
          "social_edges", "move_attempts", "customer", "orders", "lineitem", "part", "nation", "region"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(df, con, sql: str) -> tuple[int, int, list]:
    """(spark rows, sql rows, a few rows that differ) — equal multisets give an empty list."""
    a, b = rows_of_spark(df), rows_of_sql(con, sql)
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return sum(a.values()), sum(b.values()), only_a + only_b
