"""Helpers that run reference SQL on DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["isolation_feed", "capacity_feed", "case_records", "srag_districts", "portal_snapshots", "downloads", "municipality_versions"]


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def run_sql(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def assert_same(df, tables_dir: str, sql: str) -> None:
    cols, want = run_sql(tables_dir, sql)
    assert df.columns == cols
    got = rows_of(df)
    only_spark = list((got - want).items())[:5]
    only_sql = list((want - got).items())[:5]
    assert got == want, f"only in Spark: {only_spark}; only in SQL: {only_sql}"
