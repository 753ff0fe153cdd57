"""Helpers to compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("movie_rows", "reject_logs", "staged_movies", "stored_rejects", "reject_audit",
          "customer_records", "field_rules")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, round(v, 9) if abs(v) < 1e15 else v)
    if isinstance(v, int):
        return (3, v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (6, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return (7, str(v))


def spark_rows(df):
    return [tuple(_norm(v.asDict(recursive=True) if hasattr(v, "asDict") else v) for v in r)
            for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, con, sql):
    got = sorted(spark_rows(spark_df))
    want = sorted(duck_rows(con, sql))
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ; first: {diffs[:3]}"
