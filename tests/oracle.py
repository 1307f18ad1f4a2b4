"""Compares Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb

TABLES = ["crashes", "person", "feed_pages", "predictions", "series_points", "score_requests"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return 0.0 if v == 0 else float(f"{v:.9g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return [c.lower() for c in rel.columns], sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=_key)


def rows(df):
    return [c.lower() for c in df.columns], sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def assert_same(df, sf_dir: str, sql: str):
    got_cols, got = rows(df)
    want_cols, want = duck(sf_dir, sql)
    assert got_cols == want_cols
    assert len(got) == len(want)
    assert got == want
