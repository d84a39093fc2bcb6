"""Comparing a Spark result with rows DuckDB computes from the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["raw_stops", "police_logs", "stop_requests", "request_outcomes"]


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else repr(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    if v is not None and type(v).__name__ == "Decimal":
        return repr(float(v))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, base: str, sql: str, ordered: bool = False):
    s_names, s_rows = spark_rows(spark_df)
    d_names, d_rows = duckdb_rows(base, sql)
    assert s_names == d_names, (s_names, d_names)
    s = [tuple(norm(v) for v in r) for r in s_rows]
    d = [tuple(norm(v) for v in r) for r in d_rows]
    if ordered:
        assert s == d
    else:
        cs, cd = Counter(s), Counter(d)
        only_s = list((cs - cd).elements())[:5]
        only_d = list((cd - cs).elements())[:5]
        assert cs == cd, f"{len(s)} vs {len(d)} rows; only in spark {only_s}; only in duckdb {only_d}"
