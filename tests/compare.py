"""Compare a DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("page_view_events", "listen_events", "auth_events", "status_change_events",
          "topic_messages", "user_dim_store", "session_fact_store", "event_fact_store", "event_arrivals")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_df(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_sql(base: str, sql: str) -> tuple[list[str], Counter]:
    con = duck(base)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def assert_same(df, base: str, sql: str) -> None:
    names, expected = rows_of_sql(base, sql)
    assert [n.lower() for n in names] == [c.lower() for c in df.columns], (names, df.columns)
    got = rows_of_df(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
