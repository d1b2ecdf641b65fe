"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import json
import os
from collections import Counter
from decimal import Decimal

import duckdb

VIEWS = (
    "airports",
    "airlines",
    "planes",
    "flights",
    "passengers",
    "tickets",
    "baggage",
    "booking_requests",
    "airport_changes",
    "flight_searches",
)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in VIEWS:
        path = os.path.join(sf_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_cols=False):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if json_cols and isinstance(v, str) and v.startswith("{"):
        return json.dumps(json.loads(v), sort_keys=True)
    return v


def rows_of(df, json_cols=False):
    return [tuple(_norm(v, json_cols) for v in r) for r in df.collect()]


def sql_rows(sf_dir: str, sql: str, json_cols=False):
    con = duck(sf_dir)
    return [tuple(_norm(v, json_cols) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, sf_dir: str, sql: str, ordered: bool = False, json_cols: bool = False):
    got = rows_of(df, json_cols)
    want = sql_rows(sf_dir, sql, json_cols)
    if ordered:
        assert got == want, _diff(got, want)
    else:
        assert Counter(got) == Counter(want), _diff(got, want)


def _diff(got, want):
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    return f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}"
