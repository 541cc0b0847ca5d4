"""Row-by-row comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = [
    "mock_data", "mock_files", "wh_dim_customer", "wh_dim_seller", "wh_dim_product",
    "wh_dim_store", "wh_dim_supplier", "wh_dim_date", "wh_fact_sales",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, Decimal):
        return ("n", v.normalize())
    if isinstance(v, bool):
        return ("i", int(v))
    if isinstance(v, int):
        return ("n", Decimal(v))
    if isinstance(v, float):
        return ("f", v)
    return ("s", v)


def _key(row):
    return tuple((x is None, "" if x is None else str(x[1]) if x[0] != "f" else f"{x[1]:.6g}") for x in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "f" or b[0] == "f":
        fa, fb = float(a[1]), float(b[1])
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(result: DataFrame, data_dir: str, sql: str) -> None:
    want_cols, want = duckdb_rows(data_dir, sql)
    got_cols = result.columns
    assert got_cols == want_cols, f"columns {got_cols} != {want_cols}"
    got = [tuple(_norm(v) if v is not None else None for v in r) for r in result.collect()]
    want = [tuple(_norm(v) if v is not None else None for v in r) for r in want]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_same(a, b) for a, b in zip(g, w)), f"row {g} != {w}"
