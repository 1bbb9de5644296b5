"""Comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("store_pos_lines", "web_orders", "order_api_pages", "product_master",
                 "store_directory", "dq_check_log", "lineitem", "orders", "part", "supplier", "customer",
                 "nation", "region")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0)
                 if not isinstance(v, tuple) else (False, "tuple", str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> str | None:
    """None when the two row lists agree (as multisets unless ``ordered``), else a report."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (a, b) in enumerate(zip(got, want)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return f"row {i}: {a} != {b}"
    return None


def assert_matches_sql(df, con, sql: str, ordered: bool = False) -> None:
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    problem = diff_rows(got, want, ordered)
    assert problem is None, problem
