"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = (
    "order_lines_2015",
    "order_lines_2016",
    "order_lines_2017",
    "customers",
    "products",
    "subcategories",
    "categories",
    "territories",
)


def data_dir(name: str) -> str:
    """A table folder under ``$TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1 or odd)."""
    path = Path(os.environ["TEST_DATA_DIR"]) / name
    if not path.is_dir():
        path = Path(os.environ["TEST_DATA_DIR"]).parent / name
    return str(path)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6e}" if math.isfinite(v) else str(v)))
        else:
            key.append((2, str(v)))
    return key


def _same(a, b, rel_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=1e-9)
    return a == b


def compare(spark_df, sql: str, folder: str, ordered: bool = False, rel_tol: float = 1e-9) -> None:
    """Assert that ``spark_df`` and the SQL give the same columns and rows."""
    expected_cols, expected = duckdb_rows(sql, folder)
    got_rows = spark_df.collect()
    got_cols = spark_df.columns
    assert got_cols == expected_cols, f"columns {got_cols} != {expected_cols}"
    got = [tuple(_norm(v) for v in r) for r in got_rows]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert all(_same(a, b, rel_tol) for a, b in zip(g, w)), f"row {i}: {g} != {w}"
