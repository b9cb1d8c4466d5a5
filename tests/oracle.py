"""Compare a Spark result with DuckDB running the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

WAREHOUSE_TABLES = ("order_messages", "product_feed", "user_docs", "dim_product", "dim_user",
                    "dim_date", "dim_category", "fact_sales")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in WAREHOUSE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, Decimal):
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def assert_rows_equal(spark_rows, duck_rows, columns=None, ordered=False, tol=1e-9):
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: width {len(a)} != {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            name = columns[j] if columns else j
            assert _same(x, y, tol), f"row {i} column {name}: {x!r} != {y!r}\n{a}\n{b}"


def compare_with_sql(df, sql: str, folder: str, ordered=False, tol=1e-9):
    con = duck(folder)
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    assert df.columns == names, f"columns {df.columns} != {names}"
    assert_rows_equal(df.collect(), expected_rows, columns=names, ordered=ordered, tol=tol)
