"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "sales_orders", "products", "product_vendor", "product_discounts",
    "student_scores", "customer_summary", "csv_lines",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, int) and isinstance(b, float) or isinstance(a, float) and isinstance(b, int):
        return math.isclose(float(a), float(b), rel_tol=1e-9)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(list(r)) if isinstance(r, list) else _norm(x) for x in r) for r in df.collect()]


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets, floats compared with a tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs expected {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x!r} vs expected {y!r}")
            if len(problems) >= limit:
                break
    return problems


def compare(df, sql: str, data_dir: str) -> list[str]:
    spark_rows = [tuple(r) for r in df.collect()]
    duck_rows = duck(data_dir).execute(sql).fetchall()
    return diff(spark_rows, duck_rows)
