"""Comparison of a Spark result with a DuckDB result, row by row, with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["claims", "participant_records", "enrollments", "trials", "payers", "risk_model_nodes"]


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_equal(a, b, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) and math.isnan(b):
                return True
            return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(rows_equal(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare(spark_rows, spark_columns, duck_rows, duck_columns, ordered: bool = False):
    """Return a list of mismatch messages; empty when the two results agree."""
    problems = []
    if [c.lower() for c in spark_columns] != [c.lower() for c in duck_columns]:
        problems.append(f"columns differ: {spark_columns} vs {duck_columns}")
        return problems
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
        return problems
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    for i, (x, y) in enumerate(zip(left, right)):
        if not rows_equal(x, y):
            problems.append(f"row {i}: {x} != {y}")
            if len(problems) > 5:
                break
    return problems


def spark_vs_sql(df, con, sql: str, ordered: bool = False):
    rows = [tuple(r) for r in df.collect()]
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    return compare(rows, df.columns, res.fetchall(), duck_cols, ordered)
