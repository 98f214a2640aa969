"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("run_results", "result_lines", "task_qualities", "framework_defs", "report_requests")


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v, places: int):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, int):
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def rows_of_spark(df, columns, places=9):
    return sorted((tuple(_norm(r[c], places) for c in columns) for r in df.collect()), key=_sort_key)


def rows_of_pandas(pdf, columns, places=9):
    rows = (tuple(_norm(x, places) for x in row) for row in pdf[list(columns)].itertuples(index=False))
    return sorted(rows, key=_sort_key)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same(spark_df, pdf, tol=1e-9):
    """Same rows in any order; floats equal within ``tol`` (relative or absolute)."""
    cols = spark_df.columns
    a = rows_of_spark(spark_df, cols)
    b = rows_of_pandas(pdf, cols)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    if len(a) != len(b) or bad:
        raise AssertionError(f"{len(a)} vs {len(b)} rows; first differences (Spark, DuckDB): {bad[:3]}")
