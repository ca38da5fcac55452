"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("notes", "members", "uploads", "extra_terms")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "replace"):
        return v.replace(tzinfo=None)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _sort_key(r, n):
    return tuple((x is None, str(x)) for x in r[:n])


def assert_same_rows(spark_df, expected: tuple[list[str], list[tuple]], key: list[str], tol: float = 1e-9):
    cols = list(spark_df.columns)
    exp_cols, exp_rows = expected
    assert exp_cols == cols, (exp_cols, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    a = sorted(got, key=lambda r: _sort_key(r, len(key)))
    b = sorted(exp_rows, key=lambda r: _sort_key(r, len(key)))
    assert len(a) == len(b), (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    assert not bad, (len(bad), bad[:3])
