"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ["price_quotes", "instruments", "macro_observations", "macro_series", "model_scores"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def same_rows(actual, expected, digits: int = 6, tol: float = 2e-6) -> str | None:
    """None when both row lists hold the same multiset of rows, else a message."""
    a = sorted((tuple(_norm(v, digits) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
    if len(a) != len(e):
        return f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_):
            return f"width {ra} vs {re_}"
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > tol * max(1.0, abs(y)):
                    return f"value {ra} != {re_}"
            elif isinstance(x, tuple) and isinstance(y, tuple):
                if len(x) != len(y) or any(abs(p - q) > tol * max(1.0, abs(q)) for p, q in zip(x, y)):
                    return f"value {ra} != {re_}"
            elif x != y:
                return f"value {ra} != {re_}"
    return None
