"""Comparison of a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, np.ndarray):
        return _norm(v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame, cols):
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key_part(x):
    if x is None:
        return (1, "", 0)
    if isinstance(x, bool):
        return (0, "b", int(x))
    if isinstance(x, (int, float)):
        return (0, "n", float(x))
    if isinstance(x, tuple):
        return (0, "t", tuple(_key_part(y) for y in x))
    return (0, type(x).__name__, x)


def _sort_key(row):
    return tuple(_key_part(x) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_con, sql: str, tol: float = 1e-9, cols=None):
    """The Spark result equals the DuckDB result as a multiset of rows."""
    got = spark_df.toPandas()
    want = duck_con.execute(sql).df()
    cols = list(cols or got.columns)
    assert set(cols) <= set(want.columns), (cols, list(want.columns))
    g = sorted(rows_of(got, cols), key=_sort_key)
    w = sorted(rows_of(want, cols), key=_sort_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not all(_close(a, b, tol) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
