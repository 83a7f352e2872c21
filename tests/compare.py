"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pyarrow as pa


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.UTC).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.5e}")
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (3, str(v))


def _close(a, b, rtol, atol) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rtol, abs_tol=atol) or (math.isinf(a) and a == b)
    return a == b


def _rounded(v):
    if isinstance(v, float):
        return float(f"{v:.8g}")
    if isinstance(v, tuple):
        return tuple(_rounded(x) for x in v)
    return v


def rows_of(table: pa.Table) -> list[tuple]:
    """Rows as tuples. Arrow keeps NULL apart from NaN, which pandas does not."""
    return list(zip(*[[_norm(v) for v in column.to_pylist()] for column in table.columns]))


def assert_same(spark_df, duck_rel, rtol: float = 1e-7, atol: float = 1e-12, sort_cols: list[str] | None = None):
    """Same columns, same number of rows, and the same rows up to float tolerance."""
    left = spark_df.toArrow()
    right = duck_rel.to_arrow_table()
    assert left.column_names == right.column_names, (left.column_names, right.column_names)
    cols = left.column_names
    a, b = rows_of(left), rows_of(right)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if Counter(_rounded(r) for r in a) == Counter(_rounded(r) for r in b):
        return
    if sort_cols:
        idx = [cols.index(c) for c in sort_cols]
        a.sort(key=lambda r: tuple(_key(r[i]) for i in idx))
        b.sort(key=lambda r: tuple(_key(r[i]) for i in idx))
    else:
        a.sort(key=lambda r: tuple(_key(x) for x in r))
        b.sort(key=lambda r: tuple(_key(x) for x in r))
    for i, (x, y) in enumerate(zip(a, b)):
        assert _close(x, y, rtol, atol), f"row {i} differs:\n spark {x}\n sql   {y}"


def assert_same_frames(left_df, right_df, rtol: float = 1e-9, atol: float = 1e-15):
    """Two Spark DataFrames hold the same rows (as multisets, floats within tolerance)."""
    left, right = left_df.toArrow(), right_df.toArrow()
    assert left.column_names == right.column_names, (left.column_names, right.column_names)
    a, b = rows_of(left), rows_of(right)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    if Counter(_rounded(r) for r in a) == Counter(_rounded(r) for r in b):
        return
    a.sort(key=lambda r: tuple(_key(x) for x in r))
    b.sort(key=lambda r: tuple(_key(x) for x in r))
    for i, (x, y) in enumerate(zip(a, b)):
        assert _close(x, y, rtol, atol), f"row {i} differs:\n left  {x}\n right {y}"
