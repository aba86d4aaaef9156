"""Run a reference SQL file in DuckDB over the same Parquet tables and compare with Spark."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).dt.tz_localize(None) if getattr(s.dt, "tz", None) else pd.to_datetime(s)
            out[c] = out[c].map(lambda v: None if pd.isna(v) else pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f"))
        elif s.dtype == object:
            out[c] = s.map(lambda v: _scalar(v))
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype(float)
    return out


def _scalar(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_scalar(x) for x in v)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer, int)) and not isinstance(v, bool):
        return float(v)
    return v


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    keyed = df.copy()
    for c in keyed.columns:
        keyed[c] = keyed[c].map(lambda v: (1, "") if v is None or (isinstance(v, float) and math.isnan(v)) else (0, round(v, 6) if isinstance(v, float) else str(v)))
    order = sorted(range(len(df)), key=lambda i: tuple(keyed.iloc[i]))
    return df.iloc[order].reset_index(drop=True)


def assert_same_rows(spark_df, duck_df: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-6) -> None:
    """Multiset equality with float tolerance; columns matched by name."""
    left = spark_df.toPandas()
    right = duck_df
    assert sorted(left.columns) == sorted(right.columns), (list(left.columns), list(right.columns))
    right = right[list(left.columns)]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    a = _sort_key(_normalise(left))
    b = _sort_key(_normalise(right))
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c], b[c])):
            if x is None or y is None or (isinstance(x, float) and math.isnan(x)) or (isinstance(y, float) and math.isnan(y)):
                xn = x is None or (isinstance(x, float) and math.isnan(x))
                yn = y is None or (isinstance(y, float) and math.isnan(y))
                assert xn and yn, f"column {c} row {i}: {x!r} vs {y!r}"
            elif isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"column {c} row {i}: {x!r} vs {y!r}"
            elif isinstance(x, tuple) and isinstance(y, tuple):
                assert _close(x, y, rel, abs_tol), f"column {c} row {i}: {x!r} vs {y!r}"
            else:
                assert x == y, f"column {c} row {i}: {x!r} vs {y!r}"


def _close(u, v, rel: float, abs_tol: float) -> bool:
    """Equal values, floats within tolerance, lists and nested lists element by element."""
    if isinstance(u, tuple) and isinstance(v, tuple):
        return len(u) == len(v) and all(_close(a, b, rel, abs_tol) for a, b in zip(u, v))
    if isinstance(u, float) and isinstance(v, float):
        return math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol)
    return u == v

