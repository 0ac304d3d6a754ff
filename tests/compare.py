"""Comparing a Spark result with a DuckDB result, row by row on a key."""

from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is date:
        # DuckDB hands dates to pandas as timestamps at midnight
        return datetime(v.year, v.month, v.day)
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, np.ndarray)) and pd.isna(x)) else x) for x in rec))
    return out


def assert_same(spark_df, con, sql: str, key: list[str] | None = None, ordered: bool = False) -> int:
    """Spark rows equal DuckDB rows, as multisets (or in order); returns the row count."""
    left = spark_df.toPandas()
    right = con.sql(sql).df()
    cols = list(left.columns)
    assert sorted(cols) == sorted(right.columns), (cols, list(right.columns))
    lr, rr = rows(left, cols), rows(right, cols)
    if not ordered:
        keyf = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
        lr, rr = sorted(lr, key=keyf), sorted(rr, key=keyf)
    if lr != rr:
        ls, rs = set(lr), set(rr)
        only_l = [r for r in lr if r not in rs][:5]
        only_r = [r for r in rr if r not in ls][:5]
        raise AssertionError(f"{len(lr)} vs {len(rr)} rows; only spark: {only_l}; only duckdb: {only_r}")
    return len(lr)
