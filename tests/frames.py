"""Comparison of result tables as multisets of rows, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _sort_key(t):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in t)


def rows_of(records, columns, digits: int = 6):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in records), key=_sort_key)


def _close(a, b, tol: float = 1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns=None, digits: int = 6):
    columns = columns or df.columns
    return rows_of([r.asDict(recursive=True) for r in df.select(*columns).collect()], columns, digits)


def duck_rows(con, sql: str, columns, digits: int = 6):
    res = con.sql(sql)
    names = res.columns
    recs = [dict(zip(names, t)) for t in res.fetchall()]
    return rows_of(recs, columns, digits)


def first_difference(a, b, limit: int = 5):
    """A short description of how two sorted row lists differ, or None.

    Floats agree when they are within a relative 1e-6 of each other.
    """
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"rows {len(a)} vs {len(b)}; only left: {only_a}; only right: {only_b}"
