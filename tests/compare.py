"""Order-insensitive comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v, digits: int):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


def rows_of(df, columns=None):
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same_rows(got, expected, digits: int = 6, rel_tol: float = 1e-9):
    """Compare two row lists as multisets, floats to ``digits`` places or ``rel_tol``."""
    g = sorted((tuple(_norm(v, digits) for v in r) for r in got), key=_sort_key)
    e = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_sort_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=10 ** -digits), (a, b)
            else:
                assert x == y, (a, b)


def assert_matches_sql(df, con, sql, digits: int = 6):
    cols = df.columns
    assert_same_rows(rows_of(df, cols), duck_rows(con, sql, cols), digits)
