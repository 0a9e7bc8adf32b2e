"""Compare a Spark DataFrame with a DuckDB result, row for row, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _rows(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(sdf, con, sql: str, keys=None, rel: float = 1e-9):
    """Spark rows of ``sdf`` equal DuckDB rows of ``sql`` (same columns, any order)."""
    cols = list(sdf.columns)
    got = sdf.toPandas()
    table = con.sql(sql).to_arrow_table()
    missing = [c for c in cols if c not in table.column_names]
    assert missing == [], f"missing columns {missing} in {table.column_names}"
    keys = keys or cols
    g = _rows(got, cols)
    w = [tuple(_norm(r[c]) for c in cols) for r in table.select(cols).to_pylist()]
    idx = [cols.index(k) for k in keys]
    g.sort(key=lambda r: _key([r[i] for i in idx]) + _key(r))
    w.sort(key=lambda r: _key([r[i] for i in idx]) + _key(r))
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"\nspark  {a}\nduckdb {b}"
