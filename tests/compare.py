"""Helpers that compare a Spark result with DuckDB or with expected rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.8g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat() if not hasattr(v, "hour") else pd.Timestamp(v).isoformat()
    if hasattr(v, "as_tuple"):
        return float(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def _exact(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        row = []
        for x in rec:
            if isinstance(x, float) and not math.isnan(x):
                row.append(x)
            elif hasattr(x, "item") and isinstance(x.item(), float) and not math.isnan(x.item()):
                row.append(x.item())
            else:
                row.append(_norm(x))
        out.append(tuple(row))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = _exact(actual), _exact(expected)
    assert len(a) == len(e), (len(a), len(e))
    if not ordered:
        a = sorted(a, key=lambda t: _key(tuple(_norm(x) for x in t)))
        e = sorted(e, key=lambda t: _key(tuple(_norm(x) for x in t)))
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"row {i}: {x} != {y}"


def spark_pdf(df) -> pd.DataFrame:
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns)
