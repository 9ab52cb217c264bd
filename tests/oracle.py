"""Compare a Spark result with DuckDB SQL stating the expected result over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return out


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rtol: float = 1e-9,
                atol: float = 1e-9) -> None:
    a = _normalise(actual)
    e = _normalise(expected)
    assert list(a.columns) == list(e.columns), (list(a.columns), list(e.columns))
    assert len(a) == len(e), (len(a), len(e))
    a = a.sort_values(key, kind="mergesort").reset_index(drop=True)
    e = e.sort_values(key, kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), (c, a[~ok].head(), e[~ok].head())
        else:
            xs = [None if _is_null(v) else v for v in x]
            ys = [None if _is_null(v) else v for v in y]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if not _eq(p, q)]
            assert not bad, (c, [(xs[i], ys[i]) for i in bad[:5]])


def _is_null(v) -> bool:
    return v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and np.isnan(v))


def _eq(p, q) -> bool:
    if p is None or q is None:
        return p is None and q is None
    if isinstance(p, (dt.date, pd.Timestamp)) and isinstance(q, (dt.date, pd.Timestamp)):
        return pd.Timestamp(p) == pd.Timestamp(q)
    try:
        if isinstance(p, (int, float, np.integer, np.floating)) and isinstance(q, (int, float, np.integer, np.floating)):
            return float(p) == float(q)
        return p == q or str(p) == str(q)
    except Exception:
        return str(p) == str(q)
