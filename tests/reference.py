"""Compare a Spark query with a DuckDB reference statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return "NaN"
        return float(f"{float(v):.{digits}g}") + 0.0
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, list | tuple | np.ndarray):
        if len(v) and isinstance(v[0], tuple) and len(v[0]) == 2 and isinstance(v, list):
            pass
        return tuple(_norm(x, digits) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(pdf: pd.DataFrame, digits: int) -> Counter:
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out


def spark_rows(df, digits: int = 9) -> tuple[list[str], Counter]:
    collected = df.collect()
    cols = df.columns
    out = Counter()
    for r in collected:
        out[tuple(_norm(_py(r[c]), digits) for c in cols)] += 1
    return cols, out


def _py(v):
    from pyspark.sql import Row

    if isinstance(v, Row):
        return tuple(_py(x) for x in v)
    if isinstance(v, dict):
        return {k: _py(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_py(x) for x in v]
    if isinstance(v, bytearray | bytes):
        return bytes(v)
    return v


def duck_rows(con, sql: str, digits: int = 9) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    out = Counter()
    for rec in res.fetchall():
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return cols, out


def assert_same(df, con, sql: str, digits: int = 9) -> None:
    s_cols, s_rows = spark_rows(df, digits)
    d_cols, d_rows = duck_rows(con, sql, digits)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if s_rows != d_rows:
        only_s = list((s_rows - d_rows).items())[:5]
        only_d = list((d_rows - s_rows).items())[:5]
        raise AssertionError(
            f"{sum(s_rows.values())} vs {sum(d_rows.values())} rows; only in Spark: {only_s}; only in SQL: {only_d}")


def assert_close(got, want, key: list[str], rel: float = 1e-9) -> None:
    """Row sets equal by ``key``; float columns within a relative tolerance, others exactly."""
    g = {tuple(r[k] for k in key): r for r in got.collect()}
    w = {tuple(r[k] for k in key): r for r in want.collect()}
    assert set(g) == set(w), f"keys differ: {sorted(set(g) ^ set(w))[:5]}"
    for k, wr in w.items():
        gr = g[k]
        for c in want.columns:
            a, b = gr[c], wr[c]
            if isinstance(b, float) and a is not None:
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-12), (k, c, a, b)
            else:
                assert a == b, (k, c, a, b)
