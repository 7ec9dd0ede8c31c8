"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 5)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 5)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (pd.Timestamp,)):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    return v


def normalise(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out = []
        for v in rec:
            if v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                v = None
            out.append(_norm_value(v))
        rows.append(tuple(out))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple) else (False, "t", str(x)) for x in r))


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=False) for r in df.collect()], columns=df.columns)


def assert_same(df, sql: str, folder: str, tol: float = 1e-5) -> int:
    """Assert the Spark frame and the DuckDB query hold the same multiset of rows."""
    got = spark_rows(df)
    want = duck(sql, folder)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = normalise(got, list(got.columns)), normalise(want, list(want.columns))
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    mismatches = []
    for x, y in zip(a, b):
        if x != y and not _close(x, y, tol):
            mismatches.append((x, y))
    assert not mismatches, f"{len(mismatches)} rows differ, e.g. {mismatches[:3]}"
    return len(a)


def _close(x, y, tol):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y))
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    return x == y
