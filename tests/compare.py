"""Comparing a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, raw_root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(raw_root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, (list, np.ndarray)):
        return (1, str([_norm(x) for x in v]))
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return (1, v.date().isoformat() if v == dt.datetime.combine(v.date(), dt.time()) else v.isoformat())
    if isinstance(v, dt.date):
        return (1, v.isoformat())
    if hasattr(v, "item"):
        return _norm(v.item())
    return (1, v)


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    df = df[cols].astype(object).where(pd.notna(df[cols]), None)
    return sorted(tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None))


def _close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == b[0] == 1 and isinstance(a[1], (int, float)) and isinstance(b[1], (int, float)):
        return math.isclose(a[1], b[1], rel_tol=1e-6, abs_tol=1e-6)
    return False


def assert_same(spark_df, sql: str, raw_root: str) -> None:
    got = spark_df.toPandas()
    want = duckdb_result(sql, raw_root)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _rows(got, list(got.columns)), _rows(want, list(want.columns))
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not all(_close(a, b) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
