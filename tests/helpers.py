"""Shared test helpers: the data folders and a DuckDB comparison of results."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pandas as pd
import pytest

TABLES = ["tracker_users", "daily_metrics", "taxi_trips", "housing_listings", "baby_names",
          "rental_listings"]


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def _sort_key(row):
    return tuple((x is None, str(x) if not isinstance(x, (int, float)) else f"{float(x):+.6e}")
                 for x in row)


def assert_frame_matches_sql(df, data_dir: str, sql: str, rel: float = 1e-9,
                             abs_: float = 1e-9) -> None:
    """Compare a Spark result with DuckDB SQL over the same tables, as multisets."""
    got = df.toPandas()
    want = duck(data_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    rows_got = sorted([tuple(_norm(v) for v in r) for r in got.itertuples(index=False)],
                      key=_sort_key)
    rows_want = sorted([tuple(_norm(v) for v in r) for r in want.itertuples(index=False)],
                       key=_sort_key)
    assert len(rows_got) == len(rows_want), (len(rows_got), len(rows_want))
    for g, w in zip(rows_got, rows_want):
        assert _close(g, w, rel, abs_), (g, w)


def pandas_of(df) -> pd.DataFrame:
    return df.toPandas()
