"""Helpers that run a reference SQL file in DuckDB over the same tables and
compare its rows with a Spark result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "zonalake", "plans", "sql")


def duck(root: str, sql: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).df()


def sql_file(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        # DuckDB hands dates to pandas as midnight timestamps.
        return v.date() if v.time() == datetime.time(0) and v.tzinfo is None else v
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, key: list[str], rel: float = 1e-9) -> None:
    cols = list(left.columns)
    assert set(cols) <= set(right.columns), (cols, list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    lk = left.sort_values(key).reset_index(drop=True)
    rk = right[cols].sort_values(key).reset_index(drop=True)
    for c in cols:
        for i, (a, b) in enumerate(zip(lk[c].tolist(), rk[c].tolist())):
            a2, b2 = _norm(a), _norm(b)
            if isinstance(a2, float) and isinstance(b2, float):
                assert math.isclose(a2, b2, rel_tol=rel, abs_tol=1e-6), (c, i, a, b)
            else:
                assert a2 == b2 or (a2 is None and b2 is None) or (
                    not isinstance(a2, list) and pd.isna(a2) and pd.isna(b2)), (c, i, a, b)
