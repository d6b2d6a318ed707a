"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = [
    "daily_bars", "daily_flows", "fetch_batches", "vendor_price_rows", "vendor_adj_rows",
    "vendor_flow_rows", "exchange_months", "load_log", "holdings", "ticker_sets", "dividend_events",
]


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None) if v.tzinfo else v.to_pydatetime()
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            v = _norm(v)
            if hasattr(v, "date") and callable(v.date) and type(v).__name__ == "datetime" and v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0:
                v = v.date()
            row.append(v)
        out.append(tuple(row))
    return out


def _key(row: tuple):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(
    result: DataFrame, root: str, sql: str, *, rel: float = 1e-9, abs_: float = 1e-9, sort: list[str] | None = None
) -> int:
    """Assert the Spark result equals the SQL result as a multiset of rows."""
    got = result.toPandas()
    want = duckdb_frame(root, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    sort_cols = sort or cols
    idx = [cols.index(c) for c in sort_cols]
    g = sorted(_rows(got, cols), key=lambda r: _key(tuple(r[i] for i in idx)))
    w = sorted(_rows(want, cols), key=lambda r: _key(tuple(r[i] for i in idx)))
    assert len(g) == len(w), f"{len(g)} rows against {len(w)}"
    for a, b in zip(g, w):
        assert all(_close(x, y, rel, abs_) for x, y in zip(a, b)), f"row {a} != {b}"
    return len(g)
