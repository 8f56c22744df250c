"""Comparing Spark results with DuckDB results as bags of rows."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

TABLES = (
    "sales_rows",
    "landed_files",
    "customer_profiles",
    "column_listings",
    "column_meta_store",
    "orders",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def canon(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype(str)
        out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and v != v) else str(v))
    out = out.fillna("<NULL>")
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def same_bag(got: pd.DataFrame, expected: pd.DataFrame) -> bool:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    return canon(got).equals(canon(expected))
