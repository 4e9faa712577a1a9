"""Comparison helpers shared by the tests."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_on(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in base_dir."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
    return df


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    """Rows in a canonical order: by every column, floats rounded so that
    last-bit differences between engines do not change the order."""
    tmp = pd.DataFrame(index=df.index)
    for c in df.columns:
        col = df[c]
        if pd.api.types.is_float_dtype(col):
            tmp[c] = col.round(6).map(lambda v: "nan" if pd.isna(v) else f"{v:.6f}")
        else:
            tmp[c] = col.astype(str)
    order = tmp.sort_values(list(df.columns), kind="stable").index
    return df.loc[order].reset_index(drop=True)


def assert_frames_match(spark_df, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same columns, same row count, same values (floats within tolerance)."""
    got = _normalise(spark_df.toPandas())
    exp = _normalise(expected)
    assert list(got.columns) == list(exp.columns)
    assert len(got) == len(exp), (len(got), len(exp))
    got, exp = _sorted(got), _sorted(exp)
    for c in got.columns:
        a, b = got[c], exp[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            x, y = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            same = np.isclose(x, y, rtol=rtol, atol=atol) | (np.isnan(x) & np.isnan(y))
            assert same.all(), f"{c}: {x[~same][:5]} vs {y[~same][:5]}"
        else:
            assert (a.astype(str).to_numpy() == b.astype(str).to_numpy()).all(), c
