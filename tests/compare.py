"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["meters", "envelopes", "raw_measures", "readings", "clean_readings", "flow_histogram",
          "etl_cursors", "backfill_manifest", "history_files", "history_rows"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
        elif s.dtype == object and s.notna().any() and isinstance(s.dropna().iloc[0], (dt.date, pd.Timestamp)):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rtol: float = 1e-9) -> None:
    got, want = _norm(got), _norm(want)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got = got.sort_values(key, kind="stable").reset_index(drop=True)
    want = want.sort_values(key, kind="stable").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            x = pd.to_numeric(a, errors="coerce").to_numpy(dtype="float64")
            y = pd.to_numeric(b, errors="coerce").to_numpy(dtype="float64")
            ok = np.isclose(x, y, rtol=rtol, atol=1e-12, equal_nan=True)
            assert ok.all(), f"column {c}: {int((~ok).sum())} differ, e.g. {x[~ok][:3]} vs {y[~ok][:3]}"
        else:
            aa = a.astype(object).where(a.notna(), None).tolist()
            bb = b.astype(object).where(b.notna(), None).tolist()
            if aa != bb:
                bad = [i for i, (p, q) in enumerate(zip(aa, bb)) if p != q]
                raise AssertionError(f"column {c}: {len(bad)} differ, e.g. {aa[bad[0]]!r} vs {bb[bad[0]]!r}")


def check(spark_df, con, sql: str, key: list[str]) -> int:
    got = spark_df.toPandas()
    want = con.sql(sql).df()
    want.columns = list(got.columns) if len(want.columns) == len(got.columns) else want.columns
    frames_equal(got, want, key)
    return len(got)
