"""Small builders and comparisons shared by the tests."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

READINGS_DDL = "id string, ts timestamp_ntz, val float"
SERIES_DDL = "id string, ts timestamp_ntz, val double, loaded_at timestamp_ntz, " \
    "is_synthetic boolean"


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def readings(spark, rows, ddl=READINGS_DDL):
    return spark.createDataFrame([(i, t(ts) if isinstance(ts, str) else ts, v)
                                  for i, ts, v in rows], ddl)


def rows_of(df, *cols):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime"):
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
        if df[c].dtype == object:
            df[c] = df[c].astype(object).where(df[c].notna(), None)
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_frames_match(spark_df, oracle: pd.DataFrame, rtol=1e-6):
    a = normalized(spark_df.toPandas())
    b = normalized(oracle)
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), (len(a), len(b))
    for c in a.columns:
        x, y = a[c], b[c]
        if np.issubdtype(x.dtype, np.floating) or np.issubdtype(y.dtype, np.floating):
            xx = pd.to_numeric(x, errors="coerce").astype(float).values
            yy = pd.to_numeric(y, errors="coerce").astype(float).values
            assert np.allclose(xx, yy, rtol=rtol, atol=1e-9, equal_nan=True), c
        else:
            assert (x.astype(str).values == y.astype(str).values).all(), c


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("meter_readings", "series_store", "halfhourly_text", "daily_energy",
                 "device_registry", "load_timings", "latency_samples", "part_stats"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con
