"""The whole run: ingest, reload both store layouts, then the model build.

1. Raw half-hourly lines are cleaned into yearly Parquet.
2. The raw, device and measurement tables are emptied (children first).
3. The study years are read back and loaded into the raw table and, at the same time,
   into the normalized device and measurement layout.
4. The model build runs over the raw table and appends to the series table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattline.operators.gaps import GAPS_SQL_CTE
from wattline.plans.concurrent import run_together
from wattline.plans.loading import ingest_halfhourly, load_normalized_layout, \
    load_store_readings, read_yearly_parquet
from wattline.plans.model_build import build_gap_filled_series
from wattline.sources.halfhourly import STUDY_YEARS, TEXT_CLEAN_SQL_CTE
from wattline.sources.store import TableStore, create_tables, truncate_tables


def run_pipeline(lines: DataFrame, store: TableStore, parquet_path: str,
                 years: Sequence[int] = STUDY_YEARS,
                 run_time: dt.datetime | str | None = None) -> DataFrame:
    """Runs every step over raw ``lines``; returns the series table afterwards."""
    spark = lines.sparkSession
    ingest_halfhourly(lines, parquet_path, years)
    create_tables(store)
    truncate_tables(store)
    readings = read_yearly_parquet(spark, f"{parquet_path}/readings", years) \
        .select("id", "ts", "val")
    run_together(lambda: load_store_readings(readings, store),
                 lambda: load_normalized_layout(readings, store))
    build_gap_filled_series(store.read("raw", "readings"), store, run_time)
    return store.read("main", "timeseries")


# Reference SQL: the build over the cleaned lines of a view ``halfhourly_text``.
RUN_PIPELINE_SQL = (
    TEXT_CLEAN_SQL_CTE.rstrip()
    + ",\nmeter_readings AS (SELECT id, ts, val FROM clean),\n"
    + GAPS_SQL_CTE.strip()[len("WITH "):]
    + """
SELECT id, ts, val::DOUBLE AS val, TIMESTAMP '2014-03-30 02:00:00' AS loaded_at,
       false AS is_synthetic FROM meter_readings
UNION ALL
SELECT id, ts, val, TIMESTAMP '2014-03-30 02:00:00', true FROM fills
""")
