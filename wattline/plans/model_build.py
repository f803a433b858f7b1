"""The model build: meter factors, profile, gaps and fills, appended to the series table.

Each derived table is written to the store and read back before the next level uses
it. That cuts the lineage (a lost executor recomputes from the stored table, not from
the raw readings), and the gap table is computed once for its three consumers.

Level 1: participants, profile, gaps (all from the readings).
Level 2: gap day slices and gap bounds (from gaps).
Level 3: fills (from gaps, profile and participants).
Level 4: the run's real and synthetic rows, appended to the series table.

The tables of one level do not depend on each other and are written concurrently. Participants
and profile come from the same sums, which one pass over the readings gives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.gaps import fill_gaps, find_gaps, gap_bounds, split_gaps_by_day
from wattline.operators.profile import fleet_sums, participants, standard_load_profile
from wattline.operators.series import build_timeseries, compact_timeseries, \
    run_time_literal
from wattline.plans.concurrent import run_together
from wattline.sources.store import TableStore


def build_gap_filled_series(readings: DataFrame, store: TableStore,
                            run_time: dt.datetime | str | None = None) -> DataFrame:
    """Runs the whole build over ``readings`` (``id, ts, val``) and appends to the series.

    Derived tables are replaced on every run, so a rerun never duplicates them; the
    series table only grows, and compaction settles repeated keys. Returns this run's
    rows as appended.
    """
    t = run_time_literal(run_time)
    readings = readings.select("id", "ts", "val")

    def replace_fleet_tables() -> None:
        sums = fleet_sums(readings)
        store.replace("main", "participants", participants(readings, sums), sort_within=["id"])
        store.replace("profile", "standard_load_profile", standard_load_profile(readings, sums),
                      sort_within=["ts"])

    run_together(
        replace_fleet_tables,
        lambda: store.replace("gaps", "gaps", find_gaps(readings),
                              sort_within=["id", "gap_id"]))
    parts = store.read("main", "participants")
    profile = store.read("profile", "standard_load_profile")
    gaps = store.read("gaps", "gaps")

    run_together(
        lambda: store.replace("gaps", "gap_days", split_gaps_by_day(gaps),
                              sort_within=["id", "gap_id", "dt"]),
        lambda: store.replace("gaps", "gap_bounds", gap_bounds(gaps),
                              sort_within=["id", "gap_id", "ts"]),
        lambda: store.replace("gaps", "fills", fill_gaps(gaps, profile, parts),
                              sort_within=["id", "gap_id", "ts"]))
    fills = store.read("gaps", "fills")

    # The rows keep the order of their tables: sorting whole file splits would spill to disk.
    # Compaction deals the table out by meter and time.
    store.append("main", "timeseries", build_timeseries(readings, fills, t))
    return store.read("main", "timeseries").where(F.col("loaded_at") == t)


def compact_series_table(store: TableStore) -> DataFrame:
    """Replaces the series table with its compacted rows, once they are fully written."""
    compacted = compact_timeseries(store.read("main", "timeseries"))
    store.replace("main", "timeseries", compacted, sort_within=["id", "ts"])
    return store.read("main", "timeseries")


def append_timeseries_run(store: TableStore, real: DataFrame, synthetic: DataFrame | None,
                          run_time: dt.datetime | str | None = None) -> DataFrame:
    """Appends one run's tagged rows to the series table; earlier rows are untouched."""
    t = run_time_literal(run_time)
    rows = build_timeseries(real, synthetic, t) if synthetic is not None else \
        real.select("id", "ts", F.col("val").cast("double").alias("val"),
                    t.alias("loaded_at"), F.lit(False).alias("is_synthetic"))
    store.append("main", "timeseries", rows)
    return store.read("main", "timeseries")


def rebuild_and_compact(readings: DataFrame, store: TableStore,
                        run_time: dt.datetime | str | None = None) -> DataFrame:
    """Restarts the build after a stop: reruns it from the start, then compacts.

    Derived tables are replaced, and the rerun's rows carry a later ``loaded_at``, so
    compaction leaves exactly one complete run whatever the stopped run had appended.
    """
    build_gap_filled_series(readings, store, run_time)
    return compact_series_table(store)
