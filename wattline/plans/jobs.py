"""Jobs over a folder of Parquet tables, one function per report or load.

Each job takes the session and the folder holding the input tables
(``{tables_dir}/{name}.parquet``) and returns a DataFrame. Jobs that write (ingest, loads,
the model build) write to a fresh folder under the session's ``spark.checkpoint.dir``
and return what they read back.

Input tables: ``meter_readings (id, ts, val)``, ``series_store (id, ts, val, loaded_at,
is_synthetic)``, ``halfhourly_text`` (raw CSV lines as text), ``daily_energy`` (the daily
feed), ``device_registry (id, name, registered_at)``, ``load_timings``,
``latency_samples`` and ``part_stats``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import accuracy, checks, devices, gaps, models, profile, reports, \
    series
from wattline.plans import loading, model_build, pipeline
from wattline.plans.series_files import SeriesFiles
from wattline.sources import footers, halfhourly, jdbc
from wattline.sources.store import TableStore, create_tables, new_run_folder, \
    truncate_tables

# Load time stamped on a run when the caller gives none: fixed, so reruns over the same
# tables give the same rows. Production callers pass the real run time.
DEFAULT_RUN_TIME = dt.datetime(2014, 3, 30, 2, 0, 0)
DEFAULT_METER = "MAC000000"
DEFAULT_READ_YEARS = (2012, 2013)
DEFAULT_GRID = tuple(float(x) for x in range(0, 101))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "meter_readings").select("id", "ts", "val")


def stored_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "series_store")


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "halfhourly_text").select(*halfhourly.LINE_COLUMNS)


def smallest(df: DataFrame, column: str):
    """The smallest value of a column (one aggregated row), or None for an empty table."""
    return df.agg(F.min(column)).first()[0]


def new_store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, new_run_folder(spark, job))


# -- ingest and text lines ---------------------------------------------------------------
def ingest_halfhourly_csv(spark, tables_dir, years: Sequence[int] = halfhourly.STUDY_YEARS):
    out = new_run_folder(spark, "ingest_halfhourly")
    return loading.ingest_halfhourly(text_lines(spark, tables_dir), out, years)


def ingest_daily_csv(spark, tables_dir):
    out = new_run_folder(spark, "ingest_daily")
    return loading.ingest_daily(table(spark, tables_dir, "daily_energy"), out)


def drop_null_values(spark, tables_dir):
    return halfhourly.drop_null_values(text_lines(spark, tables_dir))


def keep_half_hours(spark, tables_dir):
    return halfhourly.keep_half_hours(text_lines(spark, tables_dir))


def keep_years(spark, tables_dir, years: Sequence[int] = halfhourly.STUDY_YEARS):
    return halfhourly.keep_years(text_lines(spark, tables_dir), years)


def validate_halfhourly_text(spark, tables_dir):
    """The line report, also written as a quarantine table beside an ingest output."""
    out = new_run_folder(spark, "validate_halfhourly")
    report = halfhourly.validate_lines(text_lines(spark, tables_dir))
    report.write.mode("overwrite").option("compression", "zstd").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def reconcile_daily_totals(spark, tables_dir):
    clean = halfhourly.clean_readings(text_lines(spark, tables_dir))
    return reports.reconcile_daily_totals(clean, table(spark, tables_dir, "daily_energy"))


# -- store tables ------------------------------------------------------------------------
def load_store_readings(spark, tables_dir):
    return loading.load_store_readings(
        table(spark, tables_dir, "meter_readings").select("id", "ts", "val"),
        new_store(spark, "load_store_readings"))


def read_store_years(spark, tables_dir, years: Sequence[int] = DEFAULT_READ_YEARS):
    ys = [int(y) for y in years]
    r = readings(spark, tables_dir)
    if not ys:
        return r.limit(0)
    # Whole-year bounds on ts reach the Parquet scan as range filters.
    cond = None
    for y in sorted(set(ys)):
        c = (F.col("ts") >= F.lit(f"{y}-01-01 00:00:00").cast("timestamp_ntz")) & \
            (F.col("ts") < F.lit(f"{y + 1}-01-01 00:00:00").cast("timestamp_ntz"))
        cond = c if cond is None else (cond | c)
    return r.where(cond)


def create_store_tables(spark, tables_dir, replace: bool = False):
    """Creates the store's typed empty tables; returns one row per table with its rows."""
    store = new_store(spark, "create_store_tables")
    create_tables(store, replace=replace)
    return _table_listing(store)


def truncate_before_reload(spark, tables_dir):
    """Loads the raw, device and measurement tables, then empties them child first."""
    store = new_store(spark, "truncate_before_reload")
    create_tables(store)
    r = readings(spark, tables_dir)
    loading.load_store_readings(r, store)
    loading.load_normalized_layout(r, store)
    truncate_tables(store)
    return _table_listing(store)


def _table_listing(store: TableStore) -> DataFrame:
    from wattline.sources.store import TABLES
    frames = [store.read(db, name).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(db).alias("database"), F.lit(name).alias("table_name"), "rows")
              for db, name in TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def export_to_external_db(spark, tables_dir, url: str | None = None):
    """Writes the readings to a relational database over JDBC and reads them back."""
    return jdbc.round_trip(spark, readings(spark, tables_dir), "READINGS", url)


def import_from_external_db(spark, tables_dir, url: str | None = None):
    """Reads devices back from a relational database (seeded from the registry)."""
    reg = table(spark, tables_dir, "device_registry").select("id", "name")
    return jdbc.round_trip(spark, reg, "DEVICES", url, partition_column=None)


# -- devices -----------------------------------------------------------------------------
def derive_devices(spark, tables_dir):
    return devices.derive_devices(readings(spark, tables_dir))


def device_names(spark, tables_dir):
    return devices.device_names(table(spark, tables_dir, "device_registry"))


def to_measurements(spark, tables_dir):
    return devices.to_measurements(readings(spark, tables_dir))


def insert_new_devices(spark, tables_dir):
    store = new_store(spark, "insert_new_devices")
    store.replace("core", "devices",
                  table(spark, tables_dir, "device_registry").select("id", "name"))
    return loading.insert_new_devices(readings(spark, tables_dir), store)


def load_normalized_layout(spark, tables_dir):
    store = new_store(spark, "load_normalized_layout")
    store.replace("core", "devices",
                  table(spark, tables_dir, "device_registry").select("id", "name"))
    return loading.load_normalized_layout(readings(spark, tables_dir), store)


def series_by_device_name(spark, tables_dir, name: str | None = None):
    """One device's measurements; by default the registry's first name."""
    reg = table(spark, tables_dir, "device_registry")
    name = smallest(reg, "name") if name is None else name
    return devices.readings_of_device_name(readings(spark, tables_dir), reg, name)


def serve_device_halfhourly_by_name(spark, tables_dir, name: str | None = None):
    """A device's 30-minute series; by default the registry's first name."""
    reg = table(spark, tables_dir, "device_registry")
    name = smallest(reg, "name") if name is None else name
    m = devices.readings_of_device_name(readings(spark, tables_dir), reg, name)
    from wattline.operators.neighbours import with_next
    nb = with_next(m.select(F.col("device_id").alias("id"), "ts", F.col("val").cast("double")))
    return series.halfhourly_of(nb).orderBy("ts", "val")


def check_constraints(spark, tables_dir):
    r = readings(spark, tables_dir)
    reg = table(spark, tables_dir, "device_registry").select("id", "name")
    devs = reg.unionByName(devices.derive_devices(r)).distinct()
    return checks.check_constraints(devs, devices.to_measurements(r))


# -- fleet statistics and gaps -----------------------------------------------------------
def global_mean(spark, tables_dir):
    return profile.global_mean(readings(spark, tables_dir))


def participants(spark, tables_dir):
    return profile.participants(readings(spark, tables_dir))


def observed_years(spark, tables_dir):
    return profile.observed_years(readings(spark, tables_dir))


def calendar_hour_means(spark, tables_dir):
    return profile.calendar_hour_means(readings(spark, tables_dir))


def standard_load_profile(spark, tables_dir):
    return profile.standard_load_profile(readings(spark, tables_dir))


def with_next(spark, tables_dir):
    from wattline.operators.neighbours import with_next as _with_next
    return _with_next(readings(spark, tables_dir)).select(
        "id", "ts", F.col("val").cast("double").alias("val"), "next_ts",
        F.col("next_val").cast("double").alias("next_val"))


def find_gaps(spark, tables_dir):
    return gaps.find_gaps(readings(spark, tables_dir))


def gap_bounds(spark, tables_dir):
    return gaps.gap_bounds(gaps.find_gaps(readings(spark, tables_dir)))


def split_gaps_by_day(spark, tables_dir):
    return gaps.split_gaps_by_day(gaps.find_gaps(readings(spark, tables_dir)))


def profile_hours_in_gaps(spark, tables_dir):
    r = readings(spark, tables_dir)
    return gaps.profile_hours_in_gaps(gaps.find_gaps(r), profile.standard_load_profile(r))


def fill_gaps(spark, tables_dir):
    r = readings(spark, tables_dir)
    return gaps.fill_gaps(gaps.find_gaps(r), profile.standard_load_profile(r),
                          profile.participants(r))


def gap_fill_coverage(spark, tables_dir):
    r = readings(spark, tables_dir)
    return gaps.gap_fill_coverage(gaps.gap_pairs(r).withColumn("gap_id", F.lit(0)),
                                  profile.standard_load_profile(r), profile.participants(r))


def gap_length_histogram(spark, tables_dir):
    return gaps.gap_length_histogram(gaps.gap_pairs(readings(spark, tables_dir)))


def profile_deviation_by_day(spark, tables_dir):
    return accuracy.profile_deviation_by_day(readings(spark, tables_dir))


def fill_error_holdout(spark, tables_dir, folds: int = 5):
    return accuracy.fill_error_holdout(readings(spark, tables_dir), folds)


def meter_coverage(spark, tables_dir):
    return reports.meter_coverage(readings(spark, tables_dir))


def daily_energy_from_readings(spark, tables_dir):
    return reports.daily_energy(readings(spark, tables_dir))


def readings_key_conflicts(spark, tables_dir):
    return checks.readings_key_conflicts(readings(spark, tables_dir))


def off_grid_readings(spark, tables_dir):
    return checks.off_grid_readings(readings(spark, tables_dir))


def meter_series(spark, tables_dir, meter_id: str = DEFAULT_METER):
    return series.meter_series(readings(spark, tables_dir), meter_id)


# -- model build and the series table ----------------------------------------------------
def build_gap_filled_series(spark, tables_dir, run_time=DEFAULT_RUN_TIME):
    store = new_store(spark, "build_gap_filled_series")
    return model_build.build_gap_filled_series(readings(spark, tables_dir), store, run_time)


def append_timeseries_run(spark, tables_dir, run_time=DEFAULT_RUN_TIME):
    store = new_store(spark, "append_timeseries_run")
    store.replace("main", "timeseries",
                  stored_series(spark, tables_dir).withColumn("val", F.col("val").cast("double")))
    return model_build.append_timeseries_run(store, readings(spark, tables_dir), None, run_time)


def compact_timeseries(spark, tables_dir):
    store = new_store(spark, "compact_timeseries")
    store.replace("main", "timeseries",
                  stored_series(spark, tables_dir).withColumn("val", F.col("val").cast("double")))
    return model_build.compact_series_table(store)


def compact_changed_days(spark, tables_dir):
    """Appends the stored loads in two parts, the last load after the others, and compacts
    after each; the second compaction rewrites only the days of the last load."""
    files = SeriesFiles(new_store(spark, "compact_changed_days"))
    rows = stored_series(spark, tables_dir)
    last = rows.agg(F.max("loaded_at").alias("last"))
    for part in ("loaded_at < last", "loaded_at = last"):
        files.append(rows.join(F.broadcast(last), F.expr(part), "left_semi"))
        files.compact()
    return files.read()


def linear_midpoints(spark, tables_dir):
    return series.linear_midpoints(stored_series(spark, tables_dir))


def serve_meter_halfhourly(spark, tables_dir, meter_id: str | None = None):
    """One meter's 30-minute series; by default the series table's first meter."""
    s = stored_series(spark, tables_dir)
    meter_id = smallest(s, "id") if meter_id is None else meter_id
    return series.serve_meter(s, meter_id)


def serve_fleet_halfhourly(spark, tables_dir):
    return series.halfhourly_series(stored_series(spark, tables_dir))


def gap_counts(spark, tables_dir):
    return series.gap_counts(stored_series(spark, tables_dir))


def gappiest_meters(spark, tables_dir, k: int = 10):
    return series.gappiest_meters(stored_series(spark, tables_dir), k)


def fleet_halfhourly_total(spark, tables_dir):
    return series.fleet_halfhourly_total(stored_series(spark, tables_dir))


def synthetic_share_by_meter(spark, tables_dir):
    return series.synthetic_share_by_meter(stored_series(spark, tables_dir))


def superseded_fills(spark, tables_dir):
    return series.superseded_fills(stored_series(spark, tables_dir))


# -- checks ------------------------------------------------------------------------------
def check_not_null(spark, tables_dir):
    return checks.check_not_null(readings(spark, tables_dir))


def check_profile_gapless(spark, tables_dir):
    return checks.check_profile_gapless(
        profile.standard_load_profile(readings(spark, tables_dir)))


def check_no_duplicates(spark, tables_dir):
    return checks.no_duplicates_of_readings(readings(spark, tables_dir))


def check_series_gapless(spark, tables_dir):
    return checks.check_series_gapless(stored_series(spark, tables_dir))


def quality_suite(spark, tables_dir):
    return checks.quality_suite(readings(spark, tables_dir), stored_series(spark, tables_dir))


# -- reports -----------------------------------------------------------------------------
def storage_report(spark, tables_dir):
    return reports.storage_report(table(spark, tables_dir, "part_stats"))


def load_summary(spark, tables_dir):
    return reports.load_summary(table(spark, tables_dir, "load_timings"))


def load_summary_by_year(spark, tables_dir):
    return reports.load_summary(table(spark, tables_dir, "load_timings"),
                                by=("function", "year"))


def latency_density(spark, tables_dir, grid: Sequence[float] = DEFAULT_GRID):
    return reports.grouped_kde(table(spark, tables_dir, "latency_samples"), grid)


# -- whole runs and the store's own storage ----------------------------------------------
def run_pipeline(spark, tables_dir, run_time=DEFAULT_RUN_TIME):
    """Ingest of the raw lines, reload of both layouts and the model build."""
    root = new_run_folder(spark, "run_pipeline")
    return pipeline.run_pipeline(text_lines(spark, tables_dir), TableStore(spark, f"{root}/store"),
                                 f"{root}/parquet", run_time=run_time)


def store_storage_report(spark, tables_dir, run_time=DEFAULT_RUN_TIME):
    """Builds the store from the readings, then reports its tables' storage from the
    Parquet footers: rows, latest change, disk size and compression, largest first."""
    store = new_store(spark, "store_storage_report")
    raw = loading.load_store_readings(readings(spark, tables_dir), store)
    model_build.build_gap_filled_series(raw, store, run_time)
    return reports.storage_report(footers.store_parts(spark, store), name_patterns=("",))


def reconcile_layouts(spark, tables_dir):
    """Loads the readings into both layouts and accounts for every row.

    Fails if a reading was lost on the way.
    """
    store = new_store(spark, "reconcile_layouts")
    loading.load_store_readings(readings(spark, tables_dir), store)
    loading.load_normalized_layout(readings(spark, tables_dir), store)
    accounts = loading.reconcile_layouts(store)
    return accounts.where(F.expr(
        "assert_true(lost = 0, 'readings were lost or added between the layouts') IS NULL")
    ).drop("lost")


def export_ordered_series(spark, tables_dir):
    """Every meter's 30-minute series, written in one order by meter and time."""
    return series.write_ordered(stored_series(spark, tables_dir),
                                new_run_folder(spark, "export_ordered_series"))


def monthly_consumption(spark, tables_dir):
    return series.monthly_consumption(stored_series(spark, tables_dir))


def meter_anomaly_days(spark, tables_dir):
    return accuracy.anomaly_days(readings(spark, tables_dir))


def profile_fit_by_month(spark, tables_dir):
    return accuracy.fit_by_month(readings(spark, tables_dir))


def compare_profile_models(spark, tables_dir):
    return models.compare_profile_models(readings(spark, tables_dir))


def segment_load_shapes(spark, tables_dir, k=4):
    """The segment of every meter. The segments' centres are written as a table of their own."""
    segments, centres = models.segment_shapes(models.load_shapes(readings(spark, tables_dir)), k)
    models.centre_table(spark, centres).write.parquet(new_run_folder(spark, "segment_centres"))
    return segments
