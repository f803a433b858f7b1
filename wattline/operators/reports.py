"""Summary reports: daily statistics, coverage, storage, loader timings and latency density."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import exact_mean, floor_half_hour, readable_size, seconds_between


def daily_energy(readings: DataFrame) -> DataFrame:
    """Per meter and date: the daily feed's statistics computed from half-hourly rows.

    Every row counts. The median interpolates the two middle values for an even count
    (``median`` keeps a count per distinct value, so its buffer is bounded by the
    distinct readings of a meter-day, not its rows).
    """
    v = F.col("val").cast("double")
    return (readings.groupBy("id", F.to_date("ts").alias("day"))
            .agg(F.median(v).alias("energy_median"),
                 exact_mean(v).alias("energy_mean"),
                 F.max(v).alias("energy_max"),
                 F.count(v).alias("energy_count"),
                 F.stddev_samp(v).alias("energy_std"),
                 F.sum(v).alias("energy_sum"),
                 F.min(v).alias("energy_min")))


def daily_totals(readings: DataFrame) -> DataFrame:
    """Per meter and date: count, sum, min, max and mean of ``val`` (as double)."""
    v = F.col("val").cast("double")
    return (readings.groupBy("id", F.to_date("ts").alias("day"))
            .agg(F.count(v).alias("energy_count"), F.sum(v).alias("energy_sum"),
                 F.min(v).alias("energy_min"), F.max(v).alias("energy_max"))
            .withColumn("energy_mean", F.col("energy_sum") / F.col("energy_count")))


def reconcile_daily_totals(clean_lines: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily totals of cleaned half-hourly readings against the daily feed.

    ``clean_lines`` has ``id, ts, val``. The feed's exact repeats count once. Both sides
    are aggregated by ``(lclid, day)`` before a full outer join on that key.
    """
    csv = (clean_lines.groupBy(F.col("id").alias("lclid"), F.to_date("ts").alias("day"))
           .agg(F.count(F.lit(1)).alias("csv_count"),
                F.sum(F.col("val").cast("double")).alias("csv_sum")))
    feed = (daily.distinct().groupBy("lclid", "day")
            .agg(F.sum(F.col("energy_count").cast("double")).alias("daily_count"),
                 F.sum(F.col("energy_sum").cast("double")).alias("daily_sum")))
    return (csv.join(feed, ["lclid", "day"], "full")
            .select("lclid", "day", "csv_count", "csv_sum", "daily_count", "daily_sum",
                    (F.col("csv_sum") - F.col("daily_sum")).alias("diff")))


def meter_coverage(readings: DataFrame) -> DataFrame:
    """Per meter: span, rows, distinct half-hour slots and the share of slots filled."""
    slot = floor_half_hour("ts")
    per_slot = (readings.groupBy("id", slot.alias("slot"))
                .agg(F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_min"),
                     F.max("ts").alias("_max")))
    per_meter = per_slot.groupBy("id").agg(
        F.min("_min").alias("first_ts"), F.max("_max").alias("last_ts"),
        F.sum("_n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_slots"),
        F.min("slot").alias("_first_slot"), F.max("slot").alias("_last_slot"))
    expected = (F.floor(seconds_between("_first_slot", "_last_slot") / F.lit(1800)) + 1) \
        .cast("long")
    return (per_meter.withColumn("expected", expected)
            .select("id", "first_ts", "last_ts", "n_rows", "n_slots", "expected",
                    (F.col("n_slots") / F.col("expected")).alias("completeness")))


def storage_report(parts: DataFrame, name_patterns: Sequence[str] = ("meter", "timeseries")
                   ) -> DataFrame:
    """Per stored table: rows, latest change, disk size and compression, largest first.

    ``parts`` has one row per storage part (``database, table_name, active, engine, rows,
    bytes_on_disk, data_compressed_bytes, data_uncompressed_bytes, modification_time``).
    Only active parts count, and only tables whose name contains one of the patterns.
    """
    name_ok = None
    for p in name_patterns:
        c = F.col("table_name").contains(p)
        name_ok = c if name_ok is None else (name_ok | c)
    g = (parts.where(F.col("active") & name_ok)
         .groupBy("database", "table_name")
         .agg(F.sum("rows").cast("long").alias("rows"),
              F.max("modification_time").alias("latest_modification"),
              F.sum("bytes_on_disk").cast("long").alias("bytes_size"),
              F.min("engine").alias("engine"),
              F.sum("data_compressed_bytes").cast("long").alias("_comp"),
              F.sum("data_uncompressed_bytes").cast("long").alias("_uncomp")))
    ratio = F.when(F.col("_uncomp") != 0, F.col("_comp") / F.col("_uncomp"))
    return (g.select(
        "database", "table_name", "rows", "latest_modification",
        readable_size("bytes_size").alias("disk_size"), "engine", "bytes_size",
        readable_size("_comp").alias("compressed_size"),
        readable_size("_uncomp").alias("uncompressed_size"),
        F.round(ratio, 3).alias("compression_ratio"),
        F.round(F.lit(100.0) - F.lit(100.0) * ratio, 3).alias("compression_percentage"))
        .orderBy(F.col("bytes_size").desc(), "database", "table_name"))


def load_summary(log: DataFrame, by: Sequence[str] = ("function",)) -> DataFrame:
    """Loader timings per step (and optionally year): calls, seconds, share, rows/s.

    ``share_pct`` is against all time in the log; ``rows_per_s`` uses only rows with a
    row count and is null when there are none or their time is 0.
    """
    has_rows = F.col("n_rows").isNotNull()
    g = log.groupBy(*by).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("exec_time").alias("total_s"),
        F.sum(F.when(has_rows, F.col("n_rows"))).alias("_rows"),
        F.sum(F.when(has_rows, F.col("exec_time"))).alias("_rows_time"))
    total = F.broadcast(log.agg(F.sum("exec_time").alias("_all")))
    return (g.crossJoin(total)
            .select(*by, "calls", "total_s",
                    (F.col("total_s") / F.col("calls")).alias("mean_s"),
                    F.when(F.col("_all") != 0, F.lit(100.0) * F.col("total_s") / F.col("_all"))
                    .alias("share_pct"),
                    F.when(F.col("_rows_time") != 0, F.col("_rows") / F.col("_rows_time"))
                    .alias("rows_per_s")))


def grouped_kde(samples: DataFrame, grid: Sequence[float], by: str = "series",
                value: str = "value") -> DataFrame:
    """Gaussian kernel density per group on a fixed grid, with Scott's bandwidth.

    ``h = stddev_samp * n^(-1/5)``. Groups with fewer than two rows or no spread are left
    out. Values are first counted per distinct value, so repeated samples cost one
    kernel evaluation. The grid is a caller's list of points, expanded next to each
    distinct value as an array literal, so no join is needed for it; the per-group
    statistics are one row per group and the join to them is left to the adaptive
    planner, which broadcasts them when they are small.
    """
    stats = (samples.groupBy(by)
             .agg(F.count(value).alias("_n"), F.stddev_samp(value).alias("_sd"))
             .where((F.col("_n") >= 2) & (F.col("_sd") > 0))
             .withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))))
    weights = samples.groupBy(by, value).agg(F.count(F.lit(1)).alias("_w"))
    xs = F.explode(F.array(*[F.lit(float(x)) for x in grid])).alias("x")
    kernel = F.exp(-F.pow((F.col("x") - F.col(value)) / F.col("_h"), 2) / 2)
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return (weights.join(stats, by).select("*", xs)
            .groupBy(by, "x")
            .agg(F.sum(F.col("_w") * kernel / norm).alias("density")))


READABLE_SIZE_SQL = """
CASE WHEN {x} >= 1099511627776 THEN printf('%.2f TiB', {x} / 1099511627776)
     WHEN {x} >= 1073741824 THEN printf('%.2f GiB', {x} / 1073741824)
     WHEN {x} >= 1048576 THEN printf('%.2f MiB', {x} / 1048576)
     WHEN {x} >= 1024 THEN printf('%.2f KiB', {x} / 1024)
     ELSE printf('%.2f B', {x}::DOUBLE) END"""

STORAGE_REPORT_SQL = """
WITH g AS (
  SELECT database, table_name, sum(rows)::BIGINT AS rows,
         max(modification_time) AS latest_modification,
         sum(bytes_on_disk)::BIGINT AS bytes_size, min(engine) AS engine,
         sum(data_compressed_bytes)::BIGINT AS c, sum(data_uncompressed_bytes)::BIGINT AS u
  FROM part_stats
  WHERE active AND (table_name LIKE '%meter%' OR table_name LIKE '%timeseries%')
  GROUP BY database, table_name)
SELECT database, table_name, rows, latest_modification,
       """ + READABLE_SIZE_SQL.format(x="bytes_size") + """ AS disk_size, engine, bytes_size,
       """ + READABLE_SIZE_SQL.format(x="c") + """ AS compressed_size,
       """ + READABLE_SIZE_SQL.format(x="u") + """ AS uncompressed_size,
       CASE WHEN u <> 0 THEN round(c / u, 3) END AS compression_ratio,
       CASE WHEN u <> 0 THEN round(100 - 100 * (c / u), 3) END AS compression_percentage
FROM g ORDER BY bytes_size DESC
"""

LOAD_SUMMARY_SQL = """
WITH t AS (SELECT sum(exec_time) AS s FROM load_timings)
SELECT function, count(*) AS calls, sum(exec_time) AS total_s,
       sum(exec_time) / count(*) AS mean_s,
       100.0 * sum(exec_time) / any_value(t.s) AS share_pct,
       CASE WHEN sum(exec_time) FILTER (WHERE n_rows IS NOT NULL) <> 0
            THEN sum(n_rows) FILTER (WHERE n_rows IS NOT NULL)
                 / sum(exec_time) FILTER (WHERE n_rows IS NOT NULL) END AS rows_per_s
FROM load_timings, t GROUP BY function
"""

LOAD_SUMMARY_BY_YEAR_SQL = """
WITH t AS (SELECT sum(exec_time) AS s FROM load_timings)
SELECT function, year, count(*) AS calls, sum(exec_time) AS total_s,
       sum(exec_time) / count(*) AS mean_s,
       100.0 * sum(exec_time) / any_value(t.s) AS share_pct,
       CASE WHEN sum(exec_time) FILTER (WHERE n_rows IS NOT NULL) <> 0
            THEN sum(n_rows) FILTER (WHERE n_rows IS NOT NULL)
                 / sum(exec_time) FILTER (WHERE n_rows IS NOT NULL) END AS rows_per_s
FROM load_timings, t GROUP BY function, year
"""

LATENCY_DENSITY_SQL = """
WITH s AS (
  SELECT series, count(*) AS n, stddev_samp(value) AS sd FROM latency_samples
  GROUP BY series HAVING count(*) >= 2 AND stddev_samp(value) > 0),
h AS (SELECT series, n, sd * pow(n, -0.2) AS h FROM s),
grid AS (SELECT unnest(range(0, 101))::DOUBLE AS x)
SELECT l.series, grid.x,
       sum(exp(-pow((grid.x - l.value) / h.h, 2) / 2) / (h.n * h.h * sqrt(2 * pi())))
         AS density
FROM latency_samples l JOIN h ON l.series = h.series, grid
GROUP BY l.series, grid.x
"""

DAILY_ENERGY_FROM_READINGS_SQL = """
SELECT id, ts::DATE AS day, median(val::DOUBLE) AS energy_median,
       sum(val::DOUBLE) / count(val) AS energy_mean, max(val)::DOUBLE AS energy_max,
       count(val) AS energy_count, stddev_samp(val::DOUBLE) AS energy_std,
       sum(val::DOUBLE) AS energy_sum, min(val)::DOUBLE AS energy_min
FROM meter_readings GROUP BY 1, 2
"""

METER_COVERAGE_SQL = """
WITH s AS (
  SELECT id, ts, time_bucket(INTERVAL 30 MINUTE, ts) AS slot FROM meter_readings),
m AS (
  SELECT id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
         count(DISTINCT slot) AS n_slots, min(slot) AS a, max(slot) AS b FROM s GROUP BY id)
SELECT id, first_ts, last_ts, n_rows, n_slots,
       ((epoch(b) - epoch(a)) // 1800 + 1)::BIGINT AS expected,
       n_slots / ((epoch(b) - epoch(a)) // 1800 + 1) AS completeness
FROM m
"""

STREAM_DAILY_ENERGY_SQL = """
SELECT id, ts::DATE AS day, count(val) AS energy_count, sum(val::DOUBLE) AS energy_sum,
       min(val)::DOUBLE AS energy_min, max(val)::DOUBLE AS energy_max,
       sum(val::DOUBLE) / count(val) AS energy_mean
FROM meter_readings GROUP BY 1, 2
"""

READ_STORE_YEARS_SQL = "SELECT id, ts, val FROM meter_readings WHERE year(ts) IN (2012, 2013)"

LOAD_STORE_READINGS_SQL = "SELECT id, ts, val FROM meter_readings"
