"""Data-quality checks. Each returns its violating rows; empty means pass.

Duplicate checks count per key with an aggregation (combined map-side) rather than a
window, so a key repeated many times never gathers its rows in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import is_on_half_hour, minutes, seconds_between
from wattline.operators.gaps import fill_gaps, find_gaps
from wattline.operators.profile import fleet_sums, participants, standard_load_profile
from wattline.operators.series import compacted_neighbours

MAX_NAME_LENGTH = 255


def check_not_null(df: DataFrame, columns=("id", "ts", "val")) -> DataFrame:
    """Rows with a null in any of ``columns``, unchanged; one scan."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return df.where(cond)


def check_profile_gapless(profile: DataFrame) -> DataFrame:
    """Profile rows whose next row (by ``ts``) is more than 60 minutes later.

    The profile holds at most 8,784 rows per observed year, so one ordered window over
    it is small by construction.
    """
    nxt = F.lead("ts").over(Window.orderBy("ts"))
    return (profile.select("dt", "ts", "val", nxt.alias("_next"))
            .where(F.col("_next") - F.col("ts") > minutes(60))
            .select("dt", "ts", "val"))


def surplus_keys(df: DataFrame, keys=("id", "ts")) -> DataFrame:
    """For each key held by k > 1 rows, k - 1 rows of the key."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
    return (counts.withColumn("_i", F.explode(F.sequence(F.lit(2), F.col("_k"))))
            .select(*keys))


def check_no_duplicates(readings: DataFrame, fills: DataFrame) -> DataFrame:
    """Surplus copies of ``(id, ts)`` among real readings and fills together."""
    both = readings.select("id", "ts").unionByName(fills.select("id", "ts"))
    return surplus_keys(both)


def check_series_gapless(series: DataFrame) -> DataFrame:
    """Steps longer than an hour in the compacted series: ``id, ts, next_ts, diff`` (s)."""
    nb = compacted_neighbours(series)
    return (nb.where(F.col("next_ts") - F.col("ts") > minutes(60))
            .select("id", "ts", "next_ts", seconds_between("ts", "next_ts").alias("diff")))


def check_constraints(devices: DataFrame, measurements: DataFrame) -> DataFrame:
    """Keys violating the normalized layout: ``rule, device_id, ts, n``.

    Rules: ``device_pk`` (an id on several rows), ``name_length`` (over 255 characters),
    ``name_null``, ``measurement_pk`` (a key on several rows), ``measurement_fk`` (a
    device id absent from devices), ``measurement_null`` (null ``ts`` or ``val``).
    """
    ts_null = F.lit(None).cast("timestamp_ntz")
    device_pk = (devices.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") > 1)
                 .select(F.lit("device_pk").alias("rule"), F.col("id").alias("device_id"),
                         ts_null.alias("ts"), "n"))
    name_length = (devices.where(F.length("name") > MAX_NAME_LENGTH)
                   .select(F.lit("name_length").alias("rule"), F.col("id").alias("device_id"),
                           ts_null.alias("ts"), F.lit(1).cast("long").alias("n")))
    name_null = (devices.where(F.col("name").isNull())
                 .select(F.lit("name_null").alias("rule"), F.col("id").alias("device_id"),
                         ts_null.alias("ts"), F.lit(1).cast("long").alias("n")))
    measurement_pk = (measurements.groupBy("device_id", "ts")
                      .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                      .select(F.lit("measurement_pk").alias("rule"), "device_id", "ts", "n"))
    fk = (measurements.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
          .join(devices.select(F.col("id").alias("device_id")), "device_id", "left_anti")
          .select(F.lit("measurement_fk").alias("rule"), "device_id", ts_null.alias("ts"),
                  "n"))
    m_null = (measurements.where(F.col("ts").isNull() | F.col("val").isNull())
              .groupBy("device_id", "ts").agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit("measurement_null").alias("rule"), "device_id", "ts", "n"))
    parts = [device_pk, name_length, name_null, measurement_pk, fk, m_null]
    return reduce(DataFrame.unionByName, parts)


def readings_key_conflicts(readings: DataFrame) -> DataFrame:
    """Keys ``(id, ts)`` carrying two or more distinct values."""
    return (readings.groupBy("id", "ts")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("val").alias("n_values"),
                 F.min("val").alias("min_val"), F.max("val").alias("max_val"))
            .where(F.col("n_values") >= 2))


def off_grid_readings(readings: DataFrame) -> DataFrame:
    """Rows whose time is not exactly on a half hour."""
    return readings.where(~is_on_half_hour("ts"))


QUALITY_RULES = ("readings_not_null", "readings_duplicate_keys", "readings_long_ids",
                 "series_duplicate_keys", "series_gapless", "profile_gapless")


def quality_suite(readings: DataFrame, series: DataFrame) -> DataFrame:
    """Count of violations per rule, all six rules always present; 0 means pass."""
    def counted(rule: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")) \
            .select(F.lit(rule).alias("rule"), "violations")

    def surplus_count(rule: str, df: DataFrame) -> DataFrame:
        per_key = df.groupBy("id", "ts").agg(F.count(F.lit(1)).alias("_k"))
        return per_key.agg(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long")
                           .alias("violations")) \
            .select(F.lit(rule).alias("rule"), "violations")

    parts = [
        counted("readings_not_null", check_not_null(readings)),
        surplus_count("readings_duplicate_keys", readings),
        counted("readings_long_ids", readings.select("id").distinct()
                .where(F.length("id") > MAX_NAME_LENGTH)),
        surplus_count("series_duplicate_keys", series),
        counted("series_gapless", check_series_gapless(series)),
        counted("profile_gapless", check_profile_gapless(standard_load_profile(readings))),
    ]
    return reduce(DataFrame.unionByName, parts)


def no_duplicates_of_readings(readings: DataFrame) -> DataFrame:
    """``check_no_duplicates`` over readings and the fills derived from them."""
    gaps = find_gaps(readings)
    sums = fleet_sums(readings)
    fills = fill_gaps(gaps, standard_load_profile(readings, sums), participants(readings, sums))
    return check_no_duplicates(readings, fills)



CHECK_NOT_NULL_SQL = """
SELECT id, ts, val FROM meter_readings WHERE id IS NULL OR ts IS NULL OR val IS NULL
"""

OFF_GRID_READINGS_SQL = """
SELECT id, ts, val FROM meter_readings
WHERE minute(ts) NOT IN (0, 30) OR epoch_us(ts) % 60000000 <> 0
"""

READINGS_KEY_CONFLICTS_SQL = """
SELECT id, ts, count(*) AS n_rows, count(DISTINCT val) AS n_values, min(val) AS min_val,
       max(val) AS max_val
FROM meter_readings GROUP BY id, ts HAVING count(DISTINCT val) >= 2
"""

CHECK_PROFILE_GAPLESS_SQL = """
WITH m AS (
  SELECT month(ts) AS mo, day(ts) AS d, hour(ts) AS h, sum(val)::DOUBLE / count(val) AS val
  FROM meter_readings GROUP BY 1, 2, 3),
y AS (SELECT DISTINCT year(ts) AS y FROM meter_readings),
p AS (
  SELECT make_timestamp(y, mo, d, h, 0, 0) AS ts, val FROM m, y
  WHERE d <= CASE WHEN mo = 2 AND NOT ((y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0)
                  THEN 28 ELSE 31 END),
n AS (SELECT ts::DATE AS dt, ts, val, lead(ts) OVER (ORDER BY ts) AS nx FROM p)
SELECT dt, ts, val FROM n WHERE nx - ts > INTERVAL 60 MINUTE
"""
