"""Fleet statistics: the global mean, per-meter factors and the standard load profile.

All of them are aggregations that combine map-side, so a hot meter only adds rows to a
partial aggregate, never a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import exact_mean
from wattline.sources.store import checkpointed


def global_mean(readings: DataFrame) -> DataFrame:
    """One row: the mean of ``val`` over every row (not the mean of meter means)."""
    return readings.agg(exact_mean("val").alias("global_mean"))


def relative_to_global_mean(meter_means: DataFrame, global_means: DataFrame,
                            mean_col: str = "meter_mean") -> DataFrame:
    """Adds ``scaling_factor`` = ``mean_col`` / the one-row global mean; null when that is 0.

    The single global row is broadcast, so the meters are never shuffled for it.
    """
    return (meter_means.crossJoin(F.broadcast(global_means.select("global_mean")))
            .withColumn("scaling_factor",
                        F.when(F.col("global_mean") != 0,
                               F.col(mean_col) / F.col("global_mean")))
            .drop("global_mean"))


def fleet_sums(readings: DataFrame) -> DataFrame:
    """Largest value, sum and count of ``val`` per meter and per hour of each date, checkpointed.

    One pass over the readings, for jobs that need both ``participants`` and
    ``standard_load_profile``. Rows of a meter have ``of_meter`` set, the others are hours.
    """
    rows = readings.select("id", "val", F.to_date("ts").alias("date"), F.hour("ts").alias("hour"))
    return checkpointed(
        rows.groupingSets([["id"], ["date", "hour"]], "id", "date", "hour")
        .agg(F.max("val").alias("p_max"), F.sum("val").alias("s"), F.count("val").alias("n"),
             (F.grouping("id") == 0).alias("of_meter")))


def participants(readings: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Per meter: ``p_max`` (largest value) and ``scaling_factor`` = meter mean / global mean.

    The factor is null when the global mean is 0. The readings are read once, or not at all
    when their ``fleet_sums`` are given; the global mean comes from the meters' sums, which are
    checkpointed.
    """
    if sums is None:
        sums = checkpointed(readings.groupBy("id").agg(
            F.max("val").alias("p_max"), F.sum("val").alias("s"), F.count("val").alias("n")))
    else:
        sums = sums.where("of_meter")
    per_meter = sums.select("id", F.col("p_max").cast("double").alias("p_max"),
                            F.col("s").cast("double").alias("s"), "n")
    overall = per_meter.agg((F.sum("s") / F.sum("n")).alias("global_mean"))
    return relative_to_global_mean(per_meter.withColumn("meter_mean", F.col("s") / F.col("n")),
                                   overall).select("id", "p_max", "scaling_factor")


def observed_years(readings: DataFrame) -> DataFrame:
    """Distinct calendar years of ``ts``."""
    return readings.select(F.year("ts").alias("year")).distinct()


def calendar_hour_means(readings: DataFrame) -> DataFrame:
    """Mean ``val`` per (month, day, hour) of ``ts``, pooled over meters and years.

    Readings at :00 and :30 of an hour both count, so the unit stays kWh per half hour.
    """
    return (readings
            .groupBy(F.month("ts").alias("month"), F.dayofmonth("ts").alias("day"),
                     F.hour("ts").alias("hour"))
            .agg(exact_mean("val").alias("val")))


def standard_load_profile(readings: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """The calendar-hour means placed at that hour in every observed year: ``dt, ts, val``.

    One pass over the readings, or none when their ``fleet_sums`` are given: sums per hour of
    each year give both the means and the years. All that follows is bounded by the calendar.
    29 February is skipped in non-leap years; hours nobody observed are absent.
    """
    if sums is None:
        hours = readings.groupBy(
            F.year("ts").alias("year"), F.month("ts").alias("month"),
            F.dayofmonth("ts").alias("day"), F.hour("ts").alias("hour")).agg(
            F.sum("val").alias("s"), F.count("val").alias("n"))
    else:
        hours = sums.where("NOT of_meter").select(
            F.year("date").alias("year"), F.month("date").alias("month"),
            F.dayofmonth("date").alias("day"), "hour", "s", "n")
    means = hours.groupBy("month", "day", "hour").agg(
        (F.sum("s").cast("double") / F.sum("n")).alias("val"),
        F.sort_array(F.collect_set("year")).alias("own"))
    everything = Window.partitionBy()
    return project_onto_years(means.withColumn(
        "years", F.array_distinct(F.flatten(F.collect_set("own").over(everything)))))


def project_onto_years(calendar_means: DataFrame) -> DataFrame:
    """Repeats each (month, day, hour) mean in every one of its ``years``: ``dt, ts, val``.

    Dates a year does not have (29 February of a non-leap year) are dropped.
    """
    ts = F.expr("try_make_timestamp_ntz(year, month, day, hour, 0, 0)")
    return (calendar_means.select("*", F.explode("years").alias("year"))
            .select(ts.alias("ts"), "val")
            .where(F.col("ts").isNotNull())
            .select(F.to_date("ts").alias("dt"), "ts", "val"))


GLOBAL_MEAN_SQL = """
SELECT sum(val)::DOUBLE / count(val) AS global_mean FROM meter_readings
"""

PARTICIPANTS_SQL = """
WITH g AS (SELECT sum(val)::DOUBLE / count(val) AS gm FROM meter_readings)
SELECT id, max(val)::DOUBLE AS p_max,
       CASE WHEN any_value(g.gm) <> 0 THEN (sum(val)::DOUBLE / count(val)) / any_value(g.gm) END
         AS scaling_factor
FROM meter_readings, g GROUP BY id
"""

OBSERVED_YEARS_SQL = """
SELECT DISTINCT year(ts)::INTEGER AS year FROM meter_readings
"""

CALENDAR_HOUR_MEANS_SQL = """
SELECT month(ts)::INTEGER AS month, day(ts)::INTEGER AS day, hour(ts)::INTEGER AS hour,
       sum(val)::DOUBLE / count(val) AS val
FROM meter_readings GROUP BY 1, 2, 3
"""

STANDARD_LOAD_PROFILE_SQL = """
WITH m AS (
  SELECT month(ts) AS mo, day(ts) AS d, hour(ts) AS h, sum(val)::DOUBLE / count(val) AS val
  FROM meter_readings GROUP BY 1, 2, 3),
y AS (SELECT DISTINCT year(ts) AS y FROM meter_readings),
p AS (
  SELECT make_timestamp(y, mo, d, h, 0, 0) AS ts, val FROM m, y
  WHERE d <= CASE WHEN mo = 2 AND NOT ((y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0)
                  THEN 28 ELSE 31 END)
SELECT ts::DATE AS dt, ts, val FROM p
"""
