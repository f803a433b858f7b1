"""Gaps in the half-hourly series and the synthetic hours that fill them.

A gap is a pair of consecutive readings of one meter (ordered by ``ts`` then ``val``)
more than 30 minutes apart. Time before a meter's first or after its last reading
is no gap. Filling never builds a dense meter-by-time grid: it expands only the hours
strictly inside each gap and looks them up in the standard load profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattline.functions import at_time, day_start, floor_hour, hours, minutes, \
    seconds_between
from wattline.operators.neighbours import numbered

GAP_COLUMNS = ("id", "gap_id", "ts", "next_ts", "val", "next_val")


def one_microsecond():
    return F.expr("INTERVAL '0.000001' SECOND")


def _by_day() -> WindowSpec:
    return Window.partitionBy("id", "day").orderBy("ts", "val")


def _joined(rows: DataFrame, covered: Column, step_minutes: int) -> DataFrame:
    """``id, first, last`` of the runs in ``id, day, ts, val``: one shuffle, one sort.

    ``covered`` is the latest reading (a struct of ``ts, val``) of a row and of those before it on
    its day. The windows need no more than the rows beside each, so a crowded day isn't held in
    memory.
    """
    by_day, until = _by_day(), covered["ts"]
    step, sure = minutes(step_minutes), F.lit(True)
    return (rows.withColumn("begins", F.coalesce(
                F.col("ts") - F.lag(until).over(by_day) > step, sure))
            .withColumn("ends", F.coalesce(F.lead("ts").over(by_day) - until > step, sure))
            .where("begins OR ends")
            .withColumn("end", F.lead(covered).over(by_day))
            .where("begins")
            .select("id", F.struct("ts", "val").alias("first"),
                    F.when(F.col("ends"), covered).otherwise(F.col("end")).alias("last")))


def single_runs(readings: DataFrame) -> DataFrame:
    """Each reading as a run of its own: ``id, first, last`` (structs of ``ts, val``)."""
    at = F.struct("ts", "val")
    return readings.where(F.col("ts").isNotNull()).select("id", at.alias("first"), at.alias("last"))


def join_runs(runs: DataFrame, step_minutes: int = 30) -> DataFrame:
    """Joins the runs of a meter's day that overlap or lie at most ``step_minutes`` apart."""
    so_far = _by_day().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = runs.select("id", F.to_date("first.ts").alias("day"), "first.ts", "first.val", "last")
    return _joined(rows.withColumn("covered", F.max("last").over(so_far)), F.col("covered"),
                   step_minutes)


def gaps_between(runs: DataFrame, step_minutes: int = 30) -> DataFrame:
    """Unnumbered gaps between joined runs, those of neighbouring days included."""
    following = F.lead("first").over(Window.partitionBy("id").orderBy("first"))
    return (runs.withColumn("next", following)
            .where(F.col("next.ts") - F.col("last.ts") > minutes(step_minutes))
            .select("id", F.col("last.ts").alias("ts"), F.col("next.ts").alias("next_ts"),
                    F.col("last.val").cast("double").alias("val"),
                    F.col("next.val").cast("double").alias("next_val")))


def gap_pairs(readings: DataFrame) -> DataFrame:
    """Unnumbered gaps: ``id, ts, next_ts, val, next_val`` (values as double).

    The readings are shuffled once, by ranges of meter and day, which compress well, and with no
    other columns. They are reduced to runs without a gap. In their order each reading is the
    latest so far. The window over a whole meter holds the runs only, at most 48 a day.
    """
    day = F.to_date("ts")
    rows = (readings.where("id IS NOT NULL AND ts IS NOT NULL").select("id", "ts", "val")
            .repartitionByRange("id", day))
    return gaps_between(_joined(rows.select("id", day.alias("day"), "ts", "val"),
                                F.struct("ts", "val"), 30))


def number_gaps(gaps: DataFrame) -> DataFrame:
    """Adds ``gap_id``: dense from 0 over all gaps in (id, ts) order."""
    return numbered(gaps, ["id", "ts"], "gap_id").select(
        "id", "gap_id", *[c for c in gaps.columns if c != "id"])


def find_gaps(readings: DataFrame) -> DataFrame:
    """Every gap with both bounding readings and a table-wide ``gap_id``."""
    return number_gaps(gap_pairs(readings)).select(*GAP_COLUMNS)


def split_gaps_by_day(gaps: DataFrame) -> DataFrame:
    """One slice per date in ``[date(ts), date(next_ts - 1 microsecond)]``.

    ``start_ts`` is the later of ``ts`` and midnight. ``end_ts`` is the earlier of
    ``next_ts`` and 23:30 on the date of ``next_ts``, and of ``next_ts`` and 23:00 on other
    dates. A gap ending at midnight has no slice on the new date.
    """
    last_day = F.to_date(F.col("next_ts") - one_microsecond())
    days = gaps.select(
        "id", "gap_id", "ts", "next_ts",
        F.explode(F.sequence(F.to_date("ts"), last_day)).alias("dt"))
    end_cap = F.when(F.col("dt") == F.to_date("next_ts"), at_time("dt", 23, 30)) \
        .otherwise(at_time("dt", 23, 0))
    return days.select(
        "id", "gap_id", "dt",
        F.greatest(F.col("ts"), day_start("dt")).alias("start_ts"),
        F.least(F.col("next_ts"), end_cap).alias("end_ts"))


def gap_bounds(gaps: DataFrame) -> DataFrame:
    """The two real readings bounding each gap: ``id, gap_id, ts, val``.

    Start and end of one gap differ in time and gaps differ in ``gap_id``, so the rows are
    distinct without a shuffle; a reading between two gaps appears once per gap.
    """
    return gaps.select(F.inline(F.array(
        F.struct("id", "gap_id", "ts", "val"),
        F.struct("id", "gap_id", F.col("next_ts").alias("ts"),
                 F.col("next_val").alias("val")))))


def _inner_hours(gaps: DataFrame) -> DataFrame:
    """Gaps with ``_first`` and ``_last``: the whole hours h with ts < h < next_ts."""
    return (gaps
            .withColumn("_first", floor_hour("ts") + hours(1))
            .withColumn("_last", floor_hour(F.col("next_ts") - one_microsecond())))


def gap_hours(gaps: DataFrame) -> DataFrame:
    """One row per gap and whole hour strictly inside it: the gap's columns plus ``hour``."""
    g = _inner_hours(gaps).where(F.col("_first") <= F.col("_last"))
    return (g.withColumn("hour", F.explode(F.sequence("_first", "_last", hours(1))))
            .drop("_first", "_last"))


def profile_hours_in_gaps(gaps: DataFrame, profile: DataFrame) -> DataFrame:
    """Each gap matched to the profile hours strictly inside it: ``id, gap_id, ts, profile_val``.

    The profile has at most 8,784 rows per observed year, so it is broadcast.
    """
    hrs = gap_hours(gaps.select("id", "gap_id", "ts", "next_ts"))
    prof = F.broadcast(profile.select(F.col("ts").alias("hour"),
                                      F.col("val").alias("profile_val")))
    return (hrs.join(prof, "hour")
            .select("id", "gap_id", F.col("hour").alias("ts"), "profile_val"))


def scale_to_meter(candidates: DataFrame, participants: DataFrame) -> DataFrame:
    """Adds each meter's ``scaling_factor`` by an inner join; meters with a null factor
    drop out."""
    factors = participants.where(F.col("scaling_factor").isNotNull()) \
        .select("id", "scaling_factor")
    return candidates.join(factors, "id")


def fill_gaps(gaps: DataFrame, profile: DataFrame, participants: DataFrame) -> DataFrame:
    """Synthetic rows ``id, gap_id, ts, val`` for the whole hours strictly inside each gap.

    ``val`` is the profile value at that hour times the meter's scaling factor. Meters
    with a null factor get no rows. The factor is joined to the gaps, which are far fewer
    than the hours they expand to.
    """
    scaled = scale_to_meter(gaps.select("id", "gap_id", "ts", "next_ts"), participants)
    hrs = gap_hours(scaled)
    prof = F.broadcast(profile.select(F.col("ts").alias("hour"),
                                      F.col("val").alias("profile_val")))
    return (hrs.join(prof, "hour")
            .select("id", "gap_id", F.col("hour").alias("ts"),
                    (F.col("profile_val") * F.col("scaling_factor")).alias("val")))


def gap_fill_coverage(gaps: DataFrame, profile: DataFrame,
                      participants: DataFrame) -> DataFrame:
    """Per meter with a gap: ``n_gaps``, ``gap_hours`` inside them, ``filled_hours`` the
    profile fill covers and ``open_hours`` left for interpolation."""
    g = _inner_hours(gaps)
    n_hours = F.when(
        F.col("_first") <= F.col("_last"),
        F.floor(seconds_between("_first", "_last") / F.lit(3600)) + 1).otherwise(0)
    per_meter = g.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.sum(n_hours).cast("long").alias("gap_hours"))
    filled = fill_gaps(gaps, profile, participants).groupBy("id") \
        .agg(F.count(F.lit(1)).alias("filled_hours"))
    return (per_meter.join(filled, "id", "left")
            .select("id", "n_gaps", "gap_hours",
                    F.coalesce("filled_hours", F.lit(0)).cast("long").alias("filled_hours"))
            .withColumn("open_hours", F.col("gap_hours") - F.col("filled_hours")))


def gap_length_histogram(gaps: DataFrame) -> DataFrame:
    """Per gap length in whole half hours: ``n_gaps`` and ``n_meters`` having one."""
    length = F.floor(seconds_between("ts", "next_ts") / F.lit(1800)).cast("long")
    return (gaps.select("id", length.alias("half_hours"))
            .groupBy("half_hours")
            .agg(F.count(F.lit(1)).alias("n_gaps"),
                 F.countDistinct("id").alias("n_meters")))


# Reference SQL for the gap tables, over a view ``meter_readings``.
GAPS_SQL_CTE = """
WITH o AS (
  SELECT id, ts, val::DOUBLE AS val,
         lead(ts) OVER (PARTITION BY id ORDER BY ts, val) AS next_ts,
         lead(val) OVER (PARTITION BY id ORDER BY ts, val)::DOUBLE AS next_val
  FROM meter_readings),
g0 AS (SELECT * FROM o WHERE next_ts - ts > INTERVAL 30 MINUTE),
gaps AS (
  SELECT id, (row_number() OVER (ORDER BY id COLLATE "binary", ts) - 1)::BIGINT AS gap_id,
         ts, next_ts, val, next_val FROM g0),
m AS (
  SELECT month(ts) AS mo, day(ts) AS d, hour(ts) AS h, sum(val)::DOUBLE / count(val) AS val
  FROM meter_readings GROUP BY 1, 2, 3),
y AS (SELECT DISTINCT year(ts) AS y FROM meter_readings),
profile AS (
  SELECT make_timestamp(y, mo, d, h, 0, 0) AS ts, val FROM m, y
  WHERE d <= CASE WHEN mo = 2 AND NOT ((y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0)
                  THEN 28 ELSE 31 END),
gm AS (SELECT sum(val)::DOUBLE / count(val) AS gm FROM meter_readings),
part AS (
  SELECT id, CASE WHEN any_value(gm.gm) <> 0
                  THEN (sum(val)::DOUBLE / count(val)) / any_value(gm.gm) END AS f
  FROM meter_readings, gm GROUP BY id),
hrs AS (
  SELECT gaps.id, gaps.gap_id, h.hour
  FROM gaps, LATERAL (SELECT unnest(generate_series(
      date_trunc('hour', gaps.ts) + INTERVAL 1 HOUR,
      date_trunc('hour', gaps.next_ts - INTERVAL 1 MICROSECOND),
      INTERVAL 1 HOUR)) AS hour) h),
fills AS (
  SELECT hrs.id, hrs.gap_id, hrs.hour AS ts, profile.val * part.f AS val
  FROM hrs JOIN profile ON profile.ts = hrs.hour JOIN part ON part.id = hrs.id
  WHERE part.f IS NOT NULL)
"""

FIND_GAPS_SQL = GAPS_SQL_CTE + "SELECT id, gap_id, ts, next_ts, val, next_val FROM gaps"

GAP_BOUNDS_SQL = GAPS_SQL_CTE + """
SELECT id, gap_id, ts, val FROM gaps
UNION ALL SELECT id, gap_id, next_ts AS ts, next_val AS val FROM gaps
"""

SPLIT_GAPS_BY_DAY_SQL = GAPS_SQL_CTE + """, days AS (
  SELECT id, gap_id, ts, next_ts, unnest(generate_series(ts::DATE,
         (next_ts - INTERVAL 1 MICROSECOND)::DATE, INTERVAL 1 DAY))::DATE AS dt FROM gaps)
SELECT id, gap_id, dt, greatest(ts, dt::TIMESTAMP) AS start_ts,
       least(next_ts, CASE WHEN dt = next_ts::DATE THEN dt + INTERVAL 1410 MINUTE
                           ELSE dt + INTERVAL 23 HOUR END) AS end_ts
FROM days
"""

PROFILE_HOURS_IN_GAPS_SQL = GAPS_SQL_CTE + """
SELECT hrs.id, hrs.gap_id, hrs.hour AS ts, profile.val AS profile_val
FROM hrs JOIN profile ON profile.ts = hrs.hour
"""

FILL_GAPS_SQL = GAPS_SQL_CTE + "SELECT id, gap_id, ts, val FROM fills"

GAP_FILL_COVERAGE_SQL = GAPS_SQL_CTE + """, per AS (
  SELECT id, count(*) AS n_gaps,
         sum(CASE WHEN date_trunc('hour', ts) + INTERVAL 1 HOUR
                       <= date_trunc('hour', next_ts - INTERVAL 1 MICROSECOND)
             THEN (epoch(date_trunc('hour', next_ts - INTERVAL 1 MICROSECOND))
                   - epoch(date_trunc('hour', ts) + INTERVAL 1 HOUR)) // 3600 + 1
             ELSE 0 END)::BIGINT AS gap_hours
  FROM gaps GROUP BY id),
f AS (SELECT id, count(*) AS filled FROM fills GROUP BY id)
SELECT per.id, per.n_gaps, per.gap_hours, coalesce(f.filled, 0)::BIGINT AS filled_hours,
       (per.gap_hours - coalesce(f.filled, 0))::BIGINT AS open_hours
FROM per LEFT JOIN f ON per.id = f.id
"""

GAP_LENGTH_HISTOGRAM_SQL = GAPS_SQL_CTE + """
SELECT floor((epoch_us(next_ts) - epoch_us(ts)) / 1800000000)::BIGINT AS half_hours,
       count(*) AS n_gaps, count(DISTINCT id) AS n_meters
FROM gaps GROUP BY 1
"""

STREAM_GAPS_SQL = GAPS_SQL_CTE + "SELECT id, ts, next_ts, val, next_val FROM gaps"

CHECK_NO_DUPLICATES_SQL = GAPS_SQL_CTE + """, u AS (
  SELECT id, ts FROM meter_readings UNION ALL SELECT id, ts FROM fills),
k AS (SELECT id, ts, count(*) AS k FROM u GROUP BY id, ts HAVING count(*) > 1)
SELECT id, ts FROM k, LATERAL (SELECT unnest(range(k - 1)))
"""

BUILD_GAP_FILLED_SERIES_SQL = GAPS_SQL_CTE + """
SELECT id, ts, val::DOUBLE AS val, TIMESTAMP '2014-03-30 02:00:00' AS loaded_at,
       false AS is_synthetic FROM meter_readings
UNION ALL
SELECT id, ts, val, TIMESTAMP '2014-03-30 02:00:00', true FROM fills
"""

RESUME_MODEL_BUILD_SQL = GAPS_SQL_CTE + """, run AS (
  SELECT id, ts, val::DOUBLE AS val, false AS is_synthetic FROM meter_readings
  UNION ALL SELECT id, ts, val, true FROM fills)
SELECT id, ts, val, TIMESTAMP '2014-03-30 02:00:00' AS loaded_at, is_synthetic FROM (
  SELECT *, row_number() OVER (PARTITION BY id, ts ORDER BY is_synthetic ASC, val DESC) AS rn
  FROM run) WHERE rn = 1
"""
