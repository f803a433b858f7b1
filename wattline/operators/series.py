"""The stored series table: tagging, compaction and 30-minute serving.

The series table is appended by every model run, so keys repeat until compaction keeps
one row per ``(id, ts)``: the newest ``loaded_at``, then a real row over a synthetic one,
then the larger ``val``. Where neighbours follow, compaction uses the blocks of the next-row
window, so both cost one shuffle of the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import floor_half_hour, minutes
from wattline.operators.neighbours import BLOCK, block_partitioned, with_next

SERIES_COLUMNS = ("id", "ts", "val", "loaded_at", "is_synthetic")


def run_time_literal(loaded_at: dt.datetime | str | Column | None) -> Column:
    """One load time for a whole run, as a ``TIMESTAMP_NTZ`` literal.

    ``None`` takes the current UTC time once, so all rows of a run share it.
    """
    if isinstance(loaded_at, Column):
        return loaded_at.cast("timestamp_ntz")
    if loaded_at is None:
        loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(loaded_at, dt.datetime):
        loaded_at = loaded_at.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(loaded_at)).cast("timestamp_ntz")


def tag_provenance(df: DataFrame, is_synthetic: bool,
                   loaded_at: dt.datetime | str | Column | None = None) -> DataFrame:
    """``id, ts, val`` (double) tagged with the run's load time and a real/synthetic flag."""
    return df.select("id", "ts", F.col("val").cast("double").alias("val"),
                     run_time_literal(loaded_at).alias("loaded_at"),
                     F.lit(bool(is_synthetic)).alias("is_synthetic"))


def build_timeseries(readings: DataFrame, fills: DataFrame,
                     loaded_at: dt.datetime | str | Column | None = None) -> DataFrame:
    """Real readings plus synthetic fills, each tagged with one run time."""
    t = run_time_literal(loaded_at)
    return tag_provenance(readings, False, t).unionByName(tag_provenance(fills, True, t))


def _winners(rows: DataFrame, *key: str) -> DataFrame:
    """The row of each key that compaction keeps."""
    w = Window.partitionBy(*key).orderBy(
        F.col("loaded_at").desc(), F.col("is_synthetic").asc(), F.col("val").desc())
    return (rows.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn")
            .withColumn("val", F.col("val").cast("double")))


def _compacted(series: DataFrame) -> DataFrame:
    """Compacted rows, still carrying ``_block`` and partitioned by ``(id, _block)``."""
    # (id, _block, ts) is the key (id, ts): _block is a function of ts. Keeping _block in the
    # window key lets the (id, _block) partitioning serve this window and later ones.
    return _winners(block_partitioned(series.select(*SERIES_COLUMNS)), "id", BLOCK, "ts")


def compact_timeseries(series: DataFrame) -> DataFrame:
    """One row per ``(id, ts)``: newest ``loaded_at``, then real over synthetic, then larger
    ``val``. Idempotent and independent of row order.

    The rows are shuffled once, by ranges of meter and time: neighbours compress well on the
    way, and written files hold narrow ranges of both.
    """
    ranges = series.select(*SERIES_COLUMNS).repartitionByRange("id", "ts")
    return _winners(ranges, "id", "ts").select(*SERIES_COLUMNS)


def compacted_neighbours(series: DataFrame) -> DataFrame:
    """The compacted series with each row's next time and value (``next_ts``,
    ``next_val``); one shuffle of the table serves both steps."""
    return with_next(_compacted(series).select("id", "ts", "val", BLOCK), keep_block=False)


def _is_hour_step() -> Column:
    return (F.col("next_ts") - F.col("ts") == minutes(60)) & F.col("next_val").isNotNull()


def midpoints_of(neighbours: DataFrame) -> DataFrame:
    """Midpoints of exactly hour-long steps of a frame that has ``next_ts``/``next_val``."""
    return (neighbours.where(_is_hour_step())
            .select("id", (F.col("ts") + minutes(30)).alias("ts"),
                    ((F.col("val") + F.col("next_val")) / 2).cast("double").alias("val")))


def linear_midpoints(series: DataFrame) -> DataFrame:
    """For each step of exactly 60 minutes in the compacted series, the row at
    ``ts + 30 min`` with the mean of both values. Neighbours are taken before filtering."""
    return midpoints_of(compacted_neighbours(series))


def halfhourly_of(neighbours: DataFrame) -> DataFrame:
    """Each row plus the midpoint after it when the step is an hour, in one pass."""
    own = F.struct(F.col("id"), F.col("ts"), F.col("val").cast("double").alias("val"))
    mid = F.when(_is_hour_step(), F.struct(
        F.col("id"), (F.col("ts") + minutes(30)).alias("ts"),
        ((F.col("val") + F.col("next_val")) / 2).cast("double").alias("val")))
    return neighbours.select(F.inline(F.filter(F.array(own, mid), lambda x: x.isNotNull())))


def halfhourly_series(series: DataFrame, meter_id: str | None = None) -> DataFrame:
    """The compacted series at 30-minute resolution: stored rows plus midpoints.

    With ``meter_id`` only that meter is read; the filter reaches the Parquet scan.
    """
    if meter_id is not None:
        series = series.where(F.col("id") == F.lit(meter_id))
    return halfhourly_of(compacted_neighbours(series))


def serve_meter(series: DataFrame, meter_id: str) -> DataFrame:
    """One meter's 30-minute series, sorted by time."""
    return halfhourly_series(series, meter_id).orderBy("ts")


def gap_counts(series: DataFrame) -> DataFrame:
    """Per meter of the compacted series: ``n_obs`` rows with a successor and ``n_gaps``
    steps of exactly 60 minutes. Meters with one row are absent."""
    nb = compacted_neighbours(series).where(F.col("next_ts").isNotNull())
    return nb.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count_if(F.col("next_ts") - F.col("ts") == minutes(60)).alias("n_gaps"))


def gappiest_meters(series: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` meters with most hour-long holes, ties by ``id``."""
    return gap_counts(series).orderBy(F.col("n_gaps").desc(), F.col("id").asc()).limit(k)


def fleet_halfhourly_total(series: DataFrame) -> DataFrame:
    """The fleet's load curve: per half hour the sum over meters and the meters counted."""
    return (halfhourly_of(compacted_neighbours(series))
            .groupBy("ts")
            .agg(F.sum("val").alias("total"), F.count("val").alias("n_meters")))


def synthetic_share_by_meter(series: DataFrame) -> DataFrame:
    """Per meter: compacted rows, synthetic ones among them and their share."""
    return (compact_timeseries(series).groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("is_synthetic")).alias("n_synthetic"))
            .withColumn("share", F.col("n_synthetic") / F.col("n_rows")))


def superseded_fills(series: DataFrame) -> DataFrame:
    """Keys where a synthetic row exists but the compacted row is real.

    ``fill_val`` is the newest synthetic value (larger on ties). One aggregation by key
    finds both the compaction winner and the newest fill.
    """
    winner = F.max(F.struct("loaded_at", (~F.col("is_synthetic")).alias("real"), "val"))
    newest_fill = F.max(F.when(F.col("is_synthetic"), F.struct("loaded_at", "val")))
    g = series.groupBy("id", "ts").agg(winner.alias("_w"), newest_fill.alias("_f"))
    return (g.where(F.col("_w.real") & F.col("_f").isNotNull())
            .select("id", "ts", F.col("_f.val").alias("fill_val"),
                    F.col("_w.val").alias("real_val"),
                    F.col("_w.loaded_at").alias("real_loaded_at")))


def write_ordered(series: DataFrame, path: str) -> DataFrame:
    """Writes every meter's 30-minute series to ``path`` and returns it, by meter and time.

    Each file holds the next range of ``(id, ts)``, so a consumer that reads the files by
    name gets the rows in order.
    """
    halfhourly_series(series).orderBy("id", "ts").write.option("compression", "zstd").parquet(path)
    return series.sparkSession.read.parquet(path).orderBy("id", "ts")


def monthly_consumption(series: DataFrame) -> DataFrame:
    """Per meter and month: energy, how much of it is estimated, and half hours without a row.

    Estimated are synthetic rows and midpoints of hour-long steps. ``missing`` counts the
    half hours of the whole month, also where a meter starts or ends in it.
    """
    neighbours = with_next(_compacted(series).select("id", "ts", "val", "is_synthetic", BLOCK))
    own = F.struct("ts", "val", F.col("is_synthetic").alias("estimated"))
    mid = F.when(_is_hour_step(), F.struct(
        (F.col("ts") + minutes(30)).alias("ts"),
        ((F.col("val") + F.col("next_val")) / 2).alias("val"), F.lit(True).alias("estimated")))
    rows = neighbours.select("id", F.inline(F.filter(F.array(own, mid), lambda x: x.isNotNull())))
    per_half_hour = rows.groupBy("id", floor_half_hour("ts").alias("slot")).agg(
        F.sum("val").alias("kwh"), F.sum(F.when(F.col("estimated"), F.col("val"))).alias("part"))
    month = F.trunc(F.to_date("slot"), "month")
    totals = per_half_hour.groupBy("id", month.alias("month")).agg(
        F.sum("kwh").alias("kwh"), F.coalesce(F.sum("part"), F.lit(0.0)).alias("estimated_kwh"),
        F.count(F.lit(1)).alias("n"))
    return totals.select(
        "id", "month", "kwh", "estimated_kwh",
        F.when(F.col("kwh") != 0, F.col("estimated_kwh") / F.col("kwh")).alias("estimated_share"),
        (F.dayofmonth(F.last_day("month")) * 48 - F.col("n")).alias("missing"))


def meter_series(readings: DataFrame, meter_id: str) -> DataFrame:
    """All rows of one meter, matched exactly."""
    return readings.where(F.col("id") == F.lit(meter_id)).select("id", "ts", "val")


# Reference SQL over a view ``series_store``.
COMPACTED_SQL_CTE = """
WITH c AS (
  SELECT id, ts, val::DOUBLE AS val, loaded_at, is_synthetic FROM (
    SELECT *, row_number() OVER (PARTITION BY id, ts
                                 ORDER BY loaded_at DESC, is_synthetic ASC, val DESC) AS rn
    FROM series_store) WHERE rn = 1),
n AS (
  SELECT id, ts, val, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS next_ts,
         lead(val) OVER (PARTITION BY id ORDER BY ts) AS next_val FROM c),
mid AS (
  SELECT id, ts + INTERVAL 30 MINUTE AS ts, (val + next_val) / 2 AS val FROM n
  WHERE next_ts - ts = INTERVAL 60 MINUTE AND next_val IS NOT NULL)
"""

COMPACT_TIMESERIES_SQL = COMPACTED_SQL_CTE + "SELECT * FROM c"

LINEAR_MIDPOINTS_SQL = COMPACTED_SQL_CTE + "SELECT * FROM mid"

SERVE_FLEET_HALFHOURLY_SQL = COMPACTED_SQL_CTE + \
    "SELECT id, ts, val FROM c UNION ALL SELECT * FROM mid"

GAP_COUNTS_SQL = COMPACTED_SQL_CTE + """
SELECT id, count(*) AS n_obs,
       count(*) FILTER (WHERE next_ts - ts = INTERVAL 60 MINUTE) AS n_gaps
FROM n WHERE next_ts IS NOT NULL GROUP BY id
"""

GAPPIEST_METERS_SQL = GAP_COUNTS_SQL.rstrip() + \
    ' ORDER BY n_gaps DESC, id COLLATE "binary" ASC LIMIT 10'

FLEET_HALFHOURLY_TOTAL_SQL = COMPACTED_SQL_CTE + """
SELECT ts, sum(val) AS total, count(val) AS n_meters FROM (
  SELECT id, ts, val FROM c UNION ALL SELECT * FROM mid) GROUP BY ts
"""

SYNTHETIC_SHARE_BY_METER_SQL = COMPACTED_SQL_CTE + """
SELECT id, count(*) AS n_rows, count(*) FILTER (WHERE is_synthetic) AS n_synthetic,
       (count(*) FILTER (WHERE is_synthetic))::DOUBLE / count(*) AS share
FROM c GROUP BY id
"""

SUPERSEDED_FILLS_SQL = COMPACTED_SQL_CTE + """, f AS (
  SELECT id, ts, val FROM (
    SELECT *, row_number() OVER (PARTITION BY id, ts ORDER BY loaded_at DESC, val DESC) AS rn
    FROM series_store WHERE is_synthetic) WHERE rn = 1)
SELECT c.id, c.ts, f.val AS fill_val, c.val::FLOAT AS real_val, c.loaded_at AS real_loaded_at
FROM c JOIN f ON c.id = f.id AND c.ts = f.ts WHERE NOT c.is_synthetic
"""

METER_SERIES_SQL = "SELECT id, ts, val FROM meter_readings WHERE id = 'MAC000000'"

CHECK_SERIES_GAPLESS_SQL = COMPACTED_SQL_CTE + """
SELECT id, ts, next_ts, (epoch_us(next_ts) - epoch_us(ts)) // 1000000 AS diff
FROM n WHERE next_ts - ts > INTERVAL 60 MINUTE
"""

SERVE_METER_HALFHOURLY_SQL = COMPACTED_SQL_CTE + """
SELECT * FROM (SELECT id, ts, val FROM c UNION ALL SELECT * FROM mid)
WHERE id = (SELECT min(id COLLATE "binary") FROM series_store) ORDER BY ts
"""

WITH_NEXT_SQL = """
SELECT id, ts, val::DOUBLE AS val,
       lead(ts) OVER (PARTITION BY id ORDER BY ts, val) AS next_ts,
       (lead(val) OVER (PARTITION BY id ORDER BY ts, val))::DOUBLE AS next_val
FROM meter_readings
"""

APPEND_TIMESERIES_RUN_SQL = """
SELECT id, ts, val::DOUBLE AS val, loaded_at, is_synthetic FROM series_store
UNION ALL
SELECT id, ts, val::DOUBLE, TIMESTAMP '2014-03-30 02:00:00', false FROM meter_readings
"""

QUALITY_SUITE_SQL = """
WITH
a AS (SELECT count(*) AS v FROM meter_readings
      WHERE id IS NULL OR ts IS NULL OR val IS NULL),
b AS (SELECT coalesce(sum(k - 1), 0)::BIGINT AS v FROM (
        SELECT count(*) AS k FROM meter_readings GROUP BY id, ts)),
c0 AS (SELECT count(*) AS v FROM (SELECT DISTINCT id FROM meter_readings)
       WHERE length(id) > 255),
d AS (SELECT coalesce(sum(k - 1), 0)::BIGINT AS v FROM (
        SELECT count(*) AS k FROM series_store GROUP BY id, ts)),
cs AS (
  SELECT id, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY id, ts
                                 ORDER BY loaded_at DESC, is_synthetic ASC, val DESC) AS rn
    FROM series_store) WHERE rn = 1),
e AS (SELECT count(*) AS v FROM (
        SELECT ts, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS nx FROM cs)
      WHERE nx - ts > INTERVAL 60 MINUTE),
m AS (
  SELECT month(ts) AS mo, day(ts) AS dd, hour(ts) AS h, sum(val)::DOUBLE / count(val) AS val
  FROM meter_readings GROUP BY 1, 2, 3),
y AS (SELECT DISTINCT year(ts) AS y FROM meter_readings),
p AS (
  SELECT make_timestamp(y, mo, dd, h, 0, 0) AS ts FROM m, y
  WHERE dd <= CASE WHEN mo = 2 AND NOT ((y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0)
                   THEN 28 ELSE 31 END),
f AS (SELECT count(*) AS v FROM (SELECT ts, lead(ts) OVER (ORDER BY ts) AS nx FROM p)
      WHERE nx - ts > INTERVAL 60 MINUTE)
SELECT 'readings_not_null' AS rule, v AS violations FROM a
UNION ALL SELECT 'readings_duplicate_keys', v FROM b
UNION ALL SELECT 'readings_long_ids', v FROM c0
UNION ALL SELECT 'series_duplicate_keys', v FROM d
UNION ALL SELECT 'series_gapless', v FROM e
UNION ALL SELECT 'profile_gapless', v FROM f
"""
