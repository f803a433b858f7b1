"""How well the scaled standard load profile describes real readings.

Filling a gap assumes a meter behaves like the fleet's profile times its scaling factor.
Two reports test that assumption on the real readings themselves:

- ``profile_deviation_by_day``: per meter and day, how far the readings stray from the
  scaled profile; broken or atypical meters stand out before their gaps are filled.
- ``fill_error_holdout``: a k-fold held-out test of the fill. Every real whole-hour
  reading is hidden once, filled from a profile and factor built without it, and the
  error is reported per meter.

Both reduce the readings to sums before anything is keyed by the meter alone. The squared
error of a group is expanded as ``sum(v^2) - 2 f sum(v p) + f^2 sum(p^2)``, where ``f``
is the meter's factor and ``p`` the profile value, so the factor never has to be joined
to single rows (which would send all rows of a hot meter to one task): readings meet only
the profile, which is bounded by the calendar and broadcast, and a meter's mean comes
from a window over its own meter-day or meter-fold sums, a few rows per meter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import epoch_micros, floor_hour
from wattline.functions.columns import col_of
from wattline.operators.neighbours import numbered


def calendar_key(ts: str | Column) -> Column:
    """``month * 10000 + day * 100 + hour`` of ``ts``: the profile's calendar hour."""
    t = col_of(ts)
    return F.month(t) * 10000 + F.dayofmonth(t) * 100 + F.hour(t)


def holdout_fold(id_col: str | Column, ts: str | Column, folds: int) -> Column:
    """The fold, ``0 .. folds - 1``, of a meter-hour: a hash of the meter and whole hour.

    Both readings of a meter's hour share a fold, so a hidden hour is hidden whole.
    """
    h = F.xxhash64(col_of(id_col), epoch_micros(floor_hour(ts)))
    return F.pmod(h, F.lit(folds)).cast("int")


def _sums(v: Column, p: Column) -> list[Column]:
    """The sums a group needs for its fill totals and squared error."""
    return [F.sum(v).alias("sv"), F.sum(v * v).alias("svv"), F.sum(v * p).alias("svp"),
            F.sum(p * p).alias("spp"), F.sum(p).alias("sp")]


def _squared_error(f: Column) -> Column:
    """``sum((v - f p)^2)`` from the group sums, never below 0; null when ``f`` is."""
    sse = F.col("svv") - F.lit(2.0) * f * F.col("svp") + f * f * F.col("spp")
    return F.when(f.isNotNull(), F.greatest(sse, F.lit(0.0)))


def _values(readings: DataFrame) -> DataFrame:
    """Readings with a value, as ``id, ts, v`` (double) and their calendar hour ``cal``."""
    return (readings.where(F.col("val").isNotNull())
            .select("id", "ts", F.col("val").cast("double").alias("v"))
            .withColumn("cal", calendar_key("ts")))


def profile_deviation_by_day(readings: DataFrame) -> DataFrame:
    """Per meter and date: real energy against the scaled profile.

    Columns: ``id, date, n_readings, actual_kwh`` (sum of the readings),
    ``expected_kwh`` (sum over the same readings of profile at their hour times the
    meter's factor), ``deviation_kwh`` (actual minus expected), ``relative_deviation``
    (deviation over expected; null when expected is 0) and ``rmse_kwh`` (root mean
    squared difference per reading). Readings without a value are left out; the
    expectation columns are null for a meter whose factor is null.

    The readings are read twice: once for the calendar-hour sums, which also give the
    fleet mean, and once for the meter-day sums, which also give the meter means
    through a window over a meter's days.
    """
    r = _values(readings)
    cal = r.groupBy("cal").agg(F.sum("v").alias("cal_s"), F.count("v").alias("cal_n"))
    everything = Window.partitionBy()
    prof = cal.select(
        "cal", (F.col("cal_s") / F.col("cal_n")).alias("p"),
        (F.sum("cal_s").over(everything) / F.sum("cal_n").over(everything)).alias("g"))
    per_day = (r.join(F.broadcast(prof), "cal")
               .groupBy("id", F.to_date("ts").alias("date"))
               .agg(F.count(F.lit(1)).alias("n_readings"), F.max("g").alias("g"),
                    *_sums(F.col("v"), F.col("p"))))
    by_meter = Window.partitionBy("id")
    meter_mean = F.sum("sv").over(by_meter) / F.sum("n_readings").over(by_meter)
    f = F.col("f")
    expected = f * F.col("sp")
    return (per_day.withColumn("f", F.when(F.col("g") != 0, meter_mean / F.col("g")))
            .select("id", "date", "n_readings",
                    F.col("sv").alias("actual_kwh"),
                    expected.alias("expected_kwh"),
                    (F.col("sv") - expected).alias("deviation_kwh"),
                    F.when(expected != 0, (F.col("sv") - expected) / expected)
                    .alias("relative_deviation"),
                    F.sqrt(_squared_error(f) / F.col("n_readings")).alias("rmse_kwh")))


def fill_error_holdout(readings: DataFrame, folds: int = 5) -> DataFrame:
    """Per meter: the error of profile fills on real whole-hour readings hidden from them.

    Readings with a value are split into ``folds`` folds by meter-hour. For fold k the
    profile (calendar-hour means), the meter means and the global mean are computed
    from the other folds only, by subtracting fold k's sums from the totals, so the
    whole test costs two passes over the readings rather than ``folds`` model builds.
    Each real reading at a whole hour in fold k is then filled as profile times factor,
    exactly as a gap hour would be; the fill depends only on the calendar hour and the
    meter, so hiding single hours measures what filling a longer gap would.

    Columns: ``id``, ``n_held_out`` (whole-hour readings hidden), ``n_filled`` (those the
    fill could value: the calendar hour and the factor exist without the fold),
    ``actual_kwh`` and ``filled_kwh`` over the filled ones, ``bias_kwh`` (mean fill minus
    reading), ``rmse_kwh`` and ``relative_error`` (total fill minus total reading, over
    the total reading; null when that is 0). Meters with no whole-hour reading have no
    row.
    """
    if folds < 2:
        raise ValueError("a held-out test needs at least 2 folds")
    r = _values(readings).withColumn("fold", holdout_fold("id", "ts", folds))

    # Pass 1, calendar-hour sums per fold: at most 8,784 hours times the folds. Their
    # totals per hour, per fold and overall give the profile and the fleet mean without
    # each fold. Every (hour, fold) a reading falls in is present, with a count of 1 or
    # more, so only the other folds can be empty.
    cal_fold = r.groupBy("cal", "fold").agg(F.sum("v").alias("s"), F.count("v").alias("n"))
    by_cal, by_fold, everything = (Window.partitionBy("cal"), Window.partitionBy("fold"),
                                   Window.partitionBy())

    def without_fold(window):
        rest_n = F.sum("n").over(window) - F.col("n")
        rest_s = F.sum("s").over(window) - F.col("s")
        return F.when(rest_n > 0, rest_s / rest_n)

    fleet_rest_n = F.sum("n").over(everything) - F.sum("n").over(by_fold)
    fleet_rest_s = F.sum("s").over(everything) - F.sum("s").over(by_fold)
    prof = cal_fold.select("cal", "fold", without_fold(by_cal).alias("p"),
                           F.when(fleet_rest_n > 0, fleet_rest_s / fleet_rest_n).alias("g"))

    # Pass 2, per meter and fold: all its values (for the meter means) and the sums of
    # its held-out whole hours against the profile without their fold.
    target = F.col("ts") == floor_hour("ts")
    valued = target & F.col("p").isNotNull()
    v_in, p_in = F.when(valued, F.col("v")), F.when(valued, F.col("p"))
    per_fold = (r.join(F.broadcast(prof), ["cal", "fold"])
                .groupBy("id", "fold")
                .agg(F.sum("v").alias("s"), F.count("v").alias("n"), F.max("g").alias("g"),
                     F.count(F.when(target, 1)).alias("n_held_out"),
                     F.count(v_in).alias("n_valued"), *_sums(v_in, p_in)))
    by_meter = Window.partitionBy("id")
    meter_mean = without_fold(by_meter)
    f = F.col("f")
    has_f = f.isNotNull()
    scored = (per_fold
              .withColumn("f", F.when(F.col("g") != 0, meter_mean / F.col("g")))
              .select("id", "n_held_out",
                      F.when(has_f, F.col("n_valued")).otherwise(0).alias("n_filled"),
                      F.when(has_f, F.col("sv")).alias("actual"),
                      (f * F.col("sp")).alias("filled"),
                      _squared_error(f).alias("sse")))
    per_meter = scored.groupBy("id").agg(
        F.sum("n_held_out").cast("long").alias("n_held_out"),
        F.sum("n_filled").cast("long").alias("n_filled"),
        F.sum("actual").alias("actual_kwh"), F.sum("filled").alias("filled_kwh"),
        F.sum("sse").alias("_sse"))
    n = F.col("n_filled")
    diff = F.col("filled_kwh") - F.col("actual_kwh")
    return per_meter.where(F.col("n_held_out") > 0).select(
        "id", "n_held_out", "n_filled", "actual_kwh", "filled_kwh",
        F.when(n > 0, diff / n).alias("bias_kwh"),
        F.when(n > 0, F.sqrt(F.col("_sse") / n)).alias("rmse_kwh"),
        F.when(F.col("actual_kwh") != 0, diff / F.col("actual_kwh")).alias("relative_error"))


def anomaly_days(readings: DataFrame, limit: float = 3.5) -> DataFrame:
    """Per meter, the days whose deviation from the scaled profile is far from its usual one.

    The score of a day is its distance from the meter's median deviation, in units of the
    meter's median absolute deviation, scaled to match standard deviations of a normal
    spread. Days beyond ``limit`` are listed, ranked by size of score, then by day. Meters
    that hardly vary give no rows.
    """
    by_meter = Window.partitionBy("id")
    days = profile_deviation_by_day(readings).select(
        "id", F.col("date").alias("day"), F.col("actual_kwh").alias("actual"),
        F.col("expected_kwh").alias("expected"), F.col("deviation_kwh").alias("deviation"))
    apart = F.col("deviation") - F.col("m")
    far = (days.withColumn("m", F.median("deviation").over(by_meter))
           .withColumn("mad", F.median(F.abs(apart)).over(by_meter))
           .where("mad >= 1e-9").withColumn("score", F.lit(0.6745) * apart / F.col("mad"))
           .where(F.abs("score") > limit))
    rank = F.row_number().over(by_meter.orderBy(F.desc(F.abs("score")), "day"))
    return far.select("id", "day", "actual", "expected", "deviation", "score",
                      rank.alias("rank"))


def fit_by_month(readings: DataFrame, folds: int = 5) -> DataFrame:
    """Per calendar month: the error of profile fills on real whole-hour readings.

    Whole days of a meter are hidden together, in a fold given by the day and the meter's
    number, and filled from a profile and factors of the other folds. Columns: ``month,
    n_hidden, n_filled, bias, rmse, relative_error`` (sum of absolute errors over the sum of
    absolute readings), all errors over the filled readings.

    The profile is bounded by the calendar. It is broadcast, and so are the meters' numbers and
    means, a few rows per meter: the single readings are never shuffled, so those of a hot meter
    don't meet in one task.
    """
    r = _values(readings)
    meters = numbered(r.select("id").distinct(), ["id"], "number")
    day = F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date"))
    r = r.join(F.broadcast(meters), "id").withColumn("fold", F.pmod(day + F.col("number"), F.lit(folds)))

    def rest(part: Window, whole: Window) -> Column:
        """The mean over ``whole`` without ``part``; null if nothing is left."""
        n = F.sum("n").over(whole) - F.sum("n").over(part)
        return F.when(n > 0, (F.sum("s").over(whole) - F.sum("s").over(part)) / n)

    sums = [F.sum("v").alias("s"), F.count("v").alias("n")]
    by_fold, everything = Window.partitionBy("fold"), Window.partitionBy()
    profile = r.groupBy("cal", "fold").agg(*sums).select(
        "cal", "fold", rest(Window.partitionBy("cal", "fold"), Window.partitionBy("cal"))
        .alias("p"), rest(by_fold, everything).alias("g"))
    means = r.groupBy("id", "fold").agg(*sums).select(
        "id", "fold", rest(Window.partitionBy("id", "fold"), Window.partitionBy("id"))
        .alias("mean"))
    hidden = (r.where(F.col("ts") == floor_hour("ts"))
              .join(F.broadcast(profile), ["cal", "fold"])
              .join(F.broadcast(means), ["id", "fold"]))
    fill = F.when(F.col("g") != 0, F.col("p") * F.col("mean") / F.col("g"))
    error = F.col("fill") - F.col("v")
    totals = (hidden.withColumn("fill", fill).groupBy(F.month("ts").alias("month"))
              .agg(F.count(F.lit(1)).alias("n_hidden"), F.count("fill").alias("n_filled"),
                   F.avg(error).alias("bias"), F.sqrt(F.avg(error * error)).alias("rmse"),
                   F.sum(F.abs(error)).alias("off"),
                   F.sum(F.when(F.col("fill").isNotNull(), F.abs("v"))).alias("size")))
    return totals.select("month", "n_hidden", "n_filled", "bias", "rmse",
                         F.when(F.col("size") != 0, F.col("off") / F.col("size"))
                         .alias("relative_error"))


# Reference SQL for the daily deviation, over a view ``meter_readings``.
PROFILE_DEVIATION_BY_DAY_SQL = """
WITH r AS (SELECT id, ts, val::DOUBLE AS v FROM meter_readings WHERE val IS NOT NULL),
m AS (SELECT month(ts) AS mo, day(ts) AS d, hour(ts) AS h, avg(v) AS p
      FROM r GROUP BY 1, 2, 3),
g AS (SELECT avg(v) AS gm FROM r),
f AS (SELECT id, CASE WHEN gm <> 0 THEN avg(v) / gm END AS f FROM r, g GROUP BY id, gm),
x AS (
  SELECT r.id, r.ts::DATE AS date, r.v, f.f * m.p AS e
  FROM r JOIN m ON month(r.ts) = m.mo AND day(r.ts) = m.d AND hour(r.ts) = m.h
         LEFT JOIN f ON r.id = f.id)
SELECT id, date, count(*) AS n_readings, sum(v) AS actual_kwh, sum(e) AS expected_kwh,
       sum(v) - sum(e) AS deviation_kwh,
       CASE WHEN sum(e) <> 0 THEN (sum(v) - sum(e)) / sum(e) END AS relative_deviation,
       sqrt(avg((v - e) * (v - e))) AS rmse_kwh
FROM x GROUP BY id, date
"""
