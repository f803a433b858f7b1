"""Alternatives to the one standard load profile.

- ``compare_profile_models``: would another profile fill hidden readings better?
- ``load_shapes`` and ``segment_shapes``: groups of meters with a similar average day, each of
  which could have a profile of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions import floor_hour
from wattline.operators.neighbours import numbered
from wattline.sources.store import checkpointed

MODELS = ("calendar", "daytype", "linear")
# Distances up to this count as none: shapes that differ by rounding alone are the same.
SAME_SHAPE = 1e-9


def linear_profile(cells: DataFrame, folds: int) -> DataFrame:
    """``fold, month, weekday, hour, linear``: least squares without each fold's readings.

    The value is an intercept plus one term each for month, weekday and hour. ``cells`` holds
    sums ``s`` and counts ``n`` of all readings by these and by fold: 2,016 rows a fold at
    most, which give the same solution as the readings themselves. If several solutions fit
    equally well, the one of smallest norm is taken.
    """
    sums = cells.groupBy("fold", "month", "weekday", "hour").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n")).toPandas()
    months, weekdays, hours = (a.ravel() for a in np.meshgrid(
        np.arange(1, 13), np.arange(7), np.arange(24), indexing="ij"))
    terms = np.hstack([np.ones((len(months), 1)), months[:, None] == np.arange(1, 13),
                       weekdays[:, None] == np.arange(7), hours[:, None] == np.arange(24)])
    s, n = np.zeros((2, folds, len(months)))
    cell = ((sums.month - 1) * 7 + sums.weekday) * 24 + sums.hour
    s[sums.fold, cell], n[sums.fold, cell] = sums.s, sums.n
    out = []
    for fold in range(folds):
        rest_n, rest_s = n.sum(0) - n[fold], s.sum(0) - s[fold]
        weight = np.sqrt(rest_n)
        values = np.divide(rest_s, weight, out=np.zeros_like(rest_s), where=weight > 0)
        solution = np.linalg.lstsq(terms * weight[:, None], values, rcond=None)[0]
        out.append(pd.DataFrame({"fold": fold, "month": months, "weekday": weekdays,
                                 "hour": hours, "linear": terms @ solution}))
    return cells.sparkSession.createDataFrame(
        pd.concat(out), "fold int, month int, weekday int, hour int, linear double")


def compare_profile_models(readings: DataFrame, folds: int = 5) -> DataFrame:
    """The error of three profile models on whole-hour readings hidden from them.

    ``calendar`` is the mean per month, day and hour, ``daytype`` that per month, working day
    or weekend, and hour, and ``linear`` adds up terms for month, weekday and hour. Whole days
    of a meter are hidden together, in the fold ``(day + number of the meter) % folds``, and
    predicted as profile times the meter's factor, both without that fold. Readings for which
    one of the models has no value are left out of all.

    Always three rows: ``model, n, bias`` (mean of prediction minus reading), ``mae, rmse``
    and ``is_best`` for the lowest ``rmse``. Profiles are bounded by the calendar and are
    broadcast; a meter's factors meet its readings in a join that Spark can split.
    """
    meters = numbered(readings.select("id").where("id IS NOT NULL").distinct(), ["id"], "number")
    day = F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date"))
    r = (readings.where("val IS NOT NULL AND ts IS NOT NULL").join(meters, "id")
         .select("id", "ts", F.col("val").cast("double").alias("v"),
                 F.pmod(day + F.col("number"), F.lit(folds)).cast("int").alias("fold"),
                 F.month("ts").alias("month"), F.dayofmonth("ts").alias("day"),
                 F.weekday("ts").alias("weekday"), F.hour("ts").alias("hour"))
         .withColumn("weekend", F.col("weekday") >= 5))

    def sums(df: DataFrame, *keys: str, s: Column | str = "s", n: Column | str = "n") -> DataFrame:
        return df.groupBy("fold", *keys).agg(F.sum(s).alias("s"), F.sum(n).alias("n"))

    def rest(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        """The mean per ``keys`` without each fold; null if nothing else is left."""
        every, own = Window.partitionBy(*keys), Window.partitionBy("fold", *keys)
        n = F.sum("n").over(every) - F.sum("n").over(own)
        total = F.sum("s").over(every) - F.sum("s").over(own)
        return df.select("fold", *keys, F.when(n > 0, total / n).alias(name))

    cells = checkpointed(sums(r, "month", "day", "weekday", "weekend", "hour", s="v", n=F.lit(1)))
    overall = rest(sums(cells), [], "overall")
    factors = (rest(sums(r, "id", s="v", n=F.lit(1)), ["id"], "mean").join(
        F.broadcast(overall), "fold")
        .select("fold", "id", F.when(F.col("overall") != 0, F.col("mean") / F.col("overall"))
                .alias("factor")))
    by_calendar, by_daytype = ["month", "day", "hour"], ["month", "weekend", "hour"]
    hidden = (r.where(F.col("ts") == floor_hour("ts"))
              .join(F.broadcast(rest(sums(cells, *by_calendar), by_calendar, "calendar")),
                    ["fold", *by_calendar])
              .join(F.broadcast(rest(sums(cells, *by_daytype), by_daytype, "daytype")),
                    ["fold", *by_daytype])
              .join(F.broadcast(linear_profile(cells, folds)), ["fold", "month", "weekday", "hour"])
              .join(factors, ["fold", "id"])
              .where("calendar IS NOT NULL AND daytype IS NOT NULL AND factor IS NOT NULL"))
    errors = hidden.select(*[(F.col(m) * F.col("factor") - F.col("v")).alias(m) for m in MODELS])
    scores = errors.agg(*[F.struct(
        F.lit(m).alias("model"), F.count(m).alias("n"), F.avg(m).alias("bias"),
        F.avg(F.abs(m)).alias("mae"), F.sqrt(F.avg(F.col(m) * F.col(m))).alias("rmse")).alias(m)
        for m in MODELS])
    best = F.array_min(F.array(*[F.struct(f"{m}.rmse", f"{m}.model") for m in MODELS]))["model"]
    return (scores.select(best.alias("best"), F.inline(F.array(*MODELS)))
            .select("model", "n", "bias", "mae", "rmse",
                    ((F.col("n") > 0) & (F.col("model") == F.col("best"))).alias("is_best")))


def load_shapes(readings: DataFrame) -> DataFrame:
    """``id, shape``: each meter's mean per hour of day, 0 to 23, as shares of their sum.

    Meters without a reading in some hour, or whose sum isn't positive, are left out.
    """
    means = readings.groupBy("id", F.hour("ts").alias("hour")).agg(
        F.avg(F.col("val").cast("double")).alias("mean")).where("mean IS NOT NULL")
    hours = F.array_sort(F.collect_list(F.struct("hour", "mean")))
    total = F.aggregate("hours", F.lit(0.0), lambda t, h: t + h["mean"])
    return (means.groupBy("id").agg(hours.alias("hours")).withColumn("total", total)
            .where("id IS NOT NULL AND size(hours) = 24 AND total > 0")
            .select("id", F.transform("hours", lambda h: h["mean"] / F.col("total")).alias("shape")))


def _distances(centres: list[list[float]]) -> Column:
    """The distance of ``shape`` from each centre."""
    every = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    return F.transform(every, lambda c: F.sqrt(F.aggregate(
        F.zip_with("shape", c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda t, d: t + d)))


def segment_shapes(shapes: DataFrame, k: int = 4,
                   tolerance: float = 0.01) -> tuple[DataFrame, list[list[float]]]:
    """``id, segment, distance`` of every meter, and the centres of the segments.

    Bisecting k-means gives the first centres. Then meters go to their nearest centre and centres to the
    mean of their meters, until no meter has another centre nearer than its own by more than
    ``tolerance``. A centre without meters moves to the meter that is farthest from its own.
    With fewer than ``k`` distinct shapes there is a segment for each of them. The driver holds
    only the centres; each step is one aggregation over the shapes.
    """
    shapes = checkpointed(shapes)
    if shapes.isEmpty():
        return shapes.select("id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")), []
    vectors = shapes.select(array_to_vector("shape").alias("features"))
    # The seeds decide who belongs together, the centres are the means of those meters.
    seeds = BisectingKMeans(k=k, seed=1).fit(vectors).clusterCenters() if k > 1 else [[1 / 24] * 24]
    while True:
        near = shapes.withColumn("distances", _distances(seeds)).select(
            "id", "shape", F.array_min("distances").alias("distance"),
            (F.array_position("distances", F.array_min("distances")) - 1).cast("int")
            .alias("segment"))
        found = near.groupBy("segment").agg(
            F.array(*[F.avg(F.col("shape")[h]) for h in range(24)]).alias("centre"),
            F.max(F.struct("distance", "shape")).alias("farthest")).orderBy("segment").collect()
        centres = [r.centre for r in found]
        far = max((r.farthest for r in found), key=lambda f: f.distance)
        if len(centres) < k and far.distance > SAME_SHAPE:
            seeds = [*centres, far.shape]
        elif len(centres) < len(seeds):
            seeds = centres
        else:
            own = (near.withColumn("distances", _distances(centres))
                   .withColumn("distance", F.expr("distances[segment]")))
            if own.where(F.array_min("distances") < (1 - tolerance) * F.col("distance")).isEmpty():
                return own.select("id", "segment", "distance"), centres
            seeds = centres


def centre_table(spark: SparkSession, centres: list[list[float]]) -> DataFrame:
    """``segment, hour, val``: 24 rows for each centre."""
    return spark.createDataFrame([(k, h, float(v)) for k, c in enumerate(centres)
                                  for h, v in enumerate(c)], "segment int, hour int, val double")
