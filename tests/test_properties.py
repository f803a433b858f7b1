"""Properties: skew-safe neighbours equal a plain window, compaction is idempotent and
order-free, and results do not depend on the session time zone or partition count."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import readings, rows_of, t
from wattline.operators import gaps, profile, series
from wattline.operators.neighbours import block_partitioned, with_next


def random_readings(spark, seed, n=3000):
    rnd = random.Random(seed)
    base = dt.datetime(2012, 12, 30, 20, 0)
    rows = []
    for _ in range(n):
        # One meter holds a third of the rows, with many readings per half hour.
        meter = "HOT" if rnd.random() < 0.33 else f"M{rnd.randrange(12):02d}"
        step = rnd.choice([0, 30, 30, 30, 60, 90, 600, 3000])
        ts = base + dt.timedelta(minutes=rnd.randrange(0, 6 * 24 * 60, 1) // 30 * 30 + step,
                                 seconds=rnd.choice([0, 0, 0, 27]))
        rows.append((meter, ts, float(rnd.choice([0, 0.1, 0.25, -0.05, 1.5, 100.0]))))
    rows += rows[:50]  # exact repeats
    rows += [(m, t, v + 1.0) for m, t, v in rows[50:80]]  # re-sent corrections
    return spark.createDataFrame(rows, "id string, ts timestamp_ntz, val float")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_with_next_equals_plain_window(spark, seed):
    r = random_readings(spark, seed)
    w = Window.partitionBy("id").orderBy("ts", "val")
    plain = r.select("id", "ts", "val", F.lead("ts").over(w).alias("next_ts"),
                     F.lead("val").over(w).alias("next_val"))
    assert rows_of(with_next(r)) == rows_of(plain)


def test_gaps_ignore_partitioning_and_time_zone(spark):
    r = random_readings(spark, 7)
    expected = rows_of(gaps.find_gaps(r))
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert rows_of(gaps.find_gaps(r.repartition(5))) == expected
        prof = profile.standard_load_profile(r)
        fills = gaps.fill_gaps(gaps.find_gaps(r), prof, profile.participants(r))
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        fills_utc = gaps.fill_gaps(gaps.find_gaps(r), profile.standard_load_profile(r),
                                   profile.participants(r))
        assert rows_of(fills) == rows_of(fills_utc)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)


def test_fills_are_whole_hours_strictly_inside_gaps(spark):
    r = random_readings(spark, 11)
    g = gaps.find_gaps(r)
    fills = gaps.fill_gaps(g, profile.standard_load_profile(r), profile.participants(r))
    joined = fills.alias("f").join(g.alias("g"), "gap_id")
    bad = joined.where((F.col("f.ts") <= F.col("g.ts")) | (F.col("f.ts") >= F.col("g.next_ts"))
                       | (F.minute("f.ts") != 0) | (F.second("f.ts") != 0))
    assert bad.count() == 0
    # No fill lands on a real reading.
    assert fills.join(r, ["id", "ts"], "left_semi").count() == 0


def test_compaction_idempotent_and_order_free(spark):
    r = random_readings(spark, 5)
    runs = (series.tag_provenance(r, False, "2014-01-01 00:00:00")
            .unionByName(series.tag_provenance(r.sample(0.5, seed=3), True, "2014-02-01 00:00:00"))
            .unionByName(series.tag_provenance(r.sample(0.3, seed=4), False, "2014-02-01 00:00:00")))
    once = series.compact_timeseries(runs)
    assert rows_of(series.compact_timeseries(once)) == rows_of(once)
    shuffled = runs.orderBy(F.rand(9)).repartition(7)
    assert rows_of(series.compact_timeseries(shuffled)) == rows_of(once)
    assert once.groupBy("id", "ts").count().where("count > 1").count() == 0


def test_on_grid_complete_series_steps_are_half_hours(spark):
    rows = [("M", dt.datetime(2013, 1, 1) + dt.timedelta(hours=h), float(h)) for h in range(48)]
    s = series.tag_provenance(spark.createDataFrame(rows, "id string, ts timestamp_ntz, val float"),
                              False, "2014-01-01 00:00:00")
    hh = series.halfhourly_series(s)
    steps = with_next(hh).where("next_ts is not null").select(
        (F.col("next_ts") - F.col("ts")).alias("d")).distinct().collect()
    assert [r.d for r in steps] == [dt.timedelta(minutes=30)]


def test_next_rows_of_a_crowded_day_are_spread(spark):
    """Most rows lie on one day of one meter: several tasks share them, nothing changes."""
    rng = random.Random(31)
    start = t("2013-05-01 00:00")
    rows = [("HOT", start + dt.timedelta(seconds=rng.randrange(86_400)), float(k % 7))
            for k in range(4000)]
    rows += [(f"M{k % 3}", start + dt.timedelta(hours=rng.randrange(900)), 1.0) for k in range(90)]
    r = readings(spark, rows + rows[:20])
    w = Window.partitionBy("id").orderBy("ts", "val")
    plain = r.withColumn("next_ts", F.lead("ts").over(w)).withColumn("next_val", F.lead("val").over(w))
    got = with_next(r)
    assert sorted(map(str, got.collect())) == sorted(map(str, plain.select(got.columns).collect()))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # joins small partitions
    spark.conf.set(merging, "false")
    try:
        spread = (block_partitioned(r.where("id = 'HOT'"))
                  .groupBy(F.spark_partition_id()).count().collect())
    finally:
        spark.conf.unset(merging)
    assert len(spread) >= 3 and max(x["count"] for x in spread) < 3000
