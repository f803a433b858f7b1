"""Hand-derived cases: a small fleet with known gaps, fills and midpoints."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import readings, rows_of, t
from wattline.operators import checks, gaps, profile, series
from wattline.operators.neighbours import with_next

D0, D1 = "2013-06-03", "2013-06-04"
GRID = [f"{D0} 22:00", f"{D0} 22:30", f"{D0} 23:00", f"{D0} 23:30", f"{D1} 00:00",
        f"{D1} 00:30", f"{D1} 01:00", f"{D1} 01:30", f"{D1} 02:00"]
FLEET = {
    "A": [1, 1, 2, 2, 3, 3, 1, 1, 4],
    "B": [None, 4, None, 8, None, None, None, 4, 8],
    "C": [1, None, 2, None, 3, None, None, None, None],
    "D": [None] * 8 + [3],
}


@pytest.fixture(scope="module")
def fleet(spark):
    rows = [(m, ts + ":00", float(v)) for m, vals in FLEET.items()
            for ts, v in zip(GRID, vals) if v is not None]
    return readings(spark, rows)


def test_global_mean_and_participants(fleet):
    assert fleet.count() == 17
    assert profile.global_mean(fleet).first()[0] == pytest.approx(3.0)
    got = {r.id: (r.p_max, r.scaling_factor) for r in profile.participants(fleet).collect()}
    assert got["A"] == (4.0, pytest.approx(2 / 3))
    assert got["B"] == (8.0, pytest.approx(2.0))
    assert got["C"] == (3.0, pytest.approx(2 / 3))
    assert got["D"] == (3.0, pytest.approx(1.0))


def test_profile(fleet):
    got = {r.ts.hour: r.val for r in profile.standard_load_profile(fleet).collect()}
    assert got == {22: 1.75, 23: 3.5, 0: 3.0, 1: 2.0, 2: 5.0}


def test_gaps_slices_fills_bounds(fleet):
    g = gaps.find_gaps(fleet)
    assert rows_of(g, "gap_id", "id", "ts", "next_ts") == [
        (0, "B", t(f"{D0} 22:30"), t(f"{D0} 23:30")),
        (1, "B", t(f"{D0} 23:30"), t(f"{D1} 01:30")),
        (2, "C", t(f"{D0} 22:00"), t(f"{D0} 23:00")),
        (3, "C", t(f"{D0} 23:00"), t(f"{D1} 00:00")),
    ]
    slices = rows_of(gaps.split_gaps_by_day(g), "gap_id", "start_ts", "end_ts")
    assert slices == [
        (0, t(f"{D0} 22:30"), t(f"{D0} 23:30")),
        (1, t(f"{D0} 23:30"), t(f"{D0} 23:00")),
        (1, t(f"{D1} 00:00"), t(f"{D1} 01:30")),
        (2, t(f"{D0} 22:00"), t(f"{D0} 23:00")),
        (3, t(f"{D0} 23:00"), t(f"{D0} 23:00")),
    ]
    prof = profile.standard_load_profile(fleet)
    fills = gaps.fill_gaps(g, prof, profile.participants(fleet))
    got = [(i, ts, round(v, 9)) for i, ts, v in rows_of(fills, "id", "ts", "val")]
    assert got == [("B", t(f"{D0} 23:00"), 7.0), ("B", t(f"{D1} 00:00"), 6.0),
                   ("B", t(f"{D1} 01:00"), 4.0)]
    bounds = gaps.gap_bounds(g)
    assert bounds.count() == 8
    twice = bounds.groupBy("id", "ts").count().where("count = 2")
    assert rows_of(twice, "id", "ts") == [("B", t(f"{D0} 23:30")), ("C", t(f"{D0} 23:00"))]


def test_timeseries_midpoints_and_gappiest(fleet):
    g = gaps.find_gaps(fleet)
    fills = gaps.fill_gaps(g, profile.standard_load_profile(fleet), profile.participants(fleet))
    ts = series.build_timeseries(fleet, fills, "2014-03-02 02:00:00")
    assert ts.count() == 20
    assert ts.where("is_synthetic").count() == 3
    mids = rows_of(series.linear_midpoints(ts), "id", "ts", "val")
    assert mids == [("B", t(f"{D1} 00:30"), 5.0), ("C", t(f"{D0} 22:30"), 1.5),
                    ("C", t(f"{D0} 23:30"), 2.5)]
    assert series.halfhourly_series(ts).count() == 23
    top = rows_of(series.gappiest_meters(ts), "id", "n_obs", "n_gaps")
    assert top == [("A", 8, 0), ("B", 6, 1), ("C", 2, 2)]
    ordered = [r.id for r in series.gappiest_meters(ts).collect()]
    assert ordered == ["C", "B", "A"]
    assert checks.check_series_gapless(ts).count() == 0
    assert checks.check_no_duplicates(fleet, fills).count() == 0
    assert checks.check_not_null(fleet).count() == 0


def test_year_pooling_and_leap_day(spark):
    r = readings(spark, [("M", "2012-02-29 10:00:00", 2.0), ("M", "2012-03-01 10:00:00", 4.0),
                         ("M", "2013-03-01 10:30:00", 8.0)])
    got = rows_of(profile.standard_load_profile(r), "ts", "val")
    assert got == [(t("2012-02-29 10:00"), 2.0), (t("2012-03-01 10:00"), 6.0),
                   (t("2013-03-01 10:00"), 6.0)]


def test_profile_hole(spark):
    r = readings(spark, [("M", "2013-01-01 10:00:00", 1.0), ("M", "2013-01-01 13:00:00", 1.0)])
    prof = profile.standard_load_profile(r)
    g = gaps.find_gaps(r)
    assert gaps.fill_gaps(g, prof, profile.participants(r)).count() == 0
    assert rows_of(checks.check_profile_gapless(prof), "ts") == [(t("2013-01-01 10:00"),)]
    s = series.tag_provenance(r, False, "2014-01-01 00:00:00")
    assert rows_of(checks.check_series_gapless(s), "diff") == [(10800,)]


def test_late_reading_replaces_fill(spark):
    ddl = "id string, ts timestamp_ntz, val double, loaded_at timestamp_ntz, is_synthetic boolean"
    later = spark.createDataFrame([("M", t("2013-01-01 10:00"), 7.0, t("2014-01-01 00:00"), True),
                                   ("M", t("2013-01-01 10:00"), 5.0, t("2014-02-01 00:00"), False)],
                                  ddl)
    tie = spark.createDataFrame([("M", t("2013-01-01 10:00"), 7.0, t("2014-01-01 00:00"), True),
                                 ("M", t("2013-01-01 10:00"), 5.0, t("2014-01-01 00:00"), False)],
                                ddl)
    for df in (later, tie):
        got = rows_of(series.compact_timeseries(df), "val", "is_synthetic")
        assert got == [(5.0, False)]
    sup = series.superseded_fills(later.withColumn("val", F.col("val").cast("float")))
    assert rows_of(sup, "fill_val", "real_val") == [(7.0, 5.0)]


def test_collision_is_reported(spark, fleet):
    fill = spark.createDataFrame([("A", t(f"{D0} 22:00"))], "id string, ts timestamp_ntz")
    assert rows_of(checks.check_no_duplicates(fleet, fill)) == [("A", t(f"{D0} 22:00"))]


def test_nulls_are_reported(spark):
    r = spark.createDataFrame([(None, t("2013-01-01 10:00"), 1.0), ("M", None, 1.0),
                               ("M", t("2013-01-01 10:00"), None)], "id string, ts timestamp_ntz, val float")
    assert checks.check_not_null(r).count() == 3


def test_zero_mean_gives_null_factors_and_no_fills(spark, fleet):
    zero = fleet.withColumn("val", F.lit(0.0).cast("float"))
    parts = profile.participants(zero)
    assert parts.where("scaling_factor is not null").count() == 0
    fills = gaps.fill_gaps(gaps.find_gaps(zero), profile.standard_load_profile(zero), parts)
    assert fills.count() == 0


def test_empty_input(spark):
    r = spark.createDataFrame([], "id string, ts timestamp_ntz, val float")
    g = gaps.find_gaps(r)
    assert g.columns == ["id", "gap_id", "ts", "next_ts", "val", "next_val"]
    assert g.count() == 0
    assert profile.standard_load_profile(r).count() == 0
    assert profile.participants(r).count() == 0
    assert gaps.fill_gaps(g, profile.standard_load_profile(r), profile.participants(r)).count() == 0


def test_with_next_repeats_point_at_next_copy(spark):
    r = readings(spark, [("M", "2013-01-01 10:00:00", 1.0), ("M", "2013-01-01 10:00:00", 1.0),
                         ("M", "2013-01-02 09:00:00", 2.0)])
    got = rows_of(with_next(r), "ts", "val", "next_ts", "next_val")
    assert got == [(t("2013-01-01 10:00"), 1.0, t("2013-01-01 10:00"), 1.0),
                   (t("2013-01-01 10:00"), 1.0, t("2013-01-02 09:00"), 2.0),
                   (t("2013-01-02 09:00"), 2.0, None, None)]


def test_gaps_of_a_meter_with_a_crowded_day(spark):
    """Thousands of readings of one meter-day give the gaps of a plain window."""
    rng = random.Random(12)
    start = t("2013-01-01 00:00")
    rows = [("HOT", start + dt.timedelta(seconds=rng.choice([0, 9 * 3600]) + rng.randrange(
        8 * 3600)), rng.random()) for _ in range(5000)]
    rows += [(f"M{i}", start + dt.timedelta(minutes=rng.randrange(4000)), rng.random())
             for i in range(5) for _ in range(60)]
    r = readings(spark, rows + rows[:50])
    w = Window.partitionBy("id").orderBy("ts", "val")
    plain = (r.withColumn("next_ts", F.lead("ts").over(w)).withColumn("next_val", F.lead("val").over(w))
             .where("next_ts - ts > INTERVAL 30 MINUTES"))
    got = gaps.find_gaps(r)
    assert rows_of(got, "id", "ts", "next_ts", "val", "next_val") == \
        rows_of(plain, "id", "ts", "next_ts", "val", "next_val")
    numbers = [(x.id, x.ts) for x in sorted(got.collect(), key=lambda x: x.gap_id)]
    assert numbers == sorted(numbers)


def test_midpoints_are_exact_in_double(spark):
    steps = readings(spark, [("M", "2013-01-01 00:00:00", 0.1), ("M", "2013-01-01 01:00:00", 0.7)])
    found = series.halfhourly_of(with_next(steps.withColumn("val", F.col("val").cast("double"))))
    middle = [x.val for x in found.collect() if x.ts == t("2013-01-01 00:30")]
    float32 = [float(np.float32(v)) for v in (0.1, 0.7)]
    assert abs(middle[0] - sum(float32) / 2) < 1e-12
