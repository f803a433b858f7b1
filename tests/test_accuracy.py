"""Profile deviation per meter-day and the held-out test of profile fills."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import assert_frames_match, duck, readings
from wattline.operators import accuracy
from wattline.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_deviation_matches_reference_sql(spark, tables):
    assert_frames_match(jobs.profile_deviation_by_day(spark, tables),
                        duck(tables).execute(accuracy.PROFILE_DEVIATION_BY_DAY_SQL).df(),
                        rtol=1e-6)


def test_deviation_of_a_meter_that_follows_the_profile(spark):
    # Two meters with the same shape, one twice the other: both follow the scaled
    # profile exactly, so actual equals expected and the error is zero.
    rows = []
    for hour, v in [(0, 1.0), (1, 3.0), (2, 2.0)]:
        rows.append(("a", f"2013-05-01 {hour:02d}:00:00", v))
        rows.append(("b", f"2013-05-01 {hour:02d}:00:00", 2 * v))
    out = accuracy.profile_deviation_by_day(readings(spark, rows)).orderBy("id").collect()
    assert [r["id"] for r in out] == ["a", "b"]
    for r in out:
        assert r["n_readings"] == 3
        assert r["actual_kwh"] == pytest.approx(r["expected_kwh"], rel=1e-12)
        assert r["rmse_kwh"] == pytest.approx(0.0, abs=1e-6)


def brute_force_holdout(df: pd.DataFrame, folds: int) -> pd.DataFrame:
    """Refits the profile and factors without each fold and fills that fold row by row."""
    df = df[df["val"].notna()].copy()
    df["v"] = df["val"].astype(float)
    df["cal"] = df["ts"].dt.month * 10000 + df["ts"].dt.day * 100 + df["ts"].dt.hour
    whole_hour = df["ts"] == df["ts"].dt.floor("h")
    parts = []
    for k in range(folds):
        train = df[df["fold"] != k]
        test = df[(df["fold"] == k) & whole_hour].copy()
        if test.empty:
            continue
        cal_mean = train.groupby("cal")["v"].mean()
        meter_mean = train.groupby("id")["v"].mean()
        g = train["v"].mean() if len(train) else np.nan
        factor = meter_mean / g if g != 0 else meter_mean * np.nan
        test["p"] = test["cal"].map(cal_mean)
        test["f"] = test["id"].map(factor)
        test["pred"] = test["p"] * test["f"]
        parts.append(test)
    t = pd.concat(parts)
    t["filled"] = t["pred"].notna()
    out = []
    for meter, grp in t.groupby("id"):
        ok = grp[grp["filled"]]
        n = len(ok)
        actual = ok["v"].sum() if n else np.nan
        filled = ok["pred"].sum() if n else np.nan
        out.append({
            "id": meter, "n_held_out": len(grp), "n_filled": n,
            "actual_kwh": actual, "filled_kwh": filled,
            "bias_kwh": (filled - actual) / n if n else np.nan,
            "rmse_kwh": np.sqrt(((ok["v"] - ok["pred"]) ** 2).mean()) if n else np.nan,
            "relative_error": (filled - actual) / actual if n and actual != 0 else np.nan,
        })
    return pd.DataFrame(out)


def with_folds(spark, df, folds):
    pdf = df.withColumn("fold", accuracy.holdout_fold("id", "ts", folds)).toPandas()
    pdf["ts"] = pd.to_datetime(pdf["ts"])
    return pdf


@pytest.mark.parametrize("folds", [2, 5])
def test_holdout_matches_brute_force_on_tables(spark, tables, folds):
    r = spark.read.parquet(f"{tables}/meter_readings.parquet")
    expected = brute_force_holdout(with_folds(spark, r, folds), folds)
    assert_frames_match(accuracy.fill_error_holdout(r, folds), expected, rtol=1e-6)


def test_holdout_matches_brute_force_on_odd_rows(spark):
    rows = [
        # a meter with repeated keys, a missing value and readings off the whole hour
        ("a", "2013-01-01 00:00:00", 1.0), ("a", "2013-01-01 00:00:00", 1.0),
        ("a", "2013-01-01 00:30:00", 2.0), ("a", "2013-01-01 01:00:00", None),
        ("a", "2013-01-01 01:00:00", 4.0), ("a", "2013-01-01 01:17:05", 0.5),
        ("a", "2014-01-01 00:00:00", 3.0), ("a", "2014-01-01 01:00:00", -1.0),
        # a meter that is zero everywhere
        ("z", "2013-01-01 00:00:00", 0.0), ("z", "2014-01-01 01:00:00", 0.0),
        # a meter with a single reading: without its fold it has no mean
        ("s", "2013-01-01 00:00:00", 5.0),
        # a meter with values only off the whole hour: nothing to hold out
        ("o", "2013-01-01 00:30:00", 2.5),
    ]
    rows += [("b", f"2013-01-{d:02d} {h:02d}:00:00", float(d + h)) for d in range(1, 6)
             for h in range(3)]
    df = readings(spark, rows)
    for folds in (2, 3):
        expected = brute_force_holdout(with_folds(spark, df, folds), folds)
        got = accuracy.fill_error_holdout(df, folds)
        assert "o" not in {r["id"] for r in got.select("id").collect()}
        assert_frames_match(got, expected, rtol=1e-6)


def test_holdout_hides_every_whole_hour_reading_once(spark, sf0001):
    r = spark.read.parquet(f"{sf0001}/meter_readings.parquet")
    out = accuracy.fill_error_holdout(r, 4)
    total = out.agg(F.sum("n_held_out")).first()[0]
    whole = r.where(F.col("val").isNotNull()
                    & (F.date_trunc("hour", "ts") == F.col("ts"))).count()
    assert total == whole


def test_holdout_needs_two_folds(spark):
    with pytest.raises(ValueError):
        accuracy.fill_error_holdout(readings(spark, [("a", "2013-01-01 00:00:00", 1.0)]), 1)


@pytest.mark.parametrize("seed", [1, 2])
def test_holdout_with_a_hot_meter_matches_brute_force(spark, seed):
    from test_properties import random_readings
    r = random_readings(spark, seed)
    expected = brute_force_holdout(with_folds(spark, r, 3), 3)
    assert_frames_match(accuracy.fill_error_holdout(r, 3), expected, rtol=1e-6)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = accuracy.fill_error_holdout(r.repartition(5), 3)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_frames_match(again, expected, rtol=1e-6)


@pytest.mark.parametrize("seed", [1, 2])
def test_deviation_with_a_hot_meter_matches_brute_force(spark, seed):
    from test_properties import random_readings
    pdf = random_readings(spark, seed).toPandas()
    pdf = pdf[pdf["val"].notna()].copy()
    pdf["ts"] = pd.to_datetime(pdf["ts"])
    pdf["v"] = pdf["val"].astype(float)
    pdf["cal"] = pdf["ts"].dt.month * 10000 + pdf["ts"].dt.day * 100 + pdf["ts"].dt.hour
    pdf["p"] = pdf["cal"].map(pdf.groupby("cal")["v"].mean())
    g = pdf["v"].mean()
    pdf["e"] = pdf["p"] * pdf["id"].map(pdf.groupby("id")["v"].mean() / g)
    pdf["date"] = pdf["ts"].dt.date
    rows = []
    for (meter, day), grp in pdf.groupby(["id", "date"]):
        actual, exp = grp["v"].sum(), grp["e"].sum()
        rows.append({"id": meter, "date": day, "n_readings": len(grp), "actual_kwh": actual,
                     "expected_kwh": exp, "deviation_kwh": actual - exp,
                     "relative_deviation": (actual - exp) / exp if exp != 0 else np.nan,
                     "rmse_kwh": np.sqrt(((grp["v"] - grp["e"]) ** 2).mean())})
    expected = pd.DataFrame(rows)
    expected["date"] = expected["date"].astype(str)
    got = accuracy.profile_deviation_by_day(random_readings(spark, seed)) \
        .withColumn("date", F.col("date").cast("string"))
    assert_frames_match(got, expected, rtol=1e-6)
