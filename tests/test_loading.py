"""Ingest, the store and the normalized layout: round trips, refusals and reruns."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import readings, rows_of, t
from wattline.operators import checks, devices
from wattline.plans import loading, model_build
from wattline.sources import halfhourly
from wattline.sources.store import SchemaMismatch, TableStore, create_tables

HEADER = "LCLid,tstp,energy(kWh/hh)\n"


def write_csv(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(HEADER + "".join(line + "\n" for line in lines))


def test_csv_ingest_rules(spark, scratch):
    src = os.path.join(scratch, "csv")
    write_csv(src, "block_0.csv", ["M1,2013-06-03 13:30:00,0.096",
                                   "M1,2013-06-03 14:00:00.0000000, 0.129 ",
                                   "M1,2013-06-03 14:30:00,Null",
                                   "M1,2013-06-03 15:13:00,0.1"])
    write_csv(src, "block_1.csv", ["M1,2013-06-03 15:30:27,0.1",
                                   "M2,2012-12-31 23:30:00,0",
                                   "M2,2010-01-01 00:00:00,0.5"])
    # A made-up file with a malformed value: it must be rejected whole.
    write_csv(src, "block_2.csv", ["M1,2013-06-03 13:30:00,oops", "M3,2013-06-03 13:30:00,1"])
    lines = halfhourly.read_halfhourly_lines(spark, os.path.join(src, "block_*.csv"))
    out = loading.ingest_halfhourly(lines, os.path.join(scratch, "out"))
    got = [(i, ts, round(v, 3), y) for i, ts, v, y in rows_of(out, "id", "ts", "val", "year")]
    assert got == [("M1", t("2013-06-03 13:30"), 0.096, 2013),
                   ("M1", t("2013-06-03 14:00"), 0.129, 2013),
                   ("M1", t("2013-06-03 15:30:27"), 0.1, 2013),
                   ("M2", t("2012-12-31 23:30"), 0.0, 2012)]
    years = [d for d in os.listdir(os.path.join(scratch, "out", "readings"))
             if d.startswith("year=")]
    assert sorted(years) == ["year=2012", "year=2013"]
    rejected = spark.read.parquet(os.path.join(scratch, "out", "rejected_files"))
    assert rows_of(rejected, "source_file", "energy") == [("block_2.csv", "oops")]


def test_bad_csv_lines_carry_their_line_numbers(spark, scratch):
    """Made-up files; one has a line break and doubled quotes inside a field."""
    src = os.path.join(scratch, "csv")
    write_csv(src, "a.csv", ["M1,2013-06-03 13:30:00,1", 'M1,"x\ny",oops', "M1,t, - ",
                             'M1,t,"0,096"', "M1,t,Null", "M1,t,", 'M1,t,"say ""hi"""'])
    write_csv(src, "b.csv", ["M1,2013-06-03 13:30:00,1"])
    write_csv(src, "c d.csv", ["M1,t,null"])
    found = halfhourly.find_bad_csv_lines(spark, src)
    assert rows_of(found) == [("a.csv", 3, "oops"), ("a.csv", 4, " - "), ("a.csv", 5, "0,096"),
                              ("a.csv", 8, 'say "hi"'), ("c d.csv", 2, "null")]


def test_rerunning_a_year_replaces_only_that_year(spark, scratch):
    path = os.path.join(scratch, "yearly")
    r = readings(spark, [("M", "2012-01-01 00:00:00", 1.0), ("M", "2013-01-01 00:00:00", 2.0)])
    loading.write_yearly_parquet(r.withColumn("year", F.year("ts")), path)
    again = readings(spark, [("M", "2013-05-05 00:00:00", 3.0)]).withColumn("year", F.year("ts"))
    loading.write_yearly_parquet(again, path)
    got = rows_of(spark.read.parquet(path), "val", "year")
    assert got == [(1.0, 2012), (3.0, 2013)]
    assert rows_of(loading.read_yearly_parquet(spark, path, [2012]), "val") == [(1.0,)]


def test_daily_csv_round_trip(spark, scratch):
    src = os.path.join(scratch, "daily.csv")
    with open(src, "w") as f:
        f.write("LCLid,day,energy_median,energy_mean,energy_max,energy_count,energy_std,"
                "energy_sum,energy_min\nM1,2013-06-03,0.5,0.5,0.5,1,,0.5,0.5\n")
    daily = halfhourly.read_daily_csv(spark, src)
    out = loading.ingest_daily(daily, os.path.join(scratch, "daily_out")).first()
    assert out.energy_count == 1.0 and out.energy_std is None and out.lclid == "M1"


def test_store_refuses_wrong_types_and_reloads_cleanly(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    create_tables(store)
    bad = spark.createDataFrame([("M", t("2013-01-01 00:00"), 1.0)],
                                "id string, ts timestamp_ntz, val double")
    with pytest.raises(SchemaMismatch):
        loading.load_store_readings(bad, store)
    assert store.read("raw", "readings").count() == 0
    r = readings(spark, [("M", "2013-01-01 00:00:00", 1.0), ("M", "2013-01-01 00:00:00", 1.0)])
    loading.load_store_readings(r, store)
    assert loading.load_store_readings(r, store).count() == 2


def test_normalized_layout_rerun_and_quarantine(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    long_name = "X" * 256
    r = readings(spark, [("MAC000002", "2013-01-01 00:00:00", 1.0),
                         ("MAC000002", "2013-01-01 00:00:00", 1.0),
                         ("MAC000002", "2013-01-01 00:30:00", 1.0),
                         ("MAC000002", "2013-01-01 00:30:00", 2.0),
                         (long_name, "2013-01-01 00:00:00", 1.0)])
    first = rows_of(loading.load_normalized_layout(r, store))
    assert first == [("391b0283-7ff8-1901-501b-c4e8a3047f2e", t("2013-01-01 00:00"), 1.0)]
    again = rows_of(loading.load_normalized_layout(r, store))
    assert again == first
    assert rows_of(store.read("core", "devices")) == [
        ("391b0283-7ff8-1901-501b-c4e8a3047f2e", "MAC000002")]
    rules = sorted(r.rule for r in store.read("core", "quarantine").select("rule").distinct()
                   .collect())
    assert rules == ["key_conflict", "name_length"]


def test_changed_values_are_quarantined_once(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    for value in (1.0, 2.0, 2.0):
        r = readings(spark, [("MAC000002", "2013-01-01 00:00:00", value)])
        assert [x.val for x in loading.load_normalized_layout(r, store).collect()] == [1.0]
    assert rows_of(store.read("core", "quarantine")) == [
        ("key_conflict", "MAC000002", t("2013-01-01 00:00"), 2.0)]


def raw_lines(spark, rows):
    """Made-up lines of one or more files."""
    return spark.createDataFrame(
        [(f, k + 2, "M1", ts, e) for k, (f, ts, e) in enumerate(rows)],
        "source_file string, line_no long, lclid string, tstp string, energy string")


def test_rerun_empties_a_year_without_rows(spark, scratch):
    out = os.path.join(scratch, "out")
    first = [("a.csv", "2012-03-01 00:00:00", "1"), ("a.csv", "2013-03-01 00:00:00", "2")]
    assert loading.ingest_halfhourly(raw_lines(spark, first), out).count() == 2
    again = loading.ingest_halfhourly(raw_lines(spark, first[1:]), out)
    assert rows_of(again, "val", "year") == [(2.0, 2013)]
    only = loading.ingest_halfhourly(raw_lines(spark, first[:1]), out, years=[2012])
    assert rows_of(only, "val", "year") == [(1.0, 2012), (2.0, 2013)]


def test_a_run_with_only_rejected_files_gives_no_rows(spark, scratch):
    out = os.path.join(scratch, "out")
    bad = raw_lines(spark, [("a.csv", "2012-03-01 00:00:00", "oops"),
                            ("a.csv", "2012-03-01 00:30:00", "1")])
    assert loading.ingest_halfhourly(bad, out).collect() == []
    assert rows_of(spark.read.parquet(f"{out}/rejected_files")) == [("a.csv", 2, "oops")]


def test_insert_new_devices_keeps_existing_rows(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.replace("core", "devices",
                  spark.createDataFrame([("keep-me", "MAC000002")], "id string, name string"))
    r = readings(spark, [("MAC000002", "2013-01-01 00:00:00", 1.0),
                         ("MAC000002 ", "2013-01-01 00:00:00", 1.0)])
    once = rows_of(loading.insert_new_devices(r, store))
    twice = rows_of(loading.insert_new_devices(r, store))
    assert once == twice
    assert ("keep-me", "MAC000002") in once and len(once) == 3


def test_constraints_catch_planted_defects(spark):
    # Made-up dimension and facts, each row planted to break one rule.
    devs = spark.createDataFrame([("d1", "a"), ("d1", "b"), ("d2", "n" * 256)],
                                 "id string, name string")
    facts = spark.createDataFrame([("d1", t("2013-01-01 00:00"), 1.0),
                                   ("d1", t("2013-01-01 00:00"), 1.0),
                                   ("d9", t("2013-01-01 00:00"), 1.0),
                                   ("d2", t("2013-01-01 00:30"), None)],
                                  "device_id string, ts timestamp_ntz, val float")
    rules = {r.rule for r in checks.check_constraints(devs, facts).collect()}
    assert rules == {"device_pk", "name_length", "measurement_pk", "measurement_fk",
                     "measurement_null"}


def test_uuid_rule():
    assert devices.uuid_of_name("MAC000002") == "391b0283-7ff8-1901-501b-c4e8a3047f2e"


def test_resume_after_a_stop_equals_one_run(spark, scratch):
    r = readings(spark, [("A", "2013-01-01 00:00:00", 1.0), ("A", "2013-01-01 03:00:00", 3.0),
                         ("B", "2013-01-01 01:00:00", 2.0), ("B", "2013-01-01 01:30:00", 2.0)])
    clean = TableStore(spark, os.path.join(scratch, "clean"))
    model_build.build_gap_filled_series(r, clean, "2014-01-02 00:00:00")
    one_run = rows_of(model_build.compact_series_table(clean), "id", "ts", "val", "is_synthetic")
    stopped = TableStore(spark, os.path.join(scratch, "stopped"))
    from wattline.operators.series import tag_provenance
    stopped.append("main", "timeseries", tag_provenance(r.limit(2), False, "2014-01-01 00:00:00"))
    resumed = model_build.rebuild_and_compact(r, stopped, "2014-01-02 00:00:00")
    assert rows_of(resumed, "id", "ts", "val", "is_synthetic") == one_run
    assert {x.loaded_at for x in resumed.collect()} == {t("2014-01-02 00:00")}
