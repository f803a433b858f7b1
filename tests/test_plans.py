"""Physical plans: no Python in the hot path, filters reach the scan, no window over all
readings in one partition."""

import re

from helpers import readings, t
from wattline.operators import devices, gaps, profile, series
from wattline.plans import jobs, loading, model_build
from wattline.sources.store import MEASUREMENTS_SCHEMA, TableStore


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, sf0001):
    for job in (jobs.build_gap_filled_series, jobs.fill_gaps, jobs.serve_fleet_halfhourly,
                jobs.quality_suite, jobs.ingest_halfhourly_csv, jobs.load_normalized_layout):
        text = plan_text(job(spark, sf0001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_meter_filter_reaches_the_scan(spark, sf0001):
    s = jobs.stored_series(spark, sf0001)
    text = plan_text(series.serve_meter(s, "MAC000001"))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,MAC000001)]" in text


def test_windows_over_readings_are_partitioned(spark, sf0001):
    text = plan_text(jobs.with_next(spark, sf0001))
    for line in text.split("\n"):
        if "Window [lead(" in line:
            assert "_block" in line
    assert "SinglePartition" not in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.global_mean(spark, sf0001))
    assert "ReadSchema: struct<val:float>" in text


def test_accuracy_reports_read_twice_and_join_only_the_profile(spark, sf0001):
    for job in (jobs.profile_deviation_by_day, jobs.fill_error_holdout):
        text = plan_text(job(spark, sf0001))
        assert text.count("FileScan parquet") == 2, job.__name__
        assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_profile_reads_the_readings_once(spark, sf0001):
    assert plan_text(jobs.standard_load_profile(spark, sf0001)).count("FileScan parquet") == 1


def test_gap_detection_reads_the_readings_once_and_joins_nothing(spark, sf0001):
    text = plan_text(gaps.gap_pairs(jobs.readings(spark, sf0001)))
    assert text.count("FileScan parquet") == 1 and "Join" not in text


def test_gap_detection_shuffles_readings_once_by_ranges(spark, sf0001):
    text = plan_text(gaps.gap_pairs(jobs.readings(spark, sf0001)))
    assert text.count("Exchange") == 2 and text.count("Exchange rangepartitioning(id") == 1


def test_fit_by_month_never_shuffles_single_readings(spark, sf0001):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        text = plan_text(jobs.profile_fit_by_month(spark, sf0001))
    finally:
        spark.conf.set(limit, before)
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text


def test_series_rows_are_appended_without_a_sort(spark, scratch):
    times = ["2013-01-01 01:00", "2013-01-01 00:00", "2013-01-01 00:30"]
    r = readings(spark, [("A", ts, 1.0) for ts in times]).coalesce(1)
    built = model_build.build_gap_filled_series(r, TableStore(spark, f"{scratch}/a"), times[0])
    added = model_build.append_timeseries_run(TableStore(spark, f"{scratch}/b"), r, None, times[0])
    for rows in (built, added):
        assert [x.ts for x in rows.collect()] == [t(ts) for ts in times]


def test_storage_report_builds_from_the_clustered_table(spark, sf0001, monkeypatch):
    files, build = [], model_build.build_gap_filled_series

    def noted(r, *rest):
        files.extend(r.inputFiles())
        return build(r, *rest)

    monkeypatch.setattr(model_build, "build_gap_filled_series", noted)
    jobs.store_storage_report(spark, sf0001)
    assert files and all("/raw/readings/" in f for f in files)


def test_normalized_load_neither_joins_nor_shuffles_its_rows_again(spark):
    """Both values of a time go to the quarantine, and so does a new value for a stored key."""
    rows = [("A", "2013-01-01 00:00", 1.0), ("A", "2013-01-01 00:00", 2.0),
            ("A", "2013-01-01 00:30", 3.0), ("A", "2013-01-01 00:30", 3.0)]
    none = spark.createDataFrame([], MEASUREMENTS_SCHEMA)
    fresh, rejected = loading.split_for_normalized_load(readings(spark, rows), none)
    for part in (fresh, rejected):
        assert "Join" not in plan_text(part) and "Exchange" not in plan_text(part)
    assert [r.val for r in fresh.collect()] == [3.0]
    assert sorted(r.val for r in rejected.collect()) == [1.0, 2.0]
    later = readings(spark, [("A", "2013-01-01 00:30", 4.0), ("A", "2013-01-01 01:00", 5.0)])
    fresh, rejected = loading.split_for_normalized_load(later, fresh)
    assert [r.val for r in fresh.collect()] == [5.0]
    assert [r.val for r in rejected.collect()] == [4.0]


def test_normalized_load_shuffles_and_sorts_no_texts(spark, monkeypatch):
    """Stored measurements of meters outside the batch change nothing."""
    batch = readings(spark, [("A", "2013-01-01 00:00", 1.0), ("C", "2013-01-01 00:00", 2.0)])
    stored = devices.to_measurements(readings(spark, [("B", "2013-01-01 00:00", 3.0),
                                                      ("C", "2013-01-01 00:00", 2.0)]))
    dealt, deal = [], type(batch).repartitionByRange

    def noted(df, *keys):
        dealt.append(dict(df.dtypes))
        return deal(df, *keys)

    monkeypatch.setattr(type(batch), "repartitionByRange", noted)
    fresh, rejected = loading.split_for_normalized_load(batch, stored)
    by_time = [types for types in dealt if "ts" in types]
    assert by_time and all("string" not in types.values() for types in by_time)
    assert [r.device_id for r in fresh.collect()] == [devices.uuid_of_name("A")]
    assert rejected.isEmpty()


def test_accounts_of_the_layouts_shuffle_readings_by_ranges(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    loading.load_store_readings(jobs.readings(spark, sf0001), store)
    text = plan_text(loading.reconcile_layouts(store))
    assert "rangepartitioning(id" in text
    assert not re.search(r"hashpartitioning\(id#\d+, ts#", text)


def test_compaction_shuffles_rows_once_by_ranges(spark, sf0001):
    text = plan_text(series.compact_timeseries(jobs.stored_series(spark, sf0001)))
    assert text.count("Exchange") == 1 and "rangepartitioning(id" in text


def test_duplicate_check_sums_the_readings_in_one_pass(spark, sf0001):
    """The final step reads the gaps and, for the keys, the readings; sums are stored by then."""
    text = plan_text(jobs.check_no_duplicates(spark, sf0001))
    assert text.count("meter_readings.parquet") == 1


def test_sums_of_one_pass_give_the_same_factors_and_profile(spark):
    """Null meters, times and values, repeats and a leap day included."""
    r = readings(spark, [
        ("A", "2012-02-29 00:00", 1.0), ("A", "2013-01-01 00:00", 2.0),
        (None, "2013-01-01 00:30", 4.0), ("A", "2013-01-01 00:00", 2.0), ("B", None, 8.0),
        ("C", "2013-01-02 05:10", None), (None, None, None), ("B", "2012-01-01 00:00", -1.0)])
    for rows in (r, r.limit(0)):
        sums = profile.fleet_sums(rows)
        for job in (profile.participants, profile.standard_load_profile):
            got, want = job(rows, sums).collect(), job(rows).collect()
            assert sorted(map(str, got)) == sorted(map(str, want))


def test_model_build_sums_the_readings_in_one_pass(spark, scratch, monkeypatch):
    """Factors and profile are derived from stored sums, not from the readings again."""
    r = readings(spark, [("A", "2013-01-01 00:00", 1.0), ("A", "2013-01-01 03:00", 3.0)])
    r.write.parquet(f"{scratch}/readings")
    store, replace, plans = TableStore(spark, f"{scratch}/store"), TableStore.replace, {}

    def noted(self, database, table, df, *args, **kwargs):
        plans[table] = plan_text(df)
        return replace(self, database, table, df, *args, **kwargs)

    monkeypatch.setattr(TableStore, "replace", noted)
    model_build.build_gap_filled_series(spark.read.parquet(f"{scratch}/readings"), store)
    for table in ("participants", "standard_load_profile"):
        assert "FileScan parquet" not in plans[table]
    assert [x.scaling_factor for x in store.read("main", "participants").collect()] == [1.0]


def test_gap_detection_keeps_no_running_maximum_of_readings(spark, sf0001):
    """Sorted readings need only the ones beside them; repeats and null values included."""
    assert "max(" not in plan_text(gaps.gap_pairs(jobs.readings(spark, sf0001)))
    r = readings(spark, [("A", "2013-01-01 02:00", None), ("A", "2013-01-01 00:00", 2.0),
                         ("A", "2013-01-01 00:00", 1.0), ("A", "2013-01-01 02:00", 3.0),
                         ("A", "2013-01-01 02:00", 3.0), ("A", "2013-01-02 00:00", 4.0),
                         (None, "2013-01-03 00:00", 5.0), ("A", None, 6.0)])
    got = [(x.ts, x.next_ts, x.val, x.next_val) for x in gaps.gap_pairs(r).orderBy("ts").collect()]
    assert got == [(t("2013-01-01 00:00"), t("2013-01-01 02:00"), 2.0, None),
                   (t("2013-01-01 02:00"), t("2013-01-02 00:00"), 3.0, 4.0)]
