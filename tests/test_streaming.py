"""Streams fed with arriving files, stopped and restarted, equal the batch results."""

import os

from helpers import readings, rows_of
from wattline.operators import gaps, series
from wattline.operators.reports import daily_totals
from wattline.sources.halfhourly import clean_readings
from wattline.sources.store import TableStore
from wattline.streaming import jobs as sj


def land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


READINGS = [("A", "2013-01-01 00:00:00", 1.0), ("A", "2013-01-01 03:00:00", 2.0),
            ("A", "2013-01-02 10:00:00", 2.0), ("B", "2013-01-01 00:00:00", 1.0),
            ("B", "2013-01-01 00:00:00", 1.0), ("B", "2013-01-01 05:00:00", 4.0),
            ("E", "2013-01-01 00:00:00", 1.0), ("E", "2013-01-01 01:00:00", 1.0)]
LATE = [("A", "2013-01-01 01:30:00", 5.0), ("A", "2013-01-01 02:00:00", 6.0),
        ("A", "2013-01-01 00:30:00", 5.0), ("A", "2013-01-01 01:00:00", 5.0),
        ("A", "2013-01-01 02:30:00", 5.0),
        ("B", "2013-01-01 02:00:00", 3.0), ("C", "2013-01-03 00:00:00", 1.0),
        ("E", "2013-01-01 00:30:00", 1.0)]


def test_gap_stream_retracts_closed_gaps(spark, scratch):
    landing, cp = os.path.join(scratch, "landing"), os.path.join(scratch, "cp")
    store = TableStore(spark, os.path.join(scratch, "store"))
    first, late = readings(spark, READINGS), readings(spark, LATE)
    land(first, landing, "f1")
    sj.run_available(sj.gap_detection_stream(spark, f"{landing}/*", store, cp))
    assert rows_of(sj.read_gaps(spark, store)) == rows_of(gaps.gap_pairs(first))
    land(late, landing, "f2")
    sj.run_available(sj.gap_detection_stream(spark, f"{landing}/*", store, cp))
    # Restarting with nothing new changes nothing.
    sj.run_available(sj.gap_detection_stream(spark, f"{landing}/*", store, cp))
    assert rows_of(sj.read_gaps(spark, store)) == \
        rows_of(gaps.gap_pairs(first.unionByName(late)))


def test_first_batch_of_a_stream_is_read_once(spark, scratch):
    """An empty table has no days to look up. Rows without a time change nothing."""
    landing, cp = os.path.join(scratch, "landing"), os.path.join(scratch, "cp")
    store = TableStore(spark, os.path.join(scratch, "store"))
    first, late = readings(spark, READINGS), readings(spark, LATE)
    land(readings(spark, [("A", None, 1.0)]), landing, "f0")
    sj.run_available(sj.gap_detection_stream(spark, f"{landing}/*", store, cp))
    assert rows_of(sj.read_gaps(spark, store)) == []
    land(first, landing, "f1")
    query = sj.gap_detection_stream(spark, f"{landing}/*", store, cp)
    sj.run_available(query)
    assert sum(p["numInputRows"] for p in query.recentProgress) == len(READINGS)
    for name, rows in (("f2", late), ("f3", readings(spark, [(None, None, 1.0)]))):
        land(rows, landing, name)
        sj.run_available(sj.gap_detection_stream(spark, f"{landing}/*", store, cp))
        assert rows_of(sj.read_gaps(spark, store)) == \
            rows_of(gaps.gap_pairs(first.unionByName(late)))


def test_daily_stream_updates_late_days(spark, scratch):
    landing, cp = os.path.join(scratch, "landing"), os.path.join(scratch, "cp")
    store = TableStore(spark, os.path.join(scratch, "store"))
    first, late = readings(spark, READINGS), readings(spark, LATE)
    land(first, landing, "f1")
    sj.run_available(sj.daily_energy_stream(spark, f"{landing}/*", store, cp))
    land(late, landing, "f2")
    sj.run_available(sj.daily_energy_stream(spark, f"{landing}/*", store, cp))
    sj.run_available(sj.daily_energy_stream(spark, f"{landing}/*", store, cp))
    got = sj.read_daily(spark, store)
    want = daily_totals(first.unionByName(late)).select(*got.columns)
    assert rows_of(got) == rows_of(want)


def test_upsert_stream_equals_compaction(spark, scratch):
    landing, cp = os.path.join(scratch, "landing"), os.path.join(scratch, "cp")
    store = TableStore(spark, os.path.join(scratch, "store"))
    r = readings(spark, READINGS + LATE)
    run1 = series.tag_provenance(r, True, "2014-01-01 00:00:00")
    run2 = series.tag_provenance(readings(spark, LATE), False, "2014-02-01 00:00:00")
    land(run2.withColumn("val", run2.val.cast("float")), landing, "f1")
    land(run1.withColumn("val", run1.val.cast("float")), landing, "f2")
    sj.run_available(sj.upsert_series_stream(spark, f"{landing}/*", store, cp))
    sj.run_available(sj.upsert_series_stream(spark, f"{landing}/*", store, cp))
    assert rows_of(sj.read_series(spark, store)) == \
        rows_of(series.compact_timeseries(run1.unionByName(run2)))


def test_ingest_stream_equals_batch(spark, scratch):
    # Made-up raw lines; block_1 holds a malformed value and must be rejected whole.
    lines = spark.createDataFrame(
        [("block_0.csv", 2, "M1", "2013-06-03 13:30:00.0000000", "0.1"),
         ("block_0.csv", 3, "M1", "2013-06-03 14:00:00", "Null"),
         ("block_1.csv", 2, "M2", "2013-06-03 13:30:00", "0,096"),
         ("block_1.csv", 3, "M2", "2013-06-03 14:00:00", "0.2"),
         ("block_2.csv", 2, "M3", "2013-06-03 14:30:00", " 0.3 ")],
        "source_file string, line_no long, lclid string, tstp string, energy string")
    landing, cp = os.path.join(scratch, "landing"), os.path.join(scratch, "cp")
    out = os.path.join(scratch, "out")
    for f in ("block_2.csv", "block_0.csv"):
        land(lines.where(lines.source_file == f), landing, f)
    sj.run_available(sj.ingest_stream(spark, f"{landing}/*", out, cp))
    land(lines.where(lines.source_file == "block_1.csv"), landing, "block_1.csv")
    sj.run_available(sj.ingest_stream(spark, f"{landing}/*", out, cp))
    assert rows_of(sj.ingested_readings(spark, out)) == rows_of(clean_readings(lines))


def test_crash_between_two_versions_loses_nothing(spark, scratch):
    """A half-written version of a later batch is ignored, and written anew by the replay."""
    store = TableStore(spark, os.path.join(scratch, "store"))
    r, late = readings(spark, READINGS), readings(spark, LATE)
    rows = [series.tag_provenance(x, False, "2014-01-01 00:00:00") for x in (r, late)]
    for kind, start, first, second, read, want in (
            ("gaps", sj.gap_detection_stream, r, late, sj.read_gaps,
             gaps.gap_pairs(r.unionByName(late))),
            ("series", sj.upsert_series_stream, rows[0], rows[1], sj.read_series,
             series.compact_timeseries(rows[0].unionByName(rows[1])))):
        landing, cp = os.path.join(scratch, kind), os.path.join(scratch, f"cp-{kind}")
        land(first.withColumn("val", first.val.cast("float")), landing, "f1")
        sj.run_available(start(spark, f"{landing}/*", store, cp))
        before = rows_of(read(spark, store))
        folder = {"gaps": "slots", "series": "timeseries"}[kind]
        half = os.path.join(store.root, "stream", folder, "batch=1", "_day=2013-01-01")
        os.makedirs(half)
        with open(os.path.join(half, "part-0.parquet"), "wb") as f:
            f.write(b"made up: the start of a file that a crash cut off")
        assert rows_of(read(spark, store)) == before
        land(second.withColumn("val", second.val.cast("float")), landing, "f2")
        sj.run_available(start(spark, f"{landing}/*", store, cp))
        assert rows_of(read(spark, store)) == rows_of(want)
