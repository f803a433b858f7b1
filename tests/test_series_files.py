"""The series table in files by day and meter."""

import os
import random

import pytest

from helpers import SERIES_DDL, rows_of, t
from wattline.operators.series import compact_timeseries
from wattline.plans.series_files import SeriesFiles
from wattline.sources.store import TableStore


def run(days, meters, load, seed=1):
    rng = random.Random(seed)
    rows = [(f"M{m:03}", t(f"2013-01-{d:02} {h:02}:00"), float(rng.randrange(9)), t(load),
             rng.random() < 0.5) for d in days for m in meters for h in range(0, 24, 6)]
    return rows + rows[:5]


@pytest.fixture()
def files(spark, scratch):
    return SeriesFiles(TableStore(spark, os.path.join(scratch, "a store")), rows_per_file=40)


def test_compaction_rewrites_only_changed_days(spark, files):
    first = run(range(1, 5), range(50), "2013-02-01 00:00")
    late = run([3], [7, 8, 99], "2013-02-02 00:00", seed=2)
    files.append(spark.createDataFrame(first, SERIES_DDL))
    files.compact()
    before = {r.path: r.day.day for r in files.manifest().collect()}
    changed = {p: os.stat(os.path.join(files.folder, p)).st_mtime_ns for p in before}

    files.append(spark.createDataFrame(late, SERIES_DDL))
    files.compact()
    after = {r.path: r.day.day for r in files.manifest().collect()}
    assert {d for p, d in after.items() if p not in before} == {3}
    assert {p for p in before if p not in after} == {p for p, d in before.items() if d == 3}
    assert changed == {p: os.stat(os.path.join(files.folder, p)).st_mtime_ns for p in before}
    everything = compact_timeseries(spark.createDataFrame(first + late, SERIES_DDL))
    assert rows_of(files.read()) == rows_of(everything)

    files.compact()
    assert {r.path for r in files.manifest().collect()} == set(after)


def test_lookup_of_one_meter_skips_most_files(spark, files):
    rows = run(range(1, 5), range(100), "2013-02-01 00:00")
    files.append(spark.createDataFrame(rows, SERIES_DDL))
    found = files.read_meter("M042")
    assert rows_of(found) == sorted(r for r in rows if r[0] == "M042")
    assert len(found.inputFiles()) * 5 <= files.manifest().count()
    assert files.read_meter("nobody").collect() == []


def test_storage_comes_from_the_manifest(spark, files):
    files.append(spark.createDataFrame(run([1, 2], range(30), "2013-02-01 00:00"), SERIES_DDL))
    files.compact()
    files.append(spark.createDataFrame(run([2], [1], "2013-02-02 00:00"), SERIES_DDL))
    sizes = {}
    for r in files.manifest().collect():
        size = os.path.getsize(os.path.join(files.folder, r.path))
        sizes[r.day.day] = sizes.get(r.day.day, 0) + size
    got = {r.day.day: r for r in files.storage().collect()}
    assert {d: r.bytes for d, r in got.items()} == sizes
    assert [(got[d].rows, got[d].appended_to) for d in (1, 2)] == [(120, False), (128, True)]


def test_stopped_write_odd_rows_and_empty_table(spark, files):
    assert files.read().collect() == [] and files.read_meter("M001").collect() == []
    files.compact()
    files.append(spark.createDataFrame([], SERIES_DDL))
    load = t("2013-02-01 00:00")
    odd = [(None, t("2013-01-01 00:00"), 1.0, load, False), ("a b/c", None, 2.0, load, True)]
    files.append(spark.createDataFrame(odd, SERIES_DDL))
    files._write(spark.createDataFrame(odd, SERIES_DDL), compacted=False)
    assert files.read().count() == 2
    files.compact()
    assert sorted(files.read().collect(), key=str) == sorted(
        spark.createDataFrame(odd, SERIES_DDL).collect(), key=str)
    assert files.read_meter("a b/c").count() == 1
