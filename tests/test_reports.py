"""Report operators on hand-made inputs."""

import math

import pytest

from helpers import rows_of, t
from wattline.operators import reports


def test_storage_report_sizes_and_ratio(spark):
    parts = spark.createDataFrame(
        [("db", "meter_t", "p1", True, "MergeTree", 10, 2048, 1024, 4096, t("2014-01-01 00:00")),
         ("db", "meter_t", "p0", False, "MergeTree", 99, 1, 1, 1, t("2015-01-01 00:00")),
         ("db", "other", "p2", True, "MergeTree", 5, 310, 310, 310, t("2014-01-01 00:00")),
         ("db2", "timeseries_empty", "p3", True, "Replacing", 0, 310, 0, 0,
          t("2014-01-02 00:00"))],
        "database string, table_name string, part_name string, active boolean, engine string, "
        "rows long, bytes_on_disk long, data_compressed_bytes long, "
        "data_uncompressed_bytes long, modification_time timestamp_ntz")
    got = {r.table_name: r for r in reports.storage_report(parts).collect()}
    assert set(got) == {"meter_t", "timeseries_empty"}
    m = got["meter_t"]
    assert (m.rows, m.compression_ratio, m.compression_percentage) == (10, 0.25, 75.0)
    assert (m.disk_size, m.compressed_size, m.uncompressed_size) == \
        ("2.00 KiB", "1.00 KiB", "4.00 KiB")
    e = got["timeseries_empty"]
    assert e.compression_ratio is None and e.disk_size == "310.00 B"


def test_kde_example(spark):
    s = spark.createDataFrame([("s", -1.0), ("s", 1.0), ("one", 5.0), ("flat", 2.0),
                               ("flat", 2.0)], "series string, value double")
    got = reports.grouped_kde(s, [0.0]).collect()
    assert [r.series for r in got] == ["s"]
    h = math.sqrt(2) * 2 ** -0.2
    assert h == pytest.approx(1.2311, abs=1e-4)
    assert got[0].density == pytest.approx(0.2330, abs=1e-4)


def test_load_summary_example(spark):
    log = spark.createDataFrame([("read", 1.0, None, None, None),
                                 ("insert", 1.0, 10, 2013, 0), ("insert", 2.0, 20, 2013, 1)],
                                "function string, exec_time double, n_rows long, year int, "
                                "row_group int")
    got = {r.function: r for r in reports.load_summary(log).collect()}
    assert (got["read"].calls, got["read"].share_pct, got["read"].rows_per_s) == (1, 25.0, None)
    ins = got["insert"]
    assert (ins.calls, ins.total_s, ins.share_pct, ins.rows_per_s) == (2, 3.0, 75.0, 10.0)
    by_year = rows_of(reports.load_summary(log, by=("function", "year")), "function", "year")
    assert by_year == [("insert", 2013), ("read", None)] or \
        sorted(by_year, key=str) == sorted([("insert", 2013), ("read", None)], key=str)


def test_daily_statistics(spark):
    r = spark.createDataFrame([("M", t("2013-01-01 00:00"), 1.0), ("M", t("2013-01-01 00:30"), 2.0),
                               ("M", t("2013-01-01 01:00"), 4.0), ("M", t("2013-01-01 01:30"), 5.0),
                               ("M", t("2013-01-02 00:00"), 3.0)],
                              "id string, ts timestamp_ntz, val float")
    got = {r.day.day: r for r in reports.daily_energy(r).collect()}
    assert got[1].energy_median == 3.0 and got[1].energy_count == 4
    assert got[2].energy_std is None and got[2].energy_median == 3.0
