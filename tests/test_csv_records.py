"""Numbered CSV records, read in splits, against Python's own CSV reader."""

import csv
import os
import random

import pytest

from helpers import rows_of, t
from wattline.sources import halfhourly
from wattline.sources.csv_records import read_records, read_rows


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_records_of_split_files(spark, scratch, small_splits):
    """Random made-up fields; some records reach over several splits."""
    rng = random.Random(7)
    expected = []
    for name in ("a.csv", "b c+d.csv", "e.csv"):
        path = os.path.join(scratch, name)
        with open(path, "w", newline="") as f:
            out = csv.writer(f, lineterminator=rng.choice(["\n", "\r\n"]))
            out.writerow(["x", "y", "z"])
            for k in range(400):
                row = ["".join(rng.choices(["a", "é", ",", '"', "\n", "\r\n", " ", "b"],
                                           [9, 2, 1, 1, 1, .3, 1, 9], k=rng.randrange(1, 9)))
                       for _ in range(3)]
                row[2] = "long\n" * 400 if k == 200 else row[2]
                out.writerow(row)
                expected.append((name, k + 2, *row))
    rows = read_rows(spark, scratch, ["x", "y", "z"])
    assert read_records(spark, scratch).rdd.getNumPartitions() > 20
    assert rows_of(rows) == sorted(expected)


def test_short_lines_empty_lines_and_empty_files(spark, scratch):
    for name, text in (("a", 'x,y\n1\n\n,"b"\n"",\n1,2,3\n'), ("b", ""), ("c", "x,y"), ("d", 'x\n"1\n')):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    rows = {(r.source_file, r.line_no): (r.x, r.y)
            for r in read_rows(spark, scratch, ["x", "y"]).where("source_file != 'd'").collect()}
    assert rows == {("a", 2): ("1", None), ("a", 4): (None, "b"), ("a", 5): (None, None),
                    ("a", 6): ("1", "2")}


def test_halfhourly_rows_and_rejected_files(spark, scratch):
    """Made-up files: one has a value that is no number, one a time that is none."""
    header = "LCLid,tstp,energy(kWh/hh)\n"
    for name, text in (("a.csv", 'M1,2013-06-03 13:30:00.0000000, 0.5 \n"M,\n""2""",2010-01-01 00:07:01,Null\n'
                                 ",2013-06-03 13:30:00,\n"),
                       ("b.csv", 'M1,2013-06-03 13:30:00,"0,096"\nM1,2013-06-03 14:00:00,1\n'),
                       ("c.csv", "M1,2013-06-33 13:30:00,1\n")):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(header + text)
    rows = halfhourly.read_halfhourly_csv(spark, scratch)
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[1]) == [
        ("a.csv", 2, "M1", t("2013-06-03 13:30"), 0.5),
        ("a.csv", 3, 'M,\n"2"', t("2010-01-01 00:07:01"), None),
        ("a.csv", 4, "", t("2013-06-03 13:30"), None)]


def test_load_log_lines_have_two_or_five_fields(spark, scratch):
    with open(os.path.join(scratch, "log"), "w") as f:
        f.write("function,exec_time,n_rows,year,row_group\n"
                'read,0.1,5,2012,3\n"a, ""b""\nc",1e-05\n,2.5,7,None,None\nNone,1\nread,0.1,5,2012,3\n')
    rows = sorted(map(tuple, halfhourly.read_load_log(spark, scratch).collect()), key=str)
    assert rows == sorted([("read", 0.1, 5, 2012, 3), ('a, "b"\nc', 1e-05, None, None, None),
                           ("", 2.5, 7, None, None), ("None", 1.0, None, None, None),
                           ("read", 0.1, 5, 2012, 3)], key=str)
