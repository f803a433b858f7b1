"""The audit of a replica against a plain comparison of its records. The corrupted records
are made for these tests."""

import random

from wattline.llm.fixity import audit_replica, warc_records

RECORDS = "record_id long, file string, offset long, record binary, hash string"
PAGES = "page_id long, url string, html string, file string"


def audited(spark, ours, theirs):
    frames = [spark.createDataFrame([(*r, "x") for r in rows], RECORDS) for rows in (ours, theirs)]
    return sorted((r.file, r.offset, r.record_id, r.status) for r in
                  audit_replica(*frames).collect())


def test_finds_exactly_the_damaged_records(spark):
    rng = random.Random(8)
    ours = [(f * 1000 + i, f"f{f}", i * 9000, bytes([f, i % 256])) for f in range(6) for i in range(300)]
    theirs, expected = [], []
    for r in ours:
        draw = rng.random()
        if draw < 0.004:
            expected.append((r[1], r[2], r[0], "missing"))
        elif draw < 0.01:
            theirs.append((*r[:3], r[3] + b"!"))
            expected.append((r[1], r[2], r[0], "altered"))
        else:
            theirs.append(r)
    theirs.append((77_777, "new", 5, b"more"))
    expected.append(("new", 5, 77_777, "extra"))
    rng.shuffle(theirs)
    assert len(expected) > 5 and audited(spark, ours, theirs) == sorted(expected)


def test_equal_empty_and_repeated_records(spark):
    rows = [(1, "f", 0, b"a"), (1, "f", 0, b"a"), (2, "f", 1, None)]
    assert audited(spark, rows, rows[::-1]) == [] == audited(spark, [], [])
    assert audited(spark, rows, rows[1:]) == [("f", 0, 1, "missing")]
    assert audited(spark, rows[:1], []) == [("f", 0, 1, "missing")]


def test_archive_records_lie_end_to_end(spark):
    pages = [(i, f"http://h/{i}", "\u00e9" * i, "x") for i in range(20)] + [
        (3, "http://h/3", "again", "x"), (None, None, None, "x")]
    rows = warc_records(spark.createDataFrame(pages, PAGES), records_per_file=8).collect()
    assert len(rows) == len(pages)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.file, r.offset)):
        assert r.offset == ends.get(r.file, 0)
        ends[r.file] = r.offset + len(r.record)
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        assert f"Content-Length: {len(body) - 4}".encode() in head
