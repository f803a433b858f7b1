"""Monthly and anomaly reports, the ordered export and the layout account, each against plain
Python on random rows with a hot meter, repeats and off-grid times."""

import calendar
import datetime as dt
import os
import random
from collections import Counter, defaultdict
from statistics import fmean, median

import pytest

from helpers import SERIES_DDL, readings, t
from wattline.operators import accuracy, series
from wattline.plans import loading
from wattline.sources.store import TableStore


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(21)
    out = []
    for meter, n in (("A", 2500), ("B", 700), ("b ", 500), ("Z", 3)):
        for _ in range(n):
            ts = t("2012-12-20 00:00") + dt.timedelta(minutes=30 * rng.randrange(48 * 60),
                                                      seconds=rng.choice([0, 0, 0, 7]))
            out.append((meter, ts, rng.choice([0.25, 0.5, 1.0, 2.0]) * (40 if rng.random() < 0.01 else 1)))
    return out + out[:200]


def close(got, want):
    assert len(got) == len(want)
    for a, b in zip(got, want, strict=True):
        assert a == pytest.approx(b, rel=1e-9, abs=1e-9)


def calendar_hour(ts):
    return ts.month, ts.day, ts.hour


def means(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r[2])
    return {k: fmean(v) for k, v in groups.items()}


def test_anomaly_days(spark, rows):
    profile, factor = means(rows, lambda r: calendar_hour(r[1])), means(rows, lambda r: r[0])
    overall = fmean(r[2] for r in rows)
    days = defaultdict(lambda: [0.0, 0.0])
    for i, ts, v in rows:
        days[i, ts.date()][0] += v
        days[i, ts.date()][1] += profile[calendar_hour(ts)] * factor[i] / overall
    want = []
    for meter in factor:
        own = {d: a - e for (i, d), (a, e) in days.items() if i == meter}
        m = median(own.values())
        mad = median(abs(x - m) for x in own.values())
        scores = {d: 0.6745 * (x - m) / mad for d, x in own.items()}
        far = sorted((-abs(s), d) for d, s in scores.items() if abs(s) > 3.5)
        want += [(meter, d, scores[d], k + 1) for k, (_, d) in enumerate(far)]
    got = accuracy.anomaly_days(readings(spark, rows)).select("id", "day", "score", "rank").collect()
    assert want
    assert [r[:2] + r[3:] for r in sorted(map(tuple, got))] == [r[:2] + r[3:] for r in sorted(want)]
    close([r[2] for r in sorted(map(tuple, got))], [r[2] for r in sorted(want)])


def test_fit_by_month(spark, rows):
    numbers = {m: k for k, m in enumerate(sorted({r[0] for r in rows}))}

    def fold(r):
        return ((r[1].date() - dt.date(1970, 1, 1)).days + numbers[r[0]]) % 5

    errors, hidden = defaultdict(list), Counter()
    for k in range(5):
        rest = [r for r in rows if fold(r) != k]
        profile, factor = means(rest, lambda r: calendar_hour(r[1])), means(rest, lambda r: r[0])
        overall = fmean(r[2] for r in rest)
        for i, ts, v in rows:
            if fold((i, ts)) == k and (ts.minute, ts.second) == (0, 0):
                hidden[ts.month] += 1
                if calendar_hour(ts) in profile and i in factor:
                    errors[ts.month].append((profile[calendar_hour(ts)] * factor[i] / overall - v, v))
    got = {r.month: tuple(r)[1:] for r in accuracy.fit_by_month(readings(spark, rows)).collect()}
    assert set(got) == set(hidden)
    for month, found in errors.items():
        e = [x for x, _ in found]
        close(got[month], (hidden[month], len(e), fmean(e), fmean(x * x for x in e) ** 0.5,
                           sum(map(abs, e)) / sum(abs(v) for _, v in found)))


def plain_halfhourly(stored):
    """``(id, ts): (val, estimated)`` of compacted rows and midpoints."""
    best = {}
    for i, ts, v, loaded, synthetic in stored:
        key = (loaded, not synthetic, v)
        if (i, ts) not in best or key > best[i, ts]:
            best[i, ts] = key
    out = {k: (v, not real) for k, (_, real, v) in best.items()}
    order = sorted(best)
    for (i, a), (j, b) in zip(order, order[1:]):
        if i == j and b - a == dt.timedelta(hours=1):
            out[i, a + dt.timedelta(minutes=30)] = ((best[i, a][2] + best[j, b][2]) / 2, True)
    return out


@pytest.fixture(scope="module")
def stored(rows):
    rng = random.Random(22)
    return [(i, ts, v, t(rng.choice(["2014-01-01 00:00", "2014-01-08 00:00"])), rng.random() < 0.3)
            for i, ts, v in rows]


def test_monthly_consumption(spark, stored):
    totals, slots = defaultdict(lambda: [0.0, 0.0]), defaultdict(set)
    for (i, ts), (v, estimated) in plain_halfhourly(stored).items():
        key = i, ts.date().replace(day=1)
        totals[key][0] += v
        totals[key][1] += v * estimated
        slots[key].add(ts.replace(minute=ts.minute // 30 * 30, second=0))
    got = {(r.id, r.month): r for r in series.monthly_consumption(
        spark.createDataFrame(stored, SERIES_DDL)).collect()}
    assert set(got) == set(totals)
    for key, (kwh, part) in totals.items():
        r, days = got[key], calendar.monthrange(key[1].year, key[1].month)[1]
        close((r.kwh, r.estimated_kwh, r.estimated_share, r.missing),
              (kwh, part, part / kwh, 48 * days - len(slots[key])))


def test_ordered_export(spark, stored, scratch):
    path = os.path.join(scratch, "export")
    got = [tuple(r) for r in series.write_ordered(spark.createDataFrame(stored, SERIES_DDL), path).collect()]
    want = sorted((*k, v) for k, (v, _) in plain_halfhourly(stored).items())
    assert got == want
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    by_name = [tuple(r) for f in files for r in spark.read.parquet(os.path.join(path, f)).coalesce(1).collect()]
    assert by_name == want


def test_every_raw_row_is_accounted_for(spark, rows, scratch):
    rows = rows + [("X" * 256, t("2013-01-01 00:00"), 1.0)] * 2
    store = TableStore(spark, os.path.join(scratch, "store"))
    loading.load_store_readings(readings(spark, rows), store)
    loading.load_normalized_layout(readings(spark, rows), store)
    values = defaultdict(list)
    for i, ts, v in rows:
        values[i, ts].append(v)
    want = defaultdict(lambda: [0] * 5 + [0.0, 0.0])
    for (i, _), vs in values.items():
        w = want[i]
        w[0] += len(vs)
        w[5] += sum(vs)
        if len(i) > 255:
            w[4] += len(vs)
        elif len(set(vs)) > 1:
            w[3] += len(vs)
        else:
            w[1] += 1
            w[2] += len(vs) - 1
            w[6] += vs[0]
    got = {r.id: list(r)[1:] for r in loading.reconcile_layouts(store).collect()}
    assert got == {i: [*w, 0] for i, w in want.items()}


def test_lost_measurement_is_reported(spark, scratch):
    rows = [("a", t("2013-01-01 00:00"), 1.0), ("a", t("2013-01-01 00:00"), 1.0),
            ("a", t("2013-01-01 00:30"), 2.0), ("b", t("2013-01-01 00:00"), 3.0)]
    store = TableStore(spark, os.path.join(scratch, "store"))
    loading.load_store_readings(readings(spark, rows), store)
    loading.load_normalized_layout(readings(spark, rows), store)
    store.replace("core", "measurements", store.read("core", "measurements").where("val <> 2"))
    got = {r.id: (r.written, r.repeated, r.lost) for r in loading.reconcile_layouts(store).collect()}
    assert got == {"a": (1, 1, 1), "b": (1, 0, 0)}
