"""Profile models against a plain fit row by row, and the laws that segments keep."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from helpers import readings
from wattline.operators import models


def plain_comparison(df, folds=5):
    ids = {m: k for k, m in enumerate(sorted(df.id.unique(), key=str.encode))}
    day = (df.ts.dt.normalize() - pd.Timestamp("1970-01-01")).dt.days
    df = df.assign(fold=(day + df.id.map(ids)) % folds, mo=df.ts.dt.month, d=df.ts.dt.day,
                   h=df.ts.dt.hour, w=df.ts.dt.weekday)
    df["we"] = df.w >= 5

    def terms(x):
        return np.hstack([np.ones((len(x), 1))] + [
            x[c].to_numpy()[:, None] == np.arange(a, b) for c, a, b in
            (("mo", 1, 13), ("w", 0, 7), ("h", 0, 24))]).astype(float)

    errors = {m: [] for m in models.MODELS}
    for k in range(folds):
        rest, part = df[df.fold != k], df[(df.fold == k) & (df.ts == df.ts.dt.floor("h"))]
        if rest.empty or not rest.val.mean():
            continue
        factor = part.id.map(rest.groupby("id").val.mean()) / rest.val.mean()
        calendar, daytype = (pd.Series(
            [means.get(key, np.nan) for key in zip(*[part[c] for c in keys])], part.index, dtype=float)
            for keys in (["mo", "d", "h"], ["mo", "we", "h"])
            for means in [rest.groupby(keys).val.mean().to_dict()])
        linear = terms(part) @ np.linalg.lstsq(terms(rest), rest.val.to_numpy(), rcond=None)[0]
        ok = calendar.notna() & daytype.notna() & factor.notna()
        for m, p in zip(models.MODELS, (calendar, daytype, linear), strict=True):
            errors[m] += list((p * factor - part.val)[ok])
    return {m: (len(e), np.mean(e), np.mean(np.abs(e)), np.sqrt(np.mean(np.square(e))))
            if e else (0, None, None, None) for m, e in errors.items()}


@pytest.mark.parametrize(("days", "step"), [(20, 1), (900, 37)])
def test_models_equal_a_plain_fit(spark, days, step):
    rng = np.random.default_rng(days)
    start = dt.datetime(2012, 2, 20)
    rows = [(m, start + dt.timedelta(minutes=int(30 * i)), float(np.float32(
        scale * (2 + np.sin(i / 8) + rng.random()))))
        for m, scale in (("a", 1), ("B", 3), ("é", .5))
        for i in rng.choice(days * 48, days * 48 // step)]
    rows += rows[:40] + [("z", start + dt.timedelta(seconds=7), 1.0)]
    got = {r.model: r for r in models.compare_profile_models(readings(spark, rows)).collect()}
    want = plain_comparison(pd.DataFrame(rows, columns=["id", "ts", "val"]))
    assert set(got) == set(want) == set(models.MODELS)
    for m, (n, bias, mae, rmse) in want.items():
        assert got[m].n == n > 100
        assert (got[m].bias, got[m].mae, got[m].rmse) == pytest.approx((bias, mae, rmse), rel=1e-6), m
        assert got[m].is_best == (rmse == min(w[3] for w in want.values()))


def test_without_predictions_no_model_is_best(spark):
    for rows in ([], [("a", "2013-01-01 00:00:00", 1.0)], [("a", "2013-01-01 00:00:00", 0.0)] * 3):
        out = models.compare_profile_models(readings(spark, rows)).collect()
        assert sorted((r.model, r.n, r.rmse, r.is_best) for r in out) == \
            [(m, 0, None, False) for m in sorted(models.MODELS)]


def day_of(meter, values, scale=1.0):
    return [(meter, f"2013-05-01 {h:02d}:00:00", float(v) * scale) for h, v in enumerate(values)]


def check_segments(spark, rows, k):
    shapes = models.load_shapes(readings(spark, rows))
    segments, centres = models.segment_shapes(shapes, k)
    shape = {r.id: np.array(r.shape) for r in shapes.collect()}
    found = {r.id: r for r in segments.collect()}
    assert set(found) == set(shape)
    assert {r.segment for r in found.values()} == set(range(len(centres)))
    for s, centre in enumerate(centres):
        own = [shape[m] for m, r in found.items() if r.segment == s]
        assert np.allclose(np.mean(own, axis=0), centre)
    for m, r in found.items():
        distances = np.linalg.norm(np.array(centres) - shape[m], axis=1)
        assert r.distance == pytest.approx(distances[r.segment], abs=1e-9)
        assert distances.min() >= 0.99 * r.distance - 1e-9
    return found, centres


@pytest.mark.parametrize("k", [1, 4, 9])
def test_segments_keep_their_laws(spark, k):
    rng = np.random.default_rng(k)
    kinds = rng.random((3, 24)) + .1
    rows = [r for i in range(60) for r in day_of(f"m{i}", kinds[i % 3] + rng.random(24) * .3)]
    _, centres = check_segments(spark, rows, k)
    assert len(centres) == k


def test_few_distinct_shapes_and_left_out_meters(spark):
    flat, steep = np.ones(24), np.arange(1, 25)
    rows = [r for i in range(6) for r in day_of(f"f{i}", flat, 1 + i) + day_of(f"s{i}", steep, .5 + i)]
    rows += day_of("short", flat[:23]) + day_of("zero", flat * 0) + day_of("minus", -flat)
    found, centres = check_segments(spark, rows, 4)
    assert len(centres) == 2 and len(found) == 12
    assert models.segment_shapes(models.load_shapes(readings(spark, [])))[0].collect() == []
