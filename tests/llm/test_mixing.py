"""The mixed stream: whole, within a block of every share, deadlines met."""

from collections import Counter

import pytest

from wattline.llm.mixing import mixed, plan_blocks, schedule

DOCS = "doc_id long, source string, lane string, slot string"


def rows(counts):
    return [(i, s, "x", "y") for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]


@pytest.mark.parametrize("weights", [None, {"a": 0.5, "b": 0.3, "c": 0.2}, {"a": 3, "b": 1, "c": 0}])
def test_each_source_stays_within_a_block_of_its_share(spark, weights):
    docs = rows({"a": 3000, "b": 700, "c": 450, None: 3})
    out = schedule(spark.createDataFrame(docs, DOCS), weights, block_rows=10).collect()
    assert sorted(r.doc.doc_id for r in out) == [d[0] for d in docs]
    slots = {}
    for r in out:
        slots.setdefault(r.slot, set()).add((r.lane, r.block))
        assert r.release <= r.slot < r.deadline
    assert sorted(slots) == list(range(len(slots))) and all(len(s) == 1 for s in slots.values())
    share = weights or dict.fromkeys(("a", "b", "c", ""), 1)
    active = {s: w / sum(share.values()) for s, w in share.items() if w}
    left, placed = Counter({s or "": -(-n // 10) for s, n in Counter(d[1] for d in docs).items()}), Counter()
    for slot in range(len(slots)):
        placed[next(iter(slots[slot]))[0]] += 1
        if any(placed[s] >= left[s] for s in active):
            break
        assert all(abs(placed[s] - w * (slot + 1)) < 1 for s, w in active.items())


@pytest.mark.parametrize("weights", [
    {f"s{i}": 1 for i in range(20)},
    {"a": 0.123456789, "b": 0.3, "c": 0.7, "d": 0.011}])
def test_shares_do_not_drift_on_long_streams(weights):
    blocks = dict.fromkeys(weights, 5000)
    whole = Counter()
    slots = {}
    for lane, first, n, base, quota, period, releases, deadlines, own in plan_blocks(blocks, weights):
        assert first == whole[lane]
        whole[lane] += n
        for i in range(n):
            slot = base + i // quota * period + own[i % quota]
            assert releases[i % quota] <= own[i % quota] < deadlines[i % quota]
            assert slots.setdefault(slot, lane) == lane
    assert whole == blocks and sorted(slots) == list(range(sum(blocks.values())))
    placed, total = Counter(), sum(weights.values())
    for slot in range(len(slots)):
        placed[slots[slot]] += 1
        assert all(abs(placed[s] - w / total * (slot + 1)) < 1 for s, w in weights.items())
        if placed[slots[slot]] == 5000:
            break
    assert slot > 7000


def test_mixed_rows_are_whole_and_in_order(spark):
    docs = rows({"a": 300, "b": 20}) + [(1, "a", "x", "y"), (None, None, "x", "y")]
    df = mixed(spark.createDataFrame(docs, DOCS), block_rows=5)
    assert df.columns == ["doc_id", "source", "lane", "slot"]
    got = [tuple(r) for r in df.collect()]
    assert sorted(got, key=str) == sorted(docs, key=str)
    assert 8 <= sum(s == "b" for _, s, *_ in got[:60]) <= 25
    assert schedule(spark.createDataFrame([], DOCS)).collect() == []
