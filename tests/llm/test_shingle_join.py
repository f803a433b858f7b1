"""The shingle join against a comparison of all pairs."""

import random

import pytest

from wattline.llm.shingle_join import drop_near_copies, ngram_jaccard_join

SCHEMA = "doc_id long, text string, component_id string, n long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = (text or "").translate(LOWER)
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def joined(spark, texts):
    rows = [(i, t, "x", 0) for i, t in texts.items()]
    df = ngram_jaccard_join(spark.createDataFrame(rows, SCHEMA))
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def edited(words, n, rng):
    out = list(words)
    for _ in range(n):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10 ** 6)}"
    return out


def test_copies_edits_and_shared_passages(spark):
    """Chains of edits, copies, and one passage that unrelated texts share."""
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(60)]
    texts = {}
    for group in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([8, 40, 150, 700]))]
        for _ in range(rng.choice([1, 4, 15])):
            words = edited(words, rng.choice([0, 1, 2, 6]), rng)
            texts[len(texts) + 1] = " ".join(words)
        texts[len(texts) + 1] = " ".join(
            [f"own{group}-{i}" for i in range(rng.choice([5, 30]))] + passage)
    assert joined(spark, texts) == brute_force(texts)


def test_threshold_is_met_exactly(spark):
    """6 of 8 shingles are 75 of 100; 5 of 7 are fewer."""
    words = [f"w{i}" for i in range(11)]
    texts = {1: " ".join(words), 2: " ".join([*words[:10], "other"]), 5: " ".join(words[:9]),
             8: " ".join([f"v{i}" for i in range(10)]),
             9: " ".join([*[f"v{i}" for i in range(9)], "other"])}
    assert joined(spark, texts) == brute_force(texts)


def test_odd_texts(spark):
    texts = {1: None, 2: "", 3: " \n\t ", 4: "one two", 5: "One\tTWO ", 6: "two one",
             7: "\u00c9t\u00e9 a b c d e", 8: "\u00e9t\u00e9 a b c d e", 9: "a\u00a0b c d e f g",
             10: "x " * 50_000, 11: "x x x x x", 12: " ".join(str(i) for i in range(60_000)),
             13: " ".join(str(i) for i in range(1_000, 60_000))}
    assert joined(spark, texts) == brute_force(texts)


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(7, text), (3, text), (3, text), (None, text), (None, "alone here")]
    df = ngram_jaccard_join(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, df.collect()), key=str) == sorted(
        [(7, 16, 3), (3, 16, 3), (3, 16, 3), (None, 16, 3), (None, 1, None)], key=str)
    left = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted(rows[2:], key=str)


def test_empty_table(spark):
    assert ngram_jaccard_join(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("block_bytes", [2_000, 48 << 20])
def test_large_groups_are_dealt_out_without_loss(spark, monkeypatch, block_bytes):
    """Near copies of one text, in one block and in many."""
    from wattline.llm import groups, shingle_join

    monkeypatch.setattr(shingle_join, "block_pairs",
                        lambda *a: groups.block_pairs(*a, block_bytes=block_bytes))
    rng = random.Random(9)
    words = [f"w{i}" for i in range(80)]
    texts = {i: " ".join(edited(words, 1, rng)) for i in range(1, 120)}
    assert joined(spark, texts) == brute_force(texts)
