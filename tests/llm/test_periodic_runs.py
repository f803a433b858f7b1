"""Periodic runs against a plain search of every period of every text."""

import hashlib
import random
import re

from wattline.llm import periodic_runs

DOCS = "doc_id long, text string, runs string, start string"


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(12, 2 * q):
                found.setdefault((i, length), q)
            i = max(j, i) + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def check(spark, texts):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = {r.doc_id: r for r in periodic_runs.find_runs(docs).collect()}
    digests = {r.doc_id: r for r in periodic_runs.summarize_runs(docs).collect()}
    assert len(found) == len(digests) == len(texts)
    total = 0
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = sorted(plain_runs(words), key=lambda r: (r[0], r[2]))
        total += len(runs)
        assert [tuple(r) for r in found[i].runs] == runs, i
        gone = {w for s, n, q in runs for w in range(s + q, s + n)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert found[i].collapsed == kept, i
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        d = digests[i]
        assert d.n_runs == len(runs)
        assert (d.start, d.length, d.period) == (best or (None,) * 3)
        assert d.exponent_milli == (best and 1000 * best[1] // best[2])
        assert d.runs_sha256 == hashlib.sha256(
            "".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    return total


def test_random_texts_over_few_words(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(1500):
        words = rng.choice(["ab", "abc", "abcdefgh"])
        text = rng.choices(words, k=rng.randrange(60))
        for _ in range(rng.randrange(4)):
            unit = rng.choices(words, k=rng.randrange(1, 30))
            if rng.random() < .5:
                unit = unit[:3] * rng.randrange(1, 5) + unit[:2]
            text += (unit * 5)[:rng.randrange(5 * len(unit))] + rng.choices(words, k=rng.randrange(3))
        texts.append(rng.choice([" ", "\n", " \t "]).join(text))
    assert check(spark, texts) > 2000


def test_fibonacci_words_and_long_repeats(spark):
    """Fibonacci words hold more nested runs than any simple pattern."""
    a, b = "a", "a b"
    while len(b) < 3000:
        a, b = b, f"{b} {a}"
    line = "one two three four five six seven eight nine"
    assert check(spark, [b, "x " * 3000, "\n".join([line] * 400), f"{line} {b} {line} {b}"]) > 300


def test_odd_texts(spark):
    texts = [None, "", " \n ", "w", "w " * 11, "w " * 12, "W w " * 6, "é \U0001f600 " * 6 + "é",
             "a b " * 12, "a" * 200_000, "x y " * 6 + "x z"]
    assert check(spark, texts) == 5
    assert periodic_runs.summarize_runs(spark.createDataFrame([], DOCS)).collect() == []
    assert check(spark, [None, ""]) == 0
