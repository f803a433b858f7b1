"""Text statistics against plain Python, and verdicts on labelled documents."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from wattline.llm.quality import COUNTS, SHARE_GROUPS, IsolationForest, drop_poor, fit_forests, \
    fit_rules, quality_verdicts, shares

DOCS = "doc_id long, text string, kept string, n_words string"
LABELS = "doc_id long, quality int, toxic int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words = WORDS.findall(text)
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:]))
               if windows[w] > 1 for k in range(3)}
    n = len(words)
    return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered), n < 50 or 100 * len(covered) > 50 * n)


def test_statistics_of_odd_texts(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\n ", "\n", "a\na\n a\na", "a b c a b c", "a a a a", "#*$%&|<> \u00e9\u00e9",
             "x\u2028y \u00a0 z", "line\r\nline\r\nline", "w " * 100_000]
    texts += ["".join(rng.choices(["a", "b", " ", "\n", "#", "\u00e9", "\t"], [4, 4, 5, 2, 1, 1, 1],
                                  k=rng.randrange(400))) for _ in range(200)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    out = quality_verdicts(spark.createDataFrame(rows, DOCS), spark.createDataFrame([], LABELS))
    found = {r.doc_id: r for r in out.collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.base_failed) == plain_statistics(t), i
        assert r.kept == (not r.base_failed)


def test_forest_rejects_what_labels_call_bad_and_keeps_clean_texts(spark):
    """Bad texts are full of signs; half of either kind has a label."""
    rng = random.Random(2)
    rows, bad = [], set()
    for i in range(600):
        words = ["".join(rng.choices("abcdefghij", k=rng.randrange(3, 9))) for _ in range(120)]
        if i % 10 == 0:
            words[::2] = ["#|$"] * 60
            words = rng.sample(words, len(words)) + [f"u{k}" for k in range(60)]
            bad.add(i)
        rows.append((i, " ".join(words), "x", "y"))
    labels = [(i, int(i not in bad), 0) for i in range(300)] + [(5, None, 0), (None, 1, 0), (999, 0, 0)]
    out = quality_verdicts(spark.createDataFrame(rows, DOCS),
                           spark.createDataFrame(labels, LABELS)).collect()
    passed = [r for r in out if not r.base_failed]
    good = [r.kept for r in passed if r.doc_id not in bad]
    assert np.mean(good) >= 0.99
    assert not any(r.kept for r in passed if r.doc_id in bad)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(1, "a b", "x", "y"), (1, "a b", "x", "y"), (None, "a", "x", "y")]
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0)], LABELS)
    assert quality_verdicts(spark.createDataFrame(rows, DOCS), labels).count() == 3
    assert quality_verdicts(spark.createDataFrame([], DOCS), labels).collect() == []


@pytest.mark.parametrize("texts", [[None], ["", None, ""]])
def test_batches_without_any_text(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS).coalesce(1)
    labels = spark.createDataFrame([(0, 1, 0)], LABELS)
    found = quality_verdicts(docs, labels).collect()
    assert [(r.n_words, r.n_dup_lines, r.kept) for r in found] == [(0, 0, False)] * len(texts)
    assert drop_poor(docs, labels).collect() == []


def test_rows_that_stand_out_have_short_paths():
    rng = np.random.default_rng(0)
    sample = rng.normal(size=(500, 2))
    forest = IsolationForest.fit(sample)
    far, near = forest.path_lengths(np.array([[9.0, 9.0], [0.0, 0.0]]))
    assert far < near - 2


def test_forests_and_limits_come_from_every_row(spark):
    """Made-up counts of 30,000 texts; one labelled text in a thousand is bad, full of signs."""
    stats = spark.range(30_000, numPartitions=5).selectExpr(
        "id AS doc_id", "100 + id % 97 AS n_words", "500 + id % 89 AS word_chars",
        "IF(id % 1000 = 7, 90, id % 3) AS n_symbols", "id % 2 AS n_dup_lines",
        "id % 5 AS n_repeat_words", "10L AS n_lines", "false AS base_failed")
    rows = stats.toPandas()
    values = shares({c: rows[c].to_numpy() for c in COUNTS})
    for group, forest in zip(SHARE_GROUPS, fit_forests(stats), strict=True):
        whole = IsolationForest.fit(np.stack([values[c] for c in group], axis=1))
        assert np.array_equal(forest.path, whole.path), group
    labels = stats.selectExpr("doc_id", "IF(doc_id % 1000 = 7, 0, 1) AS quality")
    odd = fit_rules(stats, labels).odd(values)
    assert np.array_equal(np.flatnonzero(odd), np.arange(7, 30_000, 1000))
