"""Scores of the word model against plain Python, and of the class model on held-out text."""

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from wattline.llm.class_model import exchange_clusters, score_documents

DOCS = "doc_id long, text string, n long, score string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [*WORDS.findall((text or "").translate(LOWER)), None]


def held_out(i):
    return crc32(str(i).encode()) % 10 == 0


def check_base(rows, found):
    counts = Counter(t for i, text in rows if not held_out(i) for t in tokens(text))
    total = sum(counts.values())
    assert len(found) == len(rows)
    for i, text in rows:
        r, own = found[i], tokens(text)
        expected = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                       for t in own)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out(i), len(own), total)
        assert r.n_known == sum(counts[t] > 0 for t in own)
        assert r.base_score == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("frequent", [4, 1 << 16])
def test_base_scores(spark, monkeypatch, frequent):
    """With few and with many words in the broadcast lexicon."""
    from wattline.llm import class_model

    monkeypatch.setattr(class_model, "FREQUENT_WORDS", frequent)
    rng = random.Random(3)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a A a\u00a0b"), (5, "\u00c9 \u00e9"), (6, "w " * 50_000)]
    rows += [(i, " ".join(f"W{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(60))))
             for i in range(10, 300)]
    df = score_documents(spark.createDataFrame([(i, t, 0, "x") for i, t in rows], DOCS))
    check_base(rows, {r.doc_id: r for r in df.collect()})


def test_classes_help_on_held_out_text(spark):
    """Nouns follow articles and verbs follow nouns; the words within a class are random."""
    rng = random.Random(4)
    kinds = [[f"{k}{i}" for i in range(40)] for k in ("the", "noun", "verb")]
    rows = [(i, " ".join(rng.choice(kinds[k % 3]) for k in range(60)), 0, "x")
            for i in range(1, 800)]
    out = [r for r in score_documents(spark.createDataFrame(rows, DOCS)).collect() if r.held_out]
    gain = sum(r.score - r.base_score for r in out) / sum(r.n_tokens for r in out)
    assert gain > 0.8 * math.log10(3)


def test_thousands_of_words_get_the_class_of_their_contexts(spark):
    """Far more words than units of the first clustering; endings tell nothing of the kind."""
    rng = random.Random(5)
    kinds = [[f"{rng.randrange(1 << 40):x}" for _ in range(1500)] for _ in range(3)]
    rows = [(i, " ".join(rng.choice(kinds[k % 3]) for k in range(60)), 0, "x")
            for i in range(1, 2500)]
    out = [r for r in score_documents(spark.createDataFrame(rows, DOCS)).collect() if r.held_out]
    gain = sum(r.score - r.base_score for r in out) / sum(r.n_tokens for r in out)
    assert gain > 0.8 * math.log10(3)


def test_clusters_recover_alternating_kinds():
    pairs = np.zeros((8, 8), dtype=np.int64)
    pairs[::2, 1::2] = pairs[1::2, ::2] = 20
    home = exchange_clusters(pairs, 2)
    assert len(set(home[::2])) == len(set(home[1::2])) == 1 and home[0] != home[1]


def test_repeated_rows_missing_ids_and_empty_table(spark):
    once = [(1, "a b c rare", 0, "x"), (2, "a b", 0, "x")]
    rows = [*once, once[0], (None, "a zz", 0, "x")]
    out = score_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert len(out) == 4
    first = [r for r in out if r.doc_id == 1]
    assert first[0] == first[1] and first[0].n_known == 5
    assert [r.n_known for r in out if r.doc_id is None] == [3]
    assert score_documents(spark.createDataFrame([], DOCS)).collect() == []
