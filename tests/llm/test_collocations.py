"""Collocations against a count of all phrases in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from wattline.llm import collocations

DOCS = "doc_id long, text string, lang string, phrase string, n string"


def plain(docs, max_words=3, threshold=10, cover=50, top=2000):
    f, total = {}, Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        counts = f.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, max_words + 1):
                counts.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= threshold}
        covered = {q[i:j] for q, b in phrases.items() for i in range(len(q))
                   for j in range(i + 2, len(q) + 1)
                   if j - i < len(q) and 100 * b >= cover * counts[q[i:j]]}
        found = []
        for p, a in phrases.items():
            if p not in covered:
                score, k = min((1000000 * a * a // (counts[p[:k]] * counts[p[k:]]), k)
                               for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


def made_up_docs(n, seed):
    rng = random.Random(seed)
    words = ["new", "york", "city", "The", "of", "été", "zürich", "x", "A", "\U0001f600"]
    words += [f"w{k}" for k in range(60)]
    weights = [1 / (k + 1) for k in range(len(words))]
    docs = []
    for _ in range(n):
        text = ""
        for w in rng.choices(words, weights, k=rng.randrange(120)):
            text += w + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\v", " "])
            text += "new york city " if rng.random() < .05 else ""
        docs.append((text, rng.choice(["en", "en", "fr", None, "und", ""])))
    return docs


@pytest.mark.parametrize(("shards", "max_words", "top"), [(2, 3, 2000), (3, 4, 7), (1, 2, 50)])
def test_equals_a_plain_count(spark, shards, max_words, top):
    docs = made_up_docs(300, shards)
    docs += [(None, "en"), ("", "fr"), ("word", "xx"), ("hot pair " * 20_000, "en")]
    docs += [("same text again and again. " * 3, "de")] * 8
    rows = [(i, t, lang, "x", "y") for i, (t, lang) in enumerate(docs)]
    out = collocations.mine_collocations(
        spark.createDataFrame(rows, DOCS).repartition(5), max_words, top=top, shards=shards,
        slots=1 << 18)
    assert sorted(map(tuple, out.collect())) == plain(docs, max_words, top=top)


def test_crowded_slots_cost_no_phrase(spark):
    docs = made_up_docs(200, 9)
    df = spark.createDataFrame(docs, "text string, lang string").fillna("und")
    few, many = ({tuple(r) for r in collocations.phrase_counts(df, 10, 3, 2, slots).collect()}
                 for slots in (1 << 15, 1 << 20))
    assert few == many and len(few) > 100


def test_longer_phrases_join_the_count_when_their_parts_are_frequent(spark):
    df = spark.createDataFrame([("a b c. " * 30 + str(i), "en") for i in range(64)],
                               "text string, lang string")
    steps = np.unique(collocations.frequent_slots(df, 10, 3, 4, 1 << 16))
    assert steps.tolist() == [1, 2, 3, collocations.NEVER]


@pytest.mark.parametrize("texts", [[], [None], [None, "", " .\n"]])
def test_tables_without_words(spark, texts):
    rows = [(i, t, None, "x", "y") for i, t in enumerate(texts)]
    assert collocations.mine_collocations(
        spark.createDataFrame(rows, DOCS), slots=1 << 15).collect() == []
