"""Piece encoding: exact round trips, and best scores against a plain Viterbi."""

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from wattline.llm import pieces
from wattline.llm.words import text_slices

DOCS = "doc_id long, text string, tokens string, n_tokens string"


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_round_trip(spark, model_file):
    rng = random.Random(6)
    texts = {1: "", 2: " ", 3: "  two  spaces ", 4: "line\nline\ttab\r\n", 5: "\u00e9\u4e2d\U0001f600 \u200b\x00\x7f",
             6: "word " * 50_000, 7: "x" * 30_000, 8: "plain text, with signs: 3.14!"}
    texts |= {i: "".join(rng.choices("ab e\n\u00e9\u4e2d\U0001f600.Q", k=rng.randrange(80))) for i in range(10, 200)}
    rows = [(i, t, "x", "y") for i, t in texts.items()]
    encoded = pieces.encode(spark.createDataFrame(rows, DOCS), model_file)
    for r in encoded.collect():
        assert len(r.tokens) == r.n_tokens and (r.n_tokens > 0) == (texts[r.doc_id] != "")
    assert {r.doc_id: r.text for r in pieces.decode(encoded, model_file).collect()} == texts


def test_null_text_repeated_rows_and_empty_table(spark, model_file):
    rows = [(1, None, "x", "y"), (None, "a", "x", "y"), (2, "a b", "x", "y"), (2, "a b", "x", "y")]
    out = pieces.encode(spark.createDataFrame(rows, DOCS), model_file).collect()
    assert len(out) == 4 and [r.tokens for r in out if r.doc_id == 1] == [[]]
    assert pieces.encode(spark.createDataFrame([], DOCS), model_file).collect() == []


def plain_viterbi(text, scores, unknown):
    best = [0.0] + [-math.inf] * len(text)
    for j in range(1, len(text) + 1):
        best[j] = best[j - 1] + (scores.get(text[j - 1], unknown))
        for i in range(j):
            if text[i:j] in scores:
                best[j] = max(best[j], best[i] + scores[text[i:j]])
    return best[-1]


def test_paths_have_the_best_score():
    """A small vocabulary with pieces inside pieces; some characters have none."""
    rng = random.Random(7)
    names = sorted({"".join(rng.choices("abc\u2581", k=rng.randrange(1, 6))) for _ in range(60)} - {"c"})
    names = [n for n in names if "\u2581" not in n[1:]]
    scores = {n: -rng.uniform(1, 9) for n in names}
    model = pieces.Automaton(pieces.Vocabulary(
        tuple((n, i + 1, scores[n]) for i, n in enumerate(names)), (), 0, len(names) + 1))
    texts = ["".join(rng.choices("abc d", k=rng.randrange(1, 30))) for _ in range(300)]
    tokens, at = next((pieces.encode_texts(t, model) for t in text_slices(pa.array(texts))))
    for k, text in enumerate(texts):
        found = tokens[at[k]:at[k + 1]]
        score = sum(scores[names[i - 1]] if i else model.unknown_score for i in found)
        best = plain_viterbi("\u2581" + text.replace(" ", "\u2581"), scores, model.unknown_score)
        assert np.isclose(score, best), text
