"""Personal data against plain patterns, and the character model on texts it hasn't seen.

All addresses and numbers here are made up for these tests.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from wattline.llm import personal_data as pd
from wattline.llm.char_tagger import CharTagger, tags_of

DOCS = "doc_id long, text string, spans string, n_email string"
KINDS = ("email", "ip", "card", "phone")


def plain_spans(text):
    text, out = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append((*m.span(), "email"))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append((*m.span(), "ip"))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        odd = digits[-1::-2] + [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
        if 16 <= len(digits) <= 19 and sum(odd) % 10 == 0:
            out.append((*m.span(), "card"))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append((*m.span(), "phone"))
    return out


def made_up_text(rng, n=40):
    words = ["".join(rng.choices("abcdeilmnorstu", k=rng.randrange(2, 9))) for _ in range(n)]
    return " ".join(words)


def card(rng):
    digits = "4" + "".join(rng.choices("0123456789", k=14))
    return next(digits + c for c in "0123456789" if pd.passes_luhn(digits + c))


def made_up_value(kind, rng):
    def n(low, high):
        return rng.randrange(low, high)

    return {"email": f"{made_up_text(rng, 1)}.{n(1, 99)}@{made_up_text(rng, 1)}.example",
            "ip": f"{n(1, 255)}.{n(1, 255)}.{n(1, 255)}.{n(1, 255)}", "card": card(rng),
            "phone": f"+1 ({n(200, 999)}) {n(200, 999)}-{n(1000, 9999)}"}[kind]


def made_up_windows(n, seed):
    rng, out = random.Random(seed), []
    for _ in range(n):
        kind, before = rng.choice([*KINDS, None]), made_up_text(rng, 9)[:rng.randrange(45)] + " "
        value = made_up_value(kind, rng) if kind else str(rng.randrange(10 ** 6))
        text = (before + value + " " + made_up_text(rng, 14))[:pd.WINDOW]
        end = len(before) + len(value)
        if end <= pd.WINDOW:
            out.append((text, [(len(before), end, kind)] if kind else []))
    return out


@pytest.fixture(scope="module")
def model():
    return pd.train(made_up_windows(800, 1))


def test_patterns_equal_plain_ones():
    rng = random.Random(3)
    bits = ["a@b.c", "@", ".", "1.2.3.4", "999.1.1.1", "4111 1111-1111 1111", "4111111111111112", "+1 (743) 555-3824",
            "+", "12", " ", "-", "x", "é", "(", "0", "\U0001f600", "a.b@", "@c.d", "+49 30"]
    for _ in range(4000):
        text = "".join(rng.choices(bits, k=rng.randrange(12)))
        assert sorted(pd.pattern_spans(text)[0]) == sorted(plain_spans(text)), text


@pytest.mark.parametrize("text", ["a" * 300_000, "1" * 300_000, "999." * 75_000, "+1 " * 100_000,
                                  "a@" * 150_000, "@" * 300_000])
def test_long_texts_take_linear_time(text):
    assert pd.pattern_spans(text)[0] == []


def test_held_out_accuracy(model):
    """On texts that the model hasn't seen, and on spellings that no pattern finds."""
    hit = total = found = 0
    for text, spans in made_up_windows(400, 2):
        got = pd.model_spans([text], [[]], model)[0]
        hit, total, found = hit + len(set(got) & set(spans)), total + len(spans), found + len(got)
    assert hit > 0.97 * total and hit > 0.97 * found
    for text in ("reach me at (743) 555-3824 today", "write to jo.doe [at] mail.example now"):
        assert pd.pattern_spans(text)[0] == [] != pd.model_spans([text], [[]], model)[0]


def test_spans_are_found_across_windows(model):
    rng = random.Random(8)
    text, spans = "", []
    for k in range(300):
        text += made_up_text(rng, rng.randrange(1, 12)) + " "
        value = made_up_value(KINDS[k % 4], rng)
        spans.append((len(text), len(text) + len(value), KINDS[k % 4]))
        text += value + " "
    got = pd.model_spans([text], [[]], model)[0]
    assert len(set(got) & set(spans)) > 0.9 * len(spans)
    assert all(a[1] <= b[0] for a, b in zip(got, got[1:]))
    starts = pd.window_starts(text)
    assert all(any(s <= a and b <= s + pd.WINDOW for s in starts) for a, b, _ in spans)


def test_gradients_match_differences():
    model = CharTagger.new(1, hidden=3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 72, (2, 7))
    tags = np.stack([tags_of([(1, 4, 0)], 7), tags_of([(0, 1, 0), (5, 7, 0)], 7)])
    _, grads = model._gradients(codes, tags)
    for name, g in grads.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        loss = []
        for step in (1e-2, -2e-2):
            model.weights[name][at] += step
            loss.append(model._gradients(codes, tags)[0])
        model.weights[name][at] += 1e-2
        assert (loss[0] - loss[1]) / 2e-2 == pytest.approx(g[at], rel=0.02), name


def test_best_spans_do_not_overlap_and_weigh_most():
    spans = [(0, 5, "ip", 3.0), (4, 9, "card", 5.0), (9, 12, "ip", 1.0), (8, 10, "phone", 2.0),
             (0, 5, "ip", 1.5)]
    assert pd.best_spans(spans) == [(0, 5, "ip"), (8, 10, "phone")]
    assert pd.best_spans([]) == []


def test_rows_and_digests(spark, model):
    rng = random.Random(4)
    texts = [None, "", "no data here", "1", "@", "é\U0001f600 a@b.example", "ring (743) 555-3824"]
    texts += [made_up_text(rng) + " " + made_up_value(KINDS[k % 4], rng) for k in range(40)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(3, "1", "x", "y")]
    out = pd.scan_personal_data(spark.createDataFrame(rows, DOCS), model).collect()
    assert len(out) == len(rows)
    for r in out:
        base = [f"{k}:{a}:{b}" for a, b, k in plain_spans(texts[r.doc_id])]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == \
            [sum(s.startswith(k) for s in base) for k in KINDS]
        spans = r.spans.split(",") if r.spans else []
        assert set(base) <= set(spans) and len(spans) == len(base) + r.n_added
    assert {r.doc_id: r.n_added for r in out}[6] == 1


@pytest.mark.parametrize("texts", [[], [None, ""], ["plain words only"]])
def test_tables_without_personal_data(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    assert [r.spans for r in pd.find_personal_data(docs).collect()] == [""] * len(texts)


def test_model_is_trained_on_the_documents(spark):
    rng = random.Random(6)
    texts = [f"{made_up_text(rng)} {made_up_value(KINDS[k % 4], rng)} {made_up_text(rng)}"
             for k in range(300)] + ["ring (743) 555-3824 " + made_up_text(rng)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    assert {r.doc_id: r.n_added for r in pd.find_personal_data(docs).collect()}[300] == 1
