"""Finds personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find what is written in the usual way. A character model, trained on spans that the
patterns found and on other ways to write them, adds what they miss, such as
``(743) 555-3824`` or ``jo [at] mail.example``.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.char_tagger import PAD, CharTagger, codes_of, tags_of
from wattline.llm.secrets import written
from wattline.llm.tables import bounded_sample

KINDS = ("email", "ip", "card", "phone")

# Personal data of these kinds holds a digit or an at sign, maybe spelled out.
HINT = r"[0-9@]|[(\[{] ?at ?[)\]}]"
_HINTS = re.compile(r"[0-9@]+|[(\[{] ?at ?[)\]}]", re.IGNORECASE)
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBERS = re.compile(r"[0-9]+")

# Windows that the model reads, and how far they reach beyond a hint. Half a window's length
# is the longest span that some window is sure to hold whole.
WINDOW = 80
STRIDE = 40
BATCH = 256
MIN_MARGIN = 4.0

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _plausible(kind: str, text: str, least_phone: int = 7) -> bool:
    """Whether the digits of a span fit its kind."""
    digits = "".join(_NUMBERS.findall(text))
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return least_phone <= len(digits) <= 15
    if kind == "ip":
        parts = _NUMBERS.findall(text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)
    return True


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern, found from their at signs in linear time."""
    end = 0
    at = text.find("@")
    backwards = text[::-1] if at >= 0 else ""
    while at >= 0:
        n = len(text)
        local = _LOCAL.match(backwards, n - at, n - end).end() - (n - at)
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
            end = domain.end()
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The spans that the patterns find, and matches whose digits don't fit their kind.

    Matches of a kind are the leftmost that don't overlap; one that fails is not tried again
    in part. Both lists go by kind, then start.
    """
    found = [(a, b, "email") for a, b in _emails(text)]
    failed = []
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        for m in pattern.finditer(text):
            fits = _plausible(kind, m[0], least_phone=8)
            (found if fits else failed).append((*m.span(), kind))
    return found, failed


def window_starts(text: str) -> list[int]:
    """Where to place windows so that all text near a hint is read, with overlaps."""
    starts: list[int] = []
    last = max(len(text) - WINDOW, 0)
    for m in _HINTS.finditer(text):
        low, high = max(m.start() - STRIDE, 0), m.end() + STRIDE
        # What the latest window holds whole needs no other one, unless it ends too early.
        at = max(low, starts[-1] + STRIDE) if starts and starts[-1] + WINDOW >= low else low
        while not starts or (starts[-1] + WINDOW < min(high, len(text))):
            starts.append(min(at, last))
            at += STRIDE
    return starts


def best_spans(spans: list[tuple[int, int, str, float]]) -> list[Span]:
    """The spans of the greatest total weight of which no two overlap."""
    weights: dict[Span, float] = {}
    for start, end, kind, weight in spans:
        weights[start, end, kind] = weights.get((start, end, kind), 0.0) + weight
    order = sorted(weights, key=lambda s: (s[1], s[0], s[2]))
    ends, total, taken = [], [0.0], []
    for span in order:
        before = bisect_right(ends, span[0])
        taken.append((total[before] + weights[span] > total[-1], before))
        total.append(max(total[-1], total[before] + weights[span]))
        ends.append(span[1])
    chosen, at = [], len(order)
    while at:
        take, before = taken[at - 1]
        if take:
            chosen.append(order[at - 1])
        at = before if take else at - 1
    return chosen[::-1]


def _windows(text: str, starts: list[int]) -> np.ndarray:
    codes = codes_of(text)
    codes = np.append(codes, np.full(max(WINDOW - len(codes), 0), PAD))
    return np.lib.stride_tricks.sliding_window_view(codes, WINDOW)[starts]


def model_spans(texts: list[str], known: list[list[Span]], model: CharTagger) -> list[list[Span]]:
    """What the model adds to the ``known`` spans of each text.

    Windows overlap, so a span may be found whole in several and cut in others. Those cut are
    left out, and the rest compete for the text as a whole by the sum of their margins.
    """
    starts = [window_starts(t) for t in texts]
    owner = [(k, s) for k, at in enumerate(starts) for s in at]
    codes = np.concatenate([np.empty((0, WINDOW), dtype=np.int64),
                            *[_windows(t, at) for t, at in zip(texts, starts, strict=True) if at]])
    found: list[list] = [[] for _ in texts]
    for first in range(0, len(codes), BATCH):
        for w, start, end, kind, margin in model.spans(codes[first:first + BATCH]):
            k, at = owner[first + w]
            cut = (start == 0 and at > 0) or (end == WINDOW and at + end < len(texts[k]))
            a, b = at + start, at + end
            if not cut and margin >= MIN_MARGIN and b <= len(texts[k]) and \
                    _plausible(KINDS[kind], texts[k][a:b]) and \
                    not any(a < e and s < b for s, e, _ in known[k]):
                found[k].append((a, b, KINDS[kind], margin))
    return [best_spans(f) for f in found]


def _other_ways(kind: str, text: str, rng: random.Random) -> str:
    """The same personal data, written as the patterns don't expect it."""
    if kind == "email":
        at = rng.choice([" [at] ", " (at) ", "(at)", "[at]", " @ "])
        return text.replace("@", at)
    if kind == "ip":
        return text.replace(".", rng.choice(["[.]", " . ", "(.)"]))
    digits = "".join(_NUMBERS.findall(text))
    if kind == "card":
        return rng.choice("./_").join(digits[i:i + 4] for i in range(0, len(digits), 4))
    area, middle, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    return rng.choice([f"({area}) {middle}-{last}", f"{area}-{middle}-{last}",
                       f"{area}.{middle}.{last}", f"({area}){middle}-{last}"])


def _harmless(rng: random.Random) -> str:
    """A number that is no personal data."""
    def n(low, high):
        return str(rng.randrange(low, high))

    return rng.choice([
        f"{n(1900, 2100)}-{n(10, 13)}-{n(10, 32)}", f"{n(1, 32)}.{n(1, 13)}.{n(1900, 2100)}",
        f"{n(0, 24)}:{n(10, 60)}", f"v{n(0, 9)}.{n(0, 30)}.{n(0, 9)}", f"{n(0, 999)}.{n(0, 99)}",
        n(0, 10 ** rng.randrange(1, 8)), f"{n(1, 999)},{n(100, 999)},{n(100, 999)}", f"@{n(1, 99)}",
        f"{n(1900, 2000)}-{n(2000, 2100)}", f"{rng.getrandbits(128):032x}",
        f"{rng.getrandbits(160):040x}"])


def _rewritten(text: str, spans: list[Span], rng: random.Random) -> tuple[str, list]:
    """``text`` with its spans as they are, written in other ways, or as harmless numbers."""
    out, marked, at = "", [], 0
    for start, end, kind in sorted(spans):
        out += text[at:start]
        value, draw = text[start:end], rng.random()
        if draw > 0.35:
            value = _other_ways(kind, value, rng) if draw < 0.75 else _harmless(rng)
        if draw < 0.75:
            marked.append((len(out), len(out) + len(value), KINDS.index(kind)))
        out += value
        at = end
    return out + text[at:], marked


def train(labelled: list[tuple[str, list[Span]]], copies: int = 4, seed: int = 5,
          steps: int = 300) -> CharTagger | None:
    """A model trained on short texts with labelled spans; None without any span.

    It sees windows at random places in them, ``copies`` for each text with a span.
    """
    if not any(spans for _, spans in labelled):
        return None
    rng = random.Random(seed)
    codes, tags = [], []
    for text, spans in labelled:
        for _ in range(copies if spans else 1):
            out, marked = _rewritten(text, spans, rng)
            at = rng.randrange(max(len(out) - WINDOW, 0) + 1)
            inside = [(a - at, b - at, k) for a, b, k in marked if a < at + WINDOW and b > at]
            if all(a >= 0 and b <= WINDOW for a, b, _ in inside):
                codes.append(_windows(out, [at])[0])
                tags.append(tags_of(inside, WINDOW))
    model = CharTagger.new(len(KINDS))
    model.fit(np.stack(codes), np.stack(tags), steps)
    return model


def labelled_texts(docs: DataFrame) -> DataFrame:
    """``text, spans``: pieces of text around hints and the spans that the patterns find there.

    Pieces that cut a span, or hold a long number that only looks like one, are left out.
    """
    def cut(batches):
        for batch in batches:
            texts, marks = [], []
            for text in _hinted(batch.column("text")).values():
                found, failed = pattern_spans(text)
                unclear = [s for s in failed if sum(map(str.isdigit, text[s[0]:s[1]])) > 7]
                for at in window_starts(text):
                    low, high = max(at - STRIDE, 0), at + WINDOW + STRIDE
                    near = [s for s in found if s[0] < high and s[1] > low]
                    if all(low <= s[0] and s[1] <= high for s in near) and \
                            not any(s[0] < high and s[1] > low for s in unclear):
                        texts.append(text[low:high])
                        marks.append([{"start": a - low, "end": b - low, "kind": k}
                                      for a, b, k in near])
            if texts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts), pa.array(marks, pa.list_(pa.struct(
                        [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))],
                    ["text", "spans"])

    return docs.select("text").mapInArrow(
        cut, "text string, spans array<struct<start: int, end: int, kind: string>>")


def train_on(docs: DataFrame, sample_docs: int = 20_000, pieces: int = 3_000) -> CharTagger | None:
    """A model trained on ``pieces`` pieces of text at most, out of ``sample_docs`` documents."""
    found = labelled_texts(bounded_sample(docs, "doc_id", sample_docs)).persist()
    held = F.size("spans") > 0
    rows = []
    for part in (found.where(held), found.where(~held)):
        rows += bounded_sample(part, "text", pieces // 2).collect()
    found.unpersist()
    return train([(r.text, [tuple(s) for s in r.spans]) for r in rows])


def _hinted(column: pa.Array) -> dict[int, str]:
    """The texts that hold a hint, by row."""
    hints = pc.match_substring_regex(column, HINT, ignore_case=True).fill_null(False)
    return {int(k): column[int(k)].as_py() for k in np.flatnonzero(hints.to_numpy(False))}


def scan_personal_data(docs: DataFrame, model: CharTagger | None) -> DataFrame:
    """One row per document: pattern spans by kind, their digest, and all spans.

    ``spans`` lists ``kind:start:end`` in code points by kind (``email``, ``ip``, ``card``,
    ``phone``), then start. ``base_sha256`` digests those of the patterns alone, in the same
    form, and ``n_added`` counts those of the model. Null and empty texts have no spans.
    Repeated rows are scanned each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        for batch in batches:
            hinted = _hinted(batch.column("text"))
            texts = list(hinted.values())
            known = [pattern_spans(t)[0] for t in texts]
            added = model_spans(texts, known, shared.value) if shared.value else [[]] * len(texts)
            rows = [(0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0)] * batch.num_rows
            for row, base, more in zip(hinted, known, added, strict=True):
                every = sorted(base + more, key=lambda s: (KINDS.index(s[2]), s[0]))
                rows[row] = (*(sum(s[2] == k for s in base) for k in KINDS),
                             hashlib.sha256(written(base).encode()).hexdigest(), written(every),
                             len(more))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *map(pa.array, zip(*rows, strict=True))],
                    ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, "
              "base_sha256 string, spans string, n_added long")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``scan_personal_data`` with a model trained on the documents themselves."""
    return scan_personal_data(docs, train_on(docs))
