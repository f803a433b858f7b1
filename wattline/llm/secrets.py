"""Secret scan: fixed patterns, and guess costs for values in a credential context.

The fixed patterns find assignments to names such as ``password``, access keys and long
hexadecimal runs. Beyond them, a value that follows a credential word ("the pwd is ...",
``passphrase=...``) is a secret only if it is hard to guess; "pwd: required" is not. The
cost of guessing it is that of its cheapest segmentation into common words, dates, repeats,
keyboard walks and brute-force spans, found by dynamic programming.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "guess")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_VALUE, MIN_ACCESS = 8, 16

# A credential word, a separator, and the value up to white space or a closing quote.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|credentials?)\b["']?"""
    r"""(?:\x20*(?:=>|:=|[:=])\x20*|\x20is\x20)(?:"([^"\s]+)"|'([^'\s]+)'|([^\s"',;]+))""",
    re.ASCII | re.IGNORECASE)

# A text without any of these can't match; the search runs over a whole column at once.
HINT = r"(?i)pass|pwd|secret|token|api[_-]?key|credential|AKIA|[0-9a-f]{32}"

# Common words of passwords and of the text around them, most frequent first.
COMMON_WORDS = (
    "password the and you that for pass admin welcome qwerty love dragon monkey letmein "
    "login master hello secret token key user guest root test access account required "
    "optional string none null true false example changeme default value field your here "
    "reset forgot enter email name must sunshine princess football baseball shadow michael "
    "summer winter spring autumn monday friday january june july august december iloveyou "
    "trustno superman batman computer internet server system service office company home "
    "house happy flower summertime cookie orange banana apple chocolate coffee freedom "
    "whatever nothing something incorrect invalid missing empty hidden encrypted").split()

KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                   r"|(?:0?[1-9]|[12]\d|3[01])[-/.](?:0?[1-9]|1[0-2])[-/.](?:19|20)?\d\d")
_LEET = str.maketrans("@4301$5!7", "aaeoissit")
DATE_COST = math.log10(365 * 120)
GUESS_LIMIT = 10.0


def _keyboard_steps() -> frozenset[tuple[str, str]]:
    at = {c: (r, k + r / 2) for r, row in enumerate(KEYBOARD_ROWS) for k, c in enumerate(row)}
    return frozenset((a, b) for a, (r, x) in at.items() for b, (s, y) in at.items()
                     if a != b and abs(r - s) <= 1 and abs(x - y) <= 1)


_STEPS = _keyboard_steps()


@lru_cache(maxsize=8)
def _ranks(words: tuple[str, ...]) -> tuple[dict[str, float], int]:
    return {w: math.log10(r + 2) for r, w in reversed(list(enumerate(words)))}, \
        max(map(len, words), default=0)


def _character_cost(value: str) -> float:
    """log10 of the alphabet a guesser must try for each character of ``value``."""
    size = 10 * any(c in "0123456789" for c in value) + \
        26 * any("a" <= c <= "z" for c in value) + 26 * any("A" <= c <= "Z" for c in value) + \
        33 * any(c.isascii() and not c.isalnum() for c in value) + \
        100 * (not value.isascii())
    return math.log10(max(size, 10))


class _Repeats:
    """The cheapest run of copies of a unit of one length that ends at each place."""

    def __init__(self, unit: int, cost: float) -> None:
        self.unit, self.cost = unit, cost
        self.same, self.starts = 0, {}

    def end_at(self, j: int, value: str, best: list[float]) -> float:
        """Must be called for every ``j`` in turn.

        Of two starts, the later one stays ahead if it is no dearer to reach, and the earlier
        one once it is ahead, as further copies add less and less. Others are forgotten.
        """
        unit = self.unit
        if j <= unit or value[j - 1] != value[j - 1 - unit]:
            if self.same:
                self.same, self.starts = 0, {}
            return math.inf
        self.same += 1
        if self.same < unit:
            return math.inf
        kept, cheapest = [], math.inf
        new = j - 2 * unit
        for start in [*(s for s in self.starts.get(j % unit, ()) if best[s] < best[new]), new]:
            cost = best[start] + self.cost + math.log10((j - start) // unit)
            if cost < cheapest:
                kept.append(start)
                cheapest = cost
        self.starts[j % unit] = kept
        return cheapest


def guess_cost(value: str, words: tuple[str, ...] = tuple(COMMON_WORDS),
               limit: float = GUESS_LIMIT) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` takes.

    Spans multiply: a word costs its rank (twice that if it isn't all lower case, or holds
    digits or signs for letters), a date the days of 120 years, a repeat its unit's cost
    times the number of copies, a keyboard walk its start and turns, and any other character
    the whole alphabet in use. Each further span costs a factor of 2 for its place. The time
    is linear in the length of ``value``; a run's state is carried, not searched anew. Repeats
    of units that alone cost more than ``limit`` are not looked for.
    """
    ranks, longest = _ranks(words)
    each = _character_cost(value)
    plain = value.lower().translate(_LEET) if value.isascii() else value.lower()
    plain = plain if len(plain) == len(value) else value
    n, two = len(value), math.log10(2)
    best = [0.0] + [math.inf] * n
    dates: dict[int, list[int]] = {}
    for i in range(n):
        if value[i].isdigit() and (m := _DATE.match(value, i)):
            dates.setdefault(m.end(), []).append(i)
    repeats = [_Repeats(u, u * each + two) for u in range(2, min(int(limit / each), n // 2) + 1)]
    same = walk = turns = 0
    for j in range(1, n + 1):
        cost = best[j - 1] + each
        for i in range(max(0, j - longest), j - 2):
            if (rank := ranks.get(plain[i:j])) is not None:
                changed = value[i:j] != plain[i:j]
                cost = min(cost, best[i] + rank + two * (1 + changed))
        for i in dates.get(j, ()):
            cost = min(cost, best[i] + DATE_COST + two)
        a, b = value[j - 2:j - 1].lower(), value[j - 1].lower()
        same = same + 1 if j > 1 and value[j - 1] == value[j - 2] else 1
        if same >= 3:
            cost = min(cost, best[j - same] + each + math.log10(same) + two)
        if j > 1 and (a, b) in _STEPS:
            if walk > 1:
                before = value[j - 3].lower()
                turns += KEYBOARD_MOVES.get((before, a)) != KEYBOARD_MOVES.get((a, b))
            walk += 1
        else:
            walk, turns = 1, 0
        if walk >= 4:
            cost = min(cost, best[j - walk] + math.log10(47 * walk) + turns * math.log10(6) + two)
        for repeat in repeats:
            cost = min(cost, repeat.end_at(j, value, best))
        best[j] = cost
    return best[n]


def _keyboard_moves() -> dict[tuple[str, str], tuple[int, int]]:
    at = {c: (r, k) for r, row in enumerate(KEYBOARD_ROWS) for k, c in enumerate(row)}
    return {(a, b): (at[b][0] - at[a][0], at[b][1] - at[a][1]) for a, b in _STEPS}


KEYBOARD_MOVES = _keyboard_moves()


def secret_spans(text: str, limit: float = GUESS_LIMIT) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of every secret, in code points, by start and then kind.

    Each kind's matches are the leftmost that don't overlap one another. A ``guess`` span
    is the value alone, at least 6 characters long, and is given only where no other kind
    covers any of it.
    """
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= MIN_VALUE]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)
              if m.end() - m.start() >= MIN_ACCESS]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    found.sort(key=lambda s: s[0])
    ends, latest = [], 0
    for s in found:
        latest = max(latest, s[1])
        ends.append(latest)
    extra, k = [], 0
    for m in CONTEXT.finditer(text):
        group = m.lastindex
        start, end = m.span(group)
        while k < len(found) and found[k][0] < end:
            k += 1
        if end - start >= 6 and not (k and ends[k - 1] > start) and \
                guess_cost(m[group], limit=limit) >= limit:
            extra.append((start, end, "guess"))
    return sorted(found + extra, key=lambda s: (s[0], KINDS.index(s[2])))


def written(spans: list[tuple[int, int, str]]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redact(text: str, spans: list[tuple[int, int, str]], mark: str = "[SECRET]") -> str:
    """``text`` with every stretch covered by spans replaced by ``mark``."""
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def _scanned(column: pa.Array) -> Iterator[tuple[str | None, list]]:
    """Every text and its spans; texts without a hint of a secret aren't searched."""
    hints = pc.match_substring_regex(column, HINT).to_pylist()
    for k, hint in enumerate(hints):
        if hint:
            text = column[k].as_py()
            yield text, secret_spans(text)
        else:
            yield None, []


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: counts by kind, all spans, and a digest of the pattern spans.

    ``base_sha256`` is the lower-case SHA-256 of the ``assign``, ``access`` and ``hex``
    spans as written in ``spans``. A null text counts as empty; its digest is that of an
    empty string. Repeated rows are scanned again and stay.
    """
    def scan(batches):
        for batch in batches:
            rows = []
            for _, spans in _scanned(batch.column("text")):
                base = [s for s in spans if s[2] != "guess"]
                count = [sum(s[2] == k for s in spans) for k in KINDS]
                rows.append((*count[:3], hashlib.sha256(written(base).encode()).hexdigest(),
                             written(spans), count[3]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *map(pa.array, zip(*rows, strict=True))],
                    ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans",
                     "n_guess"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, "
              "spans string, n_guess long")


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``, and ``n_chars`` to match.

    Texts without a secret and all other columns stay as they are, null texts too.
    """
    def clean(batches):
        for batch in batches:
            column = batch.column("text")
            changed = {k: redact(text, spans, mark)
                       for k, (text, spans) in enumerate(_scanned(column)) if spans}
            if changed:
                texts = column.to_pylist()
                for k, text in changed.items():
                    texts[k] = text
                at = batch.schema.get_field_index("text")
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, column.type))
            yield batch

    out = docs.mapInArrow(clean, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(
            F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
            .cast(docs.schema["n_chars"].dataType))
    return out
