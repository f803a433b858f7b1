"""Periodic runs: stretches of a text in which the same words come back at a fixed distance.

Seed and extend: in a run of period q and length L, the first L - q words equal those q
further on. That overlap is long enough to hold an aligned block of g words for a g that
follows from q alone. So for each g the blocks are looked up in an index of all g-word
sequences, and each later occurrence at a fitting distance is a seed on the diagonal of that
distance. A table of how far each diagonal is covered lets one extension serve a whole row
of seeds. All documents of a slice are handled together, in whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.words import Words, mix, split_words, text_slices

MIN_LENGTH = 12
SLICE_BYTES = 2 << 20

_SEQUENCE = 6
_FACTORS = np.random.default_rng(13).integers(1, 1 << 63, _SEQUENCE, dtype=np.uint64) | \
    np.uint64(1)


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + length - 1`` of each pair, one after another."""
    before = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(start - before, length)


def _names(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A small number for each distinct key, and the order of the keys (ties by position)."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    names = np.empty(len(keys), dtype=np.int64)
    names[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]])[:len(keys)])
    return names, order


def repeating_stretches(h: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``start, length`` of the stretches that may hold a run.

    The first and last six words of a run occur again in it, as do all six words in a row but
    those (five at most) that begin between the overlap and its copy. So sequences that occur
    twice in their document are joined across such holes, and no run lies elsewhere.
    """
    n = max(len(h) - _SEQUENCE + 1, 0)
    total = mix(row[:n].astype(np.uint64))
    for k in range(_SEQUENCE):
        total = total + h[k:n + k] * _FACTORS[k]
    inside = np.flatnonzero(row[:n] == row[_SEQUENCE - 1:][:n])
    keys = mix(total[inside])
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return (np.empty(0, dtype=np.int64),) * 2
    near = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    at = inside[twice[near] == keys]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (at[1:] > at[:-1] + _SEQUENCE) | (row[at[1:]] != row[at[:-1]])
    first = np.flatnonzero(new)
    start = at[first]
    length = at[np.append(first[1:], len(at)) - 1] + _SEQUENCE - start
    long = length >= MIN_LENGTH
    return start[long], length[long]


class _Index:
    """Names of all sequences of 1, 2, 4 ... words, equal where the words are."""

    def __init__(self, keys: np.ndarray):
        self.n = len(keys)
        names, self.order = _names(keys)
        self.levels = [names]

    def double(self, usable: np.ndarray) -> None:
        """Adds sequences of twice the length, for the positions ``usable``."""
        last, size = self.levels[-1], 1 << (len(self.levels) - 1)
        usable = usable[usable + size < self.n]
        usable = usable[(last[usable] >= 0) & (last[usable + size] >= 0)]
        names, order = _names(last[usable] * self.n + last[usable + size])
        # Other positions get names of their own, equal to none.
        level = -1 - np.arange(self.n)
        level[usable] = names
        self.levels.append(level)
        self.order = usable[order]

    def seeds(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """``at, lag``: aligned blocks that occur again ``low`` to ``high - 1`` words later."""
        names, size = self.levels[-1], 1 << (len(self.levels) - 1)
        ordered = names[self.order] * self.n + self.order
        at = np.arange(0, self.n, size)
        at = at[names[at] >= 0]
        # A limit at the end of the array keeps the search within the block's own name.
        first = np.searchsorted(ordered, names[at] * self.n + np.minimum(at + low, self.n))
        count = np.searchsorted(ordered, names[at] * self.n + np.minimum(at + high, self.n)) - first
        again = self.order[_ranges(first, count)]
        at = np.repeat(at, count)
        return at, again - at

    def extend(self, at: np.ndarray, lag: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``at`` on (or before it, with ``step`` -1) equal those ``lag``
        further, where that is less than the length of the current blocks."""
        done = np.zeros(len(at), dtype=np.int64)
        for k in range(len(self.levels) - 2, -1, -1):
            size = 1 << k
            a = at + done if step > 0 else at - done - size
            b = a + lag
            fits = (a >= 0) & (b < self.n)
            a, b = np.where(fits, a, 0), np.where(fits, b, 0)
            done += size * (fits & (self.levels[k][a] == self.levels[k][b]))
        return done


def _runs_in(keys: np.ndarray, stretch: np.ndarray, lengths: np.ndarray) -> tuple:
    """``start, length, period`` of all runs in stretches laid end to end.

    ``keys`` differ between stretches, ``stretch`` is the number of each word's stretch.
    """
    index = _Index(keys)
    found = []
    size, low = 2, 1
    while low <= lengths.max(initial=0) // 2:
        index.double(np.flatnonzero(lengths[stretch] >= 2 * low))
        at, lag = index.seeds(low, 4 * size)
        order = np.argsort(lag * index.n + at)
        at, lag = at[order], lag[order]
        # A seed right behind one on the same diagonal is covered by that one's extension.
        new = np.ones(len(at), dtype=bool)
        new[1:] = (lag[1:] != lag[:-1]) | (at[1:] != at[:-1] + size)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at))[:len(first)] - 1
        lag = lag[first]
        start = at[first] - index.extend(at[first], lag, -1)
        stop = at[last] + size
        stop = stop + index.extend(stop, lag, 1)
        length = stop - start + lag
        long = length >= np.maximum(MIN_LENGTH, 2 * lag)
        found.append((start[long], length[long], lag[long]))
        low, size = 4 * size, 2 * size
    if not found:
        return (np.empty(0, dtype=np.int64),) * 3
    start, length, period = (np.concatenate(c) for c in zip(*found, strict=True))
    # Multiples of a period give the same stretch again; the smallest period stays.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    return start[new], length[new], period[new]


def runs_of_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, length, period`` of every run, by start (a number in ``words``) and period."""
    h = words.hashes()
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    begin, length = repeating_stretches(h, row)
    stretch = np.repeat(np.arange(len(begin)), length)
    at = _ranges(begin, length)
    start, size, period = _runs_in(mix(h[at] + mix(stretch.astype(np.uint64))), stretch, length)
    start = at[start]
    order = np.lexsort((period, start))
    return start[order], size[order], period[order]


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    start, length = words.start[kept], (words.end - words.start)[kept] + 1
    data = np.append(words.texts.data, np.uint8(32))[_ranges(start, length)]
    ends = np.concatenate([[0], np.cumsum(length)])
    data[ends[1:] - 1] = 32
    # The space behind a text's last word goes.
    counts = np.concatenate([[0], np.cumsum(kept)])[words.first]
    filled = np.diff(counts) > 0
    data = np.delete(data, ends[counts[1:][filled]] - 1)
    offsets = ends[counts] - np.concatenate([[0], np.cumsum(filled)])
    return pa.Array.from_buffers(pa.large_string(), len(filled), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast("string")


def _described(column: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    """``runs`` and ``collapsed`` of consecutive texts of the column."""
    for texts in text_slices(column, SLICE_BYTES):
        words = split_words(texts, lower=False)
        start, length, period = runs_of_words(words)
        repeated = np.zeros(len(words.start) + 1, dtype=np.int64)
        np.add.at(repeated, start + period, 1)
        np.add.at(repeated, start + length, -1)
        row = np.searchsorted(words.first, start, side="right") - 1
        runs = pa.StructArray.from_arrays(
            [pa.array(c) for c in (start - words.first[row], length, period)],
            ["start", "length", "period"])
        offsets = np.searchsorted(start, words.first)
        yield (pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
               _joined(words, np.cumsum(repeated)[:-1] == 0))


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed``: every run of each text, and the text without repetitions.

    A run is a stretch of at least 12 words, and at least twice its smallest period, that
    cannot be longer with that period. ``runs`` lists ``start`` (number of the first word,
    from 0), ``length`` and ``period`` by start, then period. ``collapsed`` keeps the words
    that no run holds after its first period, joined by single spaces. Words are parted by
    spaces, tabs and line breaks, and case matters. A null or empty text has no runs and an
    empty ``collapsed``. Repeated rows and other columns don't matter: each row is on its own.
    """
    def describe(batches):
        for batch in batches:
            at = 0
            for runs, collapsed in _described(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(runs)), runs, collapsed],
                    ["doc_id", "runs", "collapsed"])
                at += len(runs)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, "
                  "collapsed string")


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest one, and digests of runs and collapsed text.

    Of equally long runs the first counts, then the one with the smallest period. Documents
    without a run have nulls there. ``exponent_milli`` is the thousandfold of how often the
    period fits in. ``runs_sha256`` digests a line ``start,length,period`` per run.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(
        ",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    return (find_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    (-F.col("longest.start")).alias("start"), "longest.length",
                    (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(F.concat(F.array_join(lines, "\n"), F.when(
                        F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
