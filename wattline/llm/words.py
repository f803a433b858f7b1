"""Words, word hashes and shingles of whole Arrow text columns, without per-word Python.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``. Texts are handled
in slices of a few megabytes, so that memory follows the longest text, not the batch. A
null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Polynomial hashing modulo 2**64: a random value per byte, an odd base and its inverse.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)

_SHINGLE_FACTORS = np.random.default_rng(31).integers(1, 1 << 63, 64, dtype=np.uint64) | \
    np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit hashes over all others (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span ``start:end`` of ``data``."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverses[start])


@dataclass
class Texts:
    """Consecutive texts: their UTF-8 bytes and where each begins (one offset more)."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of some texts in order; ``first[r]:first[r + 1]`` are those of text r."""

    texts: Texts
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.texts.data, self.start, self.end)


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in slices of about ``max_bytes``, at least one text each."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else \
        np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Texts(slice(row, stop), data[offsets[row]:offsets[stop]],
                    offsets[row:stop + 1] - offsets[row])
        row = stop


def split_words(texts: Texts, lower: bool = True, outside: np.ndarray = _SPACE) -> Words:
    """The words of ``texts``; with ``lower`` the letters A-Z become a-z first.

    ``outside`` tells for each byte value whether it separates words.
    """
    if lower:
        texts = Texts(texts.rows, _LOWER[texts.data], texts.offsets)
    n = len(texts.data)
    inside = ~outside[texts.data]
    borders = texts.offsets[texts.offsets < n]
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    before[borders] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    after[borders[borders > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(texts, start, end, np.searchsorted(start, texts.offsets))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the offsets of each text's runs.

    A text with fewer words, but at least one, has one run: all its words.
    """
    h = words.hashes()
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    if len(h) >= size:
        whole = np.zeros(len(h) - size + 1, dtype=np.uint64)
        for k in range(size):
            whole += h[k:len(h) - size + 1 + k] * _SHINGLE_FACTORS[k]
        whole = mix(whole)
    else:
        whole = np.empty(0, dtype=np.uint64)
    out = np.empty(offsets[-1], dtype=np.uint64)
    full = counts >= size
    if full.any():
        length = runs[full]
        begin = np.repeat(words.first[:-1][full] - np.concatenate([[0], np.cumsum(length)[:-1]]),
                          length)
        out[np.repeat(full, runs)] = whole[begin + np.arange(len(begin))]
    for r in np.flatnonzero((counts > 0) & ~full):
        part = h[words.first[r]:words.first[r + 1]]
        joined = (part * _SHINGLE_FACTORS[:len(part)]).sum(dtype=np.uint64)
        out[offsets[r]] = mix(np.array([joined + np.uint64(len(part))], dtype=np.uint64))[0]
    return out, offsets
