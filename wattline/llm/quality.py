"""Quality rules: statistics of each text, fixed limits, and an isolation forest on top.

Two fixed limits reject texts that are too short or repeat themselves. An isolation forest
judges the rest by shares derived from the same statistics: random splits cut an odd
document off after few steps, so a short mean path marks it. The path length below which a
document goes is calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.tables import stored
from wattline.llm.words import mix, span_hashes, split_words, text_slices

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_IS_SYMBOL = np.zeros(256, dtype=np.int64)
_IS_SYMBOL[list(SYMBOLS)] = 1

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
SHARES = ("mean_word_chars", "symbols_per_word", "dup_line_share", "repeat_share")


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each key occurs in its row, and the position of its first occurrence."""
    _, first, inverse, counts = np.unique(
        mix(keys + mix(rows.astype(np.uint64))), return_index=True, return_inverse=True,
        return_counts=True)
    return counts[inverse], first[inverse]


def text_counts(column: pa.Array) -> Iterator[dict[str, np.ndarray]]:
    """The counts named in ``COUNTS`` for consecutive texts of the column."""
    for texts in text_slices(column):
        words = split_words(texts, lower=False)
        data, offsets = texts.data, texts.offsets
        n_words = np.diff(words.first)
        row_of_word = np.repeat(np.arange(len(texts)), n_words)

        opens = np.zeros(len(data) + 1, dtype=np.int64)
        np.add.at(opens, words.start, 1)
        np.add.at(opens, words.end, -1)
        in_word = np.cumsum(opens[:-1])
        chars = in_word * ((data & 0xC0) != 0x80)

        breaks = np.flatnonzero(data == 10)
        begin = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
        begin = begin[begin < len(data)]
        stop = np.append(begin[1:], len(data))[:len(begin)]
        stop = stop - (data[stop - 1] == 10)
        filled = np.searchsorted(words.start, stop) > np.searchsorted(words.start, begin)
        begin, stop = begin[filled], stop[filled]
        row_of_line = np.searchsorted(offsets, begin, side="right") - 1
        _, first = _repeats(span_hashes(data, begin, stop), row_of_line)
        again = first != np.arange(len(first))

        h = words.hashes()
        covered = np.zeros(len(h), dtype=bool)
        if len(h) >= 3:
            inside = row_of_word[:-2] == row_of_word[2:]
            window = mix(h[:-2] * np.uint64(3) + h[1:-1] * np.uint64(0x9E3779B97F4A7C15)
                         + h[2:] * np.uint64(0xC2B2AE3D27D4EB4F))
            at = np.flatnonzero(inside)
            times, _ = _repeats(window[at], row_of_word[at])
            twice = at[times > 1]
            for k in range(3):
                covered[twice + k] = True
        n = len(texts)
        yield {"n_words": n_words,
               "word_chars": _per_text(chars, offsets),
               "n_symbols": _per_text(_IS_SYMBOL[data], offsets),
               "n_dup_lines": np.bincount(row_of_line[again], minlength=n),
               "n_repeat_words": np.bincount(row_of_word[covered], minlength=n),
               "n_lines": np.bincount(row_of_line, minlength=n)}


def _column_counts(column: pa.Array) -> dict[str, np.ndarray]:
    parts = list(text_counts(column))
    return {c: np.concatenate([p[c] for p in parts]) if parts else np.empty(0, dtype=np.int64)
            for c in COUNTS}


def _base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < MIN_WORDS) | \
        (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts of every whole text (null: no words), and ``base_failed``."""
    def count(batches):
        for batch in batches:
            counts = _column_counts(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(counts[c], pa.int64()) for c in COUNTS],
                 pa.array(_base_failed(counts))], ["doc_id", *COUNTS, "base_failed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS)
        + ", base_failed boolean")


# Each group of shares gets a forest and a limit of its own, so that one harmless oddity,
# say a repeated address line, doesn't hide another that marks bad text.
SHARE_GROUPS = (*((s,) for s in SHARES), SHARES)
SMALLEST_SHARE = 0.001


def shares(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The length-independent statistics named in ``SHARES``, as logarithms.

    A text without words counts as 0; shares far below ``SMALLEST_SHARE`` hardly differ.
    """
    words = np.maximum(counts["n_words"], 1)
    plain = {"mean_word_chars": counts["word_chars"] / words,
             "symbols_per_word": counts["n_symbols"] / words,
             "dup_line_share": counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
             "repeat_share": counts["n_repeat_words"] / words}
    return {c: np.log(v + SMALLEST_SHARE) for c, v in plain.items()}


def _expected_path(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search in a binary tree of ``n`` rows."""
    m = np.maximum(n, 2)
    return np.where(n < 2, 0.0, 2 * (np.log(m - 1 + 1e-9) + 0.5772156649) - 2 * (m - 1) / m).clip(0)


@dataclass
class IsolationForest:
    """Random trees over a few columns; ``path_lengths`` is small for rows that stand out.

    The trees cut the range of the columns at random, ``depth`` times one below the other.
    Then every row is counted in the leaf it falls into. A row's path ends where its part of
    the tree holds no more than one row in ``rows``, so lengths don't depend on the number of
    rows. ``column`` and ``value`` hold a tree's cuts level by level, ``path`` its leaves.
    """

    column: np.ndarray
    value: np.ndarray
    path: np.ndarray | None = None

    @classmethod
    def grow(cls, low: np.ndarray, high: np.ndarray, n_trees: int = 100, depth: int = 8,
             seed: int = 7) -> IsolationForest:
        rng = np.random.default_rng(seed)
        low, high = (np.tile(np.asarray(x, dtype=float), (n_trees, 1, 1)) for x in (low, high))
        columns, values = [], []
        for _ in range(depth):
            weight = rng.random(low.shape) * (high > low)
            column = weight.argmax(axis=2)
            at = column[:, :, None]
            value = rng.uniform(np.take_along_axis(low, at, 2), np.take_along_axis(high, at, 2))
            columns.append(column)
            values.append(value[:, :, 0])
            below, above = high.copy(), low.copy()
            np.put_along_axis(below, at, value, 2)
            np.put_along_axis(above, at, value, 2)
            low = np.stack([low, above], axis=2).reshape(n_trees, -1, low.shape[2])
            high = np.stack([below, high], axis=2).reshape(low.shape)
        return cls(np.concatenate(columns, axis=1), np.concatenate(values, axis=1))

    @classmethod
    def fit(cls, rows: np.ndarray) -> IsolationForest:
        forest = cls.grow(rows.min(axis=0), rows.max(axis=0))
        return forest.counted(forest.leaf_counts(rows))

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree the leaf of every row."""
        every, inner = np.arange(len(rows)), self.column.shape[1]
        for column, value in zip(self.column, self.value, strict=True):
            at = np.zeros(len(rows), dtype=np.int64)
            while len(at) and at[0] < inner:
                at = 2 * at + 1 + (rows[every, column[at]] > value[at])
            yield at - inner

    def leaf_counts(self, rows: np.ndarray) -> np.ndarray:
        n = self.column.shape[1] + 1
        return np.stack([np.bincount(leaf, minlength=n) for leaf in self.leaves(rows)])

    def counted(self, counts: np.ndarray, rows: int = 256) -> IsolationForest:
        """The forest with the path lengths that follow from the rows in each leaf."""
        n_trees, n_leaves = counts.shape
        depth = n_leaves.bit_length() - 1
        share = counts * min(1.0, rows / max(counts[0].sum(), 1))
        path = depth + _expected_path(share)
        for level in range(depth, -1, -1):
            held = share.reshape(n_trees, 1 << level, -1).sum(axis=2)
            path = np.where(np.repeat(held <= 1, n_leaves >> level, axis=1), level, path)
        return IsolationForest(self.column, self.value, path)

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path lengths, in thousandths so that equal ones can be counted."""
        total = np.zeros(len(rows))
        for path, leaf in zip(self.path, self.leaves(rows), strict=True):
            total += path[leaf]
        return np.round(total / len(self.path), 3)


def best_limit(paths: np.ndarray, good: np.ndarray, bad: np.ndarray,
               max_good_lost: float) -> tuple[float, float]:
    """``gain, limit``: the path length that best parts labelled bad rows from good ones.

    ``good`` and ``bad`` count the rows of each of the ascending ``paths``. The gain is the
    share of bad rows below the limit, less twice that of good ones; limits that lose more than
    ``max_good_lost`` of the good rows don't count.
    """
    lost, caught = np.cumsum(good) / max(good.sum(), 1), np.cumsum(bad) / max(bad.sum(), 1)
    gain = np.where(lost <= max_good_lost, caught - 2 * lost, -1.0)
    best = int(np.argmax(gain))
    above = paths[best + 1] if best + 1 < len(paths) else paths[best] + 1.0
    return float(gain[best]), float((paths[best] + above) / 2)


def _stack(values: dict[str, np.ndarray], group: tuple[str, ...]) -> np.ndarray:
    return np.stack([values[c] for c in group], axis=1)


@dataclass
class OddityRules:
    """Forests over groups of shares, each with the path length below which a row is odd."""

    rules: list[tuple[tuple[str, ...], IsolationForest, float]]

    def odd(self, values: dict[str, np.ndarray]) -> np.ndarray:
        out = np.zeros(len(values[SHARES[0]]), dtype=bool)
        for group, forest, limit in self.rules:
            out |= forest.path_lengths(_stack(values, group)) < limit
        return out


def _batch_shares(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return shares({c: batch.column(c).to_numpy() for c in COUNTS})


def fit_forests(passed: DataFrame) -> list[IsolationForest]:
    """A forest for each of ``SHARE_GROUPS``, from every row; none for an empty table.

    One pass finds the range of each share, a second counts the rows in all leaves. The
    driver gets the sums only: a row per share and a row per leaf.
    """
    def extent(batches):
        for batch in batches:
            for i, v in enumerate(_batch_shares(batch).values()):
                if len(v):
                    yield pa.RecordBatch.from_pydict({"i": [i], "low": [v.min()], "high": [v.max()]})

    ranges = (passed.mapInArrow(extent, "i long, low double, high double").groupBy("i")
              .agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("i").toPandas())
    if not len(ranges):
        return []
    low, high = (dict(zip(SHARES, ranges[c], strict=True)) for c in ("low", "high"))
    forests = [IsolationForest.grow([low[c] for c in g], [high[c] for c in g])
               for g in SHARE_GROUPS]

    def count(batches):
        total = 0
        for batch in batches:
            values = _batch_shares(batch)
            total = total + np.stack([f.leaf_counts(_stack(values, g))
                                      for g, f in zip(SHARE_GROUPS, forests, strict=True)])
        leaf = np.flatnonzero(total)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"leaf": leaf, "n": total.ravel()[leaf]})

    found = (passed.mapInArrow(count, "leaf long, n long").groupBy("leaf")
             .agg(F.sum("n").alias("n")).toPandas())
    shape = (len(forests), len(forests[0].column), forests[0].column.shape[1] + 1)
    counts = np.zeros(int(np.prod(shape)), dtype=np.int64)
    counts[found["leaf"]] = found["n"]
    return [f.counted(c) for f, c in zip(forests, counts.reshape(shape), strict=True)]


def fit_rules(stats: DataFrame, labels: DataFrame, max_good_lost: float = 0.005,
              min_gain: float = 0.02) -> OddityRules:
    """Rules from all documents that pass the fixed limits and all labels of these.

    Takes the group that parts good from bad best, then the best for what is left. Without
    labelled rows of both kinds there are no rules, and nothing is odd.
    """
    passed = stats.where("NOT base_failed")
    forests = fit_forests(passed)
    if not forests:
        return OddityRules([])

    def measure(batches):
        for batch in batches:
            values = _batch_shares(batch)
            paths = [f.path_lengths(_stack(values, g))
                     for g, f in zip(SHARE_GROUPS, forests, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality").cast(pa.int32()), *map(pa.array, paths)],
                ["quality", *names])

    names = [f"path{i}" for i in range(len(SHARE_GROUPS))]
    known = labels.select("doc_id", "quality").where("quality IN (0, 1)").distinct()
    left = stored(passed.join(known, "doc_id").mapInArrow(
        measure, "quality int, " + ", ".join(f"{c} double" for c in names)), "labelled_paths")
    rules, open_groups = [], list(range(len(SHARE_GROUPS)))
    while open_groups:
        each = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(names[i]).alias("path"))
                                   for i in open_groups]))
        counts = (left.select("quality", each.alias("at")).groupBy("at.i", "at.path")
                  .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
                  .orderBy("i", "path").toPandas())
        if not counts["good"].sum() or not counts["bad"].sum():
            break
        limits = {i: best_limit(*(c[k].to_numpy() for k in ("path", "good", "bad")), max_good_lost)
                  for i, c in counts.groupby("i")}
        best = max(open_groups, key=lambda i: limits[i][0])
        gain, limit = limits[best]
        if gain < min_gain:
            break
        rules.append((SHARE_GROUPS[best], forests[best], limit))
        open_groups.remove(best)
        left = left.where(F.col(names[best]) >= limit)
    return OddityRules(rules)


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, with all their columns.

    Each row is judged where it lies, so no text is shuffled.
    """
    rules = fit_rules(stored(text_statistics(docs), "statistics"), labels)

    def keep(batches):
        for batch in batches:
            counts = _column_counts(batch.column("text"))
            yield batch.filter(pa.array(~_base_failed(counts) & ~rules.odd(shares(counts))))

    return docs.mapInArrow(keep, docs.schema)


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts of every document and whether it is kept.

    ``base_failed``: under 50 words, or more than half of the words lie in three-word
    windows that occur twice in the text. ``kept``: neither that nor odd by the forests.
    The forests count every document that passes the fixed limits, and their limits come from
    all ``labels`` of these (``doc_id``, ``quality`` 1 good, 0 bad). A null text has no words. Labels that are null or belong to no document are ignored, and without labels of
    both kinds only the fixed limits reject. Documents pass through one to one, so repeated
    rows stay repeated.
    """
    stats = stored(text_statistics(docs), "statistics")
    rules = fit_rules(stats, labels)

    def judge(batches):
        for batch in batches:
            values = shares({c: batch.column(c).to_numpy() for c in COUNTS})
            failed = batch.column("base_failed").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(~failed & ~rules.odd(values))],
                [*batch.schema.names, "kept"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stats.schema)
    return (stats.mapInArrow(judge, f"{schema}, kept boolean")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "kept", "n_lines"))
