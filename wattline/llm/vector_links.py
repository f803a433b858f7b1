"""Near-duplicate embeddings by an inverted multi-index.

Each half of a vector has a codebook of its own, and the product of the two is a fine grid
of cells. A vector visits cells from the nearest on, in the order of the summed distances
of its halves to them, until a neighbour right at the threshold would have been met with
the target probability. Vectors that meet are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.components import connected_components
from wattline.llm.groups import Forest, block_pairs, runs_of_keys
from wattline.llm.tables import stored

ROWS_PER_CELL = 200
MAX_CODES = 1024
COMPARED_ROWS = 1024
BLOCK_BYTES = 8 << 20


def unit_vectors(raw: list[bytes], dims: int, kind: str) -> np.ndarray:
    """Vectors as rows of length 1 in double precision, shorter ones padded with zeros."""
    out = np.zeros((len(raw), dims))
    for row, value in zip(out, raw, strict=True):
        part = np.frombuffer(value, dtype=kind)
        row[:len(part)] = part
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def _codebook(rows: np.ndarray, codes: int, rng: np.random.Generator) -> np.ndarray:
    """Lloyd's k-means; a code that loses all rows keeps its place."""
    centres = rows[rng.permutation(len(rows))[:codes]].copy()
    for _ in range(12):
        nearest = np.argmax(rows @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        counts = np.bincount(nearest, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return np.unique(centres, axis=0)


@dataclass
class MultiIndex:
    """Two codebooks and the distance up to which a vector visits cells."""

    codebooks: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    @classmethod
    def fit(cls, sample: np.ndarray, codes: int, cosine: float, recall: float,
            seed: int = 11) -> MultiIndex:
        """Trains the codebooks and sets the reach from simulated neighbours.

        Each sampled vector gets a neighbour at exactly ``cosine`` in a random direction, the
        hardest that must be found. The reach covers the cells of ``recall`` of them.
        """
        rng = np.random.default_rng(seed)
        half = sample.shape[1] // 2
        index = cls((_codebook(sample[:, :half], codes, rng),
                     _codebook(sample[:, half:], codes, rng)))
        away = rng.normal(size=sample.shape)
        away -= (away * sample).sum(axis=1, keepdims=True) * sample
        away /= np.maximum(np.sqrt((away * away).sum(axis=1, keepdims=True)), 1e-12)
        near = cosine * sample + np.sqrt(1 - cosine ** 2) * away
        rows = np.arange(len(sample))
        total = sum(d[rows, home] for (_, d), (home, _) in
                    zip(index.distances(sample), index.distances(near), strict=True))
        index.reach = float(np.quantile(total, recall)) + 1e-12
        return index

    def distances(self, rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half: the nearest code, and the squared distance to every code's region.

        The region of a code begins at the plane halfway between it and the nearest code.
        """
        half = self.codebooks[0].shape[1]
        out = []
        for part, codes in zip((rows[:, :half], rows[:, half:]), self.codebooks, strict=True):
            square = (codes ** 2).sum(axis=1) - 2 * part @ codes.T
            home = square.argmin(axis=1)
            apart = np.sqrt(((codes[:, None] - codes[None]) ** 2).sum(axis=2))
            np.fill_diagonal(apart, 1.0)
            lead = square - square[np.arange(len(rows)), home][:, None]
            out.append((home, (lead / (2 * apart[home])) ** 2))
        return out

    def visits(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``row, cell, is_home`` for the home cell of each vector and those it visits.

        The two lists of codes are walked from their nearest ends, so only pairs within
        reach are touched. Two vectors need to meet once, so a vector visits only cells
        numbered above its own.
        """
        (home1, d1), (home2, d2) = self.distances(rows)
        width = len(self.codebooks[1])
        home = home1 * width + home2
        order1, order2 = np.argsort(d1, axis=1), np.argsort(d2, axis=1)
        d1, d2 = np.take_along_axis(d1, order1, 1), np.take_along_axis(d2, order2, 1)
        found = [(np.arange(len(rows)), home)]
        for i in range(d1.shape[1]):
            open_rows = np.flatnonzero(d1[:, i] <= self.reach)
            if not len(open_rows):
                break
            for j in range(d2.shape[1]):
                open_rows = open_rows[d1[open_rows, i] + d2[open_rows, j] <= self.reach]
                if not len(open_rows):
                    break
                cell = order1[open_rows, i] * width + order2[open_rows, j]
                above = cell > home[open_rows]
                found.append((open_rows[above], cell[above]))
        row, cell = (np.concatenate(x) for x in zip(*found, strict=True))
        return row, cell, np.arange(len(row)) < len(rows)


def cell_links(vectors: np.ndarray, copies: np.ndarray, at_home: np.ndarray,
               blocks: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row of a cell: how many vectors it links to, and a row its links lead to.

    Visitors are compared with those at home but not with one another; if there are two
    blocks, only rows of different blocks are compared. So each pair is counted once over
    all cells and block pairs. ``copies`` says how many equal vectors a row stands for.
    """
    order = np.argsort(~at_home, kind="stable")
    vectors, copies, blocks = vectors[order], copies[order], blocks[order]
    hosts, n = int(at_home.sum()), len(order)
    counts, forest = np.zeros(n, dtype=np.int64), Forest(n)
    crossed = blocks.min() != blocks.max()
    for start in range(0, hosts, COMPARED_ROWS):
        stop = min(start + COMPARED_ROWS, hosts)
        linked = vectors[start:stop] @ vectors[start:].T >= cosine
        linked &= np.arange(start, n)[None] > np.arange(start, stop)[:, None]
        if crossed:
            linked &= blocks[start:][None] != blocks[start:stop][:, None]
        counts[start:stop] += linked @ copies[start:]
        counts[start:] += copies[start:stop] @ linked
        for row in np.flatnonzero(linked.any(axis=1)):
            others = start + np.flatnonzero(linked[row])
            for root in np.unique(forest.root[others]):
                forest.join(start + row, root)
    out_counts, out_root = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    out_counts[order], out_root[order] = counts, order[forest.root]
    return out_counts, out_root


def link_near_vectors(embeddings: DataFrame, cosine: float = 0.95, recall: float = 0.999,
                      sample_rows: int = 20_000) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row (``vec_id, embedding``).

    Two vectors link if their cosine in double precision is at least ``cosine``. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest ``vec_id``
    reachable by links, and ``kept`` marks the vector that has this id. A vector that is
    null, empty or zero, or that holds a null or a value that isn't finite, links with
    nothing; nor does a row without ``vec_id``, which is kept. Repeated rows count as further
    vectors. Vectors of unequal length compare as if padded with zeros. Other columns are
    ignored, and an empty table gives an empty result.

    The codebooks are fitted on at most ``sample_rows`` vectors, drawn by a hash of their
    ids; all vectors are indexed and all visit. Their number of codes follows the number of
    vectors, so cells stay small. Equal vectors are compared once and counted in full. Links
    found are exact; ``recall`` is the chance of meeting a neighbour right at the threshold,
    and closer ones are met more surely.
    """
    item = embeddings.schema["embedding"].dataType.elementType.simpleString()
    kind = "float32" if item == "float" else "float64"
    usable = F.col("vec_id").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                 & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0),
        F.lit(False))
    rows = embeddings.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    vectors = stored(rows.where("embedding IS NOT NULL").groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    total, dims = vectors.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    dims = max(dims or 0, 2)
    sample = [np.array(r[0], dtype=kind).tobytes() for r in
              vectors.orderBy(F.xxhash64("id")).limit(sample_rows).select("embedding").collect()]
    codes = int(min(max(np.sqrt(total / ROWS_PER_CELL), 1), MAX_CODES))
    index = MultiIndex.fit(unit_vectors(sample, dims, kind), codes, cosine, recall) \
        if sample else None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                column = batch.column("embedding")
                flat = column.flatten().to_numpy(zero_copy_only=False)
                ends = np.cumsum(column.value_lengths().to_numpy())
                raw = [v.astype(kind).tobytes() for v in np.split(flat, ends[:-1])]
                row, cell, at_home = index.visits(unit_vectors(raw, dims, kind))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row)),
                     batch.column("copies").take(pa.array(row)), pa.array(cell),
                     pa.array(at_home), pa.array(raw, pa.binary()).take(pa.array(row))],
                    ["id", "copies", "cell", "at_home", "vector"])

    keys = ["cell", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_of_keys(batches, keys):
            if group.num_rows < 2:
                continue
            blocks = group["block"].to_numpy()
            if blocks.min() == blocks.max() and group["low"][0] != group["high"][0]:
                continue
            ids = group["id"].to_numpy()
            counts, root = cell_links(
                unit_vectors(group["vector"].to_pylist(), dims, kind),
                group["copies"].to_numpy(), group["at_home"].to_numpy(), blocks, cosine)
            some = counts > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(ids[root[some]]), pa.array(counts[some])],
                ["a", "b", "n"])

    placed = vectors.mapInArrow(
        place, "id long, copies long, cell long, at_home boolean, vector binary")
    met = block_pairs(placed.withColumn("bytes", F.length("vector")), "cell", "bytes",
                      BLOCK_BYTES)
    links = stored(met.repartition(*keys).sortWithinPartitions(*keys)
                   .mapInArrow(compare, "a long, b long, n long"), "vector-links")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    classes = (vectors.join(counts, "id", "left")
               .join(connected_components(links.select("a", "b")), "id", "left")
               .select("embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"),
                       F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return (rows.join(classes, "embedding", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))
