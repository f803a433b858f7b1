"""Work on groups of rows of any size: cutting them into blocks, and joining members."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 48 << 20


def block_pairs(members: DataFrame, group: str, weight: str,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Adds ``block`` and ``low, high``: the block pairs in which a group's members meet.

    A group whose ``weight`` sums up to ``block_bytes`` at most is one pair (0, 0). A heavier
    one is cut into blocks by a hash of ``id``, and each member goes to every pair that holds
    its block, so any two members still meet. Groups of one member are left out.
    """
    sizes = members.groupBy(group).agg(
        F.greatest(F.ceil(F.sum(weight) / F.lit(block_bytes)), F.lit(1)).cast("int")
        .alias("blocks"), F.count(F.lit(1)).alias("in_group")).where("in_group > 1")
    return (members.join(sizes.drop("in_group"), group)
            .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other"))
            .withColumn("high", F.greatest("block", "other"))
            .drop("other", "blocks"))


class Forest:
    """Which members of a group are known to be connected."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: int, b: int) -> None:
        low, high = sorted((self.root[a], self.root[b]))
        if low != high:
            self.root[self.root == high] = low


def runs_of_keys(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Splits batches sorted by ``keys`` into one table per key, across batch borders."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, dtype=bool)
        for c in cols:
            change[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            key = tuple(c[a] for c in cols)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)
