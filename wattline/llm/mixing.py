"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Each source's documents, in a fixed random order, are cut into blocks of equal size. A slot
of the mixed stream takes one block. Block i of a source with weight w may not start before
slot floor(i / w) and must be placed by slot ceil((i + 1) / w); among the blocks that may
start, the one with the earliest deadline goes first. All deadlines can then be met, so at
every point of the stream each source is within one block of its exact share.

Weights are taken exactly, as fractions. The schedule repeats itself after as many slots as
their common denominator, and only one such period is worked out, or less of it if a source
runs out before; every block's slot follows by arithmetic on the executors. When a source
runs out, the rest share the stream by their weights from that slot on. No document is
dropped or repeated.
"""

from __future__ import annotations

import heapq
import math
from array import array
from collections.abc import Mapping
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 500
BUCKETS_TOGETHER = 4096

PLAN_SCHEMA = "lane string, first long, blocks long, base long, quota long, " \
    "period long, releases array<long>, deadlines array<long>, slots array<long>"


def quotas(weights: Mapping[str, float]) -> dict[str, int]:
    """The smallest whole numbers in the exact ratio of the weights, read as decimals."""
    exact = {s: Fraction(str(w)) for s, w in weights.items()}
    whole = math.lcm(*(x.denominator for x in exact.values()))
    out = {s: int(x * whole) for s, x in exact.items()}
    common = math.gcd(*out.values())
    return {s: q // common for s, q in out.items()}


def one_period(quota: Mapping[str, int], left: Mapping[str, int]) -> dict[str, np.ndarray]:
    """Release, deadline and slot of each source's blocks, earliest deadline first.

    Ends after one period, or with the last block of the first source that runs out.
    """
    period = sum(quota.values())
    waiting = [(0, s, 0) for s in sorted(quota)]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots: dict[str, array] = {s: array("q") for s in quota}
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            release, s, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(i + 1) * period // quota[s]), s, i, release))
        deadline, s, i, release = heapq.heappop(ready)
        slots[s].extend((release, deadline, slot))
        if i + 1 == left[s]:
            break
        if i + 1 < quota[s]:
            heapq.heappush(waiting, ((i + 1) * period // quota[s], s, i + 1))
    return {s: np.array(x, dtype=np.int64).reshape(-1, 3) for s, x in slots.items()}


def plan_blocks(blocks: Mapping[str, int], weights: Mapping[str, float]) -> list[tuple]:
    """Rows of ``PLAN_SCHEMA``: where the blocks of each source go while no source runs out.

    Sources without a positive weight follow after all others, in equal shares.
    """
    left = {s: n for s, n in blocks.items() if n}
    done = dict.fromkeys(left, 0)
    base, rows = 0, []
    while left:
        quota = quotas({s: weights[s] for s in left if weights.get(s, 0) > 0} or
                       dict.fromkeys(left, 1))
        period = sum(quota.values())
        slots = one_period(quota, left)
        end = 1 + min((left[s] - 1) // q * period + int(slots[s][(left[s] - 1) % q, 2])
                      for s, q in quota.items() if (left[s] - 1) % q < len(slots[s]))
        for s, q in quota.items():
            placed = end // period * q + int(np.searchsorted(slots[s][:, 2], end % period))
            if placed:
                rows.append((s, done[s], placed, base, min(q, placed), min(period, end),
                             *slots[s].T.tolist()))
                done[s] += placed
                left[s] -= placed
        left = {s: n for s, n in left.items() if n}
        base += end
    return rows


def _ranked(rows: DataFrame, total: int) -> DataFrame:
    """Adds ``rank``: the place of a row in its lane, in the order of a hash of its id.

    Rows are numbered inside short ranges of the hash, and each range starts where the
    counts of those before it end. No task holds a whole lane.
    """
    buckets = max(1, -(-total // BUCKET_ROWS))
    rows = (rows.withColumn("key", F.shiftrightunsigned(F.xxhash64("doc.doc_id"), 1))
            .withColumn("bucket", F.floor(F.shiftright("key", 31) * F.lit(buckets)
                                          / F.lit(float(1 << 32))))
            .withColumn("part", F.floor(F.col("bucket") / BUCKETS_TOGETHER)))
    sizes = rows.groupBy("lane", "part", "bucket").agg(F.count(F.lit(1)).alias("n"))
    parts = sizes.groupBy("lane", "part").agg(F.sum("n").alias("n"))
    before = (Window.unboundedPreceding, -1)
    parts = parts.select("lane", "part", F.coalesce(F.sum("n").over(
        Window.partitionBy("lane").orderBy("part").rowsBetween(*before)), F.lit(0)).alias("p"))
    starts = sizes.select("lane", "part", "bucket", F.coalesce(F.sum("n").over(
        Window.partitionBy("lane", "part").orderBy("bucket").rowsBetween(*before)),
        F.lit(0)).alias("b")).join(parts, ["lane", "part"]).select(
        "lane", "bucket", (F.col("p") + F.col("b")).alias("start"))
    place = F.row_number().over(
        Window.partitionBy("lane", "bucket").orderBy("key", "doc.doc_id")) - 1
    return (rows.withColumn("place", place).join(starts, ["lane", "bucket"])
            .select("doc", "lane", (F.col("start") + F.col("place")).alias("rank")))


def schedule(docs: DataFrame, weights: Mapping[str, float] | None = None,
             block_rows: int = 32) -> DataFrame:
    """Every row of ``docs`` as ``doc`` with its ``lane``, ``block``, ``release``,
    ``deadline``, ``slot`` and ``place`` in the block.

    ``weights`` gives each source's share of the stream; by default all are equal. A null
    source counts as the empty name. Only the number of rows of each source reaches the
    driver; the plan it sends back is as long as the weights' common denominator, or as the
    stream if that is shorter. Repeated rows are scheduled one by one; an empty table gives
    an empty result.
    """
    rows = docs.select(F.struct("*").alias("doc"),
                       F.coalesce(docs["source"], F.lit("")).alias("lane"))
    counts = {r["lane"]: r["count"] for r in rows.groupBy("lane").count().collect()}
    share = dict.fromkeys(counts, 1.0) if weights is None else weights
    plan = docs.sparkSession.createDataFrame(
        plan_blocks({s: -(-n // block_rows) for s, n in counts.items()}, share),
        PLAN_SCHEMA)
    placed = (_ranked(rows, sum(counts.values()))
              .withColumn("block", F.floor(F.col("rank") / block_rows))
              .withColumn("place", F.col("rank") % block_rows).alias("r")
              .join(F.broadcast(plan).alias("p"), F.expr(
                  "r.lane = p.lane AND block >= first AND block < first + blocks")))
    at = "base + (block - first) div quota * period + {}[cast((block - first) % quota AS int)]"
    return placed.select(
        "doc", "r.lane", "block", F.expr(at.format("releases")).alias("release"),
        F.expr(at.format("deadlines")).alias("deadline"),
        F.expr(at.format("slots")).alias("slot"), "place")


def mixed(docs: DataFrame, weights: Mapping[str, float] | None = None,
          block_rows: int = 32) -> DataFrame:
    """``docs`` in the order of the mixed stream; written files keep it by their names."""
    return schedule(docs, weights, block_rows).orderBy("slot", "place").select("doc.*")
