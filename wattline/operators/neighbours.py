"""Next-row access per meter that stays balanced when one meter is huge.

A plain ``lead`` over ``Window.partitionBy('id')`` puts each meter in one task, so a
feeder meter that holds a tenth of all rows becomes a tenth of the job in a single task.
Here rows are hash-partitioned by ``(id, block)`` instead, a block being a few hours, which
also splits a crowded day. The only rows that need a neighbour from another block are the
last of each meter's block; their neighbour is the first row of the meter's next non-empty
block. Those first rows come from a per-block summary (about one row per six readings), are
shifted back one block with a per-meter window (one row per block), and are added to the
earlier block as sentinel rows. One ``lead`` over the ``(id, block)`` partitions then sees the
right successor everywhere, and the sentinels are dropped.

The full data is shuffled once; the summary is reduced before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import epoch_micros
from wattline.sources.store import new_run_folder

BLOCK = "_block"
BLOCK_HOURS = 3
_SENTINEL = "_sentinel"


def block_partitioned(df: DataFrame, key: str = "id", ts: str = "ts") -> DataFrame:
    """Adds the ``_block`` of ``ts`` and hash-partitions by ``(key, _block)``."""
    if BLOCK in df.columns:
        return df
    block = F.floor(epoch_micros(ts) / (BLOCK_HOURS * 3_600_000_000))
    return df.withColumn(BLOCK, block).repartition(key, BLOCK)


def with_next(df: DataFrame, key: str = "id", ts: str = "ts", val: str = "val",
              next_ts: str = "next_ts", next_val: str = "next_val",
              keep_block: bool = False) -> DataFrame:
    """Adds the time and value of the same key's next row, ordered by ``ts`` then ``val``.

    Both are null on a key's last row. Exact repeats are separate rows, each pointing at
    the next copy. Other columns pass through unchanged. A frame that already carries
    ``_block`` is taken as partitioned by ``(key, _block)``.
    """
    part = block_partitioned(df, key, ts)

    firsts = (part.groupBy(key, BLOCK)
              .agg(F.min(F.struct(F.col(ts).alias("t"), F.col(val).alias("v"))).alias("_f")))
    following = firsts.withColumn(
        "_nf", F.lead("_f").over(Window.partitionBy(key).orderBy(BLOCK)))
    sentinels = (following.where(F.col("_nf").isNotNull())
                 .select(key, BLOCK,
                         F.col("_nf.t").alias(ts),
                         F.col("_nf.v").alias(val),
                         F.lit(True).alias(_SENTINEL))
                 .repartition(key, BLOCK))

    rows = part.withColumn(_SENTINEL, F.lit(False))
    both = rows.unionByName(sentinels, allowMissingColumns=True)
    w = Window.partitionBy(key, BLOCK).orderBy(ts, val, _SENTINEL)
    out = (both
           .withColumn(next_ts, F.lead(ts).over(w))
           .withColumn(next_val, F.lead(val).over(w))
           .where(~F.col(_SENTINEL))
           .drop(_SENTINEL))
    return out if keep_block else out.drop(BLOCK)


def numbered(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Adds ``name``: the place of each row, from 0, in the order of ``keys`` over the table.

    The rows are dealt out in ranges, sorted and written. A row's number is its place in
    its partition plus the rows of the partitions before it, so the only step in one task
    reads one row for each partition.
    """
    ranges = df.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_place"))
    folder = new_run_folder(df.sparkSession, "numbered")
    ranges.write.option("compression", "zstd").parquet(folder)
    placed = df.sparkSession.read.schema(ranges.schema).parquet(folder)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_place"))
            .drop("_part", "_place", "_offset"))
