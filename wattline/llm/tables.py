"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.sources.store import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back.

    It cuts the lineage: a lost executor costs a read of these files, not a new run of the
    steps before them.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, n: int) -> DataFrame:
    """Up to ``n`` rows of ``df``, the first in the order of a hash of ``key``.

    Rows are first thinned out where they lie, to about twice ``n``, so that what reaches one
    task (or the driver) doesn't grow with the table.
    """
    share = min(1.0, 2 * n / max(df.count(), 1) + 1e-6)
    place = F.xxhash64(F.lit(17), F.col(key))
    near = df if share == 1.0 else df.where(F.pmod(place, F.lit(1 << 40)) < int(share * (1 << 40)))
    return near.orderBy(F.pmod(place, F.lit(1 << 40)), key).limit(n)


def with_position(df: DataFrame, name: str = "position") -> DataFrame:
    """Adds a whole number that grows in the order in which the rows of ``df`` were written.

    ``df`` reads Parquet files that Spark wrote. A scan takes large files first, so the order
    is that of the numbers in their names (task, then file of the task) and of the rows in
    each. Positions are unique but not dense.
    """
    def number(pattern: str) -> Column:
        return F.regexp_extract("_metadata.file_name", pattern, 1).cast("long")

    return df.withColumn(name, F.shiftleft(number(r"^part-(\d+)"), 42)
                         + F.shiftleft(number(r"-c(\d+)\."), 32)
                         + F.col("_metadata.row_index"))
