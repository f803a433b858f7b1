"""Numbered records of CSV files that Spark reads in splits.

A line break inside quotes doesn't end a record, so a split alone can't tell whether it
begins inside quotes, nor how many records came before it. A first scan therefore counts
quotes and lines in every split, for either state at its beginning. Adding these counts up
along each file needs one small row per split, and gives every split its state and first
number for the second scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SPLIT = ("path", "start")


def _file_name() -> Column:
    """The name of the file that a row comes from, without the escapes of its URL."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Cuts batches so that each part is of one split, and tells whether that split is new."""
    last = None
    for batch in batches:
        split = batch.column("split").to_numpy()
        cuts = np.flatnonzero(split[1:] != split[:-1]) + 1
        for a, b in zip([0, *cuts], [*cuts, len(split)], strict=True):
            if b > a:
                yield split[a] != last, batch.slice(a, b - a)
                last = split[a]


def _open_quotes(batch: pa.RecordBatch, opened: int) -> np.ndarray:
    """Whether quotes are open (1) before each line and, one element more, after the last."""
    quotes = pc.count_substring(batch.column("value"), '"').to_numpy()
    return np.concatenate([[opened], opened + np.cumsum(quotes)]) & 1


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opened = 0
    for new, part in _parts(batches):
        state = _open_quotes(part, 0 if new else opened)
        inside = int(state[:-1].sum())
        opened = int(state[-1])
        yield pa.RecordBatch.from_arrays(
            [part.column(c).slice(0, 1) for c in _SPLIT]
            + [pa.array([n], pa.int64()) for n in (int(state[0]) ^ opened,
                                                   part.num_rows - inside, inside)],
            [*_SPLIT, "quotes", "outside", "inside"])


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opened = before = place = 0
    for new, part in _parts(batches):
        if new:
            opened, before = (part.column(c)[0].as_py() for c in ("opened", "before"))
            place = 0
        state = _open_quotes(part, opened)
        numbers = before + np.cumsum(1 - state[:-1])
        yield pa.RecordBatch.from_arrays(
            [part.column("source_file"), pa.array(numbers), part.column("start"),
             pa.array(place + np.arange(part.num_rows)),
             pa.array((state[:-1] | state[1:]).astype(bool)), part.column("value")],
            ["source_file", "line_no", "start", "place", "several", "record"])
        opened, before, place = int(state[-1]), int(numbers[-1]), place + part.num_rows


def read_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``source_file, line_no, record``: every record of CSV files as text, the header too.

    ``line_no`` is the record's place in its file, from 1; a line break inside quotes starts
    no new record. Large files are read by several tasks. Only records of several lines are
    shuffled, to put them together again. The state of all splits is broadcast: one row of
    some 100 bytes for each (128 MB by default).
    """
    lines = (spark.read.option("lineSep", "\n").text(paths)
             .select(_file_name().alias("source_file"), F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_block_start").alias("start"), "value")
             .withColumn("split", F.xxhash64(*_SPLIT)))
    counted = (lines.select(*_SPLIT, "split", "value")
               .mapInArrow(_count_lines, "path string, start long, quotes long, outside long, "
                                         "inside long"))
    # Lines are counted as if each split began outside quotes; if not, the counts trade places.
    splits = counted.groupBy(*_SPLIT).agg(*[F.sum(c).alias(c) for c in ("quotes", "outside",
                                                                       "inside")])
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    begun = F.when(F.col("opened") == 0, F.col("outside")).otherwise(F.col("inside"))
    states = (splits.withColumn("opened", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
              .withColumn("before", F.coalesce(F.sum(begun).over(earlier), F.lit(0)))
              .select(*_SPLIT, "opened", "before"))
    numbered = lines.join(F.broadcast(states), [*_SPLIT]).mapInArrow(
        _number_lines, "source_file string, line_no long, start long, place long, "
                       "several boolean, record string")
    parts = F.array_sort(F.collect_list(F.struct("start", "place", "record")))
    joined = (numbered.where("several").groupBy("source_file", "line_no")
              .agg(F.array_join(F.transform(parts, lambda p: p["record"]), "\n").alias("record")))
    return (numbered.where("NOT several").select("source_file", "line_no", "record")
            .unionByName(joined)
            .withColumn("record", F.regexp_replace("record", "\r$", "")))


def read_rows(spark: SparkSession, paths: str | Sequence[str],
              columns: Sequence[str]) -> DataFrame:
    """The records after each file's header as text ``columns``, with file and line number.

    Quotes around a field go, and doubled ones inside it become one. Fields that a record
    lacks are null, as are empty ones. Empty lines are left out, but have a number.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    fields = F.from_csv("record", schema, {"escape": '"', "multiLine": "true"})
    return (read_records(spark, paths).where("line_no > 1 AND record != ''")
            .select("source_file", "line_no", fields.alias("fields"))
            .select("source_file", "line_no", "fields.*"))
