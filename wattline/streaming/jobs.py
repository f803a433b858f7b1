"""Streaming jobs over Parquet files arriving in a landing folder.

Every job reads its landing folder with Structured Streaming's file source, whose
checkpoint records which files were taken, so a restarted job neither skips nor repeats
a file. Output is written from ``foreachBatch`` under the batch id, so a batch replayed
after a failure rewrites its own output instead of adding to it:

- ingest writes ``{out}/readings/year=Y/batch=B`` (dynamic partition overwrite);
- table-maintaining jobs write new versions of the days that a batch touches (see
  ``DayTable``), and never overwrite a current one.

The runner ``run_available`` processes whatever has arrived and stops
(``availableNow``); a long-lived deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wattline.operators.gaps import gaps_between, join_runs, single_runs
from wattline.operators.series import SERIES_COLUMNS, compact_timeseries
from wattline.sources.halfhourly import STUDY_YEARS, clean_readings, rejected_files
from wattline.sources.store import READINGS_SCHEMA, SERIES_SCHEMA, TableStore

LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("lclid", T.StringType()),
    T.StructField("tstp", T.StringType()),
    T.StructField("energy", T.StringType()),
])

DAILY_TOTALS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("energy_count", T.LongType()),
    T.StructField("energy_sum", T.DoubleType()),
    T.StructField("energy_min", T.DoubleType()),
    T.StructField("energy_max", T.DoubleType()),
    T.StructField("energy_mean", T.DoubleType()),
])


def _source(spark: SparkSession, landing: str, schema: T.StructType,
            files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(landing)


def run_available(query: StreamingQuery) -> None:
    """Waits until an ``availableNow`` query has taken every arrived file."""
    query.awaitTermination()


# -- ingest ----------------------------------------------------------------------------
def ingest_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                  years: Sequence[int] = STUDY_YEARS, files_per_batch: int | None = None
                  ) -> StreamingQuery:
    """Cleans arriving CSV-line files as the batch ingest does, file by file.

    The file source never splits a file across batches, so rejecting a file for a bad
    line inside one batch is exact. Rejected files go to ``{out}/quarantine``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        clean = clean_readings(batch, years).withColumn("batch", F.lit(batch_id))
        (clean.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "zstd").partitionBy("year", "batch")
         .parquet(f"{out}/readings"))
        (rejected_files(batch).withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{out}/quarantine"))

    return (_source(spark, landing, LINES_SCHEMA, files_per_batch).writeStream
            .foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def ingested_readings(spark: SparkSession, out: str) -> DataFrame:
    """The readings an ingest stream wrote: ``id, ts, val, year``."""
    schema = T.StructType([*READINGS_SCHEMA.fields, T.StructField("year", T.IntegerType()),
                           T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).parquet(f"{out}/readings") \
        .select("id", "ts", "val", "year")


# -- table-maintaining streams ---------------------------------------------------------
DAY = "_day"


class DayTable:
    """A Parquet table partitioned by day, to which every batch adds new versions of days.

    Batch ``b`` writes the days that it touches to ``{path}/batch=b/_day=D``, merged from the
    newest versions of earlier batches. They count once the batch's ``_SUCCESS`` marker
    exists, and readers take the newest version of each day. Nothing that is current is ever
    overwritten: after a crash a replay starts from the same versions and writes the same
    rows. A table belongs to one stream checkpoint. Superseded versions stay until an
    operator removes them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def _found(self, pattern: str) -> list[str]:
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [s.getPath().toString() for s in fs.globStatus(p) or []]

    def _current(self, below: int | None) -> dict[str, str]:
        """The folder of the newest version of each day, of batches before ``below``."""
        batches = {int(p.split("/batch=")[-1].split("/")[0])
                   for p in self._found("batch=*/_SUCCESS")}
        newest: dict[str, tuple[int, str]] = {}
        for p in self._found(f"batch=*/{DAY}=*"):
            batch, day = p.split("/batch=")[-1].split(f"/{DAY}=")
            if int(batch) in batches and (below is None or int(batch) < below):
                newest[day] = max(newest.get(day, (-1, "")), (int(batch), p))
        return {day: p for day, (_, p) in newest.items()}

    def read(self, below: int | None = None, days: Collection[str] | None = None) -> DataFrame:
        """The current rows, or those before batch ``below``, of all or some ``days``."""
        paths = [p for day, p in sorted(self._current(below).items())
                 if days is None or day in days]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merge(self, rows: DataFrame, day: Column, batch_id: int,
              combine: Callable[[DataFrame], DataFrame]) -> None:
        """Writes ``combine`` of the stored and the new rows of each day in ``rows``.

        ``day`` gives a row's day. Only the list of touched days reaches the driver, and the rows
        are read for it only if the table holds any day. Days are dealt out to tasks by size, so
        a large one gets several files.
        """
        new = rows.where(day.isNotNull()).select(*self.schema.names)
        if held := set(self._current(batch_id)):
            days = {str(r[0]) for r in new.select(day).distinct().collect()}
            if not days:
                return
            if days & held:
                new = self.read(batch_id, days).unionByName(new)
        merged = combine(new)
        (merged.select(*self.schema.names, day.alias(DAY)).hint("rebalance", DAY)
         .write.mode("overwrite").option("compression", "zstd").partitionBy(DAY)
         .parquet(f"{self.path}/batch={batch_id}"))


def _maintain(source: DataFrame, checkpoint: str,
              write_batch: Callable[[DataFrame, int], None]) -> StreamingQuery:
    return (source.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _series_table(spark: SparkSession, store: TableStore) -> DayTable:
    return DayTable(spark, f"{store.root}/stream/timeseries", SERIES_SCHEMA)


def read_series(spark: SparkSession, store: TableStore) -> DataFrame:
    """The compacted series table a stream maintains."""
    return _series_table(spark, store).read()


def upsert_series_stream(spark: SparkSession, landing: str, store: TableStore,
                         checkpoint: str, files_per_batch: int | None = None
                         ) -> StreamingQuery:
    """Keeps the series table compacted as appended rows arrive.

    A batch is compacted together with the stored rows of the days that it touches.
    """
    table = _series_table(spark, store)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*SERIES_COLUMNS).withColumn("val", F.col("val").cast("double"))
        table.merge(rows, F.to_date("ts"), batch_id, compact_timeseries)

    return _maintain(_source(spark, landing, SERIES_SCHEMA_IN, files_per_batch), checkpoint,
                     write_batch)


SERIES_SCHEMA_IN = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("val", T.FloatType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("is_synthetic", T.BooleanType()),
])

_READING = T.StructType([T.StructField("ts", T.TimestampNTZType()),
                         T.StructField("val", T.FloatType())])
RUNS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("first", _READING),
    T.StructField("last", _READING),
])


def _run_table(spark: SparkSession, store: TableStore) -> DayTable:
    """The runs of readings. Tables that hold a row per half hour are read too: each is a run."""
    return DayTable(spark, f"{store.root}/stream/slots", RUNS_SCHEMA)


def read_gaps(spark: SparkSession, store: TableStore) -> DataFrame:
    """The gaps between the readings that a stream has taken so far."""
    return gaps_between(_run_table(spark, store).read())


def gap_detection_stream(spark: SparkSession, landing: str, store: TableStore,
                         checkpoint: str, files_per_batch: int | None = None
                         ) -> StreamingQuery:
    """Keeps the first and last reading of every run of readings without a gap, whatever the
    order of arrival. The gaps lie between them, so one closed by a late reading is gone."""
    table = _run_table(spark, store)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(single_runs(batch), F.to_date("first.ts"), batch_id, join_runs)

    return _maintain(_source(spark, landing, READINGS_SCHEMA, files_per_batch), checkpoint,
                     write_batch)


def _daily_table(spark: SparkSession, store: TableStore) -> DayTable:
    return DayTable(spark, f"{store.root}/stream/daily_energy", DAILY_TOTALS_SCHEMA)


def read_daily(spark: SparkSession, store: TableStore) -> DataFrame:
    """The daily totals a stream maintains."""
    return _daily_table(spark, store).read()


def daily_energy_stream(spark: SparkSession, landing: str, store: TableStore,
                        checkpoint: str, files_per_batch: int | None = None
                        ) -> StreamingQuery:
    """Maintains daily totals per meter; a batch's totals are added to those stored."""
    table = _daily_table(spark, store)

    def add(totals: DataFrame) -> DataFrame:
        return (totals.groupBy("id", "day")
                .agg(F.sum("energy_count").alias("energy_count"),
                     F.sum("energy_sum").alias("energy_sum"),
                     F.min("energy_min").alias("energy_min"),
                     F.max("energy_max").alias("energy_max"))
                .withColumn("energy_mean", F.col("energy_sum") / F.col("energy_count")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        v = F.col("val").cast("double")
        totals = (batch.groupBy("id", F.to_date("ts").alias("day"))
                  .agg(F.count(v).alias("energy_count"), F.sum(v).alias("energy_sum"),
                       F.min(v).alias("energy_min"), F.max(v).alias("energy_max"))
                  .withColumn("energy_mean", F.lit(None).cast("double")))
        table.merge(totals, F.col("day"), batch_id, add)

    return _maintain(_source(spark, landing, READINGS_SCHEMA, files_per_batch), checkpoint,
                     write_batch)
