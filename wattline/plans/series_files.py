"""The series table as files by day and meter, with a manifest of the current ones.

A run's rows go to a folder of their own, one subfolder per day, sorted by meter, so every
file holds a short range of meters. The manifest is a small table of the store with one row
per file: its day, path below the table's folder, rows, size, first and last meter. Committing
a new version of it is what makes files current, so a stopped write leaves the table as it was.

- Compaction reads and rewrites only days that were appended to since the last one.
- A lookup of one meter opens only files whose range of meters holds it.
- A storage report comes from the manifest alone.

Superseded files stay until an operator removes them. One job at a time may write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.operators.series import SERIES_COLUMNS, compact_timeseries
from wattline.sources.store import SERIES_SCHEMA, TableStore

MANIFEST = ("main", "series_files")
MANIFEST_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("first_id", T.StringType()),
    T.StructField("last_id", T.StringType()),
    T.StructField("compacted", T.BooleanType()),
])
ROWS_PER_FILE = 5_000_000


class SeriesFiles:
    """The series table of a store: ``id, ts, val, loaded_at, is_synthetic``.

    Rows without a meter are kept, and found by no lookup. Rows without a time share a day.
    """

    def __init__(self, store: TableStore, rows_per_file: int = ROWS_PER_FILE):
        self.store, self.rows_per_file = store, rows_per_file
        self.folder = store.table_path("main", "series")
        store.register(*MANIFEST, MANIFEST_SCHEMA)

    def manifest(self) -> DataFrame:
        """One row per current file."""
        return self.store.read(*MANIFEST)

    def _write(self, rows: DataFrame, compacted: bool) -> DataFrame:
        """Writes ``rows`` to a new folder; returns the manifest's rows for its files."""
        folder = f"{self.folder}/{uuid.uuid4().hex}"
        (rows.select(*SERIES_COLUMNS, F.to_date("ts").alias("day"))
         .repartitionByRange("day", "id", "ts").sortWithinPartitions("day", "id", "ts")
         .write.option("compression", "zstd").option("maxRecordsPerFile", self.rows_per_file)
         .partitionBy("day").parquet(folder))
        schema = T.StructType([*SERIES_SCHEMA.fields, T.StructField("day", T.DateType())])
        written = self.store.spark.read.schema(schema).parquet(folder)
        path = F.substring_index("_metadata.file_path", "/", -3)
        return written.groupBy("day", path.alias("path")).agg(
            F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes"),
            F.min("id").alias("first_id"), F.max("id").alias("last_id"),
            F.lit(compacted).alias("compacted"))

    def _commit(self, files: DataFrame) -> None:
        self.store.replace(*MANIFEST, files.coalesce(1))

    def _read(self, paths: DataFrame) -> DataFrame:
        found = [f"{self.folder}/{r[0]}" for r in paths.distinct().collect()]
        if not found:
            return self.store.spark.createDataFrame([], SERIES_SCHEMA)
        return self.store.spark.read.schema(SERIES_SCHEMA).parquet(*found)

    def append(self, rows: DataFrame) -> None:
        """Adds a run's rows; files that are already there stay as they are."""
        self._commit(self.manifest().unionByName(self._write(rows, compacted=False)))

    def read(self) -> DataFrame:
        """All rows. The driver lists day folders, not files: those of one run and day are
        current together or not at all."""
        return self._read(self.manifest().select(F.substring_index("path", "/", 2)))

    def read_meter(self, meter_id: str) -> DataFrame:
        """The rows of one meter, from the files that can hold it."""
        files = self.manifest().where(F.lit(meter_id).between(F.col("first_id"), F.col("last_id")))
        return self._read(files.select("path")).where(F.col("id") == meter_id)

    def compact(self) -> None:
        """Leaves one row per meter and time, as ``compact_timeseries`` picks it.

        Both rows of a repeated key lie in one day, so days without new rows are not read.
        """
        files = self.manifest()
        changed = files.where(~F.col("compacted")).select(F.col("day").alias("changed")).distinct()
        if changed.isEmpty():
            return
        same_day = F.col("day").eqNullSafe(F.col("changed"))
        stale = files.join(changed, same_day, "left_semi")
        rows = self._read(stale.select(F.substring_index("path", "/", 2)))
        self._commit(files.join(changed, same_day, "left_anti")
                     .unionByName(self._write(compact_timeseries(rows), compacted=True)))

    def storage(self) -> DataFrame:
        """Per day: files, rows, bytes, and whether rows wait for compaction."""
        return self.manifest().groupBy("day").agg(
            F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"),
            F.sum("bytes").alias("bytes"), F.bool_or(~F.col("compacted")).alias("appended_to"))
