"""A table store of Parquet folders under one root, with atomic replacement.

Layout: ``{root}/{database}/{table}/v{n:08d}/`` holds version ``n`` of a table. A version
counts once Spark's commit marker ``_SUCCESS`` exists in it, and readers take the newest
such version, so a replacement becomes visible only after it is fully written (the
write-then-swap the store needs without a transactional table format). Appends add
files to the current version. The store never deletes data: superseded versions stay
until an operator removes them.

The root should be a shared file system for a cluster (the one named by
``spark.checkpoint.dir`` is used by the jobs when no root is given).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{8})$")

READINGS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("val", T.FloatType()),
])

DEVICES_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

MEASUREMENTS_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("val", T.FloatType()),
])

SERIES_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("val", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("is_synthetic", T.BooleanType()),
])

PARTICIPANTS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("p_max", T.DoubleType()),
    T.StructField("scaling_factor", T.DoubleType()),
])

PROFILE_SCHEMA = T.StructType([
    T.StructField("dt", T.DateType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("val", T.DoubleType()),
])

GAPS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("gap_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("next_ts", T.TimestampNTZType()),
    T.StructField("val", T.DoubleType()),
    T.StructField("next_val", T.DoubleType()),
])

GAP_DAYS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("gap_id", T.LongType()),
    T.StructField("dt", T.DateType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("end_ts", T.TimestampNTZType()),
])

GAP_POINTS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("gap_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("val", T.DoubleType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("val", T.FloatType()),
])

# Every table of the store: database, table and schema.
TABLES = {
    ("raw", "readings"): READINGS_SCHEMA,
    ("core", "devices"): DEVICES_SCHEMA,
    ("core", "measurements"): MEASUREMENTS_SCHEMA,
    ("core", "quarantine"): QUARANTINE_SCHEMA,
    ("main", "participants"): PARTICIPANTS_SCHEMA,
    ("profile", "standard_load_profile"): PROFILE_SCHEMA,
    ("gaps", "gaps"): GAPS_SCHEMA,
    ("gaps", "gap_days"): GAP_DAYS_SCHEMA,
    ("gaps", "gap_bounds"): GAP_POINTS_SCHEMA,
    ("gaps", "fills"): GAP_POINTS_SCHEMA,
    ("main", "timeseries"): SERIES_SCHEMA,
}

# Child tables are emptied before the tables they reference.
TRUNCATE_ORDER = (("core", "measurements"), ("core", "devices"), ("raw", "readings"))


def work_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read back (lineage cut).

    The folder is the one named by ``spark.checkpoint.dir``; it is handed to the Spark
    context when the context has none yet.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/wattline/{job}-{uuid.uuid4().hex[:12]}"


class SchemaMismatch(ValueError):
    """A batch whose columns do not have the table's names and types."""


def check_schema(df: DataFrame, schema: T.StructType) -> None:
    """Raises ``SchemaMismatch`` unless ``df`` has exactly the schema's names and types."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in schema.fields]
    if got != want:
        raise SchemaMismatch(f"batch columns {got} do not match {want}")


class TableStore:
    """Versioned Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.extra_tables: dict[tuple[str, str], T.StructType] = {}

    # -- file system -------------------------------------------------------------
    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def _exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    # -- versions ----------------------------------------------------------------
    def table_path(self, database: str, table: str) -> str:
        return f"{self.root}/{database}/{table}"

    def versions(self, database: str, table: str) -> list[int]:
        """Committed versions, oldest first."""
        base = self.table_path(database, table)
        out = []
        for name in self._children(base):
            m = _VERSION.match(name)
            if m and self._exists(f"{base}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def _version_path(self, database: str, table: str, version: int) -> str:
        return f"{self.table_path(database, table)}/v{version:08d}"

    def current_path(self, database: str, table: str) -> str | None:
        v = self.versions(database, table)
        return self._version_path(database, table, v[-1]) if v else None

    def _next_path(self, database: str, table: str) -> str:
        base = self.table_path(database, table)
        taken = [int(m.group(1)) for m in (_VERSION.match(n) for n in self._children(base))
                 if m]
        return self._version_path(database, table, (max(taken) + 1) if taken else 1)

    def exists(self, database: str, table: str) -> bool:
        return bool(self.versions(database, table))

    def schema_of(self, database: str, table: str) -> T.StructType:
        return self.extra_tables.get((database, table)) or TABLES[(database, table)]

    def known_tables(self) -> list[tuple[str, str]]:
        """The standard tables plus registered ones."""
        return list(TABLES) + [t for t in self.extra_tables if t not in TABLES]

    def register(self, database: str, table: str, schema: T.StructType) -> None:
        """Adds a table beyond the store's standard ones."""
        self.extra_tables[(database, table)] = schema

    # -- operations --------------------------------------------------------------
    def read(self, database: str, table: str) -> DataFrame:
        """The current version; an empty frame with the table's schema if none."""
        schema = self.schema_of(database, table)
        path = self.current_path(database, table)
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def replace(self, database: str, table: str, df: DataFrame,
                sort_within: Iterable[str] = (), version: int | None = None) -> str:
        """Writes ``df`` as a new version; it becomes current once fully written.

        With ``version`` the version number is fixed by the caller (a stream's batch id),
        and a version already committed is left as it is, so replaying a batch is a no-op.
        """
        schema = self.schema_of(database, table)
        out = df.select(*[f.name for f in schema.fields])
        keys = list(sort_within)
        if keys:
            out = out.sortWithinPartitions(*keys)
        if version is None:
            path = self._next_path(database, table)
            mode = "errorifexists"
        else:
            path = self._version_path(database, table, version)
            if self._exists(f"{path}/_SUCCESS"):
                return path
            mode = "overwrite"
        out.write.mode(mode).option("compression", "zstd").parquet(path)
        return path

    def has_version(self, database: str, table: str, version: int) -> bool:
        return version in self.versions(database, table)

    def create(self, database: str, table: str, replace: bool = False) -> None:
        """An empty typed table, unless it exists and ``replace`` is false."""
        if replace or not self.exists(database, table):
            empty = self.spark.createDataFrame([], self.schema_of(database, table))
            self.replace(database, table, empty)

    def truncate(self, database: str, table: str) -> None:
        """Empties a table by committing an empty version."""
        self.create(database, table, replace=True)

    def append(self, database: str, table: str, df: DataFrame,
               sort_within: Iterable[str] = ()) -> None:
        """Adds ``df`` to the current version (creating the table first if needed)."""
        schema = self.schema_of(database, table)
        check_schema(df.select(*[f.name for f in schema.fields]), schema)
        if not self.exists(database, table):
            self.create(database, table)
        out = df.select(*[f.name for f in schema.fields])
        keys = list(sort_within)
        if keys:
            out = out.sortWithinPartitions(*keys)
        out.write.mode("append").option("compression", "zstd") \
            .parquet(self.current_path(database, table))


def create_tables(store: TableStore, replace: bool = False) -> list[tuple[str, str]]:
    """Creates every table of the store (typed and empty); returns the tables made."""
    made = []
    for database, table in TABLES:
        if replace or not store.exists(database, table):
            store.create(database, table, replace=True)
            made.append((database, table))
    return made


def truncate_tables(store: TableStore,
                    tables: Iterable[tuple[str, str]] = TRUNCATE_ORDER) -> None:
    """Empties tables before a reload; measurements go before the devices they reference."""
    wanted = list(tables)
    ordered = [t for t in TRUNCATE_ORDER if t in wanted] + \
        [t for t in wanted if t not in TRUNCATE_ORDER]
    for database, table in ordered:
        store.truncate(database, table)
