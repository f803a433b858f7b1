"""Loading jobs: CSV ingest to yearly Parquet, the raw store table and the normalized layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions import device_uuid
from wattline.operators.devices import derive_devices
from wattline.operators.neighbours import numbered
from wattline.plans.concurrent import run_together
from wattline.sources.halfhourly import STUDY_YEARS, clean_readings, rejected_files
from wattline.sources.store import READINGS_SCHEMA, TableStore, check_schema, \
    new_run_folder, truncate_tables

ROW_GROUP_ROWS = 1_000_000
MAX_NAME_LENGTH = 255


def _files_of_year(spark: SparkSession, path: str, year: int) -> set[str]:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/year={year}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {f.getPath().getName() for f in fs.listStatus(folder)} if fs.exists(folder) else set()


def write_yearly_parquet(readings: DataFrame, path: str, years: Sequence[int] = (),
                         row_group_rows: int = ROW_GROUP_ROWS) -> None:
    """zstd Parquet partitioned by ``year``; rewriting a year replaces only that year.

    Each of ``years`` is replaced even if ``readings`` has no row of it: then it ends empty.

    Range partitioning on ``(year, id, ts)`` spreads a year over many tasks (a hot meter
    too) and gives each file a narrow id range, so row-group statistics prune meter
    lookups.
    """
    spark = readings.sparkSession
    before = {y: _files_of_year(spark, path, y) for y in years}
    (readings.repartitionByRange("year", "id", "ts").sortWithinPartitions("year", "id", "ts")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd")
     .option("parquet.block.row.count.limit", str(int(row_group_rows)))
     .partitionBy("year").parquet(path))
    for year, files in before.items():
        if files and files == _files_of_year(spark, path, year):
            (readings.where("false").drop("year").coalesce(1)
             .write.mode("overwrite").parquet(f"{path}/year={year}"))


def read_yearly_parquet(spark: SparkSession, path: str,
                        years: Sequence[int] | None = None) -> DataFrame:
    """Yearly readings; listing ``years`` prunes the other partitions unread."""
    df = spark.read.parquet(path)
    if years is not None:
        df = df.where(F.col("year").isin(*[int(y) for y in years]))
    return df


def ingest_halfhourly(lines: DataFrame, out_path: str,
                      years: Sequence[int] = STUDY_YEARS) -> DataFrame:
    """Cleans text lines into yearly Parquet at ``out_path/readings``.

    Rejected files with their first offending line go to ``out_path/rejected_files``;
    ``validate_lines`` reports every single line. A rerun replaces all of ``years``. Returns
    the written readings.
    """
    spark = lines.sparkSession
    (rejected_files(lines).write.mode("overwrite").option("compression", "zstd")
     .parquet(f"{out_path}/rejected_files"))
    rejected = spark.read.schema("source_file string").parquet(f"{out_path}/rejected_files")
    write_yearly_parquet(clean_readings(lines, years, rejected), f"{out_path}/readings", years)
    schema = T.StructType([*READINGS_SCHEMA.fields, T.StructField("year", T.IntegerType())])
    return spark.read.schema(schema).parquet(f"{out_path}/readings")


def write_daily_parquet(daily: DataFrame, path: str) -> None:
    """One unpartitioned zstd Parquet data set, replacing an earlier one."""
    daily.write.mode("overwrite").option("compression", "zstd").parquet(path)


def ingest_daily(daily: DataFrame, out_path: str) -> DataFrame:
    """The daily feed written unchanged as Parquet; returns what was written."""
    write_daily_parquet(daily, out_path)
    return daily.sparkSession.read.parquet(out_path)


def load_store_readings(readings: DataFrame, store: TableStore) -> DataFrame:
    """Empties the raw table, then appends every row, clustered by meter and time.

    The batch is refused before anything is written unless its columns are
    ``id string, ts timestamp_ntz, val float``. Range partitioning on ``(id, ts)`` splits a
    hot meter over several files instead of one.
    """
    batch = readings.select(*[c for c in readings.columns])
    check_schema(batch, READINGS_SCHEMA)
    truncate_tables(store, [("raw", "readings")])
    clustered = batch.repartitionByRange("id", "ts")
    store.append("raw", "readings", clustered, sort_within=["id", "ts"])
    return store.read("raw", "readings")


def split_for_normalized_load(readings: DataFrame,
                              measurements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New measurements and quarantined rows of a batch of readings.

    Exact repeats count once. A meter whose name exceeds 255 characters is rejected
    whole (rule ``name_length``); a ``(meter, ts)`` holding different values is rejected
    with all its rows, and so is a new value for a key that ``measurements`` holds (rule
    ``key_conflict``). Batch and stored rows meet in one shuffle, by ranges of device and
    time; what is left of them is written once for both outputs and keeps those ranges.
    """
    too_long = F.length("id") > MAX_NAME_LENGTH
    accepted = readings.where(~too_long)
    # A number in the order of the device ids stands for both texts, so that rows are small to
    # shuffle and sort. The table of numbers has one row per meter.
    meters = F.broadcast(numbered(derive_devices(accepted), ["id"], "meter").select(
        F.col("id").alias("device_id"), "name", "meter"))
    batch = accepted.join(meters, F.col("id") == F.col("name")).select(
        "meter", "ts", "val", F.lit(False).alias("stored"))
    held = measurements.join(meters, "device_id").select(
        "meter", "ts", "val", F.lit(True).alias("stored"))
    # All windows share one order, so that Spark passes over the rows once.
    key = Window.partitionBy("meter", "ts").orderBy("stored", "val")
    whole = key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    new, old = F.expr("if(stored, null, val)"), F.expr("if(stored, val, null)")
    rows = (batch.unionByName(held).repartitionByRange("meter", "ts")
            .withColumns({"nth": F.row_number().over(key),
                          "low": F.min(new).over(whole), "high": F.max(new).over(whole),
                          "known": F.max("stored").over(whole), "old": F.max(old).over(whole)})
            .withColumn("conflict", F.expr("NOT low <=> high"))
            .where("NOT stored AND (conflict OR nth = 1 AND NOT (known AND low <=> old))")
            .join(meters, "meter")
            .select("device_id", F.col("name").alias("id"), "ts",
                    F.expr("if(conflict, val, low)").alias("val"),
                    F.expr("conflict OR known").alias("rejected")))
    folder = new_run_folder(readings.sparkSession, "normalized_rows")
    rows.write.option("compression", "zstd").parquet(folder)
    split = readings.sparkSession.read.schema(rows.schema).parquet(folder)
    quarantined = (
        readings.where(too_long).select(F.lit("name_length").alias("rule"), "id", "ts", "val")
        .unionByName(split.where("rejected")
                     .select(F.lit("key_conflict").alias("rule"), "id", "ts", "val")))
    return split.where("NOT rejected").select("device_id", "ts", "val"), quarantined


def load_normalized_layout(readings: DataFrame, store: TableStore) -> DataFrame:
    """Loads a batch into the device dimension and the measurement facts.

    Absent devices are inserted before their measurements and existing device rows win. A
    stored measurement stays; a new value for its key is quarantined as a ``key_conflict``,
    and an equal one is skipped. Rejected rows go to the quarantine table with the violated
    rule, unless an equal row is there already, so a rerun adds nothing twice. Returns the
    measurement table after the load.
    """
    batch = readings.select("id", "ts", "val")
    existing = store.read("core", "devices")
    meters = batch.where(F.length("id") <= MAX_NAME_LENGTH).select("id")
    fresh_devices = derive_devices(meters).join(existing.select("id"), "id", "left_anti")

    # Devices go in while the batch's keys are checked; facts follow their devices.
    _, (fresh, quarantined) = run_together(
        lambda: store.append("core", "devices", fresh_devices, sort_within=["id"]),
        lambda: split_for_normalized_load(batch, store.read("core", "measurements")))

    held = store.read("core", "quarantine").alias("h")
    quarantined = quarantined.alias("q").join(
        held, F.expr("q.rule = h.rule AND q.id <=> h.id AND q.ts <=> h.ts AND q.val <=> h.val"),
        "left_anti")
    # The checked rows are in order of device and time already.
    run_together(
        lambda: store.append("core", "measurements", fresh),
        lambda: store.append("core", "quarantine", quarantined))
    return store.read("core", "measurements")


def insert_new_devices(readings: DataFrame, store: TableStore) -> DataFrame:
    """Appends only devices whose UUID the dimension lacks; returns the dimension."""
    existing = store.read("core", "devices")
    fresh = derive_devices(readings.select("id")).join(existing.select("id"), "id",
                                                       "left_anti")
    store.append("core", "devices", fresh, sort_within=["id"])
    return store.read("core", "devices")


def reconcile_layouts(store: TableStore) -> DataFrame:
    """Per meter: where each row of the raw table went in the normalized layout.

    ``written`` counts measurements, ``repeated`` the further copies of readings that have one
    value, ``conflicting`` rows rejected for different values at one time, ``too_long`` rows
    rejected for the length of the name. ``lost`` is what remains of ``raw_rows``: readings that
    neither the measurements nor the quarantine hold (below 0: rows that the raw table lacks).
    Both layouts must hold one load of the same rows.
    """
    energy = F.sum(F.col("val").cast("double"))
    single = F.expr(f"min_val <=> max_val AND length(id) <= {MAX_NAME_LENGTH}")
    raw = (store.read("raw", "readings").repartitionByRange("id", "ts").groupBy("id", "ts")
           .agg(F.count(F.lit(1)).alias("n"), energy.alias("kwh"),
                F.min("val").alias("min_val"), F.max("val").alias("max_val"))
           .groupBy("id").agg(F.sum("n").alias("raw_rows"), F.sum("kwh").alias("raw_kwh"),
                              F.sum(F.when(single, F.col("n") - 1).otherwise(0)).alias("repeated")))
    facts = store.read("core", "measurements").groupBy("device_id").agg(
        F.count(F.lit(1)).alias("written"), energy.alias("written_kwh"))
    rejected = store.read("core", "quarantine").groupBy("id").agg(
        F.count_if(F.col("rule") == "key_conflict").alias("conflicting"),
        F.count_if(F.col("rule") == "name_length").alias("too_long"))
    joined = (raw.withColumn("device_id", device_uuid("id")).join(facts, "device_id", "left")
              .join(rejected, "id", "left").na.fill(0, ["written", "conflicting", "too_long"])
              .na.fill(0.0, ["written_kwh"]))
    return joined.select(
        "id", "raw_rows", "written", "repeated", "conflicting", "too_long", "raw_kwh",
        "written_kwh",
        F.expr("raw_rows - written - repeated - conflicting - too_long").alias("lost"))
