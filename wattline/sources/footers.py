"""Storage statistics read from the footers of Parquet files.

The listing comes from Spark's ``binaryFile`` source without file contents; each file's
footer is then opened on an executor with PyArrow (``mapInPandas``), one file at a time,
so no data pages are read and nothing passes through the driver.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FOOTER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("data_compressed_bytes", T.LongType()),
    T.StructField("data_uncompressed_bytes", T.LongType()),
])


def utc_wall_clock(instant: str) -> F.Column:
    """A ``TIMESTAMP`` instant as the UTC wall clock in ``TIMESTAMP_NTZ``, whatever the
    session time zone."""
    seconds = (F.unix_micros(F.col(instant)) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + \
        F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def parquet_files(spark: SparkSession, root: str) -> DataFrame:
    """Every ``.parquet`` file under ``root``: ``path, length, modificationTime``."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").load(root)
            .select("path", "length", "modificationTime"))


def footer_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per Parquet file under ``root``: rows, compressed and uncompressed bytes, size on
    disk and modification time."""
    columns = [f.name for f in FOOTER_SCHEMA.fields]

    # Defined here so that it travels to the executors with the plan.
    def read_footers(batches):
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq
        for pdf in batches:
            out = []
            for path in pdf["path"]:
                fs, inner = pafs.FileSystem.from_uri(path)
                with fs.open_input_file(inner) as f:
                    md = pq.ParquetFile(f).metadata
                comp = uncomp = 0
                for g in range(md.num_row_groups):
                    rg = md.row_group(g)
                    uncomp += rg.total_byte_size
                    comp += sum(rg.column(c).total_compressed_size
                                for c in range(rg.num_columns))
                out.append((path, md.num_rows, comp, uncomp))
            yield pd.DataFrame(out, columns=columns)

    files = parquet_files(spark, root)
    stats = files.select("path").mapInPandas(read_footers, FOOTER_SCHEMA)
    return files.join(stats, "path")


def store_parts(spark: SparkSession, store) -> DataFrame:
    """The store's files as storage parts: ``database, table_name, part_name, active,
    engine, rows, bytes_on_disk, data_compressed_bytes, data_uncompressed_bytes,
    modification_time``. Files of a table's current version are active."""
    stats = footer_stats(spark, store.root)
    rel = F.regexp_extract("path", r"/([^/]+)/([^/]+)/(v\d{8})/([^/]+)$", 0)
    parts = stats.select(
        F.regexp_extract("path", r"/([^/]+)/([^/]+)/v\d{8}/[^/]+$", 1).alias("database"),
        F.regexp_extract("path", r"/([^/]+)/([^/]+)/v\d{8}/[^/]+$", 2).alias("table_name"),
        F.regexp_extract("path", r"/(v\d{8})/([^/]+)$", 1).alias("_version"),
        F.regexp_extract("path", r"/([^/]+)$", 1).alias("part_name"),
        F.lit("parquet").alias("engine"), "rows",
        F.col("length").alias("bytes_on_disk"), "data_compressed_bytes",
        F.col("data_uncompressed_bytes"),
        utc_wall_clock("modificationTime").alias("modification_time"),
        rel.alias("_rel"))
    current = spark.createDataFrame(
        [(db, t, f"v{store.versions(db, t)[-1]:08d}") for db, t in store.known_tables()
         if store.versions(db, t)],
        "database string, table_name string, _current string")
    return (parts.where(F.col("_rel") != "")
            .join(F.broadcast(current), ["database", "table_name"], "left")
            .withColumn("active", F.coalesce(F.col("_version") == F.col("_current"),
                                             F.lit(False)))
            .drop("_version", "_current", "_rel"))
