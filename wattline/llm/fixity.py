"""Fixity audit of archived web records with Merkle trees.

Records are hashed where they lie. The hashes of each range of offsets in a file are hashed
in order, then those of neighbouring ranges, up to one hash for the file, for a group of
files and for the whole archive. Two replicas that agree in a node agree in all below it, so
the audit goes down only where hashes differ, until it reaches the records themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.tables import stored

RANGE_BYTES = 64 << 10
FAN_OUT_BITS = 4
FILE_GROUP_BITS = 12


def warc_records(pages: DataFrame, records_per_file: int = 1000) -> DataFrame:
    """Web pages as WARC response records: ``record_id, file, offset, record``.

    ``pages`` has a whole number ``page_id``, ``url`` and ``html``; null values are written as
    empty, and repeated pages one after the other. A file takes the pages of
    ``records_per_file`` consecutive ids, and one file those without an id.
    """
    body = F.coalesce("html", F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce("url", F.lit("")), F.lit("\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    number = F.floor(F.col("page_id") / records_per_file)
    rows = pages.select(F.col("page_id").alias("record_id"),
                        F.format_string("pages-%08d.warc", number).alias("file"),
                        F.encode(record, "UTF-8").alias("record"))
    before = (Window.partitionBy("file").orderBy("record_id", "record")
              .rowsBetween(Window.unboundedPreceding, -1))
    offset = F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0))
    return rows.select("record_id", "file", offset.alias("offset"), "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """``record_id, file, offset, hash``: the SHA-256 of every record; null for a null one."""
    return records.select("record_id", "file", "offset",
                          F.coalesce(F.sha2("record", 256), F.lit("")).alias("hash"))


def _joined(order: Column) -> Column:
    """One hash over the hashes of a group, in the order of ``order``."""
    pairs = F.sort_array(F.collect_list(F.struct(order.alias("at"), "hash")))
    return F.sha2(F.concat_ws(",", F.transform(
        pairs, lambda p: F.concat(p["at"].cast("string"), F.lit(":"), p["hash"]))), 256)


def merkle_levels(hashes: DataFrame, depth: int) -> list[DataFrame]:
    """The tree's levels from offset ranges up to the root: ``node, parent, hash``.

    A node covers at most 16 children, or the records of one range of ``RANGE_BYTES``.
    """
    group = F.pmod(F.xxhash64("file"), F.lit(1 << FILE_GROUP_BITS))
    level = (hashes.withColumn("node", F.struct(
        group.alias("files"), "file",
        F.shiftright("offset", RANGE_BYTES.bit_length() - 1).alias("part")))
        .groupBy("node").agg(_joined(F.struct("offset", "record_id")).alias("hash")))

    files, file, part = F.col("node.files"), F.col("node.file"), F.col("node.part")
    parents = [F.struct(files.alias("files"), file.alias("file"),
                        F.shiftright(part, FAN_OUT_BITS).alias("part"))] * depth
    nothing = F.lit(None).cast("string")
    parents.append(F.struct(files.alias("files"), nothing.alias("file"),
                            F.lit(0).cast("long").alias("part")))
    parents += [F.struct(F.shiftright(files, FAN_OUT_BITS).alias("files"),
                         nothing.alias("file"), F.lit(0).cast("long").alias("part"))
                ] * (FILE_GROUP_BITS // FAN_OUT_BITS)
    levels = []
    for parent in parents:
        level = stored(level.withColumn("parent", parent), "merkle")
        levels.append(level)
        level = (level.groupBy(F.col("parent").alias("above"))
                 .agg(_joined(F.col("node")).alias("hash"))
                 .withColumnRenamed("above", "node"))
    return [*levels, level.withColumn("parent", F.lit(None))]


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    same = F.col("a.hash").eqNullSafe(F.col("b.hash"))
    return (ours.alias("a").join(theirs.alias("b"), F.col("a.key") == F.col("b.key"), "full")
            .where(~same).select(F.coalesce("a.key", "b.key").alias("key")))


def audit_replica(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which ``replica`` departs from ``original``.

    Both have ``record_id, file, offset, record``. Returns ``record_id, file, offset,
    status`` (``altered``, ``missing`` or ``extra``) with ``expected`` and ``found`` hashes.
    A record is known by its file, offset and id; of exact repeats one missing copy is
    reported as such. Equal replicas, empty ones too, give no rows after one comparison.
    """
    ours = stored(record_hashes(original), "hashes")
    theirs = stored(record_hashes(replica), "hashes")
    last = max(t.agg(F.max("offset")).first()[0] or 0 for t in (ours, theirs))
    depth = max(0, -(-(last // RANGE_BYTES).bit_length() // FAN_OUT_BITS))
    trees = [merkle_levels(t, depth) for t in (ours, theirs)]

    def key(column: str) -> Column:
        return F.to_json(column).alias("key")

    suspects = None
    for a, b in zip(*map(reversed, trees), strict=True):
        if suspects is not None:
            a, b = (t.join(suspects, F.to_json("parent") == F.col("key"), "left_semi")
                    for t in (a, b))
        suspects = stored(_differing(a.select(key("node"), "hash"), b.select(key("node"), "hash")),
                          "suspects")
        if suspects.isEmpty():
            break

    node = F.to_json(F.struct(
        F.pmod(F.xxhash64("file"), F.lit(1 << FILE_GROUP_BITS)).alias("files"), "file",
        F.shiftright("offset", RANGE_BYTES.bit_length() - 1).alias("part")))
    keys = ["file", "offset", "record_id", "copy"]
    copy = F.row_number().over(Window.partitionBy("file", "offset", "record_id").orderBy("hash"))
    a, b = (t.join(suspects, node == F.col("key"), "left_semi").withColumn("copy", copy)
            .withColumnRenamed("hash", name)
            for t, name in ((ours, "expected"), (theirs, "found")))
    return (a.join(b, keys, "full").where("NOT expected <=> found")
            .select("record_id", "file", "offset",
                    F.when(F.isnull("found"), "missing").when(F.isnull("expected"), "extra")
                    .otherwise("altered").alias("status"), "expected", "found"))
