"""Raw half-hourly lines: parsing, the cleaning rules, rejected files and validation.

The input is one row per CSV line: ``source_file, line_no, lclid, tstp, energy``, all
fields as text (``read_halfhourly_lines`` builds it from CSV files). A line whose energy
is present but not a number rejects its whole file; other lines are kept when the energy
is present, the minute is 0 or 30 (seconds are not tested) and the year is a study year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions import energy_is_bad, energy_is_missing, energy_value, \
    parse_timestamp_text
from wattline.sources.csv_records import read_rows

STUDY_YEARS = (2011, 2012, 2013, 2014)

LINE_COLUMNS = ("source_file", "line_no", "lclid", "tstp", "energy")

DAILY_SCHEMA = T.StructType([
    T.StructField("LCLid", T.StringType()),
    T.StructField("day", T.DateType()),
    *[T.StructField(f"energy_{s}", T.FloatType())
      for s in ("median", "mean", "max", "count", "std", "sum", "min")],
])


def read_halfhourly_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """CSV files with header ``LCLid,tstp,energy(kWh/hh)`` as text lines, with their numbers.

    Every field stays text so that no value is lost before validation. Large files are read
    by several tasks; a line break inside quotes starts no new line.
    """
    return read_rows(spark, paths, LINE_COLUMNS[2:])


def read_halfhourly_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Typed rows ``source_file, line_no, id, ts, val`` of half-hourly CSV files.

    ``val`` is null where the energy is missing. A file with any other energy that is no
    number, or with a time that is none, is left out whole. All times and years stay.
    """
    lines = read_halfhourly_lines(spark, paths)
    bad = lines.where(energy_is_bad("energy") | parse_timestamp_text("tstp").isNull())
    return (lines.join(bad.select("source_file").distinct(), "source_file", "left_anti")
            .select("source_file", "line_no", F.coalesce("lclid", F.lit("")).alias("id"),
                    parse_timestamp_text("tstp").alias("ts"), energy_value("energy").alias("val")))


def read_daily_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The daily statistics feed, typed, with no rename, filter or null token."""
    df = (spark.read.schema(DAILY_SCHEMA).option("header", True)
          .option("mode", "FAILFAST").csv(paths))
    return df.withColumnRenamed("LCLid", "lclid")


def parsed(lines: DataFrame) -> DataFrame:
    """Adds ``_ts`` (parsed time) and ``_val`` (energy as float) to text lines."""
    return lines.withColumn("_ts", parse_timestamp_text("tstp")) \
        .withColumn("_val", energy_value("energy"))


def drop_null_values(lines: DataFrame) -> DataFrame:
    """Lines whose energy is present; zeros, negatives and non-numbers stay."""
    return lines.where(~energy_is_missing("energy"))


def keep_half_hours(lines: DataFrame) -> DataFrame:
    """Lines stamped at minute 0 or 30; seconds are not tested, energy not inspected."""
    return lines.where(F.minute(parse_timestamp_text("tstp")).isin(0, 30))


def keep_years(lines: DataFrame, years: Sequence[int] = STUDY_YEARS) -> DataFrame:
    """Lines whose year is listed."""
    return lines.where(F.year(parse_timestamp_text("tstp")).isin(*[int(y) for y in years]))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines whose energy is present but not a number: ``source_file, line_no, energy``."""
    return lines.where(energy_is_bad("energy")).select("source_file", "line_no", "energy")


def rejected_files(lines: DataFrame) -> DataFrame:
    """One row per rejected file with its first offending line and text."""
    return (bad_lines(lines).groupBy("source_file")
            .agg(F.min(F.struct("line_no", "energy")).alias("_first"))
            .select("source_file", F.col("_first.line_no").alias("line_no"),
                    F.col("_first.energy").alias("energy")))


def clean_readings(lines: DataFrame, years: Sequence[int] = STUDY_YEARS,
                   rejected: DataFrame | None = None) -> DataFrame:
    """Typed readings ``id, ts, val, year`` of the accepted files.

    ``rejected`` lists the files to leave out (``source_file``); by default they are found
    first. From a stored list Spark knows the size and broadcasts it if it is small.
    """
    if rejected is None:
        rejected = bad_lines(lines).select("source_file").distinct()
    p = parsed(lines.join(rejected.select("source_file"), "source_file", "left_anti"))
    return (p.where(F.col("_val").isNotNull()
                    & F.minute("_ts").isin(0, 30)
                    & F.year("_ts").isin(*[int(y) for y in years]))
            .select(F.col("lclid").alias("id"), F.col("_ts").alias("ts"),
                    F.col("_val").alias("val"), F.year("_ts").alias("year")))


def find_bad_csv_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of CSV files that make ingest reject their file: ``source_file, line_no, energy``.

    The header is line 1, and a line break inside quotes starts no new line.
    """
    return bad_lines(read_halfhourly_lines(spark, paths))


VALIDATION_REASONS = ("bad_time", "bad_energy", "null_energy", "off_grid", "out_of_years",
                      "repeated_line")


def validate_lines(lines: DataFrame, years: Sequence[int] = STUDY_YEARS) -> DataFrame:
    """Every reason a line would be dropped or rejected: ``source_file, line_no, reason``.

    ``repeated_line`` marks a line when an earlier line of the same file has equal
    ``lclid``, ``tstp`` and ``energy`` text (nulls equal).
    """
    ts = parse_timestamp_text("tstp")
    first_line = F.min("line_no").over(
        Window.partitionBy("source_file", "lclid", "tstp", "energy"))
    flagged = lines.select(
        "source_file", "line_no",
        F.array(
            F.when(ts.isNull(), F.lit("bad_time")),
            F.when(energy_is_bad("energy"), F.lit("bad_energy")),
            F.when(energy_is_missing("energy"), F.lit("null_energy")),
            F.when(ts.isNotNull() & ~F.minute(ts).isin(0, 30), F.lit("off_grid")),
            F.when(ts.isNotNull() & ~F.year(ts).isin(*[int(y) for y in years]),
                   F.lit("out_of_years")),
            F.when(F.col("line_no") > first_line, F.lit("repeated_line")),
        ).alias("_reasons"))
    return flagged.select("source_file", "line_no",
                          F.explode(F.filter("_reasons", lambda r: r.isNotNull()))
                          .alias("reason"))


TEXT_CLEAN_SQL_CTE = """
WITH p AS (
  SELECT *, trim(energy) AS e,
         CASE WHEN regexp_full_match(tstp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?')
              THEN try_cast(tstp AS TIMESTAMP) END AS t
  FROM halfhourly_text),
q AS (
  SELECT *, (e IS NULL OR e = '' OR e = 'Null') AS missing,
         coalesce(regexp_full_match(e, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)'), false) AS num
  FROM p),
bad AS (SELECT DISTINCT source_file FROM q WHERE NOT missing AND NOT num),
clean AS (
  SELECT lclid AS id, t AS ts, e::FLOAT AS val, year(t)::INTEGER AS year FROM q
  WHERE source_file NOT IN (SELECT source_file FROM bad)
    AND num AND minute(t) IN (0, 30) AND year(t) BETWEEN 2011 AND 2014)
"""

INGEST_HALFHOURLY_SQL = TEXT_CLEAN_SQL_CTE + "SELECT * FROM clean"

DROP_NULL_VALUES_SQL = TEXT_CLEAN_SQL_CTE + \
    "SELECT source_file, line_no, lclid, tstp, energy FROM q WHERE NOT missing"

KEEP_HALF_HOURS_SQL = TEXT_CLEAN_SQL_CTE + \
    "SELECT source_file, line_no, lclid, tstp, energy FROM q WHERE minute(t) IN (0, 30)"

KEEP_YEARS_SQL = TEXT_CLEAN_SQL_CTE + \
    "SELECT source_file, line_no, lclid, tstp, energy FROM q WHERE year(t) IN (2011, 2012, 2013, 2014)"

VALIDATE_HALFHOURLY_TEXT_SQL = TEXT_CLEAN_SQL_CTE + """, r AS (
  SELECT source_file, line_no, CASE WHEN t IS NULL THEN 'bad_time' END AS reason FROM q
  UNION ALL SELECT source_file, line_no,
    CASE WHEN NOT missing AND NOT num THEN 'bad_energy' END FROM q
  UNION ALL SELECT source_file, line_no, CASE WHEN missing THEN 'null_energy' END FROM q
  UNION ALL SELECT source_file, line_no,
    CASE WHEN t IS NOT NULL AND minute(t) NOT IN (0, 30) THEN 'off_grid' END FROM q
  UNION ALL SELECT source_file, line_no,
    CASE WHEN t IS NOT NULL AND year(t) NOT IN (2011, 2012, 2013, 2014) THEN 'out_of_years' END
    FROM q
  UNION ALL SELECT source_file, line_no,
    CASE WHEN line_no > min(line_no) OVER (PARTITION BY source_file, lclid, tstp, energy)
         THEN 'repeated_line' END FROM q)
SELECT * FROM r WHERE reason IS NOT NULL
"""

RECONCILE_DAILY_TOTALS_SQL = TEXT_CLEAN_SQL_CTE + """,
c AS (SELECT id AS lclid, ts::DATE AS day, count(*) AS csv_count, sum(val::DOUBLE) AS csv_sum
      FROM clean GROUP BY 1, 2),
d AS (SELECT lclid, day, sum(energy_count::DOUBLE) AS daily_count,
             sum(energy_sum::DOUBLE) AS daily_sum
      FROM (SELECT DISTINCT * FROM daily_energy) GROUP BY 1, 2)
SELECT coalesce(c.lclid, d.lclid) AS lclid, coalesce(c.day, d.day) AS day, csv_count, csv_sum,
       daily_count, daily_sum, csv_sum - daily_sum AS diff
FROM c FULL OUTER JOIN d ON c.lclid = d.lclid AND c.day = d.day
"""

INGEST_DAILY_SQL = "SELECT * FROM daily_energy"


def read_load_log(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The loader's timing log: ``function, exec_time, n_rows, year, row_group``.

    Steps that are not per chunk write lines of two fields only; what a line lacks is null,
    and so is ``None`` in the numbers. An empty function name stays empty.
    """
    names = ("function", "exec_time", "n_rows", "year", "row_group")
    kinds = ("string", "double", "long", "int", "int")
    rows = read_rows(spark, paths, names).fillna("", ["function"])
    return rows.select(*[F.col(c).try_cast(k).alias(c) for c, k in zip(names, kinds, strict=True)])
