"""Column expressions shared by the operators.

Every helper returns a ``Column`` built from Spark's built-in functions, so it stays
inside whole-stage code generation. Times are ``TIMESTAMP_NTZ`` values holding UTC; the
helpers avoid functions whose result depends on the session time zone
(``date_trunc``, ``timestampdiff``, casts through ``TIMESTAMP``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a reading time: date, one space, time, an optional fraction.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"

# Text accepted as an energy value: an optional sign and a plain decimal number.
DECIMAL_TEXT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

# The source's token for a missing value.
NULL_TOKEN = "Null"

# Units of readable sizes, base 1024.
SIZE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB")

EPOCH = "1970-01-01 00:00:00"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes(n: int) -> Column:
    return F.expr(f"INTERVAL {int(n)} MINUTES")


def hours(n: int) -> Column:
    return F.expr(f"INTERVAL {int(n)} HOURS")


def device_uuid(name: str | Column) -> Column:
    """MD5 of the UTF-8 name as lower-case hex, hyphenated 8-4-4-4-12.

    No namespace or version bits are set, so the id is a plain function of the name;
    case and spaces matter.
    """
    h = F.md5(F.encode(col_of(name), "UTF-8"))
    parts = [F.substring(h, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    dash = F.lit("-")
    return F.concat(parts[0], *[c for part in parts[1:] for c in (dash, part)])


def parse_timestamp_text(text: str | Column) -> Column:
    """Timestamp of ``YYYY-MM-DD HH:MM:SS[.fraction]`` text; null when it is not one.

    Fractions beyond microseconds are truncated. Impossible dates give null.
    """
    t = col_of(text)
    return F.when(t.rlike(TIMESTAMP_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def energy_text(text: str | Column) -> Column:
    """Energy text trimmed of surrounding spaces."""
    return F.trim(col_of(text))


def energy_is_missing(text: str | Column) -> Column:
    """True when the energy is the null token, empty or null."""
    t = energy_text(text)
    return t.isNull() | (t == F.lit("")) | (t == F.lit(NULL_TOKEN))


def energy_is_number(text: str | Column) -> Column:
    """True when the trimmed energy text is a plain decimal number."""
    return F.coalesce(energy_text(text).rlike(DECIMAL_TEXT_PATTERN), F.lit(False))


def energy_is_bad(text: str | Column) -> Column:
    """True when the energy is present but not a number: such a line rejects its file."""
    return ~energy_is_missing(text) & ~energy_is_number(text)


def energy_value(text: str | Column) -> Column:
    """The energy as a float; null when missing or not a number."""
    return F.when(energy_is_number(text), energy_text(text).try_cast("float"))


def floor_hour(ts: str | Column) -> Column:
    """The whole hour at or before ``ts``."""
    t = col_of(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def floor_half_hour(ts: str | Column) -> Column:
    """The half hour (minute 0 or 30) at or before ``ts``."""
    t = col_of(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.when(F.minute(t) >= 30, F.lit(30)).otherwise(F.lit(0)),
                                F.lit(0))


def day_start(d: str | Column) -> Column:
    """Midnight of a date as ``TIMESTAMP_NTZ``."""
    d = col_of(d)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0),
                                F.lit(0))


def at_time(d: str | Column, hour: int, minute: int = 0) -> Column:
    """The given hour and minute on date ``d``."""
    d = col_of(d)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(hour),
                                F.lit(minute), F.lit(0))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of an NTZ value, independent of the time zone."""
    diff = col_of(ts) - F.lit(EPOCH).cast("timestamp_ntz")
    return (diff.cast("interval second").cast("decimal(20,6)") * F.lit(1_000_000)).cast("long")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down, as a long."""
    micros = epoch_micros(end) - epoch_micros(start)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def is_on_half_hour(ts: str | Column) -> Column:
    """True when ``ts`` is exactly at minute 0 or 30 with no seconds or fraction."""
    t = col_of(ts)
    return F.minute(t).isin(0, 30) & (epoch_micros(t) % F.lit(60_000_000) == 0)


def readable_size(n_bytes: str | Column) -> Column:
    """Bytes as text in base 1024 with two decimals: ``310.00 B``, ``1.00 KiB``."""
    b = col_of(n_bytes).cast("double")
    top = len(SIZE_UNITS) - 1
    expr = F.when(F.abs(b) >= F.lit(float(1024 ** top)),
                  F.format_string(f"%.2f {SIZE_UNITS[top]}", b / F.lit(float(1024 ** top))))
    for power in range(top - 1, 0, -1):
        expr = expr.when(F.abs(b) >= F.lit(float(1024 ** power)),
                         F.format_string(f"%.2f {SIZE_UNITS[power]}",
                                         b / F.lit(float(1024 ** power))))
    expr = expr.otherwise(F.format_string(f"%.2f {SIZE_UNITS[0]}", b))
    return F.when(b.isNotNull(), expr)


def exact_mean(values: str | Column) -> Column:
    """Mean as ``sum / count`` in double; order-independent when the input is decimal."""
    v = col_of(values)
    return F.sum(v).cast("double") / F.count(v)
