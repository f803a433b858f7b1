"""The normalized layout: a device dimension keyed by a name-derived UUID, and facts.

A device id is a pure function of the meter name (see ``device_uuid``), so facts can be
keyed without looking devices up, and any executor derives the same id.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import device_uuid


def uuid_of_name(name: str) -> str:
    """The device id of one name, computed locally (same rule as ``device_uuid``)."""
    h = hashlib.md5(name.encode("utf-8")).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def derive_devices(readings: DataFrame) -> DataFrame:
    """One device ``(id, name)`` per distinct meter name; case and spaces matter."""
    return (readings.select(F.col("id").alias("name")).distinct()
            .select(device_uuid("name").alias("id"), "name"))


def device_names(devices: DataFrame) -> DataFrame:
    """Distinct external names held in the device dimension."""
    return devices.select("name").distinct()


def to_measurements(readings: DataFrame) -> DataFrame:
    """Readings keyed by device UUID instead of name: ``device_id, ts, val``."""
    return readings.select(device_uuid("id").alias("device_id"), "ts", "val")


def new_devices(devices: DataFrame, readings: DataFrame) -> DataFrame:
    """Devices derived from the readings whose id the dimension does not hold yet."""
    return derive_devices(readings).join(devices.select("id"), "id", "left_anti")


def lookup_device(devices: DataFrame, name: str) -> DataFrame:
    """The registry row(s) whose name equals ``name`` exactly (at most one: names are
    unique in the dimension)."""
    return devices.where(F.col("name") == F.lit(name)).select("id", "name")


def series_by_device_name(measurements: DataFrame, devices: DataFrame,
                          name: str) -> DataFrame:
    """Measurements of the device registered under ``name``; unknown names give no rows.

    The matching registry side has at most one row (names are unique), so it is
    broadcast to a semi join and the facts are never shuffled.
    """
    dev = F.broadcast(lookup_device(devices, name).select(F.col("id").alias("_dev")))
    return (measurements.join(dev, measurements["device_id"] == dev["_dev"], "left_semi")
            .select("device_id", "ts", "val"))


def readings_of_device_name(readings: DataFrame, devices: DataFrame,
                            name: str) -> DataFrame:
    """Readings of the device registered under ``name``, as measurements.

    The registry row is looked up first (at most one row). When its id is the UUID of
    its name, as the loader writes it, the device's readings are exactly those whose
    meter name is ``name``, and that filter reaches the Parquet scan. Otherwise every
    reading's UUID is compared with the registry id.
    """
    found = lookup_device(devices, name).limit(2).collect()
    if found and all(r["id"] == uuid_of_name(name) for r in found):
        return to_measurements(readings.where(F.col("id") == F.lit(name)))
    return series_by_device_name(to_measurements(readings), devices, name)


DERIVE_DEVICES_SQL = """
SELECT DISTINCT regexp_replace(md5(id), '^(.{8})(.{4})(.{4})(.{4})(.{12})$',
                               '\\1-\\2-\\3-\\4-\\5') AS id, id AS name
FROM meter_readings
"""

DEVICE_NAMES_SQL = "SELECT DISTINCT name FROM device_registry"

TO_MEASUREMENTS_SQL = """
SELECT regexp_replace(md5(id), '^(.{8})(.{4})(.{4})(.{4})(.{12})$',
                      '\\1-\\2-\\3-\\4-\\5') AS device_id, ts, val
FROM meter_readings
"""

INSERT_NEW_DEVICES_SQL = """
WITH d AS (""" + DERIVE_DEVICES_SQL + """)
SELECT id, name FROM device_registry
UNION ALL SELECT id, name FROM d WHERE id NOT IN (SELECT id FROM device_registry)
"""

UUID_SQL = "regexp_replace(md5({x}), '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.{{12}})$', " \
    "'\\1-\\2-\\3-\\4-\\5')"

SERIES_BY_DEVICE_NAME_SQL = """
SELECT """ + UUID_SQL.format(x="r.id") + """ AS device_id, r.ts, r.val
FROM meter_readings r
WHERE """ + UUID_SQL.format(x="r.id") + """ IN (
  SELECT id FROM device_registry
  WHERE name = (SELECT min(name COLLATE "binary") FROM device_registry))
"""

SERVE_DEVICE_HALFHOURLY_BY_NAME_SQL = """
WITH m AS (""" + SERIES_BY_DEVICE_NAME_SQL + """),
n AS (SELECT device_id AS id, ts, val::DOUBLE AS val,
             lead(ts) OVER (ORDER BY ts, val) AS next_ts,
             lead(val::DOUBLE) OVER (ORDER BY ts, val) AS next_val FROM m)
SELECT id, ts, val FROM n
UNION ALL
SELECT id, ts + INTERVAL 30 MINUTE, (val + next_val) / 2 FROM n
WHERE next_ts - ts = INTERVAL 60 MINUTE
"""

LOAD_NORMALIZED_LAYOUT_SQL = """
WITH k AS (
  SELECT id, ts, min(val) AS lo, max(val) AS hi FROM meter_readings
  WHERE length(id) <= 255 GROUP BY id, ts)
SELECT """ + UUID_SQL.format(x="id") + """ AS device_id, ts, lo AS val FROM k
WHERE lo = hi
"""

CHECK_CONSTRAINTS_SQL = """
WITH dev AS (
  SELECT DISTINCT * FROM (
    SELECT id, name FROM device_registry
    UNION ALL SELECT DISTINCT """ + UUID_SQL.format(x="id") + """, id FROM meter_readings)),
mea AS (SELECT """ + UUID_SQL.format(x="id") + """ AS device_id, ts, val FROM meter_readings)
SELECT 'device_pk' AS rule, id AS device_id, NULL::TIMESTAMP AS ts, count(*) AS n
FROM dev GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'name_length', id, NULL, 1 FROM dev WHERE length(name) > 255
UNION ALL SELECT 'name_null', id, NULL, 1 FROM dev WHERE name IS NULL
UNION ALL SELECT 'measurement_pk', device_id, ts, count(*) FROM mea
  GROUP BY device_id, ts HAVING count(*) > 1
UNION ALL SELECT 'measurement_fk', device_id, NULL, count(*) FROM mea
  WHERE device_id NOT IN (SELECT id FROM dev) GROUP BY device_id
UNION ALL SELECT 'measurement_null', device_id, ts, count(*) FROM mea
  WHERE ts IS NULL OR val IS NULL GROUP BY device_id, ts
"""

IMPORT_FROM_EXTERNAL_DB_SQL = "SELECT id, name FROM device_registry"
