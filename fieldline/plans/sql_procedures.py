"""Procedures that compute and store, called by name from SQL text.

``install`` declares each as a session variable, to be run like this::

    EXECUTE IMMEDIATE process_sensor_readings
    USING 4711 AS channel_id, 'weekly' AS grain, TIMESTAMP '2026-11-02' AS start_at, NULL AS end_at

    EXECUTE IMMEDIATE check_data_quality USING TIMESTAMP '2026-12-31' AS check_date, 'evening' AS run

``process_sensor_readings`` takes all channels if ``channel_id`` is null, ends
at the ``as_of`` of ``install`` if ``end_at`` is null, and starts a week before
that, floored to the hour, midnight or Monday, if ``start_at`` is null. It
merges the periods into the stored rollups: periods found there are replaced,
new ones inserted, and those of the called channels and grid that have no
readings any more keep a row with a count of 0. A row that stays as it was
keeps its write time, so a repeated call changes nothing.

``check_data_quality`` adds the checks of a day to the quality log. Repeating a
``run`` replaces that run's checks; another run adds its own.

Both only rewrite the partitions that the call concerns.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from fieldline import schemas
from fieldline.functions import instants
from fieldline.plans import sql_surface
from fieldline.plans.warehouse import LAYOUT, SCHEMAS, Warehouse

_VALUES = ["period_end", *schemas.STATISTICS, "reading_count"]
_WIDTH = "CASE upper(trim(:grain)) WHEN 'HOURLY' THEN 3600000000 WHEN 'DAILY' THEN 86400000000 ELSE 604800000000 END"
_UNIT = "CASE upper(trim(:grain)) WHEN 'HOURLY' THEN 'HOUR' WHEN 'DAILY' THEN 'DAY' ELSE 'WEEK' END"


def _process_sensor_readings(table: str, as_of: str) -> str:
    start = f"coalesce(CAST(:start_at AS TIMESTAMP), date_trunc({_UNIT}, {as_of} - INTERVAL 7 DAYS))"
    end = f"coalesce(CAST(:end_at AS TIMESTAMP), {as_of})"
    emptied = ", ".join(["'period_end', s.latest.period_end", *(f"'{c}', CAST(NULL AS DECIMAL(18,6))" for c in schemas.STATISTICS), "'reading_count', 0L"])
    return f"""
INSERT OVERWRITE TABLE {table} PARTITION (aggregation_type, period_date)
WITH fresh AS (
  SELECT channel_id, period_start, struct({', '.join(_VALUES)}) AS latest
  FROM rollup_periods(:grain, {start}, {end})
  WHERE :channel_id IS NULL OR channel_id = :channel_id
  UNION ALL
  SELECT NULL, NULL, raise_error('unknown grain') WHERE coalesce(upper(trim(:grain)), '') NOT IN ('HOURLY', 'DAILY', 'WEEKLY')
),
stored AS (
  SELECT channel_id, period_start, created_at, struct({', '.join(_VALUES)}) AS latest,
    (:channel_id IS NULL OR channel_id = :channel_id) AND period_start >= {start} AND period_start < {end}
      AND pmod(unix_micros(period_start) - unix_micros({start}), {_WIDTH}) = 0 AS called
  FROM {table}
  WHERE aggregation_type = upper(trim(:grain)) AND period_date BETWEEN to_date({start}) AND to_date({end})
),
merged AS (
  SELECT channel_id, period_start, s.created_at, s.latest AS before,
    CASE WHEN f.latest IS NOT NULL THEN f.latest WHEN s.called THEN named_struct({emptied}) ELSE s.latest END AS latest
  FROM stored s FULL JOIN fresh f USING (channel_id, period_start)
)
SELECT channel_id, period_start, {', '.join(f'latest.{c}' for c in _VALUES)},
  CASE WHEN latest <=> before THEN created_at ELSE current_timestamp() END, upper(trim(:grain)), to_date(period_start)
FROM merged"""


def _check_data_quality(table: str) -> str:
    return f"""
INSERT OVERWRITE TABLE {table} PARTITION (batch_id)
SELECT channel_id, check_date, total_readings, missing_readings, out_of_range_readings, anomalies_detected, quality_score,
  CAST(NULL AS STRING), current_timestamp(), concat('quality-', date_format(:check_date, "yyyyMMdd'T'HHmmss"), '-', :run)
FROM data_quality(:check_date)"""


def stored_table(store: Warehouse, name: str, first: list[str]) -> str:
    """The catalog name of a stored table; its columns begin with ``first``."""
    entry = f"stored_{name}_{hashlib.sha256(store.root.encode()).hexdigest()[:12]}"
    parts = {column: kind for column, _, kind in LAYOUT[name]}
    kinds = {f.name: f.dataType for f in SCHEMAS[name].fields if f.name not in parts}
    columns = ", ".join(f"{c} {kinds[c].simpleString()}" for c in [*first, *(c for c in kinds if c not in first)])
    store.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {entry} ({columns}, {', '.join(f'{c} {t.simpleString()}' for c, t in parts.items())}) "
        f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(parts)}) LOCATION '{store.path(name)}'"
    )
    store.spark.sql(f"ALTER TABLE {entry} RECOVER PARTITIONS")
    return entry


def install(spark: SparkSession, tables_dir: str, store: Warehouse, as_of) -> None:
    """Make the procedures callable in this session; they write to ``store``."""
    sql_surface.register(spark, tables_dir, as_of)
    now = f"timestamp_micros({instants.micros(as_of)})"
    texts = {
        "process_sensor_readings": _process_sensor_readings(stored_table(store, "rollups", ["channel_id", "period_start", *_VALUES]), now),
        "check_data_quality": _check_data_quality(stored_table(store, "quality", ["channel_id", "check_date"])),
    }
    for name, text in texts.items():
        spark.sql(f"DECLARE OR REPLACE VARIABLE {name} STRING")
        spark.sql(f"SET VAR {name} = :text", args={"text": text})
