"""The reports and parameterised analytics as SQL.

``register`` exposes the stored tables and the five fleet reports as
temporary views, and the parameterised analytics as SQL table functions, so
an analyst can write, for example::

    SELECT * FROM detect_anomalies(1, 3.0, 30, TIMESTAMP '2027-01-01 00:00:00')
    SELECT * FROM hour_profile(2, 7, TIMESTAMP '2027-01-01 00:00:00')
    SELECT * FROM channel_health WHERE health_status = 'STALE'

The table functions are plain SQL over the registered tables; Catalyst
plans them like any query, with the same pushdown and partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldline import session
from fieldline.operators import reports
from fieldline.sources.tables import Tables

BASE_TABLES = ["channels", "readings", "rollups", "quality", "run_log"]
REPORT_VIEWS = ["latest_readings", "channel_summary", "daily_rollups_named", "channel_health", "cross_channel_pivot"]

_FIELD = "CASE field_no WHEN 1 THEN field1 WHEN 2 THEN field2 WHEN 3 THEN field3 WHEN 4 THEN field4 " \
    "WHEN 5 THEN field5 WHEN 6 THEN field6 WHEN 7 THEN field7 WHEN 8 THEN field8 " \
    "ELSE raise_error('field number must be 1..8') END"


def _avg(v: str) -> str:
    """Exact mean truncated toward zero to six places."""
    return (
        f"CAST(CAST((CAST(sum({v}) * 1000000 AS DECIMAL(38,0)) div count({v})) AS DECIMAL(20,0)) "
        f"* 0.000001 AS DECIMAL(18,6))"
    )


def _sd(v: str) -> str:
    return f"CAST(round(stddev_samp({v}), 6) AS DECIMAL(18,6))"


FUNCTIONS = {
    "detect_anomalies": f"""
CREATE OR REPLACE TEMPORARY FUNCTION detect_anomalies(
    field_no INT, k DOUBLE, lookback_days INT, as_of TIMESTAMP)
RETURNS TABLE (channel_id BIGINT, entry_id BIGINT, created_at TIMESTAMP, value DECIMAL(18,6),
               mean DECIMAL(18,6), stddev DECIMAL(18,6), z DOUBLE)
RETURN
WITH pop AS (
  SELECT channel_id, entry_id, created_at, {_FIELD} AS value
  FROM readings
  WHERE created_at >= as_of - make_interval(0, 0, 0, lookback_days)
),
kept AS (SELECT * FROM pop WHERE value IS NOT NULL),
figures AS (
  SELECT channel_id, {_avg('value')} AS mean, {_sd('value')} AS stddev FROM kept GROUP BY channel_id
)
SELECT p.channel_id, p.entry_id, p.created_at, p.value, f.mean, f.stddev,
       CAST(try_divide(abs(p.value - f.mean), f.stddev) AS DOUBLE) AS z
FROM kept p JOIN figures f ON p.channel_id = f.channel_id
WHERE abs(p.value - f.mean) > CAST(k AS DECIMAL(10,4)) * f.stddev
""",
    "trend_analysis": f"""
CREATE OR REPLACE TEMPORARY FUNCTION trend_analysis(field_no INT, days INT, as_of TIMESTAMP)
RETURNS TABLE (channel_id BIGINT, reading_date DATE, avg_value DECIMAL(18,6), min_value DECIMAL(18,6),
               max_value DECIMAL(18,6), reading_count BIGINT, change DECIMAL(18,6),
               moving_avg DECIMAL(18,6), label STRING)
RETURN
WITH v AS (
  SELECT channel_id, to_date(created_at) AS reading_date, {_FIELD} AS value
  FROM readings WHERE created_at >= as_of - make_interval(0, 0, 0, days)
),
d AS (
  SELECT channel_id, reading_date, {_avg('value')} AS avg_value, min(value) AS min_value,
         max(value) AS max_value, count(value) AS reading_count
  FROM v WHERE value IS NOT NULL GROUP BY channel_id, reading_date
),
w AS (
  SELECT *,
    CAST(avg_value - lag(avg_value) OVER (PARTITION BY channel_id ORDER BY reading_date) AS DECIMAL(18,6)) AS change,
    CAST(CAST((CAST(sum(avg_value) OVER k * 1000000 AS DECIMAL(38,0)) div count(avg_value) OVER k) AS DECIMAL(20,0))
         * 0.000001 AS DECIMAL(18,6)) AS moving_avg
  FROM d
  WINDOW k AS (PARTITION BY channel_id ORDER BY reading_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT channel_id, reading_date, avg_value, min_value, max_value, reading_count, change, moving_avg,
  CASE WHEN change > 0 THEN 'Increasing' WHEN change < 0 THEN 'Decreasing' ELSE 'Stable' END AS label
FROM w
""",
    "data_quality": """
CREATE OR REPLACE TEMPORARY FUNCTION data_quality(check_date TIMESTAMP)
RETURNS TABLE (channel_id BIGINT, check_date TIMESTAMP, total_readings BIGINT, missing_readings BIGINT,
               out_of_range_readings BIGINT, anomalies_detected BIGINT, quality_score DECIMAL(5,2))
RETURN
WITH day AS (
  SELECT channel_id,
    coalesce(field1, field2, field3, field4) IS NULL AS missing,
    coalesce(least(field1, field2, field3, field4) < 0, false) AS negative
  FROM readings WHERE to_date(created_at) = to_date(check_date)
),
counts AS (
  SELECT channel_id, count(*) AS t, count_if(missing) AS m, count_if(negative) AS o FROM day GROUP BY channel_id
),
c AS (
  SELECT ch.channel_id, coalesce(k.t, 0) AS t, coalesce(k.m, 0) AS m, coalesce(k.o, 0) AS o
  FROM (SELECT DISTINCT channel_id FROM channels) ch LEFT JOIN counts k ON k.channel_id = ch.channel_id
)
SELECT channel_id, check_date, t, m, o, CAST(0 AS BIGINT),
  CAST(CASE WHEN t = 0 THEN 0 ELSE
    CAST(((2 * greatest(10000 * t - 3000 * m - 4000 * o, 0) + t) div (2 * t)) AS DECIMAL(20,0)) * 0.01 END
  AS DECIMAL(5,2))
FROM c
""",
    "field_stats": f"""
CREATE OR REPLACE TEMPORARY FUNCTION field_stats(field_no INT, days INT, as_of TIMESTAMP)
RETURNS TABLE (channel_id BIGINT, channel_name STRING, avg_value DECIMAL(18,6), min_value DECIMAL(18,6),
               max_value DECIMAL(18,6), stddev_value DECIMAL(18,6), reading_count BIGINT)
RETURN
WITH v AS (
  SELECT channel_id, {_FIELD} AS value FROM readings
  WHERE created_at >= as_of - make_interval(0, 0, 0, days)
),
s AS (
  SELECT channel_id, {_avg('value')} AS avg_value, min(value) AS min_value, max(value) AS max_value,
         {_sd('value')} AS stddev_value, count(value) AS reading_count
  FROM v WHERE value IS NOT NULL GROUP BY channel_id
)
SELECT s.channel_id, c.channel_name, s.avg_value, s.min_value, s.max_value, s.stddev_value, s.reading_count
FROM s JOIN channels c ON c.channel_id = s.channel_id
""",
    "hour_profile": f"""
CREATE OR REPLACE TEMPORARY FUNCTION hour_profile(field_no INT, days INT, as_of TIMESTAMP)
RETURNS TABLE (channel_id BIGINT, hour_of_day INT, readings BIGINT, avg_value DECIMAL(18,6))
RETURN
WITH v AS (
  SELECT channel_id, hour(created_at) AS hour_of_day, {_FIELD} AS value FROM readings
  WHERE created_at >= as_of - make_interval(0, 0, 0, days)
)
SELECT channel_id, hour_of_day, count(*) AS readings, {_avg('value')} AS avg_value
FROM v GROUP BY channel_id, hour_of_day
""",
    "reading_range": """
CREATE OR REPLACE TEMPORARY FUNCTION reading_range(channel BIGINT, from_at TIMESTAMP, to_at TIMESTAMP)
RETURNS TABLE (channel_id BIGINT, entry_id BIGINT, created_at TIMESTAMP, field1 DECIMAL(18,6), field2 DECIMAL(18,6),
               field3 DECIMAL(18,6), field4 DECIMAL(18,6), field5 DECIMAL(18,6), field6 DECIMAL(18,6),
               field7 DECIMAL(18,6), field8 DECIMAL(18,6), latitude DECIMAL(10,8), longitude DECIMAL(11,8),
               elevation DECIMAL(10,2), status STRING, imported_at TIMESTAMP)
RETURN
SELECT * FROM readings WHERE channel_id = channel AND created_at >= from_at AND created_at < to_at
""",
    "rollup_periods": f"""
CREATE OR REPLACE TEMPORARY FUNCTION rollup_periods(grain STRING, start_at TIMESTAMP, end_at TIMESTAMP)
RETURNS TABLE (channel_id BIGINT, aggregation_type STRING, period_start TIMESTAMP, period_end TIMESTAMP,
               field1_avg DECIMAL(18,6), field1_min DECIMAL(18,6), field1_max DECIMAL(18,6), field1_stddev DECIMAL(18,6),
               field2_avg DECIMAL(18,6), field2_min DECIMAL(18,6), field2_max DECIMAL(18,6), field2_stddev DECIMAL(18,6),
               field3_avg DECIMAL(18,6), field3_min DECIMAL(18,6), field3_max DECIMAL(18,6), field3_stddev DECIMAL(18,6),
               field4_avg DECIMAL(18,6), field4_min DECIMAL(18,6), field4_max DECIMAL(18,6), field4_stddev DECIMAL(18,6),
               reading_count BIGINT)
RETURN
WITH b AS (
  SELECT r.*, upper(trim(grain)) AS name,
    CASE upper(trim(grain)) WHEN 'HOURLY' THEN 3600000000 WHEN 'DAILY' THEN 86400000000
      WHEN 'WEEKLY' THEN 604800000000 ELSE raise_error('unknown grain') END AS width
  FROM readings r
  WHERE r.created_at >= start_at
),
p AS (
  SELECT *,
    unix_micros(start_at) + ceil((unix_micros(end_at) - unix_micros(start_at)) / width) * width AS grid_end,
    unix_micros(created_at) - pmod(unix_micros(created_at) - unix_micros(start_at), width) AS p
  FROM b
)
SELECT channel_id, first(name) AS aggregation_type, timestamp_micros(p) AS period_start,
  timestamp_micros(p + first(width)) AS period_end,
  {_avg('field1')}, min(field1), max(field1), {_sd('field1')},
  {_avg('field2')}, min(field2), max(field2), {_sd('field2')},
  {_avg('field3')}, min(field3), max(field3), {_sd('field3')},
  {_avg('field4')}, min(field4), max(field4), {_sd('field4')},
  count(*)
FROM p WHERE unix_micros(created_at) < grid_end
GROUP BY channel_id, p
""",
}


def register(spark: SparkSession, tables_dir: str, as_of) -> list[str]:
    """Register the tables, the five report views evaluated at ``as_of`` and
    the table functions; returns the registered names."""
    session.prepare(spark)
    t = Tables(spark, tables_dir)
    for name in BASE_TABLES:
        getattr(t, name).createOrReplaceTempView(name)
    views: dict[str, DataFrame] = {
        "latest_readings": reports.latest_readings(t.channels, t.readings, as_of),
        "channel_summary": reports.channel_summary(t.channels, t.readings),
        "daily_rollups_named": reports.daily_rollups_named(t.rollups, t.channels),
        "channel_health": reports.channel_health(t.channels, t.readings, t.quality, as_of),
    }
    from fieldline import jobs

    views["cross_channel_pivot"] = jobs.cross_channel_pivot(spark, tables_dir)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for ddl in FUNCTIONS.values():
        spark.sql(ddl)
    return BASE_TABLES + list(views) + list(FUNCTIONS)
