"""The SQL views and table functions return what the DataFrame jobs return."""

from compare import normalized

from fieldline import jobs
from fieldline.plans import sql_surface

AS_OF = "TIMESTAMP '2027-01-01 00:00:00'"


def test_table_functions_equal_jobs(spark, tables_dir):
    names = sql_surface.register(spark, tables_dir, "2027-01-01 00:00:00")
    assert {"detect_anomalies", "trend_analysis", "data_quality", "rollup_periods", "channel_health"} <= set(names)
    pairs = [
        (f"SELECT * FROM detect_anomalies(1, 3.0, 30, {AS_OF})", jobs.detect_anomalies(spark, tables_dir)),
        (f"SELECT * FROM trend_analysis(1, 30, {AS_OF})", jobs.trend_analysis(spark, tables_dir)),
        ("SELECT * FROM data_quality(TIMESTAMP '2026-12-31 00:00:00')", jobs.data_quality(spark, tables_dir).drop("notes")),
        (
            "SELECT * FROM rollup_periods('hourly', TIMESTAMP '2026-12-24 00:30:00', TIMESTAMP '2026-12-31 02:00:00')",
            jobs.rollup_anchored(spark, tables_dir),
        ),
        ("SELECT * FROM rollup_periods('DAILY', TIMESTAMP '2026-12-25 00:00:00', " + AS_OF + ")", jobs.rollup_daily(spark, tables_dir)),
        ("SELECT * FROM channel_health", jobs.channel_health(spark, tables_dir)),
        (f"SELECT * FROM field_stats(1, 7, {AS_OF})", jobs.field_stats(spark, tables_dir)),
        (f"SELECT * FROM hour_profile(1, 7, {AS_OF})", jobs.hour_profile(spark, tables_dir)),
        (f"SELECT * FROM hour_profile(3, 7, {AS_OF})", jobs.hour_profile(spark, tables_dir, field_no=3)),
        (
            f"SELECT * FROM reading_range(4711, TIMESTAMP '2026-12-24 00:00:00', {AS_OF})",
            jobs.reading_range(spark, tables_dir),
        ),
        ("SELECT * FROM latest_readings", jobs.latest_readings(spark, tables_dir)),
    ]
    for sql, df in pairs:
        assert normalized(spark.sql(sql).collect()) == normalized(df.collect()), sql


def test_unknown_grain_fails_in_sql(spark, tables_dir):
    sql_surface.register(spark, tables_dir, "2027-01-01 00:00:00")
    try:
        spark.sql("SELECT * FROM rollup_periods('monthly', TIMESTAMP '2026-12-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00')").collect()
    except Exception as err:
        assert "unknown grain" in str(err)
        return
    raise AssertionError("expected an error")
