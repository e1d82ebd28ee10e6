"""Physical plans of the jobs: no Python evaluation in any plan, no nested
loop or cartesian joins, and filters and column pruning reaching the scan."""

import pytest

from fieldline import jobs

READ_ONLY = [
    "rollup_hourly", "rollup_daily", "rollup_weekly", "rollup_anchored", "rollup_range", "rollup_status", "daily_stats",
    "detect_anomalies", "data_quality", "quality_history", "quality_with_anomalies", "trend_analysis", "reading_gaps",
    "band_join", "field_stats", "daily_activity", "hour_profile", "weekday_hour_profile", "reading_range",
    "last_n_readings", "field_feed", "last_entry", "latest_readings", "latest_dashboard", "daily_rollups_named",
    "channel_health", "health_dashboard", "weekly_report", "field_completeness", "channel_summary",
    "cross_channel_pivot", "hourly_pivot", "fleet_report", "recent_quality", "import_counts", "reading_counts",
    "inactive_channels", "channel_activity", "top_active_channels", "import_freshness", "run_summary",
    "polling_efficiency", "alert_rules", "feed_scan", "parse_readings", "reject_readings", "append_readings",
    "channel_info_scan", "upsert_channels", "changed_channels", "feed_overlap",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "BroadcastNestedLoopJoin", "CartesianProduct"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_is_jvm_only(spark, tables_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_range_scan_pushes_filters_and_prunes_columns(spark, tables_dir):
    plan = _plan(jobs.reading_range(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(channel_id), IsNotNull(created_at), EqualTo(channel_id,4711)" in plan
    plan = _plan(jobs.daily_stats(spark, tables_dir))
    assert "ReadSchema: struct<channel_id:bigint,created_at:timestamp,field1:decimal(18,6)>" in plan


def test_top_n_is_limited_before_the_shuffle(spark, tables_dir):
    plan = jobs.last_n_readings(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_the_longest_feed_is_limited_before_the_shuffle(spark, tables_dir):
    plan = jobs.last_n_readings(spark, tables_dir, n=8000)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_single_rows_of_a_channel_are_found_without_sorting_readings(spark, tables_dir):
    plan = _plan(jobs.channel_activity(spark, tables_dir))
    assert "SortAggregate" not in plan.split("LeftSemi")[-1]
    plan = _plan(jobs.reading_gaps(spark, tables_dir))
    assert plan.count("SortAggregate") == 2  # over the lengths of gaps, partial and final


def test_band_join_reads_only_the_recent_readings_of_both_channels(spark, tables_dir):
    plan = jobs.band_join(spark, tables_dir, right_channel=1)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line and "(channel_id#" in line]
    assert len(filters) == 2 and all("(created_at#" in line and ">=" in line for line in filters)
