"""Worked examples of the operators' rules, on tables built in the tests."""

from decimal import Decimal

from builders import channels, quality, readings, ts

from fieldline.operators import analytics, reports


def D(x):
    return Decimal(x)


def _anomalies(spark, values):
    rows = [(1, i + 1, f"2026-12-20 00:00:{i:02d}", v) for i, v in enumerate(values)]
    return analytics.detect_anomalies(readings(spark, rows), 1, 3.0, 30, "2027-01-01").collect()


def test_anomaly_threshold(spark):
    found = _anomalies(spark, [10] * 10 + [100])
    assert len(found) == 1
    r = found[0]
    assert (r.mean, r.stddev) == (D("18.181818"), D("27.136021"))
    assert abs(r.z - 3.015113) < 1e-6
    assert _anomalies(spark, [10] * 9 + [100]) == []
    assert _anomalies(spark, [7] * 12) == []
    assert _anomalies(spark, [7]) == []


def test_quality_scores(spark):
    rows = []
    eid = 0

    def add(cid, total, missing, negative):
        nonlocal eid
        for i in range(total):
            eid += 1
            if i < missing:
                rows.append((cid, eid, "2026-12-31 10:00:00", None, None, None, None, 5))
            elif i < missing + negative:
                rows.append((cid, eid, "2026-12-31 10:00:00", -1))
            else:
                rows.append((cid, eid, "2026-12-31 10:00:00", 1))

    add(1, 10, 2, 1)
    add(2, 3, 0, 1)
    add(3, 4, 4, 0)
    add(4, 4, 0, 4)
    chans = channels(spark, [(c, f"c{c}", True) for c in (1, 2, 3, 4, 5)])
    out = {r.channel_id: r for r in analytics.data_quality(chans, readings(spark, rows), "2026-12-31 00:00:00").collect()}
    assert {c: out[c].quality_score for c in out} == {
        1: D("90.00"), 2: D("86.67"), 3: D("70.00"), 4: D("60.00"), 5: D("0.00")
    }
    assert out[5].total_readings == 0 and out[1].missing_readings == 2 and out[1].out_of_range_readings == 1


def test_trend_over_observed_days(spark):
    df = readings(
        spark,
        [
            (1, 1, "2026-01-01 01:00:00", 10),
            (1, 2, "2026-01-01 02:00:00", 20),
            (1, 3, "2026-01-02 01:00:00", 15),
            (1, 4, "2026-01-02 02:00:00", None),
            (1, 5, "2026-01-05 01:00:00", 12),
            (1, 6, "2026-01-20 01:00:00", 18),
        ],
    )
    out = analytics.trend_analysis(df, 1, 60, "2026-02-01").orderBy("reading_date").collect()
    assert [(r.avg_value, r.change, r.moving_avg, r.label) for r in out] == [
        (D("15"), None, D("15"), "Stable"),
        (D("15"), D("0"), D("15"), "Stable"),
        (D("12"), D("-3"), D("14"), "Decreasing"),
        (D("18"), D("6"), D("15"), "Increasing"),
    ]
    assert out[1].reading_count == 1


def test_health_status_boundaries(spark):
    as_of = "2026-01-31 12:59:59"
    rows = [(1, 1, "2026-01-30 11:59:59", 1), (2, 1, "2026-01-30 12:00:00", 1)]
    for cid, n in ((3, 9), (4, 10), (5, 10), (6, 10), (7, 10)):
        rows += [(cid, i + 1, "2026-01-31 12:00:00", 1) for i in range(n)]
    chans = channels(spark, [(c, f"c{c}", True) for c in range(1, 9)])
    q = quality(spark, [(1, "2026-01-30", 100), (2, "2026-01-30", 100), (3, "2026-01-30", 100), (4, "2026-01-30", "49.99"),
                        (5, "2026-01-30", 50), (6, "2026-01-30", "79.99"), (7, "2026-01-30", 80)])
    out = {r.channel_id: r.health_status for r in reports.channel_health(chans, readings(spark, rows), q, as_of).collect()}
    assert out == {1: "STALE", 2: "LOW_VOLUME", 3: "LOW_VOLUME", 4: "POOR_QUALITY", 5: "FAIR", 6: "FAIR", 7: "HEALTHY", 8: "FAIR"}


def test_latest_keeps_ties_and_empty_active_channels(spark):
    df = readings(spark, [(1, 1, "2026-01-01 00:00:00", 1), (1, 2, "2026-01-01 00:00:00", 2), (1, 0, "2025-12-31 00:00:00", 3),
                          (3, 1, "2026-01-01 00:00:00", 1)])
    chans = channels(spark, [(1, "a", True), (2, "b", True), (3, "c", False)])
    out = sorted((r.channel_id, r.entry_id) for r in reports.latest_readings(chans, df, "2026-01-02").collect())
    assert out == [(1, 1), (1, 2), (2, None)]


def test_band_join_edges_and_plan(spark):
    df = readings(spark, [(1, 1, "2026-12-30 12:00:00", 20), (2, 1, "2026-12-30 11:55:00", 1),
                          (2, 2, "2026-12-30 12:05:00", 2), (2, 3, "2026-12-30 12:05:01", 3), (2, 4, "2026-12-30 12:00:00", 4)])
    out = analytics.band_join(df, 1, 2, "2027-01-01")
    assert sorted(r.right_entry_id for r in out.collect()) == [1, 2, 4]
    assert {r.condition for r in out.collect()} == {"Freezing"}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_reading_gaps_published_example(spark):
    times = ["2026-01-01 21:56:17", "2026-01-01 22:04:18", "2026-01-01 22:12:18", "2026-01-01 22:36:18", "2026-01-02 00:44:18"]
    df = readings(spark, [(1, i + 1, t, 1) for i, t in enumerate(times)])
    r = analytics.reading_gaps(df).collect()[0]
    assert (r.gaps, r.min_gap_seconds, r.max_gap_seconds) == (4, 480, 7680)
    assert r.max_gap_start == ts("2026-01-01 22:36:18")
    df2 = readings(spark, [(1, i + 1, t, 1) for i, t in enumerate(times[:4] + ["2026-01-01 22:44:18"])])
    r2 = analytics.reading_gaps(df2).collect()[0]
    assert r2.mean_gap_seconds == 720.25 and r2.max_gap_seconds == 1440


def test_last_n_orders_by_entry_id(spark):
    df = readings(spark, [(1, 1, "2026-01-03 00:00:00", 1), (1, 2, "2026-01-01 00:00:00", 2), (1, 3, "2026-01-02 00:00:00", 3)])
    out = analytics.last_n_readings(df, 2).orderBy("rank").collect()
    assert [(r.entry_id, r.rank) for r in out] == [(3, 1), (2, 2)]
