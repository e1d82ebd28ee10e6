"""Polling plans, lost entries, reports over many sensors and the document
quarantine, on small tables made up for the tests."""

from datetime import timedelta

import pytest
from builders import channels, readings, ts
from pyspark.sql import functions as F

from fieldline import jobs, schemas
from fieldline.operators import analytics, polling
from fieldline.plans.warehouse import Warehouse
from fieldline.sources import feeds

AS_OF = "2027-01-01 00:00:00"


def _every(channel, minutes, n, value=lambda i: i):
    return [(channel, i + 1, str(ts("2026-12-31 00:00:00") + timedelta(minutes=minutes * i)), value(i)) for i in range(n)]


def test_polling_plan(spark):
    rows = _every(1, 5, 288) + _every(2, 30, 48) + [(3, 1, "2026-12-28 01:00:00", 1), (3, 2, "2026-12-28 01:01:00", 1)]
    targets = [(1, True, "hourly", 10, None), (2, True, "15min", 20, None), (3, True, "15min", 50, None), (4, True, "daily", 10, None), (5, False, "daily", 10, None)]
    schema = schemas.TABLES["poll_targets"]
    order = ["channel_id", "enabled", "tier", "results", "note"]
    targets = spark.createDataFrame(targets, "channel_id long, enabled boolean, tier string, results int, note string").select(*order)
    assert set(order) == {f.name for f in schema.fields}
    got = {r.channel_id: tuple(r)[3:] for r in polling.polling_plan(targets, readings(spark, rows), AS_OF).collect()}
    assert got == {
        1: (5.0, "15min", 3, 3, 192),
        2: (30.0, "hourly", 2, 2, 48),
        3: (1.0, "daily", 2, 2, 2),
        4: (None, "daily", 0, 1, 2),
    }


@pytest.mark.parametrize("block", [2, 4, 1 << 16])
def test_refetch_plan_at_any_block_size(spark, monkeypatch, block):
    monkeypatch.setattr(polling, "_BLOCK", block)
    day = "2026-12-31 00:00:00"
    stored = readings(spark, [(1, i, day, 1) for i in (5, 6, 9)] + [(2, i, day, 1) for i in (1, 9000)])
    info = spark.createDataFrame(
        [(1, 1, ts(day), 99), (2, 1, ts("2026-12-31 01:00:00"), 10), (3, 2, ts(day), None)],
        "doc_id long, channel_id long, polled_at timestamp, last_entry_id long",
    )
    rejected = spark.createDataFrame([(1, 8), (1, 8), (1, 10), (1, 3), (1, 6), (1, 11), (1, None)], "channel_id long, entry_id long")
    got = polling.refetch_plan(stored, info, rejected)
    got = sorted(tuple(r) for r in got.select("channel_id", "first_missing", "last_missing", "missing", "refused", F.col("before_at").isNull(), "results_needed", "fetchable").collect())
    assert got == [(1, 7, 8, 2, 1, False, 4, True), (1, 10, 10, 1, 1, True, 1, True), (2, 2, 8999, 8998, 0, False, 8999, False)]


def test_channel_report_equals_single_reports(spark, tables_dir):
    all_rows = jobs.channel_report(spark, tables_dir).collect()
    some = {r.field_no: r for r in jobs.channel_report(spark, tables_dir, ids=[4711]).collect()}
    assert some == {r.field_no: r for r in all_rows if r.channel_id == 4711} and len(some) > 1
    stored = jobs._tables(spark, tables_dir).readings.where("channel_id = 4711")
    for n, row in some.items():
        assert row.anomalies == analytics.detect_anomalies(stored, n, 3.0, 30, AS_OF).count()
        last = analytics.trend_analysis(stored, n, 30, AS_OF).orderBy(F.desc("reading_date")).first()
        assert (row.change, row.moving_avg, row.trend) == ((last.change, last.moving_avg, last.label) if last else (None, None, None))


def test_unusable_documents(spark):
    day = ts("2026-12-31 00:00:00")
    cases = [
        ("feed", 500, "{}", "http_status"), ("feed", 200, " \n", "no_body"), ("feed", 200, None, "no_body"),
        ("feed", 200, '{"feeds": [', "invalid_json"), ("feed", 200, '{"feeds": []} <html>', "invalid_json"),
        ("feed", 200, '{"feeds": []}, {}', "invalid_json"), ("feed", 200, "{'feeds': []}", "invalid_json"),
        ("feed", 200, '{"feeds": [NaN]}', "invalid_json"), ("feed", 200, '{"feeds": {}}', "wrong_shape"),
        ("last", 200, "[]", "wrong_shape"), ("last", 200, "null\n", None), ("last", 200, "{}", None),
        ("feed", 200, '{\n  "feeds": []\n}\n', None),
    ]
    docs = spark.createDataFrame([(i, 1, 1, k, None, 10, day, s, b) for i, (k, s, b, _) in enumerate(cases)], schemas.FEED_DOCS)
    bodies = [('{"name": "a"}', None), ("{}", "bad_name"), ('{"name": null}', "bad_name"), ('{"name": "%s"}' % ("x" * 256), "bad_name"), ("3", "wrong_shape")]
    info = spark.createDataFrame([(i, 1, 1, day, 200, b) for i, (b, _) in enumerate(bodies)], schemas.CHANNEL_DOCS)
    got = {(r.source, r.doc_id): (r.reason, r.body) for r in feeds.unusable_documents(docs, info).collect()}
    want = {("feed_docs", i): (why, b) for i, (_, _, b, why) in enumerate(cases) if why}
    assert got == want | {("channel_docs", i): (why, b) for i, (b, why) in enumerate(bodies) if why}


def test_writing_jobs_build_on_one_store(spark, tables_dir, tmp_path):
    store = Warehouse(spark, str(tmp_path), history=tables_dir)
    before = store.read("readings").count()
    inserted = jobs.append_readings(spark, tables_dir, store).count()
    assert inserted > 0 and store.read("readings").count() == before + inserted
    assert jobs.append_readings(spark, tables_dir, store).count() == 0
    first = sorted(map(str, jobs.document_quarantine(spark, tables_dir, store).collect()))
    assert first and sorted(map(str, jobs.document_quarantine(spark, tables_dir, store).collect())) == first
    jobs.upsert_channels(spark, tables_dir, store)
    assert {r.reason for r in store.read("rejected_channels").collect()} == {"missing_name", "name_too_long"}
