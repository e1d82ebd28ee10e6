"""Typing, validation and first-write-wins ingest of feed documents.
Documents and values are made up for the tests."""

import json
from decimal import Decimal

from builders import channels, readings, ts
from pyspark.sql import functions as F

from fieldline import schemas
from fieldline.functions import parsing
from fieldline.operators import ingest
from fieldline.sources import feeds


def _docs(spark, rows):
    """rows: (doc_id, channel_id, kind, polled_at, http_status, body)."""
    out = [(d, 1, c, k, None, 100, ts(p), s, b) for d, c, k, p, s, b in rows]
    return spark.createDataFrame(out, schemas.FEED_DOCS)


def _feed(entries, channel=None):
    return json.dumps({"channel": channel or {"id": 1}, "feeds": entries})


def test_lenient_numbers(spark):
    cases = {
        "23.5": Decimal("23.5"), " 1.5 ": Decimal("1.5"), "1e3": Decimal("1000"), "0.0000005": Decimal("0.000001"),
        "-0.0000005": Decimal("-0.000001"), "+2": Decimal("2"), "": None, "invalid": None, "1,5": None, "1d": None,
        "nan": None, "inf": None, "1_000": None, "0x1A": None, "N/A": None, "1e13": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parsing.lenient_decimal(F.col("s"), "decimal(18,6)").alias("v")).collect()}
    assert got == cases
    over = {r.s: r.o for r in df.select("s", parsing.overflows(F.col("s"), "decimal(18,6)").alias("o")).collect()}
    assert [k for k, v in over.items() if v] == ["1e13"]


def test_times_and_ids(spark):
    df = spark.createDataFrame(
        [("2026-12-31T17:19:30Z", "39"), ("2026-12-31T09:48:52+00:00", "x"), ("31/12/2026 10:00", "4.0"),
         ("yesterday", None), ("2026-12-31T09:48:52", " 7 ")],
        "t string, i string",
    )
    out = df.select(parsing.iso_instant(F.col("t")).alias("t"), parsing.integer_id(F.col("i")).alias("i")).collect()
    assert [r.t for r in out] == [ts("2026-12-31 17:19:30"), ts("2026-12-31 09:48:52"), None, None, None]
    assert [r.i for r in out] == [39, None, None, None, 7]


def test_feed_scan_shapes_and_quarantine(spark):
    e1 = {"created_at": "2026-12-31T10:00:00Z", "entry_id": 5, "field1": " 1.5 ", "status": "ok"}
    e2 = {"created_at": "2026-12-31T10:01:00Z", "entry_id": 6, "field1": None}
    docs = _docs(
        spark,
        [
            (1, 1, "feed", "2026-12-31 12:00:00", 200, _feed([e1, e2])),
            (2, 1, "feed", "2026-12-31 12:01:00", 200, json.dumps({"channel": {"id": 1}, "feeds": [e1]}, indent=2)),
            (3, 1, "feed", "2026-12-31 12:02:00", 200, _feed([e1])[:30]),
            (4, 1, "feed", "2026-12-31 12:03:00", 500, None),
            (5, 1, "feed", "2026-12-31 12:04:00", 200, _feed([])),
            (6, 1, "last", "2026-12-31 12:05:00", 200, "null"),
            (7, 1, "last", "2026-12-31 12:06:00", 200, json.dumps(e2)),
            (8, 1, "feed", "2026-12-31 12:07:00", 200, json.dumps({"channel": {"id": 1}})),
            (9, 1, "feed", "2026-12-31 12:08:00", 200, ""),
        ],
    )
    rows = sorted((r.doc_id, r.pos, r.entry_id, r.field1, r.status) for r in feeds.feed_scan(docs).collect())
    assert rows == [(1, 0, "5", " 1.5 ", "ok"), (1, 1, "6", None, None), (2, 0, "5", " 1.5 ", "ok"), (7, 0, "6", None, None)]
    bad = {r.doc_id: r.reason for r in feeds.feed_quarantine(docs).collect()}
    assert bad == {3: "invalid_json", 4: "http_status", 8: "no_feeds_array", 9: "empty_body"}


def test_rejects_first_reason_wins(spark):
    entries = [
        {"created_at": "2026-12-31T10:00:00Z", "field1": "1"},
        {"created_at": "bad", "entry_id": 2},
        {"created_at": "2026-12-31T10:00:00Z", "entry_id": 3, "field2": "1e13"},
        {"created_at": "2026-12-31T10:00:00Z", "entry_id": 4, "status": "x" * 51},
        {"created_at": "2026-12-31T10:00:00Z", "entry_id": 5, "latitude": "100", "field1": "junk"},
        {"created_at": "2026-12-31T10:00:00Z", "entry_id": 6, "status": "x" * 50},
    ]
    docs = _docs(spark, [(1, 1, "feed", "2026-12-31 12:00:00", 200, _feed(entries)),
                         (2, 9, "feed", "2026-12-31 12:00:00", 200, _feed(entries[-1:]))])
    known = spark.createDataFrame([(1,)], "channel_id long")
    out = {(r.doc_id, r.pos): r.reason for r in ingest.reject_readings(feeds.feed_scan(docs), known).collect()}
    assert out == {(1, 0): "missing_entry_id", (1, 1): "bad_created_at", (1, 2): "overflow", (1, 3): "status_too_long",
                   (1, 4): "overflow", (2, 0): "unknown_channel"}


def test_first_write_wins(spark):
    stored = readings(spark, [(1, 1, "2026-12-31 09:00:00", 10)])
    docs = _docs(
        spark,
        [
            (1, 1, "feed", "2026-12-31 12:00:00", 200, _feed([
                {"created_at": "2026-12-31T09:00:00Z", "entry_id": 1, "field1": "99"},
                {"created_at": "2026-12-31T10:00:00Z", "entry_id": 2, "field1": "20"},
                {"created_at": "2026-12-31T10:00:00Z", "entry_id": 2, "field1": "21"},
            ])),
            (2, 1, "feed", "2026-12-31 11:00:00", 200, _feed([{"created_at": "2026-12-31T10:30:00Z", "entry_id": 3, "field1": "30"}])),
            (3, 1, "feed", "2026-12-31 12:30:00", 200, _feed([{"created_at": "2026-12-31T10:30:00Z", "entry_id": 3, "field1": "31"}])),
            (4, 1, "field", "2026-12-31 12:30:00", 200, _feed([{"created_at": "2026-12-31T10:30:00Z", "entry_id": 4, "field1": "1"}])),
        ],
    )
    known = spark.createDataFrame([(1,)], "channel_id long")
    new = {r.entry_id: r.field1 for r in ingest.append_readings(feeds.feed_scan(docs), known, stored).collect()}
    assert new == {2: Decimal("20"), 3: Decimal("30")}


def test_upsert_overwrites_with_nulls_and_keeps_flags(spark):
    chans = channels(spark, [(1, "old", False, "a description"), (2, "keep", True)])
    info = spark.createDataFrame(
        [
            (1, 1, ts("2026-12-31 12:00:00"), "first", None, None, None, *[None] * 8, 5),
            (2, 1, ts("2026-12-31 12:10:00"), "renamed", None, None, None, *[None] * 8, 6),
            (3, 3, ts("2026-12-31 12:00:00"), "new", "d", None, None, *[None] * 8, None),
            (4, 2, ts("2026-12-31 12:00:00"), None, "x", None, None, *[None] * 8, None),
            (5, 2, ts("2026-12-31 12:00:00"), "n" * 256, "x", None, None, *[None] * 8, None),
        ],
        feeds.channel_info_scan(spark.createDataFrame([], schemas.CHANNEL_DOCS)).schema,
    )
    merged, rejected = ingest.upsert_channels(chans, info, F.lit(ts("2027-01-01 00:00:00")).cast("timestamp"))
    out = {r.channel_id: r for r in merged.collect()}
    assert out[1].channel_name == "renamed" and out[1].description is None and out[1].is_active is False
    assert out[1].created_at == ts("2026-01-01 00:00:00")
    assert out[2].channel_name == "keep" and out[2].description is None
    assert out[3].is_active is True and out[3].channel_name == "new"
    assert sorted((r.doc_id, r.reason) for r in rejected.collect()) == [(4, "missing_name"), (5, "name_too_long")]


def test_quarantine_summary_counts_by_source_and_reason(spark):
    docs = _docs(
        spark,
        [
            (1, 1, "feed", "2026-12-31 12:00:00", 200, _feed([{"created_at": "bad", "entry_id": 1}, {"created_at": "bad", "entry_id": 2}])),
            (2, 2, "feed", "2026-12-31 12:00:00", 503, "<html>unavailable</html>"),
        ],
    )
    known = spark.createDataFrame([(1,), (2,)], "channel_id long")
    no_channel_rejects = spark.createDataFrame([], "doc_id long, channel_id long, reason string")
    out = ingest.quarantine_summary(
        feeds.feed_quarantine(docs), ingest.reject_readings(feeds.feed_scan(docs), known), no_channel_rejects
    )
    got = sorted((r.source, r.reason, r.rows, r.channels) for r in out.collect())
    assert got == [("feed_document", "http_status", 1, 1), ("feed_entry", "bad_created_at", 2, 1)]


def test_only_whole_json_bodies_are_read(spark):
    """The bodies are made up for the test."""
    from fieldline.sources import feeds

    good = '{"feeds":[{"entry_id":1}]}'
    bodies = [("feed", good), ("feed", good + " \n"), ("feed", good + " <html>"), ("feed", good.replace('"', "'")), ("feed", '{"feeds":[{"field1":NaN}]}'), ("last", "null\n"), ("last", "null")]
    rows = [(i, 1, kind, 200, body) for i, (kind, body) in enumerate(bodies)]
    docs = spark.createDataFrame(rows, "doc_id long, channel_id long, kind string, http_status int, body string").selectExpr("*", "timestamp'2027-01-01' as polled_at")
    assert sorted(r.doc_id for r in feeds.feed_scan(docs).collect()) == [0, 1]
    assert sorted(r.doc_id for r in feeds.feed_quarantine(docs).collect()) == [2, 3, 4]
