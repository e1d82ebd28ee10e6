"""The channel poll source over recorded responses. Bodies are made up for
the test."""

import json
import os
import tempfile

from fieldline.sources import channel_source, feeds


def _record(root, channel_id, kind, body):
    folder = os.path.join(root, f"channel_id={channel_id}", f"kind={kind}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-00000.txt"), "w", encoding="utf-8") as f:
        f.write(body + "\n")


def test_polls_enabled_targets_and_isolates_failures(spark):
    root = tempfile.mkdtemp(prefix="responses-")
    _record(root, 1, "channel", json.dumps({"id": 1, "name": "made-up station", "last_entry_id": 2}))
    feed = {"channel": {"id": 1}, "feeds": [{"created_at": "2026-12-31T10:00:00Z", "entry_id": 2, "field1": "1.5"}]}
    _record(root, 1, "feed", json.dumps(feed, indent=2))
    _record(root, 3, "channel", json.dumps({"id": 3, "name": "disabled station"}))
    targets = spark.createDataFrame(
        [(1, True, "15min", 50, None), (2, True, "hourly", 10, None), (3, False, "daily", 10, None)],
        "channel_id long, enabled boolean, tier string, results int, note string",
    )
    rows = channel_source.poll(spark, targets, "files", root, requests_per_second=1000.0, parallel_requests=2)
    got = {(r.channel_id, r.kind): r for r in rows.collect()}
    assert set(got) == {(1, "channel"), (1, "feed"), (2, "channel"), (2, "feed")}
    assert got[(1, "feed")].http_status == 200 and got[(1, "feed")].results == 50
    assert json.loads(got[(1, "feed")].body) == feed
    assert got[(2, "feed")].http_status == 404 and got[(2, "feed")].error == "http 404"
    assert rows.rdd.getNumPartitions() == 2
    docs = rows.filter("kind = 'feed'").selectExpr(
        "cast(channel_id as bigint) as doc_id", "0L as run_id", "channel_id", "kind", "cast(null as int) as field_no",
        "results", "polled_at", "coalesce(http_status, 0) as http_status", "body",
    )
    entries = feeds.feed_scan(docs).collect()
    assert [(e.channel_id, e.entry_id, e.field1) for e in entries] == [(1, "2", "1.5")]
