"""Polling by position, across restarts. All responses are made up for the test."""

import json
import time

from builders import readings, ts

from fieldline import session
from fieldline.plans.warehouse import Warehouse
from fieldline.sources import channel_source
from fieldline.streaming import positions

DOCS = "doc_id long, channel_id long, kind string, polled_at timestamp, http_status int, body string"


def _doc(doc_id, channel, minute, ids, status=200):
    entries = [{"entry_id": i, "created_at": "2026-12-31T12:00:00Z", "field1": str(i)} for i in ids or []]
    return doc_id, channel, "feed", ts(f"2026-12-31 12:{minute:02d}:00"), status, None if ids is None else json.dumps({"feeds": entries})


def test_positions_survive_restarts_and_repeats(spark):
    polls = [
        [_doc(1, 1, 0, [4, 5, 6, 6]), _doc(2, 1, 5, [5, 6, 7]), _doc(3, 2, 0, [3, 1])],
        [_doc(4, 1, 10, None, 500), _doc(5, 2, 10, []), _doc(6, 1, 15, [10, 7])],
        [_doc(7, 1, 20, [12, 13]), _doc(8, 2, 20, [2, 4])],
    ]
    landing, checkpoint = session.fresh_dir(spark, "landing"), session.fresh_dir(spark, "checkpoint")
    store = Warehouse(spark, session.fresh_dir(spark, "store"))
    store.overwrite("readings", readings(spark, [(1, 5, "2026-12-31 10:00:00", "1")]))
    for part in polls:  # the stream is started anew for each part
        spark.createDataFrame(part, DOCS).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(DOCS).parquet(landing)
        positions.start_incremental_poll(stream, store, checkpoint).awaitTermination()
    rows = {r.doc_id: tuple(r)[3:] for r in store.read("polls").collect()}
    assert rows == {
        1: (True, 5, 6, 1, 0), 2: (True, 6, 7, 1, 0), 3: (True, None, 3, 2, None), 4: (False, 7, 7, 0, None),
        5: (True, 3, 3, 0, None), 6: (True, 7, 10, 1, 0), 7: (True, 10, 13, 2, 1), 8: (True, 3, 4, 1, 0),
    }
    new = sorted((r.channel_id, r.entry_id) for r in store.read("new_entries").collect())
    assert new == [(1, 6), (1, 7), (1, 10), (1, 12), (1, 13), (2, 1), (2, 3), (2, 4)]


def test_live_polls_bring_each_entry_once(spark, tmp_path):
    """The service answers every poll with the same two entries."""
    folder = tmp_path / "channel_id=1" / "kind=feed"
    folder.mkdir(parents=True)
    (folder / "part-0").write_text(_doc(0, 1, 0, [1, 2])[-1])
    targets = spark.createDataFrame([(1, True, 10)], "channel_id long, enabled boolean, results int")
    store, checkpoint = Warehouse(spark, session.fresh_dir(spark, "store")), session.fresh_dir(spark, "checkpoint")
    for _ in range(2):
        seen = store.read("polls").count()
        polled = channel_source.poll(spark, targets, "files", str(tmp_path), requests_per_second=1000.0, every_seconds=1.0)
        query = positions.start_incremental_poll(channel_source.feed_documents(polled), store, checkpoint, available_now=False, interval="1 second")
        until = time.time() + 60
        while store.read("polls").count() < seen + 2 and time.time() < until:
            time.sleep(1)
        query.stop()
    delivered = [r.delivered for r in store.read("polls").orderBy("polled_at").collect()]
    assert len(delivered) >= 4 and delivered[0] == 2 and not any(delivered[1:])
    assert store.read("new_entries").count() == 2
