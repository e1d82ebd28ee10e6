"""Ingests that break off and go on, and batches that overlap."""

import json

import pytest
from builders import channels, readings, ts
from compare import normalized
from pyspark.sql import functions as F

from fieldline import jobs, schemas, session
from fieldline.plans import ingest_run, ledger
from fieldline.plans.warehouse import Warehouse

TABLES = ["channels", "readings", "rollups", "quality", "run_log", "quarantine", "document_quarantine", "ledger"]


def write_tables(spark, folder):
    """Two channels polled in three runs. All entries are made up for the test."""
    entry = lambda i, hour, value="1.5": {"entry_id": i, "created_at": f"2026-12-31T{hour:02d}:10:00Z", "field1": value}
    feed = lambda *entries: json.dumps({"feeds": list(entries)})
    polls = [
        (1, 1, feed(entry(2, 11), entry(3, 12)), 200), (1, 2, feed(entry(7, 12, "1e13"), entry(8, 12)), 200),
        (2, 1, feed(entry(3, 12), entry(4, 13)), 200), (2, 2, None, 500),
        (3, 1, feed(entry(6, 3)), 200), (3, 2, feed(entry(8, 12), entry(9, 14)), 200), (3, 3, feed(entry(1, 14)), 200),
    ]
    docs = [(i, run, c, "feed", None, 2, ts(f"2026-12-31 1{run + 1}:30:00"), status, body) for i, (run, c, body, status) in enumerate(polls)]
    info = [(i, run, c, ts(f"2026-12-31 1{run + 1}:30:00"), 200, json.dumps({"name": f"n{run}"})) for i, (run, c) in enumerate([(1, 1), (1, 2), (3, 2)])]
    tables = {
        "channels": channels(spark, [(1, "a", True)]),
        "readings": readings(spark, [(1, 1, "2026-12-31 10:10:00", "1"), (1, 2, "2026-12-31 11:10:00", "1")]),
        "poll_targets": spark.createDataFrame([(1, True, "hourly", 2, None), (2, True, "hourly", 2, None), (3, False, "hourly", 2, None)], schemas.POLL_TARGETS),
        "feed_docs": spark.createDataFrame(docs, schemas.FEED_DOCS),
        "channel_docs": spark.createDataFrame(info, schemas.CHANNEL_DOCS),
    }
    for name, schema in schemas.TABLES.items():
        tables.get(name, spark.createDataFrame([], schema)).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


class Breaking(Warehouse):
    """A store whose writer dies in one of its writes, after half of the rows."""

    left = None

    def _break(self, write, name, df, batch_id=None):
        if self.left == 0:
            write(name, df.where("channel_id = 1") if "channel_id" in df.columns else df, batch_id)
            raise ConnectionError("the job breaks off here")
        self.left = None if self.left is None else self.left - 1
        write(name, df, batch_id)

    def append(self, *args, **kwargs):
        self._break(super().append, *args, **kwargs)

    def overwrite(self, *args, **kwargs):
        self._break(super().overwrite, *args, **kwargs)

    def replace_partitions(self, *args, **kwargs):
        self._break(super().replace_partitions, *args, **kwargs)


def contents(store):
    return {name: normalized(store.read(name).collect()) for name in TABLES}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="module")
def unbroken(spark, folder):
    store = Warehouse(spark, session.fresh_dir(spark, "store"), history=folder).import_tables(folder, ["channels"])
    return store, normalized(jobs.resumable_ingest(spark, folder, store).collect())


def test_ledger(unbroken):
    store, rows = unbroken
    counts = {(run, step): n for run, step, _, n in rows}
    assert len(rows) == 18 and {position for _, _, position, _ in rows} == set(range(1, 7))
    per_run = {step: [counts[run, step] for run in (1, 2, 3)] for step in ledger.STEPS[1:]}
    assert per_run == {"channels": [2, 0, 1], "quarantine": [1, 0, 0], "readings": [2, 1, 2], "rollups": [5, 3, 5], "quality": [2, 1, 2], "run_log": [2, 2, 2]}
    log = {(r.run_id, r.channel_id): (r.inserted, r.entry_gap, r.succeeded) for r in store.read("run_log").collect()}
    assert log == {(1, 1): (1, 0, True), (1, 2): (1, None, True), (2, 1): (1, 0, True), (2, 2): (0, None, False), (3, 1): (1, 1, True), (3, 2): (1, 0, True)}


@pytest.mark.parametrize("writes", [1, 7, 9])
def test_any_break_leads_to_the_same_tables(spark, folder, unbroken, writes):
    store = Breaking(spark, session.fresh_dir(spark, "store"), history=folder).import_tables(folder, ["channels"])
    store.left = writes
    with pytest.raises(ConnectionError):
        jobs.resumable_ingest(spark, folder, store)
    store.left = None
    rows = normalized(jobs.resumable_ingest(spark, folder, store).collect())
    assert rows == unbroken[1] and contents(store) == contents(unbroken[0])


def test_finished_runs_are_not_repeated(spark, folder, unbroken):
    store, rows = unbroken
    before = contents(store)
    assert normalized(jobs.resumable_ingest(spark, folder, store).collect()) == rows and contents(store) == before


def test_overlapping_batches_of_one_poll_time(spark, folder):
    """Entry 3 comes in both batches, which end at the same time."""
    store = Warehouse(spark, session.fresh_dir(spark, "store"), history=folder).import_tables(folder, ["channels"])
    tables = jobs._tables(spark, folder)
    docs = tables.feed_docs.where("channel_id = 1").withColumn("polled_at", F.lit(ts("2026-12-31 15:00:00")))
    log = []
    for run in (1, 2, 1, 2):
        rows = ingest_run.run_ingest(store, tables.poll_targets, tables.channel_docs.where(F.col("run_id") == run), docs.where(F.col("run_id") == run))
        log += [(r.run_id, r.inserted, r.entry_gap) for r in rows.collect()]
    assert log == [(1, 1, 0), (2, 1, 0)] * 2
