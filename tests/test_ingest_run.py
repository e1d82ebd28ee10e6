"""The landed-window ingest end to end, and its replay."""


from pyspark.sql import functions as F

from compare import normalized
from table_folders import data_dir
from fieldline import schemas, session
from fieldline.operators import ingest
from fieldline.plans import ingest_run
from fieldline.plans.warehouse import Warehouse
from fieldline.sources import feeds
from fieldline.sources.tables import Tables

TABLES = ["channels", "readings", "rollups", "quality", "run_log"]


def _snapshot(store):
    return {name: normalized(store.read(name).collect()) for name in TABLES}


def test_ingest_run_and_replay(spark):
    src = data_dir("sf0.001")
    t = Tables(spark, src)
    store = Warehouse(spark, session.fresh_dir(spark, "warehouse-test")).import_tables(src, TABLES)
    stored_before = store.read("readings").count()
    rows = ingest_run.run_ingest(store, t.poll_targets, t.channel_docs, t.feed_docs)
    first = normalized(rows.collect())
    inserted = sum(r[5] for r in first)
    assert store.read("readings").count() == stored_before + inserted
    expected_new = ingest.append_readings(
        feeds.feed_scan(ingest_run.enabled_documents(t.feed_docs, t.poll_targets)),
        store.read("channels").select("channel_id"),
        t.readings,
    ).count()
    assert inserted == expected_new
    keys = store.read("readings").groupBy(*schemas.ENTRY_KEYS).count().filter("count > 1").count()
    assert keys == 0
    assert {(r[0], r[2]) for r in first} == {(r.run_id, r.channel_id) for r in store.read("run_log").filter(F.col("run_at") >= "2026-12-31 12:00:00").collect()}
    snap = _snapshot(store)
    again = normalized(ingest_run.run_ingest(store, t.poll_targets, t.channel_docs, t.feed_docs).collect())
    assert again == first
    assert _snapshot(store) == snap


def test_batch_boundaries_do_not_change_the_result(spark):
    src = data_dir("sf0.001")
    t = Tables(spark, src)
    whole = Warehouse(spark, session.fresh_dir(spark, "warehouse-test")).import_tables(src, TABLES)
    ingest_run.run_ingest(whole, t.poll_targets, t.channel_docs, t.feed_docs)
    split = Warehouse(spark, session.fresh_dir(spark, "warehouse-test")).import_tables(src, TABLES)
    middle = t.feed_docs.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    for part in (F.col("run_id") <= middle, F.col("run_id") > middle):
        ingest_run.run_ingest(split, t.poll_targets, t.channel_docs.filter(part), t.feed_docs.filter(part))
    cols = [c for c in store_columns("readings") if c != "imported_at"]
    assert normalized(whole.read("readings").select(cols).collect()) == normalized(split.read("readings").select(cols).collect())
    key = ["channel_id", "aggregation_type", "period_start"]
    stats = [c for c in store_columns("rollups") if c != "created_at"]
    touched = split.read("rollups").select(stats)
    assert normalized(whole.read("rollups").select(stats).collect()) == normalized(touched.collect())


def test_two_parts_of_one_run_keep_each_others_rows(spark):
    src = data_dir("sf0.001")
    t = Tables(spark, src)
    store = Warehouse(spark, session.fresh_dir(spark, "warehouse-test")).import_tables(src, TABLES)
    run = t.feed_docs.agg(F.max("run_id")).first()[0]
    docs, info = (x.filter(F.col("run_id") == run) for x in (t.feed_docs, t.channel_docs))
    middle = docs.agg(F.percentile_approx("channel_id", 0.5)).first()[0]
    parts = [F.col("channel_id") <= middle, F.col("channel_id") > middle]
    logged, checks = set(), store.read("quality").count()
    for part in parts:
        rows = ingest_run.run_ingest(store, t.poll_targets, info.filter(part), docs.filter(part)).collect()
        logged |= {r.channel_id for r in rows}
        assert store.read("quality").count() > checks
        checks = store.read("quality").count()
    assert {r.channel_id for r in store.read("run_log").filter(F.col("run_id") == run).collect()} == logged
    snap = _snapshot(store)
    for part in parts:
        ingest_run.run_ingest(store, t.poll_targets, info.filter(part), docs.filter(part))
        assert _snapshot(store) == snap


def store_columns(name):
    return [f.name for f in getattr(schemas, name.upper()).fields]
