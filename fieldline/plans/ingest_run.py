"""One ingest of a landed poll window, for all channels in one plan.

Order of work, each step reading the tables the previous one wrote:

1. keep the documents of enabled poll targets;
2. upsert channel metadata from the metadata documents;
3. type and validate feed entries; quarantine rejected entries and unusable
   documents with reasons;
4. append the first occurrence of every unseen entry to ``readings``;
5. recompute the hourly and daily rollups of every period a batch entry
   touches, however old, and merge them;
6. append one quality check per touched channel and day;
7. log one row per run and channel in ``run_log``.

A batch is known by its documents. The rows it stores are written aside before
they are applied, and the ledger notes each finished step (see ``ledger``), so
a job that breaks off anywhere resumes to the same tables and the same returned
rows, and a batch that was finished changes nothing when it comes again. Its
write instant is its last poll time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldline import schemas, session
from fieldline.functions import periods
from fieldline.operators import analytics, ingest, rollups
from fieldline.plans import ledger, storage
from fieldline.plans.ledger import Batch
from fieldline.plans.warehouse import Warehouse, staged
from fieldline.sources import feeds

RUN_LOG_COLUMNS = [f.name for f in schemas.RUN_LOG.fields]


def enabled_documents(docs: DataFrame, poll_targets: DataFrame) -> DataFrame:
    targets = poll_targets.filter(F.col("enabled")).select("channel_id").distinct()
    return docs.join(targets, "channel_id", "left_semi")


def run_ingest(
    store: Warehouse,
    poll_targets: DataFrame,
    channel_docs: DataFrame,
    feed_docs: DataFrame,
    batch_id: str | None = None,
) -> DataFrame:
    """Process a landed window into the warehouse; returns its run rows."""
    channel_docs = enabled_documents(channel_docs, poll_targets)
    feed_docs = enabled_documents(feed_docs, poll_targets)
    # Another part of the same run is another batch, and a replay has the id it had before.
    marks = F.sum(F.xxhash64("doc_id", "run_id", "channel_id", "kind", "polled_at").cast("decimal(38,0)"))
    known_by = feed_docs.agg(F.count("*").alias("n"), marks.alias("marks")).first()
    if not known_by["n"]:
        return store.spark.createDataFrame([], schemas.RUN_LOG)
    return _process(Batch(store, batch_id or f"ingest-{known_by['n']}-{known_by['marks']}"), channel_docs, feed_docs)


def resume(store: Warehouse) -> None:
    """Finish the batches that broken-off jobs left behind, from the documents they held fast."""
    for batch_id in ledger.open_batches(store):
        _process(Batch(store, batch_id), None, None)


def _process(batch: Batch, landed_info: DataFrame | None, landed_feeds: DataFrame | None) -> DataFrame:
    """Take a batch through the steps that it hasn't finished."""
    with session.measured_broadcasts(batch.store.spark):
        return _steps(batch, landed_info, landed_feeds)


def _steps(batch: Batch, landed_info: DataFrame | None, landed_feeds: DataFrame | None) -> DataFrame:
    store, done = batch.store, batch.finished
    # Dealt out evenly, so that all tasks share in decoding the bodies.
    feed_docs = batch.prepared("feed_docs", lambda: landed_feeds.repartition("doc_id"))
    channel_docs = batch.prepared("channel_docs", lambda: landed_info)
    if "run_log" in done:
        return batch.prepared("run_rows", lambda: None)
    docs = feed_docs.select("run_id", "doc_id", F.lit(0).alias("source")).unionByName(channel_docs.select("run_id", "doc_id", F.lit(1).alias("source")))
    runs = staged(docs.select("run_id").distinct())
    run_of = feed_docs.select("doc_id", "run_id")
    written_at = F.timestamp_micros(F.lit(feed_docs.agg(F.max(F.unix_micros("polled_at"))).first()[0]))
    if "documents" not in done:
        batch.finish("documents", runs, docs)

    if "channels" not in done:
        info = feeds.channel_info_scan(channel_docs)
        merged, rejected_docs = ingest.upsert_channels(store.read("channels"), info, written_at)
        store.overwrite("channels", batch.prepared("channels", lambda: merged))
        store.replace_partitions("rejected_channels", rejected_docs, batch_id=batch.batch_id)
        used = info.join(rejected_docs.select("doc_id"), "doc_id", "left_anti").join(channel_docs.select("doc_id", "run_id"), "doc_id")
        batch.finish("channels", runs, used.select("run_id", "channel_id"))
    known = store.read("channels").select("channel_id")

    scanned = batch.prepared("entries", lambda: feeds.feed_scan(feed_docs))
    rejected = batch.prepared("rejected", lambda: ingest.reject_readings(scanned, known))
    if "quarantine" not in done:
        store.replace_partitions("quarantine", rejected, batch_id=batch.batch_id)
        storage.quarantine_documents(store, feeds.unusable_documents(feed_docs, channel_docs))
        batch.finish("quarantine", runs, rejected.join(run_of, "doc_id").select("run_id", "doc_id", "pos"))

    valid = batch.prepared("valid", lambda: ingest.valid_entries(scanned, known))
    # The largest stored id of each channel, as it was before this batch.
    newest = batch.prepared("newest", lambda: store.read("readings").groupBy("channel_id").agg(F.max("entry_id").alias("_stored_max")))
    new_rows = batch.prepared("readings", lambda: ingest.append_readings(scanned, known, store.read("readings"), written_at))
    firsts = ingest.first_occurrences(valid.select(*schemas.ENTRY_KEYS, "polled_at", "doc_id", "pos"))
    inserted = new_rows.select(*schemas.ENTRY_KEYS).join(firsts.select(*schemas.ENTRY_KEYS, "doc_id"), schemas.ENTRY_KEYS).join(run_of, "doc_id")
    if "readings" not in done:
        # An attempt that broke off may have stored some of them.
        days = [r.day for r in new_rows.select(F.to_date("created_at").alias("day")).distinct().collect()]
        there = store.readings_on(days).select(*schemas.ENTRY_KEYS)
        store.append("readings", new_rows.join(there, schemas.ENTRY_KEYS, "left_anti"))
        batch.finish("readings", runs, inserted.select("run_id", *schemas.ENTRY_KEYS))

    touched = valid.select("channel_id", "created_at")
    touched_in = valid.select("doc_id", "channel_id", "created_at").join(run_of, "doc_id")
    days = rollups.touched_days(touched)
    if "rollups" not in done:
        fresh = lambda: staged(rollups.touched_rollups(store.readings_on(days), touched))
        store.replace_partitions("rollups", batch.prepared("rollups", lambda: storage.touched_rollup_partitions(store, fresh(), written_at)))
        starts = F.array(*(F.struct(F.lit(g).alias("grain"), periods.calendar_start(F.col("created_at"), g).alias("start")) for g in ("HOURLY", "DAILY")))
        batch.finish("rollups", runs, touched_in.select("run_id", "channel_id", F.inline(starts)))

    if "quality" not in done:
        channel_days = touched.select("channel_id", F.to_date("created_at").alias("_day")).distinct()
        checks = batch.prepared("quality", lambda: _touched_quality(store.readings_on(days), channel_days).withColumn("created_at", written_at))
        store.replace_partitions("quality", checks, batch_id=batch.batch_id)
        batch.finish("quality", runs, touched_in.select("run_id", "channel_id", F.to_date("created_at").alias("day")))

    rows = batch.prepared("run_rows", lambda: _run_rows(feed_docs, scanned, rejected, inserted, newest))
    keys = ["run_id", "channel_id"]
    logged = store.read("run_log").join(runs, "run_id", "left_semi").join(rows.select(*keys), keys, "left_anti")
    store.replace_partitions("run_log", batch.prepared("run_log", lambda: logged.select(*RUN_LOG_COLUMNS).unionByName(rows)))
    batch.finish("run_log", runs, rows.select(*keys))
    return rows


def _touched_quality(readings: DataFrame, days: DataFrame) -> DataFrame:
    """Quality checks of exactly the given (channel_id, _day) pairs."""
    f = [F.col(f"field{n}") for n in schemas.STAT_FIELDS]
    counts = (
        readings.withColumn("_day", F.to_date("created_at"))
        .join(days, ["channel_id", "_day"], "left_semi")
        .groupBy("channel_id", "_day")
        .agg(
            F.count(F.lit(1)).alias("total_readings"),
            F.count_if(F.coalesce(*f).isNull()).alias("missing_readings"),
            F.count_if(F.coalesce(F.least(*f) < 0, F.lit(False))).alias("out_of_range_readings"),
        )
    )
    out = days.join(counts, ["channel_id", "_day"], "left")
    zero = F.lit(0).cast("bigint")
    total = F.coalesce("total_readings", zero)
    missing = F.coalesce("missing_readings", zero)
    negative = F.coalesce("out_of_range_readings", zero)
    return out.select(
        "channel_id",
        F.to_timestamp(F.col("_day")).alias("check_date"),
        total.alias("total_readings"),
        missing.alias("missing_readings"),
        negative.alias("out_of_range_readings"),
        zero.alias("anomalies_detected"),
        analytics._score(total, missing, negative, zero).alias("quality_score"),
        F.lit(None).cast("string").alias("notes"),
    )


def _run_rows(
    feed_docs: DataFrame,
    scanned: DataFrame,
    rejected: DataFrame,
    inserted: DataFrame,
    newest: DataFrame,
) -> DataFrame:
    """One row per run and channel with a feed document. ``inserted`` entries
    belong to the run of their first occurrence; ``newest`` holds the largest
    id each channel had before."""
    docs = feed_docs.filter(F.col("kind") == "feed")
    bad = feeds.feed_quarantine(docs).select("doc_id", F.col("reason").alias("_why"))
    docs = docs.join(bad, "doc_id", "left")
    per_doc = docs.select(
        "doc_id",
        "run_id",
        "channel_id",
        "polled_at",
        F.when(F.col("_why").isNull(), F.lit(None)).otherwise(
            F.concat(F.lit("http "), F.col("http_status").cast("string"), F.lit(": "), F.col("_why"))
        ).alias("_error"),
    )
    entries = scanned.filter(F.col("kind") == "feed").join(per_doc.select("doc_id", "run_id"), "doc_id")
    typed = entries.withColumn("_eid", F.col("entry_id").try_cast("bigint"))
    fetched = typed.groupBy("run_id", "channel_id").agg(
        F.count(F.lit(1)).alias("fetched"), F.min("_eid").alias("_min_fetched")
    )
    rej = (
        rejected.join(per_doc.select("doc_id", "run_id"), "doc_id")
        .groupBy("run_id", "channel_id")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
    ins = inserted.groupBy("run_id", "channel_id").agg(
        F.count(F.lit(1)).alias("inserted"), F.max("entry_id").alias("_max_inserted")
    )
    base = per_doc.groupBy("run_id", "channel_id").agg(
        F.min("polled_at").alias("run_at"),
        F.count_if(F.col("_error").isNotNull()).alias("_failed_docs"),
        F.min("_error").alias("error"),
    )
    rows = (
        base.join(fetched, ["run_id", "channel_id"], "left")
        .join(rej, ["run_id", "channel_id"], "left")
        .join(ins, ["run_id", "channel_id"], "left")
        .join(newest, "channel_id", "left")
    )
    w = Window.partitionBy("channel_id").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.col("_stored_max"), F.max("_max_inserted").over(w))
    gap = F.when(
        F.col("_min_fetched").isNotNull() & prior.isNotNull(),
        F.greatest(F.col("_min_fetched") - prior - 1, F.lit(0).cast("bigint")),
    )
    zero = F.lit(0).cast("bigint")
    return rows.select(
        "run_id",
        "run_at",
        "channel_id",
        (F.col("_failed_docs") == 0).alias("succeeded"),
        F.coalesce("fetched", zero).alias("fetched"),
        F.coalesce("inserted", zero).alias("inserted"),
        F.coalesce("rejected", zero).alias("rejected"),
        gap.alias("entry_gap"),
        F.when(F.col("_failed_docs") > 0, F.col("error")).alias("error"),
    )
