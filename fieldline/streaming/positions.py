"""Continuous polling that remembers the last entry of every channel.

The service always answers with its latest entries, most of which an earlier
poll has brought already. A channel's *position* is the largest entry id
received so far; only entries above it are passed on. Each micro-batch reads the
positions that the one before it stored and stores its own, so after a restart,
or when a micro-batch runs again, every poll meets the position it met before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldline import session
from fieldline.operators import ingest
from fieldline.plans.warehouse import Warehouse, staged
from fieldline.sources import feeds


def take_new(docs: DataFrame, positions: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What a sequence of polls brings beyond the ``positions`` of their channels.

    ``docs`` are feed documents, taken by polled_at, then doc_id. Returns a row
    per document (its success, the position before and after it, the number of
    new entries and of those it didn't reach back to), the new entries, each
    once, and the positions afterwards. A failed or empty poll moves nothing.
    """
    entries = staged(ingest.parse_readings(feeds.feed_scan(docs)).where("entry_id is not null"))
    ids = entries.groupBy("doc_id").agg(F.min("entry_id").alias("low"), F.max("entry_id").alias("high"))
    failed = feeds.feed_quarantine(docs).select("doc_id", F.lit(False).alias("succeeded"))
    polls = docs.select("doc_id", "channel_id", "polled_at").join(ids, "doc_id", "left").join(failed, "doc_id", "left").join(positions, "channel_id", "left")
    earlier = Window.partitionBy("channel_id").orderBy("polled_at", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest("position", F.max("high").over(earlier))
    polls = staged(polls.withColumn("position_before", before))
    unseen = entries.join(polls.select("doc_id", "position_before"), "doc_id").where("position_before is null or entry_id > position_before").drop("position_before")
    new = staged(ingest.first_occurrences(unseen))
    gap = F.when(F.col("low").isNotNull() & F.col("position_before").isNotNull(), F.greatest(F.col("low") - F.col("position_before") - 1, F.lit(0)))
    rows = polls.join(new.groupBy("doc_id").agg(F.count("*").alias("delivered")), "doc_id", "left").select(
        "doc_id",
        "channel_id",
        "polled_at",
        F.coalesce("succeeded", F.lit(True)).alias("succeeded"),
        "position_before",
        F.greatest("position_before", "high").alias("position_after"),
        F.coalesce("delivered", F.lit(0)).alias("delivered"),
        gap.alias("entry_gap"),
    )
    reached = polls.select("channel_id", F.col("high").alias("position")).unionByName(positions)
    after = reached.groupBy("channel_id").agg(F.max("position").alias("position")).where("position is not null")
    return rows, new, after


def start_incremental_poll(
    documents: DataFrame, store: Warehouse, checkpoint_dir: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Take the new entries from a stream of feed documents.

    Fills the tables ``polls`` and ``new_entries``. Positions begin at the
    largest stored entry id of each channel.
    """
    spark = session.prepare(documents.sparkSession)
    if not store.exists("positions"):
        start = store.read("readings").groupBy("channel_id").agg(F.max("entry_id").alias("position"))
        store.replace_partitions("positions", start, batch_id="0")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        docs = staged(batch.where("kind = 'feed'"))
        positions = store.read_with_layout("positions").where(F.col("batch_id") == str(epoch_id)).drop("batch_id")
        rows, new, after = take_new(docs, positions)
        store.replace_partitions("polls", rows, batch_id=str(epoch_id))
        store.replace_partitions("new_entries", new, batch_id=str(epoch_id))
        store.replace_partitions("positions", after, batch_id=str(epoch_id + 1))

    writer = documents.writeStream.queryName("incremental_poll").option("checkpointLocation", checkpoint_dir).foreachBatch(session.measured_batches(spark, handle))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "15 minutes")
    return writer.start()
