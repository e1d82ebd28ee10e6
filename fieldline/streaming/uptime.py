"""Periods of uptime, kept up to date while readings stream in.

A channel is up as long as each reading comes at most a day after the one
before. The periods found so far are the state of the stream: a micro-batch
reads those that the one before it stored, joins its readings to them and stores
the outcome, so a repeated micro-batch or a restart changes nothing. Readings
that arrive late lengthen old periods, open new ones or close the gap between
two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldline import session
from fieldline.functions import instants, periods
from fieldline.plans.warehouse import Warehouse

#: A longer one ends a period.
SILENCE = "INTERVAL 24 HOURS"


def extend(known: DataFrame, readings: DataFrame) -> DataFrame:
    """``known`` periods (channel_id, first_reading, last_reading, readings) with more readings.

    Readings of one hour always belong together, so they are reduced to one row
    before any channel is sorted.
    """
    hours = readings.groupBy("channel_id", periods.calendar_start(F.col("created_at"), "HOURLY").alias("hour")).agg(
        F.min("created_at").alias("first_reading"), F.max("created_at").alias("last_reading"), F.count("*").alias("readings")
    )
    ordered = Window.partitionBy("channel_id").orderBy("first_reading", "last_reading")
    reached = F.max("last_reading").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first_reading") > reached + F.expr(SILENCE), F.lit(True))
    parts = known.unionByName(hours.drop("hour")).withColumn("opens", opens.cast("int"))
    numbered = parts.withColumn("number", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("channel_id", "number").agg(
        F.min("first_reading").alias("first_reading"), F.max("last_reading").alias("last_reading"), F.sum("readings").alias("readings")
    ).drop("number")


def start_uptime(readings: DataFrame, store: Warehouse, checkpoint_dir: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep the uptime periods of a stream of readings in the store."""
    session.prepare(readings.sparkSession)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        known = store.read_with_layout("uptime").where(F.col("batch_id") == str(epoch_id)).drop("batch_id")
        store.replace_partitions("uptime", extend(known, batch), batch_id=str(epoch_id + 1))

    writer = readings.writeStream.queryName("uptime").option("checkpointLocation", checkpoint_dir).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "15 minutes")
    return writer.start()


def uptime_periods(store: Warehouse, as_of) -> DataFrame:
    """The periods after the newest micro-batch, and whether each had ended a day before ``as_of``."""
    stored = store.read_with_layout("uptime")
    newest = stored.agg(F.max(F.col("batch_id").cast("long"))).first()[0]
    found = stored.where(F.col("batch_id") == str(newest))
    return found.select("channel_id", "first_reading", "last_reading", "readings", (F.col("last_reading") < instants.ts_lit(as_of) - F.expr(SILENCE)).alias("ended"))
