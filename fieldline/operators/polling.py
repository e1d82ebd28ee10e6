"""Planning the next polls: how often, how many entries, and what was lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldline.functions import instants
from fieldline.operators.analytics import _since

# The service returns at most this many of a channel's newest entries.
MOST_RESULTS = 8000
_QUARTER_US = 15 * 60 * 1_000_000
# Entry ids that are searched for holes in one task.
_BLOCK = 1 << 16


def polling_plan(poll_targets: DataFrame, readings: DataFrame, as_of) -> DataFrame:
    """Tier and request size of every enabled target, from the week before ``as_of``.

    The tier follows the mean time between readings; a channel with fewer than
    two, or silent for a day, is polled daily. ``results`` covers the busiest
    quarter hour, hour or day seen. Readings are first counted by quarter
    hour, so a busy channel is not gathered in one task.
    """
    at = F.unix_micros("created_at")
    quarters = (
        readings.filter((F.col("created_at") >= _since(as_of, 7)) & (F.col("created_at") < instants.ts_lit(as_of)))
        .groupBy("channel_id", (at - F.pmod(at, F.lit(_QUARTER_US))).alias("_quarter"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min(at).alias("_first"), F.max(at).alias("_last"))
    )
    per = quarters.groupBy("channel_id").agg(F.sum("_n").alias("_n"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    minutes = F.when(F.col("_n") > 1, (F.col("_last") - F.col("_first")) / (F.col("_n") - 1) / 60_000_000)
    silent = F.col("_last") < instants.micros(as_of) - instants.DAY_US
    tier = (
        F.when(F.col("update_minutes").isNull() | silent, "daily")
        .when(F.col("update_minutes") <= 15, "15min")
        .when(F.col("update_minutes") <= 60, "hourly")
        .otherwise("daily")
    )
    per = per.withColumn("update_minutes", minutes).select("channel_id", "update_minutes", tier.alias("tier"))
    width = F.when(F.col("tier") == "15min", _QUARTER_US).when(F.col("tier") == "hourly", instants.HOUR_US).otherwise(instants.DAY_US)
    peaks = (
        quarters.join(per, "channel_id")
        .groupBy("channel_id", F.floor(F.col("_quarter") / width).alias("_slot"))
        .agg(F.sum("_n").alias("_n"))
        .groupBy("channel_id")
        .agg(F.max("_n").alias("_peak"))
    )
    targets = poll_targets.filter("enabled").select(
        "channel_id", F.col("tier").alias("current_tier"), F.col("results").alias("current_results")
    )
    tier, peak = F.coalesce("tier", F.lit("daily")), F.coalesce("_peak", F.lit(0).cast("bigint"))
    return targets.join(per, "channel_id", "left").join(peaks, "channel_id", "left").select(
        "channel_id",
        "current_tier",
        "current_results",
        "update_minutes",
        tier.alias("tier"),
        peak.alias("peak_entries"),
        F.least(F.greatest(peak, F.lit(1)), F.lit(MOST_RESULTS)).cast("int").alias("results"),
        F.when(tier == "15min", 192).when(tier == "hourly", 48).otherwise(2).alias("daily_requests"),
    )


def refetch_plan(entries: DataFrame, info: DataFrame, rejected: DataFrame) -> DataFrame:
    """Ranges of entry ids that the store lacks, and whether they can be had.

    ``entries`` are the stored readings, ``info`` the channels' metadata
    documents and ``rejected`` the entries that could not be stored. A range
    lies above a channel's smallest stored id and ends at most at the newest
    id known of it. ``refused`` counts the ids of a range that were rejected.
    Ids are searched in blocks, so that a busy channel is spread over tasks;
    only the ends of its blocks meet in one place.
    """
    block = F.floor(F.col("entry_id") / _BLOCK).alias("_block")
    refused = rejected.filter(F.col("entry_id").isNotNull()).select("channel_id", "entry_id").distinct()
    ids = entries.select("channel_id", "entry_id", "created_at", block, F.col("entry_id").alias("_stored")).unionByName(
        refused.select("channel_id", "entry_id", block), allowMissingColumns=True
    )
    by_id = Window.partitionBy("channel_id", "_block").orderBy("entry_id")
    stored = ids.filter(F.col("_stored").isNotNull())
    inner = stored.withColumn("_next", F.lead("entry_id").over(by_id)).withColumn("before_at", F.lead("created_at").over(by_id))
    inner = inner.filter(F.col("_next") > F.col("entry_id") + 1).select(
        "channel_id", (F.col("entry_id") + 1).alias("first_missing"), (F.col("_next") - 1).alias("last_missing"),
        F.col("created_at").alias("after_at"), "before_at",
    )
    blocks = stored.groupBy("channel_id", "_block").agg(
        F.min("entry_id").alias("_first"), F.min_by("created_at", "entry_id").alias("_first_at"),
        F.max("entry_id").alias("_last"), F.max_by("created_at", "entry_id").alias("_last_at"),
    )
    reported = info.groupBy("channel_id").agg(F.max(F.struct("polled_at", "doc_id", "last_entry_id")).alias("_d"))
    tops = blocks.groupBy("channel_id").agg(F.max("_last").alias("_top")).join(reported, "channel_id", "left")
    tops = tops.select("channel_id", F.greatest("_top", "_d.last_entry_id").alias("_top"))

    by_block = Window.partitionBy("channel_id").orderBy("_block")
    between = blocks.join(tops, "channel_id").select(
        "channel_id",
        (F.col("_last") + 1).alias("first_missing"),
        F.coalesce(F.lead("_first").over(by_block) - 1, "_top").alias("last_missing"),
        F.col("_last_at").alias("after_at"),
        F.lead("_first_at").over(by_block).alias("before_at"),
    )
    gaps = inner.unionByName(between.filter("last_missing >= first_missing")).join(tops, "channel_id")

    # A refused id lies in the range that starts after the stored id below it.
    below = F.max("_stored").over(by_id.rangeBetween(Window.unboundedPreceding, 0))
    earlier = ids.groupBy("channel_id", "_block").agg(F.max("_stored").alias("_last")).select(
        "channel_id", "_block", F.max("_last").over(by_block.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier")
    )
    placed = ids.withColumn("_below", below).filter(F.col("_stored").isNull()).join(earlier, ["channel_id", "_block"]).join(tops, "channel_id")
    placed = placed.withColumn("_below", F.coalesce("_below", "_earlier")).filter("_below < entry_id and entry_id <= _top")
    counts = placed.groupBy("channel_id", (F.col("_below") + 1).alias("first_missing")).agg(F.count(F.lit(1)).alias("refused"))
    needed = F.col("_top") - F.col("first_missing") + 1
    return gaps.join(counts, ["channel_id", "first_missing"], "left").select(
        "channel_id",
        "first_missing",
        "last_missing",
        (F.col("last_missing") - F.col("first_missing") + 1).alias("missing"),
        F.coalesce("refused", F.lit(0).cast("bigint")).alias("refused"),
        "after_at",
        "before_at",
        needed.alias("results_needed"),
        (needed <= MOST_RESULTS).alias("fetchable"),
    )
