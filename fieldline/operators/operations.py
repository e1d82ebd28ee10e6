"""Operational reports: import volume and freshness, channel activity,
run summaries, polling efficiency and alert rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldline import schemas
from fieldline.functions import instants
from fieldline.operators.analytics import last_entry


def _since(as_of, us: int) -> Column:
    return instants.ts_lit(instants.from_micros(instants.micros(as_of) - us))


def import_counts(readings: DataFrame, as_of=None) -> DataFrame:
    """Readings imported in the 24 hours before ``as_of`` (no upper bound),
    by UTC import date, newest first."""
    as_of = instants.now() if as_of is None else as_of
    return (
        readings.filter(F.col("imported_at") >= _since(as_of, instants.DAY_US))
        .groupBy(F.to_date("imported_at").alias("import_date"))
        .agg(F.count(F.lit(1)).alias("record_count"))
        .orderBy(F.desc("import_date"))
    )


def reading_counts(readings: DataFrame) -> DataFrame:
    """Stored readings per channel."""
    return readings.groupBy("channel_id").agg(F.count(F.lit(1)).alias("records"))


def inactive_channels(readings: DataFrame, as_of=None) -> DataFrame:
    """Channels whose newest reading is more than a day before ``as_of``."""
    as_of = instants.now() if as_of is None else as_of
    return (
        readings.groupBy("channel_id")
        .agg(F.max("created_at").alias("last_update"))
        .filter(F.col("last_update") < _since(as_of, instants.DAY_US))
    )


ACTIVE_HOURS = 168


def channel_activity(channels: DataFrame, readings: DataFrame, as_of=None) -> DataFrame:
    """Per channel: its last entry (largest entry id), hours since it, the
    number of labelled fields, a 50-character description and an activity status:
    ACTIVE under 168 hours, INACTIVE otherwise, NOT_ACCESSIBLE without
    readings."""
    as_of = instants.now() if as_of is None else as_of
    last = last_entry(readings.select("channel_id", "entry_id", "created_at"))
    last = last.select("channel_id", F.struct("entry_id", F.col("created_at")).alias("_last"))
    out = channels.join(last, "channel_id", "left")
    age = instants.elapsed(instants.HOUR_US, F.col("_last.created_at"), instants.micros(as_of))
    labels = F.array(*[F.col(n) for n in schemas.LABELS])
    labelled = F.size(F.filter(labels, lambda x: x.isNotNull() & (x != F.lit(""))))
    status = (
        F.when(F.col("_last").isNull(), "NOT_ACCESSIBLE")
        .when(age < ACTIVE_HOURS, "ACTIVE")
        .otherwise("INACTIVE")
    )
    return out.select(
        "channel_id",
        "channel_name",
        F.substring("description", 1, 50).alias("description_50"),
        F.col("_last.entry_id").alias("last_entry_id"),
        F.col("_last.created_at").alias("last_update"),
        age.alias("age_hours"),
        labelled.cast("int").alias("fields"),
        status.alias("activity"),
    )


def top_active_channels(activity: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` most recently updated ACTIVE channels, ranked. A top-k:
    each partition keeps its best ``limit`` rows before they are merged."""
    top = (
        activity.filter(F.col("activity") == "ACTIVE")
        .orderBy("age_hours", "channel_id")
        .limit(limit)
    )
    w = Window.orderBy("age_hours", "channel_id")
    return top.select(
        F.row_number().over(w).alias("rank"), "channel_id", "channel_name", "age_hours", "fields"
    )


FRESHNESS_WARNING_MINUTES = 120


def import_freshness(readings: DataFrame, as_of=None) -> DataFrame:
    """One row: the newest import time, its age in minutes and a status
    (NO_DATA, WARNING over two hours, else OK)."""
    as_of = instants.now() if as_of is None else as_of
    last = readings.agg(F.max("imported_at").alias("last_import"))
    age = instants.elapsed(instants.MINUTE_US, F.col("last_import"), instants.micros(as_of))
    return last.select(
        "last_import",
        age.alias("age_minutes"),
        F.when(F.col("last_import").isNull(), "NO_DATA")
        .when(age > FRESHNESS_WARNING_MINUTES, "WARNING")
        .otherwise("OK")
        .alias("status"),
    )


def run_summary(run_log: DataFrame) -> DataFrame:
    """Per run: channels processed and failed, records inserted and the
    distinct error texts. Rows logged twice count once."""
    rows = run_log.distinct()
    return rows.groupBy("run_id").agg(
        F.min("run_at").alias("run_at"),
        F.count_distinct("channel_id").alias("channels_processed"),
        F.count_distinct(F.when(~F.col("succeeded"), F.col("channel_id"))).alias("channels_failed"),
        F.coalesce(F.sum(F.coalesce(F.col("inserted"), F.lit(0))), F.lit(0)).cast("bigint").alias("records_inserted"),
        F.array_sort(F.collect_set("error")).alias("errors"),
    )


def polling_efficiency(run_log: DataFrame, readings: DataFrame, as_of=None) -> DataFrame:
    """Per polled channel: calls, failures, fetched and inserted entries,
    duplicate rate, share of useful calls and freshness of its data."""
    as_of = instants.now() if as_of is None else as_of
    rows = run_log.distinct()
    zero = F.lit(0).cast("bigint")
    per = rows.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(~F.col("succeeded")).alias("failed_calls"),
        F.coalesce(F.sum(F.coalesce("fetched", zero)), zero).cast("bigint").alias("fetched"),
        F.coalesce(F.sum(F.coalesce("inserted", zero)), zero).cast("bigint").alias("inserted"),
        F.count_if(F.col("inserted") > 0).alias("_useful"),
    )
    newest = readings.groupBy("channel_id").agg(F.max("created_at").alias("_newest"))
    out = per.join(newest, "channel_id", "left")
    return out.select(
        "channel_id",
        "calls",
        "failed_calls",
        "fetched",
        "inserted",
        F.when(F.col("fetched") != 0, (F.col("fetched") - F.col("inserted")).cast("double") / F.col("fetched").cast("double")).alias(
            "duplicate_rate"
        ),
        (F.col("_useful").cast("double") / F.col("calls").cast("double")).alias("useful_call_rate"),
        instants.elapsed(instants.MINUTE_US, F.col("_newest"), instants.micros(as_of)).alias("freshness_minutes"),
        (F.col("inserted") > 0).alias("updating"),
    )


# Thresholds of the alert rules.
SILENCE_HOURS = 2
ERROR_RATE_LIMIT = 0.10
LOW_SCORE = 70
LOW_SCORE_RUNS = 3
IDLE_RUNS = 6


def alert_rules(run_log: DataFrame, quality: DataFrame, as_of=None) -> DataFrame:
    """Firing alerts at ``as_of``, one row each:

    - RUN_FAILURE (critical): no successful run in the last two hours;
      observed is the hours since the last success (null if none);
    - HIGH_ERROR_RATE (warning): over 10% of the calls of the last 24 hours
      failed; observed is that share;
    - QUALITY_DEGRADED (warning, per channel): the three latest quality
      checks all score below 70; observed is the latest score;
    - NO_NEW_DATA (info, per channel): the six latest runs inserted nothing;
      observed is 6.
    """
    as_of = instants.now() if as_of is None else as_of
    as_of_lit = instants.ts_lit(as_of)
    as_of_us = instants.micros(as_of)
    runs = run_log.distinct().filter(F.col("run_at") <= as_of_lit)

    fleet = runs.agg(
        F.max(F.when(F.col("succeeded"), F.col("run_at"))).alias("_last_ok"),
        F.count_if(F.col("run_at") > _since(as_of, instants.DAY_US)).alias("_day_calls"),
        F.count_if((F.col("run_at") > _since(as_of, instants.DAY_US)) & ~F.col("succeeded")).alias("_day_failed"),
    )
    silent = fleet.filter(
        F.col("_last_ok").isNull() | (F.col("_last_ok") <= _since(as_of, SILENCE_HOURS * instants.HOUR_US))
    ).select(
        F.lit("RUN_FAILURE").alias("rule"),
        F.lit("critical").alias("severity"),
        F.lit(None).cast("bigint").alias("channel_id"),
        instants.elapsed(instants.HOUR_US, F.col("_last_ok"), as_of_us).alias("observed"),
    )
    share = F.col("_day_failed").cast("double") / F.col("_day_calls").cast("double")
    failing = fleet.filter((F.col("_day_calls") > 0) & (share > ERROR_RATE_LIMIT)).select(
        F.lit("HIGH_ERROR_RATE").alias("rule"),
        F.lit("warning").alias("severity"),
        F.lit(None).cast("bigint").alias("channel_id"),
        share.alias("observed"),
    )

    qw = Window.partitionBy("channel_id").orderBy(F.desc("check_date"), F.desc("created_at"))
    latest_checks = (
        quality.filter(F.col("check_date") <= as_of_lit)
        .withColumn("_rank", F.row_number().over(qw))
        .filter(F.col("_rank") <= LOW_SCORE_RUNS)
    )
    degraded = (
        latest_checks.groupBy("channel_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(F.col("quality_score") < LOW_SCORE).alias("_low"),
            F.max(F.when(F.col("_rank") == 1, F.col("quality_score"))).alias("_latest"),
        )
        .filter((F.col("_n") == LOW_SCORE_RUNS) & (F.col("_low") == LOW_SCORE_RUNS))
        .select(
            F.lit("QUALITY_DEGRADED").alias("rule"),
            F.lit("warning").alias("severity"),
            "channel_id",
            F.col("_latest").cast("double").alias("observed"),
        )
    )

    rw = Window.partitionBy("channel_id").orderBy(F.desc("run_at"))
    latest_runs = runs.withColumn("_rank", F.row_number().over(rw)).filter(F.col("_rank") <= IDLE_RUNS)
    idle = (
        latest_runs.groupBy("channel_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(F.coalesce(F.col("inserted"), F.lit(0)) == 0).alias("_idle"),
        )
        .filter((F.col("_n") == IDLE_RUNS) & (F.col("_idle") == IDLE_RUNS))
        .select(
            F.lit("NO_NEW_DATA").alias("rule"),
            F.lit("info").alias("severity"),
            "channel_id",
            F.lit(float(IDLE_RUNS)).alias("observed"),
        )
    )
    return silent.unionByName(failing).unionByName(degraded).unionByName(idle)


def service_levels(poll_targets: DataFrame, readings: DataFrame, run_log: DataFrame, as_of, days: int = 7, fresh_minutes: int = 15) -> DataFrame:
    """How well each enabled target was served on each of the ``days`` before ``as_of``.

    A reading keeps its channel fresh from its import until ``fresh_minutes``
    after it was taken. ``fresh_share`` is the part of the day that any reading
    covers. The target is met if over 95 % of the day's polls succeeded.
    """
    end = instants.micros(instants.floor_to(as_of, "day"))
    start = end - days * instants.DAY_US
    dates = F.sequence(F.lit(instants.from_micros(start).date()), F.lit(instants.from_micros(end - 1).date()))
    wanted = poll_targets.where("enabled").select("channel_id", F.explode(dates).alias("day"))

    begins = F.greatest(F.unix_micros("imported_at"), F.lit(start)).alias("begins")
    ends = F.least(F.unix_micros("created_at") + fresh_minutes * instants.MINUTE_US, F.lit(end)).alias("ends")
    reach = instants.ts_lit(instants.from_micros(start - fresh_minutes * instants.MINUTE_US))
    spans = readings.where((F.col("created_at") > reach) & (F.col("imported_at") < instants.ts_lit(instants.from_micros(end)))).select("channel_id", begins, ends)
    spans = spans.where("begins < ends").groupBy("channel_id", "begins").agg(F.max("ends").alias("ends"))
    day = F.explode(F.sequence(F.floor(F.col("begins") / instants.DAY_US), F.floor((F.col("ends") - 1) / instants.DAY_US)))
    midnight = F.col("n") * instants.DAY_US
    spans = spans.withColumn("n", day).select(
        "channel_id", "n", F.greatest("begins", midnight).alias("begins"), F.least("ends", midnight + instants.DAY_US).alias("ends")
    )
    before = Window.partitionBy("channel_id", "n").orderBy("begins", "ends").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("ends") - F.greatest("begins", F.coalesce(F.max("ends").over(before), F.lit(0))), F.lit(0))
    fresh = spans.withColumn("covered", covered).groupBy("channel_id", F.date_from_unix_date(F.col("n").cast("int")).alias("day")).agg(F.sum("covered").alias("covered"))

    polls = run_log.where((F.col("run_at") >= instants.ts_lit(instants.from_micros(start))) & (F.col("run_at") < instants.ts_lit(instants.from_micros(end)))).distinct()
    polls = polls.groupBy("channel_id", F.to_date("run_at").alias("day")).agg(F.count("*").alias("calls"), F.count_if("succeeded").alias("good"))
    return wanted.join(fresh, ["channel_id", "day"], "left").join(polls, ["channel_id", "day"], "left").select(
        "channel_id",
        "day",
        (F.coalesce("covered", F.lit(0)) / F.lit(float(instants.DAY_US))).alias("fresh_share"),
        F.coalesce("calls", F.lit(0)).cast("long").alias("calls"),
        (F.col("good") / F.col("calls")).alias("success_rate"),
        (100 * F.col("good") > 95 * F.col("calls")).alias("target_met"),
    )
