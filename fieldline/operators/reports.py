"""Fleet reports: latest readings, summaries, health, completeness and
cross-channel pivots over the stored tables.

Readings are aggregated per channel before they meet the channel registry,
so each join sees one row per channel on the aggregated side. The registry
side is left to adaptive execution, which broadcasts it once its measured
size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldline.functions import instants, stats

HEALTH_ORDER = ["HEALTHY", "FAIR", "LOW_VOLUME", "POOR_QUALITY", "STALE"]


def _since(as_of, us: int) -> Column:
    return instants.ts_lit(instants.from_micros(instants.micros(as_of) - us))


def active(channels: DataFrame) -> DataFrame:
    return channels.filter(F.col("is_active"))


def latest_readings(channels: DataFrame, readings: DataFrame, as_of=None) -> DataFrame:
    """The newest reading(s) of every active channel, with minutes since.

    Readings tied on the newest time all appear; an active channel without
    readings appears once with nulls. The newest time per channel is a
    partial aggregate joined back, not a window over the channel's rows;
    it is broadcast after a size check, so the readings are not shuffled.
    """
    as_of = instants.now() if as_of is None else as_of
    newest = (readings.groupBy("channel_id").agg(F.max("created_at").alias("created_at")))
    latest = readings.join(newest, ["channel_id", "created_at"], "left_semi")
    chans = active(channels).select("channel_id", "channel_name", "description")
    out = chans.join(latest, "channel_id", "left")
    return out.select(
        "channel_id",
        "channel_name",
        "description",
        "entry_id",
        "created_at",
        "field1",
        "field2",
        "field3",
        "field4",
        "latitude",
        "longitude",
        instants.boundaries_crossed("MINUTE", F.col("created_at"), instants.ts_lit(as_of)).alias(
            "minutes_since_update"
        ),
    )


def latest_dashboard(channels: DataFrame, readings: DataFrame, ids: DataFrame | list, as_of=None) -> DataFrame:
    """Dashboard tiles (name, fields 1-2, age) of the latest readings of the
    listed channels; ``ids`` is a list or a DataFrame with ``channel_id``."""
    latest = latest_readings(channels, readings, as_of)
    if isinstance(ids, DataFrame):
        latest = latest.join(ids.select("channel_id"), "channel_id", "left_semi")
    else:
        latest = latest.filter(F.col("channel_id").isin(list(ids)))
    return latest.select(
        "channel_id",
        "channel_name",
        "entry_id",
        F.col("field1").alias("primary_metric"),
        F.col("field2").alias("secondary_metric"),
        "created_at",
        F.col("minutes_since_update").alias("minutes_ago"),
    )


def top_channels_by_readings(channels: DataFrame, readings: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` active channels with the most readings, ties to the
    smaller id, as ``channel_id`` and ``rank``."""
    counts = readings.groupBy("channel_id").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(active(channels).select("channel_id"), "channel_id", "left_semi")
    top = counts.orderBy(F.desc("n"), "channel_id").limit(limit)
    return top.select("channel_id", F.row_number().over(Window.orderBy(F.desc("n"), "channel_id")).alias("rank"))


def daily_rollups_named(rollups: DataFrame, channels: DataFrame) -> DataFrame:
    """Stored daily statistics of fields 1-2 for active channels, with names."""
    return (
        rollups.filter(F.col("aggregation_type") == "DAILY")
        .join(active(channels).select("channel_id", "channel_name"), "channel_id")
        .select(
            "channel_id",
            "channel_name",
            "period_start",
            "period_end",
            "field1_avg",
            "field1_min",
            "field1_max",
            "field2_avg",
            "field2_min",
            "field2_max",
            "reading_count",
        )
    )


def channel_health(channels: DataFrame, readings: DataFrame, quality: DataFrame, as_of=None) -> DataFrame:
    """Five-way health of every active channel, first match wins:

    STALE when more than 24 hour boundaries passed since the last reading;
    LOW_VOLUME under 10 readings in the last 24 hours; POOR_QUALITY a mean
    quality score of the last 7 days below 50; HEALTHY 80 or more; else FAIR.
    Nulls never match, so a channel without readings or checks is FAIR.
    """
    as_of = instants.now() if as_of is None else as_of
    recent = readings.groupBy("channel_id").agg(
        F.max("created_at").alias("last_reading"),
        F.count_if(F.col("created_at") >= _since(as_of, instants.DAY_US)).alias("readings_24h"),
    )
    scores = (
        quality.filter(F.col("check_date") >= _since(as_of, instants.WEEK_US))
        .groupBy("channel_id")
        .agg(
            (F.sum("quality_score") * F.lit(1_000_000)).cast("decimal(38,0)").alias("_micros"),
            F.count("quality_score").alias("_n"),
        )
        .select(
            "channel_id",
            stats.truncated_mean(F.col("_micros"), F.col("_n")).cast("decimal(12,6)").alias("quality_score"),
        )
    )
    base = active(channels).select("channel_id", "channel_name")
    out = base.join(recent, "channel_id", "left").join(scores, "channel_id", "left")
    hours = instants.boundaries_crossed("HOUR", F.col("last_reading"), instants.ts_lit(as_of))
    status = (
        F.when(hours > 24, "STALE")
        .when(F.col("readings_24h") < 10, "LOW_VOLUME")
        .when(F.col("quality_score") < 50, "POOR_QUALITY")
        .when(F.col("quality_score") >= 80, "HEALTHY")
        .otherwise("FAIR")
    )
    return out.select(
        "channel_id",
        "channel_name",
        "last_reading",
        instants.boundaries_crossed("MINUTE", F.col("last_reading"), instants.ts_lit(as_of)).alias(
            "minutes_since_update"
        ),
        "readings_24h",
        "quality_score",
        status.alias("health_status"),
    )


def health_dashboard(health: DataFrame) -> DataFrame:
    """Health rows ranked HEALTHY, FAIR, LOW_VOLUME, POOR_QUALITY, STALE."""
    rank = F.array_position(F.array(*[F.lit(s) for s in HEALTH_ORDER]), F.col("health_status")).cast("int")
    return health.select(
        "channel_id",
        "channel_name",
        "health_status",
        rank.alias("status_rank"),
        "readings_24h",
        "quality_score",
    ).orderBy("status_rank", "channel_id")


def weekly_report(rollups: DataFrame, channels: DataFrame, as_of=None) -> DataFrame:
    """Stored weekly field-1 statistics since one calendar month before
    ``as_of``, inactive channels included."""
    as_of = instants.now() if as_of is None else as_of
    since = instants.ts_lit(instants.minus_months(as_of, 1))
    return (
        rollups.filter((F.col("aggregation_type") == "WEEKLY") & (F.col("period_start") >= since))
        .join(channels.select("channel_id", "channel_name"), "channel_id")
        .select(
            "channel_id",
            "channel_name",
            "period_start",
            "aggregation_type",
            "field1_avg",
            "field1_min",
            "field1_max",
            "reading_count",
        )
        .orderBy(F.desc("period_start"), "channel_name", "channel_id")
    )


def field_completeness(channels: DataFrame, readings: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Per active channel over the last ``days`` days: readings, non-null
    counts of fields 1 and 2, and percent completeness of field 1 (0 when
    the channel has no readings)."""
    as_of = instants.now() if as_of is None else as_of
    counts = (
        readings.filter(F.col("created_at") >= _since(as_of, days * instants.DAY_US))
        .groupBy("channel_id")
        .agg(
            F.count(F.lit(1)).alias("total_readings"),
            F.count("field1").alias("valid_field1"),
            F.count("field2").alias("valid_field2"),
        )
    )
    out = active(channels).select("channel_id", "channel_name").join(counts, "channel_id", "left")
    zero = F.lit(0).cast("bigint")
    total = F.coalesce(F.col("total_readings"), zero)
    valid1 = F.coalesce(F.col("valid_field1"), zero)
    return out.select(
        "channel_id",
        "channel_name",
        total.alias("total_readings"),
        valid1.alias("valid_field1"),
        F.coalesce(F.col("valid_field2"), zero).alias("valid_field2"),
        F.when(total > 0, F.lit(100.0) * valid1.cast("double") / total.cast("double"))
        .otherwise(F.lit(0.0))
        .alias("field1_completeness"),
    )


def channel_summary(channels: DataFrame, readings: DataFrame) -> DataFrame:
    """Per channel, active or not: readings, first and last reading, hour
    boundaries spanned and number of days with data.

    Days with data are counted from one row per channel and day, a two-step
    aggregate that Spark combines on the map side."""
    per_day = readings.groupBy("channel_id", F.to_date("created_at").alias("_day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("created_at").alias("first"), F.max("created_at").alias("last")
    )
    per_channel = per_day.groupBy("channel_id").agg(
        F.sum("n").alias("total_readings"),
        F.min("first").alias("first_reading"),
        F.max("last").alias("last_reading"),
        F.count(F.lit(1)).alias("days_with_data"),
    )
    out = channels.select("channel_id", "channel_name", "description", "is_active").join(
        per_channel, "channel_id", "left"
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "channel_id",
        "channel_name",
        "description",
        "is_active",
        F.coalesce(F.col("total_readings").cast("bigint"), zero).alias("total_readings"),
        "first_reading",
        "last_reading",
        instants.boundaries_crossed("HOUR", F.col("first_reading"), F.col("last_reading")).alias(
            "data_span_hours"
        ),
        F.coalesce(F.col("days_with_data"), zero).alias("days_with_data"),
    )


def _slotted(rows: DataFrame, ids) -> tuple[DataFrame, int]:
    """Attach the position (1-based) of each listed channel as ``_slot``."""
    if isinstance(ids, DataFrame):
        slots = ids.select("channel_id", F.col("rank").alias("_slot"))
        count = None
    else:
        spark = rows.sparkSession
        slots = spark.createDataFrame([(int(c), i + 1) for i, c in enumerate(ids)], "channel_id long, _slot int")
        count = len(ids)
    return rows.join(slots, "channel_id", "left"), count


def cross_channel_pivot(rollups: DataFrame, channels: DataFrame, ids, slots: int = 5) -> DataFrame:
    """One row per daily period in which any active channel has a stored
    rollup, with the name and field-1 average of each listed channel side by
    side (null where that channel has no row in the period).

    ``ids`` is a list of channel ids or a DataFrame of ``channel_id`` and
    ``rank``; the columns are a conditional aggregate per slot.
    """
    rows = rollups.filter(F.col("aggregation_type") == "DAILY").join(
        active(channels).select("channel_id", "channel_name"), "channel_id"
    )
    rows, _ = _slotted(rows, ids)
    aggs = []
    for i in range(1, slots + 1):
        hit = F.col("_slot") == i
        aggs += [
            F.max(F.when(hit, F.col("channel_name"))).alias(f"c{i}_name"),
            F.max(F.when(hit, F.col("field1_avg"))).alias(f"c{i}_field1_avg"),
        ]
    return rows.groupBy("period_start").agg(*aggs).select(
        "period_start", F.lit("DAILY").alias("aggregation_type"), *[a for i in range(1, slots + 1) for a in (f"c{i}_name", f"c{i}_field1_avg")]
    )


def hourly_pivot(rollups: DataFrame, ids, as_of=None, slots: int = 3) -> DataFrame:
    """Stored hourly field-1 averages of listed channels side by side, one
    row per period of the last day, any channel active or not."""
    as_of = instants.now() if as_of is None else as_of
    rows = rollups.filter(
        (F.col("aggregation_type") == "HOURLY") & (F.col("period_start") >= _since(as_of, instants.DAY_US))
    )
    rows, _ = _slotted(rows, ids)
    aggs = [F.max(F.when(F.col("_slot") == i, F.col("field1_avg"))).alias(f"c{i}_field1_avg") for i in range(1, slots + 1)]
    return rows.groupBy("period_start").agg(*aggs).orderBy(F.desc("period_start"))


def ranked_channels(counts: DataFrame, first: int | None, limit: int) -> DataFrame:
    """``first`` (if given) at rank 1, then the channels of ``counts``
    (``channel_id``, ``n``) with the most rows, ties to the smaller id, up to
    ``limit`` in all. A bounded top-k, never a sort of all channels into one
    task."""
    others = counts if first is None else counts.filter(F.col("channel_id") != F.lit(first))
    top = others.orderBy(F.desc("n"), "channel_id").limit(limit if first is None else limit - 1)
    ranked = top.select(
        "channel_id",
        F.row_number().over(Window.orderBy(F.desc("n"), "channel_id")).alias("rank"),
    )
    if first is None:
        return ranked
    head = counts.sparkSession.range(1).select(F.lit(first).cast("bigint").alias("channel_id"), F.lit(0).alias("rank"))
    return head.unionByName(ranked).select("channel_id", (F.col("rank") + 1).alias("rank"))


def fleet_report(
    summary: DataFrame, health: DataFrame, completeness: DataFrame
) -> DataFrame:
    """One overview row per channel: summary, health status and recent
    field-1 completeness (the latter two null for inactive channels)."""
    return (
        summary.select("channel_id", "channel_name", "is_active", "total_readings", "last_reading", "days_with_data")
        .join(health.select("channel_id", "health_status"), "channel_id", "left")
        .join(
            completeness.select(
                "channel_id", F.col("total_readings").alias("readings_7d"), "field1_completeness"
            ),
            "channel_id",
            "left",
        )
    )


def recent_quality(quality: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Quality rows of the last ``days`` days, newest first, repeats kept."""
    as_of = instants.now() if as_of is None else as_of
    return (
        quality.filter(F.col("check_date") >= _since(as_of, days * instants.DAY_US))
        .select("channel_id", "check_date", "total_readings", "missing_readings", "quality_score")
        .orderBy(F.desc("check_date"), "channel_id")
    )
