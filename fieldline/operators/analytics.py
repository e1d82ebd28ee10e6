"""Analytics over stored readings: anomalies, quality, trends, gaps,
cross-channel band joins and time-of-day profiles.

Every operator handles all channels in one plan. Per-channel scalars are
aggregated first (partially, on the map side) and joined back, rather than
computed by a window over a channel's raw rows, so a channel holding a large
share of the data is not funnelled into one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldline import schemas
from fieldline.functions import instants, stats

# Weights of the quality score, in points per share of readings.
MISSING_WEIGHT = 30
OUT_OF_RANGE_WEIGHT = 40
ANOMALY_WEIGHT = 30


def _since(as_of, days: int) -> Column:
    return instants.ts_lit(instants.from_micros(instants.micros(as_of) - days * instants.DAY_US))


# --------------------------------------------------------------------------
# Anomalies
# --------------------------------------------------------------------------


def detect_anomalies(
    readings: DataFrame,
    field_no: int = 1,
    k: float = 3.0,
    lookback_days: int = 30,
    as_of=None,
) -> DataFrame:
    """Readings more than ``k`` standard deviations from their channel's mean.

    The population of a channel is the non-null values of the field at or
    after ``as_of - lookback_days``, the outliers included. Its mean is the
    exact mean truncated to 6 places and its spread the sample standard
    deviation rounded to 6 places; the comparison ``|value - mean| > k *
    stddev`` uses those rounded figures. ``z`` is null when the spread is 0.
    Channels with fewer than two values have no spread and return nothing.
    """
    as_of = instants.now() if as_of is None else as_of
    c = stats.field(field_no)
    population = readings.filter(
        (F.col("created_at") >= _since(as_of, lookback_days)) & c.isNotNull()
    ).select("channel_id", "entry_id", "created_at", c.alias("value"))
    figures = (
        population.groupBy("channel_id").agg(
            stats.exact_avg(F.col("value")).alias("mean"),
            stats.rounded_stddev(F.col("value")).alias("stddev"),
        )
    )
    threshold = F.lit(Decimal(repr(float(k))))
    deviation = F.abs(F.col("value") - F.col("mean"))
    return (
        population.join(figures, "channel_id")
        .filter(deviation > threshold * F.col("stddev"))
        .select(
            "channel_id",
            "entry_id",
            "created_at",
            "value",
            "mean",
            "stddev",
            F.try_divide(deviation, F.col("stddev")).cast("double").alias("z"),
        )
    )


# --------------------------------------------------------------------------
# Quality
# --------------------------------------------------------------------------


def _day_counts(readings: DataFrame, day_col: Column) -> DataFrame:
    f = [stats.field(n) for n in schemas.STAT_FIELDS]
    all_missing = F.coalesce(*f).isNull()
    negative = F.coalesce(F.least(*f) < 0, F.lit(False))
    rows = readings.withColumn("_day", day_col)
    return rows.groupBy("channel_id", "_day").agg(
        F.count(F.lit(1)).alias("total_readings"),
        F.count_if(all_missing).alias("missing_readings"),
        F.count_if(negative).alias("out_of_range_readings"),
    )


def _on_days(ts: Column, dates) -> Column:
    """``ts`` falls on one of the UTC ``dates``, as half-open instant ranges
    (contiguous days merged) that Parquet scans can use to skip data."""
    days = sorted({instants.micros(d) for d in dates})
    ranges: list[list[int]] = []
    for us in days:
        if ranges and ranges[-1][1] == us:
            ranges[-1][1] = us + instants.DAY_US
        else:
            ranges.append([us, us + instants.DAY_US])
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | ((ts >= F.timestamp_micros(F.lit(lo))) & (ts < F.timestamp_micros(F.lit(hi))))
    return cond


def _score(total: Column, missing: Column, out_of_range: Column, anomalies: Column) -> Column:
    penalties = (
        missing * F.lit(100 * MISSING_WEIGHT)
        + out_of_range * F.lit(100 * OUT_OF_RANGE_WEIGHT)
        + anomalies * F.lit(100 * ANOMALY_WEIGHT)
    )
    return stats.score_hundredths(total, penalties)


def quality_checks(
    channels: DataFrame,
    readings: DataFrame,
    check_dates: list,
    anomalies: DataFrame | None = None,
) -> DataFrame:
    """Daily quality checks of every channel for each of ``check_dates``.

    For the UTC date of each check: readings, rows whose fields 1-4 are all
    null (missing), rows with any of fields 1-4 negative (out of range), and
    ``score = max(0, 100 - 30 missing/n - 40 out_of_range/n - 30
    anomalies/n)`` rounded half up to two places; 0.00 without readings.
    Every channel gets a row for every check, readings or not. Anomalies are
    0 unless ``anomalies`` (rows with ``channel_id`` and ``created_at``) is
    given, then they are that channel's rows of the day.
    """
    check_array = F.array(*[instants.ts_lit(d) for d in check_dates])
    day_col = F.to_date("created_at")
    dates = [instants.to_datetime(d).date() for d in check_dates]
    counts = _day_counts(readings.filter(_on_days(F.col("created_at"), dates)), day_col)
    # One row per channel and check: the few check dates are generated onto
    # each channel row, no join needed.
    grid = (
        channels.select("channel_id")
        .distinct()
        .select("channel_id", F.explode(check_array).alias("check_date"))
        .withColumn("_day", F.to_date("check_date"))
    )
    out = grid.join(counts, ["channel_id", "_day"], "left")
    if anomalies is not None:
        found = (
            anomalies.filter(_on_days(F.col("created_at"), dates))
            .withColumn("_day", F.to_date("created_at"))
            .groupBy("channel_id", "_day")
            .agg(F.count(F.lit(1)).alias("anomalies_detected"))
        )
        out = out.join(found, ["channel_id", "_day"], "left")
    else:
        out = out.withColumn("anomalies_detected", F.lit(None).cast("bigint"))
    total = F.coalesce(F.col("total_readings"), F.lit(0).cast("bigint"))
    missing = F.coalesce(F.col("missing_readings"), F.lit(0).cast("bigint"))
    negative = F.coalesce(F.col("out_of_range_readings"), F.lit(0).cast("bigint"))
    anomalous = F.coalesce(F.col("anomalies_detected"), F.lit(0).cast("bigint"))
    return out.select(
        "channel_id",
        "check_date",
        total.alias("total_readings"),
        missing.alias("missing_readings"),
        negative.alias("out_of_range_readings"),
        anomalous.alias("anomalies_detected"),
        _score(total, missing, negative, anomalous).alias("quality_score"),
        F.lit(None).cast("string").alias("notes"),
    )


def data_quality(channels: DataFrame, readings: DataFrame, check_date=None) -> DataFrame:
    """The quality check of one day (today by default) for every channel.
    ``check_date`` is kept as given, time of day included."""
    check_date = instants.floor_to(instants.now(), "day") if check_date is None else check_date
    return quality_checks(channels, readings, [check_date])


def quality_history(channels: DataFrame, readings: DataFrame, first_day, last_day) -> DataFrame:
    """Quality checks of every channel for each day from ``first_day`` to
    ``last_day``, both included, dated at midnight."""
    first = instants.floor_to(first_day, "day")
    last = instants.floor_to(last_day, "day")
    days = []
    while first <= last:
        days.append(first)
        first = instants.from_micros(instants.micros(first) + instants.DAY_US)
    return quality_checks(channels, readings, days).drop("notes")


def quality_with_anomalies(
    channels: DataFrame, readings: DataFrame, check_date, anomalies: DataFrame
) -> DataFrame:
    """The daily quality check with its anomaly term fed from detected
    anomalies (e.g. ``detect_anomalies`` of field 1) instead of zero."""
    return quality_checks(channels, readings, [check_date], anomalies).drop("notes")


# --------------------------------------------------------------------------
# Trends and spacing
# --------------------------------------------------------------------------


def trend_analysis(readings: DataFrame, field_no: int = 1, days: int = 30, as_of=None) -> DataFrame:
    """Daily statistics of one field with day-over-day change, the mean of
    the last seven observed days and a trend label.

    The window runs over one row per channel and observed day, never over
    raw readings; calendar gaps are not filled.
    """
    as_of = instants.now() if as_of is None else as_of
    c = stats.field(field_no)
    daily = (
        readings.filter((F.col("created_at") >= _since(as_of, days)) & c.isNotNull())
        .groupBy("channel_id", F.to_date("created_at").alias("reading_date"))
        .agg(
            stats.micro_sum(c).alias("_micros"),
            F.count(c).alias("reading_count"),
            F.min(c).alias("min_value"),
            F.max(c).alias("max_value"),
        )
        .withColumn("avg_value", stats.truncated_mean(F.col("_micros"), F.col("reading_count")))
    )
    w = Window.partitionBy("channel_id").orderBy("reading_date")
    week = w.rowsBetween(-6, 0)
    change = (F.col("avg_value") - F.lag("avg_value", 1).over(w)).cast(stats.VALUE_TYPE)
    moving = stats.truncated_mean(
        (F.sum("avg_value").over(week) * F.lit(1_000_000)).cast("decimal(38,0)"),
        F.count("avg_value").over(week),
    )
    out = daily.select(
        "channel_id",
        "reading_date",
        "avg_value",
        "min_value",
        "max_value",
        "reading_count",
        change.alias("change"),
        moving.alias("moving_avg"),
    )
    label = (
        F.when(F.col("change") > 0, "Increasing").when(F.col("change") < 0, "Decreasing").otherwise("Stable")
    )
    return out.withColumn("label", label)


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Spacing of consecutive readings per channel in seconds.

    Gaps inside one UTC day come from a window partitioned by channel and
    day; the gap between two consecutive observed days of a channel comes
    from a window over one summary row per channel-day. A busy channel is
    thereby spread over as many tasks as it has days.
    """
    day = F.to_date("created_at")
    rows = readings.select("channel_id", "entry_id", "created_at", day.alias("_day"))
    inner_w = Window.partitionBy("channel_id", "_day").orderBy("created_at", "entry_id")
    prev = F.lag("created_at").over(inner_w)
    inner = rows.select(
        "channel_id",
        prev.alias("gap_start"),
        (F.unix_seconds(F.col("created_at")) - F.unix_seconds(prev)).alias("gap"),
    ).filter(F.col("gap").isNotNull())
    days = rows.groupBy("channel_id", "_day").agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count(F.lit(1)).alias("n")
    )
    day_w = Window.partitionBy("channel_id").orderBy("_day")
    prev_last = F.lag("last").over(day_w)
    across = days.select(
        "channel_id",
        prev_last.alias("gap_start"),
        (F.unix_seconds(F.col("first")) - F.unix_seconds(prev_last)).alias("gap"),
    ).filter(F.col("gap").isNotNull())
    # Most gaps of a channel have one of a few lengths; only these are ranked.
    gaps = inner.unionByName(across).groupBy("channel_id", "gap").agg(
        F.count(F.lit(1)).alias("n"), F.min("gap_start").alias("gap_start")
    )
    per_gap = gaps.groupBy("channel_id").agg(
        F.sum("n").alias("gaps"),
        F.min("gap").alias("min_gap_seconds"),
        F.max("gap").alias("max_gap_seconds"),
        F.min(F.struct(-F.col("gap"), F.col("gap_start"))).alias("_longest"),
    )
    span = days.groupBy("channel_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return per_gap.join(span, "channel_id").select(
        "channel_id",
        "gaps",
        (
            (F.unix_micros("last") - F.unix_micros("first")).cast("double")
            / F.lit(1e6)
            / F.col("gaps").cast("double")
        ).alias("mean_gap_seconds"),
        "min_gap_seconds",
        "max_gap_seconds",
        F.col("_longest.gap_start").alias("max_gap_start"),
    )


# --------------------------------------------------------------------------
# Band join
# --------------------------------------------------------------------------


def band_join(
    readings: DataFrame,
    left_channel: int,
    right_channel: int,
    as_of=None,
    band_seconds: int = 300,
    lookback_days: int = 7,
) -> DataFrame:
    """Pair each recent reading of one channel with every reading of another
    within ``band_seconds``, both ends included, and label the left value.

    An inequality join would be planned as a nested loop. Instead both sides
    get a bucket of ``band_seconds`` width; each left row is replicated into
    its own and the two neighbouring buckets, the sides are equi-joined on
    the bucket and the exact band is a residual filter, so every pair is
    found exactly once.
    """
    as_of = instants.now() if as_of is None else as_of
    width = band_seconds * 1_000_000
    left = readings.filter(
        (F.col("channel_id") == F.lit(left_channel)) & (F.col("created_at") >= _since(as_of, lookback_days))
    ).select(
        F.col("entry_id").alias("left_entry_id"),
        F.col("created_at"),
        F.col("field1").alias("left_field1"),
        F.col("field2").alias("left_field2"),
        F.explode(
            F.sequence(
                F.floor(F.unix_micros("created_at") / F.lit(width)) - 1,
                F.floor(F.unix_micros("created_at") / F.lit(width)) + 1,
            )
        ).alias("_bucket"),
    )
    earliest = _since(as_of, lookback_days) - F.expr(f"INTERVAL {band_seconds} SECONDS")
    right = readings.filter((F.col("channel_id") == F.lit(right_channel)) & (F.col("created_at") >= earliest)).select(
        F.col("entry_id").alias("right_entry_id"),
        F.col("created_at").alias("right_created_at"),
        F.col("field1").alias("right_field1"),
        F.floor(F.unix_micros("created_at") / F.lit(width)).alias("_bucket"),
    )
    band = F.expr(f"INTERVAL {band_seconds} SECONDS")
    pairs = left.join(right, "_bucket").filter(
        F.col("right_created_at").between(F.col("created_at") - band, F.col("created_at") + band)
    )
    condition = (
        F.when(F.col("left_field1") < 32, "Freezing").when(F.col("left_field1") < 50, "Cold").otherwise("Normal")
    )
    return pairs.select(
        "left_entry_id",
        "right_entry_id",
        "created_at",
        "right_created_at",
        "left_field1",
        "left_field2",
        "right_field1",
        condition.alias("condition"),
    ).orderBy(F.desc("created_at"), "left_entry_id", "right_entry_id")


def busiest_channels(readings: DataFrame, since=None, exclude=(), limit: int = 1) -> DataFrame:
    """Channels with the most readings (since ``since``), ties to the smaller
    id, as ``channel_id`` and ``rank``. A top-k over one row per channel."""
    rows = readings if since is None else readings.filter(F.col("created_at") >= instants.ts_lit(since))
    if exclude:
        rows = rows.filter(~F.col("channel_id").isin(list(exclude)))
    counts = rows.groupBy("channel_id").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), "channel_id").limit(limit)
    return top.select("channel_id", F.row_number().over(Window.orderBy(F.desc("n"), "channel_id")).alias("rank"))


# --------------------------------------------------------------------------
# Statistics and profiles
# --------------------------------------------------------------------------


def field_stats(readings: DataFrame, channels: DataFrame, field_no: int = 1, as_of=None, days: int = 7) -> DataFrame:
    """Per channel with a name: statistics of one field's non-null values over
    the last ``days`` days."""
    as_of = instants.now() if as_of is None else as_of
    c = stats.field(field_no)
    agg = (
        readings.filter((F.col("created_at") >= _since(as_of, days)) & c.isNotNull())
        .groupBy("channel_id")
        .agg(
            stats.exact_avg(c).alias("avg_value"),
            F.min(c).alias("min_value"),
            F.max(c).alias("max_value"),
            stats.rounded_stddev(c).alias("stddev_value"),
            F.count(c).alias("reading_count"),
        )
    )
    return agg.join(channels.select("channel_id", "channel_name"), "channel_id").select(
        "channel_id", "channel_name", "avg_value", "min_value", "max_value", "stddev_value", "reading_count"
    )


def daily_activity(readings: DataFrame, field_no: int = 1, as_of=None, days: int = 30) -> DataFrame:
    """Per channel and day: readings and exact distinct non-null values of a
    field. Distinct values are counted in two aggregation steps (per value,
    then per day), which Spark partially aggregates before shuffling."""
    as_of = instants.now() if as_of is None else as_of
    c = stats.field(field_no)
    return (
        readings.filter(F.col("created_at") >= _since(as_of, days))
        .groupBy("channel_id", F.to_date("created_at").alias("reading_date"))
        .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct(c).alias("distinct_values"))
        .orderBy(F.desc("reading_date"), "channel_id")
    )


def hour_profile(readings: DataFrame, field_no: int = 1, as_of=None, days: int = 7) -> DataFrame:
    """Per channel and UTC hour of day: readings and the mean field value."""
    as_of = instants.now() if as_of is None else as_of
    c = stats.field(field_no)
    return (
        readings.filter(F.col("created_at") >= _since(as_of, days))
        .groupBy("channel_id", F.hour("created_at").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("readings"), stats.exact_avg(c).alias("avg_value"))
    )


def weekday_hour_profile(readings: DataFrame, field_no: int = 1, as_of=None, days: int = 30) -> DataFrame:
    """Per channel, weekday (1 = Sunday) and hour: mean, peak and count of a
    field's non-null values."""
    as_of = instants.now() if as_of is None else as_of
    c = stats.field(field_no)
    return (
        readings.filter((F.col("created_at") >= _since(as_of, days)) & c.isNotNull())
        .groupBy(
            "channel_id",
            F.dayofweek("created_at").alias("day_of_week"),
            F.hour("created_at").alias("hour_of_day"),
        )
        .agg(
            stats.exact_avg(c).alias("avg_value"),
            F.max(c).alias("peak_value"),
            F.count(c).alias("observations"),
        )
        .orderBy("day_of_week", "hour_of_day", "channel_id")
    )


# --------------------------------------------------------------------------
# Ranges and latest entries
# --------------------------------------------------------------------------


def reading_range(readings: DataFrame, channel_id: int, start, end) -> DataFrame:
    """Readings of one channel with ``start <= created_at < end``, newest first."""
    return readings.filter(
        (F.col("channel_id") == F.lit(channel_id))
        & (F.col("created_at") >= instants.ts_lit(start))
        & (F.col("created_at") < instants.ts_lit(end))
    ).orderBy(F.desc("created_at"), F.desc("entry_id"))


MAX_RESULTS = 8000


def _check_n(n: int) -> int:
    if not isinstance(n, int) or n < 1 or n > MAX_RESULTS:
        raise ValueError(f"N must be 1..{MAX_RESULTS}, got {n!r}")
    return n


def last_n_readings(readings: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` readings with the largest entry ids of every channel.

    The rank filter is planned as a window group limit, which keeps only the
    top ``n`` per channel on each partition before the shuffle.
    """
    _check_n(n)
    w = Window.partitionBy("channel_id").orderBy(F.desc("entry_id"))
    return (
        readings.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(
            "channel_id", "entry_id", "rank", "created_at", *schemas.FIELDS, "status"
        )
    )


def field_feed(readings: DataFrame, field_no: int = 1, n: int = 100) -> DataFrame:
    """The latest ``n`` entries of one field per channel, nulls included."""
    name = stats.field_name(field_no)
    _check_n(n)
    w = Window.partitionBy("channel_id").orderBy(F.desc("entry_id"))
    return (
        readings.select("channel_id", "entry_id", "created_at", F.col(name).alias("value"))
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
    )


def last_entry(readings: DataFrame) -> DataFrame:
    """The reading with the largest entry id of each channel, all columns.

    The largest ids are found first and joined back, one row per channel, so
    that readings are neither sorted nor shuffled."""
    newest = readings.groupBy("channel_id").agg(F.max("entry_id").alias("entry_id"))
    return readings.join(newest, ["channel_id", "entry_id"], "left_semi").dropDuplicates(["channel_id"])
