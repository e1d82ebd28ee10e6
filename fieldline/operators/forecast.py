"""Next-day forecasts of sensor levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldline.functions import instants, stats


def hourly_forecast(readings: DataFrame, field_no: int, as_of, days: int = 3) -> DataFrame:
    """A field's level in each of the 24 hours from ``as_of``, with the outcome beside it.

    An hourly value is the exact mean of a channel's non-null values in an
    hour. ``naive`` repeats the newest value at the same hour of day, or the
    newest of all where that hour has none. ``predicted`` goes half way from
    there to the median of the newest ``days`` values at that hour: levels
    drift from day to day, so the newest counts most, but one odd day should
    not be repeated in full. Both know only readings before ``as_of``, which is
    floored to the hour. ``actual`` is null while the hour has no value.
    """
    value = stats.field(field_no)
    start = instants.micros(as_of) // instants.HOUR_US
    hour = F.floor(F.unix_seconds("created_at") / 3600)
    end = instants.ts_lit(instants.from_micros((start + 24) * instants.HOUR_US))
    hourly = (
        readings.filter((F.col("created_at") < end) & value.isNotNull())
        .groupBy("channel_id", hour.alias("hour"))
        .agg(stats.exact_avg(value).alias("value"))
    )
    slot = F.pmod(F.col("hour") - start, F.lit(24)).cast("int")
    newest_first = Window.partitionBy("channel_id", "slot").orderBy(F.desc("hour"))
    recent = (
        hourly.filter(F.col("hour") < start)
        .withColumn("slot", slot)
        .withColumn("turn", F.row_number().over(newest_first))
        .filter(F.col("turn") <= days)
        .groupBy("channel_id", "slot")
        .agg(F.max("hour").alias("hour"), F.max_by("value", "hour").alias("value"), F.median("value").alias("typical"))
    )
    known = F.map_from_entries(F.collect_list(F.struct("slot", F.struct("value", "typical"))))
    channels = recent.groupBy("channel_id").agg(F.max_by("value", "hour").alias("newest"), known.alias("known"))
    ahead = channels.select("channel_id", "newest", "known", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("slot"))
    same = F.try_element_at("known", F.col("slot"))
    naive = F.coalesce(same["value"], "newest")
    level = naive.cast("double")
    forecast = ahead.select(
        "channel_id",
        (F.col("slot") + F.lit(start)).alias("hour"),
        ((level + F.coalesce(same["typical"].cast("double"), level)) / 2).alias("predicted"),
        naive.alias("naive"),
    )
    outcome = hourly.filter(F.col("hour") >= start).withColumnRenamed("value", "actual")
    return forecast.join(outcome, ["channel_id", "hour"], "left").select(
        "channel_id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "predicted", "naive", "actual"
    )
