"""Even hourly series of the channels, and lasting shifts of their level."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldline.functions import instants, periods, stats


def _on_line(a: Column, b: Column, step: Column, steps: Column) -> Column:
    """The value ``step`` of ``steps`` on the way from a to b, rounded half away from zero to 6 places."""
    a, b = ((x * F.lit(1_000_000)).cast("decimal(20,0)") for x in (a, b))
    total = a * (steps - step).cast("decimal(9,0)") + b * step.cast("decimal(9,0)")
    steps = steps.cast("decimal(9,0)")
    half = F.when(total < 0, -steps).otherwise(steps)
    return (stats.truncated_quotient(total * 2 + half, steps * 2) * F.lit(Decimal("0.000001"))).cast(stats.VALUE_TYPE)


def hourly_series(readings: DataFrame, field_no: int, start, end, max_gap_hours: int = 6) -> DataFrame:
    """One row per channel and hour, from its first to its last hour with values.

    ``source`` tells whether ``value`` is the hour's mean (``measured``), lies
    on the line between the hours around a gap of at most ``max_gap_hours``
    (``interpolated``) or is null (``missing``). Readings are averaged before
    the hours of a channel are put in order.
    """
    value = stats.field(field_no)
    rows = readings.where((F.col("created_at") >= instants.ts_lit(start)) & (F.col("created_at") < instants.ts_lit(end)) & value.isNotNull())
    hours = rows.groupBy("channel_id", periods.calendar_start(F.col("created_at"), "HOURLY").alias("hour")).agg(stats.exact_avg(value).alias("a"))
    following = Window.partitionBy("channel_id").orderBy("hour")
    hours = hours.withColumns({"next": F.lead("hour").over(following), "b": F.lead("a").over(following)})
    steps = F.coalesce(F.timestamp_diff("HOUR", F.col("hour"), F.col("next")), F.lit(1))
    filled = hours.withColumn("steps", steps).withColumn("step", F.explode(F.sequence(F.lit(0).cast("long"), F.col("steps") - 1)))
    source = F.when(F.col("step") == 0, "measured").when(F.col("steps") <= max_gap_hours, "interpolated").otherwise("missing")
    value = F.when(F.col("source") == "measured", F.col("a")).when(F.col("source") == "interpolated", _on_line(F.col("a"), F.col("b"), F.col("step"), F.col("steps")))
    hour = F.timestamp_micros(F.unix_micros("hour") + F.col("step") * instants.HOUR_US)
    return filled.withColumn("source", source).select("channel_id", hour.alias("hour_start"), value.alias("value"), "source")


def cut_into_periods(values: np.ndarray) -> list[int]:
    """Where each period of a series begins, at the least total cost.

    The cost is the squared distance of all values from the mean of their
    period, plus a penalty per period that grows with the usual change from
    one value to the next.
    """
    n = len(values)
    x = values - np.median(values)
    penalty = 3 * np.log(n) * (np.diff(x) ** 2).mean() / 2 if n > 1 else 0
    if not penalty:
        return [0]
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (x, x * x))
    least, begin = np.zeros(n + 1), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        size = end - np.arange(end)
        cost = least[:end] + penalty + squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / size
        begin[end] = cost.argmin()
        least[end] = cost[begin[end]]
    cuts = [int(begin[n])]
    while cuts[-1]:
        cuts.append(int(begin[cuts[-1]]))
    return cuts[::-1]


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    cuts = cut_into_periods(days["value"].to_numpy())
    owner = np.searchsorted(cuts, days.index, "right")
    found = days.groupby(owner).agg(
        channel_id=("channel_id", "first"), field_no=("field_no", "first"), first_day=("day", "first"), last_day=("day", "last"), days=("day", "size"), level=("value", "mean")
    )
    return found.assign(change=found["level"].diff())


def level_shifts(readings: DataFrame) -> DataFrame:
    """The periods in which each field of a channel kept its level.

    Each day counts with its median, so spikes and fault codes don't move it.
    Only these medians, one row per day, are gathered for each field.
    """
    fields = F.array(*(F.struct(F.lit(n).alias("field_no"), F.col(f"field{n}").alias("value")) for n in range(1, 9)))
    values = readings.select("channel_id", F.to_date("created_at").alias("day"), F.inline(fields)).where("value is not null")
    days = values.groupBy("channel_id", "field_no", "day").agg(F.median("value").cast("double").alias("value"))
    schema = "channel_id long, field_no int, first_day date, last_day date, days long, level double, change double"
    return days.groupBy("channel_id", "field_no").applyInPandas(_periods, schema)
