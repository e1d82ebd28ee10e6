"""Statistics that combine exactly, and the newest state of every channel.

Means and spreads of an hour can't be added up to those of a month, but the
sums behind them can. An hourly state holds a field's count, its extremes and
the sums of its values and of their squares as whole numbers. States of any
parts of the readings add up to the state of all of them, to the last digit and
in any order, so a new batch is added without reading history.

A value counts in millionths and is split into two halves of 30 bits, and so is
each product of two halves. All sums are then plain 64-bit sums, which hold for
billions of readings of one channel and field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldline import schemas
from fieldline.functions import periods, stats

_HALF = 1 << 30
_PRODUCTS = {"high_high": ("high", "high"), "high_low": ("high", "low"), "low_low": ("low", "low")}
#: The sums of a state, all of them long.
SUMS = ["high", "low", *(f"{product}_{half}" for product in _PRODUCTS for half in ("high", "low"))]


def hourly_states(readings: DataFrame) -> DataFrame:
    """One row per channel, hour and field with values, in one pass over the readings."""
    fields = F.array(*(F.struct(F.lit(n).alias("field_no"), F.col(f"field{n}").alias("value")) for n in range(1, 9)))
    values = readings.select("channel_id", periods.calendar_start(F.col("created_at"), "HOURLY").alias("hour"), F.inline(fields)).where("value is not null")
    halves = values.withColumn("units", (F.col("value") * 1_000_000).cast("long")).withColumns(_halves("", F.col("units")))
    products = halves.withColumns({name: F.col(a) * F.col(b) for name, (a, b) in _PRODUCTS.items()})
    for name in _PRODUCTS:
        products = products.withColumns(_halves(f"{name}_", F.col(name)))
    return products.groupBy("channel_id", "hour", "field_no").agg(
        F.count("*").alias("value_count"), F.min("value").alias("min_value"), F.max("value").alias("max_value"), *(F.sum(s).alias(s) for s in SUMS)
    )


def _halves(prefix: str, number: Column) -> dict[str, Column]:
    return {f"{prefix}high": F.shiftright(number, 30), f"{prefix}low": number.bitwiseAND(F.lit(_HALF - 1))}


def combined(states: DataFrame, *keys: Column | str) -> DataFrame:
    """States added up by ``keys``, such as the channel, the field and a longer period."""
    return states.groupBy(*keys).agg(
        F.sum("value_count").alias("value_count"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"), *(F.sum(s).alias(s) for s in SUMS)
    )


def _joined(high: str, low: str) -> str:
    return f"cast(cast({high} as decimal(20,0)) * {_HALF} + {low} as decimal(38,0))"


def mean() -> Column:
    """The exact mean of a state, truncated toward zero to six places."""
    return stats.truncated_mean(F.expr(_joined("high", "low")), F.col("value_count"))


def spread() -> Column:
    """The sample standard deviation of a state, rounded to six places; null below two values.

    The squared differences are added up as whole numbers. Only where these
    would need over 38 digits is their sum taken in double precision.
    """
    terms = []
    for weight, (name, (a, b)) in zip((_HALF * _HALF, 2 * _HALF, 1), _PRODUCTS.items()):
        squares = f"try_multiply({_joined(f'{name}_high', f'{name}_low')}, value_count)"
        terms.append((f"try_subtract({squares}, try_multiply(cast({a} as decimal(20,0)), cast({b} as decimal(20,0))))", weight))
    exact = "0"
    for term, weight in terms:
        exact = f"try_add({exact}, try_multiply(try_cast({term} as decimal(38,0)), {weight}))"
    rough = " + ".join(f"cast({term} as double) * {weight}" for term, weight in terms)
    differences = F.greatest(F.coalesce(F.expr(exact).cast("double"), F.expr(rough)), F.lit(0.0))
    pairs = F.col("value_count").cast("double") * (F.col("value_count") - 1)
    return F.when(F.col("value_count") > 1, F.round(F.sqrt(differences / pairs) / 1_000_000, 6).cast(stats.VALUE_TYPE))


def monthly_statistics(states: DataFrame) -> DataFrame:
    """One row per channel, calendar month and field with values, from hourly states alone."""
    months = combined(states, "channel_id", F.trunc("hour", "month").alias("month_start"), "field_no")
    return months.select(
        "channel_id", "month_start", "field_no", "value_count", mean().alias("avg_value"), "min_value", "max_value", spread().alias("stddev_value")
    )


def channel_states(readings: DataFrame) -> DataFrame:
    """Per channel its number of readings, their time span, and its last entry with all values.

    The last entry is found by its id and fetched by it, so that only fixed-width
    columns are aggregated.
    """
    spans = readings.groupBy("channel_id").agg(
        F.count("*").alias("reading_count"), F.min("created_at").alias("first_reading"), F.max("created_at").alias("last_reading"), F.max("entry_id").alias("last_entry_id")
    )
    last = readings.select("channel_id", F.col("entry_id").alias("last_entry_id"), F.col("created_at").alias("last_entry_at"), *schemas.FIELDS)
    return spans.join(last, ["channel_id", "last_entry_id"]).dropDuplicates(["channel_id"]).select(*spans.columns, "last_entry_at", *schemas.FIELDS)


def combined_channels(parts: DataFrame) -> DataFrame:
    """Channel states of several parts of the readings as one row per channel."""
    last = ["last_entry_id", "last_entry_at", *schemas.FIELDS]
    found = parts.groupBy("channel_id").agg(
        F.sum("reading_count").alias("reading_count"), F.min("first_reading").alias("first_reading"), F.max("last_reading").alias("last_reading"), F.max(F.struct(*last)).alias("last")
    )
    return found.select("channel_id", "reading_count", "first_reading", "last_reading", *(F.col(f"last.{c}").alias(c) for c in last))


def last_entries(parts: DataFrame) -> DataFrame:
    """The last entry of each channel (channel_id, entry_id, created_at), from its states alone."""
    return combined_channels(parts).select("channel_id", F.col("last_entry_id").alias("entry_id"), F.col("last_entry_at").alias("created_at"))


def newest_readings(parts: DataFrame) -> DataFrame:
    """When each channel's newest reading was taken (channel_id, created_at), from its states alone."""
    return parts.groupBy("channel_id").agg(F.max("last_reading").alias("created_at"))


def reading_counts(parts: DataFrame) -> DataFrame:
    """The number of stored readings of each channel, from its states alone."""
    return parts.groupBy("channel_id").agg(F.sum("reading_count").alias("records"))
