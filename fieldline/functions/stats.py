"""Exact statistics of decimal sensor values.

Averages are exact means truncated toward zero to six decimals, so that the
sixth digit never depends on how a sum was rounded. They are computed from a
decimal sum and a count. Standard deviations are the sample form, rounded
half away from zero to six decimals. Every expression is a Spark built-in, so
aggregation runs partially on the map side before any shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(18,6)"
_MICRO = Decimal("0.000001")


def field_name(n: int) -> str:
    """Name of positional field ``n``; anything but 1..8 is an error."""
    if not isinstance(n, int) or isinstance(n, bool) or not 1 <= n <= 8:
        raise ValueError(f"field number must be 1..8, got {n!r}")
    return f"field{n}"


def field(n: int) -> Column:
    return F.col(field_name(n))


def micro_sum(c: Column) -> Column:
    """Aggregate: the sum of a decimal(18,6) column in whole millionths."""
    return (F.sum(c) * F.lit(1_000_000)).cast("decimal(38,0)")


def truncated_quotient(numerator: Column, denominator: Column) -> Column:
    """Integer quotient truncated toward zero, exact on decimals.

    Spark's remainder takes the sign of the dividend, so ``n - n % d`` is the
    largest multiple of ``d`` not further from zero than ``n``.
    """
    return ((numerator - numerator % denominator) / denominator).cast("decimal(38,0)")


def truncated_mean(micro_total: Column, count: Column) -> Column:
    """Exact mean from a sum in millionths and a count, truncated to 6 places.

    Null when the count is zero or null.
    """
    quotient = F.when(count > 0, truncated_quotient(micro_total, count.cast("decimal(20,0)")))
    return (quotient * F.lit(_MICRO)).cast(VALUE_TYPE)


def exact_avg(c: Column) -> Column:
    """Aggregate: exact mean of the non-null values, truncated to 6 places."""
    return truncated_mean(micro_sum(c), F.count(c))


def rounded_stddev(c: Column) -> Column:
    """Aggregate: sample standard deviation rounded to 6 places.

    Null below two values.
    """
    return F.round(F.stddev_samp(c), 6).cast(VALUE_TYPE)


def field_statistics(fields=(1, 2, 3, 4)) -> list[Column]:
    """Aggregates avg, min, max and stddev of each field, as named columns."""
    out: list[Column] = []
    for n in fields:
        c = field(n)
        out += [
            exact_avg(c).alias(f"field{n}_avg"),
            F.min(c).alias(f"field{n}_min"),
            F.max(c).alias(f"field{n}_max"),
            rounded_stddev(c).alias(f"field{n}_stddev"),
        ]
    return out


def score_hundredths(total: Column, penalties: Column) -> Column:
    """Quality score ``max(0, 100 - penalties/total)`` rounded half up to 2 places.

    ``penalties`` is the weighted count in hundredths of a point times
    ``total`` (30·missing + 40·out-of-range + 30·anomalies, times 100). The
    arithmetic is integral, so 86.665 never becomes 86.66 through a double.
    0.00 when ``total`` is 0.
    """
    numerator = F.greatest(total * F.lit(10_000) - penalties, F.lit(0)).cast("decimal(38,0)")
    t = total.cast("decimal(38,0)")
    hundredths = truncated_quotient(numerator * 2 + t, t * 2)
    score = (hundredths * F.lit(Decimal("0.01"))).cast("decimal(5,2)")
    return F.when(total > 0, score).otherwise(F.lit(Decimal("0.00")).cast("decimal(5,2)"))
