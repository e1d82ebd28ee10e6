"""Lenient typing of the string values of feed documents.

A numeric string is trimmed and read as a decimal literal: an optional sign,
digits with an optional point, an optional exponent. It is rounded half away
from zero to the column's scale. Anything else is null and the row is kept;
a literal too large for its column is null too, and is reported separately as
an overflow. Times are ISO-8601 with ``Z`` or a numeric offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_LITERAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INTEGER_LITERAL = r"^\s*[+-]?[0-9]+\s*$"
ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})$"
)

# Entry columns typed as numbers, with their storage types.
NUMERIC_TYPES = {
    **{f"field{n}": "decimal(18,6)" for n in range(1, 9)},
    "latitude": "decimal(10,8)",
    "longitude": "decimal(11,8)",
    "elevation": "decimal(10,2)",
}


def is_decimal_literal(s: Column) -> Column:
    return F.coalesce(s.rlike(DECIMAL_LITERAL), F.lit(False))


def lenient_decimal(s: Column, type_name: str) -> Column:
    """The decimal value of a literal, or null for junk and overflow."""
    return F.when(is_decimal_literal(s), s.try_cast(type_name))


def overflows(s: Column, type_name: str) -> Column:
    """True when ``s`` is a decimal literal that does not fit ``type_name``."""
    return is_decimal_literal(s) & s.try_cast(type_name).isNull()


def integer_id(s: Column) -> Column:
    """A bigint from an integer literal; anything else is null."""
    return F.when(F.coalesce(s.rlike(INTEGER_LITERAL), F.lit(False)), s.try_cast("bigint"))


def iso_instant(s: Column) -> Column:
    """A UTC timestamp from ISO-8601 text with an offset; else null."""
    return F.when(F.coalesce(s.rlike(ISO_INSTANT), F.lit(False)), s.try_cast("timestamp"))
