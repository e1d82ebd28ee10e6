"""Explicit instants and calendar arithmetic, all in UTC.

Every job takes its "now" as an explicit ``as_of`` instead of reading the wall
clock, so a result can be reproduced. Instants are handled as microseconds
since the epoch in Python and turned into Spark literals with
``timestamp_micros``, which does not depend on the session or process zone.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US
WEEK_US = 7 * DAY_US
MINUTE_US = 60_000_000


def to_datetime(value) -> datetime:
    """A naive UTC datetime from a datetime, date or ISO-8601 text."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("T", " ")
    if text.endswith("Z"):
        text = text[:-1]
    parsed = datetime.fromisoformat(text)
    return to_datetime(parsed)


def now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def micros(value) -> int:
    dt = to_datetime(value)
    return calendar.timegm(dt.timetuple()) * 1_000_000 + dt.microsecond


def from_micros(us: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(microseconds=us)


def ts_lit(value) -> Column:
    """A timestamp literal for an instant given in any accepted form."""
    return F.timestamp_micros(F.lit(micros(value)))


def floor_to(value, unit: str) -> datetime:
    """Floor an instant to the hour, the UTC day or the preceding Monday."""
    dt = to_datetime(value)
    if unit == "hour":
        return dt.replace(minute=0, second=0, microsecond=0)
    day = dt.replace(hour=0, minute=0, second=0, microsecond=0)
    if unit == "day":
        return day
    if unit == "week":
        return day - timedelta(days=day.weekday())
    raise ValueError(f"unknown unit {unit!r}")


def minus_months(value, months: int) -> datetime:
    """Calendar-month subtraction that clamps to the month's last day."""
    dt = to_datetime(value)
    month0 = dt.year * 12 + dt.month - 1 - months
    year, month = divmod(month0, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.replace(year=year, month=month + 1, day=min(dt.day, last))


def boundaries_crossed(unit: str, start: Column, end: Column) -> Column:
    """Number of minute or hour boundaries crossed from ``start`` to ``end``.

    Both instants are floored to the unit first, so 10:59:59 to 11:00:00 is
    one hour although less than an hour passed.
    """
    trunc = {"MINUTE": "minute", "HOUR": "hour"}[unit]
    return F.timestamp_diff(unit, F.date_trunc(trunc, start), F.date_trunc(trunc, end))


def elapsed(unit_us: int, start: Column, end_us: int) -> Column:
    """Fractional units from ``start`` to the instant ``end_us`` as a double."""
    return (F.lit(end_us) - F.unix_micros(start)).cast("double") / F.lit(float(unit_us))
