"""Small tables built inside tests. All values are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from fieldline import schemas


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def dec(v):
    return None if v is None else Decimal(str(v))


def readings(spark, rows):
    """rows: (channel_id, entry_id, created_at text, field1[, field2, field3, field4, field5])."""
    out = []
    for r in rows:
        cid, eid, created, *fields = r
        fields = list(fields) + [None] * (8 - len(fields))
        out.append(
            (cid, eid, ts(created), *[dec(f) for f in fields], None, None, None, None, ts(created))
        )
    return spark.createDataFrame(out, schemas.READINGS)


def channels(spark, rows):
    """rows: (channel_id, name, is_active[, description])."""
    out = []
    for r in rows:
        cid, name, active, *rest = r
        desc = rest[0] if rest else None
        out.append((cid, name, desc, None, None, *["f"] * 4, *[None] * 4, ts("2026-01-01 00:00:00"), ts("2026-01-01 00:00:00"), active))
    return spark.createDataFrame(out, schemas.CHANNELS)


def quality(spark, rows):
    """rows: (channel_id, check_date text, score)."""
    out = [(c, ts(d), 10, 0, 0, 0, dec(s), None, ts(d)) for c, d, s in rows]
    return spark.createDataFrame(out, schemas.QUALITY)
