"""Declared schemas of the stored tables. Tables are read and written with
these types, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

VALUE = T.DecimalType(18, 6)
LATITUDE = T.DecimalType(10, 8)
LONGITUDE = T.DecimalType(11, 8)
ELEVATION = T.DecimalType(10, 2)
SCORE = T.DecimalType(5, 2)

FIELDS = [f"field{n}" for n in range(1, 9)]
LABELS = [f"field{n}_name" for n in range(1, 9)]
STAT_FIELDS = (1, 2, 3, 4)
STATISTICS = [f"field{n}_{s}" for n in STAT_FIELDS for s in ("avg", "min", "max", "stddev")]
ENTRY_KEYS = ["channel_id", "entry_id"]


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


CHANNELS = T.StructType(
    [
        _f("channel_id", T.LongType(), False),
        _f("channel_name", T.StringType(), False),
        _f("description", T.StringType()),
        _f("latitude", LATITUDE),
        _f("longitude", LONGITUDE),
        *[_f(n, T.StringType()) for n in LABELS],
        _f("created_at", T.TimestampType()),
        _f("updated_at", T.TimestampType()),
        _f("is_active", T.BooleanType()),
    ]
)

READINGS = T.StructType(
    [
        _f("channel_id", T.LongType(), False),
        _f("entry_id", T.LongType(), False),
        _f("created_at", T.TimestampType(), False),
        *[_f(n, VALUE) for n in FIELDS],
        _f("latitude", LATITUDE),
        _f("longitude", LONGITUDE),
        _f("elevation", ELEVATION),
        _f("status", T.StringType()),
        _f("imported_at", T.TimestampType()),
    ]
)

ROLLUPS = T.StructType(
    [
        _f("channel_id", T.LongType(), False),
        _f("aggregation_type", T.StringType(), False),
        _f("period_start", T.TimestampType(), False),
        _f("period_end", T.TimestampType(), False),
        *[_f(n, VALUE) for n in STATISTICS],
        _f("reading_count", T.LongType(), False),
        _f("created_at", T.TimestampType()),
    ]
)

QUALITY = T.StructType(
    [
        _f("channel_id", T.LongType(), False),
        _f("check_date", T.TimestampType(), False),
        _f("total_readings", T.LongType(), False),
        _f("missing_readings", T.LongType(), False),
        _f("out_of_range_readings", T.LongType(), False),
        _f("anomalies_detected", T.LongType(), False),
        _f("quality_score", SCORE),
        _f("notes", T.StringType()),
        _f("created_at", T.TimestampType()),
    ]
)

RUN_LOG = T.StructType(
    [
        _f("run_id", T.LongType(), False),
        _f("run_at", T.TimestampType(), False),
        _f("channel_id", T.LongType(), False),
        _f("succeeded", T.BooleanType(), False),
        _f("fetched", T.LongType()),
        _f("inserted", T.LongType()),
        _f("rejected", T.LongType()),
        _f("entry_gap", T.LongType()),
        _f("error", T.StringType()),
    ]
)

POLL_TARGETS = T.StructType(
    [
        _f("channel_id", T.LongType(), False),
        _f("enabled", T.BooleanType(), False),
        _f("tier", T.StringType(), False),
        _f("results", T.IntegerType(), False),
        _f("note", T.StringType()),
    ]
)

CHANNEL_DOCS = T.StructType(
    [
        _f("doc_id", T.LongType(), False),
        _f("run_id", T.LongType(), False),
        _f("channel_id", T.LongType(), False),
        _f("polled_at", T.TimestampType(), False),
        _f("http_status", T.IntegerType(), False),
        _f("body", T.StringType()),
    ]
)

FEED_DOCS = T.StructType(
    [
        _f("doc_id", T.LongType(), False),
        _f("run_id", T.LongType(), False),
        _f("channel_id", T.LongType(), False),
        _f("kind", T.StringType(), False),
        _f("field_no", T.IntegerType()),
        _f("results", T.IntegerType(), False),
        _f("polled_at", T.TimestampType(), False),
        _f("http_status", T.IntegerType(), False),
        _f("body", T.StringType()),
    ]
)

TABLES = {
    "channels": CHANNELS,
    "readings": READINGS,
    "rollups": ROLLUPS,
    "quality": QUALITY,
    "run_log": RUN_LOG,
    "poll_targets": POLL_TARGETS,
    "channel_docs": CHANNEL_DOCS,
    "feed_docs": FEED_DOCS,
}

# Raw entry keys of a feed document, read as exact JSON text.
ENTRY_TEXT_KEYS = [
    "entry_id",
    "created_at",
    *FIELDS,
    "latitude",
    "longitude",
    "elevation",
    "status",
]
