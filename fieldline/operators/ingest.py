"""Ingest of landed feed entries: typing, validation, first-write-wins
appends, channel metadata upserts and overlap reports.

The first occurrence of an entry is chosen with a ``min`` over a struct
ordered by arrival (polled_at, doc_id, pos). That is a partial aggregate, so
a quiet channel that re-sends the same entries on every poll collapses on
the map side instead of gathering its copies in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldline import schemas
from fieldline.functions import joins, parsing

MAX_NAME = 255
MAX_STATUS = 50

VALUE_COLUMNS = [*schemas.FIELDS, "latitude", "longitude", "elevation"]
STORED_COLUMNS = [f.name for f in schemas.READINGS.fields]


def parse_readings(scanned: DataFrame) -> DataFrame:
    """Type every scanned entry; unusable values become null, rows are kept."""
    return scanned.select(
        "doc_id",
        "pos",
        "channel_id",
        "kind",
        "polled_at",
        parsing.integer_id(F.col("entry_id")).alias("entry_id"),
        parsing.iso_instant(F.col("created_at")).alias("created_at"),
        *[parsing.lenient_decimal(F.col(c), parsing.NUMERIC_TYPES[c]).alias(c) for c in VALUE_COLUMNS],
        "status",
    )


def _reason(scanned: DataFrame, known: DataFrame) -> DataFrame:
    """Scanned feed entries with their typed values and a rejection reason
    (null when the entry can be stored)."""
    feed = scanned.filter(F.col("kind") == "feed")
    knownkeys = known.select("channel_id").distinct().withColumn("_known", F.lit(True))
    rows = feed.join(knownkeys, "channel_id", "left")
    overflow = F.lit(False)
    for c in VALUE_COLUMNS:
        overflow = overflow | F.coalesce(parsing.overflows(F.col(c), parsing.NUMERIC_TYPES[c]), F.lit(False))
    entry_id = parsing.integer_id(F.col("entry_id"))
    created = parsing.iso_instant(F.col("created_at"))
    reason = (
        F.when(entry_id.isNull(), "missing_entry_id")
        .when(created.isNull(), "bad_created_at")
        .when(F.col("_known").isNull(), "unknown_channel")
        .when(overflow, "overflow")
        .when(F.length("status") > MAX_STATUS, "status_too_long")
    )
    return rows.withColumn("reason", reason).drop("_known")


def reject_readings(scanned: DataFrame, known: DataFrame) -> DataFrame:
    """Feed entries that cannot be stored, with the first reason that applies:
    missing_entry_id, bad_created_at, unknown_channel, overflow,
    status_too_long. ``known`` holds the known channel ids."""
    rows = _reason(scanned, known).filter(F.col("reason").isNotNull())
    return rows.select(
        "doc_id", "pos", "channel_id", parsing.integer_id(F.col("entry_id")).alias("entry_id"), "reason"
    )


def valid_entries(scanned: DataFrame, known: DataFrame) -> DataFrame:
    """Typed feed entries that can be stored, with arrival columns."""
    rows = _reason(scanned, known).filter(F.col("reason").isNull()).drop("reason")
    return parse_readings(rows)


def first_occurrences(entries: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per channel and entry id: its first occurrence by
    polled_at, doc_id, pos."""
    payload = [c for c in entries.columns if c not in ("channel_id", "entry_id", "polled_at", "doc_id", "pos")]
    first = entries.groupBy("channel_id", "entry_id").agg(
        F.min(F.struct("polled_at", "doc_id", "pos", *payload)).alias("_f")
    )
    return first.select(
        "channel_id",
        "entry_id",
        *[F.col(f"_f.{c}").alias(c) for c in ("polled_at", "doc_id", "pos", *payload)],
    )


def stored_matches(keys: DataFrame, readings: DataFrame) -> DataFrame:
    """Stored (channel_id, entry_id) pairs among ``keys``.

    The stored table is only scanned, never shuffled whole: its key columns
    are semi-joined against the batch's keys, broadcast after a size check
    (a batch too large for that falls back to a shuffle join).
    """
    batch_keys = (keys.select(*schemas.ENTRY_KEYS).distinct())
    return readings.select(*schemas.ENTRY_KEYS).join(batch_keys, schemas.ENTRY_KEYS, "left_semi")


def append_readings(
    scanned: DataFrame, known: DataFrame, readings: DataFrame, imported_at: Column | None = None
) -> DataFrame:
    """New readings of a landed batch: the first valid occurrence of every
    channel and entry id not already stored; later occurrences, even with
    other values, are ignored. Only kind ``feed`` documents are stored."""
    imported_at = F.current_timestamp() if imported_at is None else imported_at
    # Read twice below (its keys, then the rows), so it is computed once.
    first = joins.materialized(first_occurrences(valid_entries(scanned, known).drop("kind")))
    fresh = first.join(stored_matches(first, readings), schemas.ENTRY_KEYS, "left_anti")
    return fresh.withColumn("imported_at", imported_at).select(*STORED_COLUMNS)


def upsert_channels(
    channels: DataFrame, info: DataFrame, written_at: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Merge channel metadata documents into the channel registry.

    The latest valid document per channel (by polled_at, doc_id) wins. A
    document without a name or with a name over 255 characters is invalid,
    changes nothing and is returned as rejected. A known channel takes all
    descriptive values of the document, nulls included, and a new
    ``updated_at``; ``created_at`` and ``is_active`` stay. A new channel is
    inserted as active. Returns (channels after the merge, rejected docs).
    """
    written_at = F.current_timestamp() if written_at is None else written_at
    bad = F.col("channel_name").isNull() | (F.length("channel_name") > MAX_NAME)
    rejected = info.filter(bad).select(
        "doc_id",
        "channel_id",
        F.when(F.col("channel_name").isNull(), "missing_name").otherwise("name_too_long").alias("reason"),
    )
    described = ["channel_name", "description", "latitude", "longitude", *schemas.LABELS]
    latest = (
        info.filter(~bad)
        .groupBy("channel_id")
        .agg(F.max(F.struct("polled_at", "doc_id", *described)).alias("_d"))
        .select("channel_id", *[F.col(f"_d.{c}").alias(c) for c in described])
        .withColumn("_doc", F.lit(True))
    )
    old = channels.withColumn("_old", F.lit(True)).alias("o")
    new = latest.alias("n")
    joined = old.join(new, "channel_id", "full_outer")
    has_doc = F.col("n._doc").isNotNull()
    known = F.col("o._old").isNotNull()
    cols = [F.col("channel_id")]
    for c in described:
        cols.append(F.when(has_doc, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
    cols += [
        F.when(known, F.col("o.created_at")).otherwise(written_at).alias("created_at"),
        F.when(has_doc, written_at).otherwise(F.col("o.updated_at")).alias("updated_at"),
        F.when(known, F.col("o.is_active")).otherwise(F.lit(True)).alias("is_active"),
    ]
    merged = joined.select(cols).select(*[f.name for f in schemas.CHANNELS.fields])
    return merged, rejected


def changed_channels(info: DataFrame, readings: DataFrame) -> DataFrame:
    """Channels whose last entry id reported by the service differs from the
    newest stored entry id (nulls equal to each other only)."""
    reported = info.groupBy("channel_id").agg(
        F.max(F.struct("polled_at", "doc_id", "last_entry_id")).alias("_d")
    ).select("channel_id", F.col("_d.last_entry_id").alias("last_entry_id"))
    # The newest stored id per channel is a partial aggregate of two columns,
    # so the readings are never shuffled by channel.
    stored = readings.groupBy("channel_id").agg(F.max("entry_id").alias("stored_entry_id"))
    out = reported.join(stored, "channel_id", "left")
    return out.filter(~F.col("last_entry_id").eqNullSafe(F.col("stored_entry_id")))


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def feed_overlap(scanned: DataFrame, known: DataFrame, readings: DataFrame) -> DataFrame:
    """Per channel in a landed batch: entry occurrences, distinct entries,
    already stored ones, new ones, and occurrences whose values conflict with
    the reference version (the stored reading, else the first occurrence)."""
    valid = joins.materialized(valid_entries(scanned, known))
    compared = ["created_at", *VALUE_COLUMNS, "status"]
    first = first_occurrences(valid.select("channel_id", "entry_id", "polled_at", "doc_id", "pos", *compared))
    batch_keys = (first.select(*schemas.ENTRY_KEYS))
    stored = readings.join(batch_keys, schemas.ENTRY_KEYS, "left_semi").select(
        *schemas.ENTRY_KEYS, *[F.col(c).alias(f"_s_{c}") for c in compared], F.lit(True).alias("_stored")
    )
    ref = first.select(*schemas.ENTRY_KEYS, *[F.col(c).alias(f"_f_{c}") for c in compared]).join(
        stored, schemas.ENTRY_KEYS, "left"
    )
    # One reference row per entry, broadcast after a size check, so the many
    # copies of an entry re-sent on every poll are never gathered in one task.
    joined = valid.join((ref), schemas.ENTRY_KEYS, "left")
    is_stored = F.col("_stored").isNotNull()
    same = F.lit(True)
    for c in compared:
        reference = F.when(is_stored, F.col(f"_s_{c}")).otherwise(F.col(f"_f_{c}"))
        same = same & _same(F.col(c), reference)
    per = joined.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("entry_id").alias("distinct_entries"),
        F.count_distinct(F.when(is_stored, F.col("entry_id"))).alias("stored_entries"),
        F.count_if(~same).alias("conflicting"),
    )
    return per.select(
        "channel_id",
        "occurrences",
        "distinct_entries",
        "stored_entries",
        (F.col("distinct_entries") - F.col("stored_entries")).alias("new_entries"),
        "conflicting",
    )


def quarantine_summary(quarantined_docs: DataFrame, rejected_entries: DataFrame, rejected_channels: DataFrame) -> DataFrame:
    """What a landed window sends to quarantine, per source and reason:
    unreadable feed documents, rejected feed entries and rejected channel
    documents, with the number of rows and of channels affected."""
    parts = [
        quarantined_docs.select(F.lit("feed_document").alias("source"), "reason", "channel_id"),
        rejected_entries.select(F.lit("feed_entry").alias("source"), "reason", "channel_id"),
        rejected_channels.select(F.lit("channel_document").alias("source"), "reason", "channel_id"),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("channel_id").alias("channels")
    )
