"""Landed service responses: feed, field and last-entry documents, and
channel-metadata documents.

Each response is one row with its HTTP status and raw body. Bodies are
decoded with ``from_json`` against a schema whose scalars are all strings,
so one bad value cannot spoil a document: numbers keep their literal text
(``json_text``), absent keys and JSON nulls are null and unknown keys are
ignored. Decoding is a per-row expression; documents are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldline import schemas
from fieldline.functions import parsing
from fieldline.sources.json_text import OPTIONS, is_one_value, quoted_numbers

ENTRY = T.StructType([T.StructField(k, T.StringType()) for k in schemas.ENTRY_TEXT_KEYS])

# A feed or field body holds ``feeds``; a last-entry body is a bare entry.
# Both shapes are decoded with one schema; ``_corrupt`` receives bodies that
# are not a JSON object.
FEED_BODY = T.StructType(
    [T.StructField("feeds", T.ArrayType(ENTRY)), *ENTRY.fields, T.StructField("_corrupt", T.StringType())]
)

CHANNEL_BODY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        *[T.StructField(f"field{n}", T.StringType()) for n in range(1, 9)],
        T.StructField("last_entry_id", T.StringType()),
        T.StructField("_corrupt", T.StringType()),
    ]
)


def _is_json_null(body: Column) -> Column:
    return body.rlike(r"^\s*null\s*$")


def _decoded(feed_docs: DataFrame) -> DataFrame:
    """Each document with its entries (the ``feeds`` list, or the bare entry
    of a last-entry document) and the reason it is unreadable, if any. The
    body is decoded once, in one projection."""
    body = F.col("body")
    decoded = feed_docs.select("*", F.from_json(quoted_numbers(body), FEED_BODY, OPTIONS).alias("_doc"))
    doc = F.col("_doc")
    bare = F.array(F.struct(*[doc[k].alias(k) for k in schemas.ENTRY_TEXT_KEYS]))
    is_last = F.col("kind") == "last"
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(body.isNull() | body.rlike(r"^\s*$"), F.lit("empty_body"))
        .when(is_last & _is_json_null(body), F.lit(None))
        .when(doc.isNull() | doc["_corrupt"].isNotNull() | ~is_one_value(body), F.lit("invalid_json"))
        .when(~is_last & doc["feeds"].isNull(), F.lit("no_feeds_array"))
    )
    entries = F.when(is_last & ~_is_json_null(body), bare).when(~is_last, doc["feeds"])
    return decoded.select(
        "doc_id", "channel_id", "kind", "polled_at", reason.alias("_reason"), entries.alias("_entries")
    )


def feed_scan(feed_docs: DataFrame) -> DataFrame:
    """One row per entry occurrence of the readable feed documents.

    Feed and field documents give one row per element of ``feeds`` with its
    0-based position; a last-entry document gives its entry at position 0,
    or nothing when its body is JSON null. Entry values are raw strings.
    Repeated entries are all kept.
    """
    valid = _decoded(feed_docs).select(
        "doc_id", "channel_id", "kind", "polled_at",
        F.when(F.col("_reason").isNull(), F.col("_entries")).alias("_entries"),
    )
    # The outer form keeps Spark from inferring a filter on the array that
    # it would push below the decode and evaluate with its own decoding.
    entries = valid.select(
        "doc_id", "channel_id", "kind", "polled_at", F.posexplode_outer("_entries").alias("pos", "_e")
    ).filter(F.col("pos").isNotNull())
    return entries.select(
        "doc_id",
        "pos",
        "channel_id",
        "kind",
        "polled_at",
        *[F.col(f"_e.{k}").alias(k) for k in schemas.ENTRY_TEXT_KEYS],
    )


def feed_quarantine(feed_docs: DataFrame) -> DataFrame:
    """Unreadable documents with a reason: a non-200 status, an empty body,
    invalid JSON, or a feed without a ``feeds`` array."""
    return _decoded(feed_docs).filter(F.col("_reason").isNotNull()).select(
        "doc_id", "channel_id", "kind", F.col("_reason").alias("reason")
    )


def channel_info_scan(channel_docs: DataFrame) -> DataFrame:
    """Typed channel metadata of every 200 response whose body is a JSON
    object. The channel id is the requested one, not the body's."""
    doc = F.from_json(quoted_numbers(F.col("body")), CHANNEL_BODY, OPTIONS)
    decoded = channel_docs.select("doc_id", "channel_id", "polled_at", "http_status", doc.alias("_d"), is_one_value(F.col("body")).alias("_whole"))
    ok = (F.col("http_status") == 200) & F.col("_d").isNotNull() & F.col("_d._corrupt").isNull() & F.col("_whole")
    # Exploding a one-element array of the valid document keeps the
    # validity filter above the decode, which is then evaluated once.
    rows = decoded.select(
        "doc_id", "channel_id", "polled_at", F.explode_outer(F.when(ok, F.array(F.col("_d")))).alias("_v")
    ).filter(F.col("_v").isNotNull())
    return rows.select(
        "doc_id",
        "channel_id",
        "polled_at",
        F.col("_v.name").alias("channel_name"),
        F.col("_v.description").alias("description"),
        parsing.lenient_decimal(F.col("_v.latitude"), "decimal(10,8)").alias("latitude"),
        parsing.lenient_decimal(F.col("_v.longitude"), "decimal(11,8)").alias("longitude"),
        *[F.col(f"_v.field{n}").alias(f"field{n}_name") for n in range(1, 9)],
        parsing.integer_id(F.col("_v.last_entry_id")).alias("last_entry_id"),
    )


def unusable_documents(feed_docs: DataFrame, channel_docs: DataFrame) -> DataFrame:
    """Landed documents that cannot be used, as they came, with their source
    and the first reason that applies: http_status, no_body, invalid_json,
    wrong_shape or bad_name.
    """
    common = ["doc_id", "run_id", "channel_id", "polled_at", "http_status", "body"]
    docs = feed_docs.select(F.lit("feed_docs").alias("source"), "kind", *common).unionByName(
        channel_docs.select(F.lit("channel_docs").alias("source"), F.lit("channel").alias("kind"), *common)
    )
    body, kind = F.col("body"), F.col("kind")
    is_object = body.rlike(r"^\s*\{")
    has_feeds = is_object & F.from_json(body, "feeds array<string>", OPTIONS)["feeds"].isNotNull()
    name = F.from_json(body, "name string", OPTIONS)["name"]
    shaped = (
        F.when(kind.isin("feed", "field"), has_feeds)
        .when(kind == "last", is_object | body.rlike(r"^\s*null\s*$"))
        .otherwise(is_object)
    )
    reason = (
        F.when(~F.col("http_status").eqNullSafe(200), "http_status")
        .when(body.isNull() | body.rlike(r"^\s*$"), "no_body")
        .when(~is_one_value(body), "invalid_json")
        .when(~shaped, "wrong_shape")
        .when((kind == "channel") & (name.isNull() | (F.length(name) > 255)), "bad_name")
    )
    found = docs.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return found.select("source", *common[:-1], "reason", "body")
