"""Texts identified by what they say, so that copies are worked on once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key(text: Column) -> Column:
    """128 bits of the text's SHA-256; a null text counts as an empty one."""
    digest = F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)
    # Never null; said so that joins on it add no filter and can share one shuffle of the texts.
    return F.coalesce(digest, F.lit(b""))


def distinct_texts(documents: DataFrame) -> DataFrame:
    """Each text once: text_key, text and the number of its copies.

    Copies collapse before the shuffle, so a text that holds a large share of
    all rows reaches no task more than once per input partition.
    """
    return (
        documents.select(text_key(F.col("text")).alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
        .groupBy("text_key")
        .agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    )


#: Columns of documents that operators read.
_READ = ("doc_id", "text", "source", "lang")


def set_aside(documents: DataFrame) -> DataFrame:
    """Documents whose other columns have names that no operator's results have."""
    return documents.withColumnsRenamed({c: f"_own_{c}" for c in documents.columns if c not in _READ})


def put_back(result: DataFrame, documents: DataFrame) -> DataFrame:
    """Just the columns of ``documents``, from what an operator made of them ``set_aside``."""
    return result.select(*(F.col(c if c in _READ else f"_own_{c}").alias(c) for c in documents.columns))
