"""Ready-to-run jobs over the corpus tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldline.llm import bpe, byte_repeats, exact_copies, language, mixing, neighbours, quality, resharding, simhash, word_repeats
from fieldline.session import fresh_dir, prepare


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def byte_repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 400-byte strings takes from each document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = byte_repeats.remove_repeated_bytes(documents)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated sequences of 35 words takes from each document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = word_repeats.remove_repeated_words(documents)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counted flaws and the quality verdict of each document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return quality.judge(documents, _table(spark, folder, "labels")).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    mark = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return simhash.near_duplicates(documents).select("doc_id", mark, "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language predicted for each document."""
    return language.identify(_table(spark, folder, "documents").select("doc_id", "text", "lang")).drop("text", "lang")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's tokens and of the text decoded from them.

    The vocabulary is byte_bpe_50k.json in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.round_trip(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer).drop("text")


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Documents moved from 32 shards by hash of doc_id to 40 of equal bytes.

    The shards are written as files; the result describes what these hold.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    old = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(32)), F.lit(0)).cast("int")
    written = resharding.rewrite(documents.withColumn("old_shard", old), fresh_dir(spark, "shards"), 40)
    return written.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 50 == 0, 5)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays of each group of equal texts."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return exact_copies.exact_copies(documents).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
