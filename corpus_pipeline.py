"""From raw documents to tokens: the stages of a training corpus, in order.

Each stage takes the documents that the one before it kept, changes or drops
some, and is written before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldline.llm import bpe, byte_repeats, mixing, quality, simhash
from fieldline.llm.texts import put_back, set_aside
from fieldline.session import fresh_dir, prepare

#: Bytes from which a repeated string is a passage: about 30 words of prose.
#: Passages of 50 words and more are longer than that in any language with
#: words of four letters, and common phrases are shorter.
PASSAGE = 200


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, those without text among them."""
    labels = prepare(spark).read.parquet(f"{folder}/labels.parquet")
    return put_back(quality.judge(set_aside(documents), labels).where("kept"), documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one(documents)


def cut_repeats(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in several places out of the texts.

    A cut through a character leaves a replacement character. Documents of
    which nothing but white space is left go.
    """
    cut = byte_repeats.remove_repeated_bytes(set_aside(documents), PASSAGE)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.make_valid_utf8(F.col("kept").cast("string")))
    cut = put_back(cut.withColumn("text", text).where(F.col("text").rlike(mixing.WORD)), documents)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for; one without words is never taken."""
    return mixing.mixed_documents(documents)


def tokenize(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Encode every document with the vocabulary in the folder TOKENIZER_DIR names.

    A null text has no tokens.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode(documents, tokenizer).select("doc_id", "source", "lang", "token_ids")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of a folder, each written and read again."""
    documents = prepare(spark).read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
