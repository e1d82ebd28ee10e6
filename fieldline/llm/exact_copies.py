"""Exact duplicates found by comparing lists of chunk identifiers.

Texts are cut where their content says so, so that documents which share
passages share chunks, too. Every different chunk travels once, however many
documents hold it, and gets an identifier that is checked to belong to no other
chunk. From there on a document is the list of its identifiers, and only these
short lists are compared and joined. Everything is built from SQL functions.
"""

from __future__ import annotations

from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldline.session import shared_dir

#: Between a plural-like ending and a word that begins with one of the first letters of the alphabet.
BOUNDARY = r"(?<=[aeiou]s )(?=[a-m])"
#: Where no boundary comes for this many characters, a chunk ends anyway.
LONGEST = 1 << 16


def _chunks(text: Column) -> Column:
    """The text in pieces, in order."""
    pieces = F.split(text, BOUNDARY)
    cut = lambda piece: F.transform(F.sequence(F.lit(0), F.floor((F.length(piece) - 1) / LONGEST)), lambda i: F.substr(piece, (i * LONGEST + 1).cast("int"), F.lit(LONGEST)))
    return F.when(F.length(text) <= LONGEST, pieces).otherwise(F.flatten(F.transform(F.filter(pieces, lambda piece: piece != ""), cut)))


def _identifier(chunk: Column, seed: int, bits: int) -> Column:
    """A ``bits`` long hash of the chunk; another one for each seed."""
    halves = [F.xxhash64(F.lit(2 * seed + half), chunk) for half in (0, 1)]
    return F.struct(*(F.shiftrightunsigned(half, 64 - bits // 2).alias(f"half{i}") for i, half in enumerate(halves)))


def exact_copies(documents: DataFrame, bits: int = 128) -> DataFrame:
    """Group documents whose texts are equal but for the case of A to Z.

    Adds to each row: ``keep_id``, the largest doc_id of its group, group_size
    (rows in it), ``kept`` and text_sha256, of the lower-cased text. A null text
    counts as empty. In a group without any doc_id all keep_id are null and no
    row is kept; of rows that share the largest doc_id, all are. Other columns
    but ``text`` pass through; those named like a result are replaced.

    An identifier has ``bits`` bits. Should two chunks share one, all get new
    identifiers from another hash, so equal lists always mean equal texts.
    """
    shared_dir(documents.sparkSession)
    documents = documents.drop("keep_id", "group_size", "kept", "text_sha256")
    text = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    lowered = documents.withColumn("text", text)
    for seed in count():
        chunk = lowered.select(F.explode(_chunks(F.col("text"))).alias("chunk")).distinct()
        shared = chunk.groupBy(_identifier(F.col("chunk"), seed, bits).alias("id")).count().where("count > 1")
        if shared.isEmpty():
            break
    recipe = F.transform(_chunks(F.col("text")), lambda chunk: _identifier(chunk, seed, bits))
    listed = lowered.withColumn("text_sha256", F.sha2("text", 256)).withColumn("_recipe", recipe).drop("text").checkpoint()
    groups = listed.groupBy("_recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))
    return listed.join(groups, "_recipe").withColumn("kept", kept).drop("_recipe")
