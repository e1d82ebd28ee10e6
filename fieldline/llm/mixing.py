"""Mixing sources to target shares by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldline.llm.texts import put_back, set_aside

WORD = r"[^\x20\x09-\x0D]+"
#: Each source is split into so many parts by a hash of its documents, so that
#: numbering the documents of a large source is spread over many tasks.
PARTS = 256


def targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add ``target``: each source's part of ``share`` times all sizes.

    ``sources`` has source and source_size. Sources by name, null last, take
    the weights in turn. None gets more than ``most`` times its size: the
    excess goes to the others by weight. The level at which shares settle is
    the highest reached when sources are capped one by one, those that fill up
    first before the others.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fill", "turn").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    before = lambda name: F.coalesce(F.sum(name).over(filling), F.lit(0))
    return (
        sources.withColumn("turn", F.row_number().over(names) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(every) * share - before("cap"))
        .withColumn("level", F.col("left") / (F.sum("weight").over(every) - before("weight")))
        .withColumn("target", F.least("cap", F.max("level").over(every) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Documents with size (words), source_size, target and copies.

    Each document of a source expects the same number of copies, its source's
    target over its size. Summed up over the documents from short to long and
    shifted by one random offset below 1, a document is taken once for every
    whole number that its own part crosses. So a source's words come within
    about one long document of its target, and no document is taken more than
    ``most`` times, rounded up. The offset comes from ``seed`` and the source:
    reruns agree. A null text has size 0; a source without words has target 0
    and no copies; a null source is one of its own; repeated rows count each.
    """
    documents = documents.drop("size", "source_size", "target", "copies")
    sized = (
        documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
        .withColumn("_tie", F.xxhash64("doc_id", "text"))
        .withColumn("_class", F.floor(F.log2(F.col("size") + 1) * 8))
        .withColumn("_part", F.pmod("_tie", F.lit(PARTS)))
    )
    block = ["source", "_class", "_part"]
    blocks = sized.groupBy(*block).agg(F.count("*").alias("rows"), F.sum("size").alias("words"))
    sources = targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("_class", "_part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(9973)) / 9974
    blocks = (
        blocks.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .select(*(F.col(c).alias(f"_of_{c}") for c in block), F.col("before").alias("_before"), F.col("rate").alias("_rate"), offset.alias("_offset"), "source_size", "target")
    )
    turn = F.row_number().over(Window.partitionBy(*block).orderBy("size", "_tie"))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in block]
    place = F.col("_before") + F.col("_turn")
    until = lambda n: F.floor(n * F.col("_rate") + F.col("_offset"))
    crossed = until(place) - until(place - 1)
    return (
        sized.withColumn("_turn", turn)
        .join(blocks, same[0] & same[1] & same[2])
        .select(*documents.columns, "size", "source_size", "target", crossed.cast("int").alias("copies"))
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as ``mix`` takes it."""
    taken = mix(set_aside(documents), **options).where("copies > 0")
    return put_back(taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))), documents)
