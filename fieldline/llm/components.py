"""Connected components of a graph whose edges fill many machines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldline.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node it can reach, for each node with a link.

    ``links`` has columns a and b. Rounds of large and small stars hang every
    node under ever smaller neighbours until nothing moves; the number of
    edges never grows. Each round is checkpointed, so a lost executor costs one
    round at most.
    """
    shared_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before = state
        ways = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = ways.groupBy("u").agg(F.min("v").alias("low"))
        large = ways.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = small.unionByName(lowest.withColumnRenamed("low", "v")).distinct().checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct()
