"""Approximate nearest neighbours by NN-descent and greedy graph search.

Equal vectors are one node. Nodes are dealt into shards, and each shard gets a
neighbour graph of its own: nodes start with neighbours at random; then, round
by round, each meets neighbours of its neighbours and keeps the nearest, until
hardly any is new. Every query is searched in every shard. A search follows
the graph to ever nearer nodes until none of its best is left to follow. It
then follows twice as many, and ends when that brings no nearer answer.

Both run on vectors of unit length in single precision; the nearest of all
shards are ranked by exact cosines of the original vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldline.session import shared_dir

#: Neighbours of a node, and how many of them introduce theirs in a round.
DEGREE = 20
MEETING = 8
#: A graph is done when a round brings a smaller share of new neighbours.
NEW = 0.01
#: Nodes that a search follows before it first looks whether more bring nearer answers.
WIDTH = 64
#: More than the rounding of unit vectors can change a cosine.
ROUNDING = 1e-6
#: A table has so many shards, fewer if they would be small and more if they would be large.
SHARDS, SMALL, LARGE = 16, 1 << 9, 1 << 14
#: Rows of a shard, and queries, that are worked on at a time.
BLOCK = 64


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding where both are given, all components finite, not all zero.

    Vectors of another length than most can't be compared and are left out.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    vectors = vectors.where(F.col("vec_id").isNotNull() & ~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0))
    length = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("embedding") == (length.n if length else 0))


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = batch.column("embedding").flatten().to_numpy().reshape(batch.num_rows, -1)
            x = x / np.abs(x).max(1, keepdims=True)
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([c.tobytes() for c in x.astype(np.float32)], pa.binary())], ["node", "code"])


def _unit(codes: pa.Array) -> np.ndarray:
    """The unit vectors of ``codes`` (binary, of one length, none null), a row each."""
    ends = np.frombuffer(codes.buffers()[1], np.int32)[codes.offset : codes.offset + len(codes) + 1]
    return np.frombuffer(codes.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(np.float32).reshape(len(codes), -1)


def _both_ways(near: np.ndarray) -> np.ndarray:
    """Each node's neighbours, then as many that have it as theirs, or itself where there are fewer."""
    size, degree = near.shape
    at = near.T.ravel()
    order = np.argsort(at, kind="stable")
    at, back = at[order], np.repeat(np.arange(size)[:, None], degree, 1)
    place = np.arange(len(at)) - np.searchsorted(at, at)
    fits = place < degree
    back[at[fits], place[fits]] = order[fits] % size
    return np.hstack((near, back))


def neighbour_graph(x: np.ndarray) -> np.ndarray:
    """NN-descent over the unit vectors ``x``: the rows that each row leads to."""
    size, rng = len(x), np.random.default_rng(5)
    if size <= WIDTH:  # a search starts at all of them
        return np.zeros((size, 0), np.int64)
    near = (np.arange(size)[:, None] + rng.integers(1, size, (size, DEGREE))) % size
    score = np.full(near.shape, -2, np.float32)
    while True:
        ways, new = _both_ways(near), 0
        hosts = ways[:, rng.permutation(2 * DEGREE)[:MEETING]]
        for low in range(0, size, BLOCK):
            at = slice(low, low + BLOCK)
            met = np.sort(np.hstack((near[at], ways[hosts[at]].reshape(len(near[at]), -1))), 1)
            close = np.matmul(x[met], x[at, :, None])[:, :, 0]
            close[met == np.arange(size)[at, None]] = -2
            close[:, 1:][met[:, 1:] == met[:, :-1]] = -2
            best = np.argpartition(-close, DEGREE, 1)[:, :DEGREE]
            best = np.take_along_axis(best, np.argsort(-np.take_along_axis(close, best, 1), 1), 1)
            close = np.take_along_axis(close, best, 1)
            new += (close > score[at] + ROUNDING).sum()
            near[at], score[at] = np.take_along_axis(met, best, 1), close
        if new < NEW * near.size:
            return _both_ways(near)


def search(x: np.ndarray, ways: np.ndarray, asked: np.ndarray, most: int) -> np.ndarray:
    """Greedy search for each of ``asked``: the cosines of all nodes reached, -2 for the others."""
    size = len(x)
    reached = np.full((len(asked), size), -2, np.float32)
    done = np.zeros(reached.shape, bool)
    start = np.linspace(0, size - 1, min(size, WIDTH)).astype(np.int64)
    reached[:, start] = asked @ x[start].T
    live, best, width = np.arange(len(asked)), np.full((len(asked), 1), -2, np.float32), min(WIDTH, size)
    while len(live):
        beam = np.argpartition(-reached[live], width - 1, 1)[:, :width]
        row, column = np.nonzero(~done[live[:, None], beam] & (reached[live[:, None], beam] > -2))
        if len(row):
            query, node = live[row], beam[row, column]
            done[query, node] = True
            query, node = np.divmod(np.unique(query[:, None] * size + ways[node]), size)
            fresh = reached[query, node] == -2
            query, node = query[fresh], node[fresh]
            reached[query, node] = np.einsum("ij,ij->i", x[node], asked[query])
            continue
        nearest = -np.sort(-np.take_along_axis(reached[live], beam, 1), 1)[:, :most]
        nearer = (nearest > best + ROUNDING).any(1) & (width < size)
        live, best, width = live[nearer], nearest[nearer], min(2 * width, size)
    return reached


def _in_shards(most: int) -> Callable:
    """Search each shard, whose vectors come first, for the queries that follow them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_shard, ways = [], None, None
        for batch in batches:
            shard, asked = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("shard", "asked"))
            edges = np.flatnonzero((np.diff(shard) != 0) | (asked[1:] != asked[:-1])) + 1
            for low, high in zip([0, *edges], [*edges, len(shard)]):
                if low == high:
                    continue
                part = batch.slice(low, high - low)
                if not asked[low]:
                    if held_shard != shard[low]:
                        held, held_shard, ways = [], shard[low], None
                    held.append(part)
                    continue
                if held_shard != shard[low]:
                    continue  # no vectors are in this shard
                if ways is None:
                    nodes = np.concatenate([h.column("node").to_numpy() for h in held])
                    x = np.concatenate([_unit(h.column("code")) for h in held])
                    ways = neighbour_graph(x)
                for at in range(0, part.num_rows, BLOCK):
                    block = part.slice(at, BLOCK)
                    reached = search(x, ways, _unit(block.column("code")), most + 1)
                    last = max(0, len(x) - most - 1)
                    least = np.maximum(np.partition(reached, last, 1)[:, last] - ROUNDING, -1.5)
                    row, node = np.nonzero(reached >= least[:, None])
                    yield pa.RecordBatch.from_arrays(
                        [block.column("node").take(pa.array(row)), pa.array(nodes[node]), pa.array(reached[row, node].astype(np.float64))],
                        ["query", "node", "score"],
                    )

    return run


def search_shards(codes: DataFrame, queries: DataFrame, rows: int, most: int) -> DataFrame:
    """query and beam, the nearest nodes of all shards, for each of ``queries``; both have node and code."""
    shards = max(-(-rows // LARGE), min(SHARDS, -(-rows // SMALL)))
    members = codes.select(F.pmod("node", F.lit(shards)).alias("shard"), F.lit(False).alias("asked"), "node", "code")
    every = F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))
    asked = queries.select(F.explode(every).alias("shard"), F.lit(True).alias("asked"), "node", "code")
    found = members.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asked").mapInArrow(_in_shards(most), "query long, node long, score double")
    return found.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("score", "node")), False).alias("beam"))


def nearest(vectors: DataFrame, asked: Column, most: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score: the nearest vectors of each asked one.

    ``vectors`` has vec_id and embedding; ``asked`` selects the queries among
    them. Nearness is the cosine in double precision; ties go to the smaller
    vec_id, and a query's own id is no candidate. Vectors that are null or
    zero or hold a null or non-finite component take no part, nor do rows
    without vec_id. With fewer candidates than ``most``, all are returned.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    node = F.xxhash64("embedding").alias("node")
    rows = usable(vectors).select("vec_id", node, "embedding").checkpoint()
    # Of equal vectors only the first few ids can be among a query's nearest.
    turn = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    first = rows.dropDuplicates(["node", "vec_id"]).withColumn("turn", turn).where(F.col("turn") <= most + 1)
    members = first.select("node", "vec_id", "embedding")
    codes = first.where("turn = 1").select("node", "embedding").mapInArrow(_codes, "node long, code binary").checkpoint()
    if not (size := codes.count()):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    queries = rows.where(asked).select("vec_id", "node", "embedding").dropDuplicates(["vec_id", "node"])
    beams = search_shards(codes, codes.join(queries.select("node").distinct(), "node", "left_semi"), size, most)
    # All that could be among the nearest by their exact cosines; the query's own node is one of the first.
    least = F.coalesce(F.try_element_at("beam", F.lit(most + 1))["score"], F.lit(-2.0)) - ROUNDING
    close = beams.withColumn("least", least).select("query", F.explode("beam").alias("b"), "least").where("b.score >= least").select("query", F.col("b.node").alias("node"))
    pairs = (
        queries.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"), F.col("embedding").alias("own"))
        .join(close, "query")
        .join(members, "node")
        .where("vec_id <> query_id")
    )
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    score = dot("own", "embedding") / (F.sqrt(dot("own", "own")) * F.sqrt(dot("embedding", "embedding")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = pairs.select("query_id", "vec_id", score.alias("score")).withColumn("rank", rank).where(F.col("rank") <= most)
    return ranked.select("query_id", "rank", "vec_id", "score")
