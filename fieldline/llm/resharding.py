"""Resharding with the fewest bytes moved, as a minimum-cost flow."""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each old shard is a set of so many blocks; a block moves as a whole.
BLOCKS = 512
FILE_BYTES = 256 << 20
OVERHEAD = 16


def transfers(supply: list[int], capacity: list[int], cost: np.ndarray) -> np.ndarray:
    """Bytes to send from each old to each new shard at the least total cost.

    Successive cheapest paths: as long as bytes are left, send as many as fit
    along the cheapest way from an old shard that has some to a new one with
    room; a way may take back what an earlier one sent.
    """
    olds, news = cost.shape
    flow = np.zeros(cost.shape, np.int64)
    left, room = np.array(supply, np.int64), np.array(capacity, np.int64)
    while left.any():
        price = np.concatenate((np.where(left > 0, 0.0, np.inf), np.full(news, np.inf)))
        came = np.full(olds + news, -1)
        queue = deque(np.flatnonzero(left > 0))
        while queue:
            at = queue.popleft()
            if at < olds:
                to, new = np.arange(olds, olds + news), price[at] + cost[at]
            else:
                to, new = np.arange(olds), np.where(flow[:, at - olds] > 0, price[at] - cost[:, at - olds], np.inf)
            better = new < price[to] - 1e-9
            price[to[better]], came[to[better]] = new[better], at
            queue.extend(to[better])
        end = olds + int(np.where(room > 0, price[olds:], np.inf).argmin())
        path = [end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        path.reverse()
        steps = list(zip(path, path[1:]))
        amount = min([left[path[0]], room[end - olds], *(flow[b, a - olds] for a, b in steps if a >= olds)])
        for a, b in steps:
            if a < olds:
                flow[a, b - olds] += amount
            else:
                flow[b, a - olds] -= amount
        left[path[0]] -= amount
        room[end - olds] -= amount
    return flow


def plan(old: np.ndarray, size: np.ndarray, shards: int) -> np.ndarray:
    """The new shard of each block, given its old shard and size.

    The flow says how many bytes go where. Blocks fill these amounts, large
    ones first; then blocks pass from the fullest to the emptiest shard as
    long as that brings the two closer.
    """
    supply = np.bincount(old, size, minlength=max(shards, old.max(initial=-1) + 1)).astype(np.int64)
    total = int(supply.sum())
    capacity = [total // shards + (i < total % shards) for i in range(shards)]
    moved = 1.0 - np.eye(len(supply), shards)
    room = transfers(supply, capacity, moved)
    new = np.empty(len(old), np.int64)
    for k in np.argsort(-size, kind="stable"):
        new[k] = room[old[k]].argmax()
        room[old[k], new[k]] -= size[k]
    full = np.bincount(new, size, minlength=shards)
    for _ in range(50 * shards):
        high, low = full.argmax(), full.argmin()
        mine = np.flatnonzero(new == high)
        gap = full[high] - full[low]
        if not len(mine):
            break
        best = mine[np.abs(size[mine] - gap / 2).argmin()]
        if size[best] >= gap:
            break
        new[best] = low
        full[[high, low]] += (-size[best], size[best])
    return new


def _place(documents: DataFrame, shards: int) -> tuple[DataFrame, list[int], list[int]]:
    """Documents with their places, the shards that gain or lose some, and those that stay as they are."""
    documents = documents.drop("size", "shard", "slot")
    sized = documents.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + OVERHEAD)
    sized = sized.withColumn("_tie", F.xxhash64("doc_id", "text")).withColumn("_block", F.pmod("_tie", F.lit(BLOCKS)))
    blocks = sized.groupBy("old_shard", "_block").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).orderBy("old_shard", "_block").toArrow()
    old, size, rows = (blocks[c].to_numpy().astype(np.int64) for c in ("old_shard", "size", "rows"))
    new = plan(old, size, shards)
    before, file = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
    for k in range(shards):
        own = np.flatnonzero(new == k)
        before[own] = np.cumsum(rows[own]) - rows[own]
        file[own] = np.cumsum(size[own]) // FILE_BYTES
    columns = {"old_shard": blocks["old_shard"], "_block": blocks["_block"], "shard": pa.array(new, pa.int32()), "_file": file, "_before": before}
    places = documents.sparkSession.createDataFrame(pa.table(columns))
    turn = F.expr("row_number() over (partition by shard, _file, old_shard, _block order by _tie) - 1")
    placed = (
        sized.join(F.broadcast(places), ["old_shard", "_block"])
        .repartition("shard", "_file")
        .withColumn("slot", (F.col("_before") + turn).cast("long"))
        .select(*documents.columns, "size", "shard", "slot")
    )
    stays = old == new
    changed = {*old[~stays].tolist(), *new[~stays].tolist()}
    return placed, sorted(changed), sorted(set(new.tolist()) - changed)


def reshard(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Documents with size, shard and slot.

    ``documents`` has old_shard, an int from 0. New shards have near-equal
    bytes, where a document takes those of its text in UTF-8 (none if null)
    and 16 more; as few bytes as possible leave their old shard. ``slot``
    counts the documents of a shard from 0. Repeated rows are placed one by
    one; copies may part. Columns named like a result are replaced. The driver
    sees the sizes of blocks, at most 512 an old shard, never documents.
    """
    return _place(documents, shards)[0]


def rewrite(documents: DataFrame, folder: str, shards: int = 40) -> DataFrame:
    """Write the shards that gain or lose documents, each in a folder ``shard=N``.

    Shards that keep exactly what they had need no new files. Returns all
    documents with the columns of ``reshard``: those of written shards as the
    files hold them, the others as they were given.
    """
    placed, changed, same = _place(documents, shards)
    placed.where(F.col("shard").isin(changed)).write.option("compression", "zstd").partitionBy("shard").parquet(folder)
    written = placed.sparkSession.read.schema(placed.schema).parquet(folder).select(*placed.columns)
    return written.unionByName(placed.where(F.col("shard").isin(same))) if same else written
