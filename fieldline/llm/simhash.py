"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldline.llm import arrays
from fieldline.llm.components import components
from fieldline.llm.texts import text_key
from fieldline.session import shared_dir

_LOW = np.uint64(0x5555555555555555)
_ONE = np.uint64(1)


def fingerprint(text: bytes, words: int = 4) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's shingles."""
    found = text.lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    first = np.concatenate(([0], ends[:-words])) if len(found) >= words else np.zeros(1, np.int64)
    last = ends[words - 1 :] - 1 if len(found) >= words else ends[-1:] - 1
    shingles = [line[a:b] for a, b in zip(first.tolist(), last.tolist())]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for low in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[low : low + (1 << 14)], axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, words: int = 4) -> DataFrame:
    """Every column but ``text``, and ``fingerprint`` of the whole text as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            marks = np.fromiter((fingerprint(x.as_py() or b"", words) for x in texts), np.uint64, len(texts))
            rest = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), pa.array(marks.view(np.int64))], [*rest, "fingerprint"])

    documents = documents.drop("fingerprint")
    fields = [f for f in documents.schema.fields if f.name != "text"]
    return documents.mapInArrow(run, StructType(fields).add("fingerprint", "long"))


def embed(marks: np.ndarray) -> np.ndarray:
    """The number of ones in each 2-bit segment, in unary: 00, 01 or 11.

    The bits in which two embeddings differ are then the Manhattan distance of
    the two vectors of counts, which never exceeds the fingerprints' own.
    """
    low, high = marks & _LOW, (marks >> _ONE) & _LOW
    return low | high | ((low & high) << _ONE)


def _cells(bits: int) -> list[np.uint64]:
    """Grid cells as masks: three of ``bits`` + 3 runs of segments each.

    Vectors within Manhattan distance ``bits`` differ in that many runs at
    most, so they agree on three whole runs and meet in a cell.
    """
    runs = [sum(3 << (2 * int(s)) for s in part) for part in np.array_split(np.arange(32), bits + 3)]
    return [np.uint64(a | b | c) for a, b, c in combinations(runs, 3)]


def _join_cells(bits: int):
    near = lambda a, b: (np.bitwise_count(embed(a) ^ embed(b)) <= bits) & (np.bitwise_count(a ^ b) <= bits)

    def spread(group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Within a full cell, links that join what is linked, one to a fingerprint."""
        left = group
        while len(left):
            root, queue, left = left[0], [left[0]], left[1:]
            while queue and len(left):
                hit = near(left, queue.pop())
                if hit.any():
                    yield left[hit], np.full(hit.sum(), root)
                    queue.extend(left[hit])
                    left = left[~hit]

    def solve(cells: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1], [True])))
        sizes = np.diff(edges)
        found = []
        small = np.flatnonzero(np.repeat(sizes, sizes) <= 16)
        for step in range(1, 16):
            a = small[small + step < len(cells)]
            a = a[cells[a] == cells[a + step]]
            hit = near(marks[a], marks[a + step])
            found.append((marks[a[hit]], marks[a[hit] + step]))
        for k in np.flatnonzero(sizes > 16):
            found.extend(spread(marks[edges[k] : edges[k + 1]]))
        a, b = (np.concatenate([x[i] for x in found]).view(np.int64) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, marks = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            cells = np.concatenate((cells, batch.column(0).to_numpy()))
            marks = np.concatenate((marks, batch.column(1).to_numpy().view(np.uint64)))
            cut = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
            if cut:  # the last cell may go on in the next batch
                yield solve(cells[:cut], marks[:cut])
                cells, marks = cells[cut:], marks[cut:]
        if len(cells):
            yield solve(cells, marks)

    return run


def links(marks: DataFrame, bits: int = 4) -> DataFrame:
    """Links a, b between distinct fingerprints that differ in ``bits`` bits at most.

    Enough of them to connect all that is connected; in a crowded cell each
    fingerprint gets one link instead of one to every neighbour.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            grid = embed(own)
            for k, mask in enumerate(_cells(bits)):
                cell = arrays.mix((grid & mask) ^ arrays.mix(np.array([k + 1], np.uint64)))
                yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), batch.column(0)], ["cell", "fingerprint"])

    cells = marks.select("fingerprint").mapInArrow(deal, "cell long, fingerprint long")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_join_cells(bits), "a long, b long")


def near_duplicates(documents: DataFrame, words: int = 4, bits: int = 4) -> DataFrame:
    """Every column but ``text``, with fingerprint and component_id.

    ``documents`` has doc_id and text. A shingle is ``words`` consecutive
    words, ASCII letters in lower case; a text with fewer words is one shingle,
    one without any (or null) has fingerprint zero. Fingerprints link at
    ``bits`` differing bits or fewer; component_id is the smallest doc_id that
    links reach, null only where all doc_ids reached are null. Repeated rows
    stay and share their component.
    """
    shared_dir(documents.sparkSession)
    marked = fingerprints(documents.drop("component_id"), words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(distinct, bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(*marked.columns, "component_id")


def keep_one(documents: DataFrame, words: int = 4, bits: int = 4) -> DataFrame:
    """Documents without their near duplicates: the row with the smallest doc_id of each group stays."""
    keyed = documents.withColumn("_text_key", text_key(F.col("text")))
    groups = near_duplicates(keyed.select("doc_id", "text", "_text_key"), words, bits)
    group = F.coalesce(F.col("component_id").cast("string"), F.hex("fingerprint"))
    first = groups.groupBy(group).agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_text_key")).alias("first"))
    first = first.select(F.col("first.doc_id").alias("_id"), F.col("first._text_key").alias("_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key"))
    return keyed.join(first, same).dropDuplicates(["doc_id", "_text_key"]).select(*documents.columns)
