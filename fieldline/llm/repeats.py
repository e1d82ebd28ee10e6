"""Passages that occur more than once in a corpus, found exactly.

A *window* is ``length`` consecutive symbols (bytes or words) of one text. It
is repeated if the same symbols also start anywhere else, in the same text or
in another. Sorting every window of a corpus would multiply its size, so the
windows are first dealt into groups by their *anchor*: the smallest hash among
the short grams inside the window. Equal windows have equal anchors. Nearly
all anchors of ordinary prose occur once and are dropped on their hash alone.

1. ``_segments``: neighbouring windows with one anchor form a segment; only
   numbers leave this step.
2. Segments whose whole content occurs twice are repeated as they stand.
3. Where an anchor has segments of different content, or lies twice in one
   segment, one segment of each content is cut from its text and their windows
   are ordered in memory by the caller's ``order`` function (a suffix sort or a
   suffix tree).
4. An anchor with more than ``most`` different segments would overfill a task.
   Its windows are dealt out again by their whole content, and counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldline.llm import arrays
from fieldline.llm.texts import distinct_texts, text_key
from fieldline.session import shared_dir

#: From the flat texts of a batch: the symbols, and where each text's begin.
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
#: From symbols, the starts of windows and their groups: which are repeated.
Order = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_PART = "anchor long, text_key binary, start long, windows long, known boolean, part binary"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, 1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(right[:count], left[width - 1 : width - 1 + count])


def _once(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Each text of a batch once, with the number of its copies there."""
    codes = batch.column("text_key").dictionary_encode().indices.to_numpy()
    _, first, copies = np.unique(codes, return_index=True, return_counts=True)
    batch = batch.take(pa.array(first))
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(copies)], [*batch.schema.names, "copies"])


def _segments(symbols_of: Symbols, length: int, gram: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_once, batches):
            for piece in arrays.pieces(batch, "text"):
                symbols, bounds = symbols_of(*arrays.flat(piece.column("text")))
                if len(symbols) < length:
                    continue
                hashed = arrays.hashable(symbols)
                grams, width = arrays.gram_hash(hashed, gram), length - gram + 1
                anchors = _smallest(grams, width)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(anchors)]
                at = np.flatnonzero(np.arange(len(anchors)) + length <= bounds[text + 1])
                if not len(at):
                    continue
                new = np.ones(len(at), bool)
                new[1:] = (at[1:] != at[:-1] + 1) | (anchors[at[1:]] != anchors[at[:-1]])
                first = np.flatnonzero(new)
                windows = np.diff(np.append(first, len(at)))
                start = at[first]
                content = arrays.span_hash(arrays.prefix_hash(hashed), start, start + windows + length - 1)
                text = text[start]
                # An anchor found at two places of a segment: its windows may repeat each other.
                lowest = anchors[start][:, None]
                left = start + (grams[start[:, None] + np.arange(width)] == lowest).argmax(1)
                right = start + windows + width - 2
                right -= (grams[right[:, None] - np.arange(width)] == lowest).argmax(1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchors[start].view(np.int64)),
                        pa.array(content.view(np.int64)),
                        piece.column("text_key").take(pa.array(text)),
                        piece.column("copies").take(pa.array(text)),
                        pa.array(start - bounds[text]),
                        pa.array(windows),
                        pa.array(left != right),
                    ],
                    ["anchor", "content", "text_key", "copies", "start", "windows", "periodic"],
                )

    return run


def _parts(symbols_of: Symbols, length: int) -> Callable:
    """Cut the wanted segments, as symbols, from each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in arrays.pieces(batch, "text"):
                symbols, bounds = symbols_of(*arrays.flat(piece.column("text")))
                rows = []
                for low, key, wanted in zip(bounds, piece.column("text_key").to_pylist(), piece.column("wanted").to_pylist()):
                    for x in wanted:
                        begin = low + x["start"]
                        part = symbols[begin : begin + x["windows"] + length - 1].tobytes()
                        rows.append((x["anchor"], key, x["start"], x["windows"], x["known"], part))
                if rows:
                    kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["anchor", "text_key", "start", "windows", "known", "part"])

    return run


def _spans(keys: list, starts: np.ndarray, windows: np.ndarray, found: np.ndarray, length: int) -> pa.RecordBatch:
    """Runs of repeated windows, as spans of symbols of their texts."""
    owner = np.repeat(np.arange(len(windows)), windows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows) + starts[owner]
    hit = np.flatnonzero(found)
    new = np.ones(len(hit), bool)
    new[1:] = (hit[1:] != hit[:-1] + 1) | (owner[hit[1:]] != owner[hit[:-1]])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(hit) - 1)[: new.sum()]
    first, last = hit[new], hit[last]
    return pa.RecordBatch.from_arrays([pa.array([keys[i] for i in owner[first]], pa.binary()), pa.array(place[first]), pa.array(place[last] + length)], ["text_key", "start", "end"])


def _ordered(order: Order, kind: str, length: int) -> Callable:
    """Order the windows of whole anchor groups, a few megabytes at a time."""

    def solve(rows: pa.Table) -> pa.RecordBatch:
        parts = [np.frombuffer(x, kind) for x in rows["part"].to_pylist()]
        windows = rows["windows"].to_numpy()
        begin = np.cumsum([0] + [len(x) for x in parts[:-1]])
        at = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows) + np.repeat(begin, windows)
        found = order(np.concatenate(parts), at, np.repeat(rows["anchor"].to_numpy(), windows))
        found &= ~np.repeat(rows["known"].to_numpy(zero_copy_only=False), windows)
        return _spans(rows["text_key"].to_pylist(), rows["start"].to_numpy(), windows, found, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(x.nbytes for x in held) < 2 << 20:
                continue
            rows = pa.Table.from_batches(held)
            anchors = rows["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last group may go on in the next batch
            if cut:
                yield solve(rows.slice(0, cut))
            held = rows.slice(cut).to_batches()
        if held:
            yield solve(pa.Table.from_batches(held))

    return run


def _single_windows(symbols_of: Symbols, length: int) -> Callable:
    """The hash of every window of the wanted segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in arrays.pieces(batch, "text"):
                symbols, bounds = symbols_of(*arrays.flat(piece.column("text")))
                sums = arrays.prefix_hash(arrays.hashable(symbols))
                for low, key, wanted in zip(bounds, piece.column("text_key").to_pylist(), piece.column("wanted").to_pylist()):
                    for x in wanted:
                        start = np.arange(x["start"], x["start"] + x["windows"])
                        content = arrays.span_hash(sums, low + start, low + start + length)
                        yield pa.RecordBatch.from_arrays([pa.array(content.view(np.int64)), pa.array([key] * len(start), pa.binary()), pa.array(start)], ["content", "text_key", "start"])

    return run


def repeated_spans(documents: DataFrame, symbols_of: Symbols, kind: str, order: Order, length: int, gram: int, most: int = 20_000) -> DataFrame:
    """Every text with repeated windows: text_key and ``spans`` (start, end).

    ``documents`` has text. Spans count symbols and may overlap. ``kind`` is
    the numpy type of a symbol. Anchors are taken where the texts are read;
    only numbers and, later, the texts with contested segments are shuffled.
    """
    shared_dir(documents.sparkSession)
    texts = distinct_texts(documents)
    places = documents.select(text_key(F.col("text")).alias("text_key"), "text").mapInArrow(
        _segments(symbols_of, length, gram),
        "anchor long, content long, text_key binary, copies long, start long, windows long, periodic boolean",
    ).repartition("anchor")
    same = Window.partitionBy("anchor", "content", "windows")
    alike = Window.partitionBy("anchor")
    places = (
        places.withColumn("times", F.sum("copies").over(same))
        .withColumn("turn", F.row_number().over(same.orderBy("text_key", "start")))
        .withColumn("contents", F.sum(F.when(F.col("turn") == 1, 1).otherwise(0)).over(alike))
        .where("times > 1 or contents > 1 or periodic")
        .checkpoint()  # few are left, and three plans start from them
    )
    end = F.col("start") + F.col("windows") + (length - 1)
    whole = places.where("times > 1").select("text_key", "start", end.alias("end")).distinct()

    def wanted(condition: str) -> DataFrame:
        one = F.struct("anchor", "start", "windows", (F.col("times") > 1).alias("known"))
        return texts.join(places.where(f"turn = 1 and {condition}").groupBy("text_key").agg(F.collect_list(one).alias("wanted")), "text_key").select("text_key", "text", "wanted")

    compared = (
        wanted(f"contents <= {most} and (contents > 1 or periodic)")
        .mapInArrow(_parts(symbols_of, length), _PART)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_ordered(order, kind, length), "text_key binary, start long, end long")
    )
    content = Window.partitionBy("content")
    counted = (
        wanted(f"contents > {most}")
        .mapInArrow(_single_windows(symbols_of, length), "content long, text_key binary, start long")
        .withColumn("times", F.count("*").over(content))
        .where("times > 1")
        .select("text_key", "start", (F.col("start") + length).alias("end"))
    )
    return whole.unionByName(compared).unionByName(counted).groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Documents with the spans of their text in ``_spans``, null if it has none."""
    spans = spans.select(F.col("text_key").alias("_text_key"), F.col("spans").alias("_spans"))
    return documents.withColumn("_text_key", text_key(F.col("text"))).join(spans, "_text_key", "left").drop("_text_key")


def covered(spans: list[dict], size: int) -> np.ndarray:
    """Which of ``size`` symbols the spans cover."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, [x["start"] for x in spans], 1)
    np.add.at(steps, [x["end"] for x in spans], -1)
    return np.cumsum(steps)[:-1] > 0
