"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fieldline.llm import arrays
from fieldline.llm.repeats import covered, repeated_spans, with_spans

SHALLOW = 16


def _bytes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, bounds


def deep_shallow(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes share ``length`` bytes with another of their group.

    Shallow: a multikey quicksort on eight bytes at a time, to 16 bytes.
    Deep: each group still tied becomes a blind trie. Its first suffix is the
    spine; every other one branches off where it first differs from the spine
    (the only place that is looked at), and those that share a branch form the
    next, smaller trie. A suffix that never leaves the spine is repeated.
    """
    step = (length + 7) // 8
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.ndarray((len(padded) - 7,), ">u8", padded.data, strides=(1,))
    found = np.zeros(len(starts), bool)
    live, group = np.arange(len(starts)), groups
    for depth in range(0, SHALLOW, 8):
        order, group = arrays.ties(group, words[starts[live] + depth].astype(np.uint64))
        live, group = live[order][group >= 0], group[group >= 0]
    offsets = np.minimum(np.arange(step) * 8, length - 8)
    while len(live):
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        spine = np.repeat(first, np.diff(np.append(first, len(live))))
        branch, key = np.empty(len(live), np.int64), np.empty(len(live), np.uint64)
        for low in range(0, len(live), 1 << 15):
            at = slice(low, low + (1 << 15))
            own = words[starts[live[at]][:, None] + offsets]
            differ = own != words[starts[live[spine[at]]][:, None] + offsets]
            branch[at] = np.where(differ.any(1), differ.argmax(1), step)
            key[at] = own[np.arange(len(own)), np.minimum(branch[at], step - 1)]
        on_spine = branch == step
        shared = np.add.reduceat(on_spine.astype(np.int64), first) > 1
        found[live[on_spine & np.repeat(shared, np.diff(np.append(first, len(live))))]] = True
        live, group, branch, key = live[~on_spine], group[~on_spine], branch[~on_spine], key[~on_spine]
        order, group = arrays.ties(group, branch.astype(np.uint64), key)
        live, group = live[order][group >= 0], group[group >= 0]
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in arrays.pieces(batch, "text"):
            rows = []
            data, bounds = arrays.flat(piece.column("text"))
            for low, high, spans in zip(bounds, bounds[1:], piece.column("_spans").to_pylist()):
                gone = covered(spans or [], high - low)
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((int(high - low), int(gone.sum()), runs, data[low:high][~gone].tobytes()))
            added = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            kept = [i for i, name in enumerate(piece.schema.names) if name != "_spans"]
            yield pa.RecordBatch.from_arrays([*(piece.column(i) for i in kept), *added], [*(piece.schema.names[i] for i in kept), "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(documents: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    Adds to each row: n_bytes, n_removed, n_spans (maximal removed runs) and
    ``kept``, the remaining bytes. Strings are judged on the texts as given,
    overlapping ones included, and never reach across texts. All copies of a
    repeated string go, also the first. A null text counts as empty, texts
    shorter than ``length`` lose nothing, repeated rows are copies of each
    other. Columns other than ``text`` pass through; those named like a result
    are replaced.
    """
    added = StructType().add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    documents = documents.drop(*added.names)
    spans = repeated_spans(documents, _bytes, "u1", partial(deep_shallow, length=length), length, gram=64)
    return with_spans(documents, spans).mapInArrow(_cut, StructType(documents.schema.fields + added.fields))
