"""Removal of long word sequences that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fieldline.llm import arrays
from fieldline.llm.repeats import covered, repeated_spans, with_spans


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, firsts = arrays.words(data, bounds)
    return arrays.span_hash(arrays.prefix_hash(arrays.byte_symbols(data)), starts, ends), firsts


def _deep_leaves(words: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Leaves below an internal node of depth ``length`` in their group's suffix tree.

    The tree is held as its sorted leaves and the depth at which each parts
    from the next: an internal node is a run of leaves that part no higher
    than the node's depth.
    """
    rows = np.empty((len(starts), length + 1), ">u8")
    rows[:, 0] = groups
    rows[:, 1:] = words[starts[:, None] + np.arange(length)]
    order = np.argsort(rows.view(f"S{8 * (length + 1)}").ravel(), kind="stable")
    rows = rows[order]
    deep = np.zeros(len(starts) + 1, bool)
    deep[1:-1] = (rows[1:] == rows[:-1]).all(1)
    found = np.zeros(len(starts), bool)
    found[order] = deep[1:] | deep[:-1]
    return found


def suffix_trees(words: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int, fits: int = 1 << 14) -> np.ndarray:
    """Which of the suffixes share ``length`` words with another of their group.

    Suffixes are dealt out by their first words, and by as many more as it
    takes until a prefix has at most ``fits`` suffixes; one alone under its
    prefix is dropped. Each prefix left gets a suffix tree of its own.
    """
    found = np.zeros(len(starts), bool)
    live, group = np.arange(len(starts)), groups
    for depth in range(length):
        order, group = arrays.ties(group, words[starts[live] + depth])
        live, group = live[order][group >= 0], group[group >= 0]
        if not len(live):
            return found
        if depth == 0:
            continue
        small = np.bincount(group)[group] <= fits
        ready, of = live[small], group[small]
        low = 0
        while low < len(ready):
            high = int(np.searchsorted(of, of[min(low + fits, len(of)) - 1], "right"))
            found[ready[low:high]] = _deep_leaves(words, starts[ready[low:high]], of[low:high], length)
            low = high
        live, group = live[~small], group[~small]
    found[live] = True
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in arrays.pieces(batch, "text", 4 << 20):
            rows = []
            texts = piece.column("text").cast(pa.binary()).to_pylist()
            for text, spans in zip(texts, piece.column("_spans").to_pylist()):
                words = (text or b"").split()
                gone = covered(spans or [], len(words))
                rows.append((len(words), int(gone.sum()), b" ".join(compress(words, ~gone) if spans else words).decode()))
            added = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
            kept = [i for i, name in enumerate(piece.schema.names) if name != "_spans"]
            yield pa.RecordBatch.from_arrays([*(piece.column(i) for i in kept), *added], [*(piece.schema.names[i] for i in kept), "n_words", "n_removed", "kept"])


def remove_repeated_words(documents: DataFrame, length: int = 35) -> DataFrame:
    """Remove every word covered by ``length`` consecutive words that also start elsewhere.

    Adds to each row: n_words, n_removed and ``kept``, the remaining words
    joined by one space. A word is a run of characters other than space and
    the controls 9 to 13, taken unchanged. Windows are judged on the texts as
    given, overlapping ones included, and never reach across texts; all copies
    of a repeated one go, also the first. A null text has no words, texts of
    fewer than ``length`` words lose nothing, repeated rows are copies of each
    other. Other columns pass through; those named like a result are replaced.
    """
    added = StructType().add("n_words", "long").add("n_removed", "long").add("kept", "string")
    documents = documents.drop(*added.names)
    spans = repeated_spans(documents, _words, "u8", partial(suffix_trees, length=length), length, gram=8)
    return with_spans(documents, spans).mapInArrow(_cut, StructType(documents.schema.fields + added.fields))
