"""Stretches of a text that repeat themselves with a fixed period.

A *run* is a stretch of consecutive words in which words ``period`` apart are
the same, at least twice the period long, and which no neighbouring word
extends. Boilerplate stuck in a loop and generated text that fell into a cycle
show up as runs.

The runs of a text are found scale by scale. At scale B the text is cut into
blocks of B words. A run with a period of 2B-1 to 4B-2 holds a whole block in
its first period, and the same words again one period later. So each block is
laid over the words that follow it, and the sum of squared differences is
computed for every distance at once, by convolution over the integers modulo a
prime. Where the sum is zero, the distance may be the period of a run: it is
extended to both sides as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fieldline.llm import arrays

PRIME = 15 * 2**27 + 1
GENERATOR = 31
_roots: dict[tuple[int, bool], np.ndarray] = {}


def _root_powers(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    if (half, inverse) not in _roots:
        root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
        root = pow(root, -1, PRIME) if inverse else root
        powers = np.ones(1, np.uint64)
        while len(powers) < half:
            powers = np.concatenate((powers, powers * np.uint64(pow(root, len(powers), PRIME)) % np.uint64(PRIME)))
        _roots[half, inverse] = powers
    return _roots[half, inverse]


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, its terms in bit-reversed order."""
    count, size = rows.shape
    p, half = np.uint64(PRIME), size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack(((low + high) % p, (low + p - high) * _root_powers(half, False) % p), 2)
        half //= 2
    return rows.reshape(count, size)


def restore(rows: np.ndarray) -> np.ndarray:
    """The rows that ``transform`` turns into these."""
    count, size = rows.shape
    p, half = np.uint64(PRIME), 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _root_powers(half, True) % p
        rows = np.stack(((low + high) % p, (low + p - high) % p), 2)
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)) % p


def _matches(codes: np.ndarray, starts: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and the distances, 2B-1 to 4B-2, at which their words may stand again."""
    p, least = np.uint64(PRIME), 2 * block - 1
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    padded = np.concatenate((codes, np.zeros(5 * block, np.uint64)))
    for low in range(0, len(starts), max(1, (1 << 18) // (4 * block))):
        at = starts[low : low + max(1, (1 << 18) // (4 * block))]
        own = padded[at[:, None] + np.arange(block)]
        after = padded[at[:, None] + least + np.arange(3 * block - 1)]
        turned = np.zeros((len(at), 4 * block), np.uint64)
        turned[:, -np.arange(block)] = own
        follow = np.zeros_like(turned)
        follow[:, : 3 * block - 1] = after
        products = restore(transform(turned) * transform(follow) % p)[:, : 2 * block]
        squares = np.zeros((len(at), 3 * block), np.uint64)
        np.cumsum(after * after % p, 1, out=squares[:, 1:])
        total = (own * own % p).sum(1)[:, None] + squares[:, block : 3 * block] - squares[:, : 2 * block]
        row, distance = np.nonzero(total % p == 2 * products % p)
        found.append((at[row], distance + least))
    return tuple(map(np.concatenate, zip(*found)))


def _agreement(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
    """How many words from ``a`` on (or before it) equal those from ``b`` on, up to ``most``."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        ends = (a, a + middle, b, b + middle) if way > 0 else (a - middle, a, b - middle, b)
        same = arrays.span_hash(sums, *ends[:2]) == arrays.span_hash(sums, *ends[2:])
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _checked(codes: np.ndarray, begin: int, end: int, period: int) -> list[tuple[int, int, int]]:
    """The stretches between ``begin`` and ``end`` whose words do agree."""
    same = np.concatenate(([False], codes[begin : end - period] == codes[begin + period : end], [False]))
    if same[1:-1].all():
        return [(begin, end, period)]
    edges = np.flatnonzero(same[1:] != same[:-1])
    return [(begin + x, begin + y + period, period) for x, y in edges.reshape(-1, 2).tolist() if y - x >= period]


def find_runs(words: np.ndarray, firsts: np.ndarray, least: int) -> np.ndarray:
    """Begin, end and smallest period of every run of at least ``least`` words.

    ``words`` holds a number for each word, and ``firsts`` where each text
    begins (and the last ends). Sorted by begin, then period.
    """
    none = np.zeros((0, 3), np.int64)
    sizes = np.diff(firsts)
    if not len(words):
        return none
    codes = np.unique(words, return_inverse=True)[1].astype(np.uint64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    begins, ends = firsts[text], firsts[text + 1]
    stride = 8 * len(words)  # wider than any distance looked at
    places = codes.astype(np.int64) * stride + np.arange(len(words))
    order = np.argsort(places)
    places = places[order]
    sums = arrays.prefix_hash(arrays.mix(words.astype(np.uint64)))
    runs, block = [], 1
    while 2 * (2 * block - 1) <= sizes.max():
        # A word that doesn't come again at these distances rules its block out.
        following = np.searchsorted(places, places + 2 * block - 1)
        again = np.zeros(len(words), bool)
        again[order] = places[np.minimum(following, len(places) - 1)] - places <= 4 * block - 2
        again[order] &= following < len(places)
        starts = np.arange(0, len(words) - block + 1, block)
        whole = again[: len(starts) * block].reshape(-1, block).all(1)
        starts = starts[whole & (starts + 3 * block - 1 <= ends[starts])]
        # Inside a run of a period up to B, a block comes again only at its multiples.
        reach = np.zeros(len(words), np.int64)
        short = [run for run in runs if run[2] <= block]
        np.maximum.at(reach, np.array([run[0] for run in short], np.int64), [run[1] for run in short])
        starts = starts[np.maximum.accumulate(reach)[starts] < np.minimum(starts + 5 * block - 2, ends[starts])]
        at, distance = _matches(codes, starts, block)
        fits = at + distance + block <= ends[at]
        at, distance = at[fits], distance[fits]
        # Of neighbouring blocks that match at one distance the first is enough.
        key = distance * stride + at
        head = ~np.isin(key - block, key, assume_unique=True)
        at, distance = at[head], distance[head]
        right = _agreement(sums, at, at + distance, ends[at] - at - distance, 1)
        left = _agreement(sums, at, at + distance, at - begins[at], -1)
        long = left + right >= distance
        found = np.unique(np.stack((at - left, at + distance + right, distance), 1)[long], axis=0)
        runs += [run for row in found.tolist() for run in _checked(codes, *row)]
        block *= 2
    if not runs:
        return none
    # A run also repeats with multiples of its period; the smallest comes first.
    runs = np.unique(np.array(runs), axis=0)
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[smallest & (runs[:, 1] - runs[:, 0] >= least)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapse(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in arrays.pieces(batch, "text"):
                data, bounds = arrays.flat(piece.column("text"))
                starts, ends, firsts = arrays.words(data, bounds)
                words = arrays.span_hash(arrays.prefix_hash(arrays.byte_symbols(data)), starts, ends)
                runs = find_runs(words, firsts, least)
                owner = np.searchsorted(firsts, runs[:, 0], "right") - 1
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
                np.add.at(steps, runs[:, 1], -1)
                stays = np.cumsum(steps)[:-1] == 0
                texts = [data[low:high].tobytes().split() for low, high in zip(bounds, bounds[1:])]
                kept = [b" ".join(compress(t, stays[low:high])).decode() for t, low, high in zip(texts, firsts, firsts[1:])]
                rows = pa.StructArray.from_arrays(
                    [pa.array(runs[:, 0] - firsts[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"]
                )
                offsets = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
                added = [pa.array(np.diff(firsts)), pa.ListArray.from_arrays(offsets, rows).cast(_RUNS), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays([*piece.columns, *added], [*piece.schema.names, "n_words", "runs", "kept"])

    return run


def collapse_runs(documents: DataFrame, least: int = 12) -> DataFrame:
    """Find every run of at least ``least`` words and keep only its first period.

    Adds to each row: n_words, ``runs`` (start, length, period, counted in
    words from 0; by start, then period) and ``kept``, the remaining words
    joined by one space. The period is the smallest with which the words
    repeat, and a run covers it at least twice. A word goes if any run contains
    it after that run's first period. A word is what stands between spaces and
    the controls 9 to 13, taken unchanged. A null or empty text has no words
    and no runs. Repeated rows get equal results, other columns pass through,
    and those named like a result are replaced.
    """
    added = StructType.fromDDL("n_words long, runs array<struct<start:long,length:long,period:long>>, kept string")
    documents = documents.drop(*added.names)
    return documents.mapInArrow(_collapse(least), StructType(documents.schema.fields + added.fields))
