"""Whole texts as flat numpy arrays.

The operators that read every byte of a corpus work on Arrow batches: the
texts of a batch lie in one buffer, so words, hashes and sums of all of them
come from a few array operations instead of a loop per word. A *word* is a
run of bytes other than space and the ASCII controls 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}


def pieces(batch: pa.RecordBatch, column: str, most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``most`` bytes of text each.

    Arrays of eight bytes per text byte then stay small; only a single text
    beyond the size makes a larger slice.
    """
    sizes = np.concatenate(([0], np.cumsum(_lengths(batch.column(column)))))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + most, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def _lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins (and the last ends).

    A null text is empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of the first word of each text."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds), np.int64)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_hash(symbols: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which ``span_hash`` takes any span's hash."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _power(_BASE, len(symbols)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the symbols of each span, wherever the span lies."""
    inverse = _power(pow(_BASE, -1, 2**64), len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def byte_symbols(data: np.ndarray) -> np.ndarray:
    """A random odd 64-bit number for each byte."""
    return _BYTE[data]


def hashable(symbols: np.ndarray) -> np.ndarray:
    """Symbols as random 64-bit numbers: bytes by table, hashes of words as they are."""
    return byte_symbols(symbols) if symbols.dtype == np.uint8 else symbols


def gram_hash(symbols: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` symbols from each position on."""
    if len(symbols) < length:
        return np.zeros(0, np.uint64)
    total, done, block, width, base = None, 0, symbols, 1, _BASE
    while True:
        if length & width:
            at = block[done : done + len(symbols) - length + 1] * np.uint64(pow(_BASE, done, 2**64))
            total, done = at if total is None else total + at, done + width
        if done == length:
            return mix(total)
        block = block[:-width] + block[width:] * np.uint64(pow(base, width, 2**64))
        width *= 2


def sums_by_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The sum of the values of each text; ``firsts`` as ``words`` gives them."""
    total = np.concatenate((np.zeros((1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64), np.cumsum(values, 0, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[firsts[1:]] - total[firsts[:-1]]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order] = same[1:] | same[:-1]
    return found


def ties(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by the keys, and the number of each row's group of equals; -1 for rows alone."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    group = np.cumsum(new[:-1]) - 1
    return order, np.where(new[:-1] & new[1:], -1, group)
