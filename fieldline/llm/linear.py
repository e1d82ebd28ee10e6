"""Linear classifiers over hashed word and character n-grams.

A text's features are the shares of its words, and of its runs of four bytes,
that fall into each of ``SLOTS`` hash slots. A model is then a table of weights
per slot, and the score of a text is the mean weight of its words plus that of
its runs: one pass over the bytes, whatever the text's length.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldline.llm import arrays

SLOTS = 1 << 12
RUN = 4


class Model(NamedTuple):
    """``weights`` has a row for each slot of words, then of runs; a column for each classifier."""

    weights: np.ndarray
    bias: np.ndarray


def _slots(data: np.ndarray, bounds: np.ndarray, found: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Slots of words and runs, and for runs where those of each text begin and end."""
    starts, ends, _ = found
    words = arrays.span_hash(arrays.prefix_hash(arrays.byte_symbols(data)), starts, ends) >> np.uint64(52)
    wide = data.astype(np.uint32)
    runs = wide[: max(0, len(wide) - RUN + 1)].copy()
    for i in range(1, RUN):
        runs |= wide[i : i + len(runs)] << np.uint32(8 * i)
    runs = (runs * np.uint32(2654435761)) >> np.uint32(20)
    begin = np.minimum(bounds[:-1], len(runs))
    return words.astype(np.int64), runs, begin, np.maximum(begin, bounds[1:] - RUN + 1)


def scores(model: Model, data: np.ndarray, bounds: np.ndarray, found: tuple) -> np.ndarray:
    """A row for each text and a column for each classifier. ``found``: from ``arrays.words``."""
    words, runs, begin, end = _slots(data, bounds, found)
    firsts = found[2]
    total = np.empty((len(bounds) - 1, len(model.bias)))
    for k, bias in enumerate(model.bias):
        by_word = arrays.sums_by_text(model.weights[:SLOTS, k][words], firsts) / np.maximum(1, np.diff(firsts))
        sums = np.concatenate(([0.0], np.cumsum(model.weights[SLOTS:, k][runs], dtype=np.float64)))
        total[:, k] = by_word + (sums[end] - sums[begin]) / np.maximum(1, end - begin) + bias
    return total


def features(sample: DataFrame, label: str) -> tuple[np.ndarray, list]:
    """Feature rows and labels of a sample with ``text`` and a label column.

    Both come to the driver: the caller must have bounded the sample. Most
    slots of a text are empty, so its row is compressed on the way.
    """

    def run(batches):
        for batch in batches:
            for piece in arrays.pieces(batch, "text"):
                data, bounds = arrays.flat(piece.column("text"))
                found = arrays.words(data, bounds)
                words, runs, begin, end = _slots(data, bounds, found)
                rows = []
                for i, (low, high) in enumerate(zip(found[2], found[2][1:])):
                    own = [np.bincount(x, minlength=SLOTS) / max(1, len(x)) for x in (words[low:high], runs[begin[i] : end[i]])]
                    rows.append(zlib.compress(np.concatenate(own).astype(np.float32), 1))
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), piece.column(label)], ["row", "label"])

    kind = sample.schema[label].dataType.simpleString()
    rows = sample.select("text", label).mapInArrow(run, f"row binary, label {kind}").toArrow()
    values = np.empty((len(rows), 2 * SLOTS), np.float32)
    for value, row in zip(values, rows["row"]):
        value[:] = np.frombuffer(zlib.decompress(row.as_py()), np.float32)
    return values, rows["label"].to_pylist()


def fit(rows: np.ndarray, truth: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> Model:
    """Logistic regressions, one for each column of ``truth`` (0 or 1), by Adam."""
    middle, spread = rows.mean(0), rows.std(0) + 1e-3
    rows = rows - middle
    rows /= spread
    w, b = np.zeros((rows.shape[1], truth.shape[1]), np.float32), np.zeros(truth.shape[1], np.float32)
    state = [np.zeros_like(x) for x in (w, w, b, b)]
    for step in range(1, steps + 1):
        off = (1 / (1 + np.exp(-np.clip(rows @ w + b, -80, 80))) - truth) / len(rows)
        for at, (value, slope) in enumerate(((w, rows.T @ off + penalty * w), (b, off.sum(0)))):
            mean, square = state[2 * at], state[2 * at + 1]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = w / spread[:, None]
    return Model(weights.astype(np.float32), (b - middle @ weights).astype(np.float64))


def predict(model: Model, rows: np.ndarray) -> np.ndarray:
    return rows @ model.weights + model.bias


def calibrate(model: Model, scored: np.ndarray, truth: np.ndarray) -> Model:
    """Scale a single classifier so that the logistic of its score is a probability.

    Platt's method: a logistic curve through the scores of rows that the
    classifier was not fitted on, by Newton steps.
    """
    scale = max(1e-6, float(np.std(scored)))
    x = np.column_stack((scored / scale, np.ones(len(scored))))
    # Each class gets one more made-up row of the other, which keeps the curve finite.
    aim = np.where(truth > 0, (truth.sum() + 1) / (truth.sum() + 2), 1 / ((1 - truth).sum() + 2))
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (p - aim) + 1e-3 * line
        line -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope).clip(-2, 2)
    return Model((model.weights * (line[0] / scale)).astype(np.float32), model.bias * line[0] / scale + line[1])
