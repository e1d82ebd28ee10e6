"""Quality rules: counts of a text's flaws and a classifier trained on labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldline.llm import arrays, linear

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
WINDOW = 8


def train(documents: DataFrame, labels: DataFrame, sample: int = 2000) -> linear.Model | None:
    """A classifier of good texts, from ``labels`` (doc_id, quality 0 or 1).

    It is fitted on ``sample`` labelled documents, half of them good as far as
    there are enough of each class, picked by a hash of their id. A fifth of
    each class only calibrates it, for the shares that the classes have among
    all labels. None if the labelled documents don't hold both classes.
    """
    order = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    counts = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return None
    most = {k: max(sample // 2, sample - counts[1 - k]) for k in counts}
    bad, good = (known.where(F.col("quality") == k).orderBy(order, "doc_id").limit(most[k]) for k in (0, 1))
    text = F.min(F.struct(F.xxhash64("text").alias("hash"), "text")).alias("t")  # one for each id
    rows = documents.select("doc_id", "text").join(F.broadcast(bad.unionByName(good)), "doc_id").groupBy("doc_id", "quality").agg(text)
    values, truth = linear.features(rows.orderBy(order, "doc_id").select("t.text", "quality"), "quality")
    truth = np.array(truth, np.float32)
    sizes = [int((truth == k).sum()) for k in (0, 1)]
    if not all(sizes):
        return None
    turn = np.where(truth == 1, np.cumsum(truth == 1), np.cumsum(truth == 0)) - 1
    held = turn % 5 == 0
    # A class of one row has to serve for both.
    fitted = ~held | (np.array(sizes)[truth.astype(int)] == 1)
    model = linear.fit(values[fitted], truth[fitted, None])
    model = linear.calibrate(model, linear.predict(model, values[held])[:, 0], truth[held])
    shift = np.log(counts[1] / counts[0]) - np.log(truth[held].sum() / (1 - truth[held]).sum())
    return model._replace(bias=model.bias + shift)


def _counts(data: np.ndarray, bounds: np.ndarray, found: tuple) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    starts, ends, firsts = found
    sums = arrays.prefix_hash(arrays.byte_symbols(data))
    letters = ~arrays.SPACE[data] & ((data & 0xC0) != 0x80)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(bounds[:-1], breaks + 1)
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)])
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    text = np.searchsorted(bounds, line_starts, "right") - 1
    lines = arrays.span_hash(sums, line_starts, line_ends) ^ arrays.mix(text.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(lines, return_index=True)
    per_text = lambda owners: np.bincount(owners, minlength=len(bounds) - 1)

    words = arrays.gram_hash(arrays.span_hash(sums, starts, ends), WINDOW)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
    whole = np.flatnonzero(owner[: len(words)] == owner[WINDOW - 1 :]) if len(words) else np.zeros(0, np.int64)
    twice = whole[arrays.repeated(words[whole] ^ arrays.mix(owner[whole].astype(np.uint64) + np.uint64(1)))]
    steps = np.zeros(len(starts) + 1, np.int64)
    steps[twice] += 1
    steps[twice + WINDOW] -= 1
    return [
        np.diff(firsts),
        arrays.sums_by_text(letters, bounds),
        arrays.sums_by_text(SYMBOL[data], bounds),
        per_text(text) - per_text(text[first]),
        arrays.sums_by_text(np.cumsum(steps)[:-1] > 0, firsts),
    ]


def judge(documents: DataFrame, labels: DataFrame, least: float = 0.5, sample: int = 2000) -> DataFrame:
    """Documents with their flaws counted and a verdict.

    Adds n_words, word_chars (code points in words), n_symbols (of
    ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in windows of eight that occur twice in the text),
    base_failed (under 20 words, or over 30 % of them repeated), quality (the
    calibrated probability of a good text) and kept (not base_failed, and
    quality of at least ``least``). A null or empty text has no words and
    fails; without labels of both classes quality is null and base_failed
    alone decides. Repeated rows are judged alike. Other columns pass
    through; those named like a result are replaced.
    """
    added = StructType()
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
        added = added.add(name, "long")
    added = added.add("base_failed", "boolean").add("quality", "double").add("kept", "boolean")
    model = train(documents, labels, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in arrays.pieces(batch, "text"):
                data, bounds = arrays.flat(piece.column("text"))
                found = arrays.words(data, bounds)
                counts = _counts(data, bounds, found)
                failed = (counts[0] < 20) | (100 * counts[4] > 30 * counts[0])
                if model:
                    quality = 1 / (1 + np.exp(-linear.scores(model, data, bounds, found)[:, 0]))
                    kept = ~failed & (quality >= least)
                else:
                    quality, kept = pa.nulls(len(failed), pa.float64()), ~failed
                new = [*counts, failed, quality, kept]
                yield pa.RecordBatch.from_arrays([*piece.columns, *(pa.array(x) for x in new)], [*piece.schema.names, *added.names])

    documents = documents.drop(*added.names)
    return documents.mapInArrow(run, StructType(documents.schema.fields + added.fields))
