"""Language identification with error-correcting output codes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldline.llm import arrays, linear

UNKNOWN = "und"
#: Training documents of a language, if it has as many, however many languages there are.
LEAST = 10


def held_out() -> Column:
    """Whether a document is kept from training: a fifth, by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def codewords(languages: int, longest: int = 15) -> np.ndarray:
    """A row of bits for each language; each column splits the languages in two.

    Up to five languages get every split there is. More get the random code,
    of 50 drawn, whose closest two rows differ most.
    """
    if languages <= 5:
        splits = [x for x in product((0, 1), repeat=languages) if x[0] and not all(x)]
        return np.array(splits, np.float32).T.reshape(languages, -1)
    draw = np.random.default_rng(7)
    codes = [draw.integers(0, 2, (languages, max(longest, 4 * languages.bit_length()))) for _ in range(50)]
    apart = lambda code: (code @ (1 - code).T + (1 - code) @ code.T + 999 * np.eye(languages, dtype=np.float32)).min()
    return max((x.astype(np.float32) for x in codes), key=apart)


def train(documents: DataFrame, sample: int = 2000) -> tuple[linear.Model | None, list[str], np.ndarray]:
    """Classifiers of codeword bits, the languages and their codewords.

    Fitted on up to ``sample`` documents, as many of each language, that are
    not held out and picked by a hash of their id. Every language counts: with
    many, the sample grows to ``LEAST`` documents of each, which take 32 KB
    each in the driver.
    """
    known = documents.where(~held_out() & F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    languages = list(counts)
    if len(languages) < 2:
        return None, languages, np.zeros((len(languages), 0))
    order, each = F.xxhash64("doc_id"), max(LEAST, sample // len(languages))
    # Ids below this hash are about four times those needed, however many there are.
    below = documents.sparkSession.createDataFrame([(lang, (min(1.0, 4 * each / n) - 0.5) * 2.0**64) for lang, n in counts.items()], "lang string, below double")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id"))
    chosen = known.select("doc_id", "lang").join(F.broadcast(below), "lang").where(order <= F.col("below")).withColumn("turn", turn).where(F.col("turn") <= each).select("doc_id", "lang")
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id").orderBy(order, F.xxhash64("text")).limit(max(sample, each * len(languages)))
    values, truth = linear.features(rows.select("text", "lang"), "lang")
    codes = codewords(len(languages))
    place = {lang: i for i, lang in enumerate(languages)}
    keep = [i for i, lang in enumerate(truth) if lang in place]
    return linear.fit(values[keep], codes[[place[truth[i]] for i in keep]]), languages, codes


def _letters(texts: pa.Array, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    lower = data | 0x20
    some = arrays.sums_by_text((lower >= 97) & (lower <= 122), bounds) > 0
    for i in np.flatnonzero(~some):
        some[i] = any(map(str.isalpha, texts[int(i)].as_py() or ""))
    return some


def identify(documents: DataFrame, sample: int = 2000, margin: float = 0.2) -> DataFrame:
    """Documents with held_out, lang_pred, score and ambiguous.

    Each language has a codeword, and a classifier of word and character
    n-grams predicts each bit. The language whose codeword costs the least
    logistic loss under the bits' scores is chosen; ``score`` is its share of
    the likelihood of all. ``ambiguous`` marks texts whose second language
    comes within ``margin`` of that. A text that is null or has no letters is
    ``und`` with score 0; with a single known language that one is chosen, and
    with none every text is ``und``. Only ``text`` counts in a prediction.
    Repeated rows get the same answer. Other columns pass through; those named
    like a result are replaced.
    """
    added = StructType().add("held_out", "boolean").add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    model, languages, codes = train(documents, sample)

    def decode(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # A bit's loss is log(1 + exp(-score)) where the codeword has a one, and by the score more where it has none.
        cost = np.logaddexp(0, -bits).sum(1, keepdims=True) + bits @ (1 - codes).T
        share = np.exp(cost.min(1, keepdims=True) - cost)
        share /= share.sum(1, keepdims=True)
        ranked = np.sort(share, 1)
        return share.argmax(1), ranked[:, -1], ranked[:, -1] - ranked[:, -2] < margin

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in arrays.pieces(batch, "text"):
                data, bounds = arrays.flat(piece.column("text"))
                known = _letters(piece.column("text"), data, bounds) & bool(languages)
                best, score, close = np.zeros(len(known), int), np.ones(len(known)), np.zeros(len(known), bool)
                if model:
                    best, score, close = decode(linear.scores(model, data, bounds, arrays.words(data, bounds)))
                named = [languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]
                new = [pa.array(named, pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(close & known)]
                yield pa.RecordBatch.from_arrays([*piece.columns, *new], [*piece.schema.names, *added.names[1:]])

    documents = documents.drop(*added.names).withColumn("held_out", held_out())
    return documents.mapInArrow(run, StructType(documents.schema.fields + added.fields[1:]))
