"""Spelling variants: which rare words are slips of more frequent ones.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. To find all such pairs without comparing all words, every letter is
hashed to one of a few symbols. Words that are one edit apart are at most one
edit apart in symbols, too, and reduced words have few neighbours: all of them
are generated and joined with the reduced vocabulary. The pairs found are then
compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldline.llm import arrays
from fieldline.session import shared_dir

LETTERS = "A-Za-zÀ-ÿ"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))
_VALUES = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64)


def words_of(documents: DataFrame) -> DataFrame:
    """doc_id and word, one row per occurrence: runs of letters, with A to Z in lower case."""
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    return documents.select("doc_id", F.explode(F.split(lowered, f"[^{LETTERS}]+")).alias("word")).where("word <> ''")


def reduced_codes(words: list[str], symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's reduced form as a number, and those one edit away with the word each belongs to.

    Of a pair of reduced words one has the other as neighbour: the longer one
    by a deletion (an insertion in the shorter), the one with the lower symbol
    by a replacement.
    """
    sizes = np.array([len(word) for word in words])
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    symbol = (arrays.mix(points.astype(np.uint64)) % np.uint64(symbols)).astype(np.int64)
    ends = np.cumsum(sizes)
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(points)) - (ends - sizes)[word]
    weights = np.full(sizes.max(), _BASE, np.uint64)
    weights[0] = 1
    weights = np.multiply.accumulate(weights)[place]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[symbol] * weights)))
    own = sums[ends] - sums[ends - sizes]
    # Deleting either of two equal neighbours gives the same word.
    single = np.append(symbol[1:] != symbol[:-1], True)
    single[ends - 1] = True
    at = np.flatnonzero(single)
    codes = [sums[at] - sums[(ends - sizes)[word[at]]] + (sums[ends[word[at]]] - sums[at + 1]) * _INVERSE]
    owners = [word[at]]
    for other in range(1, symbols):
        at = np.flatnonzero(symbol < other)
        codes.append(own[word[at]] + (_VALUES[other] - _VALUES[symbol[at]]) * weights[at])
        owners.append(word[at])
    return own, np.concatenate(codes), np.concatenate(owners)


def _coded(symbols: int, edited: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in arrays.pieces(batch, "word", 1 << 16):
                own, codes, owners = reduced_codes(piece.column("word").to_pylist(), symbols)
                ids = piece.column("id")
                if edited:
                    ids = ids.take(pa.array(owners))
                yield pa.RecordBatch.from_arrays([pa.array((codes if edited else own).view(np.int64)), ids], ["code", "id"])

    return run


def near_words(vocabulary: DataFrame, symbols: int = 8) -> DataFrame:
    """All pairs of distinct words one edit apart, in both directions: word, near, and their n."""
    known = vocabulary.select("word", "n", F.xxhash64("word").alias("id"))
    own = known.select("word", "id").mapInArrow(_coded(symbols, False), "code long, id long")
    edits = known.select("word", "id").mapInArrow(_coded(symbols, True), "code long, id long")
    other = own.select("code", F.col("id").alias("other"))
    pairs = edits.join(other, "code").select("id", "other").unionByName(own.join(other, "code").where("id < other").select("id", "other"))
    right = known.select(F.col("id").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = pairs.join(known, "id").join(right, "other").where(F.levenshtein("word", "near", 1) == 1)
    ways = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.select(F.inline(ways))


def group_spellings(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Every word with the more frequent word that it is probably a slip of.

    ``words`` has a column word, a row per occurrence. Words of at least
    ``least_letters`` letters and ``least_count`` occurrences are looked at;
    nulls are none. Returns for each: word, form, root, n, n_near, form_n. Its
    ``form`` is the near word of largest n (of equal ones, the first in
    code-point order), if that is at least twice its own, else null. ``root``
    is where following the forms ends, the word itself if it has none. Without
    such words the result is empty.
    """
    shared_dir(words.sparkSession)
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = counted.where(F.col("n") >= least_count).checkpoint()
    best = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    likely = -F.col("best.rank") >= 2 * F.col("n")
    found = vocabulary.join(best, "word", "left").select(
        "word",
        F.when(likely, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(likely, -F.col("best.rank")).alias("form_n"),
    )
    found = found.checkpoint()
    # Each round doubles the way that is followed; n doubles with every form, so ways are short.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        onward = roots.join(onward, "root", "left").select("word", "root", "next").checkpoint()
        if onward.where("next is not null").isEmpty():
            break
        roots = onward.select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
