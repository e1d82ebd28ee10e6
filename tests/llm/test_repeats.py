"""Repeated bytes and words against plain counting of every window."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldline.llm import repeats
from fieldline.llm.byte_repeats import remove_repeated_bytes
from fieldline.llm.word_repeats import _words, remove_repeated_words, suffix_trees


def gone(texts, length):
    """Brute force: the repeated positions of each sequence."""
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        hit = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                hit[i : i + length] = [True] * length
        out.append(hit)
    return out


def made_up_texts(seed):
    """Invented prose with shared passages, copies, edits and periodic runs."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(rng.randint(20, 160)) for _ in range(5)]
    texts = [None, "", "a", "x" * 2000, "x" * 450, "ab " * 300, "cab " * 130, prose(3000)]
    for _ in range(40):
        parts = [prose(rng.randint(0, 60)), rng.choice(passages), prose(rng.randint(0, 60)), rng.choice(passages)]
        texts.append(rng.choice([" ", "\n"]).join(parts))
    for _ in range(15):
        words = rng.choice(texts[8:]).split(" ")
        words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    return texts + texts[10:14]


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes(spark, seed):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = {r.doc_id: r for r in remove_repeated_bytes(docs).collect()}
    raw = [(t or "").encode() for t in texts]
    for i, (t, hit) in enumerate(zip(raw, gone(raw, 400), strict=True)):
        runs = sum(h and not (j and hit[j - 1]) for j, h in enumerate(hit))
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == (len(t), sum(hit), runs)
        assert bytes(rows[i].kept) == bytes(b for b, h in zip(t, hit) if not h)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_words(spark, seed):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in remove_repeated_words(docs).collect()}
    split = [tuple((t or "").split()) for t in texts]
    for i, (t, hit) in enumerate(zip(split, gone(split, 35), strict=True)):
        assert (rows[i].n_words, rows[i].n_removed) == (len(t), sum(hit))
        assert rows[i].kept == " ".join(w for w, h in zip(t, hit) if not h)


def test_crowded_anchors_are_counted_by_whole_window(spark):
    docs = spark.createDataFrame([(t,) for t in made_up_texts(3)], "text string")
    order = partial(suffix_trees, length=35)
    spans = lambda most: {
        bytes(r.text_key): np.flatnonzero(repeats.covered(r.spans, 5000)).tolist()
        for r in repeats.repeated_spans(docs, _words, "u8", order, 35, 8, most).collect()
    }
    assert spans(1) == spans(20_000)


def test_long_prefixes_split_large_groups():
    words = np.tile(np.arange(7, dtype=np.uint64), 60)
    starts = np.arange(len(words) - 35)
    groups = np.zeros(len(starts), np.int64)
    assert suffix_trees(words, starts, groups, 35, fits=4).tolist() == suffix_trees(words, starts, groups, 35).tolist()


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(none).count() == 0
    assert remove_repeated_words(none).where(F.length("kept") > 0).count() == 0
