"""Exact copies against comparing whole texts. All texts are made up for the test."""

import hashlib
import random

import pytest

from fieldline.llm.exact_copies import exact_copies

ROWS = [(None, "Only here"), (None, "only HERE"), (1, None), (2, ""), (3, "É"), (4, "é"), (5, "x" * 200_000), (6, "X" * 200_000), (7, "x" * 200_001), (8, "twice"), (8, "Twice")]


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.mark.parametrize("bits", [128, 14])
def test_equals_comparing_texts(spark, bits):
    """With 14 bits, chunks share identifiers at first and get others."""
    random.seed(1)
    parts = [f"the {w}s came and left " for w in ("dog", "Cow", "house", "mouse", "tree")]
    rows = ROWS + [(i, "".join(random.choices(parts, k=random.randint(1, 3)))) for i in range(10, 90)]
    found = exact_copies(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id AS own", "'x' AS kept", "1 AS id"), bits).collect()
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(lowered(text), []).append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i is not None and i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256)) for r in found)
    assert all(r.own == r.doc_id for r in found)


def test_no_documents(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
