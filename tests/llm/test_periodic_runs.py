"""Periodic runs against a plain search. All texts are made up for the test."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldline.llm.periodic_runs import PRIME, collapse_runs, find_runs, restore, transform


def plain_runs(words, least):
    """Every run, found by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - begin >= period:
                found.setdefault((begin, end + period), period)
            begin = end + 1
    return sorted(((a, b - a, p) for (a, b), p in found.items() if b - a >= least), key=lambda r: (r[0], r[2]))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.text("ab", max_size=40), st.text("abc", max_size=6), st.integers(0, 9)), min_size=1, max_size=4))
def test_equals_plain_search(parts):
    texts = [list(start + loop * times) for start, loop, times in parts]
    firsts = np.cumsum([0] + [len(t) for t in texts])
    words = np.array([ord(w) for t in texts for w in t], np.uint64)
    found = [(int(a), int(b - a), int(p)) for a, b, p in find_runs(words, firsts, 4)]
    assert found == [(a + int(f), n, p) for f, t in zip(firsts, texts) for a, n, p in plain_runs(t, 4)]


def test_self_similar_sequences():
    """Sequences on which sums modulo a power of two collide."""
    words = [bin(i).count("1") % 2 for i in range(5000)]
    found = find_runs(np.array(words, np.uint64), np.array([0, len(words)]), 4)
    assert [tuple(r) for r in found.tolist()] == [(a, a + n, p) for a, n, p in plain_runs(words, 4)]


def test_transform_is_exact():
    rows = np.random.default_rng(1).integers(0, PRIME, (3, 64), dtype=np.uint64)
    assert (restore(transform(rows)) == rows).all()


def test_documents(spark):
    loop = "to be or not " * 5
    rows = [(1, f"so {loop}end"), (2, None), (3, ""), (4, " \n"), (None, loop), (6, "word " * 100_000), (6, "word " * 100_000), (7, "a b a b")]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'own' AS runs", "'own' AS start")).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == 8 and by_id[1].start == "own"
    assert [tuple(r) for r in by_id[1].runs] == [(1, 20, 4)] and by_id[1].kept == "so to be or not end"
    assert by_id[None].kept == "to be or not" and by_id[6].kept == "word" and by_id[6].n_words == 100_000
    assert all(by_id[i].runs == [] and by_id[i].kept == "" for i in (2, 3, 4))
    assert by_id[7].kept == "a b a b"  # shorter than twelve words
