"""Spelling variants against comparing all words. All words are made up for the test."""

import random
from collections import Counter

from fieldline.llm.spelling import group_spellings, words_of


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def plain_groups(counts):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def test_equals_comparing_all_words(spark):
    random.seed(3)
    words = Counter()
    for _ in range(60):
        base = "".join(random.choices("aeélnorst", k=random.randint(5, 9)))
        words[base] += random.choice([3, 10, 100])
        for _ in range(random.randint(0, 8)):
            at = random.randrange(len(base))
            base = random.choice([base[:at] + base[at + 1 :], base[:at] + random.choice("aeéx") + base[at + random.randint(0, 1) :]])
            words[base] += random.choice([1, 3, 6, 12, 50])
    rows = [(w,) for w, n in words.items() for _ in range(n)] + [(None,)]
    found = group_spellings(spark.createDataFrame(rows, "word string"))
    assert {tuple(r) for r in found.collect()} == plain_groups({w: n for w, n in words.items() if len(w) >= 5 and n >= 3})


def test_long_words_and_ways(spark):
    """A word longer than most texts, and slips of slips."""
    long = "na" * 40_000
    counts = {"letters": 80, "lettrs": 40, "lettr": 20, "lattr": 10, "lattrx": 5, long: 8, long + "x": 3}
    found = {r.word: r for r in group_spellings(spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")).collect()}
    assert [found[w].root for w in ("lattrx", "lattr", "lettrs", "letters")] == ["letters"] * 4
    assert found[long + "x"].form == long and found[long].form is None


def test_words_of_documents(spark):
    rows = [(1, "Älter ÄLTER, l'eau×3 Ωmega x1y"), (2, None), (None, "One"), (4, "")]
    found = words_of(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.word) for r in found] == [(1, w) for w in ["Älter", "Älter", "l", "eau×", "mega", "x", "y"]] + [(None, "one")]
    assert group_spellings(spark.createDataFrame([], "word string")).collect() == []
