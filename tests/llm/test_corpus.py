"""Corpus operators against plain versions of their rules, on small made-up rows."""

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from fieldline.llm import bpe, language, mixing, neighbours, quality, resharding, simhash
from fieldline.llm.components import components
from fieldline.llm.tool_calls import link_tool_calls

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def prose(rng, n, letters="etaoinsr"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(n))


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a vocabulary in TOKENIZER_DIR")
def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    passage = prose(rng, 300, "abcdé'.")
    texts = [None, "", " ", "a", "x" * 5000, " \n " * 900, "it's  3.5,  ok　!\x1c a", "<|endoftext|> a<|endoftext|>", "日本語 テキスト " * 200]
    texts += [prose(rng, rng.randint(0, 50), "ab ü.,'\n") + passage + prose(rng, 40) for _ in range(20)] + [passage] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(TOKENIZER)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r.token_ids for r in bpe.encode(docs, TOKENIZER).orderBy("doc_id").collect()] == want
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for r, ids in zip(bpe.round_trip(docs, TOKENIZER).orderBy("doc_id").collect(), want, strict=True):
        assert (r.n_tokens, r.ids_sha256) == (len(ids), digest(",".join(map(str, ids))))
        assert r.decoded_sha256 == digest(library.decode(ids, skip_special_tokens=False))


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a vocabulary in TOKENIZER_DIR")
def test_frequent_words_are_encoded_once(monkeypatch):
    """Also when a task meets more words than it remembers, and next to white space of any width."""
    monkeypatch.setattr(bpe, "_UNITS", 400)
    encoder, met = bpe.Encoder(TOKENIZER), Counter()
    library = encoder.tokenizer

    class Counting:
        def __getattr__(self, name):
            return lambda batch, **options: (name.startswith("encode") and met.update(batch), getattr(library, name)(batch, **options))[1]

    encoder.tokenizer = Counting()
    rng = random.Random(6)
    spaces = [" ", " ", " ", "  ", "\n", "\x85", "\xa0 ", "\u2003 ", "\u3000\t", "\u200b "]
    for _ in range(12):
        text = " the" + "".join(rng.choice(spaces) + (rng.choice(["été", "of", "“so”"]) if rng.random() < 0.5 else prose(rng, 2)) for _ in range(300)) + " the end"
        [(ids, decoded)] = encoder.encode(bpe.chunks(pa.array([text])))
        assert ids == ",".join(map(str, library.encode(text, add_special_tokens=False).ids))
        assert decoded == text
    assert len(met) > 3 * 400
    assert [met[u] for u in (" the", " of", " été", " “so”", " end")] == [1] * 5


def test_simhash_groups(spark):
    rng = random.Random(5)
    base = [prose(rng, 60) for _ in range(12)]
    texts = [None, "", "One", "one", *base, *base[:3], *(b + " end" for b in base), *(b.upper() for b in base[:2])]
    docs = spark.createDataFrame(list(enumerate(texts, 7)), "doc_id long, text string")
    marks = []
    for text in texts:
        w = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        marks.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    root = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if (marks[i] ^ marks[j]).bit_count() <= 4:
                root[i] = root[j] = min(root[i], root[j])
    rows = simhash.near_duplicates(docs).orderBy("doc_id").collect()
    assert [(r.fingerprint % 2**64, r.component_id) for r in rows] == [(m, r + 7) for m, r in zip(marks, root)]
    assert {r.doc_id for r in simhash.keep_one(docs.unionAll(docs)).collect()} == {r + 7 for r in root}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_cells_keep_all_links():
    rng = np.random.default_rng(6)
    marks = np.unique(np.uint64(12345) ^ (np.uint64(1) << rng.integers(0, 64, (300, 3)).astype(np.uint64)).sum(1, dtype=np.uint64))
    import pyarrow as pa

    batch = pa.RecordBatch.from_arrays([pa.array(np.zeros(len(marks), np.int64)), pa.array(marks.view(np.int64))], ["cell", "fingerprint"])
    (found,) = simhash._join_cells(4)([batch])
    links = [(a % 2**64, b % 2**64) for a, b in zip(*(c.to_pylist() for c in found.columns))]
    roots = lambda pairs: _roots(marks.tolist(), pairs)
    close = [(a, b) for a, b in itertools.combinations(marks.tolist(), 2) if (a ^ b).bit_count() <= 4]
    assert roots(links) == roots(close) and len(links) < len(marks)


def _roots(nodes, pairs):
    root = {n: n for n in nodes}
    find = lambda n: n if root[n] == n else find(root[n])
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(n) for n in nodes]


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (200, 201), (201, 200)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90, 200: 200, 201: 200}


def test_mix_meets_its_targets(spark):
    rng = random.Random(8)
    sizes = {"a": 300, "b": 50, "": 200, None: 40, "é": 1}
    rows = [(i, prose(rng, rng.randint(0, 30)), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame([*rows, (None, None, "a"), (1, "x", "a"), (1, "x", "a")], "doc_id long, text string, source string")
    mixed = mixing.mix(docs).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))
    size = {s: sum(r["size"] for r in mixed if r.source == s) for s in sizes}
    weight, target, open_ = dict(zip(["", "a", "b", "é", None], [5, 2, 1, 5, 2])), {}, set(sizes)
    while open_:  # fill by weight, cap at twice the size, share the excess again
        level = (1.5 * sum(size.values()) - sum(target.values())) / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 2 * size[s]}
        target |= {s: 2.0 * size[s] for s in over} if over else {s: level * weight[s] for s in open_}
        open_ = open_ - over if over else set()
    for r in mixed:
        assert r.source_size == size[r.source] and r.target == pytest.approx(target[r.source]) and 0 <= r.copies <= 2
    for s in sizes:
        assert abs(sum(r.copies * r["size"] for r in mixed if r.source == s) - target[s]) <= 40
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in mixed)


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(9)
    good = [(i, prose(rng, 80), 1) for i in range(150)]
    bad = [(i, " | ".join(prose(rng, 60, "zqx").split()), 0) for i in range(150, 240)]
    odd = [(900, None), (901, ""), (902, "a b\n\n a b\na b\r\na b"), (903, "é " * 50), (904, "one two three four five six seven eight " * 2 + prose(rng, 90))]
    docs = spark.createDataFrame([r[:2] for r in good + bad] + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, q, 0) for i, _, q in good[:120] + bad[:60]] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in quality.judge(docs, labels).collect()}
    for doc_id, text in [r[:2] for r in good + bad] + odd:
        text = text or ""
        words = text.encode().split()
        lines = [x for x in text.split("\n") if x.encode().split()]
        seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        hit = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        want = (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit))
        r = rows[doc_id]
        assert tuple(r[1 + docs.columns.index("text") : 7]) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
    assert np.mean([rows[i].kept == bool(q) for i, _, q in good[120:] + bad[60:]]) > 0.95
    assert quality.judge(docs, labels.limit(0)).where("kept = base_failed").count() == 0


def test_rare_bad_labels_still_train_the_classifier(spark):
    rng = random.Random(13)
    rows = [(i, prose(rng, 30, "zqx" if i % 500 == 7 else "etaoinsr"), int(i % 500 != 7)) for i in range(3000)]
    new = [(i, prose(rng, 30, "zqx" if i % 2 else "etaoinsr"), i % 2) for i in range(5000, 5040)]
    docs = spark.createDataFrame([r[:2] for r in rows + new], "doc_id long, text string")
    for few in (6, 1):
        bad = [r for r in rows if not r[2]][:few]
        labels = spark.createDataFrame([(i, q) for i, _, q in [r for r in rows if r[2]] + bad], "doc_id long, quality int")
        found = {r.doc_id: r.quality for r in quality.judge(docs, labels).where("doc_id >= 5000").collect()}
        assert None not in found.values()
        assert max(found[i] for i, _, odd in new if odd) < min(found[i] for i, _, odd in new if not odd)
    assert np.mean([found[i] for i, _, odd in new if not odd]) > 0.95


def test_languages(spark):
    rng = random.Random(10)
    letters = {"xa": "abcdefg", "xb": "efghijk", "xc": "klmnopé"}
    rows = [(i, prose(rng, 40, letters[k]), k) for i, k in enumerate(list(letters) * 100)]
    docs = spark.createDataFrame([*rows, (1000, None, "xa"), (1001, "12 !", None), (None, "abc abd", None)], "doc_id long, text string, lang string")
    found = language.identify(docs).collect()
    assert np.mean([r.lang == r.lang_pred for r in found if r.held_out and r.lang and r.text]) > 0.95
    assert all((r.lang_pred == "und") == (r.doc_id in (1000, 1001)) and 0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in language.identify(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_every_language_is_learned(spark):
    rng = random.Random(14)
    words = {f"l{k:03}": prose(rng, 12, "abcdefghijklmnopqrstuvwxyz").split() for k in range(220)}
    names = [k for k in words for _ in range(12 if k >= "l200" else 14)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words[k], k=30)), k) for i, k in enumerate(names)], "doc_id long, text string, lang string")
    rare = language.identify(docs).where("held_out and lang >= 'l200'").collect()
    assert np.mean([r.lang == r.lang_pred for r in rare]) > 0.8


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(11)
    rows = [(i, "ü" * rng.randint(0, 200), i % 5) for i in range(3000)] + [(1, None, 0)] * 3
    placed = resharding.reshard(spark.createDataFrame(rows, "doc_id long, text string, old_shard int"), 8).collect()
    totals = [sum(r["size"] for r in placed if r.shard == k) for k in range(8)]
    assert len(placed) == len(rows) and max(totals) - min(totals) < 0.01 * max(totals)
    for k in range(8):
        assert sorted(r.slot for r in placed if r.shard == k) == list(range(sum(r.shard == k for r in placed)))
    stay = sum(r["size"] for r in placed if r.shard == r.old_shard)
    assert stay > 0.95 * 5 * sum(totals) / 8  # five old shards keep what fits


def test_cheapest_transfers():
    flow = resharding.transfers([10, 2, 0], [4, 4, 4], np.array([[0, 1, 5], [9, 0, 1], [1, 1, 0.0]]))
    assert flow.tolist() == [[4, 4, 2], [0, 0, 2], [0, 0, 0]]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(12)
    x = rng.standard_normal((1500, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000 + i, x[100].tolist()) for i in range(9)]
    bad = [(3000, None), (3050, [0.0] * 16), (3100, [None] * 16), (3150, [float("nan")] * 16), (None, x[0].tolist())]
    found = neighbours.nearest(spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    ids, unit = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for q in np.flatnonzero(ids % 50 == 0):
        score = np.round(unit @ unit[q], 9)
        score[q] = -2
        best = ids[np.lexsort((ids, -score))[:5]].tolist()
        own = sorted((r["rank"], r.vec_id) for r in found if r.query_id == ids[q])
        assert [k for k, _ in own] == [1, 2, 3, 4, 5]
        hits += len({i for _, i in own} & set(best))
        if ids[q] == 100:
            assert [i for _, i in own] == [2000, 2001, 2002, 2003, 2004]
    assert hits >= 0.9 * len(found)


def test_nearest_of_almost_equal_vectors(spark):
    rng = np.random.default_rng(15)
    x = (rng.standard_normal(32) + 0.003 * rng.standard_normal((1200, 32))).astype(np.float32)
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(docs, F.col("vec_id") % 50 == 0).collect()
    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    best = {q: set(np.argsort(-(unit @ unit[q]))[:6].tolist()) - {q} for q in range(0, 1200, 50)}
    assert len(found) == 5 * len(best) and np.mean([r.vec_id in best[r.query_id] for r in found]) > 0.95


def test_each_shard_answers_with_its_nearest_alone(spark):
    """What a search hands on depends on the number of shards, not on how many vectors it reached."""
    x = np.random.default_rng(16).standard_normal((4000, 24)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    codes = spark.createDataFrame([(i, v.tobytes()) for i, v in enumerate(x)], "node long, code binary")
    for rows, shards in ((1000, 2), (4000, 8)):
        some = codes.where(F.col("node") < rows)
        found = neighbours.search_shards(some, some.where("node % 50 = 0"), rows, 5).collect()
        assert len(found) == rows // 50 and {len(r.beam) for r in found} == {6 * shards}
        best = {q: set(np.argsort(-(x[:rows] @ x[q]))[:6].tolist()) for q in range(0, rows, 50)}
        assert np.mean([len({b.node for b in r.beam} & best[r["query"]]) / 6 for r in found]) > 0.95


def test_tool_calls(spark):
    """The conversation is made up for the test."""
    schemas = {"add": {"type": "object", "required": ["n"], "properties": {"n": {"type": "integer"}}, "additionalProperties": False}}
    calls = [
        (1, 1, "a", "add", '{"n": 1}', []), (1, 0, "b", "add", '{"n": 2.0}', ["a"]), (1, 2, "c", "add", '{"n": "x", "m": 1}', ["b"]),
        (1, 3, "d", "add", "{", None), (1, 4, "e", "gone", "{}", []), (1, 5, "f", "add", '{"n": 3}', ["g"]), (1, 5, "g", "add", '{"n": 3}', ["f"]),
        (2, 0, "a", "add", '{"n": 1}', []), (2, 0, "a", "add", '{"n": 1}', []), (None, 0, "a", "add", "{}", []),
    ]
    results = spark.createDataFrame([(1, k, "é") for k in "abcdefgz"], "conv_id long, call_id string, output string")
    calls = spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string, needs array<string>")
    rows = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, schemas).collect()}
    status = {k: (r.level, r.status) for k, r in rows.items()}
    assert status == {
        (1, "a"): (0, "ok"), (1, "b"): (1, "ok"), (1, "c"): (2, "invalid"), (1, "d"): (0, "invalid"), (1, "e"): (0, "unknown_tool"),
        (1, "f"): (None, "circular"), (1, "g"): (None, "circular"), (2, "a"): (0, "unanswered"),
    }
    assert rows[1, "c"].faults == ["$.m: unknown", "$.n: type"]
    assert rows[1, "a"].message == '{"call":{"arguments":{"n":1},"id":"a","name":"add"},"result":"é"}'
