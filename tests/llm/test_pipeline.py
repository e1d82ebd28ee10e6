"""The stages of the corpus pipeline, one by one and together. All texts are made up."""

import os
import random

import pytest

import corpus_pipeline

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int"


def _prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(n))


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a vocabulary in TOKENIZER_DIR")
def test_stages_and_whole_run(spark, tmp_path):
    from tokenizers import Tokenizer

    rng = random.Random(8)
    passage = " " + _prose(rng, 90) + " "
    texts = {i: _prose(rng, 60) for i in range(12)}
    # Other letters around it, so that the repeat ends where the passage does.
    texts |= {20 + i: f"{_prose(rng, 60)}{a}{passage}{b}{_prose(rng, 60)}" for i, (a, b) in enumerate(["kl", "mn"])}
    texts |= {30: texts[0], 31: "word " * 200, 32: None, 33: "", 34: "\n" * 500}
    rows = [(i, t, "en", "web" if i % 2 else None, len(t or ""), 7) for i, t in texts.items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    documents, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{folder}/{name}"
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
        kept[name] = documents.collect()
        if name != "tokens":
            assert set(documents.columns) == set(SCHEMA.replace(",", "").split()[::2])
    ids = lambda name: sorted(r.doc_id for r in kept[name])
    good = [*range(12), 20, 21]
    assert ids("quality rules") == [*good, 30]
    assert ids("near duplicates") == ids("repeated passages") == good
    cut = {r.doc_id: r for r in kept["repeated passages"]}
    for i in good:
        assert cut[i].text == texts[i].replace(passage, "") and cut[i].n_chars == len(cut[i].text)
    library = Tokenizer.from_file(TOKENIZER)
    for r in kept["tokens"]:
        assert library.decode(r.token_ids, skip_special_tokens=False) == cut[r.doc_id].text
    assert ids("tokens") == ids("source mix") and len(ids("tokens")) > len(good)
    found = corpus_pipeline.run(spark, folder).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, kept["tokens"]))


def test_documents_left_without_words_go(spark):
    rows = [(1, "\n\t " * 300, "en", "a", 900, 1), (2, None, "en", "a", 0, 1), (3, "a word", "en", "a", 6, 1)]
    left = corpus_pipeline.cut_repeats(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert [r.doc_id for r in left.collect()] == [3]


def test_short_passages_are_cut(spark):
    """A passage of little over 50 words is cut from every document that has it."""
    rng = random.Random(9)
    passage = " " + " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 6))) for _ in range(52)) + " "
    assert len(passage) < 400
    texts = {i: f"{_prose(rng, 60)}{a}{passage}{b}{_prose(rng, 60)}" for i, (a, b) in enumerate(["kl", "mn", "op"])} | {3: _prose(rng, 200)}
    rows = [(i, t, "en", "a", len(t), 1) for i, t in texts.items()]
    left = corpus_pipeline.cut_repeats(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {r.doc_id: r.text for r in left.collect()} == {i: t.replace(passage, "") for i, t in texts.items()}
