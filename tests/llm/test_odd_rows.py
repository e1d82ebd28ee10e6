"""Corpus operators on empty tables, nulls everywhere, repeated rows and clashing column names.

All texts and names are made up for the test.
"""

import os

import pytest
from pyspark.sql import functions as F

from fieldline.llm import bpe, language, mixing, neighbours, quality, resharding, simhash
from fieldline.llm.byte_repeats import remove_repeated_bytes
from fieldline.llm.exact_copies import exact_copies
from fieldline.llm.periodic_runs import collapse_runs
from fieldline.llm.tool_calls import link_tool_calls
from fieldline.llm.word_repeats import remove_repeated_words

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
#: Names that operators use for results or on the way to them.
CLASHING = ["size", "target", "copies", "rate", "before", "offset", "kept", "quality", "n_words", "fingerprint", "component_id",
            "shard", "slot", "file", "rows", "turn", "text_key", "spans", "score", "words", "first", "label", "anchor"]
SCHEMA = "doc_id long, source string, lang string, text string, old_shard int, " + ", ".join(f"{c} string" for c in CLASHING)
PROSE = "the quick brown fox jumps over one lazy dog while nine small birds watch from an old wall near two green trees and a pond "


@pytest.fixture(scope="module")
def documents(spark):
    own = [f"own {c}" for c in CLASHING]
    rows = [
        (None, None, None, None, 0, *[None] * len(own)),
        (None, None, None, None, 0, *[None] * len(own)),
        (1, "a", "xa", None, 0, *own),
        (2, "a", None, "", 1, *own),
        (3, None, "xa", PROSE, 1, *own),
        (3, None, "xa", PROSE, 1, *own),
        (4, "b", "xb", "é" * 70_000, 2, *own),
        (5, "b", "xb", PROSE * 400, 2, *own),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(3, 1), (4, 0), (None, None)], "doc_id long, quality int")


OPERATORS = {
    "bytes": lambda d, _: remove_repeated_bytes(d),
    "words": lambda d, _: remove_repeated_words(d),
    "runs": lambda d, _: collapse_runs(d),
    "copies": lambda d, _: exact_copies(d),
    "quality": quality.judge,
    "language": lambda d, _: language.identify(d),
    "mix": lambda d, _: mixing.mix(d),
    "shards": lambda d, _: resharding.reshard(d, 4),
    "near duplicates": lambda d, _: simhash.near_duplicates(d),
}
if os.path.exists(TOKENIZER):
    OPERATORS["tokens"] = lambda d, _: bpe.round_trip(d, TOKENIZER)


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_a_result(documents, labels, name):
    found = OPERATORS[name](documents, labels)
    assert len(found.columns) == len(set(found.columns))
    ids = lambda rows: sorted(str(r.doc_id) for r in rows)
    assert ids(found.select("doc_id").collect()) == ids(documents.collect())
    assert len(found.collect()) == 8


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables(documents, labels, name):
    assert OPERATORS[name](documents.limit(0), labels.limit(0)).collect() == []


def test_kept_documents_keep_their_own_columns(documents):
    plain = {tuple(r) for r in documents.collect()}
    one_each = simhash.keep_one(documents).collect()
    mixed = mixing.mixed_documents(documents).collect()
    assert one_each and {tuple(r) for r in one_each} <= plain
    assert mixed and {tuple(r) for r in mixed} <= plain


def test_written_shards_hold_every_document(spark, documents, tmp_path):
    few = documents.where("doc_id = 5")
    for name, table in {"all": documents, "one": few, "none": documents.limit(0)}.items():
        assert resharding.rewrite(table, str(tmp_path / name), 4).count() == table.count()


def test_few_vectors(spark):
    """Fewer candidates than asked for are all returned; unusable vectors take no part."""
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (50, [0.0, 1.0]), (100, None), (150, [0.0, 0.0]), (None, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("node", F.lit("own"))
    found = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 50), (50, 1, 1), (50, 2, 0)]
    assert neighbours.nearest(vectors.where("vec_id = 0"), F.lit(True)).collect() == []
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).collect() == []


def test_no_tool_calls(spark):
    calls = spark.createDataFrame([], "conv_id long, turn int, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", None), (None, None, None)], "conv_id long, call_id string, output string")
    assert link_tool_calls(calls, results, {}).collect() == []
    one = spark.createDataFrame([(1, None, "a", None, None, None)], calls.schema)
    assert [r.status for r in link_tool_calls(one, results, {}).collect()] == ["unknown_tool"]


def test_arguments_that_cannot_be_written_again(spark):
    """Valid JSON that no canonical text stands for. The calls are made up for the test."""
    arguments = ['{"n":1e999}', '{"x":-1e999}', '{"s":"\\ud800"}', '{"\\udfff":1}', "[" * 100_000 + "]" * 100_000, '{"n":1e3}', '{"n":NaN}', '{"n":1.5}']
    calls = spark.createDataFrame([(1, i, f"{i}", "tool", a, None) for i, a in enumerate(arguments)], "conv_id long, turn int, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([], "conv_id long, call_id string, output string")
    schema = {"type": "object", "properties": {"n": {"type": "integer"}, "x": {"type": "number"}}}
    found = {r.turn: (r.status, r.faults) for r in link_tool_calls(calls, results, {"tool": schema}).collect()}
    assert found == {**{i: ("invalid", ["$: not JSON"]) for i in (0, 1, 2, 3, 4, 6)}, 5: ("unanswered", []), 7: ("invalid", ["$.n: type"])}
