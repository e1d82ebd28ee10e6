"""Exact numbers and whole bodies. All bodies are made up for the test."""

import json
import random

from pyspark.sql import functions as F

from fieldline import schemas
from fieldline.operators import ingest
from fieldline.sources import feeds
from fieldline.sources.json_text import is_one_value, quoted_numbers


def _docs(spark, bodies, kind="feed"):
    rows = [(i, 1, 7, kind, None, 10, None, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_id long, run_id long, channel_id long, kind string, field_no int, results int, polled_at timestamp, http_status int, body string")


def test_numbers_keep_their_digits(spark):
    numbers = ["1.50", "123456789012.1234565", "-0", "1e3", "1E-7", "0.10", "-12.3400e+05"]
    bodies = [f'{{"feeds":[{{"entry_id": {i} ,"field1":{n}, "status":"1.50 \\" 2.50, 3: 4"}}]}}' for i, n in enumerate(numbers)]
    rows = sorted(feeds.feed_scan(_docs(spark, bodies)).collect())
    assert [r.field1 for r in rows] == numbers and [r.entry_id for r in rows] == [str(i) for i in range(len(numbers))]
    assert {r.status for r in rows} == {'1.50 " 2.50, 3: 4'}
    typed = {r.doc_id: r.field1 for r in ingest.parse_readings(feeds.feed_scan(_docs(spark, bodies))).collect()}
    assert str(typed[1]) == "123456789012.123457"


def test_only_whole_bodies_are_read(spark):
    good = '{"feeds":[{"entry_id":1}]}'
    bad = [good + ' {"a":1}', good + " <html>}", good + "]", good + ",[", good + "} , {", good[:-1], "{'feeds':[]}", '{"feeds":[{"entry_id":01}]}',
           '{"feeds":[{"entry_id":1.}]}', '{"feeds":[{"entry_id":-}]}', '{"feeds":[{"entry_id":1 2}]}', '{"feeds":[{1:2}]}', good + '],"x":[' + good]
    twice = '{"feeds":[],"feeds":[{"entry_id":5}]}'
    docs = _docs(spark, [good, f"\n {good}\t", twice, *bad])
    assert sorted(r.doc_id for r in feeds.feed_scan(docs).collect()) == [0, 1, 2]
    assert {r.doc_id: r.reason for r in feeds.feed_quarantine(docs).collect()} == {i: "invalid_json" for i in range(3, 3 + len(bad))}
    info = docs.withColumn("body", F.replace("body", F.lit('"feeds":[{"entry_id":1}]'), F.lit('"name":"n","last_entry_id":3')))
    assert sorted(r.doc_id for r in feeds.channel_info_scan(info).collect() if r.channel_name) == [0, 1]
    unusable = feeds.unusable_documents(docs, info.limit(0).select([f.name for f in schemas.CHANNEL_DOCS.fields]))
    assert {r.doc_id: r.reason for r in unusable.collect()} == {i: "invalid_json" for i in range(3, 3 + len(bad))}


def test_long_bodies(spark):
    """Thousands of strings, escapes and digits without a number between them."""
    text = '\\"\\u00e9' * 50_000
    body = json.dumps(["x"] * 100_000)[:-1] + f',"{text}",{"7" * 20_000}]'
    row = spark.createDataFrame([(body,)], "body string").select(quoted_numbers(F.col("body")).alias("q"), is_one_value(F.col("body")).alias("one")).first()
    assert row.one and json.loads(row.q)[-1] == "7" * 20_000


def test_equals_a_strict_parser(spark):
    random.seed(4)
    tokens = ['{', '}', '[', ']', ',', ':', '"a"', '"b 1"', '1', '-2.50', '01', 'null', 'true', ' ', '"', '{"a":1}', '[1,2]']
    bodies = ["".join(random.choices(tokens, k=random.randint(1, 6))) for _ in range(3000)]

    def strict(body):
        try:
            return json.loads(body, parse_int=str, parse_float=str), True
        except ValueError:
            return None, False

    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", quoted_numbers(F.col("body")).alias("q"), is_one_value(F.col("body")).alias("one")).collect()
    for r in rows:
        value, valid = strict(r.body)
        assert r.one == valid, r
        assert strict(r.q) == (value, valid), r
