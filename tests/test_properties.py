"""Parsing, period bucketing and quality scoring against plain-Python rules,
on generated input."""

from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldline.functions import parsing
from test_ingest_bruteforce import DECIMAL

digits = st.text("0123456789", min_size=0, max_size=16)
literals = st.builds(
    lambda sign, a, point, b, exp, pad: f"{pad}{sign}{a}{point}{b}{exp}{pad}",
    st.sampled_from(["", "+", "-"]),
    digits,
    st.sampled_from(["", "."]),
    digits,
    st.one_of(st.just(""), st.builds(lambda e, s, n: f"{e}{s}{n}", st.sampled_from("eE"), st.sampled_from(["", "+", "-"]), st.integers(0, 30))),
    st.sampled_from(["", " ", "\t"]),
)
junk = st.text("0123456789.,eE+-_xXabnif ", max_size=12)


def expected(s: str, precision: int, scale: int):
    if not DECIMAL.match(s):
        return None
    try:
        v = Decimal(s.strip()).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return None if abs(v) >= Decimal(10) ** (precision - scale) else v


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(literals, junk), min_size=1, max_size=60))
def test_lenient_decimal_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for type_name, p, s in (("decimal(18,6)", 18, 6), ("decimal(10,8)", 10, 8), ("decimal(10,2)", 10, 2)):
        got = [r.v for r in df.select(parsing.lenient_decimal(F.col("s"), type_name).alias("v")).collect()]
        assert got == [expected(t, p, s) for t in texts], type_name


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(0, 5000), st.integers(0, 5000)), min_size=1, max_size=40))
def test_quality_score_matches_exact_fractions(spark, counts):
    from fractions import Fraction

    from fieldline.operators import analytics

    rows = [(m + o + extra, m, o) for m, o, extra in counts]
    df = spark.createDataFrame(rows, "t long, m long, o long")
    zero = F.lit(0).cast("bigint")
    got = [r.s for r in df.select(analytics._score(F.col("t"), F.col("m"), F.col("o"), zero).alias("s")).collect()]
    want = []
    for t, m, o in rows:
        if t == 0:
            want.append(Decimal("0.00"))
            continue
        score = max(Fraction(0), 100 - Fraction(30 * m, t) - Fraction(40 * o, t))
        hundredths = (score * 100 * 2 + 1) // 2
        want.append(Decimal(int(hundredths)) / 100)
    assert got == want
