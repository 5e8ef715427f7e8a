"""Text rules against plain-Python versions on generated strings."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tunestack.functions import text

LATIN1 = st.characters(min_codepoint=0, max_codepoint=255, exclude_categories=("Cs",))
ANY = st.characters(exclude_categories=("Cs",))
WORDS = st.lists(st.text(alphabet=st.one_of(LATIN1, ANY), max_size=12), min_size=1, max_size=40)
SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r.y for r in df.select(expr(F.col("x")).alias("y")).collect()]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(WORDS)
def test_non_latin1_matches_code_points(spark, values):
    assert run(spark, values, text.non_latin1) == [any(ord(c) > 255 for c in v) for v in values]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=LATIN1, max_size=12), min_size=1, max_size=40))
def test_title_case_matches_python_on_latin1(spark, values):
    assert run(spark, values, text.title_case) == [v.title() for v in values]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.one_of(LATIN1, st.sampled_from(SPACE)), max_size=12),
                min_size=1, max_size=40))
def test_strip_matches_python_strip(spark, values):
    assert run(spark, values, text.strip_space) == [v.strip() for v in values]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab ft.FEATURINGeaturing漢")), max_size=20),
                min_size=1, max_size=40))
def test_clean_artist_matches_rule(spark, values):
    def rule(name):
        if any(ord(c) > 255 for c in name) or name.lower() in text.VARIOUS_ARTISTS:
            return None
        if "ft." in name:
            return name.split(" ft.")[0]
        if "featuring" in name:
            return name.split(" featuring")[0]
        return name
    assert run(spark, values, text.clean_artist) == [rule(v) for v in values]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=10**13), min_size=1, max_size=50))
def test_dollar_display_is_shortest_round_trip(spark, cents):
    from tunestack.functions.money import format_dollars
    values = [c / 100 for c in cents]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(format_dollars("x").alias("y")).collect()]
    assert got == [f"{v:,}" for v in values]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=10**6),
                          st.integers(min_value=1, max_value=10**6)), min_size=1, max_size=50))
def test_percent_rounds_halves_away_from_zero_exactly(spark, pairs):
    from fractions import Fraction

    from tunestack.functions.money import percent_half_up
    pairs = [(min(p, t), t) for p, t in pairs]
    df = spark.createDataFrame(pairs, "p long, t long")
    got = [r.y for r in df.select(percent_half_up("p", "t").alias("y")).collect()]

    def exact(p, t):
        scaled = Fraction(10000 * p, t)
        return int(scaled + Fraction(1, 2)) / 100
    assert got == [exact(p, t) for p, t in pairs]
