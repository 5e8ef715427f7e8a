"""Cleaning rules on hand-made values, including the awkward ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tunestack.functions import text
from tunestack.functions.money import format_dollars, percent_half_up, to_cents


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(expr(F.col("x")).alias("y")).collect()[0].y


@pytest.mark.parametrize("value,flag", [("a", False), ("þ", False), ("漢字", True), ("a字", True),
                                        ("", False), ("é ", False), ("’", True),
                                        ("🎵", True)])
def test_non_latin1(spark, value, flag):
    assert one(spark, text.non_latin1, value) is flag


@pytest.mark.parametrize("value,expected", [
    ("title", "title"), ("\n    title    \n", "title"), ("Untitled", None), ("漢字", None),
    (" Untitled\n", "Untitled"), ("   ", ""), (" Song\x1c", "Song"), (None, None),
])
def test_clean_title(spark, value, expected):
    assert one(spark, text.clean_title, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("Artist1 ft. Artist2", "Artist1"), ("Bob featuring Bob2", "Bob"),
    ("Just artist", "Just artist"), ("Various Artists", None), ("Various", None),
    ("vaarious", None), ("漢字", None), ("A Ft. B", "A Ft. B"),
    ("Loft. featuring B", "Loft. featuring B"), ("A featuring B ft. C", "A featuring B"),
    ("Various ft. B", "Various"), ("A FEATURING B", "A FEATURING B"),
])
def test_clean_artist(spark, value, expected):
    assert one(spark, text.clean_artist, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("r&b", "R&B"), ("80s", "80S"), ("hip hop", "Hip Hop"), ("MÚSICA", "Música"),
    ("drum n bass", "Drum N Bass"), ("", ""), ("o'neil", "O'Neil"),
])
def test_title_case_matches_python_title(spark, value, expected):
    assert one(spark, text.title_case, value) == expected == value.title()


def genres_of(spark, tags):
    df = spark.createDataFrame([(tags,)], "tags array<string>")
    parts = df.select(F.explode("tags").alias("t")).select(text.normalize_tag("t").alias("p"))
    out = parts.agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("p")))).alias("g"))
    got = out.collect()[0].g or []
    return got if got else ["Other"]


@pytest.mark.parametrize("tags,expected", [
    (["Drum & Bass", "jazz"], ["DNB", "Jazz"]), (["Rnb", "rock"], ["R&B", "Rock"]),
    ([""], ["Other"]), (["rock", ""], ["Rock"]),
    (["hip-hop", "Hip Hop.", "drum-n-bass"], ["DNB", "Hip Hop"]),
    (["r&b", "80s"], ["80S", "R&B"]), (["hip-hop/dnb"], ["Dnb", "Hip-Hop"]),
    (["dub / ska", "pop/"], ["", " Ska", "Dub ", "Pop"]), (["."], [""]),
    (["漢字", "jazz"], ["Jazz"]),
])
def test_normalize_tags(spark, tags, expected):
    assert genres_of(spark, tags) == sorted(expected)


@pytest.mark.parametrize("dollars,cents,rounded", [
    (10.0, 1000, 1000), (19.99, 1998, 1999), (0.29, 28, 29), (0.0, 0, 0), (None, None, None),
])
def test_cents(spark, dollars, cents, rounded):
    assert one(spark, lambda c: to_cents(c), dollars, "double") == cents
    assert one(spark, lambda c: to_cents(c, True), dollars, "double") == rounded


@pytest.mark.parametrize("value,shown", [
    (12345.6, "12,345.6"), (100.0, "100.0"), (1546.75, "1,546.75"), (0.0, "0.0"),
    (1234567.89, "1,234,567.89"),
])
def test_dollar_display(spark, value, shown):
    assert one(spark, format_dollars, value, "double") == shown


@pytest.mark.parametrize("p,t,pct", [(1, 8, 12.5), (1, 3, 33.33), (2, 3, 66.67),
                                     (1, 16, 6.25), (1, 80000, 0.0), (1, 40000, 0.0),
                                     (3, 40000, 0.01), (7, 7, 100.0)])
def test_percent_halves_away_from_zero(spark, p, t, pct):
    df = spark.createDataFrame([(p, t)], "p long, t long")
    assert df.select(percent_half_up("p", "t").alias("x")).collect()[0].x == pct


def test_country_alias(spark):
    df = spark.createDataFrame([("United Kingdom",), ("United States",), (" United States",),
                                ("united kingdom",), ("Aldor",)], "c string")
    got = [r.a for r in df.select(text.country_alias("c").alias("a")).collect()]
    assert got == ["United Kingdom of Great Britain and Northern Ireland",
                   "United States of America", " United States", "united kingdom", "Aldor"]
