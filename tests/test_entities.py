"""Entity filtering with a gazetteer standing in for a named-entity model."""

from __future__ import annotations

from tunestack.operators.clean import entity_tag_filter, gazetteer_labels, tag_genres


def gaz(spark):
    rows = [("john doe", "PERSON"), ("kestrin bay", "GPE"), ("acme", "ORG"),
            ("norvale", "GPE"), ("norvale", "NORP"), ("john doe", "PERSON")]
    return spark.createDataFrame(rows, "phrase string, label string")


def test_drop_decisions(spark):
    tags = spark.createDataFrame([(t,) for t in [
        "John-Doe", "jazz", "Kestrin Bay Sounds", "ACME", "norvale", "bay kestrin", "", " ",
        "john  doe!"]], "tag string")
    got = {r.tag: r.dropped for r in entity_tag_filter(tags, gaz(spark)).collect()}
    assert got == {"John-Doe": True, "jazz": False, "Kestrin Bay Sounds": True, "ACME": False,
                   "norvale": True, "bay kestrin": False, "": False, " ": False,
                   "john  doe!": True}


def test_genres_after_filter(spark):
    pages = spark.createDataFrame([("u1", ["John-Doe", "jazz"]), ("u2", ["Norvale"]),
                                   ("u3", [])], "url string, tags array<string>")
    got = {r.url: list(r.genres) for r in tag_genres(pages, gaz(spark)).collect()}
    assert got == {"u1": ["Jazz"], "u2": ["Other"], "u3": ["Other"]}


def test_labels(spark):
    tags = spark.createDataFrame([("Norvale jazz",), ("rock",)], "tag string")
    got = {r.tag: list(r.labels) for r in gazetteer_labels(tags, gaz(spark)).collect()}
    assert got == {"Norvale jazz": ["GPE", "NORP"], "rock": []}
