"""Product-page parsing: tags and title."""

from __future__ import annotations

from tunestack.functions.html import page_fields
from tunestack.sources.pages import fetch_pages, latest_pages, parse_pages


def test_single_tag_and_title():
    assert page_fields('<a class="tag">drone</a>')[0] == ["drone"]
    assert page_fields('<h2 class="trackTitle">Night Ferry</h2>')[1] == "Night Ferry"


def test_class_token_nested_text_and_entities():
    tags, _ = page_fields('<a class="x tag"><b>r</b>&amp;b</a><a class="tags">no</a>')
    assert tags == ["r&b"]


def test_empty_page():
    assert page_fields("<html></html>") == ([], None)
    assert page_fields(None) == ([], None)


def test_script_markup_and_decoy_title_are_skipped():
    html = ("<script>var t = '<a class=\"tag\">x</a><h2 class=\"trackTitle\">Fake</h2>';"
            " if (a < b && c > d) {}</script><h2 class=\"subTitle\">decoy</h2>"
            "<h2 class=\"trackTitle\" itemprop=\"name\">\n  Slow \n</h2>"
            "<a href=\"/t\" class=\"tag link\"> lo-fi </a><a class=\"tag\"></a>")
    tags, title = page_fields(html)
    assert tags == [" lo-fi ", ""]
    assert title == "\n  Slow \n"


def test_unclosed_anchor_ends_at_next_anchor_or_parent():
    tags, _ = page_fields('<div><a class="tag">one<a class="tag">two</div><p>after</p>')
    assert tags == ["one", "two"]


def test_latest_good_page_per_url_and_parse(spark):
    rows = [("u1", "2025-06-01 00:00:00", 200, '<a class="tag">old</a>'),
            ("u1", "2025-06-02 00:00:00", 200, '<a class="tag">new</a>'),
            ("u1", "2025-06-03 00:00:00", 503, None),
            ("u2", "2025-06-01 00:00:00", 404, "<h1>gone</h1>")]
    pages = spark.createDataFrame(rows, "url string, fetched_at string, status int, html string") \
        .selectExpr("url", "cast(fetched_at as timestamp) fetched_at", "status", "html")
    got = {r.url: (list(r.tags), r.title) for r in parse_pages(latest_pages(pages)).collect()}
    assert got == {"u1": (["new"], None)}


def test_pages_reach_python_in_small_batches_and_are_parsed_once(spark, capsys):
    pages = spark.range(300).selectExpr("concat('u', id) url", """concat('<a class="tag">', id, '</a>') html""")
    parsed = parse_pages(pages)
    assert {(r.url, *r.tags, r.title) for r in parsed.collect()} == {(f"u{i}", str(i), None) for i in range(300)}
    parsed.explain()
    plan = capsys.readouterr().out
    assert plan.count("BatchEvalPython") == 1  # Arrow would send 10,000 whole pages at once
    assert "Arrow" not in plan and "Pandas" not in plan


def test_fetch_with_injected_fetcher(spark):
    urls = spark.createDataFrame([("https://a.example/x",), ("https://b.example/y",)], "url string")

    def fake(url):  # made-up responses for the test, no network
        return (200, f"<h2 class='trackTitle'>{url[-1]}</h2>", None) if "a." in url \
            else (None, None, "URLError: offline")

    got = {r.url: (r.status, r.error) for r in fetch_pages(urls, fetch=fake).collect()}
    assert got == {"https://a.example/x": (200, None),
                   "https://b.example/y": (None, "URLError: offline")}
