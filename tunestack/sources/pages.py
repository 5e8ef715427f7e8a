"""Product pages: choose the usable copy per URL, parse it, fetch missing pages.

Parsing runs over one row per distinct URL (its latest good fetch), never per
sale, so a URL sold a million times is parsed once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestack.functions.html import page_fields

PAGE_FIELDS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("title", T.StringType()),
])

FETCHED = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("error", T.StringType()),
])


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per URL: its latest status-200 fetch with HTML (equal times: greatest HTML)."""
    good = pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    return (good.groupBy("url").agg(F.max(F.struct("fetched_at", "html")).alias("p"))
            .select("url", F.col("p.html").alias("html")))


def parse_pages(latest: DataFrame, tag_element: str = "a", tag_class: str = "tag",
                title_element: str = "h2", title_class: str = "trackTitle") -> DataFrame:
    """(url, tags, title) for every page row; selectors are parameters.

    A plain UDF gets a hundred rows at a time.  Arrow batches have 10,000, which for whole
    pages is too much memory, so Arrow is turned off here.
    """

    def parse(html: str | None):
        return page_fields(html, tag_element, tag_class, title_element, title_class)

    fields = F.udf(parse, T.StructType(PAGE_FIELDS[1:]), useArrow=False)
    return latest.select("url", fields("html").alias("page")).select("url", "page.tags", "page.title")


def unseen_urls(sale_urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct non-null sale URLs with no stored good page."""
    stored = pages.where((F.col("status") == 200) & F.col("html").isNotNull()).select("url")
    return (sale_urls.select("url").where(F.col("url").isNotNull()).distinct()
            .join(stored, "url", "left_anti"))


def http_fetch(url: str, timeout: float = 20.0) -> tuple[int | None, str | None, str | None]:
    """Fetch one URL with the standard library: (status, html, error)."""
    from urllib.error import HTTPError
    from urllib.request import urlopen
    try:
        with urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8"), None
    except HTTPError as e:
        return e.code, None, str(e)
    except Exception as e:  # network errors are recorded per URL, not raised
        return None, None, f"{type(e).__name__}: {e}"


def fetch_pages(urls: DataFrame, fetch: Callable[[str], tuple] = http_fetch,
                partitions: int | None = None) -> DataFrame:
    """Fetch every URL once, spread over tasks: (url, fetched_at, status, html, error).

    ``fetch`` is injected so that tests and offline runs can supply their own.
    """
    if partitions:
        urls = urls.repartition(partitions, "url")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for u in b["url"]:
                status, html, error = fetch(u)
                rows.append((u, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                             status, html, error))
            yield pd.DataFrame(rows, columns=FETCHED.fieldNames()).astype(
                {"status": "Int32"})

    return urls.select("url").mapInPandas(run, FETCHED)
