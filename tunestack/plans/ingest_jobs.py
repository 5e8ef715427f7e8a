"""Extraction and cleaning jobs over a data folder's landed feed and pages.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; the jobs that
set rows aside (feed scan, clean sales) write the rejects to a reject table
(default: a fresh folder under the session's shared folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.functions import text
from tunestack.functions.money import to_cents
from tunestack.operators import clean as C
from tunestack.operators import extract as E
from tunestack.operators.load import fixed
from tunestack.session import fresh_folder, use_utc
from tunestack.sources.country_codes import read_country_codes
from tunestack.sources.feed import read_feed
from tunestack.sources.pages import fetch_pages, latest_pages, parse_pages, unseen_urls
from tunestack.sources.tables import read_pages, read_table, table_path

RECORD_COLUMNS = ["poll_id", "item_pos", "amount_paid_usd", "country", "artist", "at", "type",
                  "image", "url"]
CLEAN_COLUMNS = ["poll_id", "item_pos", "cents", "country", "artist", "at", "type", "image",
                 "url", "title", "genres"]


def feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "feed_events"))[0]


def page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """(url, tags, title) of the latest usable page per URL.

    The HTML parse is the one Python step of cleaning, and its output feeds
    several branches (titles, tags, entity matches), so it is materialised
    to the checkpoint folder: each page is parsed once per job.
    """
    return fixed(parse_pages(latest_pages(read_pages(spark, data_dir))))


def write_rejects(rejects: DataFrame, path: str | None) -> None:
    """Append rejects to a reject table; an empty set writes nothing."""
    if path is not None and not rejects.isEmpty():
        rejects.write.mode("append").parquet(path)


# -- extraction -------------------------------------------------------------------

def feed_scan_job(spark, data_dir, rejects_dir: str | None = None) -> DataFrame:
    events, rejects = read_feed(spark, table_path(data_dir, "feed_events"))
    write_rejects(rejects, rejects_dir or fresh_folder(spark, "feed_rejects"))
    return events


def sale_items_flatten_job(spark, data_dir) -> DataFrame:
    return E.sale_items_flatten(feed_events(spark, data_dir)).drop("sale_id", "sale_check")


def item_type_decode_job(spark, data_dir) -> DataFrame:
    items = E.item_type_decode(E.sale_items_flatten(feed_events(spark, data_dir)))
    return items.select("poll_id", "item_pos", "item_type", "type")


def url_normalize_job(spark, data_dir) -> DataFrame:
    items = E.url_normalize(E.sale_items_flatten(feed_events(spark, data_dir)))
    return items.select("poll_id", "item_pos", "url", "norm_url")


def sale_record_project_job(spark, data_dir) -> DataFrame:
    return E.sale_records(feed_events(spark, data_dir)).select(*RECORD_COLUMNS)


def page_tags_extract_job(spark, data_dir) -> DataFrame:
    return page_fields(spark, data_dir).select("url", "tags")


def page_title_extract_job(spark, data_dir) -> DataFrame:
    return page_fields(spark, data_dir).select("url", "title")


def page_enrich_job(spark, data_dir) -> DataFrame:
    records = E.sale_records(feed_events(spark, data_dir))
    return E.page_enrich(records, page_fields(spark, data_dir)).select(
        "poll_id", "item_pos", "url", "tags", "title")


def country_codes_scan_job(spark, data_dir) -> DataFrame:
    use_utc(spark)
    return read_country_codes(spark, data_dir)


def page_fetch_job(spark, data_dir, fetch=None, partitions: int = 8) -> DataFrame:
    """Fetch every distinct sale URL that has no stored good page.

    Without network access each fetch records its error; a caller may inject
    its own ``fetch(url) -> (status, html, error)``.
    """
    records = E.sale_records(feed_events(spark, data_dir))
    urls = unseen_urls(records, read_pages(spark, data_dir))
    kwargs = {} if fetch is None else {"fetch": fetch}
    return fetch_pages(urls, partitions=partitions, **kwargs)


# -- cleaning ---------------------------------------------------------------------

def gazetteer(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "entity_gazetteer").select("phrase", "label")


def all_item_artists(spark, data_dir) -> DataFrame:
    """artist_name of every item of every feed event."""
    items = feed_events(spark, data_dir).select(F.explode("items").alias("i"))
    return items.select(F.col("i.artist_name").alias("artist_name"))


def latin1_filter_job(spark, data_dir) -> DataFrame:
    names = all_item_artists(spark, data_dir)
    return C.latin1_values(names, page_fields(spark, data_dir))


def entity_tag_filter_job(spark, data_dir) -> DataFrame:
    tags = page_fields(spark, data_dir).select(F.explode("tags").alias("tag"))
    return C.entity_tag_filter(tags, gazetteer(spark, data_dir))


def tag_normalize_job(spark, data_dir) -> DataFrame:
    return C.tag_genres(page_fields(spark, data_dir).select("url", "tags"),
                        gazetteer(spark, data_dir))


def title_clean_job(spark, data_dir) -> DataFrame:
    return C.title_clean(page_fields(spark, data_dir).select("url", "title"))


def artist_clean_job(spark, data_dir) -> DataFrame:
    return C.artist_clean(all_item_artists(spark, data_dir))


def amount_to_cents_job(spark, data_dir, round: bool = False) -> DataFrame:
    records = E.sale_records(feed_events(spark, data_dir))
    return records.select("poll_id", "item_pos", "amount_paid_usd",
                          to_cents("amount_paid_usd", round).alias("cents"))


def country_alias_job(spark, data_dir) -> DataFrame:
    items = feed_events(spark, data_dir).select(F.explode("items").alias("i"))
    countries = items.select(F.col("i.country").alias("country")).where(
        F.col("country").isNotNull()).distinct()
    return countries.select("country", text.country_alias("country").alias("alias"))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed rows that don't fit the schema."""
    return read_feed(spark, table_path(data_dir, "feed_events"))[1]


def marked_sales(spark, data_dir, round_cents: bool = False) -> DataFrame:
    """Sale records with cleaned fields and a reject reason (null when clean)."""
    records = E.sale_records(feed_events(spark, data_dir))
    pages = C.page_info(page_fields(spark, data_dir), gazetteer(spark, data_dir))
    return C.mark_rejects(records, pages, round_cents)


def clean_sales_job(spark, data_dir, rejects_dir: str | None = None) -> DataFrame:
    marked = fixed(marked_sales(spark, data_dir))
    write_rejects(C.reject_rows(marked), rejects_dir or fresh_folder(spark, "sale_rejects"))
    return C.clean_rows(marked).select(*CLEAN_COLUMNS)


def tags_explode_job(spark, data_dir) -> DataFrame:
    exploded = C.tags_explode(C.clean_rows(marked_sales(spark, data_dir)))
    return exploded.select("poll_id", "item_pos", "cents", "country", "artist", "at", "type",
                           "url", "title", "genre")


def key_normalize_job(spark, data_dir, fold_apostrophes: bool = False) -> DataFrame:
    exploded = C.tags_explode(C.clean_rows(marked_sales(spark, data_dir)))
    return C.key_normalize(exploded, fold_apostrophes)


def tag_entity_recognition_job(spark, data_dir, labeller=None) -> DataFrame:
    """(tag, labels) for every distinct raw tag.

    ``labeller`` is an optional ``mapInPandas`` function for a pretrained
    model; without one the gazetteer labels every phrase found in the tag.
    """
    tags = (page_fields(spark, data_dir).select(F.explode("tags").alias("tag"))
            .where(F.col("tag").isNotNull()).distinct())
    if labeller is not None:
        return tags.mapInPandas(labeller, "tag string, labels array<string>")
    return C.gazetteer_labels(tags, gazetteer(spark, data_dir))
