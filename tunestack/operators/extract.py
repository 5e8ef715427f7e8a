"""Extraction: feed events to flat sale records, enriched from product pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack import schemas

ITEM_CODES = {"a": "album", "t": "track"}


def _fields_text(item) -> F.Column:
    """All fields of a feed item as JSON, so that a null in one is never taken for a value in another."""
    return F.to_json(F.struct(*[item[f].alias(f) for f in schemas.FEED_ITEM_FIELDS]))


def sale_identity(item) -> F.Column:
    """Deterministic 64-bit id of a feed item: a hash of all its fields.

    Equal items (overlapping polls, a row landed twice) get equal ids.
    """
    return F.xxhash64(_fields_text(item)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def sale_check(item) -> F.Column:
    """A second hash of all fields, which tells apart items whose ids are equal by chance."""
    return F.xxhash64(F.reverse(_fields_text(item)), F.lit("check"))


def sale_items_flatten(feed: DataFrame) -> DataFrame:
    """One row per item of every event whose type is exactly 'sale'.

    Besides the item fields it carries its two identity hashes, ``sale_id`` and ``sale_check``.
    """
    items = (feed.where(F.col("event_type") == "sale")
             .select("poll_id", "polled_at", F.posexplode("items").alias("item_pos", "item")))
    return items.select(
        "poll_id", "polled_at", F.col("item_pos").cast("int").alias("item_pos"),
        *[F.col("item")[f].alias(f) for f in schemas.FEED_ITEM_FIELDS],
        sale_identity(F.col("item")).alias("sale_id"), sale_check(F.col("item")).alias("sale_check"))


def item_type_decode(items: DataFrame) -> DataFrame:
    """Keep album ('a') and track ('t') items and name their type."""
    code = F.col("item_type")
    kept = items.where(code.isin(list(ITEM_CODES)))
    name = F.when(code == "a", F.lit(ITEM_CODES["a"])).otherwise(F.lit(ITEM_CODES["t"]))
    return kept.withColumn("type", name)


def normalize_url(c) -> F.Column:
    """'https:' before protocol-relative URLs ('//host/...'); others unchanged."""
    u = F.col(c) if isinstance(c, str) else c
    return F.when(u.startswith("//"), F.concat(F.lit("https:"), u)).otherwise(u)


def url_normalize(items: DataFrame) -> DataFrame:
    return items.withColumn("norm_url", normalize_url("url"))


def sale_record_project(decoded: DataFrame) -> DataFrame:
    """The flat sale record of each album or track item.

    ``at`` is ``utc_date`` floored to a whole second, as a UTC timestamp;
    ``url`` is the normalised URL.  The identity hashes and ``polled_at`` ride along.
    """
    return decoded.select(
        "poll_id", "item_pos", "amount_paid_usd", "country",
        F.col("artist_name").alias("artist"),
        F.timestamp_seconds(F.floor("utc_date")).alias("at"),
        "type", F.col("art_url").alias("image"),
        normalize_url("url").alias("url"),
        "sale_id", "sale_check", "polled_at")


def sale_records(feed: DataFrame) -> DataFrame:
    """Feed events to sale records: flatten, decode, normalise, project."""
    return sale_record_project(item_type_decode(sale_items_flatten(feed)))


def page_enrich(records: DataFrame, page_fields: DataFrame) -> DataFrame:
    """Attach each record's page tags and title (null when no usable page).

    ``page_fields`` has one row per URL, so the left join never multiplies
    records; a hot URL's partition is split by adaptive skew handling.
    """
    return records.join(page_fields.select("url", "tags", "title"), "url", "left")
