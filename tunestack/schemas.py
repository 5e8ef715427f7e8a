"""Declared schemas at every boundary: feed, pages, side tables, warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

FEED_ITEM = T.StructType([
    T.StructField("amount_paid_usd", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("utc_date", T.DoubleType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("art_url", T.StringType()),
])

# Field names of a feed item, in order; together they are a sale's identity.
FEED_ITEM_FIELDS = [f.name for f in FEED_ITEM.fields]

FEED_EVENTS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("items", T.ArrayType(FEED_ITEM)),
])

PRODUCT_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

COUNTRY_CODES = T.StructType([
    T.StructField(name, T.StringType())
    for name in ["name", "alpha_2", "alpha_3", "country_code", "iso_3166_2", "region", "sub_region"]
])

SIMILAR_BODY = T.StructType([
    T.StructField("error", T.StringType()),
    T.StructField("similarartists", T.StructType([
        T.StructField("artist", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    ])),
])

# Warehouse tables (all keys 64-bit).  sale_event is stored partitioned by
# sale_date, which is derived from sale_time and not part of the logical row.
WAREHOUSE = {
    "country": T.StructType([
        T.StructField("country_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]),
    "genre": T.StructType([
        T.StructField("genre_id", T.LongType()),
        T.StructField("genre", T.StringType()),
    ]),
    "artist": T.StructType([
        T.StructField("artist_id", T.LongType()),
        T.StructField("artist_name", T.StringType()),
    ]),
    "item_type": T.StructType([
        T.StructField("item_type_id", T.LongType()),
        T.StructField("item_type", T.StringType()),
    ]),
    "item": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("item_type_id", T.LongType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("item_image", T.StringType()),
    ]),
    "item_genre": T.StructType([
        T.StructField("item_genre_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("genre_id", T.LongType()),
    ]),
    "sale_event": T.StructType([
        T.StructField("sale_id", T.LongType()),
        T.StructField("sale_time", T.TimestampType()),
        T.StructField("amount", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("country_id", T.LongType()),
    ]),
    "subscribers": T.StructType([
        T.StructField("subscriber_id", T.LongType()),
        T.StructField("subscriber_email", T.StringType()),
    ]),
}

# Two hashes of a feed item, stored beside its fact: equal only for one and the same sale.
SALE_IDENTITY = T.StructType([
    T.StructField("sale_hash", T.LongType()),
    T.StructField("sale_check", T.LongType()),
])

# Work tables of the store: ids that a repair or merge replaced, names that a merge did, and days that gained sales
# (``gain_id`` names the load) until their reports are rebuilt.
WAREHOUSE |= {
    "replaced_id": T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("removed_id", T.LongType()),
        T.StructField("kept_id", T.LongType()),
    ]),
    "replaced_name": T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("removed_name", T.StringType()),
        T.StructField("kept_name", T.StringType()),
    ]),
    "gained_day": T.StructType([
        T.StructField("gain_id", T.StringType()),
        T.StructField("report_date", T.DateType()),
    ]),
    "reported_gain": T.StructType([
        T.StructField("gain_id", T.StringType()),
        T.StructField("report_date", T.DateType()),
    ]),
}

# The six tables a load writes, parents first.
DATA_TABLES = ["genre", "artist", "country", "item", "item_genre", "sale_event"]

# Item types are seeded, never loaded: 1 = album, 2 = track.
ITEM_TYPES = [(1, "album"), (2, "track")]

REPORT_ROWS = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("section_no", T.IntegerType()),
    T.StructField("section", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("display", T.StringType()),
    T.StructField("detail", T.StringType()),
])
