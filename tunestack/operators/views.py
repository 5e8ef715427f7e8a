"""Analytical views joining the facts of a date range to the dimensions.

Inputs are facts already cut by a time filter.  What a view says about an item
(name, artist, genres) is put together first, one row per item, so the facts meet the
growing tables in a single join on ``item_id``.  Name filters are applied before that.

Adaptive execution splits a hot item's partition in that join, but only if both sides are
shuffled for it.  So the items' side ends with a step that deals it by another column.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.operators.report import distinct_links

DETAIL_COLUMNS = ["sale_id", "sale_time", "amount", "item_id", "country_id", "country",
                  "item_name", "item_type", "item_image", "artist", "genre"]
#: Sales that one task joins to their items when the number of sales is known.
SALES_PER_JOIN = 1_000_000


def _items(tables, item_names: Iterable[str] | None = None) -> DataFrame:
    item = tables.table("item")
    if item_names is not None:
        item = item.where(F.col("item_name").isin(list(item_names)))
    return item.select("item_id", "item_name", F.col("item_type_id").alias("item_type"),
                       "item_image", "artist_id")


def _artists(tables, artist: str | None = None) -> DataFrame:
    a = tables.table("artist").select("artist_id", F.col("artist_name").alias("artist"))
    if artist is not None:
        a = a.where(F.col("artist") == F.lower(F.lit(artist)))
    return a


def _genres(tables) -> DataFrame:
    return tables.table("genre")


def _countries(tables) -> DataFrame:
    return tables.table("country")


def named_items(tables, item_names: Iterable[str] | None = None, artist: str | None = None,
                with_genres: bool = False) -> DataFrame:
    """Items that have a genre, with their artist and if asked their ``genres``; one row each."""
    linked = item_genre_names(tables) if with_genres else tables.table("item_genre").select("item_id").distinct()
    return _items(tables, item_names).join(linked, "item_id").join(_artists(tables, artist), "artist_id").drop("artist_id")


def item_genre_names(tables) -> DataFrame:
    """``item_id, genres``: the genre names of each item that has any, a repeated link counted once."""
    return (distinct_links(tables.table("item_genre")).join(_genres(tables), "genre_id")
            .groupBy("item_id").agg(F.collect_list("genre").alias("genres")))


def sales_view(sales: DataFrame, tables) -> DataFrame:
    """One row per sale whose item has at least one genre: name, type id, artist."""
    return sales.join(named_items(tables), "item_id").select(
        "sale_id", "sale_time", "item_name", "item_type", "artist")


def sold_items(sold: DataFrame, tables) -> DataFrame:
    """(item_name, item_type, artist) of distinct sold ``item_id`` rows whose
    item has a genre: the item and artist columns of :func:`sales_view`."""
    return sold.join(named_items(tables), "item_id").select("item_name", "item_type", "artist")


def sold_genres(sold: DataFrame, tables) -> DataFrame:
    """(genre) of distinct sold ``item_id`` rows: the genre column of
    :func:`genre_sales_view`."""
    item = tables.table("item").select("item_id")
    return (sold.join(distinct_links(tables.table("item_genre")), "item_id")
            .join(_genres(tables), "genre_id").join(item, "item_id")
            .select("genre"))


def named_day_counts(sales: DataFrame, tables, kind: str) -> DataFrame:
    """(day, name, rows): rows of :func:`sales_view` (kind ``item`` or
    ``artist``) or :func:`genre_sales_view` (kind ``genre``) per UTC day and
    name.

    Facts are counted per (day, item) first, a partial aggregate that absorbs
    a hot item, and only those counts meet the dimensions.
    """
    per_item = sales.groupBy(F.to_date("sale_time").alias("day"), "item_id").agg(
        F.count(F.lit(1)).alias("n"))
    if kind == "genre":
        item = tables.table("item").select("item_id")
        named = (per_item.join(distinct_links(tables.table("item_genre")), "item_id")
                 .join(_genres(tables), "genre_id").join(item, "item_id")
                 .select("day", F.col("genre").alias("name"), "n"))
    else:
        name = "item_name" if kind == "item" else "artist"
        named = per_item.join(named_items(tables), "item_id").select("day", F.col(name).alias("name"), "n")
    return named.groupBy("day", "name").agg(F.sum("n").alias("rows"))


def genre_sales_view(sales: DataFrame, tables) -> DataFrame:
    """One row per sale and distinct genre of its item."""
    items = tables.table("item").select("item_id", "item_name").join(item_genre_names(tables), "item_id")
    return sales.join(items.repartition("item_name"), "item_id").select("sale_id", "sale_time", "item_name",
                                                                        F.explode("genres").alias("genre"))


def dealt_evenly(sales: DataFrame, items: DataFrame, total: int) -> tuple[DataFrame, DataFrame]:
    """``sales`` and ``items`` with a ``piece`` to join by, dealt so that ``total`` sales make even tasks.

    An item with many sales has them in several pieces and its own row once for each.  The
    list of such items is broadcast: it has at most four for each task.
    """
    tasks, size = math.ceil(total / SALES_PER_JOIN), math.ceil(SALES_PER_JOIN / 4)
    hot = F.broadcast(sales.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > size)
                      .select("item_id", F.ceil(F.col("n") / size).alias("pieces")))
    pieces = F.coalesce("pieces", F.lit(1))
    sales = sales.join(hot, "item_id", "left").withColumn("piece", F.pmod(F.xxhash64("sale_id", "sale_time"), pieces))
    items = items.join(hot, "item_id", "left").withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
    return tuple(side.drop("pieces").repartition(tasks, "item_id", "piece") for side in (sales, items))


def detail_view(sales: DataFrame, tables, item_names: Iterable[str] | None = None,
                artist: str | None = None, with_genre: bool = True, total: int | None = None) -> DataFrame:
    """Sale details for chosen item names and/or one artist (case-insensitive).

    With ``with_genre`` one row per sale and distinct genre; without it one
    row per sale whose item has a genre (the view before the genre fan-out,
    which is all that the de-duplicated profiles need).

    The items of a partition are hashed and the sales stream past them.  Sorting the sales
    for the join would take memory for all that a task gets, most of it for a hot item.

    A task may still keep all rows that it hands on to a following shuffle.  ``total`` says how
    many sales there are, so that more of them make more tasks; without it the session's
    number of shuffle partitions holds.
    """
    items = named_items(tables, item_names, artist, with_genres=with_genre)
    sales, key = sales.select("sale_id", "sale_time", "amount", "item_id", "country_id"), ["item_id"]
    if total is not None and total > SALES_PER_JOIN:
        (sales, items), key = dealt_evenly(sales, items, total), ["item_id", "piece"]
    found = sales.join(items.hint("shuffle_hash"), key).join(_countries(tables), "country_id")
    columns = [c for c in DETAIL_COLUMNS if c != "genre"]
    return found.select(*columns, F.explode("genres").alias("genre")) if with_genre else found.select(*columns)


def artist_genre_counts(sales: DataFrame, tables, artist: str | None = None) -> DataFrame:
    """(artist, genre, rows): how many rows of :func:`detail_view` each pair has.

    The facts are counted per (item, country) first, as in :func:`country_genre_counts`.
    """
    per_item = sales.groupBy("item_id", "country_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_item.join(_countries(tables), "country_id")
            .join(named_items(tables, artist=artist, with_genres=True), "item_id")
            .select("artist", F.explode("genres").alias("genre"), "n")
            .groupBy("artist", "genre").agg(F.sum("n").alias("rows")))


def country_genre_view(sales: DataFrame, tables) -> DataFrame:
    """(country, genre) once per sale and distinct genre of its item."""
    return (sales.join(item_genre_names(tables).repartition("genres"), "item_id")
            .join(_countries(tables), "country_id")
            .select("country", F.explode("genres").alias("genre")))


def country_genre_counts(sales: DataFrame, tables) -> DataFrame:
    """(country, genre, rows): how many rows of :func:`country_genre_view`
    each pair has.

    The facts are counted per (item, country) first, a partial aggregate that
    absorbs a hot item, so only those counts meet the genre links instead
    of every sale once per genre.
    """
    per_item = sales.groupBy("item_id", "country_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_item.join(_countries(tables), "country_id")
            .join(distinct_links(tables.table("item_genre")), "item_id")
            .join(_genres(tables), "genre_id")
            .groupBy("country", "genre").agg(F.sum("n").alias("rows")))
