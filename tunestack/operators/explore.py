"""Dashboard profiles: series, item and artist summaries, rankings, heat map.

"First", "latest" and "most" picks are aggregates over structs (``min`` /
``max`` of ``(key, tiebreak, payload)``), which Spark computes partially
before the shuffle, so a hot item or artist never lands whole in one task.
Per-group rankings run on already-aggregated rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestack.functions.money import dollars, percent_half_up
from tunestack.functions.text import country_alias

DEDUP_KEY = ["artist", "amount", "country", "sale_time", "item_name"]
KINDS = ("item", "artist", "genre")
#: Sales that one task compares with each other when repeats are removed.
SALES_PER_TASK = 250_000


def sale_dedup(detail: DataFrame, sales: int | None = None) -> DataFrame:
    """One row per (artist, amount, country, sale_time, item_name), from the
    row with the lowest sale_id; the genre is dropped.

    Hardly any rows merge, so they are dealt by the key first: grouping them where they
    were joined would only sort a hot item's sales, texts included, in one task.
    ``sale_id`` has its own minimum, so profiles that need no image don't carry it; as a
    struct it is grouped by sorting, which takes less memory here than hash maps.

    A task keeps all keys it gets in memory.  ``sales`` says how many rows there may be, so
    that more of them make more tasks, not larger ones; without it the session's number of
    shuffle partitions holds.
    """
    tasks = [] if sales is None else [max(1, math.ceil(sales / SALES_PER_TASK))]
    best = F.min(F.struct("sale_id", "item_type", "item_image")).alias("best")
    return (detail.repartition(*tasks, *DEDUP_KEY).groupBy(*DEDUP_KEY)
            .agg(F.min(F.struct("sale_id")).alias("first"), best)
            .select("first.sale_id", "sale_time", "amount", "country",
                    "item_name", F.col("best.item_type").alias("item_type"),
                    F.col("best.item_image").alias("item_image"), "artist"))


def _named(view: DataFrame, kind: str) -> DataFrame:
    col = {"item": "item_name", "artist": "artist", "genre": "genre"}[kind]
    return view.select(F.col("sale_time"), F.col(col).alias("name"))


def daily_sales_series(named: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """(day, name, total) over rows of (sale_time, name); no zero rows."""
    if names is not None:
        named = named.where(F.col("name").isin(list(names)))
    return (named.groupBy(F.to_date("sale_time").alias("day"), "name")
            .agg(F.count(F.lit(1)).alias("total")))


def top_names(named: DataFrame, k: int = 5) -> DataFrame:
    """The k names with most rows, ties to the earlier name."""
    return (named.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("name").asc()).limit(k).select("name"))


def top_daily_series(named: DataFrame, k: int = 5) -> DataFrame:
    """Daily series of the k most frequent names (a k-row broadcast semi-join)."""
    top = F.broadcast(top_names(named, k))
    return daily_sales_series(named.join(top, "name", "left_semi"))


def daily_series_from_counts(counts: DataFrame, names: Iterable[str] | None = None
                             ) -> DataFrame:
    """:func:`daily_sales_series` from (day, name, rows) counts."""
    if names is not None:
        counts = counts.where(F.col("name").isin(list(names)))
    return counts.select("day", "name", F.col("rows").alias("total"))


def top_series_from_counts(counts: DataFrame, k: int = 5) -> DataFrame:
    """:func:`top_daily_series` from (day, name, rows) counts."""
    top = F.broadcast(  # at most k rows
        counts.groupBy("name").agg(F.sum("rows").alias("n"))
        .orderBy(F.col("n").desc(), F.col("name").asc()).limit(k).select("name"))
    return daily_series_from_counts(counts.join(top, "name", "left_semi"))


def item_hourly_profile(dedup: DataFrame) -> DataFrame:
    return (dedup.groupBy("item_name", F.hour("sale_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("sales"))
            .select("item_name", F.col("hour").cast("int").alias("hour"), "sales"))


def item_summary(dedup: DataFrame) -> DataFrame:
    first = F.min(F.struct("sale_time", "sale_id", "artist", "item_image")).alias("first")
    return (dedup.groupBy("item_name")
            .agg(F.count(F.lit(1)).alias("copies"), F.max("amount").alias("max_amount"), first)
            .select("item_name", "copies", dollars("max_amount").alias("max_price"),
                    F.col("first.artist").alias("artist"),
                    F.col("first.item_image").alias("item_image")))


def _most(counts: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Per ``group`` the ``value`` with most ``rows``, ties to the smaller value."""
    return (counts.groupBy(group)
            .agg(F.min(F.struct((-F.col("rows")).alias("neg"), F.col(value).alias("v"))).alias("m"))
            .select(group, F.col("m.v").alias(out)))


def artist_summary(dedup: DataFrame, genre_counts: DataFrame) -> DataFrame:
    """Revenue and top country from de-duplicated rows; top genre from the
    (artist, genre, rows) counts of the detail rows before de-duplication.

    Revenue and top country come from one pass: per (artist, country) counts
    and cents, then per artist their sum and the country with most rows.
    """
    per_country = dedup.groupBy("artist", "country").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("cents"))
    by_artist = per_country.groupBy("artist").agg(
        dollars(F.sum("cents")).alias("revenue"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("country").alias("v"))).alias("m"))
    return (by_artist.select("artist", "revenue", F.col("m.v").alias("top_country"))
            .join(_most(genre_counts, "artist", "genre", "top_genre"), "artist", "left")
            .select("artist", "revenue", "top_country", "top_genre"))


def item_latest_price(dedup: DataFrame) -> DataFrame:
    last = F.max(F.struct("sale_time", (-F.col("sale_id")).alias("neg_id"), "amount")).alias("l")
    return (dedup.groupBy("item_name").agg(last)
            .select("item_name", F.col("l.sale_time").alias("sale_time"),
                    dollars("l.amount").alias("price")))


def item_genres_top3(detail: DataFrame, shown: int = 3) -> DataFrame:
    """First three distinct genres (ascending) of each item name."""
    genres = (detail.groupBy("item_name")
              .agg(F.slice(F.array_sort(F.collect_set("genre")), 1, shown).alias("g")))
    return genres.select("item_name", F.posexplode("g").alias("pos", "genre")).select(
        "item_name", (F.col("pos") + 1).cast("int").alias("rank"), "genre")


def _top_per_group(df: DataFrame, group: str, value: str, k: int) -> DataFrame:
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("sales"))
    w = Window.partitionBy(group).orderBy(F.col("sales").desc(), F.col(value).asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(group, "rank", value, "sales"))


def item_top_countries(dedup: DataFrame, k: int = 5) -> DataFrame:
    return _top_per_group(dedup, "item_name", "country", k)


def top_items_by_country(dedup: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` item names with most sales per country; both spellings of a country count together."""
    return _top_per_group(dedup.select(country_alias("country").alias("country"), "item_name"),
                          "country", "item_name", k)


def artist_top_items(dedup: DataFrame, k: int = 10) -> DataFrame:
    return _top_per_group(dedup, "artist", "item_name", k)


def genre_country_share(counts: DataFrame, genre: str | None = None) -> DataFrame:
    """Share of each genre in each country's sale-genre rows, in percent.

    ``counts`` holds (country, genre, rows), one row per pair.
    """
    pairs = counts.select("country", "genre", F.col("rows").alias("popularity"))
    totals = pairs.groupBy("country").agg(F.sum("popularity").alias("total"))
    out = pairs.join(totals, "country")
    if genre is not None:
        out = out.where(F.col("genre") == genre)
    return out.select("genre", "country", "popularity", "total",
                      percent_half_up("popularity", "total").alias("percentage"))


def frequent_genres(counts: DataFrame, threshold: int = 50) -> DataFrame:
    """Genres with more than ``threshold`` sale-genre rows; ``counts`` as above."""
    return (counts.groupBy("genre").agg(F.sum("rows").alias("sales"))
            .where(F.col("sales") > threshold))


def most_rows_genre(counts: DataFrame) -> DataFrame:
    """The genre with most sale-genre rows (ties to the smaller name), one row."""
    return (counts.groupBy("genre").agg(F.sum("rows").alias("n"))
            .orderBy(F.col("n").desc(), F.col("genre").asc()).limit(1).select("genre"))


def distinct_choices(sales_v: DataFrame, genre_v: DataFrame, kind: str | None = None) -> DataFrame:
    """Distinct artists, genres, or (item name, Album/Track) sold in the range."""
    parts = []
    if kind in (None, "artist"):
        parts.append(sales_v.select(F.lit("artist").alias("kind"), F.col("artist").alias("name"),
                                    F.lit(None).cast("string").alias("label")).distinct())
    if kind in (None, "genre"):
        parts.append(genre_v.select(F.lit("genre").alias("kind"), F.col("genre").alias("name"),
                                    F.lit(None).cast("string").alias("label")).distinct())
    if kind in (None, "item"):
        label = (F.when(F.col("item_type") == 1, F.lit("Album"))
                 .when(F.col("item_type") == 2, F.lit("Track")))
        parts.append(sales_v.select(F.lit("item").alias("kind"), F.col("item_name").alias("name"),
                                    label.alias("label")).distinct())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def country_metric_lookup(codes: DataFrame, share: DataFrame, metric: str = "percentage"
                          ) -> DataFrame:
    """Every coded country with the chosen metric of one genre's share rows.

    ``share`` holds one genre's rows (at most one per country); it is an
    aggregate of the facts, so adaptive execution picks the join strategy from
    its measured size.  Countries are matched after the feed aliases.
    """
    if metric not in ("percentage", "popularity"):
        raise ValueError("metric must be 'percentage' or 'popularity'")
    values = share.select(country_alias("country").alias("name"),
                          F.col(metric).cast("double").alias("metric"))
    return (codes.select(F.col("country_code").try_cast("int").alias("country_code"), "name")
            .join(values, "name", "left")
            .select("country_code", "name", "metric"))
