"""The daily report's result sets, computed for one or many report days at once.

Facts already cut to the report days (with a ``report_date``, the UTC day of
``sale_time``) are first reduced to one row per (report_date, item_id,
country_id) -- a partial/final aggregate that absorbs hot items -- and only
that reduced frame meets the item, artist, country, bridge and genre
dimensions (:func:`item_day_totals`).  Every ranked section reads it.
Rankings use ``row_number`` partitioned by day with a ``<= k`` filter, which
Spark turns into a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestack.functions.money import dollars
from tunestack.operators.filters import days_filter

ALBUM, TRACK = 1, 2
TOP_K = 5
TOP_COUNTRIES = 10
GENRES_SHOWN = 3


def day_sales(sales: DataFrame, first_day, last_day) -> DataFrame:
    """Facts of report days ``first_day`` .. ``last_day`` with their ``report_date``."""
    return (days_filter(sales, first_day, last_day)
            .withColumn("report_date", F.to_date("sale_time")))


def item_day_totals(day_sales_df: DataFrame, tables) -> DataFrame:
    """Facts reduced to (report_date, item_id, country_id) with sales and cents,
    then named: item name and type, artist and country.

    This is the only fact-sized aggregation of the report; partial
    aggregation absorbs a hot item before the shuffle, and only the reduced
    rows meet the item and artist dimensions.
    """
    country = tables.table("country")
    item = tables.table("item").select("item_id", "item_name", "item_type_id", "artist_id")
    artist = tables.table("artist").select("artist_id", F.col("artist_name").alias("artist"))
    totals = (day_sales_df.groupBy("report_date", "item_id", "country_id")
              .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("cents")))
    return (totals.join(item, "item_id", "left").join(artist, "artist_id", "left")
            .join(country, "country_id", "left")
            .select("report_date", "item_id", "item_name", "item_type_id", "artist", "country",
                    "sales", "cents"))


def rank_within_day(df: DataFrame, measure: Column, name: str, k: int) -> DataFrame:
    """Keep the ``k`` best rows per report_date: measure descending, name ascending."""
    w = Window.partitionBy("report_date").orderBy(measure.desc(), F.col(name).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def distinct_links(item_genre: DataFrame) -> DataFrame:
    """Item-genre links with a pair stored twice counted once."""
    return item_genre.select("item_id", "genre_id").distinct()


def _sum_by(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy("report_date", *keys).agg(F.sum("sales").alias("sales"),
                                                    F.sum("cents").alias("cents"))


def _artists(totals: DataFrame) -> DataFrame:
    return _sum_by(totals.where(F.col("artist").isNotNull()), "artist")


def top_artists_by_sales(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    return (rank_within_day(_artists(totals), F.col("sales"), "artist", k)
            .select("report_date", "rank", "artist", "sales"))


def top_artists_by_revenue(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    return (rank_within_day(_artists(totals), F.col("cents"), "artist", k)
            .select("report_date", "rank", "artist", dollars("cents").alias("revenue")))


def top_items_by_sales(totals: DataFrame, item_type: int, k: int = TOP_K) -> DataFrame:
    """Album (type 1) or track (type 2) names with most sales; same names add up."""
    agg = _sum_by(totals.where(F.col("item_type_id") == item_type), "item_name")
    return (rank_within_day(agg, F.col("sales"), "item_name", k)
            .select("report_date", "rank", "item_name", "sales"))


def top_items_by_revenue(totals: DataFrame, item_type: int, k: int = TOP_K) -> DataFrame:
    agg = _sum_by(totals.where(F.col("item_type_id") == item_type), "item_name")
    return (rank_within_day(agg, F.col("cents"), "item_name", k)
            .select("report_date", "rank", "item_name", dollars("cents").alias("revenue")))


def _with_genres(totals: DataFrame, tables) -> DataFrame:
    genre = tables.table("genre")
    per_item = totals.groupBy("report_date", "item_id", "item_name", "item_type_id").agg(
        F.sum("sales").alias("sales"))
    return (per_item.join(distinct_links(tables.table("item_genre")), "item_id")
            .join(genre, "genre_id"))


def top_genres_by_sales(totals: DataFrame, tables, k: int = TOP_K) -> DataFrame:
    """A sale counts once for each distinct genre of its item."""
    agg = _with_genres(totals, tables).groupBy("report_date", "genre").agg(
        F.sum("sales").alias("sales"))
    return (rank_within_day(agg, F.col("sales"), "genre", k)
            .select("report_date", "rank", "genre", "sales"))


def top_items_with_genres(totals: DataFrame, tables, item_type: int, k: int = TOP_K,
                          shown: int = GENRES_SHOWN) -> DataFrame:
    """Names ranked by their largest (name, genre) count, with up to 3 genres."""
    pairs = (_with_genres(totals.where(F.col("item_type_id") == item_type), tables)
             .groupBy("report_date", "item_name", "genre")
             .agg(F.sum("sales").alias("pair_sales")))
    per_name = (pairs.groupBy("report_date", "item_name")
                .agg(F.max("pair_sales").alias("sales"),
                     F.slice(F.array_sort(F.collect_set("genre")), 1, shown).alias("genres")))
    return (rank_within_day(per_name, F.col("sales"), "item_name", k)
            .select("report_date", "rank", "item_name", "sales", "genres"))


def country_top_artist(totals: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """Countries with most sales, each with its most-sold artist (ties by name)."""
    named = totals.where(F.col("country").isNotNull() & F.col("artist").isNotNull())
    per_artist = _sum_by(named, "country", "artist")
    per_country = (per_artist.groupBy("report_date", "country")
                   .agg(F.sum("sales").alias("sales"),
                        F.min(F.struct((-F.col("sales")).alias("neg"), F.col("artist")))
                        .alias("best")))
    return (rank_within_day(per_country, F.col("sales"), "country", k)
            .select("report_date", "rank", "country", "sales",
                    F.col("best.artist").alias("top_artist")))


def key_metrics(day_sales_df: DataFrame, days: DataFrame) -> DataFrame:
    """Per report day: distinct sales and income; days without sales give zeros."""
    agg = (day_sales_df.groupBy("report_date")
           .agg(F.countDistinct("sale_id").alias("items_sold"),
                F.sum("amount").alias("cents")))
    return (days.join(agg, "report_date", "left")
            .select("report_date",
                    F.coalesce("items_sold", F.lit(0)).cast("long").alias("items_sold"),
                    dollars(F.coalesce("cents", F.lit(0))).alias("income")))


def country_artist_view(day_sales_df: DataFrame, tables) -> DataFrame:
    """One row per sale of the report days: sale_id, country, artist."""
    country = tables.table("country")
    item = tables.table("item").select("item_id", "artist_id")
    artist = tables.table("artist").select("artist_id", F.col("artist_name").alias("artist"))
    return (day_sales_df.join(item, "item_id").join(artist, "artist_id")
            .join(country, "country_id")
            .select("report_date", "sale_id", "country", "artist"))
