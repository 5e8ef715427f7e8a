"""Rising artists and genres, and the day each first reached the report's top five."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestack.operators.filters import utc_midnight
from tunestack.operators.report import TOP_K, distinct_links


def daily_sales(sales: DataFrame, tables) -> DataFrame:
    """``kind, name, day, sales`` for artists and genres.

    Sales are counted by day and item first; only those counts meet the names.  A sale
    counts once for each distinct genre of its item.
    """
    per_item = sales.groupBy(F.to_date("sale_time").alias("day"), "item_id").agg(F.count("*").alias("n"))
    artists = (per_item.join(tables.table("item").select("item_id", "artist_id"), "item_id")
               .join(tables.table("artist"), "artist_id")
               .select(F.lit("artist").alias("kind"), F.col("artist_name").alias("name"), "day", "n"))
    genres = (per_item.join(distinct_links(tables.table("item_genre")), "item_id")
              .join(tables.table("genre"), "genre_id")
              .select(F.lit("genre").alias("kind"), F.col("genre").alias("name"), "day", "n"))
    return artists.unionByName(genres).groupBy("kind", "name", "day").agg(F.sum("n").alias("sales"))


def emerging_trends(sales: DataFrame, tables, as_of: dt.date, days: int = 28) -> DataFrame:
    """Sales of the last ``days`` dates before ``as_of`` next to those of the ``days`` before.

    ``growth`` is their ratio, null without earlier sales.  ``first_top_day`` is the first
    day in all history on which the name was among the day's best sellers, ties by name.
    """
    recent, earlier = as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=2 * days)
    daily = daily_sales(sales.where(F.col("sale_time") < utc_midnight(as_of)), tables)
    best = Window.partitionBy("kind", "day").orderBy(F.col("sales").desc(), "name")
    first_top = (daily.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP_K)
                 .groupBy("kind", "name").agg(F.min("day").alias("first_top_day")))

    def within(start: dt.date, end: dt.date) -> F.Column:
        inside = (F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end))
        return F.sum(F.when(inside, F.col("sales")).otherwise(0))

    periods = (daily.where(F.col("day") >= F.lit(earlier)).groupBy("kind", "name")
               .agg(within(recent, as_of).alias("recent_sales"), within(earlier, recent).alias("earlier_sales")))
    return periods.join(first_top, ["kind", "name"], "left").select(
        "kind", "name", "recent_sales", "earlier_sales",
        F.try_divide(F.col("recent_sales"), F.col("earlier_sales")).alias("growth"), "first_top_day")
