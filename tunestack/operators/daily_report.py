"""Assemble the report's eleven result sets into one table of formatted rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestack.functions.money import format_count, format_dollars
from tunestack.operators import report as R

SECTIONS = [
    "key_metrics",
    "top_artists_by_sales",
    "top_artists_by_revenue",
    "top_albums_by_sales",
    "top_albums_by_revenue",
    "top_tracks_by_sales",
    "top_tracks_by_revenue",
    "top_genres_by_sales",
    "top_albums_with_genres",
    "top_tracks_with_genres",
    "country_top_artist",
]


def report_days(spark: SparkSession, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """One row per report day (a small generated range)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("report_date"))


def _candidates(df: DataFrame, section: str, label, value, order, money: bool,
                detail=None) -> DataFrame:
    """Rows competing for the ranks of one section."""
    return df.select(
        "report_date",
        F.lit(SECTIONS.index(section) + 1).alias("section_no"),
        label.alias("label"),
        value.cast("double").alias("value"),
        order.cast("double").alias("order_value"),
        F.lit(money).alias("money"),
        (detail if detail is not None else F.lit(None).cast("string")).alias("detail"),
    )


def daily_report_rows(spark: SparkSession, sales: DataFrame, tables,
                      first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Report rows for every report day ``first_day`` .. ``last_day``.

    The facts are reduced once to named per-(day, item, country) totals.  One
    grouping-sets aggregate gives the artist, item-name and country-artist
    measures; a second one over the genre links gives the genre and
    name-genre measures.  All ranked sections then meet in a single window,
    partitioned by (day, section), which keeps the top 5 (top 10 countries):
    a handful of shuffles for the whole report, however many days it covers.
    """
    days = report_days(spark, first_day, last_day)
    ds = R.day_sales(sales, first_day, last_day).select(
        "report_date", "sale_id", "amount", "item_id", "country_id")
    totals = R.item_day_totals(ds, tables)
    rd, artist, name, kind, country = (F.col(c) for c in
                                       ("report_date", "artist", "item_name", "item_type_id",
                                        "country"))

    # grouping ids: one bit per grouping column, 1 = rolled up
    by_artist, by_name, by_country_artist = 0b00111, 0b01001, 0b00110
    measures = (totals.groupingSets(
        [["report_date", "artist"], ["report_date", "item_type_id", "item_name"],
         ["report_date", "country", "artist"]],
        "report_date", "artist", "item_type_id", "item_name", "country")
        .agg(F.sum("sales").alias("sales"), F.sum("cents").alias("cents"),
             F.grouping_id().alias("gid")))
    artists = measures.where((F.col("gid") == by_artist) & artist.isNotNull())
    names = measures.where(F.col("gid") == by_name)
    per_country = (measures.where((F.col("gid") == by_country_artist) & country.isNotNull()
                                  & artist.isNotNull())
                   .groupBy("report_date", "country")
                   .agg(F.sum("sales").alias("sales"),
                        F.min(F.struct((-F.col("sales")).alias("neg"), artist)).alias("best")))

    genre = tables.table("genre")
    per_item = totals.groupBy("report_date", "item_id", "item_name", "item_type_id").agg(
        F.sum("sales").alias("sales"))
    genre_rows = (per_item.join(R.distinct_links(tables.table("item_genre")), "item_id")
                  .join(genre, "genre_id"))
    g_measures = (genre_rows.groupingSets(
        [["report_date", "genre"], ["report_date", "item_type_id", "item_name", "genre"]],
        "report_date", "item_type_id", "item_name", "genre")
        .agg(F.sum("sales").alias("sales"), F.grouping_id().alias("gid")))
    genres = g_measures.where(F.col("gid") == 0b0110)
    with_genres = (g_measures.where((F.col("gid") == 0) & kind.isin(R.ALBUM, R.TRACK))
                   .groupBy("report_date", "item_type_id", "item_name")
                   .agg(F.max("sales").alias("sales"),
                        F.array_join(F.slice(F.array_sort(F.collect_set("genre")), 1,
                                             R.GENRES_SHOWN), ", ").alias("genres")))

    sales_, cents_ = F.col("sales"), F.col("cents")
    dollars_ = cents_ / F.lit(100.0)
    album, track = names.where(kind == R.ALBUM), names.where(kind == R.TRACK)
    wg_album = with_genres.where(kind == R.ALBUM)
    wg_track = with_genres.where(kind == R.TRACK)
    parts = [
        _candidates(artists, "top_artists_by_sales", artist, sales_, sales_, False),
        _candidates(artists, "top_artists_by_revenue", artist, dollars_, cents_, True),
        _candidates(album, "top_albums_by_sales", name, sales_, sales_, False),
        _candidates(album, "top_albums_by_revenue", name, dollars_, cents_, True),
        _candidates(track, "top_tracks_by_sales", name, sales_, sales_, False),
        _candidates(track, "top_tracks_by_revenue", name, dollars_, cents_, True),
        _candidates(genres, "top_genres_by_sales", F.col("genre"), sales_, sales_, False),
        _candidates(wg_album, "top_albums_with_genres", name, sales_, sales_, False,
                    F.col("genres")),
        _candidates(wg_track, "top_tracks_with_genres", name, sales_, sales_, False,
                    F.col("genres")),
        _candidates(per_country, "country_top_artist", country, sales_, sales_, False,
                    F.col("best.artist")),
    ]
    ranked = parts[0]
    for p in parts[1:]:
        ranked = ranked.unionByName(p)
    w = (Window.partitionBy("report_date", "section_no")
         .orderBy(F.col("order_value").desc(), F.col("label").asc()))
    limit = F.when(F.col("section_no") == SECTIONS.index("country_top_artist") + 1,
                   F.lit(R.TOP_COUNTRIES)).otherwise(F.lit(R.TOP_K))
    # The literal bound lets Spark keep the top rows of each (day, section) in
    # every map task before the shuffle; the per-section limit then applies.
    most = max(R.TOP_K, R.TOP_COUNTRIES)
    ranked = (ranked.withColumn("rank", F.row_number().over(w))
              .where((F.col("rank") <= most) & (F.col("rank") <= limit)).drop("order_value"))

    metrics = R.key_metrics(ds, days)
    km = metrics.select(
        "report_date",
        F.explode(F.array(
            F.struct(F.lit(1).alias("rank"), F.lit("items_sold").alias("label"),
                     F.col("items_sold").cast("double").alias("value"),
                     F.lit(False).alias("money")),
            F.struct(F.lit(2).alias("rank"), F.lit("income").alias("label"),
                     F.col("income").alias("value"), F.lit(True).alias("money")),
        )).alias("m"))
    key_rows = km.select(
        "report_date", F.lit(1).alias("section_no"), F.col("m.label").alias("label"),
        F.col("m.value").alias("value"), F.col("m.money").alias("money"),
        F.lit(None).cast("string").alias("detail"), F.col("m.rank").alias("rank"))

    out = key_rows.unionByName(ranked)
    section = F.element_at(F.array(*[F.lit(x) for x in SECTIONS]), F.col("section_no"))
    display = (F.when(F.col("money"), format_dollars("value"))
               .otherwise(format_count("value")))
    return out.select(
        F.col("report_date").cast("date"), F.col("section_no").cast("int"),
        section.alias("section"), F.col("rank").cast("int"), "label", "value",
        display.alias("display"), F.col("detail").cast("string"))


def day_delta(rows: DataFrame, day: dt.date) -> DataFrame:
    """The report rows of ``day`` next to those of the day before, matched by section and label.

    A label found in one of the two reports only has nulls for the other.
    """
    key, values = ["section_no", "section", "label"], ["rank", "value", "detail"]
    earlier = rows.where(F.col("report_date") < F.lit(day)).select(*key, *[F.col(c).alias(f"prev_{c}") for c in values])
    both = rows.where(F.col("report_date") == F.lit(day)).select(*key, *values).join(earlier, key, "full")
    return both.select(
        F.lit(day).alias("report_date"), *key, "rank", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("rank_change"),
        "value", "prev_value", (F.col("value") - F.col("prev_value")).alias("value_change"), "detail", "prev_detail")
