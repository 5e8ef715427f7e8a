"""Dashboard jobs over a data folder's warehouse snapshot, or with
``warehouse_dir`` over the warehouse that the ingest jobs load there.

Every job takes ``(spark, data_dir)`` and an optional date range
(``start``/``end``; default: the whole span of stored sales).  Where the
dashboard studies one item or artist, the jobs take an optional name and
otherwise profile the whole catalogue in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.functions.text import country_alias
from tunestack.operators import explore as X
from tunestack.operators import views as V
from tunestack.operators.filters import date_range_filter
from tunestack.plans.params import resolve_range
from tunestack.sources.country_codes import read_country_codes
from tunestack.sources.warehouse import stored_tables


def _range(spark: SparkSession, data_dir: str, start, end, as_of=None, warehouse_dir=None):
    tables = stored_tables(spark, data_dir, warehouse_dir)
    sales = tables.table("sale_event")
    lo, hi = resolve_range(sales, start, end, as_of)
    return tables, date_range_filter(sales, lo, hi)


def sales_view_job(spark, data_dir, start=None, end=None, warehouse_dir=None) -> DataFrame:
    tables, sales = _range(spark, data_dir, start, end, warehouse_dir=warehouse_dir)
    return V.sales_view(sales, tables)


def genre_sales_view_job(spark, data_dir, start=None, end=None, warehouse_dir=None) -> DataFrame:
    tables, sales = _range(spark, data_dir, start, end, warehouse_dir=warehouse_dir)
    return V.genre_sales_view(sales, tables)


def item_detail_view_job(spark, data_dir, start=None, end=None,
                         item_name: str | None = None, warehouse_dir=None) -> DataFrame:
    tables, sales = _range(spark, data_dir, start, end, warehouse_dir=warehouse_dir)
    names = None if item_name is None else [item_name]
    return V.detail_view(sales, tables, item_names=names)


def artist_detail_view_job(spark, data_dir, start=None, end=None,
                           artist: str | None = None, warehouse_dir=None) -> DataFrame:
    tables, sales = _range(spark, data_dir, start, end, warehouse_dir=warehouse_dir)
    return V.detail_view(sales, tables, artist=artist)


def country_genre_view_job(spark, data_dir, start=None, end=None, warehouse_dir=None) -> DataFrame:
    tables, sales = _range(spark, data_dir, start, end, warehouse_dir=warehouse_dir)
    return V.country_genre_view(sales, tables)


def sale_dedup_job(spark, data_dir, start=None, end=None, item_name=None, warehouse_dir=None) -> DataFrame:
    return _dedup(spark, data_dir, start, end, item_name, warehouse_dir=warehouse_dir)[2]


def _named_counts(tables, sales, kind: str) -> DataFrame:
    if kind not in X.KINDS:
        raise ValueError(f"kind must be one of {X.KINDS}")
    return V.named_day_counts(sales, tables, kind)


def daily_sales_series_job(spark, data_dir, start=None, end=None, kind: str = "item",
                           names: Iterable[str] | None = None, warehouse_dir=None) -> DataFrame:
    tables, sales = _range(spark, data_dir, start, end, warehouse_dir=warehouse_dir)
    return X.daily_series_from_counts(_named_counts(tables, sales, kind), names)


def top_daily_series_job(spark, data_dir, start=None, end=None, kind: str = "item", warehouse_dir=None) -> DataFrame:
    tables, sales = _range(spark, data_dir, start, end, warehouse_dir=warehouse_dir)
    return X.top_series_from_counts(_named_counts(tables, sales, kind))


def _dedup(spark, data_dir, start, end, item_name=None, artist=None, warehouse_dir=None):
    tables, sales = _range(spark, data_dir, start, end, warehouse_dir=warehouse_dir)
    names = None if item_name is None else [item_name]
    total = sales.count()
    detail = V.detail_view(sales, tables, item_names=names, artist=artist, with_genre=False, total=total)
    return tables, sales, X.sale_dedup(detail, total)


def item_hourly_profile_job(spark, data_dir, start=None, end=None, item_name=None, warehouse_dir=None) -> DataFrame:
    return X.item_hourly_profile(_dedup(spark, data_dir, start, end, item_name, warehouse_dir=warehouse_dir)[2])


def item_summary_job(spark, data_dir, start=None, end=None, item_name=None, warehouse_dir=None) -> DataFrame:
    return X.item_summary(_dedup(spark, data_dir, start, end, item_name, warehouse_dir=warehouse_dir)[2])


def item_latest_price_job(spark, data_dir, start=None, end=None, item_name=None, warehouse_dir=None) -> DataFrame:
    return X.item_latest_price(_dedup(spark, data_dir, start, end, item_name, warehouse_dir=warehouse_dir)[2])


def item_top_countries_job(spark, data_dir, start=None, end=None, item_name=None, warehouse_dir=None) -> DataFrame:
    return X.item_top_countries(_dedup(spark, data_dir, start, end, item_name, warehouse_dir=warehouse_dir)[2])


def top_items_by_country_job(spark, data_dir, start=None, end=None, warehouse_dir=None) -> DataFrame:
    """Each country's best-selling item names, under the country names of the world map."""
    return X.top_items_by_country(_dedup(spark, data_dir, start, end, warehouse_dir=warehouse_dir)[2])


def item_genres_top3_job(spark, data_dir, start=None, end=None, item_name=None, warehouse_dir=None) -> DataFrame:
    tables, sales = _range(spark, data_dir, start, end, warehouse_dir=warehouse_dir)
    names = None if item_name is None else [item_name]
    return X.item_genres_top3(V.detail_view(sales, tables, item_names=names))


def artist_summary_job(spark, data_dir, start=None, end=None, artist=None, warehouse_dir=None) -> DataFrame:
    tables, sales, dedup = _dedup(spark, data_dir, start, end, artist=artist, warehouse_dir=warehouse_dir)
    return X.artist_summary(dedup, V.artist_genre_counts(sales, tables, artist))


def artist_top_items_job(spark, data_dir, start=None, end=None, artist=None, warehouse_dir=None) -> DataFrame:
    return X.artist_top_items(_dedup(spark, data_dir, start, end, artist=artist, warehouse_dir=warehouse_dir)[2])


def genre_country_share_job(spark, data_dir, start=None, end=None, genre=None, warehouse_dir=None) -> DataFrame:
    tables, sales = _range(spark, data_dir, start, end, warehouse_dir=warehouse_dir)
    return X.genre_country_share(V.country_genre_counts(sales, tables), genre)


def frequent_genres_job(spark, data_dir, start=None, end=None, threshold: int = 50, warehouse_dir=None) -> DataFrame:
    tables, sales = _range(spark, data_dir, start, end, warehouse_dir=warehouse_dir)
    return X.frequent_genres(V.country_genre_counts(sales, tables), threshold)


def distinct_choices_job(spark, data_dir, start=None, end=None, kind=None, warehouse_dir=None) -> DataFrame:
    tables, sales = _range(spark, data_dir, start, end, warehouse_dir=warehouse_dir)
    # Only which items sold matters: a partial aggregate reduces a hot item
    # to one row before the dimension joins.
    sold = sales.select("item_id").distinct()
    return X.distinct_choices(V.sold_items(sold, tables), V.sold_genres(sold, tables), kind)


def country_metric_lookup_job(spark, data_dir, start=None, end=None, genre=None,
                              metric: str = "percentage", warehouse_dir=None) -> DataFrame:
    """World-map values of one genre (default: the genre with most sale-genre rows)."""
    tables, sales = _range(spark, data_dir, start, end, warehouse_dir=warehouse_dir)
    # A country may be stored under its feed name and its ISO name; both count as one.
    counts = (V.country_genre_counts(sales, tables).withColumn("country", country_alias("country"))
              .groupBy("country", "genre").agg(F.sum("rows").alias("rows")))
    share = X.genre_country_share(counts)
    if genre is None:
        top = F.broadcast(X.most_rows_genre(counts))  # one row
        share = share.join(top, "genre", "left_semi")
    else:
        share = share.where(F.col("genre") == genre)
    codes = read_country_codes(spark, data_dir)
    return X.country_metric_lookup(codes, share, metric)
