"""Daily-report jobs over a data folder's warehouse snapshot, or with
``warehouse_dir`` over the warehouse that the ingest jobs load there.

Each job takes ``(spark, data_dir)`` plus optional parameters and returns a
DataFrame.  The previous-day jobs report on the UTC day before ``as_of``
(default: the latest day with sales).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.operators import report as R
from tunestack.operators.daily_report import daily_report_rows, day_delta, report_days
from tunestack.operators.filters import as_date, date_range_filter, previous_day_filter
from tunestack.operators.load import fixed
from tunestack.operators.trends import emerging_trends
from tunestack.plans.params import ONE_DAY, resolve_as_of, resolve_range, sale_day_span
from tunestack.plans.warehouse_jobs import feed_to_warehouse_job
from tunestack.session import fresh_folder
from tunestack.sources.report_store import ReportStore
from tunestack.sources.warehouse import Warehouse, stored_tables

FACT_COLUMNS = ["sale_id", "sale_time", "amount", "item_id", "country_id"]


def _setup(spark: SparkSession, data_dir: str, as_of, warehouse_dir=None):
    """Snapshot tables and the named per-item totals of the report day."""
    tables = stored_tables(spark, data_dir, warehouse_dir)
    sales = tables.table("sale_event")
    day = resolve_as_of(sales, as_of) - ONE_DAY
    return tables, R.item_day_totals(R.day_sales(sales, day, day), tables)


def previous_day_filter_job(spark: SparkSession, data_dir: str, as_of=None, warehouse_dir=None) -> DataFrame:
    sales = stored_tables(spark, data_dir, warehouse_dir).table("sale_event")
    return previous_day_filter(sales, resolve_as_of(sales, as_of)).select(*FACT_COLUMNS)


def date_range_filter_job(spark: SparkSession, data_dir: str, start=None, end=None,
                          as_of=None, warehouse_dir=None) -> DataFrame:
    sales = stored_tables(spark, data_dir, warehouse_dir).table("sale_event")
    lo, hi = resolve_range(sales, start, end, as_of)
    return date_range_filter(sales, lo, hi).select(*FACT_COLUMNS)


def key_metrics_job(spark: SparkSession, data_dir: str, as_of=None, warehouse_dir=None) -> DataFrame:
    tables = stored_tables(spark, data_dir, warehouse_dir)
    sales = tables.table("sale_event")
    day = resolve_as_of(sales, as_of) - ONE_DAY
    ds = R.day_sales(sales, day, day)
    return R.key_metrics(ds, report_days(spark, day, day)).select("items_sold", "income")


def top_artists_by_sales_job(spark, data_dir, as_of=None, warehouse_dir=None) -> DataFrame:
    tables, ds = _setup(spark, data_dir, as_of, warehouse_dir)
    return R.top_artists_by_sales(ds).drop("report_date")


def top_artists_by_revenue_job(spark, data_dir, as_of=None, warehouse_dir=None) -> DataFrame:
    tables, ds = _setup(spark, data_dir, as_of, warehouse_dir)
    return R.top_artists_by_revenue(ds).drop("report_date")


def top_albums_by_sales_job(spark, data_dir, as_of=None, warehouse_dir=None) -> DataFrame:
    tables, ds = _setup(spark, data_dir, as_of, warehouse_dir)
    return R.top_items_by_sales(ds, R.ALBUM).drop("report_date")


def top_albums_by_revenue_job(spark, data_dir, as_of=None, warehouse_dir=None) -> DataFrame:
    tables, ds = _setup(spark, data_dir, as_of, warehouse_dir)
    return R.top_items_by_revenue(ds, R.ALBUM).drop("report_date")


def top_tracks_by_sales_job(spark, data_dir, as_of=None, warehouse_dir=None) -> DataFrame:
    tables, ds = _setup(spark, data_dir, as_of, warehouse_dir)
    return R.top_items_by_sales(ds, R.TRACK).drop("report_date")


def top_tracks_by_revenue_job(spark, data_dir, as_of=None, warehouse_dir=None) -> DataFrame:
    tables, ds = _setup(spark, data_dir, as_of, warehouse_dir)
    return R.top_items_by_revenue(ds, R.TRACK).drop("report_date")


def top_genres_by_sales_job(spark, data_dir, as_of=None, warehouse_dir=None) -> DataFrame:
    tables, ds = _setup(spark, data_dir, as_of, warehouse_dir)
    return R.top_genres_by_sales(ds, tables).drop("report_date")


def top_albums_with_genres_job(spark, data_dir, as_of=None, warehouse_dir=None) -> DataFrame:
    tables, ds = _setup(spark, data_dir, as_of, warehouse_dir)
    return R.top_items_with_genres(ds, tables, R.ALBUM).drop("report_date")


def top_tracks_with_genres_job(spark, data_dir, as_of=None, warehouse_dir=None) -> DataFrame:
    tables, ds = _setup(spark, data_dir, as_of, warehouse_dir)
    return R.top_items_with_genres(ds, tables, R.TRACK).drop("report_date")


def country_top_artist_job(spark, data_dir, as_of=None, warehouse_dir=None) -> DataFrame:
    tables, ds = _setup(spark, data_dir, as_of, warehouse_dir)
    return R.country_top_artist(ds).drop("report_date")


def country_artist_view_job(spark, data_dir, as_of=None, warehouse_dir=None) -> DataFrame:
    tables = stored_tables(spark, data_dir, warehouse_dir)
    sales = tables.table("sale_event")
    day = resolve_as_of(sales, as_of) - ONE_DAY
    return R.country_artist_view(R.day_sales(sales, day, day), tables).drop("report_date")


def write_report(spark: SparkSession, data_dir: str, first_day: dt.date, last_day: dt.date,
                 report_dir: str | None = None, warehouse_dir=None) -> DataFrame:
    """Compute, store and read back the report rows of days first_day..last_day."""
    tables = stored_tables(spark, data_dir, warehouse_dir)
    store = ReportStore(spark, report_dir or fresh_folder(spark, "report"))
    rows = daily_report_rows(spark, tables.table("sale_event"), tables, first_day, last_day)
    store.write(rows, report_days(spark, first_day, last_day))
    return store.read().where(F.col("report_date").between(F.lit(first_day), F.lit(last_day)))


def refresh_reports(spark: SparkSession, wh: Warehouse, report_dir: str) -> DataFrame:
    """Rebuild the report of every day that gained sales since its last report.

    Loads note such days in the warehouse.  They are ticked off only once their new
    reports are stored, so a run that fails leaves them to the next one.
    """
    with wh.writing():  # no load is half-way: every day noted has its facts
        wh.refresh()
        gained = fixed(wh.table("gained_day").join(wh.table("reported_gain"), ["gain_id", "report_date"], "left_anti"))
    days = sorted(r.report_date for r in gained.select("report_date").distinct().collect())
    store = ReportStore(spark, report_dir)
    if not days:
        return store.read().limit(0)
    chosen = F.col("report_date").isin(days)
    sales = wh.table("sale_event").where(F.col("sale_date").isin(days))
    rows = daily_report_rows(spark, sales, wh, days[0], days[-1]).where(chosen)
    store.write(rows, gained.select("report_date").distinct())
    with wh.writing():
        wh.append("reported_gain", gained)
    return store.read().where(chosen)


def report_refresh_job(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None,
                       report_dir: str | None = None) -> DataFrame:
    """Load the landed feed, then rebuild the reports of the days that gained sales."""
    warehouse_dir = warehouse_dir or fresh_folder(spark, "warehouse")
    feed_to_warehouse_job(spark, data_dir, warehouse_dir)
    return refresh_reports(spark, Warehouse(spark, warehouse_dir, base_dir=data_dir),
                           report_dir or f"{warehouse_dir.rstrip('/')}/_daily_report")


def emerging_trends_job(spark: SparkSession, data_dir: str, as_of=None, days: int = 28,
                        warehouse_dir=None) -> DataFrame:
    """Artists and genres by growth of sales, and when each first was in the top five."""
    tables = stored_tables(spark, data_dir, warehouse_dir)
    sales = tables.table("sale_event")
    return emerging_trends(sales, tables, resolve_as_of(sales, as_of), days)


def report_day_delta_job(spark: SparkSession, data_dir: str, as_of=None, warehouse_dir=None) -> DataFrame:
    """Each section of a day's report next to the day before, with changes of rank and value."""
    tables = stored_tables(spark, data_dir, warehouse_dir)
    sales = tables.table("sale_event")
    day = resolve_as_of(sales, as_of) - ONE_DAY
    rows = fixed(daily_report_rows(spark, sales, tables, day - ONE_DAY, day))
    return day_delta(rows, day)


def daily_report_job(spark: SparkSession, data_dir: str, as_of=None,
                     report_dir: str | None = None, warehouse_dir=None) -> DataFrame:
    """The report of the day before ``as_of``, written to the report table."""
    sales = stored_tables(spark, data_dir, warehouse_dir).table("sale_event")
    day = resolve_as_of(sales, as_of) - ONE_DAY
    return write_report(spark, data_dir, day, day, report_dir, warehouse_dir)


def report_backfill_job(spark: SparkSession, data_dir: str, first=None, last=None,
                        report_dir: str | None = None, warehouse_dir=None) -> DataFrame:
    """Reports for every as_of in first..last in one job (default: every sale day)."""
    sales = stored_tables(spark, data_dir, warehouse_dir).table("sale_event")
    if first is None or last is None:
        lo, hi = sale_day_span(sales)
        first = first if first is not None else lo + ONE_DAY
        last = last if last is not None else hi + ONE_DAY
    return write_report(spark, data_dir, as_date(first) - ONE_DAY, as_date(last) - ONE_DAY,
                        report_dir, warehouse_dir)
