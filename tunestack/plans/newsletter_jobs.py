"""Newsletter and similar-artist jobs over a data folder's side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.operators import subscribers as S
from tunestack.operators.discovery import artist_discovery, artist_sales
from tunestack.operators.load import fixed
from tunestack.operators.similar import similar_artists_top, similarity_coverage
from tunestack.operators.filters import as_date
from tunestack.plans.params import ONE_DAY, resolve_as_of, sale_day_span
from tunestack.plans.report_jobs import write_report
from tunestack.plans.warehouse_jobs import open_warehouse
from tunestack.session import fresh_folder
from tunestack.sources.outbox import queue, queued
from tunestack.sources.tables import read_table
from tunestack.sources.warehouse import stored_tables


def _signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signups").select("signup_id", "submitted_at", "email")


def email_validate_job(spark, data_dir) -> DataFrame:
    return S.email_validate(_signups(spark, data_dir))


def subscriber_upsert_job(spark, data_dir, warehouse_dir=None) -> DataFrame:
    """Add valid new addresses to the subscribers table; returns the list after."""
    wh = open_warehouse(spark, data_dir, warehouse_dir)
    with wh.writing():
        new = S.new_subscribers(S.email_validate(_signups(spark, data_dir)), wh.table("subscribers"))
        wh.append("subscribers", new)
    return wh.table("subscribers")


def newsletter_signup_job(spark, data_dir, warehouse_dir=None) -> DataFrame:
    """Outcome of every sign-up; addresses added are written to subscribers."""
    wh = open_warehouse(spark, data_dir, warehouse_dir)
    signups = _signups(spark, data_dir)
    with wh.writing():
        existing = wh.table("subscribers")
        outcomes = fixed(S.signup_outcomes(signups, existing))
        wh.append("subscribers", S.new_subscribers(S.email_validate(signups), existing))
    return outcomes


def report_outbox_job(spark, data_dir, report_date=None, subject: str | None = None,
                      warehouse_dir=None, report_dir=None,
                      outbox_dir=None) -> DataFrame:
    """Pair every subscriber with the report of ``report_date`` (default: the
    latest day with sales).  The report rows are written first, the messages go to
    ``outbox_dir``, where a mailer finds them."""
    sales = stored_tables(spark, data_dir, warehouse_dir).table("sale_event")
    day = (resolve_as_of(sales, None) - ONE_DAY) if report_date is None else as_date(report_date)
    report = write_report(spark, data_dir, day, day, report_dir, warehouse_dir)
    if report.limit(1).count() == 0:
        raise RuntimeError(f"no report rows for {day}")
    subscribers = subscriber_upsert_job(spark, data_dir, warehouse_dir)
    subject = subject or f"Daily sales report {day:%d-%m-%Y}"
    out = S.report_outbox(subscribers, day, subject)
    queue(out, outbox_dir or fresh_folder(spark, "outbox"))
    return out


def newsletter_delivery_job(spark, data_dir, first=None, last=None, outbox_dir=None, report_dir=None,
                            warehouse_dir=None) -> DataFrame:
    """Queue each day's report, ``first`` .. ``last``, once for everyone subscribed when it goes out.

    The range defaults to all days with sales.  The reports are written before any message.
    """
    lo, hi = sale_day_span(stored_tables(spark, data_dir, warehouse_dir).table("sale_event"))
    first, last = as_date(first or lo or "1970-01-01"), as_date(last or hi or "1970-01-01")
    outbox_dir = outbox_dir or fresh_folder(spark, "outbox")
    if first <= last:
        write_report(spark, data_dir, first, last, report_dir, warehouse_dir)
        subject = F.concat(F.lit("Daily sales report "), F.date_format("report_date", "dd-MM-yyyy"))
        queue(S.delivery_messages(_signups(spark, data_dir), first, last).withColumn("subject", subject), outbox_dir)
    return queued(spark, outbox_dir).where(F.col("report_date").between(F.lit(first), F.lit(last))).select(
        "report_date", "subscriber_email")


def similar_artists_top5_job(spark, data_dir) -> DataFrame:
    responses = read_table(spark, data_dir, "similar_responses")
    return similar_artists_top(responses.select("response_id", "artist", "fetched_at", "body"))


def artist_discovery_job(spark, data_dir, warehouse_dir=None) -> DataFrame:
    """Every artist's sales and its closeness to what sells."""
    tables = stored_tables(spark, data_dir, warehouse_dir)
    return artist_discovery(tables.table("sale_event"), tables, read_table(spark, data_dir, "similar_responses"))


def artist_similarity_coverage_job(spark, data_dir, warehouse_dir=None) -> DataFrame:
    """Which sold artists have a good similar-artist response, and the share that has."""
    tables = stored_tables(spark, data_dir, warehouse_dir)
    sold = fixed(artist_sales(tables.table("sale_event"), tables))
    return similarity_coverage(sold, read_table(spark, data_dir, "similar_responses"))
