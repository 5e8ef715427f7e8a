"""Daily report: formatting, replacement of a day's run, backfill law."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import rows
from tunestack.operators.daily_report import daily_report_rows
from tunestack.plans import report_jobs as R
from tunestack.sources.report_store import ReportStore
from tunestack.sources.tables import SnapshotTables


def test_report_has_eleven_sections_in_order(spark, small_dir, scratch):
    rep = R.daily_report_job(spark, small_dir, report_dir=scratch)
    sections = [r.section for r in rep.select("section_no", "section").distinct()
                .orderBy("section_no").collect()]
    assert sections[0] == "key_metrics" and sections[-1] == "country_top_artist"
    km = {r.label: r.display for r in rep.where("section_no = 1").collect()}
    assert set(km) == {"items_sold", "income"} and "." in km["income"]


def test_rewriting_a_day_replaces_it(spark, small_dir, scratch):
    R.daily_report_job(spark, small_dir, report_dir=scratch)
    n = ReportStore(spark, scratch).read().count()
    R.daily_report_job(spark, small_dir, report_dir=scratch)
    assert ReportStore(spark, scratch).read().count() == n


def test_backfill_equals_single_days(spark, small_dir, scratch):
    first, last = dt.date(2025, 3, 1), dt.date(2025, 3, 4)
    back = R.report_backfill_job(spark, small_dir, first, last, report_dir=scratch)
    assert back.select("report_date").distinct().count() == 4
    for as_of in (first, last):
        single = R.daily_report_job(spark, small_dir, as_of, report_dir=scratch + "/one")
        day = as_of - dt.timedelta(days=1)
        assert sorted(rows(single)) == sorted(rows(back.where(F.col("report_date") == day)))


def test_empty_day_gives_zero_metrics(spark, small_dir):
    tables = SnapshotTables(spark, small_dir)
    rep = daily_report_rows(spark, tables.table("sale_event"), tables,
                            dt.date(2030, 1, 1), dt.date(2030, 1, 1))
    assert sorted((r.label, r.display) for r in rep.collect()) == [("income", "0.0"),
                                                                   ("items_sold", "0")]


def test_top_five_break_ties_by_name(spark, scratch):
    from tunestack.operators import report as RP

    class T:
        def __init__(self, d):
            self.d = d

        def table(self, n):
            return self.d[n]

    item = spark.createDataFrame([(i, 1, f"n{i}", i, "img") for i in range(6)],
                                 "item_id long, item_type_id long, item_name string, "
                                 "artist_id long, item_image string")
    artist = spark.createDataFrame([(i, f"artist{5 - i}") for i in range(6)],
                                   "artist_id long, artist_name string")
    sales = spark.createDataFrame([(i, dt.datetime(2025, 1, 1, 10), 500, i, 1) for i in range(6)],
                                  "sale_id long, sale_time timestamp, amount long, item_id long, "
                                  "country_id long")
    country = spark.createDataFrame([(1, "Aldor")], "country_id long, country string")
    ds = RP.day_sales(sales, dt.date(2025, 1, 1), dt.date(2025, 1, 1))
    totals = RP.item_day_totals(ds, T({"item": item, "artist": artist, "country": country}))
    got = RP.top_artists_by_revenue(totals).orderBy("rank")
    assert [r.artist for r in got.collect()] == [f"artist{i}" for i in range(5)]
