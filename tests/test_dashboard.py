"""Dashboard jobs that pre-aggregate equal their row-level definitions."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tunestack.operators import explore as X
from tunestack.operators import views as V
from tunestack.plans import dashboard_jobs as D
from tunestack.sources.tables import SnapshotTables


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("kind", [None, "artist", "genre", "item"])
def test_choices_from_sold_items_equal_choices_from_sale_rows(spark, small_dir, odd_dir,
                                                              which, kind):
    data_dir = small_dir if which == "small" else odd_dir
    tables = SnapshotTables(spark, data_dir)
    sales = tables.table("sale_event")
    rows = X.distinct_choices(V.sales_view(sales, tables), V.genre_sales_view(sales, tables),
                              kind)
    got = D.distinct_choices_job(spark, data_dir, kind=kind)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, rows.collect()),
                                                                key=str)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_country_genre_counts_equal_counted_view_rows(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    tables = SnapshotTables(spark, data_dir)
    sales = tables.table("sale_event")
    rows = (V.country_genre_view(sales, tables).groupBy("country", "genre")
            .agg(F.count(F.lit(1)).alias("rows")))
    counts = V.country_genre_counts(sales, tables)
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(map(tuple, rows.collect()),
                                                                   key=str)


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("kind", ["item", "artist", "genre"])
def test_series_from_counts_equal_series_from_sale_rows(spark, small_dir, odd_dir, which,
                                                        kind):
    data_dir = small_dir if which == "small" else odd_dir
    tables = SnapshotTables(spark, data_dir)
    sales = tables.table("sale_event")
    view = V.genre_sales_view(sales, tables) if kind == "genre" else V.sales_view(sales, tables)
    named = X._named(view, kind)

    def same(a, b):
        return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)

    assert same(D.daily_sales_series_job(spark, data_dir, kind=kind),
                X.daily_sales_series(named))
    assert same(D.top_daily_series_job(spark, data_dir, kind=kind), X.top_daily_series(named))
    some = [r.name for r in named.select("name").distinct().limit(2).collect()]
    assert same(D.daily_sales_series_job(spark, data_dir, kind=kind, names=some),
                X.daily_sales_series(named, some))


def test_sales_are_dealt_by_key_before_they_are_deduplicated(spark, capsys):
    at = dt.datetime(2025, 6, 1)
    rows = [(*row, "x", "Peru", at, "Song") for row in ((2, 1, "b.jpg", 5), (1, 2, "c.jpg", 5), (3, 1, "a.jpg", 6))]
    detail = spark.createDataFrame(rows, "sale_id long, item_type long, item_image string, amount long, "
                                         "artist string, country string, sale_time timestamp, item_name string")
    dedup = X.sale_dedup(detail)
    dedup.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange"):]  # nothing is grouped where rows were joined
    X.item_latest_price(dedup).explain()
    plan = capsys.readouterr().out
    assert "item_image" not in plan[:plan.index("Scan")]
    assert {(r.sale_id, r.item_type, r.item_image, r.amount) for r in dedup.collect()} == {
        (1, 2, "c.jpg", 5), (3, 1, "a.jpg", 6)}


@pytest.mark.parametrize("job", [D.artist_top_items_job, D.item_hourly_profile_job, D.item_top_countries_job])
def test_more_sales_make_more_tasks(spark, small_dir, monkeypatch, capsys, job):
    sales = SnapshotTables(spark, small_dir).table("sale_event").where("sale_time is not null").count()
    monkeypatch.setattr(X, "SALES_PER_TASK", sales // 20)
    job(spark, small_dir).explain()
    tasks = -(-sales // (sales // 20))
    assert f", {tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out  # not the session's number of partitions


@pytest.mark.parametrize("job", [D.item_hourly_profile_job, D.item_top_countries_job])
def test_more_sales_make_more_tasks_of_the_join(spark, small_dir, monkeypatch, capsys, job):
    few = sorted(map(tuple, job(spark, small_dir).collect()))
    sales = SnapshotTables(spark, small_dir).table("sale_event").where("sale_time is not null")
    total = sales.count()
    monkeypatch.setattr(V, "SALES_PER_JOIN", total // 30)
    assert sales.groupBy("item_id").count().where(f"count > {total // 30}").count()  # more than one task's share
    many = job(spark, small_dir)
    many.explain()
    plan = capsys.readouterr().out
    tasks = -(-total // (total // 30))
    assert len(re.findall(rf"hashpartitioning\(item_id#\d+L, piece#\d+L, {tasks}\)", plan)) == 2
    assert sorted(map(tuple, many.collect())) == few


def test_sales_stream_past_their_items(spark, small_dir, capsys):
    tables = SnapshotTables(spark, small_dir)
    V.detail_view(tables.table("sale_event"), tables, with_genre=False).explain()
    assert "ShuffledHashJoin [item_id" in capsys.readouterr().out  # a hot item's sales are not sorted in one task


@pytest.mark.parametrize("which", ["small", "odd"])
def test_artist_genre_counts_equal_counted_view_rows(spark, small_dir, odd_dir, which, capsys):
    data_dir = small_dir if which == "small" else odd_dir
    tables = SnapshotTables(spark, data_dir)
    sales = tables.table("sale_event")
    rows = V.detail_view(sales, tables).groupBy("artist", "genre").agg(F.count(F.lit(1)).alias("rows"))
    counts = V.artist_genre_counts(sales, tables)
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    D.artist_summary_job(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert "partial_count(1)" in plan[plan.index("Generate explode"):]  # sales are counted before they meet genres
