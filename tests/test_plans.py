"""Physical plans: pruning reaches the scan, Python runs only where it must."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tunestack.operators.filters import date_range_filter, previous_day_filter
from tunestack.plans import dashboard_jobs, report_jobs
from tunestack.sources.warehouse import Warehouse

PYTHON_NODES = ("MapInPandas", "PythonUDF", "ArrowEvalPython", "BatchEvalPython",
                "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filters_prune_stored_partitions(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = [(i, dt.datetime(2025, 6, 20 + i % 5, 12), 100, 1, 1) for i in range(20)]
    wh.append("sale_event", spark.createDataFrame(
        rows, "sale_id long, sale_time timestamp, amount long, item_id long, country_id long"))
    sales = wh.table("sale_event")
    day = previous_day_filter(sales, dt.date(2025, 6, 22))
    assert "(sale_date" in plan(day).split("PartitionFilters:")[1].split("]")[0]
    assert day.count() == 4
    rng = date_range_filter(sales, dt.date(2025, 6, 21), dt.date(2025, 6, 22))
    assert rng.count() == 8


@pytest.mark.parametrize("job", [
    report_jobs.top_artists_by_revenue_job, report_jobs.country_top_artist_job,
    dashboard_jobs.item_summary_job, dashboard_jobs.genre_country_share_job,
    dashboard_jobs.artist_summary_job,
])
def test_analytics_stay_in_the_jvm_and_prune_columns(spark, small_dir, job):
    p = plan(job(spark, small_dir))
    assert not any(node in p for node in PYTHON_NODES)
    assert "PushedFilters" in p and "sale_time" in p


def test_report_ranks_before_the_shuffle(spark, small_dir):
    p = plan(report_jobs.top_artists_by_sales_job(spark, small_dir))
    assert "WindowGroupLimit" in p


def test_whole_report_ranks_before_the_shuffle(spark, small_dir):
    from tunestack.operators.daily_report import daily_report_rows
    from tunestack.plans.params import ONE_DAY, resolve_as_of
    from tunestack.sources.tables import SnapshotTables

    tables = SnapshotTables(spark, small_dir)
    sales = tables.table("sale_event")
    day = resolve_as_of(sales) - ONE_DAY
    p = plan(daily_report_rows(spark, sales, tables, day, day))
    assert "WindowGroupLimit" in p


def test_batch_reads_only_its_own_stored_partitions(spark, scratch):
    from tunestack.operators.filters import present_values

    wh = Warehouse(spark, scratch)
    rows = [(i, dt.datetime(2025, 6, 20 + i % 5, 12), 100, 1, 1) for i in range(20)]
    wh.append("sale_event", spark.createDataFrame(
        rows, "sale_id long, sale_time timestamp, amount long, item_id long, country_id long"))
    batch = spark.createDataFrame([(dt.date(2025, 6, 21),), (dt.date(2025, 6, 23),),
                                   (dt.date(2025, 6, 23),)], "sale_date date")
    stored = wh.table("sale_event").where(present_values(batch, "sale_date"))
    assert "2025-06-23" in plan(stored).split("PartitionFilters:")[1].split("]")[0]
    assert stored.count() == 8
    empty = batch.where("sale_date is null")
    assert wh.table("sale_event").where(present_values(empty, "sale_date")).count() == 0


def test_hot_item_is_spread_over_tasks(spark, small_dir, scratch):
    """Facts in several files, one item with most of the sales: its join is split."""
    from tunestack import schemas
    from tunestack.operators import views as V
    from tunestack.sources.warehouse import Warehouse

    wh = Warehouse(spark, scratch).create()
    # Made up for the test: 300 items of one artist, nine sales in ten of the first.
    items = spark.range(300)
    wh.append("artist", spark.createDataFrame([(1, "a")], schemas.WAREHOUSE["artist"]))
    wh.append("country", spark.createDataFrame([(1, "Aldor")], schemas.WAREHOUSE["country"]))
    wh.append("genre", spark.createDataFrame([(1, "rock")], schemas.WAREHOUSE["genre"]))
    wh.append("item", items.selectExpr("id item_id", "1 item_type_id", "concat('i', id) item_name", "1 artist_id",
                                       "'' item_image"))
    wh.append("item_genre", items.selectExpr("id item_genre_id", "id item_id", "1 genre_id"))
    wh.append("sale_event", spark.range(0, 200_000, 1, 8).selectExpr(
        "id sale_id", "timestamp_seconds(1750000000 + id % 1000) sale_time", "id % 977 amount",
        "if(id % 10 < 9, 0, id % 300) item_id", "1 country_id"))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        for view in (V.sales_view, V.genre_sales_view):
            written = f"{scratch}/{view.__name__}"
            view(wh.table("sale_event"), wh).withColumn("task", F.spark_partition_id()).write.parquet(written)
            found = spark.read.parquet(written).groupBy("task").agg(
                F.count_if(F.col("item_name") == "i0").alias("hot"), F.count("*").alias("n")).collect()
            assert sum(r.n for r in found) == 200_000
            assert max(r.hot for r in found) < 90_000 and sum(r.hot for r in found) >= 180_000
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
