"""Streams equal their batch counterparts, across a restart."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from tests.helpers import rows
from tunestack.operators import clean as C
from tunestack.operators import extract as E
from tunestack.plans import stream_jobs as S
from tunestack.plans import warehouse_jobs as W
from tunestack.plans.ingest_jobs import feed_events, marked_sales
from tunestack.streaming import metrics as M
from tunestack.streaming import waiting as P


def land(spark, small_dir, landing, lo, hi):
    feed = spark.read.parquet(os.path.join(small_dir, "feed_events.parquet"))
    feed.where((F.col("poll_id") >= lo) & (F.col("poll_id") < hi)).coalesce(1) \
        .write.mode("append").parquet(landing)


def test_stream_ingest_equals_batch_across_restart(spark, small_dir, scratch):
    landing, run = f"{scratch}/landing", f"{scratch}/run"
    polls = list(spark.read.parquet(f"{small_dir}/feed_events.parquet")
                 .agg(F.min("poll_id"), F.max("poll_id")).collect()[0])
    mid = (polls[0] + polls[1]) // 2
    land(spark, small_dir, landing, polls[0], mid)
    land(spark, small_dir, landing, mid, mid + 10)
    first = S.stream_ingest_job(spark, small_dir, feed_path=landing, max_files_per_trigger=1,
                                run_dir=run).count()
    land(spark, small_dir, landing, mid + 10, polls[1] + 1)
    streamed = S.stream_ingest_job(spark, small_dir, feed_path=landing, max_files_per_trigger=1,
                                   run_dir=run)
    batch = W.feed_to_warehouse_job(spark, small_dir)
    assert 0 < first < streamed.count()
    assert sorted(rows(streamed)) == sorted(rows(batch))


def test_stream_daily_metrics_plus_late_equals_all(spark, small_dir, scratch):
    streamed = S.stream_daily_metrics_job(spark, small_dir, run_dir=scratch)
    clean = C.clean_rows(marked_sales(spark, small_dir))
    assert sorted(rows(streamed)) == sorted(rows(M.on_time_metrics_batch(clean)))
    late = S.late_sales_missed_job(spark, small_dir)
    total = (M.first_arrivals(clean).groupBy("day").agg(F.count(F.lit(1)).alias("n")))
    both = streamed.join(late, "day").join(total, "day", "left").fillna(0, ["n"])
    for r in both.collect():
        assert r.items_sold + r.late_sales == r.n


def test_streams_count_a_resent_sale_once(spark, small_dir, scratch):
    landing = f"{scratch}/landing"
    polls = list(spark.read.parquet(f"{small_dir}/feed_events.parquet")
                 .agg(F.min("poll_id"), F.max("poll_id")).collect()[0])
    mid = (polls[0] + polls[1]) // 2
    land(spark, small_dir, landing, polls[0], mid)
    land(spark, small_dir, landing, polls[0], polls[1] + 1)  # the first half arrives twice
    streamed = S.stream_daily_metrics_job(spark, small_dir, feed_path=landing,
                                          max_files_per_trigger=1, run_dir=f"{scratch}/m")
    clean = C.clean_rows(marked_sales(spark, small_dir))
    assert sorted(rows(streamed)) == sorted(rows(M.on_time_metrics_batch(clean)))
    check_heavy_hitters(spark, small_dir, S.artist_heavy_hitters_job(
        spark, small_dir, feed_path=landing, max_files_per_trigger=1, run_dir=f"{scratch}/h"))


def test_heavy_hitters_bounds(spark, small_dir, scratch):
    check_heavy_hitters(spark, small_dir,
                        S.artist_heavy_hitters_job(spark, small_dir, run_dir=scratch))


def check_heavy_hitters(spark, small_dir, found):
    got = {r.artist: r.est_sales for r in found.collect()}
    records = E.sale_records(feed_events(spark, small_dir)).where(F.col("artist").isNotNull())
    exact = {r.a: r.n for r in records.dropDuplicates(["sale_id"])
             .groupBy(F.lower("artist").alias("a")).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    for artist, count in exact.items():
        if count >= 0.01 * n:
            assert artist in got
        if count < 0.005 * n:
            assert artist not in got
    for artist, est in got.items():
        assert abs(est - exact[artist]) <= 0.005 * n


def test_misra_gries_merge_never_overcounts(spark):
    counts = spark.createDataFrame([(f"a{i}", i + 1) for i in range(50)], "artist string, est long")
    empty = spark.createDataFrame([], "artist string, est long")
    merged = {r.artist: r.est for r in M.merge_summary(empty, counts, 9).collect()}
    assert len(merged) <= 9
    assert all(merged[a] <= int(a[1:]) + 1 for a in merged)
    assert all(int(a[1:]) + 1 - merged[a] <= 1275 / 10 for a in merged)


def test_poll_windows_count_distinct_sales(spark, small_dir):
    win = S.poll_windows_job(spark, small_dir)
    records = E.sale_records(feed_events(spark, small_dir)).where(F.col("at").isNotNull())
    assert win.agg(F.sum("sales")).collect()[0][0] == records.select("sale_id").distinct().count()
    assert win.where(F.unix_timestamp("window_start") % 300 != 0).count() == 0


def test_sales_wait_for_their_page(spark, small_dir, scratch):
    feed = spark.read.parquet(f"{small_dir}/feed_events.parquet")
    pages = spark.read.parquet(f"{small_dir}/product_pages.parquet")
    noon = pages.selectExpr("percentile_approx(fetched_at, 0.5)").first()[0]
    run = dict(feed_path=f"{scratch}/feed", pages_path=f"{scratch}/pages", run_dir=f"{scratch}/run",
               warehouse_dir=f"{scratch}/wh")
    feed.write.parquet(run["feed_path"])
    pages.where(F.col("fetched_at") < F.lit(noon)).write.parquet(run["pages_path"])
    early = S.late_page_ingest_job(spark, small_dir, **run).toPandas()
    pages.where(F.col("fetched_at") >= F.lit(noon)).write.mode("append").parquet(run["pages_path"])
    late = S.late_page_ingest_job(spark, small_dir, **run).toPandas()
    assert len(early) and len(late) and S.late_page_ingest_job(spark, small_dir, **run).count() == 0
    whole = S.late_page_ingest_job(spark, small_dir).toPandas()
    both = pd.concat([early, late])
    assert sorted(both.sale_id) == sorted(whole.sale_id)
    assert (whole.loaded_at >= whole.arrived_at).all()
    assert {r.sale_id for r in W.feed_to_warehouse_job(spark, small_dir).collect()} <= set(whole.sale_id)
    again = both.merge(whole, on="sale_id")
    assert (again.loaded_at_x == again.loaded_at_y).all() and (again.item_name_x == again.item_name_y).all()
    reasons = spark.read.parquet(f"{scratch}/run/rejects")
    assert reasons.count() == reasons.select("sale_id", "sale_check").distinct().count() > 0
    assert reasons.where("reason in ('title', 'genres')").count() == 0


def test_a_sale_gets_the_first_usable_page_from_its_polling_on(spark):
    # Made up for the test: all orders of usable (u) and unusable (-) fetches at times 10, 20, 30 and 40.
    fetches = {f"{n:04b}".replace("1", "u").replace("0", "-"): (10, 20, 30, 40) for n in range(16)}
    polls = [None, 5, 10, 15, 20, 29, 30, 35, 40, 45]
    versions = spark.createDataFrame([(url, t, "title" if url[i] == "u" else None)
                                      for url, times in fetches.items() for i, t in enumerate(times)],
                                     "url string, fetched_at int, clean_title string")
    sales = spark.createDataFrame([(url, p) for url in [*fetches, None, "no page"] for p in polls],
                                  "url string, polled_at int")
    found = sales.join(P.usable_periods(versions), P.served(), "left").select("url", "polled_at", "fetched_at")

    def expected(url, polled):
        """The first version that is usable at or after the polling: one still valid then, or a later one."""
        ends = (20, 30, 40, None)
        if url not in fetches:
            return None
        if polled is None:
            return 40 if url[3] == "u" else None
        return next((t for t, end, u in zip(fetches[url], ends, url) if u == "u" and (end is None or end > polled)), None)

    assert sorted(rows(found), key=repr) == sorted(
        [(url, p, expected(url, p)) for url in [*fetches, None, "no page"] for p in polls], key=repr)


def test_late_sales_meet_their_moments_once(spark, small_dir):
    """The result joins the new facts with their moments, items, artists and countries, and nothing twice."""
    facts = S.late_page_ingest_job(spark, small_dir)
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join ") == 4
