"""Artists close to what sells, rising names, and refreshed genres and reports."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from tests.test_warehouse_load import batch, rec
from tunestack import schemas
from tunestack.operators import load as L
from tunestack.operators.discovery import artist_discovery
from tunestack.operators.genre_refresh import refresh_item_genres
from tunestack.plans import report_jobs as R
from tunestack.plans.newsletter_jobs import newsletter_delivery_job
from tunestack.plans.report_jobs import emerging_trends_job
from tunestack.plans.warehouse_jobs import ingest_responses
from tunestack.sources.outbox import queued
from tunestack.sources.warehouse import Warehouse


def test_scores_of_a_small_graph(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    sales = [rec(i, f"Song {i}", name, ["Rock"], sec=i) for i, name in enumerate(["a", "a", "a", "b"])]
    L.load_batch(batch(spark, sales), wh)
    at = dt.datetime(2025, 6, 1)
    # Made up for the test: lookup responses, the first one outdated, the last one a failure.
    lists = [(1, "A", at - dt.timedelta(1), ["x"]), (2, "A", at, ["B", "b", "a", "C", None]), (3, "c", at, ["A"])]
    bodies = [(i, a, t, json.dumps({"similarartists": {"artist": [{"name": n} if n else {} for n in names]}}))
              for i, a, t, names in lists] + [(4, "a", at + dt.timedelta(1), '{"error": 6}')]
    responses = spark.createDataFrame(bodies, "response_id long, artist string, fetched_at timestamp, body string")
    start, links = {"a": .75, "b": .25, "c": 0.}, {"a": ["b", "c"], "b": [], "c": ["a"]}
    score = dict(start)
    for _ in range(20):
        stuck = sum(score[n] for n in links if not links[n])
        score = {n: .15 * start[n] + .85 * (stuck * start[n] + sum(score[m] / len(links[m]) for m in links if n in links[m]))
                 for n in links}
    found = {r.artist: r for r in artist_discovery(wh.table("sale_event"), wh, responses).collect()}
    assert {n: r.sales for n, r in found.items()} == {"a": 3, "b": 1, "c": 0}
    assert {n: r.score for n, r in found.items()} == pytest.approx(score)
    assert sum(r.score for r in found.values()) == pytest.approx(1)
    nothing = artist_discovery(wh.table("sale_event").limit(0), wh, responses.limit(0))
    assert nothing.count() == 0


def test_recent_sales_sum_to_the_period(spark, small_dir):
    sales = spark.read.parquet(f"{small_dir}/wh_sale_event.parquet")
    trends = emerging_trends_job(spark, small_dir, as_of="2025-06-15", days=7)
    expected = sales.where("sale_time >= timestamp'2025-06-08 00:00:00Z' and sale_time < timestamp'2025-06-15 00:00:00Z'")
    assert trends.where("kind = 'artist'").agg(F.sum("recent_sales")).first()[0] == expected.count()
    assert trends.where("first_top_day >= date'2025-06-15'").count() == 0


def test_genres_follow_the_pages_and_other_items_stay(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    L.load_batch(batch(spark, [rec(0, "Song", "a", ["Rock", "Pop"]), rec(1, "Other", "b", ["Soul"])]), wh)
    now = L.fixed(batch(spark, [rec(2, "Song", "A", ["Pop", "Jazz"]), rec(3, "Song", "a", ["JAZZ"])]))
    item = wh.table("item").where("item_name = 'Song'").first().item_id
    others = sorted(rows(wh.table("item_genre").where(F.col("item_id") != item)))
    assert sorted(rows(refresh_item_genres(now, wh))) == [(item, "jazz", "added"), (item, "pop", "kept"),
                                                          (item, "rock", "removed")]
    assert {r.change for r in refresh_item_genres(now, wh).collect()} == {"kept"}
    linked = wh.table("item_genre").join(wh.table("genre"), "genre_id")
    assert sorted(r.genre for r in linked.where(F.col("item_id") == item).collect()) == ["jazz", "pop"]
    assert sorted(rows(wh.table("item_genre").where(F.col("item_id") != item))) == others


def test_days_loaded_before_a_failure_are_reported_by_the_next_run(spark, scratch, monkeypatch):
    wh = Warehouse(spark, f"{scratch}/wh").create()
    L.load_batch(batch(spark, [rec(0, "Song", "a", ["Rock"])]), wh)
    with monkeypatch.context() as broken:
        broken.setattr(R.ReportStore, "write", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            R.refresh_reports(spark, wh, f"{scratch}/reports")
    late = list(rec(1, "Song", "a", ["Rock"]))
    late[7] = dt.datetime(2025, 6, 20, 12)
    L.load_batch(batch(spark, [tuple(late)]), wh)

    def sold(report):
        return {(r.report_date, r.value) for r in report.where("label = 'items_sold'").collect()}

    assert sold(R.refresh_reports(spark, wh, f"{scratch}/reports")) == {(dt.date(2025, 6, 20), 1), (dt.date(2025, 6, 25), 1)}
    assert R.refresh_reports(spark, wh, f"{scratch}/reports").count() == 0
    L.load_batch(batch(spark, [rec(5, "Song", "a", ["Rock"], sec=9)]), wh)
    assert sold(R.refresh_reports(spark, wh, f"{scratch}/reports")) == {(dt.date(2025, 6, 25), 2)}


def test_overlapping_ranges_queue_each_message_once(spark, small_dir, scratch):
    box = dict(outbox_dir=f"{scratch}/outbox", report_dir=f"{scratch}/report")
    first = newsletter_delivery_job(spark, small_dir, "2025-06-20", "2025-06-23", **box)
    n = first.count()
    newsletter_delivery_job(spark, small_dir, "2025-06-22", "2025-06-25", **box)
    newsletter_delivery_job(spark, small_dir, "2025-06-22", "2025-06-25", **box)
    messages = queued(spark, box["outbox_dir"])
    assert messages.count() == messages.select("report_date", "subscriber_email").distinct().count() > n > 0
    assert messages.select("report_date").distinct().count() == 6


def test_responses_are_accounted_for(spark, small_dir, scratch):
    pages = spark.read.parquet(f"{small_dir}/product_pages.parquet")
    feed = spark.read.schema(schemas.FEED_EVENTS).parquet(f"{small_dir}/feed_events.parquet")
    usable = pages.where("status = 200 and html like '%trackTitle%'").select("url")
    event = (feed.where("event_type = 'sale' and size(items) = 1 and items[0].item_type in ('a', 't')")
             .join(usable, F.col("items")[0]["url"] == F.col("url"), "left_semi")
             .select(F.to_json(F.struct("event_type", "items")).alias("e")).first().e)
    at = dt.datetime(2025, 6, 30)
    # Made up for the test: a sale sent three times, first in a response that is cut off.
    body = '{"events": [%s, {"event_type": null, "items": []}]}' % event
    texts = [(1, at, body[:len(body) // 2]), (2, at, body), (3, at, body), (4, at, "{}"), (5, at, None), (6, at, '{"events": []}')]
    responses = spark.createDataFrame(texts, "poll_id long, polled_at timestamp, body string")
    places = dict(warehouse_dir=f"{scratch}/wh", quarantine_dir=f"{scratch}/unreadable")
    found = {r.poll_id: tuple(r)[1:] for r in ingest_responses(spark, responses, small_dir, **places).collect()}
    clean = found[2][3]
    assert found == {1: (False, 0, 0, 0, 0), 2: (True, 2, 1, clean, clean), 3: (True, 2, 1, clean, 0),
                     4: (False, 0, 0, 0, 0), 5: (False, 0, 0, 0, 0), 6: (True, 0, 0, 0, 0)}
    assert sorted(rows(spark.read.parquet(places["quarantine_dir"]).select("poll_id"))) == [(1,), (4,), (5,)]
    again = ingest_responses(spark, responses, small_dir, **places)
    assert again.agg(F.sum("loaded")).first()[0] == 0
