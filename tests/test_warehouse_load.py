"""Loading batches: idempotent reruns, crash recovery, identity rules, reset."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tunestack.operators import load as L
from tunestack.operators.audit import constraint_audit
from tunestack.operators.filters import present_values
from tunestack.sources.warehouse import Warehouse

CLEAN = ("poll_id long, item_pos int, sale_id long, polled_at timestamp, cents long, "
         "country string, artist string, at timestamp, type string, image string, url string, "
         "title string, genres array<string>")


def batch(spark, rows):
    return spark.createDataFrame(rows, CLEAN)


def rec(i, title, artist, genres, country="Aldor", kind="album", cents=1000, sec=0):
    t = dt.datetime(2025, 6, 25, 12, 0, sec)
    return (1, i, 1000 + i, t, cents, country, artist, t, kind, f"img{i}", f"https://x/{i}",
            title, genres)


def test_load_links_new_items_to_all_their_genres_and_rerun_adds_nothing(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    b = batch(spark, [rec(0, "Song", "ABBA", ["Rock", "Pop"]),
                      rec(1, "Song", "Abba", ["Jazz", "Soul", "Rock"]),
                      rec(2, "Other", "Bee", ["Rock"], country="Côte d'Ivoire")])
    first = L.load_batch(b, wh).added
    assert first == {"genre": 4, "artist": 2, "country": 2, "item": 2, "item_genre": 5,
                     "sale_event": 3}
    assert [r.artist_name for r in wh.table("artist").orderBy("artist_name").collect()] == \
        ["abba", "bee"]
    assert "Côte d'Ivoire" in [r.country for r in wh.table("country").collect()]
    again = L.load_batch(b, wh).added
    assert set(again.values()) == {0}
    audit = constraint_audit(wh)
    assert audit.where(F.col("violations") > 0).count() == 0


def test_same_title_two_artists_are_two_items(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    L.load_batch(batch(spark, [rec(0, "Intro", "a", ["Rock"]), rec(1, "Intro", "b", ["Rock"])]),
                 wh)
    assert wh.table("item").count() == 2


def test_known_item_gains_no_links(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    L.load_batch(batch(spark, [rec(0, "Song", "a", ["Rock"])]), wh)
    added = L.load_batch(batch(spark, [rec(5, "Song", "a", ["Jazz"], sec=5)]), wh).added
    assert added["genre"] == 1 and added["item_genre"] == 0 and added["sale_event"] == 1


def test_rerun_after_crash_between_items_and_links_finishes_links(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    b = L.fixed(batch(spark, [rec(0, "Song", "a", ["Rock", "Pop"])]))
    L.upsert_dimensions(L.batch_keys(b), wh, {})
    L.upsert_items(b, wh, {})          # the load stops here
    added = L.load_batch(b, wh).added  # rerun
    assert added["item"] == 0 and added["item_genre"] == 2 and added["sale_event"] == 1


def test_resent_sales_land_once_and_empty_batch_is_a_no_op(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    r = rec(0, "Song", "a", ["Rock"])
    resent = (2, 3) + r[2:]
    assert L.load_batch(batch(spark, [r, resent, r]), wh).added["sale_event"] == 1
    assert set(L.load_batch(batch(spark, []), wh).added.values()) == {0}


def test_late_sale_lands_in_its_own_day(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    late = list(rec(0, "Song", "a", ["Rock"]))
    late[7] = dt.datetime(2025, 6, 20, 23, 59, 59)
    L.load_batch(batch(spark, [tuple(late)]), wh)
    assert [r.sale_date for r in wh.read_own("sale_event").collect()] == [dt.date(2025, 6, 20)]


def test_reset_empties_data_tables_and_keeps_item_types(spark, scratch, small_dir):
    wh = Warehouse(spark, scratch, base_dir=small_dir).create()
    assert wh.table("sale_event").count() > 0
    wh.reset()
    assert all(wh.table(t).count() == 0 for t in
               ["sale_event", "item_genre", "item", "artist", "genre", "country"])
    assert wh.table("item_type").count() == 2
    wh.reset()
    assert wh.table("item_type").count() == 2


def test_identity_collisions_found_only_for_different_items(spark):
    from tunestack.operators.audit import identity_collisions
    cols = ("sale_id long, amount_paid_usd double, country string, artist_name string, "
            "utc_date double, item_type string, url string, art_url string")
    same = (1, 1.0, "A", "x", 1.5, "a", "u", "i")
    rows = [same, same, (2, 1.0, "A", "x", 1.5, "a", "u", "i"), (2, 2.0, "A", "x", 1.5, "a", "u", "i"),
            (3, None, None, None, None, None, None, None)]
    got = identity_collisions(spark.createDataFrame(rows, cols)).collect()
    assert [(r.sale_id, r.identities) for r in got] == [(2, 2)]


def test_reject_summary_and_clean_rows_add_up(spark, small_dir):
    from tunestack.operators.audit import reject_summary
    from tunestack.operators.clean import clean_rows
    from tunestack.operators.extract import sale_records
    from tunestack.plans.ingest_jobs import feed_events, marked_sales
    marked = marked_sales(spark, small_dir)
    rejected = sum(r.records for r in reject_summary(marked).collect())
    total = sale_records(feed_events(spark, small_dir)).count()
    assert clean_rows(marked).count() + rejected == total


def test_sale_identity_tells_fields_apart(spark):
    from tunestack.operators.extract import sale_identity
    cols = ("amount_paid_usd double, country string, artist_name string, utc_date double, "
            "item_type string, url string, art_url string")
    rows = [(1.0, "A", None, 1.5, "a", "u", "i"), (1.0, None, "A", 1.5, "a", "u", "i"),
            (1.0, "A", None, 1.5, "a", "u", "i"), (1.0, "A", None, 1.500001, "a", "u", "i"),
            (None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, cols)
    ids = [r.i for r in df.select(sale_identity(F.struct(*df.columns)).alias("i")).collect()]
    assert ids[0] == ids[2]
    assert len({ids[0], ids[1], ids[3], ids[4]}) == 4
    assert all(i >= 0 for i in ids)


def test_init_seeds_item_types_once_and_counts_every_table(spark, scratch, small_dir):
    from tunestack.plans.warehouse_jobs import ALL_TABLES, warehouse_init_job

    first = dict(warehouse_init_job(spark, small_dir, warehouse_dir=scratch).collect())
    again = dict(warehouse_init_job(spark, small_dir, warehouse_dir=scratch).collect())
    assert first == again and set(first) == set(ALL_TABLES)
    assert first["item_type"] == 2
    snapshot = spark.read.parquet(f"{small_dir}/wh_sale_event.parquet").count()
    assert first["sale_event"] == snapshot


def test_report_reads_the_loaded_warehouse(spark, small_dir, scratch):
    from tunestack.plans import dashboard_jobs, report_jobs, warehouse_jobs

    facts = warehouse_jobs.feed_to_warehouse_job(spark, small_dir, warehouse_dir=scratch)
    latest = facts.selectExpr("max(to_date(sale_time))").first()[0]
    as_of = latest + dt.timedelta(days=1)
    loaded = report_jobs.key_metrics_job(spark, small_dir, as_of=as_of, warehouse_dir=scratch).first()
    stored = report_jobs.previous_day_filter_job(spark, small_dir, as_of=as_of).count()
    new = facts.where(f"to_date(sale_time) = date'{latest}'").count()
    assert new > 0 and str(loaded.items_sold).replace(",", "") == str(stored + new)
    codes = dashboard_jobs.country_metric_lookup_job(spark, small_dir, warehouse_dir=scratch)
    assert codes.count() == codes.select("country_code").distinct().count()


def test_each_clean_sale_gets_one_item(spark, small_dir):
    from tunestack.plans import ingest_jobs, warehouse_jobs

    resolved = warehouse_jobs.fact_key_resolve_job(spark, small_dir)
    assert resolved.count() == ingest_jobs.clean_sales_job(spark, small_dir).count()


def test_dashboards_and_outbox_read_newly_loaded_sales(spark, small_dir, scratch):
    from tunestack.plans import dashboard_jobs as D
    from tunestack.plans.newsletter_jobs import report_outbox_job

    # A made-up sale on a day after all stored ones.
    day = dt.date(2031, 1, 2)
    at = dt.datetime(2031, 1, 2, 12)
    sale = (1, 0, 77, at, 1000, "Aldor", "new artist", at, "album", "img", "https://x/0", "New Song", ["Rock"])
    L.load_batch(batch(spark, [sale]), Warehouse(spark, f"{scratch}/wh", base_dir=small_dir).create())
    for job in (D.item_hourly_profile_job, D.item_summary_job, D.item_latest_price_job,
                D.item_top_countries_job, D.artist_summary_job, D.artist_top_items_job):
        own = {"artist": "new artist"} if job.__name__.startswith("artist") else {"item_name": "New Song"}
        assert job(spark, small_dir, warehouse_dir=f"{scratch}/wh", **own).count() > 0, job.__name__
    messages = report_outbox_job(spark, small_dir, warehouse_dir=f"{scratch}/wh", report_dir=f"{scratch}/report")
    assert {r.report_date for r in messages.select("report_date").distinct().collect()} == {day}
    report = spark.read.parquet(f"{scratch}/report").where(F.col("report_date") == F.lit(day))
    assert "new artist" in str(report.collect())


def test_two_loads_at_once_store_each_sale_once(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    Warehouse(spark, scratch).create()
    b = L.fixed(batch(spark, [rec(i, f"Song {i}", "a", ["Rock"], sec=i) for i in range(5)]))
    with ThreadPoolExecutor(2) as pool:
        added = list(pool.map(lambda _: L.load_batch(b, Warehouse(spark, scratch), fixed_input=True).added, range(2)))
    assert sorted(a["sale_event"] for a in added) == [0, 5]
    assert Warehouse(spark, scratch).table("sale_event").count() == 5


def test_sales_with_equal_hashes_are_all_kept(spark, scratch):
    # Made up for the test: three different sales that share a hash, one of them sent twice.
    wh = Warehouse(spark, scratch).create()
    sales = batch(spark, [rec(0, "Song", "a", ["Rock"], cents=c) for c in (100, 200, 300, 300)])
    checked = L.fixed(sales.withColumn("sale_check", F.col("cents")))
    assert L.load_batch(checked.where("cents < 250"), wh).added["sale_event"] == 2
    assert L.load_batch(checked, wh).added["sale_event"] == 1
    facts = wh.table("sale_event").collect()
    assert sorted(f.amount for f in facts) == [100, 200, 300] and len({f.sale_id for f in facts}) == 3


def test_an_append_that_stops_half_way_shows_nothing(spark, scratch):
    import pytest

    wh = Warehouse(spark, scratch).create()
    # Made up for the test: the second of two tasks fails.
    rows = spark.range(0, 100, 1, 2).select(F.col("id").alias("genre_id"), F.when(
        F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.lit("g")).alias("genre"))
    with pytest.raises(Exception, match="stopped"):
        wh.append("genre", rows)
    assert wh.table("genre").count() == 0


def test_a_load_finds_its_days_before_it_looks_up_items(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch).create()
    asked = []

    def watched(df, col):
        asked.append(df._jdf.queryExecution().executedPlan().toString())
        return present_values(df, col)

    monkeypatch.setattr(L, "present_values", watched)
    b = batch(spark, [rec(0, "Song", "a", ["Rock"]), rec(1, "Other", "b", ["Rock"])])
    assert L.load_batch(b, wh).added["sale_event"] == 2
    assert L.load_batch(b, wh).added["sale_event"] == 0
    assert len(asked) == 2 and not any("Join" in plan for plan in asked)
