"""Merging of genres and artists stored under several names."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import rows
from tunestack import schemas
from tunestack.operators.merge import merge_artists, merge_genres, smallest_reachable
from tunestack.sources.warehouse import Warehouse

AT = dt.datetime(2025, 6, 1, 12)
# Made up for the test: spellings of one genre, and artists that share releases in a chain.
STORED = {
    "country": [(1, "Aldor")],
    "genre": [(1, "hip-hop"), (2, "hip hop"), (3, "drum & bass"), (4, "dnb"), (5, "&"), (6, "!"), (7, "jazz"), (8, None)],
    "artist": [(1, "ana"), (2, "ana b"), (3, "a. b"), (4, "various"), (5, "solo"), (6, "noimage")],
    "item": [(1, 1, "One", 1, "one.jpg"), (2, 1, "One", 2, "one.jpg"), (3, 2, "Two", 2, "two.jpg"),
             (4, 2, "Two", 3, "two.jpg"), (5, 1, "One", 4, "one.jpg"), (6, 2, "One", 5, "one.jpg"),
             (7, 1, "Bare", 5, ""), (8, 1, "Bare", 6, "")],
    "item_genre": [(1, 1, 1), (2, 1, 2), (3, 2, 2), (4, 3, 3), (5, 4, 4), (6, 5, 5), (7, 6, 8)],
    "sale_event": [(1, AT, 100, 1, 1), (2, AT, 100, 2, 1), (3, AT, 250, 2, 1), (4, AT, 100, 4, 1), (5, AT, 100, 4, 1),
                   (6, AT, 300, 6, 1)],
}


@pytest.fixture()
def stored(spark, scratch) -> Warehouse:
    wh = Warehouse(spark, scratch).create()
    for table, values in STORED.items():
        wh.append(table, spark.createDataFrame(values, schemas.WAREHOUSE[table]))
    return wh


def test_spellings_of_a_genre_merge(stored):
    assert sorted(rows(merge_genres(stored))) == [
        ("!", 0, "!", 0), ("&", 1, "&", 1), ("dnb", 1, "dnb", 2), ("drum & bass", 1, "dnb", 2),
        ("hip hop", 2, "hip hop", 2), ("hip-hop", 1, "hip hop", 2), ("jazz", 0, "jazz", 0)]
    assert sorted((i, g) for _, i, g in rows(stored.table("item_genre"))) == [
        (1, 2), (2, 2), (3, 4), (4, 4), (5, 5), (6, 8)]
    assert sorted(rows(stored.table("replaced_name"))) == [
        ("genre", "drum & bass", "dnb"), ("genre", "hip-hop", "hip hop")]
    epochs = stored.epochs()
    assert all(r.genre == r.merged_genre for r in merge_genres(stored).collect()) and stored.epochs() == epochs


def test_artists_that_share_releases_merge_with_their_items(stored):
    assert sorted(rows(merge_artists(stored))) == [
        ("a. b", 2, "a. b", 5), ("ana", 1, "a. b", 5), ("ana b", 2, "a. b", 5), ("noimage", 0, "noimage", 0),
        ("solo", 1, "solo", 1), ("various", 0, "various", 0)]
    assert sorted((r.item_id, r.artist_id) for r in stored.table("item").collect()) == [
        (1, 3), (3, 3), (5, 4), (6, 5), (7, 5), (8, 6)]
    assert sorted((r.sale_id, r.item_id) for r in stored.table("sale_event").collect()) == [
        (1, 1), (2, 1), (3, 1), (4, 3), (5, 3), (6, 6)]
    assert sorted((r.item_id, r.genre_id) for r in stored.table("item_genre").collect()) == [
        (1, 1), (1, 2), (3, 3), (3, 4), (5, 5), (6, 8)]
    epochs = stored.epochs()
    assert sorted(rows(merge_artists(stored))) == [
        ("a. b", 5, "a. b", 5), ("noimage", 0, "noimage", 0), ("solo", 1, "solo", 1), ("various", 0, "various", 0)]
    assert stored.epochs() == epochs


def test_a_failed_merge_leaves_the_old_warehouse(stored, monkeypatch):
    before = {t: sorted(rows(stored.table(t)), key=str) for t in STORED}
    append = Warehouse.append

    def stops_at_facts(self, name, df, epoch=None):
        if name == "sale_event":
            raise RuntimeError("stopped")
        append(self, name, df, epoch)

    monkeypatch.setattr(Warehouse, "append", stops_at_facts)
    with pytest.raises(RuntimeError, match="stopped"):
        merge_artists(stored)
    reopened = Warehouse(stored.spark, stored.root)
    assert {t: sorted(rows(reopened.table(t)), key=str) for t in STORED} == before


def test_long_chains_have_one_family(spark):
    chain = [f"n{i * 37 % 100:03}" for i in range(100)]
    pairs = spark.createDataFrame(list(zip(chain, chain[1:])) + [("x", "y"), ("z", "z")], "a string, b string")
    assert dict(smallest_reachable(pairs).collect()) == {n: "n000" for n in chain if n != "n000"} | {"y": "x"}


def test_empty_warehouse(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    assert merge_genres(wh).count() == merge_artists(wh).count() == 0
