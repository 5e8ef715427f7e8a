"""Repairs of a damaged warehouse: what merges, what stays, and what a failure leaves behind."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from tunestack import schemas
from tunestack.operators.audit import constraint_audit
from tunestack.operators.repair import repair
from tunestack.sources.warehouse import Warehouse

AT = dt.datetime(2025, 6, 1, 12)
# Made up for the test: names, items, links and sales that overlapping loads stored twice.
DAMAGED = {
    "country": [(1, "Aldor"), (2, "Bel"), (7, "Aldor")],
    "genre": [(1, "rock"), (2, "jazz"), (9, "jazz")],
    "artist": [(1, "abba"), (5, "abba"), (6, "bee"), (6, "bee")],
    "item": [(1, 1, "Song", 5, "b.jpg"), (2, 1, "Song", 1, "a.jpg"), (3, 2, "Song", 1, "t.jpg"), (4, 1, "Alone", 6, "")],
    "item_genre": [(1, 1, 2), (2, 2, 9), (3, 2, 1), (4, 1, 1)],
    "sale_event": [(1, AT, 100, 1, 1), (2, AT, 100, 2, 7), (3, AT, 250, 2, 2), (4, AT, 100, 3, 1), (4, AT, 100, 3, 1)],
}


@pytest.fixture()
def damaged(spark, scratch) -> Warehouse:
    wh = Warehouse(spark, scratch).create()
    for table, values in DAMAGED.items():
        wh.append(table, spark.createDataFrame(values, schemas.WAREHOUSE[table]))
    return wh


def test_equal_things_merge_and_a_second_run_changes_nothing(damaged):
    expected = [(1, 1, 2, 350, 2), (3, 0, 1, 100, 0), (4, 0, 0, 0, 0)]
    assert sorted(rows(repair(damaged))) == expected
    assert constraint_audit(damaged).where("violations > 0").count() == 0
    assert sorted(rows(damaged.table("item"))) == [(1, 1, "Song", 1, "b.jpg"), (3, 2, "Song", 1, "t.jpg"),
                                                   (4, 1, "Alone", 6, "")]
    assert sorted(rows(damaged.table("replaced_id"))) == [
        ("artist", 5, 1), ("country", 7, 1), ("genre", 9, 2), ("item", 2, 1), ("item_genre", 2, 1),
        ("item_genre", 4, 3), ("sale_event", 2, 1)]
    epochs = damaged.epochs()
    assert sorted(rows(repair(damaged))) == [(i, 0, *rest) for i, _, *rest in expected]
    assert damaged.epochs() == epochs


def test_a_failed_repair_leaves_the_old_warehouse(damaged, monkeypatch):
    before = {t: sorted(rows(damaged.table(t))) for t in DAMAGED}
    append = Warehouse.append

    def stops_at_facts(self, name, df, epoch=None):
        if name == "sale_event":
            raise RuntimeError("stopped")
        append(self, name, df, epoch)

    monkeypatch.setattr(Warehouse, "append", stops_at_facts)
    with pytest.raises(RuntimeError, match="stopped"):
        repair(damaged)
    monkeypatch.undo()
    reopened = Warehouse(damaged.spark, damaged.root)
    assert {t: sorted(rows(reopened.table(t))) for t in DAMAGED} == before
    assert repair(reopened).agg(F.sum("merged")).first()[0] == 1


def test_empty_warehouse(spark, scratch):
    assert repair(Warehouse(spark, scratch).create()).count() == 0
