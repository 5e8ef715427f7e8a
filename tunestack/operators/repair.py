"""Repair of a warehouse in which overlapping loads stored things twice.

Members go first (countries, genres, artists by name), then the items that thereby
become equal, then links and sales.  Of equal rows the one with the lowest id stays,
and references to the others move to it.  All changed tables are put in use
together, with a log of the replaced ids.

A repaired warehouse has one row per (time, amount, item, country) of a sale.  Two sales
that agree in all four count as replays of one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.operators.load import ITEM_KEY, fixed

#: What makes rows of a table equal, and the tables that its other ids point to; parents first.
EQUAL_BY = {"country": ["country"], "genre": ["genre"], "artist": ["artist_name"], "item": ITEM_KEY,
            "item_genre": ["item_id", "genre_id"], "sale_event": ["sale_time", "amount", "item_id", "country_id"]}
PARENTS = {"item": ["artist"], "item_genre": ["item", "genre"], "sale_event": ["item", "country"]}


def id_column(table: str) -> str:
    return "sale_id" if table == "sale_event" else f"{table}_id"


def replaced_ids(rows: DataFrame, table: str) -> DataFrame:
    """``removed_id, kept_id`` of rows that have an equal one with a lower id.

    Groups are counted before anything is joined, and only those of two rows or more
    meet the table again, so this stays small beside the table.
    """
    own, key = id_column(table), EQUAL_BY[table]
    groups = rows.groupBy(*key).agg(F.min(own).alias("kept_id"), F.count("*").alias("copies")).where("copies > 1")
    return rows.join(groups, key).select(F.col(own).alias("removed_id"), "kept_id")


def redirected(rows: DataFrame, parent: str, replaced: DataFrame) -> DataFrame:
    """``rows`` with each replaced id of ``parent`` exchanged for the one that stays."""
    own = id_column(parent)
    moved = replaced.where("removed_id != kept_id").distinct()
    return (rows.join(moved, rows[own] == moved["removed_id"], "left")
            .withColumn(own, F.coalesce("kept_id", own)).drop("removed_id", "kept_id"))


def one_of_each(rows: DataFrame, table: str) -> DataFrame:
    """Of equal rows the one with the lowest id, and with ``copies``, their number."""
    key = EQUAL_BY[table]
    rest = [id_column(table), *[c for c in rows.columns if c not in (*key, id_column(table), "sale_date")]]
    return rows.groupBy(*key).agg(F.min(F.struct(*rest)).alias("first"), F.count("*").alias("copies")).select(
        *key, "first.*", "copies")


def repair(wh) -> DataFrame:
    """Repair the warehouse; one row per remaining item.

    ``merged`` counts the stored items folded into it, ``sales``, ``revenue_cents`` and
    ``genres`` what remains of its sales and links.  A sound warehouse is not written to.
    """
    with wh.writing():
        wh.refresh()
        rows, replaced, changed = {}, {}, []
        for table in EQUAL_BY:
            rows[table] = wh.stored(table)
            for parent in PARENTS.get(table, []):
                if parent in changed:
                    rows[table] = redirected(rows[table], parent, replaced[parent])
            replaced[table] = fixed(replaced_ids(rows[table], table))
            if not replaced[table].isEmpty() or any(p in changed for p in PARENTS.get(table, [])):
                changed.append(table)
        merged = fixed(one_of_each(rows["item"], "item").select("item_id", (F.col("copies") - 1).alias("merged")))
        if changed:
            log = [wh.table("replaced_id")] + [
                replaced[t].where("removed_id != kept_id").select(F.lit(t).alias("table_name"), "removed_id", "kept_id")
                for t in changed]
            wh.replace({t: one_of_each(rows[t], t) for t in changed}
                       | {"replaced_id": reduce(DataFrame.unionByName, log)})
    sales = wh.table("sale_event").groupBy("item_id").agg(
        F.count("*").alias("sales"), F.sum("amount").alias("revenue_cents"))
    genres = wh.table("item_genre").groupBy("item_id").agg(F.count("*").alias("genres"))
    return merged.join(sales, "item_id", "left").join(genres, "item_id", "left").na.fill(
        0, ["sales", "revenue_cents", "genres"])
