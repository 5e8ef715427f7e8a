"""Merging of stored genres and artists that go by several names.

Names that belong together form a family.  The one with most items or sales stands for
all; ties go to the first in ascending order.  References move to it, all changed tables
are put in use together, and each replaced name is logged with its successor.

A later load that brings a replaced name stores it again; merging again folds it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestack.functions.text import clean_artist
from tunestack.operators.load import fixed
from tunestack.operators.repair import id_column, one_of_each, redirected, replaced_ids

#: Genre names without blanks and marks that mean one genre, by the name they share.
SAME_GENRE = {"drumbass": "dnb", "drumnbass": "dnb", "rb": "rnb"}
RELEASE = ["item_name", "item_type_id", "item_image"]


def genre_family(genre: Column) -> Column:
    """What spellings of one genre share; a name without letters and digits is by itself."""
    core = F.regexp_replace(F.lower(genre), r"[^\p{L}\p{Nd}]", "")
    shared = core
    for spelling, name in SAME_GENRE.items():
        shared = F.when(core == spelling, name).otherwise(shared)
    return F.when(core == "", genre).otherwise(shared)


def smallest_reachable(pairs: DataFrame) -> DataFrame:
    """``name, family``: the first name that each name of ``pairs`` (``a, b``) is linked to, over any distance.

    Two steps alternate until nothing changes: a name's later neighbours move to its first
    one, then its earlier ones do.  Chains of names shorten by about half each time.
    Names that are first themselves are left out.
    """
    def downward(links: DataFrame) -> DataFrame:
        return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    links, changed = fixed(downward(pairs)), True
    while changed:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.least("a", F.min("b")).alias("first"))
        later = downward(both.join(first, "a").where("b > a").select(F.col("b").alias("a"), F.col("first").alias("b")))
        first = later.groupBy("a").agg(F.min("b").alias("first"))
        earlier = later.join(first, "a").select(F.col("b").alias("a"), F.col("first").alias("b"))
        after = fixed(downward(earlier.unionByName(first.withColumnRenamed("first", "b"))))
        changed = not (after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty())
        links = after
    return links.select(F.col("a").alias("name"), F.col("b").alias("family"))


def artist_families(artists: DataFrame, items: DataFrame) -> DataFrame:
    """``name, family`` of artists that share a release with another name, directly or through others.

    A release is an item's name, type and image.  Items without an image and names that
    stand for various artists link nothing.
    """
    credits = (items.where("item_image != ''").join(artists, "artist_id")
               .where(clean_artist("artist_name").isNotNull()).select(*RELEASE, F.col("artist_name").alias("a")).distinct())
    shared = credits.groupBy(*RELEASE).agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last")
    return smallest_reachable(credits.join(shared, RELEASE).select("a", "b"))


def with_successor(names: DataFrame, weight: str) -> DataFrame:
    """``names`` (``name, family`` and a weight) with ``kept``, the name that stands for the family."""
    best = names.groupBy("family").agg(F.min(F.struct(-F.col(weight), "name")).alias("best"))
    return names.join(best.select("family", F.col("best.name").alias("kept")), "family")


def replaced_members(members: DataFrame, names: DataFrame) -> DataFrame:
    """``removed_id, kept_id`` of ``members`` (``id, name``) that give way to another one."""
    rows = members.join(names.select("name", "family", "kept"), "name")
    kept = rows.where("name = kept").groupBy("family").agg(F.min("id").alias("kept_id"))
    return rows.join(kept, "family").where("id != kept_id").select(F.col("id").alias("removed_id"), "kept_id").distinct()


def put_in_use(wh, table: str, names: DataFrame, replaced: DataFrame, changed: dict[str, DataFrame]) -> None:
    """Replace ``changed`` tables, drop the replaced members of ``table``, and log their names and ids."""
    own = id_column(table)
    log = names.where("name != kept").select(
        F.lit(table).alias("table_name"), F.col("name").alias("removed_name"), F.col("kept").alias("kept_name"))
    ids = replaced.select(F.lit(table).alias("table_name"), "removed_id", "kept_id")
    wh.replace(changed | {
        table: wh.stored(table).join(replaced.select(F.col("removed_id").alias(own)), own, "left_anti"),
        "replaced_name": wh.table("replaced_name").unionByName(log),
        "replaced_id": wh.table("replaced_id").unionByName(ids)})


def merge_genres(wh) -> DataFrame:
    """Merge genres that differ only in spelling; ``genre, items, merged_genre, merged_items`` of every name before.

    ``items`` counts the distinct items of a spelling, ``merged_items`` those of its whole
    family.  Genres without a name stay as they are.  If nothing merges, nothing is written.
    """
    with wh.writing():
        wh.refresh()
        links = wh.stored("item_genre")
        members = wh.stored("genre").where("genre is not null").select(F.col("genre_id").alias("id"), F.col("genre").alias("name"))
        linked = (members.withColumn("family", genre_family(F.col("name")))
                  .join(links.select(F.col("genre_id").alias("id"), "item_id"), "id", "left")
                  .select("family", "name", "item_id").distinct())
        names = fixed(with_successor(linked.groupBy("family", "name").agg(F.count("item_id").alias("items")), "items"))
        merged = linked.groupBy("family").agg(F.count_distinct("item_id").alias("merged_items"))
        result = fixed(names.join(merged, "family").select(
            F.col("name").alias("genre"), "items", F.col("kept").alias("merged_genre"), "merged_items"))
        replaced = fixed(replaced_members(members, names))
        if not replaced.isEmpty():
            put_in_use(wh, "genre", names, replaced,
                       {"item_genre": one_of_each(redirected(links, "genre", replaced), "item_genre")})
    return result


def merge_artists(wh) -> DataFrame:
    """Merge artists that share releases; ``artist, sales, merged_artist, merged_sales`` of every name before.

    Items that thereby become equal merge too, with their genres; all sales stay, replays
    included.  Artists without a name stay as they are.  If nothing merges, nothing is written.
    """
    with wh.writing():
        wh.refresh()
        items, sales = wh.stored("item"), wh.stored("sale_event")
        artists = wh.stored("artist").where("artist_name is not null")
        members = artists.select(F.col("artist_id").alias("id"), F.col("artist_name").alias("name"))
        sold = (sales.groupBy("item_id").agg(F.count("*").alias("n"))
                .join(items.select("item_id", F.col("artist_id").alias("id")).distinct(), "item_id")
                .join(members.distinct(), "id").groupBy("name").agg(F.sum("n").alias("sales")))
        names = (members.select("name").distinct().join(artist_families(artists, items), "name", "left")
                 .join(sold, "name", "left")
                 .select("name", F.coalesce("family", "name").alias("family"), F.coalesce("sales", F.lit(0)).alias("sales")))
        names = fixed(with_successor(fixed(names), "sales"))
        merged = names.groupBy("family").agg(F.sum("sales").alias("merged_sales"))
        result = fixed(names.join(merged, "family").select(
            F.col("name").alias("artist"), "sales", F.col("kept").alias("merged_artist"), "merged_sales"))
        replaced = fixed(replaced_members(members, names))
        if not replaced.isEmpty():
            moved = fixed(redirected(items, "artist", replaced))
            equal = fixed(replaced_ids(moved, "item"))
            put_in_use(wh, "artist", names, replaced, {
                "item": one_of_each(moved, "item"),
                "item_genre": one_of_each(redirected(wh.stored("item_genre"), "item", equal), "item_genre"),
                "sale_event": redirected(sales, "item", equal)})
    return result
