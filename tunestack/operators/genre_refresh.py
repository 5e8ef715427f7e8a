"""Genres of stored items corrected from their product pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.operators.load import ITEM_KEY, batch_keys, fixed, surrogate_id, type_id, upsert_dimensions


def page_genres(clean: DataFrame, wh) -> DataFrame:
    """``item_id, genre``: the distinct genres that clean sales show for each stored item they match.

    All stored items with the sale's title, artist and type match.
    """
    keys = clean.select(F.col("title").alias("item_name"), F.lower("artist").alias("artist_name"),
                        type_id("type").alias("item_type_id"), F.explode("genres").alias("genre"))
    keys = keys.withColumn("genre", F.lower("genre")).distinct()
    return (keys.join(wh.table("artist"), "artist_name").join(wh.table("item").select("item_id", *ITEM_KEY), ITEM_KEY)
            .select("item_id", "genre").distinct())


def refresh_item_genres(clean: DataFrame, wh) -> DataFrame:
    """Give every item seen in ``clean`` exactly its pages' genres; other items keep theirs.

    Returns ``item_id, genre, change`` (kept, added or removed) for the seen items.  The
    table of links is replaced as a whole, and only if a link changes.
    """
    with wh.writing():
        wh.refresh()
        right = fixed(page_genres(clean, wh))
        upsert_dimensions(batch_keys(clean), wh, {})
        seen = right.select("item_id").distinct()
        stored = wh.table("item_genre")
        before = (stored.join(seen, "item_id", "left_semi").join(wh.table("genre"), "genre_id")
                  .groupBy("item_id", "genre").agg(F.min("item_genre_id").alias("item_genre_id"),
                                                   F.count("*").alias("copies")))
        both = fixed(before.join(right.withColumn("right", F.lit(True)), ["item_id", "genre"], "full").withColumn(
            "change", F.when(F.col("right").isNull(), "removed").when(F.col("copies").isNull(), "added")
            .otherwise("kept")))
        if not both.where("change != 'kept' or copies > 1").isEmpty():
            own = F.coalesce("item_genre_id", surrogate_id("item_genre", "item_id", "genre_id"))
            links = both.where("change != 'removed'").join(
                wh.table("genre").groupBy("genre").agg(F.min("genre_id").alias("genre_id")), "genre")
            wh.replace({"item_genre": stored.join(seen, "item_id", "left_anti").unionByName(
                links.select(own.alias("item_genre_id"), "item_id", "genre_id"))})
    return both.select("item_id", "genre", "change")
