"""Artists ranked by closeness to what sells, along similar-artist links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.operators.load import fixed
from tunestack.operators.similar import latest_good_responses

ROUNDS, KEPT = 20, 0.85


def artist_sales(sales: DataFrame, tables) -> DataFrame:
    """``artist, sales`` of every sold artist in lower case; items are counted before they are named."""
    per_item = sales.groupBy("item_id").agg(F.count("*").alias("n"))
    return (per_item.join(tables.table("item").select("item_id", "artist_id"), "item_id")
            .join(tables.table("artist"), "artist_id")
            .groupBy(F.lower("artist_name").alias("artist")).agg(F.sum("n").alias("sales")))


def similar_links(responses: DataFrame) -> DataFrame:
    """``artist, similar`` (an array) of every artist with a good response.

    Each name counts once, in lower case; an artist's own name and entries without a
    name don't count.
    """
    names = F.transform(F.filter("names", lambda n: n.isNotNull()), F.lower)
    return latest_good_responses(responses).select(
        "artist", F.array_remove(F.array_distinct(names), F.col("artist")).alias("similar"))


def artist_discovery(sales: DataFrame, tables, responses: DataFrame, rounds: int = ROUNDS,
                     kept: float = KEPT) -> DataFrame:
    """``artist, sales, score``: the chance to be at an artist after many steps.

    A walk starts at a sold artist, as often as it sells.  Each step follows a random
    similar-artist link with probability ``kept``, and starts again otherwise or where
    there is no link.  Scores sum to 1; without any sale all are 0.
    """
    links = fixed(similar_links(responses).where(F.size("similar") > 0))
    names = artist_sales(sales, tables).unionByName(
        latest_good_responses(responses).select("artist", F.lit(0).alias("sales"))).unionByName(
        links.select(F.explode("similar").alias("artist"), F.lit(0).alias("sales")))
    artists = fixed(names.groupBy("artist").agg(F.sum("sales").alias("sales")))
    total = artists.agg(F.sum("sales")).first()[0] or 1
    start = F.col("sales") / F.lit(total)
    scores = artists.withColumn("score", start)
    for _ in range(rounds):
        # Scores passed on, and the total of artists that have links to pass them on by.
        passing = scores.select("artist", "score").join(links, "artist")
        followed = (passing.select(F.explode("similar").alias("artist"), (F.col("score") / F.size("similar")).alias("s"))
                    .groupBy("artist").agg(F.sum("s").alias("followed")))
        stuck = scores.join(links, "artist", "left_anti").agg(F.sum("score")).first()[0] or 0.0
        scores = fixed(scores.join(followed, "artist", "left").select(
            "artist", "sales", ((1 - kept + kept * stuck) * start
                                + kept * F.coalesce("followed", F.lit(0.0))).alias("score")))
    return scores
