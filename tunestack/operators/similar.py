"""Similar-artist lists from landed lookup responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack import schemas

TOP_SIMILAR = 5


def latest_good_responses(responses: DataFrame) -> DataFrame:
    """(artist, names): the names in each artist's latest good response, in order.

    Artists group by lower case; error objects, empty lists and unparsable bodies are
    skipped.  "Latest" is an aggregate over (fetched_at, response_id), so a
    much-queried artist is reduced before the shuffle."""
    parsed = responses.select(
        F.lower("artist").alias("artist"), "fetched_at", "response_id",
        F.from_json("body", schemas.SIMILAR_BODY).alias("b"))
    names = F.transform(F.col("b.similarartists.artist"), lambda a: a["name"])
    good = parsed.where(F.size(F.coalesce(F.col("b.similarartists.artist"), F.array())) > 0)
    latest = (good.groupBy("artist")
              .agg(F.max(F.struct("fetched_at", "response_id", names.alias("names")))
                   .alias("r")))
    return latest.select("artist", "r.names")


def similar_artists_top(responses: DataFrame, k: int = TOP_SIMILAR) -> DataFrame:
    """(artist, rank, similar_artist): the first k names of each artist's latest good response."""
    return latest_good_responses(responses).select(
        "artist", F.posexplode(F.slice("names", 1, k)).alias("pos", "s")) \
        .select("artist", (F.col("pos") + 1).cast("int").alias("rank"),
                F.col("s").alias("similar_artist"))


def similarity_coverage(sold: DataFrame, responses: DataFrame) -> DataFrame:
    """(artist, sales, covered, coverage) of sold artists (``artist, sales``).

    ``covered`` says whether the artist has a good response, ``coverage`` is the share of
    all sold artists that have one.
    """
    good = latest_good_responses(responses).select("artist", F.lit(True).alias("covered"))
    found = sold.join(good, "artist", "left").na.fill(False, ["covered"])
    share = found.agg(F.avg(F.col("covered").cast("int"))).first()[0]
    return found.select("artist", "sales", "covered", F.lit(share).cast("double").alias("coverage"))
