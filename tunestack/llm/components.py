"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.llm.store import written


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a, b``: long) but the roots.

    The root of a component is its smallest node.  Links are rewritten until all of
    a component's nodes point at its root, by alternating two steps: point a node's
    larger neighbours at its smallest one, then its smaller neighbours.  Rounds grow
    with the logarithm of the component's size.  A null end or a link from a node
    to itself is ignored.
    """
    now = _ordered(links)
    before = None
    while True:
        now = written(now, "links")
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = _ordered(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = _ordered(smaller.unionByName(least.select("a", F.col("low").alias("b"))))


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end to its smaller."""
    return links.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
