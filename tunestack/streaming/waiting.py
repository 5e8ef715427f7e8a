"""Sales that wait for their product page.

Two streams land what arrives: sale records of the feed, and versions of pages with their
parsed fields.  A sale is loaded as it is cleaned at the earliest moment at which it
had arrived and its page was usable; until then it stays landed, also across restarts.
Moments come from the data (``polled_at``, ``fetched_at``), so neither the size of the
batches nor the time of a run changes a row.  A batch landed twice after a failure
changes nothing either: repeats are reduced before anything is loaded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestack.operators import clean as C
from tunestack.operators import extract as E
from tunestack.operators import load as L
from tunestack.sources.feed import split_feed
from tunestack.sources.pages import parse_pages
from tunestack.sources.warehouse import Warehouse, missing

SALE = ["sale_id", "sale_check"]
#: Reasons that a later page can still mend.
FROM_PAGE = ("title", "genres")


def sale_rows(events: DataFrame) -> DataFrame:
    return E.sale_records(split_feed(events)[0])


def page_versions(pages: DataFrame) -> DataFrame:
    """``url, fetched_at, version, tags, title`` of every good fetch; ``version`` names the row."""
    good = pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    named = good.withColumn("version", F.concat_ws("\n", "url", F.unix_micros("fetched_at").cast("string")))
    # Equal times: the greatest HTML counts, as in the batch load.
    one = named.groupBy("version").agg(F.max("html").alias("html"))
    parsed = parse_pages(one.select(F.col("version").alias("url"), "html")).withColumnRenamed("url", "version")
    return parsed.select(F.substring_index("version", "\n", 1).alias("url"),
                         F.timestamp_micros(F.substring_index("version", "\n", -1).cast("long")).alias("fetched_at"),
                         "version", "tags", "title")


def land(stream: DataFrame, prepare: Callable[[DataFrame], DataFrame], folder: str, checkpoint_dir: str):
    """Start a query that adds each batch of the stream, prepared, to a folder; it stops when caught up."""
    def store(batch: DataFrame, _: int) -> None:
        prepare(batch).write.mode("append").parquet(folder)

    return (stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def usable_periods(versions: DataFrame) -> DataFrame:
    """The usable page versions, each with the polling times ``since`` .. ``until`` of the sales that it serves.

    Their URL is ``page_url``, to be joined with sales by :func:`served`.

    ``versions`` has the usable ones and the others, with ``clean_title`` null; each counts
    from its fetch until the next good fetch of its URL.  A sale polled while no usable one
    counts waits for the next, so a period begins where that of the usable version before ends.
    """
    by_time = Window.partitionBy("url").orderBy("fetched_at")
    usable = versions.withColumn("until", F.lead("fetched_at").over(by_time)).where("clean_title is not null")
    return usable.withColumn("since", F.lag("until").over(by_time)).withColumnRenamed("url", "page_url")


def served() -> Column:
    """Whether a page version serves a sale: one at most does, as the periods of a URL don't overlap.

    A sale without a polling time has the last version of its page.
    """
    return ((F.col("url") == F.col("page_url")) & (F.col("until").isNull() | (F.col("until") > F.col("polled_at")))
            & F.coalesce(F.col("polled_at") >= F.col("since"), F.lit(True)))


def load_ready(records: DataFrame, versions: DataFrame, gazetteer: DataFrame, wh: Warehouse
               ) -> tuple[DataFrame | None, DataFrame]:
    """Load every landed sale that a page makes clean; returns the new facts and the hopeless sales.

    Facts come with ``arrived_at`` and ``loaded_at``.  Hopeless sales lack something that
    no page can supply, named by ``reason``.
    """
    rest = [c for c in records.columns if c not in (*SALE, "polled_at")]
    sales = L.fixed(records.groupBy(*SALE).agg(F.min(F.struct("polled_at", *rest)).alias("s")).select(*SALE, "s.*"))
    versions = L.fixed(versions.dropDuplicates(["version"]))
    info = C.page_info(versions.select(F.col("version").alias("url"), "tags", "title"), gazetteer)
    titled = versions.select("url", "fetched_at", "version").join(info.withColumnRenamed("url", "version"), "version")
    pages = L.fixed(usable_periods(titled).drop("version"))
    marked = L.fixed(C.mark_rejects(sales, pages, on=served(), keep=["fetched_at"]))
    clean = C.clean_rows(marked)
    facts = L.load_batch(clean, wh, fixed_input=True).new_facts
    hopeless = marked.where(~F.col("reason").isin(*FROM_PAGE)).select("poll_id", "item_pos", *SALE, "reason")
    if facts is not None:
        moments = clean.select(F.col("sale_id").alias("sale_hash"), "sale_check", F.col("polled_at").alias("arrived_at"),
                               F.greatest("polled_at", "fetched_at").alias("loaded_at"))
        facts = facts.join(moments, ["sale_hash", "sale_check"])
    return facts, hopeless


def add_new(rows: DataFrame, folder: str) -> None:
    """Append the sales that the folder doesn't have yet."""
    try:
        rows = rows.join(rows.sparkSession.read.parquet(folder).select(*SALE), SALE, "left_anti")
    except AnalysisException as error:
        if not missing(error):
            raise
    rows = L.fixed(rows)
    if not rows.isEmpty():
        rows.write.mode("append").parquet(folder)
