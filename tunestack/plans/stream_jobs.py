"""Streaming jobs over a data folder's landed feed, run until caught up.

Each job reads ``feed_events`` as a file stream (``availableNow``), keeps its
progress in a checkpoint under the session's shared folder, and returns the
final result once the stream has drained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunestack import schemas
from tunestack.operators import clean as C
from tunestack.operators import extract as E
from tunestack.operators import load as L
from tunestack.plans.ingest_jobs import feed_events, gazetteer, marked_sales, page_fields
from tunestack.plans.warehouse_jobs import open_warehouse
from tunestack.session import fresh_folder
from tunestack.sources.feed import split_feed
from tunestack.sources.tables import table_path
from tunestack.streaming import metrics as M
from tunestack.streaming import waiting as P
from tunestack.streaming.ingest import feed_stream, run_stream_ingest


LOADED = ("sale_id bigint, sale_time timestamp, amount bigint, item_name string, artist_name string, "
          "item_type_id bigint, country string, arrived_at timestamp, loaded_at timestamp")


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _stream(spark: SparkSession, data_dir: str, path: str | None, max_files: int | None,
            table: str = "feed_events", schema=schemas.FEED_EVENTS) -> DataFrame:
    """A landed table as a stream: ``path`` (a folder of landed files), else the
    data folder's single file."""
    if path:
        return feed_stream(spark, path, max_files, schema=schema)
    # A one-character glob keeps Spark from treating the file as a folder.
    single = table_path(data_dir, table)[:-1] + "[t]"
    return feed_stream(spark, single, max_files, base_path=data_dir, schema=schema)


def _page_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.fixed(C.page_info(page_fields(spark, data_dir), gazetteer(spark, data_dir)))


def _clean_stream(spark: SparkSession, data_dir: str, feed_path: str | None,
                  max_files: int | None) -> DataFrame:
    stream = _stream(spark, data_dir, feed_path, max_files)
    events, _ = split_feed(stream)
    marked = C.mark_rejects(E.sale_records(events), _page_info(spark, data_dir))
    return C.clean_rows(marked)


def stream_ingest_job(spark, data_dir, warehouse_dir=None, feed_path=None,
                      max_files_per_trigger: int | None = None, run_dir: str | None = None
                      ) -> DataFrame:
    """Extract, clean and load the feed as a stream; returns the facts it appended."""
    run_dir = run_dir or fresh_folder(spark, "stream_ingest")
    wh = open_warehouse(spark, data_dir, warehouse_dir or f"{run_dir}/warehouse")
    stream = _stream(spark, data_dir, feed_path, max_files_per_trigger)
    _await(run_stream_ingest(stream, C.page_info(page_fields(spark, data_dir),
                                                 gazetteer(spark, data_dir)),
                             wh, f"{run_dir}/checkpoint", f"{run_dir}/rejects"))
    return L.describe_facts(wh.read_own("sale_event").drop("sale_date"), wh)


def late_page_ingest_job(spark, data_dir, warehouse_dir=None, feed_path=None, pages_path=None,
                         max_files_per_trigger: int | None = None, run_dir: str | None = None) -> DataFrame:
    """Load each sale once its product page is there; returns the facts that this run added.

    Feed and pages are both streams.  With the same ``run_dir``, a later run takes up the
    sales that still wait.
    """
    run_dir = run_dir or fresh_folder(spark, "late_page_ingest")
    wh = open_warehouse(spark, data_dir, warehouse_dir or f"{run_dir}/warehouse")
    feed = _stream(spark, data_dir, feed_path, max_files_per_trigger)
    pages = _stream(spark, data_dir, pages_path, max_files_per_trigger, "product_pages", schemas.PRODUCT_PAGES)
    _await([P.land(feed, P.sale_rows, f"{run_dir}/sales", f"{run_dir}/feed-checkpoint"),
            P.land(pages, P.page_versions, f"{run_dir}/pages", f"{run_dir}/pages-checkpoint")])
    facts, hopeless = P.load_ready(spark.read.parquet(f"{run_dir}/sales"), spark.read.parquet(f"{run_dir}/pages"),
                                   gazetteer(spark, data_dir), wh)
    P.add_new(hopeless, f"{run_dir}/rejects")
    if facts is None:
        return spark.createDataFrame([], LOADED)
    return L.describe_facts(facts, wh, "arrived_at", "loaded_at")


def stream_daily_metrics_job(spark, data_dir, feed_path=None,
                             max_files_per_trigger: int | None = None,
                             run_dir: str | None = None) -> DataFrame:
    """Per UTC day, distinct sales and income known by 09:00 the next day."""
    run_dir = run_dir or fresh_folder(spark, "daily_metrics")
    clean = _clean_stream(spark, data_dir, feed_path, max_files_per_trigger)
    _await(M.run_daily_metrics_stream(clean, f"{run_dir}/state", f"{run_dir}/checkpoint"))
    return M.read_daily_metrics(spark, f"{run_dir}/state")


def late_sales_missed_job(spark, data_dir) -> DataFrame:
    return M.late_sales_missed(C.clean_rows(marked_sales(spark, data_dir)))


def poll_windows_job(spark, data_dir) -> DataFrame:
    return M.poll_windows(E.sale_records(feed_events(spark, data_dir)))


def artist_heavy_hitters_job(spark, data_dir, feed_path=None,
                             max_files_per_trigger: int | None = None,
                             run_dir: str | None = None) -> DataFrame:
    """Artists with at least 1% of distinct streamed sales, with estimated counts."""
    run_dir = run_dir or fresh_folder(spark, "heavy_hitters")
    stream = _stream(spark, data_dir, feed_path, max_files_per_trigger)
    events, _ = split_feed(stream)
    _await(M.run_heavy_hitters_stream(E.sale_records(events), f"{run_dir}/state",
                                      f"{run_dir}/checkpoint"))
    return M.read_heavy_hitters(spark, f"{run_dir}/state")
