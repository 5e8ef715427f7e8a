"""Continuous ingest: extract, clean and load every newly landed feed file.

``foreachBatch`` runs the batch load (:func:`tunestack.operators.load.load_batch`)
on each micro-batch.  Progress is checkpointed; a micro-batch that is retried
after a failure reloads idempotently (every table is anti-joined against what
is stored), so a restart neither loses nor repeats a fact.  Late sales land in
the ``sale_date`` partition of their own sale time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunestack import schemas
from tunestack.operators import clean as C
from tunestack.operators import extract as E
from tunestack.operators import load as L
from tunestack.sources.feed import split_feed
from tunestack.sources.folders import publish
from tunestack.sources.warehouse import Warehouse, missing


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                base_path: str | None = None, schema: StructType = schemas.FEED_EVENTS) -> DataFrame:
    """Landed Parquet files of the feed (or of ``schema``) under ``path`` as a stream.

    ``base_path`` names the folder above ``path`` when ``path`` is one file.
    """
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_once(rows: DataFrame, folder: str) -> None:
    """Write a batch's rows, all at once, unless an earlier attempt at the batch did."""
    try:
        written = not rows.sparkSession.read.parquet(folder).isEmpty()
    except AnalysisException as error:
        if not missing(error):
            raise
        written = False
    if not written and not rows.isEmpty():
        publish(rows, f"{folder.rpartition('/')[0]}/_staging", folder, [])


def run_stream_ingest(stream: DataFrame, page_info: DataFrame, wh: Warehouse,
                      checkpoint_dir: str, rejects_dir: str, available_now: bool = True,
                      processing_time: str = "5 minutes"):
    """Start the ingest query; with ``available_now`` it stops when caught up.

    ``page_info`` is (url, clean_title, genres) per page, fixed at start.
    """
    pages = L.fixed(page_info)

    def load(batch: DataFrame, batch_id: int) -> None:
        events, feed_rejects = split_feed(batch)
        marked = L.fixed(C.mark_rejects(E.sale_records(events), pages))
        rejects = C.reject_rows(marked).unionByName(feed_rejects, allowMissingColumns=True)
        wh.refresh()
        result = L.load_batch(C.clean_rows(marked), wh, fixed_input=True)
        if result.rejects is not None:
            rejects = rejects.unionByName(result.rejects, allowMissingColumns=True)
        write_once(rejects, f"{rejects_dir}/batch={batch_id}")

    writer = (stream.writeStream.foreachBatch(load)
              .option("checkpointLocation", checkpoint_dir))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()
