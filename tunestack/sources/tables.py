"""Readers for the landed tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
the landed feed (``feed_events``), fetched pages (``product_pages``), side
inputs (``country_codes``, ``entity_gazetteer``, ``signups``,
``similar_responses``) and a read-only warehouse snapshot (``wh_<table>``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack import schemas
from tunestack.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the scan."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_pages").select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.PRODUCT_PAGES.fields])


class SnapshotTables:
    """The warehouse snapshot of a data folder (``wh_*`` tables), read-only.

    ``table(name)`` returns the declared columns with declared types.  Each
    table is resolved once per instance, so every use in a job shares one scan
    definition (and Spark can reuse its exchanges).
    """

    def __init__(self, spark: SparkSession, data_dir: str, prefix: str = "wh_"):
        self.spark = spark
        self.data_dir = data_dir
        self.prefix = prefix
        self._frames: dict[str, DataFrame] = {}
        use_utc(spark)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            schema = schemas.WAREHOUSE[name]
            df = self.spark.read.parquet(table_path(self.data_dir, self.prefix + name))
            self._frames[name] = df.select(
                *[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return self._frames[name]
