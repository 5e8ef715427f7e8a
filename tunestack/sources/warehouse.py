"""The warehouse store: append-only Parquet tables that are replaced by new versions.

Layout under ``root``::

    <table>/epoch=<n>/load=<id>/part-*.parquet                   dimension and bridge tables
    sale_event/epoch=<n>/load=<id>/sale_date=<d>/part-*.parquet  facts, one folder per UTC day
    _epochs/part-*.parquet                                       (table_name, epoch): the versions in use

Writes only ever add files, so no job deletes data.  An append is written aside and
appears in one step, whole.  To replace or empty tables, new epochs of them are
written first; one small file then puts all of them in use at once.  Readers see
the newest epoch only.  One job writes at a time (:meth:`Warehouse.writing`).

A store may sit on top of a read-only snapshot (``base_dir``): the snapshot's
``wh_<table>`` rows are part of epoch 0.  A new epoch of a table hides them.
"""

from __future__ import annotations

import time
import uuid
from contextlib import AbstractContextManager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestack import schemas
from tunestack.session import use_utc
from tunestack.sources.folders import only_writer, publish
from tunestack.sources.tables import SnapshotTables, table_path

_EPOCHS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("epoch", T.LongType()),
])


def _with_sale_date(df: DataFrame) -> DataFrame:
    return df.withColumn("sale_date", F.to_date("sale_time"))


def missing(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class Warehouse:
    """Append-only warehouse under ``root``; optionally layered on a snapshot."""

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None,
                 base_prefix: str = "wh_"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir
        self.base_prefix = base_prefix
        self._epoch_cache: dict[str, int] | None = None
        use_utc(spark)

    # -- paths and epochs ---------------------------------------------------
    def _path(self, name: str, epoch: int) -> str:
        return f"{self.root}/{name}/epoch={epoch}"

    def epochs(self) -> dict[str, int]:
        """Current epoch per table (0 when never reset); a tiny reset log."""
        if self._epoch_cache is None:
            try:
                rows = (self.spark.read.schema(_EPOCHS).parquet(f"{self.root}/_epochs")
                        .groupBy("table_name").agg(F.max("epoch").alias("epoch")).collect())
            except AnalysisException as error:
                if not missing(error):
                    raise
                rows = []
            self._epoch_cache = {r.table_name: int(r.epoch) for r in rows}
        return self._epoch_cache

    def epoch(self, name: str) -> int:
        return self.epochs().get(name, 0)

    # -- reads --------------------------------------------------------------
    def _stored_schema(self, name: str) -> T.StructType:
        """Columns of a stored table: facts also keep what tells one sale from another."""
        schema = schemas.WAREHOUSE[name]
        if name == "sale_event":
            schema = T.StructType(schema.fields + schemas.SALE_IDENTITY.fields
                                  + [T.StructField("sale_date", T.DateType())])
        return schema

    def read_own(self, name: str) -> DataFrame:
        """Rows this store holds for the current epoch, without the snapshot."""
        schema = self._stored_schema(name)
        try:
            return self.spark.read.schema(schema).parquet(self._path(name, self.epoch(name))).select(
                *schema.fieldNames())
        except AnalysisException as error:
            if not missing(error):
                raise
            return self.spark.createDataFrame([], schema)

    def _read_base(self, name: str) -> DataFrame | None:
        if self.base_dir is None or self.epoch(name) != 0:
            return None
        try:
            df = self.spark.read.parquet(table_path(self.base_dir, self.base_prefix + name))
        except AnalysisException as error:
            if not missing(error):
                raise
            return None
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.WAREHOUSE[name].fields])
        return _with_sale_date(df) if name == "sale_event" else df

    def stored(self, name: str) -> DataFrame:
        """The whole table with all stored columns: snapshot rows (epoch 0 only) plus appended rows."""
        own = self.read_own(name)
        base = self._read_base(name)
        return own if base is None else base.unionByName(own, allowMissingColumns=True)

    def table(self, name: str) -> DataFrame:
        """The whole table; facts come with their ``sale_date``."""
        return self.stored(name).drop(*schemas.SALE_IDENTITY.fieldNames())

    def refresh(self) -> None:
        """Forget the epochs read so far, so that resets by other jobs are seen."""
        self._epoch_cache = None

    # -- writes -------------------------------------------------------------
    def writing(self) -> AbstractContextManager[None]:
        """Wait until no other job writes to this store, and keep others waiting."""
        return only_writer(self.spark, f"{self.root}/_writer")

    def append(self, name: str, df: DataFrame, epoch: int | None = None) -> None:
        """Append rows, cast to the declared types; all of them appear at once."""
        declared = [f for f in self._stored_schema(name).fields if f.name != "sale_date"]
        out = df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in declared])
        facts = name == "sale_event"
        target = self._path(name, self.epoch(name) if epoch is None else epoch)
        publish(_with_sale_date(out) if facts else out, f"{self.root}/_staging",
                f"{target}/load=n{uuid.uuid4().hex}", ["sale_date"] if facts else [])

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Replace whole tables, all at once: until the last step, readers see the old ones."""
        epoch = max([time.time_ns(), *(e + 1 for e in self.epochs().values())])
        for name, df in tables.items():
            self.append(name, df, epoch)
        self._use({name: epoch for name in tables})

    def _use(self, epochs: dict[str, int]) -> None:
        self.spark.createDataFrame(list(epochs.items()), _EPOCHS).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_epochs")
        self._epoch_cache = None

    def create(self) -> "Warehouse":
        """Seed the two item types once.  Tables without files read as empty
        with their declared schema, so nothing else needs writing."""
        seed = self.spark.createDataFrame(schemas.ITEM_TYPES, schemas.WAREHOUSE["item_type"])

        def unseeded() -> DataFrame:
            return seed.join(self.table("item_type"), "item_type_id", "left_anti")

        if not unseeded().isEmpty():
            with self.writing():
                if not unseeded().isEmpty():
                    self.append("item_type", unseeded())
        return self

    def reset(self, names: list[str] | None = None) -> None:
        """Empty tables, all at once, by putting a new epoch of each in use."""
        names = names or list(reversed(schemas.DATA_TABLES))
        self._use({n: max(time.time_ns(), self.epoch(n) + 1) for n in names})


def stored_tables(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None):
    """Tables to report on: the loaded warehouse, or the snapshot where none is named."""
    if warehouse_dir is None:
        return SnapshotTables(spark, data_dir)
    return Warehouse(spark, warehouse_dir, base_dir=data_dir)
