"""The report table: daily report rows, one folder per report_date.

Rewriting a day appends a new run of that day (``run_id`` grows with time);
readers keep only the newest run per day.  Nothing is deleted, and a failed
write leaves the previous run in place.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestack import schemas
from tunestack.sources.warehouse import missing

_STORED = T.StructType(
    [f for f in schemas.REPORT_ROWS.fields if f.name != "report_date"]
    + [T.StructField("run_id", T.LongType()), T.StructField("report_date", T.DateType())])


class ReportStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, rows: DataFrame, days: DataFrame) -> int:
        """Append one run for every day in ``days``; a day with no rows gets an
        empty run marker so that it replaces an earlier run too."""
        run_id = time.time_ns()
        marker = (days.select("report_date")
                  .withColumn("section_no", F.lit(0))
                  .withColumn("section", F.lit(None).cast("string"))
                  .withColumn("rank", F.lit(0))
                  .withColumn("label", F.lit(None).cast("string"))
                  .withColumn("value", F.lit(None).cast("double"))
                  .withColumn("display", F.lit(None).cast("string"))
                  .withColumn("detail", F.lit(None).cast("string")))
        out = (rows.select(*schemas.REPORT_ROWS.fieldNames())
               .unionByName(marker.select(*schemas.REPORT_ROWS.fieldNames()))
               .withColumn("run_id", F.lit(run_id)))
        # A day's report is a few dozen rows: one task and one file per day.
        (out.select(*_STORED.fieldNames()).repartition("report_date")
         .write.mode("append").partitionBy("report_date").parquet(self.path))
        return run_id

    def read(self) -> DataFrame:
        """Newest run of every stored day, without run markers."""
        try:
            stored = self.spark.read.schema(_STORED).parquet(self.path)
        except AnalysisException as error:
            if not missing(error):
                raise
            return self.spark.createDataFrame([], schemas.REPORT_ROWS)
        w = Window.partitionBy("report_date")
        return (stored.withColumn("latest", F.max("run_id").over(w))
                .where((F.col("run_id") == F.col("latest")) & (F.col("section_no") > 0))
                .select(*schemas.REPORT_ROWS.fieldNames()))
