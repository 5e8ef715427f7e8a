"""The outbox: one message per subscriber and report date, in a folder where a mailer finds them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tunestack.operators.load import fixed
from tunestack.sources.folders import only_writer
from tunestack.sources.warehouse import missing

MESSAGES = "subscriber_email string, subject string, report_date date"
KEY = ["report_date", "subscriber_email"]


def queued(spark: SparkSession, folder: str) -> DataFrame:
    """All messages queued so far."""
    try:
        return spark.read.schema(MESSAGES).parquet(folder)
    except AnalysisException as error:
        if not missing(error):
            raise
        return spark.createDataFrame([], MESSAGES)


def queue(messages: DataFrame, folder: str) -> None:
    """Add the messages that are not queued yet; a rerun after a failure adds the rest."""
    spark = messages.sparkSession
    with only_writer(spark, f"{folder.rstrip('/')}/_writer"):
        new = fixed(messages.dropDuplicates(KEY).join(queued(spark, folder).select(*KEY), KEY, "left_anti"))
        if not new.isEmpty():
            new.select("subscriber_email", "subject", "report_date").repartition("report_date").write.mode(
                "append").partitionBy("report_date").parquet(folder)
