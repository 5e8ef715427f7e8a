"""The ISO-style country code list, every value read as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack import schemas
from tunestack.sources.tables import table_path


def _as_text(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast("string").alias(f.name)
                       for f in schemas.COUNTRY_CODES.fields])


def read_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed Parquet copy of the code list: codes keep their leading zeros."""
    return _as_text(spark.read.parquet(table_path(data_dir, "country_codes")))


def read_country_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """The published CSV: header row, quoted commas, all strings.

    Empty fields stay empty strings and text such as 'NA' stays a value: no
    null markers are recognised.  CSV headers use '-' where Parquet uses '_'.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("quote", '"').option("escape", '"')
           .option("mode", "FAILFAST").csv(path))
    renamed = raw.toDF(*[c.replace("-", "_") for c in raw.columns])
    return _as_text(renamed).select(
        *[F.coalesce(F.col(f.name), F.lit("")).alias(f.name) for f in schemas.COUNTRY_CODES.fields])
