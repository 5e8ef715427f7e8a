"""Intermediate tables of corpus jobs, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.session import fresh_folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    a frame that several branches use is computed once.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, f"llm/{purpose}")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def numbered(docs: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """``docs`` with a unique long per row, fixed by writing the table, and its column's name.

    Ids in the data may be null or repeated; this number never is.
    """
    name, taken = "row_no", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return written(docs.withColumn(name, F.monotonically_increasing_id()), purpose), name


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
