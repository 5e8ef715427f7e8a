"""Exact de-duplication by sorting the documents' content.

Rows are range-partitioned on their normalised content with sampled splitters,
each partition is sorted so that equal texts lie next to each other, and
neighbours are compared in full.  The range key is short (head, byte length and
tail of the text), so splitters stay small however long the texts are.  A group
of more rows than half a partition's fair share is dealt over several
partitions by a salt; the few representatives found there are compared once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestack.llm.store import numbered, shuffle_partitions, written
from tunestack.llm.text import lower_ascii

#: Characters of each end of a text in the range key.
KEY_CHARS = 32
KEY = ("head", "size", "tail")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: str = "smallest") -> DataFrame:
    """One row per input row with the group of equal texts it belongs to.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    ``keep`` names the id that stays, ``smallest`` or ``largest``.  Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``.

    A null id stays only in a group without any id.  Of rows that repeat both id
    and text exactly one is kept.  An empty table gives an empty result; other
    columns of ``docs`` are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best_first = F.asc_nulls_last if keep == "smallest" else F.desc_nulls_last
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), text.alias("text"),
        lower_ascii(F.substring(text, 1, KEY_CHARS)).alias("head"),
        F.octet_length(text).alias("size"),
        lower_ascii(F.right(text, F.lit(KEY_CHARS))).alias("tail"))

    partitions = shuffle_partitions(docs.sparkSession)
    per_key = written(rows.groupBy(*KEY).agg(F.count("*").alias("key_rows"))
                      .filter("key_rows > 1"), "exact-keys")
    share = max(1, docs.count() // (2 * partitions))
    # At most two keys per partition exceed half a fair share.
    hot = per_key.filter(F.col("key_rows") > share).select(
        *KEY, F.ceil(F.col("key_rows") / share).alias("parts"))
    dealt = (rows.join(F.broadcast(hot), list(KEY), "left")
             .withColumn("salt", F.when(F.col("parts").isNotNull(),
                                        F.pmod(F.xxhash64("doc_id"), F.col("parts"))))
             .drop("parts")
             .repartitionByRange(partitions, *KEY, "salt")
             .withColumn("norm", lower_ascii(F.col("text"))).drop("text"))

    equal = Window.partitionBy(*KEY, "salt", "norm")
    ranked = equal.orderBy(best_first("doc_id"))
    local = written(dealt.select(
        "doc_id",
        F.first("doc_id").over(ranked).alias("local_id"),
        F.count("*").over(equal).alias("local_rows"),
        (F.row_number().over(ranked) == 1).alias("leads"),
        F.sha2("norm", 256).alias("text_sha256"),
        F.col("salt").isNotNull().alias("split"),
        F.when(F.col("salt").isNotNull() & (F.row_number().over(ranked) == 1),
               F.col("norm")).alias("norm")), "exact-local")

    pick = F.min if keep == "smallest" else F.max
    heads = local.filter("split and leads")
    whole = heads.groupBy("norm").agg(pick("local_id").alias("keep_id"),
                                      F.sum("local_rows").alias("group_size"))
    merged = (heads.select("local_id", "text_sha256", "norm").join(whole, "norm")
              .select(F.col("local_id").alias("m_id"), F.col("text_sha256").alias("m_sha"),
                      F.lit(True).alias("split"), "keep_id", "group_size"))
    return (local.drop("norm").join(
        merged.withColumnRenamed("split", "m_split"),
        (F.col("split") == F.col("m_split")) & F.col("local_id").eqNullSafe(F.col("m_id"))
        & (F.col("text_sha256") == F.col("m_sha")), "left")
        .select(
            "doc_id",
            F.when(F.col("m_split"), F.col("keep_id")).otherwise(F.col("local_id")).alias("keep_id"),
            F.coalesce("group_size", "local_rows").alias("group_size"),
            (F.col("leads") & (F.col("m_split").isNull()
                               | F.col("local_id").eqNullSafe(F.col("keep_id")))).alias("kept"),
            "text_sha256"))


def drop_exact_copies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    rows, number = numbered(docs, "exact-rows")
    stay = exact_groups(rows, number, text_col).filter("kept").select(F.col("doc_id").alias(number))
    return rows.join(stay, number, "left_semi").select(*docs.columns)


def exact_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document; the largest id of a group stays."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), keep="largest")
