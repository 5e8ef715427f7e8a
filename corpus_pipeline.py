"""From raw documents to packed token sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a frame; all but the last
return the columns of ``documents``.  Between stages the documents are written as
Parquet and read again, so a lost executor never costs more than one stage.  All
stages accept nulls in any column, empty texts, repeated rows and empty tables; see
the functions that they call for what becomes of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm.exact_dedup import drop_exact_copies
from tunestack.llm.packing import pack_documents
from tunestack.llm.quality import keep_good
from tunestack.llm.simhash import drop_near_duplicates
from tunestack.llm.store import written
from tunestack.llm.substring_dedup import strip_repeats
from tunestack.llm.tokenizer_files import tokenizer_file


def recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with a changed text, where the table has it."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove menu, notice and noise lines, and documents that lose too much by it."""
    return recounted(keep_good(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with close fingerprints."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of over 50 words, or of 400 bytes or more, that occur more than once.

    The bytes count for scripts that put no spaces between words.
    """
    return recounted(strip_repeats(docs, length=400, words=51))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1024."""
    return pack_documents(docs, tokenizer_file(None, "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the place of each piece in its sequence."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
