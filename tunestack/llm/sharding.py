"""Sharding by extendible hashing: a directory of hash-prefix bits.

Every row has a string of bits from its key's hash.  A shard is a prefix of that
string; only shards over the byte limit are split on one more bit.  Sizes are
summed once for prefixes of a fixed depth, and the directory is read off these
sums; only buckets that are still too large there are summed again, deeper.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm.store import numbered, written

#: Bits of a row's address: 64 from the key, 64 from the row itself, which only
#: rows with equal keys ever reach.
ADDRESS_BITS = 128
#: Bits looked at in one pass beyond those that equal shares would need.
SPARE_BITS = 4


def assign_shards(docs: DataFrame, limit_bytes: int, key_col: str = "doc_id",
                  text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The shard of every row, so that no shard holds over ``limit_bytes`` of text.

    Returns ``doc_id, n_bytes, shard, shard_bytes, shard_rows`` and the columns in ``keep``; ``shard`` is ``p``
    and the shard's bit prefix (``p`` alone if one shard holds everything).  A null text has no
    bytes, a null key is a key like any other, and rows with equal keys may be
    split.  A single row over the limit gets a shard of its own, the only kind
    that exceeds it.  An empty table gives an empty result.
    """
    if limit_bytes < 1:
        raise ValueError("limit_bytes must be positive")
    bits = lambda h: F.lpad(F.bin(h), 64, "0")
    rows = written(docs.select(
        F.col(key_col).alias("doc_id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.concat(bits(F.xxhash64(F.col(key_col))),
                 bits(F.xxhash64(F.monotonically_increasing_id()))).alias("address"), *keep), "shard-rows")

    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    step = max(1, (total // limit_bytes).bit_length() + SPARE_BITS)
    depth, left, found = 0, rows, []
    while depth < ADDRESS_BITS:
        deeper = min(ADDRESS_BITS, depth + step)
        leaves, open_ = _directory(left, depth, deeper, limit_bytes)
        prefix = F.substring("address", 1, deeper)
        found.append(left.withColumn("bucket", prefix).join(leaves, "bucket").drop("bucket"))
        if open_.isEmpty():
            break
        left = written(left.withColumn("bucket", prefix).join(open_, "bucket", "left_semi")
                       .drop("bucket"), "shard-rest")
        depth = deeper
    return (reduce(DataFrame.unionByName, found).drop("address")
            .withColumn("shard", F.concat(F.lit("p"), "shard")))


def _directory(rows: DataFrame, above: int, depth: int, limit: int) -> tuple[DataFrame, DataFrame]:
    """Shards among prefixes longer than ``above`` up to ``depth`` bits.

    Returns (bucket, shard, shard_bytes, shard_rows) for each ``depth``-bit bucket
    that lies in a shard, and the buckets that are too large even there.
    """
    buckets = written(rows.groupBy(F.substring("address", 1, depth).alias("bucket"))
                      .agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows")), "shard-sums")
    first = above + 1 if above else 0
    nodes = buckets.select("*", F.explode(F.sequence(F.lit(first), F.lit(depth))).alias("at"))
    nodes = nodes.withColumn("shard", F.expr("substring(bucket, 1, at)"))
    sizes = nodes.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"))
    fits = (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1)
    # The shortest prefix that fits is the shard: everything above it was too large.
    leaf = (nodes.join(sizes.filter(fits), "shard").groupBy("bucket")
            .agg(F.min_by(F.struct("shard", "shard_bytes", "shard_rows"), "at").alias("leaf")))
    leaves = written(leaf.select("bucket", "leaf.*"), "shard-directory")
    last = depth == ADDRESS_BITS
    return leaves, buckets.join(leaves, "bucket", "left_anti").filter(F.lit(not last)).select("bucket")


def write_shards(docs: DataFrame, limit_bytes: int, folder: str, key_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write every row under ``folder/shard=<shard>``, also repeated ones and those without a key."""
    rows, number = numbered(docs, "shard-docs")
    shards = assign_shards(rows, limit_bytes, key_col, text_col, keep=(number,)).select(number, "shard")
    rows.join(shards, number).drop(number).repartition("shard").write.partitionBy("shard").parquet(folder)


def sharding_job(spark: SparkSession, data_dir: str, limit_bytes: int = 64 << 20) -> DataFrame:
    """Shards of at most 64 MB of text for all documents."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), limit_bytes)
