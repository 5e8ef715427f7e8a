"""Near-duplicates by SimHash fingerprints, linked by meeting in the middle.

Two fingerprints at most r bits apart have a common variant within r/2 flips of
each.  Every different fingerprint emits all its variants within half the radius,
variants are shuffled, and fingerprints that collide are compared.  For an odd r
the bit left over lies in one of three blocks: variants are emitted once without
each block, 131 of them for r = 3, where whole variants would need 2,081.

Groups of equal fingerprints count once.  Where one variant has very many
fingerprints, comparing all of them would take quadratic time; these fingerprints
emit whole variants instead, whose collisions need no comparison, so that a link
from each to one of them connects the group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestack.llm.components import components
from tunestack.llm.store import numbered, shuffle_partitions, written

BITS = 64
#: Neighbours that a fingerprint is compared with under one variant; beyond, whole variants serve.
CROWD = 32
#: Shingles hashed at a time, which bounds memory for long texts.
CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit fingerprint of a text: bit i is set if over half the shingles' hashes set it.

    Words are lower-cased in A-Z.  A text of fewer words is one shingle; none gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    n = len(words) - shingle_words + 1 if len(words) >= shingle_words else min(1, len(words))
    votes = np.zeros(BITS, np.int64)
    for start in range(0, n, CHUNK):
        parts = [words[start + k: min(n, start + CHUNK) + k] for k in range(shingle_words)]
        shingles = map(b" ".join, zip(*parts)) if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.dtype(">u8"))
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every row."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), of(F.col(text_col)).alias("fingerprint"))


def _mask(bits: Iterable[int]) -> int:
    """The signed long with the given bits set."""
    whole = sum(1 << b for b in bits)
    return whole - (1 << BITS) if whole >> (BITS - 1) else whole


def _flips(bits: Iterable[int], most: int) -> list[int]:
    """Signed longs with up to ``most`` of the given bits set."""
    return [_mask(chosen) for k in range(most + 1) for chosen in combinations(bits, k)]


def _longs(values: list[int]) -> Column:
    return F.expr(f"array({','.join(f'{v}L' for v in values)})")


def _blocks(radius: int) -> list[list[int]]:
    """Bits that variants keep: all, or for an odd radius all but one third."""
    if radius % 2 == 0:
        return [list(range(BITS))]
    return [[b for b in range(BITS) if b % 3 != left_out] for left_out in range(3)]


def compare_neighbours(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links among rows ``block, variant, fingerprint, node`` that come sorted.

    Yields (a, b) for nodes of one variant whose fingerprints are close enough, and
    (a, null) for nodes of a variant with over ``CROWD`` + 1 of them.
    """
    held = None
    for batch in batches:
        new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
        old = 0 if held is None else len(held[0])
        block, variant, finger, node = new if held is None else [np.concatenate(x) for x in zip(held, new)]
        held = [x[-(CROWD + 1):] for x in (block, variant, finger, node)]
        n = len(node)

        def together(i: np.ndarray, step: int) -> np.ndarray:
            i = i[i + step < n]
            return i[(variant[i] == variant[i + step]) & (block[i] == block[i + step])]

        at = together(np.arange(n), 1)
        starts = together(at, CROWD + 1)
        edge = np.zeros(n + 1, np.int64)
        edge[starts] += 1
        edge[starts + CROWD + 2] -= 1  # starts are different, so each counts
        crowded = np.cumsum(edge)[:n] > 0
        pairs = [np.stack([node[crowded], np.full(crowded.sum(), -1)])]
        for step in range(1, CROWD + 1):
            if not len(at):
                break
            fresh = at[at + step >= old]
            close = fresh[np.bitwise_count((finger[fresh] ^ finger[fresh + step]).view(np.uint64)) <= radius]
            pairs.append(np.stack([node[close], node[close + step]]))
            at = together(at[~crowded[at]], step + 1)
        a, b = np.unique(np.concatenate(pairs, axis=1), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b, mask=b < 0)], ["a", "b"])


def _links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links between rows ``node, fingerprint`` at most ``radius`` bits apart.

    Connects what the full set of links connects, though not by every one of them.
    """
    variants = reduce(DataFrame.unionByName, [
        nodes.select(F.lit(k).cast("byte").alias("block"), "node", "fingerprint",
                     F.explode(_longs(_flips(bits, radius // 2))).alias("flip"))
        .select("block", F.col("fingerprint").bitwiseAND(F.lit(_mask(bits)))
                .bitwiseXOR(F.col("flip")).alias("variant"), "fingerprint", "node")
        for k, bits in enumerate(_blocks(radius))])
    near = written(
        variants.repartition(shuffle_partitions(nodes.sparkSession), "block", "variant")
        .sortWithinPartitions("block", "variant")
        .mapInArrow(lambda x: compare_neighbours(x, radius), "a long, b long").distinct(), "near")
    pairs, crowd = near.filter("b is not null"), near.filter("b is null").select(F.col("a").alias("node"))
    if crowd.isEmpty():
        return pairs
    known = components(pairs)
    crowd = (crowd.join(nodes, "node").join(known, "node", "left")
             .select("fingerprint", F.coalesce("root", "node").alias("root")))
    return pairs.unionByName(_crowd_links(crowd, radius))


def _crowd_links(crowd: DataFrame, radius: int) -> DataFrame:
    """Links among the components ``root`` of crowded fingerprints, by whole variants.

    Fingerprints an odd number of bits apart differ in parity, so only those of odd
    parity emit the larger half of an odd radius.
    """
    small, large = radius // 2, radius - radius // 2
    odd = F.bit_count("fingerprint") % 2 == 1
    few, many = _flips(range(BITS), small), _flips(range(BITS), large)
    emitted = crowd.filter(~odd).withColumn("flip", F.explode(_longs(few)))
    emitted = emitted.unionByName(crowd.filter(odd).withColumn("flip", F.explode(_longs(many))))
    variants = emitted.select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"), "root",
        (F.bit_count("flip") <= small).alias("central")).distinct()
    centre = F.min(F.when(F.col("central"), F.col("root"))).over(Window.partitionBy("variant"))
    return variants.select(F.col("root").alias("a"), centre.alias("b")).filter("a != b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links.  ``fingerprint`` is
    16 lower-case hex digits.

    Null and blank texts have fingerprint zero and are linked like any other.  Rows
    without an id take the component of their fingerprint, null if no row with an id
    shares it.  Repeated rows repeat their result; an empty table gives an empty one.
    """
    rows = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
                    .filter("node is not null"), "fingerprint-nodes")
    found = components(_links(nodes, max_bits))
    component = nodes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id"))
    return rows.join(component, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", shingle_words: int = 3,
                         max_bits: int = 3) -> DataFrame:
    """``docs`` with the first row of each near-duplicate group, all columns unchanged."""
    rows, number = numbered(docs, "near-rows")
    stay = (near_duplicates(rows, number, text_col, shingle_words, max_bits)
            .filter("doc_id = component_id").select(F.col("doc_id").alias(number)))
    return rows.join(stay, number, "left_semi").select(*docs.columns)


def simhash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, up to 3 different bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
