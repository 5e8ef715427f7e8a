"""Packing documents into token sequences of fixed length by linear grouping.

Long pieces are sorted by length and cut into groups of equal size; every piece
counts as long as the longest of its group, which leaves few different lengths.
For these, each sequence is filled as far as the lengths left allow, and that filling
is repeated while it lasts.  The actual pieces then take the places of their group, and short pieces fill what is left, each
size in turn going where it fits best.

All decisions are made on the number of pieces per length, at most one count per
token of a sequence, so planning takes the same time for any number of documents.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tunestack.llm.store import written
from tunestack.llm.token_counts import as_bytes
from tunestack.llm.tokenizer_files import tokenizer_file

#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Groups of long pieces; pieces up to this share of a sequence are short.
GROUPS, SHORT_SHARE = 2048, 8


#: White space in a row beyond which a text goes to the slower of the two libraries.
LONG_SPACE = re.compile(r"\s{100000}")


class ByteTokenizer:
    """Ids of texts under a byte-level BPE vocabulary, given as the bytes of its JSON file.

    ``tiktoken`` encodes nearly all texts, several times as fast as ``tokenizers`` and to
    the same ids; it fails on very long white space.  Special strings in a text become
    their own ids.
    """

    def __init__(self, definition: bytes):
        self.library = Tokenizer.from_str(definition.decode())
        special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        ranks = {as_bytes(token).encode("latin-1"): i for token, i in self.library.get_vocab().items()
                 if token not in special}
        self.fast = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all")


@lru_cache(maxsize=1)
def tokenizer(definition: bytes) -> ByteTokenizer:
    """One tokenizer per Python worker."""
    return ByteTokenizer(definition)


def cut_pieces(docs: DataFrame, definition: bytes, capacity: int, end_id: int,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids`` (binary, 32-bit little-endian) of every row.

    Each text's ids are followed by ``end_id``.  Longer ones are cut so that all
    pieces but the first are full.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(definition).encode
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, out = batch.slice(at, 256), defaultdict(list)
                for row, text in enumerate(part.column(1)):
                    ids = np.array([*encode(text.as_py() or ""), end_id], "<u4").tobytes()
                    n = len(ids) // 4
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        for name, x in zip(("row", "piece", "start", "length", "ids"),
                                           (row, piece, a, b - a, ids[4 * a:4 * b])):
                            out[name].append(x)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(out["row"])), pa.array(out["piece"], pa.int32()),
                     pa.array(out["start"], pa.int64()), pa.array(out["length"], pa.int64()),
                     pa.array(out["ids"], pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def _best_filling(sizes: list[int], left: list[int], room: int) -> list[int]:
    """Indexes of sizes, as often as ``left`` allows, that fill ``room`` as far as possible."""
    by = np.full(room + 1, -1)
    reached = np.zeros(room + 1, bool)
    reached[0] = True
    for i, size in enumerate(sizes):
        for _ in range(min(left[i], room // size)):
            new = np.nonzero(reached[:room + 1 - size] & ~reached[size:])[0] + size
            if not len(new):
                break
            reached[new], by[new] = True, i
        if reached[room]:
            break
    at, chosen = int(np.nonzero(reached)[0][-1]), []
    while at:
        chosen.append(int(by[at]))
        at -= sizes[chosen[-1]]
    return chosen


def plan(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Places for all pieces, numbered from the longest to the shortest.

    ``counts`` has the number of pieces by length.  Returns ``first`` and ``sequence``:
    the piece with number r goes to ``sequence[i] + r - first[i]`` for the last i with
    ``first[i] <= r``.
    """
    places: list[tuple[int, int]] = []
    full = counts.get(capacity, 0)
    if full:
        places.append((0, 0))
    done = opened = full
    short = capacity // SHORT_SHARE

    # Linear grouping: equal numbers of pieces, each as long as its group's longest.
    long = [(size, counts[size]) for size in sorted(counts, reverse=True) if short < size < capacity]
    per_group = max(1, -(-sum(n for _, n in long) // GROUPS))
    groups: dict[int, int] = {}
    size_now = room = 0
    for size, n in long:
        while n:
            if not room:
                size_now, room = size, per_group
            k = min(n, room)
            groups[size_now] = groups.get(size_now, 0) + k
            n, room = n - k, room - k
    sizes = list(groups)
    left = [groups[s] for s in sizes]
    next_piece = list(np.cumsum([done, *left])[:-1])
    done += sum(left)

    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> runs of sequences
    for i, size in enumerate(sizes):
        while left[i]:
            rest = [n - (j == i) for j, n in enumerate(left)]
            chosen = [i, *[i + j for j in _best_filling(sizes[i:], rest[i:], capacity - size)]]
            times = min(left[j] // chosen.count(j) for j in chosen)
            for j in chosen:
                places.append((int(next_piece[j]), opened))
                next_piece[j] += times
                left[j] -= times
            free[capacity - sum(sizes[j] for j in chosen)].append((opened, times))
            opened += times

    # Best fit for the short ones: always the fullest sequences with enough room.
    for size in sorted((s for s in counts if s <= short), reverse=True):
        n = counts[size]
        while n:
            fits = [r for r in free if r >= size and free[r]]
            if not fits:
                new = -(-n // (capacity // size))
                free[capacity].append((opened, new))
                opened += new
                continue
            sequence, times = free[min(fits)].pop()
            k = min(n, times)
            places.append((done, sequence))
            if times > k:
                free[min(fits)].append((sequence + k, times - k))
            free[min(fits) - size].append((sequence, k))
            done, n = done + k, n - k
    first, sequence = np.array(sorted(places), np.int64).reshape(-1, 2).T
    return first, sequence


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most ``capacity`` tokens.

    Offsets of a sequence have no gaps.  ``pieces`` must be a written table with unique
    (doc_id, piece, start) or repeated rows alike; each row gets a place of its own.
    """
    rows = written(pieces.withColumn("row_no", F.monotonically_increasing_id()), "pieces")
    counts = {r[0]: r[1] for r in rows.groupBy("length").count().collect()}
    if not counts:
        return rows.drop("row_no").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    first, sequence = plan(counts, capacity)

    # Number the pieces from the longest on: buckets first, then within each bucket.  A
    # bucket is what one task wrote, so none grows with the table.
    rows = rows.withColumn("bucket", F.shiftright("row_no", 33))
    sizes = sorted(counts, reverse=True)
    longer = dict(zip(sizes, np.cumsum([0, *[counts[s] for s in sizes]]).tolist()))
    per_bucket = rows.groupBy("length", "bucket").count()
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    start = F.create_map(*[F.lit(x) for pair in longer.items() for x in pair])
    starts = per_bucket.select("length", "bucket", (
        F.coalesce(F.sum("count").over(earlier), F.lit(0)) + F.element_at(start, F.col("length"))).alias("from"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("row_no")) - 1
    placed = rows.withColumn("nth", within).join(starts, ["length", "bucket"])

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        at = np.searchsorted(first, number.to_numpy(), "right") - 1
        return pd.Series(sequence[at] + number.to_numpy() - first[at])

    placed = placed.withColumn("sequence_id", place(F.col("from") + F.col("nth")))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "row_no")
    return (placed.withColumn("offset", F.sum("length").over(
        before.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, definition: bytes, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place of every piece of every row in sequences of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  A null
    or empty text is the end id alone.  Rows are packed one by one, also repeated ones
    and those without an id; an empty table gives an empty result.
    """
    @F.pandas_udf("long")
    def crc(ids: pd.Series) -> pd.Series:
        return ids.map(zlib.crc32)

    pieces = cut_pieces(docs, definition, capacity, end_id, id_col, text_col)
    return pack(pieces.withColumn("ids", crc("ids")).withColumnRenamed("ids", "ids_crc32"), capacity)


def packing_job(spark: SparkSession, data_dir: str, definition_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_file(definition_path, "byte_bpe_50k.json"))
