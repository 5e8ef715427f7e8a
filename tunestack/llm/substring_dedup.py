"""Removal of long byte strings that occur more than once in a corpus.

A suffix array would sort every position of the corpus.  Here, as in difference-cover
construction, a sample of positions is named first and the others are settled through
it, but the sample depends on content: in every window of positions the one with the
smallest hash.  Equal strings then hold their sample at the same place, so a position
can only repeat if the block after its sample does, and all other text drops out.

1. Name each sampled position by the block that follows it; keep repeated names.
2. Where the whole surroundings of a sample repeat, so do all positions it stands for.
3. The rest, near the ends of repeated passages, is cut into cells of a few positions
   each and treated in the same way: by the bytes that all strings of a cell have in
   common, then by all their bytes.
4. Of the cells that a passage ends in, each position's string is named and compared.

Positions belong to texts, not rows, so copies of a text share their work and result.
They count bytes or, where runs of words are compared, words; everything else is alike.
Several such searches share one pass, so that texts are moved once for all of them.

The first step keeps only the names of a sample and takes it again once it is known which
of them repeat: reading texts twice costs less than storing every sampled position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm.store import written
from tunestack.llm.text import SPACES

#: Bytes or words whose hash selects the sample, and positions handled at a time.
GRAM, CHUNK = 16, 1 << 19
#: Positions in a cell.
CELL = 16
POSITION = np.uint64((1 << 20) - 1)


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n - 1, base, np.uint64))])


_rng = np.random.default_rng(20)
#: A random odd number for each byte value; the base of the rolling hash and its inverse.
BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


#: Columns of sampled positions and cells; ``search`` is the number of the search they belong to.
PLACES = "key long, search int, name long, context long, low long, high long, at long"
#: Names of more rows than this, and of over a thousandth of all, are spread over all tasks.
CROWDED = 10_000


@dataclass(frozen=True)
class Search:
    """Strings of ``length`` bytes, or words, that count as repeated when they occur twice."""

    length: int
    by_word: bool = False

    def __post_init__(self):
        if self.length < 2 * CELL:
            raise ValueError(f"length must be at least {2 * CELL}")


def units(text: bytes, by_word: bool) -> np.ndarray:
    """What positions count: the bytes of a text, or its words as 64-bit hashes."""
    if not by_word:
        return np.frombuffer(text, np.uint8)
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def word_offsets(text: bytes) -> np.ndarray:
    """Where each word of a text starts, and where the text ends."""
    space = np.isin(np.frombuffer(text, np.uint8), np.frombuffer(SPACES.encode(), np.uint8))
    return np.append(np.nonzero(~space & np.append(True, space[:-1]))[0], len(text))


class Hashes:
    """64-bit hashes of any run of a short text's units, all at once."""

    powers = np.empty(0, np.uint64)
    inverses = np.empty(0, np.uint64)

    def __init__(self, text: np.ndarray):
        if len(Hashes.powers) <= len(text):
            n = max(2 * len(text), 1 << 14)
            Hashes.powers, Hashes.inverses = _powers(BASE, n), _powers(INVERSE, n)
        values = (BYTE[text] if text.dtype == np.uint8 else text) * Hashes.powers[:len(text)]
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * Hashes.inverses[start])


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one map that spreads differences over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_minimum(x: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each ``size`` neighbours, from running minima of blocks in both directions."""
    n = len(x) - size + 1
    blocks = np.full(-(-len(x) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(x)] = x
    blocks = blocks.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[size - 1:size - 1 + n])


def sample(text: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Sampled positions as (name, context, low, high, at) with the starts they stand for.

    ``low`` to ``high`` are starts of strings of ``length`` units; ``name`` hashes the
    block after the sample ``at``, ``context`` all units of these strings.
    """
    window = length * 3 // 4
    for base in range(0, len(text) - length + 1, CHUNK):
        part = text[base:base + CHUNK + length - 1]
        starts, hashes = len(part) - length + 1, Hashes(part)
        at = np.arange(starts + window - 1)
        grams = hashes.of(at, at + min(GRAM, length - window + 1))
        # Equal hashes: the last position, whose low bits are smallest.
        keys = (grams & ~POSITION) | (POSITION - at.astype(np.uint64))
        chosen = (POSITION - (window_minimum(keys, window) & POSITION)).astype(np.int64)
        low = np.concatenate([[0], np.nonzero(np.diff(chosen))[0] + 1])
        high = np.concatenate([low[1:], [starts]]) - 1
        chosen = chosen[low]
        shape = ((chosen - low) * CHUNK + high - low).astype(np.uint64)
        yield (hashes.of(chosen, chosen + length - window),
               mixed(hashes.of(low, high + length) + mixed(shape)), low + base, high + base, chosen + base)


def cells(text: np.ndarray, low: int, high: int, at: int, length: int) -> tuple[np.ndarray, ...]:
    """The starts ``low`` to ``high`` of one sample in cells: (name, context, low, high, at).

    Cells are counted back from the sample, so those of equal strings coincide.  ``name``
    hashes what all strings of a whole cell share, ``context`` what those here cover.
    """
    begin = max(0, low - CELL)
    hashes = Hashes(text[begin:high + length + CELL])
    cell = np.arange((at - high) // CELL, (at - low) // CELL + 1)
    first, last = at - cell * CELL - CELL + 1, at - cell * CELL
    a, b = np.maximum(first, low), np.minimum(last, high)
    shape = mixed(((b - first) * CELL + a - first).astype(np.uint64)) + cell.astype(np.uint64)
    shared = hashes.of(last - begin, first + length - begin)
    return (mixed(shared + mixed(cell.astype(np.uint64))),
            mixed(hashes.of(a - begin, b + length - begin) + mixed(shape)), a, b, np.full(len(cell), at))


def _places(key: int, search: int, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    name, context, low, high, at = found
    name, context = (mixed(x + np.uint64(search)) for x in (name, context))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(low), key)), pa.array(np.full(len(low), search, np.int32)), pa.array(name.view(np.int64)),
         pa.array(context.view(np.int64)), pa.array(low), pa.array(high), pa.array(at)],
        [column.split()[0] for column in PLACES.split(", ")])


def _sampled(batches: Iterator[pa.RecordBatch], searches: Sequence[Search]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, text in zip(batch.column("key"), batch.column("text")):
            for i, s in enumerate(searches):
                for found in sample(units(text.as_py(), s.by_word), s.length):
                    yield _places(key.as_py(), i, found)


def _opened(batches: Iterator[pa.RecordBatch], searches: Sequence[Search]) -> Iterator[tuple]:
    """``key, search, units, range`` for every range that is open in a text."""
    for batch in batches:
        for key, text, ranges in zip(*(batch.column(c) for c in ("key", "text", "open"))):
            text, ranges = text.as_py(), ranges.as_py()
            for i in sorted({r["search"] for r in ranges}):
                counted = units(text, searches[i].by_word)
                yield from ((key.as_py(), i, counted, r) for r in ranges if r["search"] == i)


def _cells(batches: Iterator[pa.RecordBatch], searches: Sequence[Search]) -> Iterator[pa.RecordBatch]:
    for key, i, text, r in _opened(batches, searches):
        yield _places(key, i, cells(text, r["low"], r["high"], r["at"], searches[i].length))


def together(batches: Iterator[pa.RecordBatch], rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer, larger batches."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= rows:
            yield pa.concat_batches(held)
            held, n = [], 0
    if held:
        yield pa.concat_batches(held)


def _single_starts(batches: Iterator[pa.RecordBatch], searches: Sequence[Search]) -> Iterator[pa.RecordBatch]:
    """Every start in the ranges ``open`` of a text, with the name of its string."""
    for key, i, text, r in _opened(batches, searches):
        length, starts = searches[i].length, np.arange(r["high"] - r["low"] + 1)
        names = mixed(Hashes(text[r["low"]:r["high"] + length]).of(starts, starts + length) + np.uint64(i))
        yield pa.RecordBatch.from_arrays(
            [pa.array(names.view(np.int64)), pa.array(np.full(len(starts), key)),
             pa.array(np.full(len(starts), i, np.int32)), pa.array(starts + r["low"])], ["name", "key", "search", "start"])


def remove_ranges(text: bytes, low: np.ndarray, high: np.ndarray) -> tuple[bytes, int]:
    """``text`` without the bytes ``low`` to ``high`` (exclusive), and the number of gaps."""
    order = np.argsort(low, kind="stable")
    low, reach = low[order], np.maximum.accumulate(high[order])
    first = np.concatenate([[True], low[1:] > reach[:-1]])
    begin, end = low[first], reach[np.concatenate([first[1:], [True]])]
    kept = [text[a:b] for a, b in zip([0, *end], [*begin, len(text)])]
    return b"".join(kept), len(begin)


def without_repeats(text: F.Column, ranges: F.Column, searches: Sequence[Search], characters: bool = False) -> F.Column:
    """``kept, n_spans`` of a text that has repeated starts; null if ``ranges`` is.

    ``characters`` also drops what is left of a character that was cut in two.
    """
    kind = pa.struct([("kept", pa.binary()), ("n_spans", pa.int64())])

    def run(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, starts in zip(texts, found):
            if not starts.is_valid:
                rows.append(None)
                continue
            text, (search, first, last) = text.as_py(), (starts.values.field(i).to_numpy() for i in range(3))
            low, high = first.copy(), last.copy()
            for i, s in enumerate(searches):
                own = search == i
                if s.by_word and own.any():
                    offsets = word_offsets(text)
                    low[own], high[own] = offsets[first[own]], offsets[last[own] + s.length]
                else:
                    high[own] += s.length
            kept, gaps = remove_ranges(text, low, high)
            rows.append({"kept": kept.decode("utf-8", "ignore").encode() if characters else kept, "n_spans": gaps})
        return pa.array(rows, kind)

    return F.arrow_udf(run, "kept binary, n_spans long")(F.when(ranges.isNotNull(), text), ranges)


def holding(places: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``places`` whose ``column`` is among ``values``, which has each value once and its number of rows ``n``.

    Values of over a thousandth of all rows, so fewer than a thousand, are known to every
    task; their rows need not meet in one.
    """
    total = values.agg(F.sum("n")).first()[0] or 0
    crowded = F.col(column).isin([r[0] for r in values.filter(
        F.col("n") > max(total // 1000, CROWDED)).select(column).collect()])
    probe = F.when(crowded, F.xxhash64("key", "search", "low")).otherwise(F.col(column))
    known = values.select(F.col(column).alias("probe"), F.lit(True).alias("known"))
    return (places.withColumn("probe", probe).join(known, "probe", "left")
            .filter(crowded | F.col("known")).drop("probe", "known"))


def settle(places: DataFrame, purpose: str) -> tuple[DataFrame, DataFrame]:
    """Ranges of starts that all repeat, and those left to compare, as rows like ``places``.

    ``places`` has the columns ``PLACES``.  Starts can only repeat where the ``name`` does, and
    all of a range do where the ``context`` does.  One of equal contexts is enough for others
    to be compared with.
    """
    names = written(places.groupBy("name").agg(F.count("*").alias("n")).filter("n > 1"), f"{purpose}-names")
    repeated = written(holding(places, names, "name"), f"{purpose}-repeated")
    rest = ["key", "search", "low", "high", "at"]
    contexts = written(repeated.groupBy("name", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct(*rest)).alias("first")), f"{purpose}-contexts")
    several = written(contexts.groupBy("name").agg(F.count("*").alias("n")).filter("n > 1"), f"{purpose}-several")
    copied = written(contexts.filter("copies > 1").groupBy("context").agg(F.sum("copies").alias("n")), f"{purpose}-copied")
    return (holding(repeated, copied, "context").select(*rest),
            holding(contexts.select("name", "first.*"), several, "name").select(*rest))


def by_text(places: DataFrame, *columns: str) -> DataFrame:
    """``key, ranges``: the places of each text, each once."""
    return places.groupBy("key").agg(F.collect_set(F.struct(*columns)).alias("ranges"))


def repeated_starts(texts: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """``key, ranges``: where in each text the strings start that repeat, as ``search, low, high``.

    ``texts`` has ``key`` and ``text``, as bytes.  It is read several times.
    """
    rows = "search", "low", "high"
    whole, left = settle(texts.mapInArrow(lambda b: together(_sampled(b, searches)), PLACES), "places")
    unsettled = written(texts.join(by_text(left, *rows, "at").withColumnRenamed("ranges", "open"), "key"), "unsettled-texts")

    cut = written(unsettled.mapInArrow(lambda b: together(_cells(b, searches)), PLACES), "cells")
    more, left = settle(cut, "cells")
    starts = written(
        unsettled.select("key", "text").join(by_text(left, *rows).withColumnRenamed("ranges", "open"), "key")
        .mapInArrow(lambda b: together(_single_starts(b, searches)), "name long, key long, search int, start long"), "starts")
    place = F.struct("key", "start")
    twice = written(starts.groupBy("name").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.count("*").alias("n"))
                    .filter("a <> b").select("name", "n"), "repeated-starts")
    single = holding(starts.withColumnRenamed("start", "low"), twice, "name").withColumn("high", F.col("low"))
    return by_text(reduce(DataFrame.unionByName, [x.select("key", *rows) for x in (whole, more, single)]), *rows)


def text_key(text_col: str):
    return F.xxhash64(F.col(text_col).cast("binary"))


def with_repeats(docs: DataFrame, searches: Sequence[Search], text_col: str) -> DataFrame:
    """Each of ``docs`` as ``row``, its text's bytes ``text``, and ``ranges`` of repeated starts or null."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       text_key(text_col).alias("key"), F.col(text_col).cast("binary").alias("text"))
    least = min(s.length for s in searches)  # a word has at least one byte
    found = repeated_starts(rows.select("key", "text").filter(F.octet_length("text") >= least), searches)
    return rows.drop("text").join(found, "key", "left").withColumn("text", F.col("row")[text_col].cast("binary"))


def strip_repeats(docs: DataFrame, length: int = 400, text_col: str = "text", words: int | None = None) -> DataFrame:
    """``docs`` without the text that repeats; all rows stay.

    Every byte is removed that lies in a ``length``-byte string which also starts
    elsewhere, in the same text or another.  With ``words``, so is every word in a run
    of that many which also occurs elsewhere, with any white space between them; the
    white space after the word goes too.  Bytes of a character that is cut in two are
    dropped.  Null texts stay null.
    """
    searches = [Search(length)] + ([Search(words, by_word=True)] if words is not None else [])
    cut = with_repeats(docs, searches, text_col).withColumn(
        "cut", without_repeats(F.col("text"), F.col("ranges"), searches, characters=True))
    text = F.when(F.col("ranges").isNull(), F.col("row")[text_col]).otherwise(F.col("cut.kept").cast("string"))
    return cut.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def repeats_report(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of every row.

    See :func:`strip_repeats` for what is removed.  A null text is empty; texts
    shorter than ``length`` lose nothing; repeated rows lose everything if they are
    long enough.  An empty table gives an empty result.
    """
    searches = [Search(length)]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    cut = with_repeats(rows, searches, "text").withColumn(
        "cut", without_repeats(F.col("text"), F.col("ranges"), searches))
    kept = F.coalesce("cut.kept", "text")
    return cut.select(
        "row.doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        (F.octet_length("text") - F.octet_length(kept)).cast("long").alias("n_removed"),
        F.coalesce("cut.n_spans", F.lit(0)).cast("long").alias("n_spans"), F.sha2(kept, 256).alias("kept_sha256"))


def substring_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when strings of 400 bytes that repeat are removed."""
    return repeats_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
