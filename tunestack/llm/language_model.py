"""Scores of texts under a class-based bigram language model.

The probability of a word is that of its class after the class before, times that of
the word within its class.  Classes come from exchange clustering: starting from any
assignment, each unit moves to the class where the likelihood of the training text
rises most, until few moves are left.  Units are the most frequent words and, to begin
with, groups of the others by ending.  Then every other word moves by itself, in rounds:
to the class that its neighbours' classes in the training text speak for most.

Word counts, bigrams and neighbours are summed by Spark.  Only tables of fixed size reach
the driver and all tasks: the bigrams of ``UNITS`` units, and counts and classes of the
``LISTED`` most frequent words.  Other words, which no task sees often, are looked up by
a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm.store import written

#: Words with a unit of their own, units for the endings of others, and classes.
OWN_UNITS, ENDINGS, CLASSES = 1024, 256, 48
UNITS = 1 + OWN_UNITS + ENDINGS  # unit 0 is the end of a text
#: Words whose counts every task has.
LISTED = 1 << 16
#: Bytes of an ending, weight of the class's overall share, added to every count.
ENDING_BYTES, PRIOR, ADDED = 3, 50.0, 0.5
SWEEPS = 12
#: Rounds in which the words without a unit of their own move.
ROUNDS = 3
#: Log likelihood that a word must gain to leave the class of its ending; else words seen
#: once or twice would follow chance.
LEAST_GAIN = 8.0
#: Sign bit of the keys of words that aren't listed, and the key of the class bigrams.
UNLISTED, BIGRAMS = -1 << 63, 1 << 62


def tokens(text: str | None) -> list[bytes]:
    """Words, lower-cased in A-Z, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def ending_unit(word: bytes) -> int:
    return 1 + OWN_UNITS + zlib.crc32(word[-ENDING_BYTES:]) % ENDINGS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            seen: Counter[bytes] = Counter()
            for text in batch.column("text").slice(at, 1000):
                seen.update(tokens(text.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])


@dataclass
class Words:
    """The listed words with their counts and units."""

    index: dict[bytes, int]
    counts: np.ndarray
    units: np.ndarray

    @classmethod
    def listed(cls, rows: list) -> Words:
        names = [bytes(r["word"]) for r in rows]
        units = [1 + i if i < OWN_UNITS else ending_unit(w) for i, w in enumerate(names)]
        return cls({w: i for i, w in enumerate(names)}, np.array([r["n"] for r in rows], np.int64),
                   np.array(units, np.int32))

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Index (-1: not listed) and unit of each word, and the words that aren't listed."""
        found = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        missing = np.nonzero(found < 0)[0]
        others = [words[i] for i in missing]
        units = self.units[found] if len(self.units) else np.zeros(len(words), np.int32)
        units[missing] = [ending_unit(w) for w in others]
        return found, units, others


def unit_bigrams(texts: DataFrame, words: Words) -> np.ndarray:
    """How often each unit follows each other one; a text starts and ends with unit 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                units = np.concatenate([[0], words.look_up(tokens(text.as_py()))[1], [0]])
                np.add.at(seen, units[:-1] * UNITS + units[1:], 1)
        pair = np.nonzero(seen)[0]
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(seen[pair])], ["pair", "n"])

    table = (texts.select("text").mapInArrow(run, "pair long, n long").groupBy("pair")
             .agg(F.sum("n").alias("n")).toArrow())
    bigrams = np.zeros(UNITS * UNITS)
    bigrams[table["pair"].to_numpy()] = table["n"].to_numpy()
    return bigrams.reshape(UNITS, UNITS)


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each unit; unit 0 has class 0 to itself."""
    total = bigrams.sum(0)
    order = np.argsort(-total[1:], kind="stable") + 1
    of = np.zeros(len(bigrams), np.int64)
    of[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.eye(classes)[of]
    between = member.T @ bigrams @ member
    weight = lambda x: x * np.log(np.maximum(x, 1.0))
    for _ in range(sweeps):
        moved = 0
        for u in order:
            after = np.bincount(of, bigrams[u], classes)
            before = np.bincount(of, bigrams[:, u], classes)
            own, old = bigrams[u, u], of[u]
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            now, share = weight(between), between.sum(0)
            rows = weight(between + after) - now
            columns = weight(between.T + before) - now.T
            corner = np.diag(between)
            gain = (rows.sum(1) - np.diag(rows) + columns.sum(1) - np.diag(columns)
                    + weight(corner + after + before + own) - weight(corner)
                    - 2 * (weight(share + total[u]) - weight(share)))
            gain[0] = -np.inf
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            of[u] = new
            moved += new != old
        if moved * 200 < len(order):
            break
    return of


def _code(batches: Iterator[pa.RecordBatch], words: Words, of: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Texts as keys of their words: 0 is the end, 1 the first listed word, -1 any that isn't listed.

    Neighbours of which one isn't listed are also given as ``pairs`` of keys, which are
    negative hashes for such words, with the class that the word's ending suggests.
    """
    pair = pa.struct([("u", pa.int64()), ("v", pa.int64()), ("cu", pa.int32()), ("cv", pa.int32())])
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part, codes, pairs, ends = batch.slice(at, 1000), [], [], [0]
            for text in part.column("text"):
                found, units, others = words.look_up(tokens(text.as_py()))
                codes.append((np.where(found < 0, -1, found + 1)).astype(np.int32))
                keys = np.concatenate([[0], found + 1, [0]])
                hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w in others], np.uint64) | np.uint64(1 << 63)
                keys[1:-1][found < 0] = hashes.view(np.int64)
                first = of[np.concatenate([[0], units, [0]])]
                i = np.nonzero((keys[:-1] < 0) | (keys[1:] < 0))[0]
                pairs.append((keys[i], keys[i + 1], first[i], first[i + 1]))
                ends.append(ends[-1] + len(i))
            columns = [pa.array(np.concatenate(x), f.type, safe=False) for x, f in zip(zip(*pairs), pair)]
            starts = np.cumsum([0, *map(len, codes)])
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("row_no", "doc_id", "held_out")),
                 pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.concatenate(codes), pa.int32())),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                          pa.StructArray.from_arrays(columns, fields=list(pair)))],
                ["row_no", "doc_id", "held_out", "codes", "pairs"])


def _sums(keys: np.ndarray, slots: np.ndarray) -> pa.RecordBatch:
    """How often each key has each slot."""
    order = np.lexsort((slots, keys))
    keys, slots = keys[order], slots[order]
    new = np.nonzero(np.append(True, (np.diff(keys) != 0) | (np.diff(slots) != 0))[:len(keys)])[0]
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[new], pa.int64()), pa.array(slots[new], pa.int64()),
         pa.array(np.diff(np.append(new, len(keys))), pa.int64())], ["key", "slot", "n"])


def _neighbours(u: np.ndarray, v: np.ndarray, cu: np.ndarray, cv: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Class bigrams, and classes before and after each word that can move."""
    seen = np.bincount(cu * CLASSES + cv, minlength=CLASSES * CLASSES)
    slot = np.nonzero(seen)[0]
    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slot), BIGRAMS)), pa.array(slot), pa.array(seen[slot])],
                                     ["key", "slot", "n"])
    a, b = (v < 0) | (v > OWN_UNITS), (u < 0) | (u > OWN_UNITS)
    yield _sums(np.concatenate([v[a], u[b]]), np.concatenate([cu[a], CLASSES + cv[b]]))


def classed_pairs(coded: DataFrame, moved: DataFrame | None) -> DataFrame:
    """The ``pairs`` of all texts, one a row, with classes from ``moved`` for words that are in it.

    ``n`` is the second word's count there, null if it is listed or unknown.
    """
    pairs = coded.select("row_no", F.posexplode("pairs").alias("at", "p")).select("row_no", "at", "p.*")
    if moved is None:
        return pairs.withColumn("n", F.lit(None).cast("long"))
    for side in "uv":
        # Listed words match nothing; a key of their own spreads them over all tasks.
        key = F.when(F.col(side) < 0, F.col(side)).otherwise(F.xxhash64("row_no", "at").bitwiseAND(F.lit(~UNLISTED)))
        names = moved.select(F.col("key").alias("word"), F.col("class").alias("new"), F.col("n").alias(f"n{side}"))
        pairs = (pairs.withColumn("word", key).join(names, "word", "left")
                 .withColumn(f"c{side}", F.coalesce("new", f"c{side}")).drop("word", "new"))
    return pairs.withColumnRenamed("nv", "n").drop("nu")


def neighbour_counts(coded: DataFrame, classes: np.ndarray, moved: DataFrame | None) -> DataFrame:
    """``key, slot, n``: classes before (slot) and after (slot - ``CLASSES``) each word that can move.

    ``classes`` has those of the end and the listed words, ``moved`` those of the others.
    The key ``BIGRAMS`` has the bigrams of classes.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4000):
                codes = batch.column("codes").slice(at, 4000)
                ends = np.cumsum([0, *codes.value_lengths().to_pylist()])
                keys = np.insert(codes.flatten().to_numpy().astype(np.int64), ends, 0)
                # Texts share the end between them.
                i = np.nonzero((keys[:-1] >= 0) & (keys[1:] >= 0))[0]
                u, v = keys[i], keys[i + 1]
                yield from _neighbours(u, v, classes[u], classes[v])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            u, v, cu, cv = (batch.column(c).to_numpy().astype(np.int64) for c in ("u", "v", "cu", "cv"))
            yield from _neighbours(u, v, np.where(u < 0, cu, classes[np.maximum(u, 0)]),
                                   np.where(v < 0, cv, classes[np.maximum(v, 0)]))

    kind = "key long, slot long, n long"
    return (coded.select("codes").mapInArrow(listed, kind)
            .unionByName(classed_pairs(coded, moved).select("u", "v", "cu", "cv").mapInArrow(others, kind))
            .groupBy("key", "slot").agg(F.sum("n").alias("n")))


def class_bigrams(counts: DataFrame) -> np.ndarray:
    table = counts.filter(F.col("key") == BIGRAMS).toArrow()
    between = np.zeros(CLASSES * CLASSES)
    between[table["slot"].to_numpy()] = table["n"].to_numpy()
    return between.reshape(CLASSES, CLASSES)


def best_classes(counts: DataFrame, between: np.ndarray, first: np.ndarray, rare: DataFrame) -> DataFrame:
    """``key, class, n`` of each word: where the likelihood of its neighbours' classes rises most.

    ``first`` has the classes by ending of the listed words, ``rare`` those of the others and
    their count ``n``.
    """
    share = np.log(between.sum(0) + ADDED * CLASSES)
    # Rows: class before or after the word; columns: class of the word.
    gain = np.concatenate([np.log(between + ADDED), np.log(between.T + ADDED)]) - share
    gain[:, 0] = -1e6  # this class is the end's alone

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("near")
            row = np.repeat(np.arange(len(near)), near.value_lengths().to_numpy())
            slot, n = (near.flatten().field(i).to_numpy() for i in (0, 1))
            seen = np.bincount(row * 2 * CLASSES + slot, n, len(near) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
            value = seen @ gain
            key, ending = batch.column("key").to_numpy(), batch.column("first").to_numpy()
            value[np.arange(len(key)), np.where(key < 0, ending, first[np.maximum(key, 0)])] += LEAST_GAIN
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.argmax(value, axis=1), pa.int32()), batch.column("n")],
                ["key", "class", "n"])

    return (counts.filter(F.col("key") != BIGRAMS).groupBy("key")
            .agg(F.collect_list(F.struct("slot", "n")).alias("near")).join(rare, "key", "left")
            .select("key", "near", F.coalesce("first", F.lit(0)).alias("first"), F.coalesce("n", F.lit(0)).alias("n"))
            .mapInArrow(run, "key long, class int, n long"))


def word_classes(coded: DataFrame, words: Words, of: np.ndarray,
                 rare: DataFrame) -> tuple[np.ndarray, DataFrame, np.ndarray]:
    """Classes of the end and the listed words, ``key, class, n`` of all others, and class bigrams.

    ``coded`` has the training texts, ``of`` the class of each unit, ``rare`` the ``key``,
    count ``n`` and class by ending ``first`` of words that aren't listed.
    """
    first = of[np.concatenate([[0], words.units]).astype(np.int64)]
    classes, moved = first, None
    for _ in range(ROUNDS):
        counts = written(neighbour_counts(coded, classes, moved), "neighbours")
        best = written(best_classes(counts, class_bigrams(counts), first, rare), "word-classes")
        table = best.filter("key >= 0").toArrow()
        classes = classes.copy()
        classes[table["key"].to_numpy()] = table["class"].to_numpy()
        moved = best.filter("key < 0")
    return classes, moved, class_bigrams(written(
        neighbour_counts(coded, classes, moved).filter(F.col("key") == BIGRAMS), "class-bigrams"))


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row by a model of about four fifths of them.

    Rows whose id, as text, has a CRC-32 of 1 modulo 5 are held out from training.
    Returns ``doc_id, held_out, n_tokens`` (words and the end), ``n_known`` (tokens seen
    in training), ``train_tokens, base_score`` (log10 probability by word counts alone,
    0.5 added to each), ``score`` (by the class model) and ``perplexity`` by the latter.

    A null text is empty and has its end only.  A null id counts as an empty one.
    Repeated rows are all used and scored.  With nothing to train on, every token is
    unknown; an empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
        (F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 5 == 1).alias("held_out"))
    train = rows.filter("not held_out")
    counts = written(train.select("text").mapInArrow(_count_words, "word binary, n long")
                     .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    words = Words.listed(counts.orderBy(F.desc("n"), "word").limit(LISTED).collect())
    texts = train.count()
    n_words, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens = n_words + texts
    base_norm = float(np.log10(train_tokens + ADDED * (vocabulary + (texts > 0) + 1)))

    of = exchange_classes(unit_bigrams(train, words))
    kind = rows.schema["doc_id"].dataType.simpleString()
    coded = written(
        rows.select(F.monotonically_increasing_id().alias("row_no"), "*").mapInArrow(
            lambda b: _code(b, words, of), f"row_no long, doc_id {kind}, held_out boolean, codes array<int>, "
                                           "pairs array<struct<u:long,v:long,cu:int,cv:int>>"), "coded-texts")
    least = int(words.counts[-1]) if len(words.counts) else 0
    ending = F.crc32(F.expr(f"substring(word, -{ENDING_BYTES}, {ENDING_BYTES})")) % ENDINGS
    by_ending = F.array(*[F.lit(int(c)) for c in of[1 + OWN_UNITS:]])
    rare = written(counts.filter(F.col("n") <= least)
                   .groupBy(F.xxhash64("word").bitwiseOR(F.lit(UNLISTED)).alias("key"))
                   .agg(F.sum("n").alias("n"), F.min(F.get(by_ending, ending)).alias("first")), "rare-words")
    classes, moved, between = word_classes(coded.filter("not held_out"), words, of, rare)

    # log10 of the class transitions, and of what a word's count is divided by in its class.
    share = (between.sum(0) + ADDED) / (between.sum() + ADDED * CLASSES)
    moves = np.log10((between + PRIOR * share) / (between.sum(1, keepdims=True) + PRIOR))
    members = np.bincount(classes, minlength=CLASSES)
    for c, n in moved.groupBy("class").count().collect():
        members[c] += n
    norm = np.log10(between.sum(0) + ADDED * (members + 1))
    logs = np.log10(np.append(texts, words.counts) + ADDED)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for codes in batch.column("codes"):
                keys = np.concatenate([[0], codes.values.to_numpy(), [0]])
                path, after = classes[np.maximum(keys, 0)], keys[1:][keys[1:] >= 0]
                both = (keys[:-1] >= 0) & (keys[1:] >= 0)
                base = float(logs[after].sum())
                out.append((len(keys) - 1, len(after) - (texts == 0), base,
                            base - float(norm[classes[after]].sum()) + float(moves[path[:-1], path[1:]][both].sum())))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row_no", "doc_id", "held_out")),
                 *[pa.array(x, k) for x, k in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))]],
                ["row_no", "doc_id", "held_out", "n_tokens", "n_known", "logs", "model"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            u, v, cu, cv, n = (batch.column(c).to_numpy() for c in ("u", "v", "cu", "cv", "n"))
            cu, cv = np.where(u < 0, cu, classes[np.maximum(u, 0)]), np.where(v < 0, cv, classes[np.maximum(v, 0)])
            base = np.where(v < 0, np.log10(n + ADDED), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_no"), pa.array((v < 0) & (n > 0)), pa.array(base),
                 pa.array(base - np.where(v < 0, norm[cv], 0.0) + moves[cu, cv])], ["row_no", "known", "logs", "model"])

    more = (classed_pairs(coded, moved).select("row_no", "u", "v", "cu", "cv", F.coalesce("n", F.lit(0)).alias("n"))
            .mapInArrow(others, "row_no long, known boolean, logs double, model double")
            .groupBy("row_no").agg(F.count_if("known").alias("more"), F.sum("logs").alias("more_logs"),
                                   F.sum("model").alias("more_model")))
    scored = coded.select("row_no", "doc_id", "held_out", "codes").mapInArrow(
        listed, f"row_no long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, logs double, model double")
    zero = F.lit(0.0)
    score = F.col("model") + F.coalesce("more_model", zero)
    return scored.join(more, "row_no", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", zero) - F.col("n_tokens") * base_norm).alias("base_score"),
        score.alias("score"), F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"))


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under the class model and by word counts alone."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
