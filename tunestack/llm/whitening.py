"""Whitening of embedding vectors from the exact characteristic polynomial of their scatter.

Vectors are rounded to integers, so the sums behind their covariance are exact in any
order of adding up.  The scatter matrix's characteristic polynomial follows modulo many
primes (each by reduction to Hessenberg form, spread over Spark tasks) and then, by the
Chinese remainder theorem, in integers.  Its roots are all real, so the sign changes of
the shifted polynomial count the roots above any point, which isolates each root
to any precision.  A component spans the null space that inverse iteration finds for
its root, in fixed-point arithmetic of many more bits than a double has.

What passes through the driver depends on the length of the vectors, not on their
number.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits after the binary point of roots and of vectors in inverse iteration.
ROOT_BITS, VECTOR_BITS = 128, 256
EXACT = 1 << 53  # integers below this are exact as doubles
PAIRS = "i int, j int, total {}"


def integer_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """``vec_id, x``: each entry times ``scale``, rounded down, plus ``shift``, as a long.

    Rows whose vector is null, empty, or holds null or non-finite entries are left out.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < math.inf))
    return table.filter(vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).alias("vec_id"),
        F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + shift).alias("x"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of products of integer columns."""
    most = int(np.abs(rows).max(initial=0))
    if most * most * len(rows) < EXACT:
        doubles = rows.astype(np.float64)
        return (doubles.T @ doubles).astype(np.int64)
    whole = rows.astype(object)
    return whole.T @ whole


@dataclass
class Whitening:
    """A fitted transformation of vectors ``x``; components fall by variance.

    ``centre`` is an integer vector near the data and ``sums`` the sum of the
    vectors' distances from it; ``weights`` has a column per component.
    """
    n: int
    centre: np.ndarray
    sums: list[int]
    weights: np.ndarray
    explained: list[float]


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, list[int], list[list[int]]]:
    """``n``, a centre, the sums about it, and ``n`` squared times the covariance, all exact."""
    first = vectors.first()
    if first is None:
        return 0, np.zeros(0, np.int64), [], []
    centre = np.array(first.x, np.int64)
    size = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0)) - centre
                rows = np.hstack([np.ones((len(rows), 1), np.int64), rows])  # its products are count and sums
                total = total + _products(rows).astype(object)
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(size + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                 pa.array([str(v) for v in total[i, j]]).cast(pa.decimal128(38, 0))], ["i", "j", "total"])

    sums = (vectors.select("x").mapInArrow(run, PAIRS.format("decimal(38,0)"))
            .groupBy("i", "j").agg(F.sum("total").cast("string").alias("total")).collect())
    found = {(r.i, r.j): int(r.total) for r in sums}
    n = found[0, 0]
    first_sums = [found[0, i + 1] for i in range(size)]
    return n, centre, first_sums, [
        [n * found[min(i, j) + 1, max(i, j) + 1] - first_sums[i] * first_sums[j] for j in range(size)]
        for i in range(size)]


def primes(bits: int) -> list[int]:
    """Primes below 2^31, largest first, whose product has more than ``bits`` bits."""
    found, candidate, have = [], (1 << 31) - 1, 0.0
    while have <= bits + 1:
        # These bases decide primality for all numbers of 32 bits.
        if all(_probable(candidate, base) for base in (2, 7, 61)):
            found.append(candidate)
            have += math.log2(candidate)
        candidate -= 2
    return found


def _probable(n: int, base: int) -> bool:
    twos = ((n - 1) & -(n - 1)).bit_length() - 1
    x = pow(base, (n - 1) >> twos, n)
    return x in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1))


def modular_polynomial(matrix: list[list[int]], p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo ``p``, the constant one first.

    Similar row and column steps clear all entries below the first subdiagonal;
    the polynomials of the leading parts then follow from each other.
    """
    h = np.array([[v % p for v in row] for row in matrix], np.int64)
    size = len(h)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % p).sum(axis=1)) % p
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(size):
        weights, product = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * product % p
            product = product * int(h[i, i - 1]) % p if i else 0
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[:k + 1] % p).sum(axis=0)) % p
    return leading[size].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Integer coefficients of det(x - matrix), the constant one first.

    For matrices without negative eigenvalues: the sizes of the coefficients then add
    up to the product of (1 + eigenvalue), which the trace bounds.
    """
    size = len(matrix)
    trace = sum(matrix[i][i] for i in range(size))
    moduli = primes(size * (trace // size + 2).bit_length() + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [modular_polynomial(matrix, p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"p": batch.column(0), "values": pa.array(values, pa.list_(pa.int64()))})

    rows = spark.createDataFrame([(p,) for p in moduli], "p long").mapInArrow(run, "p long, values array<long>")
    product, found = 1, [0] * (size + 1)
    for p, values in rows.collect():
        inverse = pow(product, -1, p)
        found = [c + product * ((v - c) * inverse % p) for c, v in zip(found, values)]
        product *= p
    return [c - product if c > product // 2 else c for c in found]


def largest_roots(polynomial: list[int], count: int, bits: int = ROOT_BITS) -> list[tuple[int, int]]:
    """The largest ``count`` positive roots, each with its multiplicity, falling.

    For polynomials with real roots only.  Roots are rounded down to a multiple of
    2^-``bits`` and given in such units; roots that share one count as equal.
    """
    size = len(polynomial) - 1
    scaled = [c << bits * (size - k) for k, c in enumerate(polynomial)]

    def above(point: int) -> int:
        """Roots larger than a point: the sign changes of the polynomial shifted there."""
        shifted = list(scaled)
        for i in range(size):
            for k in range(size - 1, i - 1, -1):
                shifted[k] += point * shifted[k + 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value(point: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * point + c
        return total

    found: list[tuple[int, int]] = []
    top = 1 << (-scaled[-2]).bit_length()  # the sum of all roots
    parts = [(0, top, above(0), 0)]  # roots above the lower end, and above the upper end
    while parts and sum(m for _, m in found) < count:
        low, high, over_low, over_high = parts.pop()
        if over_low == over_high:
            continue
        if over_low - over_high == 1:
            # One root in (low, high]: the sign at high tells on which side of a point it is.
            sign = value(high)
            if not sign:
                found.append((high, 1))
                continue
            while high - low > 1:
                middle = (low + high) // 2
                at = value(middle)
                if not at:
                    low = middle
                    break
                low, high = (low, middle) if (at > 0) == (sign > 0) else (middle, high)
            found.append((low, 1))
        elif high - low == 1:
            found.append((high, over_low - over_high))
        else:
            middle = (low + high) // 2
            over = above(middle)
            parts += [(low, middle, over_low, over), (middle, high, over, over_high)]
    return found


def null_space(matrix: list[list[int]], root: int, count: int, seed: int = 0) -> list[list[float]]:
    """``count`` orthonormal vectors that ``matrix`` stretches by ``root`` (in units of 2^-ROOT_BITS).

    Inverse iteration: elimination with the root subtracted leaves pivots near zero,
    and solving for arbitrary numbers then gives vectors of the null space.
    """
    size, rest = len(matrix), VECTOR_BITS - ROOT_BITS
    rows = np.array([[v << VECTOR_BITS for v in row] for row in matrix], object)
    for i in range(size):
        rows[i, i] -= root << rest
    order = list(range(size))
    for k in range(size):
        pivot = max(range(k, size), key=lambda i: abs(rows[i, k]))
        rows[[k, pivot]] = rows[[pivot, k]]
        order[k], order[pivot] = order[pivot], order[k]
        rows[k, k] = rows[k, k] or 1
        if k + 1 < size:
            factors = (rows[k + 1:, k] << VECTOR_BITS) // rows[k, k]
            rows[k + 1:, k + 1:] -= factors[:, None] * rows[k, k + 1:] >> VECTOR_BITS
            rows[k + 1:, k] = factors

    def unit(vector: np.ndarray) -> np.ndarray:
        return (vector << VECTOR_BITS) // math.isqrt(int(vector @ vector))

    found: list[np.ndarray] = []
    numbers = random.Random(seed)
    for _ in range(count):
        vector = unit(np.array([numbers.getrandbits(64) + 1 for _ in range(size)], object) << VECTOR_BITS)
        for _ in range(3):
            vector = vector[order]
            for i in range(1, size):
                vector[i] -= int(rows[i, :i] @ vector[:i]) >> VECTOR_BITS
            for i in range(size - 1, -1, -1):
                known = int(rows[i, i + 1:] @ vector[i + 1:]) if i + 1 < size else 0
                vector[i] = ((int(vector[i]) << VECTOR_BITS) - known) // rows[i, i]
            vector = unit(vector << VECTOR_BITS)
            for other in found:
                vector = vector - (int(vector @ other) * other >> 2 * VECTOR_BITS)
            vector = unit(vector)
        found.append(vector)
    return [[int(v) / (1 << VECTOR_BITS) for v in vector] for vector in found]


def fit(vectors: DataFrame, components: int = 32) -> Whitening:
    """Whitening by up to ``components`` components from all ``vectors`` (``x``: array of long).

    Directions without variance have no component.  All vectors must have one length.
    """
    spark = vectors.sparkSession
    n, centre, sums, matrix = scatter(vectors)
    trace = sum(matrix[i][i] for i in range(len(matrix)))
    if not trace:
        return Whitening(n, centre, sums, np.zeros((len(centre), 0)), [])
    roots = largest_roots(characteristic_polynomial(spark, matrix), components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, root, count in zip(*(c.to_pylist() for c in batch.columns)):
                vectors = null_space(matrix, int(root), count)
                yield pa.RecordBatch.from_pydict({
                    "place": pa.array([place] * count, pa.int32()),
                    "vector": pa.array(vectors, pa.list_(pa.float64()))})

    rows = spark.createDataFrame([(i, str(r), m) for i, (r, m) in enumerate(roots)],
                                 "place int, root string, multiplicity int")
    found = sorted(rows.repartition(len(roots)).mapInArrow(run, "place int, vector array<double>").collect(),
                   key=lambda r: r.place)[:components]
    eigenvalues = [roots[r.place][0] / (1 << ROOT_BITS) for r in found]
    weights = np.array([r.vector for r in found]).T / np.sqrt(eigenvalues)
    return Whitening(n, centre, sums, weights, [e / trace for e in eigenvalues])


def whiten(vectors: DataFrame, by: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` of every row of ``vectors`` (``vec_id, x``).

    ``whitened`` has a number per component.  ``deviation`` is the exact squared length
    of ``n`` times the vector less the sum of all.
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = by.weights.shape[1]
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column(1)) - by.centre
            small = by.n * int(np.abs(rows).max()) + max(map(abs, by.sums)) < 2 ** 62 // max(1, by.n)
            centred = by.n * (rows if small else rows.astype(object)) - np.array(by.sums, np.int64 if small else object)
            most = int(np.abs(centred).max())
            exact = centred if most * most * len(by.sums) < 2 ** 63 else centred.astype(object)
            squares = (exact * exact).sum(axis=1)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * width
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([str(v) for v in squares]).cast(pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array((centred.astype(np.float64) @ by.weights).ravel()))],
                ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "x").mapInArrow(
        run, f"vec_id {id_type}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, n: int) -> float:
    """Largest absolute entry of the covariance of ``whitened`` less the identity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0))
                rows = np.hstack([np.ones((len(rows), 1)), rows])
                total = total + rows.T @ rows
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])],
                                             ["i", "j", "total"])

    sums = {(r.i, r.j): r.total / n for r in whitened.select("whitened").mapInArrow(run, PAIRS.format("double"))
            .groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    return max((abs(v - sums[0, i] * sums[0, j] - (i == j)) for (i, j), v in sums.items() if i), default=0.0)


def whitening_job(spark: SparkSession, data_dir: str, components: int = 32) -> DataFrame:
    """A row per vector and component: the whitened value, with the fit's measures.

    Without a usable vector, or where all are equal, there are no components and no rows.
    """
    vectors = integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    by = fit(vectors, components)
    rows = whiten(vectors, by)
    error = identity_error(rows, by.n) if by.explained else 0.0
    explained: Column = F.array(*map(F.lit, by.explained)).cast("array<double>")
    return rows.select("vec_id", F.col("deviation").cast("long").alias("deviation"),
                       F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(by.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
