"""Whitening of embeddings: coordinates along their leading principal components, each scaled to variance one.

Executors add up the covariance; the driver only sees one matrix, whose size
is the squared number of dimensions.  Its leading eigenvalues are found by
spectrum slicing: the factors L D L' of the matrix minus a shift tell how many
eigenvalues lie above the shift, which isolates each one.  Rayleigh quotient
iteration then converges to it, and counts on both sides certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIVOT_RATIO = (1 + 17**0.5) / 8
EPSILON = np.finfo(float).eps
LARGEST_DECIMAL = 10**38
SUMMING_TASKS = 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above `shift`: the positive part of D in L D L' = matrix - shift, with symmetric pivoting."""
    rest, found = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        diagonal = size.diagonal()
        at = int(diagonal.argmax())
        row, column = np.unravel_index(np.tril(size, -1).argmax(), size.shape)
        if diagonal[at] == size[row, column] == 0:
            break
        if diagonal[at] >= PIVOT_RATIO * size[row, column]:
            pivots = [at]
            found += int(rest[at, at] > 0)
        else:
            # Such a two by two block has one positive and one negative eigenvalue.
            pivots = [int(row), int(column)]
            found += 1
        others = np.delete(np.arange(len(rest)), pivots)
        beside = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - beside @ np.linalg.solve(rest[np.ix_(pivots, pivots)], beside.T)
    return found


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The `most` largest eigenvalues above rounding error, falling, and their unit eigenvectors as columns.

    Equal eigenvalues get orthogonal vectors.
    """
    width = len(matrix)
    norm = float(np.abs(matrix).sum(axis=1).max(initial=0))
    least = 8 * width * EPSILON * norm
    values, vectors = [], np.zeros((width, 0))
    random = np.random.default_rng(0)
    for number in range(1, min(most, count_above(matrix, least)) + 1):
        low, high, above = least, norm + 2 * least, width
        for _ in range(200):
            middle = (low + high) / 2
            if above == number or high - low <= least:
                value, vector = _rayleigh(matrix, vectors, middle, random.standard_normal(width), least)
                if low - least <= value <= high + least:
                    break
            counted = count_above(matrix, middle)
            low, high, above = (middle, high, counted) if counted >= number else (low, middle, above)
        if not count_above(matrix, value + least) < number <= count_above(matrix, value - least):
            raise ArithmeticError(f"eigenvalue {number} could not be certified")
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _rayleigh(matrix: np.ndarray, found: np.ndarray, shift: float, vector: np.ndarray, enough: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration, kept orthogonal to the eigenvectors found before."""
    best = np.inf
    for step in range(50):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            shift += enough
            continue
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if step > 1:
            # The first two steps keep the shift, so that the iteration settles on the nearest eigenvalue.
            if error >= best / 2 and error <= enough:
                break
            shift, best = value, min(best, error)
    return value, vector


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _sums(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of `part`, which takes a block of vectors and gives an array of fixed shape and type.

    Tasks add up what they read, and a few tasks add up their sums, so the driver gets few rows however many tasks there are.
    """
    def add(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for found in blocks:
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    example = part(np.zeros((1, width), np.int64))
    read = lambda rows: [np.frombuffer(r, example.dtype).reshape(example.shape) for r in rows]
    parts = vectors.mapInArrow(lambda batches: add(part(_matrix(b.column(0), width)) for b in batches if b.num_rows), "total binary")
    totals = parts.repartition(SUMMING_TASKS).mapInArrow(lambda batches: add(t for b in batches for t in read(b.column(0).to_pylist())), "total binary")
    return sum(read(r.total for r in totals.collect()), np.zeros_like(example))


def covariance(vectors: DataFrame, count: int, width: int, seen: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance, divisor `count`, of `seen` of the vectors; they are centred before they are multiplied."""
    mean = _sums(vectors, width, lambda x: seen(x).sum(axis=0)) / count

    def product(x: np.ndarray) -> np.ndarray:
        centred = seen(x) - mean
        return centred.T @ centred

    return _sums(vectors, width, product).reshape(len(mean), len(mean)) / count


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", components: int = 4) -> DataFrame:
    """One row per vector and leading component, numbered from 1 by falling variance.

    Takes whole numbers (array of long).  The mean, covariance and components
    are those of the distinct vectors.  Columns: vec_id, component, n (distinct vectors), deviation (exact
    squared length of n times the vector minus the sum of all; NULL beyond 38 digits), whitened, explained (the
    component's share of the variance) and identity_error (largest deviation
    of the whitened vectors' measured covariance from the identity).

    Rows whose vector is NULL or holds a NULL are left out; repeated rows and
    rows without an id stay; shorter vectors count as filled up with zeros;
    other columns are ignored.  Components without variance have no rows, so
    an empty table or one with a single distinct vector gives an empty result.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<long>").alias("vector")).where(
        F.forall("vector", lambda v: v.isNotNull()))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    missing = width - F.size("vector")
    rows = rows.withColumn("vector", F.when(missing > 0, F.concat("vector", F.array_repeat(F.lit(0).cast("long"), missing))).otherwise(F.col("vector")))
    distinct = rows.select("vector").distinct().persist(StorageLevel.DISK_ONLY)
    try:
        count = distinct.count()
        if not count or not width:
            values = np.zeros(0)
        else:
            # Upper and lower halves are added up apart, so that the sums stay exact.
            halves = _sums(distinct, width, lambda x: np.stack([(x >> 31).sum(axis=0), (x & (1 << 31) - 1).sum(axis=0)]))
            sums = [(high << 31) + low for high, low in halves.T.tolist()]
            mean = np.array([s / count for s in sums])
            spread = covariance(distinct, count, width, lambda x: x.astype(float))
            values, vectors = leading_eigenpairs((spread + spread.T) / 2, components)
            scaled = vectors / np.sqrt(values)
            error = float(np.abs(covariance(distinct, count, width, lambda x: (x - mean) @ scaled) - np.eye(len(values))).max(initial=0))
    finally:
        distinct.unpersist()
    result = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not len(values):
        return spark.createDataFrame([], result)
    explained = (values / np.trace(spread)).tolist()

    def deviations(x: np.ndarray) -> list[Decimal | None]:
        largest = max(count * int(np.abs(x).max(initial=0)) + max(map(abs, sums)), 1)
        exact = np.int64 if largest**2 * width < 1 << 63 else object
        away = count * x.astype(exact) - np.array(sums, dtype=exact)
        return [Decimal(d) if d < LARGEST_DECIMAL else None for d in (away * away).sum(axis=1).tolist()]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            places = (x - mean) @ scaled
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.array(deviations(x), pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(explained), places.ravel())], names=["vec_id", "deviation", "places"])

    placed = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").mapInArrow(project, "vec_id long, deviation decimal(38,0), places array<double>")
    share = F.array(*map(F.lit, explained))
    return placed.select("vec_id", "deviation", F.posexplode("places").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, "at").alias("explained"), F.lit(error).alias("identity_error"))
