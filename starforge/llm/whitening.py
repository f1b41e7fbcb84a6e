"""Whitening of embeddings: their leading principal components, each scaled to variance one.

Vectors are scaled to whole numbers first, so that their sums are exact and equal
vectors count once. Spark adds up the covariance matrix, whose size depends on the
number of dimensions alone. Its leading eigenvalues are then isolated by spectrum
slicing: the signs in an LDLᵀ factorisation of the shifted matrix tell how many
eigenvalues lie above the shift. Rayleigh quotient iteration finds the one in each
interval, and the same counts certify its number.

Vectors that are null, or hold null or non-finite entries, are left out, and so are
those of another length than most. Without any usable vector the result is empty.
Components without variance have null values. Extra columns pass through.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from starforge.llm.arrays import lists, with_columns
from starforge.llm.expressions import temp
from starforge.session import work_dir

SCALE = 256
WHOLE = temp("whole")
EPSILON = float(np.finfo(float).eps)


# ---------------------------------------------------------------- eigenvalues of a symmetric matrix


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if not v.any():
            continue
        v /= np.linalg.norm(v)
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: that of positive pivots in the LDLᵀ factorisation of the shifted matrix."""
    tiny = EPSILON * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    squares, pivot, above = [0.0, *(beside ** 2).tolist()], 1.0, 0
    for d, square in zip(diagonal.tolist(), squares, strict=True):
        pivot = d - shift - square / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def iterate(matrix: np.ndarray, shift: float, found: np.ndarray, rounds: int = 30) -> tuple[float, np.ndarray]:
    """The eigenvalue near ``shift`` and its unit vector, orthogonal to the rows of ``found``.

    A few steps with the shift itself lead towards that eigenvalue; then the shift
    follows the Rayleigh quotient, which triples the number of right digits each time.
    """
    size = np.abs(matrix).sum(axis=1).max()
    v = np.random.default_rng(len(found)).standard_normal(len(matrix))
    value, best = shift, np.inf
    for i in range(rounds):
        # Off by some rounding errors, so that the system can be solved at an eigenvalue, too.
        step = np.linalg.solve(matrix - (value + size * EPSILON * (i % 3 + 1)) * np.eye(len(matrix)), v)
        for _ in range(2):
            step -= found.T @ (found @ step)
        v = step / np.linalg.norm(step)
        if i >= 2:
            value = float(v @ matrix @ v)
            error = float(np.linalg.norm(matrix @ v - value * v))
            if error >= best / 2 and best <= 100 * size * EPSILON:
                break
            best = min(best, error)
    return value, v


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as rows."""
    size = float(np.abs(matrix).sum(axis=1).max())
    values, vectors = [], np.zeros((0, len(matrix)))
    if size == 0:
        return np.zeros(count), np.eye(len(matrix))[:count]
    form, narrow = tridiagonal(matrix), 4 * len(matrix) * EPSILON * size
    for number in range(1, count + 1):
        low, high = -size * (1 + 1e-9), size * (1 + 1e-9)
        above_low, above_high = len(matrix), 0
        while True:
            # The eigenvalue of this number lies between the two; alone there, or among equal ones.
            if above_low - above_high == 1 or high - low <= narrow:
                value, vector = iterate(matrix, (low + high) / 2, vectors)
                if low - narrow <= value <= high + narrow or high - low <= narrow:
                    break
            middle = (low + high) / 2
            above = count_above(*form, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


# ---------------------------------------------------------------- fitting and use


@dataclass(frozen=True)
class Whitening:
    """What is learned from the distinct vectors; its size depends on their length alone."""

    n: int  # distinct vectors
    sums: tuple[int, ...]  # of each dimension, over them
    values: np.ndarray  # variance of each component, falling
    vectors: np.ndarray  # the components, as rows
    trace: float  # variance of all dimensions together
    identity_error: float | None  # how far the covariance of the result is from the identity, at most

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    @property
    def varied(self) -> np.ndarray:
        """Which components have a variance that is more than rounding errors."""
        return self.values > 10 * len(self.sums) * EPSILON * self.trace

    @property
    def factors(self) -> np.ndarray:
        """A column for each component, which gives a centred vector's whitened value."""
        scale = np.sqrt(np.where(self.varied, self.values, 1))
        return (self.vectors / scale[:, None]).T


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows with only finite entries, and their vectors as whole numbers in a column of its own."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return rows.filter(F.col(vector).isNotNull() & finite).withColumn(
        WHOLE, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)))


def matrix_of(column: pa.Array) -> np.ndarray:
    """A list column, whose lists have one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed_products(vectors: DataFrame, mean: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Sum over all rows of the products of each two entries of ``(vector - mean) @ factors``."""
    size = factors.shape[1]
    one, other = np.triu_indices(size)

    def products(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in stream:
            centred = (matrix_of(batch.column(0)) - mean) @ factors
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other), pa.array(total[one, other])],
                                         ["one", "other", "total"])

    rows = (vectors.mapInArrow(products, "one long, other long, total double")
            .groupBy("one", "other").agg(F.sum("total").alias("total")).toArrow())
    out = np.zeros((size, size))
    out[rows["one"].to_numpy(), rows["other"].to_numpy()] = rows["total"].to_numpy()
    return out + np.triu(out, 1).T


def fit_whitening(rows: DataFrame, vector: str = "embedding", components: int = 4) -> Whitening | None:
    """Learns the leading components from each distinct vector once; None if no vector is usable."""
    spark = rows.sparkSession
    folder = os.path.join(work_dir(spark, "whitening"), uuid.uuid4().hex)
    usable_vectors(rows, vector).select(WHOLE).distinct().write.parquet(folder)
    vectors = spark.read.parquet(folder)
    sums = (vectors.select(F.size(WHOLE).alias("size"), F.posexplode(WHOLE).alias("place", "entry"))
            .groupBy("size", "place").agg(F.sum(F.col("entry").cast("decimal(38,0)")).alias("total"), F.count("*").alias("n"))
            .collect())  # one row for each length and dimension
    if not sums:
        return None
    n, size = max((r["n"], r["size"]) for r in sums)
    totals = tuple(int(r["total"]) for r in sorted(sums, key=lambda r: r["place"]) if r["size"] == size)
    vectors = vectors.filter(F.size(WHOLE) == size)
    mean = np.array([t / n for t in totals])
    covariance = summed_products(vectors, mean, np.eye(size)) / n
    values, axes = leading_components(covariance, min(components, size))
    model = Whitening(n, totals, values, axes, float(np.trace(covariance)), None)
    if not model.varied.any():
        return model
    result = summed_products(vectors, mean, model.factors[:, model.varied]) / n
    error = float(np.abs(result - np.eye(len(result))).max())
    return Whitening(n, totals, values, axes, model.trace, error)


def deviations(whole: np.ndarray, n: int, sums: tuple[int, ...]) -> pa.Array:
    """Sum over dimensions of ``(n * x - sum) ** 2`` for each row, exactly; null beyond 64 bits."""
    bound = n * max(abs(int(whole.max(initial=0))), abs(int(whole.min(initial=0)))) + max(map(abs, sums))
    if bound ** 2 * len(sums) < 2 ** 63:
        return pa.array(((whole * n - np.array(sums)) ** 2).sum(axis=1))
    exact = ((whole.astype(object) * n - np.array(sums, object)) ** 2).sum(axis=1)
    return pa.array([d if d < 2 ** 63 else None for d in exact.tolist()], pa.int64())


def whiten(rows: DataFrame, model: Whitening | None, vector: str = "embedding") -> DataFrame:
    """Replaces each usable vector by ``whitened``, its value in each component, and ``deviation``.

    ``deviation`` is the squared distance from the mean, times the squared number of
    distinct vectors, as an exact whole number; null if that needs more than 64 bits.
    """
    rows = usable_vectors(rows.drop("whitened", "deviation"), vector).drop(vector)
    schema = StructType([f for f in rows.schema if f.name != WHOLE]).add("whitened", ArrayType(DoubleType())).add("deviation", "long")
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    size, mean, factors, varied = len(model.sums), model.mean, model.factors, model.varied
    n, sums = model.n, model.sums

    def apply(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            whole = matrix_of(batch.column(WHOLE)) if batch.num_rows else np.zeros((0, size), np.int64)
            values = (whole - mean) @ factors
            flat = pa.array(values.ravel(), mask=np.tile(~varied, len(values)))
            yield with_columns(batch, WHOLE, whitened=lists(flat, np.arange(len(values) + 1) * len(varied), pa.float64()),
                               deviation=deviations(whole, n, sums))

    return rows.filter(F.size(WHOLE) == size).mapInArrow(apply, schema)
