"""Whitening of embedding vectors by shifted Cholesky QR.

The rows of all distinct vectors, centred, form a tall matrix A.  A pass over them adds up the small matrix of
products A'A, whose Cholesky factor R makes the rows of A R^-1 nearly orthogonal.  One such pass loses half of the
digits, so it is repeated on the rows it made orthogonal, and the factors are multiplied up.  The first factor is
taken of A'A with a small shift, so that it exists even if A'A has lost its smallest directions to rounding.  The
singular vectors of the final R are the principal components of the data, at full precision, though no task ever
held more than a batch of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import scratch_path

PASSES = 3
#: The first pass is always shifted; a later one only if the vectors do not vary in all directions.
FIRST_SHIFTS, LATER_SHIFTS = (1.0, 1e3, 1e6), (0.0, 1e-6, 1e-3, 1.0)
#: Directions with less than this share of the largest variance are rounding errors.
NO_VARIANCE = 1e-24


def solve_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """rows times the inverse of an upper triangular factor, column after column."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _rows(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].flatten().to_numpy().reshape(len(batch), -1)


def _sums(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all batches of rows of what ``of`` makes of one, a small array; ends with the number of rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total = total + np.append(of(_rows(batch, "vector")).ravel(), float(len(batch)))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(len(total))), "value": pa.array(total)})

    cells = vectors.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(cells.collect())])


def _factor(products: np.ndarray, rows: float, shifts: tuple[float, ...]) -> np.ndarray:
    """The upper Cholesky factor of a matrix of products, with the first of the shifts that gives it one.

    Shifts are in units of the largest rounding error that the products can have.
    """
    size = len(products)
    error = 11 * (rows * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.trace(products)
    for shift in shifts:
        try:
            return np.linalg.cholesky(products + shift * error * np.eye(size)).T
        except np.linalg.LinAlgError:
            continue
    raise ValueError("the products of the vectors are not finite")


@dataclass
class Whitening:
    """What was learned of ``n`` distinct vectors: their ``sums``, and per component its direction and variance.

    ``explained`` is each component's share of all variance.  ``identity_error`` is the largest difference between
    the covariance of the whitened vectors, as measured, and the identity.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened rows, one column per component."""
        return (vectors - self.sums / self.n) @ (self.components / np.sqrt(self.variances)).reshape(len(self.sums), -1)

    def apply(self, docs: DataFrame, vector: str = "vector") -> DataFrame:
        """Add ``whitened``, an array with a number per component; vectors that cannot be used give null."""
        def whiten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                valid = batch.is_valid()
                rows = self.rows(batch.flatten().to_numpy().reshape(-1, len(self.sums)))
                ends = np.concatenate([[0], np.cumsum(valid.to_numpy(zero_copy_only=False)) * rows.shape[1]])
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.ravel()), mask=pc.invert(valid))

        found = F.arrow_udf(whiten, T.ArrayType(T.DoubleType()))
        return docs.withColumn("whitened", found(_usable(F.col(vector), len(self.sums))))


def _usable(vector: Column, size: int | None = None) -> Column:
    """The vector as doubles; null if it is null, empty, of another size, or has entries that are no finite numbers."""
    vector = vector.cast("array<double>")
    fits = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.when(fits & (F.size(vector) > 0 if size is None else F.size(vector) == size), vector)


def fit_whitening(docs: DataFrame, vector: str = "vector", components: int = 16) -> Whitening | None:
    """Learn the first principal components of the distinct vectors in a column of arrays.

    Copies count once.  Vectors that are null, empty, or hold a null or an entry that is no finite number do not
    count; nor do those that are not as long as most are.  Fewer components come out if the vectors vary in fewer
    directions, and none at all give None.  Components are numbered by falling variance.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "vectors")
    docs.select(_usable(F.col(vector)).alias("vector")).where("vector is not null").distinct().write.parquet(folder)
    vectors = spark.read.parquet(folder)
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return None
    size = sizes["size"]
    vectors = vectors.where(F.size("vector") == size)
    *sums, n = _sums(vectors, lambda rows: rows.sum(axis=0))
    mean = np.array(sums) / n
    factors: list[np.ndarray] = []

    def products(rows: np.ndarray) -> np.ndarray:
        rows = rows - mean
        for factor in factors:
            rows = solve_rows(rows, factor)
        return rows.T @ rows

    whole = np.eye(size)
    for turn in range(PASSES):
        gram = _sums(vectors, products)[:-1].reshape(size, size)
        if not turn and not np.trace(gram):
            return Whitening(int(n), np.array(sums), np.zeros((size, 0)), np.zeros(0), np.zeros(0))
        factors.append(_factor(gram, n, LATER_SHIFTS if turn else FIRST_SHIFTS))
        whole = factors[-1] @ whole
    _, spread, directions = np.linalg.svd(whole)
    variances = spread**2 / n
    some = (variances > NO_VARIANCE * variances[0]) & (np.arange(size) < components)
    found = Whitening(int(n), np.array(sums), directions[some].T, variances[some], (variances / variances.sum())[some])

    def again(rows: np.ndarray) -> np.ndarray:
        white = found.rows(rows)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    *moments, last = np.split(_sums(vectors, again)[:-1], some.sum() + 1)
    found.identity_error = float(np.abs(np.array(moments) / n - np.outer(last, last) / n**2 - np.eye(some.sum())).max())
    return found
