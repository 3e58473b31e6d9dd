"""Whitening of embedding vectors.

The moments of all distinct vectors are gathered in Spark, so only one square matrix of the
vectors' width reaches the driver.  There the scatter matrix is factored by a pivoted
Cholesky decomposition, and one-sided Jacobi rotations make the columns of the
triangular factor orthogonal.  The norms of the rotated columns then give the
eigenvalues, and the normalised columns are the components.  Working on the factor
keeps small eigenvalues as exact as large ones.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transcripta.llm.common import add_columns, materialize, matrix

#: Tasks that merge partial moments before a last one merges theirs.
MERGERS = 16
#: Vectors whose products are summed at once.
TOGETHER = 4096
#: A dimension depends on others if they leave less than this share of its variance; that much may be rounding.
DEPENDENT = 1e-12

_EPSILON = float(np.finfo(float).eps)


@dataclass
class Moments:
    """Number of some vectors, their sums, and their scatter around their own mean."""

    n: int
    sums: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Moments:
        n, sums = len(vectors), vectors.sum(axis=0)
        centred = (n * vectors - sums) / n
        return cls(n, sums, centred.T @ centred)

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        apart = other.sums / other.n - self.sums / self.n
        scatter = self.scatter + other.scatter + np.outer(apart, apart) * (self.n * other.n / n)
        return Moments(n, self.sums + other.sums, scatter)


@dataclass
class Whitening:
    """``n`` distinct vectors with ``sums``, and their components (rows) by falling ``variances``.

    ``explained`` is each component's share of the total variance, and ``identity_error``
    the largest absolute difference between the covariance of the whitened vectors
    and the identity matrix.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return (self.n * vectors - self.sums) / self.n @ (self.components / np.sqrt(self.variances)[:, None]).T


def gather(vectors: DataFrame, column: str, width: int, view: Callable[[np.ndarray], np.ndarray] = lambda x: x) -> Moments | None:
    """Moments of ``view`` of all vectors in ``column``; None without vectors."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, TOGETHER) for batch in batches for i in range(0, batch.num_rows, TOGETHER))
        yield from _merged(Moments.of(view(matrix(part.column(0), width))) for part in rows)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merged(pickle.loads(value.as_py()) for batch in batches for value in batch.column(0))

    found = vectors.select(column).mapInArrow(partial, "moments binary")
    for tasks in (MERGERS, 1):
        found = found.repartition(tasks).mapInArrow(merge, "moments binary")
    row = found.first()
    return pickle.loads(row.moments) if row else None


def _merged(parts: Iterator[Moments]) -> Iterator[pa.RecordBatch]:
    total = next(parts, None)
    if total is not None:
        for part in parts:
            total = total + part
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)], pa.binary())], names=["moments"])


def pivoted_cholesky(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows and the lower triangular factor: ``scatter[order][:, order] = factor @ factor.T``.

    The largest remaining variance comes first.  The factor has one column per
    dimension that the vectors span.
    """
    rest, size = scatter.astype(float), len(scatter)
    columns, order = [], []
    while rest.diagonal().max(initial=0) > 0:
        pivot = int(rest.diagonal().argmax())
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        columns.append(column)
        order.append(pivot)
        done = rest.diagonal() <= DEPENDENT * scatter.diagonal()
        done[pivot] = True
        rest[done] = rest[:, done] = 0
    order += sorted(set(range(size)) - set(order))
    return np.array(order, int), np.array(columns).reshape(-1, size).T[order]


def rotate(factor: np.ndarray) -> np.ndarray:
    """Turn pairs of columns until all are orthogonal; half of the columns meet the other half at once."""
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.r_[columns, np.zeros((1, len(factor)))]
    seats, half, turned = np.arange(len(columns)), len(columns) // 2, len(columns) > 0
    enough = _EPSILON * np.sqrt(len(factor))
    for _ in range(60):
        if not turned:
            break
        turned = False
        for _ in range(len(columns) - 1):
            a, b = seats[:half], seats[half:][::-1]
            x, y = columns[a], columns[b]
            xx, yy, xy = (np.einsum("ij,ij->i", *pair) for pair in ((x, x), (y, y), (x, y)))
            open_pairs = np.abs(xy) > enough * np.sqrt(xx * yy)
            if open_pairs.any():
                turned = True
                a, b, x, y = a[open_pairs], b[open_pairs], x[open_pairs], y[open_pairs]
                slope = (yy - xx)[open_pairs] / (2 * xy[open_pairs])
                tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
                cosine = (1 / np.hypot(1, tangent))[:, None]
                sine = cosine * tangent[:, None]
                columns[a], columns[b] = cosine * x - sine * y, sine * x + cosine * y
            seats = np.r_[seats[0], seats[-1], seats[1:-1]]
    return columns.T


def decompose(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues of ``scatter``, falling, and their unit eigenvectors as rows."""
    order, factor = pivoted_cholesky(scatter)
    rotated = rotate(factor)
    norms = np.sqrt((rotated ** 2).sum(axis=0))
    best = np.argsort(-norms, kind="stable")[:factor.shape[1]]
    components = np.zeros((len(best), len(scatter)))
    components[:, order] = (rotated[:, best] / norms[best]).T
    return norms[best] ** 2, components


def fit(rows: DataFrame, column: str = "vector", components: int | None = None) -> Whitening:
    """Learn the whitening from each distinct vector once, however often it occurs.

    Vectors are arrays of numbers.  NULL vectors do not count, and missing
    entries at the end of shorter ones count as 0.  At most ``components`` are kept; there
    are fewer where the vectors span fewer dimensions, and none for equal vectors
    or an empty table.
    """
    distinct = materialize(rows.select(F.col(column).alias("vector")).where("vector is not null").distinct(), "whitening")
    width = distinct.agg(F.max(F.size("vector"))).first()[0] or 0
    found = gather(distinct, "vector", width)
    if found is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    values, directions = decompose(found.scatter)
    model = Whitening(found.n, found.sums, directions[:components], values[:components] / found.n,
                      values[:components] / max(found.scatter.trace(), _EPSILON))
    if len(model.components):
        covariance = gather(distinct, "vector", width, model.whiten).scatter / found.n
        model.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return model


def whiten(rows: DataFrame, model: Whitening, column: str = "vector", result: str = "whitened") -> DataFrame:
    """Add the vectors' values along the components, each with variance 1 over the distinct vectors.

    Other columns are kept, but for one that is named ``result``.  A NULL vector gives NULL.
    """
    def run(vectors: pa.Array) -> list[pa.Array]:
        found = model.whiten(matrix(vectors, len(model.sums)))
        ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()), mask=vectors.is_null())]

    return add_columns(rows, [column], f"`{result}` array<double>", run)


def deviation(vector: str, model: Whitening) -> Column:
    """Squared distance of a vector of integers from the mean, times ``n`` squared; exact, and an error beyond 64 bits."""
    apart = F.zip_with(vector, F.lit(model.sums), lambda x, total: F.coalesce(x, F.lit(0)) * F.lit(model.n).cast("bigint") - total)
    return F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, x: total + x * x)
