"""Whitening of vectors: uncorrelated components of unit variance.

The distinct vectors give a mean and a centred scatter matrix, which tasks add
up. The matrix is as wide as the vectors, so the driver can take it apart:
a Cholesky factorisation that always takes the largest remaining entry next
gives a triangular factor, whose columns are then rotated in pairs until all
are orthogonal (one-sided Jacobi). Their squared lengths are the eigenvalues
of the scatter, and their directions its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stages import stored

_EXACT = 2.0**62


@dataclass(frozen=True)
class Whitening:
    """A fit: ``n`` distinct vectors, their ``sums``, and the leading components by falling ``variances``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums // self.n) - (self.sums % self.n) / self.n

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.components / np.sqrt(self.variances))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``l`` with ``l @ l.T == matrix`` and as many columns as the matrix has rank.

    Its rows stay in the matrix's order; in the order of the pivots it is triangular.
    """
    width = len(matrix)
    factor, left = np.zeros((width, width)), np.diag(matrix).astype(float)
    least = width * np.finfo(float).eps * left.max(initial=0)
    open_rows = np.ones(width, bool)
    for column in range(width):
        pivot = int(np.argmax(np.where(open_rows, left, -1)))
        if left[pivot] <= least or not open_rows[pivot]:
            return factor[:, :column]
        rest = matrix[:, pivot] - factor[:, :column] @ factor[pivot, :column]
        factor[:, column] = np.where(open_rows, rest / np.sqrt(left[pivot]), 0)
        factor[pivot, column] = np.sqrt(left[pivot])
        left -= factor[:, column] ** 2
        open_rows[pivot] = False
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until every two are orthogonal; ``factor @ factor.T`` stays the same."""
    rank = factor.shape[1]
    columns = np.concatenate([factor, np.zeros((len(factor), rank % 2))], axis=1)
    order, half = np.arange(columns.shape[1]), columns.shape[1] // 2
    turned = rank > 1
    while turned:
        turned = False
        for _ in range(len(order) - 1):  # every two columns meet once
            one, two = order[:half], order[half:][::-1]
            a, b = columns[:, one], columns[:, two]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            skew = np.abs(ab) > rank * np.finfo(float).eps * np.sqrt(aa * bb)
            if skew.any():
                turned = True
                ratio = (bb - aa) / (2 * np.where(skew, ab, 1))
                tangent = np.where(skew, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
                cosine = 1 / np.hypot(1, tangent)
                columns[:, one], columns[:, two] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
    return columns[:, :rank]


def principal_components(scatter: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` unit eigenvectors (columns) and eigenvalues of a scatter matrix, by falling eigenvalue."""
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    lengths = np.linalg.norm(columns, axis=0)
    order = np.argsort(-lengths, kind="stable")[:most]
    components = columns[:, order] / lengths[order]
    signs = np.sign(components[np.abs(components).argmax(0), np.arange(len(order))]) if len(order) else 1
    return components * signs, lengths[order] ** 2


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def _summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of the matrices that ``part`` makes of all vectors, added up in the tasks first and then row by row."""

    def add(batches):
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(_matrix(batch.column("vector"), width))
        if not np.isscalar(total):
            task = np.full(len(total), TaskContext.get().partitionId())
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(total)), "task": task, "sums": pa.array(list(total))})

    def merge(rows: pa.Table) -> pa.Table:
        in_order = rows.sort_by("task")  # so that rounding is the same in every run
        sums = np.stack(in_order.column("sums").to_numpy()).sum(0)
        return pa.table({"row": in_order.column("row")[:1], "sums": pa.array([sums])})

    parts = vectors.mapInArrow(add, f"row long, task long, sums array<{kind}>")
    rows = parts.groupBy("row").applyInArrow(merge, f"row long, sums array<{kind}>").collect()
    return np.array([r.sums for r in sorted(rows, key=lambda r: r.row)])


def _usable(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()) & (F.size("vector") > 0))


def fit_whitening(vectors: DataFrame, components: int = 16) -> tuple[Whitening | None, float]:
    """Learn up to ``components`` components, and measure how far whitened vectors are from uncorrelated.

    ``vectors`` holds ``vector`` (array of long). Every distinct vector counts
    once. Null vectors and vectors with null entries take no part, and neither
    do those of another length than most (the shorter one at a tie). The second
    value is the largest absolute entry of the whitened vectors' covariance
    minus the identity. Without two distinct vectors there is no fit (None).
    """
    distinct = stored(_usable(vectors).select("vector").distinct(), "distinct-vectors")
    size = distinct.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if size is None or size["count"] < 2:
        return None, 0.0
    n, width = size["count"], size["width"]
    alike = distinct.filter(F.size("vector") == width)
    sums = _summed(alike, width, lambda x: x.sum(0, keepdims=True), "long")[0]
    mean = Whitening(n, sums, np.empty((width, 0)), np.empty(0), 0.0)

    def scatter(rows: np.ndarray) -> np.ndarray:
        centred = mean.centred(rows)
        return centred.T @ centred

    total = _summed(alike, width, scatter, "double")
    directions, eigenvalues = principal_components(total, components)
    fit = Whitening(n, sums, directions, eigenvalues / n, float(np.trace(total)) / n)

    def whitened_scatter(rows: np.ndarray) -> np.ndarray:
        whitened = fit.apply(rows)
        return whitened.T @ whitened

    covariance = _summed(alike, width, whitened_scatter, "double") / n
    return fit, float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """Each vector's ``whitened`` components.

    ``vectors`` holds ``id`` (long) and ``vector`` (array of long); repeated rows
    are all returned, and vectors that can have no part in a fit, or have another
    length, are not. ``deviation`` is the exact sum over all entries x of
    (n * x - sum of x)^2, null beyond 64 bits.
    """
    width = len(fit.sums)

    def apply(batches):
        for batch in batches:
            rows = _matrix(batch.column("vector"), width)
            apart = fit.n * rows - fit.sums
            too_large = (apart.astype(float) ** 2).sum(1) >= _EXACT
            deviation = pa.array((apart * apart).sum(1), mask=too_large)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "deviation": deviation, "whitened": pa.array(list(fit.apply(rows)), pa.list_(pa.float64()))})

    alike = _usable(vectors).filter(F.size("vector") == width)
    return alike.select(F.col("id").cast("long"), "vector").mapInArrow(apply, "id long, deviation long, whitened array<double>")
