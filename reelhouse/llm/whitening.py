"""Whitening of vectors: their leading principal components at unit variance.

The covariance is made by all tasks in exact arithmetic: entries are rounded
down to multiples of 1/``scale`` and products are taken of small integers, so
the result does not depend on how the rows are dealt out. Only the finished
matrix, one row and column per dimension, reaches the driver.

There its spectrum is sliced. By Sylvester's law of inertia, an LDLᵀ
factorization of the covariance less a shift tells how many eigenvalues
exceed the shift. Such counts fence in the k-th largest eigenvalue, Rayleigh
quotient iteration then finds it with its vector, and as it lies inside the
fence it is certain to be number k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Partial sums are added up in so many tasks, and their results in one.
ADDERS = 32
# Bunch and Parlett's bound for taking a single pivot.
SINGLE_PIVOT = (1 + 17 ** 0.5) / 8
# Eigenvalues closer than this share of the largest one count as equal.
RESOLUTION = 1e-13


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the
    positive pivots of an LDLᵀ factorization with pivots of one or two rows."""
    a, above = matrix - shift * np.eye(len(matrix)), 0
    while len(a):
        size = np.abs(a)
        diagonal = size.diagonal()
        p = int(diagonal.argmax())
        r, s = divmod(int((size - np.diag(diagonal)).argmax()), len(a))
        if max(diagonal[p], size[r, s]) == 0:
            break
        if r == s or diagonal[p] >= SINGLE_PIVOT * size[r, s]:
            pivot = [p]
            above += a[p, p] > 0
        else:
            # Such a pair has one positive and one negative eigenvalue.
            pivot = [r, s]
            above += 1
        rest = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
        a = (a + a.T) / 2
    return int(above)


def _refined(matrix: np.ndarray, low: float, high: float, found: np.ndarray,
             start: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the middle of a fence, at right
    angles to the vectors ``found`` before."""
    value, vector, best = (low + high) / 2, start, (np.inf, low, start)
    for _ in range(40):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            value += RESOLUTION * max(abs(high), abs(value))
            continue
        vector = vector / np.abs(vector).max()
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if error >= best[0]:
            break
        best = error, value, vector
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a positive semidefinite matrix, in
    falling order, and their unit vectors as rows. Those that are zero but for
    rounding are left out."""
    top = float(np.abs(matrix).sum(axis=1).max(initial=0))
    values, vectors, random = [], np.empty((0, len(matrix))), np.random.default_rng(5)
    counts = {0.0: len(matrix), top * 1.001: 0}  # eigenvalues above each shift looked at
    least = top * RESOLUTION * max(1, len(matrix))
    while len(values) < min(count, len(matrix)) and top > 0:
        k = len(values) + 1
        while True:
            low = max(x for x, n in counts.items() if n >= k)
            high = min(x for x, n in counts.items() if n < k)
            alone = counts[low] == k and counts[high] == k - 1
            if high <= least or high - low <= top * RESOLUTION:
                break
            if alone:
                value, vector = _refined(matrix, low, high, vectors, random.standard_normal(len(matrix)))
                if low <= value <= high:
                    break
            middle = (low + high) / 2
            counts[middle] = eigenvalues_above(matrix, middle)
        if high <= least:
            break
        if high - low <= top * RESOLUTION:  # equal to a neighbour: any vectors at right angles will do
            value, vector = _refined(matrix, low, high, vectors, random.standard_normal(len(matrix)))
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the exact ``sums`` of their scaled entries, and the
    leading ``values`` and ``vectors`` of their covariance."""

    scale: int
    n: int
    sums: np.ndarray
    covariance: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.values / np.trace(self.covariance)

    @property
    def identity_error(self) -> float:
        """The largest entry of the whitened vectors' covariance less the identity."""
        to_white = self.vectors / np.sqrt(self.values)[:, None]
        return float(np.abs(to_white @ self.covariance @ to_white.T - np.eye(len(self.values))).max(initial=0))


def finite_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of the rows whose vector is neither null nor empty
    and holds neither null nor non-finite entries."""
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return (rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite))


def _matrix(column: pa.Array, scale: int) -> np.ndarray:
    """A batch's vectors as rows of whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat * scale).reshape(len(column), -1)


def _total(parts: DataFrame) -> np.ndarray:
    """The sum of equally long arrays, one in each row of ``values``, added in
    a few tasks and then in one, so that neither the driver nor a task holds
    more than one of them for each batch."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for row in batch.column(0):
                values = row.values.to_numpy()
                total = values.copy() if total is None else total + values
        if total is not None:
            yield pa.RecordBatch.from_pydict({"values": pa.array([total], pa.list_(pa.float64()))})

    few = parts.repartition(ADDERS).mapInArrow(add, "values array<double>")
    return np.array(few.repartition(1).mapInArrow(add, "values array<double>").first()["values"])


def fit(vectors: DataFrame, length: int, components: int = 8, scale: int = 1024) -> Whitening:
    """Learn the whitening of all ``vectors`` (see ``finite_vectors``) of ``length`` entries.

    Sums of whole numbers are exact in double precision up to 2**53. Entries
    are centred on the whole number next to their mean before any product.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length + 1)
        for batch in batches:
            total += np.append(_matrix(batch.column(0), scale).sum(axis=0), batch.num_rows) if batch.num_rows else 0
        yield pa.RecordBatch.from_pydict({"values": pa.array([total], pa.list_(pa.float64()))})

    only = vectors.select("vector")
    *totals, n = _total(only.mapInArrow(sums, "values array<double>"))
    totals = np.array(totals)
    centre = np.round(totals / n)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            if batch.num_rows:
                near = _matrix(batch.column(0), scale) - centre
                total += near.T @ near
        yield pa.RecordBatch.from_pydict({"values": pa.array([total.ravel()], pa.list_(pa.float64()))})

    rest = totals / n - centre
    second = _total(only.mapInArrow(products, "values array<double>")).reshape(length, length)
    covariance = second / n - np.outer(rest, rest)
    values, axes = leading_eigenpairs(covariance, components)
    return Whitening(scale, int(n), totals, covariance, values, axes)


def apply(vectors: DataFrame, model: Whitening) -> DataFrame:
    """One row per vector and component: ``id``, ``component`` (from 1), ``n``,
    ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``deviation`` is the squared distance from the mean, times the square of
    ``n``: a whole number, null where a long cannot hold it.
    """
    k = len(model.values)
    sums = [int(x) for x in model.sums]
    centre = [x // model.n for x in sums]
    rest = np.array([x - c * model.n for x, c in zip(sums, centre)], np.float64)
    white = (model.vectors / np.sqrt(model.values)[:, None]).T
    explained, error = model.explained, model.identity_error

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = _matrix(batch.column(1), model.scale) - np.array(centre, np.float64)
            apart = near * model.n - rest
            fits = (apart ** 2).sum(axis=1) < 2.0 ** 62
            whole = np.where(fits[:, None], apart, 0).astype(np.int64)
            deviation = (whole * whole).sum(axis=1)
            rows = np.repeat(np.arange(batch.num_rows), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                 pa.array(np.full(len(rows), model.n)), pa.array(deviation[rows], mask=~fits[rows]),
                 pa.array(((near - rest / model.n) @ white).ravel()), pa.array(np.tile(explained, batch.num_rows)),
                 pa.array(np.full(len(rows), error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector").mapInArrow(
        transform, f"id {kind}, component int, n long, deviation long, whitened double, explained double, "
                   "identity_error double")


def whitened(rows: DataFrame, components: int = 8, scale: int = 1024,
             id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Fit the whitening of all vectors and apply it to each; see ``apply``.

    Vectors that are null, empty, or hold null or non-finite entries take no
    part. Where lengths differ, only vectors of the most frequent length do
    (the greatest of several). Components without variance are left out, so
    an empty table, a single vector or equal vectors give no rows. Repeated
    rows count as often as they occur; other columns are ignored.
    """
    vectors = finite_vectors(rows, id_col, vector_col)
    lengths = vectors.groupBy(F.size("vector").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = most["length"] if most else 1
    vectors = vectors.where(F.size("vector") == length)
    if most:
        model = fit(vectors, length, components, scale)
    else:
        model = Whitening(scale, 1, np.zeros(1), np.ones((1, 1)), np.empty(0), np.empty((0, 1)))
    return apply(vectors, model).withColumnRenamed("id", id_col)
