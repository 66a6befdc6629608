"""Whitening of embeddings along their principal components."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from paperlake.llm.vectors import as_matrix

NOTHING = 1e-14  # a variance below this part of the largest is rounding error


@dataclass(frozen=True)
class Whitening:
    """Centre and principal components of ``n`` vectors.

    ``sums`` are per dimension, exact for vectors of whole numbers. Column k of
    ``components`` is the unit direction of the k-th largest variance,
    ``variances[k]``; ``total_variance`` covers all directions.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Rows of ``x`` centred, turned to the components and scaled to unit variance."""
        return centred(x, self.n, self.sums) @ (self.components / np.sqrt(self.variances))


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n``. Whole numbers lose nothing to a large common offset: it is taken off before they are rounded."""
    if x.dtype.kind != "i":
        return x - sums / n
    whole = sums // n
    return (x - whole) - (sums - whole * n) / n


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of what ``part`` makes of each batch of vectors; None without vectors.

    Each task adds up its batches; one small row a task is then added in a single task.
    """

    def add_batches(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                new = part(as_matrix(batch.column(0)))
                total = new if total is None else total + new
        if total is not None:
            yield _row(total)

    def add_rows(batches):
        total = None
        for batch in batches:
            for row in batch.column(0):
                new = np.frombuffer(row.as_py(), kind)
                total = new if total is None else total + new
        if total is not None:
            yield _row(total)

    def _row(total):
        return pa.RecordBatch.from_arrays([pa.array([total.astype(kind).tobytes()], pa.binary())], ["total"])

    whole = vectors.schema[0].dataType.elementType.typeName() in ("long", "integer", "short", "byte")
    kind = np.dtype("int64" if whole and part is _sums else "float64")
    rows = vectors.mapInArrow(add_batches, "total binary").repartition(1).mapInArrow(add_rows, "total binary").collect()
    return np.frombuffer(bytes(rows[0].total), kind) if rows else None


def _sums(x: np.ndarray) -> np.ndarray:
    return np.append(x.sum(axis=0), len(x))


def _bidiagonalise(product: Callable[[np.ndarray], np.ndarray], dims: int, steps: int, block: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Block Golub-Kahan-Lanczos: orthonormal V and upper (block) bidiagonal B with X V = U B.

    ``product(W)`` returns Xᵀ(XW), the two alternating products over all rows.
    The long vectors of U are never stored: they are XP for a short P, so their
    inner products with XW are PᵀXᵀXW, and one pass over the rows serves both
    products and the full reorthogonalisation of U. Where the search is
    exhausted (equal variances, or fewer directions than dimensions) it goes on
    from new directions orthogonal to all before.
    """
    random = np.random.RandomState(seed)
    right, short, seen = np.zeros((dims, 0)), np.zeros((dims, 0)), np.zeros((dims, 0))  # V, P and XᵀU
    band, found, largest = np.zeros((dims, dims)), 0, 0.0
    ahead = np.zeros((dims, 0))
    for _ in range(steps):
        new = np.zeros((dims, 0))
        for v in [*ahead.T, *random.standard_normal((block, dims))][: 2 * block]:
            size = np.linalg.norm(v)
            for _ in range(2):
                v = v - right @ (right.T @ v)
                v = v - new @ (new.T @ v)
            if np.linalg.norm(v) > 1e-12 * size and new.shape[1] < min(block, dims - right.shape[1]):
                new = np.column_stack([new, v / np.linalg.norm(v)])
        columns = slice(right.shape[1], right.shape[1] + new.shape[1])
        band[:found, columns] = seen.T @ new  # zero but for the last block
        right = np.column_stack([right, new])
        y = product(new)
        for _ in range(2):
            part = short.T @ y
            new, y = new - short @ part, y - seen @ part
        squares, turn = np.linalg.eigh((new.T @ y + y.T @ new) / 2)
        largest = max(largest, squares[-1])
        held = squares > max(NOTHING * dims * largest, 0)
        sizes, turn = np.sqrt(squares[held]), turn[:, held]
        band[found : found + len(sizes), columns] = sizes[:, None] * turn.T
        found += len(sizes)
        short, ahead = np.column_stack([short, new @ turn / sizes]), y @ turn / sizes
        seen = np.column_stack([seen, ahead])
        if right.shape[1] == dims:
            break
    return right, band[:, : right.shape[1]]


def fit_whitening(vectors: DataFrame, components: int = 16, block: int = 8, steps: int | None = None, seed: int = 5) -> Whitening | None:
    """Principal components of ``vectors``, a table of one array column without nulls, all of one length.

    The centred rows X are reduced to a small bidiagonal matrix, whose singular
    values and vectors give the components and their deviations. Each step
    reads the rows once for ``block`` directions and brings as many short
    vectors to the Spark driver, so write the table before if it is costly to
    compute. By default the steps go on until there are as many directions as
    dimensions, which finds every component, also of equal variance; fewer
    ``steps`` approximate the foremost.

    Repeated rows count as often as they stand. Directions without variance are
    no components, so equal vectors give none. None without vectors.
    """
    counted = _total(vectors, _sums)
    if counted is None:
        return None
    n, sums = int(counted[-1]), counted[:-1]
    dims = len(sums)
    squares = _total(vectors, lambda x: (centred(x, n, sums) ** 2).sum(axis=0))

    def product(w: np.ndarray) -> np.ndarray:
        def both(x: np.ndarray) -> np.ndarray:
            rows = centred(x, n, sums)
            return rows.T @ (rows @ w)

        return _total(vectors, both).reshape(dims, -1)

    right, band = _bidiagonalise(product, dims, steps or dims, block, seed)
    _, deviations, turned = np.linalg.svd(band)
    found = int((deviations[:components] ** 2 > NOTHING * dims * max(deviations[0] ** 2, 1e-300)).sum())
    return Whitening(n, sums, right @ turned[:found].T, deviations[:found] ** 2 / n, float(squares.sum()) / n)


def whiten(df: DataFrame, vector_col: str, model: Whitening) -> DataFrame:
    """Add ``whitened``, the vector's coordinates along each component of ``model`` at unit variance.

    Vectors must be usable and as long as those of the fit. An input column named ``whitened`` is replaced.
    """
    df = df.drop("whitened")
    at = df.columns.index(vector_col)

    def add(batches):
        for batch in batches:
            if batch.num_rows:
                turned = model.apply(as_matrix(batch.column(at)))
                ends = np.arange(0, turned.size + 1, max(1, turned.shape[1]), dtype=np.int32)[: len(turned) + 1]
                ends = ends if turned.shape[1] else np.zeros(len(turned) + 1, np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(turned.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "whitened"])

    return df.mapInArrow(add, StructType([*df.schema.fields, StructField("whitened", ArrayType(DoubleType()))]))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity; 0 without components."""
    k = len(model.variances)
    if not k:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        turned = model.apply(x)
        return np.append(turned.T @ turned, turned.sum(axis=0))

    sums = _total(vectors, moments) / model.n
    mean = sums[k * k :]
    return float(np.abs(sums[: k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max())
