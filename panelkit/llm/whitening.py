"""Whitened principal components of embeddings, from exact integer statistics.

Entries become whole numbers on a fixed grid. For the sums of their products,
every dimension is shifted to start at zero and cut into bit planes; the bits
of 64 rows fill a word, and the products of two dimensions are the weighted
counts of the bits that their planes share. Sums are exact, so covariances are
centred before anything is rounded, and no order of rows or partitions changes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.scratch import Scratch

#: Entries of this size or more count as not finite: their squares wouldn't fit the exact sums.
LARGEST = 2.0 ** 42


def on_grid(vector: Column, steps: int) -> Column:
    """Each entry as a whole number of steps of 1 / ``steps``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def vectors_of(rows: pa.Array) -> np.ndarray:
    """Lists of one length as a matrix of whole numbers."""
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def product_sums(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of every dimension and of the products of every two, by bit planes."""
    n, dims = x.shape
    low = x.min(0)
    shifted = (x - low).astype(np.uint64)
    n_bits = int(shifted.max()).bit_length()
    words = -(-n // 64)
    planes = np.zeros((n_bits, dims, 8 * words), np.uint8)
    for bit in range(n_bits):
        packed = np.packbits((shifted >> np.uint64(bit)).astype(np.uint8) & 1, axis=0)
        planes[bit, :, :len(packed)] = packed.T
    planes = planes.view(np.uint64)
    # Whole numbers of any size where 64 bits might not hold the weighted counts.
    kind = np.int64 if 2 * n_bits + n.bit_length() < 63 else object
    weights = np.array([1 << bit for bit in range(n_bits)], kind)
    products = np.zeros((dims, dims), object)
    for i in range(dims):
        for bit in range(n_bits):
            shared = np.bitwise_count(planes[:, i:] & planes[bit, i]).sum(-1, dtype=np.int64)
            products[i, i:] += int(weights[bit]) * (weights @ shared.astype(kind)).astype(object)
    ones = np.bitwise_count(planes).sum(-1, dtype=np.int64).astype(kind)
    sums, low = (weights @ ones).astype(object) if n_bits else np.zeros(dims, object), low.astype(object)
    cross = np.outer(low, sums)
    return sums + n * low, products + np.triu(cross + cross.T + n * np.outer(low, low))


def scatter(fit: DataFrame) -> DataFrame:
    """Exact sums over the vectors ``x``: dims, i, j, total.

    ``j`` is never below ``i``. The row with i = -1 and j = -1 counts the
    vectors, those with i = -1 sum up a dimension. One set for every length
    of vector, each task adding one row per pair of dimensions.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            x = batch.column(0)
            sizes = x.value_lengths().to_numpy()
            for dims in np.unique(sizes):
                rows = vectors_of(x.filter(pa.array(sizes == dims)))
                sums, products = product_sums(rows)
                total = found.setdefault(int(dims), [0, 0, 0])
                found[int(dims)] = [a + b for a, b in zip(total, (len(rows), sums, products))]
        for dims, (n, sums, products) in found.items():
            i, j = np.triu_indices(dims)
            first = np.concatenate([[-1], np.full(dims, -1), i])
            second = np.concatenate([[-1], np.arange(dims), j])
            totals = pa.array([n, *sums, *products[i, j]], pa.decimal128(38, 0))
            yield pa.record_batch([pa.array(np.full(len(first), dims, np.int32)), pa.array(first.astype(np.int32)),
                                   pa.array(second.astype(np.int32)), totals], names=["dims", "i", "j", "total"])

    parts = fit.mapInArrow(run, "dims int, i int, j int, total decimal(38,0)")
    return parts.groupBy("dims", "i", "j").agg(F.sum("total").alias("total"))


@dataclass
class Whitening:
    """A fitted transformation: vectors, their exact sums, eigenvalues, directions and the trace."""

    n: int
    sums: list[int]
    values: np.ndarray
    directions: np.ndarray
    trace: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Centred rows on each direction, over the root of its eigenvalue; NaN where that is zero."""
        mean = np.array([s / self.n for s in self.sums])
        scale = np.where(self.values > self.trace * len(mean) * np.finfo(float).eps, self.values, np.nan)
        return (x - mean) @ self.directions / np.sqrt(scale)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sum of (n * x - sums) ** 2 of every row."""
        largest = len(self.sums) * int(np.abs(x).max(initial=0)) * max(1, *map(abs, self.sums))
        x = x.astype(np.int64 if largest < 2 ** 62 else object)
        squares, across = (x * x).sum(1), x @ np.array(self.sums, x.dtype)
        n, own = self.n, sum(s * s for s in self.sums)
        return [n * n * int(q) - 2 * n * int(p) + own for q, p in zip(squares, across)]


def fit_whitening(totals: DataFrame, dims: int, components: int) -> Whitening:
    """Eigenvectors of the exact covariance; ``totals`` are those of one length of vector."""
    sums, products = [0] * dims, [[0] * dims for _ in range(dims)]
    for r in totals.where(F.col("dims") == dims).collect():
        if r.j < 0:
            n = int(r.total)
        elif r.i < 0:
            sums[r.j] = int(r.total)
        else:
            products[r.i][r.j] = products[r.j][r.i] = int(r.total)
    covariance = np.array([[(n * products[i][j] - sums[i] * sums[j]) / (n * n) for j in range(dims)]
                           for i in range(dims)])
    values, directions = np.linalg.eigh(covariance)
    return Whitening(n, sums, values[::-1][:components], directions[:, ::-1][:, :components], float(np.trace(covariance)))


def identity_error(fit: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            white = model.apply(vectors_of(batch.column(0)))
            total = total + white.T @ white
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pa.record_batch([i.ravel(), j.ravel(), total.ravel()], names=["i", "j", "total"])

    found = fit.where(F.size("x") == len(model.sums)).mapInArrow(run, "i long, j long, total double") \
        .groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    errors = [abs(r.total / model.n - (r.i == r.j)) for r in found if not np.isnan(r.total)]
    return max(errors, default=None)


def whiten(rows: DataFrame, scratch: Scratch, components: int = 4, steps: int = 256,
           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project vectors on their main components and scale each to variance 1.

    The fit takes every distinct vector once, after its entries were rounded
    down to multiples of 1 / ``steps``. Returns the id column, ``n`` (vectors
    in the fit), ``deviation`` (sum over dimensions of (n * x - sum) ** 2,
    exact; NULL beyond 38 digits), ``whitened`` and ``explained`` (share of the
    variance; one entry for each component, largest first, as many as there are
    dimensions at most) and ``identity_error``.

    Rows are left out whose vector is NULL, empty, or holds an entry that is
    NULL, not finite or beyond ``LARGEST``, and so are vectors of another length
    than most (the longer on a tie). Repeated rows are each returned. A
    component without variance has NULL entries. An empty table gives an empty one.
    """
    usable = F.forall(vector_col, lambda c: F.abs(c) < LARGEST) & (F.size(vector_col) > 0)
    vectors = rows.where(usable).select(id_col, on_grid(F.col(vector_col), steps).alias("x"))
    fit = scratch.store(vectors.select("x").distinct())
    totals = scratch.store(scatter(fit))
    kind = rows.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n long, deviation decimal(38,0), whitened array<double>, " \
             "explained array<double>, identity_error double"
    most = totals.where("j = -1").orderBy(F.desc("total"), F.desc("dims")).first()
    if most is None:
        return rows.sparkSession.createDataFrame([], schema)
    model = fit_whitening(totals, most.dims, components)
    explained = [float(e / model.trace) if model.trace else None for e in model.values]
    error = identity_error(fit, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, size = vectors_of(batch.column(1)), batch.num_rows
            white = model.apply(x)
            deviations = [d if d < 10 ** 38 else None for d in model.deviations(x)]
            width = white.shape[1]
            lists = lambda flat: pa.ListArray.from_arrays(pa.array(np.arange(size + 1, dtype=np.int32) * width), flat)
            yield pa.record_batch([
                batch.column(0), pa.array(np.full(size, model.n)), pa.array(deviations, pa.decimal128(38, 0)),
                lists(pa.array(white.ravel(), mask=np.isnan(white.ravel()))), lists(pa.array(explained * size, pa.float64())),
                pa.array([error] * size, pa.float64())],
                names=[id_col, "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.where(F.size("x") == most.dims).mapInArrow(run, schema)
