"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance of two dimensions comes from variances alone:
``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``.  Vectors are whole numbers,
centred on the whole number nearest each mean, so every task adds up exact
squares for each dimension and for the sum of each pair of dimensions; what is
left of the mean is taken off exactly at the end.  No rounding enters before the
covariance matrix is complete, in whatever order rows are added, and only one
number per pair of dimensions reaches Spark's driver, where the matrix is
decomposed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.joins import saved
from edgewise.llm.vectors import matrices, whole_vectors
from edgewise.session import new_work_dir

SCALE = 1024
SHIFT = 100_000

_SUMS = "a int, b int, total decimal(38,0)"


@dataclass
class Whitening:
    """Means and principal axes of ``n`` vectors of ``len(sums)`` dimensions."""

    n: int
    sums: list[int]
    values: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    @property
    def centre(self) -> list[int]:
        """The whole number nearest each mean."""
        return [(2 * s + self.n) // (2 * self.n) for s in self.sums]


def _exact(x: np.ndarray, rows: int) -> np.ndarray:
    """``x``, as Python integers if squares of pair sums over ``rows`` rows could overflow."""
    largest = max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))
    return x if 4 * largest * largest * max(rows, 1) < 1 << 62 else x.astype(object)


def _totals(vectors: DataFrame, dims: int, sums_of) -> dict[tuple[int, int], int]:
    """Totals by dimension or pair of dimensions of what ``sums_of`` yields for each matrix."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], int] = {}
        for batch in batches:
            for _, x in matrices(batch):
                if x.shape[1] == dims:
                    for a, b, row in sums_of(x):
                        for k, value in enumerate(row):
                            totals[a, b + k] = totals.get((a, b + k), 0) + int(value)
        keys = list(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array([a for a, _ in keys], pa.int32()), pa.array([b for _, b in keys], pa.int32()),
             pa.array([Decimal(totals[k]) for k in keys], pa.decimal128(38, 0))],
            ["a", "b", "total"])

    found = (vectors.select("x").mapInArrow(add, _SUMS).groupBy("a", "b")
             .agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect())  # dims**2 / 2 at most
    return {(r.a, r.b): int(r.total) for r in found}


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """The first ``components`` principal axes of ``vectors`` (``x``: whole numbers).

    Only vectors of the greatest length take part.  None without any vector.
    """
    n, dims = vectors.groupBy(F.size("x").alias("dims")).count().agg(
        F.max_by("count", "dims"), F.max("dims")).first()
    if not n or not dims:
        return None
    means = _totals(vectors, dims, lambda x: [(0, 0, _exact(x, len(x)).sum(axis=0))])
    fitted = Whitening(n, [means[0, d] for d in range(dims)], None, None, None)
    centre = np.array(fitted.centre)

    def squares(x: np.ndarray):
        y = _exact(x - centre, len(x)).T
        for a in range(dims):
            yield a, a, [(y[a] * y[a]).sum()]
            if a + 1 < dims:
                pairs = y[a] + y[a + 1:]
                yield a, a + 1, (pairs * pairs).sum(axis=1)

    found = _totals(vectors, dims, squares)
    rest = [s - n * c for s, c in zip(fitted.sums, fitted.centre)]  # what centring left

    def spread(a: int, b: int) -> int:
        """``n * n`` times the variance of dimension ``a``, or of the sum of ``a`` and ``b``."""
        left = rest[a] if a == b else rest[a] + rest[b]
        return n * found[a, b] - left * left

    own = [spread(d, d) for d in range(dims)]
    covariance = np.empty((dims, dims))
    for a in range(dims):
        covariance[a, a] = own[a] / (n * n)
        for b in range(a + 1, dims):
            covariance[a, b] = covariance[b, a] = (spread(a, b) - own[a] - own[b]) / (2 * n * n)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = sum(own) / (n * n)
    fitted.values, fitted.axes = values, axes
    fitted.explained = values / trace if trace else np.zeros(len(values))
    return fitted


def project(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``id``, ``deviation`` and ``whitened`` (one number per component) of every fitted vector.

    ``deviation`` is the exact squared distance from the mean, times ``n * n``;
    null if it does not fit 64 bits.  A component without variance is 0.
    """
    n, dims, centre = fitted.n, len(fitted.sums), np.array(fitted.centre)
    left = np.array([(s - n * c) / n for s, c in zip(fitted.sums, fitted.centre)])
    real = fitted.values > 1e-12 * max(fitted.values.max(initial=0), 1e-300)
    weights = np.where(real, fitted.axes / np.sqrt(np.where(real, fitted.values, 1)), 0)
    rest = np.array([s - n * c for s, c in zip(fitted.sums, fitted.centre)])

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in matrices(batch):
                if x.shape[1] != dims:
                    continue
                y = x - centre
                far = max(abs(int(y.max(initial=0))), abs(int(y.min(initial=0)))) * n + n
                off = (y if far * far * dims < 1 << 63 else y.astype(object)) * n - rest
                deviation = [d if d < 1 << 63 else None for d in (off * off).sum(axis=1).tolist()]
                whitened = (y - left) @ weights
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows)), pa.array(deviation, pa.int64()),
                     pa.ListArray.from_arrays(
                         pa.array(np.arange(len(x) + 1) * whitened.shape[1], pa.int32()),
                         pa.array(whitened.ravel()))], ["id", "deviation", "whitened"])

    return vectors.mapInArrow(transform, f"id {vectors.schema['id'].dataType.simpleString()}, "
                                         "deviation bigint, whitened array<double>")


def identity_error(whitened: DataFrame, fitted: Whitening) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity.

    Components without variance are left out.
    """
    real = np.flatnonzero(fitted.values > 1e-12 * max(fitted.values.max(initial=0), 1e-300)).tolist()
    pairs = [(a, b) for a in real for b in real if a <= b]
    if not pairs:
        return 0.0
    w = F.col("whitened")
    found = whitened.agg(*(F.covar_pop(w[a], w[b]) for a, b in pairs)).first()
    return float(max(abs(c - (a == b)) for c, (a, b) in zip(found, pairs)))


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = 8) -> DataFrame:
    """Every vector's first whitened components, one row for each.

    Returns the id, ``component`` (from 1, by falling variance), ``n`` (vectors
    fitted), ``deviation`` (see :func:`project`), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error``, measured on the
    whitened vectors themselves.

    Vectors that are null, empty, hold a null or non-finite component or are
    shorter than the longest ones are left out.  Repeated rows count as often as
    they occur.  Without vectors the result is empty; other columns are ignored.
    """
    vectors = saved(whole_vectors(rows, id_col, vector_col, SCALE, SHIFT),
                    f"{new_work_dir(rows.sparkSession, 'whitening')}/vectors")
    fitted = fit(vectors, components)
    if fitted is None:
        fitted = Whitening(1, [0], np.zeros(0), np.zeros((1, 0)), np.zeros(0))
    found = project(vectors, fitted)
    error = identity_error(found, fitted)
    shares = F.array(*(F.lit(float(e)) for e in fitted.explained)).cast("array<double>")
    return found.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
