"""Whitening of vectors by shifted Cholesky QR over distributed rows.

The centred rows make a tall matrix that no machine holds.  A pass over them adds up their Gram
matrix, whose Cholesky factor makes the columns nearly orthonormal; passes repeat on the improved
columns until they are.  The product of all factors is the R of a QR decomposition, as small as the
vectors are long, and its singular values and vectors are those of the whole matrix.  A shift keeps
the first factor defined however close to dependent the columns are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.scratch import stored

#: Distance from orthonormal columns at which the passes end.
ORTHONORMAL = 1e-12
#: Directions whose spread is below this share of the largest one are rounding noise.
LEAST_SPREAD = 1e-9


@dataclass(frozen=True)
class Whitening:
    """Where the fitted points lie and along which directions they spread."""

    n: int
    sums: np.ndarray  # of each dimension over the points
    directions: np.ndarray  # one unit vector per column, widest first
    variances: np.ndarray
    total_variance: float

    def whiten(self, points: np.ndarray) -> np.ndarray:
        return centred(points, self.n, self.sums) @ (self.directions / np.sqrt(self.variances))


def centred(points: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Whole-number points less their mean; whole parts are taken off before anything is rounded."""
    whole = sums // n
    return (points - whole) - (sums - n * whole) / n


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column("point").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sum_over(points: DataFrame, size: int, work: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``work`` over all blocks of rows; its size depends on the vectors' length alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, rows in _matrices(batches, size):
            part = work(rows).ravel()
            total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    parts = points.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    found = dict(parts.collect())
    return np.array([found[place] for place in range(len(found))])


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor, with a larger shift where rounding has made it undefined."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def fit_whitening(points: DataFrame, components: int) -> Whitening | None:
    """Fit on ``point`` (arrays of whole numbers, equally long); None if the points do not vary.

    Passes over the rows: one for the sums, about three for orthonormal columns.
    """
    first = points.select(F.size("point").alias("size")).first()
    if first is None:
        return None
    size = first["size"]
    n, sums = points.count(), _sum_over(points, size, lambda rows: rows.sum(axis=0), "long")
    whole = np.eye(size)

    def gram(rows: np.ndarray) -> np.ndarray:
        columns = np.linalg.solve(whole.T, centred(rows, n, sums).T)
        return columns @ columns.T

    product = _sum_over(points, size, gram, "double").reshape(size, size)
    spread = np.trace(product)
    if not spread:
        return None
    shift = 11 * size * (size + 1) * np.finfo(float).eps * spread
    while True:
        whole = _factor(product, shift) @ whole
        product, shift = _sum_over(points, size, gram, "double").reshape(size, size), 0.0
        # Columns of a dimension that never varies stay zero; all others become orthonormal.
        if np.abs(product @ product - product).max() <= ORTHONORMAL * size:
            break
    # The product takes out what the shift has put in place of dimensions that never vary.
    _, values, rows = np.linalg.svd(product @ whole)
    kept = np.flatnonzero(values > LEAST_SPREAD * values[0])[:components]
    return Whitening(n, sums, rows[kept].T, values[kept] ** 2 / n, spread / n)


def _usable(vectors: DataFrame, key: str, vector: str, scale: int, offset: int) -> DataFrame:
    """``key`` and ``point``, the vector in whole steps of 1 / ``scale``, of rows without null or non-finite entries."""
    value = lambda c: c.cast("double")
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(value(c)) | (F.abs(value(c)) == float("inf")))
    point = F.transform(vector, lambda c: F.floor(value(c) * scale) + offset)
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~odd).select(F.col(key).alias("key"), point.alias("point"))


def whiten_vectors(
    vectors: DataFrame, components: int = 16, scale: int = 64, offset: int = 1_000_000, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Whitened coordinates of every vector, one row per vector and component.

    Vectors are rounded down to whole steps of 1 / ``scale`` and shifted by ``offset``; each distinct
    one counts once in the fit.  Vectors that are null, empty or hold null or non-finite entries are
    left out, and so are vectors of another length than most.  Columns: the key; ``component``, from 1 by falling
    variance; ``n``, the distinct vectors; ``deviation``, the exact squared distance of n times the
    vector from the sum of all (null beyond 63 bits); ``whitened``; ``explained``, the component's
    share of the variance; and ``identity_error``, how far the whitened coordinates' covariance is
    from the identity.  Directions without variance are no components, so vectors that are all
    equal give no rows.
    """
    rows = _usable(vectors, key, vector, scale, offset)
    schema = f"key {rows.schema['key'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    sizes = rows.groupBy(F.size("point").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 0
    rows = rows.where(F.size("point") == size)
    points = stored(rows.select("point").distinct(), "whitening-points")
    fit = fit_whitening(points, components)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)

    def gram(found: np.ndarray) -> np.ndarray:
        white = fit.whiten(found)
        return white.T @ white

    count = len(fit.variances)
    covariance = _sum_over(points, size, gram, "double").reshape(count, count) / fit.n
    error = float(np.abs(covariance - np.eye(count)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _matrices(batches, size):
            apart = fit.n * found - fit.sums
            deviation = (apart * apart).sum(axis=1)
            lost = (apart.astype(float) ** 2).sum(axis=1) > 9.2e18
            each = np.repeat(np.arange(len(found)), count)
            columns = [
                batch.column("key").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(found))),
                pa.array(np.full(len(each), fit.n)),
                pa.array(deviation[each], mask=lost[each]),
                pa.array(fit.whiten(found).ravel()),
                pa.array(np.tile(fit.variances / fit.total_variance, len(found))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.record_batch(columns, ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
