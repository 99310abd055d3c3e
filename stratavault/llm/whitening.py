"""Whitening of embeddings: projection on the eigenvectors of their covariance, each scaled to variance 1.

Entries are taken in steps of 1/64, so sums and deviations are exact integers. Equal vectors count once in the statistics.
The covariance is summed by Spark in two passes (means first, then centred products). Its eigenvectors are found in single
precision and then corrected in double precision by Ogita-Aishima iterations, which need matrix products only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratavault.llm.tables import saved

STEPS, ORIGIN = 64, 1_000_000
_RESULT = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
           "identity_error double")


def eigenvectors(matrix: np.ndarray, most_rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns, to double precision.

    Each round corrects the vectors by products with the matrix, and the error falls quadratically. Eigenvalues closer than
    the error of the round can't be told apart by it: the vectors of such a cluster are turned by solving the small problem
    inside their span.
    """
    scale = float(np.abs(matrix).max(initial=0)) or 1.0
    a = matrix / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    norm = np.sqrt((a * a).sum())
    last = np.inf
    for _ in range(most_rounds):
        r = np.eye(len(a)) - x.T @ x
        s = x.T @ a @ x
        s = (s + s.T) / 2  # rounding must not differ by side, for small gaps would blow the difference up
        values = np.diag(s) / (1 - np.diag(r))
        error = 2 * (np.sqrt(((s - np.diag(values)) ** 2).sum()) + norm * np.sqrt((r * r).sum()))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > error
        x = x + x @ np.where(apart, (s + values * r) / np.where(apart, gap, 1), r / 2)
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        cuts = np.flatnonzero(values[:-1] - values[1:] > error) + 1
        for group in np.split(np.arange(len(a)), cuts):
            if len(group) > 1:
                span = np.linalg.qr(x[:, group])[0]
                inner = span.T @ (a @ span - values[group].mean() * span)
                x[:, group] = span @ np.linalg.eigh((inner + inner.T) / 2)[1][:, ::-1]
        if error >= last / 2 and error < 1e-9 * max(norm, 1e-300):
            break  # rounding is all that is left
        last = error
    for _ in range(2):
        x = x + x @ (np.eye(len(a)) - x.T @ x) / 2  # orthogonal to the last digit
    values = np.einsum("ij,ij->j", x, a @ x) * scale
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _column_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(_matrix(b.column("x")).sum(0) for b in batches if len(b))
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["i", "total"])


def _products(n: int, sums: np.ndarray, turn: np.ndarray):
    """Sums of products of the centred vectors' entries, after multiplying each vector by ``turn``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((turn.shape[1], turn.shape[1]))
        for batch in batches:
            centred = (n * _matrix(batch.column("x")) - sums) / n @ turn
            total += centred.T @ centred
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "total"])
    return run


def _covariance(fit: DataFrame, n: int, sums: np.ndarray, turn: np.ndarray) -> np.ndarray:
    parts = fit.mapInArrow(_products(n, sums, turn), "i int, j int, total double").groupBy("i", "j").agg(F.sum("total"))
    found = np.zeros((turn.shape[1], turn.shape[1]))
    for i, j, total in parts.collect():
        found[i, j] = found[j, i] = total / n
    return found


def _projected(n: int, sums: np.ndarray, axes: np.ndarray, explained: np.ndarray, identity_error: float):
    count = len(explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = n * _matrix(batch.column("x")) - sums
            # squares that might pass 64 bits are summed as Python's own integers
            small = float(np.abs(off).max(initial=0)) ** 2 * off.shape[1] < 2 ** 62
            deviation = ((off if small else off.astype(object)) ** 2).sum(1)
            each = np.repeat(np.arange(len(off)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(off))),
                pa.array(np.full(len(each), n)),
                pa.array(deviation.tolist(), pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array((off / n @ axes).ravel()),
                pa.array(np.tile(explained, len(off))),
                pa.array(np.full(len(each), identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


def whitened(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whiten the vectors of ``vectors`` (``vec_id``, ``embedding``); one row per vector and component.

    Vectors that are NULL or hold NULL, NaN or infinite entries are left out. Repeated rows and NULL ids are projected like
    any other row; equal vectors count once in the statistics. A vector shorter than the longest ends in zeros. Other columns
    are ignored. ``n`` is the number of distinct vectors, ``deviation`` the sum of squares of n times the distance from the
    mean, ``explained`` the component's share of the variance, and ``identity_error`` how far the covariance of the whitened
    vectors is from the identity at most. Directions without variance are no components, so an empty table, or one with a
    single distinct vector, gives no rows.
    """
    spark = vectors.sparkSession
    good = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(good)
    longest = rows.agg(F.max(F.size("embedding"))).first()[0]
    if not longest:
        return spark.createDataFrame([], _RESULT)
    filled = F.concat("embedding", F.array_repeat(F.lit(0.0), longest - F.size("embedding")))
    rows = rows.select("vec_id", F.transform(filled, lambda c: F.floor(c * STEPS) + ORIGIN).alias("x"))
    fit = saved(rows.select("x").distinct(), "fit")
    n = fit.count()
    sums = np.zeros(longest, np.int64)
    for i, total in fit.mapInArrow(_column_sums, "i int, total long").groupBy("i").agg(F.sum("total")).collect():
        sums[i] = total
    covariance = _covariance(fit, n, sums, np.eye(longest))
    values, axes = eigenvectors(covariance)
    kept = min(components, int((values > 1e-12 * max(values[0], 0)).sum())) if values[0] > 0 else 0
    if not kept:
        return spark.createDataFrame([], _RESULT)
    axes = axes[:, :kept] / np.sqrt(values[:kept])
    error = float(np.abs(_covariance(fit, n, sums, axes) - np.eye(kept)).max())
    return rows.mapInArrow(_projected(n, sums, axes, values[:kept] / np.trace(covariance), error), _RESULT)
