"""Whitening embeddings: their strongest directions, scaled to equal spread.

Entries are rounded down to steps of 1/256, so sums are exact and vectors that agree in all
steps are one. Each such vector counts once in the fit, or the copies of a popular text would
bend the directions towards it.

Sums and products are added up inside the tasks, and only one matrix of dimensions by
dimensions comes to the Spark driver, whatever the number of vectors. Its leading
eigenvectors go back to the executors, where each vector is projected on them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.corpus import pinned
from shelfwise.llm.eigen import leading_eigenvectors

STEPS = 256
#: Directions with less than this share of the strongest one's variance are rounding noise.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` distinct vectors: the sums of their steps per dimension,
    the leading components as rows, the variance along each, the share of the total variance
    that this is, and the largest error of the whitened vectors' covariance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def steps(vector: Column) -> Column:
    """The entries of a vector in whole steps; null if it is null or has an entry that is
    null, infinite or no number."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors as the rows of a matrix, shorter ones filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), dims), np.int64)
    rows[np.arange(dims) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``rows`` less the mean, subtracted in whole numbers where these stay exact."""
    if n * float(np.abs(rows).max(initial=0)) < 2.0**62:
        return (n * rows - sums) / n
    return rows - sums / n


def _added_up(vectors: DataFrame, dims: int, part, size: int, kind: str) -> np.ndarray:
    """The sum over all vectors of what ``part`` gives for the matrix of a batch of them.

    Each task sends one partial sum, so there is only one task for each core, which streams
    through many small partitions.
    """
    def partial(batches):
        total = None
        for batch in batches:
            own = part(_matrix(batch.column(0), dims)).ravel()
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["cell", "value"])

    few = vectors.coalesce(vectors.sparkSession.sparkContext.defaultParallelism)
    sums = few.mapInArrow(partial, f"cell bigint, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    found = np.zeros(size, np.int64 if kind == "bigint" else float)
    for cell, value in sums.collect():
        found[cell] = value
    return found


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening:
    """Learn the ``components`` strongest directions from the distinct values of ``column``,
    as ``steps`` gives them. Null values are left out; a vector shorter than others counts as
    ending in zeros. There are fewer components if the vectors vary in fewer directions, none
    without vectors."""
    distinct = pinned(vectors.select(F.col(column).alias("x")).where("x IS NOT NULL").distinct())
    n, shortest, dims = distinct.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest != dims:  # vectors that differ in closing zeros alone are one as well
        filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("x")))
        distinct = pinned(distinct.select(filled.alias("x")).distinct())
        n = distinct.count()
    if not n or not dims:
        return Whitening(n, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    sums = _added_up(distinct, dims, lambda rows: rows.sum(0), dims, "bigint")

    def products(rows: np.ndarray) -> np.ndarray:
        centred = _centred(rows, n, sums)
        return centred.T @ centred

    covariance = _added_up(distinct, dims, products, dims * dims, "double").reshape(dims, dims) / n
    variances, vectors_of = leading_eigenvectors(covariance, components)
    real = variances > LEAST_SHARE * max(variances.max(initial=0.0), 0.0)
    variances, found = variances[real], vectors_of[real]
    k, scaled = len(found), found / np.sqrt(variances)[:, None]

    def whitened_products(rows: np.ndarray) -> np.ndarray:
        white = _centred(rows, n, sums) @ scaled.T
        return white.T @ white

    after = _added_up(distinct, dims, whitened_products, k * k, "double").reshape(k, k) / n if k else np.zeros((0, 0))
    return Whitening(n, sums, found, variances, variances / np.trace(covariance), float(np.abs(after - np.eye(k)).max(initial=0.0)))


def whiten_column(vector: Column, model: Whitening) -> Column:
    """For a vector in steps, a struct of ``whitened``, its coordinate along each component in
    standard deviations, and ``deviation``, the squared distance of n times the vector from
    the sums: exact, or null if it doesn't fit a long. The vector must not be null."""
    n, sums, scaled = model.n, model.sums, model.components / np.sqrt(model.variances)[:, None]

    @F.arrow_udf("struct<whitened: array<double>, deviation: bigint>")
    def whiten(vectors: pa.Array) -> pa.Array:
        rows = _matrix(vectors, len(sums))
        apart = n * rows.astype(float) - sums
        fits = (apart * apart).sum(1) < 2.0**63 * (1 - 1e-9)
        exact = n * np.where(fits[:, None], rows, 0) - sums
        white = _centred(rows, n, sums) @ scaled.T if len(scaled) else np.zeros((len(rows), 0))
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel())),
             pa.array((exact * exact).sum(1), mask=~fits)], ["whitened", "deviation"])

    return whiten(vector)
