"""Whiten embeddings: centre them and scale their main components to variance one.

The covariance is exact.  Entries are rounded down to multiples of 1/256 and
counted as integers; equal vectors count once.  Each task packs the rows it reads
into bit planes: one word holds one bit of one dimension for 64 rows.  The dot product of two
dimensions over all rows is then a sum of population counts of ANDed planes, weighted by
powers of two.  Spark adds up these tables, which have one entry per pair of dimensions,
and only their sum goes to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.tasks import ship_with_tasks

ship_with_tasks(__name__)

SCALE = 256
BLOCK_ROWS = 4096


@dataclass
class Whitening:
    """What it takes to whiten vectors; `n` and `total` are exact, and `components` has one column of unit length per component."""

    n: int
    total: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """`n` times each integer vector less `total`; Python integers where 64 bits might not hold the squared length."""
        largest = self.n * max(map(abs, (int(x.min(initial=0)), int(x.max(initial=0))))) + max(map(abs, self.total))
        kind = np.int64 if largest**2 * len(self.total) < 2**63 else object
        return self.n * x.astype(kind) - self.total.astype(kind)

    def whiten(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations / self.n).astype(float) @ self.components / np.sqrt(self.variances)


def dot_products(x: np.ndarray) -> np.ndarray:
    """Exact dot products of every two columns of [1, x], so that the first row holds the row count and the sums."""
    x = np.column_stack([np.ones(len(x), np.int64), x])
    least = x.min(axis=0)
    least[0] = 0
    shifted = (x - least).view(np.uint64)
    planes = int(shifted.max()).bit_length()
    bits = (shifted.T[:, None, :] >> np.arange(planes, dtype=np.uint64)[:, None]) & np.uint64(1)
    packed = np.packbits(bits.astype(np.uint8).reshape(-1, len(x)), axis=1)
    packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)
    counts = np.array([np.bitwise_count(packed & row).sum(axis=1, dtype=np.int64) for row in packed])

    fits = 2 * planes + len(x).bit_length() < 63
    weights = np.array([1 << b for b in range(planes)], np.int64 if fits else object)
    counts = counts.reshape(len(least), planes, len(least), planes)
    products = (counts * weights[:, None, None] * weights).sum(axis=(1, 3)).astype(object)
    least, sums = least.astype(object), products[0]
    return products + np.outer(least, sums) + np.outer(sums, least) + len(x) * np.outer(least, least)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The last column of a batch, lists of equal length, as a matrix."""
    return batch.column(batch.num_columns - 1).flatten().to_numpy().reshape(batch.num_rows, -1)


def _integer_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, x) of the vectors that can be whitened."""
    entries = F.col(vector_col)
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(entries, lambda c: F.floor(c.cast("double") * SCALE))
    whole = vectors.where(entries.isNotNull()).where(finite & (F.size(entries) > 0)).select(F.col(id_col).alias("id"), x.alias("x"))
    usual = whole.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size("x") == (usual["size"] if usual else 0))


def _fit(distinct: DataFrame, components: int) -> Whitening | None:
    """The whitening of a table of distinct integer vectors x; None if there are none."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                total = total + dot_products(_matrix(batch.slice(at, BLOCK_ROWS)))
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            products = pa.array([Decimal(p) for p in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), products], ["i", "j", "product"])

    sums = distinct.mapInArrow(add_up, "i long, j long, product decimal(38,0)").groupBy("i", "j").agg(F.sum("product").alias("product")).collect()
    if not sums:
        return None
    side = max(s["i"] for s in sums) + 1
    products = np.zeros((side, side), object)
    for s in sums:
        products[s["i"], s["j"]] = products[s["j"], s["i"]] = int(s["product"])
    n, total = products[0, 0], products[0, 1:]
    covariance = ((n * products[1:, 1:] - np.outer(total, total)) / (n * n)).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    trace = np.trace(covariance)
    kept = [c for c in range(side - 2, -1, -1) if values[c] > 1e-12 * trace][:components]
    return Whitening(n, total, vectors[:, kept], values[kept], values[kept] / trace if trace else values[kept])


def _identity_error(distinct: DataFrame, model: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors departs from the identity."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = model.whiten(model.deviations(_matrix(batch)))
            products = white.T @ white
            i, j = np.indices(products.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(products.ravel())], ["i", "j", "product"])

    sums = distinct.mapInArrow(moments, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product").alias("product")).collect()
    return max((abs(s["product"] / model.n - (s["i"] == s["j"])) for s in sums), default=0.0)


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    Returns the id, component, n (distinct vectors), deviation (squared distance
    from the mean times n squared, exact, for vectors in multiples of 1/256), whitened, explained (the component's share
    of the variance) and identity_error (how far the covariance of the whitened vectors is from the identity).

    Vectors that are null, empty or hold null or non-finite entries take no part, nor do those with
    another length than most.  Components without variance are left out, so equal vectors
    alone give no rows.  Sums may have 38 digits.  Needs a checkpoint folder.
    """
    whole = _integer_vectors(vectors, id_col, vector_col)
    distinct = whole.select("x").distinct().checkpoint()
    model = _fit(distinct, components)
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = (
        f"`{id_col}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    )
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    error, k = _identity_error(distinct, model), len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            away = model.deviations(_matrix(batch))
            squared = pa.array([Decimal(int(d)) for d in (away * away).sum(axis=1)], pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(rows), k))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, model.n, np.int64)),
                squared.take(each), pa.array(model.whiten(away).ravel()), pa.array(np.tile(model.explained, rows)), pa.array(np.full(rows * k, error)),
            ], [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(project, schema)
