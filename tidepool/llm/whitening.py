"""Whiten embedding vectors: uncorrelated components of unit variance.

Entries are first brought to whole numbers (64 steps a unit), so sums and
deviations over any number of vectors are exact. The covariance is never
built: the eigenvalue search asks for its products with a few vectors at a
time, and each is one pass over the table in which tasks add up their own
blocks and Spark adds the tasks' sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.eigenpairs import leading_eigenpairs
from tidepool.llm.rows import stored
from tidepool.llm.vectors import block, entries, usual_length
from tidepool.runtime import read_table

STEPS, SHIFT = 64, 1_000_000
FARTHEST = 1e9  # entries beyond it, in either direction, count as it
AT_ONCE = 1 << 18  # values of one output batch


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``(vec_id, x)`` of the vectors that can be compared, entries as whole numbers."""
    near = lambda c: F.greatest(F.least(c, F.lit(FARTHEST)), F.lit(-FARTHEST))
    x = F.transform(entries(), lambda c: F.floor(near(c) * STEPS) + SHIFT)
    made = stored(vectors.select("vec_id", x.alias("x")).where("x is not null"), "whole-numbers")
    return made.where(F.size("x") == usual_length(made, "x"))


def summed(fit: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of vectors of the flat array that ``of`` makes from a block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = of(block(batch.column("x")))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = fit.select("x").mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.toArrow().sort_by("cell")
    return found["value"].to_numpy()


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """``vec_id``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    One row per vector and component, components numbered from 1 by falling
    variance. ``n`` counts the vectors, ``deviation`` is the exact sum over
    dimensions of ``(n * x - sum of x) ** 2`` (NULL where it exceeds 64 bits),
    ``whitened`` the centred vector along the component over its standard
    deviation, ``explained`` the component's share of all variance, and
    ``identity_error`` the largest entry by which the covariance of
    ``whitened`` differs from the identity.

    Left out are vectors that are NULL or empty, hold a NULL or non-finite
    entry, or have another length than most. Repeated rows count each time.
    Directions without variance are no components, so equal vectors, or a
    single one, give no rows.
    """
    fit = whole_numbers(vectors)
    schema = (f"vec_id {dict(vectors.dtypes)['vec_id']}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    totals = summed(fit, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(totals):
        return vectors.sparkSession.createDataFrame([], schema)
    sums, n = totals[:-1], int(totals[-1])
    size = len(sums)
    scaled = lambda x: n * x - sums  # n times the centred vectors, exact

    def covariance(directions: np.ndarray) -> np.ndarray:
        def of(x: np.ndarray) -> np.ndarray:
            centred = scaled(x) / n
            return (centred.T @ (centred @ directions)).ravel()
        return summed(fit, of).reshape(directions.shape) / n

    variance, axes = leading_eigenpairs(covariance, size, components)
    real = variance > 1e-12 * max(variance[0], 0)
    variance, axes = variance[real], axes[:, real]
    k = len(variance)
    if not k:
        return vectors.sparkSession.createDataFrame([], schema)
    weights = axes / np.sqrt(variance)

    def spread(x: np.ndarray) -> np.ndarray:
        centred = scaled(x) / n
        white = centred @ weights
        return np.append((white.T @ white).ravel(), (centred * centred).sum())

    *gram, trace = summed(fit, spread) / n
    explained, error = variance / trace, float(np.abs(np.reshape(gram, (k, k)) - np.eye(k)).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, AT_ONCE // max(k, size))
        for part in (b.slice(at, step) for b in batches for at in range(0, len(b), step)):
            far = scaled(block(part.column("x")))
            fits = (far.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 - 2.0 ** 20
            m = len(part)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id").take(pa.array(np.repeat(np.arange(m), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                 pa.array(np.full(m * k, n)), pa.array(np.repeat((far * far).sum(axis=1), k), mask=np.repeat(~fits, k)),
                 pa.array((far / n @ weights).ravel()), pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error))],
                [c.split()[0] for c in schema.split(", ")])

    return fit.mapInArrow(rows, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
