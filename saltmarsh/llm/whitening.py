"""Whitening: the leading principal components of vectors, each scaled to variance 1.

Vectors hold whole numbers, so sums and deviations from the mean are exact even where the mean is far
larger than the spread. Tasks add up the covariance of their own rows; only the finished matrix, whose
size is that of one vector squared, reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keys import pin
from .spectrum import leading_eigenpairs
from .vectors import common_length

RESULT = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
          "identity_error double")
LONG_MAX = 2**63 - 1


class _Centre:
    """Rows, sum and range of the fitted vectors, and exact deviations from their mean."""

    def __init__(self, fit: DataFrame, size: int):
        exact = [F.sum(F.col("vector")[i].cast("decimal(20,0)")) for i in range(size)]
        row = fit.agg(F.count("*"), F.min(F.array_min("vector")), F.max(F.array_max("vector")), *exact).first()
        self.n, self.size = row[0], size
        widest = self.n * max(abs(row[1]), abs(row[2]), row[2] - row[1])
        # Whole numbers of any size where a product could leave 64 bits, else the fast kind.
        self.kind = np.int64 if widest < 2**62 else object
        self.square_kind = np.int64 if size * widest**2 <= LONG_MAX else object
        self.sums = np.array([int(x) for x in row[3:]], self.kind)

    def deviations(self, column: pa.Array) -> np.ndarray:
        """n * x - S for each vector x: the deviation from the mean times n."""
        flat = column.flatten().to_numpy(zero_copy_only=False).astype(self.kind)
        return flat.reshape(-1, self.size) * self.n - self.sums

    def squares(self, deviations: np.ndarray) -> list[int | None]:
        total = (deviations.astype(self.square_kind) ** 2).sum(axis=1)
        return [int(x) if x <= LONG_MAX else None for x in total]


def _covariance(fit: DataFrame, centre: _Centre, onto: np.ndarray) -> np.ndarray:
    """Covariance, divisor n, of the fitted vectors' deviations projected ``onto`` the columns of a matrix."""
    width = onto.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            part = (centre.deviations(batch.column(0)) / centre.n).astype(float) @ onto
            total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total))], ["line", "entries"])

    parts = fit.select("vector").mapInArrow(add_up, "line int, entries array<double>")
    lines = parts.groupBy("line").agg(*[F.sum(F.col("entries")[i]) for i in range(width)]).collect()
    out = np.zeros((width, width))
    for row in lines:
        out[row[0]] = row[1:]
    return (out + out.T) / (2 * centre.n)


def whiten(df: DataFrame, components: int = 16) -> DataFrame:
    """Coordinates of every vector on the leading principal components, scaled to variance 1.

    ``df`` holds ``vec_id`` and ``vector``, an array of whole numbers; other columns are not read. The model
    is fitted to each distinct vector once, so copies don't pull it their way. One row per vector and
    component, numbered from 1 by falling variance: ``n`` distinct vectors, the vector's ``deviation`` (the sum
    over dimensions of (n * x - S) squared, S being the dimension's sum; NULL beyond 64 bits), ``whitened``,
    the share of all variance that the component ``explained``, and ``identity_error``, the largest entry by
    which the covariance of the whitened vectors differs from the identity matrix.

    Vectors that are NULL, hold a NULL or aren't of the most common length are left out. Repeated rows and a
    NULL ``vec_id`` are kept as they are. Components without variance can't be scaled and are left out, so
    equal vectors, one vector or an empty table give no rows.
    """
    spark, size = df.sparkSession, common_length(df, "vector")[0]
    df = df.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("vector").cast("array<bigint>").alias("vector"))
    rows = df.where((F.size("vector") == size) & ~F.exists("vector", lambda x: x.isNull()))
    fit = pin(rows.select("vector").distinct())
    if not size or fit.isEmpty():
        return spark.createDataFrame([], RESULT)
    centre = _Centre(fit, size)
    covariance = _covariance(fit, centre, np.eye(size))
    values, vectors = leading_eigenpairs(covariance, components)
    varied = values > size * np.finfo(float).eps * max(np.trace(covariance), np.finfo(float).tiny)
    values, vectors = values[varied], vectors[varied]
    count = len(values)
    if not count:
        return spark.createDataFrame([], RESULT)
    onto = vectors.T / np.sqrt(values)
    error = float(np.abs(_covariance(fit, centre, onto) - np.eye(count)).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviations = centre.deviations(batch.column(1))
            whitened = (deviations / centre.n).astype(float) @ onto
            each = np.repeat(np.arange(len(whitened)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1), len(whitened)), pa.int32()),
                 pa.array(np.full(len(each), centre.n)), pa.array(centre.squares(deviations), pa.int64()).take(pa.array(each)),
                 pa.array(whitened.ravel()), pa.array(np.tile(explained, len(whitened))), pa.array(np.full(len(each), error))],
                [c.split()[0] for c in RESULT.split(", ")])

    return rows.mapInArrow(project, RESULT)
