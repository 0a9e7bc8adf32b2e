"""Whiten embeddings: uncorrelated components of unit variance, from shifted CholeskyQR.

The centred rows are made orthogonal without ever being gathered.  A distributed pass
sums their Gram matrix, its Cholesky factor R orthogonalises the rows by a triangular
solve, and further passes mend what rounding left.  A small shift keeps the factor
defined for nearly dependent dimensions.  The singular values and vectors of the
composed R are those of the rows, without squaring their condition number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.common import read_table, staged

COMPONENTS = 16
PASSES = 3
#: Shift of the Gram matrix relative to its largest entry, for each dimension.
SHIFT = 1e-15
#: Components with a smaller share of the largest standard deviation are rounding errors.
LEAST_DEVIATION = 1e-11


@dataclass
class Whitening:
    """What was learnt from ``rows`` distinct vectors; ``projection`` has a column per component.

    ``total`` is the sum of the vectors.  Their mean is ``origin`` plus ``shift``: taking a
    whole number off first keeps small deviations from a large mean exact.
    """

    rows: int
    total: np.ndarray
    origin: np.ndarray = field(init=False)
    shift: np.ndarray = field(init=False)
    projection: np.ndarray = None
    explained: np.ndarray = None
    identity_error: float = 0.0

    def __post_init__(self):
        self.origin = self.total // self.rows
        self.shift = (self.total - self.rows * self.origin) / self.rows

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.origin).astype(np.float64) - self.shift


def solve_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``factor``, column by column."""
    solved = np.empty_like(rows, order="F")
    for j in range(len(factor)):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
    return solved


def shifted_factor(gram: np.ndarray) -> np.ndarray:
    """Upper Cholesky factor of ``gram`` with the least shift, in steps of 100, that makes it positive definite."""
    shift = SHIFT * len(gram) * gram.diagonal().max()
    while True:
        try:
            return np.linalg.cholesky(gram + np.eye(len(gram)) * shift).T
        except np.linalg.LinAlgError:
            shift *= 100


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        if len(batch):
            yield batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(vectors: DataFrame, size: int, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over blocks of rows: added up within each task, then cell by cell in a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(x) for x in _matrices(batches, size))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())],
                                             ["cell", "value"])

    cells = vectors.select("vector").mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value"))
    return np.array([value for _, value in sorted(cells.collect())])


def fit_whitening(spark: SparkSession, vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from each distinct ``vector`` once; all must have one length.

    ``vector`` is an array of longs or doubles.  Only sums of one value for each pair of
    dimensions come to the driver.  Without a row there is nothing to learn: None.
    """
    vectors = staged(spark, vectors.select("vector").distinct(), "distinct-vectors")
    first = vectors.first()
    if first is None:
        return None
    size, kind = len(first.vector), vectors.schema["vector"].dataType.elementType.simpleString()
    model = Whitening(vectors.count(), _summed(vectors, size, kind, lambda x: x.sum(0)))
    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        rows = model.centred(x)
        for factor in factors:
            rows = solve_rows(rows, factor)
        return rows

    def gram(x: np.ndarray) -> np.ndarray:
        rows = orthogonal(x)
        return rows.T @ rows

    composed = np.eye(size)
    for _ in range(PASSES):
        product = _summed(vectors, size, "double", gram).reshape(size, size)
        if not product.any():  # all vectors are equal
            composed = product
            break
        factors.append(shifted_factor(product))
        composed = factors[-1] @ composed
    _, deviations, directions = np.linalg.svd(composed)
    kept = (deviations > LEAST_DEVIATION * deviations[0])[:components]
    deviations_kept = deviations[:components][kept]
    model.projection = directions[:components][kept].T * np.sqrt(model.rows) / deviations_kept
    model.explained = deviations_kept ** 2 / (deviations ** 2).sum() if kept.any() else deviations_kept
    if kept.any():
        def covariance(x: np.ndarray) -> np.ndarray:
            rows = model.centred(x) @ model.projection
            return rows.T @ rows

        found = _summed(vectors, size, "double", covariance).reshape(len(deviations_kept), -1) / model.rows
        model.identity_error = float(np.abs(found - np.eye(len(found))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with a column ``whitened``: the values of up to ``components`` components, strongest first."""
    size = len(model.total)

    @F.pandas_udf("array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            rows = np.stack(batch.to_numpy()).reshape(-1, size) if len(batch) else np.empty((0, size))
            yield pd.Series(list(model.centred(rows) @ model.projection), dtype=object)

    return vectors.withColumn("whitened", project("vector"))


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``: each entry in 64ths, rounded down, plus a million.

    Null vectors go, as do those with a null entry or one that is not finite or beyond a
    long, empty vectors, and vectors of another length than the commonest one.
    """
    entry = F.transform("embedding", lambda x: F.when(~F.isnan(x) & (F.abs(x.cast("double")) < float(1 << 56)),
                                                      F.floor(x.cast("double") * 64) + 1_000_000))
    whole = vectors.select("vec_id", entry.alias("vector")).where(F.forall("vector", lambda x: x.isNotNull()))
    sizes = whole.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size("vector") == (common.size if common else -1))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The strongest components of every vector of ``embeddings``, a row each, with what the fit was made on.

    ``deviation`` is the exact squared distance from the mean times the squared number of
    rows, null where a long cannot hold it.
    """
    vectors = whole_vectors(read_table(spark, root, "embeddings"))
    model = fit_whitening(spark, vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    total = F.array(*(F.lit(int(x)).cast("long") for x in model.total))
    gaps = F.zip_with("vector", total, lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.rows).cast("long"), x), s))
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda sum_, gap: F.try_add(sum_, F.try_multiply(gap, gap)))
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return (whiten(vectors.withColumn("deviation", deviation), model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
