"""Whitening of vectors: uncorrelated components of unit variance, the strongest first.

The mean and the covariance are summed up over all vectors in the tasks that
hold them; only a matrix as wide as a vector reaches the driver.  Its leading
eigenvectors come from :mod:`tessera.llm.eigen`, and each vector is then
projected where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.eigen import leading_eigenpairs
from tessera.llm.vectors import all_finite, as_matrix


@dataclass
class Moments:
    """Number, sums, mean and covariance (divisor ``n``) of some vectors."""

    n: int
    sums: list          # as exact as their type: whole numbers stay whole
    mean: np.ndarray
    rest: np.ndarray    # what rounding has left out of the mean
    covariance: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - self.mean - self.rest


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector is finite and of the commonest length (of equally common ones, the smallest)."""
    finite = vectors.where(all_finite(vector_col))
    common = finite.groupBy(F.size(vector_col).alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "width").first()
    return finite.where(F.size(vector_col) == (common["width"] if common else 0))


def moments(vectors: DataFrame, vector_col: str) -> Moments:
    """The moments of vectors of equal length, centred before they are multiplied."""
    summed = (vectors.select(F.posexplode(vector_col).alias("i", "x")).groupBy("i")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("s")).orderBy("i").collect())
    d, n, sums = len(summed), summed[0]["n"] if summed else 0, [r["s"] for r in summed]
    mean = np.array([s / n for s in sums])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d + 1, d))  # the last row: sums of what is left after centring
        for batch in batches:
            if batch.num_rows:
                x = as_matrix(batch.column(0)) - mean
                total[:d] += x.T @ x
                total[d] += x.sum(0)
        i, j = np.divmod(np.arange(total.size), max(d, 1))
        yield pa.RecordBatch.from_pydict({"i": pa.array(i), "j": pa.array(j), "v": pa.array(total.ravel())})

    # As many rows come out as a covariance has entries, however many vectors there are.
    parts = vectors.select(F.col(vector_col).cast("array<double>")).mapInArrow(products, "i BIGINT, j BIGINT, v DOUBLE")
    total = np.zeros((d + 1, d))
    for i, j, v in parts.groupBy("i", "j").agg(F.sum("v")).collect():
        total[i, j] = v / n if n else 0.0
    return Moments(n, sums, mean, total[d], total[:d] - np.outer(total[d], total[d]))


@dataclass
class Whitening:
    """Components of a set of vectors: variances (falling), directions as columns, and the moments they come from."""

    moments: Moments
    variances: np.ndarray
    directions: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / np.trace(self.moments.covariance)

    def apply(self, vector: str | Column) -> Column:
        """A vector's components: an array of doubles."""
        scaled, of = self.directions / np.sqrt(self.variances), self.moments

        @F.pandas_udf("array<double>")
        def whitened(batch: pd.Series) -> pd.Series:
            return pd.Series(list(of.centred(np.stack(batch.to_numpy())) @ scaled)) if len(batch) else batch

        return whitened(F.col(vector).cast("array<double>") if isinstance(vector, str) else vector)


def fit(vectors: DataFrame, components: int = 32, vector_col: str = "embedding") -> Whitening:
    """Learn a whitening from all of some vectors of equal length (see :func:`usable`); repeated ones count each time.

    Directions without any variance, as in an empty table or one of equal
    vectors, give no components.
    """
    found = moments(vectors, vector_col)
    return Whitening(found, *leading_eigenpairs(found.covariance, components))


def identity_error(whitened: DataFrame, vector_col: str) -> float:
    """Largest absolute difference between the covariance of whitened vectors and the identity; 0 without vectors."""
    covariance = moments(whitened, vector_col).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
