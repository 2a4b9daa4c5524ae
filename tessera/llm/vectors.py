"""Small helpers shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(vector: str) -> Column:
    """Whether a vector is there, isn't empty and has only finite components."""
    x = F.col(vector)
    return F.coalesce((F.size(x) > 0) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """One row for each of some vectors of equal length."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
