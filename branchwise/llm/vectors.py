"""What operators on embedding vectors share: which vectors count, and Arrow list columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column, largest: float = float("inf")) -> Column:
    """Whether a vector is given and all its entries are numbers below ``largest`` in magnitude."""
    # NaN compares as larger than any number.
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < largest)), F.lit(False))


def usual_length(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have, the larger one of equally common lengths; 0 without vectors."""
    found = vectors.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return max(found["size"], 0) if found else 0


def as_matrix(column: pa.Array, length: int) -> np.ndarray:
    """An Arrow list column whose lists all have ``length`` entries, one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)
