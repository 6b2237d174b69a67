"""Tables of embedding vectors as numpy blocks, and which vectors can be compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def entries(column: str = "embedding") -> Column:
    """A vector's entries as doubles; NULL for one that is NULL, empty, or holds a NULL, NaN or infinite entry."""
    v = F.col(column).cast("array<double>")
    return F.when(F.forall(v, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & (F.size(v) > 0), v)


def usual_length(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have, the longer one of a tie; 0 without vectors."""
    sizes = vectors.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return most["size"] if most else 0


def block(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
