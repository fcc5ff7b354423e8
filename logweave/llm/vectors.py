"""Embedding vectors as exact whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_numbers(vector: Column, scale: int, size: int) -> Column:
    """``floor(scale * x)`` of each component x, taken as a double.

    NULL for a vector that is NULL, has another number of components than ``size``, or has one
    that is NULL or not finite.
    """
    x = vector.cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return F.when((F.size(x) == size) & finite, F.transform(x, lambda v: F.floor(v * scale)))


def matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors of a batch, one in each row; all have the same length."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
