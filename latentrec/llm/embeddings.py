"""Embedding vectors as integers, on which sums and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _finite(vector: Column) -> Column:
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~broken


def with_integers(vectors: DataFrame, scale: int, offset: int = 0, vector: str = "embedding") -> DataFrame:
    """The rows with a usable vector, and ``ints``: floor(scale * entry) + offset of every entry.

    Null vectors, empty ones and those with null or non-finite entries are dropped; so are vectors shorter than the
    longest usable one.
    """
    usable = vectors.where(_finite(F.col(vector)))
    width = usable.agg(F.max(F.size(vector))).scalar()
    ints = F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + offset)
    return usable.where(F.size(vector) == width).withColumn("ints", ints)


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of an array."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
