"""Validation and element-wise summation of feature vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(width: int, features_column: str = "features") -> Column:
    """Return whether the vector contains exactly ``width`` finite numbers; never null."""
    is_valid = F.size(features_column) == width
    for value in (math.nan, math.inf, -math.inf):
        # ``array_contains`` returns null rather than false if the array contains a null.
        is_valid &= ~F.array_contains(features_column, value)
    return F.coalesce(is_valid, F.lit(False))


def elementwise_sum(vectors: Column) -> Column:
    """Sum an array of vectors element-wise, in array order; null for an empty array."""

    def add(acc: Column, vector: Column) -> Column:
        return F.coalesce(F.zip_with(acc, vector, lambda a, b: a + b), vector)

    return F.aggregate(vectors, F.lit(None).cast("array<double>"), add)
