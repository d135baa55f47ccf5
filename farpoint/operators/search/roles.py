"""Columns that mark each row as a query, a target or both, and hold its distance thresholds.

Queries and targets share one DataFrame, so a self-join shuffles each row once instead of twice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IS_QUERY = "_is_query"
IS_TARGET = "_is_target"
DISTANCE_BOUND = "_bound"
EARLY_STOP_DISTANCE = "_enough"
ROLE_COLUMNS = (IS_QUERY, IS_TARGET, DISTANCE_BOUND, EARLY_STOP_DISTANCE)


def with_roles(
    rows: DataFrame,
    query: bool | Column,
    target: bool | Column,
    bound: float | Column = math.inf,
    enough: float | Column = 0.0,
) -> DataFrame:
    """Add the ``ROLE_COLUMNS``.

    Args:
        rows: a DataFrame with ``id`` and ``features`` columns.
        query: whether to search for the row's neighbours.
        target: whether the row can be returned as a neighbour.
        bound: upper bound on the distance; targets beyond it can be ignored.
        enough: early-stop threshold; the search ends once the row's k-th distance reaches it.
    """
    return rows.withColumns(
        dict(zip(ROLE_COLUMNS, map(F.lit, (query, target, bound, enough))))
    )


def as_queries(rows: DataFrame, bound: float | Column = math.inf) -> DataFrame:
    """Mark all rows as query-only."""
    return with_roles(rows, query=True, target=False, bound=bound)


def as_targets(rows: DataFrame) -> DataFrame:
    """Mark all rows as target-only."""
    return with_roles(rows, query=False, target=True)
