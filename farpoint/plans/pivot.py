"""Pivot detector: search for each point's neighbours only within the cell of its nearest pivot.

Scores near a cell boundary are somewhat overestimated, and a point alone in its cell scores 0. In
exchange, the cost of the search scales linearly with the size of the table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from farpoint.operators.cells import assign_cells
from farpoint.operators.neighbors import knn_self_join
from farpoint.operators.sampling import select_min_draw_pivots, select_pivots
from farpoint.operators.scoring import score
from farpoint.plans.classification import materialize_and_classify
from farpoint.settings import PivotSettings


def sample_pivots(
    points: DataFrame, settings: PivotSettings, by: Sequence[str] = ()
) -> DataFrame:
    """Sample the random pivots that the detector uses by default."""
    return select_pivots(points, settings.pivot_fraction, settings.seed, by)


def pivot_count(points: DataFrame, settings: PivotSettings) -> int:
    """Return ``ceil(rows * pivot_fraction)``, at least 1 but capped at the row count."""
    n_rows = points.count()
    return min(
        n_rows, max(1, math.ceil(n_rows * Fraction(str(settings.pivot_fraction))))
    )


def sample_sqrt_pivots(points: DataFrame, settings: PivotSettings) -> DataFrame:
    """Sample ``ceil(sqrt(n))`` pivots, few enough to broadcast even for much larger tables."""
    n_rows = points.count()
    return select_min_draw_pivots(
        points, math.isqrt(n_rows - 1) + 1 if n_rows else 0, settings.seed
    )


def build_cells(
    points: DataFrame,
    settings: PivotSettings = PivotSettings(),
    pivots: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Assign each point to its nearest pivot, adding ``pivot_id`` and ``pivot_distance``."""
    pivots = sample_pivots(points, settings, by) if pivots is None else pivots
    return assign_cells(points, pivots, settings.metric, by)


def score_in_cells(
    points: DataFrame,
    settings: PivotSettings = PivotSettings(),
    pivots: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Score each point within its cell, adding ``pivot_id``, the k-NN ``distances`` and ``ia``."""
    members = build_cells(points, settings, pivots, by).drop("pivot_distance")
    return score(
        knn_self_join(members, settings.search, [*by, "pivot_id"]), settings.metric
    )


def detect_pivot(
    points: DataFrame,
    settings: PivotSettings = PivotSettings(),
    pivots: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run ``score_in_cells`` and add ``threshold`` and ``classification``.

    Args:
        points: a materialized table with a unique ``id`` and ``features``; other columns are kept.
        settings: model parameters.
        pivots: ``pivot_id`` and ``features`` of cell centres to use instead of random ones.
        by: grouping columns; each group gets its own cells and threshold.
    """
    return materialize_and_classify(
        score_in_cells(points, settings, pivots, by), settings, by
    )
