"""Exact k-nearest-neighbour scoring over the whole table or within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farpoint.operators.neighbors import knn_self_join
from farpoint.operators.scoring import score
from farpoint.plans.classification import materialize_and_classify
from farpoint.settings import Settings


def score_exact(
    points: DataFrame,
    settings: Settings = Settings(),
    by: Sequence[str] = (),
    include_self: bool = False,
) -> DataFrame:
    """Score each point against all points in its ``by`` group, adding ``distances`` and ``ia``."""
    return score(
        knn_self_join(points, settings.search, by, include_self), settings.metric
    )


def detect_exact(
    points: DataFrame,
    settings: Settings = Settings(),
    by: Sequence[str] = (),
    include_self: bool = False,
) -> DataFrame:
    """Run ``score_exact``, then add a per-group ``threshold`` and the ``classification``."""
    return materialize_and_classify(
        score_exact(points, settings, by, include_self), settings, by
    )
