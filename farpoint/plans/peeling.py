"""Iterative outlier removal, to detect outliers that are masked by more extreme ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.scores import is_flagged
from farpoint.plans.pivot import detect_pivot
from farpoint.settings import PivotSettings


def remove_outliers_iteratively(
    points: DataFrame, layers: int = 3, settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Detect and remove anomalies for up to ``layers`` rounds, rescoring from scratch each time.

    Returns the removed points, each with the ``round_no``, ``ia`` and ``threshold`` of its round.
    """
    if layers < 1:
        raise ValueError(f"layers must be at least 1, got {layers}")
    outliers_by_round, remaining = [], points
    for round_no in range(1, layers + 1):
        result = detect_pivot(remaining, settings)
        outliers_by_round.append(
            result.filter(is_flagged()).withColumn("round_no", F.lit(round_no))
        )
        if round_no == layers or outliers_by_round[-1].isEmpty():
            break
        remaining = result.filter(~is_flagged()).select(*points.columns)
    return reduce(DataFrame.unionByName, outliers_by_round)
