"""Compare two scoring methods on the same points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.scores import is_flagged
from farpoint.plans.exact import score_exact
from farpoint.plans.pivot import score_in_cells
from farpoint.settings import PivotSettings
from farpoint.sources.scratch import materialize

BOTH = "both"


def flagged_by_either(
    first: DataFrame, second: DataFrame, first_name: str, second_name: str
) -> DataFrame:
    """Return the ids flagged in either result, with ``<name>_ia`` from each and ``flagged_by``."""

    def select_score_and_flag(result: DataFrame, name: str) -> DataFrame:
        return result.select(
            "id", F.col("ia").alias(f"{name}_ia"), is_flagged().alias(name)
        )

    flagged_by = (
        F.when(F.col(first_name) & F.col(second_name), BOTH)
        .when(F.col(first_name), first_name)
        .otherwise(second_name)
    )
    return (
        select_score_and_flag(first, first_name)
        .join(select_score_and_flag(second, second_name), "id")
        .filter(F.col(first_name) | F.col(second_name))
        .select(
            "id",
            f"{first_name}_ia",
            f"{second_name}_ia",
            flagged_by.alias("flagged_by"),
        )
    )


def cell_score_error(
    points: DataFrame,
    settings: PivotSettings = PivotSettings(),
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return, per cell, the number of inexact scores and the mean in-cell and exact scores."""
    cell_scores = score_in_cells(points, settings).select(
        "id", "features", "pivot_id", F.col("ia").alias("cell_ia")
    )
    return (
        score_exact(materialize(cell_scores, "cells"), settings)
        .groupBy("pivot_id")
        .agg(
            F.count("*").alias("n_points"),
            F.count_if(F.abs(F.col("cell_ia") - F.col("ia")) > tolerance).alias(
                "n_inexact"
            ),
            F.avg("cell_ia").alias("mean_ia"),
            F.avg("ia").alias("mean_exact"),
        )
    )
