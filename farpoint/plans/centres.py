"""Learn cell centres with k-medians, the Manhattan-distance counterpart of k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.distances import MANHATTAN
from farpoint.functions.draws import DEFAULT_SEED
from farpoint.operators.cells import assign_cells
from farpoint.operators.ranking import top_n
from farpoint.operators.sampling import select_min_draw_pivots_approx
from farpoint.operators.skew import cluster_by
from farpoint.sources.scratch import materialize


def learn_pivots(
    points: DataFrame, count: int, tolerance: float = 0.018, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit ``count`` centres with k-medians.

    Initialises from the points with the lowest random draws, then alternates between moving each
    centre to the median of its points and reassigning the points. Returns the first centres that
    another iteration would improve by no more than ``tolerance`` of the total distance.

    The result has a 1-based ``pivot_id``, ``features``, ``n_points`` and ``total_distance``, and
    can be passed to the pivot detector as its ``pivots``.
    """
    if not 0 < tolerance < 1:
        raise ValueError(f"tolerance must be between 0 and 1, got {tolerance}")
    points = points.select("id", "features")
    candidates = select_min_draw_pivots_approx(points, count, seed).select(
        F.col("pivot_id").alias("id"), (-F.col("draw")).alias("ia"), "features"
    )
    initial_centres = top_n(candidates, count).select(
        F.col("score_rank").alias("pivot_id"), "features"
    )
    rows = points.count()
    width = len(points.first().features) if rows else 1
    centres, cost = _evaluate_centres(points, initial_centres, rows, width)
    while cost > 0:
        medians = centres.select("pivot_id", F.col("median").alias("features"))
        new_centres, new_cost = _evaluate_centres(points, medians, rows, width)
        if not new_cost < (1 - tolerance) * cost:
            break
        centres, cost = new_centres, new_cost
    return centres.drop("median")


def _evaluate_centres(
    points: DataFrame, centres: DataFrame, rows: int, width: int
) -> tuple[DataFrame, float]:
    """Return the centres with each cell's size, distance and median, plus the overall distance."""
    # A quantile sketch bounds the aggregation state of a hot cell, and is exact for ordinary cells.
    # A single-row sketch is larger than the row itself, so repartition by cell before aggregating.
    medians = (
        F.percentile_approx(F.get("features", axis), 0.5) for axis in range(width)
    )
    cell_stats = (
        cluster_by(assign_cells(points, centres, MANHATTAN), ["pivot_id"], rows)
        .groupBy(F.col("pivot_id").alias("cell"))
        .agg(
            F.count("*").alias("n_points"),
            F.sum("pivot_distance").alias("total_distance"),
            F.array(*medians).alias("median"),
        )
    )
    # Use a null-safe join. With plain equality Spark would push down a not-null filter on the cell,
    # which assigns all points a second time, in a second Python worker for each task.
    centre_stats = materialize(
        centres.join(cell_stats, F.col("pivot_id").eqNullSafe(F.col("cell")), "left")
        .drop("cell")
        .fillna(0, ["n_points", "total_distance"])
        .withColumn("median", F.coalesce("median", "features")),
        "centres",
    )
    return centre_stats, centre_stats.agg(F.sum("total_distance")).first()[0] or 0.0
