"""Queries that expose each step of the two-phase detector as a separate DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farpoint.operators import ranking, scoring
from farpoint.plans import two_phase
from farpoint.queries import inputs
from farpoint.sources.scratch import materialize


def knn_within_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each reading's k-NN score among readings from the same sensor."""
    return _compute_sensor_scores(spark, sf_dir).select("id", "sensor_id", "ia")


def top_fraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the top 10% of readings by their anomaly score within random blocks."""
    return ranking.top_fraction(_materialize_block_scores(spark, sf_dir), 0.1).select(
        "id", "score_rank", "ia"
    )


def approx_top_fraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select approximately the top 10% of readings, using a quantile cutoff instead of a sort."""
    return ranking.above_quantile(_materialize_block_scores(spark, sf_dir), 0.1)


def refine_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return block and exact scores for the top 10% of wide readings by block score."""
    points = inputs.materialize_wide_points(spark, sf_dir)
    local_scores = materialize(two_phase.score_in_blocks(points), "local")
    return two_phase.refine_candidates(local_scores).select("id", "local_ia", "ia")


def apply_refined_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-sensor scores, with the top 10% rescored against all sensors."""
    local_scores = materialize(_compute_sensor_scores(spark, sf_dir), "local")
    merged_scores = scoring.apply_refined_scores(
        local_scores, two_phase.refine_candidates(local_scores)
    )
    return merged_scores.select("id", "local_ia", "refined", "ia")


def refine_until_stable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact top 10% of readings by score, with the pass in which each was refined."""
    converged_scores = two_phase.refine_until_stable(
        inputs.materialize_history(spark, sf_dir)
    )
    return converged_scores.select("id", "ia", "refined_in")


def _compute_sensor_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    points = inputs.materialize_history(spark, sf_dir, "sensor_id")
    return two_phase.score_in_blocks(points, blocks=["sensor_id"])


def _materialize_block_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    block_scores = two_phase.score_in_blocks(inputs.materialize_history(spark, sf_dir))
    return materialize(block_scores.select("id", "ia"), "local")
