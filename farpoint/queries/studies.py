"""Queries for parameter sweeps and detector comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.distances import CHEBYSHEV, EUCLIDEAN, MANHATTAN
from farpoint.parallel import run_concurrently
from farpoint.plans import comparisons, sweeps
from farpoint.plans.centres import learn_pivots
from farpoint.plans.incremental import update_result
from farpoint.plans.pivot import (
    detect_pivot,
    sample_pivots,
    pivot_count,
    score_in_cells,
    sample_sqrt_pivots,
)
from farpoint.plans.two_phase import detect_two_phase
from farpoint.queries import inputs
from farpoint.settings import PivotSettings
from farpoint.sources.scratch import materialize

# Two alternative seeds and the default one.
SEEDS = (12341234, 83272864, 18029682)


def sweep_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the pivot detector's threshold and quality for k between 1 and 30."""
    return sweeps.sweep_k(_load_labelled_history(spark, sf_dir), [1, 3, 5, 10, 30])


def sweep_pivot_fraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report quality by pivot fraction; more pivots mean smaller cells and more boundaries."""
    return sweeps.sweep_pivot_fraction(
        _load_labelled_history(spark, sf_dir), [0.0005, 0.001, 0.01]
    )


def compare_pivot_strategies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare cell sizes and quality for random, square-root and learned pivots."""
    points = _load_labelled_history(spark, sf_dir)
    settings = PivotSettings()
    pivots_by_strategy = {
        "random": sample_pivots(points, settings),
        "square_root": sample_sqrt_pivots(points, settings),
        "learned": learn_pivots(points, pivot_count(points, settings)),
    }
    return sweeps.compare_pivots(points, pivots_by_strategy)


def sweep_refine_fraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the two-phase detector's threshold and quality with 0 to 10% of points rescored."""
    return sweeps.sweep_refine_percent(
        _load_labelled_history(spark, sf_dir), [0, 1, 5, 10]
    )


def sweep_batch_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the online detector's final quality with the history split into 1, 5 or 10 batches."""
    return sweeps.sweep_batch_count(
        _load_labelled_history(spark, sf_dir), [1, 5, 10]
    ).drop("threshold")


def compare_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the pivot detector's threshold and quality across its three distance metrics."""
    return sweeps.compare_distances(
        _load_labelled_history(spark, sf_dir), [MANHATTAN, EUCLIDEAN, CHEBYSHEV]
    )


def seed_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how consistently each anomaly is flagged across pivot sampling seeds."""
    return sweeps.seed_stability(inputs.materialize_history(spark, sf_dir), SEEDS)


def compare_detectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the readings flagged by the pivot detector, the two-phase detector or both."""
    points = inputs.materialize_history(spark, sf_dir)
    results = run_concurrently(
        spark, [lambda: detect_pivot(points), lambda: detect_two_phase(points)]
    )
    return comparisons.flagged_by_either(*results, "pivot", "two_phase")


def incremental_vs_recompute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the readings classified differently by an incremental update and a full recompute."""
    history, batch = inputs.materialize_history_and_batch(spark, sf_dir)

    def run_incremental_update() -> DataFrame:
        return update_result(materialize(score_in_cells(history), "scores"), batch)

    results = run_concurrently(
        spark,
        [run_incremental_update, lambda: detect_pivot(history.unionByName(batch))],
    )
    flagged = comparisons.flagged_by_either(*results, "incremental", "recomputed")
    return flagged.filter(F.col("flagged_by") != comparisons.BOTH)


def pivot_score_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the per-cell error that cell boundaries introduce relative to exact scores."""
    return comparisons.cell_score_error(inputs.materialize_history(spark, sf_dir))


def _load_labelled_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return inputs.materialize_history(spark, sf_dir, "label")
