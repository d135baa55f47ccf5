"""Tests that the runs of a parameter sweep reuse intermediate results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from farpoint.operators.cells import assign_cells
from farpoint.operators.evaluation import confusion_matrix
from farpoint.operators.sampling import split_weighted
from farpoint.plans import pivot, sweeps
from farpoint.plans.incremental import detect_incremental
from farpoint.settings import PivotSettings
from farpoint.sources.scratch import materialize
from tests.frames import make_points_df


@pytest.fixture(scope="module")
def points(spark):
    """Return points on a coarse grid, so that many are equidistant from several pivots."""
    vectors = np.random.default_rng(0).integers(0, 12, (600, 3))
    df = make_points_df(spark, dict(enumerate(vectors)))
    return materialize(df.withColumn("label", (F.col("id") % 2).cast("int")), "points")


def test_points_are_reassigned_only_in_steps_missing_their_pivot(points, monkeypatch):
    assigned_row_counts = []

    def spy_assign_cells(df, *args):
        assigned_row_counts.append(df.count())
        return assign_cells(df, *args)

    for module in (pivot, sweeps):
        monkeypatch.setattr(module, "assign_cells", spy_assign_cells)
    sweeps.sweep_batch_count(points, [1, 5, 10], PivotSettings(pivot_fraction=0.2))
    assert sum(assigned_row_counts) < 4.5 * points.count()


@pytest.mark.parametrize("pivot_fraction", [1e-9, 0.05])
def test_sweep_batch_count_matches_incremental_detection(points, pivot_fraction):
    settings = PivotSettings(pivot_fraction=pivot_fraction, sigmas=1)
    result_df = None
    for batch_no in range(3):
        batch_df = split_weighted(points, 3).filter(F.col("batch_no") == batch_no)
        result_df = detect_incremental(result_df, batch_df, settings)
    (expected,) = confusion_matrix(result_df, ["threshold"]).collect()
    (actual,) = (
        sweeps.sweep_batch_count(points, [3], settings).drop("n_batches").collect()
    )
    assert actual.asDict() == pytest.approx(expected.asDict(), rel=1e-12)
