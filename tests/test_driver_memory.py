"""Test that tables that grow with the input are never broadcast, whatever their estimated size."""

import re

import pytest

from farpoint.functions.distances import MANHATTAN
from farpoint.jobs.experiments import evaluate_result
from farpoint.operators.membership import anti_join
from farpoint.operators.neighbors import Search, knn_self_join
from farpoint.plans.comparisons import cell_score_error
from farpoint.plans.incremental import filter_new_ids
from farpoint.plans.two_phase import refine_until_stable
from farpoint.sources.scratch import materialize
from tests import brute_force
from tests.frames import make_points_df

POINTS = brute_force.make_edge_case_points(200)


@pytest.fixture
def points(spark):
    return materialize(make_points_df(spark, POINTS), "points")


@pytest.fixture
def collect(capsys):
    """Return a collect helper that asserts the executed plan has no broadcast join on `id`."""

    def collect_and_check_plan(df):
        rows = df.collect()
        df.explain()
        assert not re.findall(r"BroadcastHashJoin \[id#.*", capsys.readouterr().out)
        return rows

    return collect_and_check_plan


def test_cross_tile_neighbor_lists_are_merged_without_broadcast(
    points, collect, set_limits
):
    set_limits(tileRows=32)
    rows = collect(knn_self_join(points, Search(5, MANHATTAN)))
    assert {row.id: row.distances for row in rows} == brute_force.neighbor_lists(
        POINTS, 5
    )


def test_exact_scores_are_joined_to_cells_without_broadcast(
    points, collect, set_limits
):
    set_limits(tileRows=32)
    total = sum(
        cell.n_points * cell.mean_exact for cell in collect(cell_score_error(points))
    )
    assert total == pytest.approx(
        sum(map(sum, brute_force.neighbor_lists(POINTS, 5).values()))
    )


def test_existing_ids_are_excluded_without_broadcast(spark, points, collect):
    new_rows = collect(filter_new_ids(spark.range(190, 203), points))
    assert sorted(row.id for row in new_rows) == [200, 201, 202]


def test_top_fraction_is_joined_to_refinement_passes_without_broadcast(points, collect):
    neighbor_lists = brute_force.neighbor_lists(
        POINTS, 5, brute_force.euclidean_raw, include_self=True
    )
    top_ids = brute_force.top_ids_by_score(brute_force.scores(neighbor_lists), 20)
    assert sorted(row.id for row in collect(refine_until_stable(points))) == sorted(
        top_ids
    )


def test_large_anti_join_excludes_rows_without_broadcast(spark, collect):
    remaining_df = anti_join(spark.range(400_000), spark.range(0, 400_000, 2))
    assert collect(remaining_df.selectExpr("count(*)", "count_if(id % 2 = 1)")) == [
        (200_000, 200_000)
    ]
