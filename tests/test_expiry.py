"""Test removing a large fraction of the points from a detection result."""

import pytest

from farpoint.operators import neighbors
from farpoint.plans.expiry import remove_points
from farpoint.plans.pivot import detect_pivot
from farpoint.settings import PivotSettings
from tests import brute_force
from tests.frames import make_points_df, collect_sorted_tuples


@pytest.mark.parametrize(
    "scored_with", [0.05, 0.01], ids=["same pivots", "other pivots"]
)
def test_searches_across_cells_only_when_history_used_different_pivots(
    spark, set_limits, monkeypatch, scored_with
):
    points_df = make_points_df(spark, brute_force.make_edge_case_points(600))
    history_df = detect_pivot(
        points_df, PivotSettings(pivot_fraction=scored_with)
    ).drop("pivot_id")
    expired_df = points_df.filter("id % 2 = 0")
    settings = PivotSettings(pivot_fraction=0.05)
    expected_df = remove_points(history_df, expired_df, settings)
    grouping_keys = []
    original_search_groups = neighbors.search_groups

    def search_groups_spy(df, by, search):
        grouping_keys.append(list(by))
        return original_search_groups(df, by, search)

    monkeypatch.setattr(neighbors, "search_groups", search_groups_spy)
    set_limits(tileRows=290, broadcastBytes=5_000)
    result_df = remove_points(history_df, expired_df, settings)
    assert result_df.columns == expected_df.columns and collect_sorted_tuples(
        result_df
    ) == collect_sorted_tuples(expected_df)
    assert ([] in grouping_keys) == (scored_with != settings.pivot_fraction)
