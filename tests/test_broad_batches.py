"""Test that a batch affecting nearly all cells of a large history replaces it without a merge."""

import pytest

from farpoint.plans.incremental import detect_incremental, update_result
from farpoint.settings import PivotSettings
from tests import brute_force
from tests.frames import collect_by_id, make_points_df, collect_sorted_tuples

SETTINGS = PivotSettings(k=2)
HISTORY_POINTS = {number: [100 * (number % 10) + number // 10] for number in range(60)}
PIVOTS = {cell: [100 * cell] for cell in range(10)}


@pytest.mark.parametrize(("cells", "is_merged"), [(9, False), (2, True)])
def test_merges_only_when_batch_affects_few_cells(
    spark, set_limits, capsys, cells, is_merged
):
    new_points = {100 + i: [100 * (i % cells) + i / 8] for i in range(18)}
    batch_df = make_points_df(spark, new_points)
    pivots_df = make_points_df(spark, PIVOTS, id_name="pivot_id")
    history_df = detect_incremental(
        None, make_points_df(spark, HISTORY_POINTS), SETTINGS, pivots_df
    )
    merged_df = update_result(history_df, batch_df, SETTINGS, pivots_df)

    set_limits(tileRows=32)
    result_df = update_result(history_df, batch_df, SETTINGS, pivots_df)
    result_df.explain()
    assert ("Join" in capsys.readouterr().out) == is_merged
    assert result_df.columns == merged_df.columns and collect_sorted_tuples(
        result_df
    ) == collect_sorted_tuples(merged_df)
    expected = {
        key: brute_force.nearest(vector, HISTORY_POINTS.values(), 2)
        for key, vector in new_points.items()
    }
    assert collect_by_id(result_df.filter("is_new"), "distances") == expected
