"""Test the score bounds returned by neighbor searches with early stopping."""

from farpoint.plans.pruning import score_with_early_stop
from farpoint.settings import Settings
from tests import brute_force
from tests.frames import collect_by_id, make_points_df


def test_early_stopped_point_includes_itself_as_neighbor(spark):
    # Most points lie on the split boundary, so many start their search in the half that does not contain them.
    points = {i: [10_000 * (i >= 300), i] for i in range(384)}
    scored_df = score_with_early_stop(
        make_points_df(spark, points), 1_000.0, Settings(), include_self=True
    )
    exact_distances = brute_force.neighbor_lists(points, 5, include_self=True)
    bounds = collect_by_id(scored_df, "ia", "reach")
    assert bounds.keys() == exact_distances.keys()
    for key, (score, radius) in bounds.items():
        assert (
            sum(exact_distances[key]) <= score <= 4 * radius
            and exact_distances[key][-1] <= radius
        )
