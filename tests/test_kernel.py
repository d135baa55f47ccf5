import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farpoint.functions.distances import MANHATTAN, METRICS, TRANSACTION, Metric
from farpoint.operators.search.kernel import (
    BoxIndex,
    PointIndex,
    Queries,
    Search,
    median_splits,
)
from tests import brute_force


def find_sorted_matches(queries, targets, search, bound=np.inf, enough=0.0):
    query_batch = Queries(
        queries.T, np.full(len(queries), bound), np.full(len(queries), enough)
    )
    (matches,) = PointIndex(targets.T, search).match(query_batch)
    order = np.argsort(matches.queries, kind="stable").reshape(len(queries), -1)
    return matches.distances[order].tolist(), matches.targets[order].tolist()


@st.composite
def clouds(draw, width=None):
    """Generate query and target points; coarse grids cause ties and a 0.1 step causes rounding."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    width = width or draw(st.sampled_from([1, 2, 9]))
    levels = draw(st.sampled_from([2, 30, 10**5, 10**8]))

    def draw_points(max_points):
        shape = (draw(st.integers(1, max_points)), width)
        return rng.integers(-levels, levels, shape) * draw(
            st.sampled_from([0.25, 0.1, 50.0])
        )

    return draw_points(80), draw_points(400)


@pytest.mark.parametrize("name", METRICS)
@settings(max_examples=25, deadline=None)
@given(clouds(), st.sampled_from([1, 5, 70]))
def test_distances_match_brute_force_exactly(name, point_sets, k):
    queries, targets = point_sets
    actual, _ = find_sorted_matches(queries, targets, Search(k, METRICS[name]))
    distance_fn = getattr(brute_force, name)
    target_vectors = targets.tolist()
    assert actual == [
        brute_force.nearest(q, target_vectors, k, distance_fn) for q in queries.tolist()
    ]


@settings(max_examples=25, deadline=None)
@given(clouds(width=2))
def test_pruning_is_exact_without_the_triangle_inequality(point_sets):
    queries, targets = point_sets
    actual, _ = find_sorted_matches(queries, targets, Search(5, TRANSACTION))
    assert actual == [
        brute_force.nearest(q, targets, 5, brute_force.transaction) for q in queries
    ]


@settings(max_examples=40, deadline=None)
@given(clouds(), st.sampled_from([1, 4]))
def test_tie_breaking_prefers_lowest_target_index(point_sets, k):
    queries, targets = point_sets
    _, neighbor_indices = find_sorted_matches(
        queries, targets, Search(k, MANHATTAN, with_ids=True, settle_ties=True)
    )
    for query, actual in zip(queries.tolist(), neighbor_indices):
        distances = [
            brute_force.manhattan(query, target) for target in targets.tolist()
        ]
        assert actual == sorted(range(len(distances)), key=distances.__getitem__)[:k]


@settings(max_examples=25, deadline=None)
@given(clouds(), st.sampled_from([0.1, 2.0]))
def test_slack_bounds_approximation_error(point_sets, slack):
    queries, targets = point_sets
    approx = np.array(
        find_sorted_matches(queries, targets, Search(5, MANHATTAN, slack=slack))[0]
    )
    exact = np.array(find_sorted_matches(queries, targets, Search(5, MANHATTAN))[0])
    assert (exact <= approx).all() and (
        approx <= exact * (1 + slack) * (1 + 1e-12)
    ).all()


def test_distances_below_the_bound_are_complete():
    queries, targets = np.random.default_rng(0).normal(size=(2, 500, 3))
    actual, _ = find_sorted_matches(queries, targets, Search(5, MANHATTAN), bound=0.6)
    exact, _ = find_sorted_matches(queries, targets, Search(5, MANHATTAN))
    assert [[d for d in row if d < 0.6] for row in actual] == [
        [d for d in row if d < 0.6] for row in exact
    ]


def test_results_are_approximate_only_within_early_stop_threshold():
    queries, targets = np.random.default_rng(0).normal(size=(2, 500, 3))
    actual, _ = find_sorted_matches(queries, targets, Search(5, MANHATTAN), enough=0.8)
    exact, _ = find_sorted_matches(queries, targets, Search(5, MANHATTAN))
    assert actual != exact
    assert all(
        row == exact_row or row[-1] <= 0.8 for row, exact_row in zip(actual, exact)
    )


def test_non_monotone_metric_uses_exhaustive_search():
    def circular_distance(a, b):
        diff = np.abs(a[0] - b[0])
        return np.minimum(diff, 24 - diff)

    targets = np.linspace(3, 23.5, 300)[:, None]
    actual, _ = find_sorted_matches(
        np.array([[0.0]]), targets, Search(1, Metric("clock", circular_distance))
    )
    assert actual == [[0.5]]


def test_pruning_skips_most_pairs():
    comparison_counts = []

    def counting_distance(a, b):
        distances = MANHATTAN.arrays(a, b)
        comparison_counts.append(distances.size)
        return distances

    points = np.random.default_rng(0).random((20_000, 3))
    points[::3] = 0.5
    find_sorted_matches(
        points, points, Search(6, Metric("counting", counting_distance, monotone=True))
    )
    assert sum(comparison_counts) < 300 * len(points)


def test_duplicate_points_are_split_by_position():
    order, _, medians = median_splits(np.zeros((2, 8)), 2)
    assert order.tolist() == list(range(8)) and medians[1:].tolist() == [4, 2, 6]


def test_box_index_range_query_with_non_power_of_two_box_count():
    boxes = np.array([[0.0, 10.0, 20.0], [5.0, 15.0, 25.0]])
    queries = Queries(
        np.array([[7.0, 7.0, 30.0]]), np.array([3.0, 3.5, np.inf]), np.zeros(3)
    )
    matches = BoxIndex(boxes, Search(1, MANHATTAN)).match(queries)
    pairs = sorted(
        (q, t) for batch in matches for q, t in zip(batch.queries, batch.targets)
    )
    assert pairs == [(0, 0), (1, 0), (1, 1), (2, 0), (2, 1), (2, 2)]


@pytest.mark.parametrize("arguments", [{"k": 0}, {"k": 1, "slack": -0.1}])
def test_search_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Search(metric=MANHATTAN, **arguments)
