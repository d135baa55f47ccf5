import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farpoint.functions.distances import EUCLIDEAN, EUCLIDEAN_RAW, MANHATTAN
from farpoint.operators.search.kernel import PointIndex, Queries, Search

parametrize_screened_metrics = pytest.mark.parametrize(
    "metric", [MANHATTAN, EUCLIDEAN, EUCLIDEAN_RAW], ids=lambda metric: metric.name
)


@st.composite
def hard_clouds(draw):
    """Generate query and target vectors with extreme scales and offsets, near ties and outliers."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    shape = (draw(st.sampled_from([1, 3, 40])), 600)
    scale = draw(st.sampled_from([1e-300, 1e-25, 1e-10, 1e-4, 1.0, 1e15, 1e150]))
    jitter = draw(st.sampled_from([0, 1e-15, 1e-7, 1.0]))
    vectors = rng.integers(-4, 4, shape) + jitter * rng.normal(size=shape)
    vectors[:, ::61] *= draw(st.sampled_from([1, 1e4, 1e16]))
    return np.split((vectors + draw(st.sampled_from([0, 1e9]))) * scale, [250], axis=1)


@parametrize_screened_metrics
@pytest.mark.filterwarnings("ignore:overflow")
@settings(max_examples=150, deadline=None)
@given(hard_clouds(), st.sampled_from([1, 5]))
def test_screening_preserves_distances_and_tie_breaking(metric, point_cloud, k):
    queries, targets = point_cloud
    query_batch = Queries(queries, np.full(250, np.inf), np.zeros(250))
    (screened,), (unscreened,) = (
        PointIndex(targets, Search(k, variant, with_ids=True, settle_ties=True)).match(
            query_batch
        )
        for variant in (metric, replace(metric, screen=None, monotone=False))
    )
    for field in ("distances", "targets"):
        actual, expected = (
            getattr(matches, field)[np.argsort(matches.queries, kind="stable")]
            for matches in (screened, unscreened)
        )
        assert np.array_equal(actual, expected)


@parametrize_screened_metrics
def test_shortlist_contains_few_extra_candidates(metric):
    queries, targets = np.random.default_rng(0).normal(1_000, 1, size=(2, 12, 200))
    rows, _ = metric.screen(queries, targets, np.full(200, np.inf)).shortlist(5)
    assert 5 * 200 <= rows.size < 6 * 200
    rows, _ = metric.screen(queries, targets, np.full(200, 0.1)).shortlist(5)
    assert not rows.size


def test_manhattan_screen_does_not_materialize_pairwise_coordinate_differences():
    queries, targets = np.random.default_rng(0).normal(1_000, 1, size=(2, 96, 200))
    tracemalloc.start()
    try:
        rows, _ = MANHATTAN.screen(queries, targets, np.full(200, np.inf)).shortlist(5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 96 * 200 * 200 / 2
    assert 5 * 200 <= rows.size < 9 * 200
