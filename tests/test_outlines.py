"""Tests for adding bounding balls to tile bounding boxes.

The balls should reduce tile visits for high-dimensional vectors without changing the neighbors.
"""

import numpy as np
import pytest

from farpoint.functions.distances import EUCLIDEAN_RAW, METRICS
from farpoint.operators.neighbors import knn_self_join
from farpoint.operators.search.kernel import Queries, Search, median_splits
from farpoint.operators.search.outlines import (
    BoundingVolumeIndex,
    merge_bounding_volumes,
    compute_bounding_volume,
)
from tests.frames import collect_by_id, make_points_df


def make_high_dimensional_clusters(count):
    """Return a matrix of column vectors with tight clusters, many duplicates and some outliers."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 40, (96, 30))[:, rng.integers(30, size=count)]
    vectors += rng.normal(0, 8, vectors.shape) * np.where(np.arange(count) % 50, 1, 9)
    vectors[:, 1::10] = 3
    return vectors.round(1)


@pytest.mark.parametrize("name", METRICS)
def test_bounding_balls_halve_extra_visits_without_missing_tiles(name):
    metric = METRICS[name]
    vectors = make_high_dimensional_clusters(1_200)
    tiles = np.array_split(median_splits(vectors, 3)[0], 8)
    distances = np.array(
        [metric.arrays(vectors, vector[:, None]) for vector in vectors.T]
    )
    bounds = np.sort(distances, axis=1)[:, 5]
    required = np.stack(
        [distances[:, tile].min(axis=1) <= bounds for tile in tiles], axis=1
    )

    def count_extra_visits(num_balls):
        def build_tile_volume(tile):
            parts = [
                compute_bounding_volume(vectors[:, part], metric, num_balls)
                for part in np.split(tile, 3)
            ]
            return merge_bounding_volumes(np.column_stack(parts), metric, num_balls)

        volumes = np.column_stack(list(map(build_tile_volume, tiles)))
        visits = np.zeros(required.shape, int)
        index = BoundingVolumeIndex(
            volumes, Search(5, metric, settle_ties=True), num_balls
        )
        for matches in index.match(Queries(vectors, bounds, 0 * bounds)):
            visits[matches.queries, matches.targets] += 1
        assert visits.max() == visits[required].min() == 1
        return visits.sum() - required.sum()

    assert 2 * count_extra_visits(32) < count_extra_visits(0)


@pytest.mark.parametrize("limits", [{"tileRows": 600}, {"tileRows": 400, "fanOut": 4}])
def test_tiling_preserves_neighbors_of_high_dimensional_vectors(
    spark, set_limits, limits
):
    points_df = make_points_df(
        spark, dict(enumerate(make_high_dimensional_clusters(700).T))
    )
    search = Search(5, EUCLIDEAN_RAW)
    expected = collect_by_id(knn_self_join(points_df, search), "distances")
    set_limits(**limits)
    assert collect_by_id(knn_self_join(points_df, search), "distances") == expected
