"""Bounding volumes for pruning tiles: a bounding box plus a few covering balls per tile.

In high dimensions a bounding box is mostly empty, and one outlier can extend it along every axis.
Balls chosen by farthest-first traversal (Gonzalez, 1985) fit clusters more tightly and isolate
outliers in small balls. A tile can be pruned if its box or all of its balls are out of range.

A bounding volume is encoded as one vector: the two box corners, then the ball centres in
dimension-major order, then their radii. Partial volumes of a tile merge into one of the same size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.distances import Metric
from farpoint.operators.search.kernel import BoxIndex, Search
from farpoint.operators.search.load import LoadEstimate
from farpoint.operators.skew import GROUP_KEY, group_key

_MAX_BALLS = 32
# Below this dimension, bounding boxes alone are tight enough.
_MIN_BALL_DIMENSIONS = 17
# Relative and absolute tolerance for rounding errors that may violate the triangle inequality.
_TOLERANCE = 4e-9


def ball_count(metric: Metric, load: LoadEstimate) -> int:
    """Return the number of balls per tile, capped so that the volumes can still be broadcast."""
    if not metric.triangle or load.width < _MIN_BALL_DIMENSIONS:
        return 0
    max_tiles = 1 + 8 * load.rows // load.limits.tile_rows
    vectors_per_tile = load.limits.broadcast_bytes // (max_tiles * 8 * (load.width + 1))
    return max(0, min(_MAX_BALLS, vectors_per_tile - 2))


def tile_bounding_volumes(
    targets: DataFrame, by: Sequence[str], tile_col: str, metric: Metric, balls: int
) -> DataFrame:
    """Return one row per tile, with its number as ``id`` and its bounding volume as ``features``.

    Partial volumes are aggregated map-side, so only they are shuffled, not the targets.
    """

    def with_volume(first_row: pa.Table, volume: np.ndarray) -> pa.Table:
        return first_row.drop_columns("features").append_column(
            "features", pa.array([volume])
        )

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pairwise(
                [0, *pc.run_end_encode(batch[GROUP_KEY]).run_ends.to_pylist()]
            ):
                chunk = pa.table(batch[start:stop])
                volume = compute_bounding_volume(_to_matrix(chunk), metric, balls)
                yield from with_volume(chunk[:1], volume).to_batches()

    def merge_partials(partials: pa.Table) -> pa.Table:
        return with_volume(
            partials[:1], merge_bounding_volumes(_to_matrix(partials), metric, balls)
        )

    key = group_key([*by, tile_col]).alias(GROUP_KEY)
    keyed = targets.select(*by, key, F.col(tile_col).alias("id"), "features")
    schema = keyed.schema.toNullable()
    return (
        keyed.mapInArrow(compute_partials, schema)
        .groupBy(GROUP_KEY)
        .applyInArrow(merge_partials, schema)
        .drop(GROUP_KEY)
    )


def compute_bounding_volume(
    vectors: np.ndarray, metric: Metric, balls: int
) -> np.ndarray:
    """Compute the bounding volume of the column vectors of a matrix."""
    encoded_balls = _covering_balls(vectors, np.zeros(vectors.shape[1]), metric, balls)
    return np.concatenate([vectors.min(axis=1), vectors.max(axis=1), encoded_balls])


def merge_bounding_volumes(
    volumes: np.ndarray, metric: Metric, balls: int
) -> np.ndarray:
    """Merge the bounding volumes in the columns of a matrix into one that encloses them all."""
    lows, highs, centres, radii = _fields(volumes, balls)
    encoded_balls = _covering_balls(
        centres.reshape(len(lows), -1), radii.ravel(), metric, balls
    )
    return np.concatenate([lows.min(axis=1), highs.max(axis=1), encoded_balls])


class BoundingVolumeIndex(BoxIndex):
    """Finds the bounding volumes within each query's search radius."""

    def __init__(self, volumes: np.ndarray, search: Search, balls: int) -> None:
        lows, highs, self.centres, self.radii = _fields(volumes, balls)
        super().__init__(np.vstack([lows, highs]), search)

    def walk(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        for tile, active in super().walk(queries, radii):
            if not len(self.radii):
                yield tile, active
            for centre, radius in zip(self.centres[..., tile].T, self.radii[:, tile]):
                distances = self.search.metric.arrays(
                    queries.take(active, axis=1), centre[:, None]
                )
                max_distances = (radius + radii[active]) * (1 + _TOLERANCE) + _TOLERANCE
                out_of_range = (max_distances < distances) & (distances < np.inf)
                yield tile, active[~out_of_range]
                active = active[out_of_range]


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = pc.list_flatten(table["features"]).to_numpy()
    return np.ascontiguousarray(values.reshape(table.num_rows, -1).T)


def _fields(volumes: np.ndarray, balls: int) -> tuple[np.ndarray, ...]:
    """Unpack volumes into lows, highs, centres and radii; the last axis indexes the volumes."""
    width = (len(volumes) - balls) // (2 + balls)
    lows, highs, centres, radii = np.split(
        volumes, [width, 2 * width, len(volumes) - balls]
    )
    return lows, highs, centres.reshape(width, balls, volumes.shape[1]), radii


def _covering_balls(
    centres: np.ndarray, radii: np.ndarray, metric: Metric, count: int
) -> np.ndarray:
    """Return ``count`` balls, largest first, that cover the input balls (radius 0 for points)."""
    if not count:
        return np.empty(0)
    seed_scores = metric.arrays(centres, centres.mean(axis=1, keepdims=True))
    min_distances = np.full(len(radii), np.inf)
    labels = np.zeros(len(radii), int)
    for label in range(count):
        distances = metric.arrays(centres, centres[:, seed_scores.argmax(), None])
        labels[distances < min_distances] = label
        seed_scores = min_distances = np.minimum(min_distances, distances)
    cluster_balls = []
    for label in np.unique(labels):
        members = centres[:, labels == label]
        centroid = members.mean(axis=1, keepdims=True)
        radius = (metric.arrays(members, centroid) + radii[labels == label]).max()
        cluster_balls.append(np.append(centroid, radius))
    cluster_balls.sort(key=lambda ball: -ball[-1])
    return np.resize(cluster_balls, (count, len(centres) + 1)).T.ravel()
