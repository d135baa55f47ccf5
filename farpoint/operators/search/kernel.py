"""NumPy k-nearest-neighbour search over a bounded, in-memory set of vectors.

Matrices have one row per dimension and one column per vector. Vectors are indexed in a k-d tree,
split recursively at the median of the dimension with the largest spread. A query prunes every
subtree whose bounding box lies beyond its current k-th distance. Nodes use binary heap numbering:
1 is the root, and the children of ``n`` are ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from farpoint.functions.distances import Metric

_MAX_DEPTH = 11
# Prefiltering with ``Metric.screen`` lowers the cost per pair, so larger leaves and blocks pay off.
_LEAF_ROWS, _SCREENED_LEAF_ROWS = 48, 192
_BLOCK_VALUES = 2**17
_SCREENED_BLOCK_VALUES = 2**22
_MIN_SCREENED_VALUES = 2**15

# Query indices, target indices, and a distance matrix with one row per query.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Search:
    """Parameters of a k-nearest-neighbour search.

    Attributes:
        k: number of nearest targets to find per query.
        metric: the distance metric.
        with_ids: whether to also return the ids of the neighbours.
        settle_ties: break distance ties by greatest id instead of arbitrarily. This requires
            visiting every tied target, so use it only when the target vectors are distinct.
        slack: approximation tolerance. Accepts a j-th distance of up to ``1 + slack`` times the
            exact one, which allows more pruning.
    """

    k: int
    metric: Metric
    with_ids: bool = False
    settle_ties: bool = False
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.k < 1 or not 0 <= self.slack < math.inf:
            raise ValueError(
                f"need k >= 1 and a finite slack >= 0, got {self.k} and {self.slack}"
            )

    def radius(
        self, kth_distances: np.ndarray, stop_distances: np.ndarray
    ) -> np.ndarray:
        """Return the exclusive search radius of each query, given its current k-th distance."""
        if self.settle_ties:
            return np.nextafter(kth_distances, np.inf)
        return np.where(
            kth_distances > stop_distances, kth_distances / (1 + self.slack), 0
        )


class Queries(NamedTuple):
    """Query vectors and their distance thresholds.

    Attributes:
        bounds: per-query upper bound on the distance; targets beyond it can be ignored.
        enough: per-query early-stop threshold; the search ends once the k-th distance reaches it.
    """

    vectors: np.ndarray
    bounds: np.ndarray
    enough: np.ndarray


class Matches(NamedTuple):
    """Parallel arrays of query indices, target indices and distances.

    Unfilled slots in a query's neighbour list use the number of targets as a sentinel index.
    """

    queries: np.ndarray
    targets: np.ndarray
    distances: np.ndarray


def split_depth(num_rows: float, rows_per_leaf: float) -> int:
    """Return the number of binary splits that reduce ``num_rows`` to at most ``rows_per_leaf``."""
    return math.ceil(math.log2(max(1, num_rows / rows_per_leaf)))


def median_splits(
    vectors: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the vectors at the median ``depth`` times, breaking ties by index to stay balanced.

    Returns the vector indices in leaf order and, for each internal node, its split axis and the
    index of the first vector in its upper half.
    """
    count = vectors.shape[1]
    order = columns = np.arange(count)
    axes, medians = np.zeros((2, 2**depth), dtype=np.intp)
    for num_nodes in 2 ** np.arange(depth):
        edges = np.arange(2 * num_nodes + 1) * count // (2 * num_nodes)
        starts, sizes = edges[:-1:2], np.diff(edges[::2])
        ordered = vectors.take(order, axis=1)
        means = np.add.reduceat(ordered, starts, axis=1) / sizes
        spread = np.add.reduceat(
            np.abs(ordered - means.repeat(sizes, axis=1)), starts, axis=1
        )
        split_axes = spread.argmax(axis=0)
        values = ordered[split_axes.repeat(sizes), columns]
        order = order[np.lexsort((order, values, starts.repeat(sizes)))]
        axes[num_nodes : 2 * num_nodes], medians[num_nodes : 2 * num_nodes] = (
            split_axes,
            order[edges[1::2]],
        )
    return order, axes, medians


class BoxIndex:
    """Bounding box hierarchy for radius queries. Each box is its lower, then its upper corner."""

    def __init__(self, boxes: np.ndarray, search: Search) -> None:
        self.search = search
        self.count = boxes.shape[1]
        self.first_leaf = 2 ** split_depth(self.count, 1)
        slots = np.arange(-self.first_leaf, self.first_leaf)
        self.lows, self.highs = np.split(boxes.take(slots, axis=1, mode="clip"), 2)
        for level in reversed(range(split_depth(self.count, 1))):
            nodes = np.arange(2**level, 2 ** (level + 1))
            for corners, combine in ((self.lows, np.minimum), (self.highs, np.maximum)):
                corners[:, nodes] = combine(
                    corners[:, 2 * nodes], corners[:, 2 * nodes + 1]
                )

    def walk(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each box with the queries in range of it; ``radii`` may shrink during traversal."""
        stack = [(1, np.flatnonzero(radii > 0))]
        while stack:
            node, active = stack.pop()
            if self.search.metric.monotone:
                active = active[
                    _within_radius(
                        self._distances(node, queries, active), radii[active]
                    )
                ]
            if not active.size:
                continue
            if node < self.first_leaf:
                stack += [(2 * node + 1, active), (2 * node, active)]
            elif node - self.first_leaf < self.count:
                yield node - self.first_leaf, active

    def match(self, queries: Queries) -> Iterator[Matches]:
        """Match each query to every box that may contain a target within its distance bound."""
        radii = self.search.radius(queries.bounds, queries.enough)
        for box, active in self.walk(queries.vectors, radii):
            yield Matches(active, np.full(active.size, box), np.zeros(active.size))

    def _distances(
        self, node: int, queries: np.ndarray, active: np.ndarray
    ) -> np.ndarray:
        """Compute distances from the active queries to a node's box, in blocks of bounded size."""
        distances = np.empty(active.size)
        step = max(64, _BLOCK_VALUES // len(queries))
        for start in range(0, active.size, step):
            block_vectors = queries.take(active[start : start + step], axis=1)
            closest = np.maximum(block_vectors, self.lows[:, node, None])
            np.minimum(closest, self.highs[:, node, None], out=closest)
            distances[start : start + step] = self.search.metric.arrays(
                block_vectors, closest
            )
        return distances


class PointIndex:
    """K-d tree for nearest-neighbour queries. With ``settle_ties``, the lowest index wins a tie."""

    def __init__(self, targets: np.ndarray, search: Search) -> None:
        self.search, self.count = search, targets.shape[1]
        self.k = min(search.k, self.count)
        # Every leaf holds at least k targets, so a query's own leaf can fill its neighbour list.
        leaf_rows = _SCREENED_LEAF_ROWS if search.metric.screen else _LEAF_ROWS
        self.depth = min(
            _MAX_DEPTH, split_depth(self.count, max(leaf_rows, 2 * search.k))
        )
        self.edges = np.arange(2**self.depth + 1) * self.count // 2**self.depth
        self.order, self.axes, medians = median_splits(targets, self.depth)
        self.cuts = targets[self.axes, medians]
        self.targets = targets.take(self.order, axis=1)
        if self.depth:
            lows = np.minimum.reduceat(self.targets, self.edges[:-1], axis=1)
            highs = np.maximum.reduceat(self.targets, self.edges[:-1], axis=1)
            self.leaves = BoxIndex(np.vstack([lows, highs]), search)

    def match(self, queries: Queries) -> list[Matches]:
        """Return k slots per query, nearest first; those beyond its bound may stay at infinity."""
        leaf_ids = self._homes(queries.vectors)
        # Sort by leaf for memory locality among queries that visit the same leaves.
        leaf_order = np.argsort(leaf_ids, kind="stable")
        vectors = queries.vectors.take(leaf_order, axis=1)
        stop_distances = queries.enough[leaf_order]
        radii = self.search.radius(queries.bounds[leaf_order], stop_distances)
        del queries
        best_distances = np.full((leaf_order.size, self.k), np.inf)
        best_targets = np.full(best_distances.shape, self.count)
        for leaf, query_idx in self._visits(vectors, leaf_ids[leaf_order], radii):
            for active, target_idx, distances in self._compare(
                vectors, radii, leaf, query_idx
            ):
                merged = np.hstack([best_distances[active], distances])
                if self.search.with_ids:
                    candidates = np.hstack(
                        [
                            best_targets[active],
                            np.broadcast_to(target_idx, distances.shape),
                        ]
                    )
                    merged, best_targets[active] = _top_k_with_targets(
                        merged, candidates, self.k
                    )
                else:
                    merged.sort(axis=1)
                best_distances[active] = merged[:, : self.k]
                new_radii = self.search.radius(
                    merged[:, self.k - 1], stop_distances[active]
                )
                radii[active] = np.minimum(radii[active], new_radii)
        return [
            Matches(
                leaf_order.repeat(self.k), best_targets.ravel(), best_distances.ravel()
            )
        ]

    def _homes(self, queries: np.ndarray) -> np.ndarray:
        query_idx = np.arange(queries.shape[1])
        node = np.ones_like(query_idx)
        for _ in range(self.depth):
            node = 2 * node + (queries[self.axes[node], query_idx] >= self.cuts[node])
        return node - 2**self.depth

    def _visits(
        self, queries: np.ndarray, leaf_ids: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with its own queries, then with the other queries still in range."""
        if not self.depth:
            yield 0, np.arange(leaf_ids.size)
            return
        yield from positions_by_value(leaf_ids)
        for leaf, active in self.leaves.walk(queries, radii):
            yield leaf, active[leaf_ids[active] != leaf]

    def _compare(
        self, queries: np.ndarray, radii: np.ndarray, leaf: int, query_idx: np.ndarray
    ) -> Iterator[_Block]:
        """Yield bounded blocks of distances to a leaf's targets, for queries they may improve."""
        metric = self.search.metric
        span = slice(self.edges[leaf], self.edges[leaf + 1])
        target_idx = self.order[span]
        targets = self.targets[:, span]
        step = max(
            64,
            (_SCREENED_BLOCK_VALUES if metric.screen else _BLOCK_VALUES)
            // targets.size,
        )
        for start in range(0, query_idx.size, step):
            block = query_idx[start : start + step]
            block_vectors = queries.take(block, axis=1)
            block_radii = radii[block]
            use_prefilter = (
                metric.screen and block.size * targets.size >= _MIN_SCREENED_VALUES
            )
            if use_prefilter and (
                estimates := metric.screen(block_vectors, targets, block_radii)
            ):
                rows, columns = estimates.shortlist(self.k)
                # With duplicates nearly all pairs pass the prefilter, so a dense pass is faster.
                if 4 * rows.size < block.size * target_idx.size:
                    if rows.size:
                        distances = metric.arrays(
                            block_vectors.take(rows, 1), targets.take(columns, 1)
                        )
                        yield self._as_block(
                            block[rows], target_idx[columns], distances
                        )
                    continue
            distances = metric.arrays(block_vectors[:, None], targets[:, :, None])
            in_range = _within_radius(distances.min(axis=0), block_radii)
            yield block[in_range], target_idx, distances.T[in_range]

    def _as_block(
        self, query_idx: np.ndarray, target_idx: np.ndarray, distances: np.ndarray
    ) -> _Block:
        """Convert pairs sorted by query into a dense block with one padded row per query."""
        columns = np.arange(query_idx.size) - np.searchsorted(query_idx, query_idx)
        rows = np.cumsum(columns == 0) - 1
        shape = (rows[-1] + 1, columns.max() + 1)
        padded_targets = np.full(shape, self.count)
        padded_distances = np.full(shape, np.inf)
        padded_targets[rows, columns], padded_distances[rows, columns] = (
            target_idx,
            distances,
        )
        return query_idx[columns == 0], padded_targets, padded_distances


def _within_radius(distances: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Return a mask of distances in range; an infinite radius also accepts those that overflow."""
    return (distances < radii) | np.isinf(radii)


def _top_k_with_targets(
    distances: np.ndarray, target_idx: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the k smallest distances per row and their targets, breaking ties by lowest index."""
    if k == 1:
        nearest = distances.min(axis=1, keepdims=True)
        tied = np.where(
            distances == nearest, target_idx, np.iinfo(target_idx.dtype).max
        )
        return nearest, tied.min(axis=1, keepdims=True)
    top_k = np.lexsort((target_idx, distances))[:, :k]
    return np.take_along_axis(distances, top_k, axis=1), np.take_along_axis(
        target_idx, top_k, axis=1
    )


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct value with the indices at which it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct, np.split(order, starts[1:]))
