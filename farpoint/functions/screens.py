"""Prefilters that prune most pairs from a search using cheap, error-bounded distance estimates.

Every pair that could affect the result is kept and its exact distance computed, so prefiltering
never changes a result. Matrices have one row per coordinate and one column per vector.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_GRID_STEPS = 2**16 - 1
# Number of 16-bit values that fit in the CPU cache.
_CACHED_VALUES = 2**18
# Relative error tolerance per coordinate, several times the error of a single rounding.
_FLOAT32_ERROR = 2.0**-22
_FLOAT64_ERROR = 2.0**-50
# Avoids pruning pairs whose Euclidean distances tie after rounding to nine decimals.
_ROUNDING_MARGIN = 4e-9
# Squaring a larger length risks float32 overflow.
_MAX_LENGTH = 1e18


class Estimates(NamedTuple):
    """Approximate distances on a prefilter-specific scale, which may differ per query.

    Attributes:
        values: matrix with one row per query and one column per target.
        errors: absolute error bound for each query's values.
        radii: search radius of each query, on the same scale.
    """

    values: np.ndarray
    errors: np.ndarray
    radii: np.ndarray

    def shortlist(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return query and target indices of pairs that may be within the radius and the top k."""
        limits = self.radii + self.errors
        query_idx = np.flatnonzero(self.values.min(axis=1) <= limits)
        values = self.values[query_idx]
        limits = np.minimum(
            limits[query_idx],
            _kth_smallest_upper_bound(values, k) + 2 * self.errors[query_idx],
        )
        limits = np.minimum(limits, values.max(initial=0)).astype(values.dtype)
        rows, target_idx = np.divmod(
            np.flatnonzero(values <= limits[:, None]), values.shape[1]
        )
        return query_idx[rows], target_idx


def on_grid(
    queries: np.ndarray, targets: np.ndarray, radii: np.ndarray
) -> Estimates | None:
    """Estimate Manhattan distances by quantizing the targets' bounding box to a 16-bit grid.

    Uses ``|a - b| = a + b - 2 * min(a, b)``; intermediate overflow is safe because the final result
    fits. A query's distance to the box is the same for all targets, so it is subtracted from the
    radius.
    """
    low = targets.min(axis=1, keepdims=True)
    high = targets.max(axis=1, keepdims=True)
    clipped = np.minimum(np.maximum(queries, low), high)
    span = (high - low).sum()
    box_distances = np.abs(queries - clipped).sum(axis=0)
    steps = _GRID_STEPS - len(targets)
    if not (
        steps > 0
        and span > 1 / _MAX_LENGTH
        and span + box_distances.max() < _MAX_LENGTH
    ):
        return None
    steps_per_unit = steps / span
    offsets = box_distances * steps_per_unit
    (a, a_errors), (b, b_errors) = (
        _quantize((v - low) * steps_per_unit) for v in (clipped, targets)
    )
    values = np.empty((a.shape[1], b.shape[1]), np.uint16)
    chunk_size = 1 + _CACHED_VALUES // b.size
    for start in range(0, len(values), chunk_size):
        chunk = slice(start, start + chunk_size)
        np.add.reduce(
            np.minimum(a[:, chunk, None], b[:, None, :]), axis=0, out=values[chunk]
        )
    values += values
    np.subtract(b.sum(axis=0, dtype=np.uint16), values, out=values)
    values += a.sum(axis=0, dtype=np.uint16)[:, None]
    errors = (
        a_errors
        + b_errors.max()
        + (len(targets) + 4) * (offsets + steps) * _FLOAT64_ERROR
    )
    return Estimates(values, errors, radii * steps_per_unit - offsets)


def by_dot_product(
    queries: np.ndarray, targets: np.ndarray, radii: np.ndarray
) -> Estimates | None:
    """Estimate squared Euclidean distances with a single float32 matrix product.

    Vectors are centred on the targets' mean. A query's squared norm is the same for all targets, so
    it is subtracted from the squared radius.
    """
    centroid = targets.mean(axis=1, keepdims=True)
    a, b = queries - centroid, targets - centroid
    a_sq_norms = np.einsum("ij,ij->j", a, a)
    b_sq_norms = np.einsum("ij,ij->j", b, b)
    max_dists = np.sqrt(a_sq_norms) + np.sqrt(b_sq_norms.max()) + _ROUNDING_MARGIN
    if not max_dists.max() < _MAX_LENGTH:
        return None
    values = a.astype(np.float32).T @ (-2 * b).astype(np.float32)
    values += b_sq_norms.astype(np.float32)
    errors = max_dists * (
        (len(targets) + 4) * _FLOAT32_ERROR * max_dists + _ROUNDING_MARGIN
    )
    return Estimates(values, errors, radii**2 - a_sq_norms)


def _quantize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest grid point and its L1 quantization error."""
    rounded = np.rint(vectors)
    return rounded.astype(np.uint16), np.abs(vectors - rounded).sum(axis=0)


def _kth_smallest_upper_bound(values: np.ndarray, k: int) -> np.ndarray:
    """Return an upper bound on each row's k-th smallest value, using minima of disjoint subsets."""
    if k == 1:
        return values.min(axis=1)
    while (half := values.shape[1] // 2) >= 4 * k:
        values = np.minimum(values[:, :half], values[:, -half:])
    return np.sort(values, axis=1)[:, k - 1]
