"""Exact integer inner products using lookup tables (the Method of Four Russians).

Each candidate vector is split into groups of eight dimensions, and each group into bit planes: one
byte holds the same bit of all eight values. For every group, an anchor precomputes the sums of all
256 subsets of its own eight values. A plane's byte indexes the subset sum that the plane
contributes, so the inner product is the sum of the lookups, each shifted by its bit position. No
multiplication is needed.
"""

from __future__ import annotations

import numpy as np

from farpoint.llm.batches import RaggedArray, concat_ranges

GROUP_SIZE = 8


def pack_planes(vectors: RaggedArray, num_planes: int) -> RaggedArray:
    """Pack each group of each vector into ``num_planes`` bytes, in two's complement, sign plane first."""
    group_counts = -(-vectors.lengths // GROUP_SIZE)
    padded = np.zeros(GROUP_SIZE * group_counts.sum(), np.int64)
    padded[
        concat_ranges(
            GROUP_SIZE * (np.cumsum(group_counts) - group_counts), vectors.lengths
        )
    ] = vectors.values
    plane_bytes = [
        np.packbits((padded >> bit) & 1, bitorder="little") for bit in range(num_planes)
    ]
    return RaggedArray.of_lengths(
        np.stack(plane_bytes[::-1], axis=1).ravel(), group_counts * num_planes
    )


def reshape_by_group(rows: RaggedArray, group_size: int) -> np.ndarray:
    """Reshape ragged rows into a zero-padded array of shape ``(num_groups, group_size, num_rows)``."""
    num_rows = len(rows.lengths)
    num_groups = -(-rows.lengths.max() // group_size)
    padded = np.zeros(num_rows * num_groups * group_size, rows.values.dtype)
    padded[
        concat_ranges(num_groups * group_size * np.arange(num_rows), rows.lengths)
    ] = rows.values
    return np.ascontiguousarray(
        padded.reshape(num_rows, num_groups, group_size).transpose(1, 2, 0)
    )


class SubsetSums:
    """Subset-sum lookup tables for a batch of anchors, indexed by group, subset and anchor."""

    def __init__(self, anchors: RaggedArray) -> None:
        values = reshape_by_group(anchors, GROUP_SIZE)
        # Upper bound on the sum of lookups in one plane; usually small enough for 16-bit tables.
        self._most = int(np.abs(values).sum(axis=(0, 1)).max())
        self._tables = np.zeros(
            (len(values), 2**GROUP_SIZE, values.shape[2]),
            _smallest_int_dtype(self._most),
        )
        for bit in range(GROUP_SIZE):
            sums_with_bit = self._tables[:, : 2**bit] + values[:, None, bit]
            self._tables[:, 2**bit : 2 ** (bit + 1)] = sums_with_bit

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Return the inner products, with one row per candidate and one column per anchor.

        ``codes`` is the output of ``pack_planes``, arranged by ``reshape_by_group``. Partial sums
        may overflow and wrap around, but every product that fits in 64 bits is still exact.
        """
        _, num_planes, num_candidates = codes.shape
        shape = (num_candidates, self._tables.shape[2])
        scores = np.zeros(shape, _smallest_int_dtype(self._most << num_planes))
        plane_sum, lookup_buffer = np.empty((2, *shape), self._tables.dtype)
        for plane in range(num_planes):
            plane_sum.fill(0)
            for table, plane_bytes in zip(self._tables, codes[:, plane]):
                plane_sum += table.take(
                    plane_bytes, axis=0, out=lookup_buffer, mode="clip"
                )
            scores <<= 1
            scores += plane_sum if plane else -plane_sum
        return scores


def _smallest_int_dtype(magnitude: int) -> type[np.signedinteger]:
    return (
        np.int16 if magnitude < 2**15 else np.int32 if magnitude < 2**31 else np.int64
    )
