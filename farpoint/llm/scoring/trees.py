"""Per-class Huffman trees that encode each subword as a short sequence of binary decisions."""

from __future__ import annotations

import heapq

import numpy as np

from farpoint.llm.batches import RaggedArray


def build_class_trees(
    frequencies: np.ndarray, classes: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the path of each token id and the log odds of branch 1 at each internal node.

    ``frequencies`` must be positive. A path lists ``2 * node + branch`` for every ancestor of the
    token. Frequent tokens have short paths, and the only token in a class has an empty path.
    """
    num_leaves, log_odds = len(frequencies), []
    parent_edges = np.full(2 * num_leaves, -1, np.int32)
    for class_id in np.unique(classes):
        token_ids = np.flatnonzero(classes == class_id)
        heap = sorted(zip(frequencies[token_ids].tolist(), token_ids.tolist()))
        while len(heap) > 1:
            (left_freq, left), (right_freq, right) = heapq.heappop(heap), heapq.heappop(
                heap
            )
            node = len(log_odds)
            parent_edges[left], parent_edges[right] = 2 * node, 2 * node + 1
            log_odds.append(np.log(right_freq / left_freq))
            heapq.heappush(heap, (left_freq + right_freq, num_leaves + node))

    levels = [parent_edges[:num_leaves]]
    while (levels[-1] >= 0).any():
        levels.append(
            np.where(levels[-1] >= 0, parent_edges[num_leaves + levels[-1] // 2], -1)
        )
    paths = np.stack(levels, axis=1)
    return RaggedArray.of_lengths(
        paths[paths >= 0], (paths >= 0).sum(axis=1)
    ), np.array(log_odds)
