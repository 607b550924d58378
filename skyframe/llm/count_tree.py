"""An R-tree over count vectors that generates candidates for set similarity search.

Tokens are hashed into groups, and each set is represented by its vector of counts per group. The overlap of two sets
is at most the sum of their element-wise minima. Computed against the upper corner of a node's bounding box, that sum
is an upper bound for every set in the subtree.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from skyframe.llm import arrays

GROUPS = 64
_FANOUT = 8


def count_vectors(
    offsets: np.ndarray, tokens: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Build one count vector per set. A token of weight ``n`` represents ``n`` tokens that always co-occur."""
    points = np.zeros((len(offsets) - 1, GROUPS), np.int32)
    np.add.at(
        points,
        (arrays.row_indices(offsets), arrays.mix64(tokens) % GROUPS),
        weights.astype(np.int32),
    )
    return points


def is_similar(overlap, size_sum, threshold: Fraction):
    """Check whether an overlap meets a Jaccard threshold using integer arithmetic. Accepts arrays or columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


class CountTree:
    """A bulk-loaded R-tree. Each node stores its bounding box's upper corner and its subtree's minimum set size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._order = _leaf_order(points, np.arange(len(points)))
        corners = points[self._order]
        sizes = sizes[self._order]
        self._levels = [(corners, sizes)]
        while len(sizes) > _FANOUT:
            child_starts = np.arange(0, len(sizes), _FANOUT)
            corners = np.maximum.reduceat(corners, child_starts)
            sizes = np.minimum.reduceat(sizes, child_starts)
            self._levels.insert(0, (corners, sizes))

    def search(
        self, points: np.ndarray, sizes: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, indexed set) pairs whose similarity upper bound meets the threshold, ordered by query."""
        queries = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        for corners, min_sizes in self._levels:
            n_children = np.minimum(_FANOUT, len(min_sizes) - nodes * _FANOUT)
            queries = np.repeat(queries, n_children)
            nodes = arrays.concat_ranges(nodes * _FANOUT, n_children)
            max_overlap = np.minimum(points[queries], corners[nodes]).sum(axis=1)
            is_candidate = is_similar(
                max_overlap,
                sizes[queries] + np.maximum(min_sizes[nodes], max_overlap),
                threshold,
            )
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
        return queries, self._order[nodes]


def _leaf_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for bulk loading by recursively splitting along the widest axis at subtree boundaries."""
    if len(indices) <= _FANOUT:
        return indices
    indices = indices[
        np.argsort(points[indices, np.ptp(points[indices], axis=0).argmax()])
    ]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [_leaf_order(points, indices[:split]), _leaf_order(points, indices[split:])]
    )
