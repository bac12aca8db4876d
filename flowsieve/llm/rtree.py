"""An R-tree over count vectors for finding candidate sets that may meet a Jaccard similarity threshold.

A set's tokens are hashed into buckets, and each bucket count is a coordinate. The intersection size of
two sets is at most the sum of their element-wise minima. The same sum against a bounding box's upper
corner bounds the intersection size for every set inside the box.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

GROUPS = 256

_FANOUT = 16


class CountTree:
    """A bulk-loaded R-tree. Each level stores the upper corner and minimum set size of each bounding box."""

    def __init__(self, points: np.ndarray) -> None:
        sizes = points.sum(axis=1)
        self._order = _bulk_load_order(
            np.column_stack([sizes, points]), np.arange(len(points))
        )
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > _FANOUT:
            upper_corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), _FANOUT)
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(upper_corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                ),
            )

    def search(self, point: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return indices of points whose upper bound meets the threshold, by descending slack. No false negatives."""
        query_size = point.sum()
        nodes = np.zeros(1, np.int64)
        for upper_corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            overlap = np.minimum(upper_corners[nodes], point).sum(axis=1)
            slack = (
                overlap * threshold.denominator
                - (query_size + min_sizes[nodes] - overlap) * threshold.numerator
            )
            nodes = nodes[slack >= 0]
            slack = slack[slack >= 0]
        return self._order[nodes[np.argsort(-slack, kind="stable")]]


def _bulk_load_order(coordinates: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for tight bounding boxes by recursively splitting on the dimension with the largest range."""
    if len(indices) <= _FANOUT:
        return indices
    points = coordinates[indices]
    indices = indices[
        np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")
    ]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _bulk_load_order(coordinates, indices[:split]),
            _bulk_load_order(coordinates, indices[split:]),
        ]
    )
