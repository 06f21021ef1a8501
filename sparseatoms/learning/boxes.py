"""Exact top-k column search per row, using bounding boxes to prune most candidates.

Each column is a point with one coordinate per code, and a row's score is linear in that point, so
a corner of a bounding box gives an upper bound on the scores of all points inside. Each row visits
boxes in descending order of that bound and stops at the first one that cannot improve its top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Relative tolerance added to each term of a bound, to cover rounding error in the bound or score.
BOUND_SLACK = 1e-12

MIN_BOX_COLUMNS = 8


class TopKColumns(NamedTuple):
    """The top k columns for each row, by descending score. Empty slots have a score of -inf."""

    ids: np.ndarray
    scores: np.ndarray


class ColumnBoxIndex:
    """An index of n column `points` in bounding boxes of size O(sqrt(n)). `ids` must be ascending."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        box_size = max(math.isqrt(len(ids)) // 2, MIN_BOX_COLUMNS)
        boxes = list(_split(points, np.arange(len(ids)), box_size))
        self.n_boxes = len(boxes)
        self._ids = ids
        self._points = points
        self._members = np.array([np.resize(box, box_size) for box in boxes])
        self._is_repeat = np.arange(box_size) >= np.array([[len(box)] for box in boxes])
        box_points = points[self._members]
        slack = BOUND_SLACK * np.abs(box_points).max(axis=1)
        self._lows = box_points.min(axis=1) - slack
        self._highs = box_points.max(axis=1) + slack

    def improve(
        self,
        top_k: TopKColumns,
        weights: np.ndarray,
        excluded: tuple[np.ndarray, np.ndarray],
        min_score: float,
    ) -> None:
        """Update `top_k` in place with columns scoring above `min_score`. Break ties by lowest id.

        `weights` holds each row's atom entries. `excluded` holds parallel arrays of row indices
        and column ids to skip.
        """
        n_columns, active_rows = len(self._ids), np.arange(len(weights))
        excluded_keys = np.sort(
            excluded[0] * n_columns + np.searchsorted(self._ids, excluded[1])
        )
        excluded_keys = np.append(excluded_keys, len(weights) * n_columns)
        bounds = (
            weights.clip(min=0) @ self._highs.T + weights.clip(max=0) @ self._lows.T
        )
        while len(active_rows):
            box = bounds[active_rows].argmax(axis=1)
            bound = bounds[active_rows, box]
            can_improve = (bound > min_score) & (bound >= top_k.scores[active_rows, -1])
            active_rows, box = active_rows[can_improve], box[can_improve]
            bounds[active_rows, box], col_indices = -np.inf, self._members[box]

            factors = zip(weights.T, self._points.T, strict=True)
            scores = sum(
                atom[active_rows, None] * code[col_indices] for atom, code in factors
            )
            cell_keys = active_rows[:, None] * n_columns + col_indices
            is_excluded = (
                excluded_keys[np.searchsorted(excluded_keys, cell_keys)] == cell_keys
            )
            scores[is_excluded | self._is_repeat[box] | (scores <= min_score)] = -np.inf
            ids = np.hstack([top_k.ids[active_rows], self._ids[col_indices]])
            scores = np.hstack([top_k.scores[active_rows], scores])
            top_indices = np.lexsort((ids, -scores))[:, : top_k.ids.shape[1]]
            top_k.ids[active_rows] = np.take_along_axis(ids, top_indices, axis=1)
            top_k.scores[active_rows] = np.take_along_axis(scores, top_indices, axis=1)


def _split(
    points: np.ndarray, indices: np.ndarray, box_size: int
) -> Iterator[np.ndarray]:
    """Recursively bisect `indices` along the widest dimension into groups of at most `box_size`."""
    if len(indices) <= box_size:
        yield indices
        return
    sorted_indices = indices[
        np.argsort(points[indices, np.ptp(points[indices], axis=0).argmax()])
    ]
    split_index = -(-len(indices) // (2 * box_size)) * box_size
    yield from _split(points, sorted_indices[:split_index], box_size)
    yield from _split(points, sorted_indices[split_index:], box_size)
