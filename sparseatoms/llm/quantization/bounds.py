"""Nearest-centroid assignment accelerated with norm-of-sum bounds.

The bounds follow Newling and Fleuret, "Fast k-means with accurate bounds" (ICML 2016). Each point
stores an upper bound on the distance to its assigned centroid and, per centroid group, a lower
bound on the distances to the group's other centroids. Stored bounds are never loosened. Each one
records the round in which it was exact and is widened on use by the centroids' net displacement
since that round. Unlike with cumulative drift, movements that cancel out do not weaken the bound.

Distances are compared as exact squared integers. Bounds are rounded conservatively and are only
used to skip unnecessary rescans.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Fixed-point scale of the bounds: the number of steps per unit of distance.
BOUND_STEPS = 16

# Sentinel squared distance for a missing or skipped centroid.
MAX_DISTANCE = np.iinfo(np.int64).max


class Assignment(NamedTuple):
    """Centroid index (`entry`) and distance bounds for each point.

    `lower` and `lower_round` have an extra trailing axis for the centroid groups.
    """

    entry: np.ndarray
    upper: np.ndarray
    upper_round: np.ndarray
    lower: np.ndarray
    lower_round: np.ndarray


class CodebookHistory:
    """One codebook across all rounds, latest last, with shape (rounds, centroids, dimensions)."""

    def __init__(self, codebooks: np.ndarray, group_size: int):
        self._round = len(codebooks) - 1
        self._entries = codebooks[-1]
        self._group_size = group_size
        self._group_starts = np.arange(0, len(self._entries), group_size)
        self._displacements = _distance_upper_bound(
            _squared_norms(codebooks - self._entries)
        )
        self._largest = np.maximum.reduceat(
            self._displacements, self._group_starts, axis=1
        )

    def errors(self, points: np.ndarray, centroid_ids: np.ndarray) -> np.ndarray:
        """Return each point's squared distance to the given centroid of the current codebook."""
        return _squared_norms(points - self._entries[centroid_ids])

    def assign(self, points: np.ndarray) -> Assignment:
        """Assign each point to its nearest centroid by exhaustive search."""
        shape = len(points), len(self._group_starts)
        state = Assignment(
            *np.zeros((3, len(points)), np.int64), *np.zeros((2, *shape), np.int64)
        )
        self._rescan(points, state, np.arange(len(points)), np.ones(shape, bool))
        return state

    def reassign(self, points: np.ndarray, state: Assignment) -> None:
        """Update an assignment in place, rescanning only groups that the bounds cannot prune.

        A group is pruned only if it is strictly farther, since a lower index could win a tie.
        """
        lower = state.lower - self._group_moves(state.lower_round)
        upper = state.upper + self._displacements[state.upper_round, state.entry]
        rows = np.flatnonzero(lower.min(axis=1) <= upper)
        state.upper[rows] = _distance_upper_bound(
            self.errors(points[rows], state.entry[rows])
        )
        state.upper_round[rows] = self._round
        scan_mask = lower[rows] <= state.upper[rows, None]
        needs_rescan = scan_mask.any(axis=1)
        self._rescan(
            points[rows[needs_rescan]],
            state,
            rows[needs_rescan],
            scan_mask[needs_rescan],
        )

    def _rescan(
        self,
        points: np.ndarray,
        state: Assignment,
        rows: np.ndarray,
        scan_mask: np.ndarray,
    ) -> None:
        """Assign each point to the nearest of its own centroid and those in `scan_mask` groups."""
        point_idx = np.arange(len(rows))
        prev_ids = state.entry[rows]
        best_ids, best_sq, second_sq = np.full(
            (3, len(self._group_starts), len(rows)), MAX_DISTANCE
        )
        prev_idx = prev_ids // self._group_size, point_idx
        best_ids[prev_idx], best_sq[prev_idx] = prev_ids, self.errors(points, prev_ids)
        for group, start in enumerate(self._group_starts):
            selected = np.flatnonzero(scan_mask[:, group])
            centroids = self._entries[start : start + self._group_size]
            idx = (group, selected)
            offsets, best_sq[idx], second_sq[idx] = _find_two_nearest(
                points[selected], centroids
            )
            best_ids[idx] = start + offsets
        nearest = best_sq.argmin(axis=0), point_idx
        state.entry[rows] = best_ids[nearest]
        state.upper[rows], state.upper_round[rows] = (
            _distance_upper_bound(best_sq[nearest]),
            self._round,
        )

        best_sq[nearest] = second_sq[nearest]
        exact = _distance_lower_bound(best_sq.T)
        # Merge a replaced centroid into its group's bound, which may date from an earlier round.
        merged = np.minimum(
            state.lower[rows], exact - self._group_moves(state.lower_round[rows])
        )
        state.lower[rows] = np.where(scan_mask, exact, merged)
        state.lower_round[rows] = np.where(
            scan_mask, self._round, state.lower_round[rows]
        )

    def _group_moves(self, since_round: np.ndarray) -> np.ndarray:
        """Return each group's maximum centroid displacement since the given round."""
        return self._largest[since_round, np.arange(len(self._group_starts))]


def _find_two_nearest(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each point's nearest centroid index and its two smallest squared distances.

    Ties go to the lowest index. Distances are computed as |p|^2 - 2 * dot(p, c) + |c|^2 to avoid
    materializing all pairwise differences.
    """
    sq_dists = np.einsum("ec,cp->ep", -2 * centroids, np.ascontiguousarray(points.T))
    sq_dists += _squared_norms(centroids)[:, None]
    sq_dists += _squared_norms(points)
    nearest = sq_dists.argmin(axis=0), np.arange(len(points))
    best_sq, sq_dists[nearest] = sq_dists[nearest], MAX_DISTANCE
    return nearest[0], best_sq, sq_dists.min(axis=0)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _distance_upper_bound(sq_dists: np.ndarray) -> np.ndarray:
    return np.ceil(np.sqrt(sq_dists) * (BOUND_STEPS + 1e-12)).astype(np.int64)


def _distance_lower_bound(sq_dists: np.ndarray) -> np.ndarray:
    return np.floor(np.sqrt(sq_dists) * (BOUND_STEPS - 1e-12)).astype(np.int64)
