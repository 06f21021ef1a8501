"""The in-memory part of the index, shipped to every task: centroids and their search graph.

All points lie on the unit sphere, where maximizing the inner product minimizes the distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from sparseatoms.llm.words import expand_runs

# Maximum number of child clusters per split, and k-means iterations per split.
BRANCHING_FACTOR = 64
SPLIT_STEPS = 8

# Number of nearest neighbours each centroid links to, and the beam width of the graph search.
GRAPH_DEGREE = 16
BEAM_WIDTH = 20

# Number of inner products held in memory per block.
BLOCK_PRODUCTS = 1 << 22


def fit_balanced_centroids(
    points: np.ndarray, n_lists: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit at most `n_lists` centroids with similar cluster sizes, using hierarchical k-means.

    Centroids of the same branch are contiguous, so adjacent centroids tend to be close.
    """
    n_lists = min(n_lists, len(points))
    if n_lists <= 1:
        return _normalize_centroids(points.sum(axis=0, keepdims=True), points[:1])
    n_clusters = (
        n_lists
        if n_lists <= BRANCHING_FACTOR
        else min(-(-n_lists // BRANCHING_FACTOR), BRANCHING_FACTOR)
    )
    bounds = np.arange(n_clusters + 1) * n_lists // n_clusters
    labels = _balanced_kmeans_split(
        points, np.diff(bounds * len(points) // n_lists), rng
    )
    allocations = enumerate(np.diff(bounds))
    return np.vstack(
        [fit_balanced_centroids(points[labels == k], n, rng) for k, n in allocations]
    )


def assign_posting_lists(
    points: np.ndarray, centroids: np.ndarray, max_replicas: int, ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroids, closest first, and a mask of its assigned lists.

    A point is assigned to its nearest centroid and to those at most `ratio` times as far. A
    centroid is skipped if it is closer to an already assigned centroid than to the point, since the
    same queries probe both lists.
    """
    nearest, products = _find_nearest_centroids(points, centroids, max_replicas)
    distances = _distances(products)
    assigned = distances <= ratio * distances[:, :1]
    for rank in range(1, nearest.shape[1]):
        closer_centroids = centroids[nearest[:, :rank]]
        similarity = np.einsum(
            "pkd,pd->pk", closer_centroids, centroids[nearest[:, rank]]
        )
        assigned[:, rank] &= ~(
            (similarity > products[:, rank, None]) & assigned[:, :rank]
        ).any(axis=1)
    return nearest, assigned


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbour graph over the centroids, in compressed sparse row (CSR) format.

    Centroid i represents `sizes[i]` rows and has edges to `targets[offsets[i]:offsets[i + 1]]`.
    """

    centroids: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, sizes: np.ndarray) -> CentroidGraph:
        """Build an undirected graph. An edge from each centroid to the next keeps it connected."""
        n = len(centroids)
        nodes = np.arange(len(centroids))[:, None]
        neighbours = np.hstack(
            [
                _find_nearest_centroids(centroids, centroids, GRAPH_DEGREE + 1)[0],
                (nodes + 1) % n,
            ]
        )
        sources, targets = np.divmod(
            np.union1d(nodes * n + neighbours, neighbours * n + nodes), n
        )
        return cls(
            centroids, sizes, np.searchsorted(sources, np.arange(n + 1)), targets
        )

    def select(
        self, queries: np.ndarray, n_rows: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, posting list) pairs to probe, ordered by query.

        A query's base distance is the smallest radius whose centroids represent `n_rows` rows. It
        probes every list whose centroid is within `ratio` times that distance. A beam search first
        finds the nearest centroids, then the traversal expands outward to that limit.
        """
        n = len(self.centroids)
        entry_points = np.arange(0, n, max(math.isqrt(n) // 4, 1))
        is_visited = np.zeros(len(queries) * n, bool)
        pairs = np.zeros(0, np.int64)
        distance = np.zeros(0)
        is_open = np.zeros(0, bool)
        frontier = (np.arange(len(queries))[:, None] * n + entry_points).ravel()
        while True:
            frontier = np.sort(frontier[~is_visited[frontier]])
            frontier = frontier[np.diff(frontier, prepend=-1) > 0]
            is_visited[frontier] = True
            pairs = np.append(pairs, frontier)
            distance = np.concatenate([distance, *self._distances(queries, frontier)])
            is_open = np.append(is_open, np.ones(len(frontier), bool))

            # No distance exceeds 2, so this sorts by query and then by distance.
            order = np.argsort(4.0 * (pairs // n) + distance, kind="stable")
            pairs = pairs[order]
            distance = distance[order]
            is_open = is_open[order]
            query_idx, node = np.divmod(pairs, n)
            starts = np.searchsorted(query_idx, np.arange(len(queries)))
            max_distance = ratio * self._base_distances(node, distance, starts, n_rows)
            in_range = distance <= max_distance[query_idx]
            in_beam = np.arange(len(pairs)) < starts[query_idx] + BEAM_WIDTH
            is_beam_active = np.logical_or.reduceat(is_open & in_beam, starts)[
                query_idx
            ]
            to_expand = is_open & (in_beam | (in_range & ~is_beam_active))
            if not to_expand.any():
                return query_idx[in_range], node[in_range]
            frontier = self._linked(query_idx[to_expand], node[to_expand])
            keep = in_beam | in_range
            pairs = pairs[keep]
            distance = distance[keep]
            is_open = (is_open & ~to_expand)[keep]

    def _distances(
        self, queries: np.ndarray, pairs: np.ndarray
    ) -> Iterator[np.ndarray]:
        for block in _blocks(len(pairs), queries.shape[1] * 16):
            query_idx, node = np.divmod(pairs[block], len(self.centroids))
            yield _distances(
                np.einsum("pd,pd->p", queries[query_idx], self.centroids[node])
            )

    def _base_distances(
        self, node: np.ndarray, distance: np.ndarray, starts: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Return each query's base distance, or infinity if its centroids cover too few rows.

        Expects each query's candidate centroids to be sorted by distance.
        """
        cumulative_sizes = np.append(0, np.cumsum(self.sizes[node]))
        cutoff = (
            np.searchsorted(cumulative_sizes, cumulative_sizes[starts] + n_rows) - 1
        )
        has_enough_rows = cutoff < np.append(starts[1:], len(node))
        return np.where(
            has_enough_rows, distance[np.minimum(cutoff, len(node) - 1)], np.inf
        )

    def _linked(self, query_idx: np.ndarray, node: np.ndarray) -> np.ndarray:
        src, edge = expand_runs(self.offsets[node + 1] - self.offsets[node])
        return (
            query_idx[src] * len(self.centroids)
            + self.targets[self.offsets[node][src] + edge]
        )


def _balanced_kmeans_split(
    points: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return each point's cluster label, using k-means constrained to exactly these sizes."""
    centroids = points[rng.choice(len(points), len(sizes), replace=False)]
    for _ in range(SPLIT_STEPS):
        labels = _assign_with_capacity(points @ centroids.T, sizes)
        membership = labels == np.arange(len(sizes))[:, None]
        centroids = _normalize_centroids(
            membership.astype(points.dtype) @ points, centroids
        )
    return labels


def _assign_with_capacity(products: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each point to the nearest cluster with remaining capacity.

    Each cluster accepts its closest points first. Rejected points retry in the next round.
    """
    labels = np.zeros(len(products), np.int64)
    pending = np.arange(len(products))
    while len(pending):
        nearest = np.where(capacity > 0, products[pending], -np.inf).argmax(axis=1)
        order = np.lexsort((-products[pending, nearest], nearest))
        pending, nearest = pending[order], nearest[order]
        accepted = (
            np.arange(len(nearest)) - np.searchsorted(nearest, nearest)
            < capacity[nearest]
        )
        labels[pending[accepted]] = nearest[accepted]
        capacity = capacity - np.bincount(nearest[accepted], minlength=len(capacity))
        pending = pending[~accepted]
    return labels


def _normalize_centroids(sums: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.divide(sums, norms, out=fallback.copy(), where=norms > 0)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's `n` nearest centroids, closest first, and the matching inner products."""
    shape = len(points), min(n, len(centroids))
    nearest = np.zeros(shape, np.int64)
    top_products = np.zeros(shape, points.dtype)
    for block in _blocks(len(points), len(centroids)):
        products = points[block] @ centroids.T
        row_idx = np.arange(len(products))
        for rank in range(shape[1]):
            nearest[block, rank] = best = products.argmax(axis=1)
            top_products[block, rank], products[row_idx, best] = (
                products[row_idx, best],
                -np.inf,
            )
    return nearest, top_products


def _blocks(n_rows: int, row_size: int) -> Iterator[slice]:
    step = max(BLOCK_PRODUCTS // row_size, 1)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _distances(products: np.ndarray) -> np.ndarray:
    """Convert inner products to distances, with a small positive floor to absorb rounding error."""
    return np.sqrt(np.maximum(2 - 2 * products, 1e-6))
