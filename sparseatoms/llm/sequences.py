"""Shared utilities for the sequence labellers: packed sequences, hashed features and Adam."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from sparseatoms.llm.words import run_starts, expand_runs


class PackedSequences:
    """Variable-length sequences packed so that each time step is one vectorized operation.

    The elements of each step are contiguous, longest sequence first. There is no padding, so a very
    long sequence costs only its own length. `forward` and `backward` hold each element's packed
    index for forward and reverse traversal.
    """

    def __init__(self, lengths: np.ndarray):
        sequence_ids, positions = expand_runs(lengths)
        rank = np.argsort(np.argsort(-lengths, kind="stable"))[sequence_ids]
        batch_sizes = np.bincount(positions)
        starts = run_starts(batch_sizes)
        self.forward = starts[positions] + rank
        self.backward = starts[lengths[sequence_ids] - 1 - positions] + rank
        self._widths = batch_sizes.tolist()

    def steps(self) -> Iterator[tuple[slice | None, slice]]:
        """Yield (previous, current) slices per time step. Previous is None for the first step."""
        prev_start, start = 0, 0
        for size in self._widths:
            yield slice(prev_start, prev_start + size) if start else None, slice(
                start, start + size
            )
            prev_start, start = start, start + size


@dataclass(frozen=True)
class FeatureBags:
    """Sparse hashed features in COO format: entry i assigns `buckets[i]` to row `rows[i]`."""

    n_rows: int
    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def times(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row's feature embeddings."""
        sums = [
            np.bincount(self.rows, column[self.buckets] * self.values, self.n_rows)
            for column in embeddings.T
        ]
        return np.stack(sums, axis=1).astype(embeddings.dtype)

    def gradient(self, grad_output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient for the embedding rows that were used, and their indices."""
        used_buckets, inverse = np.unique(self.buckets, return_inverse=True)
        return (
            FeatureBags(len(used_buckets), inverse, self.rows, self.values).times(
                grad_output
            ),
            used_buckets,
        )


@dataclass(frozen=True)
class FeatureSpans:
    """Like `FeatureBags`, but entry i assigns feature `buckets[i]` to rows `firsts[i]:ends[i]`."""

    n_rows: int
    buckets: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray

    def times(self, embeddings: np.ndarray) -> np.ndarray:
        n_edges = self.n_rows + 1
        deltas = [
            np.bincount(self.firsts, column, n_edges)
            - np.bincount(self.ends, column, n_edges)
            for column in embeddings.T[:, self.buckets]
        ]
        return np.cumsum(deltas, axis=1).T[:-1].astype(embeddings.dtype)

    def gradient(self, grad_output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        used_buckets, inverse = np.unique(self.buckets, return_inverse=True)
        prefix_sums = np.pad(
            np.cumsum(grad_output.T, axis=1, dtype=float), [(0, 0), (1, 0)]
        )
        sums = [
            np.bincount(inverse, row[self.ends] - row[self.firsts])
            for row in prefix_sums
        ]
        return np.stack(sums, axis=1).astype(grad_output.dtype), used_buckets


class Adam:
    """Adam optimizer that updates one weight array in place, optionally only in selected rows."""

    def __init__(self, weights: np.ndarray):
        self._weights = weights
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._n_steps = 0

    def step(
        self, lr: float, gradient: np.ndarray, rows: np.ndarray | None = None
    ) -> None:
        rows = slice(None) if rows is None else rows
        self._n_steps += 1
        self._mean[rows] = first_moment = 0.9 * self._mean[rows] + 0.1 * gradient
        self._square[rows] = second_moment = (
            0.99 * self._square[rows] + 0.01 * gradient**2
        )
        denominator = np.sqrt(second_moment / (1 - 0.99**self._n_steps)) + 1e-6
        self._weights[rows] -= (
            lr * first_moment / (1 - 0.9**self._n_steps) / denominator
        )
