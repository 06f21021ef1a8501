"""Batched forward-backward inference for a linear-chain conditional random field (CRF).

Long sequences are split into chunks that are processed in parallel. Messages are then propagated
across chunk boundaries until they converge. The influence of the initial state decays quickly, so
this takes few steps, and the result matches a single full pass up to floating-point error.
"""

from __future__ import annotations

from itertools import islice

import numpy as np

from sparseatoms.llm.sequences import PackedSequences
from sparseatoms.llm.words import expand_runs

STRETCH = 512

# Relative tolerance for message convergence, in multiples of machine epsilon.
ROUNDINGS = 8


class Posterior:
    """The posterior distribution over labels, given emission and transition scores.

    `marginals` holds the probability of each label at each position, given the whole sequence.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
    ):
        positions = expand_runs(lengths)[1]
        chunk_starts = np.flatnonzero(positions % STRETCH == 0)
        self._packed = packed = PackedSequences(
            np.diff(chunk_starts, append=len(positions))
        )
        self._follows = np.append(positions > 0, False)
        self._moves = np.exp(transitions - transitions.max())
        self._own = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        self._from_left = self._messages(self._moves, packed.forward)
        self._from_right = self._messages(self._moves.T, packed.backward)
        boundaries = chunk_starts[self._follows[chunk_starts]]
        self._carry(self._from_left, self._moves, boundaries, 1)
        self._carry(self._from_right, self._moves.T, boundaries - 1, -1)
        joint = self._from_left * self._own * self._from_right
        self.marginals = joint / joint.sum(axis=1, keepdims=True)

    def gradients(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return emission and transition gradients of the negative log-likelihood of `labels`."""
        one_hot = np.eye(len(self._moves), dtype=self._own.dtype)[labels]
        next_idx = np.flatnonzero(self._follows)
        left = (self._from_left * self._own)[next_idx - 1]
        right = (self._from_right * self._own)[next_idx]
        left /= ((left @ self._moves) * right).sum(axis=1, keepdims=True)
        expected_counts = self._moves * (left.T @ right)
        return (
            self.marginals - one_hot,
            expected_counts - one_hot[next_idx - 1].T @ one_hot[next_idx],
        )

    def _messages(self, transitions: np.ndarray, packed_idx: np.ndarray) -> np.ndarray:
        """Compute each position's incoming message within its chunk, in `packed_idx` order."""
        emissions = np.empty_like(self._own)
        emissions[packed_idx] = self._own
        messages = np.ones_like(emissions)
        for prev, curr in islice(self._packed.steps(), 1, None):
            incoming = (messages[prev] * emissions[prev]) @ transitions
            np.divide(incoming, incoming.sum(axis=1, keepdims=True), out=messages[curr])
        return messages[packed_idx]

    def _carry(
        self, messages: np.ndarray, transitions: np.ndarray, idx: np.ndarray, step: int
    ) -> None:
        """Propagate messages in place from positions `idx` until they match the existing values."""
        tolerance = ROUNDINGS * np.finfo(messages.dtype).eps
        while len(idx):
            incoming = (messages[idx - step] * self._own[idx - step]) @ transitions
            incoming /= incoming.sum(axis=1, keepdims=True)
            has_changed = (np.abs(incoming - messages[idx]) > tolerance * incoming).any(
                axis=1
            )
            messages[idx] = incoming
            idx = idx[has_changed & self._follows[idx + max(step, 0)]] + step
