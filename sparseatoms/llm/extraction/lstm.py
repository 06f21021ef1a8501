"""A bidirectional LSTM in NumPy. The first array axis indexes the two directions."""

from __future__ import annotations

import numpy as np

from sparseatoms.llm.sequences import PackedSequences

DIRECTIONS = np.arange(2)[:, None]


class BiLstmPass:
    """A single forward pass over the sequences concatenated in `inputs`.

    `from_input` has shape (2, input_size, 4H) and `from_state` has shape (2, H, 4H). They hold the
    weights for the input, forget and output gates and the cell candidate, in that order.
    `states` holds each element's hidden states (size H) from both directions, concatenated.
    """

    def __init__(
        self,
        from_input: np.ndarray,
        from_state: np.ndarray,
        inputs: np.ndarray,
        lengths: np.ndarray,
    ):
        self._from_input = from_input
        self._from_state = from_state
        self._inputs = inputs
        packed = PackedSequences(lengths)
        self._steps = list(packed.steps())
        self._places = np.stack([packed.forward, packed.backward])
        hidden_size = from_state.shape[1]
        self._gates = np.empty((2, len(inputs), 4 * hidden_size), inputs.dtype)
        self._gates[DIRECTIONS, self._places] = inputs @ from_input
        self._cells, self._hidden = np.zeros(
            (2, 2, len(inputs), hidden_size), inputs.dtype
        )

        # sigmoid(x) = tanh(x / 2) / 2 + 1 / 2, so one tanh call computes all four activations.
        scale = np.repeat([0.5, 0.5, 0.5, 1], hidden_size).astype(inputs.dtype)
        for prev, curr in self._steps:
            gates = self._gates[:, curr]
            if prev:
                gates += self._hidden[:, prev] @ from_state
            gates[:] = np.tanh(gates * scale) * scale + (1 - scale)
            in_gate, forget_gate, out_gate, candidate = _split_gates(gates)
            cells = in_gate * candidate + (
                forget_gate * self._cells[:, prev] if prev else 0
            )
            self._cells[:, curr], self._hidden[:, curr] = cells, out_gate * np.tanh(
                cells
            )
        self.states = np.hstack(self._hidden[DIRECTIONS, self._places])

    def gradients(
        self, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backpropagate through time to get gradients for `from_input`, `from_state` and `inputs`."""
        d_hidden, d_cells = np.zeros((2, *self._hidden.shape), d_states.dtype)
        d_hidden[DIRECTIONS, self._places] = np.hsplit(d_states, 2)
        d_gates = np.zeros_like(self._gates)
        prev_hidden = np.zeros_like(self._hidden)
        for prev, curr in reversed(self._steps):
            in_gate, forget_gate, out_gate, candidate = _split_gates(
                self._gates[:, curr]
            )
            d_in_gate, d_forget_gate, d_out_gate, d_candidate = _split_gates(
                d_gates[:, curr]
            )
            cell_tanh = np.tanh(self._cells[:, curr])
            d_cell = d_cells[:, curr] + d_hidden[:, curr] * out_gate * (
                1 - cell_tanh**2
            )
            d_in_gate[:] = d_cell * candidate * in_gate * (1 - in_gate)
            d_out_gate[:] = d_hidden[:, curr] * cell_tanh * out_gate * (1 - out_gate)
            d_candidate[:] = d_cell * in_gate * (1 - candidate**2)
            if prev:
                d_forget_gate[:] = (
                    d_cell * self._cells[:, prev] * forget_gate * (1 - forget_gate)
                )
                d_cells[:, prev] = d_cell * forget_gate
                d_hidden[:, prev] += d_gates[:, curr] @ self._from_state.mT
                prev_hidden[:, curr] = self._hidden[:, prev]
        d_gates_unpacked = d_gates[DIRECTIONS, self._places]
        d_inputs = (d_gates_unpacked @ self._from_input.mT).sum(axis=0)
        return self._inputs.T @ d_gates_unpacked, prev_hidden.mT @ d_gates, d_inputs


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    size = gates.shape[-1] // 4
    return [gates[..., start : start + size] for start in range(0, 4 * size, size)]
