"""NumPy forward and backward passes for a single LSTM layer. Input matrices have one row per example."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from barlake.functions.kernels import register_pickle_by_value

register_pickle_by_value(__name__)


class LSTMLayer(NamedTuple):
    """LSTM weights as stored in the model registry. Gate blocks are ordered input, forget, candidate, output."""

    input_w: np.ndarray
    hidden_w: np.ndarray
    gate_bias: np.ndarray
    output_w: np.ndarray

    @classmethod
    def untrained(cls, units: int) -> LSTMLayer:
        """Initialize a layer that predicts no change.

        Each unit acts as a moving average with a different span and saturates on large inputs.
        """
        zeros = np.zeros(units)
        open_gate_bias = np.full(units, 2.0)
        input_w = np.concatenate([zeros, zeros, np.full(units, 0.15), zeros])
        gate_bias = np.concatenate(
            [open_gate_bias, np.linspace(-4, 0, units), zeros, open_gate_bias]
        )
        return cls(input_w, np.zeros(4 * units * units), gate_bias, zeros)

    def with_values(self, flat_weights: np.ndarray) -> LSTMLayer:
        """Build a layer of the same shape from a flat weight vector."""
        return LSTMLayer(
            *np.split(flat_weights, np.cumsum([len(param) for param in self[:-1]]))
        )

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        """Return the prediction for each input row."""
        ((*_, hidden),) = deque(self._steps(inputs), maxlen=1)
        return hidden @ self.output_w

    def gradient(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the flattened weight gradient of the mean absolute error using backpropagation through time."""
        states = list(self._steps(inputs))
        recurrent_w = self.hidden_w.reshape(-1, len(self.output_w))
        last_hidden = states[-1][-1]
        d_output = np.sign(last_hidden @ self.output_w - targets) / len(targets)
        d_hidden = np.outer(d_output, self.output_w)
        d_cell = 0.0
        d_input_w, d_hidden_w, d_bias = (
            np.zeros(param.shape)
            for param in (self.input_w, recurrent_w, self.gate_bias)
        )
        for x_t, (gates, prev_cell, prev_hidden, cell_tanh, _) in zip(
            inputs.T[::-1], states[::-1]
        ):
            input_gate, forget_gate, candidate, output_gate = gates
            d_cell = d_cell + d_hidden * output_gate * (1 - cell_tanh**2)
            d_gates = np.hstack(
                [
                    d_cell * candidate * input_gate * (1 - input_gate),
                    d_cell * prev_cell * forget_gate * (1 - forget_gate),
                    d_cell * input_gate * (1 - candidate**2),
                    d_hidden * cell_tanh * output_gate * (1 - output_gate),
                ]
            )
            d_input_w += x_t @ d_gates
            d_hidden_w += d_gates.T @ prev_hidden
            d_bias += d_gates.sum(axis=0)
            d_hidden = d_gates @ recurrent_w
            d_cell = d_cell * forget_gate
        return np.concatenate(
            [d_input_w, d_hidden_w.ravel(), d_bias, d_output @ last_hidden]
        )

    def _steps(self, inputs: np.ndarray) -> Iterator[tuple]:
        """Yield the gates, previous cell and hidden states, tanh(cell) and new hidden state for each time step."""
        units = len(self.output_w)
        recurrent_w = self.hidden_w.reshape(4 * units, units).T
        hidden = cell = np.zeros((len(inputs), units))
        for x_t in inputs.T:
            preacts = np.split(
                np.outer(x_t, self.input_w) + hidden @ recurrent_w + self.gate_bias,
                4,
                axis=1,
            )
            gates = (
                _sigmoid(preacts[0]),
                _sigmoid(preacts[1]),
                np.tanh(preacts[2]),
                _sigmoid(preacts[3]),
            )
            input_gate, forget_gate, candidate, output_gate = gates
            prev_state = cell, hidden
            cell = forget_gate * cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            hidden = output_gate * cell_tanh
            yield gates, *prev_state, cell_tanh, hidden


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the sigmoid using tanh to avoid overflow."""
    return (1 + np.tanh(values / 2)) / 2
