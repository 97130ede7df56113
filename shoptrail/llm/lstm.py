"""A bidirectional LSTM in NumPy for binary sequence labelling.

Sequences are stored as rows of one matrix plus offsets. They are processed as packed sequences, sorted by
descending length, so no padding is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from shoptrail.llm.arrays import lengths_to_offsets
from shoptrail.llm.learning import Adam, sigmoid


class SequenceLabeller:
    """A dense embedding layer, a bidirectional LSTM, and a sigmoid layer over their concatenated outputs."""

    def __init__(
        self, input_size: int, hidden: int = 32, seed: int = 0, dtype: type = np.float32
    ) -> None:
        rng = np.random.default_rng(seed)

        def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
            """Initialise a weight matrix with the biases as its last row."""
            return np.vstack(
                [rng.normal(0, fan_in**-0.5, (fan_in, fan_out)), np.zeros(fan_out)]
            ).astype(dtype)

        self.embedding = init_layer(input_size, hidden)
        self.output = init_layer(3 * hidden, 1)
        self.cells = [
            init_layer(2 * hidden, 4 * hidden),
            init_layer(2 * hidden, 4 * hidden),
        ]
        for cell in self.cells:
            # Initialise the forget gate bias to 1 so that long-range gradients flow from the start of training.
            cell[-1, hidden : 2 * hidden] = 1

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.cells, self.output]

    def predict(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``features``."""
        return sigmoid(
            _dense_forward(self.output, self._states(features, offsets, (None, None)))
        )[:, 0]

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        epochs: int,
        batch_size: int = 32,
        lr: float = 0.02,
    ) -> None:
        """Minimise the cross-entropy over ``(features, labels)`` sequences. Training is deterministic."""
        by_length = sorted(examples, key=lambda example: len(example[1]))
        buckets = [
            by_length[start : start + batch_size // 2]
            for start in range(0, len(by_length), batch_size // 2)
        ]
        rng = np.random.default_rng(0)
        optimizer = Adam(self.parameters)
        order = np.concatenate([rng.permutation(len(buckets)) for _ in range(epochs)])
        # Use two length buckets per batch: this needs few time steps but avoids batches of only one kind of sequence.
        for step in range(0, len(order) - 1, 2):
            features, labels = zip(
                *buckets[order[step]], *buckets[order[step + 1]], strict=True
            )
            gradients = self.gradients(
                np.vstack(features),
                lengths_to_offsets(list(map(len, labels))),
                np.concatenate(labels),
            )
            optimizer.step(gradients, lr * (1 - step / len(order)))

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each of :attr:`parameters`."""
        caches = ([], [])
        states = self._states(features, offsets, caches)
        d_logits = (
            sigmoid(_dense_forward(self.output, states)) - labels[:, None]
        ) / len(labels)
        d_embedded, *d_hidden = np.hsplit(d_logits @ self.output[:-1].T, 3)
        d_cells = [
            _lstm_backward(*direction, d_embedded)
            for direction in zip(self.cells, caches, d_hidden, strict=True)
        ]
        d_embedded *= states[:, : d_embedded.shape[1]] > 0
        return [
            _layer_gradient(features, d_embedded),
            *d_cells,
            _layer_gradient(states, d_logits),
        ]

    def _states(
        self, features: np.ndarray, offsets: np.ndarray, caches: tuple
    ) -> np.ndarray:
        embedded = np.maximum(_dense_forward(self.embedding, features), 0)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        ).tolist()
        first_rows = offsets[:-1][longest_first]
        last_rows = offsets[1:][longest_first] - 1
        forward_steps = [first_rows[:count] + t for t, count in enumerate(batch_sizes)]
        backward_steps = [last_rows[:count] - t for t, count in enumerate(batch_sizes)]
        directions = zip(
            self.cells, (forward_steps, backward_steps), caches, strict=True
        )
        return np.hstack(
            [
                embedded,
                *(_lstm_forward(embedded, *direction) for direction in directions),
            ]
        )


def _dense_forward(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return inputs @ layer[:-1] + layer[-1]


def _layer_gradient(inputs: np.ndarray, d_outputs: np.ndarray) -> np.ndarray:
    return np.vstack([inputs.T @ d_outputs, d_outputs.sum(axis=0)])


def _lstm_forward(
    inputs: np.ndarray, cell: np.ndarray, steps: list[np.ndarray], cache: list | None
) -> np.ndarray:
    """Run one LSTM direction over the rows of each time step. ``cache`` collects activations for backpropagation."""
    size = inputs.shape[1]
    outputs = np.zeros_like(inputs)
    hidden = cell_state = np.zeros((len(steps[0]) if steps else 0, size), inputs.dtype)
    for rows in steps:
        cell_input = np.concatenate([inputs[rows], hidden[: len(rows)]], axis=1)
        prev_state = cell_state[: len(rows)]
        preactivation = _dense_forward(cell, cell_input)
        gates = sigmoid(preactivation[:, : 3 * size])
        candidate = np.tanh(preactivation[:, 3 * size :])
        cell_state = (
            gates[:, :size] * candidate + gates[:, size : 2 * size] * prev_state
        )
        tanh_state = np.tanh(cell_state)
        outputs[rows] = hidden = gates[:, 2 * size :] * tanh_state
        if cache is not None:
            cache.append((rows, cell_input, gates, candidate, prev_state, tanh_state))
    return outputs


def _lstm_backward(
    cell: np.ndarray, cache: list, d_outputs: np.ndarray, d_inputs: np.ndarray
) -> np.ndarray:
    """Backpropagate through time. Return the cell's weight gradient and add the input gradient to ``d_inputs``."""
    size = d_outputs.shape[1]
    cell_inputs = []
    d_preactivations = []
    d_hidden_next, d_state_next = np.zeros((2, len(cache[0][0]), size), cell.dtype)
    for rows, cell_input, gates, candidate, prev_state, tanh_state in reversed(cache):
        d_hidden = d_outputs[rows] + d_hidden_next[: len(rows)]
        d_state = (
            d_hidden * gates[:, 2 * size :] * (1 - tanh_state**2)
            + d_state_next[: len(rows)]
        )
        d_gates = np.concatenate(
            [d_state * candidate, d_state * prev_state, d_hidden * tanh_state], axis=1
        )
        d_candidate = d_state * gates[:, :size] * (1 - candidate**2)
        d_preactivation = np.concatenate(
            [d_gates * gates * (1 - gates), d_candidate], axis=1
        )
        d_cell_input = d_preactivation @ cell[:-1].T
        d_inputs[rows] += d_cell_input[:, :size]
        d_hidden_next[: len(rows)] = d_cell_input[:, size:]
        d_state_next[: len(rows)] = d_state * gates[:, size : 2 * size]
        cell_inputs.append(cell_input)
        d_preactivations.append(d_preactivation)
    return _layer_gradient(np.vstack(cell_inputs), np.vstack(d_preactivations))
