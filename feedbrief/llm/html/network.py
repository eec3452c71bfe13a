"""A bidirectional LSTM for binary sequence labelling, which predicts a probability per time step."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from feedbrief.llm.training import Adam, sigmoid

_DIRECTIONS = ("forward", "backward")


@dataclass(frozen=True)
class BiLstm:
    """An embedding layer, forward and backward LSTMs, and a logistic output layer over all three.

    A batch is passed as the concatenated rows of its sequences, together with their ``lengths``.
    """

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls,
        input_dim: int,
        rng: np.random.Generator,
        embed_dim: int = 48,
        hidden_dim: int = 16,
    ) -> "BiLstm":
        shapes = {
            "embed": (input_dim, embed_dim),
            "output": (embed_dim + 2 * hidden_dim,),
        }
        biases = {"embed_bias": np.zeros(embed_dim), "output_bias": np.zeros(1)}
        for direction in _DIRECTIONS:
            shapes |= {
                f"{direction}_input": (embed_dim, 4 * hidden_dim),
                f"{direction}_state": (hidden_dim, 4 * hidden_dim),
            }
            # Gate order: input, forget, output, candidate. A positive forget bias retains state early in training.
            biases[f"{direction}_bias"] = np.repeat([0.0, 2.0, 0.0, 0.0], hidden_dim)
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        return cls(
            {
                name: values.astype(np.float32)
                for name, values in (weights | biases).items()
            }
        )

    def fit(
        self,
        sequences: Sequence[tuple[np.ndarray, np.ndarray]],
        rng: np.random.Generator,
        steps: int = 1800,
        batch_size: int = 24,
        learning_rate: float = 0.012,
    ) -> None:
        """Train on one (features, labels) pair per sequence. Labels are 0, 1 or NaN for unlabelled rows."""
        optimizer = Adam(self.weights)
        for step in range(steps):
            features, labels = zip(
                *(
                    sequences[index]
                    for index in rng.integers(len(sequences), size=batch_size)
                )
            )
            lengths = np.array([len(sequence_labels) for sequence_labels in labels])
            gradients = self.gradients(
                np.concatenate(features), lengths, np.concatenate(labels)
            )
            gradients["embed"] += 1e-4 * self.weights["embed"]
            optimizer.step(gradients, learning_rate * (1 - step / steps))

    def embed(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.weights["embed"] + self.weights["embed_bias"])

    def probabilities(self, embeddings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._output(
            embeddings,
            [
                _Pass(self.weights, direction, embeddings, lengths)
                for direction in _DIRECTIONS
            ],
        )[1]

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss per row, using backpropagation through time."""
        embeddings = self.embed(features)
        passes = [
            _Pass(self.weights, direction, embeddings, lengths)
            for direction in _DIRECTIONS
        ]
        activations, probabilities = self._output(embeddings, passes)
        d_logits = np.nan_to_num(probabilities - labels) / len(labels)
        gradients = {
            "output": d_logits @ activations,
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_embeddings, d_states = np.hsplit(
            np.outer(d_logits, self.weights["output"]), [embeddings.shape[1]]
        )
        for lstm_pass, d_pass_states in zip(passes, np.hsplit(d_states, 2)):
            d_embeddings = d_embeddings + lstm_pass.backpropagate(
                d_pass_states, gradients
            )
        d_embeddings *= 1 - embeddings * embeddings
        return gradients | {
            "embed": features.T @ d_embeddings,
            "embed_bias": d_embeddings.sum(axis=0),
        }

    def _output(
        self, embeddings: np.ndarray, passes: Sequence["_Pass"]
    ) -> tuple[np.ndarray, np.ndarray]:
        activations = np.hstack(
            [embeddings, *(lstm_pass.states() for lstm_pass in passes)]
        )
        return activations, sigmoid(
            activations @ self.weights["output"] + self.weights["output_bias"]
        )


class _Pass:
    """A single-direction LSTM pass over a batch of packed sequences.

    Rows are sorted by time step, then by descending sequence length. The sequences still active at each step
    are therefore a prefix of those at the previous step, so no padding is needed.
    """

    def __init__(
        self,
        weights: dict[str, np.ndarray],
        direction: str,
        embeddings: np.ndarray,
        lengths: np.ndarray,
    ):
        self._direction = direction
        self._from_input = weights[f"{direction}_input"]
        self._from_state = weights[f"{direction}_state"]
        seq_length_per_row = np.repeat(lengths, lengths)
        positions = np.arange(len(embeddings)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        time_steps = (
            positions if direction == "forward" else seq_length_per_row - 1 - positions
        )
        self._order = np.lexsort([-seq_length_per_row, time_steps])
        self._steps = list(pairwise([0, *np.cumsum(np.bincount(time_steps)).tolist()]))
        self._inputs = embeddings[self._order]

        hidden_dim = len(self._from_state)
        self._gates = (
            self._inputs @ self._from_input + weights[f"{direction}_bias"]
        ).reshape(-1, 4, hidden_dim)
        self._states, self._cells, self._states_before, self._cells_before = np.zeros(
            (4, len(embeddings), hidden_dim), embeddings.dtype
        )
        prev_start = 0
        for start, end in self._steps:
            curr = slice(start, end)
            prev = slice(prev_start, prev_start + end - start)
            self._states_before[curr], self._cells_before[curr] = (
                self._states[prev],
                self._cells[prev],
            )
            gates = self._gates[curr]
            gates += (self._states[prev] @ self._from_state).reshape(gates.shape)
            gates[:, :3], gates[:, 3] = sigmoid(gates[:, :3]), np.tanh(gates[:, 3])
            self._cells[curr] = (
                gates[:, 0] * gates[:, 3] + gates[:, 1] * self._cells[prev]
            )
            self._states[curr] = gates[:, 2] * np.tanh(self._cells[curr])
            prev_start = start

    def states(self) -> np.ndarray:
        return self._in_row_order(self._states)

    def backpropagate(
        self, d_states: np.ndarray, gradients: dict[str, np.ndarray]
    ) -> np.ndarray:
        """Store this direction's weight gradients in ``gradients`` and return the gradient of the embeddings."""
        d_states = d_states[self._order]
        d_cells = np.zeros_like(self._cells)
        d_gates = np.empty_like(self._gates)
        input_gate, forget_gate, output_gate, candidate = self._gates.transpose(1, 0, 2)
        tanh_cells = np.tanh(self._cells)
        gate_derivatives = self._gates * (1 - self._gates)
        gate_derivatives[:, 3] = 1 - candidate * candidate
        gate_derivatives *= np.stack(
            [candidate, self._cells_before, tanh_cells, input_gate], axis=1
        )
        cell_derivatives = output_gate * (1 - tanh_cells * tanh_cells)
        for step in reversed(range(len(self._steps))):
            curr = slice(*self._steps[step])
            d_cells[curr] += d_states[curr] * cell_derivatives[curr]
            d_gates[curr] = gate_derivatives[curr] * d_cells[curr, None]
            d_gates[curr, 2] = gate_derivatives[curr, 2] * d_states[curr]
            if step:
                prev_start = self._steps[step - 1][0]
                prev = slice(prev_start, prev_start + curr.stop - curr.start)
                d_cells[prev] += d_cells[curr] * forget_gate[curr]
                d_states[prev] += (
                    d_gates[curr].reshape(curr.stop - curr.start, -1)
                    @ self._from_state.T
                )
        d_gates = d_gates.reshape(len(d_gates), -1)
        gradients[f"{self._direction}_input"] = self._inputs.T @ d_gates
        gradients[f"{self._direction}_state"] = self._states_before.T @ d_gates
        gradients[f"{self._direction}_bias"] = d_gates.sum(axis=0)
        return self._in_row_order(d_gates @ self._from_input.T)

    def _in_row_order(self, values: np.ndarray) -> np.ndarray:
        restored = np.empty_like(values)
        restored[self._order] = values
        return restored
