"""A small neural network that predicts a masked position from its left and right context."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from millrace.arguments import require_at_least
from millrace.llm.batches import find_equal_runs

# Clip logits to keep their exponentials within float32 range.
_LOGIT_LIMIT = 40.0
# Sized so that one batch's activations fit in the CPU cache.
_POSITION_BATCH_SIZE = 2048
# Pad each row of the activation matrices to avoid cache set conflicts between rows.
_PADDING = 16


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Weights are one flat vector, which makes them easy to average.

    Inputs and targets are *cells* of a ``side`` by ``side`` grid. The embeddings of ``reach`` cells
    on each side feed a tanh layer. A hierarchical softmax then predicts the masked cell's row and
    its column given that row, so a prediction takes ``2 * side`` exponentials.

    Activations have shape (units, positions). The last hidden unit is fixed at 1, so its weights
    act as the softmax biases.
    """

    reach: int = 2
    side: int = 32
    embedding: int = 16
    hidden: int = 32

    def __post_init__(self) -> None:
        require_at_least(
            1, reach=self.reach, embedding=self.embedding, hidden=self.hidden
        )
        require_at_least(2, side=self.side)
        if self.embedding % 2:
            raise ValueError("embedding must be even")

    @property
    def cells(self) -> int:
        return self.side**2

    def initial_weights(self, cell_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return weights that predict the frequencies in ``cell_counts`` regardless of context."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(sum(map(math.prod, self._shapes().values())), np.float32)
        layers = self._layers(weights)
        for name, stddev in (
            ("embedding", 0.3),
            ("hidden", len(layers["hidden"]) ** -0.5),
        ):
            layers[name][:] = rng.normal(0, stddev, layers[name].shape)
        smoothed_counts = cell_counts.reshape(self.side, self.side).T + 1.0
        layers["row"][:, -1] = np.log(
            smoothed_counts.sum(axis=1) / smoothed_counts.sum()
        )
        layers["column"][:, :, -1] = np.log(
            smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        )
        return weights

    def windows(self, cells: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Build each position's context window for concatenated texts of the given ``lengths``.

        Windows exclude the position itself and use a padding cell beyond text boundaries.
        """
        positions = np.arange(len(cells)) + self.reach * np.repeat(
            np.arange(len(lengths)) + 1, lengths
        )
        padded = np.full(
            len(cells) + self.reach * (len(lengths) + 1), self.cells, np.int32
        )
        padded[positions] = cells
        shifts = [shift for shift in range(-self.reach, self.reach + 1) if shift]
        return np.stack([padded[positions + shift] for shift in shifts], axis=1)

    def log_probabilities(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each target cell given its context window."""
        order, rows, columns = self._by_row(targets)
        windows = windows.take(order, axis=0)
        layers = self._layers(weights)
        log_probs = np.empty(len(targets))
        for start in range(0, len(targets), _POSITION_BATCH_SIZE):
            batch = slice(start, start + _POSITION_BATCH_SIZE)
            _, _, exp_logits = self._forward(
                layers, windows[batch], _row_runs(rows[batch])
            )
            target_scores = exp_logits.ravel()[
                _flat_target_indices(exp_logits, rows[batch], columns[batch])
            ]
            normalizers = exp_logits.sum(axis=1)[:, : target_scores.shape[1]]
            log_probs[order[batch]] = np.log(target_scores / normalizers).sum(axis=0)
        return log_probs

    def gradient(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood of ``targets``."""
        order, rows, columns = self._by_row(targets)
        windows = windows.take(order, axis=0)
        layers = self._layers(weights)
        runs = _row_runs(rows)
        inputs, hidden, logit_grads = self._forward(layers, windows, runs)
        scale = 1 / logit_grads.sum(axis=1, keepdims=True)
        scale[..., len(targets) :] = 0
        logit_grads *= scale
        logit_grads.ravel()[_flat_target_indices(logit_grads, rows, columns)] -= 1
        row_grad, column_grad = logit_grads

        gradient = np.zeros_like(weights)
        layer_grads = self._layers(gradient)
        np.matmul(row_grad, hidden.T, out=layer_grads["row"])
        hidden_grad = np.zeros_like(hidden[:-1])
        column_weights_t = layers["column"][:, :, :-1].swapaxes(1, 2)
        for row, run in runs:
            grad = column_grad[:, run]
            np.matmul(grad, hidden[:, run].T, out=layer_grads["column"][row])
            np.matmul(column_weights_t[row], grad, out=hidden_grad[:, run])
        hidden_grad += layers["row"][:, :-1].T @ row_grad
        tanh_derivative = np.square(hidden[:-1], out=hidden[:-1])
        hidden_grad *= np.subtract(1, tanh_derivative, out=tanh_derivative)
        hidden_grad = hidden_grad[:, : len(targets)]
        layer_grads["hidden"][:] = (hidden_grad @ inputs).T

        # View pairs of embedding dimensions as complex numbers to halve the scatter-adds.
        complex_dtype = np.result_type(weights.dtype, np.complex64)
        input_grad = (
            (hidden_grad.T @ layers["hidden"].T)
            .view(complex_dtype)
            .reshape(windows.size, -1)
        )
        input_ids = windows.ravel().astype(np.intp)
        for embedding_grad, grad in zip(
            layer_grads["embedding"].view(complex_dtype).T, input_grad.T
        ):
            np.add.at(embedding_grad, input_ids, grad)
        gradient /= len(targets)
        return gradient

    def _shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.cells + 1, self.embedding),
            "hidden": (2 * self.reach * self.embedding, self.hidden),
            "row": (self.side, self.hidden + 1),
            "column": (self.side, self.side, self.hidden + 1),
        }

    def _layers(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        layers, start = {}, 0
        for name, shape in self._shapes().items():
            layers[name] = weights[start : start + math.prod(shape)].reshape(shape)
            start += layers[name].size
        return layers

    def _by_row(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices that sort cells by grid row, and the reordered rows and columns."""
        columns, rows = np.divmod(cells, self.side)
        order = np.argsort(rows.astype(np.uint16), kind="stable")
        return order, rows[order], columns[order]

    def _forward(
        self,
        layers: dict[str, np.ndarray],
        windows: np.ndarray,
        runs: list[tuple[int, slice]],
    ) -> tuple[np.ndarray, ...]:
        """Return the input embeddings, hidden activations and exponentiated logits.

        The logits cover all grid rows and the columns of each position's target row.
        """
        inputs = layers["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        hidden = np.ones((self.hidden + 1, len(windows) + _PADDING), inputs.dtype)
        np.matmul(layers["hidden"].T, inputs.T, out=hidden[:-1, : len(windows)])
        np.tanh(hidden[:-1], out=hidden[:-1])
        logits = np.empty((2, self.side, hidden.shape[1]), inputs.dtype)
        np.matmul(layers["row"], hidden, out=logits[0])
        for row, run in runs:
            np.matmul(layers["column"][row], hidden[:, run], out=logits[1, :, run])
        logits[1, :, len(windows) :] = 0
        logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)
        return inputs, hidden, np.exp(logits, out=logits)


class Adam:
    """Adam optimizer, with running estimates of the gradient's first and second moments."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self.weights = weights.copy()
        self._rate = learning_rate
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        # Without the offset, the moments of unused weights decay into slow subnormal numbers.
        buffer = gradient + 1e-15
        self._steps += 1
        # The moments are stored scaled by 10 and 100; the factors cancel in mean / sqrt(square).
        self._mean *= 0.9
        self._mean += buffer
        self._square *= 0.99
        self._square += np.square(buffer, out=buffer)
        np.sqrt(self._square, out=buffer)
        buffer += 1e-6
        np.divide(self._mean, buffer, out=buffer)
        buffer *= self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        self.weights -= buffer


def _row_runs(rows: np.ndarray) -> list[tuple[int, slice]]:
    return [(int(rows[run.start]), run) for run in find_equal_runs(rows)]


def _flat_target_indices(
    scores: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the flat indices into ``scores`` of each position's target row and column."""
    _, side, width = scores.shape
    return np.stack([rows, side + columns]) * width + np.arange(len(rows))
