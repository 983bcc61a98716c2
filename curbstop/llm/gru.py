"""A gated recurrent network over symbols, with a class-factored softmax, in numpy.

Symbol s is member s % class_size of class s // class_size, and its probability is that of its class times that of the
member within it (Goodman, "Classes for fast maximum entropy training", 2001). The cell is that of Cho et al., 2014.

A window is a (steps, lanes) array of symbols; each lane is a stretch of text of its own. Activations put features
before lanes, so that every gate is one contiguous block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Closes every document. As an input it starts the next one, from a blank state.
EOS_SYMBOL = 0

WINDOW_STEPS = 16
MAX_LANES = 512

# A short stream gets fewer lanes, so that it still yields this many updates.
MIN_UPDATES = 64

# Keeps exp() finite in single precision.
MAX_LOGIT = 40.0


@dataclass(frozen=True)
class NetworkShape:
    """The size of a network. Time per token grows with `hidden` squared and with `n_classes` plus `class_size`."""

    hidden: int = 16
    n_classes: int = 24
    class_size: int = 24

    @property
    def n_symbols(self) -> int:
        return self.n_classes * self.class_size

    def parts(self) -> list[tuple[int, ...]]:
        gates, features = 3 * self.hidden, self.hidden + 1
        return [
            (gates, self.n_symbols),
            (gates, self.hidden),
            (self.n_classes, features),
            (self.n_classes, self.class_size, features),
        ]


class Network:
    """Named views of one flat vector of `weights`. The last feature of the two output layers is their bias."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.shape, self.weights = shape, weights
        ends = np.cumsum([np.prod(part) for part in shape.parts()])
        views = (
            flat.reshape(part)
            for flat, part in zip(np.split(weights, ends[:-1]), shape.parts())
        )
        self.inputs, self.recurrent, self.classes, self.members = views

    @classmethod
    def untrained(
        cls, shape: NetworkShape, frequencies: np.ndarray, seed: int = 0
    ) -> Network:
        """A network that predicts every symbol by its frequency alone."""
        random = np.random.default_rng(seed)
        network = cls(
            shape,
            np.zeros(sum(int(np.prod(part)) for part in shape.parts()), np.float32),
        )
        network.inputs[:] = random.normal(0, 0.3, network.inputs.shape)
        network.inputs[: shape.hidden] += 1  # Lean towards keeping the state.
        network.recurrent[:] = random.normal(
            0, 0.5 / np.sqrt(shape.hidden), network.recurrent.shape
        )
        shares = np.maximum(
            frequencies / frequencies.sum(), np.exp(-MAX_LOGIT)
        ).reshape(shape.n_classes, -1)
        network.classes[:, -1] = np.log(shares.sum(axis=1))
        network.members[:, :, -1] = np.log(shares / shares.sum(axis=1, keepdims=True))
        return network


class ForwardPass:
    """One forward pass from `state`: the `log_likelihood` of each target, and the `last_state` to carry on from."""

    def __init__(
        self,
        network: Network,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
    ):
        self.network, self.inputs = network, inputs
        self._recur(state)
        self._predict(targets)

    def _recur(self, state: np.ndarray) -> None:
        network = self.network
        hidden = self.network.shape.hidden
        self.continues = (self.inputs != EOS_SYMBOL).astype(state.dtype)
        self.features = np.ones((hidden + 1, *self.inputs.shape), state.dtype)
        self.steps = []
        for step, symbols in enumerate(self.inputs):
            before = state * self.continues[step]
            given = network.inputs.take(symbols, axis=1)
            recalled = network.recurrent @ before
            gates = (
                np.tanh((given[: 2 * hidden] + recalled[: 2 * hidden]) * 0.5) * 0.5
                + 0.5
            )
            candidate = np.tanh(
                given[2 * hidden :] + gates[hidden:] * recalled[2 * hidden :]
            )
            self.features[:hidden, step] = state = candidate + gates[:hidden] * (
                before - candidate
            )
            self.steps.append((before, recalled[2 * hidden :], gates, candidate))
        self.last_state = state

    def _predict(self, targets: np.ndarray) -> None:
        """Tokens are sorted by class, so that each class's members take one matrix product."""
        network, shape = self.network, self.network.shape
        order = np.argsort(targets.ravel() // shape.class_size, kind="stable")
        self.tokens = np.arange(len(order))
        self.unsorted = np.empty_like(order)
        self.unsorted[order] = self.tokens
        self.true_class, self.true_member = np.divmod(
            targets.ravel()[order].astype(np.intp), shape.class_size
        )
        bounds = np.searchsorted(
            self.true_class, np.arange(shape.n_classes + 1)
        ).tolist()
        self.spans = [slice(first, end) for first, end in zip(bounds, bounds[1:])]
        self.features = self.features.reshape(shape.hidden + 1, -1).take(order, axis=1)
        logits = np.empty((shape.class_size, len(order)), self.features.dtype)
        for weights, span in zip(network.members, self.spans):
            np.matmul(weights, self.features[:, span], out=logits[:, span])
        self.p_class, self.p_member = _softmax(
            network.classes @ self.features
        ), _softmax(logits)

    def log_likelihood(self) -> np.ndarray:
        """The natural logarithm of each target's probability."""
        of_class = self.p_class[self.true_class, self.tokens]
        of_member = self.p_member[self.true_member, self.tokens]
        return (np.log(of_class) + np.log(of_member))[self.unsorted].reshape(
            self.inputs.shape
        )

    def gradient(self) -> np.ndarray:
        """Of the summed negative log-likelihood, back to the window's first step. This uses the window up."""
        network = self.network
        shape = self.network.shape
        hidden = self.network.shape.hidden
        gradient = Network(shape, np.zeros_like(network.weights))
        self.p_class[self.true_class, self.tokens] -= 1
        self.p_member[self.true_member, self.tokens] -= 1
        gradient.classes[:] = self.p_class @ self.features.T
        d_states = network.classes[:, :hidden].T @ self.p_class
        for weights, d_weights, span in zip(
            network.members, gradient.members, self.spans
        ):
            d_weights[:] = self.p_member[:, span] @ self.features[:, span].T
            d_states[:, span] += weights[:, :hidden].T @ self.p_member[:, span]
        d_states = d_states.take(self.unsorted, axis=1).reshape(
            hidden, *self.inputs.shape
        )

        d_given = np.empty((3 * hidden, *self.inputs.shape), d_states.dtype)
        d_sums, d_later = np.empty_like(d_given[:, 0]), 0
        for step, (before, recalled, gates, candidate) in reversed(
            list(enumerate(self.steps))
        ):
            d_state = d_states[:, step] + d_later
            d_kept = d_state * gates[:hidden]
            d_sums[2 * hidden :] = (d_state - d_kept) * (1 - candidate * candidate)
            d_sums[hidden : 2 * hidden] = d_sums[2 * hidden :] * recalled
            d_sums[:hidden] = d_state * (before - candidate)
            d_sums[: 2 * hidden] *= gates * (1 - gates)
            d_given[:, step] = d_sums
            d_sums[2 * hidden :] *= gates[hidden:]
            gradient.recurrent += d_sums @ before.T
            d_later = (d_kept + network.recurrent.T @ d_sums) * self.continues[step]
        symbols = self.inputs.ravel().astype(np.intp)
        gradient.inputs[:] = [
            np.bincount(symbols, row.ravel(), shape.n_symbols) for row in d_given
        ]
        return gradient.weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    np.exp(np.clip(logits, -MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


class Trainer:
    """Improves a network in place by truncated backpropagation through time, with Adam (Kingma and Ba, 2015)."""

    def __init__(self, network: Network, rate: float):
        self.network, self.rate = network, rate
        self.mean, self.square = np.zeros((2, len(network.weights)), np.float32)
        self.n_updates = 0

    def learn(self, stream: np.ndarray) -> None:
        """Go once through documents laid end to end. The last lane wraps around to the start."""
        n_lanes = int(
            np.clip(len(stream) // (WINDOW_STEPS * MIN_UPDATES), 1, MAX_LANES)
        )
        looped = np.resize(stream, n_lanes * -(-len(stream) // n_lanes))
        targets = looped.reshape(n_lanes, -1).T.copy()
        inputs = np.insert(looped[:-1], 0, EOS_SYMBOL).reshape(n_lanes, -1).T.copy()
        state = np.zeros((self.network.shape.hidden, n_lanes), np.float32)
        for first in range(0, len(targets), WINDOW_STEPS):
            steps = slice(first, first + WINDOW_STEPS)
            window = ForwardPass(self.network, state, inputs[steps], targets[steps])
            state = window.last_state
            self._update(window.gradient() / (n_lanes * WINDOW_STEPS))

    def _update(self, gradient: np.ndarray) -> None:
        gradient /= max(1.0, float(np.linalg.norm(gradient)))
        self.n_updates += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        rate = self.rate * (1 - 0.99**self.n_updates) ** 0.5 / (1 - 0.9**self.n_updates)
        self.network.weights -= rate * self.mean / (np.sqrt(self.square) + 1e-4)


def log_likelihoods(
    network: Network, stream: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """The natural log-probability of each document of the stream, its state carried from its first symbol to its END.

    Each document has a lane to itself, beside those of similar length, and gives it up when it ends.
    """
    lengths = np.diff(offsets)
    totals = np.zeros(len(lengths))
    longest_first = np.argsort(-lengths, kind="stable")
    for first in range(0, len(lengths), MAX_LANES):
        documents = longest_first[first : first + MAX_LANES]
        state = np.zeros((network.shape.hidden, len(documents)), network.weights.dtype)
        for steps, n_lanes in _iter_windows(lengths[documents]):
            running = documents[:n_lanes]
            positions = np.minimum(offsets[running] + steps, len(stream) - 1)
            # Whatever precedes a document is an END, and so is the stream's last symbol, at position -1.
            window = ForwardPass(
                network, state[:, :n_lanes], stream[positions - 1], stream[positions]
            )
            state = window.last_state
            totals[running] += window.log_likelihood().sum(
                axis=0, dtype=float, where=steps < lengths[running]
            )
    return totals


def _iter_windows(falling_lengths: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Each window's steps, as a column, and the lanes still running. Fewer lanes make for longer windows."""
    done = 0
    while n_lanes := int(np.count_nonzero(falling_lengths > done)):
        end = min(done + WINDOW_STEPS * MAX_LANES // n_lanes, int(falling_lengths[0]))
        yield np.arange(done, end)[:, None], n_lanes
        done = end
