"""A gated recurrent network (Cho et al., 2014) that predicts the leaves of a class tree, as it runs inside a task.

Arrays have a row per unit and a column per token, so that every operation runs along many tokens.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from flockplan.llm.batches import batch_ranges
from flockplan.llm.class_tree import ClassTree, TreeWeights
from flockplan.llm.learning import Adam, sort_sequences_by_length, step_positions

# The input that opens a document. It clears the state.
START = 0
_SCORING_WINDOW_TOKENS = 8192
# With no more documents side by side than this, a step stays within the processor's cache.
_SCORING_LANES = 1024
# As arrays, these needn't be converted anew in every step.
_ONE = np.array(1, np.float32)
_HALF = np.array(0.5, np.float32)


class TokenBatch(NamedTuple):
    """What the network reads at each position, and the leaf that it has to predict."""

    inputs: np.ndarray
    leaves: np.ndarray

    def at(self, positions: np.ndarray) -> TokenBatch:
        return TokenBatch(*(column.take(positions) for column in self))


@dataclass(frozen=True)
class NetworkShape:
    """The sizes of the network.

    Attributes:
        embedding: The length of an input vector.
        hidden: The number of recurrent units.
        word_classes: How many classes of words have one level, how many have two, and so on. Frequent words get
            the shallow ones. One more of the deepest kind has leaves that stand for spellings instead of words.
        branches: The size of the softmax at each level.
        word_inputs: How many of the most frequent tokens have an input vector of their own.
        spelling_inputs: The number of input vectors that all others share by their spelling.
    """

    embedding: int = 8
    hidden: int = 16
    word_classes: tuple[int, ...] = (4, 7, 16)
    branches: int = 20
    word_inputs: int = 2048
    spelling_inputs: int = 2048

    def __post_init__(self) -> None:
        if not (0 < sum(self.word_classes) < 256 and 1 < self.branches <= 256):
            raise ValueError(
                "there must be from 1 to 255 word classes and from 2 to 256 branches"
            )

    @property
    def word_leaves(self) -> int:
        """The number of tokens that can have a leaf of their own."""
        return sum(
            count * self.branches**depth
            for depth, count in enumerate(self.word_classes, 1)
        )

    @property
    def spelling_leaves(self) -> int:
        """The number of leaves that all other tokens share. They come last."""
        return self.branches ** len(self.word_classes)

    @property
    def depths(self) -> list[int]:
        """The number of levels of every class."""
        of_words = [
            depth
            for depth, count in enumerate(self.word_classes, 1)
            for _ in range(count)
        ]
        return [*of_words, len(self.word_classes)]


class WeightViews(NamedTuple):
    """Views of one flat vector of weights, or of their gradient.

    The rows of ``from_input`` and ``from_state`` drive the update gates, the reset gates and the candidates in turn,
    and end in biases. A gate is ``(1 + tanh(x)) / 2``, which is the logistic function of ``2 x``.
    """

    embeddings: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    output: TreeWeights


class GRUNetwork:
    """A network with the given flat vector of ``weights``, by default all 0."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray | None = None) -> None:
        self.shape = shape
        self.tree = ClassTree(shape.depths, shape.branches)
        self._layout = [
            (shape.embedding, shape.word_inputs + shape.spelling_inputs),
            (3 * shape.hidden, shape.embedding + 1),
            (3 * shape.hidden, shape.hidden + 1),
            *self.tree.layout(shape.hidden + 1),
        ]
        self._ends = np.cumsum([math.prod(size) for size in self._layout])
        # An array that was sent to a task has a copy of its dtype, with which ``np.add.at`` is many times slower.
        self.weights = (
            np.zeros(self._ends[-1], np.float32)
            if weights is None
            else weights.view(weights.dtype.type)
        )
        self.matrices = self._views(self.weights)

    @classmethod
    def untrained(
        cls, shape: NetworkShape, leaf_mass: np.ndarray, seed: int
    ) -> GRUNetwork:
        """A random network whose output follows the given frequencies, whatever it reads."""
        network = cls(shape)
        random = np.random.default_rng(seed)
        embeddings, from_input, from_state, output = network.matrices
        embeddings[:] = random.normal(0, 0.5, embeddings.shape)
        for matrix in (from_input, from_state):
            matrix[:, :-1] = random.normal(
                0, 0.5 * matrix.shape[1] ** -0.5, matrix[:, :-1].shape
            )
        # Some units start out forgetting at once, and others remembering for dozens of tokens.
        from_input[: shape.hidden, -1] = np.linspace(-0.5, 1.5, shape.hidden)
        network.tree.follow(output, leaf_mass)
        return network

    def log_likelihoods(self, tokens: TokenBatch, offsets: np.ndarray) -> np.ndarray:
        """The natural logarithm of each token's probability, given all earlier tokens of its document.

        Documents of similar length advance together, window by window, and their state is carried from each to
        the next.
        """
        starts, widths = sort_sequences_by_length(offsets)
        result = np.empty(offsets[-1], self.weights.dtype)
        for first in range(0, len(starts), _SCORING_LANES):
            lanes = starts[first : first + _SCORING_LANES]
            active = np.minimum(widths[widths > first] - first, len(lanes))
            state = self._blank_state(len(lanes))
            for steps in batch_ranges(active, _SCORING_WINDOW_TOKENS):
                positions = step_positions(lanes + steps.start, active[steps])
                result[positions], state = self._read(
                    tokens.at(positions), active[steps].tolist(), state
                )
        return result

    def train(
        self, tokens: TokenBatch, optimizer: Adam, rate: float, lanes: int, window: int
    ) -> None:
        """Go once through ``tokens`` by truncated backpropagation through time.

        The tokens are cut into lanes that advance side by side; the last lane is filled up from the beginning.
        After every ``window`` steps the weights are updated, and the state goes on without its gradient.
        """
        length = math.ceil(len(tokens.inputs) / lanes)
        lane_starts = np.arange(lanes) * length
        state = self._blank_state(lanes)
        for first in range(0, length, window):
            steps = np.arange(first, min(first + window, length))
            batch = tokens.at((steps[:, None] + lane_starts) % len(tokens.inputs))
            _, gradient, state = self.backpropagate(batch, state)
            gradient /= batch.inputs.size
            optimizer.descend(gradient, rate)

    def backpropagate(
        self, window: TokenBatch, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """The negative log-likelihood of tokens shaped (steps, lanes), its gradient, and the last state."""
        flat_gradient = np.zeros_like(self.weights)
        gradient = self._views(flat_gradient)
        trace, states = [], []
        for inputs in window.inputs:
            before = state.copy()
            opening = (inputs == START).nonzero()[0]
            before[:-1, opening] = 0
            state, step = self._step(self._embed(inputs), before)
            trace.append((step, opening))
            states.append(state)
        likelihoods, d_states = self.tree.log_likelihoods(
            self.matrices.output,
            np.hstack(states),
            window.leaves.ravel(),
            gradient.output,
        )
        d_embedded = self._through_time(
            trace, d_states.reshape(-1, *window.inputs.shape), gradient
        )
        inputs = window.inputs.ravel().astype(np.intp)
        for row, values in zip(gradient.embeddings, d_embedded):
            np.add.at(row, inputs, values.ravel())
        return -float(likelihoods.sum()), flat_gradient, state

    def _through_time(
        self, trace: list[tuple], d_states: np.ndarray, gradient: WeightViews
    ) -> np.ndarray:
        """Carry errors shaped (units, steps, lanes) back into the recurrent weights, and return those of the inputs."""
        (size, steps, lanes), dtype = d_states.shape, self.weights.dtype
        # The first three of these blocks are the errors of ``from_state``, and the last three those of ``from_input``.
        errors = np.empty((4 * size, lanes), dtype)
        d_recalled, d_update, d_reset, d_candidate = errors.reshape(4, size, lanes)
        of_state = errors[: 3 * size]
        of_input = errors[size:]
        # A gate g has the slope 2 g (1 - g). The factor 2 is applied to the matrices instead of to every token.
        slopes = np.repeat(np.array([2, 2, 1], dtype), size)[:, None]
        to_state = np.roll(slopes * self.matrices.from_state[:, :-1], size, axis=0).T
        to_input = (slopes * self.matrices.from_input[:, :-1]).T

        d_state = np.zeros((size, lanes), dtype)
        d_embedded = np.empty((self.shape.embedding, steps, lanes), dtype)
        from_input = gradient.from_input
        from_state = gradient.from_state
        for step in reversed(range(steps)):
            (embedded, before, update, reset, recalled, candidate, kept), opening = (
                trace[step]
            )
            d_state += d_states[:, step]
            d_kept = d_state * update
            d_state -= d_kept
            np.multiply(d_state, kept, out=d_update)
            np.subtract(_ONE, np.square(candidate, out=d_candidate), out=d_candidate)
            d_candidate *= d_state
            np.multiply(d_candidate, reset, out=d_recalled)
            np.subtract(d_candidate, d_recalled, out=d_reset)
            d_reset *= recalled
            from_input += of_input.dot(embedded.T)
            from_state += of_state.dot(before.T)
            np.matmul(to_input, of_input, out=d_embedded[:, step])
            to_state.dot(of_state, out=d_state)
            d_state += d_kept
            d_state[:, opening] = 0
        from_input *= slopes
        from_state[:] = slopes * np.roll(from_state, -size, axis=0)
        return d_embedded

    def _read(
        self, window: TokenBatch, widths: list[int], state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The log-likelihoods of tokens that lie step after step, in ever fewer lanes, and the last state."""
        embedded = self._embed(window.inputs)
        states = []
        start = 0
        for width in widths:
            state, _ = self._step(embedded[:, start : start + width], state[:, :width])
            states.append(state)
            start += width
        return (
            self.tree.log_likelihoods(
                self.matrices.output, np.concatenate(states, axis=1), window.leaves
            )[0],
            state,
        )

    def _views(self, flat: np.ndarray) -> WeightViews:
        matrices = list(map(np.reshape, np.split(flat, self._ends[:-1]), self._layout))
        return WeightViews(*matrices[:3], TreeWeights(*matrices[3:]))

    def _blank_state(self, width: int) -> np.ndarray:
        """States end in a row of ones, which meets the biases."""
        state = np.zeros((self.shape.hidden + 1, width), self.weights.dtype)
        state[-1] = 1
        return state

    def _embed(self, inputs: np.ndarray) -> np.ndarray:
        embedded = np.ones((self.shape.embedding + 1, len(inputs)), self.weights.dtype)
        self.matrices.embeddings.take(inputs, axis=1, out=embedded[:-1], mode="clip")
        return embedded

    def _step(
        self, embedded: np.ndarray, before: np.ndarray
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """The next state, and what backpropagation needs to know of how it came about."""
        size = self.shape.hidden
        drive = self.matrices.from_input.dot(embedded)
        recurrent = self.matrices.from_state.dot(before)
        gates = recurrent[: 2 * size]
        recalled = recurrent[2 * size :]
        gates += drive[: 2 * size]
        np.tanh(gates, out=gates)
        gates += _ONE
        gates *= _HALF
        update, reset = gates[:size], gates[size:]
        recalled *= reset
        candidate = recalled + drive[2 * size :]
        np.tanh(candidate, out=candidate)
        kept = before[:-1] - candidate
        kept *= update
        state = before.copy()
        np.add(kept, candidate, out=state[:-1])
        return state, (embedded, before, update, reset, recalled, candidate, kept)
