"""A softmax that is factored over a tree of classes (Goodman, 2001), as it runs inside a task.

A token's probability is that of its class times that of each branch on the way down to its leaf. Every factor is a
small softmax of the network's state, so a hundred thousand tokens take under a hundred logits each. The nodes of one
class and level share their weights, and every node has biases of its own. Sharing works because a level means the
same throughout a class: the first divides its words by how they begin, the second by how they end.

Arrays have a row per unit or branch and a column per token, so that every operation runs along many tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from flockplan.llm.words import counts_to_offsets


class TreeWeights(NamedTuple):
    """The weights of a tree, or their gradient. The first two end in a column of biases.

    Attributes:
        to_class: From the state to the classes.
        to_branch: From the state to the branches, for each level and class.
        node_biases: A column for each node below the classes.
    """

    to_class: np.ndarray
    to_branch: np.ndarray
    node_biases: np.ndarray


class _DepthTier(NamedTuple):
    """The classes of one depth, their leaves, and where their nodes begin on each level but the first."""

    depth: int
    classes: slice
    leaves: slice
    first_nodes: np.ndarray


class ClassTree:
    """Classes of ascending depth, whose leaves are numbered from left to right.

    Attributes:
        branches: How many children a node has.
        depths: The number of levels in each class.
        first_leaves: Where each class begins, and finally the number of all leaves.
    """

    def __init__(self, depths: Sequence[int], branches: int) -> None:
        self.branches = branches
        self.depths = np.array(depths)
        self.first_leaves = counts_to_offsets(branches**self.depths)
        self._classes = np.repeat(
            np.arange(len(depths), dtype=np.uint8), branches**self.depths
        )

        # The nodes below the classes are numbered level by level, from left to right.
        levels = np.arange(1, max(depths))[:, None]
        numbered = counts_to_offsets(
            ((self.depths > levels) * branches**levels).ravel()
        )
        first_nodes = numbered[:-1].reshape(-1, len(depths))
        self._nodes = int(numbered[-1])
        self._tiers = []
        for depth in sorted(set(depths)):
            first, stop = np.searchsorted(self.depths, [depth, depth + 1]).tolist()
            leaves = slice(*self.first_leaves[[first, stop]].tolist())
            self._tiers.append(
                _DepthTier(
                    depth, slice(first, stop), leaves, first_nodes[: depth - 1, first]
                )
            )

    def layout(self, inputs: int) -> list[tuple[int, ...]]:
        """The shapes of the :class:`TreeWeights` for states of the given length."""
        classes = len(self.depths)
        return [
            (classes, inputs),
            (int(self.depths[-1]), classes, self.branches, inputs),
            (self.branches, self._nodes),
        ]

    def follow(self, weights: TreeWeights, leaf_mass: np.ndarray) -> None:
        """Set the biases so that, while all other weights are 0, the leaves are as likely as their mass says."""
        for tier in self._tiers:
            mass = np.maximum(leaf_mass[tier.leaves], 1e-12).reshape(-1, self.branches)
            for first in tier.first_nodes[::-1]:
                weights.node_biases[:, first : first + len(mass)] = np.log(mass).T
                mass = mass.sum(axis=1).reshape(-1, self.branches)
            weights.to_branch[0, tier.classes, :, -1] = np.log(mass)
            weights.to_class[tier.classes, -1] = np.log(mass.sum(axis=1))

    def log_likelihoods(
        self,
        weights: TreeWeights,
        states: np.ndarray,
        leaves: np.ndarray,
        gradient: TreeWeights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """The natural logarithm of each leaf's probability, given the state in the same column.

        With a zeroed ``gradient`` to fill, that of the negative sum is worked out, and returned for the states too.
        The tokens are sorted by class, so that one product gives a class the logits of all its softmaxes.
        """
        training = gradient is not None
        classes = self._classes.take(leaves)
        count = len(self.depths)
        order = np.argsort(classes, kind="stable")
        bounds = counts_to_offsets(np.bincount(classes, minlength=count)).tolist()
        leaves = leaves.take(order)
        states = states.take(order, axis=1, mode="clip")
        stacked = np.hstack(
            [
                np.broadcast_to(weights.to_class, (count, *weights.to_class.shape)),
                *weights.to_branch,
            ]
        )
        likelihoods = np.empty(len(leaves), states.dtype)
        if training:
            d_stacked = np.zeros_like(stacked)
            d_states = np.empty_like(states[:-1])

        for tier in self._tiers:
            edges, rows = (
                bounds[tier.classes.start : tier.classes.stop + 1],
                count + tier.depth * self.branches,
            )
            first, stop = edges[0], edges[-1]
            logits = np.empty((rows, stop - first), states.dtype)
            spans = [
                (number, slice(low, high), logits[:, low - first : high - first])
                for number, (low, high) in enumerate(
                    pairwise(edges), tier.classes.start
                )
                if low < high
            ]
            for number, columns, own in spans:
                np.matmul(stacked[number, :rows], states[:, columns], out=own)
            likelihoods[first:stop] = self._descend(
                tier, logits, leaves[first:stop], weights, gradient
            )
            for number, columns, errors in spans if training else ():
                np.matmul(errors, states[:, columns].T, out=d_stacked[number, :rows])
                np.matmul(
                    stacked[number, :rows, :-1].T, errors, out=d_states[:, columns]
                )

        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        if not training:
            return likelihoods.take(back), None
        gradient.to_class[:] = d_stacked[:, :count].sum(axis=0)
        gradient.to_branch[:] = (
            d_stacked[:, count:]
            .reshape(count, -1, self.branches, len(states))
            .swapaxes(0, 1)
        )
        return likelihoods.take(back), d_states.take(back, axis=1, mode="clip")

    def _descend(
        self,
        tier: _DepthTier,
        logits: np.ndarray,
        leaves: np.ndarray,
        weights: TreeWeights,
        gradient: TreeWeights | None,
    ) -> np.ndarray:
        """The log-probability of the way to each leaf of a tier. With a ``gradient``, the logits become errors."""
        training = gradient is not None
        count = len(self.depths)
        place = leaves - tier.leaves.start
        node = place // self.branches**tier.depth
        total = _log_softmax(logits[:count], node + tier.classes.start, training)
        for level, own in enumerate(
            logits[count:].reshape(tier.depth, self.branches, len(leaves))
        ):
            if level:
                visited = node + tier.first_nodes[level - 1]
                own += weights.node_biases.take(visited, axis=1, mode="clip")
            parent = node
            node = place // self.branches ** (tier.depth - level - 1)
            total += _log_softmax(own, node - parent * self.branches, training)
            if level and training:
                for row, errors in zip(gradient.node_biases, own):
                    np.add.at(row, visited, errors)
        return total


def _log_softmax(
    logits: np.ndarray, truth: np.ndarray, with_errors: bool
) -> np.ndarray:
    """The log-probability of each column's true row. ``logits`` are used up, or become the gradient of its negative."""
    cells = logits.reshape(-1)
    true_cells = truth.astype(np.intp) * len(truth) + np.arange(len(truth))
    logits -= logits.max(axis=0)
    chosen = cells.take(true_cells)
    total = np.exp(logits, out=logits).sum(axis=0)
    if with_errors:
        logits *= 1 / total
        cells[true_cells] -= 1
    return chosen - np.log(total)
