"""Steepest-descent local search with unit steps, evaluating all neighbours of a schedule in linear time."""

from __future__ import annotations

import numpy as np

from flockplan.kernels.slots import Slots, meeting_cost
from flockplan.settings import TripRules


def descend(
    slots: Slots, initial_genes: np.ndarray, n_travellers: int, rules: TripRules
) -> tuple[np.ndarray, np.ndarray]:
    """Move each schedule to its cheapest neighbour until it reaches a local minimum. Return genes and move counts."""
    genes = initial_genes.copy()
    move_counts = np.zeros(len(initial_genes), np.int32)
    _, n_slots, n_options = slots.value.shape
    # Enumerate neighbours in lexicographic order: decrements left to right, then increments right to left.
    slot = np.concatenate([np.arange(n_slots), np.arange(n_slots)[::-1]])
    step = np.repeat([-1, 1], n_slots)

    active = np.arange(len(genes))
    while len(active):
        current_genes = genes[active, :n_slots]
        neighbour_genes = np.clip(current_genes[:, slot] + step, 0, n_options - 1)
        value, late, early = (
            table[active[:, None], np.arange(n_slots), current_genes] for table in slots
        )
        new_value, new_late, new_early = (
            table[active[:, None], slot, neighbour_genes] for table in slots
        )
        new_late = np.maximum(new_late, _leave_one_out_max(late)[:, slot])
        new_early = np.maximum(new_early, _leave_one_out_max(early)[:, slot])
        cost_delta = (
            new_value
            - value[:, slot]
            + meeting_cost(new_late, new_early, n_travellers, rules)
        )
        cost_delta -= meeting_cost(
            late.max(axis=1), early.max(axis=1), n_travellers, rules
        )[:, None]

        improving = np.flatnonzero(cost_delta.min(axis=1) < 0)
        best_move = cost_delta[improving].argmin(axis=1)
        active = active[improving]
        genes[active, slot[best_move]] = neighbour_genes[improving, best_move]
        move_counts[active] += 1
    return genes, move_counts


def _leave_one_out_max(values: np.ndarray) -> np.ndarray:
    partitioned = np.partition(values, -2, axis=1)
    return np.where(
        values == partitioned[:, -1:], partitioned[:, -2:-1], partitioned[:, -1:]
    )
