"""Vectorised travel cost functions.

``genes`` has shape (problems, candidates, genes), and each flight table has shape
(problems, travellers, options). Groups are zero-padded to the block's largest group size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from flockplan.kernels.slots import group_by_slot
from flockplan.settings import MINUTES_PER_DAY, TripRules


class Legs(NamedTuple):
    """The selected flights, as arrays of shape (travellers, problems, candidates)."""

    fare: np.ndarray
    arrival: np.ndarray
    departure: np.ndarray


def get_selected_legs(
    genes, rules: TripRules, out_price, out_arrive_min, return_price, return_depart_min
) -> Legs:
    """Look up the flights selected by the genes."""
    n_problems, n_travellers, _ = out_price.shape
    traveller_idx = (
        np.arange(n_problems) * n_travellers + np.arange(n_travellers)[:, None]
    )[..., None]
    genes_by_slot = genes.transpose(2, 0, 1)

    def get_flat_indices(first_slot: int, table: np.ndarray) -> np.ndarray:
        options = genes_by_slot[first_slot :: rules.layout.stride][:n_travellers]
        if table.shape[2] < rules.max_options:
            # A gene read only for a padding traveller is not bounded by any of the table's routes.
            options = np.minimum(options, table.shape[2] - 1)
        return np.add(options, traveller_idx * table.shape[2], order="C")

    out_idx = get_flat_indices(0, out_price)
    return_idx = get_flat_indices(1, return_price)
    fare = out_price.take(out_idx) + return_price.take(return_idx)
    return Legs(fare, out_arrive_min.take(out_idx), return_depart_min.take(return_idx))


def compute_cost_components(
    genes: np.ndarray, rules: TripRules, group_size: np.ndarray, **flights: np.ndarray
) -> dict:
    """Return the ``fare``, ``wait`` and ``surcharge`` of every candidate."""
    legs = get_selected_legs(genes, rules, **flights)
    overlap = legs.arrival.max(axis=0) - _min_over_members(legs.departure, group_size)
    return {
        "fare": legs.fare.sum(axis=0),
        "wait": group_size[:, None] * overlap
        + (legs.departure - legs.arrival).sum(axis=0),
        "surcharge": rules.surcharge * (overlap > 0),
    }


def schedule_cost(
    genes: np.ndarray, rules: TripRules, **data: np.ndarray
) -> np.ndarray:
    """Return the sum of fare, waiting time and surcharge for every candidate."""
    return sum(compute_cost_components(genes, rules, **data).values())


class ScheduleCostTable:
    """Per-gene lookup table of a block's :func:`schedule_cost`, for cheaply scoring any subset of candidates.

    Attributes:
        used_genes: The number of leading genes that affect each problem's cost.
    """

    def __init__(
        self,
        rules: TripRules,
        group_size,
        out_price,
        out_arrive_min,
        return_price,
        return_depart_min,
    ):
        self._surcharge = rules.surcharge
        self._sizes = group_size.astype(np.int64)
        self.used_genes = rules.layout.stride * (self._sizes - 1) + 2
        # Store departures as minutes before midnight, so both bounds are maxima and unaffected by zero padding.
        is_member = np.arange(out_price.shape[1])[:, None] < group_size[:, None, None]
        minutes = group_by_slot(
            rules,
            out_arrive_min,
            (MINUTES_PER_DAY - return_depart_min) * is_member,
            fill=0,
        )
        value = group_by_slot(
            rules, out_price - out_arrive_min, return_price + return_depart_min, fill=0
        ).sum(axis=0)
        # A gene read only for a padding traveller is not bounded by any of the block's routes.
        pad_width = max(0, rules.max_options - value.shape[2])
        tables = np.pad([value, *minutes], ((0, 0), (0, 0), (0, 0), (0, pad_width)))
        self._value = tables[0].ravel()
        self._minutes = tables[1:].reshape(2, -1).T.astype(np.int16, order="C")
        self._per_problem = tables[0, 0].size
        self._slot_starts = np.arange(0, self._per_problem, tables.shape[3])[:, None]

    def costs(self, problem_idx: np.ndarray, genes: np.ndarray) -> np.ndarray:
        """Return one candidate's cost per entry of ``problem_idx``. ``genes`` has shape (used genes, candidates)."""
        flat_idx = genes + self._slot_starts
        flat_idx += problem_idx * self._per_problem
        bounds = self._minutes.take(flat_idx, axis=0).max(axis=0)
        overlap = bounds[:, 0] + bounds[:, 1] - MINUTES_PER_DAY
        meeting_cost = self._sizes.take(problem_idx) * overlap + self._surcharge * (
            overlap > 0
        )
        return self._value.take(flat_idx).sum(axis=0) + meeting_cost


def longest_wait_cost(
    genes: np.ndarray, rules: TripRules, group_size: np.ndarray, **flights: np.ndarray
) -> np.ndarray:
    """Return the total fare plus the group size times the longest individual wait."""
    legs = get_selected_legs(genes, rules, **flights)
    overlap = legs.arrival.max(axis=0) - _min_over_members(legs.departure, group_size)
    longest_wait = overlap - _min_over_members(
        legs.arrival - legs.departure, group_size
    )
    return legs.fare.sum(axis=0) + group_size[:, None] * longest_wait


def _min_over_members(minutes: np.ndarray, group_size: np.ndarray) -> np.ndarray:
    """Return the minimum over each group's travellers, ignoring zero padding. Sums and maxima need no masking."""
    if group_size.min() < len(minutes):
        is_padding = np.arange(len(minutes))[:, None, None] >= group_size[:, None]
        minutes = minutes + is_padding * minutes.dtype.type(MINUTES_PER_DAY)
    return minutes.min(axis=0).astype(np.int64)
