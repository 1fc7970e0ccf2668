"""Exact solver for the minimum-cost schedule of every problem in a block.

For fixed limits on the latest arrival and the earliest departure, each gene can independently take
its cheapest feasible option (see :mod:`flockplan.kernels.slots`). Slack limits can only
overestimate the cost, so the minimum over all limits that occur in the timetable is exact. A gene's
best value is a step function of the two limits; its deltas are added to one grid and accumulated
with a 2D prefix sum. Runtime is linear in the number of travellers, and each grid dimension is
bounded by the number of minutes in a day.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from flockplan.kernels.slots import UNAVAILABLE, Slots, meeting_cost
from flockplan.settings import TripRules


class CostGrid(NamedTuple):
    """Minimum cost for every pair of arrival and departure limits.

    Attributes:
        total: Costs by problem, arrival limit and departure limit; ``UNAVAILABLE`` where a gene has no feasible option.
        row: For each option of each gene, the index of the first arrival limit it satisfies.
        column: The corresponding index into the departure limits.
    """

    total: np.ndarray
    row: np.ndarray
    column: np.ndarray


def find_optimal_genes(slots: Slots, n_travellers: int, rules: TripRules) -> np.ndarray:
    """Return the used genes of each problem's minimum-cost schedule, breaking ties lexicographically."""
    grid = build_cost_grid(slots, n_travellers, rules)
    return lexicographic_min_genes(
        slots.value, grid.row, grid.column, *find_min_cost_cells(grid.total)
    )


def build_cost_grid(slots: Slots, n_travellers: int, rules: TripRules) -> CostGrid:
    """Build the :class:`CostGrid` for each problem."""
    late_limits, row = _candidate_limits(slots.late)
    early_limits, column = _candidate_limits(slots.early)
    shape = (len(row), late_limits.shape[1], early_limits.shape[1])

    rows, columns, value_deltas, feasibility_deltas = compute_slot_deltas(
        slots.value, row, column
    )
    cells = (
        (np.arange(shape[0])[:, None, None, None] * shape[1] + rows) * shape[2]
        + columns
    ).ravel()
    total = meeting_cost(
        late_limits[:, :, None], early_limits[:, None, :], n_travellers, rules
    )
    _add_slot_costs(total, cells, value_deltas, feasibility_deltas)
    return CostGrid(total, row, column)


def find_min_cost_cells(total: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the problem, row and column indices of every minimum-cost cell in each grid."""
    return np.unravel_index(
        np.flatnonzero(total == total.min(axis=(1, 2), keepdims=True)), total.shape
    )


def lexicographic_min_genes(
    value, row, column, problem, best_row, best_column
) -> np.ndarray:
    """Return the lexicographically smallest optimal genes over the given cells, which must be sorted by ``problem``."""
    tie_ranks = np.arange(len(problem)) - np.searchsorted(problem, problem)
    genes = np.full(value.shape[:2], value.shape[2])
    for rank in range(tie_ranks.max(initial=-1) + 1):
        mask = tie_ranks == rank
        tied = problem[mask]
        within_limits = (row[tied] <= best_row[mask, None, None]) & (
            column[tied] <= best_column[mask, None, None]
        )
        genes[tied] = _lexicographic_min(
            genes[tied],
            np.where(within_limits, value[tied], UNAVAILABLE).argmin(axis=2),
        )
    return genes


def find_optimal_limits(
    late, early, value_deltas, feasibility_deltas, n_travellers: int, rules: TripRules
):
    """Return all optimal limit pairs and their cost for one problem, given the deltas of all its slots."""
    late_limits, row = np.unique(late, return_inverse=True)
    early_limits, column = np.unique(early, return_inverse=True)
    total = meeting_cost(
        late_limits[None, :, None], early_limits[None, None, :], n_travellers, rules
    )
    _add_slot_costs(
        total, row * len(early_limits) + column, value_deltas, feasibility_deltas
    )
    best_cells = find_min_cost_cells(total)
    return late_limits[best_cells[1]], early_limits[best_cells[2]], total[best_cells]


def compute_slot_deltas(value: np.ndarray, row: np.ndarray, column: np.ndarray):
    """Compute where and by how much each slot's best value changes as the limits are relaxed.

    Returns the row indices, column indices, value deltas and feasibility deltas. A slot is feasible when
    any option is within the limits. All four broadcast to the shape (problems, slots, options, options).
    """
    row_order = row.argsort(axis=2)
    column_order = column.argsort(axis=2)
    n_options = value.shape[2]
    best = np.full((*value.shape[:2], n_options * n_options), UNAVAILABLE)
    np.put_along_axis(
        best,
        row_order.argsort(axis=2) * n_options + column_order.argsort(axis=2),
        value,
        axis=2,
    )
    best = best.reshape(*value.shape, n_options)
    best = np.minimum.accumulate(np.minimum.accumulate(best, axis=2), axis=3)
    feasible = (best < UNAVAILABLE).astype(np.int32)
    rows = np.take_along_axis(row, row_order, axis=2)[..., :, None]
    columns = np.take_along_axis(column, column_order, axis=2)[..., None, :]
    return rows, columns, _steps(best * feasible), _steps(feasible)


def _add_slot_costs(
    total: np.ndarray,
    cells: np.ndarray,
    value_deltas: np.ndarray,
    feasibility_deltas: np.ndarray,
) -> None:
    """Add slot values to ``total`` in place, and mark cells with any infeasible slot as ``UNAVAILABLE``."""
    total += _prefix_sum_2d(cells, value_deltas, total.shape)
    feasible_counts = _prefix_sum_2d(cells, feasibility_deltas, total.shape)
    np.copyto(total, UNAVAILABLE, where=feasible_counts < feasible_counts[:, -1:, -1:])


def _candidate_limits(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each problem's sorted, distinct candidate limits and the index of the first one each option satisfies."""
    lower_bound = times.min(axis=2).max(axis=1)
    clamped_times = np.maximum(times.reshape(len(times), -1), lower_bound[:, None])
    order = clamped_times.argsort(axis=1)
    sorted_times = np.take_along_axis(clamped_times, order, axis=1)
    rank = (np.diff(sorted_times, prepend=sorted_times[:, :1]) > 0).cumsum(axis=1)
    # Pad shorter lists with a slack limit, which is never optimal.
    limits = np.repeat(sorted_times[:, -1:] + 1, rank.max() + 1, axis=1)
    np.put_along_axis(limits, rank, sorted_times, axis=1)
    index = np.empty_like(rank)
    np.put_along_axis(index, order, rank, axis=1)
    return limits, index.reshape(times.shape)


def _steps(table: np.ndarray) -> np.ndarray:
    zero = table.dtype.type(0)
    return np.diff(np.diff(table, axis=2, prepend=zero), axis=3, prepend=zero)


def _prefix_sum_2d(
    cells: np.ndarray, deltas: np.ndarray, shape: tuple[int, int, int]
) -> np.ndarray:
    grid = np.zeros(shape, deltas.dtype)
    np.add.at(grid.reshape(-1), cells, deltas.ravel())
    return grid.cumsum(axis=1, out=grid).cumsum(axis=2, out=grid)


def _lexicographic_min(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the row-wise lexicographic minimum of two arrays."""
    mismatch_idx = (first != second).argmax(axis=1)[:, None]
    return np.where(
        np.take_along_axis(second < first, mismatch_idx, axis=1), second, first
    )
