"""Find the minimum-cost fallback schedule for the cancellation of each flight in an optimal schedule.

All flights of a group share one grid from :func:`~flockplan.kernels.exact.build_cost_grid`. A cancellation removes
one option from the few genes that can select the flight, so it can only increase a cell's cost, by an amount that
depends only on those genes. Each cell's base cost is therefore a lower bound: cells are scanned in ascending order
of base cost until it exceeds the best cost found.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from flockplan.kernels.exact import (
    CostGrid,
    find_min_cost_cells,
    build_cost_grid,
    lexicographic_min_genes,
)
from flockplan.kernels.slots import UNAVAILABLE, Slots, group_by_slot
from flockplan.settings import TripRules

_INITIAL_CELL_COUNT = 16
_OPTIONS_PER_BATCH = 1 << 20


class Fallbacks(NamedTuple):
    """Fallback schedules, one per cancelled flight. ``cost`` is ``UNAVAILABLE`` if no feasible fallback exists."""

    problem: np.ndarray
    line_no: np.ndarray
    genes: np.ndarray
    cost: np.ndarray
    planned_cost: np.ndarray


class _RemovedOptions(NamedTuple):
    """Gene options removed by cancellations, sorted by cancellation index (``case``)."""

    case: np.ndarray
    slot: np.ndarray
    option: np.ndarray


def leave_one_out(
    slots: Slots,
    rules: TripRules,
    out_line_no: np.ndarray,
    return_line_no: np.ndarray,
    start: np.ndarray,
    count: int,
) -> Fallbacks:
    """Cancel ``count`` of each problem's planned flights one at a time, in line order from index ``start``.

    Ties between schedules are broken lexicographically on the used genes.
    """
    grid = build_cost_grid(slots, out_line_no.shape[1], rules)
    planned_genes = lexicographic_min_genes(
        slots.value, grid.row, grid.column, *find_min_cost_cells(grid.total)
    )

    line_nos = np.union1d(out_line_no, return_line_no)
    offset = len(line_nos) * np.arange(len(planned_genes))[:, None, None]
    flights = group_by_slot(
        rules,
        *(
            offset + np.searchsorted(line_nos, leg)
            for leg in (out_line_no, return_line_no)
        ),
        fill=-1,
    )
    # Deduplicate: when the origin is the destination, a gene selects the same flight for both legs.
    flights[1][flights[1] == flights[0]] = -1
    planned_flights = np.setdiff1d(
        np.take_along_axis(flights, planned_genes[None, :, :, None], axis=3), [-1]
    )
    flight_problem = planned_flights // len(line_nos)
    position = (
        np.arange(len(planned_flights))
        - np.searchsorted(flight_problem, flight_problem)
        - start[flight_problem]
    )
    cancelled = planned_flights[(position >= 0) & (position < count)]
    problem, line_idx = np.divmod(cancelled, len(line_nos))

    removed_idx = np.nonzero(np.isin(flights, cancelled) & (slots.value < UNAVAILABLE))
    case = np.searchsorted(cancelled, flights[removed_idx])
    removed = _RemovedOptions(
        *(column[case.argsort()] for column in (case, *removed_idx[2:]))
    )
    remaining = slots.value[problem]
    remaining[removed] = UNAVAILABLE

    cost, case, cell = _min_cells_after_cancellation(
        grid, slots.value, problem, remaining, removed
    )
    best_limits = np.divmod(cell, grid.total.shape[2])
    genes = lexicographic_min_genes(
        remaining, grid.row[problem], grid.column[problem], case, *best_limits
    )
    return Fallbacks(
        problem, line_nos[line_idx], genes, cost, grid.total.min(axis=(1, 2))[problem]
    )


def _min_cells_after_cancellation(
    grid: CostGrid,
    value: np.ndarray,
    problem: np.ndarray,
    remaining: np.ndarray,
    removed: _RemovedOptions,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cancellation's minimum cost and all optimal (cancellation, cell) pairs, sorted by cancellation."""
    total = grid.total.reshape(len(value), -1)
    cell_order = total.argsort(axis=1)
    gene_idx = problem[removed.case], removed.slot
    before = value[gene_idx]
    after = remaining[removed.case, removed.slot]
    row = grid.row[gene_idx]
    column = grid.column[gene_idx]

    best_cost = np.full(len(problem), UNAVAILABLE)
    active = np.ones(len(problem), bool)
    active[removed.case[after.min(axis=1) == UNAVAILABLE]] = False
    candidates = [np.zeros((3, 0), np.int64)]
    start = 0
    while start < total.shape[1]:
        active &= total[problem, cell_order[problem, start]] <= np.minimum(
            best_cost, UNAVAILABLE - 1
        )
        if not active.any():
            break
        cases, removed_idx = np.flatnonzero(active), np.flatnonzero(
            active[removed.case]
        )
        stop = start + max(
            min(
                _INITIAL_CELL_COUNT + 3 * start,
                _OPTIONS_PER_BATCH // before[removed_idx].size,
            ),
            1,
        )
        cells = cell_order[problem[cases], start:stop]
        cell_row, cell_column = np.divmod(
            cells[np.searchsorted(cases, removed.case[removed_idx]), None],
            grid.total.shape[2],
        )
        within_limits = (row[removed_idx, :, None] <= cell_row) & (
            column[removed_idx, :, None] <= cell_column
        )
        old_min, new_min = (
            np.where(within_limits, values[removed_idx, :, None], UNAVAILABLE).min(
                axis=1
            )
            for values in (before, after)
        )

        case_offsets = np.searchsorted(removed.case[removed_idx], cases)
        base_cost = total[problem[cases, None], cells]
        feasible = np.logical_and.reduceat(new_min < UNAVAILABLE, case_offsets) & (
            base_cost < UNAVAILABLE
        )
        cost = np.where(
            feasible,
            base_cost + np.add.reduceat(new_min - old_min, case_offsets),
            UNAVAILABLE,
        )
        best_cost[cases] = np.minimum(best_cost[cases], cost.min(axis=1))
        candidate_idx = np.nonzero(feasible & (cost == best_cost[cases, None]))
        candidates.append(
            np.stack(
                [cases[candidate_idx[0]], cells[candidate_idx], cost[candidate_idx]]
            )
        )
        start = stop

    case, cell, cost = np.concatenate(candidates, axis=1)
    optimal_idx = np.flatnonzero(cost == best_cost[case])
    optimal_idx = optimal_idx[case[optimal_idx].argsort()]
    return best_cost, case[optimal_idx], cell[optimal_idx]
