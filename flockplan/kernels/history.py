"""Minimum group costs on given days, computed from the flight history of the members' routes.

A history has shape (groups, travellers, versions, 4) and lists a route's flight versions in line order. Each holds
its start day, exclusive end day, price and minute at the destination. All-zero entries are never valid.
"""

from __future__ import annotations

import numpy as np

from flockplan.kernels.exact import build_cost_grid
from flockplan.kernels.slots import UNAVAILABLE, group_by_slot, build_slot_tables
from flockplan.settings import TripRules


def min_costs_by_day(
    out: np.ndarray,
    back: np.ndarray,
    group: np.ndarray,
    day: np.ndarray,
    rules: TripRules,
) -> np.ndarray:
    """Return the exact minimum cost of each ``group`` on its ``day``, or ``UNAVAILABLE`` if a route has no flight."""
    out_count, *out_tables = _get_options_for_day(out, group, day, rules.max_options)
    return_count, *return_tables = _get_options_for_day(
        back, group, day, rules.max_options
    )
    hi = (
        group_by_slot(rules, out_count, return_count, fill=rules.max_options).min(
            axis=(0, 3)
        )
        - 1
    )
    feasible = (hi >= 0).all(axis=1)
    costs = np.full(len(group), UNAVAILABLE)
    if feasible.any():
        slots = build_slot_tables(hi, rules, *out_tables, *return_tables).at(feasible)
        costs[feasible] = build_cost_grid(slots, out.shape[1], rules).total.min(
            axis=(1, 2)
        )
    return costs


def _get_options_for_day(
    history: np.ndarray, group: np.ndarray, day: np.ndarray, max_options: int
):
    """Return each traveller's option count as of ``day``, and the prices and minutes indexed by option."""
    is_valid = (history[group, ..., 0] <= day[:, None, None]) & (
        day[:, None, None] < history[group, ..., 1]
    )
    option_rank = is_valid.cumsum(axis=2)
    option_count = np.minimum(option_rank[..., -1:], max_options)
    problem, traveller, version = np.nonzero(is_valid & (option_rank <= max_options))
    exists = np.arange(option_count.max()) < option_count
    price, minute = np.zeros((2, *exists.shape), np.int64)
    price[exists], minute[exists] = history[group[problem], traveller, version, 2:].T
    return option_count, price, minute
