"""Plan all groups under a shared budget, minimizing the total wait time.

The budget is the only constraint that couples the groups, so Lagrangian relaxation applies (Everett, 1963). Given a
price per minute of waiting, each group can be solved independently, and total spend rises with that price. The search
looks for the price that exhausts the budget, bracketing it between a lower bound whose schedules are within budget
(``thrifty``) and an upper bound whose schedules are not (``lavish``). A group that spends the same at both bounds is
resolved and excluded from later passes. The remaining budget then goes to the undecided groups that save the most
minutes per unit of spend.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from flockplan.kernels.slots import group_by_slot, build_slot_tables
from flockplan.kernels.tradeoff import find_tradeoff_genes
from flockplan.operators.blockwise import Arrays, map_blocks
from flockplan.operators.ordering import with_running_totals
from flockplan.operators.problems import COST_COLUMNS, TRAVEL_COLUMNS
from flockplan.operators.solving import compute_cost_breakdown, solver_cells_sql
from flockplan.session import task_count, new_work_dir
from flockplan.settings import DEFAULT_RULES, TripRules
from flockplan.sources.tables import write_table

DEFAULT_ALLOWANCE = 20

_SCHEDULE_FIELDS = {"genes": "array<int>", "money": "bigint", "wait": "bigint"}
_IS_UNDECIDED = "thrifty.money < lavish.money"


class _SpendTotals(NamedTuple):
    """Total spend and wait across all groups at one price grid index (``rung``)."""

    rung: float
    money: int
    wait: int


class _WaitPriceGrid:
    """Geometric grid of prices per minute, as small-integer fractions. Neighbours differ by less than ``tolerance``."""

    def __init__(self, tolerance: float) -> None:
        self._step = math.sqrt(1 + tolerance)
        self._precision = 4 / tolerance

    def price(self, grid_idx: float) -> Fraction | float:
        if math.isinf(grid_idx):
            return self._step**grid_idx
        ratio = self._step ** abs(grid_idx)
        denominator = math.ceil(self._precision / ratio)
        return Fraction(round(ratio * denominator), denominator) ** (
            1 if grid_idx > 0 else -1
        )

    def between(self, thrifty: _SpendTotals, lavish: _SpendTotals) -> int:
        """Return the grid index strictly between the two bounds that is closest to their break-even price."""
        break_even_idx = math.log(
            (lavish.money - thrifty.money) / (thrifty.wait - lavish.wait), self._step
        )
        return int(min(max(round(break_even_idx), thrifty.rung + 1), lavish.rung - 1))


def allocate_travel_budget(
    problems: DataFrame,
    allowance: int = DEFAULT_ALLOWANCE,
    rules: TripRules = DEFAULT_RULES,
    tolerance: float = 0.002,
) -> DataFrame:
    """Select a schedule for each group, minimizing the total wait within the shared budget.

    A schedule's spend (``money``) is its fare plus its surcharge. The budget is the minimum total spend plus the
    ``allowance`` for every member, pooled across all groups. It is never exceeded. The total wait is at most
    ``1 + tolerance`` times the optimum, plus the wait of one group.

    Returns:
        ``group_id, genes, money, wait``, ``cost`` (``money + wait``), and the group's ``min_money``.
    """
    if allowance < 0 or not 0.0001 <= tolerance <= 1:
        raise ValueError(
            "allowance must not be negative, and tolerance must be from 0.0001 to 1"
        )
    work_dir = new_work_dir(problems.sparkSession, "budget-passes")
    price_grid = _WaitPriceGrid(tolerance)
    initial_schedules = _solve_at_prices(
        problems.select("group_id", "hi", *TRAVEL_COLUMNS),
        {"thrifty": 0, "lavish": math.inf},
        rules,
    )
    groups = write_table(
        initial_schedules.selectExpr("*", "thrifty.money AS min_money"), f"{work_dir}/0"
    )
    traveller_count, *totals = _collect_sums(
        groups,
        "group_size",
        "thrifty.money",
        "thrifty.wait",
        "lavish.money",
        "lavish.wait",
    )
    bounds = {
        "thrifty": _SpendTotals(-math.inf, *totals[:2]),
        "lavish": _SpendTotals(math.inf, *totals[2:]),
    }
    budget = bounds["thrifty"].money + allowance * traveller_count
    if bounds["lavish"].money <= budget or not allowance:
        return _select_schedule(groups, "lavish" if allowance else "thrifty")

    resolved_schedules = []
    for pass_no in itertools.count(1):
        resolved_schedules.append(
            _select_schedule(groups.filter(f"NOT {_IS_UNDECIDED}"), "thrifty")
        )
        groups = groups.filter(_IS_UNDECIDED)
        if _is_within_tolerance(
            **bounds, budget=budget, ladder=price_grid, tolerance=tolerance
        ):
            break
        grid_idx = price_grid.between(**bounds)
        groups = write_table(
            _solve_at_prices(groups, {"tried": price_grid.price(grid_idx)}, rules),
            f"{work_dir}/{pass_no}",
        )
        extra_spend, wait_saved = _collect_sums(
            groups, "tried.money - thrifty.money", "thrifty.wait - tried.wait"
        )
        new_totals = _SpendTotals(
            grid_idx,
            bounds["thrifty"].money + extra_spend,
            bounds["thrifty"].wait - wait_saved,
        )
        bound_name = "thrifty" if new_totals.money <= budget else "lavish"
        bounds[bound_name], groups = new_totals, groups.drop(
            bound_name
        ).withColumnRenamed("tried", bound_name)
    return reduce(
        DataFrame.union,
        resolved_schedules,
        _allocate_remaining_budget(groups, budget - bounds["thrifty"].money),
    )


def _is_within_tolerance(
    thrifty: _SpendTotals,
    lavish: _SpendTotals,
    budget: int,
    ladder: _WaitPriceGrid,
    tolerance: float,
) -> bool:
    """Check whether interpolating between the two bounds is within ``tolerance`` of the optimal wait for the budget.

    This always holds if their prices are adjacent on the grid. Each price also gives a lower bound on the wait:
    reducing the wait below that of its schedules costs at least that price per minute.
    """
    if lavish.rung - thrifty.rung <= 1:
        return True
    upgrade_fraction = Fraction(budget - thrifty.money, lavish.money - thrifty.money)
    finite_bounds = [bound for bound in (thrifty, lavish) if math.isfinite(bound.rung)]
    wait_lower_bound = max(
        [
            lavish.wait,
            *(
                bound.wait + (bound.money - budget) / ladder.price(bound.rung)
                for bound in finite_bounds
            ),
        ]
    )
    return (
        thrifty.wait - upgrade_fraction * (thrifty.wait - lavish.wait)
        <= (1 + tolerance) * wait_lower_bound
    )


def _allocate_remaining_budget(
    undecided_groups: DataFrame, remaining_budget: int
) -> DataFrame:
    """Upgrade groups to their ``lavish`` schedules, by minutes saved per unit of spend, until the budget runs out."""
    upgrades = undecided_groups.selectExpr(
        "group_id",
        "min_money",
        "thrifty",
        "lavish",
        "0 AS everyone",
        "(lavish.wait - thrifty.wait) / (lavish.money - thrifty.money) AS wait_per_unit",
    )
    spend_agg = {"spent": ("sum", "lavish.money - thrifty.money")}
    with_running_spend = with_running_totals(
        upgrades, ["everyone"], ["wait_per_unit", "group_id"], spend_agg
    )
    return _select_schedule(
        with_running_spend,
        f"IF(spent + lavish.money - thrifty.money <= {remaining_budget:d}, lavish, thrifty)",
    )


def _solve_at_prices(
    groups: DataFrame, prices: Mapping[str, Fraction | float], rules: TripRules
) -> DataFrame:
    """Add a struct column for each name in ``prices``, holding the group's optimal schedule at that wait price."""

    def solve_block(block: Arrays) -> Arrays:
        slots = build_slot_tables(
            block["hi"], rules, **{name: block[name] for name in COST_COLUMNS}
        )
        fares = group_by_slot(
            rules, block["out_price"], block["return_price"], fill=0
        ).sum(axis=0)
        result = {}
        for name, price in prices.items():
            schedule = compute_cost_breakdown(
                find_tradeoff_genes(
                    slots, fares, block["hi"].shape[1] // 2, rules, price
                ),
                block,
                rules,
            )
            schedule = {**schedule, "money": schedule["fare"] + schedule["surcharge"]}
            result |= {f"{name}_{field}": schedule[field] for field in _SCHEDULE_FIELDS}
        return result

    solved = map_blocks(
        groups.repartition(task_count(groups.sparkSession), "group_id"),
        solve_block,
        reads=["hi", *TRAVEL_COLUMNS],
        adds=", ".join(
            f"{name}_{field} {data_type}"
            for name in prices
            for field, data_type in _SCHEDULE_FIELDS.items()
        ),
        keep=groups.columns,
        alike=["group_size"],
        cells_per_row=solver_cells_sql(rules),
    )
    struct_exprs = [
        f"struct({', '.join(f'{name}_{field} AS {field}' for field in _SCHEDULE_FIELDS)}) AS {name}"
        for name in prices
    ]
    return solved.selectExpr(*groups.columns, *struct_exprs)


def _collect_sums(groups: DataFrame, *exprs: str) -> list[int]:
    return list(
        groups.selectExpr(*(f"coalesce(sum({expr}), 0)" for expr in exprs)).collect()[0]
    )


def _select_schedule(groups: DataFrame, schedule_sql: str) -> DataFrame:
    selected = groups.selectExpr("group_id", f"{schedule_sql} AS chosen", "min_money")
    return selected.selectExpr(
        "group_id", "chosen.*", "chosen.money + chosen.wait AS cost", "min_money"
    )
