"""Deterministic schedule optimization for each group: exact solving and local search."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.kernels.descent import descend
from flockplan.kernels.exact import find_optimal_genes
from flockplan.kernels.slots import pack_slots, build_slot_tables
from flockplan.kernels.travel import compute_cost_components
from flockplan.operators.blockwise import Arrays, map_blocks
from flockplan.operators.problems import (
    COST_COLUMNS,
    TRAVEL_COLUMNS,
    build_meeting_problems,
    build_planning_problems,
)
from flockplan.operators.roster import flatten_groups
from flockplan.operators.scoring import aggregate_schedule_totals
from flockplan.operators.skew import lookup_join
from flockplan.operators.timetable import build_destination_menus
from flockplan.session import materialize, create_literal_df, task_count
from flockplan.settings import DEFAULT_RULES, MINUTES_PER_DAY, TripRules


def exact_optimum(
    problems: DataFrame,
    rules: TripRules = DEFAULT_RULES,
    keep: Sequence[str] = (),
    with_slots: bool = False,
) -> DataFrame:
    """Find the minimum-cost schedule for each problem, breaking ties by the smallest genes.

    Returns ``group_id``, the ``keep`` columns and ``genes, fare, wait, surcharge, cost``. ``with_slots`` adds the
    packed ``slots``, from which the problem can be solved again under additional constraints.
    """

    def solve(block: Arrays) -> Arrays:
        upper_bounds = block["hi"]
        flights = {name: block[name] for name in COST_COLUMNS}
        slots = build_slot_tables(upper_bounds, rules, **flights)
        schedules = compute_cost_breakdown(
            find_optimal_genes(slots, upper_bounds.shape[1] // 2, rules), block, rules
        )
        return (
            {**schedules, "slots": pack_slots(slots, rules)}
            if with_slots
            else schedules
        )

    schedule_schema = (
        "genes array<int>, fare bigint, wait bigint, surcharge bigint, cost bigint"
    )
    # Problems are small but compute-heavy, so Spark must not coalesce them into a few partitions. The direct
    # output of build_planning_problems() already has this partitioning and is not shuffled again.
    return map_blocks(
        problems.repartition(task_count(problems.sparkSession), "group_id"),
        solve,
        reads=["hi", *TRAVEL_COLUMNS],
        adds=f"{schedule_schema}, slots binary" if with_slots else schedule_schema,
        keep=["group_id", *keep],
        alike=["group_size"],
        cells_per_row=solver_cells_sql(rules),
    )


def solver_cells_sql(rules: TripRules) -> str:
    """Build SQL that estimates the exact solver's working memory per problem, in array elements."""
    grid_side_sql = f"least({rules.max_options:d}L * group_size, {MINUTES_PER_DAY})"
    return (
        f"{grid_side_sql} * {grid_side_sql} + {2 * rules.max_options**2}L * group_size"
    )


def polish_schedules(
    schedules: DataFrame, problems: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Improve one valid schedule per group by steepest descent until it reaches a local optimum.

    Takes ``group_id, genes, cost`` and returns ``group_id, start_cost, moves, genes, cost``.
    """

    def run_local_search(block: Arrays) -> Arrays:
        upper_bounds = block["hi"]
        flights = {name: block[name] for name in COST_COLUMNS}
        genes, moves = descend(
            build_slot_tables(upper_bounds, rules, **flights),
            block["start"],
            upper_bounds.shape[1] // 2,
            rules,
        )
        return {"moves": moves, **compute_cost_breakdown(genes, block, rules)}

    return map_blocks(
        schedules.selectExpr("group_id", "genes AS start", "cost AS start_cost").join(
            problems, "group_id"
        ),
        run_local_search,
        reads=["start", "hi", *TRAVEL_COLUMNS],
        adds="moves int, genes array<int>, cost bigint",
        keep=["group_id", "start_cost"],
        alike=["group_size"],
        cells_per_row=f"{rules.max_options:d}L * size(hi)",
    )


def compute_cost_breakdown(
    genes: np.ndarray, block: Arrays, rules: TripRules
) -> Arrays:
    """Return ``genes, fare, wait, surcharge, cost`` for one schedule per problem. Missing genes are padded with 0."""
    genes = np.pad(genes, ((0, 0), (0, block["hi"].shape[1] - genes.shape[1])))
    components = compute_cost_components(
        genes[:, None], rules, **{name: block[name] for name in TRAVEL_COLUMNS}
    )
    return {
        "genes": genes,
        **{name: values[:, 0] for name, values in components.items()},
        "cost": sum(components.values())[:, 0],
    }


def optimality_gap(
    best: DataFrame, problems: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the gap between each group's best known ``cost`` and its optimum; null if no cost is known."""
    optima = exact_optimum(problems, rules, keep=["group_size"])
    return optima.join(
        best.selectExpr("group_id", "cost AS best_cost"), "group_id", "left"
    ).selectExpr(
        "group_id",
        "group_size",
        "cost AS min_cost",
        "best_cost",
        "best_cost - cost AS gap",
        "IF(cost > 0, (best_cost - cost) / cost, NULL) AS gap_ratio",
    )


def cheapest_fare_baseline(
    problems: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each group's cost if every member takes their cheapest flights, and the optimum's ``saving`` over it."""
    optima = exact_optimum(problems, rules, keep=COST_COLUMNS)
    members = optima.selectExpr(
        "group_id", "cost AS min_cost", f"inline(arrays_zip({', '.join(COST_COLUMNS)}))"
    )
    legs = members.selectExpr(
        "group_id",
        "min_cost",
        "array_min(out_price) AS out_price",
        "array_min(return_price) AS return_price",
        "out_arrive_min[int(array_position(out_price, array_min(out_price))) - 1] AS out_arrive_min",
        "return_depart_min[int(array_position(return_price, array_min(return_price))) - 1] AS return_depart_min",
    )
    return aggregate_schedule_totals(legs, ["group_id", "min_cost"], rules).selectExpr(
        "group_id", "fare", "wait", "surcharge", "cost", "cost - min_cost AS saving"
    )


def best_meeting_airport(
    groups: DataFrame,
    lines: DataFrame,
    airports: DataFrame,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Find each group's cheapest meeting airport among the ``airport`` values in ``airports``.

    ``hub_cost`` is the cost of meeting at the default destination in ``rules``, whether or not
    it is listed in ``airports``.
    """
    listed = airports.selectExpr("airport AS destination", "true AS listed")
    candidates = airports.select("airport").union(
        create_literal_df(groups.sparkSession, [[rules.destination]], "airport string")
    )
    problems = build_meeting_problems(
        groups, build_destination_menus(lines, candidates, rules), rules
    )
    optima = exact_optimum(problems, rules, keep=["destination"]).join(
        listed, "destination", "left"
    )
    summary = optima.groupBy("group_id").agg(
        F.expr("min(IF(listed, struct(cost, destination), NULL)) AS best"),
        F.expr("int(count(listed)) AS feasible_airports"),
        F.min(F.when(F.expr("destination") == rules.destination, F.expr("cost"))).alias(
            "hub_cost"
        ),
    )
    return summary.filter("feasible_airports > 0").selectExpr(
        "group_id",
        "best.destination AS airport",
        "best.cost AS cost",
        "feasible_airports",
        "hub_cost",
    )


def shared_problems(
    groups: DataFrame, menus: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate groups by their ordered origins, solve each distinct problem once, and join the results back.

    Returns ``group_id, solved_as, group_count, genes, cost`` for every plannable group.
    """
    keyed_groups = groups.selectExpr(
        "group_id", "group_seq", "members", "members.origin AS origins"
    )
    representatives = keyed_groups.groupBy("origins").agg(
        F.expr("min(struct(group_seq, group_id, members)) AS first"),
        F.expr("count(*) AS group_count"),
    )
    representatives = materialize(
        representatives.select(
            "origins", "group_count", "first.group_id", "first.members"
        )
    )
    problems = build_planning_problems(
        flatten_groups(representatives.select("group_id", "members")), menus, rules
    )
    solved = representatives.join(
        exact_optimum(problems, rules), "group_id"
    ).selectExpr("origins", "group_id AS solved_as", "group_count", "genes", "cost")
    return lookup_join(
        keyed_groups.select("group_id", "origins"), solved, ["origins"], ["group_id"]
    ).drop("origins")
