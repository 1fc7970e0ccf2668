"""Repair bookings invalidated by timetable changes and compute fallbacks for flight cancellations."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.kernels.fallbacks import leave_one_out
from flockplan.kernels.slots import UNAVAILABLE, build_slot_tables
from flockplan.operators.blockwise import SOURCE_ROW, Arrays, map_blocks
from flockplan.operators.bookings import match_legs, parse_bookings
from flockplan.operators.problems import (
    COST_COLUMNS,
    DETAIL_COLUMNS,
    aggregate_problems,
    join_menus,
)
from flockplan.operators.roster import flatten_groups
from flockplan.operators.solving import exact_optimum, solver_cells_sql
from flockplan.operators.timetable import LEGS, build_airport_menus
from flockplan.session import materialize, task_count
from flockplan.settings import DEFAULT_RULES, Layout, TripRules

_FLIGHT_FIELDS = ("line_no", "depart_min", "arrive_min", "price")
_LINE_NO_COLUMNS = tuple(f"{leg}_line_no" for leg in LEGS)
# Cancellations a task evaluates at once for a group; reduced if their schedules would exceed the total member limit.
FLIGHTS_PER_CHUNK = 64
_MEMBERS_PER_CHUNK = 1 << 18


def repair_bookings(
    bookings: DataFrame,
    groups: DataFrame,
    lines: DataFrame,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Build a valid trip for every plannable group with a booking, preserving booked flights that still exist.

    A leg is ``kept`` if a flight on the member's route matches the booked times anywhere in the timetable; if
    several match, the first is used. Every other leg, booked or not, is assigned an available flight on its route.
    These legs are optimized jointly to minimize the group's cost at timetable prices, with ties going to earlier lines.
    Only the position and the times of a booking are read.

    Args:
        bookings: The travellers' existing bookings.
        groups: The nested groups.
        lines: The current timetable lines.
        rules: The trip cost rules. The layout setting is ignored.

    Returns:
        ``group_id, pos, leg, kept``; the flight's ``line_no, depart_min, arrive_min, price``; and ``group_cost``.
    """
    rules = replace(rules, layout=Layout.PAIRED)
    lines = materialize(
        lines.filter(F.contains(F.expr("line_text"), F.lit(rules.destination)))
    )
    booked_groups = groups.select("group_id", "members").join(
        bookings.select("group_id").distinct(), "group_id"
    )
    roster = materialize(flatten_groups(booked_groups).drop("traveller"))

    booked = parse_bookings(bookings).drop("origin").join(roster, ["group_id", "pos"])
    matched = (
        match_legs(booked, lines, rules)
        .filter("line_no IS NOT NULL")
        .withColumnRenamed("listed_price", "price")
    )
    pinned = matched.groupBy("group_id", "pos").agg(
        *(
            F.expr(
                f"min(IF(leg = '{leg}', struct({', '.join(_FLIGHT_FIELDS)}), NULL)) AS {leg}_pin"
            )
            for leg in LEGS
        )
    )
    # Restrict each kept leg to its booked flight so the solver cannot change it.
    overrides = {
        f"{leg}_{field}": F.expr(
            f"IF({leg}_pin IS NULL, {leg}_{field}, array({leg}_pin.{field}))"
        )
        for leg in LEGS
        for field in _FLIGHT_FIELDS
    }
    members = join_menus(
        roster.join(pinned, ["group_id", "pos"], "left"),
        build_airport_menus(lines, rules),
        roster=roster,
    )
    kept_flags = F.expr(
        "sort_array(collect_list(struct(pos, isnotnull(out_pin) AS out, isnotnull(return_pin) AS return)))"
    )
    problems = aggregate_problems(
        members.withColumns(overrides), rules, [kept_flags.alias("kept")]
    )

    solutions = exact_optimum(
        problems, rules, keep=["kept", *COST_COLUMNS, *DETAIL_COLUMNS]
    )
    leg_exprs = [
        f"""transform(kept, (member, pos) -> struct(pos, '{leg}' AS leg, member.{leg} AS kept,
                {", ".join(f"{leg}_{field}[pos][genes[2 * pos + {slot}]] AS {field}" for field in _FLIGHT_FIELDS)}))"""
        for slot, leg in enumerate(LEGS)
    ]
    return solutions.selectExpr(
        "group_id", f"inline(concat({', '.join(leg_exprs)}))", "cost AS group_cost"
    )


def cancellation_fallbacks(
    problems: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """For each flight in a group's optimal schedule, find the cheapest schedule that excludes it.

    Only that flight is cancelled: option indices are unchanged, and any member may change flights. A flight shared
    by several members produces one row, while a flight listed twice counts as two. The flights of a large group are
    distributed across tasks.

    Returns:
        ``group_id, line_no, genes, cost`` and the ``extra_cost`` over the optimal schedule. The last three are null
        if the group can't travel without the flight. Ties go to the lexicographically smallest genes.
    """

    def solve_block(block: Arrays) -> Arrays:
        slots = build_slot_tables(
            block["hi"], rules, **{name: block[name] for name in COST_COLUMNS}
        )
        result = leave_one_out(
            slots,
            rules,
            *(block[name] for name in _LINE_NO_COLUMNS),
            block["first"],
            block["part_size"][0],
        )
        return {
            SOURCE_ROW: result.problem,
            "line_no": result.line_no,
            "avoidable": result.cost < UNAVAILABLE,
            "genes": np.pad(
                result.genes,
                ((0, 0), (0, block["hi"].shape[1] - result.genes.shape[1])),
            ),
            "cost": result.cost,
            "extra_cost": result.cost - result.planned_cost,
        }

    chunk_size_sql = f"int(greatest(least({FLIGHTS_PER_CHUNK}, {_MEMBERS_PER_CHUNK} div group_size), 1))"
    max_flights_sql = (
        f"2 * least(group_size, {rules.max_options:d} * size(array_distinct(origins)))"
    )
    chunks = problems.selectExpr(
        "*",
        f"{chunk_size_sql} AS part_size",
        f"explode(sequence(0, {max_flights_sql} - 1, {chunk_size_sql})) AS first",
    )
    fallbacks = map_blocks(
        chunks.repartition(task_count(problems.sparkSession), "group_id", "first"),
        solve_block,
        reads=["hi", *COST_COLUMNS, *_LINE_NO_COLUMNS, "first", "part_size"],
        adds="line_no bigint, avoidable boolean, genes array<int>, cost bigint, extra_cost bigint",
        keep=["group_id"],
        alike=["group_size"],
        cells_per_row=solver_cells_sql(rules),
    )
    result_exprs = [
        f"IF(avoidable, {name}, NULL) AS {name}"
        for name in ("genes", "cost", "extra_cost")
    ]
    return fallbacks.selectExpr("group_id", "line_no", *result_exprs)


def critical_flights(fallbacks: DataFrame) -> DataFrame:
    """Aggregate the impact of cancelling each planned flight across all groups.

    Returns:
        ``line_no``; the ``group_count`` on the flight; the ``stranded_count`` of groups without a fallback; and the
        total and maximum extra cost of the remaining groups, which are null if all are stranded.
    """
    return fallbacks.groupBy("line_no").agg(
        F.expr("count(*) AS group_count"),
        F.expr("count_if(cost IS NULL) AS stranded_count"),
        F.expr("sum(extra_cost) AS total_extra_cost"),
        F.expr("max(extra_cost) AS worst_extra_cost"),
    )
