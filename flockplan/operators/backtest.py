"""Replay the timetable change log to track each group's minimum cost by day.

The timetable is never rebuilt per day. Each version of a line has a validity interval. An airport's flight options
change only on days when an eligible version starts or ends, and a group is re-solved only on days when the options at
one of its airports change. The work therefore scales with the relevant changes rather than the number of days.

Each traveller is joined to their airport's history once. A group is expanded into days only inside the task that
solves it, so no flights are shuffled or sorted per traveller and day.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.kernels.history import min_costs_by_day
from flockplan.kernels.slots import UNAVAILABLE
from flockplan.operators.blockwise import (
    CELLS_PER_BLOCK,
    SOURCE_ROW,
    Arrays,
    map_blocks,
)
from flockplan.operators.roster import flatten_groups
from flockplan.operators.skew import (
    lookup_join,
    estimate_size_bytes,
    broadcast_or_salted_join,
)
from flockplan.operators.solving import solver_cells_sql
from flockplan.operators.timetable import (
    LEGS,
    ROUTE_KEYS,
    select_first_options,
    filter_airport_flights,
    explode_legs,
)
from flockplan.session import materialize, task_count
from flockplan.settings import DEFAULT_RULES, TripRules


def backtest_plan_costs(
    groups: DataFrame,
    lines: DataFrame,
    changes: DataFrame,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each group's minimum cost on days with timetable changes, merging consecutive equal costs into runs.

    A day's timetable includes all ``changes`` up to the end of that day, including late-arriving ones. If there are no
    changes, there are no days to evaluate and the result is empty.

    Returns:
        For every group, plannable or not, ``group_id``; the run's ``first_day`` and ``last_day``; its ``cost``, null
        while the group can't be planned; and ``missed_saving``, that cost minus the group's lowest cost on any day.
    """
    calendar = _build_change_calendar(changes)
    day_count = calendar.count()
    versions = _prune_flight_versions(
        _build_flight_versions(lines, changes, calendar, day_count, rules),
        day_count,
        rules,
    )
    legs = explode_legs(versions, keep=["since", "until"]).filter(
        F.expr("destination") == rules.destination
    )
    roster = flatten_groups(groups.select("group_id", "members")).selectExpr(
        "group_id", "pos", "origin AS home"
    )
    costs = _compute_daily_costs(
        roster, _build_airport_histories(legs, day_count, rules), rules
    )
    # Ensure every group has a row for the first day, even if it has no members.
    first_days = groups.selectExpr("group_id", "0 AS day_no", "bigint(NULL) AS cost")
    return _runs(costs.unionByName(first_days), calendar, day_count)


def _build_change_calendar(changes: DataFrame) -> DataFrame:
    """Return ``day, day_no`` for days with a change. With one row per date, it is small enough to broadcast."""
    days = changes.selectExpr("date(changed_at) AS day").distinct()
    return materialize(
        days.selectExpr("posexplode(sort_array(collect_list(day))) AS (day_no, day)")
    )


def _build_flight_versions(
    lines: DataFrame,
    changes: DataFrame,
    calendar: DataFrame,
    day_count: int,
    rules: TripRules,
) -> DataFrame:
    """Return the versions of flights to or from the destination, each valid for the days ``[since, until)``."""
    mentions_destination = F.contains(F.expr("line_text"), F.lit(rules.destination))
    edits = changes.withColumns(
        {
            "day": F.expr("date(changed_at)"),
            "line_text": F.when(mentions_destination, F.expr("line_text")),
        }
    )
    edits = edits.join(F.broadcast(calendar), "day").selectExpr(
        "line_no", "day_no", "struct(changed_at, change_id) AS made", "line_text"
    )
    # Treat the initial lines as first-day edits. They precede all other edits because nulls sort first.
    initial_lines = lines.filter(mentions_destination).selectExpr(
        "line_no", "0 AS day_no", "NULL AS made", "line_text"
    )
    by_day = edits.unionByName(initial_lines).groupBy("line_no", "day_no")
    versions = by_day.agg(
        F.expr("max(struct(made, line_text)).line_text AS line_text")
    ).selectExpr(
        "line_no",
        "line_text",
        "day_no AS since",
        f"lead(day_no, 1, {day_count}) OVER (PARTITION BY line_no ORDER BY day_no) AS until",
    )
    return materialize(
        filter_airport_flights(versions, rules.destination).drop("line_text")
    )


def _prune_flight_versions(
    versions: DataFrame, day_count: int, rules: TripRules
) -> DataFrame:
    """Drop flights that are never offered because ``max_options`` earlier lines serve their route on every day."""
    stable_lines = versions.groupBy(*ROUTE_KEYS, "line_no").agg(
        F.expr(f"sum(until - since) = {day_count} AS lasts")
    )
    stable_lines = select_first_options(stable_lines.filter("lasts"), rules.max_options)
    route_cutoffs = stable_lines.filter(
        f"option_no = {rules.max_options - 1:d}"
    ).selectExpr(*ROUTE_KEYS, "line_no AS last_line")
    with_cutoffs = lookup_join(
        versions, route_cutoffs, ROUTE_KEYS, spread_by=["line_no"], how="left"
    )
    return with_cutoffs.filter("last_line IS NULL OR line_no <= last_line")


def _build_airport_histories(
    legs: DataFrame, day_count: int, rules: TripRules
) -> DataFrame:
    """Collect, per ``home``, the versions offered on at least one day and the days they start or end (``turns``).

    ``out_history`` and ``return_history`` are flat arrays in the format that :mod:`flockplan.kernels.history` expects.
    """
    minute_sql = "IF(leg = 'out', flight.arrive_min, flight.depart_min) AS minute"
    # Prices have at most nine digits, so they fit in an int.
    legs = legs.selectExpr(
        "home",
        "leg",
        "flight.line_no",
        "since",
        "until",
        "int(flight.price) AS price",
        minute_sql,
    )
    legs = materialize(legs)
    change_days = legs.selectExpr(
        "home", "explode(array(since, until)) AS day_no"
    ).filter(f"day_no < {day_count}")
    change_days = materialize(
        change_days.groupBy("home").agg(F.expr("collect_set(day_no) AS turns"))
    )
    daily_legs = broadcast_or_salted_join(
        legs,
        change_days,
        estimate_size_bytes(change_days),
        ["home"],
        spread_by=["line_no", "since"],
    ).selectExpr(
        "* EXCEPT (turns)",
        "explode(filter(turns, turn -> turn >= since AND turn < until)) AS day_no",
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY home, leg, day_no ORDER BY line_no) AS nth"
    )
    offered = daily_legs.selectExpr("*", rank_sql).filter(
        f"nth <= {rules.max_options:d}"
    )

    version_sql = "struct(line_no, array(since, until, price, minute) AS numbers)"
    history_aggs = [
        F.expr(
            f"sort_array(collect_set(IF(leg = '{leg}', {version_sql}, NULL))).numbers AS _{leg}"
        )
        for leg in LEGS
    ]
    boundaries_sql = (
        "flatten(transform(concat(_out, _return), numbers -> slice(numbers, 1, 2)))"
    )
    by_home = offered.groupBy("home").agg(*history_aggs)
    return by_home.selectExpr(
        "home",
        *(f"flatten(_{leg}) AS {leg}_history" for leg in LEGS),
        f"array_remove(array_distinct({boundaries_sql}), {day_count}) AS turns",
    )


def _compute_daily_costs(
    roster: DataFrame, histories: DataFrame, rules: TripRules
) -> DataFrame:
    """Return ``group_id, day_no, cost`` for each day on which the options change at one of the group's airports.

    Groups with a route that never has a flight are omitted.
    """

    def solve_block(block: Arrays) -> Arrays:
        out_history, return_history = (
            block[f"{leg}_history"].reshape(*block["out_history"].shape[:2], -1, 4)
            for leg in LEGS
        )
        group_idx, day_idx = np.nonzero(
            np.arange(block["days"].shape[1]) < block["day_total"][:, None]
        )
        days = block["days"][group_idx, day_idx]
        chunk_size = max(1, CELLS_PER_BLOCK // block["day_cells"][0])
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(days), chunk_size)
        )
        costs = np.concatenate(
            [
                min_costs_by_day(
                    out_history, return_history, group_idx[chunk], days[chunk], rules
                )
                for chunk in chunks
            ]
        )
        return {SOURCE_ROW: group_idx, "day_no": days, "cost": costs}

    members = lookup_join(
        roster.filter("group_id IS NOT NULL"),
        histories,
        ["home"],
        ["group_id", "pos"],
        how="left",
    )
    by_group = members.repartition(task_count(roster.sparkSession), "group_id").groupBy(
        "group_id"
    )
    group_histories = by_group.agg(
        F.expr("int(count(*)) AS group_size"),
        F.expr(
            "count_if(array_size(out_history) > 0 AND array_size(return_history) > 0) AS served"
        ),
        F.expr(
            "sort_array(collect_list(struct(pos, out_history, return_history, turns))) AS members"
        ),
    )
    trips = group_histories.filter("served = group_size").selectExpr(
        "group_id",
        "group_size",
        *(f"members.{leg}_history AS {leg}_history" for leg in LEGS),
        "array_distinct(flatten(members.turns)) AS days",
        f"{solver_cells_sql(rules)} AS day_cells",
    )
    solved = map_blocks(
        trips.selectExpr("*", "size(days) AS day_total"),
        solve_block,
        reads=["out_history", "return_history", "days", "day_total", "day_cells"],
        adds="day_no int, cost bigint",
        keep=["group_id"],
        alike=["group_size"],
        cells_per_row="day_total * day_cells",
    )
    return solved.withColumn("cost", F.expr(f"nullif(cost, {UNAVAILABLE}L)"))


def _runs(costs: DataFrame, calendar: DataFrame, day_count: int) -> DataFrame:
    """Merge each group's consecutive days of equal cost into runs. A day may have extra rows with a null cost."""
    daily_costs = (
        costs.repartition("group_id")
        .groupBy("group_id", "day_no")
        .agg(F.expr("max(cost) AS cost"))
    )
    day_window = "OVER (PARTITION BY group_id ORDER BY day_no)"
    run_starts = daily_costs.selectExpr(
        "*", f"day_no = 0 OR cost IS DISTINCT FROM lag(cost) {day_window} AS starts"
    ).filter("starts")
    runs = run_starts.selectExpr(
        "group_id",
        "day_no AS first_no",
        f"lead(day_no, 1, {day_count}) {day_window} - 1 AS last_no",
        "cost",
        "cost - min(cost) OVER (PARTITION BY group_id) AS missed_saving",
    )
    for bound in ("first", "last"):
        runs = runs.join(
            F.broadcast(
                calendar.selectExpr(f"day_no AS {bound}_no", f"day AS {bound}_day")
            ),
            f"{bound}_no",
        )
    return runs.select("group_id", "first_day", "last_day", "cost", "missed_saving")
