"""Planning jobs that process all their input in a single run.

Each job writes three Parquet tables under a new ``output_dir`` and returns the first:

* ``itineraries``: one row per traveller of each plannable group;
* ``skipped_groups``: the reasons the remaining groups were skipped;
* ``rejected_lines``: the timetable lines that could not be parsed as flights.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.operators.budget import allocate_travel_budget
from flockplan.operators.crowds import (
    LARGE_GROUP_THRESHOLD,
    large_group_choices,
    solve_large_groups,
    split_large_groups,
)
from flockplan.operators.itinerary import (
    build_itineraries,
    look_up_flights,
    plan_group_travel,
)
from flockplan.operators.problems import (
    find_unplannable,
    build_group_findings,
    build_planning_problems,
    require_plannable,
    find_route_issues,
)
from flockplan.operators.requests import explode_requested_groups, select_groups
from flockplan.operators.roster import close_gaps, current_roster, flatten_groups
from flockplan.operators.seats import allocate_seats
from flockplan.operators.skew import SizedLookup, lookup_join
from flockplan.operators.timetable import build_airport_menus, require_readable
from flockplan.schemas import PLANNED_ITINERARY, column_names
from flockplan.session import materialize, run_concurrently
from flockplan.settings import DEFAULT_RULES, SearchSettings, TripRules
from flockplan.sources.tables import write_table
from flockplan.sources.timetable_text import quarantine_invalid_lines

ITINERARY_COLUMNS = column_names(PLANNED_ITINERARY)


@dataclass(frozen=True)
class PlanOptions:
    """Configuration for a planning job.

    Attributes:
        rules: The trip rules.
        search: The genetic search settings. If ``None``, every group is solved exactly.
        strict: Fail on malformed lines and unplannable groups before anything is written.
        crowd_size: The minimum size at which the exact solver splits a group from a flat roster across tasks.
            Does not affect results.
    """

    rules: TripRules = DEFAULT_RULES
    search: SearchSettings | None = None
    strict: bool = False
    crowd_size: int = LARGE_GROUP_THRESHOLD


DEFAULT_OPTIONS = PlanOptions()


def plan_groups(
    groups: DataFrame,
    lines: DataFrame,
    output_dir: str,
    options: PlanOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Plan all nested ``groups``."""
    menus = _build_validated_menus(lines, options)
    roster = flatten_groups(groups.select("group_id", "members"))
    itineraries = plan_group_travel(roster, menus, options.rules, options.search)
    findings = find_unplannable(groups, menus, rules=options.rules)
    return _publish(
        itineraries.select(*ITINERARY_COLUMNS), findings, lines, output_dir, options
    )


def plan_roster(
    entries: DataFrame,
    lines: DataFrame,
    output_dir: str,
    options: PlanOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Plan groups from flat sign-up ``entries``, preserving the original ``pos`` in the itineraries.

    Every group uses the configured solver, regardless of size. The exact solver distributes a large group
    across tasks, whereas genetic search keeps each group and its population in a single task.
    """
    rules = options.rules
    menus = _build_validated_menus(lines, options)
    roster = materialize(close_gaps(current_roster(entries), sizes_from=entries))
    small_groups, large_groups = (
        (roster, None)
        if options.search
        else split_large_groups(roster, options.crowd_size)
    )
    itineraries = plan_group_travel(small_groups, menus, rules, options.search)
    if large_groups is not None:
        choices = large_group_choices(
            solve_large_groups(large_groups, menus, rules), rules
        )
        itineraries = itineraries.unionByName(
            look_up_flights(choices, large_groups, menus)
        )

    original_pos = {"pos": F.expr("entered_pos")}
    findings = find_route_issues(roster.withColumns(original_pos), menus, rules)
    return _publish(
        itineraries.withColumns(original_pos).select(*ITINERARY_COLUMNS),
        findings,
        lines,
        output_dir,
        options,
    )


def plan_requests(
    requests: DataFrame,
    groups: DataFrame,
    lines: DataFrame,
    output_dir: str,
    options: PlanOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Plan each requested group once and join its itinerary or findings to every matching ``request_id``."""
    menus, request_group_pairs, selected_groups = run_concurrently(
        groups.sparkSession,
        lambda: _build_validated_menus(lines, options),
        lambda: materialize(
            explode_requested_groups(
                requests.select("request_id", "group_ids")
            ).distinct()
        ),
        lambda: materialize(
            select_groups(groups, requests).select("group_id", "members")
        ),
    )

    def join_requests(df: DataFrame) -> DataFrame:
        return lookup_join(
            request_group_pairs, df, ["group_id"], spread_by=["request_id"]
        ).select("request_id", *df.columns)

    itineraries = plan_group_travel(
        flatten_groups(selected_groups), menus, options.rules, options.search
    )
    findings = find_unplannable(selected_groups, menus, requests, options.rules)
    return _publish(
        join_requests(itineraries.select(*ITINERARY_COLUMNS)),
        join_requests(findings),
        lines,
        output_dir,
        options,
    )


def plan_with_seats(
    groups: DataFrame,
    lines: DataFrame,
    output_dir: str,
    seats: int,
    seed: int = 0,
    options: PlanOptions = DEFAULT_OPTIONS,
    capacities: DataFrame | None = None,
) -> DataFrame:
    """Plan all ``groups`` with ``seats`` seats per flight, unless ``capacities`` overrides it for a ``line_no``.

    Groups that cannot be seated are skipped as ``no_seats``.
    """
    return _plan_jointly(
        groups,
        lines,
        output_dir,
        options,
        lambda problems: allocate_seats(
            problems, seats, options.rules, seed, capacities
        ),
    )


def plan_within_budget(
    groups: DataFrame,
    lines: DataFrame,
    output_dir: str,
    allowance: int,
    options: PlanOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Plan all ``groups`` to minimise wait time on a budget of the cheapest fares plus ``allowance`` per member."""
    rules = options.rules
    return _plan_jointly(
        groups,
        lines,
        output_dir,
        options,
        lambda problems: allocate_travel_budget(problems, allowance, rules),
    )


def _plan_jointly(
    groups: DataFrame,
    lines: DataFrame,
    output_dir: str,
    options: PlanOptions,
    allocate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    menus = _build_validated_menus(lines, options)
    roster = flatten_groups(groups.select("group_id", "members"))
    schedules = allocate(build_planning_problems(roster, menus, options.rules))
    itineraries = build_itineraries(
        schedules.filter("genes IS NOT NULL"), roster, menus, options.rules
    )
    no_seat_findings = build_group_findings(
        schedules.filter("genes IS NULL"), "no_seats"
    )
    findings = find_unplannable(groups, menus, rules=options.rules).unionByName(
        no_seat_findings
    )
    return _publish(
        itineraries.select(*ITINERARY_COLUMNS), findings, lines, output_dir, options
    )


def _build_validated_menus(lines: DataFrame, options: PlanOptions) -> SizedLookup:
    if options.strict:
        require_readable(lines)
    return SizedLookup(build_airport_menus(lines, options.rules))


def _publish(
    itineraries: DataFrame,
    findings: DataFrame,
    lines: DataFrame,
    output_dir: str,
    options: PlanOptions,
) -> DataFrame:
    if options.strict:
        require_plannable(findings)
    saved_itineraries, *_ = run_concurrently(
        itineraries.sparkSession,
        lambda: write_table(itineraries, f"{output_dir}/itineraries"),
        lambda: findings.filter("blocking").write.parquet(
            f"{output_dir}/skipped_groups"
        ),
        lambda: quarantine_invalid_lines(lines, f"{output_dir}/rejected_lines"),
    )
    return saved_itineraries
