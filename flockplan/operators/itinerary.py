"""Expand chosen schedules into per-traveller itineraries with flight times and prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.functions.fields import clock_minutes
from flockplan.operators.problems import Menus, build_planning_problems, join_menus
from flockplan.operators.scoring import (
    decode_candidates,
    option_columns_sql,
    selected_fields_sql,
    aggregate_schedule_totals,
)
from flockplan.operators.search import optimize_groups, travel_cost
from flockplan.operators.solving import exact_optimum
from flockplan.operators.timetable import FLIGHT_FIELDS, LEGS
from flockplan.schemas import TEXT_ITINERARY, column_names
from flockplan.settings import DEFAULT_RULES, SearchSettings, TripRules

_MENU_FIELDS = [f"{leg}_{field}" for leg in LEGS for field in FLIGHT_FIELDS]


def build_itineraries(
    schedules: DataFrame,
    roster: DataFrame,
    menus: Menus,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Build one itinerary row per member of each group that has a schedule.

    Args:
        schedules: One valid schedule per group: ``group_id, genes, cost``.
        roster: The travellers, with zero-based, contiguous ``pos`` values.
        menus: The result of ``build_airport_menus``.
        rules: Provides the gene layout.

    Returns:
        The roster's columns, ``group_cost``, and the option and flight fields for both legs, such
        as ``out_option``, ``out_price`` and ``return_depart``.
    """
    choices = decode_candidates(
        schedules.selectExpr("group_id", "genes", "cost AS group_cost"), rules
    )
    return look_up_flights(choices.drop("genes"), roster, menus)


def look_up_flights(choices: DataFrame, roster: DataFrame, menus: Menus) -> DataFrame:
    """Join the traveller and both flights onto rows of ``group_id, pos, out_option, return_option``."""
    # Use a sort-merge join: both sides grow with the data, and Spark underestimates row counts after an explode.
    members = choices.join(roster.hint("merge"), ["group_id", "pos"], "left")
    return _with_flights(
        members.withColumn(
            "origin", F.expr(f"coalesce(origin, {_missing_member_error_sql('pos')})")
        ),
        menus,
        roster,
    )


def _with_flights(members: DataFrame, menus: Menus, roster: DataFrame) -> DataFrame:
    joined = join_menus(members, menus, roster=roster)
    return joined.selectExpr(
        f"* EXCEPT ({', '.join(_MENU_FIELDS)})", *selected_fields_sql(_MENU_FIELDS)
    )


def _missing_member_error_sql(pos_sql: str) -> str:
    return f"raise_error(concat('group ', group_id, ' has no member at position ', {pos_sql}, '; see close_gaps'))"


def choose_schedules(
    problems: DataFrame,
    rules: TripRules = DEFAULT_RULES,
    search: SearchSettings | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Solve each problem exactly, or by genetic ``search``; return ``group_id, genes, cost`` and ``keep`` columns."""
    if search is None:
        schedules = exact_optimum(problems, rules, keep)
    else:
        schedules = optimize_groups(problems, travel_cost(rules), search, keep=keep)
    return schedules.select("group_id", "genes", "cost", *keep)


def plan_group_travel(
    roster: DataFrame,
    menus: Menus,
    rules: TripRules = DEFAULT_RULES,
    search: SearchSettings | None = None,
) -> DataFrame:
    """Optimize fares and wait time for every plannable group, returning rows as in :func:`build_itineraries`.

    The roster's ``pos`` must be zero-based and contiguous. Use ``find_unplannable`` to see why a group is missing.

    All roster columns pass through the solver with their group, which avoids joining back to the roster. With
    small ``SizedLookup`` menus, the exact method needs only one shuffle, of the roster columns alone.
    """
    members_agg = F.collect_list(F.struct(*roster.drop("group_id").columns)).alias(
        "_seats"
    )
    schedules = choose_schedules(
        build_planning_problems(roster, menus, rules, [members_agg]),
        rules,
        search,
        keep=["_seats"],
    )
    gap_sql = "array_min(array_except(sequence(0, size(_seats) - 1), _seats.pos))"
    members = schedules.selectExpr(
        "group_id",
        "genes",
        "cost AS group_cost",
        f"inline(IF({gap_sql} IS NULL, _seats, {_missing_member_error_sql(gap_sql)}))",
    )
    return _with_flights(
        members.selectExpr("* EXCEPT (genes)", *option_columns_sql(rules.layout)),
        menus,
        roster,
    )


def format_itineraries(itineraries: DataFrame) -> DataFrame:
    """Convert itineraries to the text schema used by bookings and published files."""
    price_casts = {
        column: F.expr(f"string({column})") for column in ("out_price", "return_price")
    }
    return itineraries.withColumns(price_casts).select(*column_names(TEXT_ITINERARY))


def itinerary_report(itineraries: DataFrame) -> DataFrame:
    """Return ``group_id, pos, report_line``, formatting each traveller, origin and both flights as one line."""
    flights_sql = ", ".join(
        f"{leg}_depart, {leg}_arrive, string({leg}_price)" for leg in LEGS
    )
    line_sql = rf"translate(concat_ws(' ', coalesce(traveller, ''), origin, {flights_sql}), '\r\n', '  ')"
    return itineraries.selectExpr("group_id", "pos", f"{line_sql} AS report_line")


def score_itineraries(
    itineraries: DataFrame, keys: list[str], rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Score itineraries using only their prices and time strings, returning one row per value of ``keys``."""
    minutes = {
        "out_arrive_min": clock_minutes("out_arrive"),
        "return_depart_min": clock_minutes("return_depart"),
    }
    return aggregate_schedule_totals(itineraries.withColumns(minutes), keys, rules)
