"""Join rosters to the timetable to build one self-contained *problem* row per plannable group.

A group is plannable if it is non-empty and every member can fly to the destination and back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockplan.operators.requests import find_unknown_groups
from flockplan.operators.roster import GROUP_SIZE_SQL, flatten_groups
from flockplan.operators.skew import SizedLookup, find_hot_keys, lookup_join
from flockplan.session import task_count
from flockplan.settings import DEFAULT_RULES, TripRules

COST_COLUMNS = ("out_price", "out_arrive_min", "return_price", "return_depart_min")
DETAIL_COLUMNS = (
    "out_line_no",
    "out_depart_min",
    "return_line_no",
    "return_arrive_min",
)
# Problem columns read by the travel cost functions, and the full set required by a search or solver.
TRAVEL_COLUMNS = ("group_size", *COST_COLUMNS)
SOLVER_COLUMNS = ("lo", "hi", *TRAVEL_COLUMNS)

# The output of ``build_airport_menus``. It can only be broadcast once its size has been measured.
Menus = DataFrame | SizedLookup

_HAS_BOTH_ROUTES = (
    "coalesce(array_size(out_price) > 0 AND array_size(return_price) > 0, false)"
)


class UnplannableError(ValueError):
    """Raised when one or more groups cannot be planned."""


def join_menus(
    travellers: DataFrame,
    menus: Menus,
    how: str = "left",
    roster: DataFrame | None = None,
) -> DataFrame:
    """Join travellers to their flight options on ``origin``, a join key that may be heavily skewed.

    Menus measured as small are broadcast; otherwise a salted shuffle join is used. If ``travellers`` is
    expensive to compute, pass its source ``roster`` to use for hot key detection instead.
    """
    if _is_broadcastable(menus):
        return travellers.join(F.broadcast(menus.rows), "origin", how)
    lookup = menus.rows if isinstance(menus, SizedLookup) else menus
    hot_keys = find_hot_keys(travellers if roster is None else roster, ["origin"])
    return lookup_join(
        travellers,
        lookup,
        ["origin"],
        spread_by=["group_id", "pos"],
        how=how,
        hot=hot_keys,
    )


def build_planning_problems(
    roster: DataFrame,
    menus: Menus,
    rules: TripRules = DEFAULT_RULES,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Build one problem row per plannable group, dropping unplannable groups entirely.

    Args:
        roster: One row per traveller.
        menus: Available flights per airport. If they can be broadcast, only the unjoined roster is shuffled.
        rules: Defines the gene layout and bounds.
        aggregates: Additional aggregate expressions to compute over each group's roster rows.

    Returns:
        ``group_id``, ``group_size``, the members' ``origins``, the inclusive gene bounds ``lo`` and
        ``hi``, and the columns in ``COST_COLUMNS`` and ``DETAIL_COLUMNS``, each indexed by member and
        then by option. Spark prunes any that are unused.
    """
    # Downstream joins would infer this filter; applying it here lets all consumers reuse one shuffle.
    roster, num_partitions = roster.filter("group_id IS NOT NULL"), task_count(
        roster.sparkSession
    )
    if _is_broadcastable(menus):
        return _plannable(
            join_menus(roster.repartition(num_partitions, "group_id"), menus),
            rules,
            aggregates,
        )
    return aggregate_problems(join_menus(roster, menus), rules, aggregates)


def aggregate_problems(
    travellers: DataFrame,
    rules: TripRules = DEFAULT_RULES,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Like :func:`build_planning_problems`, for rows already joined to menus, which may differ per traveller."""
    return _plannable(
        travellers.repartition(task_count(travellers.sparkSession), "group_id"),
        rules,
        aggregates,
    )


def build_meeting_problems(
    groups: DataFrame, menus: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Build one problem per group and ``destination`` reachable by all its members, using destination menus."""
    roster = flatten_groups(
        groups.selectExpr("group_id", "members", f"{GROUP_SIZE_SQL} AS _members")
    )
    travellers = join_menus(roster, menus.filter(_HAS_BOTH_ROUTES), how="inner")
    problems = _aggregate_by_keys(
        travellers, ["group_id", "destination", "_members"], rules
    )
    return problems.filter("group_size = _members").drop("_members", "_plannable")


def search_domain(problems: DataFrame) -> DataFrame:
    """Explode the gene bounds into rows of ``group_id, slot, lo, hi``."""
    slots = problems.selectExpr(
        "group_id", "posexplode(arrays_zip(lo, hi)) AS (slot, bounds)"
    )
    return slots.select("group_id", "slot", "bounds.lo", "bounds.hi")


def _is_broadcastable(menus: Menus) -> bool:
    return isinstance(menus, SizedLookup) and menus.is_small


def _plannable(
    travellers: DataFrame, rules: TripRules, aggregates: Sequence[Column]
) -> DataFrame:
    return (
        _aggregate_by_keys(travellers, ["group_id"], rules, aggregates)
        .filter("_plannable")
        .drop("_plannable")
    )


def _aggregate_by_keys(
    travellers: DataFrame,
    keys: Sequence[str],
    rules: TripRules,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    # Collect separate arrays because Spark can prune an unused aggregate but not individual fields within one.
    fields_by_array = {
        "_homes": ("origin",),
        "_costs": COST_COLUMNS,
        "_details": DETAIL_COLUMNS,
    }
    aggregated = travellers.groupBy(*keys).agg(
        *aggregates,
        F.expr("int(count(*)) AS group_size"),
        F.expr(f"bool_and({_HAS_BOTH_ROUTES}) AS _plannable"),
        *(
            F.expr(
                f"sort_array(collect_list(struct(pos, {', '.join(fields)}))) AS {name}"
            )
            for name, fields in fields_by_array.items()
        ),
    )
    stride = rules.layout.stride

    def route_size_sql(leg: str, slot: str) -> str:
        return f"IF({slot} % {stride} = 0, array_size(get(_costs, int({slot} div {stride})).{leg}_price), NULL)"

    option_count = f"least({rules.max_options:d}, {route_size_sql('out', 'slot')}, {route_size_sql('return', '(slot - 1)')})"
    return aggregated.selectExpr(
        f"* EXCEPT ({', '.join(fields_by_array)})",
        "_homes.origin AS origins",
        "array_repeat(0, 2 * group_size) AS lo",
        f"transform(sequence(0, 2 * group_size - 1), slot -> {option_count} - 1) AS hi",
        *(f"_costs.{column} AS {column}" for column in COST_COLUMNS),
        *(f"_details.{column} AS {column}" for column in DETAIL_COLUMNS),
    )


def find_route_issues(
    roster: DataFrame, menus: Menus, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return a finding per member and leg with fewer than ``max_options`` flights. Only missing routes are blocking."""
    legs = join_menus(roster, menus).selectExpr(
        "group_id",
        "pos",
        "origin",
        """stack(2, 'outbound', bigint(coalesce(array_size(out_price), 0)),
                    'return', bigint(coalesce(array_size(return_price), 0))) AS (leg, option_count)""",
    )
    return legs.filter(f"option_count < {rules.max_options:d}").selectExpr(
        "group_id",
        "pos",
        "concat(IF(option_count = 0, 'no_', 'short_'), leg, '_route') AS reason",
        "origin",
        "option_count",
        "option_count = 0 AS blocking",
    )


def find_unplannable(
    groups: DataFrame,
    menus: Menus,
    requests: DataFrame | None = None,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Return validation findings for route issues, empty groups and unknown group ids.

    Group-level findings have ``pos`` -1. A group is plannable if none of its findings is
    ``blocking``.
    """
    findings = find_route_issues(flatten_groups(groups), menus, rules)
    findings = findings.unionByName(
        build_group_findings(groups.filter(f"{GROUP_SIZE_SQL} = 0"), "no_members")
    )
    if requests is None:
        return findings
    return findings.unionByName(
        build_group_findings(find_unknown_groups(groups, requests), "unknown_group")
    )


def require_plannable(findings: DataFrame) -> None:
    """Raise :class:`UnplannableError` if any finding is blocking."""
    count, first = (
        findings.filter("blocking")
        .selectExpr("count(*)", "min(struct(group_id, pos, reason))")
        .first()
    )
    if count:
        raise UnplannableError(
            f"{count} findings block planning; the first is {first.reason} "
            f"in group {first.group_id!r} at position {first.pos}"
        )


def build_group_findings(groups: DataFrame, reason: str) -> DataFrame:
    """Build a blocking, group-level finding for each row of ``groups``."""
    return groups.selectExpr(
        "group_id",
        "-1 AS pos",
        f"'{reason}' AS reason",
        "string(NULL) AS origin",
        "bigint(NULL) AS option_count",
        "true AS blocking",
    )
