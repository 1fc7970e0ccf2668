"""Parse timetable lines into flights, routes and per-airport flight options.

A *flight* is a valid ``origin,dest,depart,arrive,price`` line. A *route* is an ordered pair of
airports, and its flights, numbered from 0 in line order, are its *options*.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockplan.functions.fields import (
    CLOCK_PATTERN,
    PRICE_PATTERN,
    clock_to_minutes_sql,
)
from flockplan.operators.ordering import ROW_NUMBER, with_running_totals
from flockplan.operators.skew import KeySet, lookup_join
from flockplan.session import materialize
from flockplan.settings import DEFAULT_RULES, TripRules

ROUTE_KEYS = ["origin", "dest"]
LEGS = ("out", "return")
FLIGHT_FIELDS = ("line_no", "depart", "arrive", "depart_min", "arrive_min", "price")

_TRIMMED_LINE_SQL = r"btrim(line_text, ' \t\r\n')"
_FLIGHT_PREFIX_PATTERN = rf"\A[^,]*,[^,]*,{CLOCK_PATTERN},{CLOCK_PATTERN},"
IS_FLIGHT = rf"coalesce(line_text RLIKE r'{_FLIGHT_PREFIX_PATTERN}{PRICE_PATTERN}[ \t\r\n]*\z', false)"


class TimetableError(ValueError):
    """Raised when the timetable contains malformed lines."""


def split_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed columns. The values are only valid where ``IS_FLIGHT`` is true."""
    return lines.selectExpr(
        "*", f"split({_TRIMMED_LINE_SQL}, ',') AS _fields"
    ).selectExpr(
        "* EXCEPT (_fields)",
        "get(_fields, 0) AS origin",
        "get(_fields, 1) AS dest",
        "get(_fields, 2) AS depart",
        "get(_fields, 3) AS arrive",
        f"{clock_to_minutes_sql('get(_fields, 2)')} AS depart_min",
        f"{clock_to_minutes_sql('get(_fields, 3)')} AS arrive_min",
        "try_cast(get(_fields, 4) AS bigint) AS price",
    )


def parse_flights(lines: DataFrame) -> DataFrame:
    """Filter to valid flight lines and parse their fields. Airport codes and time strings are not normalized."""
    return split_lines(lines.filter(IS_FLIGHT))


def filter_airport_flights(lines: DataFrame, airport: str) -> DataFrame:
    """Return the flights from or to ``airport``. Lines without its code are filtered out before parsing."""
    flights = parse_flights(
        lines.filter(F.contains(F.expr("line_text"), F.lit(airport)))
    )
    return flights.filter(F.array_contains(F.expr("array(origin, dest)"), airport))


def is_relevant_line(airport: str) -> Column:
    """Return a predicate for lines that may be flights from or to ``airport``, or must be reported as malformed."""
    return F.contains(F.expr("line_text"), F.lit(airport)) | F.expr(f"NOT {IS_FLIGHT}")


def timetable_rejects(lines: DataFrame) -> DataFrame:
    """Return the malformed lines, each with the first rejection ``reason`` that applies."""
    return lines.filter(f"NOT {IS_FLIGHT}").selectExpr(
        "*",
        f"""CASE WHEN coalesce({_TRIMMED_LINE_SQL}, '') = '' THEN 'blank'
                 WHEN size(split(line_text, ',')) != 5 THEN 'field_count'
                 WHEN line_text NOT RLIKE r'{_FLIGHT_PREFIX_PATTERN}' THEN 'bad_time'
                 ELSE 'bad_price' END AS reason""",
    )


def require_readable(lines: DataFrame) -> None:
    """Raise :class:`TimetableError` if any line is malformed."""
    reject_count, first_reject = (
        timetable_rejects(lines)
        .selectExpr("count(*)", "min(struct(line_no, reason, line_text))")
        .first()
    )
    if reject_count:
        raise TimetableError(
            f"{reject_count} timetable lines are not flights; "
            f"the first is line {first_reject.line_no} ({first_reject.reason}): {first_reject.line_text!r}"
        )


def number_options(flights: DataFrame) -> DataFrame:
    """Add ``option_no`` and the route's ``option_count`` to every flight. Scales to heavily skewed routes."""
    # Materialize because the flights are read at least twice and parsing costs more than storing the result.
    flights = materialize(flights)
    numbered = with_running_totals(
        flights,
        ROUTE_KEYS,
        ["line_no"],
        {"option_no": ROW_NUMBER},
        count_as="option_count",
    )
    return numbered.withColumn("option_no", F.expr("int(option_no)"))


def select_first_options(flights: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` flights of each route with their ``option_no``.

    Spark also applies the limit before the shuffle, so routes with many flights don't cause skew.
    """
    ranked = flights.selectExpr(
        "*", "row_number() OVER (PARTITION BY origin, dest ORDER BY line_no) AS _nth"
    )
    return ranked.filter(f"_nth <= {limit:d}").selectExpr(
        "* EXCEPT (_nth)", "_nth - 1 AS option_no"
    )


def route_options(flights: DataFrame, page_size: int = 50_000) -> DataFrame:
    """Build the route index: ``origin, dest, page_no, flights``, with the flights as an array in line order.

    Routes with more than ``page_size`` flights are paginated across rows, so no row is too large for a task.
    """
    numbered = number_options(flights.select(*ROUTE_KEYS, *FLIGHT_FIELDS))
    return numbered.groupBy(
        *ROUTE_KEYS, F.expr(f"int(option_no div {page_size:d}) AS page_no")
    ).agg(
        F.expr(
            f"sort_array(collect_list(struct(option_no, {', '.join(FLIGHT_FIELDS)}))) AS flights"
        )
    )


def build_airport_menus(
    lines: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Build each home airport's menu of flight options from the timetable ``lines``.

    Returns one row per ``origin`` with a flight to or from the destination. Each leg and flight field
    has an array indexed by option number, such as ``out_price`` or ``return_depart_min``. The arrays
    are empty for a leg without flights.
    """
    legs = explode_legs(filter_airport_flights(lines, rules.destination))
    return aggregate_menus(
        legs.filter(F.expr("destination") == rules.destination), rules
    ).drop("destination")


def build_destination_menus(
    lines: DataFrame, airports: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Like :func:`build_airport_menus`, with one row per ``origin`` for each ``destination`` in ``airports``."""
    destinations = KeySet(
        airports.selectExpr("airport AS destination"), ["destination"]
    )
    return aggregate_menus(
        destinations.pick(explode_legs(parse_flights(lines)), spread_by=["flight"]),
        rules,
    )


def explode_legs(flights: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each flight into two rows: an outbound leg from its origin and a return leg to its dest."""
    return flights.selectExpr(
        "stack(2, 'out', origin, dest, 'return', dest, origin) AS (leg, home, destination)",
        f"struct({', '.join(FLIGHT_FIELDS)}) AS flight",
        *keep,
    )


def aggregate_menus(
    legs: DataFrame, rules: TripRules, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of :func:`explode_legs` into menus by home airport, destination and ``extra_keys``.

    Spark also applies the per-route limit before the shuffle, so routes with many flights don't cause skew.
    """
    keys = ["destination", *extra_keys]
    row_number_sql = f"row_number() OVER (PARTITION BY home, {', '.join(keys)}, leg ORDER BY flight.line_no) AS nth"
    legs = legs.selectExpr("*", row_number_sql).filter(f"nth <= {rules.max_options:d}")
    agg_exprs = [
        F.expr(f"sort_array(collect_list(IF(leg = '{leg}', flight, NULL))) AS _{leg}")
        for leg in LEGS
    ]
    field_exprs = [
        f"_{leg}.{field} AS {leg}_{field}" for leg in LEGS for field in FLIGHT_FIELDS
    ]
    return (
        legs.groupBy("home", *keys)
        .agg(*agg_exprs)
        .selectExpr("home AS origin", *keys, *field_exprs)
    )


def route_coverage(flights: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Report each route's cheapest searched and ignored fares, and its total, duplicate and overnight flight counts."""
    flights = materialize(
        flights.select(*ROUTE_KEYS, "line_no", "depart_min", "arrive_min", "price")
    )
    last_searched = (
        select_first_options(flights, rules.max_options)
        .groupBy(*ROUTE_KEYS)
        .agg(F.expr("max(line_no) AS last_searched"))
    )
    return (
        lookup_join(flights, last_searched, ROUTE_KEYS, spread_by=["line_no"])
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.expr("count(*) AS option_count"),
            F.expr(
                "min(IF(line_no <= last_searched, price, NULL)) AS cheapest_searched"
            ),
            F.expr("min(IF(line_no > last_searched, price, NULL)) AS cheapest_ignored"),
            F.expr(
                "count(*) - count(DISTINCT depart_min, arrive_min, price) AS repeated_count"
            ),
            F.expr("count_if(arrive_min < depart_min) AS overnight_count"),
        )
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each line, breaking ties by the highest ``change_id``."""
    latest = changes.groupBy("line_no").agg(
        F.expr("max(struct(changed_at, change_id, line_text)) AS latest")
    )
    return latest.select("line_no", "latest.*")


def apply_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into the timetable. A change with null ``line_text`` deletes its line."""
    latest = get_latest_changes(changes).select("line_no", "line_text")
    unchanged = lines.select("line_no", "line_text").join(
        latest, "line_no", "left_anti"
    )
    return unchanged.unionByName(latest.filter("line_text IS NOT NULL"))


def find_changed_airports(old_menus: DataFrame, new_menus: DataFrame) -> DataFrame:
    """Return the ``origin`` of every airport whose options differ in time or price."""
    fields_sql = ", ".join(
        f"{leg}_{field}"
        for leg in LEGS
        for field in ("depart_min", "arrive_min", "price")
    )
    old = old_menus.selectExpr("origin", f"struct({fields_sql}) AS before")
    new = new_menus.selectExpr("origin", f"struct({fields_sql}) AS after")
    return (
        old.join(new, "origin", "full")
        .filter("before IS DISTINCT FROM after")
        .select("origin")
    )
