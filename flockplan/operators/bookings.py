"""Audit travellers' own bookings against the timetable and compare them with the optimal plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.functions.fields import clock_minutes, price_value
from flockplan.operators.ordering import with_running_totals
from flockplan.operators.scoring import aggregate_schedule_totals
from flockplan.operators.skew import lookup_join
from flockplan.operators.solving import exact_optimum
from flockplan.operators.timetable import (
    IS_FLIGHT,
    LEGS,
    filter_airport_flights,
    split_lines,
)
from flockplan.settings import DEFAULT_RULES, TripRules

_TIME_COLUMNS = [f"{leg}_{event}" for leg in LEGS for event in ("depart", "arrive")]
_PRICE_COLUMNS = [f"{leg}_price" for leg in LEGS]
_FLIGHT_JOIN_KEYS = ["origin", "dest", "depart_min", "arrive_min"]


def parse_bookings(bookings: DataFrame) -> DataFrame:
    """Parse prices to numbers and times to ``_min`` columns, then deduplicate. Unparseable values become null."""
    minute_cols = [
        clock_minutes(time_col).alias(f"{time_col}_min") for time_col in _TIME_COLUMNS
    ]
    price_cols = [
        price_value(price_col).alias(price_col) for price_col in _PRICE_COLUMNS
    ]
    return bookings.select(
        "group_id", "pos", "origin", "booked_at", *minute_cols, *price_cols
    ).distinct()


def match_legs(
    parsed_bookings: DataFrame, lines: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return both legs of each booking with ``line_no, listed_price`` of the first flight matching route and times."""
    legs = parsed_bookings.withColumn("_hub", F.lit(rules.destination)).selectExpr(
        "group_id",
        "pos",
        "booked_at",
        """stack(2, 'out', origin, _hub, out_depart_min, out_arrive_min, out_price,
                    'return', _hub, origin, return_depart_min, return_arrive_min, return_price)
           AS (leg, origin, dest, depart_min, arrive_min, booked_price)""",
    )
    destination_flights = filter_airport_flights(lines, rules.destination)
    flight_lookup = destination_flights.groupBy(*_FLIGHT_JOIN_KEYS).agg(
        F.expr("min(line_no) AS line_no"),
        F.expr("min_by(price, line_no) AS listed_price"),
    )
    return lookup_join(
        legs,
        flight_lookup,
        _FLIGHT_JOIN_KEYS,
        spread_by=["group_id", "pos"],
        how="left",
    )


def audit_bookings(
    bookings: DataFrame, lines: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Match both legs of each booking to the first flight with the same route and times.

    Returns ``group_id, pos, leg, line_no, booked_price, listed_price, status, booked_at``.
    """
    return match_legs(parse_bookings(bookings), lines, rules).selectExpr(
        "group_id",
        "pos",
        "leg",
        "line_no",
        "booked_price",
        "listed_price",
        """CASE WHEN depart_min IS NULL OR arrive_min IS NULL OR booked_price IS NULL THEN 'unreadable'
                WHEN line_no IS NULL THEN 'no_flight'
                WHEN booked_price != listed_price THEN 'price_differs'
                ELSE 'ok' END AS status""",
        "booked_at",
    )


def booking_savings(
    bookings: DataFrame, problems: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the optimal plan's savings for groups with a parseable booking for every member and no extra bookings."""
    is_parseable_sql = " AND ".join(
        f"{name} IS NOT NULL"
        for name in [
            *_PRICE_COLUMNS,
            *(f"{time_col}_min" for time_col in _TIME_COLUMNS),
        ]
    )
    parsed_bookings = parse_bookings(bookings)
    completeness = parsed_bookings.groupBy("group_id").agg(
        F.expr("int(count(*)) AS group_size"),
        F.expr(
            f"bool_and({is_parseable_sql}) AND min(pos) = 0 AND max(pos) = count(*) - 1 AS complete"
        ),
    )
    fully_booked = problems.join(
        completeness.filter("complete"), ["group_id", "group_size"], "left_semi"
    )
    min_costs = exact_optimum(fully_booked, rules).selectExpr(
        "group_id", "cost AS min_cost"
    )
    return min_costs.join(
        aggregate_schedule_totals(parsed_bookings, ["group_id"], rules), "group_id"
    ).selectExpr(
        "group_id",
        "fare AS booked_fare",
        "wait AS booked_wait",
        "cost AS booked_cost",
        "min_cost",
        "cost - min_cost AS saving",
    )


def find_disruptive_changes(changes: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the changes that remove a flight from its route (``kind`` 'removed') or reschedule it ('retimed')."""
    flight_lookup = flights.selectExpr(
        "line_no", f"struct({', '.join(_FLIGHT_JOIN_KEYS)}) AS listed"
    )
    classified = split_lines(
        lookup_join(changes, flight_lookup, ["line_no"], spread_by=["change_id"])
    ).selectExpr(
        "line_no",
        "change_id",
        "changed_at",
        f"""CASE WHEN NOT {IS_FLIGHT} OR origin != listed.origin OR dest != listed.dest THEN 'removed'
                 WHEN depart_min != listed.depart_min OR arrive_min != listed.arrive_min THEN 'retimed'
            END AS kind""",
    )
    return classified.filter("kind IS NOT NULL")


def find_disrupted_legs(booked_legs: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Find the audited legs whose flight was disrupted after they were booked.

    A popular flight has many bookings and many changes. To avoid a many-to-many join, both are unioned into one
    timeline per flight, latest first, and each booking takes the running count and minimum of the changes.

    Returns ``group_id, pos, leg, line_no, disruptions`` and the struct ``first_change``.
    """
    # Changes sort after bookings with the same timestamp, so they don't count as disrupting them.
    timeline = booked_legs.selectExpr(
        "line_no", "booked_at AS moment", "0L AS is_change", "group_id", "pos", "leg"
    ).unionByName(
        disruptions.selectExpr(
            "line_no",
            "changed_at AS moment",
            "1L AS is_change",
            "struct(changed_at, change_id, kind) AS change",
        ),
        allowMissingColumns=True,
    )
    running_totals = with_running_totals(
        timeline.selectExpr(
            "* EXCEPT (moment)", "TIMESTAMP_NTZ '1970-01-01' - moment AS latest_first"
        ),
        keys=["line_no"],
        order=["latest_first", "is_change", "group_id", "pos", "leg", "change"],
        totals={"disruptions": ("sum", "is_change"), "first_change": ("min", "change")},
    )
    return running_totals.filter("is_change = 0 AND disruptions > 0").select(
        "group_id", "pos", "leg", "line_no", "disruptions", "first_change"
    )
