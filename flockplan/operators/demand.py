"""Flight demand, wait time and spend aggregations for chosen or proposed schedules.

The input has one row per traveller with both flights, from ``build_itineraries`` or ``resolve_legs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.operators.scoring import traveller_waits
from flockplan.session import materialize
from flockplan.settings import DEFAULT_RULES, TripRules


def flight_loads(itineraries: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return the ``seats`` to book, the ``group_count`` and the total ``spend`` for each flight."""
    return (
        _seats(itineraries, rules)
        .groupBy("line_no", "origin", "dest")
        .agg(
            F.expr("count(*) AS seats"),
            F.expr("count(DISTINCT group_id) AS group_count"),
            F.expr("sum(price) AS spend"),
        )
    )


def frequent_flights(
    legs: DataFrame, rules: TripRules = DEFAULT_RULES, one_in: int = 1000
) -> DataFrame:
    """Return the flights that account for at least ``1 / one_in`` of all uses, with their exact ``use_count``.

    No frequency sketch is needed: partial aggregation reduces the data to one row per flight before the shuffle.
    """
    counts = materialize(
        _seats(legs, rules)
        .groupBy("line_no", "origin", "dest")
        .agg(F.expr("count(*) AS use_count"))
    )
    return counts.filter(
        F.expr(f"use_count * {one_in:d}")
        >= counts.selectExpr("sum(use_count)").scalar()
    )


def wait_bottlenecks(itineraries: DataFrame) -> DataFrame:
    """Count how often each origin has a group's last arrival or first departure, and sum the resulting wait time."""
    window = "PARTITION BY group_id"
    flagged = itineraries.selectExpr(
        "origin",
        f"pos = (min(struct(-out_arrive_min, pos)) OVER ({window})).pos AS lands_last",
        f"pos = (min(struct(return_depart_min, pos)) OVER ({window})).pos AS leaves_first",
        f"count(*) OVER ({window}) * out_arrive_min - sum(out_arrive_min) OVER ({window}) AS arrival_waits",
        f"sum(return_depart_min) OVER ({window}) - count(*) OVER ({window}) * return_depart_min AS departure_waits",
    )
    return flagged.groupBy("origin").agg(
        F.expr("count_if(lands_last) AS last_arrivals"),
        F.expr("sum(IF(lands_last, arrival_waits, 0)) AS arrival_wait_caused"),
        F.expr("count_if(leaves_first) AS first_departures"),
        F.expr("sum(IF(leaves_first, departure_waits, 0)) AS departure_wait_caused"),
    )


def spend_rollup(itineraries: DataFrame, batches: DataFrame) -> DataFrame:
    """Roll up travellers, fares and wait time by batch and origin, by batch, and overall, labelled by ``grain``."""
    members = traveller_waits(itineraries, ["group_id"]).join(
        batches.select("group_id", "batch_id"), "group_id"
    )
    totals = members.rollup("batch_id", "origin").agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'origin' WHEN 1 THEN 'batch' ELSE 'all' END AS grain"
        ),
        F.expr("count(*) AS travellers"),
        F.expr("sum(out_price + return_price) AS fare"),
        F.expr("sum(arrival_wait + departure_wait) AS wait"),
    )
    return totals.select("grain", "batch_id", "origin", "travellers", "fare", "wait")


def _seats(legs: DataFrame, rules: TripRules) -> DataFrame:
    return legs.withColumn("_hub", F.lit(rules.destination)).selectExpr(
        "group_id",
        """stack(2, out_line_no, origin, _hub, out_price,
                    return_line_no, _hub, origin, return_price) AS (line_no, origin, dest, price)""",
    )
