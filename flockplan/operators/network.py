"""Find connecting routes to the destination for airports without a direct flight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.operators.skew import (
    KeySet,
    lookup_join,
    estimate_size_bytes,
    broadcast_or_salted_join,
)
from flockplan.session import materialize
from flockplan.settings import DEFAULT_RULES, MINUTES_PER_DAY, TripRules


def connecting_flights(
    roster: DataFrame,
    flights: DataFrame,
    rules: TripRules = DEFAULT_RULES,
    min_layover: int = 45,
    max_layover: int = 360,
) -> DataFrame:
    """Find the cheapest one-stop connection for each home airport and leg that lacks a direct flight.

    To avoid a pairwise self-join, each stopover's flights to or from the destination are collected into
    an array, keeping only the cheapest for each minute of the day. Each flight at the home airport then
    selects its connection from that array.

    Returns ``origin, leg, via, first_line_no, second_line_no, layover, price``; the last five are null
    where there is no connection.
    """
    hub = F.lit(rules.destination)
    # Model each flight as one edge per leg, directed from the home side (near) to the destination side (far).
    edges = materialize(
        flights.select("line_no", "origin", "dest", "depart_min", "arrive_min", "price")
    ).selectExpr(
        "line_no",
        "price",
        """stack(2, 'out', origin, depart_min, dest, arrive_min,
                    'return', dest, arrive_min, origin, depart_min) AS (leg, near, near_min, far, far_min)""",
    )
    hub_edges = edges.filter(hub == F.expr("far"))
    origins = roster.select("origin").filter(hub != F.expr("origin")).distinct()
    required_legs = origins.selectExpr(
        "origin AS near", "explode(array('out', 'return')) AS leg"
    )
    direct_legs = hub_edges.select("near", "leg").distinct()
    unserved_legs = KeySet(
        required_legs.join(direct_legs, ["near", "leg"], "left_anti"), ["near", "leg"]
    )

    onward_flights = (
        hub_edges.groupBy("leg", "near", "near_min")
        .agg(F.expr("min(struct(price, line_no, near_min)) AS flight"))
        .groupBy("leg", F.expr("near AS far"))
        .agg(F.expr("collect_list(flight) AS onward"))
    )
    origin_edges = unserved_legs.pick(
        edges.filter("near != far"), spread_by=["line_no"]
    )
    connections_sql = f"""transform(onward, other -> struct(
        price + other.price AS price,
        pmod(IF(leg = 'out', 1, -1) * (other.near_min - far_min), {MINUTES_PER_DAY}) AS layover,
        IF(leg = 'out', line_no, other.line_no) AS first_line_no,
        IF(leg = 'out', other.line_no, line_no) AS second_line_no,
        far AS via))"""
    feasible_sql = f"filter({connections_sql}, way -> way.layover BETWEEN {min_layover:d} AND {max_layover:d})"
    best_connections = (
        lookup_join(origin_edges, onward_flights, ["far", "leg"], spread_by=["line_no"])
        .groupBy("near", "leg")
        .agg(F.expr(f"min(array_min({feasible_sql})) AS best"))
    )
    return unserved_legs.keys.join(
        best_connections, ["near", "leg"], "left"
    ).selectExpr(
        "near AS origin",
        "leg",
        "best.via",
        "best.first_line_no",
        "best.second_line_no",
        "best.layover",
        "best.price",
    )


def cheapest_paths_to_hub(
    flights: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Find each airport's cheapest path to the destination over flights with a positive price, ignoring times.

    Runs Bellman-Ford backwards from the destination until convergence, extending only the paths that
    improved in the previous iteration. Ties go to fewer ``legs``, then the smallest ``next_airport``.
    """
    hub = F.lit(rules.destination)
    eligible_flights = flights.filter((hub != F.expr("origin")) & F.expr("price > 0"))
    routes = materialize(
        eligible_flights.groupBy("origin", "dest").agg(F.expr("min(price) AS price"))
    )
    paths = routes.filter(hub == F.expr("dest")).selectExpr(
        "origin AS airport",
        "struct(price AS total_price, 1 AS legs, dest AS next_airport) AS path",
        "true AS improved",
    )
    while size_bytes := estimate_size_bytes(
        frontier := paths.filter("improved").selectExpr("airport AS dest", "path")
    ):
        extended = broadcast_or_salted_join(
            routes, frontier, size_bytes, ["dest"], spread_by=["origin"]
        ).selectExpr(
            "origin AS airport",
            "struct(path.total_price + price AS total_price, path.legs + 1 AS legs, dest AS next_airport) AS path",
            "true AS improved",
        )
        candidates = paths.selectExpr(
            "airport", "path", "false AS improved"
        ).unionByName(extended)
        best_paths = candidates.groupBy("airport").agg(
            F.expr("min(struct(path, improved)) AS best")
        )
        paths = materialize(best_paths.select("airport", "best.*"))
    return paths.select("airport", "path.*")
