import pytest

from flockplan.operators.network import cheapest_paths_to_hub, connecting_flights
from flockplan.operators.timetable import parse_flights
from flockplan.session import create_literal_df
from tests.helpers import create_lines_df


def create_flights_df(spark, routes):
    return parse_flights(
        create_lines_df(
            spark,
            [f"{origin},{dest},6:00,7:00,{price}" for origin, dest, price in routes],
        )
    )


def test_prefers_cheaper_multi_leg_path_to_direct_flight(spark):
    stops = ["HUB", *(f"S{i}" for i in range(1, 13))]
    chain = [(origin, dest, 1) for dest, origin in zip(stops, stops[1:])]
    flights = create_flights_df(
        spark, [*chain, ("S12", "HUB", 13), ("S1", "S12", 1), ("FREE", "HUB", 0)]
    )
    expected = [(stops[legs], legs, legs, stops[legs - 1]) for legs in range(1, 13)]
    assert cheapest_paths_to_hub(flights).orderBy("legs").collect() == expected


@pytest.mark.parametrize("allowed_bytes", [0, 1 << 20], ids=["shuffled", "broadcast"])
def test_breaks_price_ties_by_leg_count_then_airport_code(
    spark, monkeypatch, allowed_bytes
):
    monkeypatch.setattr("flockplan.operators.skew.BROADCAST_BYTES", allowed_bytes)
    routes = [
        ("a", "HUB", 5),
        ("B", "HUB", 4),
        ("X", "a", 1),
        ("X", "B", 2),
        ("Y", "B", 2),
        ("Y", "HUB", 6),
    ]
    paths = cheapest_paths_to_hub(create_flights_df(spark, routes)).filter(
        "total_price = 6"
    )
    assert sorted(paths.collect()) == [("X", 6, 2, "B"), ("Y", 6, 1, "HUB")]


def test_layovers_have_inclusive_bounds_and_can_span_midnight(spark):
    arrivals = {"SHORT": "0:16", "LEAST": "0:15", "MOST": "19:00", "LONG": "18:59"}
    lines = [
        "VIA,HUB,1:00,2:00,10",
        *(f"{origin},VIA,9:00,{arrival},5" for origin, arrival in arrivals.items()),
    ]
    roster = create_literal_df(
        spark, [[origin] for origin in arrivals], "origin string"
    )
    connections = connecting_flights(
        roster, parse_flights(create_lines_df(spark, lines))
    ).filter("leg = 'out'")
    assert dict(connections.select("origin", "layover").collect()) == {
        "SHORT": None,
        "LEAST": 45,
        "MOST": 360,
        "LONG": None,
    }
