"""Randomly generated test timetables and groups, small enough to solve by brute force."""

import random
from typing import NamedTuple

import numpy as np
from hypothesis import strategies as st

from flockplan import schemas
from flockplan.kernels.slots import Slots, build_slot_tables
from flockplan.operators.problems import build_planning_problems
from flockplan.operators.roster import flatten_groups
from flockplan.operators.timetable import build_airport_menus
from flockplan.session import materialize, create_literal_df
from flockplan.settings import Layout, TripRules
from flockplan.sources.tables import create_groups_df
from tests.brute_force import FlightOption, Trip

_OPTIONS = st.builds(
    FlightOption,
    st.sampled_from([-1, 0, 0, 1, 2, 60, 999_999_999]),
    st.sampled_from([0, 599, 600, 601, 602, 1439]),
    st.just(0),
)
_RULES = st.builds(
    TripRules,
    layout=st.sampled_from(Layout),
    max_options=st.just(3),
    surcharge=st.sampled_from([0, 1, 50]),
)
# Number of flights (to HUB, from HUB) per airport. P0 is the origin of about a third of the travellers.
_ROUTES = {
    "P0": (12, 4),
    "P1": (3, 3),
    "P2": (2, 4),
    "P3": (1, 3),
    "P4": (4, 2),
    "P5": (3, 3),
    "HUB": (2, 1),
}


@st.composite
def blocks(draw, mixed_sizes=False) -> list[Trip]:
    rules = draw(_RULES)
    group_size = draw(st.integers(1, 3))
    trips = []
    for _ in range(draw(st.integers(1, 3))):
        group_size = draw(st.integers(1, 3)) if mixed_sizes else group_size
        routes_strategy = st.lists(
            st.lists(_OPTIONS, min_size=1, max_size=3),
            min_size=group_size,
            max_size=group_size,
        )
        trips.append(Trip(draw(routes_strategy), draw(routes_strategy), rules))
    return trips


def build_flight_tables(trips: list[Trip]) -> dict[str, np.ndarray]:
    def build_leg_tables(routes_by_trip):
        max_options = max(len(route) for routes in routes_by_trip for route in routes)
        values = np.zeros(
            (2, len(routes_by_trip), max(map(len, routes_by_trip)), max_options),
            np.int64,
        )
        for trip_idx, routes in enumerate(routes_by_trip):
            for member_idx, route in enumerate(routes):
                values[:, trip_idx, member_idx, : len(route)] = np.transpose(route)[:2]
        return values

    tables = (
        *build_leg_tables([trip.out for trip in trips]),
        *build_leg_tables([trip.back for trip in trips]),
    )
    return dict(
        zip(
            ("out_price", "out_arrive_min", "return_price", "return_depart_min"), tables
        )
    )


def build_slots(trips: list[Trip]) -> Slots:
    return build_slot_tables(
        np.array([trip.hi for trip in trips]),
        trips[0].rules,
        **build_flight_tables(trips),
    )


def format_time(minutes: int) -> str:
    return f"{minutes // 60}:{minutes % 60:02}"


class Flight(NamedTuple):
    origin: str
    dest: str
    depart_min: int
    arrive_min: int
    price: int

    @property
    def text(self) -> str:
        return f"{self.origin},{self.dest},{format_time(self.depart_min)},{format_time(self.arrive_min)},{self.price}"


class Scenario:
    """A random timetable and groups, available as DataFrames and as ``Trip`` objects.

    Groups have up to three members, except the last, which has ``last_group_size``. Some flights are duplicated.
    """

    def __init__(
        self,
        spark,
        rng: random.Random,
        groups: int,
        rules: TripRules,
        last_group_size=3,
        ties=True,
    ) -> None:
        self._dice = rng
        self._ties = ties
        self.rules = rules
        routes = [
            [(origin, "HUB")] * num_outbound + [("HUB", origin)] * num_return
            for origin, (num_outbound, num_return) in _ROUTES.items()
        ]
        flights = [
            self.flight(*route) for airport_routes in routes for route in airport_routes
        ]
        flights += [flight for flight in flights if "P1" in flight][::2]
        rng.shuffle(flights)
        self.flights = dict(zip(range(-21, 499, 3), flights))
        group_sizes = [*rng.choices([1, 2, 3], k=groups - 1), last_group_size]
        self._homes = {
            f"G{i}": rng.choices(["P0", "P0", *_ROUTES], k=size)
            for i, size in enumerate(group_sizes)
        }
        self.trips = self.trips_on(self.flights)

        lines = [(line_no, flight.text) for line_no, flight in self.flights.items()]
        members = {
            group_id: [("Ana", origin) for origin in origins]
            for group_id, origins in self._homes.items()
        }
        self.lines = create_literal_df(spark, lines, schemas.TIMETABLE_LINES)
        self.groups = create_groups_df(spark, members)
        menus = build_airport_menus(self.lines, rules)
        self.problems = materialize(
            build_planning_problems(flatten_groups(self.groups), menus, rules)
        )

    def flight(self, origin: str, dest: str) -> Flight:
        minutes = [0, 590, 600, 610] if self._ties else range(1440)
        prices = [-10, 0, 10, 10, 20, 60] if self._ties else range(40, 200)
        return Flight(
            origin, dest, *self._dice.choices(minutes, k=2), self._dice.choice(prices)
        )

    def trips_on(self, flights: dict[int, Flight]) -> dict[str, Trip]:
        """Return a ``Trip`` for each group that is plannable with ``flights``, keyed by group ID."""

        def get_route_options(
            route: tuple[str, str], time_field: str
        ) -> list[FlightOption]:
            route_flights = [
                (line_no, flight)
                for line_no, flight in sorted(flights.items())
                if flight[:2] == route
            ]
            return [
                FlightOption(flight.price, getattr(flight, time_field), line_no)
                for line_no, flight in route_flights
            ]

        outbound_options = {
            origin: get_route_options((origin, "HUB"), "arrive_min")
            for origin in _ROUTES
        }
        return_options = {
            origin: get_route_options(("HUB", origin), "depart_min")
            for origin in _ROUTES
        }
        return {
            group_id: Trip(
                [outbound_options[origin] for origin in origins],
                [return_options[origin] for origin in origins],
                self.rules,
            )
            for group_id, origins in self._homes.items()
            if all(
                outbound_options[origin] and return_options[origin]
                for origin in origins
            )
        }
