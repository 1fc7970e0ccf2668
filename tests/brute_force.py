"""Brute-force reference implementations that solve one group at a time, used to verify the library's results."""

import itertools
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from flockplan.queries.dataset_sql import FLIGHTS
from flockplan.queries.groups_sql import FLATTEN_GROUPS
from flockplan.settings import DEFAULT_RULES, TripRules
from tests.helpers import run_sql


class FlightOption(NamedTuple):
    """A flight's price and the minute of the day it arrives at or departs from the destination."""

    price: int
    minute: int
    line_no: int = 0


@dataclass
class Trip:
    """Outbound and return flight options for each member of a group."""

    out: list[list[FlightOption]]
    back: list[list[FlightOption]]
    rules: TripRules = DEFAULT_RULES

    @cached_property
    def hi(self) -> list[int]:
        option_counts = [self.rules.max_options] * (2 * len(self.out))
        for first_slot, routes in enumerate((self.out, self.back)):
            for slot, route in zip(
                itertools.count(first_slot, self.rules.layout.stride), routes
            ):
                option_counts[slot] = min(option_counts[slot], len(route))
        return [count - 1 for count in option_counts]

    def allows(self, genes) -> bool:
        return len(genes) == len(self.hi) and all(
            0 <= gene <= upper_bound for gene, upper_bound in zip(genes, self.hi)
        )

    def cost(self, genes) -> int:
        fare, waits, has_surcharge = self._measure(genes)
        return fare + sum(waits) + self.rules.surcharge * has_surcharge

    def longest_wait_cost(self, genes) -> int:
        fare, waits, _ = self._measure(genes)
        return fare + len(waits) * max(waits)

    def money_and_wait(self, genes) -> tuple[int, int]:
        fare, waits, has_surcharge = self._measure(genes)
        return fare + self.rules.surcharge * has_surcharge, sum(waits)

    def flights(self, genes) -> list[int]:
        """Return the timetable line number of each selected flight."""
        return [flight.line_no for leg in self._picked(genes) for flight in leg]

    def schedules(self):
        num_used_slots = self.rules.layout.stride * (len(self.out) - 1) + 2
        return itertools.product(
            *(
                range(upper_bound + 1) if slot < num_used_slots else [0]
                for slot, upper_bound in enumerate(self.hi)
            )
        )

    def cheapest(self) -> tuple[int, list[int]]:
        return min((self.cost(genes), list(genes)) for genes in self.schedules())

    def cheapest_without(self, excluded_lines) -> tuple[int, list[int]] | None:
        """Return the cheapest ``(cost, genes)`` that avoids ``excluded_lines``, or None if infeasible.

        Enumerates (last arrival, first departure) pairs instead of all schedules, so it scales to large groups.
        """
        stride = self.rules.layout.stride
        no_flight = [None] * self.rules.max_options
        out_by_slot, return_by_slot = (
            dict(zip(itertools.count(slot, stride), legs))
            for slot, legs in enumerate((self.out, self.back))
        )

        def find_best_gene(slot, last_arrival, first_departure):
            choices = zip(
                range(self.hi[slot] + 1),
                out_by_slot.get(slot, no_flight),
                return_by_slot.get(slot, no_flight),
            )
            feasible = [
                (
                    (out_flight.price - out_flight.minute if out_flight else 0)
                    + (
                        return_flight.price + return_flight.minute
                        if return_flight
                        else 0
                    ),
                    gene,
                )
                for gene, out_flight, return_flight in choices
                if not (
                    out_flight
                    and (
                        out_flight.minute > last_arrival
                        or out_flight.line_no in excluded_lines
                    )
                )
                and not (
                    return_flight
                    and (
                        return_flight.minute < first_departure
                        or return_flight.line_no in excluded_lines
                    )
                )
            ]
            return min(feasible, default=(0, None))[1]

        minutes = (
            {flight.minute for route in routes for flight in route}
            for routes in (self.out, self.back)
        )
        candidates = [
            [find_best_gene(slot, *time_bounds) for slot in range(len(self.hi))]
            for time_bounds in itertools.product(*minutes)
        ]
        return min(
            ((self.cost(genes), genes) for genes in candidates if None not in genes),
            default=None,
        )

    def polished(self, genes) -> tuple[int, list[int]]:
        for num_moves in itertools.count():
            neighbours = [
                [*genes[:slot], gene + step, *genes[slot + 1 :]]
                for slot, gene in enumerate(genes)
                for step in (-1, 1)
            ]
            scored_neighbours = [
                (self.cost(neighbour), neighbour)
                for neighbour in neighbours
                if self.allows(neighbour)
            ]
            if not scored_neighbours or min(scored_neighbours)[0] >= self.cost(genes):
                return num_moves, genes
            genes = min(scored_neighbours)[1]

    def _picked(self, genes) -> tuple[list[FlightOption], list[FlightOption]]:
        stride = self.rules.layout.stride
        out_flights = [route[gene] for route, gene in zip(self.out, genes[::stride])]
        return out_flights, [
            route[gene] for route, gene in zip(self.back, genes[1::stride])
        ]

    def _measure(self, genes) -> tuple[int, list[int], bool]:
        out_flights, return_flights = self._picked(genes)
        last_arrival = max(flight.minute for flight in out_flights)
        first_departure = min(flight.minute for flight in return_flights)
        waits = [
            last_arrival - out_flight.minute + return_flight.minute - first_departure
            for out_flight, return_flight in zip(out_flights, return_flights)
        ]
        return (
            sum(flight.price for flight in out_flights + return_flights),
            waits,
            last_arrival > first_departure,
        )


def read_trips(data_dir: str, rules: TripRules = DEFAULT_RULES) -> dict[str, Trip]:
    """Load a ``Trip`` for each plannable group in ``data_dir`` without using Spark."""
    routes = defaultdict(list)
    origins_by_group = defaultdict(list)
    hub = rules.destination
    flights_query = f"WITH {FLIGHTS} SELECT origin, dest, depart_min, arrive_min, price, line_no FROM flights ORDER BY line_no"
    for origin, dest, depart_min, arrive_min, price, line_no in run_sql(
        data_dir, flights_query
    )[1]:
        routes["out", origin, dest].append(FlightOption(price, arrive_min, line_no))
        routes["back", origin, dest].append(FlightOption(price, depart_min, line_no))
    for group_id, _, _, origin in run_sql(data_dir, f"{FLATTEN_GROUPS} ORDER BY pos")[
        1
    ]:
        origins_by_group[group_id].append(origin)
    trips = {
        group_id: Trip(
            [routes["out", airport, hub] for airport in origins],
            [routes["back", hub, airport] for airport in origins],
            rules,
        )
        for group_id, origins in origins_by_group.items()
    }
    return {
        group_id: trip for group_id, trip in trips.items() if all(trip.out + trip.back)
    }
