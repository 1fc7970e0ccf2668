"""Reference implementations of the report queries in plain Python, independent of Spark, SQL and the library code."""

import re
import statistics
from collections import Counter, defaultdict
from itertools import product
from typing import NamedTuple

import pyarrow.parquet as pq

HUB = "HUB"


class Flight(NamedTuple):
    line_no: int | None
    origin: str | None
    dest: str | None
    depart: int
    arrive: int
    price: int


class Plan(NamedTuple):
    """A group's outbound and return flights with their cost breakdown."""

    out: list[Flight]
    back: list[Flight]
    arrival_waits: list[int]
    departure_waits: list[int]
    fare: int
    wait: int
    surcharge: int
    cost: int


class Candidate(NamedTuple):
    """A valid candidate. Field order defines the ranking."""

    cost: int
    genes: list[int]
    candidate_id: int
    created_at: object
    plan: Plan


def parse_minutes(text):
    match = re.fullmatch("([0-9]{1,2}):([0-9]{1,2})", text or "")
    return (
        60 * int(match[1]) + int(match[2])
        if match and int(match[1]) < 24 and int(match[2]) < 60
        else None
    )


def price(text):
    return int(text) if re.fullmatch(" *[+-]?[0-9]{1,9}", text or "") else None


def plan(outbound, inbound) -> Plan:
    last_arrival = max(flight.arrive for flight in outbound)
    first_departure = min(flight.depart for flight in inbound)
    arrival_waits = [last_arrival - f.arrive for f in outbound]
    departure_waits = [f.depart - first_departure for f in inbound]
    costs = (
        sum(f.price for f in outbound + inbound),
        sum(arrival_waits + departure_waits),
        50 * (last_arrival > first_departure),
    )
    return Plan(outbound, inbound, arrival_waits, departure_waits, *costs, sum(costs))


class ReferenceQueries:
    """Each public method yields the expected rows for the query of the same name."""

    def __init__(self, data_dir: str) -> None:
        self._table = lambda name: pq.read_table(
            f"{data_dir}/{name}.parquet"
        ).to_pylist()
        self._routes = {}
        for line in sorted(
            self._table("timetable_lines"), key=lambda line: line["line_no"]
        ):
            fields = line["line_text"].strip(" \t\r\n").split(",")
            if len(fields) == 5 and None not in (
                values := (
                    parse_minutes(fields[2]),
                    parse_minutes(fields[3]),
                    price(fields[4]),
                )
            ):
                self._routes.setdefault(tuple(fields[:2]), []).append(
                    Flight(line["line_no"], *fields[:2], *values)
                )
        self._groups = sorted(
            self._table("travel_groups"),
            key=lambda group: (group["group_seq"], group["group_id"]),
        )
        self._homes = {
            g["group_id"]: [m and m["origin"] for m in g["members"] or []]
            for g in self._groups
        }
        self._plannable = [group for group in self._homes if self._slots(group)]
        self._bookings = {
            (row["group_id"], row["pos"]): row for row in self._table("bookings")
        }

        self._valid = defaultdict(list)
        for row in self._table("candidates"):
            group, genes = row["group_id"], row["genes"] or []
            bounds = self._hi(group) if group in self._plannable else None
            if (
                bounds
                and len(genes) == len(bounds)
                and all(gene in range(upper + 1) for gene, upper in zip(genes, bounds))
            ):
                outbound, inbound = self._options(group)
                itinerary = plan(
                    [r[gene] for r, gene in zip(outbound, genes)],
                    [r[gene] for r, gene in zip(inbound, genes[1:])],
                )
                self._valid[group].append(
                    Candidate(
                        itinerary.cost,
                        genes,
                        row["candidate_id"],
                        row["created_at"],
                        itinerary,
                    )
                )
        self._best = {
            group: min(candidates).plan for group, candidates in self._valid.items()
        }

    def _options(self, group, airport=HUB):
        outbound = [
            self._routes.get((origin, airport), [])[:10]
            for origin in self._homes[group]
        ]
        return outbound, [
            self._routes.get((airport, origin), [])[:10]
            for origin in self._homes[group]
        ]

    def _slots(self, group, airport=HUB):
        """Return the (outbound, return) flight pairs that each used gene can select."""
        outbound, inbound = self._options(group, airport)
        if outbound and all(outbound + inbound):
            return [
                list(zip(*routes))
                for routes in zip([*outbound, [None] * 10], [[None] * 10, *inbound])
            ]
        return []

    def _hi(self, group):
        return [len(slot) - 1 for slot in self._slots(group)] + [9] * (
            len(self._homes[group]) - 1
        )

    def _minimum(self, group, airport=HUB):
        """Minimize cost by dynamic programming over genes, with (latest arrival, earliest departure) as the state."""
        slots, min_totals = self._slots(group, airport), {(0, 1440): 0}
        for slot in slots:
            next_totals = defaultdict(list)
            for ((latest, earliest), total), (outbound, inbound) in product(
                min_totals.items(), slot
            ):
                if outbound:
                    latest, total = (
                        max(latest, outbound.arrive),
                        total + outbound.price - outbound.arrive,
                    )
                if inbound:
                    earliest, total = (
                        min(earliest, inbound.depart),
                        total + inbound.price + inbound.depart,
                    )
                next_totals[latest, earliest].append(total)
            min_totals = {state: min(totals) for state, totals in next_totals.items()}
        group_size = len(slots) - 1
        costs = [
            total + group_size * (late - early) + 50 * (late > early)
            for (late, early), total in min_totals.items()
        ]
        return min(costs) if slots else None

    def _booked(self, row, leg):
        route = (row["origin"], HUB)[:: 1 if leg == "out" else -1]
        times = parse_minutes(row[f"{leg}_depart"]), parse_minutes(row[f"{leg}_arrive"])
        return Flight(None, *route, *times, price(row[f"{leg}_price"]))

    def select_groups(self):
        requests = {
            row["request_id"]: row["group_ids"] or ""
            for row in self._table("plan_requests")
        }
        counts = Counter(
            token
            for text in requests.values()
            for token in set(text.split(","))
            if token
        )
        for group in self._groups:
            if (group_id := group["group_id"]) in counts:
                yield group_id, group["group_seq"], len(self._homes[group_id]), counts[
                    group_id
                ]

    def search_domain(self):
        return [
            (group, slot, 0, upper)
            for group in self._plannable
            for slot, upper in enumerate(self._hi(group))
        ]

    def decode_candidates(self):
        for group, candidates in self._valid.items():
            for candidate, (pos, origin) in product(
                candidates, enumerate(self._homes[group])
            ):
                yield candidate.candidate_id, pos, group, origin, *candidate.genes[
                    pos : pos + 2
                ], *candidate.genes[2 * pos : 2 * pos + 2]

    def rental_surcharge(self):
        for group, candidates in self._valid.items():
            charged, uncharged = (
                [c.cost for c in candidates if c.plan.surcharge == amount]
                for amount in (50, 0)
            )
            yield group, len(candidates), len(charged), min(charged, default=None), min(
                uncharged, default=None
            )

    def traveller_waits(self):
        for group, candidates in self._valid.items():
            for candidate, pos in product(candidates, range(len(self._homes[group]))):
                yield candidate.candidate_id, pos, group, candidate.plan.arrival_waits[
                    pos
                ], candidate.plan.departure_waits[pos]

    def route_coverage(self):
        for route, flights in self._routes.items():
            prices = [f.price for f in flights]
            n_duplicates = len(flights) - len({f[1:] for f in flights})
            n_overnight = sum(f.arrive < f.depart for f in flights)
            yield *route, len(flights), min(prices[:10]), min(
                prices[10:], default=None
            ), n_duplicates, n_overnight

    def optimality_gap(self):
        for group in self._plannable:
            min_cost = self._minimum(group)
            best = self._best.get(group)
            gap = best and best.cost - min_cost
            ratio = gap / min_cost if best and min_cost > 0 else None
            yield group, len(
                self._homes[group]
            ), min_cost, best and best.cost, gap, ratio

    def cheapest_fare_baseline(self):
        for group in self._plannable:
            baseline = plan(
                *(
                    [min(route, key=lambda f: f.price) for route in leg]
                    for leg in self._options(group)
                )
            )
            yield group, baseline.fare, baseline.wait, baseline.surcharge, baseline.cost, baseline.cost - self._minimum(
                group
            )

    def best_meeting_airport(self):
        airports = [row["airport"] for row in self._table("meeting_airports")]
        for group in self._homes:
            if feasible := [
                (self._minimum(group, airport), airport)
                for airport in airports
                if self._slots(group, airport)
            ]:
                yield group, *min(feasible)[::-1], len(feasible), self._minimum(group)

    def shared_problems(self):
        for group in self._plannable:
            matching_groups = [
                other
                for other in self._plannable
                if self._homes[other] == self._homes[group]
            ]
            yield group, matching_groups[0], len(matching_groups), self._minimum(group)

    def population_stats(self):
        rows = self._table("candidates")
        for group, count in Counter(row["group_id"] for row in rows).items():
            valid = self._valid.get(group, [])
            n_null = sum(
                row["genes"] is None for row in rows if row["group_id"] == group
            )
            distinct = {tuple(c.genes[: len(c.genes) // 2 + 1]) for c in valid}
            aggregates = (min, max, statistics.fmean, statistics.pstdev)
            cost_stats = [
                aggregate([c.cost for c in valid]) if valid else None
                for aggregate in aggregates
            ]
            yield group, count, n_null, len(valid), len(distinct), *cost_stats

    def fare_wait_frontier(self):
        for group, candidates in self._valid.items():
            by_id_desc = sorted(candidates, key=lambda c: -c.candidate_id)
            points = {
                (c.cost - c.plan.wait, c.plan.wait): c.candidate_id for c in by_id_desc
            }
            for (spend, wait), candidate_id in points.items():
                if sum(other[0] <= spend and other[1] <= wait for other in points) == 1:
                    yield group, spend, wait, candidate_id

    def cost_weight_sweep(self):
        for (group, candidates), percent in product(
            self._valid.items(), (0, 25, 50, 100, 200, 400)
        ):
            weighted_cost, _, _, best = min(
                (
                    100 * c.cost + (percent - 100) * c.plan.wait,
                    c.genes,
                    c.candidate_id,
                    c,
                )
                for c in candidates
            )
            yield group, percent, best.candidate_id, best.cost - best.plan.wait, best.plan.wait, weighted_cost

    def best_cost_history(self):
        for group, candidates in self._valid.items():
            best_cost = None
            for attempt, candidate in enumerate(
                sorted(candidates, key=lambda c: (c.created_at, c.candidate_id)),
                start=1,
            ):
                if best_cost is None or candidate.cost < best_cost:
                    yield candidate.candidate_id, group, attempt, candidate.cost, (
                        None if best_cost is None else best_cost - candidate.cost
                    )
                    best_cost = candidate.cost

    def frequent_flights(self):
        counts = Counter(
            f
            for candidates in self._valid.values()
            for c in candidates
            for f in c.plan.out + c.plan.back
        )
        return [
            (*flight[:3], count)
            for flight, count in counts.items()
            if 1000 * count >= counts.total()
        ]

    def flight_loads(self):
        groups_by_flight = defaultdict(list)
        for group, best in self._best.items():
            for flight in best.out + best.back:
                groups_by_flight[flight].append(group)
        return [
            (*f[:3], len(groups), len(set(groups)), len(groups) * f.price)
            for f, groups in groups_by_flight.items()
        ]

    def wait_bottlenecks(self):
        totals = {
            origin: [0, 0, 0, 0]
            for group in self._best
            for origin in self._homes[group]
        }
        for group, best in self._best.items():
            for column, waits in ((0, best.arrival_waits), (2, best.departure_waits)):
                bottleneck_totals = totals[self._homes[group][waits.index(0)]]
                bottleneck_totals[column] += 1
                bottleneck_totals[column + 1] += sum(waits)
        return [(origin, *values) for origin, values in totals.items()]

    def spend_rollup(self):
        rows_by_key = defaultdict(list)
        for group, best in self._best.items():
            batch = list(self._homes).index(group) % 4
            for origin, outbound, inbound, *waits in zip(self._homes[group], *best[:4]):
                for rollup_key in (
                    ("origin", batch, origin),
                    ("batch", batch, None),
                    ("all", None, None),
                ):
                    rows_by_key[rollup_key].append(
                        (1, outbound.price + inbound.price, sum(waits))
                    )
        return [
            (*rollup_key, *map(sum, zip(*rows)))
            for rollup_key, rows in rows_by_key.items()
        ]

    def audit_bookings(self):
        for (booking_key, row), leg in product(
            self._bookings.items(), ("out", "return")
        ):
            booked = self._booked(row, leg)
            scheduled = next(
                (f for f in self._routes.get(booked[1:3], []) if f[3:5] == booked[3:5]),
                None,
            )
            if None in booked[3:]:
                status = "unreadable"
            else:
                status = (
                    "no_flight"
                    if not scheduled
                    else "ok" if scheduled.price == booked.price else "price_differs"
                )
            yield *booking_key, leg, scheduled and scheduled.line_no, booked.price, scheduled and scheduled.price, status

    def booking_savings(self):
        for group in self._plannable:
            rows = {
                pos: row
                for (booking_group, pos), row in self._bookings.items()
                if booking_group == group
            }
            outbound, inbound = (
                [self._booked(row, leg) for row in rows.values()]
                for leg in ("out", "return")
            )
            if sorted(rows) == list(range(len(self._homes[group]))) and all(
                None not in f[3:] for f in outbound + inbound
            ):
                booked_plan = plan(outbound, inbound)
                min_cost = self._minimum(group)
                yield group, booked_plan.fare, booked_plan.wait, booked_plan.cost, min_cost, booked_plan.cost - min_cost
