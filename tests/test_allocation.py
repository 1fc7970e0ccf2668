"""Tests for seat and budget allocation across groups, validated against brute-force schedule enumeration."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flockplan import schemas
from flockplan.kernels.slots import group_by_slot
from flockplan.kernels.tradeoff import find_tradeoff_genes
from flockplan.operators import ordering, skew
from flockplan.operators import seats as seating
from flockplan.operators.budget import allocate_travel_budget
from flockplan.operators.seats import (
    _select_accepted_groups,
    allocate_seats,
    seat_shortages,
    count_remaining_seats,
)
from flockplan.operators.solving import exact_optimum
from flockplan.queries import allocation as queries
from flockplan.queries.allocation import allocate_remaining_seats
from flockplan.session import create_literal_df
from flockplan.settings import Layout, TripRules
from tests.by_hand import ReferenceQueries
from tests.helpers import to_multiset
from tests.small_worlds import Scenario, blocks, build_flight_tables, build_slots


def assert_stable(allocation, trips, default_capacity, capacities=()):
    """Assert that no flight is overbooked and no group has a cheaper schedule on flights with capacity for it."""
    assert sorted(row.group_id for row in allocation) == sorted(trips)
    seats_by_group = {
        row.group_id: Counter(
            trips[row.group_id].flights(row.genes) if row.genes else []
        )
        for row in allocation
    }
    loads = sum(seats_by_group.values(), Counter())
    capacity_by_line = defaultdict(lambda: default_capacity, capacities)
    assert all(load <= capacity_by_line[line] for line, load in loads.items())
    for row in allocation:
        trip = trips[row.group_id]
        legs_on_route = Counter(
            flight.line_no for route in trip.out + trip.back for flight in route
        )
        other_loads = loads - seats_by_group[row.group_id]
        best = trip.cheapest_without(
            {
                line
                for line, legs in legs_on_route.items()
                if other_loads[line] + legs > capacity_by_line[line]
            }
        )
        if row.genes is None:
            assert best is None and row.cost is None
        else:
            assert trip.allows(row.genes) and row.cost == trip.cost(row.genes)
            assert best is None or row.cost <= best[0]


@pytest.mark.parametrize(("layout", "seats"), [(Layout.CHAINED, 4), (Layout.PAIRED, 7)])
def test_oversubscribed_allocation_is_stable_regardless_of_row_order_and_broadcast(
    spark, monkeypatch, layout, seats
):
    scenario = Scenario(
        spark,
        random.Random(seats),
        groups=60,
        rules=TripRules(layout=layout, max_options=3),
    )
    allocation = allocate_seats(scenario.problems, seats, scenario.rules).collect()
    assert_stable(allocation, scenario.trips, seats)
    assert {row.genes is None for row in allocation} == {True, False} and max(
        row.round_no for row in allocation
    ) > 2
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 10)
    reordered_df = scenario.problems.orderBy("hi").repartition(3)
    assert to_multiset(
        allocate_seats(reordered_df, seats, scenario.rules)
    ) == to_multiset(allocation)


@pytest.fixture
def solved(monkeypatch):
    """Record the number of groups solved per round, with the batching threshold lowered to 40 groups."""
    counts, original_write = [], seating.write_table

    def write_and_count(df, path):
        stored_df = original_write(df, path)
        if "has_room" in stored_df.columns:
            counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(seating, "write_table", write_and_count)
    monkeypatch.setitem(vars(seating), "_GROUPS_AT_ONCE", 40)
    return counts


def test_large_allocation_is_stable_without_solving_every_group(spark, solved):
    scenario = Scenario(
        spark, random.Random(5), groups=1000, rules=TripRules(max_options=3)
    )
    allocation = allocate_seats(scenario.problems, 6, scenario.rules).collect()
    assert_stable(allocation, scenario.trips, 6)
    assert sum(solved) < 1000 and max(solved) < 500


@pytest.mark.parametrize("seats", [1000, 1500])
def test_hot_flight_accepts_top_ranked_groups_via_window_limit_or_range_partitioning(
    spark, seats
):
    requests_df = spark.range(9000).selectExpr(
        "string(id) AS group_id",
        "1 AS group_size",
        "double(-id) AS pressure",
        "array(0L, id + 1) AS routes",
        "array(0, 0) AS options",
        "array(array(100L), array(0L)) AS sold",
    )
    with mock.patch.object(
        ordering, "_in_ranges", wraps=ordering._in_ranges
    ) as in_ranges_spy:
        accepted_df = _select_accepted_groups(requests_df, seats, seed=0)
    assert in_ranges_spy.called != (
        "WindowGroupLimit"
        in accepted_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(int(row.group_id) for row in accepted_df.collect()) == list(
        range(9100 - seats, 9000)
    )


def test_allocation_and_shortages_handle_edge_case_groups(awkward, awkward_trips):
    allocation_df = allocate_seats(awkward.problems, 9)
    rows = allocation_df.collect()
    assert_stable(rows, awkward_trips, 9)
    demand = Counter(
        line
        for trip in awkward_trips.values()
        for line in trip.flights(trip.cheapest_without(())[1])
    )
    loads = Counter(
        line
        for row in rows
        if row.genes
        for line in awkward_trips[row.group_id].flights(row.genes)
    )
    expected = [
        (line, demand[line], loads[line], max(demand[line] - 9, 0))
        for line in demand + loads
    ]
    assert to_multiset(
        seat_shortages(allocation_df, awkward.problems, 9)
    ) == to_multiset(expected)


def test_shortages_include_demand_from_unsolved_groups(spark, monkeypatch, solved):
    scenario = Scenario(
        spark,
        random.Random(6),
        groups=600,
        rules=TripRules(layout=Layout.PAIRED, max_options=2),
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    capacities = dict(zip(scenario.flights, [0, 1, 3] * 8))
    capacities_df = create_literal_df(
        spark, capacities.items(), schemas.FLIGHT_CAPACITIES
    )
    allocation_df = allocate_seats(
        scenario.problems, 2, scenario.rules, capacities=capacities_df
    )
    rows = allocation_df.collect()
    assert_stable(rows, scenario.trips, 2, capacities)
    demand = Counter(
        line
        for trip in scenario.trips.values()
        for line in trip.flights(trip.cheapest_without(())[1])
    )
    loads = Counter(
        line
        for row in rows
        if row.genes
        for line in scenario.trips[row.group_id].flights(row.genes)
    )
    expected = [
        (line, demand[line], loads[line], max(demand[line] - 2, 0))
        for line in demand + loads
    ]
    assert to_multiset(
        seat_shortages(allocation_df, scenario.problems, 2, scenario.rules)
    ) == to_multiset(expected)
    assert loads and sum(solved) < 600


@pytest.fixture
def written(monkeypatch):
    """Record each table written during seat allocation as an (input DataFrame, read-back DataFrame) pair."""
    tables, original_write = [], seating.write_table

    def write_and_record(df, path):
        tables.append((df, original_write(df, path)))
        return tables[-1][1]

    monkeypatch.setattr(seating, "write_table", write_and_record)
    return tables


def test_shortages_read_the_timetable_once(spark, awkward, awkward_dir, written):
    shortages_df = queries.seat_shortages(spark, awkward_dir, 10**6)
    pipeline_dfs = [shortages_df, *(df for df, _ in written)]
    assert (
        sum(
            any("timetable_lines" in path for path in df.inputFiles())
            for df in pipeline_dfs
        )
        == 1
    )
    assert to_multiset(shortages_df) == to_multiset(
        seat_shortages(exact_optimum(awkward.problems), awkward.problems, 10**6)
    )


def test_later_batches_track_only_capacity_constrained_routes(
    spark, monkeypatch, written
):
    monkeypatch.setattr(seating, "_GROUPS_AT_ONCE", 100)
    scenario = Scenario(
        spark, random.Random(8), groups=200, rules=TripRules(max_options=2)
    )
    capacities = {
        line: 3 for line, flight in scenario.flights.items() if flight.origin == "P0"
    }
    capacities_df = create_literal_df(
        spark, capacities.items(), schemas.FLIGHT_CAPACITIES
    )
    rows = allocate_seats(
        scenario.problems, 900, scenario.rules, capacities=capacities_df
    ).collect()
    assert_stable(rows, scenario.trips, 900, capacities)
    batch_selections = [
        stored_df.collect() for _, stored_df in written if "called" in stored_df.columns
    ]
    assert len(batch_selections) > 1 and {
        route
        for selection in batch_selections
        for row in selection
        for route in row.routes
    } == {min(capacities)}


def test_presolving_does_not_change_allocation_or_shortages(spark):
    scenario = Scenario(
        spark, random.Random(9), groups=25, rules=TripRules(max_options=4)
    )
    presolved_df = seating.presolve_problems(scenario.problems, scenario.rules)
    baseline_df, result_df = (
        allocate_seats(problems_df, 4, scenario.rules)
        for problems_df in (scenario.problems, presolved_df)
    )
    assert_stable(result_df.collect(), scenario.trips, 4)
    assert to_multiset(result_df) == to_multiset(baseline_df)
    expected_df = seat_shortages(baseline_df, scenario.problems, 4, scenario.rules)
    assert to_multiset(
        seat_shortages(result_df, presolved_df, 4, scenario.rules)
    ) == to_multiset(expected_df)


def test_allocation_is_stable_with_per_flight_capacities(spark, monkeypatch):
    rng = random.Random(2)
    scenario = Scenario(spark, rng, groups=30, rules=TripRules(max_options=3))
    lines = sorted(
        {
            flight.line_no
            for trip in scenario.trips.values()
            for flight in sum(trip.out + trip.back, [])
        }
    )
    capacities = {line: rng.choice([-2, 0, 2, 9, 40]) for line in lines[3:]}
    ignored_rows = [
        (None, 1),
        (lines[0], None),
        (10**12, 1),
        *((line, capacity + 5) for line, capacity in capacities.items()),
    ]
    capacities_df = create_literal_df(
        spark, [*ignored_rows, *capacities.items()], schemas.FLIGHT_CAPACITIES
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    rows = allocate_seats(
        scenario.problems, 3, scenario.rules, capacities=capacities_df
    ).collect()
    assert_stable(rows, scenario.trips, 3, capacities)
    loads = Counter(
        line
        for row in rows
        if row.genes
        for line in scenario.trips[row.group_id].flights(row.genes)
    )
    assert max(loads.values()) > 3 and any(row.genes is None for row in rows)


def test_allocates_remaining_seats_to_unbooked_groups(
    spark, awkward, awkward_dir, awkward_trips
):
    bookings_df = awkward.table("bookings")
    booked_seats = Counter(
        line
        for _, _, _, line, *_ in ReferenceQueries(awkward_dir).audit_bookings()
        if line is not None
    )
    remaining_seats = {line: 12 - count for line, count in booked_seats.items()}
    assert (
        remaining_seats
        and dict(count_remaining_seats(bookings_df, awkward.lines, 12).collect())
        == remaining_seats
    )
    booked_group_ids = {
        row.group_id for row in bookings_df.select("group_id").collect()
    }
    unbooked_trips = {
        group_id: trip
        for group_id, trip in awkward_trips.items()
        if group_id not in booked_group_ids
    }
    result_df = allocate_remaining_seats(spark, awkward_dir, 12)
    rows = result_df.selectExpr(
        "group_id", "CAST(split(genes, ',') AS array<int>) AS genes", "cost"
    ).collect()
    assert any(row.genes for row in rows)
    assert_stable(rows, unbooked_trips, 12, remaining_seats)


def test_ample_capacity_gives_optimum_and_zero_capacity_allocates_nothing(awkward):
    optima_df = exact_optimum(awkward.problems).selectExpr(
        "group_id", "genes", "cost", "1"
    )
    assert to_multiset(allocate_seats(awkward.problems, 10**6)) == to_multiset(
        optima_df
    )
    assert to_multiset(allocate_seats(awkward.problems, 0)) == to_multiset(
        optima_df.selectExpr("group_id", "NULL", "NULL", "1")
    )
    with pytest.raises(ValueError, match="negative"):
        allocate_seats(awkward.problems, -1)


@given(
    blocks(),
    st.sampled_from(
        [
            0,
            Fraction(1, 7),
            Fraction(1),
            Fraction(2001, 1000),
            Fraction(10**8),
            math.inf,
        ]
    ),
)
@settings(max_examples=200, deadline=None, derandomize=True)
def test_tradeoff_genes_minimize_weighted_sum_of_money_and_wait(trips, wait_weight):
    def compute_objective(trip, genes):
        money, wait = trip.money_and_wait(genes)
        return (
            (wait, money)
            if wait_weight == math.inf
            else (money + wait_weight * wait, 0 if wait_weight else wait)
        )

    rules = trips[0].rules
    tables = build_flight_tables(trips)
    fares = group_by_slot(
        rules, tables["out_price"], tables["return_price"], fill=0
    ).sum(axis=0)
    for trip, genes in zip(
        trips,
        find_tradeoff_genes(
            build_slots(trips), fares, len(trips[0].out), rules, wait_weight
        ).tolist(),
    ):
        assert compute_objective(trip, genes) == min(
            compute_objective(trip, candidate) for candidate in trip.schedules()
        )


def compute_min_total_wait(trips, extra_budget):
    """Return the minimum total wait within ``extra_budget``.

    Uses dynamic programming over the groups, keeping only the Pareto frontier of (extra spend, total wait).
    """
    frontier = [(0, 0)]
    for trip in trips:
        choices = {trip.money_and_wait(genes) for genes in trip.schedules()}
        min_money = min(choices)[0]
        candidates = [
            (spent + money - min_money, total_wait + wait)
            for spent, total_wait in frontier
            for money, wait in choices
        ]
        frontier = []
        for spent, total_wait in sorted(candidates):
            if spent <= extra_budget and (not frontier or total_wait < frontier[-1][1]):
                frontier.append((spent, total_wait))
    return frontier[-1][1]


@pytest.fixture(scope="module")
def world(spark):
    return Scenario(
        spark, random.Random(3), groups=120, rules=TripRules(max_options=3), ties=False
    )


@pytest.mark.parametrize("allowance", [0, 3, 20, 10**10])
def test_allocation_stays_within_budget_with_near_optimal_wait(world, allowance):
    rows = allocate_travel_budget(world.problems, allowance, world.rules).collect()
    assert sorted(row.group_id for row in rows) == sorted(world.trips)
    for row in rows:
        trip = world.trips[row.group_id]
        assert trip.allows(row.genes) and (row.money, row.wait) == trip.money_and_wait(
            row.genes
        )
        assert row.min_money == min(map(trip.money_and_wait, trip.schedules()))[0]
    extra_budget = allowance * sum(len(trip.out) for trip in world.trips.values())
    assert sum(row.money - row.min_money for row in rows) <= extra_budget
    waits = [row.wait for row in rows]
    min_total_wait = compute_min_total_wait(world.trips.values(), extra_budget)
    assert (
        min_total_wait
        <= sum(waits)
        <= (
            min_total_wait
            if allowance in (0, 10**10)
            else 1.002 * min_total_wait + max(waits)
        )
    )


def test_limited_budget_is_split_deterministically_among_identical_groups(
    spark, world, monkeypatch
):
    def compute_min_wait_premium(trip):
        choices = [trip.money_and_wait(genes) for genes in trip.schedules()]
        return min(choices, key=lambda choice: choice[::-1])[0] - min(choices)[0]

    template_id = max(
        world.trips,
        key=lambda group_id: compute_min_wait_premium(world.trips[group_id]),
    )
    replicated_df = world.problems.filter(f"group_id = '{template_id}'").selectExpr(
        "* EXCEPT (group_id)",
        "explode(transform(sequence(1, 400), number -> string(number))) AS group_id",
    )
    rows = allocate_travel_budget(replicated_df, 5, world.rules).collect()
    remaining_budget = 400 * 5 * len(world.trips[template_id].out) - sum(
        row.money - row.min_money for row in rows
    )
    assert len(
        {row.money for row in rows}
    ) == 2 and 0 <= remaining_budget < compute_min_wait_premium(
        world.trips[template_id]
    )
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 10)
    assert to_multiset(
        allocate_travel_budget(replicated_df.repartition(5), 5, world.rules)
    ) == to_multiset(rows)


def test_budget_allocation_handles_edge_case_groups_with_extreme_prices(
    awkward, awkward_trips
):
    rows = allocate_travel_budget(awkward.problems).collect()
    assert sorted(row.group_id for row in rows) == sorted(awkward_trips)
    assert all(
        (row.money, row.wait) == awkward_trips[row.group_id].money_and_wait(row.genes)
        for row in rows
    )
    assert (
        0
        < sum(row.money - row.min_money for row in rows)
        <= 20 * sum(len(row.genes) // 2 for row in rows)
    )
    with pytest.raises(ValueError, match="negative"):
        allocate_travel_budget(awkward.problems, -1)
