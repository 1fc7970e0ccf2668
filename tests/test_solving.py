import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flockplan.kernels.descent import descend
from flockplan.kernels.exact import find_optimal_genes
from flockplan.kernels.slots import build_slot_tables
from flockplan.kernels.travel import longest_wait_cost, schedule_cost
from flockplan.operators.crowds import (
    large_group_choices,
    solve_large_groups,
    large_group_schedules,
    split_large_groups,
)
from flockplan.operators.itinerary import choose_schedules, plan_group_travel
from flockplan.operators.problems import build_planning_problems
from flockplan.operators.roster import flatten_groups
from flockplan.operators.solving import exact_optimum, polish_schedules
from flockplan.operators.timetable import build_airport_menus
from flockplan.queries import optimum
from flockplan.session import materialize
from flockplan.settings import Layout, TripRules
from flockplan.sources.tables import create_groups_df
from tests.brute_force import Trip, read_trips
from tests.helpers import to_multiset, create_lines_df, parse_genes
from tests.small_worlds import blocks, build_flight_tables


def draw_genes(data, trip: Trip) -> list[int]:
    return [data.draw(st.integers(0, upper_bound)) for upper_bound in trip.hi]


@given(blocks())
@settings(max_examples=300, deadline=None, derandomize=True)
def test_exact_solver_matches_brute_force(trips):
    rules = trips[0].rules
    group_size = len(trips[0].out)
    slots = build_slot_tables(
        np.array([trip.hi for trip in trips]), rules, **build_flight_tables(trips)
    )
    for trip, used_genes in zip(
        trips, find_optimal_genes(slots, group_size, rules).tolist()
    ):
        assert (
            used_genes + [0] * (2 * group_size - len(used_genes)) == trip.cheapest()[1]
        )


@given(blocks(), st.data())
@settings(max_examples=200, deadline=None, derandomize=True)
def test_descent_matches_exhaustive_neighbour_search(trips, data):
    rules = trips[0].rules
    initial_genes = [draw_genes(data, trip) for trip in trips]
    slots = build_slot_tables(
        np.array([trip.hi for trip in trips]), rules, **build_flight_tables(trips)
    )
    genes, moves = descend(slots, np.array(initial_genes), len(trips[0].out), rules)
    assert list(zip(moves.tolist(), genes.tolist())) == [
        trip.polished(start) for trip, start in zip(trips, initial_genes)
    ]


@given(blocks(mixed_sizes=True), st.data())
@settings(max_examples=200, deadline=None, derandomize=True)
def test_costs_are_independent_of_other_groups_in_block(trips, data):
    gene_lists = [draw_genes(data, trip) for trip in trips]
    padded_genes = np.array(
        [
            [genes + [0] * (max(map(len, gene_lists)) - len(genes))]
            for genes in gene_lists
        ]
    )
    kwargs = {
        "rules": trips[0].rules,
        "group_size": np.array([len(trip.out) for trip in trips]),
    }
    for cost_fn, reference_fn in (
        (schedule_cost, Trip.cost),
        (longest_wait_cost, Trip.longest_wait_cost),
    ):
        assert cost_fn(padded_genes, **kwargs, **build_flight_tables(trips))[
            :, 0
        ].tolist() == list(map(reference_fn, trips, gene_lists))


@pytest.mark.parametrize("layout", Layout)
def test_small_group_optimum_matches_brute_force(awkward, awkward_dir, layout):
    rules = TripRules(layout=layout)
    max_group_size = 3 if layout is Layout.CHAINED else 2
    problems = build_planning_problems(awkward.roster, awkward.menus, rules).filter(
        f"group_size <= {max_group_size}"
    )
    actual = {
        row.group_id: (row.cost, row.genes)
        for row in exact_optimum(problems, rules).collect()
    }
    trips = read_trips(awkward_dir, rules)
    assert actual == {
        group_id: trip.cheapest()
        for group_id, trip in trips.items()
        if len(trip.out) <= max_group_size
    }


@pytest.mark.parametrize("layout", Layout)
def test_group_split_across_tasks_has_same_optimum(awkward, monkeypatch, layout):
    monkeypatch.setattr("flockplan.operators.crowds.GENES_PER_PAGE", 2)
    rules = TripRules(layout=layout)
    roster = awkward.roster
    genes_df = materialize(solve_large_groups(roster, awkward.menus, rules))
    expected_df = exact_optimum(
        build_planning_problems(roster, awkward.menus, rules), rules
    )
    assert to_multiset(large_group_schedules(genes_df)) == to_multiset(
        expected_df.select("group_id", "genes", "cost")
    )
    choices = large_group_choices(genes_df, rules)
    assert to_multiset(choices) == to_multiset(
        plan_group_travel(roster, awkward.menus, rules).select(*choices.columns)
    )


@pytest.mark.parametrize("layout", Layout)
def test_cost_ties_between_flight_times_are_broken_by_smallest_genes(
    spark, monkeypatch, layout
):
    monkeypatch.setattr("flockplan.operators.crowds.GENES_PER_PAGE", 2)
    fares = {12: 9, 15: 5, 6: 5, 20: 5}
    lines = [
        f"{route},{hour}:00,{hour}:00,{fares[hour]}"
        for route in ("AAA,HUB", "HUB,AAA")
        for hour in fares
    ]
    rules = TripRules(layout=layout)
    menus = materialize(build_airport_menus(create_lines_df(spark, lines)))
    roster = flatten_groups(create_groups_df(spark, {"g": [("Ana", "AAA")] * 3}))
    expected = ("g", [1, 1, 1, 1, 0, 0] if layout is Layout.CHAINED else [1] * 6, 30)
    assert choose_schedules(
        build_planning_problems(roster, menus, rules), rules
    ).collect() == [expected]
    assert large_group_schedules(
        solve_large_groups(roster, menus, rules)
    ).collect() == [expected]


def test_large_groups_are_split_from_regular_groups(awkward):
    assert split_large_groups(awkward.roster)[1] is None
    regular_groups_df, large_groups_df = split_large_groups(
        awkward.roster, crowd_size=9
    )
    assert large_groups_df.count() == 9 + 20
    assert to_multiset(regular_groups_df.unionByName(large_groups_df)) == to_multiset(
        awkward.roster
    )


def test_local_search_tie_breaking_matches_brute_force(awkward, awkward_trips):
    initial_df = materialize(awkward.best)
    actual = {
        row.group_id: (row.moves, row.genes)
        for row in polish_schedules(initial_df, awkward.problems).collect()
    }
    assert actual == {
        row.group_id: awkward_trips[row.group_id].polished(row.genes)
        for row in initial_df.collect()
    }


def test_polish_best_candidates_matches_brute_force(
    spark, sample, sample_dir, sample_trips
):
    initial_by_group = {row.group_id: row for row in sample.best.collect()}
    polished_rows = optimum.polish_best_candidates(spark, sample_dir).collect()
    assert sorted(row.group_id for row in polished_rows) == sorted(initial_by_group)
    for row in polished_rows:
        trip = sample_trips[row.group_id]
        initial_row = initial_by_group[row.group_id]
        genes = parse_genes(row.genes)
        assert (row.moves, genes) == trip.polished(initial_row.genes)
        assert (row.start_cost, row.cost) == (initial_row.cost, trip.cost(genes))
