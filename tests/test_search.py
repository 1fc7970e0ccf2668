from collections import defaultdict
from dataclasses import replace
from itertools import pairwise
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples

from flockplan.kernels.genetic import GeneBounds, GeneticSearch
from flockplan.operators.breeding import (
    init_population,
    breed_next_generation,
    build_parent_pools,
)
from flockplan.operators.ranking import best_candidate
from flockplan.operators.scoring import schedule_cost
from flockplan.operators.search import (
    CostFunction,
    resume_search,
    optimize_groups,
    trace_search,
    travel_cost,
)
from flockplan.operators.solving import exact_optimum
from flockplan.plans.evolution import evolve_populations
from flockplan.queries import planning, search
from flockplan.session import materialize, create_literal_df
from flockplan.settings import SearchSettings
from tests.helpers import to_multiset, parse_genes
from tests.small_worlds import blocks, build_flight_tables


@pytest.fixture(scope="module")
def minima(sample) -> dict[str, int]:
    return dict(exact_optimum(sample.problems).select("group_id", "cost").collect())


def assert_valid_solutions(rows, trips, minima) -> None:
    """Assert that each row has in-bounds genes and a matching cost no lower than the group's minimum."""
    for row in rows:
        trip = trips[row.group_id]
        genes = parse_genes(row.genes)
        assert trip.allows(genes)
        assert row.cost == trip.cost(genes) >= minima[row.group_id]


def compute_optimality_gap(rows, minima) -> float:
    assert sorted(row.group_id for row in rows) == sorted(minima)
    return sum(row.cost for row in rows) / sum(minima.values()) - 1


@pytest.mark.parametrize(
    "settings",
    [
        SearchSettings(generations=4, seed=-7),
        SearchSettings(
            generations=4, population=12, step=3, mutation_rate=0.7, elite=0.9
        ),
        SearchSettings(generations=3, population=9, elite=0),
    ],
    ids=["defaults", "many void children", "no survivors"],
)
def test_search_kernel_breeds_same_candidates_as_native_operators(awkward, settings):
    problems = awkward.problems
    population = init_population(problems, settings)
    best_rows = []
    pools = {}
    for generation in range(1, settings.generations + 1):
        if generation > 1:
            population = breed_next_generation(
                pools[generation - 1], generation, settings
            )
        population = materialize(
            population.selectExpr("group_id", "candidate_no AS candidate_id", "genes")
        )
        scored_df = materialize(schedule_cost(population, problems))
        best_rows += [
            (row.group_id, generation, row.genes, row.cost)
            for row in best_candidate(scored_df).collect()
        ]
        pools[generation] = build_parent_pools(scored_df, problems, settings)

    assert to_multiset(
        trace_search(problems, travel_cost(), list(pools), settings)
    ) == to_multiset(best_rows)
    resumed_df = materialize(resume_search(pools[1], travel_cost(), 1, settings))
    assert to_multiset(resumed_df.drop("cost")) == to_multiset(population)
    assert to_multiset(resumed_df.dropna()) == to_multiset(
        scored_df.select("group_id", "candidate_id", "genes", "cost")
    )


def test_search_resumes_with_fewer_parents_than_elite_size(awkward):
    pools = materialize(build_parent_pools(awkward.scored, awkward.problems))
    assert pools.filter("size(parents) < 10").count() > 0
    resumed_df = resume_search(pools, travel_cost(), 1, SearchSettings(generations=2))
    assert to_multiset(resumed_df.drop("cost")) == to_multiset(
        breed_next_generation(pools).select("group_id", "candidate_no", "genes")
    )


@pytest.mark.parametrize(
    "settings",
    [
        SearchSettings(),
        SearchSettings(population=8, mutation_rate=0.5, generations=300),
        SearchSettings(population=10, step=2, elite=0, generations=300),
    ],
)
def test_skipping_converged_generations_preserves_results(settings):
    rng = np.random.default_rng(1)
    lo = rng.integers(-3, 3, (40, 6))
    bounds = GeneBounds(lo, lo + rng.integers(0, 8, lo.shape), np.full(40, 6))
    evaluation_counts, results = [], []

    def multimodal_cost(genes, weights):
        evaluation_counts[-1] += len(genes)
        return (genes * weights[:, None]).sum(axis=2) % 31

    weights = rng.integers(0, 99, lo.shape)
    for run_settings in (settings, replace(settings, skip_settled=False)):
        evaluation_counts.append(0)
        optimizer = GeneticSearch(
            np.arange(40), bounds, multimodal_cost, {"weights": weights}, run_settings
        )
        optimizer.start()
        optimizer.advance(settings.generations - 1)
        results.append(
            [*optimizer.best(), optimizer.last_improved, *optimizer.next_population()]
        )
    assert all(map(np.array_equal, *results))
    assert evaluation_counts[0] < evaluation_counts[1]


@given(blocks(mixed_sizes=True))
@examples(max_examples=100, deadline=None, derandomize=True)
def test_reusing_parent_costs_skips_most_scoring_and_preserves_results(trips):
    cost_fn = travel_cost(trips[0].rules)
    sizes = np.array([len(trip.out) for trip in trips])
    hi = np.array(
        [np.pad(trip.hi, (0, 2 * sizes.max() - len(trip.hi))) for trip in trips]
    )
    bounds = GeneBounds(0 * hi, hi, 2 * sizes)
    data = {"group_size": sizes, **build_flight_tables(trips)}
    settings = SearchSettings(generations=30, skip_settled=False)
    cost_table = cost_fn.tabulate(**data)
    results = []
    with mock.patch.object(cost_table, "costs", wraps=cost_table.costs) as costs_spy:
        for tabulate in (None, lambda **_: cost_table):
            optimizer = GeneticSearch(
                np.arange(len(trips)),
                bounds,
                cost_fn.evaluate,
                data,
                settings,
                tabulate,
            )
            optimizer.start()
            optimizer.advance(settings.generations - 1)
            results.append(
                [
                    *optimizer.best(),
                    optimizer.last_improved,
                    *optimizer.next_population(),
                ]
            )
    assert all(map(np.array_equal, *results))
    num_children = (
        len(trips) * settings.generations * (settings.population - settings.survivors)
    )
    assert (
        sum(len(call.args[0]) for call in costs_spy.call_args_list) < num_children / 2
    )


def test_search_stops_early_when_patience_is_exhausted(awkward):
    settings = SearchSettings(population=6, generations=14)
    traces = defaultdict(list)
    for row in sorted(
        trace_search(awkward.problems, travel_cost(), range(1, 15), settings).collect()
    ):
        traces[row.group_id].append(row)
    for row in optimize_groups(
        awkward.problems, travel_cost(), replace(settings, patience=3)
    ).collect():
        costs = [step.cost for step in traces[row.group_id]]
        stop_idx = next((i for i in range(3, 14) if costs[i] == costs[i - 3]), 13)
        assert (row.genes, row.cost) == (
            traces[row.group_id][stop_idx].genes,
            costs[stop_idx],
        )
        assert (row.last_improved, row.generations_run) == (
            costs.index(costs[stop_idx]) + 1,
            stop_idx + 1,
        )


def test_result_is_independent_of_other_groups_and_row_order(awkward):
    settings = SearchSettings(generations=30)
    all_results_df = optimize_groups(awkward.problems, travel_cost(), settings)
    subset_df = awkward.problems.filter("group_size IN (2, 9)").repartition(3)
    assert to_multiset(
        optimize_groups(subset_df, travel_cost(), settings)
    ) == to_multiset(all_results_df.join(subset_df, "group_id", "left_semi"))


def test_search_supports_non_travel_cost_function(spark):
    rows = [
        (1, [-20] * 3, [20] * 3, [-7.2, 0.4, 99.0]),
        (2, [1000], [1030], [1011.1]),
        (3, [0, 5], [9, 5], [3.0, 0.0]),
    ]
    problems = create_literal_df(
        spark, rows, "machine int, lo array<int>, hi array<int>, target array<double>"
    )
    squared_error = CostFunction(
        lambda genes, target: ((genes - target[:, None]) ** 2).sum(axis=2),
        ["target"],
        "double",
    )
    actual = sorted(
        optimize_groups(problems, squared_error, keys=["machine"]).collect()
    )
    assert [row.genes for row in actual] == [[-7, 0, 20], [1011], [3, 5]]
    assert [row.cost for row in actual] == pytest.approx([6241.2, 0.01, 25])


@pytest.mark.parametrize(
    ("lo", "hi", "evaluate", "message"),
    [
        ([0, 0], [1], lambda genes: genes.sum(axis=2), "equally long"),
        ([2], [1], lambda genes: genes.sum(axis=2), "lo is above its hi"),
        ([0], [1], lambda genes: genes.sum(), "returned shape"),
    ],
)
def test_malformed_problem_raises_descriptive_error(spark, lo, hi, evaluate, message):
    problems = create_literal_df(
        spark, [("g", lo, hi)], "group_id string, lo array<int>, hi array<int>"
    )
    with pytest.raises(Exception, match=message):
        optimize_groups(problems, CostFunction(evaluate)).collect()


@pytest.mark.parametrize(
    "bad",
    [
        {"generations": 0},
        {"population": 0},
        {"step": 0},
        {"mutation_rate": 1.5},
        {"elite": 1},
        {"patience": 0},
    ],
)
def test_invalid_settings_are_rejected(bad):
    with pytest.raises(ValueError):
        SearchSettings(**bad)


def test_default_search_converges_and_early_stopping_follows_same_trace(
    spark, sample_dir, sample_trips, minima
):
    rows = sorted(search.search_convergence(spark, sample_dir).collect())
    assert_valid_solutions(rows, sample_trips, minima)
    assert [row.generation for row in rows] == [1, 10, 100, 1000, 2000] * len(minima)
    assert all(
        later.cost <= earlier.cost
        for earlier, later in pairwise(rows)
        if later.generation > 1
    )
    assert compute_optimality_gap(rows[4::5], minima) <= 0.25

    early_stopped = {
        row.group_id: row
        for row in search.search_until_stalled(spark, sample_dir).collect()
    }
    assert_valid_solutions(early_stopped.values(), sample_trips, minima)
    assert compute_optimality_gap(early_stopped.values(), minima) <= 0.25
    for row in rows:
        final_row = early_stopped[row.group_id]
        assert final_row.generations_run == min(2000, final_row.last_improved + 50)
        if row.generation <= final_row.generations_run:
            assert (row.cost == final_row.cost) == (
                row.generation >= final_row.last_improved
            )

    options = {
        (row.group_id, row.pos): row
        for row in planning.plan_by_genetic_search(spark, sample_dir).collect()
    }
    assert len(options) == sum(len(trip.out) for trip in sample_trips.values())
    for row in rows[4::5]:
        members = [
            options[row.group_id, pos]
            for pos in range(len(sample_trips[row.group_id].out))
        ]
        selected_options = [
            (member.out_option, member.return_option) for member in members
        ]
        assert (
            selected_options == list(pairwise(parse_genes(row.genes)))[: len(members)]
        )


def test_search_reduces_custom_cost_well_below_initial_best(
    spark, sample, sample_dir, sample_trips
):
    initial_costs = defaultdict(list)
    for row in init_population(sample.problems).collect():
        initial_costs[row.group_id].append(
            sample_trips[row.group_id].longest_wait_cost(row.genes)
        )
    rows = search.optimize_groups(spark, sample_dir).collect()
    for row in rows:
        trip = sample_trips[row.group_id]
        genes = parse_genes(row.genes)
        assert trip.allows(genes)
        assert (
            row.cost
            == trip.longest_wait_cost(genes)
            <= min(initial_costs[row.group_id])
        )
    assert (
        compute_optimality_gap(
            rows, {group_id: min(costs) for group_id, costs in initial_costs.items()}
        )
        <= -0.1
    )


def test_multi_start_search_flags_best_run(spark, sample_dir, sample_trips, minima):
    rows = search.multi_start_search(spark, sample_dir).collect()
    assert_valid_solutions(rows, sample_trips, minima)
    rows.sort(
        key=lambda row: (row.group_id, row.cost, parse_genes(row.genes), row.run_no)
    )
    assert [row.is_best for row in rows] == [True, False, False, False, False] * len(
        minima
    )
    assert compute_optimality_gap(rows[::5], minima) <= 0.15
    assert compute_optimality_gap(rows[::5], minima) < compute_optimality_gap(
        [row for row in rows if row.run_no == 0], minima
    )


def test_parameter_sweep_runs_every_setting_on_every_group(
    spark, sample_dir, sample_trips, minima
):
    rows_by_setting = defaultdict(list)
    for row in search.search_settings_sweep(spark, sample_dir).collect():
        assert row.min_cost == minima[row.group_id]
        rows_by_setting[row.population, row.mutation_pct].append(row)
    assert sorted(rows_by_setting) == [
        (population, pct) for population in (25, 50, 100) for pct in (20, 50)
    ]
    for rows in rows_by_setting.values():
        assert_valid_solutions(rows, sample_trips, minima)
        assert compute_optimality_gap(rows, minima) <= 0.35
    assert compute_optimality_gap(
        rows_by_setting[100, 20], minima
    ) < compute_optimality_gap(rows_by_setting[25, 20], minima)


def test_resumed_search_matches_uninterrupted_search(
    spark, sample, sample_dir, sample_trips, minima, tmp_path
):
    rows = search.evolve_populations(spark, sample_dir).collect()
    assert_valid_solutions(rows, sample_trips, minima)
    assert {row.group_id: row.start_cost for row in rows} == dict(
        sample.best.select("group_id", "cost").collect()
    )
    assert all(row.cost <= row.start_cost for row in rows)
    assert 3 * sum(row.start_cost - row.cost for row in rows) >= sum(
        r.start_cost - minima[r.group_id] for r in rows
    )

    uninterrupted_df = evolve_populations(
        sample.scored, sample.problems, f"{tmp_path}/20", SearchSettings(generations=20)
    )
    resumed_rows = [(row.group_id, parse_genes(row.genes), row.cost) for row in rows]
    assert to_multiset(resumed_rows) == to_multiset(
        best_candidate(uninterrupted_df).select("group_id", "genes", "cost")
    )
