"""Test sketch error bounds and model accuracy on held-out data."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flockplan.models.fares import FareModel
from flockplan.models.group_cost import GroupCostModel, group_features
from flockplan.models.search_budget import (
    TrialConfig,
    evaluate_search_configs,
    run_trials,
    allocate_search_budget,
)
from flockplan.operators.search import optimize_groups, travel_cost
from flockplan.queries import learning, reports
from flockplan.queries.dataset_sql import SCORED
from flockplan.queries.optimum_sql import EXACT_OPTIMUM
from flockplan.session import materialize, create_literal_df
from flockplan.settings import SearchSettings
from tests.helpers import to_multiset, parse_genes, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_cost_quantiles_are_within_rank_error(spark, data_dir):
    costs = dict(
        run_sql(
            data_dir,
            f"WITH {SCORED} SELECT n, list(cost ORDER BY cost) FROM scored GROUP BY n",
        )[1]
    )
    rows = reports.cost_quantiles(spark, data_dir).collect()
    assert {row.group_size: row.candidate_count for row in rows} == {
        size: len(costs[size]) for size in costs
    }
    for row in rows:
        sorted_costs = costs[row.group_size]
        for percent in (10, 50, 90, 99):
            low_rank, high_rank = (
                bisect_fn(sorted_costs, row[f"p{percent}"])
                for bisect_fn in (bisect_left, bisect_right)
            )
            assert low_rank < high_rank
            assert 100 * low_rank <= (percent + 1) * len(
                sorted_costs
            ) and 100 * high_rank >= (percent - 1) * len(sorted_costs)


def test_approx_distinct_schedule_counts_are_within_tolerance(spark, data_dir):
    by_day = defaultdict(list)
    query = (
        f"WITH {SCORED} SELECT created_at::DATE, group_id, genes[:n + 1] FROM scored"
    )
    for day, group_id, genes in run_sql(data_dir, query)[1]:
        by_day[day].append((group_id, *genes))
    rows = sorted(reports.explored_schedules(spark, data_dir).collect())
    seen_schedules = set()
    assert [row[:2] for row in rows] == [
        (day, len(by_day[day])) for day in sorted(by_day)
    ]
    for row in rows:
        seen_schedules |= set(by_day[row.created_day])
        assert row.day_schedules == pytest.approx(
            len(set(by_day[row.created_day])), rel=0.05, abs=2
        )
        assert row.total_schedules == pytest.approx(
            len(seen_schedules), rel=0.05, abs=2
        )


def test_held_out_fare_predictions_beat_median_baseline(spark, sample, sample_dir):
    rows = learning.fare_model(spark, sample_dir).collect()
    assert to_multiset((row.line_no, row.price) for row in rows) == to_multiset(
        sample.flights.select("line_no", "price")
    )
    assert all(row.fold == row.line_no % 5 for row in rows)
    median = statistics.median(row.price for row in rows)
    assert sum(abs(row.predicted_price - row.price) for row in rows) <= 0.6 * sum(
        abs(median - r.price) for r in rows
    )


def test_fare_model_has_no_target_leakage(spark, awkward, tmp_path):
    def train_and_predict(model_name, price_expr):
        flights = awkward.flights.withColumn("price", F.expr(price_expr))
        rows = (
            FareModel.train(flights, f"{tmp_path}/{model_name}")
            .predict_held_out(flights)
            .collect()
        )
        assert all(math.isfinite(row.predicted_price) for row in rows)
        return {(row.fold, row.line_no): row.predicted_price for row in rows}

    baseline = train_and_predict("listed", "price")
    perturbed = train_and_predict("raised", "IF(pmod(line_no, 5) = 2, 5000, price)")
    assert {key[0] for key in baseline if baseline[key] != perturbed[key]} == {
        0,
        1,
        3,
        4,
    }

    unseen = create_literal_df(
        spark,
        [("NEW", "HUB", 5, 7)],
        "origin string, dest string, depart_min int, arrive_min int",
    )
    assert (
        FareModel(spark, f"{tmp_path}/listed").predict(unseen).first().predicted_price
        > 0
    )


def test_held_out_cost_predictions_are_close_to_exact_minimum(
    spark, sample, sample_dir
):
    rows = learning.group_cost_model(spark, sample_dir).collect()
    min_costs = {
        group_id: cost for group_id, *_, cost in run_sql(sample_dir, EXACT_OPTIMUM)[1]
    }
    group_seqs = dict(sample.groups.select("group_id", "group_seq").collect())
    assert sorted(row[:3] for row in rows) == [
        (group, group_seqs[group] % 5, min_costs[group]) for group in sorted(min_costs)
    ]
    assert sum(abs(row.predicted_cost - row.min_cost) for row in rows) <= 0.2 * sum(
        min_costs.values()
    )


def test_saved_cost_model_predicts_and_excludes_held_out_fold(spark, sample, tmp_path):
    features = materialize(group_features(sample.problems))
    examples = features.selectExpr("*", "0 AS fold", "300 * group_size AS min_cost")
    GroupCostModel.train(examples, str(tmp_path))
    model = GroupCostModel(spark, str(tmp_path))
    for row in model.predict(features).collect():
        assert row.predicted_cost == pytest.approx(300 * row.group_size, rel=0.02)
    assert {
        row.predicted_cost for row in model.predict_held_out(examples).collect()
    } == {0}


def test_budget_allocation_maximizes_expected_savings(spark):
    configs = [
        (2, 10, 1, 1, 0.0),
        (2, 10, 1, 5, 1.0),
        (8, 10, 1, 1, 0.0),
        (8, 10, 1, 5, 400.0),
        (8, 10, 2, 5, 410.0),
    ]
    outcomes = create_literal_df(
        spark,
        configs,
        "size_up_to bigint, population int, restarts int, generations int, expected_fall double",
    )
    problems = create_literal_df(spark, [[2], [8]], "group_size int")

    def select_config_indices(budget):
        return sorted(
            map(
                configs.index,
                allocate_search_budget(outcomes, problems, budget).collect(),
            )
        )

    assert [select_config_indices(budget) for budget in (10, 42, 50, 90)] == [
        [0, 2],
        [0, 3],
        [1, 3],
        [1, 4],
    ]
    with pytest.raises(ValueError, match="budget"):
        select_config_indices(9)


def test_each_group_runs_one_trial_used_in_config_evaluation(sample, sample_trips):
    trials = materialize(run_trials(sample.problems))
    costs = defaultdict(dict)
    for row in trials.collect():
        costs[row.group_id, row.group_size, row.size_up_to, row.population][
            row.run_no, row.generations
        ] = row.cost
    assert sorted(group_id for group_id, *_ in costs) == sorted(sample_trips)

    sizes = [size for _, size, size_bucket, _ in costs if size_bucket == 8]
    cohort = [
        (size, history)
        for (_, size, *cohort_key), history in costs.items()
        if cohort_key == [8, 25]
    ]
    generation_gain = statistics.fmean(
        (history[-1, 10] - history[-1, 20]) / size
        for size, history in cohort
        if (-1, 20) in history
    )
    restart_gain = statistics.fmean(
        abs(history[-1, 10] - history[-2, 10]) / 2 / size
        for size, history in cohort
        if (-2, 10) in history
    )
    savings = {
        config[:4]: config.expected_fall / statistics.fmean(sizes)
        for config in evaluate_search_configs(trials).collect()
    }
    assert savings[8, 25, 1, 20] - savings[8, 25, 1, 10] == pytest.approx(
        generation_gain
    )
    assert savings[8, 25, 2, 10] - savings[8, 25, 1, 10] == pytest.approx(restart_gain)
    assert 0 == savings[8, 10, 1, 1] < savings[8, 20, 1, 1] < savings[8, 50, 1, 1]


def test_learned_policy_stays_within_budget_and_beats_uniform_allocation(
    spark, sample, sample_dir, sample_trips
):
    rows = learning.learn_search_budget(spark, sample_dir).collect()
    assert sorted(row.group_id for row in rows) == sorted(sample_trips)
    assert all(
        row.cost == sample_trips[row.group_id].cost(parse_genes(row.genes))
        for row in rows
    )
    for row in rows:
        final_evaluations = (
            row.group_size * row.population * row.restarts * row.generations
        )
        assert row.evaluations - final_evaluations == row.trial_evaluations
        # Splitting a trial into two searches with a population of 20 leaves one generation unused.
        assert row.trial_evaluations / row.group_size in (
            TrialConfig().work,
            TrialConfig().work - 20,
        )
    assert sum(row.evaluations for row in rows) <= learning.SEARCH_BUDGET * sum(
        row.group_size for row in rows
    )
    baseline = optimize_groups(
        sample.problems,
        travel_cost(),
        SearchSettings(generations=learning.SEARCH_BUDGET // 50),
    )
    assert sum(row.cost for row in rows) < baseline.agg(F.sum("cost")).first()[0]
