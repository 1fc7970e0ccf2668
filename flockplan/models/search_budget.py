"""Allocate a fixed search budget to maximize the expected cost reduction.

Groups are bucketed by size. Each group runs one short trial, assigned by hash: a population size, and either one
full-length run or two half-length runs. The trials estimate the cost reduction in each size bucket for each search
config (population size, restarts and generations). Costs are only compared within a group, so the estimates do not
require any group's optimum. The budget remaining after the trials is allocated across the buckets, and each group is
searched with its bucket's config. A group keeps its trial result unless the search improves on it.

The budget is measured in evaluations of one traveller's flights: population x restarts x generations x members.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product, starmap

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flockplan.operators.problems import SOLVER_COLUMNS
from flockplan.operators.search import multi_start_search, trace_search, travel_cost
from flockplan.session import create_literal_df
from flockplan.settings import DEFAULT_RULES, DEFAULT_SEARCH, SearchSettings, TripRules

# A group's bucket is its size rounded up to a power of two. There are at most 32 buckets.
SIZE_BUCKET_SQL = "shiftleft(1L, int(ceil(log2(group_size) - 1e-12))) AS size_up_to"


@dataclass(frozen=True)
class TrialConfig:
    """Settings for the trial runs and the search configs evaluated from them.

    Attributes:
        work: Maximum evaluations per traveller in a trial. Smaller populations therefore run for more generations.
        populations: Population sizes to try. Each group is assigned one.
        max_restarts: Maximum number of independent runs in a search config.
    """

    work: int = 500
    populations: Sequence[int] = (10, 20, 25, 50)
    max_restarts: int = 8


def run_trials(
    problems: DataFrame,
    trial_config: TrialConfig = TrialConfig(),
    settings: SearchSettings = DEFAULT_SEARCH,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Run a trial for each of the stored ``problems``, with snapshots at the start and at 25%, 50% and 100% of it.

    Returns ``group_id, run_no, group_size, size_up_to, population, genes, cost, generations`` for each snapshot.
    """
    if trial_config.work < 8 * max(trial_config.populations):
        raise ValueError(
            "a trial must have work enough for eight generations of every population"
        )
    variants = list(product(trial_config.populations, (1, 2)))
    variant_sql = (
        f"pmod(xxhash64({settings.seed:d}L, group_id), {len(variants)}) AS lot"
    )
    assigned = problems.selectExpr(
        "group_id", *SOLVER_COLUMNS, SIZE_BUCKET_SQL, variant_sql
    )

    def run_variant(variant_id: int, variant: tuple[int, int]) -> DataFrame:
        population, num_runs = variant
        # Use negative run numbers so that trials don't share random streams with the main search.
        variant_runs = assigned.filter(f"lot = {variant_id:d}").selectExpr(
            "*",
            f"{population:d} AS population",
            f"explode(sequence({-num_runs}, -1)) AS run_no",
        )
        snapshot_generations = [
            1,
            *(
                trial_config.work // population // divisor
                for divisor in (4, 2, 1)
                if divisor >= num_runs
            ),
        ]
        variant_settings = replace(settings, population=population, patience=None)
        keep_cols = ("group_size", "size_up_to", "population")
        return trace_search(
            variant_runs,
            travel_cost(rules),
            snapshot_generations,
            variant_settings,
            ("group_id", "run_no"),
            keep_cols,
        )

    snapshots = reduce(DataFrame.union, starmap(run_variant, enumerate(variants)))
    return snapshots.selectExpr("* EXCEPT (generation)", "generation AS generations")


def evaluate_search_configs(
    snapshots: DataFrame, trial_config: TrialConfig = TrialConfig()
) -> DataFrame:
    """Estimate a group's cost reduction (``expected_fall``) per ``size_up_to, population, restarts, generations``.

    The baseline is the random initialization of the smallest population. The trials measure two things: ``gain``, the
    improvement between consecutive snapshots, and ``luck``, the improvement from taking the better of two runs. The
    initial ``luck`` estimates the benefit of doubling the population. Restarts beyond two are modelled as further
    samples from a normal distribution. Results for two or three times a trial's generations are extrapolated from the
    diminishing gains of its last two doublings.
    """
    gain_sql = "lag(cost) OVER (PARTITION BY group_id, run_no ORDER BY generations) - cost AS gain"
    config_keys = ("size_up_to", "population", "generations")
    trial_stats = (
        snapshots.selectExpr("*", gain_sql)
        .groupBy("group_id", "group_size", *config_keys)
        .agg(
            F.expr("avg(gain) AS gain"),
            F.expr("IF(count(*) > 1, avg(cost) - min(cost), NULL) AS luck"),
        )
        .groupBy(*config_keys)
        .agg(
            F.expr("coalesce(avg(gain / group_size), 0) AS gain"),
            F.expr("avg(luck / group_size) AS luck"),
            F.expr("sum(IF(generations = 1, group_size, 0)) AS travellers"),
            F.expr("count_if(generations = 1) AS groups"),
        )
    )
    bucket_window = "OVER (PARTITION BY size_up_to)"
    generation_window = (
        "OVER (PARTITION BY size_up_to, population ORDER BY generations)"
    )
    doublings_sql = f"log2(population / {min(trial_config.populations):d})"
    curves = trial_stats.selectExpr(
        *config_keys,
        "gain",
        f"sum(travellers) {bucket_window} / sum(groups) {bucket_window} AS mean_size",
        f"{doublings_sql} * coalesce(avg(IF(generations = 1, luck, NULL)) {bucket_window}, 0) + sum(gain) {generation_window} AS fall",
        f"coalesce(last(luck, true) {generation_window}, 0) AS luck",
        f"lag(gain) {generation_window} AS earlier_gain",
        f"lead(gain) {generation_window} IS NULL AS is_last",
    )
    next_gain_sql = "coalesce(gain * least(try_divide(gain, earlier_gain), 1), 0)"
    return (
        curves.selectExpr(
            "*", "explode(IF(is_last, array(1, 2, 3), array(1))) AS stretch"
        )
        .selectExpr(
            "*", f"explode(sequence(1, {trial_config.max_restarts:d})) AS restarts"
        )
        .selectExpr(
            "size_up_to",
            "population",
            "restarts",
            "stretch * generations AS generations",
            f"mean_size * (fall + log2(stretch) * {next_gain_sql} + luck * pow(log2(restarts), 0.85)) AS expected_fall",
        )
    )


def allocate_search_budget(
    estimates: DataFrame, problems: DataFrame, evaluations_per_traveller: int
) -> DataFrame:
    """Select one search config from ``estimates`` per size bucket, within an average budget per traveller.

    Every bucket starts with its cheapest config. A greedy loop then applies the affordable upgrade that saves
    the most per additional evaluation. Both collected tables have only a few rows per bucket.
    """
    by_bucket = problems.groupBy(F.expr(SIZE_BUCKET_SQL))
    buckets = by_bucket.agg(
        F.expr("count(*) AS groups"), F.expr("sum(group_size) AS travellers")
    ).collect()
    configs_by_bucket = defaultdict(list)
    for estimate in sorted(
        estimates.collect(),
        key=lambda row: (_count_evaluations(row), -row.expected_fall, row),
    ):
        configs_by_bucket[estimate.size_up_to].append(estimate)
    if missing_buckets := sorted(
        bucket.size_up_to
        for bucket in buckets
        if bucket.size_up_to not in configs_by_bucket
    ):
        raise ValueError(
            f"there are no trials for groups of sizes up to {missing_buckets}"
        )

    selected = {bucket: configs_by_bucket[bucket.size_up_to][0] for bucket in buckets}
    remaining_budget = sum(
        bucket.travellers * (evaluations_per_traveller - _count_evaluations(config))
        for bucket, config in selected.items()
    )
    if remaining_budget < 0:
        raise ValueError(
            "the budget doesn't cover even the least effort that was tried"
        )
    while True:
        upgrades = [
            (
                bucket.groups
                * (config.expected_fall - current.expected_fall)
                / extra_evals,
                extra_evals,
                bucket,
                config,
            )
            for bucket, current in selected.items()
            for config in configs_by_bucket[bucket.size_up_to]
            if config.expected_fall > current.expected_fall
            and 0
            < (
                extra_evals := bucket.travellers
                * (_count_evaluations(config) - _count_evaluations(current))
            )
            <= remaining_budget
        ]
        if not upgrades:
            return create_literal_df(
                estimates.sparkSession, selected.values(), estimates.schema
            )
        _, extra_evals, bucket, best_config = max(upgrades)
        selected[bucket] = best_config
        remaining_budget -= extra_evals


def search_by_policy(
    problems: DataFrame,
    policy: DataFrame,
    settings: SearchSettings = DEFAULT_SEARCH,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Search each group with its size bucket's config, falling back to ``settings`` for buckets not in ``policy``."""
    broadcast_policy = F.broadcast(policy)
    defaults = {
        "population": settings.population,
        "restarts": 1,
        "generations": settings.generations,
    }
    assigned = (
        problems.selectExpr("*", SIZE_BUCKET_SQL)
        .join(broadcast_policy, "size_up_to", "left")
        .fillna(defaults)
    )
    keep_cols = ["group_size", "size_up_to", *defaults]
    override_cols = ["population", "generations"]
    runs = multi_start_search(
        assigned,
        travel_cost(rules),
        "restarts",
        replace(settings, patience=None),
        keep_cols,
        override_cols,
    )
    return runs.filter("is_best").selectExpr(
        "group_id",
        *keep_cols,
        "bigint(group_size) * population * restarts * generations AS evaluations",
        "genes",
        "cost",
    )


def merge_trial_results(search_results: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Keep the better of each group's :func:`search_by_policy` and trial results, and add the trial's evaluations.

    In the output, ``evaluations`` covers both searches and ``trial_evaluations`` covers only the trial.
    """
    runs = snapshots.groupBy("group_id", "run_no").agg(
        F.expr("max(bigint(group_size) * population * generations) AS evaluations"),
        F.expr("min(struct(cost, genes)) AS trial"),
    )
    trial_results = runs.groupBy("group_id").agg(
        F.expr("sum(evaluations) AS trial_evaluations"), F.expr("min(trial) AS trial")
    )
    merged = search_results.join(trial_results, "group_id").withColumn(
        "best", F.expr("least(struct(cost, genes), trial)")
    )
    return merged.selectExpr(
        "* EXCEPT (evaluations, genes, cost, trial, best)",
        "evaluations + trial_evaluations AS evaluations",
        "best.genes",
        "best.cost",
    )


def _count_evaluations(config: Row) -> int:
    return config.population * config.restarts * config.generations
