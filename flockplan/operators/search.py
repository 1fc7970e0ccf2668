"""Run a genetic search with a pluggable cost function over a DataFrame with one row per problem.

A problem row has a key, the inclusive gene bounds ``lo`` and ``hi`` (``array<int>``) and any
columns its cost function reads. Its result depends only on that row and the settings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.functions.draws import stream_id_sql
from flockplan.kernels import travel
from flockplan.kernels.genetic import CostTable, GeneBounds, GeneticSearch
from flockplan.operators.blockwise import Arrays, map_blocks
from flockplan.operators.problems import TRAVEL_COLUMNS
from flockplan.session import task_count
from flockplan.settings import DEFAULT_RULES, DEFAULT_SEARCH, SearchSettings, TripRules


@dataclass(frozen=True)
class CostFunction:
    """The objective function that a search minimises.

    Attributes:
        evaluate: Called as ``evaluate(genes, **columns)``. ``genes`` is an int64 array of shape
            (problems, candidates, genes), and each column is an array whose first axis indexes the problems;
            nested lists are zero-padded to a common length. It returns costs of shape
            (problems, candidates) and must be deterministic for a given candidate.
        columns: The problem columns that the function reads.
        result_type: The Spark data type of the cost.
        mixed_sizes: Whether one call can handle problems with different gene counts, with shorter gene
            arrays zero-padded. This speeds up sizes that only a few problems share.
        tabulate: If given, called once per block as ``tabulate(**columns)``. The resulting table must give the
            same costs as ``evaluate``. The search then scores only offspring whose cost is not already known.
    """

    evaluate: Callable[..., np.ndarray]
    columns: Sequence[str] = ()
    result_type: str = "bigint"
    mixed_sizes: bool = False
    tabulate: Callable[..., CostTable] | None = None


def travel_cost(rules: TripRules = DEFAULT_RULES) -> CostFunction:
    """Return a cost function that sums fares, total wait time and the rental surcharge."""
    evaluate = partial(travel.schedule_cost, rules=rules)
    tabulate = partial(travel.ScheduleCostTable, rules)
    return CostFunction(evaluate, TRAVEL_COLUMNS, mixed_sizes=True, tabulate=tabulate)


def longest_wait_cost(rules: TripRules = DEFAULT_RULES) -> CostFunction:
    """Return a cost function of fares plus the longest individual wait multiplied by the group size.

    This penalises schedules that benefit the group at one member's expense.
    """
    return CostFunction(
        partial(travel.longest_wait_cost, rules=rules), TRAVEL_COLUMNS, mixed_sizes=True
    )


def optimize_groups(
    problems: DataFrame,
    cost: CostFunction,
    settings: SearchSettings = DEFAULT_SEARCH,
    keys: Sequence[str] = ("group_id",),
    keep: Sequence[str] = (),
    vary: Sequence[str] = (),
) -> DataFrame:
    """Run a genetic search for each problem, starting from a random population.

    Args:
        problems: One row per search.
        cost: The cost function to minimise.
        settings: The search hyperparameters.
        keys: The columns that identify a search. Different keys get independent random streams.
        keep: Additional columns to pass through.
        vary: Names of settings that each row overrides in a column of the same name.

    Returns:
        ``keys`` and ``keep``; the ``genes`` and ``cost`` of the last generation's best candidate;
        ``last_improved``, the first generation with that cost; and ``generations_run``.
    """

    def run_search(search: GeneticSearch, _: Arrays) -> Arrays:
        max_generations = search.settings.generations
        patience = search.settings.patience
        search.start()
        search.advance(max_generations)
        genes, best_cost = search.best()
        return {
            "genes": genes,
            "cost": best_cost,
            "last_improved": search.last_improved,
            "generations_run": np.minimum(
                max_generations, search.last_improved + (patience or max_generations)
            ),
        }

    result_schema = f"genes array<int>, cost {cost.result_type}, last_improved int, generations_run int"
    results = _run(
        problems, run_search, result_schema, cost, settings, keys, keep, vary
    )
    return results.withColumn("genes", F.expr(_trim_padding_sql("genes"))).drop(
        "_gene_count"
    )


def trace_search(
    problems: DataFrame,
    cost: CostFunction,
    generations: Sequence[int],
    settings: SearchSettings = DEFAULT_SEARCH,
    keys: Sequence[str] = ("group_id",),
    keep: Sequence[str] = (),
    vary: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`optimize_groups`, but return a ``generation, genes, cost`` row for each of ``generations``."""
    traced_generations = sorted(set(generations))
    if not traced_generations or traced_generations[0] < 1:
        raise ValueError("generations count from 1, and at least one must be traced")

    def run_search(search: GeneticSearch, _: Arrays) -> Arrays:
        search.start()
        best_per_generation = []
        for generation in traced_generations:
            search.advance(generation)
            best_per_generation.append(search.best())
        genes, costs = (
            np.stack(values, axis=1) for values in zip(*best_per_generation)
        )
        return {
            "generation": np.tile(traced_generations, (len(genes), 1)),
            "genes": genes,
            "cost": costs,
        }

    result_schema = f"generation array<int>, genes array<array<int>>, cost array<{cost.result_type}>"
    traces = _run(
        problems,
        run_search,
        result_schema,
        cost,
        replace(settings, generations=traced_generations[-1]),
        keys,
        keep,
        vary,
    )
    results = traces.selectExpr(
        *keys, *keep, "_gene_count", "inline(arrays_zip(generation, genes, cost))"
    )
    return results.withColumn("genes", F.expr(_trim_padding_sql("genes"))).drop(
        "_gene_count"
    )


def resume_search(
    pools: DataFrame,
    cost: CostFunction,
    generation: int,
    settings: SearchSettings = DEFAULT_SEARCH,
) -> DataFrame:
    """Resume the search from the parent pools of ``generation`` and run it to ``settings.generations``.

    Returns the full final population as ``group_id, candidate_no, genes, cost``. The last two columns
    are null where a mutation produced no offspring.
    """
    final_generation = settings.generations
    if not 1 <= generation < final_generation:
        raise ValueError(
            f"cannot continue from generation {generation} to generation {final_generation}"
        )

    def run_search(search: GeneticSearch, block: Arrays) -> Arrays:
        search.resume(block["_parents"], block["_parent_count"], generation)
        search.advance(final_generation - 1)
        return dict(zip(("genes", "cost", "void"), search.next_population()))

    search_inputs = pools.selectExpr(
        "*", "parents.genes AS _parents", "size(parents) AS _parent_count"
    )
    result_schema = (
        f"genes array<array<int>>, cost array<{cost.result_type}>, void array<boolean>"
    )
    results = _run(
        search_inputs,
        run_search,
        result_schema,
        cost,
        replace(settings, patience=None),
        reads=["_parents", "_parent_count"],
    )
    candidates = results.selectExpr(
        "*", "explode(sequence(0, size(void) - 1)) AS candidate_no"
    )
    return candidates.selectExpr(
        "group_id",
        "candidate_no",
        f"IF(void[candidate_no], NULL, {_trim_padding_sql('genes[candidate_no]')}) AS genes",
        "IF(void[candidate_no], NULL, cost[candidate_no]) AS cost",
    )


def multi_start_search(
    problems: DataFrame,
    cost: CostFunction,
    runs: int | str,
    settings: SearchSettings = DEFAULT_SEARCH,
    keep: Sequence[str] = (),
    vary: Sequence[str] = (),
) -> DataFrame:
    """Run ``runs`` (a count or column name) independent searches per group and flag the best with ``is_best``."""
    if isinstance(runs, int) and runs < 1:
        raise ValueError("runs must be at least 1")
    search_inputs = problems.selectExpr(
        "*", f"explode(sequence(0, {runs} - 1)) AS run_no"
    )
    results = optimize_groups(
        search_inputs, cost, settings, ("group_id", "run_no"), keep, vary
    )
    return results.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY group_id ORDER BY cost, genes, run_no) = 1 AS is_best",
    )


def sweep_settings(
    problems: DataFrame,
    cost: CostFunction,
    populations: Sequence[int],
    mutation_pcts: Sequence[int],
    settings: SearchSettings = DEFAULT_SEARCH,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Run a grid search with one run per group and combination of ``population`` and ``mutation_pct``."""
    grid = (
        problems.withColumn("population", F.explode(F.lit(list(populations))))
        .withColumn("mutation_pct", F.explode(F.lit(list(mutation_pcts))))
        .withColumn("mutation_rate", F.expr("mutation_pct / 100"))
    )
    keys = ("group_id", "population", "mutation_pct")
    return optimize_groups(
        grid, cost, settings, keys, keep, vary=("population", "mutation_rate")
    )


def _run(
    problems: DataFrame,
    run_search: Callable[[GeneticSearch, Arrays], Arrays],
    result_schema: str,
    cost: CostFunction,
    settings: SearchSettings,
    keys: Sequence[str] = ("group_id",),
    keep: Sequence[str] = (),
    vary: Sequence[str] = (),
    reads: Sequence[str] = (),
) -> DataFrame:
    def process_block(block: Arrays) -> Arrays:
        block_settings = replace(
            settings, **{name: block[name][0].item() for name in vary}
        )
        bounds = GeneBounds(block["lo"], block["hi"], block["_gene_count"])
        cost_inputs = {name: block[name] for name in cost.columns}
        return run_search(
            GeneticSearch(
                block["_stream"],
                bounds,
                cost.evaluate,
                cost_inputs,
                block_settings,
                cost.tabulate,
            ),
            block,
        )

    bounds_error = "raise_error('lo and hi must be equally long and not empty')"
    search_inputs = problems.selectExpr(
        "*",
        f"{stream_id_sql(settings.seed, *keys)} AS _stream",
        f"IF(array_size(lo) = array_size(hi) AND array_size(hi) > 0, array_size(hi), {bounds_error}) AS _gene_count",
    )
    # The rows are small but CPU-intensive, so set an explicit partition count to stop Spark from coalescing them.
    return map_blocks(
        search_inputs.repartition(task_count(problems.sparkSession), "_stream"),
        process_block,
        reads=["_stream", "lo", "hi", "_gene_count", *cost.columns, *vary, *reads],
        adds=result_schema,
        keep=[*keys, *keep, "_gene_count"],
        alike=vary if cost.mixed_sizes else ["_gene_count", *vary],
        cells_per_row=f"bigint(_gene_count) * {'population' if 'population' in vary else settings.population}",
    )


def _trim_padding_sql(genes: str) -> str:
    return f"slice({genes}, 1, _gene_count)"
