"""Genetic search queries: individual operators, full runs and search variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockplan.operators import breeding, search
from flockplan.operators.problems import SOLVER_COLUMNS
from flockplan.operators.ranking import best_candidate, select_elite
from flockplan.operators.scoring import schedule_cost
from flockplan.operators.solving import exact_optimum
from flockplan.plans import evolution
from flockplan.queries.dataset import Dataset, select_with_gene_strings
from flockplan.session import materialize, new_work_dir
from flockplan.settings import DEFAULT_SEARCH, SearchSettings


def init_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an initial population of 50 random candidates for every plannable group."""
    return select_with_gene_strings(
        breeding.init_population(Dataset(spark, data_dir).problems),
        "group_id",
        "candidate_no",
        "genes",
    )


def mutate_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a child of every valid candidate by incrementing or decrementing one random gene."""
    dataset = Dataset(spark, data_dir)
    children = breeding.mutate_genes(dataset.candidates, dataset.problems)
    return select_with_gene_strings(
        children, "candidate_id", "group_id", "genes", "slot", "heads", "child_genes"
    )


def crossover_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply random single-point crossover between every valid candidate and an elite candidate from its group."""
    dataset = Dataset(spark, data_dir)
    children = breeding.crossover_genes(
        dataset.candidates,
        breeding.build_parent_pools(dataset.scored, dataset.problems),
    )
    return select_with_gene_strings(
        children, "candidate_id", "group_id", "genes", "mate_id", "cut", "child_genes"
    )


def next_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each group's elite candidates and refill its population through mutation and crossover."""
    dataset = Dataset(spark, data_dir)
    population = breeding.breed_next_generation(
        breeding.build_parent_pools(dataset.scored, dataset.problems)
    )
    return select_with_gene_strings(
        population, "group_id", "candidate_no", "kind", "parent_id", "mate_id", "genes"
    )


def optimize_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full search with a custom cost function that penalizes the longest individual wait."""
    best_schedules = search.optimize_groups(
        Dataset(spark, data_dir).problems, search.longest_wait_cost()
    )
    return select_with_gene_strings(best_schedules, "group_id", "genes", "cost")


def search_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each group's best schedule through the 2,000 generations of the default search."""
    trace = search.trace_search(
        Dataset(spark, data_dir).problems,
        search.travel_cost(),
        (1, 10, 100, 1000, 2000),
    )
    return select_with_gene_strings(trace, "group_id", "generation", "genes", "cost")


def search_until_stalled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each group's search with early stopping after 50 consecutive generations without improvement."""
    best_schedules = search.optimize_groups(
        Dataset(spark, data_dir).problems,
        search.travel_cost(),
        SearchSettings(patience=50),
    )
    return select_with_gene_strings(
        best_schedules, "group_id", "last_improved", "generations_run", "genes", "cost"
    )


def multi_start_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five independent searches of 100 generations per group, and flag the best run."""
    problems = Dataset(spark, data_dir).problems
    runs = search.multi_start_search(
        problems, search.travel_cost(), 5, SearchSettings(generations=100)
    )
    return select_with_gene_strings(
        runs, "group_id", "run_no", "genes", "cost", "is_best"
    )


def search_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search three population sizes and two mutation rates on every group, and write total costs per setting."""
    optima = exact_optimum(Dataset(spark, data_dir).problems, keep=SOLVER_COLUMNS)
    results = search.sweep_settings(
        optima.withColumnRenamed("cost", "min_cost"),
        search.travel_cost(),
        populations=(25, 50, 100),
        mutation_pcts=(20, 50),
        settings=SearchSettings(generations=100),
        keep=["min_cost"],
    )
    results = materialize(
        select_with_gene_strings(
            results,
            "group_id",
            "population",
            "mutation_pct",
            "genes",
            "cost",
            "min_cost",
        )
    )
    totals = results.groupBy("population", "mutation_pct").agg(
        F.expr("sum(cost) AS total_cost"), F.expr("sum(min_cost) AS total_min_cost")
    )
    totals.write.parquet(new_work_dir(spark, "settings-totals"))
    return results


def evolve_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the stored candidates to generation 10, save a checkpoint, and resume from it to generation 20."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_dir(spark, "populations")
    problems = materialize(dataset.problems.select("group_id", *SOLVER_COLUMNS))
    initial_elite = materialize(
        select_elite(
            schedule_cost(dataset.candidates, problems), DEFAULT_SEARCH.parents
        )
    )
    checkpoint = evolution.evolve_populations(
        initial_elite, problems, f"{work_dir}/10", SearchSettings(generations=10)
    )
    final_populations = evolution.resume_populations(
        checkpoint, problems, f"{work_dir}/20", SearchSettings(generations=20)
    )
    start_costs = best_candidate(initial_elite).selectExpr(
        "group_id", "cost AS start_cost"
    )
    return select_with_gene_strings(
        best_candidate(final_populations).join(start_costs, "group_id"),
        "group_id",
        "start_cost",
        "genes",
        "cost",
    )
