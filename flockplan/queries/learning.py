"""Queries that train, save and apply the models."""

from pyspark.sql import DataFrame, SparkSession

from flockplan.models import search_budget
from flockplan.models.fares import FareModel
from flockplan.models.folds import fold_id_sql
from flockplan.models.group_cost import GroupCostModel, group_features
from flockplan.operators.problems import SOLVER_COLUMNS
from flockplan.operators.solving import exact_optimum
from flockplan.queries.dataset import Dataset, select_with_gene_strings
from flockplan.session import materialize, new_work_dir
from flockplan.sources.tables import write_table

# Evaluations per traveller, including trial searches: 2% of the 100,000 allowed for the default search.
SEARCH_BUDGET = 2_000


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fare model and return an out-of-fold price prediction for every flight."""
    flights = Dataset(spark, data_dir).flights
    flights = materialize(
        flights.select("line_no", "origin", "dest", "depart_min", "arrive_min", "price")
    )
    model = FareModel.train(flights, new_work_dir(spark, "fare-model"))
    return model.predict_held_out(flights).select(
        "line_no", "fold", "price", "predicted_price"
    )


def group_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the group cost model and return an out-of-fold prediction of every group's minimum cost."""
    dataset = Dataset(spark, data_dir)
    labels = exact_optimum(dataset.problems).selectExpr("group_id", "cost AS min_cost")
    folds = dataset.groups.selectExpr("group_id", fold_id_sql("group_seq"))
    examples = materialize(
        group_features(dataset.problems)
        .join(labels, "group_id")
        .join(folds, "group_id")
    )
    model = GroupCostModel.train(examples, new_work_dir(spark, "cost-model"))
    return model.predict_held_out(examples).select(
        "group_id", "fold", "min_cost", "predicted_cost"
    )


def learn_search_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn search settings for each type of group from trial runs, then search all groups within a fixed budget."""
    work_dir = new_work_dir(spark, "search-budget")
    problems = materialize(
        Dataset(spark, data_dir).problems.select("group_id", *SOLVER_COLUMNS)
    )
    trial_config = search_budget.TrialConfig()
    trial_results = write_table(
        search_budget.run_trials(problems, trial_config), f"{work_dir}/trials"
    )
    config_metrics = search_budget.evaluate_search_configs(trial_results, trial_config)
    policy = write_table(
        search_budget.allocate_search_budget(
            config_metrics, problems, SEARCH_BUDGET - trial_config.work
        ),
        f"{work_dir}/policy",
    )
    results = search_budget.merge_trial_results(
        search_budget.search_by_policy(problems, policy), trial_results
    )
    return select_with_gene_strings(results, *results.columns)
