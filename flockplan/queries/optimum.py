"""Queries that compute each group's exact optimum and compare other schedules against it."""

from pyspark.sql import DataFrame, SparkSession

from flockplan.operators import solving
from flockplan.operators.itinerary import plan_group_travel
from flockplan.operators.timetable import build_airport_menus, apply_changes
from flockplan.plans.updates import PlanStore
from flockplan.queries.dataset import Dataset, select_with_gene_strings
from flockplan.session import materialize, new_work_dir
from flockplan.settings import Layout, TripRules


def exact_optimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum-cost schedule for each plannable group."""
    optima = solving.exact_optimum(Dataset(spark, data_dir).problems)
    return select_with_gene_strings(
        optima, "group_id", "genes", "fare", "wait", "surcharge", "cost"
    )


def plan_paired_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each group at the lowest cost using the paired layout, where each flight is chosen independently."""
    dataset = Dataset(spark, data_dir)
    return plan_group_travel(
        dataset.roster, dataset.menus, TripRules(layout=Layout.PAIRED)
    ).select(
        "group_id",
        "pos",
        "origin",
        "out_option",
        "out_price",
        "return_option",
        "return_price",
        "group_cost",
    )


def optimality_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost gap between each group's best stored candidate and its exact optimum."""
    dataset = Dataset(spark, data_dir)
    return solving.optimality_gap(dataset.best, dataset.problems)


def cheapest_fare_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the savings of joint planning over a baseline where each traveller takes their cheapest flights."""
    return solving.cheapest_fare_baseline(Dataset(spark, data_dir).problems)


def best_meeting_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each group for every meeting airport and select the cheapest."""
    dataset = Dataset(spark, data_dir)
    return solving.best_meeting_airport(
        dataset.groups, dataset.lines, dataset.table("meeting_airports")
    )


def polish_best_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Improve each group's best candidate by hill climbing until it reaches a local optimum."""
    dataset = Dataset(spark, data_dir)
    local_optima = solving.polish_schedules(dataset.best, dataset.problems)
    return select_with_gene_strings(
        local_optima, "group_id", "start_cost", "moves", "genes", "cost"
    )


def shared_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve each distinct list of origins once, and reuse the cost for all groups with that list."""
    dataset = Dataset(spark, data_dir)
    return solving.shared_problems(dataset.groups, dataset.menus).select(
        "group_id", "solved_as", "group_count", "cost"
    )


def replan_changed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write plans for all groups, then replan only the groups affected by timetable changes."""
    dataset = Dataset(spark, data_dir)
    old_menus = materialize(dataset.menus)
    new_menus = materialize(
        build_airport_menus(
            apply_changes(dataset.lines, dataset.table("timetable_changes"))
        )
    )
    plan_store = PlanStore(spark, new_work_dir(spark, "stored-plans"))
    plan_store.plan_all(dataset.groups, old_menus)
    return select_with_gene_strings(
        plan_store.replan(dataset.groups, old_menus, new_menus),
        "group_id",
        "old_cost",
        "new_genes",
        "new_cost",
    )
