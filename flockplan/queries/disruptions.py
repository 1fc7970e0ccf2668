"""Queries on the impact of timetable changes and cancellations on group trips."""

from pyspark.sql import DataFrame, SparkSession

from flockplan.operators import backtest, disruptions
from flockplan.operators.timetable import apply_changes
from flockplan.queries.dataset import Dataset, select_with_gene_strings


def repair_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply timetable changes, keep booked flights that still exist, and rebook the other legs at the lowest cost."""
    dataset = Dataset(spark, data_dir)
    lines = apply_changes(dataset.lines, dataset.table("timetable_changes"))
    return disruptions.repair_bookings(
        dataset.table("bookings"), dataset.groups, lines
    ).drop("depart_min", "arrive_min")


def cancellation_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each flight in a group's optimal schedule, find the best schedule without it and the extra cost."""
    fallbacks = disruptions.cancellation_fallbacks(Dataset(spark, data_dir).problems)
    return select_with_gene_strings(
        fallbacks, "group_id", "line_no", "genes", "cost", "extra_cost"
    )


def critical_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many groups each planned flight would strand if cancelled, and the extra cost for the others."""
    return disruptions.critical_flights(
        disruptions.cancellation_fallbacks(Dataset(spark, data_dir).problems)
    )


def backtest_plan_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay timetable changes to find when each group's trip was feasible and when it was cheapest to book."""
    dataset = Dataset(spark, data_dir)
    return backtest.backtest_plan_costs(
        dataset.groups, dataset.lines, dataset.table("timetable_changes")
    )
