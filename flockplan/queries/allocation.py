"""Queries that plan all groups jointly under shared seat capacity or a shared budget."""

from pyspark.sql import DataFrame, SparkSession

from flockplan.operators import budget, seats
from flockplan.queries.dataset import Dataset, select_with_gene_strings


def allocate_seats(
    spark: SparkSession, data_dir: str, seats_per_flight: int = seats.DEFAULT_SEATS
) -> DataFrame:
    """Allocate the lowest-cost seats to each group that fits in full, with 20 seats per flight by default."""
    return select_with_gene_strings(
        seats.allocate_seats(Dataset(spark, data_dir).problems, seats_per_flight),
        "group_id",
        "genes",
        "cost",
    )


def allocate_remaining_seats(
    spark: SparkSession, data_dir: str, seats_per_flight: int = seats.DEFAULT_SEATS
) -> DataFrame:
    """Allocate the seats remaining after existing bookings to groups that have no bookings."""
    dataset = Dataset(spark, data_dir)
    bookings = dataset.table("bookings")
    unbooked = dataset.problems.join(
        bookings.select("group_id").distinct(), "group_id", "left_anti"
    )
    remaining_seats = seats.count_remaining_seats(
        bookings, dataset.lines, seats_per_flight
    )
    return select_with_gene_strings(
        seats.allocate_seats(unbooked, seats_per_flight, capacities=remaining_seats),
        "group_id",
        "genes",
        "cost",
    )


def seat_shortages(
    spark: SparkSession, data_dir: str, seats_per_flight: int = seats.DEFAULT_SEATS
) -> DataFrame:
    """Report seat demand, allocation and shortfall per flight."""
    problems = seats.presolve_problems(Dataset(spark, data_dir).problems)
    return seats.seat_shortages(
        seats.allocate_seats(problems, seats_per_flight), problems, seats_per_flight
    )


def allocate_travel_budget(
    spark: SparkSession, data_dir: str, allowance: int = budget.DEFAULT_ALLOWANCE
) -> DataFrame:
    """Minimise wait time on a shared budget of the cheapest fares plus ``allowance`` (default 20) per member."""
    allocations = budget.allocate_travel_budget(
        Dataset(spark, data_dir).problems, allowance
    )
    return select_with_gene_strings(
        allocations, "group_id", "genes", "money", "wait", "min_money"
    )
