"""End-to-end planning jobs that read groups and a timetable and write itineraries."""

from pyspark.sql import DataFrame, SparkSession

from flockplan.operators.timetable import is_relevant_line
from flockplan.plans import batches, travel
from flockplan.queries.dataset import Dataset
from flockplan.session import new_work_dir
from flockplan.settings import DEFAULT_RULES, DEFAULT_SEARCH
from flockplan.sources.timetable_text import read_lines, write_lines


def plan_group_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each group's lowest-cost flights from a text timetable and write the itineraries to a table."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_dir(spark, "plan")
    write_lines(dataset.lines, f"{work_dir}/timetable")
    lines = read_lines(
        spark, f"{work_dir}/timetable", only=is_relevant_line(DEFAULT_RULES.destination)
    )
    return travel.plan_groups(dataset.groups, lines, f"{work_dir}/output")


def plan_by_genetic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan every traveller's flights with the default genetic search (50 candidates, 2,000 generations)."""
    dataset = Dataset(spark, data_dir)
    options = travel.PlanOptions(search=DEFAULT_SEARCH)
    return travel.plan_groups(
        dataset.groups, dataset.lines, new_work_dir(spark, "genetic-plan"), options
    )


def plan_flat_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan directly from the flat roster entries, returning one itinerary row per current entry."""
    dataset = Dataset(spark, data_dir)
    return travel.plan_roster(
        dataset.table("roster_entries"),
        dataset.lines,
        new_work_dir(spark, "roster-plan"),
    )


def plan_requested_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each requested group once, and join the itineraries back to the requests."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_dir(spark, "requested-plan")
    return travel.plan_requests(
        dataset.table("plan_requests"), dataset.groups, dataset.lines, work_dir
    )


def plan_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the groups to four batches, plan them all, and write the itineraries by batch."""
    dataset = Dataset(spark, data_dir)
    return batches.plan_batches(
        dataset.groups, dataset.lines, new_work_dir(spark, "batches")
    ).itineraries()


def resume_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run with its third batch written but not committed, resume it, and summarize each batch."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_dir(spark, "resumed-batches")
    interrupted_run = batches.BatchRun(
        batches.BatchOutput(spark, work_dir), dataset.groups, dataset.lines
    )
    interrupted_run.plan([0, 1, 2])
    interrupted_run.finish([0, 1])
    return batches.plan_batches(dataset.groups, dataset.lines, work_dir).summary()
