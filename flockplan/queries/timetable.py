"""Queries that load, validate and update the timetable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockplan.operators import network, timetable
from flockplan.plans.updates import TimetableStore
from flockplan.queries.dataset import Dataset
from flockplan.session import new_work_dir
from flockplan.sources import timetable_text
from flockplan.sources.tables import split_into_batches, write_table


def read_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the timetable from text files into a typed flights table, quarantining invalid lines."""
    work_dir = new_work_dir(spark, "timetable")
    timetable_text.write_lines(Dataset(spark, data_dir).lines, f"{work_dir}/text")
    flights = timetable_text.read_timetable(
        spark, f"{work_dir}/text", rejects_path=f"{work_dir}/rejected_lines"
    )
    return write_table(flights, f"{work_dir}/flights").select(
        "origin",
        "dest",
        "option_no",
        "depart",
        "arrive",
        "depart_min",
        "arrive_min",
        "price",
    )


def timetable_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each invalid line with its rejection reason so it can be fixed upstream."""
    return timetable_text.quarantine_invalid_lines(
        Dataset(spark, data_dir).lines, new_work_dir(spark, "rejected-lines")
    )


def number_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each line to the option number that candidates use to reference its flight."""
    flights = Dataset(spark, data_dir).flights.select("line_no", *timetable.ROUTE_KEYS)
    return timetable.number_options(flights)


def route_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the route index and return each route's flights as a delimited string in line order."""
    route_index = write_table(
        timetable.route_options(Dataset(spark, data_dir).flights),
        new_work_dir(spark, "route-index"),
    )
    page_text_expr = "array_join(transform(flights, f -> concat_ws(',', f.depart, f.arrive, string(f.price))), ';') AS text"
    return route_index.groupBy(*timetable.ROUTE_KEYS).agg(
        F.expr("sum(size(flights)) AS option_count"),
        F.expr(
            f"array_join(sort_array(collect_list(struct(page_no, {page_text_expr}))).text, ';') AS flights"
        ),
    )


def route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report planning gaps per route: cheaper flights past the option limit, duplicates and overnight flights."""
    return timetable.route_coverage(Dataset(spark, data_dir).flights)


def connecting_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a one-stop connection wherever a traveller's airport lacks a direct flight."""
    dataset = Dataset(spark, data_dir)
    return network.connecting_flights(dataset.roster, dataset.flights)


def cheapest_paths_to_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every airport's lowest total fare to the destination, over any number of flights."""
    return network.cheapest_paths_to_hub(Dataset(spark, data_dir).flights)


def merge_timetable_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the timetable, merge its changes in three out-of-order batches, and renumber the options."""
    dataset = Dataset(spark, data_dir)
    store = TimetableStore(spark, new_work_dir(spark, "stored-timetable"))
    store.load(dataset.lines)
    for batch_df in split_into_batches(
        dataset.table("timetable_changes"), "change_id", 3
    ):
        store.merge(batch_df)
    return store.numbered_lines()
