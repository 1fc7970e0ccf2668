"""Helpers to read, write and create tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from flockplan import schemas
from flockplan.session import create_literal_df

SCHEMAS = {
    "timetable_lines": schemas.TIMETABLE_LINES,
    "timetable_changes": schemas.TIMETABLE_CHANGES,
    "travel_groups": schemas.TRAVEL_GROUPS,
    "roster_entries": schemas.ROSTER_ENTRIES,
    "candidates": schemas.CANDIDATES,
    "plan_requests": schemas.PLAN_REQUESTS,
    "bookings": schemas.BOOKINGS,
    "meeting_airports": schemas.MEETING_AIRPORTS,
}


def read_table(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the schema declared for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``path`` must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_groups_df(
    spark: SparkSession, groups: Mapping[str, Iterable[tuple[str, str]]]
) -> DataFrame:
    """Create a nested groups DataFrame from ``{group_id: [(traveller, origin), ...]}``, numbered in mapping order."""
    rows = [
        (group_id, seq, list(members))
        for seq, (group_id, members) in enumerate(groups.items())
    ]
    return create_literal_df(spark, rows, schemas.TRAVEL_GROUPS)


def create_single_request_df(spark: SparkSession, group_ids: str) -> DataFrame:
    """Create a DataFrame with a single request (ID 0) for the comma-separated ``group_ids``."""
    return create_literal_df(
        spark, [(0, group_ids)], "request_id bigint, group_ids string"
    )


def split_into_batches(
    rows: DataFrame, id_column: str, num_batches: int
) -> list[DataFrame]:
    """Hash-partition ``rows`` by ``id_column`` into ``num_batches`` DataFrames, each mixing old and new records."""
    return [
        rows.filter(f"pmod(xxhash64({id_column}), {num_batches:d}) = {batch_id}")
        for batch_id in range(num_batches)
    ]
