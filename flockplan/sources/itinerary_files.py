"""Read and write itinerary exports for end users and downstream systems."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from flockplan.operators.itinerary import format_itineraries
from flockplan.sources.folders import Folder

# Maps the nine string columns of a published itinerary to their CSV header names.
HEADER = {
    "group_id": "GroupID",
    "traveller": "Traveller",
    "origin": "Origin",
    "out_price": "Out_Price",
    "out_depart": "Out_DepartTime",
    "out_arrive": "Out_ArriveTime",
    "return_price": "Return_Price",
    "return_depart": "Return_DepartTime",
    "return_arrive": "Return_ArriveTime",
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Values may contain newlines, so the files are not splittable and must stay small.
_ROWS_PER_FILE = 1_000_000


def format_for_export(itineraries: DataFrame) -> DataFrame:
    """Format itineraries as the nine string columns in ``HEADER``."""
    return format_itineraries(itineraries).select(*HEADER).toDF(*HEADER.values())


def write_itineraries(itineraries: DataFrame, export_dir: str) -> str:
    """Publish itineraries as CSV to ``<export_dir>/current``, replacing the previous export, and return that path.

    Any CSV reader using this path sees only the latest export. Files are written to a staging directory and
    then renamed, so a failed write leaves the previous export in place. Previous exports are archived under
    ``<export_dir>/_superseded``. Nulls are written as empty fields and empty strings as ``""``.
    """
    folder = Folder(itineraries.sparkSession, export_dir)
    export_id = uuid.uuid4().hex
    writer = format_for_export(itineraries).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(f"{export_dir}/_drafts/{export_id}")
    if folder.names("current"):
        folder.move(
            "current", f"_superseded/{len(folder.names('_superseded')):06d}-{export_id}"
        )
    folder.move(f"_drafts/{export_id}", "current")
    return f"{export_dir}/current"


def read_itineraries(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the most recently published itineraries from ``export_dir``."""
    if not Folder(spark, export_dir).names("current"):
        raise FileNotFoundError(f"no itineraries have been published in {export_dir}")
    # Spark reads "" as null by default. A sentinel nullValue that never occurs keeps the two distinct.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    schema = ", ".join(f"{name} string" for name in HEADER.values())
    return reader.schema(schema).csv(f"{export_dir}/current").toDF(*HEADER)


def write_report(report: DataFrame, path: str) -> None:
    """Write an ``itinerary_report`` as text to a new directory, keeping each group's lines together and in order."""
    sorted_report = report.repartition("group_id").sortWithinPartitions(
        "group_id", "pos"
    )
    sorted_report.select("report_line").write.text(path)
