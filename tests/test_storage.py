import csv
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flockplan import schemas
from flockplan.operators.itinerary import itinerary_report
from flockplan.session import create_literal_df
from flockplan.sources.itinerary_files import (
    HEADER,
    read_itineraries,
    write_itineraries,
    write_report,
)
from tests.helpers import to_multiset
from tests.sample_tables import NAMES

PAIRS_SCHEMA = "key string, value int"
# Synthetic strings that exercise CSV writer and reader edge cases.
EDGE_CASE_TEXTS = [
    *NAMES,
    "\r",
    "\n",
    '"',
    ",",
    " ",
    "\t",
    "\0",
    '\\"',
    "\N{BYTE ORDER MARK}x",
    "GroupID",
    "x" * 50_000,
]


def itineraries(spark, texts):
    flights = (1, 80, "6:5", "07:00", 2, -1, "9:00", "0:30")
    return create_literal_df(
        spark,
        [(text, 0, text, text, *flights) for text in texts],
        schemas.PLANNED_ITINERARY,
    )


def test_csv_round_trip_preserves_text(spark, tmp_path):
    output_dir = write_itineraries(itineraries(spark, EDGE_CASE_TEXTS), str(tmp_path))
    expected = [
        (text, text, text, "80", "6:5", "07:00", "-1", "9:00", "0:30")
        for text in EDGE_CASE_TEXTS
    ]
    assert to_multiset(read_itineraries(spark, str(tmp_path))) == to_multiset(expected)

    csv_reader_rows = []
    for path in Path(output_dir).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == list(HEADER.values())
        csv_reader_rows += rows
    assert to_multiset(csv_reader_rows) == to_multiset(
        [value or "" for value in row] for row in expected
    )


def test_only_successful_write_replaces_previous_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_itineraries(spark, str(tmp_path))
    path = write_itineraries(itineraries(spark, ["old", "older"]), str(tmp_path))
    assert write_itineraries(itineraries(spark, ["new"]), str(tmp_path)) == path
    failing_df = (
        itineraries(spark, ["lost"])
        .repartition(2)
        .withColumn("origin", F.expr("string(raise_error('stopped'))"))
    )
    with pytest.raises(PySparkException, match="stopped"):
        write_itineraries(failing_df, str(tmp_path))
    assert [
        row.group_id for row in read_itineraries(spark, str(tmp_path)).collect()
    ] == ["new"]
    all_files_df = spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True)
    for raw_df in (spark.read.csv(path, header=True), all_files_df):
        assert [row.GroupID for row in raw_df.collect()] == ["new"]


def test_report_rows_are_contiguous_and_ordered_per_group(spark, tmp_path):
    flights = (0, 80, "6:5", "7:00", 0, 90, "9:00", "9:30")
    rows = [
        (group, pos, f"{group}\n{pos}", "AAA", *flights)
        for pos in range(12)
        for group in "abcdefgh"
    ]
    write_report(
        itinerary_report(create_literal_df(spark, rows, schemas.PLANNED_ITINERARY)),
        f"{tmp_path}/report",
    )
    text = "".join(path.read_text() for path in tmp_path.glob("report/*.txt"))
    assert text.count("\n") == len(rows)
    for group in "abcdefgh":
        assert (
            "".join(
                f"{group} {pos} AAA 6:5 7:00 80 9:00 9:30 90\n" for pos in range(12)
            )
            in text
        )


def create_large_pairs_df(spark):
    return spark.range(100_000).selectExpr("string(id) AS key", "hash(id) AS value")
