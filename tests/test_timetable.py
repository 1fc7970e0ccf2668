import gzip
import re

import pytest
from pyspark.sql import functions as F

from flockplan.functions import clock_minutes, price_value
from flockplan.operators import timetable
from flockplan.session import create_literal_df
from flockplan.settings import TripRules
from flockplan.sources.timetable_text import (
    quarantine_invalid_lines,
    read_lines,
    read_timetable,
    write_lines,
)
from tests.helpers import TINY_TIMETABLE, create_lines_df


def test_clock_minutes_parses_time_or_returns_null(spark):
    valid_cases = {"6:19": 379, "06:19": 379, "6:5": 365, "0:00": 0, "23:59": 1439}
    expected = valid_cases | dict.fromkeys(
        ["24:00", "7:60", "6:19:00", "", " 6:19", "6:19\n", "006:19", "٦:19", None]
    )
    input_df = create_literal_df(spark, [[text] for text in expected], "text string")
    assert dict(input_df.select("text", clock_minutes("text")).collect()) == expected


def test_price_value_parses_integer_or_returns_null(spark):
    valid_cases = {"80": 80, "  +0080": 80, "-1": -1, "999999999": 999_999_999}
    expected = valid_cases | dict.fromkeys(
        ["12.5", "", "80 ", "80\n", "+ 80", "1234567890", "1e3", None]
    )
    input_df = create_literal_df(spark, [[text] for text in expected], "text string")
    assert dict(input_df.select("text", price_value("text")).collect()) == expected


def test_reject_reason_is_first_failed_validation(spark):
    # Intentionally malformed input lines.
    expected = {
        " \t\r": "blank",
        "A,B,25:00,8:00": "field_count",
        "A,B,6:00,8:00,1,": "field_count",
        "A,B,25:00,8:00,x": "bad_time",
        "A,B,6:00,8:00,x": "bad_price",
    }
    lines_df = create_lines_df(spark, [*expected, "\t,b ,23:00,0:30, +07 \r"])
    assert (
        dict(
            timetable.timetable_rejects(lines_df)
            .select("line_text", "reason")
            .collect()
        )
        == expected
    )
    flights_df = timetable.parse_flights(lines_df).drop("line_no", "line_text")
    assert flights_df.collect() == [("", "b ", "23:00", "0:30", 1380, 30, 7)]


def test_read_lines_preserves_order_across_splits_files_and_compression(
    spark, tmp_path
):
    lines = [
        f"line {number}" + "\r" * (number % 7 == 0) + "x" * (number % 50)
        for number in range(3000)
    ]
    (tmp_path / "part-9.txt").write_text("\n".join(lines[:2000]) + "\n", newline="")
    (tmp_path / "part-10.txt.gz").write_bytes(
        gzip.compress("\n".join(lines[2000:2900]).encode())
    )
    (tmp_path / "part-11.txt").write_text("")
    (tmp_path / "part-100.txt").write_text("\n".join(lines[2900:]), newline="")
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    small_split_session.conf.set("spark.sql.files.openCostInBytes", "0")
    assert sorted(read_lines(small_split_session, str(tmp_path)).collect()) == list(
        enumerate(lines, start=1)
    )
    filtered_df = read_lines(
        small_split_session, str(tmp_path), only=F.expr("line_text LIKE 'line 2%7x%'")
    )
    assert sorted(filtered_df.collect()) == [
        line for line in enumerate(lines, start=1) if re.match("line 2.*7x", line[1])
    ]


def test_text_round_trip_preserves_flights(spark, tmp_path):
    lines = [
        "\N{BYTE ORDER MARK}A,B,6:00,7:00,1",
        "",
        "A\rA,B,6:00,7:00,2",
        "A,B,9:00,9:30,3",
        "A,B,6:00,7:00,4",
    ]
    write_lines(create_lines_df(spark, lines).repartition(3), f"{tmp_path}/text")
    flights_df = read_timetable(
        spark, f"{tmp_path}/text", rejects_path=f"{tmp_path}/rejects"
    )
    assert sorted(
        flights_df.select("price", "origin", "option_no", "line_no").collect()
    ) == [
        (1, "\N{BYTE ORDER MARK}A", 0, 1),
        (2, "A\rA", 0, 3),
        (3, "A", 0, 4),
        (4, "A", 1, 5),
    ]
    assert spark.read.parquet(f"{tmp_path}/rejects").collect() == [(2, "", "blank")]


def test_strict_mode_reports_first_invalid_line(spark, tmp_path):
    assert quarantine_invalid_lines(
        create_lines_df(spark, TINY_TIMETABLE), f"{tmp_path}/none", strict=True
    ).isEmpty()
    lines_df = create_lines_df(spark, [*TINY_TIMETABLE, "A,B,24:00,1:00,5", ""])
    with pytest.raises(
        timetable.TimetableError, match=r"2 timetable lines .* line 9 \(bad_time\)"
    ):
        quarantine_invalid_lines(lines_df, f"{tmp_path}/some", strict=True)


def test_route_options_paginates_flights(spark):
    flights_df = timetable.parse_flights(
        create_lines_df(spark, [f"A,B,6:00,7:00,{price}" for price in (5, 3, 9, 1, 7)])
    )
    pages_df = timetable.route_options(flights_df, page_size=2).select(
        "page_no", "flights.price"
    )
    assert sorted(pages_df.collect()) == [(0, [5, 3]), (1, [9, 1]), (2, [7])]


def test_airport_menus_respect_destination_and_max_options(spark):
    lines_df = create_lines_df(
        spark,
        [text.replace("HUB", "O'H") for text in TINY_TIMETABLE]
        + ["CCC,O'H,1:00,2:00,9"],
    )
    menus_df = timetable.build_airport_menus(
        lines_df, TripRules(destination="O'H", max_options=1)
    )
    assert sorted(
        menus_df.select("origin", "out_price", "return_depart").collect()
    ) == [
        ("AAA", [100], ["9:00"]),
        ("BBB", [200], ["8:30"]),
        ("CCC", [9], []),
    ]
