"""Read and write timetable text files. Line order matters because it determines each flight's option number."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Row, SparkSession

from flockplan.operators.ordering import add_row_number_by_block
from flockplan.operators.timetable import (
    FLIGHT_FIELDS,
    ROUTE_KEYS,
    number_options,
    parse_flights,
    require_readable,
    timetable_rejects,
)
from flockplan.sources.tables import write_table

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines(spark: SparkSession, path: str, only: Column | None = None) -> DataFrame:
    """Read a text file, or a directory of files in name order, as ``line_no`` (1-based) and ``line_text``.

    Files and splits are read in parallel. LF is the only line separator. Numbering materializes the lines,
    so jobs that need a small subset should pass ``only``, a filter predicate on ``line_text``.
    """
    raw_lines = spark.read.schema("line_text string").text(path, lineSep="\n")
    with_metadata = raw_lines.selectExpr(
        "line_text",
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _offset",
    )
    numbered_lines = add_row_number_by_block(
        with_metadata,
        ["_file", "_offset"],
        "line_no",
        start=1,
        block_order=_split_sort_key,
        only=only,
    )
    return numbered_lines.select("line_no", "line_text")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write timetable lines as text to a new directory, preserving their order for :func:`read_lines`."""
    # Readers strip a byte order mark at the start of a file. Prepend a space, which parsing trims, to preserve it.
    line_expr = f"IF(startswith(line_text, '{_BYTE_ORDER_MARK}'), concat(' ', line_text), line_text)"
    lines.orderBy("line_no").selectExpr(line_expr).write.text(path, lineSep="\n")


def quarantine_invalid_lines(
    lines: DataFrame, path: str, strict: bool = False
) -> DataFrame:
    """Write invalid lines and their rejection reasons to ``path``. If ``strict``, raise on invalid lines instead."""
    if strict:
        require_readable(lines)
    return write_table(timetable_rejects(lines), path)


def read_timetable(
    spark: SparkSession, path: str, rejects_path: str | None = None
) -> DataFrame:
    """Read the timetable text at ``path`` and parse it with :func:`parse_and_validate_flights`."""
    return parse_and_validate_flights(read_lines(spark, path), rejects_path)


def parse_and_validate_flights(
    lines: DataFrame, rejects_path: str | None = None
) -> DataFrame:
    """Parse ``lines`` into flights and assign each an ``option_no``.

    Invalid lines are written to ``rejects_path``. If it is not set, they raise ``TimetableError``, so
    lines are never silently dropped.
    """
    if rejects_path is None:
        require_readable(lines)
    else:
        quarantine_invalid_lines(lines, rejects_path)
    return number_options(parse_flights(lines).select(*ROUTE_KEYS, *FLIGHT_FIELDS))


def _split_sort_key(split: Row) -> tuple:
    """Return a natural sort key for a file split, so ``part-100000`` sorts after ``part-99999``."""
    return (
        re.sub("[0-9]+", lambda match: match[0].zfill(20), split["_file"]),
        split["_file"],
        split["_offset"],
    )
