"""Parsers for the time and price fields in timetables and itineraries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 24-hour time with one or two digits each for the hour and minute.
CLOCK_PATTERN = "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]"
# An integer price of up to nine digits, with optional leading spaces and sign.
PRICE_PATTERN = " *[+-]?[0-9]{1,9}"


def clock_to_minutes_sql(time_expr: str) -> str:
    """Return SQL that converts an already validated time string to minutes after midnight."""
    hour, minute = (
        f"try_cast(substring_index({time_expr}, ':', {index}) AS int)"
        for index in (1, -1)
    )
    return f"60 * {hour} + {minute}"


def clock_minutes(text: str) -> Column:
    """Parse a time such as ``6:19`` into minutes after midnight, or null if it is malformed."""
    return F.expr(
        rf"IF({text} RLIKE r'\A{CLOCK_PATTERN}\z', {clock_to_minutes_sql(text)}, NULL)"
    )


def price_value(text: str) -> Column:
    """Parse a price such as ``+0080`` into a bigint, or null if it is malformed."""
    return F.expr(
        rf"IF({text} RLIKE r'\A{PRICE_PATTERN}\z', try_cast({text} AS bigint), NULL)"
    )
