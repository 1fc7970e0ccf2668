"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flockplan.queries import (
    allocation,
    bookings,
    candidates,
    disruptions,
    groups,
    learning,
    optimum,
    planning,
    reports,
    search,
    streams,
    timetable,
)

_MODULES = (
    planning,
    timetable,
    groups,
    candidates,
    search,
    optimum,
    allocation,
    disruptions,
    reports,
    bookings,
    streams,
    learning,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
