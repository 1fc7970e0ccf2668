"""Parse planning requests (comma-separated lists of group ids) and match them to groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_requested_groups(requests: DataFrame) -> DataFrame:
    """Explode each request row into one row per distinct ``group_id`` in its ``group_ids``.

    Ids are not trimmed or normalised. Empty ids and null ``group_ids`` produce no rows.
    """
    return requests.selectExpr(
        "* EXCEPT (group_ids)",
        "explode(array_distinct(array_remove(split(group_ids, ','), ''))) AS group_id",
    )


def select_groups(groups: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each requested group once, with its ``request_count``."""
    counts = (
        explode_requested_groups(requests)
        .groupBy("group_id")
        .agg(F.expr("count(DISTINCT request_id) AS request_count"))
    )
    return groups.join(counts, "group_id")


def find_unknown_groups(groups: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct requested ``group_id`` values that are missing from ``groups``."""
    return (
        explode_requested_groups(requests)
        .select("group_id")
        .distinct()
        .join(groups, "group_id", "left_anti")
    )
