"""Convert travel groups between nested member arrays and a flat *roster*.

A roster has one row per traveller: ``group_id, pos, traveller, origin``. Names are not keys, so identical
travellers are never deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.operators.ordering import ROW_NUMBER, with_running_totals

GROUP_SIZE_SQL = "coalesce(array_size(members), 0)"


def flatten_groups(groups: DataFrame) -> DataFrame:
    """Explode nested groups into a roster, where ``pos`` is the member's 0-based index within the group.

    The other columns of ``groups`` are repeated on every member's row.
    """
    # Explode only the origins so Spark can prune the traveller names when they are unused.
    exploded = groups.selectExpr("*", "posexplode(members.origin) AS (pos, origin)")
    return exploded.selectExpr(
        "* EXCEPT (members, origin)", "members[pos].traveller AS traveller", "origin"
    )


def current_roster(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each group and position, breaking ties by the highest ``entry_id``."""
    latest = entries.groupBy("group_id", "pos").agg(
        F.expr("max(struct(entered_at, entry_id, traveller, origin)) AS latest")
    )
    return latest.select("group_id", "pos", "latest.*")


def close_gaps(roster: DataFrame, sizes_from: DataFrame | None = None) -> DataFrame:
    """Renumber ``pos`` consecutively from 0, as planning requires, keeping the original as ``entered_pos``."""
    entries = roster.selectExpr("group_id", "pos AS entered_pos", "traveller", "origin")
    numbered = with_running_totals(
        entries,
        ["group_id"],
        ["entered_pos"],
        {"pos": ROW_NUMBER},
        sizes_from=sizes_from,
    )
    return numbered.withColumn("pos", F.expr("int(pos)"))


def collect_rosters(roster: DataFrame, page_size: int = 10_000) -> DataFrame:
    """Aggregate a roster into nested ``group_id, members`` rows, with members ordered by ``pos``.

    Each page of ``page_size`` positions is collected and sorted separately, so the final task for a large
    group only has to concatenate presorted pages.
    """
    pages = roster.groupBy("group_id", F.expr(f"pos div {page_size:d} AS page_no")).agg(
        F.expr(
            "sort_array(collect_list(struct(pos, struct(traveller, origin) AS member))).member AS members"
        )
    )
    return pages.groupBy("group_id").agg(
        F.expr(
            "flatten(sort_array(collect_list(struct(page_no, members))).members) AS members"
        )
    )
