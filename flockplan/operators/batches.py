"""Assign groups to batches that can be planned, published and rerun independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.operators.ordering import add_global_row_number
from flockplan.operators.roster import GROUP_SIZE_SQL

DEFAULT_BATCHES = 4


def assign_batches(groups: DataFrame, num_batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Assign groups to batches round-robin, ordered by ``group_seq`` and then ``group_id``.

    Returns ``group_id, group_size, group_no, batch_id``. A batch is only a logical label: its groups are still
    distributed across the whole cluster.
    """
    if num_batches < 1:
        raise ValueError("num_batches must be at least 1")
    group_sizes = groups.selectExpr(
        "group_id", "group_seq", f"{GROUP_SIZE_SQL} AS group_size"
    )
    return add_global_row_number(
        group_sizes, ["group_seq", "group_id"], "group_no"
    ).selectExpr(
        "group_id",
        "group_size",
        "group_no",
        f"int(group_no % {num_batches:d}) AS batch_id",
    )


def batch_manifest(assignments: DataFrame, page_size: int = 200_000) -> DataFrame:
    """Return each batch's comma-separated group IDs, in input order, with its group and traveller counts.

    A new ``page_no`` starts every ``page_size`` input groups, so that no row is too large for a task.
    """
    return assignments.groupBy(
        "batch_id", F.expr(f"int(group_no div {page_size:d}) AS page_no")
    ).agg(
        F.expr("count(*) AS group_count"),
        F.expr("sum(group_size) AS traveller_count"),
        F.expr(
            "array_join(sort_array(collect_list(struct(group_no, group_id))).group_id, ',') AS group_ids"
        ),
    )
