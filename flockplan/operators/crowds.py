"""Exact solver for groups that are too large for a single problem row or task.

Distributes the algorithm in :mod:`flockplan.kernels.exact`: each gene is a row, and Spark sums the cost
deltas per pair of time limits. Only these aggregates are processed in a single task, and their count is
bounded by the minutes in a day, regardless of group size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.kernels.exact import find_optimal_limits, compute_slot_deltas
from flockplan.operators.blockwise import Arrays, map_blocks
from flockplan.operators.problems import Menus, join_menus
from flockplan.operators.skew import lookup_join
from flockplan.session import materialize
from flockplan.settings import DEFAULT_RULES, MINUTES_PER_DAY, TripRules

LARGE_GROUP_THRESHOLD = 5_000
GENES_PER_PAGE = 5_000


def split_large_groups(
    roster: DataFrame, crowd_size: int = LARGE_GROUP_THRESHOLD
) -> tuple[DataFrame, DataFrame | None]:
    """Split the roster into regular groups and groups of at least ``crowd_size`` (``None`` if there are none)."""
    large_groups = (
        roster.groupBy("group_id")
        .agg(F.expr(f"count(*) >= {crowd_size:d} AS _crowd"))
        .filter("_crowd")
    )
    if large_groups.isEmpty():
        return roster, None
    flagged = materialize(
        lookup_join(roster, large_groups, ["group_id"], spread_by=["pos"], how="left")
    )
    return flagged.filter("_crowd IS NULL").drop("_crowd"), flagged.filter(
        "_crowd"
    ).drop("_crowd")


def solve_large_groups(
    roster: DataFrame, menus: Menus, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the ``exact_optimum`` result as one row per used gene: ``group_id, group_size, cost, slot, gene``.

    ``pos`` must be zero-based and contiguous. Unplannable groups are excluded.
    """
    slots = materialize(_slots(roster, menus, rules))
    group_sizes = slots.groupBy("group_id").agg(
        F.expr(f"(max(slot) - 1) div {rules.layout.stride} + 1 AS group_size"),
        F.expr("bool_and(size(value) > 0) AS plannable"),
    )
    limits = materialize(
        _find_best_time_limits(
            _aggregate_cost_deltas(slots), group_sizes.filter("plannable"), rules
        )
    )

    terms_sql = "transform(value, (term, i) -> IF(late[i] <= limits.late AND early[i] <= limits.early, term, NULL))"
    candidates = materialize(
        lookup_join(slots, limits, ["group_id"], spread_by=["slot"])
        .selectExpr(
            "group_id", "group_size", "cost", "limits", "slot", f"{terms_sql} AS terms"
        )
        .selectExpr(
            "* EXCEPT (terms)",
            "int(array_position(terms, array_min(terms))) - 1 AS gene",
        )
    )
    return lookup_join(
        candidates,
        _break_ties_by_genes(candidates),
        ["group_id", "limits"],
        spread_by=["slot"],
    ).drop("limits")


def large_group_choices(
    genes: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Convert :func:`solve_large_groups` output to ``group_id, pos, group_cost, out_option, return_option``."""
    stride = rules.layout.stride
    legs = genes.selectExpr(
        "*", "stack(2, slot, 'out', slot - 1, 'return') AS (first_slot, leg)"
    )
    valid_legs = legs.filter(
        f"first_slot % {stride} = 0 AND first_slot BETWEEN 0 AND {stride} * (group_size - 1)"
    )
    return valid_legs.groupBy(
        "group_id", F.expr(f"int(first_slot div {stride}) AS pos")
    ).agg(
        F.expr("first(cost) AS group_cost"),
        F.expr("max(IF(leg = 'out', gene, NULL)) AS out_option"),
        F.expr("max(IF(leg = 'return', gene, NULL)) AS return_option"),
    )


def large_group_schedules(genes: DataFrame) -> DataFrame:
    """Convert :func:`solve_large_groups` output to ``group_id, genes, cost``, using eight bytes per member."""
    pages = _collect_gene_pages(genes, ["group_id", "group_size", "cost"])
    schedules = pages.groupBy("group_id", "group_size", "cost").agg(
        F.expr("flatten(sort_array(collect_list(struct(page, genes))).genes) AS used")
    )
    padding_sql = "array_repeat(0, int(2 * group_size - size(used)))"
    return schedules.selectExpr(
        "group_id", f"concat(used, {padding_sql}) AS genes", "cost"
    )


def _slots(roster: DataFrame, menus: Menus, rules: TripRules) -> DataFrame:
    """Build one row per used gene, with the ``value``, ``late`` and ``early`` arrays of :class:`Slots`."""
    out_slot_sql = f"{rules.layout.stride}L * pos"
    legs = join_menus(roster, menus).selectExpr(
        "group_id",
        f"""stack(2, {out_slot_sql}, true, out_price, out_arrive_min,
                     {out_slot_sql} + 1, false, return_price, return_depart_min) AS (slot, outbound, price, minute)""",
    )
    legs_by_slot = legs.groupBy("group_id", "slot").agg(
        F.expr("min(coalesce(array_size(price), 0)) AS options"),
        F.expr("max(IF(outbound, struct(price, minute), NULL)) AS out"),
        F.expr("max(IF(outbound, NULL, struct(price, minute))) AS back"),
    )

    def per_option_sql(term_sql: str) -> str:
        return f"transform(array_repeat(0, options), (_, i) -> bigint({term_sql}))"

    value_sql = "coalesce(out.price[i] - out.minute[i], 0) + coalesce(back.price[i] + back.minute[i], 0)"
    return legs_by_slot.selectExpr(
        "group_id",
        "slot",
        f"{per_option_sql(value_sql)} AS value",
        f"{per_option_sql('coalesce(out.minute[i], 0)')} AS late",
        f"{per_option_sql(f'-coalesce(back.minute[i], {MINUTES_PER_DAY})')} AS early",
    )


def _aggregate_cost_deltas(slots: DataFrame) -> DataFrame:
    """Sum cost deltas per group and pair of time limits. Slots with identical options are computed once."""
    delta_columns = ("row", "column", "value_step", "served_step")

    def compute_deltas(block: Arrays) -> Arrays:
        deltas = compute_slot_deltas(
            block["value"][:, None], block["late"][:, None], block["early"][:, None]
        )
        return {
            name: array.reshape(len(array), -1)
            for name, array in zip(delta_columns, np.broadcast_arrays(*deltas))
        }

    distinct_slots = (
        slots.filter("size(value) > 0")
        .groupBy("group_id", "value", "late", "early")
        .count()
    )
    slot_deltas = map_blocks(
        distinct_slots,
        compute_deltas,
        reads=["value", "late", "early"],
        adds=", ".join(f"{name} array<bigint>" for name in delta_columns),
        keep=["group_id", "count"],
        alike=["size(value)"],
        cells_per_row="size(value) * size(value)",
    )
    exploded = slot_deltas.selectExpr(
        "group_id", "count", f"inline(arrays_zip({', '.join(delta_columns)}))"
    )
    return (
        exploded.filter("value_step != 0 OR served_step != 0")
        .groupBy("group_id", "row", "column")
        .agg(
            F.expr("sum(count * value_step) AS value_step"),
            F.expr("sum(count * served_step) AS served_step"),
        )
    )


def _find_best_time_limits(
    cost_deltas: DataFrame, group_sizes: DataFrame, rules: TripRules
) -> DataFrame:
    """Return every minimum-cost pair of time ``limits``, with its ``cost``, for the groups in ``group_sizes``."""

    def solve_group(deltas: pa.Table, size_table: pa.Table) -> pa.Table:
        if not len(size_table):
            return pa.table({})
        [group] = size_table.to_pylist()
        columns = (
            deltas[name].to_numpy()
            for name in ("row", "column", "value_step", "served_step")
        )
        late, early, cost = find_optimal_limits(*columns, group["group_size"], rules)
        group_columns = {
            name: [group[name]] * len(cost) for name in ("group_id", "group_size")
        }
        return pa.table({**group_columns, "cost": cost, "late": late, "early": early})

    schema = (
        "group_id string, group_size bigint, cost bigint, late bigint, early bigint"
    )
    limits = (
        cost_deltas.groupBy("group_id")
        .cogroup(group_sizes.groupBy("group_id"))
        .applyInArrow(solve_group, schema)
    )
    return limits.selectExpr("* EXCEPT (late, early)", "struct(late, early) AS limits")


def _break_ties_by_genes(candidates: DataFrame) -> DataFrame:
    """Among each group's equal-cost limits, select those with the lexicographically smallest genes, page by page."""
    pages = _collect_gene_pages(candidates, ["group_id", "limits"])
    ranked = pages.selectExpr(
        "*", "dense_rank() OVER (PARTITION BY group_id, page ORDER BY genes) AS place"
    )
    ranks = ranked.groupBy("group_id", "limits").agg(
        F.expr("sort_array(collect_list(struct(page, place))) AS places")
    )
    return ranks.groupBy("group_id").agg(
        F.expr("min(struct(places, limits)).limits AS limits")
    )


def _collect_gene_pages(genes: DataFrame, keys: list[str]) -> DataFrame:
    return genes.groupBy(*keys, F.expr(f"slot div {GENES_PER_PAGE} AS page")).agg(
        F.expr("sort_array(collect_list(struct(slot, gene))).gene AS genes")
    )
