"""Skew-aware row numbers and running totals that avoid sending a hot key or a whole table to a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flockplan.functions.names import unused_column_name
from flockplan.operators.skew import SHARD, SHARDS_PER_TASK, find_hot_keys, is_balanced
from flockplan.session import materialize, create_literal_df, task_count

# Running total that produces contiguous, zero-based row numbers per key.
ROW_NUMBER = ("sum", "1L")

_EARLIER_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_COMBINE = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "bit_xor": "coalesce({}, 0) ^ coalesce({}, 0)",
    "min": "least({}, {})",
}


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, tuple[str, str]],
    count_as: str | None = None,
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over all preceding rows with the same key, excluding the current row.

    If every key fits in a task, this uses a plain window. Otherwise the rows are range-partitioned evenly,
    a window runs within each partition, and a hot key's aggregate from preceding partitions is
    applied as an offset.

    Args:
        rows: The input. It may be materialized, so select only the required columns.
        keys: Partition key columns, which must not be null.
        order: Columns that sort the rows of a key, ascending and without ties.
        totals: Maps each new column to its aggregate (``sum``, ``bit_xor`` or ``min``) and input SQL
            expression. On a key's first row, ``min`` is null and the others are 0.
        count_as: The name of an optional column holding the key's total row count.
        sizes_from: A cheaper table with the same skew, if ``rows`` is too expensive to compute twice.
    """
    if not is_balanced(rows if sizes_from is None else sizes_from, keys):
        return _in_ranges(rows, keys, order, totals, count_as)
    key_window = f"PARTITION BY {', '.join(keys)}"
    preceding_window = f"{key_window} ORDER BY {', '.join(order)} {_EARLIER_ROWS}"
    total_exprs = [
        f"{_COMBINE[aggregate].format('NULL', f'{aggregate}({value}) OVER ({preceding_window})')} AS {name}"
        for name, (aggregate, value) in totals.items()
    ]
    if count_as:
        total_exprs.append(f"count(*) OVER ({key_window}) AS {count_as}")
    return rows.selectExpr("*", *total_exprs)


def select_with_shard(rows: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, plus ``SHARD`` if present."""
    return (
        rows.select(*columns, SHARD) if SHARD in rows.columns else rows.select(*columns)
    )


def with_running_totals_skewed(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, tuple[str, str]],
    sizes_from: DataFrame | None = None,
    complete: bool = False,
) -> DataFrame:
    """Like :func:`with_running_totals`, for expensive ``rows`` with many small keys alongside any hot keys.

    Only hot keys are range-partitioned, which takes two shuffles. In that case the input is materialized
    first, since sampling the range boundaries would recompute it.

    All other rows take one shuffle, or none if they come from a ``lookup_join`` on the keys and retain its
    ``SHARD`` column, which is dropped: keys that the join didn't split are sorted within their partition.
    Split keys are detected from the materialized rows. Without those, detection requires ``sizes_from``
    to be the join's ``complete`` input.
    """
    size_source = rows if sizes_from is None else sizes_from
    is_sharded = SHARD in rows.columns

    def apply_window(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        # These keys are known to fit in a task, so skip recounting them.
        return with_running_totals(
            df, partition_keys, order, totals, sizes_from=df.limit(0)
        )

    if is_balanced(size_source, keys):
        is_unsplit = (
            is_sharded
            and complete
            and sizes_from is not None
            and find_hot_keys(sizes_from, keys).isEmpty()
        )
        return apply_window(rows, [*keys, SHARD] if is_unsplit else keys).drop(SHARD)
    if is_sharded:
        materialized = materialize(apply_window(rows, [*keys, SHARD]))
        # The join splits only its hot keys, so this list is small enough to broadcast.
        hot_keys = F.broadcast(
            materialize(materialized.filter(f"{SHARD} != 0").select(*keys).distinct())
        )
        regular_rows = materialized.join(hot_keys, list(keys), "left_anti")
    else:
        materialized = materialize(rows)
        hot_keys = F.broadcast(
            materialize(find_hot_keys(materialized, keys).select(*keys))
        )
        regular_rows = apply_window(
            materialized.join(hot_keys, list(keys), "left_anti"), keys
        )
    columns = rows.drop(SHARD).columns
    hot_rows = _in_ranges(
        materialized.join(hot_keys, list(keys), "left_semi").select(*columns),
        keys,
        order,
        totals,
        count_as=None,
    )
    return regular_rows.select(*columns, *totals).unionByName(hot_rows)


def _in_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, tuple[str, str]],
    count_as: str | None,
) -> DataFrame:
    range_col, count_col, other_count_col = (
        unused_column_name(stem, rows) for stem in ("_range", "_rows", "_elsewhere")
    )
    offset_cols = {name: unused_column_name(f"_before_{name}", rows) for name in totals}
    partitioned = rows.repartitionByRange(
        SHARDS_PER_TASK * task_count(rows.sparkSession), *keys, *order
    )
    materialized = materialize(
        partitioned.selectExpr("*", f"spark_partition_id() AS {range_col}")
    )
    key_window = f"PARTITION BY {', '.join(keys)}"
    offset_window = f"{key_window} ORDER BY {range_col} {_EARLIER_ROWS}"
    local_window = (
        f"{key_window}, {range_col} ORDER BY {', '.join(order)} {_EARLIER_ROWS}"
    )

    range_aggs = [f"count(*) AS {count_col}"]
    total_exprs = []
    offset_exprs = [
        f"sum({count_col}) OVER ({key_window}) - {count_col} AS {other_count_col}"
    ]
    for name, (aggregate, value) in totals.items():
        range_aggs.append(f"{aggregate}({value}) AS {name}")
        offset_exprs.append(
            f"{aggregate}({name}) OVER ({offset_window}) AS {offset_cols[name]}"
        )
        local_total_sql = f"{aggregate}({value}) OVER ({local_window})"
        total_exprs.append(
            f"{_COMBINE[aggregate].format(offset_cols[name], local_total_sql)} AS {name}"
        )
    if count_as:
        total_exprs.append(
            f"coalesce({other_count_col}, 0) + count(*) OVER ({key_window}, {range_col}) AS {count_as}"
        )

    # Only a partition's first and last keys can span partitions, so at most two rows per partition are broadcast.
    summaries = materialized.groupBy(*keys, range_col).agg(*map(F.expr, range_aggs))
    offsets = summaries.selectExpr(*keys, range_col, *offset_exprs).filter(
        f"{other_count_col} > 0"
    )
    input_columns = [f"`{name.replace('`', '``')}`" for name in rows.columns]
    return materialized.join(
        F.broadcast(offsets), [*keys, range_col], "left"
    ).selectExpr(*input_columns, *total_exprs)


def add_global_row_number(
    rows: DataFrame, order: Sequence[str], name: str
) -> DataFrame:
    """Add a contiguous, zero-based row number across all rows as the bigint column ``name``."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return add_row_number_by_block(
        sorted_rows.selectExpr("*", "spark_partition_id() AS _range"), ["_range"], name
    )


def add_row_number_by_block(
    rows: DataFrame,
    block_keys: Sequence[str],
    name: str,
    start: int = 0,
    block_order: Callable[[Row], Any] = tuple,
    only: Column | None = None,
) -> DataFrame:
    """Number rows that are already sorted within blocks, without shuffling them.

    Args:
        rows: The input. Each block is a contiguous run of rows within one partition, such as a file split.
        block_keys: The columns that identify a block. They are dropped from the result.
        name: The name of the new bigint column.
        start: The first row number.
        block_order: Returns the sort key of a block, given its ``block_keys`` columns.
        only: A filter on the output. Excluded rows still consume row numbers, but are never materialized.
    """
    runs = rows.selectExpr(
        "*", f"monotonically_increasing_id() AS {name}", "1L AS _run", "true AS _wanted"
    )
    if only is not None:
        # Each matching row is its own group. A block's other rows collapse into one through map-side aggregation.
        masked_columns = [
            F.when(F.expr("_wanted"), F.col(column)).alias(column)
            for column in rows.drop(*block_keys).columns
        ]
        runs = (
            runs.withColumn("_wanted", only)
            .groupBy(
                *block_keys,
                *masked_columns,
                "_wanted",
                F.expr(f"IF(_wanted, {name}, NULL) AS _row"),
            )
            .agg(F.expr(f"min({name}) AS {name}"), F.expr("count(*) AS _run"))
            .drop("_row")
        )
    materialized = materialize(runs)
    blocks = materialized.groupBy(*block_keys).agg(
        F.expr(f"min({name}) AS _shift"), F.expr("sum(_run) AS _rows")
    )
    offsets = []
    # Safe to collect: one row per partition or file split is no larger than the driver's own task list.
    for *key_values, first_id, row_count in sorted(blocks.collect(), key=block_order):
        offsets.append((*key_values, start - first_id, row_count))
        start += row_count
    joined = materialized.filter("_wanted").join(
        create_literal_df(rows.sparkSession, offsets, blocks.schema), list(block_keys)
    )
    return joined.withColumn(name, F.expr(f"{name} + _shift")).drop(
        *blocks.columns, "_run", "_wanted"
    )
