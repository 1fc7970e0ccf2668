"""Apply a user-defined pandas or Arrow function to each group."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from typing import Any, Literal

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flockplan.session import task_count

DUPLICATE_FLAGS_SCHEMA = "group_id string, pos int, traveller string, origin string, member_no int, earlier_copies int, name_origins int"

# By default, pandas converts integer columns with nulls to floats, which loses precision for large IDs.
_NULLABLE_DTYPES = {
    pa.bool_(): pd.BooleanDtype(),
    pa.int8(): pd.Int8Dtype(),
    pa.int16(): pd.Int16Dtype(),
    pa.int32(): pd.Int32Dtype(),
    pa.int64(): pd.Int64Dtype(),
}
_LIST_TYPE_CHECKS = (pa.types.is_list, pa.types.is_large_list)
_TYPE_FAMILIES = (
    (pa.types.is_integer,),
    (pa.types.is_floating,),
    (pa.types.is_decimal,),
    (pa.types.is_string, pa.types.is_large_string),
    (pa.types.is_binary, pa.types.is_large_binary),
    (pa.types.is_date,),
    (pa.types.is_timestamp,),
    (pa.types.is_duration,),
    (pa.types.is_struct,),
    (pa.types.is_map,),
    _LIST_TYPE_CHECKS,
)


def apply_per_group(
    df: DataFrame,
    func: Callable[[Any], Any],
    keys: Sequence[str],
    order: Sequence[str],
    schema: str | StructType,
    table_type: Literal["pandas", "arrow"] = "pandas",
) -> DataFrame:
    """Call ``func`` once per group and union the results.

    The function receives the entire group, so each group must fit in a worker's memory. This is suitable
    for the members of a travel group, but not for its candidates.

    Args:
        df: The input; select only the columns that the function needs.
        func: Takes one group's rows and returns any number of rows.
        keys: The grouping columns.
        order: The columns to sort by within each group.
        schema: The function's output schema. A column may have another type in the same family,
            such as a wider integer, if the cast is lossless. Any other mismatch fails the job with an error
            that names the group and the column.
        table_type: Whether the function receives a ``pandas.DataFrame``, with nullable integers and booleans,
            or a ``pyarrow.Table``. Arrow has much lower per-group overhead. The function may return either.
    """
    if table_type not in ("pandas", "arrow"):
        raise ValueError(f"table_type must be 'pandas' or 'arrow', not {table_type!r}")
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    sort_keys = [(column, "ascending") for column in order]

    def process_group(group: pa.Table) -> pa.Table:
        sorted_group = group.sort_by(sort_keys) if sort_keys else group
        if table_type == "pandas":
            sorted_group = sorted_group.to_pandas(types_mapper=_to_pandas_dtype)
        result = func(sorted_group)
        try:
            return _conform_to_schema(result, arrow_schema)
        except (TypeError, ValueError, pa.ArrowException) as error:
            group_key = {key: group[key][0].as_py() for key in keys}
            raise ValueError(
                f"the output for group {group_key} does not fit the declared schema: {error}"
            ) from None

    # An explicit partition count prevents AQE from coalescing many small but slow groups into one task.
    return (
        df.repartition(task_count(df.sparkSession), *keys)
        .groupBy(*keys)
        .applyInArrow(process_group, spark_schema)
    )


def _to_pandas_dtype(kind: pa.DataType) -> Any:
    return (
        pd.ArrowDtype(kind) if pa.types.is_nested(kind) else _NULLABLE_DTYPES.get(kind)
    )


def _conform_to_schema(result: Any, schema: pa.Schema) -> pa.Table:
    if isinstance(result, pd.DataFrame):
        result = pa.Table.from_pandas(result, preserve_index=False)
    if not isinstance(result, pa.Table):
        raise TypeError(f"expected a table, got {type(result).__name__}")
    if not result.num_columns:
        return schema.empty_table()
    if sorted(result.column_names) != sorted(schema.names):
        raise ValueError(
            f"expected the columns {schema.names}, got {result.column_names}"
        )
    if not result.num_rows:
        return schema.empty_table()
    result = result.select(schema.names)
    if result.schema.equals(schema):
        return result
    return pa.table(
        [_cast_column(result[field.name].combine_chunks(), field) for field in schema],
        schema=schema,
    )


def _cast_column(values: pa.Array, field: pa.Field) -> pa.Array:
    if values.null_count == len(values):
        return pa.nulls(len(values), field.type)
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    try:
        _require_lossless(values, field.type)
        return values.cast(field.type)
    except (TypeError, ValueError, pa.ArrowException) as error:
        raise ValueError(f"column {field.name!r}: {error}") from None


def _require_lossless(values: pa.Array, target: pa.DataType) -> None:
    """Reject casts that would reinterpret or round values. Arrow already rejects overflows."""
    source = values.type
    if source == target or values.null_count == len(values):
        return
    same_family = any(
        all(any(check(dtype) for check in family) for dtype in (source, target))
        for family in _TYPE_FAMILIES
    )
    if not same_family or (
        pa.types.is_struct(source) and sorted(source.names) != sorted(target.names)
    ):
        raise TypeError(f"expected {target}, got {source}")
    if pa.types.is_struct(source):
        for name, field_values in zip(source.names, values.flatten()):
            _require_lossless(field_values, target.field(name).type)
    elif pa.types.is_map(source):
        _require_lossless(values.keys, target.key_type)
        _require_lossless(values.items, target.item_type)
    elif any(check(source) for check in _LIST_TYPE_CHECKS):
        _require_lossless(values.flatten(), target.value_type)
    elif pa.types.is_timestamp(source) and (source.tz is None) != (target.tz is None):
        raise TypeError(f"expected {target}, got {source}")
    elif pa.types.is_floating(source):
        unchanged = pc.or_(
            pc.equal(values.cast(target).cast(source), values), pc.is_nan(values)
        )
        if unchanged.false_count:
            raise ValueError(f"some values would be rounded as {target}")


def flag_repeats(members: pa.Table) -> pa.Table:
    """Flag a group's duplicate travellers and those with multiple origins; see ``DUPLICATE_FLAGS_SCHEMA``."""
    member_keys = list(
        zip(members["traveller"].to_pylist(), members["origin"].to_pylist())
    )
    seen_counts, earlier_copies = Counter(), []
    for key in member_keys:
        earlier_copies.append(seen_counts[key])
        seen_counts[key] += 1
    origin_counts = Counter(name for name, origin in seen_counts if origin is not None)
    return (
        members.append_column(
            "member_no", pa.array(range(len(member_keys)), pa.int32())
        )
        .append_column("earlier_copies", pa.array(earlier_copies, pa.int32()))
        .append_column(
            "name_origins",
            pa.array([origin_counts[name] for name, _ in member_keys], pa.int32()),
        )
    )
