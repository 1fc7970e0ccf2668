"""Apply a vectorised NumPy function to a DataFrame in blocks of similarly shaped rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Arrays = Mapping[str, np.ndarray]
SOURCE_ROW = "_source_row"

# A block should fit in the CPU cache, and its padding should cost less than the overhead of an extra block.
CELLS_PER_BLOCK = 250_000
MAX_PADDING_PER_BLOCK = 25_000


def map_blocks(
    df: DataFrame,
    func: Callable[[Arrays], Arrays],
    reads: Sequence[str],
    adds: str,
    keep: Sequence[str],
    alike: Sequence[str],
    cells_per_row: str,
) -> DataFrame:
    """Compute new columns for every row with vectorised NumPy code.

    Args:
        df: The input DataFrame. Its partitioning is preserved.
        func: Takes a block's ``reads`` columns as arrays and returns the ``adds`` columns. Nested
            lists become extra axes, zero-padded where their lengths differ. To change the number of
            rows, also return each output row's source index within the block under ``SOURCE_ROW``.
        reads: The input columns of ``func``. They must not contain nulls.
        adds: The DDL schema of the new columns.
        keep: The pass-through columns.
        alike: SQL expressions that must be equal for all rows of a block, such as a list's length. Rows
            of different sizes share a block only if the padding overhead is small.
        cells_per_row: SQL expression for a row's working memory, in array elements. Determines the block size.
    """
    added_schema = StructType.fromDDL(adds)
    output_schema = StructType(
        [*(df.schema[name] for name in keep), *added_schema]
    ).toNullable()
    added_fields = list(to_arrow_schema(added_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _split_into_blocks(batch):
                result = func({name: _to_numpy(block[name]) for name in reads})
                new_columns = [
                    _to_arrow(result[field.name], field.type) for field in added_fields
                ]
                passthrough_columns = [
                    (
                        block[name].take(result[SOURCE_ROW])
                        if SOURCE_ROW in result
                        else block[name]
                    )
                    for name in keep
                ]
                yield pa.record_batch(
                    [*passthrough_columns, *new_columns], names=output_schema.names
                )

    with_block_keys = df.selectExpr(
        *dict.fromkeys([*keep, *reads]),
        f"to_json(struct({', '.join(alike)})) AS _shape",
        f"bigint({cells_per_row}) AS _cells",
    )
    return with_block_keys.sortWithinPartitions("_shape", "_cells").mapInArrow(
        process_batches, output_schema
    )


def _split_into_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch sorted by shape and size into blocks, subject to the size and padding limits."""
    shapes = batch["_shape"].to_numpy(zero_copy_only=False)
    cells = batch["_cells"].to_numpy()
    boundaries = [0, *(np.flatnonzero(shapes[1:] != shapes[:-1]) + 1), len(shapes)]
    for start, end in pairwise(boundaries):
        while start < end:
            padded_cells = np.arange(1, end - start + 1) * cells[start:end]
            within_limits = (padded_cells <= CELLS_PER_BLOCK) & (
                padded_cells - cells[start:end].cumsum() <= MAX_PADDING_PER_BLOCK
            )
            num_rows = max(1, int(within_limits.sum()))
            yield batch.slice(start, num_rows)
            start += num_rows


def _to_numpy(column: pa.Array) -> np.ndarray:
    if column.null_count:
        raise ValueError("a column that is read as an array holds nulls")
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    lengths = column.value_lengths().to_numpy()
    values = _to_numpy(column.flatten())
    padded = np.zeros(
        (len(column), lengths.max(initial=0), *values.shape[1:]), values.dtype
    )
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = values
    return padded


def _to_arrow(values: np.ndarray, arrow_type: pa.DataType) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values, arrow_type)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(
        offsets, _to_arrow(values.reshape(-1, *values.shape[2:]), arrow_type.value_type)
    )
