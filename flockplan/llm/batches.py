"""Helpers for running NumPy and Arrow code over a column in size-limited batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 2 << 20

_ROW_OVERHEAD = 8
_ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Each task holds several copies of a batch, all off-heap, which makes Spark's 64 MB default expensive.
    """
    if spark.conf.get(_ARROW_MAX_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_KEY, str(2 * BATCH_BYTES))


def batch_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most ``limit``. An oversized row gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_size(
    batches: Iterable[pa.Array], limit: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Regroup values into batches of at most ``limit`` text bytes or list elements. Values are never split."""
    remainder = None
    for values in filter(len, batches):
        values = values if remainder is None else pa.concat_arrays([remainder, values])
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        *full_ranges, last_range = batch_ranges(
            length_fn(values).fill_null(0).to_numpy() + _ROW_OVERHEAD, limit
        )
        remainder = values[last_range]
        for row_range in full_ranges:
            yield values[row_range]
            pa.default_memory_pool().release_unused()
    if remainder is not None:
        yield remainder
    # Python workers are reused across tasks, and both allocators would otherwise retain the freed memory.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def batched_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str, limit: int = BATCH_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to batches from :func:`rebatch_by_size`.

    Only the input column is sent to Python. The UDF is marked nondeterministic solely so that
    the optimiser doesn't inline it into a downstream filter and evaluate it twice.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(batch_fn, rebatch_by_size(batches, limit))

    limit_arrow_batch_bytes(SparkSession.active())
    return F.arrow_udf(apply, return_type).asNondeterministic()


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
