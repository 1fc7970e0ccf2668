"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockplan.functions.names import unused_column_name
from flockplan.session import new_work_dir
from flockplan.sources.tables import write_table

# IDs and digests are fixed-width, so the key count bounds the broadcast size.
BROADCAST_KEYS = 500_000


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def in_fold(key: Column | str, n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the key as a string, modulo ``n_folds``, is ``fold``. Null keys match no fold."""
    key = F.col(key) if isinstance(key, str) else key
    return (F.crc32(key.cast("string")) % n_folds).eqNullSafe(fold)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    temp_col = unused_column_name("_fields", rows)
    struct_df = rows.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def materialize_to_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared work directory, so the result survives executor loss.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size statistics.
    """
    return write_table(rows, new_work_dir(rows.sparkSession, purpose))


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str] | Column, keep: bool = True
) -> DataFrame:
    """Semi-join ``rows`` with the materialized ``keys``, or anti-join if ``keep=False``.

    The keys are counted first. Small key sets are broadcast to avoid shuffling ``rows``; large ones use a shuffle join.
    """
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return rows.join(
        keys,
        on if isinstance(on, Column) else list(on),
        "left_semi" if keep else "left_anti",
    )
