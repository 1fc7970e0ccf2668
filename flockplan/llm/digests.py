"""Streaming SHA-256 for texts that are split into ordered parts and may be too large for a single row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from flockplan.llm.batches import limit_arrow_batch_bytes

EMPTY_SHA256 = hashlib.sha256().hexdigest()

_DIGESTS_PER_BATCH = 10_000


def joined_sha256(
    parts: DataFrame, keys: Sequence[str], order_col: str, separator: str
) -> DataFrame:
    """Return the ``keys`` and the lowercase hex ``sha256`` of each key's ``part`` values, joined by ``separator``.

    SHA-256 must be computed sequentially, so each key's parts are sorted by ``order_col`` and streamed through
    the hash. A task holds only one batch in memory at a time. Parts must not be null.
    """
    schema = parts.selectExpr(*keys, "string(NULL) AS sha256").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    separator_bytes = separator.encode()

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for key, group in groupby(rows, itemgetter(slice(-1))):
            hasher = hashlib.sha256(next(group)[-1])
            for *_, part in group:
                hasher.update(separator_bytes + part)
            yield *key, hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_digests(batches)
        while chunk := list(islice(rows, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    limit_arrow_batch_bytes(parts.sparkSession)
    sorted_parts = parts.repartition(*keys).sortWithinPartitions(*keys, order_col)
    return sorted_parts.selectExpr(*keys, "CAST(part AS binary) AS part").mapInArrow(
        hash_partition, schema
    )
