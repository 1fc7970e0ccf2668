"""Top-k selection per query: first within each task to reduce shuffle volume, then globally."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_BUFFERED_HITS = 1 << 20


class Hits(NamedTuple):
    """Scored (query, vector) pairs, stored as one array per column."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    def at(self, rows: np.ndarray) -> Hits:
        return Hits(*(column[rows] for column in self))


def top_k_hits(hits: Hits, k: int) -> Hits:
    """Return the top ``k`` distinct ids per query, sorted by query and rank. Ties go to the smaller id."""
    # Use bitwise NOT to sort integers in descending order, since negating the minimum value overflows.
    descending_key = ~hits.score if hits.score.dtype.kind == "i" else -hits.score
    ranked = hits.at(np.lexsort((hits.vec_id, descending_key, hits.query_id)))
    pair_order = np.lexsort((ranked.vec_id, ranked.query_id))
    is_duplicate = (np.diff(ranked.query_id[pair_order]) == 0) & (
        np.diff(ranked.vec_id[pair_order]) == 0
    )
    ranked = ranked.at(
        np.delete(np.arange(len(pair_order)), pair_order[1:][is_duplicate])
    )
    return ranked.at(
        np.arange(len(ranked.score)) - np.searchsorted(ranked.query_id, ranked.query_id)
        < k
    )


def merge_top_k(hit_batches: Iterable[Hits], k: int) -> Iterator[pa.RecordBatch]:
    """Compute :func:`top_k_hits` across any number of batches, using a bounded buffer in addition to the result."""

    def merge_batches(batches: list[Hits]) -> Hits:
        return top_k_hits(Hits(*map(np.concatenate, zip(*batches))), k)

    buffer, n_buffered = [], 0
    for hits in hit_batches:
        buffer.append(hits)
        n_buffered += len(hits.score)
        if n_buffered > _MAX_BUFFERED_HITS:
            buffer, n_buffered = [merge_batches(buffer)], 0
    if buffer:
        yield pa.record_batch(list(merge_batches(buffer)), Hits._fields)


def partial_top_k(hit_batches: Iterable[Hits], k: int) -> Iterator[pa.RecordBatch]:
    """Apply :func:`merge_top_k` to bounded chunks independently, so memory doesn't grow with the query count."""
    buffer, n_buffered = [], 0
    for hits in hit_batches:
        if n_buffered + len(hits.score) > _MAX_BUFFERED_HITS // 2:
            yield from merge_top_k(buffer, k)
            buffer, n_buffered = [], 0
        buffer.append(hits)
        n_buffered += len(hits.score)
    yield from merge_top_k(buffer, k)


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``k`` ids per query, using each id's maximum score."""
    deduplicated = (
        hits.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return deduplicated.selectExpr("query_id", rank_sql, "vec_id", "score").filter(
        F.col("rank") <= k
    )
