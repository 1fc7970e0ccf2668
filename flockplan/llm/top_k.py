"""Exact top-k search by integer inner product, using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

The dimensions are split into ``m`` slices. For a query, each slice produces a list of partial scores, and a vector's
score is the sum of its entries in these lists.

1. Collect the top entries of each list from every shard. The k-th best of their scores is a safe cutoff.
2. Broadcast the cutoffs. A vector that meets a cutoff scores at least ``cutoff / m`` in some list, so only entries
   meeting that uniform threshold are needed. It also bounds a vector's other entries, which prunes most candidates.
3. Look up the missing entries of the remaining candidates and rank them by exact score.

All lists of a shard are in one task, so the last two phases share a scan. Vectors are never shuffled or replicated:
queries are broadcast to them in blocks of bounded size, and after the cutoff only about ``k`` rows per query are
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockplan.llm.batches import limit_arrow_batch_bytes
from flockplan.llm.frames import materialize_to_parquet
from flockplan.llm.ranking import Hits, top_k_hits, merge_top_k, rank_hits
from flockplan.operators.ordering import add_global_row_number
from flockplan.operators.skew import BROADCAST_BYTES
from flockplan.session import new_work_dir

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_RANKED_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
_BIGINT = np.iinfo(np.int64)
_ENTRIES_PER_TILE = 1 << 19


class _VectorBatch(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)`` in double precision, or null if that doesn't fit in a bigint."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < float(_BIGINT.max), F.floor(scaled))

    return F.transform(vector, quantize_component)


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    lists: int = 2,
    block_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the ``k`` vectors with the largest inner product for each query, excluding the query's own id.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are zero-padded.
    Pairs whose score overflows 64 bits are excluded. Duplicate rows count once. A query id with multiple vectors
    uses the smallest, and a candidate id with multiple vectors is ranked by its best score. Other columns are
    ignored, and an empty input returns no rows.

    Args:
        vectors: Rows with ``vec_id`` and an integer ``embedding``; see :func:`quantize`.
        queries: Rows with the same schema as ``vectors``.
        k: The number of results per query. A query gets fewer only if fewer other vectors exist.
        lists: The number of slices. More slices lower the threshold, so fewer entries are pruned.
        block_bytes: The size of each broadcast block of queries. Each block scans the vectors twice.

    Returns:
        ``query_id, rank, vec_id, score``, with 1-based ranks and ties broken by the smaller ``vec_id``.
    """
    if k < 1 or lists < 1:
        raise ValueError("k and lists must be positive")
    spark = vectors.sparkSession
    limit_arrow_batch_bytes(spark)
    vectors = materialize_to_parquet(_filter_valid_vectors(vectors), "integer-vectors")
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    queries = add_global_row_number(queries, ["vec_id"], "number")
    query_count, dim = queries.selectExpr(
        "count(*)", "greatest(max(size(embedding)), 1)"
    ).first()
    # Each query needs space for an id and a cutoff in addition to its components.
    block_rows = max(block_bytes // (8 * (dim + 2)), 1)
    output_dir = new_work_dir(spark, "top-k")

    for start in range(0, max(query_count, 1), block_rows):
        table = (
            queries.filter(F.col("number").between(start, start + block_rows - 1))
            .toArrow()
            .sort_by("vec_id")
        )
        batch = _VectorBatch(
            table["vec_id"].to_numpy(),
            _pad_or_truncate(table["embedding"].combine_chunks(), dim),
        )
        block = spark.sparkContext.broadcast(batch)

        initial_hits = vectors.mapInArrow(
            partial(_scan_partition, block, None, k, lists), _HITS_SCHEMA
        )
        kth_hits = rank_hits(initial_hits, k).filter(F.col("rank") == k).toArrow()
        cutoff_scores = np.full(len(table), _BIGINT.min)
        cutoff_scores[np.searchsorted(batch.ids, kth_hits["query_id"].to_numpy())] = (
            kth_hits["score"].to_numpy()
        )
        cutoffs = spark.sparkContext.broadcast(cutoff_scores)

        final_hits = vectors.mapInArrow(
            partial(_scan_partition, block, cutoffs, k, lists), _HITS_SCHEMA
        )
        rank_hits(final_hits, k).write.mode("append").parquet(output_dir)
        block.destroy()
        cutoffs.destroy()
    return spark.read.schema(_RANKED_SCHEMA).parquet(output_dir)


def list_head_thresholds(partial_scores: np.ndarray, count: int) -> np.ndarray:
    """Return a threshold per list and query that at least ``count`` entries meet, or all if there are fewer.

    The threshold is the smallest of the maxima of ``count`` chunks, which takes a single pass and avoids a sort.
    """
    chunks = np.array_split(partial_scores, min(count, partial_scores.shape[2]), axis=2)
    return np.min([chunk.max(axis=2) for chunk in chunks], axis=0)


def find_threshold_candidates(
    partial_scores: np.ndarray, cutoffs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and vector indices that may reach the cutoff, using only entries that meet the threshold."""
    threshold = (-(-cutoffs.astype(object) // len(partial_scores))).astype(
        partial_scores.dtype
    )
    query_idx, vec_idx = _indices_meeting_threshold(partial_scores, threshold[None])
    upper_bound = np.maximum(
        partial_scores[:, query_idx, vec_idx], threshold[query_idx] - 1
    ).sum(axis=0)
    is_candidate = upper_bound >= cutoffs.astype(partial_scores.dtype)[query_idx]
    return query_idx[is_candidate], vec_idx[is_candidate]


def _indices_meeting_threshold(
    partial_scores: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    meets_threshold = (partial_scores >= thresholds[:, :, None]).any(axis=0)
    return np.divmod(np.flatnonzero(meets_threshold), meets_threshold.shape[1])


def _scan_partition(
    block: Broadcast,
    cutoffs: Broadcast | None,
    k: int,
    lists: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top-k hits per query, from the list heads or, given cutoffs, all vectors that meet them."""
    queries = block.value
    cutoff_scores = None if cutoffs is None else cutoffs.value
    shards = (
        _shard(batch, queries.matrix.shape[1], k) for batch in batches if len(batch)
    )
    yield from merge_top_k(
        (
            hits
            for shard in shards
            for hits in _search(queries, cutoff_scores, shard, k, lists)
        ),
        k,
    )


def _search(
    queries: _VectorBatch,
    cutoffs: np.ndarray | None,
    shard: _VectorBatch,
    k: int,
    lists: int,
) -> Iterator[Hits]:
    dtype = _select_exact_dtype(queries.matrix, shard.matrix, lists)
    vec_slices = [
        np.ascontiguousarray(part.T)
        for part in np.array_split(shard.matrix.astype(dtype), lists, axis=1)
    ]
    tile_rows = math.ceil(_ENTRIES_PER_TILE / (lists * len(shard.ids)))
    for start in range(0, len(queries.ids), tile_rows):
        tile = slice(start, start + tile_rows)
        query_slices = np.array_split(queries.matrix[tile].astype(dtype), lists, axis=1)
        partial_scores = np.empty((lists, len(query_slices[0]), len(shard.ids)), dtype)
        for part, vec_slice, scores in zip(query_slices, vec_slices, partial_scores):
            np.matmul(part, vec_slice, out=scores)
        if cutoffs is None:
            # Take k + 1 because the query may match itself.
            query_idx, vec_idx = _indices_meeting_threshold(
                partial_scores, list_head_thresholds(partial_scores, k + 1)
            )
        else:
            query_idx, vec_idx = find_threshold_candidates(
                partial_scores, cutoffs[tile]
            )
        query_ids = queries.ids[tile][query_idx]
        scores = partial_scores[:, query_idx, vec_idx].sum(axis=0)
        min_score = _BIGINT.min if cutoffs is None else cutoffs[tile][query_idx]
        valid = (
            (query_ids != shard.ids[vec_idx])
            & (scores >= min_score)
            & (scores <= _BIGINT.max)
        )
        yield top_k_hits(
            Hits(
                query_ids[valid],
                shard.ids[vec_idx[valid]],
                scores[valid].astype(np.int64),
            ),
            k,
        )


def _shard(batch: pa.RecordBatch, dim: int, k: int) -> _VectorBatch:
    """Convert a batch to a shard, keeping the ``k + 1`` smallest ids per distinct vector, as no others can rank."""
    ids = batch["vec_id"].to_numpy()
    matrix = _pad_or_truncate(batch["embedding"], dim)
    vector_codes = (
        pa.array([vector.tobytes() for vector in matrix])
        .dictionary_encode()
        .indices.to_numpy()
    )
    retained = top_k_hits(Hits(vector_codes, ids, np.zeros(len(ids))), k + 1)
    return _VectorBatch(
        retained.vec_id,
        matrix[np.unique(vector_codes, return_index=True)[1][retained.query_id]],
    )


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray, lists: int) -> type:
    """Return the fastest dtype that represents every integer sum in the search exactly."""
    upper_bound = lists * math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=1) for matrix in (queries, vectors)
    )
    return (
        np.float32
        if upper_bound < 2**23
        else np.float64 if upper_bound < 2**52 else object
    )


def _pad_or_truncate(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``dim`` components. No query is longer, so truncation doesn't affect scores."""
    lengths = vectors.value_lengths().to_numpy()
    if (lengths > dim).any():
        vectors = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<bigint>) AS embedding"
    )
    return typed.filter("vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL)")
