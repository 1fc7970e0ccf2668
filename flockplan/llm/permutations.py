"""Executor-side routines for encoding vectors as pivot permutations and searching a single posting list."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flockplan.llm.ranking import Hits

_PAIRS_PER_BATCH = 1 << 18
_COMPONENTS_PER_BATCH = 1 << 15


class VectorBatch(NamedTuple):
    """A batch of vector ids, double-precision embeddings and ordered nearest pivots, with one row per vector."""

    ids: np.ndarray
    matrix: np.ndarray
    nearest: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table) -> VectorBatch:
        """Build a batch from one or more ``vec_id, embedding, nearest`` rows."""
        return cls(
            rows["vec_id"].to_numpy(),
            as_matrix(rows["embedding"]).astype(float),
            as_matrix(rows["nearest"]),
        )


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, avoiding overflow and underflow at extreme magnitudes."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def nearest_pivots(pivots: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each vector's ``count`` nearest pivots by cosine similarity, nearest first."""
    neg_similarities = -(l2_normalize(vectors) @ pivots.T)
    nearest = np.argpartition(neg_similarities, count - 1, axis=1)[:, :count]
    order = np.argsort(np.take_along_axis(neg_similarities, nearest, axis=1), axis=1)
    return np.take_along_axis(nearest, order, axis=1).astype(np.int16)


def footrule_distances(
    entry_prefixes: np.ndarray, query_prefixes: np.ndarray
) -> np.ndarray:
    """Compute Spearman's footrule distance between every entry and query pivot prefix, with one row per query.

    Sums the absolute rank differences over an entry's pivots. A pivot missing from the query prefix ranks just past its end.
    """
    unique_pivots, entry_slots = np.unique(entry_prefixes, return_inverse=True)
    slot_by_pivot = np.full(
        int(max(unique_pivots[-1], query_prefixes.max())) + 1, len(unique_pivots)
    )
    slot_by_pivot[unique_pivots] = np.arange(len(unique_pivots))
    query_count, query_length = query_prefixes.shape
    dtype = (
        np.int16
        if entry_prefixes.shape[1] * max(query_length, entry_prefixes.shape[1]) < 2**15
        else np.int32
    )
    query_ranks = np.full((len(unique_pivots) + 1, query_count), query_length, dtype)
    query_ranks[slot_by_pivot[query_prefixes], np.arange(query_count)[:, None]] = (
        np.arange(query_length)
    )

    distances = np.zeros((len(entry_prefixes), query_count), dtype)
    for rank, slots in enumerate(entry_slots.reshape(entry_prefixes.shape).T):
        rank_diffs = query_ranks.take(slots, axis=0)
        rank_diffs -= rank
        distances += np.abs(rank_diffs, out=rank_diffs)
    return np.ascontiguousarray(distances.T)


def search_top_k(
    entries: VectorBatch, queries: VectorBatch, k: int, radius: int | None
) -> Iterator[Hits]:
    """Yield each query's top ``k`` entries, including ties and excluding the query's own id.

    With a ``radius``, entries are prefiltered by footrule distance. Inner products are computed only for entries
    within the radius, or for the nearest ones if that leaves too few.
    """
    # Raise the limit because an id with several vectors can occupy several of the top positions.
    limit = k + len(entries.ids) - len(np.unique(entries.ids))
    batch_size = math.ceil(_PAIRS_PER_BATCH / len(entries.ids))
    for start in range(0, len(queries.ids), batch_size):
        query_ids, query_matrix, query_prefixes = (
            column[start : start + batch_size] for column in queries
        )
        is_candidate = query_ids[:, None] != entries.ids
        # Unlike matmul, einsum uses the same summation order for every pair, so identical vectors tie exactly.
        if radius is None:
            scores = np.where(
                is_candidate,
                np.einsum("qj,ej->qe", query_matrix, entries.matrix),
                -np.inf,
            )
        else:
            distances = footrule_distances(entries.nearest, query_prefixes)
            is_candidate &= distances <= np.maximum(
                _nth_smallest(distances, limit + 1), radius
            )
            scores = np.full(is_candidate.shape, -np.inf)
            scores[is_candidate] = _inner_products(
                query_matrix, entries.matrix, *np.nonzero(is_candidate)
            )
        query_indices, entry_indices = np.nonzero(
            is_candidate & (-scores <= _nth_smallest(-scores, limit))
        )
        yield Hits(
            query_ids[query_indices],
            entries.ids[entry_indices],
            scores[query_indices, entry_indices],
        )


def _nth_smallest(values: np.ndarray, nth: int) -> np.ndarray:
    """Return each row's ``nth`` smallest value, or its maximum if the row is shorter than that."""
    position = min(nth, values.shape[1]) - 1
    return np.partition(values, position, axis=1)[:, position, None]


def _inner_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_rows))
    batch_size = math.ceil(_COMPONENTS_PER_BATCH / left.shape[1])
    for start in range(0, len(products), batch_size):
        pair_slice = slice(start, start + batch_size)
        np.einsum(
            "pj,pj->p",
            left.take(left_rows[pair_slice], 0),
            right.take(right_rows[pair_slice], 0),
            out=products[pair_slice],
        )
    return products
