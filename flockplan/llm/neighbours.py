"""Approximate nearest neighbour search by inner product, using a permutation index (Amato and Savino, 2008).

Each vector is represented by an ordered list of its nearest pivots and added to the posting lists (inverted files) of
the first few. Spark partitions by posting list, and a query is routed only to the lists of its nearest pivots. Vectors
with similar directions rank the pivots similarly, so within a posting list candidates are selected by Spearman's
footrule distance between pivot rankings, then reranked by exact inner product.

The number of pivots grows with the square root of the table size, so queries scan a smaller fraction of larger tables.
Long posting lists are sharded, and identical vectors are capped at the number that can appear in a result.

A query probes its few nearest posting lists first. The k-th neighbour found there sets a cutoff that filters hits from
the remaining lists, so the number of shuffled hits doesn't multiply with the number of lists or tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.llm.batches import batched_udf, make_struct_array
from flockplan.llm.frames import filter_by_keys, materialize_to_parquet
from flockplan.llm.permutations import (
    VectorBatch,
    as_matrix,
    search_top_k,
    l2_normalize,
    footrule_distances,
    nearest_pivots,
)
from flockplan.llm.ranking import Hits, rank_hits, partial_top_k
from flockplan.llm.words import counts_to_offsets
from flockplan.operators.skew import BROADCAST_BYTES
from flockplan.session import materialize, create_literal_df, task_count

_HITS = "query_id bigint, vec_id bigint, score double"
_PIVOTS_PER_ROOT = 4
_SIMILARITIES_PER_BATCH = 1 << 20
_FIRST_FILES = 8
_NO_BAR = {"bar_score": -math.inf, "bar_id": 2**63 - 1}


@dataclass(frozen=True)
class PermutationIndex:
    """A vector index created by :func:`build_index`.

    Attributes:
        pivots: Unit vectors, one per row.
        prefix: The number of nearest pivots that represent a vector.
        postings: The number of posting lists each vector is added to.
        entries: The materialized ``vec_id, embedding, nearest`` of every valid vector, and a ``digest`` of the embedding.
        size: The number of entries.
    """

    pivots: np.ndarray
    prefix: int
    postings: int
    entries: DataFrame
    size: int

    @property
    def query_prefix(self) -> int:
        """The number of nearest pivots that represent a query."""
        return min(2 * self.prefix, len(self.pivots))


@dataclass(frozen=True)
class SearchParams:
    """Parameters that trade search cost against recall; see :func:`calibrate`.

    Attributes:
        files: The number of posting lists a query probes, nearest pivot first.
        radius: The maximum footrule distance at which candidates are scored by inner product.
    """

    files: int
    radius: int


def build_index(
    vectors: DataFrame,
    max_pivots: int = 32767,
    prefix: int = 64,
    postings: int = 4,
    seed: int = 0,
) -> PermutationIndex:
    """Index every usable row of ``vec_id, embedding``; other columns are ignored.

    A row takes no part if its id or its vector is null, or if the vector is zero, holds a null or
    non-finite component, or has another length than the most common one. Repeated rows count once.

    Args:
        vectors: The rows to index; there may be none.
        max_pivots: Bounds the random sample of distinct vectors that serve as pivots, and so does the size of a
            broadcast. Otherwise there are four times the root of the number of vectors.
        prefix: How many of its nearest pivots represent a vector.
        postings: In how many files it is posted. With more, the index is larger and queries visit fewer files.
        seed: Selects the pivots.
    """
    if not 1 <= max_pivots < 2**15 or not 1 <= postings <= prefix:
        raise ValueError(
            "max_pivots must be from 1 to 32767, and postings from 1 to prefix"
        )
    length_stats = _filter_valid_vectors(vectors).groupBy(
        F.size("embedding").alias("length")
    )
    length_stats = length_stats.agg(
        F.expr("count(*) AS count"),
        F.expr("approx_count_distinct(xxhash64(embedding))"),
    )
    dimensions, _, distinct_count = length_stats.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0, 1)
    valid_vectors = _filter_valid_vectors(vectors, dimensions)

    pivot_count = math.ceil(
        min(
            _PIVOTS_PER_ROOT * math.sqrt(distinct_count),
            max_pivots,
            BROADCAST_BYTES / (4 * dimensions),
        )
    )
    sample = _sample_by_hash(
        valid_vectors.select("embedding").distinct(), pivot_count, distinct_count, seed
    )
    pivots = l2_normalize(
        as_matrix(sample["embedding"]) if len(sample) else np.ones((1, dimensions))
    )
    prefix = min(prefix, len(pivots))
    prefix_udf = batched_udf(
        partial(_encode_pivot_prefixes, pivots, prefix),
        "array<smallint>",
        _components_per_batch(pivots),
    )
    index_columns = {
        "nearest": prefix_udf("embedding"),
        "digest": F.xxhash64("embedding"),
    }
    entries = materialize_to_parquet(
        valid_vectors.distinct().withColumns(index_columns), "vector-index"
    )
    return PermutationIndex(
        pivots, prefix, min(postings, prefix), entries, entries.count()
    )


def calibrate(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 256,
) -> SearchParams:
    """Estimate the search parameters needed to reach the target ``recall`` at ``k`` for similar queries.

    Ground truth for up to ``sample_size`` queries is computed by brute force, in one scan of the index. Two thirds of
    the allowed recall loss is allocated to unprobed posting lists, and one third to the radius filter.
    """
    queries = _deduplicate_queries(index, queries)
    sample = _sample_by_hash(queries, sample_size, queries.count(), seed=0).sort_by(
        "vec_id"
    )
    if not len(sample):
        return SearchParams(1, 0)
    matrix = as_matrix(sample["embedding"]).astype(float)
    query_batch = VectorBatch(
        sample["vec_id"].to_numpy(),
        matrix,
        nearest_pivots(index.pivots, matrix, len(index.pivots)),
    )
    exact_search = partial(
        _brute_force_search, query_batch._replace(nearest=query_batch.nearest[:, :0]), k
    )
    ground_truth = F.broadcast(
        rank_hits(index.entries.mapInArrow(exact_search, _HITS), k)
    )
    ground_truth = (
        index.entries.join(ground_truth, "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("nearest").alias("nearest"))
    )
    ground_truth = ground_truth.toArrow()
    if not len(ground_truth):
        return SearchParams(1, 0)

    query_indices = np.searchsorted(
        query_batch.ids, ground_truth["query_id"].to_numpy()
    )
    entry_prefixes = as_matrix(ground_truth["nearest"])
    required_probes = 1 + query_batch.nearest.argsort(axis=1)[
        query_indices[:, None], entry_prefixes[:, : index.postings]
    ].min(axis=1)
    query_prefixes = query_batch.nearest[:, None, : index.query_prefix]
    distances = np.hstack(
        [
            footrule_distances(entry_prefixes[query_indices == i], query_prefixes[i])
            for i in np.unique(query_indices)
        ]
    )
    return SearchParams(
        files=int(
            np.quantile(required_probes, 1 - (1 - recall) * 2 / 3, method="higher")
        ),
        radius=int(np.quantile(distances, 1 - (1 - recall) / 3, method="higher")),
    )


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    recall: float | SearchParams = 0.96,
    shard_rows: int = 8192,
    block_rows: int = 65536,
) -> DataFrame:
    """Find the top ``k`` indexed vectors by inner product for each query, excluding the query's own id.

    Invalid queries (see :func:`build_index`) return no rows. A query id with several vectors uses the
    smallest, and an indexed id with several vectors is returned once, with its best score.

    Args:
        index: The index to search.
        queries: Rows of ``vec_id, embedding``.
        k: The number of neighbours. A query gets fewer only if fewer other vectors exist.
        recall: The target recall, or parameters returned by :func:`calibrate`. A value of 1 runs an
            exact brute-force search.
        shard_rows: The approximate number of vectors per posting list shard, held in memory while queries are streamed.
        block_rows: A posting list probed by more than this many queries is searched by several tasks.

    Returns:
        ``query_id, rank, vec_id, score``, with ranks starting at 1 and ties broken by the smaller ``vec_id``. The
        score is the inner product of the original vectors in double precision.
    """
    if k < 1 or not (isinstance(recall, SearchParams) or 0 < recall <= 1):
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    queries = materialize_to_parquet(
        _deduplicate_queries(index, queries), "vector-queries"
    )
    entries = _candidate_entries(index, k)
    if recall == 1:
        single_list_columns = {
            "files": F.expr("array(0S)"),
            "nearest": F.expr("CAST(array() AS array<smallint>)"),
        }
        entries, queries = entries.withColumns(
            single_list_columns
        ), queries.withColumns(single_list_columns)
        list_sizes, radius = _posting_list_sizes(index, entries), None
    else:
        params = (
            recall
            if isinstance(recall, SearchParams)
            else calibrate(index, queries, k, recall)
        )
        entries = entries.withColumn("files", F.slice("nearest", 1, index.postings))
        list_sizes, radius = _posting_list_sizes(index, entries), params.radius
        queries = materialize_to_parquet(
            _route_queries(index, queries, params, list_sizes, k), "vector-visits"
        )
    default_cutoffs = {name: F.lit(value) for name, value in _NO_BAR.items()}

    def find_hits(routed_queries: DataFrame) -> DataFrame:
        blocks = np.ceil(_posting_list_sizes(index, routed_queries) / block_rows)
        cells = _cells(
            entries.withColumns(default_cutoffs),
            routed_queries,
            np.ceil(list_sizes / shard_rows),
            blocks,
        )
        return cells.mapInArrow(partial(_search_cells, k, radius), _HITS)

    initial_top_k = rank_hits(
        find_hits(
            queries.withColumns(
                {"files": F.slice("files", 1, _FIRST_FILES), **default_cutoffs}
            )
        ),
        k,
    )
    pending_queries = queries.filter(F.size("files") > _FIRST_FILES)
    if pending_queries.isEmpty():
        return initial_top_k
    initial_top_k = materialize_to_parquet(initial_top_k, "vector-leaders")
    cutoffs = initial_top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS bar_score", "vec_id AS bar_id"
    )
    cutoff_columns = {
        name: F.coalesce(name, default) for name, default in default_cutoffs.items()
    }
    remaining_lists = F.slice("files", _FIRST_FILES + 1, F.size("files"))
    pending_queries = pending_queries.join(cutoffs, "vec_id", "left").withColumns(
        {"files": remaining_lists, **cutoff_columns}
    )
    return rank_hits(
        find_hits(pending_queries).unionByName(initial_top_k.drop("rank")), k
    )


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours (from a ``recall=1`` search) in ``approximate``, or 1 if none exist."""
    hits = approximate.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    element_type = (
        "float"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    valid_vectors = vectors.selectExpr(
        "CAST(vec_id AS bigint)", f"CAST(embedding AS array<{element_type}>)"
    ).filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    return (
        valid_vectors
        if dimensions is None
        else valid_vectors.filter(F.size("embedding") == dimensions)
    )


def _deduplicate_queries(index: PermutationIndex, queries: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(queries, index.pivots.shape[1])
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _candidate_entries(index: PermutationIndex, k: int) -> DataFrame:
    """Return the entries with identical vectors capped at their ``k + 1`` smallest ids, as one may be the query's own."""
    frequent_digests = materialize(
        index.entries.groupBy("digest")
        .count()
        .filter(F.col("count") > k + 1)
        .select("digest")
    )
    if frequent_digests.isEmpty():
        return index.entries
    row_number_expr = (
        "row_number() OVER (PARTITION BY embedding ORDER BY vec_id) AS copy_no"
    )
    capped_entries = (
        filter_by_keys(index.entries, frequent_digests, ["digest"])
        .selectExpr("*", row_number_expr)
        .filter(F.col("copy_no") <= k + 1)
    )
    return filter_by_keys(
        index.entries, frequent_digests, ["digest"], keep=False
    ).unionByName(capped_entries.drop("copy_no"))


def _sample_by_hash(rows: DataFrame, count: int, total: int, seed: int) -> pa.Table:
    """Sample up to ``count`` of about ``total`` rows by hash, prefiltering within each task to limit data transfer."""
    row_hash = F.xxhash64(F.lit(seed), *rows.columns)
    return (
        rows.filter(F.pmod(row_hash, F.lit(max(total // (2 * count), 1))) == 0)
        .orderBy(row_hash)
        .limit(count)
        .toArrow()
    )


def _components_per_batch(pivots: np.ndarray) -> int:
    return _SIMILARITIES_PER_BATCH // len(pivots) * pivots.shape[1]


def _encode_pivot_prefixes(
    pivots: np.ndarray, prefix: int, vectors: pa.Array
) -> pa.Array:
    return _row_prefixes(
        nearest_pivots(pivots, as_matrix(vectors), prefix),
        np.full(len(vectors), prefix),
    )


def _row_prefixes(matrix: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Return the first ``lengths[i]`` elements of each row ``i`` as an Arrow list array."""
    values = matrix[np.arange(matrix.shape[1]) < lengths[:, None]]
    return pa.ListArray.from_arrays(counts_to_offsets(lengths).astype(np.int32), values)


def _posting_list_sizes(index: PermutationIndex, rows: DataFrame) -> np.ndarray:
    """Count the ``rows`` assigned to each posting list. Collects one count per pivot to the driver."""
    counts = rows.selectExpr("explode(files) AS file").groupBy("file").count().toArrow()
    return np.bincount(
        counts["file"].to_numpy(), counts["count"].to_numpy(), len(index.pivots)
    )


def _route_queries(
    index: PermutationIndex,
    queries: DataFrame,
    params: SearchParams,
    list_sizes: np.ndarray,
    k: int,
) -> DataFrame:
    """Add each query's ``nearest`` pivots and posting lists to probe (``files``), using more if they have too few entries."""
    pivots = index.pivots
    prefix = index.query_prefix
    min_candidates = index.postings * (k + 1)

    def route_batch(vectors: pa.Array) -> pa.StructArray:
        pivot_order = nearest_pivots(pivots, as_matrix(vectors), len(pivots))
        probe_counts = np.clip(
            1 + (list_sizes[pivot_order].cumsum(axis=1) < min_candidates).sum(axis=1),
            params.files,
            len(pivots),
        )
        return make_struct_array(
            nearest=_row_prefixes(pivot_order, np.full(len(pivot_order), prefix)),
            files=_row_prefixes(pivot_order, probe_counts),
        )

    route_udf = batched_udf(
        route_batch,
        "struct<nearest: array<smallint>, files: array<smallint>>",
        _components_per_batch(pivots),
    )
    return queries.withColumn("route", route_udf("embedding")).select(
        *queries.columns, "route.*"
    )


def _cells(
    entries: DataFrame, queries: DataFrame, shards: np.ndarray, blocks: np.ndarray
) -> DataFrame:
    """Co-partition each shard of a posting list with each of its query blocks (usually one), sorting entries first."""
    spark = entries.sparkSession
    probed_lists = np.flatnonzero(shards * blocks)
    shards = shards[probed_lists].astype(int)
    blocks = blocks[probed_lists].astype(int)
    layout = np.column_stack(
        [probed_lists, counts_to_offsets(shards * blocks)[:-1], shards, blocks]
    ).tolist()
    layout = F.broadcast(
        create_literal_df(
            spark,
            layout,
            "file smallint, first_cell bigint, shards bigint, blocks bigint",
        )
    )

    def assign_cells(
        rows: DataFrame, is_query: bool, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        exploded = rows.withColumn("file", F.explode("files")).join(layout, "file")
        replicated = exploded.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0, {replicate_axis}s - 1)) AS {replicate_axis}",
        )
        cell = F.expr("first_cell + shard * blocks + block AS cell")
        return replicated.select(
            cell,
            F.lit(is_query).alias("asks"),
            "vec_id",
            "embedding",
            "nearest",
            *_NO_BAR,
        )

    rows = assign_cells(entries, False, "shard", "block").union(
        assign_cells(queries, True, "block", "shard")
    )
    # Cells are small but compute-heavy, so AQE must not coalesce them into a few partitions.
    return rows.repartition(task_count(spark), "cell").sortWithinPartitions(
        "cell", "asks"
    )


def _brute_force_search(
    queries: VectorBatch, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shards = map(VectorBatch.of, filter(len, batches))
    return partial_top_k(
        (
            hits
            for shard in shards
            for hits in search_top_k(shard, queries, k, radius=None)
        ),
        k,
    )


def _search_cells(
    k: int, radius: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_keys = 2 * batch["cell"].to_numpy() + batch["asks"].to_numpy(
                zero_copy_only=False
            )
            for start, stop in pairwise(
                [*np.flatnonzero(np.diff(run_keys, prepend=-1)), len(batch)]
            ):
                yield batch[start:stop]

    def iter_hits() -> Iterator[Hits]:
        current_cell = shard = None
        for (cell, is_query), runs in groupby(
            iter_runs(), lambda run: (run["cell"][0].as_py(), run["asks"][0].as_py())
        ):
            if not is_query:
                current_cell = cell
                shard = VectorBatch.of(pa.concat_batches(list(runs)))
            elif cell == current_cell:
                for query_batch in runs:
                    for hits in search_top_k(
                        shard, VectorBatch.of(query_batch), k, radius
                    ):
                        yield _filter_hits_by_cutoff(hits, query_batch)

    return partial_top_k(iter_hits(), k)


def _filter_hits_by_cutoff(hits: Hits, query_batch: pa.RecordBatch) -> Hits:
    """Keep the ``hits`` that rank at or above their query's cutoff (``bar_score``, ``bar_id``)."""
    query_ids = query_batch["vec_id"].to_numpy()
    order = query_ids.argsort()
    query_indices = order[np.searchsorted(query_ids, hits.query_id, sorter=order)]
    cutoff_score, cutoff_id = (
        query_batch[name].to_numpy()[query_indices] for name in _NO_BAR
    )
    return hits.at(
        (hits.score > cutoff_score)
        | ((hits.score == cutoff_score) & (hits.vec_id <= cutoff_id))
    )
