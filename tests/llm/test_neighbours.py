from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from flockplan.llm import neighbours, queries
from flockplan.llm.neighbours import (
    SearchParams,
    build_index,
    calibrate,
    measure_recall,
    search,
)
from flockplan.llm.permutations import footrule_distances
from flockplan.session import create_literal_df
from tests.helpers import to_multiset

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(vectors: dict, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    for query_id in query_ids:
        ranked = sorted(
            (-score, vec_id)
            for score, vec_id in zip(matrix @ vectors[query_id], ids.tolist())
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -float(score))
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        )


def test_footrule_distance_sums_absolute_rank_differences():
    rng = np.random.default_rng(0)
    indexed_rankings, query_rankings = (
        [rng.permutation(30)[:length].tolist() for _ in range(9)] for length in (5, 8)
    )
    expected = [
        [
            sum(
                abs([*query, pivot].index(pivot) - rank)
                for rank, pivot in enumerate(ranking)
            )
            for ranking in indexed_rankings
        ]
        for query in query_rankings
    ]
    assert (
        footrule_distances(
            np.array(indexed_rankings), np.array(query_rankings)
        ).tolist()
        == expected
    )


def test_search_probes_only_nearest_posting_lists_and_scan_fraction_falls_with_table_size(
    spark,
):
    matrix = np.random.default_rng(2).normal(size=(16_000, 16)).astype(np.float32)
    scan_fractions = []
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    for size in (1000, 16_000):
        vectors_df = create_literal_df(
            spark, enumerate(matrix[:size].tolist()), VECTORS_SCHEMA
        )
        index, queries_df = build_index(vectors_df), vectors_df.filter("vec_id < 600")
        params = calibrate(index, queries_df, k=10, recall=0.95)
        pivot_rankings = np.argsort(-matrix[:size] @ index.pivots.T, axis=1)
        candidate_mask = np.array(
            [
                np.isin(
                    pivot_rankings[:, : index.postings], ranking[: params.files]
                ).any(axis=1)
                for ranking in pivot_rankings[:600]
            ]
        )
        scan_fractions.append(candidate_mask.mean())
    hits = np.array(
        [
            (row.query_id, row.vec_id)
            for row in search(index, queries_df, 10, params).collect()
        ]
    )
    scores = matrix[:600] @ matrix.T
    assert len(hits) == 6000 and candidate_mask[tuple(hits.T)].all()
    assert (
        scores[tuple(hits.T)] >= np.sort(scores, axis=1)[hits[:, 0], -11]
    ).mean() >= 0.93
    assert scan_fractions[1] < scan_fractions[0] / 2


def test_search_probes_more_posting_lists_until_it_has_k_results(spark):
    vectors_df = create_literal_df(
        spark,
        enumerate(np.random.default_rng(3).normal(size=(300, 8)).tolist()),
        VECTORS_SCHEMA,
    )
    result_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id < 10"),
        100,
        SearchParams(files=1, radius=0),
    )
    assert to_multiset(result_df.groupBy("query_id").count()) == to_multiset(
        (query_id, 100) for query_id in range(10)
    )


def test_prunes_hits_from_distant_posting_lists_without_losing_top_k(
    spark, monkeypatch
):
    # Small integer components produce many tied scores.
    matrix = np.random.default_rng(4).choice([-2.0, -1.0, 1.0, 2.0], size=(2000, 8))
    vectors_df = create_literal_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    monkeypatch.setattr(neighbours, "task_count", lambda _: 48)
    with mock.patch.object(
        neighbours, "rank_hits", wraps=neighbours.rank_hits
    ) as rank_hits_spy:
        result_df = search(
            build_index(vectors_df, max_pivots=100),
            vectors_df.filter("vec_id < 50"),
            5,
            SearchParams(100, 10_000),
        )
    assert to_multiset(result_df) == to_multiset(
        brute_force_neighbours(dict(enumerate(matrix)), range(50), 5)
    )
    assert (
        sum(call.args[0].count() for call in rank_hits_spy.call_args_list) < 15 * 50 * 5
    )


def test_nearest_embeddings_meets_recall_target_with_exact_scores(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], map(np.array, table["embedding"])))
    exact_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            vectors, [i for i in vectors if i % 20 == 0], 20
        )
    }
    rows = sorted(queries.nearest_embeddings(spark, str(data_root / "sf0.1")).collect())
    assert len(
        {(row.query_id, row.vec_id) for row in rows} & exact_pairs
    ) >= 0.93 * len(exact_pairs)
    assert [row.rank for row in rows] == [*range(1, 21)] * (len(exact_pairs) // 20)
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    assert all(
        row.score
        == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], abs=1e-14)
        for row in rows
    )


def test_sharding_and_blocking_preserve_recall_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    matrix = (
        (rng.normal(size=(3000, 24)) + 1) * rng.lognormal(0, 0.5, (3000, 1))
    ).astype(np.float32)
    vectors_df = create_literal_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors_df, max_pivots=256)
    queries_df = vectors_df.filter("vec_id < 120")
    exact_df = search(index, queries_df, k=5, recall=1, shard_rows=700, block_rows=50)
    assert to_multiset(exact_df) == to_multiset(
        brute_force_neighbours(dict(enumerate(matrix)), range(120), 5)
    )
    assert (
        0.9
        <= measure_recall(
            search(index, queries_df, k=5, shard_rows=700, block_rows=50), exact_df
        )
        <= 1
    )
    assert measure_recall(exact_df.filter("rank <= 2"), exact_df) == pytest.approx(0.4)


def test_ties_between_identical_vectors_are_broken_by_id(spark):
    rows = [
        (vec_id, [0.1, 0.7, 0.3] if vec_id % 3 else [-1.0, vec_id / 1e4, 0.0])
        for vec_id in range(3000)
    ]
    vectors_df = create_literal_df(spark, rows, VECTORS_SCHEMA)
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 2"), k=4, shard_rows=500
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [1, 4, 5, 7]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [-1.0, 0.0]),
        (3, [0.5, 0.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_embeddings, start=10)]
    vectors_df = create_literal_df(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS shard", "2 AS nearest", "3 AS score"
    )
    expected = [
        (1, 1, 2, 2.0),
        (1, 2, 3, 0.5),
        (2, 1, 1, 2.0),
        (2, 2, 3, 1.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -2.0),
    ]
    assert to_multiset(
        search(build_index(vectors_df), vectors_df, k=20)
    ) == to_multiset(expected)
    assert search(build_index(vectors_df.limit(0)), vectors_df, k=20).collect() == []
    assert (
        search(
            build_index(vectors_df.filter("vec_id = 1")),
            vectors_df.filter("vec_id = 1"),
            k=20,
        ).collect()
        == []
    )
