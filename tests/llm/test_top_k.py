import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from flockplan.llm import queries, queries_sql
from flockplan.llm.top_k import (
    exact_top_k,
    list_head_thresholds,
    quantize,
    find_threshold_candidates,
)
from flockplan.session import create_literal_df
from tests.helpers import to_multiset
from tests.llm.samples import run_sql

INTEGER_VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(vectors: dict, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in scores.items()
            if vec_id != query_id and abs(score) < 2**63
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        )


def test_highest_inner_products_matches_brute_force(spark, data_root):
    rows = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in rows
    }
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    assert to_multiset(
        queries.highest_inner_products(spark, str(data_root / "sf0.1"))
    ) == to_multiset(expected)


def test_highest_inner_products_matches_sql(spark, sample_dir):
    columns, expected = run_sql(
        f"{sample_dir}/embeddings.parquet", queries_sql.HIGHEST_INNER_PRODUCTS
    )
    result_df = queries.highest_inner_products(spark, sample_dir)
    assert result_df.columns == columns and to_multiset(result_df) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("largest", "lists", "k"),
    [(1, 2, 4), (40, 9, 400), (10**6, 3, 4), (3 * 10**9, 1, 4)],
)
def test_tied_negative_and_large_scores_are_exact_across_shards_and_blocks(
    spark, largest, lists, k
):
    rng = random.Random(largest)
    vectors = {
        vec_id: [
            rng.randint(-largest, largest) for _ in range(rng.choice([0, 5, 6, 6]))
        ]
        for vec_id in range(200)
    }
    vectors |= dict.fromkeys(range(-100, 0), [largest] * 7)
    df = create_literal_df(spark, vectors.items(), INTEGER_VECTORS_SCHEMA).repartition(
        3
    )
    result_df = exact_top_k(df, df.filter("vec_id % 7 = 0"), k, lists, block_bytes=2000)
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(vectors, [vec_id for vec_id in vectors if vec_id % 7 == 0], k)
    )


def test_threshold_candidates_have_full_recall_and_few_false_positives():
    partial_scores = (
        np.random.default_rng(0)
        .normal(0, 1000, (2, 20, 5000))
        .round()
        .astype(np.float32)
    )
    scores = partial_scores.sum(axis=0)
    cutoffs = np.sort(scores, axis=1)[:, -5].astype(np.int64)
    candidates = set(zip(*find_threshold_candidates(partial_scores, cutoffs)))
    assert (
        set(zip(*np.nonzero(scores >= cutoffs[:, None]))) <= candidates
        and len(candidates) < 0.05 * scores.size
    )
    assert (
        (partial_scores >= list_head_thresholds(partial_scores, 6)[..., None]).sum(
            axis=2
        )
        >= 6
    ).all()


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_rows = [
        (1, [1.0, -0.001]),
        (2, [0.5, 1.0]),
        (2, [0.5, 1.0]),
        (3, [-1.0]),
        (3, [0.25, 0.0, 9.0]),
        (4, [0.0, 0.0]),
    ]
    invalid_embeddings = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1e30, 1.0],
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_embeddings, start=10)]
    df = create_literal_df(spark, rows, "vec_id bigint, embedding array<float>")
    df = df.selectExpr("*", "1 AS number", "2 AS rank")
    df = df.withColumn("embedding", quantize("embedding", scale=4))
    assert to_multiset(exact_top_k(df, df.filter("vec_id != 2"), k=2)) == to_multiset(
        [
            (1, 1, 2, 4),
            (1, 2, 3, 4),
            (3, 1, 4, 0),
            (3, 2, 2, -8),
            (4, 1, 1, 0),
            (4, 2, 2, 0),
        ]
    )
    assert (
        exact_top_k(df.limit(0), df, k=2).collect()
        == exact_top_k(df, df.limit(0), k=2).collect()
        == []
    )
