"""Test that candidate ranking and cost history stay exact and avoid redundant work under group skew."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flockplan.operators.populations import best_cost_history
from flockplan.operators.ranking import rank_candidates
from flockplan.operators.scoring import schedule_cost
from flockplan.operators.skew import SHARD
from flockplan.session import materialize
from tests.helpers import to_multiset, get_shuffle_schemas

ROWS = 12_000
SKEWED_KEY_EXPR = "IF(id % 4 = 0, 'hot', string(id % 101))"
UNIFORM_KEY_EXPR = "string(id % 101)"
GROUP_KEY_EXPRS = [
    SKEWED_KEY_EXPR,
    UNIFORM_KEY_EXPR,
    "'hot'",
    f"nullif({UNIFORM_KEY_EXPR}, '0')",
]
OPERATORS = [best_cost_history, rank_candidates]


def population(spark, group_key_expr=SKEWED_KEY_EXPR):
    return spark.range(ROWS).selectExpr(
        "id AS candidate_id",
        f"{group_key_expr} AS group_id",
        "array(pmod(hash(id, 1), 12), pmod(hash(id, 2), 3)) AS genes",
        "pmod(hash(id, 3), 500) AS created_at",
        "bigint(pmod(hash(id, 4), 20) + 50 - created_at div 10) AS cost",
    )


def add_nulls_and_duplicates(scored):
    """Set `created_at` to null for some candidates and duplicate a subset of the rows."""
    with_nulls = scored.withColumn(
        "created_at", F.expr("IF(candidate_id % 37 = 0, NULL, created_at)")
    )
    return with_nulls.union(with_nulls.filter("candidate_id % 7 = 0"))


def score_by_join(unscored):
    """Score a population whose groups all have one member with the same flights."""
    problems = unscored.sparkSession.range(102).selectExpr(
        "IF(id = 101, 'hot', string(id)) AS group_id",
        "1 AS group_size",
        "array(9, 2) AS hi",
        "array(sequence(100L, 109L)) AS out_price",
        "array(array_repeat(480, 10)) AS out_arrive_min",
        "array(sequence(20L, 22L)) AS return_price",
        "array(array_repeat(540, 3)) AS return_depart_min",
    )
    return schedule_cost(unscored.drop("cost"), problems, keep_shard=True)


def collect_sorted_groups(scored, sort_key):
    by_group = defaultdict(list)
    for row in sorted(scored.collect(), key=sort_key):
        by_group[row.group_id].append(row)
    return by_group.values()


@pytest.mark.parametrize("operator", OPERATORS)
def test_every_candidate_is_scored_once(spark, operator):
    calls = spark.sparkContext.accumulator(0)
    unscored = population(spark)

    @F.udf("bigint")
    def count_calls(cost):
        calls.add(1)
        return cost

    operator(unscored.withColumn("cost", count_calls("cost")), unscored).collect()
    assert calls.value == ROWS


@pytest.mark.parametrize("operator", OPERATORS)
@pytest.mark.parametrize(
    ("group_id", "expected"), [(SKEWED_KEY_EXPR, [ROWS // 4]), (UNIFORM_KEY_EXPR, [])]
)
def test_only_hot_groups_are_range_partitioned(
    spark, monkeypatch, operator, group_id, expected
):
    scored = population(spark, group_id)
    row_counts = []
    original_repartition = type(scored).repartitionByRange

    def count_and_repartition(df, *args):
        row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(scored), "repartitionByRange", count_and_repartition)
    operator(scored)
    assert row_counts == expected


@pytest.mark.parametrize("group_id", GROUP_KEY_EXPRS)
def test_cost_history_is_exact_with_duplicates_and_nulls(spark, group_id):
    scored = add_nulls_and_duplicates(population(spark, group_id))
    expected = []
    for group in collect_sorted_groups(
        scored,
        lambda row: (row.created_at is not None, row.created_at, row.candidate_id),
    ):
        best_cost = None
        for attempt_no, row in enumerate(group, start=1):
            if best_cost is None or row.cost < best_cost:
                improvement = None if best_cost is None else best_cost - row.cost
                expected.append(
                    (row.candidate_id, row.group_id, attempt_no, row.cost, improvement)
                )
                best_cost = row.cost
    assert to_multiset(best_cost_history(scored)) == to_multiset(expected)


@pytest.mark.parametrize("group_id", GROUP_KEY_EXPRS)
def test_ranks_are_exact_with_duplicates_and_nulls(spark, group_id):
    scored = add_nulls_and_duplicates(population(spark, group_id))
    expected = [
        (row.group_id, row.cost, row.genes, row.candidate_id, rank_no)
        for group in collect_sorted_groups(
            scored, lambda row: (row.cost, row.genes, row.candidate_id)
        )
        for rank_no, row in enumerate(group, start=1)
    ]
    assert to_multiset(rank_candidates(scored)) == to_multiset(expected)


@pytest.mark.parametrize("operator", OPERATORS)
@pytest.mark.parametrize("valid", ["group_id != 'hot'", "cost < 0"])
def test_handles_hot_group_without_valid_candidates(spark, operator, valid):
    unscored = population(spark)
    scored = unscored.filter(valid)
    assert to_multiset(operator(scored, unscored)) == to_multiset(operator(scored))


@pytest.mark.parametrize("operator", OPERATORS)
@pytest.mark.parametrize("group_id", [SKEWED_KEY_EXPR, UNIFORM_KEY_EXPR])
def test_small_groups_are_not_shuffled_after_scoring(spark, operator, group_id):
    unscored = add_nulls_and_duplicates(population(spark, f"nullif({group_id}, '0')"))
    scored = score_by_join(unscored)
    ordered = operator(scored, unscored, complete=True)
    assert all(
        "_range" in columns
        for columns in get_shuffle_schemas(ordered)
        if "cost" in columns
    )
    assert to_multiset(ordered) == to_multiset(
        operator(materialize(scored.drop(SHARD)))
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_sharded_group_is_sorted_across_shards_even_if_it_fits_in_one_task(
    spark, operator
):
    unscored = (
        population(spark)
        .union(population(spark, UNIFORM_KEY_EXPR))
        .union(population(spark, UNIFORM_KEY_EXPR))
    )
    scored = materialize(score_by_join(unscored))
    predicate = "created_at < 50"
    assert not scored.filter(f"{SHARD} > 0").isEmpty()
    assert to_multiset(operator(scored, unscored, complete=True)) == to_multiset(
        operator(scored.drop(SHARD))
    )
    assert to_multiset(
        operator(scored.filter(predicate), unscored.filter(predicate))
    ) == to_multiset(operator(scored.filter(predicate).drop(SHARD)))
