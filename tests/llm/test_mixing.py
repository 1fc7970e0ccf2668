import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flockplan.llm import mixing, queries
from flockplan.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    source_targets,
    split_quotas,
)
from flockplan.operators import skew
from flockplan.session import create_literal_df
from tests.helpers import assert_plausible, to_multiset
from tests.llm.samples import DOCUMENTS_SCHEMA, get_executed_plan, split_words

TARGETS_SCHEMA = "source string, target double"


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, capped = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name in allocations
            if allocations[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return allocations | capped
        capped, weights = capped | newly_capped, {
            name: weights[name] for name in weights if name not in newly_capped
        }


def test_source_mix_meets_all_targets(spark, corpus_dir, corpus):
    rows_by_id = {
        row.doc_id: row for row in queries.source_mix(spark, corpus_dir).collect()
    }
    rows_by_source = defaultdict(list)
    for doc in corpus:
        assert rows_by_id[doc["doc_id"]].size == len(split_words(doc["text"]))
        rows_by_source[doc["source"]].append(rows_by_id[doc["doc_id"]])
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = target / sizes[source]
        assert all(
            row.taken in (math.floor(epochs) * row.size, math.ceil(epochs) * row.size)
            for row in source_rows
        )


def test_targets_are_capped_and_require_positive_weight(spark):
    rows = [
        ("a", 10, 1.0),
        ("b", 30, 1.0),
        ("c", 100, 1.0),
        ("d", 0, 1.0),
        ("e", 30, None),
        (None, 30, 0.0),
    ]
    sources_df = create_literal_df(
        spark, rows, "source string, source_size bigint, weight double"
    )
    assert [row.target for row in source_targets(sources_df, 0.5, 1).collect()] == [
        10,
        30,
        60,
        0,
        0,
        0,
    ]
    assert [row.target for row in source_targets(sources_df, 9, 2).collect()] == [
        20,
        60,
        200,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("sources_per_tree", [512, 2])
def test_quotas_are_split_exactly_and_evenly(spark, monkeypatch, sources_per_tree):
    monkeypatch.setattr(mixing, "SOURCES_PER_TREE", sources_per_tree)
    quotas = {"huge": 3 * 10**9, "large": 10**6, "small": 50, "single": 1}
    splits = split_quotas(
        create_literal_df(spark, quotas.items(), "source string, quota bigint"), 11
    ).collect()
    for source, quota in quotas.items():
        ranges = sorted(
            (split.first, split.first + split.quota)
            for split in splits
            if split.source == source
        )
        assert [0, *(end for _, end in ranges)] == [
            *(start for start, _ in ranges),
            quota,
        ]
    shard_totals = [
        sum(split.quota for split in splits if split.shard == shard)
        for shard in range(11)
    ]
    assert max(shard_totals) - min(shard_totals) <= 2


def test_shard_quotas_follow_hypergeometric_distribution(spark):
    quotas_df = create_literal_df(
        spark, [("a", 4000), ("b", 2000), ("c", 6000)], "source string, quota bigint"
    )
    splits = split_quotas(quotas_df, 2000).collect()
    for source, quota in quotas_df.collect():
        observed = Counter(split.quota for split in splits if split.source == source)
        for count in range(1, 7):
            probability = (
                math.comb(quota, count)
                * math.comb(12000 - quota, 6 - count)
                / math.comb(12000, 6)
            )
            assert_plausible(observed[count], 2000, max(probability, 1e-3))


def test_skewed_source_spans_all_shards_and_sample_is_independent_of_partitioning(
    spark, monkeypatch
):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, NULL, 'hot') AS source", "1 + id % 7 AS size"
    )
    targets_df = create_literal_df(
        spark, [("hot", 30000.0), (None, 6000.0)], TARGETS_SCHEMA
    )
    mix_kwargs = {"size": F.col("size"), "identity": ["doc_id"], "docs_per_block": 2}
    mixed_df = mix_sources(docs_df, targets_df, shards=5, **mix_kwargs)
    rows = mixed_df.withColumn("partition", F.spark_partition_id()).collect()
    assert not any(
        keyword in get_executed_plan(mixed_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert all(row.shard == row.partition for row in rows)
    for source, target in targets_df.collect():
        assert (
            abs(sum(row.size for row in rows if row.source == source) - target) <= 3.5
        )
    for shard in range(5):
        sources = [row.source for row in rows if row.shard == shard]
        assert (
            0.17 < len(sources) / len(rows) < 0.23
            and 0.1
            < sources[: len(sources) // 2].count(None) / (len(sources) / 2)
            < 0.25
        )

    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    remixed_df = mix_sources(docs_df.repartition(3), targets_df, shards=2, **mix_kwargs)
    assert to_multiset(remixed_df.select("doc_id", "copy")) == to_multiset(
        (row.doc_id, row.copy) for row in rows
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = " ".join(random.Random(0).choices("abc", k=200_000))
    eligible_rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c", "s"),
        (None, "d", None),
        (2, long_text, None),
    ]
    rows = [
        (*row, "x", "y", "z")
        for row in [*eligible_rows, (3, None, "s"), (4, " ", "s"), (5, "e", "unlisted")]
    ]
    schema = "doc_id bigint, text string, source string, _unit string, size string, shard string"
    docs_df = create_literal_df(spark, rows, schema)
    targets_df = create_literal_df(
        spark, [("s", 10.0), (None, 400_002.0), ("absent", 5.0)], TARGETS_SCHEMA
    )
    assert to_multiset(
        mix_sources(docs_df, targets_df, position_columns=False)
    ) == to_multiset(rows[: len(eligible_rows)] * 2)


def test_non_broadcast_fallback_returns_same_rows_and_columns(spark, monkeypatch):
    colliding_columns = ["7 AS _shard", "8 AS _shards", "9 AS _number"]
    docs_df = spark.range(60).selectExpr(
        "id AS doc_id",
        "'a b c' AS text",
        "string(id % 3) AS source",
        *colliding_columns,
    )
    targets_df = queries.standard_targets(docs_df)

    def collect_mix_results():
        mixed_dfs = mix_sources(docs_df, targets_df), corpus_pipeline.mix(
            spark, docs_df, "unused"
        )
        return [(mixed_df.columns, to_multiset(mixed_df)) for mixed_df in mixed_dfs]

    broadcast_results = collect_mix_results()
    for module in (skew, mixing):
        monkeypatch.setattr(module, "BROADCAST_BYTES", 0)
    assert collect_mix_results() == broadcast_results
    assert (
        broadcast_results[1][0] == docs_df.columns
        and broadcast_results[1][1].total() == 90
    )
    weighted_df = assign_round_robin_weights(
        docs_df.drop("doc_id", "text").distinct(), (5, 2)
    )
    assert to_multiset(weighted_df) == to_multiset(
        [("0", 7, 8, 9, 5.0), ("1", 7, 8, 9, 2.0), ("2", 7, 8, 9, 5.0)]
    )


def test_empty_input_returns_empty_mix(spark):
    docs_df = create_literal_df(spark, [], DOCUMENTS_SCHEMA)
    mixed_df = mix_sources(docs_df, queries.standard_targets(docs_df))
    assert (mixed_df.columns, mixed_df.count()) == (
        [*docs_df.columns, "copy", "shard"],
        0,
    )
