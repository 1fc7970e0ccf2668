"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random

import pytest

from flockplan.llm.trie import NODE_KEY_COLUMNS, build_prefix_trie
from flockplan.session import create_literal_df
from tests.helpers import to_multiset
from tests.llm.plain_conversations import TURNS_SCHEMA, sha256, build_trie_nodes


def collect_trie_nodes(trie):
    return to_multiset(trie.with_end_digests().drop(*NODE_KEY_COLUMNS))


@pytest.mark.parametrize(
    ("segment_turns", "shard_turns"), [(1, 5), (3, 40), (256, 8192)]
)
def test_nodes_match_reference_for_any_segment_and_shard_size(
    spark, segment_turns, shard_turns
):
    rng = random.Random(shard_turns)
    messages = [
        ("user", "Hi 🙂"),
        ("user", "Why?"),
        ("use", "rWhy?"),
        ("assistant", ""),
    ]
    paths = {}
    for conv_id in rng.sample(range(-50, 500), 200):
        prefix = rng.choice([[], *paths.values()])[: rng.randrange(14)]
        paths[conv_id] = prefix + rng.choices(
            messages, [5, 2, 1, 1], k=rng.randrange(5)
        )
    rows = [
        (conv_id, 3 * turn, *row)
        for conv_id, path in paths.items()
        for turn, row in enumerate(path)
    ]
    turns_df = create_literal_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    conv_ids_df = create_literal_df(spark, zip(paths), "conv_id bigint")
    trie = build_prefix_trie(
        turns_df, conv_ids_df, segment_turns=segment_turns, shard_turns=shard_turns
    )
    assert collect_trie_nodes(trie) == to_multiset(build_trie_nodes(paths))
    end_depths_df = trie.ends.join(
        trie.nodes.select(*NODE_KEY_COLUMNS, "depth"), NODE_KEY_COLUMNS
    ).select("conv_id", "depth")
    assert dict(end_depths_df.collect()) == {
        conv_id: len(path) for conv_id, path in paths.items()
    }


def test_two_long_conversations_share_deep_prefix(spark):
    turns_df = spark.range(9000).selectExpr(
        "id % 2 AS conv_id",
        "id AS turn",
        "'user' AS role",
        "IF(id = 6001, 'no', 'yes') AS text",
    )
    nodes = {
        (row.conv_id, row.depth): row[4:]
        for row in build_prefix_trie(turns_df).nodes.collect()
    }
    assert len(nodes) == 1 + 4500 + 1500
    assert nodes[0, 0] == (None, 2, 1, 2, 9000) and nodes[0, 1000] == (0, 2, 1, 2, 6003)
    assert (
        nodes[0, 3000] == (0, 2, 2, 2, 3)
        and nodes[1, 3001] == (0, 1, 1, 1, 0)
        and nodes[1, 4500] == (1, 1, 0, 1, 0)
    )


def test_end_digest_sorts_ids_numerically_for_many_duplicate_conversations(spark):
    conv_ids = range(-30_000, 90_000, 2)
    turns_df = (
        spark.range(conv_ids.start, conv_ids.stop, conv_ids.step)
        .selectExpr("id", "0", "'user'", "'Hi'")
        .repartition(5)
    )
    leaf = (
        build_prefix_trie(turns_df.toDF("conv_id", "turn", "role", "text"))
        .with_end_digests()
        .filter("depth = 1")
        .first()
    )
    assert (leaf.conv_id, leaf.n_convs, leaf.ends_sha256) == (
        conv_ids.start,
        len(conv_ids),
        sha256(",".join(map(str, conv_ids))),
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None, None, None),
        (2, 0, "", ""),
        (None, 0, "user", "Lost."),
        (1, -1, "user", long_text),
    ]
    rows += [*[(2, 5, "user", long_text)] * 2, (3, 0, "b", "x"), (3, 0, "a", "y")]
    turns_df = create_literal_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS depth", "2 AS digest", "3 AS size", "4 AS place"
    )
    prefix = [("", ""), ("user", long_text)]
    paths = {1: prefix, 2: [*prefix, ("user", long_text)], 3: [("a", "y"), ("b", "x")]}
    assert collect_trie_nodes(build_prefix_trie(turns_df)) == to_multiset(
        build_trie_nodes(paths)
    )
    assert collect_trie_nodes(build_prefix_trie(turns_df.limit(0))) == to_multiset([])
    assert collect_trie_nodes(
        build_prefix_trie(turns_df.limit(0), turns_df)
    ) == to_multiset([(1, 0, None, 3, 0, 1, 0, sha256("1,2,3"))])
