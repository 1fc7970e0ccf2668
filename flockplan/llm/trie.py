"""Build a prefix trie over a table of conversations using vertical bitmaps (as in Zaki's Eclat, 2000).

Each shard gets an inverted index from ``(position, turn)`` to a bitset of the conversations that contain it. In a
depth-first traversal, intersecting a node's bitset with the postings of the next position gives its children and
their popcounts; the remaining bits are the conversations that end there. Shards follow the existing partitioning,
so a hot prefix is spread across all of them. Long conversations are split into segments that may land in different
shards.

A node has the same 128-bit key in every shard: the XOR of the hashes of the positions and turns on its path. Its
*owner* is the member with the smallest id, and a conversation owns every node on its path from its *branch point*
onward. The first pass finds the branch points. The second uses them to count each child and leaf in exactly one
shard, so all node metrics, including subtree metrics, are plain sums across shards regardless of trie depth.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flockplan.llm.batches import batch_ranges, limit_arrow_batch_bytes
from flockplan.llm.digests import EMPTY_SHA256, joined_sha256
from flockplan.llm.frames import materialize_to_parquet
from flockplan.operators.ordering import ROW_NUMBER, with_running_totals
from flockplan.operators.skew import lookup_join

NODE_KEY_COLUMNS = ["node_high", "node_low"]

_IDS_PER_PAGE = 8192
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_OUTLINE_SCHEMA = """node_high bigint, node_low bigint, conv_id bigint, depth bigint, parent_high bigint, parent_low bigint,
    tokens_above bigint, has_children boolean"""
_PARTIAL_AGGREGATE_SCHEMA = f"""node_high bigint, node_low bigint, conv_id bigint, depth bigint, parent_conv_id bigint,
    {", ".join(f"{name} bigint" for name in _SUM_COLUMNS)}, ends array<bigint>"""


class PrefixTrie(NamedTuple):
    """The result of :func:`build_prefix_trie`. Both tables start with the node key, ``NODE_KEY_COLUMNS``.

    Attributes:
        nodes: ``conv_id``, the smallest member id, whose turn at ``depth`` the node represents; ``parent_conv_id``;
            ``n_convs``, the member count; ``n_children``; ``n_leaves`` in the subtree; and ``saved_tokens``, the
            tokens saved in the subtree by computing each turn once for all its members.
        ends: The ``conv_id`` of every conversation, keyed by its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the ascending, comma-separated ids that end there.

        The ids of a hot node are sorted and serialized into pages in parallel, leaving only the hashing to one task.
        """
        pages = self.ends.orderBy(*NODE_KEY_COLUMNS, "conv_id").selectExpr(
            "*", f"monotonically_increasing_id() div {_IDS_PER_PAGE} AS page"
        )
        ids_sql = "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',') AS part"
        digests = joined_sha256(
            pages.groupBy(*NODE_KEY_COLUMNS, "page").agg(F.expr(ids_sql)),
            NODE_KEY_COLUMNS,
            "page",
            ",",
        )
        digest = F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")
        return self.nodes.join(digests, NODE_KEY_COLUMNS, "left").select(
            *self.nodes.columns, digest
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: str = "length(text)",
    segment_turns: int = 256,
    shard_turns: int = 8192,
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix of ``(role, text)`` turns, including the empty one.

    Rows are ordered by ``turn``, nulls first, with ties broken by role and a digest of the text. Duplicate rows count
    as additional turns. A null role or text is treated as empty. Texts are read in full and never shuffled. Rows with
    a null ``conv_id`` are dropped and other columns are ignored. Empty input produces no nodes, not even a root.

    Args:
        turns: Rows with an integer ``conv_id``, and ``turn, role, text``.
        conversations: Additional ``conv_id`` values. Conversations without turns end at the root.
        tokens: SQL expression for a turn's token count, by default its number of code points. Null counts as 0.
        segment_turns: The maximum number of turns per conversation segment. Does not affect the result.
        shard_turns: The approximate number of turns indexed per shard. Does not affect the result.
    """
    if min(segment_turns, shard_turns) < 1:
        raise ValueError("segment_turns and shard_turns must be positive")
    limit_arrow_batch_bytes(turns.sparkSession)
    segments = materialize_to_parquet(
        _build_segments(turns, conversations, tokens, segment_turns), "trie-segments"
    )
    branch_points = _find_branch_points(
        segments, _walk_shards(segments, _outline_rows, _OUTLINE_SCHEMA, shard_turns)
    )
    partial_aggs = materialize_to_parquet(
        _walk_shards(
            segments.join(branch_points, "conv_id"),
            _partial_aggregate_rows,
            _PARTIAL_AGGREGATE_SCHEMA,
            shard_turns,
        ),
        "trie-shares",
    )
    nodes = partial_aggs.groupBy(*NODE_KEY_COLUMNS).agg(
        *(F.min(name).alias(name) for name in ("conv_id", "depth", "parent_conv_id")),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    return PrefixTrie(
        nodes,
        partial_aggs.select(*NODE_KEY_COLUMNS, F.explode("ends").alias("conv_id")),
    )


def _build_segments(
    turns: DataFrame, conversations: DataFrame | None, tokens: str, segment_turns: int
) -> DataFrame:
    """Split conversations into segments of ``steps``, with start node ``high, low, depth`` and prefix ``tokens``."""
    role_sql = "coalesce(role, '')"
    hashed = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        f"{role_sql} AS role",
        f"unhex(sha2(concat(length({role_sql}), ':', {role_sql}, coalesce(text, '')), 256)) AS digest",
        f"coalesce(bigint({tokens}), 0) AS size",
    )
    # Row numbering scans its input twice, so materialize it to read the texts only once.
    hashed = materialize_to_parquet(hashed, "trie-turns")
    numbered = with_running_totals(
        hashed,
        ["conv_id"],
        ["turn", "role", "digest"],
        {"place": ROW_NUMBER},
        "n_turns",
    )
    key_exprs = [
        f"xxhash64(substr(digest, {pos}, 16), place) AS {name}"
        for name, pos in (("high", 1), ("low", 17))
    ]
    segments = (
        numbered.selectExpr("*", *key_exprs)
        .groupBy(
            "conv_id", "n_turns", F.expr(f"place - place % {segment_turns:d} AS depth")
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, array(high, low, size) AS step))).step AS steps"
            ),
            *map(
                F.expr,
                (
                    "bit_xor(high) AS own_high",
                    "bit_xor(low) AS own_low",
                    "sum(size) AS own_tokens",
                ),
            ),
        )
    )
    totals = {
        "high": ("bit_xor", "own_high"),
        "low": ("bit_xor", "own_low"),
        "tokens": ("sum", "own_tokens"),
    }
    with_prefixes = with_running_totals(
        segments, ["conv_id"], ["depth"], totals, sizes_from=hashed
    ).selectExpr(
        "conv_id",
        "depth",
        "high",
        "low",
        "tokens",
        "own_tokens",
        "steps",
        "depth + size(steps) = n_turns AS last",
    )
    if conversations is None:
        return with_prefixes
    conv_ids = (
        conversations.selectExpr("bigint(conv_id) AS conv_id")
        .where("conv_id IS NOT NULL")
        .distinct()
    )
    empty_convs = conv_ids.join(
        hashed.select("conv_id").distinct(), "conv_id", "left_anti"
    )
    return with_prefixes.union(
        empty_convs.selectExpr("conv_id", "0", "0", "0", "0", "0", "array()", "true")
    )


def _find_branch_points(segments: DataFrame, outlines: DataFrame) -> DataFrame:
    """Find each conversation's branch point.

    Returns ``fork_depth``, ``fork_parent`` (the owner of the parent node), ``shared_tokens`` and ``owns_leaf``.
    """
    node_columns = ("conv_id", "depth", "parent_high", "parent_low", "tokens_above")
    nodes = outlines.groupBy(*NODE_KEY_COLUMNS).agg(
        *(F.min(name).alias(name) for name in node_columns),
        F.expr("NOT bool_or(has_children) AS is_leaf"),
    )
    nodes = materialize_to_parquet(nodes, "trie-outline")
    # A conversation that owns no node gets a sentinel branch point one past its last turn.
    sentinels = segments.where("last").selectExpr(
        "conv_id",
        "depth + size(steps) + 1 AS depth",
        "tokens + own_tokens AS tokens_above",
        "false AS is_leaf",
    )
    branch_points = (
        nodes.unionByName(sentinels, allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(
            F.min("depth").alias("fork_depth"),
            F.min_by("parent_high", "depth").alias("node_high"),
            F.min_by("parent_low", "depth").alias("node_low"),
            F.min("tokens_above").alias("shared_tokens"),
            F.bool_or("is_leaf").alias("owns_leaf"),
        )
    )
    owners = nodes.selectExpr(*NODE_KEY_COLUMNS, "conv_id AS fork_parent")
    return lookup_join(
        branch_points, owners, NODE_KEY_COLUMNS, spread_by=["conv_id"], how="left"
    ).drop(*NODE_KEY_COLUMNS)


@dataclass(slots=True)
class _Node:
    """Shard-local node state. ``first`` is the segment with the smallest id; ``stops`` are the segments ending here."""

    key: tuple[int, int]
    depth: int
    parent: _Node | None
    tokens_above: int
    tokens: int
    members: int
    first: dict
    stops: list[dict] = field(default_factory=list)
    children: int = 0
    leaves: int = 0
    saved: int = 0

    @property
    def is_handover(self) -> bool:
        """Whether this node only starts continuation segments, whose conversations are counted by earlier segments."""
        return self.parent is None and self.depth > 0


def _walk_shards(
    segments: DataFrame,
    to_rows: Callable[[list[_Node]], Iterator[tuple]],
    schema: str,
    shard_turns: int,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch_ranges(
                batch["steps"].value_lengths().to_numpy() + 1, shard_turns
            ):
                rows = to_rows(
                    _traverse_preorder(batch[shard].sort_by("conv_id").to_pylist())
                )
                yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return segments.mapInArrow(traverse_partition, schema)


def _traverse_preorder(segments: list[dict]) -> list[_Node]:
    """Return a shard's nodes in preorder. Bit ``i`` represents segment ``i``, with segments sorted by id."""
    roots = defaultdict(int)
    postings = defaultdict(int)
    for index, segment in enumerate(segments):
        bit = 1 << index
        roots[
            (segment["high"], segment["low"]), segment["depth"], segment["tokens"]
        ] |= bit
        for position, (high, low, _) in enumerate(segment["steps"], segment["depth"]):
            postings[position, high, low] |= bit

    nodes = []
    stack = [
        (key, depth, None, tokens, 0, bits)
        for (key, depth, tokens), bits in roots.items()
    ]
    while stack:
        *node_args, bits = stack.pop()
        node = _Node(
            *node_args, bits.bit_count(), segments[(bits & -bits).bit_length() - 1]
        )
        nodes.append(node)
        # Pick the next posting from the lowest set bit, so the intersection is never empty.
        while lowest_bit := bits & -bits:
            segment = segments[lowest_bit.bit_length() - 1]
            if node.depth == segment["depth"] + len(segment["steps"]):
                node.stops.append(segment)
                bits ^= lowest_bit
                continue
            high, low, tokens = segment["steps"][node.depth - segment["depth"]]
            child_bits, key = bits & postings[node.depth, high, low], (
                node.key[0] ^ high,
                node.key[1] ^ low,
            )
            stack.append(
                (
                    key,
                    node.depth + 1,
                    node,
                    node.tokens_above + node.tokens,
                    tokens,
                    child_bits,
                )
            )
            bits ^= child_bits
    return nodes


def _outline_rows(nodes: list[_Node]) -> Iterator[tuple]:
    for node in nodes:
        if not node.is_handover:
            parent_key = node.parent.key if node.parent else (None, None)
            has_children = node.members > sum(segment["last"] for segment in node.stops)
            yield *node.key, node.first[
                "conv_id"
            ], node.depth, *parent_key, node.tokens_above, has_children


def _partial_aggregate_rows(nodes: list[_Node]) -> Iterator[tuple]:
    """Yield one ``_PARTIAL_AGGREGATE_SCHEMA`` row per node, aggregating bottom-up."""
    for node in reversed(nodes):
        if node.is_handover:
            yield *node.key, None, node.depth, None, 0, node.children, 0, 0, []
            continue
        for segment in node.stops:
            # Account for the rest of the conversation, which is traversed in later segments.
            node.leaves += segment["owns_leaf"]
            node.saved += max(
                segment["shared_tokens"] - node.tokens_above - node.tokens, 0
            )
        conv_id = node.first["conv_id"]
        fork_depth = node.first["fork_depth"]
        is_owner = node.depth >= fork_depth
        node.saved += (node.members - is_owner) * node.tokens
        if node.parent:
            node.parent.children += is_owner
            node.parent.leaves += node.leaves
            node.parent.saved += node.saved
        parent_id = (
            node.first["fork_parent"]
            if node.depth == fork_depth
            else conv_id if is_owner else None
        )
        end_ids = [segment["conv_id"] for segment in node.stops if segment["last"]]
        yield *node.key, conv_id, node.depth, parent_id, node.members, node.children, node.leaves, node.saved, end_ids
