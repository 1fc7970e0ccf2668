"""Near-duplicate detection using circulant MinHash, LSH banding and exact verification.

1. Identical texts are deduplicated into one node, which is hashed into one bucket per band.
2. Each bucket member is compared with the bucket's smallest node. This takes linear work and already connects
   most of any near-duplicate cluster, regardless of its size.
3. A bucket with many members outside its largest component is *crowded*, which is common for pages that share a
   template. All such buckets are replaced by the posting lists of one inverted index on their texts' rarest shingles.
4. Buckets and posting lists that still span several components are searched for connecting edges, in tiles of
   bounded size. Length, positional and parity bitmap filters prune pairs that can't reach the threshold, and each
   node emits only its top candidates. Buckets with truncated candidates are searched again with a higher limit.

The components therefore cover every near-duplicate pair that shares a bucket, even though pairs that are already
connected are skipped. Every edge is verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockplan.functions.names import unused_column_name
from flockplan.llm.batches import batch_ranges, batched_udf
from flockplan.llm.components import connected_components
from flockplan.llm.frames import filter_by_keys, materialize_to_parquet
from flockplan.llm.minhash import (
    SHINGLE_BATCH_BYTES,
    ParityBitmaps,
    SimilarityConfig,
    CirculantMinHasher,
    are_near_duplicates,
)
from flockplan.llm.rare_shingles import build_rare_shingle_postings
from flockplan.llm.words import counts_to_offsets
from flockplan.session import materialize

_SKETCH = "struct<n_shingles: bigint, buckets: array<bigint>, parity: binary>"
_MEMBER = ("bucket", "node", "rest", "indexed")
_FIRST_PARTNERS = 4
_PARTNER_GROWTH = 16
# Comparing this many members outside the largest component with the whole bucket costs about as much as indexing it.
_CROWDED_OUTSIDERS = 64
_PAIRS_PER_STEP = 1 << 17
_PROPOSALS = "a bigint, b bigint, held_back_in bigint"


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    page_rows: int = 1024,
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Every input row produces an output row, including duplicates, and texts are never truncated. A text that is
    null or has no words matches nothing, not even identical texts. Rows that share an id are distinguished
    by their text. Null ids sort last when choosing a group's smallest id. Other columns are
    ignored, and an empty input returns no rows.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        similarity: Settings that define a near duplicate.
        page_rows: Target page size; a tile holds about twice this many bucket members. Doesn't affect the result.

    Returns:
        ``doc_id``; ``n_shingles``; ``component_id``, the smallest id in the group; and ``kept``, which is true
        when ``doc_id`` equals ``component_id``.
    """
    return _assign_duplicate_groups(docs, similarity, page_rows).drop("digest", "stays")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    page_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all its columns.

    The retained row has the group's smallest id. Rows without words are deduplicated by id and text.
    """
    grouped = _assign_duplicate_groups(docs, similarity, page_rows)
    key_col = unused_column_name("_key", docs)
    key_counts = grouped.groupBy(
        _row_key(F.col("digest")).alias(key_col), "stays"
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT stays OR count > 1"))
    keyed_docs = docs.withColumn(key_col, _row_key(_text_digest()))
    # Most rows are in singleton groups and pass straight through. Only repeated rows need a shuffle.
    deduplicated = filter_by_keys(
        keyed_docs, duplicate_keys.select(key_col), [key_col], keep=False
    )
    repeated_keys = duplicate_keys.filter("stays").select(key_col)
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.union(
            filter_by_keys(keyed_docs, repeated_keys, [key_col]).dropDuplicates(
                [key_col]
            )
        )
    return deduplicated.drop(key_col)


def _text_digest() -> Column:
    """Return a 128-bit hash of the ``text`` column."""
    return F.substring(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)), 1, 16)


def _row_key(digest: Column) -> Column:
    return F.concat(
        digest, F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, page_rows: int
) -> DataFrame:
    """Return the :func:`near_duplicate_groups` columns plus ``digest`` and ``stays``, which flags id/text pairs to keep."""
    docs = docs.select("doc_id", _text_digest().alias("digest"), "text")
    sketch_udf = batched_udf(
        CirculantMinHasher(similarity).sketch, _SKETCH, SHINGLE_BATCH_BYTES
    )
    sketches = materialize_to_parquet(
        docs.select("doc_id", "digest", sketch_udf("text").alias("sketch")), "sketches"
    )
    nodes = materialize_to_parquet(
        sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.first("sketch").alias("sketch"))
        .select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "first_id",
            "sketch.*",
        ),
        "distinct-texts",
    )
    components = _find_components(
        nodes, docs.select("digest", "text"), similarity, page_rows
    )

    labelled_nodes = nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    representative_expr = F.expr(
        "min(struct(first_id IS NULL, first_id, digest)) AS first"
    )
    # Materialize the join inputs so AQE can split partitions skewed by a huge group or a heavily duplicated text.
    representatives = materialize(
        labelled_nodes.groupBy("component").agg(representative_expr)
    )
    representative_by_digest = materialize(
        labelled_nodes.join(representatives, "component").select("digest", "first")
    )
    return (
        sketches.select("doc_id", "digest", "sketch.n_shingles")
        .join(representative_by_digest, "digest")
        .selectExpr("*", "IF(n_shingles = 0, doc_id, first.first_id) AS component_id")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "component_id",
            "doc_id <=> component_id AS kept",
            "digest",
            "first",
        )
        .withColumn("stays", F.expr("kept AND digest = first.digest"))
        .drop("first")
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, page_rows: int
) -> DataFrame:
    """Return ``node, component`` for each node that is connected to a smaller node."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    members = materialize(
        filter_by_keys(node_buckets, shared_buckets.select("bucket"), ["bucket"]).join(
            shared_buckets.drop("members"), "bucket"
        )
    )
    candidate_nodes = materialize(
        nodes.select("node", "digest", "n_shingles", "parity").join(
            members.select("node").distinct(), "node"
        )
    )
    node_by_digest = candidate_nodes.select("digest", "node")
    texts = filter_by_keys(
        texts, node_by_digest.select("digest"), ["digest"]
    ).dropDuplicates(["digest"])
    texts = materialize_to_parquet(
        texts.join(node_by_digest, "digest").select("node", "text"), "candidate-texts"
    )

    leader_pairs = (
        members.filter("node != leader")
        .selectExpr("node AS a", "leader AS b")
        .distinct()
    )
    components = connected_components(
        _filter_verified_pairs(materialize(leader_pairs), texts, similarity)
    )

    def merge_components(
        components: DataFrame, members: DataFrame, partners: int
    ) -> tuple[DataFrame, DataFrame]:
        """Search unresolved ``members`` once; return the updated components and the buckets with truncated candidates."""
        tiles = _tiles(members.join(candidate_nodes.drop("digest"), "node"), page_rows)
        candidate_pairs = materialize(
            tiles.mapInArrow(
                partial(_generate_candidate_pairs, similarity.percent, partners),
                _PROPOSALS,
            )
        )
        edges = _filter_verified_pairs(
            materialize(candidate_pairs.select("a", "b").distinct()), texts, similarity
        )
        if not edges.isEmpty():
            components = connected_components(
                edges.union(components.select("node", "component"))
            )
        return (
            components,
            candidate_pairs.filter("held_back_in IS NOT NULL")
            .selectExpr("held_back_in AS bucket")
            .distinct(),
        )

    members = _unresolved_bucket_members(
        members.selectExpr("bucket", "node", "bigint(NULL) AS rest", "true AS indexed"),
        components,
    )
    crowded_members = members.filter(f"outsiders > {_CROWDED_OUTSIDERS}")
    if not crowded_members.isEmpty():
        crowded_texts = filter_by_keys(
            texts, materialize(crowded_members.select("node").distinct()), ["node"]
        )
        postings = materialize(build_rare_shingle_postings(crowded_texts, similarity))
        # As with buckets, comparing all members with one leader takes linear work and resolves most long posting lists.
        components, _ = merge_components(
            components,
            _unresolved_bucket_members(
                postings.withColumn("indexed", F.col("leads")), components
            ),
            1,
        )
        uncrowded_members = members.filter(f"outsiders <= {_CROWDED_OUTSIDERS}")
        members = _unresolved_bucket_members(
            uncrowded_members.select(*_MEMBER).union(postings.select(*_MEMBER)),
            components,
        )

    partners = _FIRST_PARTNERS
    while not members.isEmpty():
        components, pending_buckets = merge_components(components, members, partners)
        if pending_buckets.isEmpty():
            break
        members = _unresolved_bucket_members(
            filter_by_keys(members, pending_buckets, ["bucket"]), components
        )
        partners *= _PARTNER_GROWTH
    return components


def _filter_verified_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter the materialized ``pairs`` to those with near-duplicate texts. AQE handles skew from high-degree nodes."""
    if pairs.isEmpty():
        return pairs
    joined = pairs
    for side in ("a", "b"):
        side_texts = texts.selectExpr(f"node AS {side}", f"text AS text_{side}")
        joined = joined.join(
            filter_by_keys(side_texts, pairs.select(side), [side]).hint("merge"), side
        )
    return materialize(
        joined.mapInArrow(
            partial(_verify_pair_batches, similarity), "a bigint, b bigint"
        )
    )


def _verify_pair_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair_bytes = pc.add(
            pc.binary_length(batch["text_a"]), pc.binary_length(batch["text_b"])
        ).to_numpy()
        for row_slice in batch_ranges(pair_bytes, SHINGLE_BATCH_BYTES):
            pairs = batch[row_slice]
            yield pairs.select(["a", "b"]).filter(
                are_near_duplicates(similarity, pairs["text_a"], pairs["text_b"])
            )


def _unresolved_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of buckets that span several components. Only pairs with an ``indexed`` member need comparing.

    ``side`` is the member's component, or -1 for the bucket's largest. ``insiders`` and ``outsiders`` count the members
    inside and outside the largest component; ``indexed_insiders`` and ``indexed_outsiders`` count the indexed ones.
    """
    labelled_members = materialize(
        members.select(*_MEMBER)
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    bucket_stats = materialize(
        labelled_members.groupBy("bucket", "component")
        .agg(F.expr("count(*) AS size"), F.expr("count_if(indexed) AS listed"))
        .groupBy("bucket")
        .agg(
            F.expr("sum(size) AS size"),
            F.expr("sum(listed) AS listed"),
            F.expr("max(struct(size, component, listed)) AS top"),
        )
        .filter("size > top.size")
    )
    return materialize(
        labelled_members.join(bucket_stats, "bucket").selectExpr(
            *_MEMBER,
            "IF(component = top.component, -1, component) AS side",
            "top.size AS insiders",
            "top.listed AS indexed_insiders",
            "size - top.size AS outsiders",
            "listed - top.listed AS indexed_outsiders",
        )
    )


def _tiles(members: DataFrame, page_rows: int) -> DataFrame:
    """Split buckets into ``bucket, members`` tiles, each pairing a page of probe rows with a page of target rows.

    Members outside the largest component probe all indexed members and, if indexed themselves, also the unindexed members
    of the largest component. That component never probes, so a huge cluster with a few other members takes linear work.
    """

    def tile_assignments_sql(
        pass_id: int, is_probe: bool, condition: str, own_count: str, other_count: str
    ) -> str:
        own_page = f"pmod(xxhash64(node), ceil(({own_count}) / {page_rows:d}))"
        tile_key = (
            f"array({pass_id}, {own_page}, page)"
            if is_probe
            else f"array({pass_id}, page, {own_page})"
        )
        other_pages = f"sequence(0, ({other_count} - 1) div {page_rows:d})"
        assignments = f"transform({other_pages}, page -> struct({tile_key} AS tile, {is_probe} AS asks))"
        return f"IF({condition} AND {other_count} > 0, {assignments}, array())"

    unindexed_insiders = "insiders - indexed_insiders"
    assignment_exprs = (
        tile_assignments_sql(
            0, True, "side >= 0", "outsiders", "indexed_insiders + indexed_outsiders"
        ),
        tile_assignments_sql(
            0, False, "indexed", "indexed_insiders + indexed_outsiders", "outsiders"
        ),
        tile_assignments_sql(
            1, True, "side >= 0 AND indexed", "indexed_outsiders", unindexed_insiders
        ),
        tile_assignments_sql(
            1,
            False,
            "side < 0 AND NOT indexed",
            unindexed_insiders,
            "indexed_outsiders",
        ),
    )
    member_struct = "struct(node, side, indexed, asks, n_shingles, coalesce(rest, n_shingles) AS rest, parity)"
    tiled_members = members.selectExpr(
        "*", f"inline(concat({', '.join(assignment_exprs)}))"
    )
    return (
        tiled_members.groupBy("bucket", "tile")
        .agg(F.expr(f"collect_list({member_struct}) AS members"))
        .drop("tile")
    )


def _generate_candidate_pairs(
    percent: int, partners: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``partners`` candidates per probe and tile, with the bucket in ``held_back_in`` if more remain."""
    for tiles in batches:
        members = tiles["members"].flatten()
        tile_ids = tiles["members"].value_parent_indices().to_numpy()
        *columns, parity = members.flatten()
        nodes, sides, is_indexed, is_probe, sizes, suffix_sizes = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        bitmaps = ParityBitmaps(parity)
        buckets = tiles["bucket"].to_numpy()[tile_ids]
        for probes, targets in _iter_tile_pairs(tile_ids, is_probe):
            # Indexed probes are paired in both directions, so keep only one. The positional filter then drops pairs
            # where either set has too few shingles remaining to reach the required overlap.
            is_eligible = np.where(
                is_indexed[probes],
                sides[targets] < sides[probes],
                sides[targets] != sides[probes],
            )
            is_eligible &= (100 + percent) * np.minimum(
                suffix_sizes[probes], suffix_sizes[targets]
            ) >= percent * (sizes[probes] + sizes[targets])
            probes = probes[is_eligible]
            targets = targets[is_eligible]
            # Two sets that differ in d shingles have Jaccard similarity (total - d) / (total + d).
            differences = bitmaps.least_differences(probes, targets)
            total = sizes[probes] + sizes[targets]
            candidate_indices = np.flatnonzero(
                100 * (total - differences) >= percent * (total + differences)
            )
            candidate_indices = candidate_indices[
                np.lexsort(
                    (
                        differences[candidate_indices] / total[candidate_indices],
                        probes[candidate_indices],
                    )
                )
            ]
            probes = probes[candidate_indices]
            targets = targets[candidate_indices]
            starts = np.searchsorted(probes, probes)
            ends = np.searchsorted(probes, probes, "right")
            truncated_buckets = pa.array(
                buckets[probes], mask=ends - starts <= partners
            )
            candidate_pairs = pa.record_batch(
                {
                    "a": nodes[probes],
                    "b": nodes[targets],
                    "held_back_in": truncated_buckets,
                }
            )
            yield candidate_pairs.filter(np.arange(len(probes)) - starts < partners)


def _iter_tile_pairs(
    tile_ids: np.ndarray, is_probe: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all probe/target pairs within each tile, in bounded batches of probes."""
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(~is_probe)
    starts = np.searchsorted(tile_ids[targets], tile_ids[probes])
    counts = np.searchsorted(tile_ids[targets], tile_ids[probes], "right") - starts
    for probe_slice in batch_ranges(counts, _PAIRS_PER_STEP):
        offsets = counts_to_offsets(counts[probe_slice])
        positions = np.arange(offsets[-1]) + np.repeat(
            starts[probe_slice] - offsets[:-1], counts[probe_slice]
        )
        yield np.repeat(probes[probe_slice], counts[probe_slice]), targets[positions]
