"""Weighted mixing of data sources, using only DataFrame functions.

Each source's documents are hashed into blocks. Sampling the blocks in random order, one epoch at a time,
until the source's target is met determines its exact block quota. A binary tree over the output shards
splits the quotas at each node by multivariate hypergeometric sampling, so that every shard gets the same
number of blocks, distributed as in a global shuffle. Each shard then takes its own range of every
source's sampled blocks and shuffles its documents locally. No global sort is needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockplan.functions.names import unused_column_name
from flockplan.llm.frames import word_count
from flockplan.operators.ordering import ROW_NUMBER, with_running_totals
from flockplan.operators.skew import (
    BROADCAST_BYTES,
    estimate_size_bytes,
    broadcast_or_salted_join,
)
from flockplan.session import materialize, task_count

# Each tree node is a single row with a quota per source. Above this many sources, multiple trees are used.
SOURCES_PER_TREE = 512
_LEVELS_PER_STAGE = 6


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum ``size`` (default: word count of ``text``) per ``source`` as ``source_size``. Null is a valid source."""
    return docs.groupBy("source").agg(
        F.sum(_size_or_word_count(size)).alias("source_size")
    )


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weight`` round-robin from ``weights`` to one row per source, in code point order with nulls last."""
    partition_col, is_null_col, row_number_col = (
        unused_column_name(stem, sources) for stem in ("_all", "_unnamed", "_number")
    )
    keyed = materialize(sources).selectExpr(
        "*", f"0 AS {partition_col}", f"source IS NULL AS {is_null_col}"
    )
    numbered = with_running_totals(
        keyed, [partition_col], [is_null_col, "source"], {row_number_col: ROW_NUMBER}
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col(row_number_col) % len(weights)).cast("int")
    ]
    return numbered.withColumn("weight", weight).drop(
        partition_col, is_null_col, row_number_col
    )


def source_targets(
    sources: DataFrame, share: float = 1.0, max_repeats: int = 1
) -> DataFrame:
    """Add each source's ``target`` size for a mix that is ``share`` times the total source size.

    Targets are proportional to the weights, capped at ``max_repeats`` times the source's size. The excess is
    redistributed to the other sources by weight until none exceeds its cap. A source with a null or non-positive
    weight gets a target of 0, and if all others reach their caps, the mix is smaller than requested.

    Args:
        sources: One row per source, with ``source_size`` and ``weight``.
    """
    sources = materialize(sources)
    weight = F.greatest("weight", F.lit(0.0))
    cap = max_repeats * F.col("source_size").cast("double")
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        remaining_size = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        [next_scale] = sources.select(
            F.try_divide(remaining_size, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale


def mix_sources(
    docs: DataFrame,
    targets: DataFrame,
    size: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
    shards: int | None = None,
    docs_per_block: int = 64,
    seed: int = 0,
    position_columns: bool = True,
) -> DataFrame:
    """Sample whole documents from each source to reach its target size, and shuffle them into shards.

    No document is repeated until every document in its source has been sampled once. A source's last block is
    trimmed to within half a document of the target. The sample depends only on the data and the seed, never
    on the partitioning or the number of shards.

    Null is a valid source. Documents with a zero or null size, and sources without a target, are never
    sampled. Rows with the same ``source`` and ``identity`` are sampled together, and each counts towards the
    target. Texts are never truncated. Empty input returns an empty mix.

    Args:
        docs: DataFrame with a ``source`` column.
        targets: One row per ``source``, with its ``target``; see :func:`source_targets`.
        size: Expression for the size of a row. Defaults to the word count of ``text``.
        identity: Columns hashed to form a row's sampling key.
        shards: Number of output shards. Defaults to one per task.
        docs_per_block: Average number of documents assigned to a shard as one block.
        seed: Random seed for sampling and shuffling.
        position_columns: Whether to add ``copy`` (0 the first time a row is sampled) and ``shard``, replacing
            any existing columns with those names. All other columns pass through unchanged.

    Returns:
        Each row of ``docs`` as many times as it is sampled. Partition ``i`` holds shard ``i``, in shuffled order.
    """
    shards = task_count(docs.sparkSession) if shards is None else shards
    if shards < 1 or docs_per_block < 1:
        raise ValueError("shards and docs_per_block must be positive")
    unit_hash = F.xxhash64(F.lit(seed), *identity)
    doc_sizes = docs.select(
        _source_join_key().alias("source"),
        unit_hash.alias("unit"),
        _size_or_word_count(size).alias("size"),
    )
    units = materialize(
        doc_sizes.filter("size > 0")
        .groupBy("source", "unit")
        .agg(F.sum("size").alias("size"))
    )

    sources = materialize(
        units.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.count("*") / docs_per_block).alias("blocks"),
        )
        .join(
            targets.filter("target > 0").select(
                _source_join_key().alias("source"), "target"
            ),
            "source",
        )
    )
    sources_bytes = estimate_size_bytes(sources)
    enriched_units = broadcast_or_salted_join(
        units, sources, sources_bytes, ["source"], ["unit"]
    )
    sampled_blocks = materialize(
        _sample_blocks(
            enriched_units.withColumn("block", F.pmod("unit", "blocks")), seed
        )
    )
    quotas = sampled_blocks.groupBy("source").agg(F.count("*").alias("quota"))
    shard_assignments = split_quotas(quotas, shards, seed).selectExpr(
        "source", "shard", "explode(sequence(first, first + quota - 1)) AS draw"
    )
    plan = materialize(
        sampled_blocks.join(shard_assignments, ["source", "draw"]).select(
            "source", "block", "copy", "shard", "only"
        )
    )

    # Full document rows are only needed from here on. Temporary columns must not collide with the caller's.
    temp_names = {
        name: unused_column_name(f"_{name}", docs)
        for name in (*plan.columns, "unit", "blocks")
    }
    temp_cols = {name: F.col(temp_name) for name, temp_name in temp_names.items()}
    keyed_docs = docs.withColumns(
        {temp_names["source"]: _source_join_key(), temp_names["unit"]: unit_hash}
    ).filter(_has_positive_size(size))
    block_counts = sources.select("source", "blocks").withColumnsRenamed(temp_names)
    keyed_docs = broadcast_or_salted_join(
        keyed_docs,
        block_counts,
        sources_bytes,
        [temp_names["source"]],
        [temp_names["unit"]],
    )
    # Blocks are evenly sized, so the join needs no salting even if the plan is too large to broadcast.
    plan = F.broadcast(plan) if estimate_size_bytes(plan) <= BROADCAST_BYTES else plan
    return (
        keyed_docs.withColumn(
            temp_names["block"], F.pmod(temp_cols["unit"], temp_cols["blocks"])
        )
        .join(
            plan.withColumnsRenamed(temp_names),
            [temp_names["source"], temp_names["block"]],
        )
        .filter(
            temp_cols["only"].isNull()
            | F.array_contains(temp_cols["only"], temp_cols["unit"])
        )
        .repartitionById(shards, temp_cols["shard"])
        .sortWithinPartitions(
            F.xxhash64(temp_cols["unit"], temp_cols["copy"], temp_cols["source"])
        )
        .withColumns(
            {"copy": temp_cols["copy"], "shard": temp_cols["shard"]}
            if position_columns
            else {}
        )
        .drop(*temp_names.values())
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Split each source's quota across ``shards``, simulating a global shuffle followed by an even split.

    Only counts are processed, so the cost scales with sources times shards rather than with the quotas.

    Args:
        quotas: One row per ``source``, with a positive integer ``quota``.

    Returns:
        ``source, shard, first, quota``: the shard is assigned ``quota`` of the source's draws, starting at
        index ``first``. A source's ranges are disjoint and cover its quota exactly.
    """
    n_trees = max(math.ceil(quotas.count() / SOURCES_PER_TREE), 1)
    entry = F.struct(
        "source",
        F.lit(0).cast("long").alias("first"),
        F.col("quota").cast("long").alias("quota"),
    )
    nodes = (
        quotas.groupBy(F.pmod(F.xxhash64("source"), F.lit(n_trees)).alias("tree"))
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.sum("quota").alias("total"),
        )
        .selectExpr("tree", "0 AS low", f"{shards:d} AS high", "total", "entries")
    )
    for level in range((shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(task_count(quotas.sparkSession), "tree", "low")
        nodes = _split_nodes(nodes, seed)
    # Rounding favours the same shards in every tree, so offset shard ids by the tree index to avoid skew.
    leaves = nodes.selectExpr(
        f"int((low + tree) % {shards:d}) AS shard", "inline(entries)"
    )
    return leaves.select("source", "shard", "first", "quota")


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node into two children, each covering half of its shard range ``[low, high)``."""
    # For each source in turn, sample its share of the left child's unfilled quota from the remaining population.
    salt = f"{seed:d}, low, high, entry.source"
    sampled_count = _hypergeometric_sql("urn.balls", "entry.quota", "urn.draws", salt)
    left_quotas = f"""
        aggregate(
            entries,
            named_struct('balls', total, 'draws', left_total, 'drawn', CAST(array() AS array<bigint>)),
            (urn, entry) -> transform(
                array({sampled_count}),
                count -> named_struct(
                    'balls', urn.balls - entry.quota,
                    'draws', urn.draws - count,
                    'drawn', concat(urn.drawn, array(count))))[0],
            urn -> urn.drawn)"""

    def build_child_sql(low: str, high: str, total: str, first: str, quota: str) -> str:
        entry = (
            f"named_struct('source', entry.source, 'first', {first}, 'quota', {quota})"
        )
        entries = f"filter(zip_with(entries, left_quotas, (entry, drawn) -> {entry}), entry -> entry.quota > 0)"
        return f"named_struct('low', {low}, 'high', {high}, 'total', {total}, 'entries', {entries})"

    left = build_child_sql("low", "middle", "left_total", "entry.first", "drawn")
    right = build_child_sql(
        "middle",
        "high",
        "total - left_total",
        "entry.first + drawn",
        "entry.quota - drawn",
    )
    return (
        nodes.selectExpr("*", "int((low + high) DIV 2) AS middle")
        .selectExpr("*", "total * (middle - low) DIV (high - low) AS left_total")
        .selectExpr("*", f"{left_quotas} AS left_quotas")
        .selectExpr("tree", f"inline(array({left}, {right}))")
        .filter("total > 0")
    )


def _hypergeometric_sql(population: str, successes: str, draws: str, salt: str) -> str:
    """Build a SQL expression that samples from a hypergeometric distribution.

    The expression iterates over the possible counts, derives each probability from the previous one, and selects
    one count by weighted reservoir sampling. Counts more than ``10 * stddev + 10`` from the mean are skipped
    because their probability is below the resolution of a 53-bit random number.
    """
    mean = f"({draws} * ({successes} / {population}))"
    max_deviation = f"(10 + 10 * sqrt({mean} * (1 - {successes} / {population}) * (1 - {draws} / {population})))"
    lower_bound = f"greatest(0, {draws} + {successes} - {population}, floor({mean} - {max_deviation}))"
    upper_bound = f"least({draws}, {successes}, ceil({mean} + {max_deviation}))"
    uniform = f"shiftrightunsigned(xxhash64({salt}, k), 11) / {2**53}D"
    pmf_ratio = f"({successes} - k) / (k + 1) * ({draws} - k) / ({population} - {successes} - {draws} + k + 1)"
    return f"""
        aggregate(
            sequence({lower_bound}, {upper_bound}),
            named_struct('weight', 1D, 'before', 0D, 'kept', 0L),
            (walk, k) -> named_struct(
                'weight', walk.weight * {pmf_ratio},
                'before', walk.before + walk.weight,
                'kept', IF({uniform} * (walk.before + walk.weight) < walk.weight, k, walk.kept)),
            walk -> walk.kept)"""


def _sample_blocks(units: DataFrame, seed: int) -> DataFrame:
    """Sample blocks to meet each target, indexed from 0 by ``draw``. ``only`` lists a trimmed last block's units."""
    blocks = (
        units.groupBy("source", "block", "source_size", "target")
        .agg(F.sum("size").alias("size"))
        .selectExpr(
            "*", "explode(sequence(0, int(ceil(target / source_size)) - 1)) AS copy"
        )
        .selectExpr("*", f"xxhash64({seed:d}, source, block, copy) AS place")
    )
    totals = {"draw": ROW_NUMBER, "before": ("sum", "size")}
    ordered = with_running_totals(
        materialize(blocks), ["source"], ["copy", "place", "block"], totals
    )
    sampled_blocks = ordered.filter("before < target").withColumn(
        "room", F.expr("target - before")
    )
    trimmed_blocks = (
        units.select("source", "block", F.struct("unit", "size").alias("unit"))
        .join(sampled_blocks.filter("size > room"), ["source", "block"])
        .groupBy("source", "block", "copy", "draw", "size", "room")
        .agg(F.sort_array(F.collect_list("unit")).alias("units"))
        # Approach the target from below by adding units and from above by removing them, then keep the closer result.
        .withColumn("taken", _first_fit(F.col("units"), F.col("room")))
        .withColumn("left_out", _first_fit(F.reverse("units"), F.expr("size - room")))
        .selectExpr(
            "source",
            "block",
            "copy",
            "draw",
            "IF(taken.room <= left_out.room, taken.units, array_except(units.unit, left_out.units)) AS only",
        )
    )
    full_blocks = sampled_blocks.filter("size <= room").select(
        "source", "block", "copy", "draw"
    )
    return full_blocks.unionByName(trimmed_blocks, allowMissingColumns=True)


def _first_fit(units: Column, capacity: Column) -> Column:
    """Greedily select units that fit, returning the selected ``units`` and the remaining capacity as ``room``."""

    def make_state(remaining: Column, selected: Column) -> Column:
        return F.struct(remaining.cast("double").alias("room"), selected.alias("units"))

    def add_if_fits(acc: Column, unit: Column) -> Column:
        updated = make_state(
            acc["room"] - unit["size"], F.concat(acc["units"], F.array(unit["unit"]))
        )
        return F.when(unit["size"] <= acc["room"], updated).otherwise(acc)

    return F.aggregate(
        units, make_state(capacity, F.array().cast("array<bigint>")), add_if_fits
    )


def _source_join_key() -> Column:
    """Encode ``source`` as a null-safe join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _size_or_word_count(size: Column | None) -> Column:
    return (
        word_count("text") if size is None else F.coalesce(size.cast("long"), F.lit(0))
    )


def _has_positive_size(size: Column | None) -> Column:
    """Check whether a row's size is positive. For the default word count, finding the first word is enough."""
    return (
        F.col("text").rlike(r"[^\x20\x09-\x0D]")
        if size is None
        else _size_or_word_count(size) > 0
    )
