"""An exact prefix-filtering index for texts that overlap too much for MinHash to separate, such as templated pages.

Shingles are ordered by document frequency within these texts, rarest first. Two similar sets share most of their
shingles, so their first shared shingle falls in a short prefix of both, and in an even shorter prefix of the smaller
set (Xiao et al., 2008). Only prefix shingles get postings. Template shingles sort last, so they get postings only for
texts with so little unique content that they could actually match on the template.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.llm.batches import batched_udf
from flockplan.llm.frames import materialize_to_parquet
from flockplan.llm.minhash import SHINGLE_BATCH_BYTES, SimilarityConfig, shingle_hashes
from flockplan.operators.skew import broadcast_or_salted_join

_BYTES_PER_COUNT = 48
_PREFIX_SHINGLE_SCHEMA = (
    "node bigint, size bigint, bucket bigint, common boolean, commoner bigint"
)


def build_rare_shingle_postings(
    texts: DataFrame, similarity: SimilarityConfig, max_common: int = 1 << 17
) -> DataFrame:
    """Build posting lists from ``node, text`` rows so every similar pair shares one, with its smaller text ``indexed``.

    Hash collisions can add candidate pairs but never drop one. Up to ``max_common`` of the most frequent shingles are
    sent to every task, so most template shingles are never joined or shuffled. This doesn't affect the result.

    Returns:
        ``bucket``, the posting list's shingle hash; ``node``; ``rest``, the node's suffix length starting at that
        shingle; ``indexed``; and ``leads``, which flags the smallest indexed text in the list.
    """
    percent = similarity.percent
    shingle_udf = batched_udf(
        partial(shingle_hashes, similarity.shingle_words),
        "array<bigint>",
        SHINGLE_BATCH_BYTES,
    )
    shingle_sets = materialize_to_parquet(
        texts.select("node", shingle_udf("text").alias("shingles")), "shingle-sets"
    )
    counts = (
        shingle_sets.selectExpr("explode(shingles) AS bucket").groupBy("bucket").count()
    )
    counts = materialize_to_parquet(counts.filter("count > 1"), "shingle-counts")
    candidates = shingle_sets.mapInArrow(
        partial(_prefix_shingles, _most_frequent_shingles(counts, max_common), percent),
        _PREFIX_SHINGLE_SCHEMA,
    )

    # Rank by descending frequency so that shingles occurring in only one text can be skipped.
    shared_shingles = broadcast_or_salted_join(
        candidates,
        counts,
        _BYTES_PER_COUNT * counts.count(),
        ["bucket"],
        spread_by=["node"],
    )
    rank_sql = "IF(common, 1, row_number() OVER (PARTITION BY node, common ORDER BY count DESC, bucket))"
    prefixes = shared_shingles.selectExpr(
        "bucket", "node", "size", f"commoner + {rank_sql} AS rest"
    )
    prefixes = prefixes.filter(f"100 * rest >= {percent} * size")
    indexed_sql = f"{100 + percent} * rest >= {2 * percent} * size AS indexed"
    prefixes = materialize_to_parquet(
        prefixes.selectExpr("*", indexed_sql), "shingle-prefixes"
    )

    leaders = prefixes.groupBy("bucket").agg(
        F.expr("min(IF(indexed, struct(size, node), NULL)) AS leader"),
        F.expr("count(*) AS members"),
    )
    leaders = materialize_to_parquet(
        leaders.filter("members > 1 AND leader IS NOT NULL").drop("members"),
        "shingle-leaders",
    )
    postings = broadcast_or_salted_join(
        prefixes,
        leaders,
        _BYTES_PER_COUNT * leaders.count(),
        ["bucket"],
        spread_by=["node"],
    )
    # Positional filter: a suffix too short to match the smallest indexed text can't match a larger one either.
    pruned_postings = postings.filter(
        f"{100 + percent} * rest >= {percent} * (size + leader.size)"
    )
    return pruned_postings.selectExpr(
        "bucket", "node", "rest", "indexed", "node = leader.node AS leads"
    )


def _most_frequent_shingles(counts: DataFrame, limit: int) -> pa.Array:
    """Return all shingles that meet the lowest power-of-two count cutoff that fits ``limit``, most frequent first."""
    bit_length = F.expr("length(bin(count))")
    min_bits = 64
    for bits, n_shingles in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        if (limit := limit - n_shingles) < 0:
            break
        min_bits = bits
    frequent = (
        counts.filter(bit_length >= min_bits)
        .toArrow()
        .sort_by([("count", "descending"), ("bucket", "ascending")])
    )
    return frequent["bucket"].combine_chunks()


def _prefix_shingles(
    commonest: pa.Array, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate prefix shingles, each with the number of ``commonest`` shingles that follow it in its set."""
    for batch in batches:
        hashes = batch["shingles"].flatten()
        row_indices = batch["shingles"].value_parent_indices().to_numpy()
        ranks = pc.index_in(hashes, commonest).fill_null(len(commonest)).to_numpy()
        order = np.argsort(row_indices * (len(commonest) + 1) + ranks)
        is_common = ranks[order] < len(commonest)
        sizes = batch["shingles"].value_lengths().to_numpy().astype(np.int64)
        n_more_common = np.cumsum(is_common) - is_common
        n_more_common -= n_more_common[np.searchsorted(row_indices, row_indices)]
        candidate_indices = np.flatnonzero(
            ~is_common | (100 * (n_more_common + 1) >= percent * sizes[row_indices])
        )
        yield pa.record_batch(
            {
                "node": batch["node"].take(row_indices[candidate_indices]),
                "size": sizes[row_indices[candidate_indices]],
                "bucket": hashes.take(order[candidate_indices]),
                "common": is_common[candidate_indices],
                "commoner": n_more_common[candidate_indices],
            }
        )
