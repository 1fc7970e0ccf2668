"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed partition only if both sides of the join were just shuffled and
nothing downstream relies on the join's partitioning. Most joins here follow or feed an aggregation, so
they are salted explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.functions.names import unused_column_name
from flockplan.session import materialize, task_count

SHARD = "_shard"
# Keys above this row count are worth salting. Several shards per task smooth out uneven hash distribution.
ROWS_PER_SHARD = 2_000
SHARDS_PER_TASK = 4
BROADCAST_BYTES = 32 << 20
MAX_BUCKETS = 1 << 16
_ANY_SHARD = 2**31 - 1
_BYTES = "coalesce(sum(32 + octet_length(to_json(struct(*)))), 0)"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
    keep_shard: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting hot keys to distribute their rows across tasks.

    The result matches a plain join, regardless of column names. Only lookup rows for hot keys are replicated.

    Args:
        rows: The side whose keys may be skewed.
        lookup: The side with few rows per key. It may be large; for a small one see :func:`broadcast_or_salted_join`.
        on: The join key columns.
        spread_by: Columns of ``rows`` that vary within a key, hashed to compute the salt.
        how: ``inner`` or ``left``.
        hot: The output of :func:`find_hot_keys` on a cheaper table with the same skew, if ``rows`` is too
            expensive to compute twice. Affects only the partition balance, never the result.
        keep_shard: Keep the salt as ``SHARD``, replacing any column of that name. Grouping by it and the join key
            needs no further shuffle.
        partitions: The number of join partitions. By default Spark chooses it.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    on = list(on)
    shard_col = unused_column_name(SHARD, rows, lookup)
    count_col = unused_column_name("_shards", rows, lookup)
    hot = F.broadcast(
        (find_hot_keys(rows, on) if hot is None else hot).toDF(*on, count_col)
    )

    # Null keys never match, so they can go to any shard.
    null_key_sql = " OR ".join(f"{key} IS NULL" for key in on)
    shard_count_sql = f"IF({null_key_sql}, {_ANY_SHARD}, coalesce({count_col}, 1))"
    salted = rows.join(hot, on, "left").selectExpr(
        f"* EXCEPT ({count_col})",
        f"int(pmod(xxhash64({', '.join(spread_by)}), {shard_count_sql})) AS {shard_col}",
    )
    replicated = lookup.join(hot, on, "left").selectExpr(
        f"* EXCEPT ({count_col})",
        f"explode(sequence(0, coalesce({count_col}, 1) - 1)) AS {shard_col}",
    )
    if partitions:
        salted, replicated = (
            side.repartition(partitions, *on, shard_col)
            for side in (salted, replicated)
        )
    # Force a sort-merge join: a broadcast join would skip the shuffle and leave the skewed partitions as they are.
    joined = salted.join(replicated.hint("merge"), [*on, shard_col], how)
    if not keep_shard:
        return joined.drop(shard_col)
    return (
        joined
        if shard_col == SHARD
        else joined.drop(SHARD).withColumnRenamed(shard_col, SHARD)
    )


def find_hot_keys(
    rows: DataFrame, on: Sequence[str], counted_in: str | None = None
) -> DataFrame:
    """Return the most frequent keys above the salting threshold, with their shard counts.

    The result has at most ``SHARDS_PER_TASK`` keys per task, regardless of data size, so it can be
    broadcast. Any key beyond that limit holds only a fraction of the average rows per task.

    If ``rows`` is already aggregated to one row per key, ``counted_in`` names the row count column.
    """
    limit = SHARDS_PER_TASK * task_count(rows.sparkSession)
    count_col = counted_in or unused_column_name("_shards", rows)
    key_counts = (
        rows
        if counted_in
        else rows.groupBy(*on).agg(F.expr(f"count(*) AS {count_col}"))
    )
    return (
        key_counts.filter(f"{count_col} > {ROWS_PER_SHARD}")
        .orderBy(F.desc(count_col), *on)
        .limit(limit)
        .selectExpr(
            *on,
            f"int(least(ceil({count_col} / {ROWS_PER_SHARD}), {limit})) AS {count_col}",
        )
    )


def is_balanced(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Count rows per key and return whether the largest count fits in one shard or the average rows per task."""
    count_col = unused_column_name("_rows", rows)
    key_counts = rows.groupBy(*keys).agg(F.expr(f"count(*) AS {count_col}"))
    [(max_count, total)] = key_counts.selectExpr(
        f"coalesce(max({count_col}), 0)", f"coalesce(sum({count_col}), 0)"
    ).collect()
    return max_count <= max(ROWS_PER_SHARD, total / task_count(rows.sparkSession))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the broadcast size of the materialized ``rows`` in bytes; 0 if empty."""
    [(size,)] = rows.selectExpr(_BYTES).collect()
    return size


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    size: int,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the ``size`` of ``lookup`` is within ``BROADCAST_BYTES``, otherwise a salted join."""
    if size <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(on), how)
    return lookup_join(rows, lookup, on, spread_by, how)


class SizedLookup:
    """A lookup table that is materialized and sized once. ``is_small`` indicates whether joins can broadcast it."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = materialize(rows)
        self.is_small = estimate_size_bytes(self.rows) <= BROADCAST_BYTES


def bucket_sql(columns: Sequence[str], count: int) -> str:
    """Build SQL that hashes a key into one of ``count`` buckets, independent of integer type width."""
    return f"int(pmod(xxhash64({', '.join(f'string({column})' for column in columns)}), {count:d}))"


class KeySet:
    """The distinct ``keys`` of a DataFrame, such as an update batch, used to filter much larger tables.

    The keys are materialized and sized once. Up to ``BROADCAST_BYTES`` they are broadcast, so the large
    tables are only scanned; above that a shuffle join is used.

    With ``find_hot``, the same pass counts rows per key, and ``hot`` holds the output of :func:`find_hot_keys`.
    """

    def __init__(
        self, rows: DataFrame, on: Sequence[str], find_hot: bool = False
    ) -> None:
        self.on = list(on)
        if find_hot:
            count_col = unused_column_name("_rows", rows)
            key_counts = materialize(
                rows.groupBy(*on).agg(F.expr(f"count(*) AS {count_col}"))
            )
            self.keys = key_counts.select(*on)
            self.hot = find_hot_keys(key_counts, on, counted_in=count_col)
        else:
            self.keys = materialize(rows.select(*on).distinct())
            self.hot = None
        buckets_sql = f"collect_set({bucket_sql(on, MAX_BUCKETS)})"
        [(self._size, self._buckets)] = self.keys.selectExpr(
            _BYTES, buckets_sql
        ).collect()

    def buckets(self, count: int) -> list[int]:
        """Return the hash buckets containing the keys. ``count`` must be a power of two up to ``MAX_BUCKETS``."""
        return sorted({bucket % count for bucket in self._buckets})

    def pick(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Filter ``rows`` to exactly those with a matching key. ``spread_by`` is as in :func:`lookup_join`."""
        return broadcast_or_salted_join(rows, self.keys, self._size, self.on, spread_by)

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Prefilter ``rows`` by key ahead of a join, but only if the keys can be broadcast to avoid a shuffle."""
        return (
            rows.join(F.broadcast(self.keys), self.on, "left_semi")
            if self._size <= BROADCAST_BYTES
            else rows
        )
