"""Rank scored candidates within each group by cost, breaking ties by genes and then ``candidate_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.functions.genes import narrow_genes_type
from flockplan.operators.ordering import (
    ROW_NUMBER,
    select_with_shard,
    with_running_totals_skewed,
)
from flockplan.settings import TripRules

RANK_ORDER = ("cost", "genes", "candidate_id")
BEST_CANDIDATE_AGG = f"min(struct({', '.join(RANK_ORDER)}))"


def rank_candidates(
    scored: DataFrame,
    unscored: DataFrame | None = None,
    rules: TripRules | None = None,
    complete: bool = False,
) -> DataFrame:
    """Assign each candidate a 1-based ``rank_no`` within its group. Large populations are split across tasks.

    Pass the ``unscored`` candidates to avoid rescoring them just to count them. Set ``complete`` if they are
    exactly the DataFrame passed to ``schedule_cost``; this avoids a shuffle when no group is large. Pass the
    ``rules`` used for scoring to shuffle the genes as a narrower type.
    """
    input_type = dict(scored.dtypes)["genes"]
    shuffle_type = input_type if rules is None else narrow_genes_type(rules.max_options)
    narrowed = select_with_shard(scored, "group_id", *RANK_ORDER).withColumn(
        "genes", F.col("genes").cast(shuffle_type)
    )
    ranked = with_running_totals_skewed(
        narrowed, ["group_id"], RANK_ORDER, {"rank_no": ROW_NUMBER}, unscored, complete
    )
    return ranked.withColumns(
        {"genes": F.col("genes").cast(input_type), "rank_no": F.expr("rank_no + 1")}
    )


def select_elite(scored: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` candidates per group with their ``rank_no``.

    Spark also applies the limit before the shuffle, so this scales to large populations.
    """
    rank_no = F.expr(
        f"row_number() OVER (PARTITION BY group_id ORDER BY {', '.join(RANK_ORDER)})"
    )
    return scored.withColumn("rank_no", rank_no).filter(f"rank_no <= {count:d}")


def best_candidate(scored: DataFrame) -> DataFrame:
    """Return each group's lowest-cost candidate as ``group_id, cost, genes, candidate_id``."""
    return (
        scored.groupBy("group_id")
        .agg(F.expr(f"{BEST_CANDIDATE_AGG} AS best"))
        .select("group_id", "best.*")
    )
