"""Search statistics computed from the scored candidates of all groups (the output of ``schedule_cost``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.operators.ordering import (
    ROW_NUMBER,
    select_with_shard,
    with_running_totals_skewed,
)
from flockplan.operators.scoring import used_slots_sql
from flockplan.settings import DEFAULT_RULES, TripRules

# 2**14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
_HLL_LG_CONFIG_K = 14


def surcharge_summary(scored: DataFrame) -> DataFrame:
    """Count each group's candidates that need an extra rental day, and find the best cost with and without it."""
    is_surcharged = "latest_arrival > earliest_departure"
    return scored.groupBy("group_id").agg(
        F.expr("count(*) AS candidate_count"),
        F.expr(f"count_if({is_surcharged}) AS surcharged_count"),
        F.expr(f"min(IF({is_surcharged}, cost, NULL)) AS best_with"),
        F.expr(f"min(IF({is_surcharged}, NULL, cost)) AS best_without"),
    )


def population_stats(
    candidates: DataFrame, scored: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compute candidate validity, diversity and cost statistics per ``group_id``, including unplannable groups."""
    candidate_counts = candidates.groupBy("group_id").agg(
        F.expr("count(*) AS candidate_count"),
        F.expr("count_if(genes IS NULL) AS void_count"),
    )
    valid_stats = scored.groupBy("group_id").agg(
        F.expr("count(*) AS valid_count"),
        F.expr(
            f"count(DISTINCT {used_slots_sql('genes', rules.layout)}) AS distinct_schedules"
        ),
        F.expr("min(cost) AS min_cost"),
        F.expr("max(cost) AS max_cost"),
        F.expr("avg(cost) AS mean_cost"),
        F.expr("stddev_pop(cost) AS stddev_cost"),
    )
    return candidate_counts.join(valid_stats, "group_id", "left").fillna(
        0, ["valid_count", "distinct_schedules"]
    )


def fare_wait_frontier(scored: DataFrame) -> DataFrame:
    """Return each group's Pareto frontier over ``money`` and ``wait``.

    Only the cheapest candidate per wait value can qualify. Each member waits less than two days, so the
    window's input is bounded by the group size rather than the number of candidates.
    """
    cheapest_per_wait = scored.groupBy("group_id", "wait").agg(
        F.expr("min(struct(fare + surcharge AS money, candidate_id)) AS best")
    )
    shorter_wait_window = "PARTITION BY group_id ORDER BY wait ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_prior_min = cheapest_per_wait.selectExpr(
        "*", f"min(best.money) OVER ({shorter_wait_window}) AS to_beat"
    )
    return with_prior_min.filter("to_beat IS NULL OR best.money < to_beat").select(
        "group_id", "best.money", "wait", "best.candidate_id"
    )


def cost_weight_sweep(
    scored: DataFrame, wait_pcts: Sequence[int] = (0, 25, 50, 100, 200, 400)
) -> DataFrame:
    """Return the best candidate per group and ``wait_pct``.

    ``wait_pct`` is the cost of one minute of waiting, as a percentage of one currency unit.
    """
    best_per_weight_sql = ", ".join(
        f"min(struct(100 * money + {pct:d} * wait AS weighted_cost, genes, candidate_id, "
        f"{pct:d} AS wait_pct, money, wait))"
        for pct in wait_pcts
    )
    priced = scored.selectExpr(
        "group_id", "candidate_id", "genes", "fare + surcharge AS money", "wait"
    )
    best_by_group = priced.groupBy("group_id").agg(
        F.expr(f"array({best_per_weight_sql}) AS winners")
    )
    return best_by_group.selectExpr("group_id", "inline(winners)").select(
        "group_id", "wait_pct", "candidate_id", "money", "wait", "weighted_cost"
    )


def best_cost_history(
    scored: DataFrame, unscored: DataFrame | None = None, complete: bool = False
) -> DataFrame:
    """Return the candidates that lowered their group's best cost, evaluated in ``created_at`` order.

    Pass the ``unscored`` candidates to avoid rescoring them just to count them. Set ``complete`` if they are
    exactly the DataFrame passed to ``schedule_cost``; this avoids a shuffle when no group is large.
    """
    attempts = with_running_totals_skewed(
        select_with_shard(scored, "candidate_id", "group_id", "created_at", "cost"),
        keys=["group_id"],
        order=["created_at", "candidate_id"],
        totals={"earlier": ROW_NUMBER, "best_before": ("min", "cost")},
        sizes_from=unscored,
        complete=complete,
    )
    return attempts.filter("best_before IS NULL OR cost < best_before").selectExpr(
        "candidate_id",
        "group_id",
        "earlier + 1 AS attempt_no",
        "cost",
        "best_before - cost AS improvement",
    )


def cost_quantiles(
    scored: DataFrame,
    percents: Sequence[int] = (10, 50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate cost quantiles ``p10``, ``p50``, ... per group size, with relative rank error ``1 / accuracy``."""
    fractions_sql = ", ".join(f"{percent / 100}D" for percent in percents)
    aggregated = scored.groupBy("group_size").agg(
        F.expr("count(*) AS candidate_count"),
        F.expr(
            f"percentile_approx(cost, array({fractions_sql}), {accuracy:d}) AS quantiles"
        ),
    )
    quantile_exprs = [
        f"quantiles[{index}] AS p{percent:d}" for index, percent in enumerate(percents)
    ]
    return aggregated.selectExpr("group_size", "candidate_count", *quantile_exprs)


def explored_schedules(
    scored: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the daily and cumulative number of distinct schedules evaluated."""
    daily_sketches = scored.groupBy(F.expr("to_date(created_at) AS created_day")).agg(
        F.expr("count(*) AS candidate_count"),
        F.expr(
            f"hll_sketch_agg(xxhash64(group_id, {used_slots_sql('genes', rules.layout)}), {_HLL_LG_CONFIG_K}) AS sketch"
        ),
    )
    # An unpartitioned window is safe here: its input is one small sketch per calendar day.
    return daily_sketches.selectExpr(
        "created_day",
        "candidate_count",
        "hll_sketch_estimate(sketch) AS day_schedules",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY created_day)) AS total_schedules",
    )
