"""Validate, decode and score candidates (``candidate_id, group_id, genes``).

Candidates are shuffled once, for the join to their group's problem row. Scoring them, or exploding them
into travellers and their flights, runs in the same stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.functions.cost import (
    meeting_bounds,
    rental_surcharge,
    total_fare,
    total_wait,
)
from flockplan.functions.genes import narrow_genes_type
from flockplan.operators.problems import COST_COLUMNS, DETAIL_COLUMNS
from flockplan.operators.skew import SHARD, SHARDS_PER_TASK, find_hot_keys, lookup_join
from flockplan.session import task_count
from flockplan.settings import DEFAULT_RULES, Layout, TripRules

# Unique key of the filter_valid_candidates() output. Spark can group by it without another shuffle.
CANDIDATE_KEYS = ("candidate_id", "group_id", SHARD)

_WITHIN_LOWER_BOUND = "array_min(genes) >= 0"
_WITHIN_UPPER_BOUND = (
    "array_min(zip_with(genes, hi, (gene, top) -> (gene <= top) IS TRUE))"
)
_WITHIN_BOUNDS = f"{_WITHIN_LOWER_BOUND} AND {_WITHIN_UPPER_BOUND}"


def validate_candidates(candidates: DataFrame, problems: DataFrame) -> DataFrame:
    """Add a ``reason`` column stating why a candidate cannot be scored, or null if it is valid."""
    bounds = problems.select("group_id", "hi")
    return lookup_join(
        candidates, bounds, ["group_id"], spread_by=["candidate_id"], how="left"
    ).selectExpr(
        *candidates.columns,
        f"""CASE WHEN genes IS NULL THEN 'void'
                 WHEN hi IS NULL THEN 'no_plannable_group'
                 WHEN size(genes) != size(hi) THEN 'wrong_length'
                 WHEN ({_WITHIN_BOUNDS}) IS NOT TRUE THEN 'bad_gene' END AS reason""",
    )


def filter_valid_candidates(
    candidates: DataFrame,
    problems: DataFrame,
    genes_type: str | None = None,
    partitions: int | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Return the valid candidates, each joined to its group's problem row.

    If ``genes_type`` is given, genes are shuffled and returned as that type. It must be wide enough for the bounds
    ``hi``, so any gene that overflows it is already invalid. See :func:`lookup_join` for ``partitions`` and ``hot``.
    """
    hot = find_hot_keys(candidates, ["group_id"]) if hot is None else hot
    filtered = candidates.filter(_WITHIN_LOWER_BOUND)
    if genes_type:
        filtered = filtered.withColumn("genes", F.col("genes").try_cast(genes_type))
        problems = problems.withColumn("hi", F.col("hi").cast(genes_type))
    joined = lookup_join(
        filtered,
        problems,
        ["group_id"],
        spread_by=["candidate_id"],
        hot=hot,
        keep_shard=True,
        partitions=partitions,
    )
    return joined.filter(_WITHIN_UPPER_BOUND)


def option_columns_sql(layout: Layout, prefix: str = "") -> list[str]:
    """Return SQL that extracts ``out_option`` and ``return_option`` from ``genes`` for the member at ``pos``."""
    return [
        f"genes[{layout.stride} * pos] AS {prefix}out_option",
        f"genes[{layout.stride} * pos + 1] AS {prefix}return_option",
    ]


def used_slots_sql(array_sql: str, layout: Layout) -> str:
    """Return SQL that slices a per-gene array to the slots used by ``group_size`` travellers."""
    return f"slice({array_sql}, 1, {layout.stride} * (group_size - 1) + 2)"


def decode_candidates(
    candidates: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Explode valid candidates into one row per member, adding ``pos``, ``out_option`` and ``return_option``."""
    members = candidates.selectExpr(
        "*", "explode(sequence(0, int(size(genes) div 2) - 1)) AS pos"
    )
    return members.selectExpr("*", *option_columns_sql(rules.layout))


def selected_fields_sql(fields: Sequence[str], member: str = "") -> list[str]:
    """Return SQL that replaces arrays such as ``out_price`` with the element for the leg's selected option."""
    return [
        f"{field}{member}[{field.partition('_')[0]}_option] AS {field}"
        for field in fields
    ]


def resolve_legs(
    valid_candidates: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Explode :func:`filter_valid_candidates` output into one row per member, with ``origin`` and both flights.

    Each cost or detail column present in the input is replaced with that member's value.
    """
    flight_columns = [
        name
        for name in (*COST_COLUMNS, *DETAIL_COLUMNS)
        if name in valid_candidates.columns
    ]
    origin_exprs = (
        ["origins[pos] AS origin"] if "origins" in valid_candidates.columns else []
    )
    legs = decode_candidates(valid_candidates, rules).selectExpr(
        f"* EXCEPT ({', '.join(flight_columns)})",
        *origin_exprs,
        *selected_fields_sql(flight_columns, member="[pos]"),
    )
    return legs.drop("origins", "lo", "hi")


def aggregate_schedule_totals(
    legs: DataFrame, keys: Sequence[str], rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate travellers' flights into one row per schedule.

    Args:
        legs: One row per traveller, with the price and time columns in ``COST_COLUMNS``.
        keys: The columns that identify a schedule.
        rules: Defines the surcharge.

    Returns:
        The ``keys`` columns and ``fare, latest_arrival, earliest_departure, wait, surcharge, cost``.
    """
    return _with_cost(
        legs.groupBy(*keys).agg(total_fare(), *meeting_bounds(), total_wait()), rules
    )


def schedule_cost(
    candidates: DataFrame,
    problems: DataFrame,
    rules: TripRules = DEFAULT_RULES,
    keep_shard: bool = False,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Score the valid candidates, adding ``group_size`` and the columns of :func:`aggregate_schedule_totals`.

    Each candidate is scored within its own row. Exploding and regrouping by traveller would copy the full
    gene array to every traveller's row, which is quadratic in the group size.

    Genes account for most of a candidate's size, so they are shuffled as the narrowest type that fits
    ``rules``. These must be the same rules used to build ``problems``.

    With ``keep_shard``, the result includes ``SHARD``, and a window partitioned by it and ``group_id`` needs no
    shuffle. Candidates are then scored in smaller partitions to leave memory for that window's sort.

    Pass the ``hot`` groups from :func:`find_hot_keys` to avoid an extra scan to count the candidates.
    """
    shard_columns = [SHARD] if keep_shard else []
    partitions = (
        SHARDS_PER_TASK * task_count(candidates.sparkSession) if keep_shard else None
    )
    lookup = problems.selectExpr(
        "group_id", "group_size", "hi", f"{_gene_options_sql(rules.layout)} AS _effects"
    )
    genes_type = narrow_genes_type(rules.max_options)
    selected = filter_valid_candidates(
        candidates.drop("group_size"), lookup, genes_type, partitions, hot
    ).selectExpr(
        *dict.fromkeys([*candidates.columns, "group_size", *shard_columns]),
        "transform(_effects, (options, slot) -> options[genes[slot]]) AS _picked",
    )

    def sum_field_sql(field: str) -> str:
        return f"aggregate(_picked.{field}, 0L, (total, term) -> total + term)"

    latest_arrival = "array_max(_picked.arrival)"
    earliest_departure = "array_min(_picked.departure)"
    totals = {
        "fare": F.expr(sum_field_sql("fare")),
        "latest_arrival": F.expr(latest_arrival),
        "earliest_departure": F.expr(earliest_departure),
        "wait": F.expr(
            f"bigint(group_size) * ({latest_arrival} - {earliest_departure}) + {sum_field_sql('stay')}"
        ),
    }
    scored = _with_cost(selected.withColumns(totals).drop("_picked"), rules)
    return scored.withColumn(
        "genes", F.col("genes").cast(dict(candidates.dtypes)["genes"])
    )


def traveller_waits(legs: DataFrame, keys: Sequence[str] = CANDIDATE_KEYS) -> DataFrame:
    """Add each traveller's ``arrival_wait`` and ``departure_wait`` within the schedule identified by ``keys``."""
    schedule_window = f"(PARTITION BY {', '.join(keys)})"
    return legs.selectExpr(
        "*",
        f"max(out_arrive_min) OVER {schedule_window} - out_arrive_min AS arrival_wait",
        f"return_depart_min - min(return_depart_min) OVER {schedule_window} AS departure_wait",
    )


def _gene_options_sql(layout: Layout) -> str:
    """Return SQL for the cost components (``fare``, flight times and ``stay``) of each option of each used gene."""

    def option_value_sql(column: str, first_slot: int) -> str:
        member_pos = f"IF((slot - {first_slot}) % {layout.stride} = 0, (slot - {first_slot}) div {layout.stride}, NULL)"
        return f"get(get({column}, int({member_pos})), choice)"

    arrival = option_value_sql("out_arrive_min", 0)
    departure = option_value_sql("return_depart_min", 1)
    components = f"""struct(
        coalesce({option_value_sql("out_price", 0)}, 0) + coalesce({option_value_sql("return_price", 1)}, 0) AS fare,
        {arrival} AS arrival,
        {departure} AS departure,
        coalesce({departure}, 0) - coalesce({arrival}, 0) AS stay)"""
    return f"transform({used_slots_sql('hi', layout)}, (top, slot) -> transform(sequence(0, top), choice -> {components}))"


def _with_cost(totals: DataFrame, rules: TripRules) -> DataFrame:
    surcharge = rental_surcharge(
        "latest_arrival", "earliest_departure", rules.surcharge
    )
    return totals.withColumns(
        {"surcharge": surcharge, "cost": F.expr("fare + wait") + surcharge}
    )
