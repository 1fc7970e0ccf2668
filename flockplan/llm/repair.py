"""Repair the structure of logged conversations with provably minimum-cost edits.

Each conversation is split into pages of bounded length, and nearly always fits on one. Each page is encoded as one
letter per row and solved by branch and bound (:mod:`flockplan.llm.edit_search`); texts never leave the JVM. In a
multi-page conversation, each page is solved for every possible pair of entry and exit states. Only those costs are
then grouped into one task to choose the states at page boundaries, so the result matches an unpaginated search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.llm.batches import batched_udf
from flockplan.llm.digests import EMPTY_SHA256, joined_sha256
from flockplan.llm.edit_search import (
    AFTER_USER,
    MUST_DELETE,
    START,
    STATES,
    EditCosts,
    find_min_cost_edits,
)
from flockplan.llm.frames import materialize_to_parquet
from flockplan.operators.ordering import ROW_NUMBER, with_running_totals

FAULTS = ("blank", "duplicate", "truncated")

_ROUTES_SCHEMA = "array<struct<entry: int, exit: int, cost: bigint, audit: string>>"
_ROUTE_ARROW_TYPE = pa.struct(
    {"entry": pa.int32(), "exit": pa.int32(), "cost": pa.int64(), "audit": pa.string()}
)
_FINAL_STATE = -1
_LAST_CHAR_SQL = r"right(rtrim(' \t\n\u000B\u000C\r', text), 1)"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), page_rows: int = 128
) -> DataFrame:
    """Find the minimum-cost edits that leave each conversation empty or with role initials matching ``s?(ua)+``.

    Each row is assigned the first fault that applies: *blank* if it contains only ASCII whitespace, *duplicate* if
    an earlier row in the conversation has the same role and text, and *truncated* if it doesn't end in ``.``, ``!``
    or ``?``. Blank and duplicate rows are always deleted. Cost ties go to the lexicographically smallest audit string.

    Rows are ordered by ``turn`` (nulls first), then by role and text, so a repeated row counts as a duplicate. A
    null role or text is treated as empty, and texts are never truncated. Rows with a null ``conv_id`` are dropped,
    extra columns are ignored, and empty input produces no pages.

    Args:
        turns: Rows with ``conv_id, turn, role, text``.
        costs: The cost of each edit operation.
        page_rows: The maximum number of rows per page, and therefore per search. It doesn't affect the repairs.

    Returns:
        The materialized pages, to pass to :func:`repaired_turns` and :func:`repair_report`.
    """
    if page_rows < 1:
        raise ValueError("page_rows must be positive")
    search_udf = batched_udf(partial(_search_pages, costs), _ROUTES_SCHEMA)
    pages = materialize_to_parquet(
        _paginate_turns(turns, page_rows)
        .withColumn("routes", search_udf("shape"))
        .drop("shape"),
        "conversation-pages",
    )

    route_costs_sql = "transform(routes, route -> array(route.entry, route.exit, route.cost)) AS costs"
    route_choices = (
        pages.filter("NOT whole")
        .selectExpr("conv_id", "page", route_costs_sql)
        .groupBy("conv_id")
        .applyInArrow(
            _choose_routes,
            pages.selectExpr("conv_id", "page", "0L AS choice").schema.toNullable(),
        )
    )
    single_pages = pages.filter("whole").withColumn("choice", F.lit(0))
    with_choice = single_pages.unionByName(
        pages.filter("NOT whole").join(route_choices, ["conv_id", "page"])
    )
    with_route = with_choice.selectExpr(
        "* EXCEPT (routes, choice)", "routes[int(choice)] AS route"
    ).select("*", "route.*")
    return _apply_edits(with_route).select(
        "conv_id", "page", "whole", "rows", "cost", "audit", "repaired"
    )


def repaired_turns(pages: DataFrame) -> DataFrame:
    """Return the repaired conversations as ``conv_id, turn, role, text, edit, logged_turn``.

    ``turn`` is zero-based and contiguous. ``edit`` is K, R or I, and ``logged_turn`` is null for inserted rows.
    """
    with_offsets = with_running_totals(
        pages.filter("NOT whole").select("conv_id", "page", "repaired"),
        ["conv_id"],
        ["page"],
        {"first": ("sum", "size(repaired)")},
    )
    return (
        pages.filter("whole")
        .selectExpr("conv_id", "page", "repaired", "0L AS first")
        .unionByName(with_offsets)
        .selectExpr("conv_id", "first", "posexplode(repaired) AS (place, row)")
        .selectExpr("conv_id", "first + place AS turn", "row.*")
    )


def repair_report(
    pages: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Summarise the faults found and the edits applied, with one row per conversation.

    Args:
        pages: The result of :func:`repair_conversations`.
        conversations: Additional ``conv_id`` values to include. Those without rows get zeros and an empty audit.

    Returns:
        ``conv_id``; ``gaps``, the count of missing turn numbers between the first and last turn; a count for each of
        ``FAULTS``; ``illegal``, the count of invalid role transitions between adjacent rows; ``cost``; ``audit``; and
        ``repaired_sha256``, the digest of the repaired rows formatted as ``role:text`` and joined by line feeds.
    """
    line_sql = "concat(row.role, ':', row.text)"
    rendered = pages.withColumn(
        "part", F.expr(rf"array_join(transform(repaired, row -> {line_sql}), '\n')")
    )
    multi_page_digests = joined_sha256(
        rendered.filter("NOT whole AND size(repaired) > 0"), ["conv_id"], "page", "\n"
    )
    count_cols = (*FAULTS, "illegal", "new_turn")
    summaries = rendered.selectExpr(
        "conv_id",
        "array_min(rows.turn) AS first_turn",
        "array_max(rows.turn) AS last_turn",
        *(
            f"size(filter(rows.fault, fault -> fault = '{name}')) AS {name}"
            for name in FAULTS
        ),
        *(
            f"size(array_remove(rows.{name}, false)) AS {name}"
            for name in ("illegal", "new_turn")
        ),
        "cost",
        "struct(page, audit) AS audit",
        "IF(whole, sha2(part, 256), NULL) AS sha256",
    ).unionByName(multi_page_digests, allowMissingColumns=True)
    if conversations is not None:
        conv_ids = (
            conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct()
        )
        summaries = summaries.unionByName(conv_ids, allowMissingColumns=True)
    totals = summaries.groupBy("conv_id").agg(
        F.expr("CAST(max(last_turn) AS decimal(20)) - min(first_turn) + 1 AS span"),
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in (*count_cols, "cost")
        ),
        F.expr("array_join(sort_array(collect_list(audit)).audit, '') AS audit"),
        F.coalesce(F.max("sha256"), F.lit(EMPTY_SHA256)).alias("repaired_sha256"),
    )
    gaps_sql = "IF(span IS NULL, 0, try_cast(span - new_turn AS bigint)) AS gaps"
    return totals.selectExpr(
        "conv_id", gaps_sql, *FAULTS, "illegal", "cost", "audit", "repaired_sha256"
    )


def _paginate_turns(turns: DataFrame, page_rows: int) -> DataFrame:
    """Group turns into pages with ``conv_id, page``, fault-annotated ``rows``, their ``shape`` and a ``whole`` flag.

    ``whole`` is true for single-page conversations. ``shape`` is prefixed with ``^`` on a conversation's first page
    and suffixed with ``$`` on its last.
    """
    normalized = turns.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    numbered = with_running_totals(
        normalized,
        ["conv_id"],
        ["turn", "role", "text"],
        {"place": ROW_NUMBER},
        count_as="n_rows",
    )
    # Copy each page's last row into the next page so that lag() works across page boundaries.
    page_sql = f"place div {page_rows:d}"
    is_boundary_sql = f"(place + 1) % {page_rows:d} = 0 AND place + 1 < n_rows"
    page_window = "OVER (PARTITION BY conv_id, page ORDER BY place)"
    with_transitions = (
        numbered.selectExpr(
            "*",
            f"explode(sequence({page_sql}, {page_sql} + int({is_boundary_sql}))) AS page",
        )
        .selectExpr(
            "*",
            f"coalesce(lag(left(role, 1)) {page_window} || left(role, 1) NOT IN ('su', 'ua', 'au'), false) AS illegal",
            f"turn IS NOT NULL AND turn IS DISTINCT FROM lag(turn) {page_window} AS new_turn",
        )
        .filter(f"page = {page_sql}")
    )
    # Compare only each page's first occurrence across pages, so a heavily duplicated row doesn't become a hot key.
    salt_sql = "IF(row_number() OVER (PARTITION BY conv_id, page, role, text ORDER BY place) = 1, -1, page) AS rivals"
    fault_sql = f"""
        CASE WHEN {_LAST_CHAR_SQL} = '' THEN 'blank'
             WHEN rivals >= 0 OR row_number() OVER (PARTITION BY conv_id, rivals, role, text ORDER BY place) > 1
                 THEN 'duplicate'
             WHEN {_LAST_CHAR_SQL} NOT IN ('.', '!', '?') THEN 'truncated' END AS fault"""
    role_sql = "IF(left(row.role, 1) IN ('s', 'u', 'a'), left(row.role, 1), 'o')"
    row_code_sql = f"""
        CASE WHEN row.fault IS NULL THEN {role_sql} WHEN row.fault = 'truncated' THEN upper({role_sql}) ELSE '{MUST_DELETE}' END"""
    return (
        with_transitions.selectExpr("*", salt_sql)
        .selectExpr("*", fault_sql)
        .groupBy(
            "conv_id", "page", F.expr(f"page = (n_rows - 1) div {page_rows:d} AS last")
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, turn, role, text, fault, illegal, new_turn))) AS rows"
            )
        )
        .selectExpr(
            "* EXCEPT (last)",
            "page = 0 AND last AS whole",
            f"IF(page = 0, '^', '') || array_join(transform(rows, row -> {row_code_sql}), '') || IF(last, '$', '') AS shape",
        )
    )


def _search_pages(costs: EditCosts, shapes: pa.Array) -> pa.Array:
    encoded_shapes = shapes.dictionary_encode()
    routes = [_routes(shape, costs) for shape in encoded_shapes.dictionary.to_pylist()]
    return pa.array(routes, pa.list_(_ROUTE_ARROW_TYPE)).take(encoded_shapes.indices)


@lru_cache(maxsize=4096)
def _routes(marked_shape: str, costs: EditCosts) -> list[tuple[int, int, int, str]]:
    """Return a page's optimal ``entry, exit, cost, audit`` for each feasible pair of states, sorted by audit."""

    def generate_routes() -> Iterator[tuple[int, int, int, str]]:
        for entry_state in [START] if marked_shape.startswith("^") else STATES:
            for exit_state in [None] if marked_shape.endswith("$") else STATES:
                if solution := find_min_cost_edits(
                    marked_shape.strip("^$"), costs, entry_state, exit_state
                ):
                    yield entry_state, (
                        _FINAL_STATE if exit_state is None else exit_state
                    ), *solution

    return sorted(generate_routes(), key=lambda route: route[-1])


def _choose_routes(pages: pa.Table) -> pa.Table:
    """Select the route index (``choice``) for each page that minimises the conversation's ``(cost, audit)``.

    Uses dynamic programming from the last page backwards. Earlier pages take precedence when comparing audits, so
    cost ties go to the page's first route.
    """
    pages = pages.sort_by("page")
    suffix_costs = {_FINAL_STATE: 0}
    page_transitions = []
    for routes in reversed(pages["costs"].to_pylist()):
        min_costs, transitions = {}, {}
        for choice, (entry_state, exit_state, cost) in enumerate(routes):
            if (
                entry_state not in min_costs
                or cost + suffix_costs[exit_state] < min_costs[entry_state]
            ):
                min_costs[entry_state], transitions[entry_state] = cost + suffix_costs[
                    exit_state
                ], (choice, exit_state)
        suffix_costs = min_costs
        page_transitions.append(transitions)
    state, choices = START, []
    for transitions in reversed(page_transitions):
        choice, state = transitions[state]
        choices.append(choice)
    return pa.table(
        {"conv_id": pages["conv_id"], "page": pages["page"], "choice": choices}
    )


def _apply_edits(pages: DataFrame) -> DataFrame:
    """Apply the edits in each page's ``audit``. Roles alternate, so an edited row's position determines its role."""
    source_row_sql = (
        "IF(edit = 'I', NULL, get(rows, length(replace(left(audit, place), 'I', ''))))"
    )
    steps_sql = f"transform(split(audit, ''), (edit, place) -> struct(edit, {source_row_sql} AS row))"
    retained_steps_sql = f"filter({steps_sql}, step -> step.edit != 'D') AS kept"
    starts_with_system_sql = "coalesce(get(kept, 0).edit = 'K' AND startswith(get(kept, 0).row.role, 's'), false)"
    user_parity_sql = f"int(entry = {AFTER_USER} OR {starts_with_system_sql})"
    repaired_sql = f"""
        transform(kept, (step, place) -> named_struct(
            'role', CASE WHEN step.edit = 'K' THEN step.row.role
                         WHEN place % 2 = {user_parity_sql} THEN 'user' ELSE 'assistant' END,
            'text', coalesce(step.row.text, ''),
            'edit', step.edit,
            'logged_turn', step.row.turn)) AS repaired"""
    return pages.selectExpr("*", retained_steps_sql).selectExpr("*", repaired_sql)
