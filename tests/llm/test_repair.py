"""Tests for conversation repair. All chat turns are synthetic."""

import itertools
import random
import re

import pytest

from flockplan.llm.edit_search import (
    MUST_DELETE,
    START,
    STATES,
    EditCosts,
    find_min_cost_edits,
    suffix_lower_bounds,
)
from flockplan.llm.repair import repair_conversations, repair_report, repaired_turns
from flockplan.session import create_literal_df
from tests.helpers import to_multiset
from tests.llm.plain_conversations import (
    TURNS_SCHEMA,
    group_by_conversation,
    find_min_cost_repair,
    build_repair_reports,
    sha256,
)


def generate_turns(rng, conv_id, num_turns):
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    endings = [".", "!", "? \n", ".", ".", "", ". "]
    for turn in range(num_turns):
        text = rng.choice(
            [f"Line {rng.randrange(2 * num_turns)}{rng.choice(endings)}"] * 12
            + [None, " \t\x0b"]
        )
        yield conv_id, rng.choice([2 * turn] * 9 + [None, 0]), rng.choice(roles), text


def enumerate_repairs(shape, costs, edit_script="", cost=0, initials=""):
    """Yield (cost, edit script) for valid repairs by exhaustive search. Three consecutive insertions are never optimal."""
    if not re.fullmatch("s?(ua)*u?", initials):
        return
    if not shape and re.fullmatch("(s?(ua)+)?", initials):
        yield cost, edit_script
    edits = (
        []
        if edit_script.endswith("II")
        else [("I", costs.insert, role) for role in "ua"]
    )
    if shape:
        edits.append(("D", costs.delete, ""))
    if shape[:1] not in MUST_DELETE:
        truncation_cost = costs.truncated * shape[0].isupper()
        edits += [
            ("K", truncation_cost, shape[0].lower()),
            *(("R", costs.rerole + truncation_cost, role) for role in "ua"),
        ]
    for edit, edit_cost, role in edits:
        yield from enumerate_repairs(
            shape[edit != "I" :],
            costs,
            edit_script + edit,
            cost + edit_cost,
            initials + role,
        )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=5, delete=2, insert=1, truncated=2)]
)
def test_edit_search_matches_brute_force(costs):
    for length in range(4):
        for shape in map("".join, itertools.product("suaoSUA-", repeat=length)):
            assert find_min_cost_edits(shape, costs) == min(
                enumerate_repairs(shape, costs)
            )


def test_lower_bounds_never_exceed_remaining_cost():
    rng, costs = random.Random(0), EditCosts()
    for shape in ("".join(rng.choices("suuaaoUA-", k=3)) for _ in range(60)):
        for state, prefix in zip(STATES, ("", "s", "u", "ua")):
            assert (
                suffix_lower_bounds(shape, costs)[0][state]
                <= min(enumerate_repairs(shape, costs, initials=prefix))[0]
            )
    assert suffix_lower_bounds("uu-Ao", costs)[0][START] == 2 + 3 + 1 + 2


@pytest.mark.parametrize("page_rows", [1, 3, 128])
def test_reports_and_turns_match_reference_for_any_page_size(spark, page_rows):
    rng = random.Random(page_rows)
    rows = [
        row
        for conv_id in range(150)
        for row in generate_turns(rng, conv_id, rng.choice([1, 2, 3, 5, 8, 30]))
    ]
    pages_df = repair_conversations(
        create_literal_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA),
        page_rows=page_rows,
    )
    assert to_multiset(repair_report(pages_df)) == to_multiset(
        build_repair_reports(rows)
    )
    repaired = {
        conv_id: find_min_cost_repair(turns)[2]
        for conv_id, turns in group_by_conversation(rows).items()
    }
    expected = [
        (conv_id, turn, *row)
        for conv_id, turns in repaired.items()
        for turn, row in enumerate(turns)
    ]
    assert to_multiset(
        repaired_turns(pages_df).select("conv_id", "turn", "role", "text")
    ) == to_multiset(expected)


def test_repairs_skewed_conversation_in_full(spark):
    rng = random.Random(0)
    rows = [
        *generate_turns(rng, 7, 2000),
        *[(7, 5, "user", "Again.")] * 300,
        *generate_turns(rng, 8, 9),
    ]
    assert to_multiset(
        repair_report(
            repair_conversations(create_literal_df(spark, rows, TURNS_SCHEMA))
        )
    ) == to_multiset(build_repair_reports(rows))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "word " * 400_000 + "end."
    rows = [
        (None, 0, "user", "Lost."),
        (1, None, None, None),
        *[(2, 4, "user", long_text)] * 2,
        (3, 0, "system", "Hi"),
    ]
    turns_df = create_literal_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS page", "2 AS place", "3 AS rows", "4 AS cost"
    )
    pages_df = repair_conversations(turns_df)
    assert to_multiset(
        repair_report(pages_df, spark.range(3, 5).toDF("conv_id"))
    ) == to_multiset(
        [
            (1, 0, 1, 0, 0, 0, 3, "D", sha256("")),
            (2, 0, 0, 1, 0, 1, 5, "KDI", sha256(f"user:{long_text}\nassistant:")),
            (3, 0, 0, 0, 1, 0, 3, "D", sha256("")),
            (4, 0, 0, 0, 0, 0, 0, "", sha256("")),
        ]
    )
    assert to_multiset(repaired_turns(pages_df)) == to_multiset(
        [(2, 0, "user", long_text, "K", 4), (2, 1, "assistant", "", "I", None)]
    )
    assert repair_report(repair_conversations(turns_df.limit(0))).collect() == []
