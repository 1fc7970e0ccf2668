import re

import pytest

from flockplan.operators.problems import build_planning_problems
from flockplan.operators.ranking import best_candidate, rank_candidates, select_elite
from flockplan.operators.roster import flatten_groups
from flockplan.operators.scoring import (
    resolve_legs,
    schedule_cost,
    aggregate_schedule_totals,
    validate_candidates,
    filter_valid_candidates,
)
from flockplan.operators.timetable import build_airport_menus
from flockplan.session import materialize, create_literal_df
from flockplan.settings import DEFAULT_RULES, Layout, TripRules
from flockplan.sources.tables import create_groups_df
from tests.brute_force import read_trips
from tests.helpers import TINY_TIMETABLE, create_lines_df

CANDIDATES_SCHEMA = "candidate_id bigint, group_id string, genes array<int>"

# Hand-computed rows of (genes, fare, latest arrival, earliest departure, wait, surcharge, cost).
EXPECTED_SCORES = {
    Layout.CHAINED: [
        ([0, 0, 0, 0], 510, 540, 510, 90, 50, 650),
        ([0, 0, 0, 1], 510, 540, 510, 90, 50, 650),
        ([0, 0, 1, 0], 530, 540, 540, 600, 0, 1130),
        ([0, 1, 0, 1], 420, 750, 510, 780, 50, 1250),
        ([1, 1, 1, 1], 600, 750, 1020, 90, 0, 690),
    ],
    Layout.PAIRED: [
        ([0, 0, 1, 0], 460, 750, 510, 300, 50, 810),
        ([0, 1, 0, 1], 490, 540, 1020, 120, 0, 610),
    ],
}


def create_tiny_problems(spark, rules=DEFAULT_RULES):
    groups = create_groups_df(
        spark, {"pair": [("Ana", "AAA"), ("Bo", "BBB")], "lost": [("Cy", "ZZZ")]}
    )
    return build_planning_problems(
        flatten_groups(groups),
        build_airport_menus(create_lines_df(spark, TINY_TIMETABLE), rules),
        rules,
    )


@pytest.mark.parametrize("layout", Layout)
def test_costs_match_hand_computed_values(spark, layout):
    rules = TripRules(layout=layout)
    candidates = create_literal_df(
        spark,
        [(i, "pair", row[0]) for i, row in enumerate(EXPECTED_SCORES[layout])],
        CANDIDATES_SCHEMA,
    )
    problems = materialize(create_tiny_problems(spark, rules))
    scored_df = schedule_cost(candidates, problems, rules)
    columns = [
        "genes",
        "fare",
        "latest_arrival",
        "earliest_departure",
        "wait",
        "surcharge",
        "cost",
    ]
    aggregated_df = aggregate_schedule_totals(
        resolve_legs(filter_valid_candidates(candidates, problems), rules),
        ["genes"],
        rules,
    )
    for totals_df in (
        scored_df,
        schedule_cost(scored_df, problems, rules),
        aggregated_df,
    ):
        assert sorted(totals_df.select(*columns).collect()) == EXPECTED_SCORES[layout]


def test_costs_match_brute_force_with_custom_rules(awkward, awkward_dir):
    rules = TripRules(
        destination="ALT", layout=Layout.PAIRED, max_options=2, surcharge=7
    )
    trips = read_trips(awkward_dir, rules)
    problems = build_planning_problems(
        awkward.roster, build_airport_menus(awkward.lines, rules), rules
    )
    expected = {
        row.candidate_id: trips[row.group_id].cost(row.genes)
        for row in awkward.candidates.collect()
        if row.group_id in trips
        and row.genes
        and None not in row.genes
        and trips[row.group_id].allows(row.genes)
    }
    assert expected
    assert (
        dict(
            schedule_cost(awkward.candidates, problems, rules)
            .select("candidate_id", "cost")
            .collect()
        )
        == expected
    )


def test_genes_are_downcast_for_shuffle_and_returned_as_int(spark):
    candidates = materialize(
        create_literal_df(spark, [(1, "pair", [0, 0, 0, 1])], CANDIDATES_SCHEMA)
    )
    scored_df = schedule_cost(candidates, materialize(create_tiny_problems(spark)))
    ranked_df = rank_candidates(scored_df, candidates, DEFAULT_RULES)

    def iter_exchange_schemas(node):
        if node.nodeName() == "Exchange":
            yield node.schema().catalogString()
        for i in range(node.children().size()):
            yield from iter_exchange_schemas(node.children().apply(i))

    exchange_schemas = " ".join(
        iter_exchange_schemas(
            ranked_df._jdf.queryExecution().executedPlan().initialPlan()
        )
    )
    assert re.findall(r"genes:(array<\w+>)", exchange_schemas) == ["array<tinyint>"] * 2
    assert (
        dict(scored_df.dtypes)["genes"]
        == dict(ranked_df.dtypes)["genes"]
        == "array<int>"
    )


@pytest.mark.parametrize("max_options", [10, 128, 129, 300])
def test_genes_are_preserved_without_overflow_for_any_max_options(spark, max_options):
    rules = TripRules(max_options=max_options)
    lines = create_lines_df(
        spark, ["AAA,HUB,6:00,8:00,100"] * 300 + ["HUB,AAA,9:00,11:00,20"]
    )
    roster = flatten_groups(create_groups_df(spark, {"solo": [("Ana", "AAA")]}))
    problems = build_planning_problems(roster, build_airport_menus(lines, rules), rules)
    first_genes = [2**31 - 1, 300, 299, 256, 128, 127, 10, 9, 0, -1, -256, -(2**31)]
    rows = [(i, "solo", [gene, 0]) for i, gene in enumerate(first_genes)] * 2
    malformed_rows = [
        (20, "solo", None),
        (21, "solo", []),
        (22, "solo", [0, None]),
        (23, "solo", [0, 0, 256]),
        (24, None, [0, 0]),
    ]
    scored_df = materialize(
        schedule_cost(
            create_literal_df(spark, rows + malformed_rows, CANDIDATES_SCHEMA),
            problems,
            rules,
        )
    )
    valid = sorted(
        (genes, candidate_id)
        for candidate_id, _, genes in rows
        if 0 <= genes[0] < max_options
    )
    expected = [
        ("solo", 120, genes, candidate_id, rank_no)
        for rank_no, (genes, candidate_id) in enumerate(valid, start=1)
    ]
    for ranked_df in (
        rank_candidates(scored_df, rules=rules),
        rank_candidates(scored_df),
    ):
        assert sorted(ranked_df.collect()) == expected


def test_invalid_candidates_have_rejection_reason(spark):
    cases = [
        ("pair", [1, 1, 1, 9], None),
        ("pair", None, "void"),
        ("lost", [0, 0], "no_plannable_group"),
        ("Pair", [0, 0, 0, 0], "no_plannable_group"),
        ("pair", [], "wrong_length"),
        ("pair", [0, 0, 0, 0, 0], "wrong_length"),
        ("pair", [0, 2, 0, 0], "bad_gene"),
        ("pair", [0, 0, 0, 10], "bad_gene"),
        ("pair", [0, 0, 0, -1], "bad_gene"),
        ("pair", [0, 0, 0, None], "bad_gene"),
        ("pair", [None] * 4, "bad_gene"),
    ]
    candidates = create_literal_df(
        spark, [(i, *case[:2]) for i, case in enumerate(cases)], CANDIDATES_SCHEMA
    )
    assert [
        row[1:]
        for row in sorted(
            validate_candidates(candidates, create_tiny_problems(spark)).collect()
        )
    ] == cases


def test_ties_are_broken_by_numeric_gene_order_then_candidate_id(spark):
    rows = [
        (1, "g", [10, 0], 5),
        (4, "g", [9, 9], 5),
        (3, "g", [9, 9], 5),
        (0, "g", [0, 0], 6),
    ]
    scored_df = create_literal_df(spark, rows, f"{CANDIDATES_SCHEMA}, cost bigint")
    assert dict(
        rank_candidates(scored_df).select("rank_no", "candidate_id").collect()
    ) == {1: 3, 2: 4, 3: 1, 4: 0}
    assert dict(
        select_elite(scored_df, 2).select("rank_no", "candidate_id").collect()
    ) == {1: 3, 2: 4}
    assert best_candidate(scored_df).first().candidate_id == 3
