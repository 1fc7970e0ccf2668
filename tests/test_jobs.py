"""Test the outputs, input validation and restart behaviour of the planning and update jobs."""

import pytest
from pyspark.errors import PySparkException

from flockplan import cli, schemas
from flockplan.operators.itinerary import plan_group_travel
from flockplan.operators.problems import UnplannableError
from flockplan.operators.timetable import build_airport_menus, apply_changes
from flockplan.plans.batches import BatchOutput, BatchRun, plan_batches
from flockplan.plans.travel import (
    ITINERARY_COLUMNS,
    PlanOptions,
    plan_groups,
    plan_roster,
)
from flockplan.plans.updates import ItineraryStore, PlanStore, TimetableStore
from flockplan.session import materialize, create_literal_df
from flockplan.settings import SearchSettings
from flockplan.sources.itinerary_files import read_itineraries
from flockplan.sources.tables import create_groups_df
from tests.helpers import (
    TINY_TIMETABLE,
    to_multiset,
    get_file_mtimes,
    create_lines_df,
    make_timestamp,
)

GROUPS = {
    "pair": [("Ana", "AAA"), ("Bo", "BBB")],
    "lost": [("Ana", "AAA"), ("Cy", "ZZZ")],
    "none": [],
}
EXPECTED_PAIR_PLAN = [
    ("pair", 0, "Ana", "AAA", 0, 100, "6:00", "8:00", 0, 120, "9:00", "11:00"),
    ("pair", 1, "Bo", "BBB", 0, 200, "7:00", "9:00", 0, 90, "8:30", "10:30"),
]


@pytest.fixture
def command(spark, tmp_path):
    """Provide a CLI runner that uses a small timetable with destination MTG and returns an output table reader."""
    (tmp_path / "timetable.txt").write_text(
        "\n".join([*TINY_TIMETABLE, "not a flight"]).replace("HUB", "MTG")
    )
    create_groups_df(spark, GROUPS).write.parquet(f"{tmp_path}/groups")

    def run(name, *flags):
        destination_args = [] if name == "load-timetable" else ["--destination", "MTG"]
        path_args = [
            "--timetable",
            f"{tmp_path}/timetable.txt",
            "--output",
            f"{tmp_path}/out",
        ]
        cli.main([name, *path_args, *destination_args, *flags])
        return lambda table: spark.read.parquet(f"{tmp_path}/out/{table}")

    return run


def test_plan_writes_itineraries_rejected_lines_and_skipped_groups(
    spark, command, tmp_path
):
    read_output = command(
        "plan", "--groups", f"{tmp_path}/groups", "--csv", f"{tmp_path}/csv"
    )
    assert sorted(read_output("itineraries").collect()) == EXPECTED_PAIR_PLAN
    assert read_output("rejected_lines").collect() == [
        (9, "not a flight", "field_count")
    ]
    assert sorted(
        read_output("skipped_groups").select("group_id", "pos", "reason").collect()
    ) == [
        ("lost", 1, "no_outbound_route"),
        ("lost", 1, "no_return_route"),
        ("none", -1, "no_members"),
    ]
    assert read_itineraries(spark, f"{tmp_path}/csv").count() == 2


# Seed 5 is one of the few whose initial population lacks the optimum, so the search returns the second-best plan.
@pytest.mark.parametrize(
    ("method", "options"), [("exact", (0, 1)), ("genetic", (0, 0))]
)
def test_requested_group_ids_are_planned_with_selected_method(
    command, tmp_path, method, options
):
    flags = [
        "--group-ids",
        "pair,who,pair,none,",
        "--method",
        method,
        "--seed",
        "5",
        "--layout",
        "paired",
    ]
    read_output = command("plan", "--groups", f"{tmp_path}/groups", *flags)
    assert (
        read_output("itineraries")
        .select("request_id", "out_option", "return_option")
        .collect()
        == [(0, *options)] * 2
    )
    skipped = read_output("skipped_groups").select("request_id", "group_id", "reason")
    assert sorted(skipped.collect()) == [
        (0, "none", "no_members"),
        (0, "who", "unknown_group"),
    ]


def test_plan_roster_preserves_positions(spark, command, tmp_path):
    members = [
        ("pair", 9, "Bo", "ZZZ"),
        ("pair", 4, "Ana", "AAA"),
        ("pair", 9, "Bo", "BBB"),
        ("x", 7, "", None),
    ]
    entries = [
        (entry_id, *member, make_timestamp(0))
        for entry_id, member in enumerate(members)
    ]
    create_literal_df(spark, entries, schemas.ROSTER_ENTRIES).write.parquet(
        f"{tmp_path}/in"
    )
    read_output = command("plan-roster", "--roster", f"{tmp_path}/in")
    assert sorted(read_output("itineraries").collect()) == [
        ("pair", pos, *row[2:]) for pos, row in zip((4, 9), EXPECTED_PAIR_PLAN)
    ]
    assert set(read_output("skipped_groups").select("group_id", "pos").collect()) == {
        ("x", 7)
    }


@pytest.mark.parametrize(
    "search", [None, SearchSettings(generations=3)], ids=["exact", "genetic"]
)
def test_group_split_threshold_does_not_affect_results(awkward, tmp_path, search):
    def run_plan(split_threshold):
        options = PlanOptions(search=search, crowd_size=split_threshold)
        return to_multiset(
            plan_roster(
                awkward.table("roster_entries"),
                awkward.lines,
                f"{tmp_path}/{split_threshold}",
                options,
            )
        )

    assert run_plan(2) == run_plan(10**6) != to_multiset([])


def test_selected_batches_can_run_first(spark, command, tmp_path):
    flags = ["--groups", f"{tmp_path}/groups", "--batches", "5"]
    output = BatchOutput(spark, f"{tmp_path}/out")
    command("plan-batches", *flags, "--only", "1", "4")
    assert output.itineraries().isEmpty()
    assert set(output.skipped_groups().select("batch_id", "group_id").collect()) == {
        (1, "lost")
    }
    command("plan-batches", *flags)
    assert output.finished() == {0: 2, 1: 1, 2: 2, 3: 2, 4: 1}
    assert sorted(output.summary().collect()) == [
        (0, 2, 1, 1, 2, 650),
        (1, 1, 1, 0, 0, 0),
        (2, 2, 1, 0, 0, 0),
    ]


def test_group_without_available_seats_is_skipped(spark, command, tmp_path):
    create_groups_df(spark, {name: GROUPS["pair"] for name in "abc"}).write.parquet(
        f"{tmp_path}/rivals"
    )
    read_output = command(
        "plan-seats", "--groups", f"{tmp_path}/rivals", "--seats", "1"
    )
    assert to_multiset(
        read_output("itineraries").select("pos", "out_option")
    ) == to_multiset([(0, 0), (1, 0), (0, 1), (1, 1)])
    assert [row.reason for row in read_output("skipped_groups").collect()] == [
        "no_seats"
    ]


def test_flight_capacities_override_default_seat_count(spark, command, tmp_path):
    create_groups_df(spark, {name: GROUPS["pair"] for name in "abc"}).write.parquet(
        f"{tmp_path}/rivals"
    )
    spark.range(1, 5).selectExpr("id AS line_no", "3 AS seats").write.parquet(
        f"{tmp_path}/aircraft"
    )
    read_output = command(
        "plan-seats",
        f"--groups={tmp_path}/rivals",
        "--seats=0",
        f"--capacities={tmp_path}/aircraft",
    )
    assert to_multiset(
        read_output("itineraries").select("pos", "out_option")
    ) == to_multiset([(0, 0), (1, 0)] * 3)


@pytest.mark.parametrize(
    ("allowance", "out_prices"), [("59", [100, 150]), ("60", [100, 200])]
)
def test_plan_budget_minimizes_wait_within_allowance(
    command, tmp_path, allowance, out_prices
):
    # The pair can travel for 440 and wait 330 minutes, or for 560 and wait 90.
    read_output = command(
        "plan-budget", "--groups", f"{tmp_path}/groups", "--allowance", allowance
    )
    assert [
        row.out_price for row in sorted(read_output("itineraries").collect())
    ] == out_prices


def test_repair_backtest_and_fallbacks_agree_on_cancellation_cost(
    spark, command, tmp_path
):
    booking = (
        "pair",
        0,
        "Ana",
        "AAA",
        "100",
        "6:00",
        "8:00",
        "80",
        "17:00",
        "19:00",
        make_timestamp(0),
    )
    create_literal_df(spark, [booking], schemas.BOOKINGS).write.parquet(
        f"{tmp_path}/bookings"
    )
    create_literal_df(
        spark, [(1, 1, None, make_timestamp(1))], schemas.TIMETABLE_CHANGES
    ).write.parquet(f"{tmp_path}/changes")
    groups_arg, changes_arg, bookings_arg = (
        f"--{name}={tmp_path}/{name}" for name in ("groups", "changes", "bookings")
    )
    legs = sorted(
        command("repair", groups_arg, changes_arg, bookings_arg)("legs").collect()
    )
    assert [(leg.line_no, leg.kept) for leg in legs] == [
        (5, False),
        (6, True),
        (7, False),
        (8, False),
    ]
    [backtest] = (
        command("backtest", groups_arg, changes_arg)("cost_history")
        .filter("group_id = 'pair'")
        .collect()
    )
    [fallback] = (
        command("fallbacks", groups_arg)("fallbacks").filter("line_no = 1").collect()
    )
    assert legs[0].group_cost == backtest.cost == fallback.cost == 690


def test_load_timetable_fails_on_malformed_lines_only_in_strict_mode(command, capsys):
    with pytest.raises(SystemExit, match="1"):
        command("load-timetable", "--strict")
    assert "line 9 (field_count)" in capsys.readouterr().err
    assert command("load-timetable")("flights").count() == len(TINY_TIMETABLE)


def test_cli_runs_query_by_name(spark, awkward, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "flatten_groups",
            "--data",
            awkward_dir,
            "--output",
            f"{tmp_path}/roster",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/roster").count() == awkward.roster.count()


def test_streaming_job_processes_available_input(spark, command, tmp_path, capsys):
    create_literal_df(
        spark, [(1, "pair", make_timestamp(0))], schemas.PLAN_REQUESTS
    ).write.parquet(f"{tmp_path}/inbox")
    paths = {
        "inbox": "inbox",
        "output": "out",
        "timetable": "timetable.txt",
        "groups": "groups",
    }
    flags = [f"--{flag}={tmp_path}/{name}" for flag, name in paths.items()]
    cli.main(["stream", "requests", "--destination", "MTG", *flags])
    assert "|pair|1|1|planned|650|" in capsys.readouterr().out.replace(" ", "")


def test_roster_position_gaps_raise_instead_of_dropping_travellers(awkward):
    with pytest.raises(PySparkException, match="has no member at position"):
        plan_group_travel(
            awkward.roster.withColumn("pos", 2 * awkward.roster.pos), awkward.menus
        ).collect()


def test_strict_mode_rejects_unplannable_groups(spark, tmp_path):
    groups = create_groups_df(spark, GROUPS)
    lines = create_lines_df(spark, TINY_TIMETABLE)
    with pytest.raises(
        UnplannableError, match="no_outbound_route in group 'lost' at position 1"
    ):
        plan_groups(groups, lines, str(tmp_path), PlanOptions(strict=True))
    assert not get_file_mtimes(tmp_path)


def test_restart_resumes_interrupted_run_without_rewriting_finished_batches(
    spark, awkward, tmp_path
):
    options = PlanOptions(search=SearchSettings(generations=5))
    output_dir = str(tmp_path)
    output = BatchOutput(spark, output_dir)
    interrupted = BatchRun(
        output, awkward.groups, awkward.lines, num_batches=3, options=options
    )
    interrupted.plan([0, 1])
    interrupted.finish([0])
    assert {row.batch_id for row in output.itineraries().collect()} == {0}
    finished_mtimes = get_file_mtimes(tmp_path / "itineraries/batch_id=0")
    with pytest.raises(ValueError, match="not in the manifest"):
        plan_batches(
            create_groups_df(spark, GROUPS),
            awkward.lines,
            output_dir,
            num_batches=3,
            options=options,
        )

    plan_batches(
        awkward.groups,
        awkward.lines,
        output_dir,
        num_batches=3,
        options=options,
        at_once=1,
    )
    assert output.finished() == {0: 1, 1: 2, 2: 2}
    assert get_file_mtimes(tmp_path / "itineraries/batch_id=0") == finished_mtimes
    unbatched = plan_group_travel(awkward.roster, awkward.menus, search=options.search)
    for published in (
        output.itineraries(),
        spark.read.parquet(f"{output_dir}/itineraries"),
    ):
        assert to_multiset(published.drop("batch_id")) == to_multiset(
            unbatched.select(*ITINERARY_COLUMNS)
        )

    all_mtimes = get_file_mtimes(tmp_path)
    plan_batches(
        awkward.groups, awkward.lines, output_dir, num_batches=3, options=options
    )
    with pytest.raises(ValueError, match="other settings"):
        plan_batches(
            awkward.groups, awkward.lines, output_dir, num_batches=4, options=options
        )
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_restart_rejects_changed_input(spark, tmp_path):
    def run(groups=GROUPS, timetable=TINY_TIMETABLE, only=None):
        return plan_batches(
            create_groups_df(spark, groups),
            create_lines_df(spark, timetable),
            str(tmp_path),
            2,
            only,
        )

    run(only=[0])
    mtimes = get_file_mtimes(tmp_path)
    new_timetable = ["AAA,HUB,6:00,8:00,1", *TINY_TIMETABLE[1:]]
    new_groups = GROUPS | {"lost": [("Ana", "AAA"), ("Cy", "BBB")]}
    for overrides in (
        {"timetable": new_timetable},
        {"groups": new_groups},
        {"groups": new_groups, "only": [0]},
    ):
        with pytest.raises(
            ValueError, match="the groups or their flights have changed"
        ):
            run(**overrides)
    assert get_file_mtimes(tmp_path) == mtimes
    assert run(timetable=["XXX,YYY,1:00,2:00,5", *TINY_TIMETABLE]).finished() == {
        0: 1,
        1: 2,
    }


def test_restart_publishes_finished_but_unpublished_batch(spark, tmp_path):
    groups = create_groups_df(spark, GROUPS)
    lines = create_lines_df(spark, TINY_TIMETABLE)
    output = BatchOutput(spark, str(tmp_path))
    interrupted = BatchRun(output, groups, lines, num_batches=1)
    interrupted.plan([0])
    output.mark_finished([0], interrupted.run_no)
    (tmp_path / "itineraries/batch_id=0").mkdir(parents=True)

    plan_batches(groups, lines, str(tmp_path), num_batches=1)
    assert output.finished() == {0: 1}
    assert sorted(output.itineraries().drop("batch_id").collect()) == EXPECTED_PAIR_PLAN
    assert output.skipped_groups().count() == 3


def test_late_stale_changes_do_not_overwrite_or_restore_lines(spark, tmp_path):
    store = TimetableStore(spark, str(tmp_path))
    store.load(create_lines_df(spark, ["one", "two", "three"]))
    early_ts = make_timestamp(1)
    late_ts = make_timestamp(9)
    newer = [
        (1, 1, "one again", late_ts),
        (2, 2, None, late_ts),
        (7, 3, "three", early_ts),
        (3, 4, "4", late_ts),
    ]
    older = [
        (4, 1, "stale", early_ts),
        (5, 2, "stale", early_ts),
        (6, 3, "stale", early_ts),
        (8, 4, None, early_ts),
    ]
    for batch in (older[2:], newer, older, newer):
        store.merge(create_literal_df(spark, batch, schemas.TIMETABLE_CHANGES))
    assert sorted(store.lines().collect()) == [
        (1, "one again", "updated"),
        (3, "three", "kept"),
        (4, "4", "inserted"),
    ]


def test_incremental_replan_matches_full_rebuild(spark, awkward, tmp_path):
    new_menus = materialize(
        build_airport_menus(
            apply_changes(awkward.lines, awkward.table("timetable_changes"))
        )
    )
    updated = PlanStore(spark, f"{tmp_path}/updated")
    rebuilt = PlanStore(spark, f"{tmp_path}/rebuilt")
    updated.plan_all(awkward.groups, awkward.menus)
    outcomes = updated.replan(awkward.groups, awkward.menus, new_menus).collect()
    assert any(row.old_cost is not None and row.new_cost is None for row in outcomes)
    assert any(row.old_cost is None and row.new_cost is not None for row in outcomes)
    rebuilt.plan_all(awkward.groups, new_menus)
    assert to_multiset(updated.read()) == to_multiset(rebuilt.read())


def test_itinerary_merge_is_idempotent(spark, tmp_path):
    bookings = [
        (group, pos, "Ana", "AAA", *["?"] * 6, make_timestamp(0))
        for group in ("pair", "other")
        for pos in (1, 2, 2)
    ]
    store = ItineraryStore(spark, str(tmp_path))
    store.load(create_literal_df(spark, bookings, schemas.BOOKINGS))
    store.merge(create_literal_df(spark, EXPECTED_PAIR_PLAN, schemas.PLANNED_ITINERARY))
    after_first_merge = store.read()
    assert sorted(after_first_merge.select("group_id", "pos", "status").collect()) == [
        ("other", 1, "kept"),
        ("other", 2, "kept"),
        ("pair", 0, "inserted"),
        ("pair", 1, "updated"),
    ]
    store.merge(create_literal_df(spark, EXPECTED_PAIR_PLAN, schemas.PLANNED_ITINERARY))
    assert to_multiset(store.read().drop("status")) == to_multiset(
        after_first_merge.drop("status")
    )
