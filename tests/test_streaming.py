"""Tests for streaming jobs with late rows, duplicates across batches and crashes during a micro-batch."""

import pytest
from pyspark.errors import StreamingQueryException

from flockplan import streaming
from flockplan.operators.problems import build_planning_problems
from flockplan.operators.roster import flatten_groups
from flockplan.operators.timetable import build_airport_menus
from flockplan.session import materialize, create_literal_df
from flockplan.sources.tables import create_groups_df
from tests.helpers import (
    TINY_TIMETABLE,
    get_file_mtimes,
    create_lines_df,
    make_timestamp,
)


@pytest.fixture(scope="module")
def menus(spark):
    return materialize(build_airport_menus(create_lines_df(spark, TINY_TIMETABLE)))


@pytest.fixture(scope="module")
def groups(spark):
    members = {
        "pair": [("Ana", "AAA"), ("Bo", "BBB")],
        "solo": [("Ana", "AAA")],
        "lost": [("Cy", "ZZZ")],
    }
    return create_groups_df(spark, members)


def run_with_crash_and_replay(job_factory, first, second):
    """Process two batches, crashing between the second's merge and commit so a restarted job replays it."""
    job = job_factory()
    input_dir = f"{job.folder}/inbox"
    original_merge = job.merge
    job.backfill([create_literal_df(job.spark, first, job.input_schema)], input_dir)

    def merge_and_crash(batch_df, batch_id):
        original_merge(batch_df, batch_id)
        raise RuntimeError("crashed for the test")

    job.merge = merge_and_crash
    with pytest.raises(StreamingQueryException, match="crashed for the test"):
        job.backfill(
            [create_literal_df(job.spark, second, job.input_schema)], input_dir
        )
    restarted_job = job_factory()
    restarted_job.catch_up(input_dir)
    return restarted_job


def run_once(job, rows):
    create_literal_df(job.spark, rows, job.input_schema).write.parquet(
        f"{job.folder}/inbox"
    )
    query = job.start(job.watch(f"{job.folder}/inbox"), availableNow=True)
    query.awaitTermination()
    return query


def read_latest_version(spark, table_dir):
    return spark.read.parquet(
        str(table_dir / max((table_dir / "_versions").glob("0*")).name)
    )


def test_best_candidate_is_retained_across_batches(groups, menus, tmp_path):
    job = run_with_crash_and_replay(
        lambda: streaming.BestCandidates(
            str(tmp_path), build_planning_problems(flatten_groups(groups), menus)
        ),
        first=[
            (5, "pair", [0, 0, 0, 1], make_timestamp(9)),
            (6, "solo", [1, 1], make_timestamp(9)),
            (7, "pair", None, make_timestamp(9)),
        ],
        second=[
            (8, "pair", [0, 0, 0, 0], make_timestamp(1)),
            (9, "pair", [1, 1, 1, 1], make_timestamp(1)),
        ],
    )
    assert sorted(job.result().collect()) == [
        ("pair", 3, 8, [0, 0, 0, 0], 650),
        ("solo", 1, 6, [1, 1], 340),
    ]


def test_candidate_batch_is_scanned_only_twice(spark, groups, menus, tmp_path):
    job = streaming.BestCandidates(
        str(tmp_path), build_planning_problems(flatten_groups(groups), menus)
    )
    duplicate_rows = [(6, "solo", [1, 1], make_timestamp(9))] * 2
    edge_case_rows = [
        (5, "pair", [0, 0, 0, 0], None),
        (7, "pair", None, None),
        (8, None, [1, 1], None),
        (9, "solo", [], None),
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    for batch_id, rows in enumerate([duplicate_rows + edge_case_rows, []]):
        job.merge(
            create_literal_df(spark, rows, job.input_schema).mapInArrow(
                count_rows, job.input_schema
            ),
            batch_id,
        )
    assert sorted(job.result().collect()) == [
        ("pair", 1, 5, [0, 0, 0, 0], 650),
        ("solo", 2, 6, [1, 1], 340),
    ]
    assert rows_read.value == 2 * len(duplicate_rows + edge_case_rows)


def test_group_is_solved_only_on_first_request(spark, groups, menus, tmp_path):
    job = run_with_crash_and_replay(
        lambda: streaming.RequestLedger(str(tmp_path), groups, menus),
        first=[(1, "pair,pair,who", make_timestamp(9))],
        second=[
            (1, "pair,pair,who", make_timestamp(9)),
            (2, "solo,pair,lost,who", make_timestamp(1)),
        ],
    )
    assert sorted(job.result().collect()) == [
        ("lost", 1, 2, "unplannable", None),
        ("pair", 2, 1, "planned", 650),
        ("solo", 1, 2, "planned", 180),
        ("who", 2, 1, "unknown", None),
    ]
    assert job.itineraries.read().count() == 3
    assert [
        row.group_id
        for row in read_latest_version(spark, tmp_path / "itineraries").collect()
    ] == ["solo"]


def test_corrections_replan_only_affected_groups(spark, menus, tmp_path):
    def make_entry(entry_id, group_id, pos, origin, hours):
        return entry_id, group_id, pos, "Ana", origin, make_timestamp(hours)

    job = run_with_crash_and_replay(
        lambda: streaming.RosterPlans(str(tmp_path), menus),
        first=[
            make_entry(1, "a", 2, "AAA", 5),
            make_entry(2, "a", 7, "?", 5),
            make_entry(3, "b", 0, "AAA", 5),
            make_entry(4, "c", 0, "AAA", 5),
        ],
        second=[
            make_entry(5, "a", 2, "?", 1),
            make_entry(6, "a", 7, "BBB", 5),
            make_entry(7, "b", 1, None, 1),
        ],
    )
    assert sorted(job.result().collect()) == [
        ("a", 2, True, [0, 0, 0, 0], 650),
        ("b", 2, False, None, None),
        ("c", 1, True, [0, 1], 180),
    ]
    assert {
        row.group_id for row in read_latest_version(spark, tmp_path / "plans").collect()
    } == {"a", "b"}


def test_restart_reuses_static_lookup_until_it_changes(spark, tmp_path):
    def ingest_and_get_cost(group_id, timetable):
        job = streaming.RosterPlans(
            str(tmp_path), build_airport_menus(create_lines_df(spark, timetable))
        )
        entry_df = create_literal_df(
            spark,
            [(ord(group_id), group_id, 0, "Ana", "AAA", make_timestamp(0))],
            job.input_schema,
        )
        return (
            job.backfill([entry_df], f"{tmp_path}/inbox")
            .filter(f"group_id = '{group_id}'")
            .first()
            .cost
        )

    assert ingest_and_get_cost("a", TINY_TIMETABLE) == 180
    mtimes = get_file_mtimes(tmp_path / "lookups")
    assert (
        ingest_and_get_cost("b", TINY_TIMETABLE) == 180
        and mtimes
        and get_file_mtimes(tmp_path / "lookups") == mtimes
    )
    assert ingest_and_get_cost("c", [*TINY_TIMETABLE, "AAA,HUB,6:00,8:00,10"]) == 90
