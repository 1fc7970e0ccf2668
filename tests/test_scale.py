"""Tests that hot keys are spread across tasks and query plans avoid operators that would fail at scale."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flockplan.operators.itinerary import (
    choose_schedules,
    build_itineraries,
    plan_group_travel,
)
from flockplan.operators.ordering import (
    ROW_NUMBER,
    add_global_row_number,
    with_running_totals,
)
from flockplan.operators.skew import (
    ROWS_PER_SHARD,
    SHARDS_PER_TASK,
    KeySet,
    SizedLookup,
    find_hot_keys,
    is_balanced,
    lookup_join,
)
from flockplan.operators.timetable import build_destination_menus
from flockplan.queries import candidates, optimum, search
from flockplan.session import task_count
from tests.helpers import to_multiset

ROWS = 90_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with partition coalescing and auto-broadcast disabled to mimic large-scale query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def create_keyed_df(session, key_expr: str, count: int = ROWS):
    return session.range(count).selectExpr(
        "id", f"{key_expr} AS key", "pmod(hash(id), 1000) AS value"
    )


def get_max_partition_fraction(df) -> float:
    sizes = [
        row["count"]
        for row in df.checkpoint().groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_is_balanced(cluster, how):
    df = create_keyed_df(
        cluster, "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 1000 END"
    )
    lookup_df = cluster.range(1600).selectExpr("id div 2 AS key", "id AS found")
    joined_df = lookup_join(df, lookup_df, ["key"], spread_by=["id"], how=how)
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))
    assert get_max_partition_fraction(joined_df) < 0.2


def test_temporary_columns_do_not_collide_with_input_columns(cluster):
    colliding_cols = [
        "_shard",
        "_SHARDS",
        "_range",
        "_rows",
        "_elsewhere",
        "_before_nth",
        "`odd name`",
    ]
    df = create_keyed_df(cluster, "IF(id % 3 = 0, 0, id)", 9000).selectExpr(
        "*", *(f"-1 AS {name}" for name in colliding_cols)
    )
    lookup_df = cluster.range(50).selectExpr("id AS key", "-2 AS __shard")
    assert to_multiset(
        lookup_join(df, lookup_df, ["key"], spread_by=["id"])
    ) == to_multiset(df.join(lookup_df, "key"))
    expected_df = df.selectExpr("*", "IF(key = 0, id div 3, 0)")
    assert to_multiset(
        with_running_totals(df, ["key"], ["id"], {"nth": ROW_NUMBER})
    ) == to_multiset(expected_df)


@pytest.mark.parametrize(("allowed_bytes", "shuffled"), [(1 << 20, False), (100, True)])
def test_keys_are_broadcast_only_below_size_threshold(
    cluster, monkeypatch, capsys, allowed_bytes, shuffled
):
    monkeypatch.setattr("flockplan.operators.skew.BROADCAST_BYTES", allowed_bytes)
    df = create_keyed_df(cluster, "IF(id % 3 = 0, 0, id % 1000)")
    key_set = KeySet(create_keyed_df(cluster, "id % 10"), ["key"])
    matched_df = key_set.pick(df, spread_by=["id"])
    assert (
        ("SortMergeJoin" in get_explain_output(matched_df, capsys))
        == shuffled
        == (key_set.narrow(df) is df)
    )
    assert to_multiset(matched_df.select(*df.columns)) == to_multiset(
        df.filter("key < 10")
    )


@pytest.mark.parametrize("allowed_bytes", [1 << 20, 100])
def test_itineraries_match_with_and_without_menu_broadcast(
    awkward, monkeypatch, allowed_bytes
):
    monkeypatch.setattr("flockplan.operators.skew.BROADCAST_BYTES", allowed_bytes)
    menus = SizedLookup(awkward.menus)
    assert menus.is_small == (allowed_bytes > 100)
    expected_df = build_itineraries(
        choose_schedules(awkward.problems), awkward.roster, awkward.menus
    )
    assert to_multiset(
        plan_group_travel(awkward.roster, menus).select(*expected_df.columns)
    ) == to_multiset(expected_df)


def test_planning_with_small_menus_shuffles_only_roster_columns(sample, capsys):
    plan = get_explain_output(
        plan_group_travel(sample.roster.drop("group_seq"), SizedLookup(sample.menus)),
        capsys,
    )
    [exchange_input] = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert set(re.findall(r"(\w+)#", exchange_input)) == {
        "group_id",
        "pos",
        "traveller",
        "origin",
    }


def test_large_group_is_exploded_without_copying_genes_per_member(spark, sample):
    origin = sample.problems.selectExpr("min(origins[0])").first()[0]
    roster = (
        spark.range(ROWS)
        .selectExpr("'all' AS group_id", "int(id) AS pos")
        .withColumn("origin", F.lit(origin))
    )
    planned_df = plan_group_travel(roster, SizedLookup(sample.menus)).select(
        "pos", "out_price"
    )
    assert sorted(
        pos for pos, price in planned_df.collect() if price is not None
    ) == list(range(ROWS))
    assert re.search(
        r"\*\(\d+\) Generate inline",
        planned_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_hot_key_count_is_bounded(cluster):
    df = create_keyed_df(cluster, "id % 100", count=100 * (ROWS_PER_SHARD + 1))
    assert (
        find_hot_keys(df, ["key"]).count()
        == SHARDS_PER_TASK * task_count(cluster)
        < 100
    )


@pytest.mark.parametrize(
    ("key", "balanced"),
    [("IF(id % 3 = 0, 500, id % 1000)", False), ("id % 1000", True)],
)
def test_running_totals_are_exact_and_balanced(cluster, key, balanced):
    df = create_keyed_df(cluster, key)
    assert is_balanced(df, ["key"]) == balanced
    actual_df = with_running_totals(
        df,
        ["key"],
        ["id"],
        {"place": ROW_NUMBER, "lowest": ("min", "value")},
        count_as="size",
    )

    rows_by_key, expected = defaultdict(list), []
    for row in sorted(df.collect()):
        rows_by_key[row.key].append(row)
    for sorted_rows in rows_by_key.values():
        running_min = None
        for row_number, row in enumerate(sorted_rows):
            expected.append((*row, row_number, running_min, len(sorted_rows)))
            running_min = (
                row.value if running_min is None else min(running_min, row.value)
            )
    assert to_multiset(actual_df) == to_multiset(expected)
    assert get_max_partition_fraction(actual_df) < 0.2


def test_global_row_numbering_is_distributed_across_partitions(cluster):
    numbered_df = add_global_row_number(
        create_keyed_df(cluster, "0"), ["value", "id"], "place"
    )
    assert [row.place for row in numbered_df.orderBy("value", "id").collect()] == list(
        range(ROWS)
    )
    assert get_max_partition_fraction(numbered_df) < 0.2


@pytest.mark.parametrize(
    "query",
    [
        candidates.traveller_waits,
        candidates.itinerary_table,
        search.crossover_genes,
        search.next_generation,
    ],
)
def test_table_operators_stay_in_jvm_and_use_equi_joins(
    cluster, sample_dir, capsys, query
):
    plan = get_explain_output(query(cluster, sample_dir), capsys)
    for forbidden in ("Python", "Arrow", "Cartesian", "NestedLoop", "SinglePartition"):
        assert forbidden not in plan


def test_key_set_detects_hot_keys(cluster):
    df = create_keyed_df(
        cluster, "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 50) END"
    )
    key_set = KeySet(df, ["key"], find_hot=True)
    assert to_multiset(key_set.keys) == to_multiset(df.select("key").distinct())
    assert (
        to_multiset(key_set.hot)
        == to_multiset(find_hot_keys(df, ["key"]))
        == to_multiset([("hot", 15), (None, 15)])
    )


def test_candidates_are_scored_without_shuffling_travellers(
    cluster, sample_dir, capsys
):
    plan = get_explain_output(candidates.schedule_cost(cluster, sample_dir), capsys)
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]
    for pruned_col in ("created_at", "traveller", "_details"):
        assert pruned_col not in plan


def test_elite_selection_applies_partial_limit_before_shuffle(
    cluster, sample_dir, capsys
):
    plan = get_explain_output(candidates.select_elite(cluster, sample_dir), capsys)
    assert re.search(r"\[group_id#\d+\], \[cost.*row_number\(\), 10, Partial", plan)


def test_only_flights_at_meeting_airports_are_shuffled_and_ranked(sample, capsys):
    plan = get_explain_output(
        build_destination_menus(sample.lines, sample.table("meeting_airports")), capsys
    )
    assert (
        plan.index("Window")
        < plan.rindex("- Exchange")
        < plan.index("BroadcastHashJoin")
    )


@pytest.mark.parametrize("query", [search.optimize_groups, optimum.exact_optimum])
def test_solver_uses_full_parallelism_on_small_input(spark, sample_dir, query):
    assert query(spark, sample_dir).rdd.getNumPartitions() == task_count(spark)
