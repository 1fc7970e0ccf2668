"""Streaming jobs that process candidates, plan requests and roster entries against a static timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan import schemas
from flockplan.operators.crowds import (
    LARGE_GROUP_THRESHOLD,
    solve_large_groups,
    large_group_schedules,
    split_large_groups,
)
from flockplan.operators.itinerary import choose_schedules, build_itineraries
from flockplan.operators.problems import TRAVEL_COLUMNS, build_planning_problems
from flockplan.operators.ranking import BEST_CANDIDATE_AGG, RANK_ORDER
from flockplan.operators.requests import explode_requested_groups
from flockplan.operators.roster import close_gaps, current_roster, flatten_groups
from flockplan.operators.scoring import schedule_cost
from flockplan.operators.skew import KeySet
from flockplan.session import materialize, run_concurrently
from flockplan.settings import DEFAULT_RULES, SearchSettings, TripRules
from flockplan.streaming.job import StreamJob, deduplicate_stream


class BestCandidates(StreamJob):
    """Scores incoming candidates and maintains the cheapest candidate and ``valid_count`` for each group."""

    input_schema = schemas.CANDIDATES
    _BEST = "group_id string, valid_count bigint, candidate_id bigint, genes array<int>, cost bigint"

    def __init__(
        self, folder: str, problems: DataFrame, rules: TripRules = DEFAULT_RULES
    ) -> None:
        super().__init__(problems.sparkSession, folder)
        self._problems = self._lookup(
            "problems", problems.select("group_id", "hi", *TRAVEL_COLUMNS), "group_id"
        )
        self._rules = rules
        self._best = self._table("best", self._BEST, ["group_id"])

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_keys = KeySet(batch_df, ["group_id"], find_hot=True)
        scored = schedule_cost(
            batch_df, self._problems.near(batch_keys), self._rules, hot=batch_keys.hot
        )
        new_candidates = scored.selectExpr("group_id", "1L AS valid_count", *RANK_ORDER)
        by_group = (
            self._best.read(only=batch_keys)
            .unionByName(new_candidates)
            .groupBy("group_id")
        )
        best = by_group.agg(
            F.expr("sum(valid_count) AS valid_count"),
            F.expr(f"{BEST_CANDIDATE_AGG} AS best"),
        )
        self._best.upsert(
            best.select("group_id", "valid_count", "best.*"), version=batch_id
        )

    def result(self) -> DataFrame:
        return self._best.read()


class RequestLedger(StreamJob):
    """Plans each group on its first request and maintains a request count for every requested group ID.

    Attributes:
        itineraries: Itineraries of all groups planned so far.
    """

    input_schema = schemas.PLAN_REQUESTS
    output_mode = "update"
    _LEDGER = "group_id string, request_count bigint, last_request_id bigint, status string, cost bigint"

    def __init__(
        self,
        folder: str,
        groups: DataFrame,
        menus: DataFrame,
        rules: TripRules = DEFAULT_RULES,
        search: SearchSettings | None = None,
    ) -> None:
        super().__init__(groups.sparkSession, folder)
        self._groups = self._lookup(
            "groups", groups.select("group_id", "members"), "group_id"
        )
        self._menus = self._lookup("menus", menus, "origin")
        self._rules = rules
        self._search = search
        self._ledger = self._table("ledger", self._LEDGER, ["group_id"])
        self.itineraries = self._table(
            "itineraries", schemas.PLANNED_ITINERARY, ["group_id"], spread_by=["pos"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            explode_requested_groups(deduplicate_stream(stream, "request_id"))
            .groupBy("group_id")
            .agg(
                F.expr("count(*) AS request_count"),
                F.expr(
                    "max(struct(requested_at, request_id)).request_id AS last_request_id"
                ),
            )
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_keys = KeySet(batch_df, ["group_id"])
        existing_entries = self._ledger.read(only=batch_keys).select(
            "group_id", "status", "cost"
        )
        matched_groups = batch_keys.pick(
            self._groups.near(batch_keys), spread_by=["group_id"]
        )
        new_groups = materialize(
            matched_groups.join(existing_entries, "group_id", "left_anti")
        )
        roster = flatten_groups(new_groups)
        menus = self._menus.near(KeySet(roster, ["origin"]))
        problems = build_planning_problems(roster, menus, self._rules)
        schedules = materialize(choose_schedules(problems, self._rules, self._search))
        # Write the ledger last so a replayed micro-batch finds the same new groups until that write commits.
        self.itineraries.upsert(
            build_itineraries(schedules, roster, menus, self._rules), version=batch_id
        )
        new_entries = new_groups.join(schedules, "group_id", "left").selectExpr(
            "group_id", "IF(cost IS NULL, 'unplannable', 'planned') AS status", "cost"
        )
        ledger_updates = existing_entries.unionByName(new_entries).join(
            batch_df, "group_id", "right"
        )
        self._ledger.upsert(
            ledger_updates.fillna({"status": "unknown"}), version=batch_id
        )

    def result(self) -> DataFrame:
        return self._ledger.read()


class RosterPlans(StreamJob):
    """Maintains each group's cheapest schedule, recomputing only the groups present in each micro-batch."""

    input_schema = schemas.ROSTER_ENTRIES
    _PLANS = "group_id string, group_size int, plannable boolean, genes array<int>, cost bigint"

    def __init__(
        self,
        folder: str,
        menus: DataFrame,
        rules: TripRules = DEFAULT_RULES,
        crowd_size: int = LARGE_GROUP_THRESHOLD,
    ) -> None:
        super().__init__(menus.sparkSession, folder)
        self._menus = self._lookup("menus", menus, "origin")
        self._rules = rules
        self._crowd_size = crowd_size
        self._members = self._table(
            "members",
            schemas.ROSTER_ENTRIES,
            ["group_id", "pos"],
            bucket_by=["group_id"],
        )
        self._plans = self._table("plans", self._PLANS, ["group_id"])

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_members = self._members.read(only=KeySet(batch_df, ["group_id"]))
        roster = materialize(current_roster(existing_members.unionByName(batch_df)))
        run_concurrently(
            self.spark,
            lambda: self._members.upsert(roster, version=batch_id),
            lambda: self._plans.upsert(self._solve(roster), version=batch_id),
        )

    def result(self) -> DataFrame:
        return self._plans.read()

    def _solve(self, roster: DataFrame) -> DataFrame:
        regular_groups, large_groups = split_large_groups(roster, self._crowd_size)
        menus = self._menus.near(KeySet(roster, ["origin"]))
        best_schedules = choose_schedules(
            build_planning_problems(regular_groups, menus, self._rules), self._rules
        )
        if large_groups is not None:
            best_schedules = best_schedules.unionByName(
                large_group_schedules(
                    solve_large_groups(close_gaps(large_groups), menus, self._rules)
                )
            )
        group_sizes = roster.groupBy("group_id").agg(F.expr("count(*) AS group_size"))
        return group_sizes.join(best_schedules, "group_id", "left").selectExpr(
            "*", "cost IS NOT NULL AS plannable"
        )
