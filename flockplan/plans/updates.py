"""Incrementally updated stores for timetables, plans and itineraries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockplan.operators.itinerary import format_itineraries
from flockplan.operators.problems import build_planning_problems
from flockplan.operators.roster import flatten_groups
from flockplan.operators.skew import KeySet
from flockplan.operators.solving import exact_optimum
from flockplan.operators.timetable import (
    IS_FLIGHT,
    find_changed_airports,
    get_latest_changes,
    number_options,
    parse_flights,
)
from flockplan.schemas import TEXT_ITINERARY, column_names
from flockplan.session import materialize
from flockplan.settings import DEFAULT_RULES, TripRules
from flockplan.sources.versioned import KeyedTable


class TimetableStore:
    """A store of timetable lines that merges change batches idempotently and in any order.

    Each edited line records its latest change, and deleted lines remain as tombstones, so that stale
    late-arriving changes are ignored.
    """

    _SCHEMA = "line_no bigint, line_text string, loaded_text string, changed_at timestamp_ntz, change_id bigint"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, self._SCHEMA, ["line_no"])

    def load(self, lines: DataFrame) -> None:
        """Overwrite the store with a full timetable snapshot."""
        null_change_columns = [
            "NULL AS loaded_text",
            "NULL AS changed_at",
            "NULL AS change_id",
        ]
        self._table.replace(
            lines.selectExpr("line_no", "line_text", *null_change_columns)
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert the latest change for each line if it is newer than the stored version."""
        affected_lines = self._table.read(only=KeySet(changes, ["line_no"]))
        stored_lines = affected_lines.selectExpr(
            "line_no", "struct(* EXCEPT (line_no)) AS stored"
        )
        joined = get_latest_changes(changes).join(stored_lines, "line_no", "left")
        newer_changes = joined.filter(
            "stored.change_id IS NULL OR (changed_at, change_id) > (stored.changed_at, stored.change_id)"
        )
        loaded_text_sql = "IF(stored.change_id IS NULL, stored.line_text, stored.loaded_text) AS loaded_text"
        self._table.upsert(
            newer_changes.selectExpr("* EXCEPT (stored)", loaded_text_sql)
        )

    def lines(self) -> DataFrame:
        """Return the current lines with their ``status`` relative to the loaded snapshot."""
        active_lines = self._table.read().filter("line_text IS NOT NULL")
        return active_lines.selectExpr(
            "line_no",
            "line_text",
            """CASE WHEN change_id IS NULL OR line_text = loaded_text THEN 'kept'
                    WHEN loaded_text IS NULL THEN 'inserted'
                    ELSE 'updated' END AS status""",
        )

    def numbered_lines(self) -> DataFrame:
        """Return :meth:`lines` with the current ``option_no``, which is null for lines that are not flights."""
        lines = self.lines()
        flights = number_options(
            parse_flights(lines).select(*lines.columns, "origin", "dest")
        )
        non_flight_lines = lines.filter(f"NOT {IS_FLIGHT}")
        return flights.select(*lines.columns, "option_no").unionByName(
            non_flight_lines, allowMissingColumns=True
        )


class PlanStore:
    """A store of the lowest-cost schedule for each plannable group: ``group_id, genes, cost``."""

    def __init__(
        self, spark: SparkSession, path: str, rules: TripRules = DEFAULT_RULES
    ) -> None:
        self._table = KeyedTable(
            spark, path, "group_id string, genes array<int>, cost bigint", ["group_id"]
        )
        self._rules = rules

    def read(self) -> DataFrame:
        """Read the current plans."""
        return self._table.read()

    def plan_all(self, groups: DataFrame, menus: DataFrame) -> None:
        """Solve all ``groups`` and overwrite the stored plans."""
        self._table.replace(self._solve(groups, menus))

    def replan(
        self, groups: DataFrame, old_menus: DataFrame, new_menus: DataFrame
    ) -> DataFrame:
        """Recompute the stored plans only for groups with a member whose flight options changed.

        Returns ``group_id, old_cost, new_genes, new_cost`` for these groups, with nulls where a group
        isn't plannable.
        """
        changed_airports = KeySet(
            find_changed_airports(old_menus, new_menus), ["origin"]
        )
        affected_members = changed_airports.pick(
            flatten_groups(groups), spread_by=["group_id", "pos"]
        )
        affected_groups = materialize(
            groups.join(
                affected_members.select("group_id").distinct(), "group_id", "left_semi"
            )
        )
        old_costs = self._table.read(
            only=KeySet(affected_groups, ["group_id"])
        ).selectExpr("group_id", "cost AS old_cost")
        new_plans = self._solve(affected_groups, new_menus)
        updates = materialize(
            affected_groups.select("group_id")
            .join(old_costs, "group_id", "left")
            .join(new_plans, "group_id", "left")
        )
        self._table.upsert(
            updates.filter("cost IS NOT NULL"), delete=updates.filter("cost IS NULL")
        )
        return updates.selectExpr(
            "group_id", "old_cost", "genes AS new_genes", "cost AS new_cost"
        )

    def _solve(self, groups: DataFrame, menus: DataFrame) -> DataFrame:
        problems = build_planning_problems(flatten_groups(groups), menus, self._rules)
        return exact_optimum(problems, self._rules).select("group_id", "genes", "cost")


class ItineraryStore:
    """A store of string-formatted itineraries, upserted by whole group. ``status`` records a row's last change."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark,
            path,
            f"{TEXT_ITINERARY}, status string",
            ["group_id"],
            spread_by=["pos"],
        )

    def read(self) -> DataFrame:
        """Read the current itineraries."""
        return self._table.read()

    def load(self, bookings: DataFrame) -> None:
        """Overwrite the store with deduplicated ``bookings``, preserving their raw values."""
        self._table.replace(
            bookings.selectExpr(
                *column_names(TEXT_ITINERARY), "'kept' AS status"
            ).distinct()
        )

    def merge(self, itineraries: DataFrame) -> None:
        """Replace all stored rows of the groups in ``itineraries``."""
        updates = materialize(format_itineraries(itineraries))
        existing_keys = self._table.read(only=KeySet(updates, ["group_id"])).selectExpr(
            "group_id", "pos", "true AS known"
        )
        joined = updates.join(existing_keys, ["group_id", "pos"], "left")
        self._table.upsert(
            joined.selectExpr(
                "* EXCEPT (known)", "IF(known, 'updated', 'inserted') AS status"
            )
        )
