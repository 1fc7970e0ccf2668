"""Batched planning runs that can be interrupted at any point and resumed."""

from __future__ import annotations

import hashlib
from collections.abc import Collection
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockplan import schemas
from flockplan.operators.batches import DEFAULT_BATCHES, assign_batches
from flockplan.operators.itinerary import score_itineraries, plan_group_travel
from flockplan.operators.problems import find_unplannable, require_plannable
from flockplan.operators.roster import flatten_groups
from flockplan.operators.skew import SizedLookup
from flockplan.operators.timetable import (
    LEGS,
    build_airport_menus,
    require_readable,
    timetable_rejects,
)
from flockplan.plans.travel import DEFAULT_OPTIONS, ITINERARY_COLUMNS, PlanOptions
from flockplan.session import materialize, create_literal_df, run_concurrently
from flockplan.settings import DEFAULT_RULES, TripRules
from flockplan.sources.folders import Folder
from flockplan.sources.versioned import KeyedTable

_MANIFEST_SCHEMA = "batch_id int, group_no bigint, group_id string, group_size int"


class BatchOutput:
    """The output directory and commit state of a batched run.

    ``itineraries`` and ``skipped_groups`` are plain Parquet tables with one partition per committed batch.
    Each run stages its output under ``_drafts``. A batch is committed once a marker in ``_finished`` records
    its run, and only then is that run's staged output moved into place. Uncommitted output from an
    interrupted run is never published; the next run's output supersedes it.

    Attributes:
        manifest: The group-to-batch assignment, fixed by the first run.
        rejected_lines: The malformed timetable lines found by the latest run.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, output_dir)
        self.manifest = KeyedTable(
            spark, f"{output_dir}/manifest", _MANIFEST_SCHEMA, ["group_id"]
        )
        self.rejected_lines = KeyedTable(
            spark, f"{output_dir}/rejected_lines", schemas.REJECTS_SCHEMA, ["line_no"]
        )

    def finished(self) -> dict[int, int]:
        """Map each committed batch ID to the number of the run that committed it."""
        markers = (name.split("-in-run-") for name in self._folder.names("_finished"))
        return {int(batch_id): int(run_no) for batch_id, run_no in markers}

    def itineraries(self) -> DataFrame:
        """Read the itineraries of the committed batches, including ``batch_id``."""
        return self._read("itineraries", schemas.PLANNED_ITINERARY)

    def skipped_groups(self) -> DataFrame:
        """Read the blocking findings of the committed batches, including ``batch_id``."""
        return self._read("skipped_groups", schemas.FINDINGS)

    def summary(self, rules: TripRules = DEFAULT_RULES) -> DataFrame:
        """Return each batch's committing run, its group count, and the size and cost of its published plans."""
        itineraries = self.itineraries()
        plans = score_itineraries(itineraries, ["batch_id", "group_id"], rules)
        costs = plans.groupBy("batch_id").agg(
            F.expr("count(*) AS planned_groups"), F.expr("sum(cost) AS total_cost")
        )
        batch_runs_sql = ", ".join(
            f"{batch_id}, {run_no}" for batch_id, run_no in self.finished().items()
        )
        return (
            self.manifest.read()
            .groupBy("batch_id")
            .agg(F.expr("count(*) AS group_count"))
            .join(costs, "batch_id", "left")
            .join(
                itineraries.groupBy("batch_id").agg(
                    F.expr("count(*) AS traveller_rows")
                ),
                "batch_id",
                "left",
            )
            .fillna(0)
            .selectExpr(
                "batch_id",
                f"try_element_at(CAST(map({batch_runs_sql}) AS map<int, int>), batch_id) AS finished_in_run",
                "group_count",
                "planned_groups",
                "traveller_rows",
                "total_cost",
            )
        )

    def check_settings(self, fingerprint: str) -> None:
        """Raise ``ValueError`` if an earlier run used a different configuration."""
        if any(not name.endswith(fingerprint) for name in self._folder.names("_runs")):
            raise ValueError(
                f"{self._folder.path} holds a run with other settings or another number of batches"
            )

    def check_input(self, checksum: str) -> None:
        """Raise ``ValueError`` if any committed batch was planned from different groups or flights."""
        checksums_by_run = dict(
            name.split("-")[:2] for name in self._folder.names("_runs")
        )
        if any(
            checksums_by_run[str(run_no)] != checksum
            for run_no in self.finished().values()
        ):
            raise ValueError(
                f"the groups or their flights have changed since batches were finished in {self._folder.path}; "
                "resume with the same input, or start afresh in a new folder"
            )

    def begin_run(self, fingerprint: str, checksum: str) -> int:
        """Register a run with its config fingerprint and input checksum, and return its 1-based number."""
        run_no = len(self._folder.names("_runs")) + 1
        self._folder.mark(f"_runs/{run_no}-{checksum}-{fingerprint}")
        return run_no

    def draft(self, table: str, df: DataFrame, run_no: int) -> None:
        """Stage batch output for ``itineraries`` or ``skipped_groups`` without publishing it."""
        df.write.partitionBy("batch_id").mode("append").parquet(
            f"{self._folder.path}/_drafts/{run_no}/{table}"
        )

    def mark_finished(self, batch_ids: Collection[int], run_no: int) -> None:
        """Write the markers that commit the output of run ``run_no`` for ``batch_ids``."""
        for batch_id in batch_ids:
            self._folder.mark(f"_finished/{batch_id}-in-run-{run_no}")

    def publish(self) -> None:
        """Move any committed partitions that are still in staging into the output tables."""
        batch_runs = self.finished()
        for run_no, table in product(
            set(batch_runs.values()), ("itineraries", "skipped_groups")
        ):
            committed_partitions = {
                f"batch_id={batch_id}"
                for batch_id in batch_runs
                if batch_runs[batch_id] == run_no
            }
            for partition in committed_partitions.intersection(
                self._folder.names(f"_drafts/{run_no}/{table}")
            ):
                self._folder.move(
                    f"_drafts/{run_no}/{table}/{partition}", f"{table}/{partition}"
                )

    def _read(self, table: str, schema: str) -> DataFrame:
        if not self._folder.names(table):
            return create_literal_df(self._spark, [], f"batch_id int, {schema}")
        df = self._spark.read.schema(f"{schema}, batch_id int").parquet(
            f"{self._folder.path}/{table}"
        )
        return df.select("batch_id", *schemas.column_names(schema))


class BatchRun:
    """A single attempt at a batched run. Construction validates the input and creates or loads the manifest."""

    def __init__(
        self,
        output: BatchOutput,
        groups: DataFrame,
        lines: DataFrame,
        num_batches: int = DEFAULT_BATCHES,
        options: PlanOptions = DEFAULT_OPTIONS,
    ) -> None:
        fingerprint = _config_fingerprint(num_batches, options)
        output.check_settings(fingerprint)
        self._output, self._options = output, options
        is_resuming = bool(output.finished())
        (self._menus, checksum), manifest = run_concurrently(
            groups.sparkSession,
            lambda: _validate_input(groups, lines, options),
            lambda: (
                output.manifest.read()
                if is_resuming
                else assign_batches(groups, num_batches)
            ),
        )
        if is_resuming and not groups.join(manifest, "group_id", "left_anti").isEmpty():
            raise ValueError(
                "some groups are not in the manifest of the run that is being resumed"
            )
        output.check_input(checksum)
        self.run_no = output.begin_run(fingerprint, checksum)
        writes = [lambda: output.rejected_lines.replace(timetable_rejects(lines))]
        if not is_resuming:
            writes.append(lambda: output.manifest.replace(manifest))
        run_concurrently(groups.sparkSession, *writes)
        self._groups = groups.select("group_id", "members").join(
            manifest.select("group_id", "batch_id"), "group_id"
        )

    def plan(self, batch_ids: Collection[int]) -> None:
        """Plan the given batches together across the whole cluster and stage their output."""
        rules = self._options.rules
        search = self._options.search
        groups = materialize(self._groups.filter(F.expr("batch_id").isin(*batch_ids)))
        findings = find_unplannable(groups, self._menus, rules=rules).filter("blocking")
        skipped_groups = findings.join(
            groups.select("group_id", "batch_id"), "group_id"
        )
        itineraries = plan_group_travel(
            flatten_groups(groups), self._menus, rules, search
        )
        run_concurrently(
            groups.sparkSession,
            lambda: self._output.draft(
                "itineraries",
                itineraries.select(*ITINERARY_COLUMNS, "batch_id"),
                self.run_no,
            ),
            lambda: self._output.draft("skipped_groups", skipped_groups, self.run_no),
        )

    def finish(self, batch_ids: Collection[int]) -> None:
        """Commit and publish the given staged batches."""
        self._output.mark_finished(batch_ids, self.run_no)
        self._output.publish()


def plan_batches(
    groups: DataFrame,
    lines: DataFrame,
    output_dir: str,
    num_batches: int = DEFAULT_BATCHES,
    only: Collection[int] | None = None,
    options: PlanOptions = DEFAULT_OPTIONS,
    at_once: int = DEFAULT_BATCHES,
) -> BatchOutput:
    """Plan the batches not yet committed in ``output_dir``. If none are pending, no new output is written.

    Args:
        groups: The nested groups. Changes to groups or members are rejected once a batch is committed.
        lines: The timetable lines. Changes to available flights are rejected once a batch is committed.
        output_dir: The directory for the run's output and progress markers.
        num_batches: The number of batches to split the groups into.
        only: The batch IDs to plan in this call. Defaults to all.
        options: The planning options.
        at_once: The maximum number of batches per Spark job, which bounds the work lost to an interruption.
    """
    if num_batches < 1 or at_once < 1:
        raise ValueError("num_batches and at_once must be at least 1")
    requested_ids = set(range(num_batches) if only is None else only)
    if not requested_ids <= set(range(num_batches)):
        raise ValueError(f"batches are numbered from 0 to {num_batches - 1}")
    output = BatchOutput(groups.sparkSession, output_dir)
    output.check_settings(_config_fingerprint(num_batches, options))
    output.publish()
    pending_ids = sorted(requested_ids - set(output.finished()))
    if pending_ids:
        run = BatchRun(output, groups, lines, num_batches, options)
        for start in range(0, len(pending_ids), at_once):
            run.plan(pending_ids[start : start + at_once])
            run.finish(pending_ids[start : start + at_once])
    else:
        output.check_input(
            _input_checksum(groups, build_airport_menus(lines, options.rules))
        )
    return output


def _validate_input(
    groups: DataFrame, lines: DataFrame, options: PlanOptions
) -> tuple[SizedLookup, str]:
    """Return the airport menus and :func:`_input_checksum`. In strict mode, bad input fails here before any write."""
    menus = SizedLookup(build_airport_menus(lines, options.rules))
    if options.strict:
        require_readable(lines)
        require_plannable(find_unplannable(groups, menus, rules=options.rules))
    return menus, _input_checksum(groups, menus.rows)


def _input_checksum(groups: DataFrame, menus: DataFrame) -> str:
    """Hash all input data that plans depend on, ignoring row order and line numbers."""
    tables = groups.select("group_id", "group_seq", "members"), menus.drop(
        *(f"{leg}_line_no" for leg in LEGS)
    )
    group_hashes, menu_hashes = (
        df.selectExpr("xxhash64(to_json(struct(*))) AS hash") for df in tables
    )
    totals = (
        group_hashes.union(menu_hashes)
        .selectExpr("count(*)", "sum(CAST(hash AS decimal(20, 0)))")
        .first()
    )
    return hashlib.sha256(repr(tuple(totals)).encode()).hexdigest()[:16]


def _config_fingerprint(num_batches: int, options: PlanOptions) -> str:
    return hashlib.sha256(
        repr((num_batches, options.rules, options.search)).encode()
    ).hexdigest()[:16]
