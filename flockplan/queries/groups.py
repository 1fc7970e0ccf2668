"""Queries that reshape, filter, batch and validate travel groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockplan.operators import batches, per_group, problems, requests, roster
from flockplan.queries.dataset import Dataset
from flockplan.session import new_work_dir
from flockplan.sources.tables import write_table


def flatten_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested groups into one row per traveller."""
    return Dataset(spark, data_dir).roster.select(
        "group_id", "pos", "traveller", "origin"
    )


def collect_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current roster as one member array per group, and return each array as a delimited string."""
    current_roster = roster.current_roster(
        Dataset(spark, data_dir).table("roster_entries")
    )
    nested_rosters = write_table(
        roster.collect_rosters(current_roster), new_work_dir(spark, "rosters")
    )
    members_expr = "transform(members, member -> concat(coalesce(member.traveller, ''), '@', coalesce(member.origin, '')))"
    return nested_rosters.selectExpr(
        "group_id",
        "size(members) AS group_size",
        f"array_join({members_expr}, ';') AS members",
    )


def apply_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a table function to each group's roster to flag duplicate travellers and names with multiple origins."""
    current_roster = roster.current_roster(
        Dataset(spark, data_dir).table("roster_entries")
    )
    return per_group.apply_per_group(
        current_roster.select("group_id", "pos", "traveller", "origin"),
        per_group.flag_repeats,
        keys=["group_id"],
        order=["pos"],
        schema=per_group.DUPLICATE_FLAGS_SCHEMA,
        table_type="arrow",
    )


def select_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups referenced by plan requests, with the request count for each."""
    dataset = Dataset(spark, data_dir)
    return requests.select_groups(
        dataset.groups, dataset.table("plan_requests")
    ).selectExpr(
        "group_id",
        "group_seq",
        f"{roster.GROUP_SIZE_SQL} AS group_size",
        "request_count",
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the groups to four batches in round-robin order."""
    return batches.assign_batches(Dataset(spark, data_dir).groups).select(
        "group_id", "group_no", "batch_id"
    )


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch manifest, and return each batch's group ids as one comma-separated worker argument."""
    batched_groups = batches.assign_batches(Dataset(spark, data_dir).groups)
    manifest_pages = write_table(
        batches.batch_manifest(batched_groups), new_work_dir(spark, "manifest")
    )
    return manifest_pages.groupBy("batch_id").agg(
        F.expr("sum(group_count) AS group_count"),
        F.expr("sum(traveller_count) AS traveller_count"),
        F.expr(
            "array_join(sort_array(collect_list(struct(page_no, group_ids))).group_ids, ',') AS group_ids"
        ),
    )


def search_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower and upper bounds of each gene for every plannable group."""
    return problems.search_domain(Dataset(spark, data_dir).problems)


def find_unplannable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return validation findings: routes with no or few options, empty groups and unknown requested ids."""
    dataset = Dataset(spark, data_dir)
    findings = problems.find_unplannable(
        dataset.groups, dataset.menus, dataset.table("plan_requests")
    )
    return write_table(findings, new_work_dir(spark, "findings"))
