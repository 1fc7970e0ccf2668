"""Queries that validate, score and rank the stored candidates and publish the best one per group."""

from pyspark.sql import Column, DataFrame, SparkSession

from flockplan.functions import cost
from flockplan.operators import itinerary, populations, ranking, scoring
from flockplan.operators.skew import SHARD
from flockplan.queries.dataset import Dataset, select_with_gene_strings
from flockplan.session import materialize, new_work_dir
from flockplan.settings import DEFAULT_RULES, DEFAULT_SEARCH, Layout
from flockplan.sources import itinerary_files


def drop_void_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates that can be scored, and quarantine the invalid ones with a reason."""
    dataset = Dataset(spark, data_dir)
    validated = materialize(
        scoring.validate_candidates(dataset.candidates, dataset.problems)
    )
    validated.filter("reason IS NOT NULL").write.parquet(
        new_work_dir(spark, "dropped-candidates")
    )
    return select_with_gene_strings(
        validated.filter("reason IS NULL"), "candidate_id", "group_id", "genes"
    )


def decode_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each candidate into flight options per traveller, in both the chained and paired layouts."""
    dataset = Dataset(spark, data_dir)
    return scoring.decode_candidates(
        scoring.filter_valid_candidates(dataset.candidates, dataset.problems)
    ).selectExpr(
        "candidate_id",
        "pos",
        "group_id",
        "origins[pos] AS origin",
        "out_option",
        "return_option",
        *scoring.option_columns_sql(Layout.PAIRED, prefix="paired_"),
    )


def resolve_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the outbound and return flights for each candidate and traveller."""
    columns = [
        f"{leg}_{name}"
        for leg in ("out", "return")
        for name in ("line_no", "depart_min", "arrive_min", "price")
    ]
    return Dataset(spark, data_dir).legs.select(
        "candidate_id", "pos", "group_id", *columns
    )


def total_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the ticket prices for each candidate."""
    return _aggregate_per_candidate(Dataset(spark, data_dir), cost.total_fare())


def meeting_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest outbound arrival and earliest return departure for each candidate."""
    return _aggregate_per_candidate(Dataset(spark, data_dir), *cost.meeting_bounds())


def total_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the travellers' wait times, in minutes, for each candidate."""
    return _aggregate_per_candidate(Dataset(spark, data_dir), cost.total_wait())


def schedule_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate by fare, wait time and rental surcharge."""
    return Dataset(spark, data_dir).scored.select(
        "candidate_id",
        "group_id",
        "fare",
        "latest_arrival",
        "earliest_departure",
        "wait",
        "surcharge",
        "cost",
    )


def rental_surcharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per group how many candidates incur an extra rental day, and the lowest cost with and without it."""
    return populations.surcharge_summary(Dataset(spark, data_dir).scored)


def traveller_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrival and departure wait times for each candidate and traveller."""
    waits = scoring.traveller_waits(Dataset(spark, data_dir).legs)
    return waits.select(
        "candidate_id", "pos", "group_id", "arrival_wait", "departure_wait"
    )


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidates within each group by ascending cost."""
    dataset = Dataset(spark, data_dir)
    scored = scoring.schedule_cost(
        dataset.candidates, dataset.problems, keep_shard=True
    )
    ranked = ranking.rank_candidates(
        scored, dataset.candidates, DEFAULT_RULES, complete=True
    )
    return ranked.select("candidate_id", "group_id", "cost", "rank_no")


def select_elite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top ten candidates per group, which would survive to the next generation."""
    elite = ranking.select_elite(
        Dataset(spark, data_dir).scored, DEFAULT_SEARCH.survivors
    )
    return select_with_gene_strings(
        elite, "group_id", "rank_no", "candidate_id", "genes", "cost"
    )


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-cost candidate for each group."""
    return select_with_gene_strings(
        Dataset(spark, data_dir).best, "group_id", "candidate_id", "genes", "cost"
    )


def itinerary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each group's best candidate into one row per traveller with flight times and prices."""
    columns = [
        f"{leg}_{name}"
        for leg in ("out", "return")
        for name in ("price", "depart", "arrive")
    ]
    return Dataset(spark, data_dir).best_itineraries.select(
        "group_id", "pos", "traveller", "origin", *columns
    )


def itinerary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each group's best candidate as a plain-text schedule with one line per traveller."""
    report = materialize(
        itinerary.itinerary_report(Dataset(spark, data_dir).best_itineraries)
    )
    itinerary_files.write_report(report, new_work_dir(spark, "report"))
    return report


def write_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each group's best itinerary to CSV files and read them back."""
    output_dir = new_work_dir(spark, "published")
    itinerary_files.write_itineraries(
        Dataset(spark, data_dir).best_itineraries, output_dir
    )
    return itinerary_files.read_itineraries(spark, output_dir)


def _aggregate_per_candidate(data: Dataset, *aggregates: Column) -> DataFrame:
    return data.legs.groupBy(*scoring.CANDIDATE_KEYS).agg(*aggregates).drop(SHARD)
