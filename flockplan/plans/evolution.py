"""Genetic search that checkpoints its populations so it can be stopped and resumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockplan.operators.breeding import build_parent_pools
from flockplan.operators.search import resume_search, travel_cost
from flockplan.settings import DEFAULT_RULES, SearchSettings, TripRules

_POPULATION_SCHEMA = "group_id string, candidate_id bigint, genes array<int>, cost bigint, generation int"


def evolve_populations(
    scored: DataFrame,
    problems: DataFrame,
    path: str,
    settings: SearchSettings,
    generation: int = 1,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Evolve the ``scored`` candidates from ``generation`` to ``settings.generations`` and write them to ``path``.

    Returns the saved candidates. ``candidate_id`` is each candidate's position within its group.
    """
    population = resume_search(
        build_parent_pools(scored, problems, settings),
        travel_cost(rules),
        generation,
        settings,
    )
    population.selectExpr(
        "group_id",
        "bigint(candidate_no) AS candidate_id",
        "genes",
        "cost",
        f"{settings.generations:d} AS generation",
    ).write.parquet(path)
    return read_populations(scored.sparkSession, path)


def resume_populations(
    checkpoint: DataFrame,
    problems: DataFrame,
    path: str,
    settings: SearchSettings,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Resume from the populations in ``checkpoint``, producing the same result as an uninterrupted search.

    If the timetable has since changed, rescore ``checkpoint`` with ``schedule_cost`` first.
    """
    generation = checkpoint.agg(F.max("generation")).first()[0] or 1
    return evolve_populations(checkpoint, problems, path, settings, generation, rules)


def read_populations(spark: SparkSession, path: str) -> DataFrame:
    """Read the candidates with a non-null cost from ``path``: ``group_id, candidate_id, genes, cost, generation``."""
    return (
        spark.read.schema(_POPULATION_SCHEMA).parquet(path).filter("cost IS NOT NULL")
    )
