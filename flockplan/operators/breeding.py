"""Genetic algorithm steps implemented as native Spark operators on population tables.

Use them for populations that are persisted, inspected or very large. To run many consecutive generations, use
:mod:`flockplan.operators.search`, which makes the same random draws and produces the same candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.functions.draws import RandomDraws, stream_id_sql
from flockplan.functions.genes import mutated, spliced
from flockplan.kernels.draws import KIND, PARENT, PARTNER, POSITION
from flockplan.operators.ranking import select_elite
from flockplan.operators.scoring import filter_valid_candidates
from flockplan.session import task_count
from flockplan.settings import DEFAULT_SEARCH, SearchSettings


def init_population(
    problems: DataFrame, settings: SearchSettings = DEFAULT_SEARCH
) -> DataFrame:
    """Create generation 1 as ``group_id, candidate_no, genes``, sampling genes uniformly between ``lo`` and ``hi``."""
    gene_offset_sql = RandomDraws("_stream", 1, "candidate_no").below(
        "bigint(top) - lo[slot] + 1", lane="slot"
    )
    return _explode_population(
        problems.select("group_id", "lo", "hi"), settings
    ).selectExpr(
        "group_id",
        "candidate_no",
        f"transform(hi, (top, slot) -> int(lo[slot] + {gene_offset_sql})) AS genes",
    )


def mutate_genes(
    candidates: DataFrame,
    problems: DataFrame,
    settings: SearchSettings = DEFAULT_SEARCH,
) -> DataFrame:
    """Mutate each valid candidate, adding a random ``slot``, a random boolean ``heads`` and the ``child_genes``."""
    draws = RandomDraws(
        stream_id_sql(settings.seed, "'mutation'", "group_id", "candidate_id")
    )
    with_draws = filter_valid_candidates(
        candidates, problems.select("group_id", "lo", "hi")
    ).selectExpr(
        "*",
        f"int({draws.below('size(genes)', POSITION)}) AS slot",
        f"{draws.chance(0.5, PARTNER)} AS heads",
    )
    child_genes = mutated("genes", "slot", "heads", step=settings.step)
    return with_draws.select(
        *candidates.columns, "slot", "heads", child_genes.alias("child_genes")
    )


def build_parent_pools(
    scored_candidates: DataFrame,
    problems: DataFrame,
    settings: SearchSettings = DEFAULT_SEARCH,
) -> DataFrame:
    """Return the problems that have scored candidates, with their top-ranked candidates in a ``parents`` array."""
    elite_by_group = select_elite(scored_candidates, settings.parents).groupBy(
        "group_id"
    )
    pools = elite_by_group.agg(
        F.expr(
            "sort_array(collect_list(struct(rank_no, candidate_id, genes))) AS parents"
        )
    )
    return pools.join(problems, "group_id")


def crossover_genes(
    candidates: DataFrame, pools: DataFrame, settings: SearchSettings = DEFAULT_SEARCH
) -> DataFrame:
    """Cross each valid candidate with a mate from :func:`build_parent_pools`, adding ``mate_id, cut, child_genes``."""
    draws = RandomDraws(
        stream_id_sql(settings.seed, "'crossover'", "group_id", "candidate_id")
    )
    with_draws = filter_valid_candidates(
        candidates, pools.select("group_id", "hi", "parents")
    ).selectExpr(
        *candidates.columns,
        f"{_random_parent_sql(draws, PARTNER)} AS mate",
        f"{_crossover_point_sql(draws)} AS cut",
    )
    child_genes = spliced("genes", "mate.genes", "cut")
    return with_draws.select(
        *candidates.columns,
        F.expr("mate.candidate_id AS mate_id"),
        "cut",
        child_genes.alias("child_genes"),
    )


def breed_next_generation(
    pools: DataFrame, generation: int = 2, settings: SearchSettings = DEFAULT_SEARCH
) -> DataFrame:
    """Breed the given ``generation`` from the previous generation's :func:`build_parent_pools` output.

    Returns ``group_id, candidate_no, kind, parent_id, mate_id, genes``. Elite candidates are numbered first. A
    mutation that yields no child keeps its row, with null genes.
    """
    draws = RandomDraws("_stream", generation, "candidate_no")
    is_elite_sql = f"candidate_no < least({settings.survivors}, size(parents))"
    with_draws = _explode_population(
        pools.select("group_id", "lo", "hi", "parents"), settings
    ).selectExpr(
        "* EXCEPT (parents)",
        f"""CASE WHEN {is_elite_sql} THEN 'elite'
                 WHEN {draws.chance(settings.mutation_rate, KIND)} THEN 'mutation'
                 ELSE 'crossover' END AS kind""",
        f"IF({is_elite_sql}, parents[candidate_no], {_random_parent_sql(draws, PARENT)}) AS parent",
        f"{_random_parent_sql(draws, PARTNER)} AS mate",
        f"{draws.chance(0.5, PARTNER)} AS heads",
        f"int({draws.below('size(hi)', POSITION)}) AS slot",
        f"{_crossover_point_sql(draws)} AS cut",
    )
    genes = (
        F.when(
            F.expr("kind = 'crossover'"), spliced("parent.genes", "mate.genes", "cut")
        )
        .when(
            F.expr("kind = 'mutation'"),
            mutated("parent.genes", "slot", "heads", step=settings.step),
        )
        .otherwise(F.expr("parent.genes"))
    )
    return with_draws.select(
        "group_id",
        "candidate_no",
        "kind",
        F.expr("parent.candidate_id AS parent_id"),
        F.expr("IF(kind = 'crossover', mate.candidate_id, NULL) AS mate_id"),
        genes.alias("genes"),
    )


def _explode_population(groups: DataFrame, settings: SearchSettings) -> DataFrame:
    """Explode each group into one row per candidate in its population.

    The groups are repartitioned first, because Spark would otherwise size the tasks by the input to the explode.
    """
    with_stream_ids = groups.selectExpr(
        "*", f"{stream_id_sql(settings.seed, 'group_id')} AS _stream"
    )
    return with_stream_ids.repartition(
        task_count(groups.sparkSession), "_stream"
    ).selectExpr(
        "*", f"explode(sequence(0, {settings.population - 1})) AS candidate_no"
    )


def _random_parent_sql(draws: RandomDraws, lane: int) -> str:
    return f"parents[int({draws.below('size(parents)', lane)})]"


def _crossover_point_sql(draws: RandomDraws) -> str:
    return f"int(1 + {draws.below('greatest(1, size(hi) - 2)', POSITION)})"
