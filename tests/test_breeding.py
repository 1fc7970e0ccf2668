from collections import defaultdict
from itertools import pairwise

import pytest

from flockplan.functions import mutated
from flockplan.operators import breeding
from flockplan.queries import search
from flockplan.session import materialize, create_literal_df
from flockplan.settings import SearchSettings
from tests.helpers import assert_plausible, assert_uniform, to_multiset, parse_genes


@pytest.fixture(scope="module")
def ranked(sample) -> dict[str, list]:
    """Return each group's valid candidates, sorted by ascending cost."""
    groups = defaultdict(list)
    for row in sorted(
        sample.scored.select("cost", "genes", "candidate_id", "group_id").collect()
    ):
        groups[row.group_id].append(row)
    return groups


def mutate_genes(genes, slot, heads, upper_bounds):
    step = -1 if heads and genes[slot] > 0 else 1
    return (
        [gene + step * (i == slot) for i, gene in enumerate(genes)]
        if genes[slot] + step <= upper_bounds[slot]
        else None
    )


def test_mutation_respects_bounds(spark):
    # Each case is (gene, coin flip, expected gene) for a step of 3 with bounds [2, 9].
    cases = [
        (5, True, 2),
        (5, False, 8),
        (3, True, 2),
        (8, False, 9),
        (2, True, 5),
        (9, True, 6),
        (9, False, None),
    ]
    df = create_literal_df(
        spark,
        [([4, gene, 4], heads) for gene, heads, _ in cases],
        "genes array<int>, heads boolean",
    )
    children = df.select(
        mutated("genes", "1", "heads", "array(2, 2, 2)", "array(9, 9, 9)", step=3)
    ).collect()
    assert [child for child, in children] == [
        expected and [4, expected, 4] for _, _, expected in cases
    ]


def test_initial_population_is_uniform_and_independent(spark, sample_dir, sample_trips):
    rows = search.init_population(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (group, i) for group in sorted(sample_trips) for i in range(50)
    ]
    genes_by_bound = defaultdict(list)
    adjacent_diffs = []
    for row in rows:
        genes_with_bounds = list(
            zip(parse_genes(row.genes), sample_trips[row.group_id].hi, strict=True)
        )
        for gene, upper_bound in genes_with_bounds:
            genes_by_bound[upper_bound].append(gene)
        adjacent_diffs += [
            (a - b) % 10
            for (a, a_max), (b, b_max) in pairwise(genes_with_bounds)
            if a_max == b_max == 9
        ]
    for upper_bound, genes in genes_by_bound.items():
        assert_uniform(genes, range(upper_bound + 1))
    assert_uniform(adjacent_diffs, range(10))


def test_mutation_matches_reference_for_every_valid_candidate(
    spark, sample_dir, sample_trips, ranked
):
    rows = search.mutate_genes(spark, sample_dir).collect()
    assert sorted(row.candidate_id for row in rows) == sorted(
        c.candidate_id for group in ranked.values() for c in group
    )
    for row in rows:
        expected = mutate_genes(
            parse_genes(row.genes), row.slot, row.heads, sample_trips[row.group_id].hi
        )
        assert parse_genes(row.child_genes) == expected
    assert_uniform((row.heads for row in rows), [True, False])
    assert_uniform((row.slot for row in rows if row.genes.count(",") == 13), range(14))


def test_crossover_pairs_every_valid_candidate_with_top_ranked_mate(
    spark, sample_dir, ranked
):
    rows = search.crossover_genes(spark, sample_dir).collect()
    assert len(rows) == sum(map(len, ranked.values()))
    mate_ranks = []
    for row in rows:
        pool, genes = ranked[row.group_id][:11], parse_genes(row.genes)
        rank = [parent.candidate_id for parent in pool].index(row.mate_id)
        assert 1 <= row.cut <= max(1, len(genes) - 2)
        assert (
            parse_genes(row.child_genes)
            == genes[: row.cut] + pool[rank].genes[row.cut :]
        )
        mate_ranks += [rank] * (len(pool) == 11)
    assert_uniform(mate_ranks, range(11))
    assert_uniform(
        (row.cut for row in rows if row.genes.count(",") == 13), range(1, 13)
    )


def test_next_generation_keeps_elites_and_fills_with_offspring(
    spark, sample_dir, sample_trips, ranked
):
    rows = search.next_generation(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (group, i) for group in sorted(ranked) for i in range(50)
    ]
    parent_ranks = []
    for row in rows:
        pool = {
            parent.candidate_id: parent.genes for parent in ranked[row.group_id][:11]
        }
        parent, genes, rank = (
            pool[row.parent_id],
            parse_genes(row.genes),
            list(pool).index(row.parent_id),
        )
        assert (row.kind == "elite") == (row.candidate_no < min(10, len(pool)))
        assert (row.kind == "crossover") == (row.mate_id is not None)
        if row.kind == "elite":
            assert (rank, genes) == (row.candidate_no, parent)
            continue
        parent_ranks += [rank] * (len(pool) == 11)
        if row.kind == "crossover":
            assert genes in [
                parent[:cut] + pool[row.mate_id][cut:]
                for cut in range(1, max(2, len(parent) - 1))
            ]
        else:
            bounds = sample_trips[row.group_id].hi
            assert genes in [
                mutate_genes(parent, slot, heads, bounds)
                for slot in range(len(bounds))
                for heads in (True, False)
            ]
    child_kinds = [row.kind for row in rows if row.kind != "elite"]
    assert_plausible(child_kinds.count("mutation"), len(child_kinds), 0.2)
    assert_uniform(parent_ranks, range(11))


def test_random_draws_depend_on_seed_not_partitioning(awkward):
    pools = materialize(breeding.build_parent_pools(awkward.scored, awkward.problems))

    def run_operators(num_partitions, seed):
        settings = SearchSettings(seed=seed)
        candidates = awkward.candidates.repartition(num_partitions)
        groups = pools.repartition(num_partitions)
        return [
            to_multiset(breeding.init_population(groups, settings)),
            to_multiset(breeding.mutate_genes(candidates, groups, settings)),
            to_multiset(breeding.crossover_genes(candidates, groups, settings)),
            to_multiset(breeding.breed_next_generation(groups, settings=settings)),
        ]

    baseline = run_operators(num_partitions=1, seed=3)
    assert baseline == run_operators(num_partitions=7, seed=3)
    assert all(
        original != reseeded
        for original, reseeded in zip(
            baseline, run_operators(num_partitions=1, seed=-3)
        )
    )
