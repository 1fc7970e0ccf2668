import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from flockplan.llm import components, frames, near_duplicates, queries, queries_sql
from flockplan.llm.components import connected_components
from flockplan.llm.minhash import (
    ParityBitmaps,
    SimilarityConfig,
    CirculantMinHasher,
    are_near_duplicates,
)
from flockplan.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from flockplan.llm.rare_shingles import build_rare_shingle_postings
from flockplan.operators import skew
from flockplan.session import create_literal_df
from tests.helpers import to_multiset
from tests.llm.samples import (
    collect_sorted,
    run_sql,
    generate_words,
    create_texts_df,
    split_words,
)


def build_shingle_set(text, width):
    words = split_words(text, lower=True)
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.random()}"
    return words


def test_duplicate_groups_match_sql_reference(spark, corpus_dir):
    columns, expected = run_sql(
        f"{corpus_dir}/documents.parquet", queries_sql.DUPLICATE_GROUPS
    )
    result_df = queries.duplicate_groups(spark, corpus_dir)
    assert result_df.columns == columns and to_multiset(result_df) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("width", "page_rows", "broadcast_keys", "crowded"),
    [(2, 16, 0, 10**6), (5, 1024, 10**6, 20), (2, 4, 10**6, 0)],
)
def test_clusters_near_threshold_match_brute_force(
    spark, monkeypatch, width, page_rows, broadcast_keys, crowded
):
    monkeypatch.setattr(near_duplicates, "_CROWDED_OUTSIDERS", crowded)
    for module in (frames, components):
        monkeypatch.setattr(module, "BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(near_duplicates, "_FIRST_PARTNERS", 1)
    rng = random.Random(width)
    original = generate_words(rng, 52 * width)
    edit_chain = [generate_words(rng, 40 * width)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 4))
    variants = [
        apply_random_edits(rng, original, rng.randint(2, 5))[
            : len(original) - rng.randint(0, 6)
        ]
        for _ in range(160)
    ]
    shared_prefix_docs = [original[:20] + generate_words(rng, 9) for _ in range(40)]
    texts = [
        " ".join(words)
        for words in [*variants, *edit_chain, *variants[:10], *shared_prefix_docs]
    ]
    rng.shuffle(texts)

    shingle_sets = [build_shingle_set(text, width) for text in texts]
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = reference_connected_components(len(texts), edges)
    rows = collect_sorted(
        near_duplicate_groups(
            create_texts_df(spark, texts), SimilarityConfig(width), page_rows
        )
    )
    assert [(row.n_shingles, row.component_id) for row in rows] == list(
        zip(map(len, shingle_sets), expected)
    )


def generate_template_pages(rng, suffix_lengths):
    template = generate_words(rng, 170)
    return [
        " ".join(template + generate_words(rng, num_words))
        for num_words in suffix_lengths
    ]


def test_near_duplicate_pairs_share_a_rare_shingle_posting_list(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    rng = random.Random(4)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(4, 12))) for _ in range(600)
    ]
    texts = [
        f"{text} {' '.join(rng.sample('opqrstuvwxyz', rng.randrange(2)))}"
        for text in texts
    ]
    nodes_df = create_texts_df(spark, texts).toDF("node", "text")
    postings = [{} for _ in texts]
    rows, *other_results = (
        build_rare_shingle_postings(nodes_df, SimilarityConfig(1), max_common).collect()
        for max_common in (14, 0, 1000)
    )
    assert all(to_multiset(result) == to_multiset(rows) for result in other_results)
    for row in rows:
        postings[row.node][row.bucket] = row
    shingle_sets = [build_shingle_set(text, 1) for text in texts]
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert len(edges) > 300
    for a, b in edges:
        posting_pairs = [
            (postings[a][bucket], postings[b][bucket])
            for bucket in postings[a].keys() & postings[b].keys()
        ]
        assert any(
            (x.indexed or y.indexed)
            and min(x.rest, y.rest) >= len(shingle_sets[a] & shingle_sets[b])
            for x, y in posting_pairs
        )


def test_pages_sharing_only_a_template_produce_few_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    build_tiles = near_duplicates._tiles

    def build_tiles_and_count_pairs(members, page_rows):
        tiles_df = build_tiles(members, page_rows)
        probe_count_expr = "size(filter(members.asks, asks -> asks))"
        pair_counts.append(
            tiles_df.selectExpr(
                f"coalesce(sum({probe_count_expr} * (size(members) - {probe_count_expr})), 0)"
            ).first()[0]
        )
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_tiles", build_tiles_and_count_pairs)
    # Pages with a 30-word suffix match those with a 5-word suffix; pages with a 40-word suffix match none.
    suffix_lengths = [40] * 5000 + [30] * 2997 + [5] * 3
    docs_df = create_texts_df(
        spark, generate_template_pages(random.Random(5), suffix_lengths)
    )
    assert [
        row.component_id for row in collect_sorted(near_duplicate_groups(docs_df))
    ] == [*range(5000), *[5000] * 3000]
    assert sum(pair_counts) < 3 * len(suffix_lengths)


def test_similarity_threshold_is_inclusive():
    left = pa.array(["a b c d", "a b c d e f g", "", "A"])
    right = pa.array(["a b c d e", "a b c d e f g h i", " ", "a"])
    assert are_near_duplicates(
        SimilarityConfig(shingle_words=1), left, right
    ).tolist() == [True, False, False, True]


def test_minhash_collision_rate_matches_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(2**64, size=(200, 1000), dtype=np.uint64)
    hasher = CirculantMinHasher(SimilarityConfig())
    offsets = np.arange(201) * 900
    collisions = np.equal(
        *(
            hasher.signatures(hash_sets.ravel(), offsets)
            for hash_sets in (hashes[:, :900], hashes[:, 100:])
        )
    )
    assert collisions.mean() == pytest.approx(0.8, abs=0.01)
    assert collisions.reshape(200, 7, 48).all(axis=1).mean() == pytest.approx(
        0.8**7, abs=0.02
    )


def test_parity_bitmaps_give_lower_bound_on_symmetric_difference():
    rng = random.Random(0)
    words = generate_words(rng, 300)
    texts = [
        " ".join(
            apply_random_edits(rng, words[: rng.randint(230, 290)], rng.randint(0, 9))
        )
        for _ in range(30)
    ]
    shingle_sets = [build_shingle_set(text, 5) for text in texts]
    bitmaps = ParityBitmaps(
        CirculantMinHasher(SimilarityConfig()).sketch(pa.array(texts)).field("parity")
    )
    for i, shingles in enumerate(shingle_sets):
        lower_bounds = bitmaps.least_differences(i, np.arange(30))
        exact_diffs = np.array([len(shingles ^ other) for other in shingle_sets])
        assert (
            lower_bounds <= exact_diffs
        ).all() and lower_bounds.sum() > 0.85 * exact_diffs.sum()


def test_connected_components_of_long_path_and_star_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(400), 400)
    edges = [
        *zip(path, path[1:]),
        *((700, leaf) for leaf in range(400, 700)),
        (701, 701),
        (703, 702),
        (702, 703),
    ]
    component_by_node = dict(
        connected_components(
            create_literal_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert [
        component_by_node.get(node, node) for node in range(704)
    ] == reference_connected_components(704, edges)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_doc_words = generate_words(random.Random(1), 300_000)
    texts = [
        " ".join(long_doc_words),
        " ".join(long_doc_words[9:]),
        " ".join(long_doc_words[:200_000]),
    ]
    rows = [
        (1, None),
        (2, None),
        (3, " "),
        *[(4, "a b")] * 2,
        (4, "A  b"),
        (5, "a b"),
        (None, "a b"),
        (None, "c"),
    ]
    docs_df = create_literal_df(
        spark, [*rows, *enumerate(texts, start=6)], "doc_id bigint, text string"
    )
    docs_df = docs_df.selectExpr("*", "map(1, 2) AS digest", "7 AS _key", "8 AS kept")
    expected_representatives = [
        (doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 4, 4, None, 6, 8)
    ]
    groups_df = near_duplicate_groups(docs_df).select("doc_id", "component_id", "kept")
    assert to_multiset(groups_df) == to_multiset(
        [*expected_representatives, (5, 4, False), (None, 4, False), (7, 6, False)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "_key", "kept")) == to_multiset(
        (doc_id, 7, 8) for doc_id in (1, 2, 3, 4, None, 6, 8)
    )
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []
