import itertools
import math
import random
import zlib
from dataclasses import replace

import numpy as np
import pytest

from flockplan.llm import queries
from flockplan.llm.language import (
    fit_language_tagger,
    forward_backward,
    identify_language,
    filter_by_language_score,
)
from flockplan.llm.learning import pack_time_major
from flockplan.llm.words import counts_to_offsets
from flockplan.session import create_literal_df
from tests.helpers import to_multiset
from tests.llm.plain_features import compute_ngram_buckets
from tests.llm.samples import (
    SYLLABLES,
    collect_sorted,
    generate_prose,
    generate_words,
    create_texts_df,
)


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    rows = [
        (generate_prose(rng, 8, lang), lang) for lang in SYLLABLES for _ in range(20)
    ]
    rows += [(None, "x"), ("123", "y"), ("abc", None)]
    return fit_language_tagger(
        create_literal_df(spark, rows, "text string, lang string")
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = counts_to_offsets([3, 0, 5, 1, 3])
    potentials = rng.random((12, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for chain in map(range, offsets, offsets[1:]):
        path_weights = {
            path: math.prod(potentials[pos, label] for pos, label in zip(chain, path))
            * math.prod(transitions[pair] for pair in zip(path, path[1:]))
            for path in itertools.product(range(3), repeat=len(chain))
        }
        for path, weight in path_weights.items():
            for index in zip(chain, path):
                marginals[index] += weight / sum(path_weights.values())
            for pair in zip(path, path[1:]):
                transition_counts[pair] += weight / sum(path_weights.values())
    order, batch_sizes = pack_time_major(offsets)
    actual = forward_backward(potentials[order], transitions, batch_sizes)
    assert np.allclose(actual[0], marginals[order]) and np.allclose(
        actual[1], transition_counts
    )


def test_predictions_match_brute_force(spark, tagger):
    lexicon = dict(zip(tagger.lexicon.to_pylist(), tagger.lexicon_features))

    def predict_brute_force(text):
        words = list(
            filter(
                None,
                ("".join(filter(str.isalpha, word.lower())) for word in text.split()),
            )
        )
        word_weights = [
            tagger.weights[
                [
                    lexicon.get(word, 0),
                    *compute_ngram_buckets(word, range(1, 5), 1 << 16),
                ]
            ]
            for word in words
        ]
        scores = np.zeros(len(tagger.languages))
        for path in itertools.product(range(len(scores)), repeat=len(words)):
            emission_score = sum(
                weights[:, label].sum(dtype=float)
                for weights, label in zip(word_weights, path)
            )
            np.add.at(
                scores,
                [*path],
                math.exp(
                    emission_score
                    + sum(map(tagger.transitions.item, itertools.pairwise(path)))
                ),
            )
        return tagger.languages[scores.argmax()], pytest.approx(
            scores.max() / scores.sum(), abs=1e-4
        )

    rng = random.Random(3)
    words = [
        *list(lexicon)[::5],
        "Tiel,",
        "42",
        *(word for lang in SYLLABLES for word in generate_words(rng, 9, lang)),
    ]
    texts = [" ".join(rng.sample(words, rng.randint(2, 5))) for _ in range(60)]
    rows = collect_sorted(identify_language(create_texts_df(spark, texts), tagger))
    assert [(row.lang_pred, row.score) for row in rows] == list(
        map(predict_brute_force, texts)
    )


def test_ties_resolve_to_first_language(spark, tagger):
    uniform_tagger = replace(
        tagger, weights=0 * tagger.weights, transitions=0 * tagger.transitions
    )
    [row] = identify_language(
        create_texts_df(spark, ["any three words"]), uniform_tagger
    ).collect()
    assert (row.lang_pred, row.score) == ("east", pytest.approx(1 / 3))


def test_segments_code_switched_text_at_language_boundaries(spark, tagger):
    rng = random.Random(1)
    words = [
        *generate_words(rng, 30, "north"),
        *generate_words(rng, 50, "south"),
        *generate_words(rng, 20, "east"),
    ]
    # This word is valid in two languages, so only context can disambiguate it.
    words[10] = words[60] = "tiel"
    [row] = identify_language(
        create_texts_df(spark, [" ".join(words)]), tagger
    ).collect()
    assert list(map(tuple, row.spans)) == [
        (0, 30, "north"),
        (30, 50, "south"),
        (80, 20, "east"),
    ]
    assert (row.lang_pred, row.score) == ("south", pytest.approx(0.5, abs=0.02))
    assert (tagger.transitions.argmax(axis=1) == range(3)).all()


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    result_df = queries.document_languages(spark, sample_dir)
    rows = result_df.join(docs_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98

    masked_df = docs_df.selectExpr(
        "doc_id", "text", "IF(crc32(string(doc_id)) % 4 = 2, 'wrong', lang) AS lang"
    )
    masked_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_df = queries.document_languages(spark, str(tmp_path))
    assert to_multiset(rerun_df.select("doc_id", "lang_pred")) == to_multiset(
        (row.doc_id, row.lang_pred) for row in rows
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, tagger):
    rng = random.Random(2)
    mixed_text = " ".join(
        word for lang in SYLLABLES for word in generate_words(rng, 30, lang)
    )
    late_switch_text = " ".join(
        generate_words(rng, 40_000, "north") + generate_words(rng, 60_000, "east")
    )
    texts = [None, "", "12 … 🙂 ́", mixed_text, mixed_text, late_switch_text]
    docs_df = create_texts_df(spark, texts).selectExpr(
        "*", "'old' AS score", "'old' AS lang", "0 AS _language"
    )
    rows = collect_sorted(identify_language(docs_df, tagger))
    assert tagger.languages == sorted(SYLLABLES)
    assert [(row.lang_pred, row.score, row.spans) for row in rows[:3]] == [
        ("und", 0, [])
    ] * 3
    assert (
        rows[3].score == pytest.approx(rows[4].score) == pytest.approx(1 / 3, abs=0.02)
    )
    assert to_multiset(
        filter_by_language_score(docs_df, tagger).drop("text")
    ) == to_multiset([(5, "old", "east", 0)])
    assert identify_language(docs_df.limit(0), tagger).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("some text", "only")], ("only", 1))]
)
def test_handles_training_on_zero_or_one_language(spark, rows, expected):
    tagger = fit_language_tagger(
        create_literal_df(spark, rows, "text string, lang string")
    )
    [row] = identify_language(create_texts_df(spark, ["any words"]), tagger).collect()
    assert (row.lang_pred, row.score) == expected
