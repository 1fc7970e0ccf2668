import random
import zlib

import numpy as np
import pytest
import xxhash

from flockplan.llm import queries
from flockplan.llm.quality_classifier import classify_quality, fit_quality_classifier
from flockplan.session import create_literal_df
from tests.helpers import to_multiset
from tests.llm.plain_features import bucket, compute_ngram_buckets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_prose,
    generate_words,
    create_texts_df,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs_df = create_texts_df(
        spark,
        [
            *(
                generate_prose(rng, 3, ("south", "north")[doc_id % 2])
                for doc_id in range(60)
            ),
            None,
            " ",
        ],
    )
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(62)),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (999, 1),
    ]
    return fit_quality_classifier(
        docs_df.selectExpr("*", "5 AS quality"),
        create_literal_df(spark, labels, LABELS_SCHEMA),
        steps=2000,
    )


def test_held_out_recall_is_high_for_both_classes(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = (
        queries.predicted_quality(spark, data_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.95
        )


def test_unseen_words_are_classified_by_subword_ngrams(spark, model):
    unseen_df = create_texts_df(spark, ["skjavornbyskjavo", "lamiqueroñazulami"])
    assert [
        row.predicted for row in collect_sorted(classify_quality(unseen_df, model))
    ] == [1, 0]


def test_scores_match_softmax_of_mean_embeddings(spark, model):
    def compute_reference_score(text):
        words = split_words(text)
        num_buckets = len(model.embeddings)
        features = []
        for prev_word, word in zip([None, *words], words):
            token = "<same word>" if word == prev_word else word
            features += [
                bucket(xxhash.xxh3_64_intdigest(token.encode()), num_buckets),
                *compute_ngram_buckets(token, (2, 3, 4), num_buckets),
            ]
        exp_negative, exp_positive = np.exp(
            model.embeddings[features].sum(axis=0)
            / max(len(features), 1)
            @ model.output
            + model.bias
        )
        return exp_positive / (exp_negative + exp_positive)

    texts = [*EDGE_CASE_TEXTS, "echo echo echo", generate_prose(random.Random(1), 2)]
    rows = collect_sorted(classify_quality(create_texts_df(spark, texts), model))
    assert [row.score for row in rows] == pytest.approx(
        list(map(compute_reference_score, texts)), abs=1e-5
    )


def test_flipping_held_out_labels_does_not_change_scores(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    spark.read.parquet(f"{data_dir}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label_expr = (
        "IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert to_multiset(queries.predicted_quality(spark, str(tmp_path))) == to_multiset(
        queries.predicted_quality(spark, str(data_dir))
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rng = random.Random(2)
    long_mixed_text = " ".join(
        generate_words(rng, 50_000, "north") + generate_words(rng, 450_000, "south")
    )
    docs_df = create_texts_df(
        spark, [None, "", long_mixed_text, long_mixed_text]
    ).selectExpr("*", "'old' AS score", "'old' AS _fields")
    rows = collect_sorted(classify_quality(docs_df, model))
    assert (
        0 < rows[0].score == rows[1].score < 1 and rows[2].score == rows[3].score < 0.5
    )
    assert rows[0]["_fields"] == "old"
    assert classify_quality(docs_df.limit(0), model).collect() == []


def test_score_defaults_to_one_half_without_labels(spark):
    docs_df = create_texts_df(spark, ["any text"])
    model = fit_quality_classifier(docs_df, create_literal_df(spark, [], LABELS_SCHEMA))
    assert tuple(
        classify_quality(docs_df, model).select("score", "predicted").first()
    ) == (0.5, 1)
