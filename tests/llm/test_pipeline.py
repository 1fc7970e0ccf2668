import random
from collections import Counter

import pytest

import corpus_pipeline
from flockplan.llm import mixing
from flockplan.llm.frames import materialize_to_parquet
from flockplan.llm.pieces import decode_pieces
from flockplan.llm.queries import standard_piece_model
from flockplan.operators import skew
from flockplan.session import create_literal_df
from tests.llm.samples import DOCUMENTS_SCHEMA, SYLLABLES, generate_prose


def test_each_stage_is_applied_and_preserves_clean_documents(spark):
    rng, languages = random.Random(0), list(SYLLABLES)
    clean_texts = {
        doc_id: generate_prose(rng, 10, languages[doc_id % 3]) for doc_id in range(60)
    }
    # Synthetic bad records, keyed by the stage that should drop them.
    rejects_by_stage = {
        "language_id": {
            100: None,
            101: "1 2 3.",
            102: "\n".join(generate_prose(rng, 3, lang) for lang in languages),
        },
        "quality_rules": {
            103: generate_prose(rng, 1),
            104: generate_prose(rng, 10).replace(" ", " | "),
        },
        "near_dedup": {
            105: clean_texts[0],
            106: f"{clean_texts[3]}\n{generate_prose(rng, 1)}",
            107: f"{clean_texts[6]}\nHome | Shop | Help",
        },
    }
    rows = [
        (
            doc_id,
            f"{text}\nHome | Shop",
            languages[doc_id % 3],
            ("a", "b", None)[doc_id // 20],
            0,
        )
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (doc_id, text, None, "a", None)
        for texts in rejects_by_stage.values()
        for doc_id, text in texts.items()
    ]
    docs_df = create_literal_df(spark, [*rows, rows[1]], DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS kept", "3 AS shard"
    )

    expected_dtypes = docs_df.dtypes
    expected_ids = {row[0] for row in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_to_parquet(stage(spark, docs_df, "unused"), name)
        output_rows = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes
        if name in rejects_by_stage:
            expected_ids -= rejects_by_stage[name].keys()
            assert {row.doc_id for row in output_rows} == expected_ids
    for row in output_rows:
        assert row[1:3] + row[4:] == (
            clean_texts[row.doc_id],
            languages[row.doc_id % 3],
            len(row.text),
            1,
            2,
            3,
        )
    assert Counter(row.source for row in output_rows) == {"a": 40, "b": 33, None: 17}

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused")
    decoded_rows = decode_pieces(encoded_df, standard_piece_model()).collect()
    assert Counter(row.text for row in decoded_rows) == Counter(
        row.text for row in output_rows
    )


@pytest.mark.parametrize(
    ("name", "copies"),
    [
        ("language_id", {3: 2, 4: 1, None: 1}),
        ("quality_rules", {3: 2, 4: 1, None: 1}),
        ("near_dedup", {1: 1, 2: 1, 3: 1, 4: 1, None: 1}),
        ("mix_sources", {3: 4, None: 2}),
        ("sentencepiece", {1: 1, 2: 1, 3: 2, 4: 1, None: 1}),
    ],
)
def test_stage_handles_edge_case_rows_and_column_name_collisions_without_broadcast(
    spark, monkeypatch, name, copies
):
    for module in (skew, mixing):
        monkeypatch.setattr(module, "BROADCAST_BYTES", 0)
    rng = random.Random(1)
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = {
        1: None,
        2: "",
        3: generate_prose(rng, 6),
        4: generate_prose(rng, 8000),
        None: generate_prose(rng, 6),
    }
    rows = [
        (doc_id, texts[doc_id], "north", "b" if doc_id == 4 else "a", None)
        for doc_id in [*texts, 3]
    ]
    colliding_columns = [
        "_shard",
        "_shards",
        "_number",
        "_key",
        "_verdict",
        "_language",
        "_fields",
        "digest",
        "size",
        "ids",
    ]
    docs_df = create_literal_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", *(f"7 AS {column}" for column in colliding_columns)
    )

    result_df = stage(spark, docs_df, "unused")
    if name == "sentencepiece":
        result_df = decode_pieces(result_df, standard_piece_model()).selectExpr(
            "* EXCEPT (ids)", "7 AS ids"
        )
    else:
        assert result_df.dtypes == docs_df.dtypes
    output_rows = result_df.collect()
    assert all(
        row.text == texts[row.doc_id]
        and {row[column] for column in colliding_columns} == {7}
        for row in output_rows
    )
    copy_counts = Counter(row.doc_id for row in output_rows)
    if name == "mix_sources":
        # The long document's source has a target of about 1.5 epochs.
        assert copy_counts.pop(4) in (1, 2)
    assert copy_counts == copies


def test_pipeline_runs_end_to_end(spark, corpus_dir, corpus):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    copy_counts = Counter(row.doc_id for row in rows)
    assert (
        len(corpus) / 2 < len(copy_counts) < len(corpus)
        and max(copy_counts.values()) == 2
    )
    assert all(row.round_trip and row.n_tokens == len(row.ids) > 0 for row in rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_literal_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
