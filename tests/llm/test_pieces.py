import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from flockplan.llm import lattice, queries
from flockplan.llm.lattice import PieceIndex
from flockplan.llm.pieces import SPACE_MARK, PieceModel, decode_pieces, encode_pieces
from flockplan.session import create_literal_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_prose,
    create_texts_df,
)


@pytest.fixture(scope="module")
def model():
    return queries.standard_piece_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    )


@settings(deadline=None)
@given(
    st.text("abé\0", min_size=1),
    st.sets(st.text("abé", min_size=1, max_size=4), min_size=1),
)
def test_suffix_array_finds_all_occurrences(text, pieces):
    text_bytes = text.encode()
    vocab = {piece.encode(): piece_id for piece_id, piece in enumerate(pieces)}
    occurrences = PieceIndex(vocab).occurrences(np.frombuffer(text_bytes, np.uint8))
    expected = [
        (offset, piece_id)
        for offset in range(len(text_bytes))
        for piece, piece_id in vocab.items()
        if text_bytes.startswith(piece, offset)
    ]
    assert sorted(zip(*occurrences)) == sorted(expected)


def test_piece_encoding_matches_sentencepiece(spark, corpus_dir, corpus, library):
    for row, doc in zip(
        collect_sorted(queries.piece_encoding(spark, corpus_dir)), corpus, strict=True
    ):
        assert row.ids == (None if doc["text"] is None else library.encode(doc["text"]))
        assert row.round_trip and row.n_tokens == len(row.ids or [])


def test_random_piece_sequences_match_sentencepiece(model, library):
    rng = random.Random(5)
    texts = [
        library.decode(rng.choices(range(259, rng.choice([400, 3000, 32000])), k=30))
        for _ in range(3000)
    ]
    texts += [
        pattern * count
        for pattern in (" ", "=", "a", "ab", "  x", ".\r\n")
        for count in range(1, 70)
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


@pytest.mark.parametrize("few", [0, lattice._FEW, 10**9])
def test_long_runs_match_sentencepiece_in_vectorized_and_scalar_paths(
    model, library, monkeypatch, few
):
    rng = random.Random(6)
    texts = [
        "x" + " " * 3001,
        "=" * 777,
        *("".join(rng.choices("acgt", k=size)) for size in range(1, 2000, 50)),
    ]
    texts += [
        library.decode(rng.choices(range(259, 32000), k=40)).replace(" ", "")
        for _ in range(200)
    ]
    monkeypatch.setattr(lattice, "_FEW", few)
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.none() | st.text() | st.text(f"the {SPACE_MARK}<s>\n"), min_size=1))
def test_encode_decode_round_trip_is_lossless(model, library, texts):
    encoded = model.encode(pa.array(texts, pa.string()))
    assert model.decode(encoded).to_pylist() == texts
    comparable_cases = [
        (text, ids)
        for text, ids in zip(texts, encoded.to_pylist())
        if text and SPACE_MARK not in text
    ]
    assert all(ids == library.encode(text) for text, ids in comparable_cases)


@settings(deadline=None)
@given(st.text("ab c", min_size=1, max_size=9), st.randoms())
def test_unigram_model_selects_highest_scoring_segmentation(text, rng):
    pieces = ["a", "b", " ", "ab", "ba", " a", "aba", "b b", "bb"]
    scores = [-rng.uniform(1, 9) for _ in pieces] + [-20.0] * 256
    vocab = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    unigram = PieceModel(vocab, scores, range(len(pieces), len(scores)), merges=False)

    def compute_best_score(suffix):
        path_scores = [
            scores[vocab[piece]] + compute_best_score(suffix[len(piece) :])
            for piece in pieces
            if suffix.startswith(piece)
        ]
        return (
            max(path_scores)
            if path_scores
            else -20.0 + compute_best_score(suffix[1:]) if suffix else 0.0
        )

    encoded = unigram.encode(pa.array([text]))
    assert sum(scores[piece_id] for piece_id in encoded[0].as_py()) == pytest.approx(
        compute_best_score(f" {text}")
    )
    assert unigram.decode(encoded).to_pylist() == [text]


def test_round_trip_handles_edge_case_rows_and_column_name_collisions(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(2), 70_000),
        "z" * 20_000,
    ]
    encoded_df = encode_pieces(
        create_texts_df(spark, texts).selectExpr(
            "*", "'old' AS ids", "text AS original"
        ),
        model,
    )
    assert encoded_df.columns == ["doc_id", "text", "ids", "original", "n_tokens"]
    decoded_df = decode_pieces(encoded_df.drop("text"), model)
    assert decoded_df.filter("text <=> original").count() == len(texts)
    assert (
        decode_pieces(encode_pieces(create_texts_df(spark, []), model), model).collect()
        == []
    )


def test_decode_skips_control_and_invalid_token_ids(spark, model, library):
    hello_ids = library.encode("Hello")
    incomplete_utf8_id = library.piece_to_id("<0xC3>")
    rows = [
        ([1, *hello_ids, None, -5, 10**6, 2],),
        ([incomplete_utf8_id, *hello_ids],),
        ([],),
        (None,),
    ]
    decoded_df = decode_pieces(create_literal_df(spark, rows, "ids array<int>"), model)
    assert [row.text for row in decoded_df.collect()] == ["Hello", "� Hello", "", None]
