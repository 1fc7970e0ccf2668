import itertools
import math
import pickle
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from flockplan.llm import gru, language_model, queries
from flockplan.llm.gru import START, GRUNetwork, NetworkShape, TokenBatch
from flockplan.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_documents,
)
from flockplan.llm.words import counts_to_offsets
from flockplan.session import create_literal_df
from tests.llm.samples import (
    collect_sorted,
    generate_words,
    create_texts_df,
    split_words,
)

TINY_SHAPE = NetworkShape(
    embedding=3,
    hidden=4,
    word_classes=(2, 1, 1),
    branches=2,
    word_inputs=6,
    spelling_inputs=5,
)


def generate_network_and_tokens(size):
    rng = np.random.default_rng(0)
    network = GRUNetwork(
        TINY_SHAPE, rng.normal(0, 0.5, len(GRUNetwork(TINY_SHAPE).weights))
    )
    return network, TokenBatch(
        rng.integers(1, 11, size),
        rng.integers(TINY_SHAPE.word_leaves + TINY_SHAPE.spelling_leaves, size=size),
    )


def reference_log10_likelihood(network, inputs, leaves):
    """Compute the log10 likelihood token by token with the standard GRU recurrence and a hierarchical softmax."""
    shape, (
        embeddings,
        input_weights,
        state_weights,
        (class_weights, branch_weights, node_biases),
    ) = (network.shape, network.matrices)
    paths_by_class = [
        itertools.product(range(shape.branches), repeat=depth) for depth in shape.depths
    ]
    paths = [
        (class_id, *branches)
        for class_id, class_paths in enumerate(paths_by_class)
        for branches in class_paths
    ]
    nodes = sorted(
        {path[:length] for path in paths for length in range(2, len(path))},
        key=lambda node: (len(node), node),
    )
    state, total = np.zeros(shape.hidden), 0
    for input_id, leaf in zip(inputs, leaves, strict=True):
        input_proj, state_proj = np.split(
            input_weights @ [*embeddings[:, input_id], 1], 3
        ), np.split(state_weights @ [*state, 1], 3)
        update, reset = (
            1 / (1 + np.exp(-2 * (input_proj[gate] + state_proj[gate])))
            for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        path = paths[leaf]
        for length, choice in enumerate(path):
            logits = (
                branch_weights[length - 1, path[0]] if length else class_weights
            ) @ [*state, 1]
            exp_logits = np.exp(
                logits
                + (node_biases[:, nodes.index(path[:length])] if length > 1 else 0)
            )
            total += math.log10(exp_logits[choice] / exp_logits.sum())
    return total


def test_backpropagation_matches_finite_differences():
    network, window = generate_network_and_tokens((6, 3))
    window.inputs[3, 1] = START
    state = np.vstack([np.full((4, 3), 0.3), np.ones(3)])
    _, gradient, _ = network.backpropagate(window, state)
    for i, delta in enumerate(1e-6 * np.eye(len(gradient))):
        perturbed_networks = (
            GRUNetwork(TINY_SHAPE, network.weights + step) for step in (delta, -delta)
        )
        loss_plus, loss_minus = (
            perturbed.backpropagate(window, state)[0]
            for perturbed in perturbed_networks
        )
        assert gradient[i] == pytest.approx((loss_plus - loss_minus) / 2e-6, abs=1e-6)


def test_unpickled_weights_use_canonical_float32_dtype():
    unpickled = pickle.loads(pickle.dumps(GRUNetwork(TINY_SHAPE).weights))
    assert GRUNetwork(TINY_SHAPE, unpickled).weights.dtype is np.dtype(np.float32)


@pytest.mark.parametrize("lanes", [2, 8])
def test_state_is_carried_across_windows_but_not_between_documents(monkeypatch, lanes):
    offsets = counts_to_offsets([40, 1, 7, 40, 12])
    network, tokens = generate_network_and_tokens(offsets[-1])
    tokens.inputs[offsets[:-1]] = START
    monkeypatch.setattr(gru, "_SCORING_WINDOW_TOKENS", 6)
    monkeypatch.setattr(gru, "_SCORING_LANES", lanes)
    batched_scores = np.add.reduceat(
        network.log_likelihoods(tokens, offsets), offsets[:-1]
    )
    documents = [
        tokens.at(positions[:, None])
        for positions in map(np.arange, offsets, offsets[1:])
    ]
    unbatched_scores = [
        -network.backpropagate(document, np.ones((5, 1)))[0] for document in documents
    ]
    assert batched_scores == pytest.approx(unbatched_scores)


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_tokenize_splits_words_and_appends_end_token(kind):
    alphabet = "ÄB \v\r\xa0\x1c"
    texts = [
        None,
        *(
            "".join(chars)
            for size in range(5)
            for chars in itertools.product(alphabet, repeat=size)
        ),
    ]
    expected = [[*split_words(text, lower=True), language_model.END] for text in texts]
    assert language_model._tokenize(pa.array(texts, kind)).to_pylist() == expected


def test_counts_and_base_scores_match_reference(spark, corpus_dir, corpus):
    tokens = {
        doc["doc_id"]: [*split_words(doc["text"], lower=True), None] for doc in corpus
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    rows = queries.document_likelihoods(spark, corpus_dir).collect()
    total = counts.total()
    assert len(rows) == len(corpus)
    for row in rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        expected = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        assert row.base_score == pytest.approx(expected, rel=1e-10)
        assert -math.inf < row.score < 0
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_network_learns_word_order(spark):
    rng = random.Random(0)
    phrases = [generate_words(rng, 4) for _ in range(12)]
    texts = [sum(rng.choices(phrases, k=20), []) for _ in range(420)]
    model = fit_language_model(create_texts_df(spark, map(" ".join, texts[20:])))
    held_out = [*texts[:20], *(rng.sample(words, len(words)) for words in texts[:20])]
    rows = collect_sorted(
        score_documents(create_texts_df(spark, map(" ".join, held_out)), model)
    )
    for original, shuffled in zip(rows[:20], rows[20:]):
        assert original.base_score == pytest.approx(shuffled.base_score)
        assert (
            original.score > 0.6 * original.base_score
            and original.score > shuffled.score + 40
        )


def test_scores_match_reference_network_and_counts(spark):
    rng = random.Random(1)
    words = sorted(set(generate_words(rng, 60)))
    texts = [
        rng.choices(words, range(len(words)), k=rng.randrange(60)) for _ in range(40)
    ]
    model = fit_language_model(
        create_texts_df(spark, map(" ".join, texts[10:])),
        TINY_SHAPE,
        TrainingConfig(phases=(1, 1)),
    )
    head = model.lexicon.head.to_pylist()
    counts = Counter(word for text in texts[10:] for word in text)
    spelling_leaves, spelling_inputs = (
        dict(zip(words, codes))
        for codes in language_model._spelling_codes(TINY_SHAPE, pa.array(words))
    )
    assert 6 < len(head) <= TINY_SHAPE.word_leaves and len(
        set(model.lexicon.leaves)
    ) == len(head)

    inputs = {word: 6 + code for word, code in spelling_inputs.items()} | dict(
        zip(head, range(6))
    )
    leaves = {
        word: TINY_SHAPE.word_leaves + code for word, code in spelling_leaves.items()
    } | dict(zip(head, model.lexicon.leaves))
    leaf_counts = Counter(leaves[word] for word in [*counts, *counts.elements()])
    for text, row in zip(
        texts,
        collect_sorted(
            score_documents(create_texts_df(spark, map(" ".join, texts)), model)
        ),
    ):
        tokens = [inputs[word] for word in ["", *text]], [
            leaves[word] for word in [*text, ""]
        ]
        network_score = reference_log10_likelihood(
            GRUNetwork(TINY_SHAPE, model.weights), *tokens
        )
        tail_score = sum(
            math.log10((counts[word] + 1) / (leaf_counts[leaves[word]] + 1))
            for word in text
            if word not in head
        )
        assert (row.network_score, row.score) == pytest.approx(
            (network_score, network_score + tail_score), rel=1e-5
        )


def test_model_is_independent_of_partitioning_and_row_order(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    config = TrainingConfig(phases=(1, 3), shard_tokens=20_000)
    coalesced_model, repartitioned_model = (
        fit_language_model(df, TINY_SHAPE, config)
        for df in (docs_df.coalesce(1), docs_df.repartition(32))
    )
    assert np.array_equal(coalesced_model.weights, repartitioned_model.weights)


@pytest.mark.parametrize("word_classes", [(1, 1), (2, 1, 3)])
def test_token_probabilities_sum_to_one_regardless_of_head_size(spark, word_classes):
    known = ["".join(letters) for letters in itertools.product("abcde", repeat=2)]
    texts = [" ".join(known[:count]) for count in range(len(known) + 1)]
    shape = replace(TINY_SHAPE, word_classes=word_classes)
    model = fit_language_model(
        create_texts_df(spark, texts), shape, TrainingConfig(phases=(1, 1))
    )
    # Zero the non-bias output weights so the network ignores context and a text's score is the sum of its token scores.
    network = GRUNetwork(shape, model.weights.copy())
    network.matrices.output.to_class[:, :-1] = network.matrices.output.to_branch[
        ..., :-1
    ] = 0
    unseen = [
        "".join(letters)
        for length in (3, 4)
        for letters in itertools.product("klmno", repeat=length)
    ]
    unseen_by_class = dict(
        zip(language_model._spelling_codes(shape, pa.array(unseen))[0], unseen)
    )
    docs_df = create_texts_df(spark, ["", *known, *unseen_by_class.values()])
    end_row, *word_rows = collect_sorted(
        score_documents(docs_df, replace(model, weights=network.weights))
    )
    assert 10**end_row.score + sum(
        10 ** (row.score - end_row.score) for row in word_rows
    ) == pytest.approx(1, abs=1e-5)
    assert [row.n_known for row in word_rows] == [2] * len(known) + [
        1
    ] * shape.spelling_leaves
    counts = [*range(len(known), 0, -1), *[0] * shape.spelling_leaves]
    expected = [math.log10((count + 1) / (351 + 26 + 1)) for count in counts]
    assert [row.base_score - end_row.base_score for row in word_rows] == pytest.approx(
        expected
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "A b"),
        (3, "a B"),
        (3, "a B"),
        (4, "a c " * 30_000),
    ]
    docs_df = create_literal_df(spark, rows, "doc_id bigint, text string")
    docs_df = docs_df.selectExpr("*", "1 AS row", "2 AS score", "3 AS token")
    for train_df in (docs_df, docs_df.limit(0)):
        model = fit_language_model(train_df)
        scored = sorted(
            score_documents(docs_df, model).collect(), key=lambda row: row.n_tokens
        )
        assert [row.n_tokens for row in scored] == [1, 1, 3, 3, 3, 60_001]
        assert scored[2].score == pytest.approx(scored[4].score)
        assert all(
            -math.inf < row.score < 0
            and row.n_known == row.n_tokens * (train_df is docs_df)
            for row in scored
        )
    assert score_documents(docs_df.limit(0), model).collect() == []
