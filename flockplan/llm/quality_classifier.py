"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Words and their character n-grams are hashed to rows of an embedding table. A document is represented by the
mean of its embeddings, and a softmax layer maps that vector to probabilities for labels 0 and 1. The embeddings
and the softmax layer are trained jointly with stochastic gradient descent (SGD).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flockplan.llm.batches import batched_udf, rebatch_by_size, make_struct_array
from flockplan.llm.frames import with_struct_fields
from flockplan.llm.learning import SampleLimits, sample_labelled_texts, softmax
from flockplan.llm.words import (
    TokenizedTexts,
    hash_to_bucket,
    counts_to_offsets,
    run_sums,
    hash_strings,
    subword_features,
)

_NGRAM_LENGTHS = range(2, 5)
# Mean pooling can't detect consecutive repeats, so a word equal to the previous one is replaced with this
# token. It contains a space, so it can't collide with a real word.
_REPEAT_TOKEN = "<same word>"


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model; see :func:`fit_quality_classifier`.

    Attributes:
        embeddings: One vector per hash bucket. Row 0 is reserved for "no feature" and is all zeros.
        output: The softmax weights, with one column per label.
        bias: The softmax bias of each label.
    """

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_limits: SampleLimits = SampleLimits(),
    num_buckets: int = 1 << 18,
    embedding_dim: int = 8,
    steps: int = 12_000,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> QualityClassifier:
    """Train a binary classifier on a bounded random sample of the labelled documents.

    Labels other than 0 and 1, and labels with unknown or null ids, are ignored. A document with both labels
    counts as an example of each class. With no training examples, the model scores every text 0.5.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        labels: Rows with ``doc_id`` and the label column.
        label_col: The name of the label column.
        sample_limits: Size limits for the training sample.
        num_buckets: The number of rows in the embedding table.
        embedding_dim: The dimension of each embedding.
        steps: The number of SGD steps, each on one document. Training runs for as many epochs as needed.
        learning_rate: The initial learning rate, which decays linearly to 0.
        seed: The random seed for sampling, weight initialisation and example order.
    """
    binary_labels = labels.filter(labels[label_col].cast("double").isin(0, 1))
    texts, targets = sample_labelled_texts(
        docs, label_col, sample_limits, seed, labels=binary_labels
    )
    examples = [
        bag
        for batch in rebatch_by_size([texts])
        for bag in _feature_bags(batch, num_buckets)
    ]

    rng = np.random.default_rng(seed)
    model = QualityClassifier(
        embeddings=np.zeros((num_buckets, embedding_dim), np.float32),
        output=rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(
            np.float32
        ),
        bias=np.zeros(2, np.float32),
    )
    if examples:
        epochs = [
            rng.permutation(len(examples)) for _ in range(0, steps, len(examples))
        ]
        for step, example_idx in enumerate(np.concatenate(epochs)[:steps]):
            _descend(
                model,
                *examples[example_idx],
                int(targets[example_idx]),
                learning_rate * (1 - step / steps),
            )
    return model


def classify_quality(docs: DataFrame, model: QualityClassifier) -> DataFrame:
    """Score every ``text`` without truncation. Uses only the ``text`` column and requires no shuffle.

    A null text, or one without words, maps to the zero vector, so its score depends only on the bias. Duplicate
    rows get the same score.

    Returns:
        All rows and columns of ``docs``, with these columns added or overwritten: ``score``, the probability
        of label 1, and ``predicted``, which is 1 if the score is at least 0.5 and 0 otherwise.
    """
    # The output layer is linear, so tasks need only each bucket's log-odds rather than its full embedding.
    contrast = np.array([-1.0, 1.0])
    score_batch = partial(
        _score, model.embeddings @ (model.output @ contrast), model.bias @ contrast
    )
    return with_struct_fields(
        docs,
        batched_udf(score_batch, "struct<score: double, predicted: int>", 4 << 20)(
            "text"
        ),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    tokens = TokenizedTexts.of(texts)
    ids = tokens.ids.copy()
    bigram_ends = tokens.window_starts(2) + 1
    ids[bigram_ends[ids[bigram_ends] == ids[bigram_ends - 1]]] = len(tokens.vocabulary)
    vocabulary = pa.concat_arrays(
        [tokens.vocabulary, pa.array([_REPEAT_TOKEN], tokens.vocabulary.type)]
    )
    return TokenizedTexts(vocabulary, ids, tokens.offsets)


def _word_features(
    vocabulary: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of bucket ids for each word and its n-grams, and the per-word offsets into it."""
    ngrams, offsets = subword_features(vocabulary, _NGRAM_LENGTHS, num_buckets)
    word_buckets = np.zeros(ngrams.shape[1], np.int32)
    word_buckets[offsets[:-1]] = hash_to_bucket(hash_strings(vocabulary), num_buckets)
    features = np.column_stack([word_buckets, *ngrams]).ravel()
    is_present = features > 0
    return features[is_present], counts_to_offsets(
        run_sums(is_present, offsets * (len(ngrams) + 1), np.int64)
    )


def _score(log_odds: np.ndarray, bias: float, texts: pa.Array) -> pa.StructArray:
    tokens = _tokenize(texts)
    features, offsets = _word_features(tokens.vocabulary, len(log_odds))
    log_odds_sums = run_sums(
        run_sums(log_odds[features], offsets)[tokens.ids], tokens.offsets
    )
    feature_counts = run_sums(np.diff(offsets)[tokens.ids], tokens.offsets)
    score = 0.5 + 0.5 * np.tanh(
        (log_odds_sums / np.maximum(feature_counts, 1) + bias) / 2
    )
    return make_struct_array(score=score, predicted=(score >= 0.5).astype(np.int32))


def _feature_bags(
    texts: pa.Array, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct bucket ids and their relative frequencies, used as mean-pooling weights."""
    tokens = _tokenize(texts)
    features, offsets = _word_features(tokens.vocabulary, num_buckets)
    features_by_word = pa.LargeListArray.from_arrays(offsets, features)
    for ids in np.split(tokens.ids, tokens.offsets[1:-1]):
        bucket_ids, counts = np.unique(
            features_by_word.take(ids).flatten().to_numpy(), return_counts=True
        )
        yield bucket_ids, (counts / counts.sum()).astype(np.float32)


def _descend(
    model: QualityClassifier,
    bucket_ids: np.ndarray,
    weights: np.ndarray,
    target: int,
    learning_rate: float,
) -> None:
    vectors = model.embeddings.take(bucket_ids, axis=0)
    doc_vector = weights @ vectors
    logit_grad = softmax(doc_vector @ model.output + model.bias)
    logit_grad[target] -= 1
    # Divide by the sum of squared weights so the update to the mean is independent of the number of features.
    vectors -= np.outer(
        weights / (weights @ weights), learning_rate * (model.output @ logit_grad)
    )
    model.embeddings[bucket_ids] = vectors
    model.output[:] -= learning_rate * np.outer(doc_vector, logit_grad)
    model.bias[:] -= learning_rate * logit_grad
