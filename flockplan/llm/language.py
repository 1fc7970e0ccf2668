"""Word-level language identification with a linear-chain conditional random field.

Each word is scored per language from its character n-grams, its affixes and a lexicon. Learned transition
scores model how likely the language is to switch between adjacent words. The forward-backward algorithm
combines both into per-word language probabilities (Lafferty, McCallum and Pereira, 2001).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockplan.functions.names import unused_column_name
from flockplan.llm.batches import batched_udf, make_struct_array
from flockplan.llm.frames import with_struct_fields
from flockplan.llm.learning import (
    Adam,
    SampleLimits,
    pack_time_major,
    sample_labelled_texts,
    softmax,
)
from flockplan.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    run_sums,
    subword_features,
)

UNDETERMINED = "und"

_BUCKETS = 1 << 16
_NGRAM_LENGTHS = range(1, 5)
_MIN_LEXICON_COUNT = 5
# Batch memory scales with words times languages, so the text per batch shrinks as the language count grows.
_BATCH_BYTES_BUDGET = 12 << 20
_TRAINING_SHAPE = (96, 32)
_RESULT_SCHEMA = "struct<lang_pred: string, score: double, spans: array<struct<first_word: int, n_words: int, lang: string>>>"


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted language identification model; see :func:`fit_language_tagger`.

    Attributes:
        languages: The sorted language labels.
        lexicon: The frequent words in the training sample.
        lexicon_features: One feature ID per lexicon word, encoding the language in which it was most frequent
            and whether it was rare in all others.
        weights: One row per feature and one column per language. Row 0 is the padding feature and stays zero.
        transitions: Transition scores from the previous language (row) to the next (column).
    """

    languages: list[str]
    lexicon: pa.Array
    lexicon_features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, text: Column | str) -> Column:
        """Return a struct column with the fields that :func:`identify_language` adds."""
        return batched_udf(
            self._tag_batch,
            _RESULT_SCHEMA,
            _BATCH_BYTES_BUDGET // max(len(self.languages), 4),
        )(text)

    def features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract the features of each word, in the same layout as :func:`subword_features`."""
        features, offsets = subword_features(vocabulary, _NGRAM_LENGTHS, _BUCKETS)
        lexicon_indices = (
            pc.index_in(vocabulary, self.lexicon)
            .fill_null(len(self.lexicon))
            .to_numpy()
        )
        # A word's first unigram is just its leading space, so reuse that slot for the lexicon feature.
        features[0, offsets[:-1]] = np.append(self.lexicon_features, 0)[lexicon_indices]
        return features, offsets

    def potentials(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each word's unary potential for each language, ignoring context."""
        return softmax(
            run_sums(sum(self.weights.take(row, axis=0) for row in features), offsets)
        )

    def _tag_batch(self, texts: pa.Array) -> pa.StructArray:
        words = _extract_words_with_letters(texts)
        order, batch_sizes = pack_time_major(words.offsets)
        potentials = self.potentials(*self.features(words.vocabulary)).take(
            words.ids[order], axis=0
        )
        marginals = np.empty_like(potentials)
        marginals[order], _ = forward_backward(
            potentials, np.exp(self.transitions), batch_sizes
        )

        label_names = pa.array([*self.languages, UNDETERMINED])
        proportions = (
            run_sums(marginals, words.offsets, np.float64)
            / np.maximum(words.counts, 1)[:, None]
        )
        predicted_ids = np.where(
            words.counts > 0, proportions.argmax(axis=1), len(self.languages)
        )
        lang_pred = label_names.take(predicted_ids)
        is_determined = pc.not_equal(lang_pred, UNDETERMINED).to_numpy(
            zero_copy_only=False
        )
        return make_struct_array(
            lang_pred=lang_pred,
            score=np.minimum(proportions.max(axis=1), 1.0) * is_determined,
            spans=_build_language_spans(words, marginals.argmax(axis=1), label_names),
        )


def fit_language_tagger(
    docs: DataFrame,
    sample_limits: SampleLimits = SampleLimits(bytes=4 << 20),
    switch_rate: float = 0.02,
    steps: int = 150,
    seed: int = 0,
) -> LanguageTagger:
    """Fit a tagger on the ``text`` and ``lang`` columns of a sample balanced by language.

    Labels are only available per document, so training sequences are spliced together from spans of the
    sampled texts. This produces synthetic code-switched text with word-level labels.

    Args:
        docs: The training documents. Rows with no label or no letters are ignored. If none remain, the
            model predicts ``und`` for every text.
        sample_limits: The size limits of the training sample.
        switch_rate: The probability that a training sequence jumps to another random text after each word.
        steps: The number of gradient steps on the conditional log-likelihood.
        seed: The random seed for sampling documents and sequences.
    """
    texts, labels = sample_labelled_texts(
        docs, "lang", sample_limits, seed, balanced=True
    )
    words = _extract_words_with_letters(texts)
    languages = sorted(
        {label for label, count in zip(labels, words.counts) if count}
    ) or [UNDETERMINED]
    language_ids = {language: index for index, language in enumerate(languages)}
    targets = np.repeat(
        np.array([language_ids.get(label, 0) for label in labels], int), words.counts
    )

    n_languages = len(languages)
    parameters = np.zeros(
        (_BUCKETS + 2 * n_languages + n_languages, n_languages), np.float32
    )
    tagger = LanguageTagger(
        languages,
        *_build_lexicon(words, targets, n_languages),
        parameters[:-n_languages],
        parameters[-n_languages:],
    )
    if n_languages > 1:
        optimizers = Adam(tagger.weights), Adam(tagger.transitions)
        rng = np.random.default_rng(seed)
        for step in range(steps):
            positions = _sample_spliced_positions(rng, len(targets), switch_rate)
            gradients = _compute_gradients(
                tagger, words.vocabulary, words.ids[positions], targets[positions]
            )
            # The few transition weights need large updates; the many feature weights are summed, so use a lower rate.
            for optimizer, gradient, learning_rate in zip(
                optimizers, gradients, (0.01, 0.1)
            ):
                optimizer.descend(gradient, learning_rate * (1 - step / steps))
    return tagger


def identify_language(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Tag each word in ``text`` with a language. Uses only the ``text`` column and requires no shuffle.

    Words are tokens delimited by ASCII whitespace that contain a letter. Each text is tagged as a single sequence
    regardless of length, and duplicate rows get identical results.

    Returns:
        All rows and columns of ``docs``, with the following columns added or replaced:

        - ``lang_pred``: the language with the largest expected proportion of words, with ties going to the first
          in sorted order; ``und`` if the text is null or has no letters;
        - ``score``: that proportion, from 0 to 1; 0 for ``und``;
        - ``spans``: runs of words with the same most likely language, as ``first_word, n_words, lang``.
    """
    return with_struct_fields(docs, tagger.tag("text"))


def filter_by_language_score(
    docs: DataFrame, tagger: LanguageTagger, min_score: float = 0.5
) -> DataFrame:
    """Keep rows with a detected language scoring at least ``min_score``, and set ``lang`` to that language."""
    temp_col = unused_column_name("_language", docs)
    prediction = F.col(temp_col)
    tagged_df = docs.withColumn(temp_col, tagger.tag("text"))
    filtered_df = tagged_df.filter(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )
    return filtered_df.withColumn("lang", prediction.lang_pred).drop(temp_col)


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, batch_sizes: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute posterior marginals for a batch of sequences with the forward-backward algorithm.

    Args:
        potentials: One row of non-negative label weights per word, ordered by :func:`pack_time_major`.
        transitions: Positive transition weights from the previous label (row) to the next (column).
        batch_sizes: The number of active sequences at each time step.

    Returns:
        The label probabilities of each word, and the expected transition counts summed over all sequences.
    """
    starts = counts_to_offsets(batch_sizes).tolist()
    beliefs = potentials.copy()
    predicted = np.ones_like(potentials)
    ones = np.ones((len(transitions), 1), potentials.dtype)
    for start, batch_size, next_size in zip(starts, batch_sizes, [*batch_sizes[1:], 0]):
        step_beliefs = beliefs[start : start + batch_size]
        step_beliefs *= predicted[start : start + batch_size]
        step_beliefs /= step_beliefs.dot(ones)
        np.dot(
            step_beliefs[:next_size],
            transitions,
            out=predicted[start + batch_size : start + batch_size + next_size],
        )

    # Backward pass: the ratio of a word's posterior to its forward prediction carries the evidence from later words.
    transition_counts = np.zeros_like(transitions)
    for start, next_start, batch_size in reversed(
        list(zip(starts, starts[1:], batch_sizes[1:]))
    ):
        step_beliefs = beliefs[start : start + batch_size]
        posterior_ratio = (
            beliefs[next_start : next_start + batch_size]
            / predicted[next_start : next_start + batch_size]
        )
        transition_counts += step_beliefs.T.dot(posterior_ratio)
        step_beliefs *= posterior_ratio.dot(transitions.T)
    return beliefs / beliefs.dot(ones), transition_counts * transitions


def _extract_words_with_letters(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.of(texts)
    # Keep combining marks with their base letter; drop leading marks, which have none.
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"^\P{L}+|[^\p{L}\p{M}]+", ""
    )
    encoded = normalized.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[words.ids], words.offsets
    ).without_empty()


def _build_lexicon(
    words: TokenizedTexts, targets: np.ndarray, n_languages: int
) -> tuple[pa.Array, np.ndarray]:
    is_frequent = (
        np.bincount(words.ids, minlength=len(words.vocabulary)) >= _MIN_LEXICON_COUNT
    )
    in_lexicon = is_frequent[words.ids]
    flat_indices = (np.cumsum(is_frequent) - 1)[
        words.ids[in_lexicon]
    ] * n_languages + targets[in_lexicon]
    counts = np.bincount(
        flat_indices, minlength=is_frequent.sum() * n_languages
    ).reshape(-1, n_languages)
    frequencies = counts / np.maximum(np.bincount(targets, minlength=n_languages), 1)
    is_exclusive = frequencies.max(axis=1) >= 0.9 * frequencies.sum(axis=1)
    return (
        words.vocabulary.filter(is_frequent),
        _BUCKETS + 2 * frequencies.argmax(axis=1) + is_exclusive,
    )


def _sample_spliced_positions(
    rng: np.random.Generator, n_words: int, switch_rate: float
) -> np.ndarray:
    """Sample word positions for spliced training sequences, with one row per step and one column per sequence."""
    positions = rng.integers(n_words, size=_TRAINING_SHAPE)
    for step in range(1, len(positions)):
        continue_mask = rng.random(positions.shape[1]) >= switch_rate
        positions[step, continue_mask] = (
            positions[step - 1, continue_mask] + 1
        ) % n_words
    return positions


def _compute_gradients(
    tagger: LanguageTagger,
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    targets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients: expected minus observed feature and transition counts."""
    unique_ids, inverse_indices = np.unique(word_ids.ravel(), return_inverse=True)
    features, offsets = tagger.features(vocabulary.take(unique_ids))
    potentials = tagger.potentials(features, offsets)[inverse_indices]
    d_logits, d_transitions = forward_backward(
        potentials, np.exp(tagger.transitions), [word_ids.shape[1]] * len(word_ids)
    )
    d_logits[np.arange(targets.size), targets.ravel()] -= 1
    np.subtract.at(d_transitions, (targets[:-1], targets[1:]), 1)

    d_weights = np.empty_like(tagger.weights)
    for language, column in enumerate(d_logits.T):
        char_gradients = np.repeat(
            np.bincount(inverse_indices, column), np.diff(offsets)
        )
        d_weights[:, language] = np.bincount(
            features.ravel(), np.tile(char_gradients, len(features)), len(d_weights)
        )
    d_weights[0] = 0
    return d_weights, d_transitions


def _build_language_spans(
    words: TokenizedTexts, labels: np.ndarray, label_names: pa.Array
) -> pa.ListArray:
    span_starts = np.union1d(
        np.flatnonzero(np.diff(labels)) + 1, words.offsets[:-1][words.counts > 0]
    )
    offsets = np.searchsorted(span_starts, words.offsets)
    spans = make_struct_array(
        first_word=(
            span_starts - np.repeat(words.offsets[:-1], np.diff(offsets))
        ).astype(np.int32),
        n_words=np.diff(span_starts, append=len(labels)).astype(np.int32),
        lang=label_names.take(labels[span_starts]),
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)
