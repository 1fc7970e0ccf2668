"""Line-level quality filtering: drop non-prose lines, then reject documents that lose too much content."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.functions.names import unused_column_name
from flockplan.llm.batches import batched_udf, make_struct_array
from flockplan.llm.frames import with_struct_fields
from flockplan.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    raw_bytes,
    run_sums,
    factorize_rows,
)

# Common phrases in web page banners, footers and placeholders.
BOILERPLATE = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
SYMBOL_CHARS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_BATCH_BYTES = 1 << 20
_SENTENCE_END_PATTERN = r"""[.!?…।؟]["'”’»)\]]*$|[。！？]"""
_SEPARATOR_PATTERN = r"^(?:[|•·»›>/]|::|>>)$"
_PUNCTUATION_RUN_PATTERN = r"[!?#*$%&@=~^+]{2}"

_RESULT_SCHEMA = """struct<
    n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,
    base_failed: boolean, kept: boolean,
    n_punctuation_lines: bigint, n_navigation_lines: bigint, n_boilerplate_lines: bigint,
    lost_share: double, clean_text: string
>"""


@dataclass(frozen=True)
class LineRules:
    """Thresholds for removing lines and rejecting documents.

    Attributes:
        max_noisy_share: Punctuation rule. A line fails if it has no sentence-ending punctuation, or if more than
            this fraction of its words, and at least two, contain a punctuation run such as ``!!`` or ``$$$``.
        max_separator_share: Navigation rule. A line fails if more than this fraction of its words are standalone
            separators such as ``|`` or ``»``.
        boilerplate: Boilerplate rule. A line of up to ``max_boilerplate_words`` words fails if it contains one of
            these phrases (case-insensitive).
        min_repeated_line_words: Boilerplate rule. A line with at least this many words fails if it duplicates an
            earlier line.
        max_stutter_share: Boilerplate rule. A line fails if more than this fraction of its words, and at least
            three, repeat the previous word.
        max_lost_share: A document is rejected if the removed lines contain more than this fraction of its
            non-whitespace characters.
        min_words: A document with fewer words is always rejected.
        max_repeat_percent: A document is always rejected if more than this percentage of its words are covered by
            word trigrams that occur more than once.
    """

    max_noisy_share: float = 0.3
    max_separator_share: float = 0.2
    boilerplate: tuple[str, ...] = BOILERPLATE
    max_boilerplate_words: int = 25
    min_repeated_line_words: int = 3
    max_stutter_share: float = 0.4
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def evaluate_line_quality(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Clean every ``text`` line by line and flag whether the document is kept. Requires no shuffle.

    Words are split on ASCII whitespace and lines on line feeds. Blank lines are preserved. Each row is evaluated
    independently and without truncation, so duplicate rows get the same result. A null or empty text has 0 for
    every metric, is rejected and is left unchanged.

    Returns:
        All rows and columns of ``docs``, with these columns added or overwritten:

        - metrics of the original text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of
          ``SYMBOL_CHARS``), ``n_dup_lines`` (non-blank duplicates of an earlier line), ``n_repeat_words``;
        - ``base_failed``: too few words, or too many repeated words;
        - ``kept``: not ``base_failed``, at least one word remains, and ``lost_share`` is within the limit;
        - ``n_punctuation_lines``, ``n_navigation_lines``, ``n_boilerplate_lines``: failing line counts per rule;
        - ``lost_share`` and ``clean_text``.
    """
    return with_struct_fields(
        docs,
        batched_udf(partial(_evaluate_batch, rules), _RESULT_SCHEMA, _BATCH_BYTES)(
            "text"
        ),
    )


def clean_and_filter_documents(
    docs: DataFrame, rules: LineRules = LineRules()
) -> DataFrame:
    """Filter to rows kept by :func:`evaluate_line_quality` and drop failing lines from ``text``. Adds no columns."""
    result_col = unused_column_name("_verdict", docs)
    evaluated = docs.withColumn(
        result_col,
        batched_udf(partial(_evaluate_batch, rules), _RESULT_SCHEMA, _BATCH_BYTES)(
            "text"
        ),
    )
    return (
        evaluated.filter(F.col(result_col).kept)
        .withColumn("text", F.col(result_col).clean_text)
        .drop(result_col)
    )


def _evaluate_batch(rules: LineRules, texts: pa.Array) -> pa.StructArray:
    lines_by_doc = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_doc.flatten()
    doc_offsets = counts_to_offsets(lines_by_doc.value_lengths().to_numpy())
    line_tokens = TokenizedTexts.of(lines)
    doc_tokens = TokenizedTexts(
        line_tokens.vocabulary, line_tokens.ids, line_tokens.offsets[doc_offsets]
    )
    sum_per_doc = partial(run_sums, offsets=doc_offsets, dtype=np.int64)

    is_duplicate = _flag_duplicate_lines(
        pc.list_parent_indices(lines_by_doc).to_numpy(), lines
    ) & (line_tokens.counts > 0)
    failures = _flag_failing_lines(rules, lines, line_tokens, is_duplicate)
    is_removed = np.logical_or.reduce(list(failures.values()))
    clean_lines = pa.LargeListArray.from_arrays(
        counts_to_offsets(sum_per_doc(~is_removed)), lines.filter(~is_removed)
    )
    clean_text = pc.if_else(
        texts.is_valid(),
        pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
        texts,
    )

    line_chars = run_sums(
        pc.utf8_length(line_tokens.vocabulary).to_numpy()[line_tokens.ids],
        line_tokens.offsets,
    )
    word_chars = sum_per_doc(line_chars)
    removed_chars = sum_per_doc(line_chars * is_removed)
    removed_fraction = removed_chars / np.maximum(word_chars, 1)
    n_words = doc_tokens.counts
    n_repeat_words = _words_in_repeated_windows(doc_tokens)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return make_struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=run_sums(
            _symbol_counts(doc_tokens.vocabulary)[doc_tokens.ids], doc_tokens.offsets
        ),
        n_dup_lines=sum_per_doc(is_duplicate),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed
        & (removed_chars < word_chars)
        & (removed_fraction <= rules.max_lost_share),
        **{f"n_{rule}_lines": sum_per_doc(failed) for rule, failed in failures.items()},
        lost_share=removed_fraction,
        clean_text=clean_text,
    )


def _flag_failing_lines(
    rules: LineRules, lines: pa.Array, tokens: TokenizedTexts, is_duplicate: np.ndarray
) -> dict[str, np.ndarray]:
    n_words = tokens.counts

    def count_matching_words(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(tokens.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        return run_sums(matches[tokens.ids], tokens.offsets, np.int64)

    n_noisy = count_matching_words(_PUNCTUATION_RUN_PATTERN)
    fails_punctuation = (count_matching_words(_SENTENCE_END_PATTERN) == 0) | (
        n_noisy > np.maximum(rules.max_noisy_share * n_words, 1)
    )

    bigram_starts = tokens.window_starts(2)
    n_repeats = np.bincount(
        tokens.owners[
            bigram_starts[tokens.ids[bigram_starts] == tokens.ids[bigram_starts + 1]]
        ],
        minlength=len(lines),
    )
    is_boilerplate = n_repeats > np.maximum(rules.max_stutter_share * n_words, 2)
    is_boilerplate |= is_duplicate & (n_words >= rules.min_repeated_line_words)
    if rules.boilerplate:
        short_line_indices = np.flatnonzero(n_words <= rules.max_boilerplate_words)
        phrase_pattern = "|".join(map(re.escape, rules.boilerplate))
        has_phrase = pc.match_substring_regex(
            lines.take(short_line_indices), phrase_pattern, ignore_case=True
        )
        is_boilerplate[short_line_indices] |= has_phrase.to_numpy(zero_copy_only=False)

    return {
        "punctuation": fails_punctuation & (n_words > 0),
        "navigation": count_matching_words(_SEPARATOR_PATTERN)
        > rules.max_separator_share * n_words,
        "boilerplate": is_boilerplate,
    }


def _flag_duplicate_lines(doc_indices: np.ndarray, lines: pa.Array) -> np.ndarray:
    line_ids = factorize_rows(doc_indices, lines.dictionary_encode().indices.to_numpy())
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(line_ids, return_index=True)[1]] = False
    return is_duplicate


def _words_in_repeated_windows(tokens: TokenizedTexts) -> np.ndarray:
    starts = tokens.window_starts(REPEAT_WINDOW)
    window_ids = factorize_rows(
        tokens.owners[starts],
        *(tokens.ids[starts + shift] for shift in range(REPEAT_WINDOW)),
    )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_covered = np.zeros(len(tokens.ids), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeated_starts + shift] = True
    return run_sums(is_covered, tokens.offsets, np.int64)


def _symbol_counts(vocabulary: pa.Array) -> np.ndarray:
    data, offsets = raw_bytes(vocabulary)
    return run_sums(
        np.isin(np.arange(256), list(SYMBOL_CHARS))[data], offsets, np.int64
    )
