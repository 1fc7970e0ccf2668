"""License notice detection with an exact set-similarity join, using only DataFrame functions.

A text block matches a template if it contains a given fraction of the template's distinct tokens. Tokens are word
n-grams (shingles), so matching is sensitive to word order. They are ranked by the number of corpus blocks that contain
them, rarest first. Two sets with enough overlap must then share a token in their prefixes, so the join runs on rare
tokens only, and the length and positional filters prune most candidate pairs before any sets are compared
(Xiao et al., 2008). The filtering introduces no false negatives.
"""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockplan.llm.frames import ascii_lower, materialize_to_parquet
from flockplan.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate

_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A blank line, or a line break after the end of a sentence. Other breaks are treated as line wrapping.
_BLOCK_SEPARATOR_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
    phrases: Mapping[str, str] = PHRASES,
    token_words: int = 2,
) -> DataFrame:
    """Find the blocks of each ``text`` that contain at least ``threshold`` of a template's distinct tokens.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, and are
    indexed from 0. Texts are read once, in full, and are never shuffled.

    Each input row produces one output row, including duplicates and rows with a null id. Null text is treated as
    empty, other columns are ignored, and empty input returns no rows. A block may match several templates.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        templates: License templates to match. They are broadcast to every task.
        threshold: Minimum containment, in the range (0, 1].
        phrases: Mapping of phrase to label. A phrase matches wherever its words are consecutive, even across blocks.
        token_words: Number of consecutive words per token. Changing one word affects that many tokens.

    Returns:
        ``doc_id``, ``n_words`` and two sorted arrays: phrase ``mentions`` as ``first_word, label``, and
        block ``matches`` as ``first_word, n_words, label, containment``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if token_words < 1 or not all(map(_split_words, phrases)):
        raise ValueError("a token and every phrase must have a word")
    token_sets = {
        template: _extract_shingles(template.text, token_words)
        for template in templates
    }
    if not token_sets or not all(token_sets.values()):
        raise ValueError(
            f"there must be a template, and every template must have {token_words} words"
        )
    vocabulary = sorted(set().union(*token_sets.values()))
    markers = sorted(
        {
            _phrase_marker(phrase)
            for template in templates
            for phrase in (*template.needs, *template.unless)
        }
    )
    min_overlap = min(
        _required_overlap(tokens, threshold) for tokens in token_sets.values()
    )

    scanned = materialize_to_parquet(
        _extract_blocks_and_mentions(docs, vocabulary, markers, min_overlap, phrases),
        "license-blocks",
    )
    blocks = scanned.select("row", F.inline("blocks"))
    ranks = _rank_tokens_by_frequency(blocks, vocabulary)
    prefix_index = _build_prefix_index(docs.sparkSession, token_sets, threshold, ranks)
    match = F.struct("first_word", "n_words", "label", "containment")
    matches = _similarity_join(
        blocks, prefix_index, [ranks[token] for token in vocabulary], min_overlap
    )
    matches_by_row = matches.groupBy("row").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    return scanned.join(matches_by_row, "row", "left").select(
        "doc_id",
        "n_words",
        "mentions",
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _split_words(text: str) -> list[str]:
    lowered = text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return [word for word in re.split(_WORD_SEPARATOR_PATTERN, lowered) if word]


def _extract_shingles(text: str, token_words: int) -> set[str]:
    words = _split_words(text)
    return {
        " ".join(words[pos : pos + token_words])
        for pos in range(len(words) - token_words + 1)
    }


def _phrase_marker(phrase: str) -> str:
    """Normalize a phrase and pad it with spaces so that a substring search matches only whole words."""
    return f" {' '.join(_split_words(phrase))} "


def _required_overlap(tokens: set[str], threshold: float) -> int:
    """Return the minimum number of template tokens a block must contain to match."""
    return math.ceil(Fraction(str(threshold)) * len(tokens))


def _array_literal(values: Sequence[str | int], element_type: str) -> Column:
    """Build a constant array that is sent to Spark as a single literal. Values must not contain commas."""
    return F.array_remove(F.split(F.lit(",".join(map(str, values))), ","), "").cast(
        f"array<{element_type}>"
    )


def _extract_blocks_and_mentions(
    docs: DataFrame,
    vocabulary: list[str],
    markers: list[str],
    min_overlap: int,
    phrases: Mapping[str, str],
) -> DataFrame:
    """Extract each text's mentions and candidate blocks, encoding blocks as template token ids and phrase markers."""
    block_texts = F.split(
        ascii_lower(F.coalesce("text", F.lit(""))), _BLOCK_SEPARATOR_PATTERN
    )
    block_words = F.transform(
        block_texts,
        lambda text: F.array_remove(F.split(text, _WORD_SEPARATOR_PATTERN), ""),
    )
    words_by_position = [
        sorted(set(words)) for words in zip(*(token.split(" ") for token in vocabulary))
    ]

    def lookup_token(words: Column, pos: Column) -> Column:
        """Return the vocabulary token at ``pos``, or null. A per-word prefilter avoids most concatenations."""
        ngram = [F.get(words, pos + offset) for offset in range(len(words_by_position))]
        token = F.concat_ws(" ", *ngram)
        is_candidate = reduce(
            operator.and_,
            [word.isin(allowed) for word, allowed in zip(ngram, words_by_position)],
        )
        return F.when(is_candidate & token.isin(vocabulary), token)

    def build_block(words: Column, first_word: Column) -> Column:
        known_tokens = F.array_compact(
            F.array_distinct(
                F.transform(words, lambda _, pos: lookup_token(words, pos))
            )
        )
        return F.struct(
            first_word.alias("first_word"),
            words.alias("words"),
            known_tokens.alias("known"),
        )

    def encode_block(block: Column) -> Column:
        token_ids = F.transform(
            block["known"],
            lambda token: F.array_position(_array_literal(vocabulary, "string"), token)
            - 1,
        )
        padded_text = F.array(
            F.concat(F.lit(" "), F.array_join(block["words"], " "), F.lit(" "))
        )
        matched_markers = F.transform(
            padded_text,
            lambda text: F.filter(
                _array_literal(markers, "string"), lambda marker: text.contains(marker)
            ),
        )
        return F.struct(
            block["first_word"].alias("first_word"),
            F.size(block["words"]).alias("n_words"),
            token_ids.cast("array<int>").alias("tokens"),
            matched_markers[0].alias("marks"),
        )

    blocks = F.zip_with("split", _starts(F.col("split")), build_block)
    candidate_blocks = F.filter(
        blocks, lambda block: F.size(block["known"]) >= min_overlap
    )
    return (
        docs.select(
            "doc_id",
            F.filter(block_words, lambda words: F.size(words) > 0).alias("split"),
        )
        .withColumn("words", F.flatten("split"))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            _find_mentions(F.col("words"), phrases).alias("mentions"),
            F.transform(candidate_blocks, encode_block).alias("blocks"),
        )
    )


def _starts(arrays: Column) -> Column:
    """Return each inner array's start offset after flattening, in linear time. Inner arrays must be non-empty."""
    flags = F.flatten(
        F.transform(
            arrays,
            lambda items: F.array_prepend(
                F.array_repeat(F.lit(0), F.size(items) - 1), 1
            ),
        )
    )
    return F.array_remove(
        F.transform(flags, lambda flag, pos: F.when(flag == 1, pos).otherwise(-1)), -1
    )


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_phrase(phrase: list[str], label: str) -> Column:
        has_all_words = reduce(
            operator.and_,
            [F.array_contains(words, word) for word in sorted(phrase, key=len)[::-1]],
        )
        starts = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda pos: (words[pos] == phrase[0])
            & (F.slice(words, pos + 1, len(phrase)) == F.lit(phrase)),
        )
        mentions = F.transform(
            starts,
            lambda pos: F.struct(pos.alias("first_word"), F.lit(label).alias("label")),
        )
        return F.when(has_all_words, mentions).otherwise(F.array())

    empty_mentions = F.array().cast("array<struct<first_word: int, label: string>>")
    return F.sort_array(
        F.concat(
            empty_mentions,
            *(
                find_phrase(_split_words(phrase), label)
                for phrase, label in phrases.items()
            ),
        )
    )


def _rank_tokens_by_frequency(
    blocks: DataFrame, vocabulary: list[str]
) -> dict[str, int]:
    """Rank template tokens by block frequency, rarest first. Collects one count per token to the driver."""
    counts = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    sorted_ids = sorted(
        range(len(vocabulary)), key=lambda token_id: counts.get(token_id, 0)
    )
    return {vocabulary[token_id]: rank for rank, token_id in enumerate(sorted_ids)}


def _build_prefix_index(
    spark: SparkSession,
    token_sets: Mapping[LicenseTemplate, set[str]],
    threshold: float,
    ranks: Mapping[str, int],
) -> DataFrame:
    """Return one row per prefix token of each template. A block with none of them cannot reach the threshold."""
    rows = [
        F.struct(
            F.lit(template.label).alias("label"),
            _array_literal(sorted(ranks[token] for token in tokens), "int").alias(
                "wanted"
            ),
            _array_literal(list(map(_phrase_marker, template.needs)), "string").alias(
                "needs"
            ),
            _array_literal(list(map(_phrase_marker, template.unless)), "string").alias(
                "unless"
            ),
            F.lit(_required_overlap(tokens, threshold)).alias("overlap"),
        )
        for template, tokens in token_sets.items()
    ]
    templates_df = spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))
    return templates_df.selectExpr(
        "*",
        "posexplode(slice(wanted, 1, size(wanted) - overlap + 1)) AS (wanted_at, rank)",
    )


def _similarity_join(
    blocks: DataFrame, prefix_index: DataFrame, token_ranks: list[int], min_overlap: int
) -> DataFrame:
    sorted_ranks = F.sort_array(
        F.transform(
            "tokens", lambda token_id: _array_literal(token_ranks, "int")[token_id]
        )
    )
    return (
        blocks.withColumn("held", sorted_ranks)
        .selectExpr(
            "*",
            f"posexplode(slice(held, 1, size(held) - {min_overlap - 1})) AS (held_at, rank)",
        )
        .join(F.broadcast(prefix_index), "rank")
        # Length filter, then positional filter: enough tokens must remain from the shared token onward.
        .filter("size(held) >= overlap")
        .filter("least(size(held) - held_at, size(wanted) - wanted_at) >= overlap")
        # Deduplicate candidate pairs by keeping only the row for their first shared token.
        .filter(
            "NOT arrays_overlap(slice(held, 1, held_at), slice(wanted, 1, wanted_at))"
        )
        .withColumn("shared", F.size(F.array_intersect("held", "wanted")))
        .filter(
            "shared >= overlap AND size(array_except(needs, marks)) = 0 AND NOT arrays_overlap(marks, unless)"
        )
        .withColumn("containment", F.expr("shared / size(wanted)"))
    )
