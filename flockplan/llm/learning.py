"""Shared training utilities: size-limited labelled sampling, the Adam optimizer and sequence packing."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flockplan.llm.words import counts_to_offsets
from flockplan.operators.skew import estimate_size_bytes, broadcast_or_salted_join
from flockplan.session import materialize, create_literal_df

# A text counts as long if it exceeds this fraction of the sample's byte budget.
_LONG_TEXT_SHARE = 1 / 16
# Candidates are balanced across labels only in expectation, so balanced sampling collects extra candidates.
_CANDIDATES_PER_ROW = 4


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total bytes of a classifier's training sample. Texts are never truncated."""

    rows: int = 4_000
    bytes: int = 8 << 20


def sample_labelled_texts(
    docs: DataFrame,
    label_col: str,
    limits: SampleLimits,
    seed: int,
    labels: DataFrame | None = None,
    balanced: bool = False,
) -> tuple[pa.Array, list]:
    """Return a random sample of full texts and their labels, independent of input partitioning.

    Rows are deduplicated by text and label. A row is skipped if its label is null, or if its text is null,
    empty or larger than the remaining byte budget. Long texts are considered last so that a few of them
    can't crowd out all other examples.

    Args:
        docs: DataFrame with ``text`` and either the label column or ``doc_id``.
        label_col: Name of the label column.
        limits: Row and byte limits for the sample.
        seed: Random seed for sampling.
        labels: DataFrame of ``doc_id`` and the label, if ``docs`` has no label. The join does not shuffle texts.
        balanced: Whether to give each label an equal share of the byte budget, as far as its data allows.
    """
    text_hash = F.xxhash64(F.lit(seed), "text").alias("draw")
    label_or_id = F.col(label_col).alias("label") if labels is None else "doc_id"
    hashed_docs = docs.select(
        label_or_id, text_hash, F.octet_length("text").alias("bytes")
    ).filter("bytes > 0")
    if labels is not None:
        hashed_docs = hashed_docs.distinct().join(
            labels.select("doc_id", F.col(label_col).alias("label")).distinct(),
            "doc_id",
        )
    hashed_docs = (
        hashed_docs.filter("label IS NOT NULL")
        .select("label", "draw", "bytes")
        .distinct()
    )
    if balanced:
        candidates = _stratify_by_label(materialize(hashed_docs)).limit(
            _CANDIDATES_PER_ROW * limits.rows
        )
    else:
        candidates = hashed_docs.orderBy("draw", "label").limit(limits.rows)

    sampled_rows = _take_within_limits(candidates.collect(), limits, balanced)
    sampled_hashes = create_literal_df(
        docs.sparkSession, [(row.draw,) for row in sampled_rows], "draw bigint"
    )
    sampled_docs = (
        docs.select(text_hash, "text")
        .join(F.broadcast(sampled_hashes), "draw", "left_semi")
        .distinct()
    )
    text_by_hash = dict(sampled_docs.collect())
    return pa.array([text_by_hash[row.draw] for row in sampled_rows], pa.string()), [
        row.label for row in sampled_rows
    ]


def _stratify_by_label(hashed_docs: DataFrame) -> DataFrame:
    """Sort materialized rows by their expected cumulative bytes within each label, in hash order.

    The ``draw`` hashes are uniform, so only per-label totals are needed and no label is sorted in a single task.
    """
    totals = materialize(
        hashed_docs.groupBy("label").agg(F.sum("bytes").alias("label_bytes"))
    )
    expected_offset = (F.col("draw") / 2.0**64 + 0.5) * F.col("label_bytes")
    return broadcast_or_salted_join(
        hashed_docs, totals, estimate_size_bytes(totals), ["label"], ["draw"]
    ).orderBy(expected_offset, "draw", "label")


def _take_within_limits(
    candidates: list[Row], limits: SampleLimits, balanced: bool
) -> list[Row]:
    """Greedily select candidates that fit the row and byte limits, considering long texts last."""
    ordered = sorted(
        candidates, key=lambda row: row.bytes > _LONG_TEXT_SHARE * limits.bytes
    )
    selected, remaining_bytes = [], limits.bytes
    for row in _interleave_labels(ordered) if balanced else ordered:
        if row.bytes <= remaining_bytes and len(selected) < limits.rows:
            selected.append(row)
            remaining_bytes -= row.bytes
    return selected


def _interleave_labels(rows: list[Row]) -> list[Row]:
    """Interleave rows to balance cumulative bytes across labels, preserving order within each label."""
    label_totals, cumulative_bytes = Counter(), {}
    for row in rows:
        label_totals[row.label] += row.bytes
        cumulative_bytes[row] = label_totals[row.label]
    return sorted(rows, key=lambda row: (cumulative_bytes[row], row.draw, row.label))


class Adam:
    """Adam optimizer: gradient descent with per-weight adaptive learning rates (Kingma and Ba, 2015)."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def descend(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one optimizer step for ``gradient``, updating the weights in place."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        self.weights -= (
            bias_corrected_rate * self._mean / (np.sqrt(self._square) + 1e-8)
        )


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Return probabilities proportional to ``exp(logits)`` along ``axis``."""
    probs = np.exp(logits - logits.max(axis=axis, keepdims=True))
    probs /= probs.sum(axis=axis, keepdims=True)
    return probs


def pack_time_major(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Pack sequences in time-major order so that a recurrent model can process them together without padding.

    Returns:
        The element indices ordered by time step, longest sequence first within each step, and the batch size
        at each step. The sequences active at a step are a prefix of those active at the previous step.
    """
    starts, batch_sizes = sort_sequences_by_length(offsets)
    return step_positions(starts, batch_sizes), batch_sizes.tolist()


def sort_sequences_by_length(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence start offsets, longest first, and the number of active sequences at each time step."""
    lengths = np.diff(offsets)
    return (
        offsets[np.argsort(-lengths, kind="stable")],
        (len(lengths) - np.cumsum(np.bincount(lengths)))[:-1],
    )


def step_positions(starts: np.ndarray, batch_sizes: np.ndarray) -> np.ndarray:
    """Return time-major element indices, covering the first ``batch_sizes[t]`` sequences at each step ``t``."""
    step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    return starts[np.arange(len(step)) - counts_to_offsets(batch_sizes)[step]] + step
