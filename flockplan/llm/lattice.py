"""Task-local subword segmentation: build a lattice with a suffix array, then select a path by edge relaxation.

Each occurrence of a vocabulary piece is an edge between two byte positions. Relaxing the edges in order of end
position determines the last piece of the best path to each position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from flockplan.llm.words import counts_to_offsets

# This byte never occurs in valid UTF-8, so no piece can match across it.
SEPARATOR = 0xFF

_NEVER = np.iinfo(np.int32).max
_CACHE_BITS = 20
# Up to this many values, a scalar loop is faster than vectorized code. A single long string stays within this limit.
_FEW = 24
_CACHED_PAIRS = 1 << 14


class Edges(NamedTuple):
    """Lattice edges: the start position and piece id of each occurrence."""

    starts: np.ndarray
    pieces: np.ndarray


class PieceIndex:
    """Sorted vocabulary pieces, each with an exclusive upper bound for prefix range lookups."""

    def __init__(self, ids: Mapping[bytes, int]) -> None:
        pieces = sorted(ids)
        self._width = max(map(len, pieces))
        self._ids = np.array([ids[piece] for piece in pieces], np.int32)
        self._lowest = np.array(pieces, f"S{self._width}")
        self._beyond = np.array(
            [piece[:-1] + bytes([piece[-1] + 1]) for piece in pieces], f"S{self._width}"
        )

    def occurrences(self, data: np.ndarray) -> Edges:
        """Find all piece occurrences in ``data``, using two binary searches per piece over its suffix array."""
        order, suffixes = build_suffix_array(data, self._width)
        range_starts = np.searchsorted(suffixes, self._lowest)
        counts = np.searchsorted(suffixes, self._beyond) - range_starts
        ranks = np.arange(counts.sum()) + np.repeat(
            range_starts - counts_to_offsets(counts)[:-1], counts
        )
        return Edges(order[ranks], np.repeat(self._ids, counts))


def build_suffix_array(
    data: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` by their first ``prefix_length`` bytes and return their offsets and prefixes."""
    padded = np.concatenate([data, np.full(prefix_length - 1, SEPARATOR, np.uint8)])
    suffixes = (
        np.ascontiguousarray(sliding_window_view(padded, prefix_length))
        .view(f"S{prefix_length}")
        .ravel()
    )
    order = np.argsort(suffixes, kind="stable").astype(np.int32)
    return order, suffixes[order]


class BpePathSelector:
    """Selects the path that byte-pair encoding (BPE) would produce by repeatedly merging the highest-scoring pair.

    A sequence of pieces is the BPE path if and only if every adjacent pair is *compatible*: encoding the pair's
    concatenation on its own yields the same two pieces (Berglund and van der Merwe, 2023). Among the edges ending at
    a position, only one is therefore compatible with its preceding piece.
    """

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]) -> None:
        vocab_size = len(scores)
        max_length = max(map(len, ids))
        priority = np.unique(-np.asarray(scores), return_inverse=True)[1].tolist()
        # Indexed by piece id and number of merges applied: the first part, last part and next merge priority.
        self._first = np.repeat(
            np.arange(vocab_size, dtype=np.int32)[:, None], max_length, axis=1
        )
        self._last = self._first.copy()
        self._next = np.full((vocab_size, max_length), _NEVER, np.int32)
        self.usable: dict[str, int] = {}
        merge_priorities = {vocab_size * vocab_size: _NEVER}
        for piece, piece_id in ids.items():
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merge_priorities[
                        ids[piece[:split]] * vocab_size + ids[piece[split:]]
                    ] = priority[piece_id]
            if all(character in ids for character in piece) and self._trace(
                piece, ids, priority
            ):
                self.usable[piece] = piece_id
        self._join_keys, self._join_priority = map(
            np.array, zip(*sorted(merge_priorities.items()))
        )
        self._cache: np.ndarray | None = None

    def relax(
        self, edges: Edges, ends: np.ndarray, steps: list[slice], last_piece: np.ndarray
    ) -> None:
        """Relax edges step by step, filling ``last_piece`` in place. Each step's edges start where earlier ones end."""
        is_compatible = lru_cache(_CACHED_PAIRS)(self._pair_stays_apart)
        last_piece_view = memoryview(last_piece)
        for step in steps:
            starts = edges.starts[step]
            pieces = edges.pieces[step]
            step_ends = ends[step]
            if len(pieces) > _FEW:
                compatible = np.flatnonzero(self._fit(last_piece[starts], pieces))
                last_piece[step_ends[compatible]] = pieces[compatible]
                continue
            for start, piece, end in zip(
                starts.tolist(), pieces.tolist(), step_ends.tolist()
            ):
                if is_compatible(last_piece_view[start], piece):
                    last_piece_view[end] = piece

    def _trace(self, piece: str, ids: Mapping[str, int], priority: list[int]) -> bool:
        """Record the merge sequence of the piece's characters and return whether it produces the piece."""
        parts, piece_id = list(piece), ids[piece]
        for step in range(len(piece) - 1):
            candidates = [
                (priority[ids[a + b]], pos)
                for pos, (a, b) in enumerate(zip(parts, parts[1:]))
                if a + b in ids
            ]
            if not candidates:
                return False
            self._first[piece_id, step], self._last[piece_id, step] = (
                ids[parts[0]],
                ids[parts[-1]],
            )
            self._next[piece_id, step], pos = min(candidates)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return True

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair is compatible, memoizing the results in a fixed-size cache."""
        if self._cache is None:
            self._cache = np.full(1 << _CACHE_BITS, -1, np.int64)
        pair_keys = left.astype(np.int64) * len(self._next) + right
        slots = (pair_keys * 0x2545F4914F6CDD1D >> 40) & (len(self._cache) - 1)
        entries = self._cache[slots]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_entries = new_keys << 1 | self._stay_apart(
                *np.divmod(new_keys, len(self._next))
            )
            entries[cache_misses] = self._cache[slots[cache_misses]] = new_entries[
                inverse
            ]
        return entries & 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges in order and return True where no cross-boundary merge takes precedence."""
        vocab_size, max_length = self._next.shape
        first_part = self._first.ravel()
        last_part = self._last.ravel()
        next_priority = self._next.ravel()
        compatible = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        left = left * max_length
        right = right * max_length
        while len(pending):
            keys = last_part[left].astype(np.int64) * vocab_size + first_part[right]
            indices = np.searchsorted(self._join_keys, keys)
            cross_priority = np.where(
                self._join_keys[indices] == keys, self._join_priority[indices], _NEVER
            )
            left_priority = next_priority[left]
            right_priority = next_priority[right]
            # Break priority ties in favor of the leftmost merge.
            merged = (cross_priority < left_priority) & (
                cross_priority <= right_priority
            )
            finished = ~merged & (np.minimum(left_priority, right_priority) == _NEVER)
            compatible[pending[finished]] = True
            active = ~(merged | finished)
            advance_left = left_priority <= right_priority
            pending = pending[active]
            left = (left + advance_left)[active]
            right = (right + ~advance_left)[active]
        return compatible

    def _pair_stays_apart(self, left: int, right: int) -> bool:
        """Scalar version of :meth:`_stay_apart` for a single pair."""
        vocab_size, max_length = self._next.shape
        left = left * max_length
        right = right * max_length
        while True:
            key = self._last.item(left) * vocab_size + self._first.item(right)
            index = self._join_keys.searchsorted(key)
            cross_priority = (
                self._join_priority.item(index)
                if self._join_keys.item(index) == key
                else _NEVER
            )
            left_priority = self._next.item(left)
            right_priority = self._next.item(right)
            if cross_priority < left_priority and cross_priority <= right_priority:
                return False
            if min(left_priority, right_priority) == _NEVER:
                return True
            left, right = (
                (left + 1, right)
                if left_priority <= right_priority
                else (left, right + 1)
            )


class UnigramPathSelector:
    """Selects the highest-scoring (Viterbi) path under a unigram model. Ties go to the longer last piece."""

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]) -> None:
        self.usable = dict(ids)
        self._scores = np.asarray(scores, np.float64)

    def relax(
        self, edges: Edges, ends: np.ndarray, steps: list[slice], last_piece: np.ndarray
    ) -> None:
        """Relax edges step by step, filling ``last_piece`` in place. Each step's edges start where earlier ones end."""
        best_scores = np.zeros(len(last_piece))
        for step in steps:
            starts = edges.starts[step]
            pieces = edges.pieces[step]
            step_ends = ends[step]
            path_scores = best_scores[starts] + self._scores[pieces]
            order = np.lexsort((starts, -path_scores, step_ends))
            best_edges = order[np.diff(step_ends[order], prepend=-1) > 0]
            best_scores[step_ends[best_edges]], last_piece[step_ends[best_edges]] = (
                path_scores[best_edges],
                pieces[best_edges],
            )


def find_best_paths(
    edges: Edges,
    offsets: np.ndarray,
    lengths: np.ndarray,
    selector: BpePathSelector | UnigramPathSelector,
    neutral_id: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated piece ids of each string's best path and the number of pieces per string.

    Args:
        edges: The lattice. It must contain a complete path through every string.
        offsets: String start offsets. Each string begins with one separator that no edge covers.
        lengths: Length of each piece in bytes.
        selector: Path selection strategy.
        neutral_id: Id of a piece that any other piece may follow.
    """
    ends = edges.starts + lengths[edges.pieces]
    relative_positions = np.arange(offsets[-1]) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    # Sort by position within the string so that each step is vectorized across all strings.
    relative_ends = relative_positions.astype(
        np.min_scalar_type(relative_positions.max())
    )[ends - 1]
    order = np.argsort(relative_ends, kind="stable")
    bounds = np.unique(counts_to_offsets(np.bincount(relative_ends))).tolist()
    last_piece = np.full(offsets[-1] + 1, neutral_id, np.int32)
    steps = list(map(slice, bounds, bounds[1:]))
    selector.relax(
        Edges(edges.starts[order], edges.pieces[order]), ends[order], steps, last_piece
    )

    on_path = np.zeros(len(last_piece), bool)
    cursors = offsets[1:]
    while len(cursors := cursors[relative_positions[cursors - 1] > 0]) > _FEW:
        on_path[cursors] = True
        cursors = cursors - lengths[last_piece[cursors]]
    for end in cursors.tolist():
        while relative_positions.item(end - 1):
            on_path[end] = True
            end -= lengths.item(last_piece.item(end))
    selected_ends = np.flatnonzero(on_path)
    return last_piece[selected_ends], np.diff(
        np.searchsorted(selected_ends, offsets, "right")
    )
