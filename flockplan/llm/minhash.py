"""Shingle sets and their sketches, as computed inside a task."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from flockplan.llm.batches import make_struct_array
from flockplan.llm.words import (
    TokenizedTexts,
    byte_strings,
    extend_hashes,
    counts_to_offsets,
    raw_bytes,
    hash_strings,
    factorize_rows,
)

# How much text is cut into shingles at a time. That takes about fifty times its size in memory.
SHINGLE_BATCH_BYTES = 1 << 19

_UNIVERSE_BITS = 22
_SHINGLES_PER_GATHER = 512
_WORDS_PER_GATHER = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates, and how hard the search for them tries.

    A text's set holds its distinct runs of ``shingle_words`` words, where words lie between ASCII white space
    and have A to Z in lower case. A shorter text is one shingle, and one without words has none.

    Attributes:
        shingle_words: The number of words in a shingle.
        percent: The least Jaccard similarity of two linked sets.
        bands: The number of bands of the signature. Texts are compared if they agree in a whole band.
        band_rows: The coordinates in a band. With the defaults, a pair of exactly 80% is overlooked about once
            in 80,000 times, and one of 85% about once in 100 million.
        seed: Selects the two permutations.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_rows: int = 7
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "shingle_words, bands and band_rows must be positive, and percent from 1 to 100"
            )


class _Shingles(NamedTuple):
    """Every shingle of a batch: the number of its text, and its words as one column of ids per place."""

    owners: np.ndarray
    columns: list[np.ndarray]
    vocabulary: pa.Array


class CirculantMinHasher:
    """Circulant MinHash (Li and Li, 2022): two permutations give all coordinates of a signature.

    The first permutation scatters the shingles over the universe. Coordinate ``k`` is the least value that the
    second one, circularly shifted by ``k``, takes on them. A shingle's values for all coordinates are thus one
    contiguous run of that permutation.
    """

    def __init__(self, similarity: SimilarityConfig) -> None:
        self._similarity = similarity
        self._permutations: tuple[np.ndarray, np.ndarray] | None = None

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """For each text ``n_shingles``, one hash per band as ``buckets``, and its ``parity`` bitmap."""
        hashes, owners = _hash_shingle_sets(texts, self._similarity.shingle_words)
        sizes = np.bincount(owners, minlength=len(texts))
        bands = self.signatures(hashes, counts_to_offsets(sizes)).reshape(
            len(texts), -1, self._similarity.bands
        )
        buckets = np.arange(
            1, self._similarity.bands + 1, dtype=np.uint64
        ) << np.uint64(32)
        for row in range(self._similarity.band_rows):
            buckets = extend_hashes(buckets, bands[:, row])
        first_bucket = counts_to_offsets((sizes > 0) * self._similarity.bands).astype(
            np.int32
        )
        return make_struct_array(
            n_shingles=sizes,
            buckets=pa.ListArray.from_arrays(
                first_bucket, buckets[sizes > 0].view(np.int64).ravel()
            ),
            parity=_build_parity_bitmaps(hashes, owners, sizes),
        )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A row of coordinates for each set of 64-bit hashes."""
        scatter, shifted = self._tables()
        places = scatter[hashes >> np.uint64(64 - _UNIVERSE_BITS)]
        result = np.full((len(offsets) - 1, shifted.shape[1]), len(scatter), np.uint32)
        for signature, start, stop in zip(
            result, offsets.tolist(), offsets[1:].tolist()
        ):
            for first in range(start, stop, _SHINGLES_PER_GATHER):
                values = shifted[
                    places[first : min(first + _SHINGLES_PER_GATHER, stop)]
                ]
                np.minimum(signature, values.min(axis=0), out=signature)
        return result

    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Every task makes the permutations from the seed, which is cheaper than sending them."""
        if self._permutations is None:
            random = np.random.default_rng(self._similarity.seed)
            length = self._similarity.bands * self._similarity.band_rows
            scatter, values = (
                random.permutation(np.arange(1 << _UNIVERSE_BITS, dtype=np.uint32))
                for _ in range(2)
            )
            self._permutations = scatter, sliding_window_view(
                np.append(values, values[: length - 1]), length
            )
        return self._permutations


def shingle_hashes(width: int, texts: pa.Array) -> pa.ListArray:
    """For each text, a 64-bit hash of every one of its distinct shingles."""
    hashes, owners = _hash_shingle_sets(texts, width)
    offsets = counts_to_offsets(np.bincount(owners, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))


def are_near_duplicates(
    similarity: SimilarityConfig, left: pa.Array, right: pa.Array
) -> np.ndarray:
    """Whether each pair of texts reaches the similarity, judged on their full sets without any hashing."""
    shingles = _extract_shingles(
        pa.concat_arrays([left, right]), similarity.shingle_words
    )
    pairs = shingles.owners % len(left)
    numbers = factorize_rows(pairs, *shingles.columns)
    pair_of = np.zeros(numbers.max(initial=-1) + 1, np.int32)
    pair_of[numbers] = pairs
    held = np.zeros((2, len(pair_of)), bool)
    held[shingles.owners // len(left), numbers] = True
    union = np.bincount(pair_of, minlength=len(left))
    shared = np.bincount(pair_of[held.all(axis=0)], minlength=len(left))
    return (union > 0) & (100 * shared >= similarity.percent * union)


class ParityBitmaps:
    """Bitmaps of some sets, which bound from below how much each differs from another set.

    Every shingle flips one bit. Shared shingles cancel out, so two bitmaps differ in no more bits than their
    sets differ in shingles (Sandes, Teodoro and Melo, 2020). Lengths are powers of two, and folding a bitmap
    in half gives the one of half the length.
    """

    def __init__(self, bitmaps: pa.Array) -> None:
        data, offsets = raw_bytes(bitmaps)
        self._words = data.view(np.uint64)
        self._starts = offsets[:-1] // 8
        self._lengths = np.diff(offsets) // 8

    def least_differences(
        self, ones: np.ndarray | int, others: np.ndarray
    ) -> np.ndarray:
        """For each pair of sets, a lower bound on the size of their symmetric difference."""
        pairs = np.stack(np.broadcast_arrays(ones, others))
        differences = np.zeros(len(others), np.int64)
        lengths = self._lengths[pairs]
        kinds = lengths[0] << 32 | lengths[1]
        for kind in np.unique(kinds):
            alike = np.flatnonzero(kinds == kind)
            both = lengths[:, alike[0]]
            for chosen in np.array_split(
                alike, 1 + len(alike) * both.max() // _WORDS_PER_GATHER
            ):
                left, right = (
                    _xor_fold(
                        sliding_window_view(self._words, length)[self._starts[sets]],
                        both.min(),
                    )
                    for sets, length in zip(pairs[:, chosen], both)
                )
                differences[chosen] = np.bitwise_count(left ^ right).sum(axis=1)
        return differences


def _xor_fold(bitmaps: np.ndarray, length: int) -> np.ndarray:
    if bitmaps.shape[-1] == length:
        return bitmaps
    return np.bitwise_xor.reduce(
        bitmaps.reshape(len(bitmaps), bitmaps.shape[1] // length, length), axis=1
    )


def _build_parity_bitmaps(
    hashes: np.ndarray, owners: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """From 4 to 8 bits per shingle, at which the bound is within a few percent for similar sets."""
    bits = 1 << np.ceil(np.log2(np.maximum(4 * sizes, 64))).astype(np.int64)
    offsets = counts_to_offsets(bits)
    places = offsets[owners] + (hashes.view(np.int64) & (bits - 1)[owners])
    data = np.zeros(offsets[-1] // 8, np.uint8)
    np.bitwise_xor.at(data, places >> 3, (1 << (places & 7)).astype(np.uint8))
    return byte_strings(data, offsets // 8).cast(pa.binary())


def _hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each text's distinct shingles, and the number of their text."""
    shingles = _extract_shingles(texts, width)
    distinct = _first_occurrence_indices(
        factorize_rows(shingles.owners, *shingles.columns)
    )
    word_hashes = np.append(hash_strings(shingles.vocabulary), np.uint64(0))
    hashes = np.zeros(len(distinct), np.uint64)
    for column in shingles.columns:
        hashes = extend_hashes(hashes, word_hashes[column[distinct]])
    return hashes, shingles.owners[distinct]


def _extract_shingles(texts: pa.Array, width: int) -> _Shingles:
    words = TokenizedTexts.of(texts, lower=True)
    # A short text is filled up with an id that no word has, which makes it exactly one shingle.
    missing = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    ids = np.insert(
        words.ids, np.repeat(words.offsets[1:], missing), len(words.vocabulary)
    )
    filled = TokenizedTexts(
        words.vocabulary, ids, counts_to_offsets(words.counts + missing)
    )
    starts = filled.window_starts(width)
    return _Shingles(
        filled.owners[starts],
        [ids[starts + place] for place in range(width)],
        words.vocabulary,
    )


def _first_occurrence_indices(numbers: np.ndarray) -> np.ndarray:
    """Where each number first occurs, given that they are handed out in order of appearance."""
    return np.flatnonzero(np.diff(np.maximum.accumulate(numbers), prepend=-1))
