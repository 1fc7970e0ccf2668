"""Tokenize batches of text into word id arrays, with vectorized helpers that operators use within a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``.

    Anything that depends only on the word itself can be computed once per batch, on the vocabulary.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. Null texts have no words; ``lower`` applies to A to Z only."""
        texts = texts.fill_null("")
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        encoded = tokens.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            counts_to_offsets(tokens.value_lengths().to_numpy()),
        )
        return words.without_empty()

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.counts)

    def without_empty(self) -> TokenizedTexts:
        """Drop empty-string words."""
        is_empty = pc.binary_length(self.vocabulary).to_numpy() == 0
        if not is_empty.any():
            return self
        empty_positions = np.flatnonzero(is_empty[self.ids])
        offsets = self.offsets - np.searchsorted(empty_positions, self.offsets)
        return TokenizedTexts(
            self.vocabulary, np.delete(self.ids, empty_positions), offsets
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all sliding windows of ``width`` words that fit within one text."""
        positions = np.arange(len(self.ids))
        return positions[positions + width <= self.offsets[1:][self.owners]]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each run ``values[offsets[i]:offsets[i + 1]]``. Empty runs sum to 0."""
    nonempty_runs = np.flatnonzero(np.diff(offsets))
    nonempty_sums = np.add.reduceat(values, offsets[nonempty_runs], axis=0, dtype=dtype)
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), nonempty_sums.dtype)
    sums[nonempty_runs] = nonempty_sums
    return sums


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign a collision-free, 0-based code to each distinct row of non-negative 32-bit integer columns."""
    codes = columns[0]
    for column in columns[1:]:
        keys = codes.astype(np.int64) * (int(column.max(initial=0)) + 1) + column
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return codes


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    if not len(strings) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`raw_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_strings(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across batches."""
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated 64-bit hash of each sequence after appending one value."""
    mixed = (hashes ^ values) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def subword_features(
    vocabulary: pa.Array, lengths: range, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each word into buckets 1 to ``num_buckets - 1``.

    Words are padded with a space on both sides, so prefixes and suffixes become distinct features.

    Returns:
        A matrix with one row per n-gram length and one column per character, with 0 where the n-gram
        would cross a word boundary; and the column offsets of the words.
    """
    padded = pc.binary_replace_slice(vocabulary, 0, 0, " ")
    data, _ = raw_bytes(padded)
    offsets = counts_to_offsets(pc.utf8_length(padded).to_numpy())
    # The next word's leading space doubles as each word's trailing space.
    code_points = np.frombuffer(
        (data.tobytes().decode() + " " * lengths.stop).encode("utf-32-le"), np.uint32
    )
    num_chars = int(offsets[-1])
    remaining = np.repeat(offsets[1:] + 1, np.diff(offsets)) - np.arange(num_chars)

    features = np.zeros((len(lengths), num_chars), np.int32)
    hashes = np.full(num_chars, _HASH_MULTIPLIER)
    for length in range(1, lengths.stop):
        hashes = extend_hashes(hashes, code_points[length - 1 : length - 1 + num_chars])
        if length in lengths:
            np.multiply(
                hash_to_bucket(hashes, num_buckets),
                remaining >= length,
                out=features[lengths.index(length)],
            )
    return features, offsets


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to 1 .. ``num_buckets - 1``. Bucket 0 is reserved for missing features."""
    return (
        (hashes >> np.uint64(32)) * np.uint64(num_buckets - 1) >> np.uint64(32)
    ).astype(np.int32) + 1
