"""Bit-packing of gene lists into 63-bit words for fast copying, crossover and comparison."""

from __future__ import annotations

import numpy as np


class GenePacker:
    """Packs lists of ``count`` genes with values from ``lowest`` to ``highest``. Words are on the first axis.

    Earlier genes occupy earlier words and higher bits, so packing preserves lexicographic order.
    """

    def __init__(self, count: int, lowest: int, highest: int) -> None:
        self._lowest = lowest
        self._bits = max(1, (highest - lowest).bit_length())
        self._per_word = 63 // self._bits
        self._word, position = np.divmod(np.arange(count), self._per_word)
        self._shift = self._bits * (self._per_word - 1 - position)
        self._starts = np.arange(0, count, self._per_word)

    def pack(self, genes: np.ndarray) -> np.ndarray:
        """Pack an array of shape (problems, candidates, genes) into (words, problems, candidates)."""
        shifted = (genes.astype(np.int64) - self._lowest) << self._shift
        return np.ascontiguousarray(
            np.add.reduceat(shifted, self._starts, axis=2).transpose(2, 0, 1)
        )

    def unpack(self, words: np.ndarray) -> np.ndarray:
        """Unpack words into genes. The inverse of :meth:`pack`."""
        count = len(self._word)
        return (
            self.leading(words.reshape(len(words), -1), count)
            .reshape(count, *words.shape[1:])
            .transpose(1, 2, 0)
        )

    def leading(self, words: np.ndarray, count: int) -> np.ndarray:
        """Unpack the first ``count`` genes, from shape (words, lists) to (genes, lists)."""
        genes = words.take(self._word[:count], axis=0)
        genes >>= self._shift[:count, None]
        genes &= (1 << self._bits) - 1
        if self._lowest:
            genes += self._lowest
        return genes

    def beyond(self, cut_point: np.ndarray) -> np.ndarray:
        """Return a bitmask of all but the first ``cut_point`` genes. Cut points have shape (problems, candidates)."""
        shift = cut_point - self._starts[:, None, None]
        if len(shift) > 1:
            shift.clip(0, self._per_word, out=shift)
        shift *= self._bits
        return np.right_shift((1 << self._bits * self._per_word) - 1, shift, out=shift)

    def splice(
        self, head: np.ndarray, tail: np.ndarray, cut_point: np.ndarray
    ) -> np.ndarray:
        """Apply single-point crossover: the first ``cut_point`` genes come from ``head``, the rest from ``tail``."""
        words = head ^ tail
        words &= self.beyond(cut_point)
        words ^= head
        return words

    def gene(
        self, words: np.ndarray, indices: np.ndarray, slot: np.ndarray
    ) -> np.ndarray:
        """Return the gene at ``slot`` of each selected list. ``indices`` are flat indices across all problems."""
        selected_words = words.take(self._word.take(slot) * words[0].size + indices)
        return (
            (selected_words >> self._shift.take(slot)) & ((1 << self._bits) - 1)
        ) + self._lowest

    def add(
        self,
        words: np.ndarray,
        indices: np.ndarray,
        slot: np.ndarray,
        delta: np.ndarray,
    ) -> None:
        """Add ``delta`` in place to the genes that :meth:`gene` reads. The results must stay within bounds."""
        word_idx = self._word.take(slot) * words[0].size + indices
        words.put(word_idx, words.take(word_idx) + (delta << self._shift.take(slot)))
