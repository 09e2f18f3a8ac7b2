"""A packed bit vector with vectorised rank and select queries."""

import numpy as np

from farehouse.llm.arrays import counts_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """Stores fewer than 2**32 bits in 64-bit words, with a 32-bit count of the set bits before each word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._before = counts_to_offsets(np.bitwise_count(self._words))[:-1].astype(
            np.uint32
        )

    @property
    def nbytes(self) -> int:
        return self._words.nbytes + self._before.nbytes

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words.view(np.int64).take(positions >> 6) >> (positions & 63) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        rank_in_word = np.bitwise_count(
            self._words.take(word_indices) & _LOW_BIT_MASKS.take(positions & 63)
        )
        return (self._before.take(word_indices) + rank_in_word).astype(np.int64)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each zero-based rank."""
        word_indices = (
            np.searchsorted(self._before, ranks.astype(np.uint32), "right") - 1
        )
        words = self._words[word_indices]
        rank_in_word = ranks - self._before[word_indices]
        offset = np.zeros_like(word_indices)
        for step in (32, 16, 8, 4, 2, 1):
            offset += step * (
                np.bitwise_count(words & _LOW_BIT_MASKS.take(offset + step))
                <= rank_in_word
            )
        return word_indices * 64 + offset
