"""Vectorized word tokenization. Words are delimited by space, tab, LF, VT, FF and CR."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from farehouse.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    ranges,
    hash_uint64,
)

_PADDING = np.full(8, ord(" "), np.uint8)
_LONG_WORD_BYTES = 32

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def lower_case(texts: pa.Array) -> pa.Array:
    """Lowercase texts in any script. Invalid UTF-8 bytes become replacement characters."""
    try:
        return pc.utf8_lower(texts)
    except pa.ArrowInvalid:
        return pc.utf8_lower(
            pa.array([text.decode(errors="replace") for text in text_bytes(texts)])
        )


def to_padded_bytes(
    texts: pa.Array, translation_table: bytes | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of the texts, each prefixed with a space. Eight spaces pad the end.

    ``translation_table`` is applied to every byte before the final padding, as in ``bytes.translate``.
    """
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    prefixed = pc.binary_join_element_wise(
        empty, texts.cast(pa.large_binary()).fill_null(b""), space
    )
    data, offsets = flatten_binary_array(prefixed)
    if translation_table:
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    return np.concatenate([data, _PADDING]), offsets


def build_folding_table(allowed_chars: str) -> bytes:
    """Build a translation table that lowercases A-Z, then maps ASCII characters not in ``allowed_chars`` to spaces."""
    return bytes(
        byte if byte > 127 or chr(byte) in allowed_chars else ord(" ")
        for byte in bytes(range(256)).lower()
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of every eight-byte window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes along the last axis, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = hash_uint64(hashes[..., :-step]) + hashes[..., step:]
        current_width += step
    return hashes


class Words:
    """The word tokens of an array of texts, in order. A null text has no words.

    Attributes:
        data, text_bounds: the bytes and offsets returned by :func:`to_padded_bytes`.
        starts, ends: the byte offsets of each word in ``data``.
        bounds, counts: the word offsets and word count of each text.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes | None = None) -> None:
        self.data, self.text_bounds = to_padded_bytes(texts, translation_table)
        is_space = (self.data == ord(" ")) | (self.data - np.uint8(9) < 5)
        self._edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        """Return the bytes of every word."""
        words_and_separators = to_binary_array(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def passage(self, start: int, end: int) -> bytes:
        """Return the bytes from word ``start`` up to but excluding word ``end``, preserving separators."""
        return self.data[self.starts[start] : self.ends[end - 1]].tobytes()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, computed over all of its bytes."""
        view = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = hash_uint64(
            view[self.starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
        ) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = view[self.starts[pending] + offset] & LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = hash_uint64(hashes[pending] ^ hash_uint64(chunks, offset))
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.passage(word_idx, word_idx + 1)
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word sliding window within a text, and the window count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ranges(self.bounds[:-1], counts), counts
