"""Byte-level BPE as a tree reduction: encode each half independently, then re-encode around the boundary.

Encodings form a monoid in which the product of two encodings is the encoding of their concatenated texts. It can be
computed near the boundary because *a token sequence is the encoding of its bytes if and only if every adjacent pair
is the encoding of that pair's bytes.* BPE always merges the lowest-ranked pair, leftmost first. Until a merge crosses
a token boundary, the merges within any adjacent pair occur in the same order as they would for that pair in isolation.
The first merge to cross a boundary would therefore also cross it in the isolated pair, and vice versa.

A join usually converges within a token or two. The window can only grow to span an entire half in periodic text.
"""

import base64
import heapq
import os
import weakref
from collections.abc import Callable, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from farehouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    flatten_binary_array,
)
from farehouse.llm.frames import with_arrow_columns
from farehouse.llm.words import text_bytes

# Standard pre-tokenizer pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Approximate size limit per cache. Each entry costs a fixed overhead plus an amount per element of its key.
_MEMO_BYTES = 96 << 20
_ENTRY_BYTES = 150
_ELEMENT_BYTES = 5
_DECODE_LEAF_TOKENS = 1 << 16

Tokens = tuple[int, ...]


def tokenizer_file(filename: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder`` (default: TOKENIZER_DIR). Executors do not need the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], filename)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a BPE rank file. Each line holds a Base64-encoded token and its rank, which is also its token id."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class _BoundedCache(dict):
    """Caches a method's results and clears when full. Holds its owner weakly, so both are freed immediately."""

    __slots__ = ("_function", "_owner", "_held")

    def __init__(self, method: Callable) -> None:
        self._function = method.__func__
        self._owner = weakref.ref(method.__self__)
        self._held = 0

    def __missing__(self, key):
        value = self._function(self._owner(), key)
        self._held += _ENTRY_BYTES + _ELEMENT_BYTES * len(key)
        if self._held > _MEMO_BYTES:
            self.clear()
            self._held = 0
        self[key] = value
        return value


class TreeEncoder:
    """Encodes each match of ``pattern`` independently using ``ranks``. Caches subtrees and boundary windows."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = dict(ranks)
        self._spelling = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        self._matches, self._halves, self._windows = (
            _BoundedCache(self._encode_match),
            _BoundedCache(self.reduce),
            _BoundedCache(self._recode),
        )

    def __reduce__(self) -> tuple:
        return TreeEncoder, (self._ranks, self._pattern.pattern)

    def encode(self, text: str) -> list[int]:
        matches = self._pattern.findall(text, concurrent=False)
        return list(chain.from_iterable(map(self._matches.__getitem__, matches)))

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Null texts produce empty lists."""
        encoded = [
            self.encode(text.decode(errors="replace")) for text in text_bytes(texts)
        ]
        offsets = counts_to_offsets([len(ids) for ids in encoded])
        return to_list_array(
            np.fromiter(chain.from_iterable(encoded), np.int32, offsets[-1]), offsets
        )

    def reduce(self, data: bytes) -> Tokens:
        """Encode ``data`` by recursively encoding each half and joining the results."""
        middle = len(data) // 2
        if not middle:
            return (self._ranks[data],) if data else ()
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes.

        Re-encode a window around the boundary, doubling it on each side where its outermost token and the adjacent
        token are not a valid encoding. Once both sides are valid, so is every adjacent pair and thus the sequence.
        """
        if not left or not right:
            return left or right
        cache = self._windows
        left_width = 1
        right_width = 1
        while True:
            window = left[-left_width:] + right[:right_width]
            reencoded = cache[window]
            if reencoded == window:
                return left + right
            prefix = left[:-left_width]
            suffix = right[right_width:]
            left_valid = (
                not prefix
                or reencoded[0] == window[0]
                or cache[pair := (prefix[-1], reencoded[0])] == pair
            )
            right_valid = (
                not suffix
                or reencoded[-1] == window[-1]
                or cache[pair := (reencoded[-1], suffix[0])] == pair
            )
            if left_valid and right_valid:
                return prefix + reencoded + suffix
            left_width = left_width if left_valid else 2 * left_width
            right_width = right_width if right_valid else 2 * right_width

    def _encode_match(self, match: str) -> Tokens:
        """Encode one match. A match in the vocabulary becomes a single token, even if merges would not produce it."""
        data = match.encode()
        return (self._ranks[data],) if data in self._ranks else self.reduce(data)

    def _recode(self, window: Tokens) -> Tokens:
        """Re-encode a window of tokens from its bytes, merging the lowest-ranked pair first (leftmost on ties)."""
        data = b"".join(map(self._spelling.__getitem__, window))
        get_rank = self._ranks.get
        size = len(data)
        # Doubly linked list indexed by token start offset: the token's end and the previous token's start.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            middle = ends[start]
            if not 0 < middle < end or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(merge_heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, ends[end]))
        return tuple(
            [get_rank(data[start:end]) for start, end in enumerate(ends) if end]
        )


class TreeDecoder:
    """Decodes token ids using ``ranks``. Null and out-of-vocabulary ids decode to the replacement character."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._unknown = max(id_to_token) + 1
        tokens = [
            id_to_token.get(rank, "\ufffd".encode())
            for rank in range(self._unknown + 1)
        ]
        self._spellings = pa.array(tokens, pa.large_binary())
        self._lengths = np.array(list(map(len, tokens)))

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Null lists produce empty bytes."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return to_binary_array(
            self._concatenate(ids), counts_to_offsets(self._lengths[ids])[offsets]
        )

    def _concatenate(self, ids: np.ndarray) -> np.ndarray:
        """Recursively concatenate the token bytes. Unlike encoding, this needs no correction at the boundary."""
        if len(ids) <= _DECODE_LEAF_TOKENS:
            return flatten_binary_array(self._spellings.take(ids))[0]
        return np.concatenate(
            [self._concatenate(half) for half in np.array_split(ids, 2)]
        )


def encode_texts(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add or replace the ``token_ids`` column with the BPE encoding of the full ``text``.

    Null or empty text produces no tokens. There are no special tokens. Rows are encoded independently, with no shuffle.
    """
    encoder = TreeEncoder(ranks, pattern)
    return with_arrow_columns(
        docs,
        lambda texts: (encoder.encode_all(texts),),
        ["text"],
        "token_ids array<int>",
    )


def decode_tokens(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add or replace the ``decoded`` column with the bytes decoded from ``token_ids``.

    Null lists produce empty bytes. Null and out-of-vocabulary ids decode to the replacement character.
    """
    decoder = TreeDecoder(ranks)
    return with_arrow_columns(
        df,
        lambda id_lists: (decoder.decode_all(id_lists),),
        ["token_ids"],
        "decoded binary",
    )


def encode_and_decode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens`, using one Python worker per task instead of two."""
    encoder = TreeEncoder(ranks, pattern)
    decoder = TreeDecoder(ranks)

    def round_trip(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        id_lists = encoder.encode_all(texts)
        return id_lists, decoder.decode_all(id_lists)

    return with_arrow_columns(
        docs, round_trip, ["text"], "token_ids array<int>, decoded binary"
    )
