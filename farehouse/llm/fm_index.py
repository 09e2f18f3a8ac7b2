"""A compressed FM-index over integer symbols, with vectorised backward search.

Based on Ferragina and Manzini, "Opportunistic data structures with applications". The Burrows-Wheeler transform is
stored in a wavelet tree that is shaped by symbol frequency and laid out level by level, as in Claude, Navarro
and Ordóñez, "The wavelet matrix". Neither the text nor the full suffix array is stored.
"""

import numpy as np

from farehouse.llm.arrays import ranges, run_starts
from farehouse.llm.bits import BitVector

UNKNOWN = -1

_SAMPLE_INTERVAL = 4
# Spacing of search starts in each pass. A search inside a long match resolves all positions back to the previous start.
_STRIDES = (64, 8, 1)


class WaveletTree:
    """Stores a sequence in space close to its entropy. Symbols must be numbered from least to most frequent.

    A symbol with frequency p has a code of ceil(-log2 p) bits. Codes that end at a level are assigned its last
    nodes. This puts the leaves in symbol order, so a traversal returns the count of smaller symbols plus the
    symbol's rank, which is exactly the value that backward search needs.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        counts = np.bincount(symbols)
        self._lengths = np.maximum(np.ceil(np.log2(len(symbols) / counts)), 1).astype(
            np.uint8
        )
        self._codes = np.zeros(len(counts), np.uint32)
        internal_nodes = np.zeros(1, np.uint32)
        for level in range(self._lengths[0]):
            nodes = np.concatenate([internal_nodes, internal_nodes | (1 << level)])
            is_leaf = self._lengths == level + 1
            internal_nodes, self._codes[is_leaf] = np.split(
                nodes, [len(nodes) - is_leaf.sum()]
            )

        self._levels = []
        codes = self._codes[symbols]
        for level in range(self._lengths[0]):
            bits = (codes & (1 << level)) != 0
            left = codes.compress(~bits)
            right = codes.compress(bits)
            next_level_size = counts[self._lengths > level + 1].sum()
            self._levels.append((BitVector(bits), len(left), next_level_size))
            codes = np.concatenate([left, right])[:next_level_size]

    @property
    def nbytes(self) -> int:
        return (
            sum(bits.nbytes for bits, _, _ in self._levels)
            + self._codes.nbytes
            + self._lengths.nbytes
        )

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the count of smaller symbols plus the symbol's rank at ``positions`` (one column per symbol)."""
        order = np.argsort(self._lengths[symbols], kind="stable")
        lengths = self._lengths[symbols[order]]
        codes = self._codes[symbols[order]]
        mapped = positions.take(order, 1)
        active_starts = np.searchsorted(
            lengths, np.arange(lengths.max(initial=0), dtype=np.uint8), "right"
        )
        for level, (start, (bits, num_zeros, _)) in enumerate(
            zip(active_starts, self._levels)
        ):
            active_positions = mapped[:, start:]
            ranks = bits.rank(active_positions)
            active_positions -= ranks
            active_positions += (ranks + num_zeros - active_positions) * (
                codes[start:] >> level & 1
            )
        result = np.empty_like(mapped)
        result[:, order] = mapped
        return result

    def follow(self, positions: np.ndarray) -> np.ndarray:
        """Apply the LF-mapping: descend using the symbol stored at each position."""
        result = np.empty_like(positions)
        active = np.arange(len(positions))
        for bits, num_zeros, next_level_size in self._levels:
            ranks = bits.rank(positions)
            positions = (
                positions
                - ranks
                + (2 * ranks + num_zeros - positions) * bits.get(positions)
            )
            result[active] = positions
            remaining = np.flatnonzero(positions < next_level_size)
            active = active[remaining]
            positions = positions[remaining]
        return result


def _sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and a mask of rows that differ from the previous row in their first ``depth`` symbols.

    The last symbol must be unique. Uses prefix doubling, with each pass sorting only the rows that are still tied.
    """
    size = len(text)
    suffixes = np.arange(size)
    tied_rows = np.arange(size)
    rank = np.empty(size, np.int64)
    is_group_start = np.zeros(size, bool)
    keys = text
    prefix_length = 1
    while tied_rows.size:
        order = np.argsort(keys)
        suffixes[tied_rows] = sorted_suffixes = suffixes[tied_rows[order]]
        is_run_start = run_starts(keys[order])
        rank[sorted_suffixes] = np.maximum.accumulate(tied_rows * is_run_start)
        if prefix_length <= depth:
            is_group_start[tied_rows] = is_run_start
        still_tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied_rows = tied_rows[still_tied]
        sorted_suffixes = sorted_suffixes[still_tied]
        step = (
            prefix_length
            if prefix_length >= depth
            else min(prefix_length, depth - prefix_length)
        )
        keys = rank[sorted_suffixes] * size + rank.take(
            sorted_suffixes + step, mode="wrap"
        )
        prefix_length += step
    return suffixes, is_group_start


class FMIndex:
    """An index over ``text`` that finds matches of up to ``depth`` symbols and locates their first occurrence.

    The symbols in the text must form a contiguous range of integers starting at 0.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self.depth = depth
        terminated_text = np.append(text, text.max(initial=-1) + 1)
        self._by_rarity = np.argsort(np.argsort(np.bincount(terminated_text))).astype(
            np.int32
        )
        terminated_text = self._by_rarity[terminated_text]
        suffixes, is_group_start = _sort_suffixes(terminated_text, depth)
        first_positions = np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))
        is_sampled = suffixes % _SAMPLE_INTERVAL == 0

        self._rows = len(terminated_text)
        self._transform = WaveletTree(terminated_text[suffixes - 1])
        self._group_starts = BitVector(is_group_start)
        self._earliest_in_group = BitVector(
            suffixes == first_positions[np.cumsum(is_group_start) - 1]
        )
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled].astype(np.uint32)

    @property
    def nbytes(self) -> int:
        parts = (
            self._transform,
            self._group_starts,
            self._earliest_in_group,
            self._sampled,
            self._samples,
        )
        return self._by_rarity.nbytes + sum(part.nbytes for part in parts)

    def matching_statistics(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match with the text ending at each stream position, capped at ``depth``.

        For matches of length ``depth``, also returns an index row to pass to :meth:`first_occurrence`.
        ``UNKNOWN`` never matches, so it can be used as a document separator in the stream.
        """
        is_known = np.append(stream != UNKNOWN, False)
        symbols = self._by_rarity[stream]
        lengths = np.zeros(len(stream), np.int64)
        rows = np.zeros(len(stream), np.int64)
        is_pending = is_known.copy()
        for stride in _STRIDES:
            positions = np.flatnonzero(is_pending)
            positions = positions[(positions % stride == 0) | ~is_known[positions + 1]]
            is_pending[positions] = False
            interval = np.tile([[0], [self._rows]], len(positions))
            match_length = 0
            while positions.size:
                interval = self._transform.descend(symbols[positions], interval)
                has_match = interval[0] < interval[1]
                positions = positions[has_match]
                interval = interval.compress(has_match, 1)
                match_length = min(match_length + 1, self.depth)
                end = positions + match_length - 1
                lengths[end], rows[end] = match_length, interval[0]

                # A match that extends back to an unknown symbol also resolves its own prefixes.
                should_extend = is_known[positions - 1]
                boundary_starts = positions[~should_extend]
                prefix_ends = ranges(
                    boundary_starts, np.full(len(boundary_starts), match_length - 1)
                )
                lengths[prefix_ends], is_pending[prefix_ends] = (
                    np.tile(np.arange(1, match_length), len(boundary_starts)),
                    False,
                )
                if match_length == self.depth:
                    should_extend &= is_pending[end - 1]
                    is_pending[end] = False
                positions = positions[should_extend] - 1
                interval = interval.compress(should_extend, 1)
        return lengths, rows

    def first_occurrence(self, rows: np.ndarray) -> np.ndarray:
        """Return the earliest text position at which the first ``depth`` symbols of each row's suffix occur."""
        groups = self._group_starts.rank(rows + 1) - 1
        is_queried = np.bincount(groups) > 0
        rows = self._earliest_in_group.select(np.flatnonzero(is_queried))
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        for steps in range(_SAMPLE_INTERVAL):
            is_sampled = self._sampled.get(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._transform.follow(rows[~is_sampled])
        return positions[np.cumsum(is_queried)[groups] - 1]
