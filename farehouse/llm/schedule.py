"""Assign source blocks to the slots of a mixture. Each shard can be computed independently from the seed."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from farehouse.llm.arrays import counts_to_row_indices, ranges, hash_uint64

_FEISTEL_PASSES = 6


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[float]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing excess."""
    targets = [0.0] * len(sizes)
    remaining_budget = Fraction(total)
    remaining_weight = sum(map(Fraction, weights))
    active_sources = [source for source, weight in enumerate(weights) if weight]
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / Fraction(weights[source])
    ):
        allocation = min(
            remaining_budget * Fraction(weights[source]) / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        targets[source], remaining_budget, remaining_weight = (
            float(allocation),
            remaining_budget - allocation,
            remaining_weight - Fraction(weights[source]),
        )
    return targets


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``, without a lookup table.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the result is in range.
    """
    half_widths = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    result = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while pending.size:
        half_width = half_widths[pending]
        key = keys[pending]
        mask = (1 << half_width) - 1
        left = result[pending] >> half_width
        right = result[pending] & mask
        for round_index in range(_FEISTEL_PASSES):
            left, right = right, left ^ hash_uint64(right ^ key, round_index) & mask
        result[pending] = left << half_width | right
        pending = pending[result[pending].astype(np.int64) >= sizes[pending]]
    return result.astype(np.int64)


@dataclass(frozen=True)
class Schedule:
    """A plan for sampling exactly ``budgets`` tokens from sources containing ``sizes`` tokens.

    Slots are grouped into shards of ``shard_blocks``.
    """

    sizes: np.ndarray
    budgets: np.ndarray
    block_tokens: int
    shard_blocks: int
    seed: int

    @property
    def blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_tokens)

    @property
    def quotas(self) -> np.ndarray:
        """The number of slots allocated to each source."""
        epochs, remainder = np.divmod(self.budgets, np.maximum(self.sizes, 1))
        return epochs * self.blocks - (-remainder // self.block_tokens)

    @property
    def shards(self) -> int:
        return -(-int(self.quotas.sum()) // self.shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's slot counts before and within ``shard``.

        Bisects the shard range down to one shard, splitting the quotas between the halves with a multinomial draw.
        Draws that exceed a source's quota are resampled, so the totals stay exact.
        """
        offsets = np.zeros_like(self.sizes)
        counts = self.quotas
        low = 0
        high = self.shards
        while high - low > 1:
            mid = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = np.zeros_like(counts)
            while n_unassigned := (mid - low) * self.shard_blocks - left_counts.sum():
                capacity = counts - left_counts
                left_counts += np.minimum(
                    rng.multinomial(n_unassigned, capacity / capacity.sum()), capacity
                )
            if shard < mid:
                counts, high = left_counts, mid
            else:
                offsets = offsets + left_counts
                counts = counts - left_counts
                low = mid
        return offsets, counts

    def slots(self, shard: int) -> dict[str, np.ndarray]:
        """Return a shard's slots, each with its source, epoch, block and ``length`` (tokens used from the block).

        A source's full blocks are reshuffled every epoch, and its partial block comes last.
        The source's final slot is truncated to its remaining budget.
        """
        offsets, counts = self.source_counts(shard)
        source = counts_to_row_indices(counts)
        epoch, position = np.divmod(ranges(offsets, counts), self.blocks[source])
        sizes, block = self.sizes[source], position.copy()
        full_block_slots = np.flatnonzero(position < sizes // self.block_tokens)
        keys = hash_uint64(
            hash_uint64(source.view(np.uint64), self.seed) + epoch.view(np.uint64)
        )
        block[full_block_slots] = permute(
            position[full_block_slots],
            sizes[full_block_slots] // self.block_tokens,
            keys[full_block_slots],
        )
        remaining_tokens = (
            np.minimum(sizes, self.budgets[source] - epoch * sizes)
            - position * self.block_tokens
        )
        return {
            "shard": np.full(len(source), shard),
            "slot": np.random.default_rng([self.seed, shard, shard]).permutation(
                len(source)
            ),
            "source_number": source,
            "epoch": epoch,
            "block": block,
            "length": np.minimum(remaining_tokens, self.block_tokens),
        }
