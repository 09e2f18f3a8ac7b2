"""Shingle sets and their SuperMinHash signatures (Ertl, "SuperMinHash: a new minwise hashing algorithm")."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.arrays import (
    counts_to_offsets,
    counts_to_row_indices,
    run_starts,
    hash_uint64,
)
from farehouse.llm.words import Words, window_hashes

_UNSET = np.iinfo(np.int64).max


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, and the per-text offsets.

    ASCII letters are lowercased. A text shorter than ``width`` words forms one shingle, or none if it has no words.
    """
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    window_starts, counts = words.windows(width)
    short_rows = np.flatnonzero((words.counts > 0) & (counts == 0))
    short_text_hashes = [
        window_hashes(
            hashes[words.bounds[row] : words.bounds[row + 1]], words.counts[row]
        )
        for row in short_rows
    ]
    shingles = window_hashes(hashes, width)[window_starts]
    if short_text_hashes:
        shingles = np.insert(
            shingles,
            counts_to_offsets(counts)[short_rows],
            hash_uint64(np.concatenate(short_text_hashes)),
        )
        counts[short_rows] = 1

    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = run_starts(shingles)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def signatures(elements: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Compute a signature of ``size`` slots per set. A slot's collision probability equals the Jaccard similarity.

    Each element generates its own permutation of the slots, giving the j-th slot a candidate value of j plus a random
    fraction. Each slot keeps its minimum. This stops one element from dominating many slots by chance, so the variance
    is lower than with independent hashes. Permutations are generated one Fisher-Yates step at a time, and a set stops
    early once all its slots are filled, since later candidates are larger. This evaluates about n + size * log(size)
    candidates instead of n * size.
    """
    min_hashes = np.full((len(offsets) - 1, size), _UNSET)
    set_indices = counts_to_row_indices(np.diff(offsets))
    active_sets = np.flatnonzero(np.diff(offsets))
    permutations = perm_offsets = None
    for rank in range(size):
        random_bits = hash_uint64(elements, rank).view(np.int64)
        slot = swap_index = rank + ((random_bits & 0xFFFFFF) * (size - rank) >> 24)
        if rank:
            slot = permutations[perm_offsets + swap_index]
            permutations[perm_offsets + swap_index] = permutations[perm_offsets + rank]
        np.minimum.at(
            min_hashes.reshape(-1),
            set_indices * size + slot,
            (rank << 40) | (random_bits >> 24 & (1 << 40) - 1),
        )

        is_active = min_hashes[active_sets].max(axis=1, initial=0) == _UNSET
        if not is_active.any():
            break
        if not is_active.all():
            remaining = np.flatnonzero(
                np.repeat(is_active, offsets[active_sets + 1] - offsets[active_sets])
            )
            active_sets = active_sets[is_active]
            elements = elements[remaining]
            set_indices = set_indices[remaining]
            swap_index = swap_index[remaining]
            perm_offsets = perm_offsets[remaining] if rank else None
        if not rank:
            # Allocate lazily: large sets finish after one step and never need memory for their permutations.
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
            )
            perm_offsets = np.arange(len(elements)) * size
            permutations[perm_offsets + swap_index] = 0
    return min_hashes


def band_keys(signature_matrix: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each one, seeded by its band index."""
    bands = signature_matrix.view(np.uint64).reshape(len(signature_matrix), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for values in np.moveaxis(bands, 2, 0):
        keys = hash_uint64(keys) + values
    return hash_uint64(keys).view(np.int64)
