"""NumPy utilities for ragged arrays, stored as a flat array of values and an array of row ``offsets``."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def hash_uint64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit integers with SplitMix64. Each seed gives a different bijection."""
    values = values + np.uint64(_GOLDEN * (seed + 1) % 2**64)
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def counts_to_offsets(counts) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:], dtype=np.int64)
    return offsets


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each value, given the row lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each row along the last axis. Empty rows sum to 0."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), dtype)
    if nonempty_rows.size:
        sums[..., nonempty_rows] = np.add.reduceat(
            values[..., : offsets[-1]], offsets[nonempty_rows], axis=-1, dtype=dtype
        )
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first position and every position where any column changes value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def position_in_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each position within its run."""
    positions = np.arange(len(is_run_start))
    return positions - np.maximum.accumulate(positions * is_run_start)


def find_duplicate_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all hashes that occur more than once.

    Sorting the values is several times faster than an argsort. A bitmap keyed on the duplicates' high bits
    then filters out most indices with one lookup each.
    """
    sorted_hashes = np.sort(hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    prefix_bits = len(duplicates).bit_length() + 4
    bitmap = np.zeros(1 << prefix_bits, bool)
    bitmap[(duplicates >> (64 - prefix_bits)).view(np.int64)] = True
    candidates = np.flatnonzero(bitmap[(hashes >> (64 - prefix_bits)).view(np.int64)])
    return candidates[
        duplicates.take(np.searchsorted(duplicates, hashes[candidates]), mode="clip")
        == hashes[candidates]
    ]


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap flat bytes and row offsets in an Arrow binary array without copying."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def flatten_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary array, which must not contain nulls."""
    array = array.cast(pa.large_binary())
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
