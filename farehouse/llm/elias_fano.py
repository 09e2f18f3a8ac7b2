"""Elias-Fano encoding of a non-decreasing sequence: n values up to u take fewer than 3 + log2(u / n) bits each."""

import struct

import numpy as np

from farehouse.llm.bits import BitVector

# Header fields: first value, value count, length of the upper bit vector and number of low bits per value.
_HEADER_FORMAT = "<qIIB"


def encode(values: np.ndarray) -> bytes:
    """Encode one or more signed 64-bit integers as offsets from the first value.

    The low bits of each offset are bit-packed. The high bits are unary-encoded: value i sets bit i + high.
    """
    if (values[1:] < values[:-1]).any():
        raise ValueError("the values must not decrease")
    offsets = values.astype(np.uint64) - values[:1].astype(np.uint64)
    lower_width = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)
    lower = (offsets[:, None] >> np.arange(lower_width, dtype=np.uint64) & 1).astype(
        bool
    )
    set_positions = (offsets >> lower_width).astype(np.int64) + np.arange(len(values))
    upper = np.zeros(set_positions[-1] + 1, bool)
    upper[set_positions] = True
    packed = (np.packbits(bits, bitorder="little").tobytes() for bits in (upper, lower))
    return struct.pack(
        _HEADER_FORMAT, values[0], len(values), len(upper), lower_width
    ) + b"".join(packed)


class EliasFano:
    """Provides random access to the encoded sequence stored in the first ``nbytes`` bytes of ``data``.

    Each lookup is one select on the upper bit vector plus a read of the low bits. The sequence is never fully decoded.
    """

    def __init__(self, data: bytes) -> None:
        self._first, self._count, num_upper_bits, self._width = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        upper_start = struct.calcsize(_HEADER_FORMAT)
        lower_start = upper_start + (num_upper_bits + 7) // 8
        self.nbytes = lower_start + (self._count * self._width + 7) // 8
        buffer = np.frombuffer(data, np.uint8, self.nbytes)
        self._upper = BitVector(
            np.unpackbits(buffer[upper_start:lower_start], bitorder="little")
        )
        self._lower = buffer[lower_start:]

    def __len__(self) -> int:
        return self._count

    def take(self, indices: np.ndarray) -> np.ndarray:
        if ((indices < 0) | (indices >= self._count)).any():
            raise IndexError(f"the sequence has {self._count} values")
        values = (self._upper.select(indices) - indices) << self._width
        for bit in range(self._width):
            bit_positions = indices * self._width + bit
            values |= (
                self._lower[bit_positions >> 3] >> (bit_positions & 7) & 1
            ) << bit
        return values + self._first
