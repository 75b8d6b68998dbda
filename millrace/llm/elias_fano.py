"""Elias-Fano coding of a non-decreasing sequence, with select (Vigna, 2013).

Of n values up to u, the low ``log2(u / n)`` bits are stored side by side. The high part of value i
sets bit ``high + i`` of a bit vector, so it is the place of the i-th set bit, less i. That takes
about ``2 + log2(u / n)`` bits a value. A 32-bit count of the set bits before every 256-bit block
finds any one of them by a binary search and a look at one block.

Layout, little-endian: count, low width and number of blocks (32 bits each); the blocks' counts; the
high bits; the low bits, padded with eight bytes.
"""

import struct

import numpy as np

_HEADER = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER)
_BLOCK_BITS = 256
# With this many low bits, a value and its offset within a byte still fit in one 64-bit load.
_MAX_LOW_BITS = 56


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing unsigned 64-bit integers."""
    values = values.astype(np.uint64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("Elias-Fano coding needs non-decreasing values")
    count = len(values)
    max_value = int(values.max(initial=0))
    width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), _MAX_LOW_BITS)
    n_blocks = ((max_value >> width) + count) // _BLOCK_BITS + 1
    high = np.zeros((n_blocks, _BLOCK_BITS), bool)
    high.ravel()[(values >> width).astype(np.int64) + np.arange(count)] = True
    popcounts = high.sum(axis=1)
    low = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
    )[:, :width]
    bit_vectors = (
        np.packbits(bits, bitorder="little").tobytes() for bits in (high, low)
    )
    block_ranks = (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes()
    return b"".join(
        [
            struct.pack(_HEADER, count, width, n_blocks),
            block_ranks,
            *bit_vectors,
            bytes(8),
        ]
    )


class EliasFano:
    """Random-access reader for the encoded sequence at ``offset`` in ``data``, without decoding all of it."""

    def __init__(self, data: bytes, offset: int = 0) -> None:
        self._count, self._width, n_blocks = struct.unpack_from(_HEADER, data, offset)
        self._ones_before = np.frombuffer(data, "<u4", n_blocks, offset + _HEADER_BYTES)
        high_offset = offset + _HEADER_BYTES + self._ones_before.nbytes
        self._high = np.frombuffer(
            data, np.uint8, n_blocks * _BLOCK_BITS // 8, high_offset
        ).reshape(n_blocks, -1)
        low_offset = high_offset + self._high.nbytes
        low_bytes = -(-self._count * self._width // 8)
        self._low = np.ndarray(low_bytes + 1, "<u8", data, low_offset, strides=1)
        self.end = low_offset + low_bytes + 8

    def __len__(self) -> int:
        return self._count

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        if np.any((indices < 0) | (indices >= self._count)):
            raise IndexError(f"The sequence has {self._count} values")
        blocks = np.searchsorted(self._ones_before, indices, "right") - 1
        local_ranks = np.unpackbits(
            self._high[blocks], axis=1, bitorder="little"
        ).cumsum(axis=1, dtype=np.int16)
        local_positions = (
            local_ranks <= (indices - self._ones_before[blocks])[:, None]
        ).sum(axis=1)
        high = (blocks * _BLOCK_BITS + local_positions - indices).astype(np.uint64)
        byte, bit = np.divmod(indices * self._width, 8)
        return (high << self._width) | (
            self._low[byte] >> bit.astype(np.uint64)
        ) & np.uint64((1 << self._width) - 1)
