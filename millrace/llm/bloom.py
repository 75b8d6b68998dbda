"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A count c is quantised to the level ``1 + floor(log_base(c))``, and the key is inserted once for each
level up to its own. Its count is read back by probing level 1, 2, ... until a probe fails. Most
n-grams are rare, so the filter averages little more than one insertion per key. Errors are one-sided:
a level can be overestimated by d, with a probability that decays exponentially in d.

A filter consists of independently built *segments*, each sized for its own keys. A key is a segment
ID and a 32-bit fingerprint.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from millrace.llm.arrays import mix

# Small enough for a batch's intermediate arrays to stay in the CPU cache.
_KEY_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A filter's quantisation base and bits per insertion. Ten bits give a 0.8% false positive rate."""

    base: float = 2.0
    bits_per_insertion: int = 10

    def _lowest_counts(self) -> np.ndarray:
        """Return the minimum count of level 1, 2, ...; powers that round to the same count share a level."""
        return np.unique(
            np.ceil(self.base ** np.arange(math.log(2**62, self.base))).astype(np.int64)
        )

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Quantise counts to levels; zero maps to level 0."""
        return np.searchsorted(self._lowest_counts(), counts, "right")

    def expected_counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the geometric mean of each level's minimum and maximum count."""
        min_counts = self._lowest_counts().astype(float)
        return np.append(0, np.sqrt(min_counts[:-1] * (min_counts[1:] - 1)))[levels]

    def _bits_of(
        self, fingerprints: np.ndarray, level: int, n_bits: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the bit positions for each hash function, using double hashing on the halves of a 64-bit hash."""
        mixed_keys = mix(fingerprints.astype(np.uint64) | np.uint64(level << 32))
        hashes = mixed_keys.astype(np.uint32)
        strides = (mixed_keys >> 32).astype(np.uint32)
        for _ in range(max(round(self.bits_per_insertion * math.log(2)), 1)):
            yield ((hashes * n_bits) >> 32).view(np.int64)
            hashes += strides

    def build(self, fingerprints: np.ndarray, counts: np.ndarray) -> bytes:
        """Build a filter segment from distinct fingerprints and their counts."""
        levels = self.levels(counts)
        bits = np.zeros(
            8 * (int(levels.sum()) * self.bits_per_insertion // 8 + 8), bool
        )
        for level in range(1, levels.max(initial=0) + 1):
            fingerprints = fingerprints[levels >= level]
            levels = levels[levels >= level]
            for batch in _pieces(fingerprints):
                for positions in self._bits_of(batch, level, np.uint64(len(bits))):
                    bits[positions] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def probe(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        segment_ids: np.ndarray,
        fingerprints: np.ndarray,
    ) -> np.ndarray:
        """Look up each key's level in the segments concatenated in ``data``. An empty segment contains no keys."""
        bit_offsets = 8 * offsets[:-1]
        n_bits = 8 * np.diff(offsets).astype(np.uint64)

        def filter_members(indices: np.ndarray, level: int) -> np.ndarray:
            starts, is_member = bit_offsets[
                key_segments := segment_ids[indices]
            ], np.ones(len(indices), np.uint8)
            for positions in self._bits_of(
                fingerprints[indices], level, n_bits[key_segments]
            ):
                positions += starts
                is_member &= data.take(positions >> 3) >> (
                    positions.astype(np.uint8) & 7
                )
            return indices[is_member.view(bool)]

        levels, candidates = np.zeros(len(fingerprints), np.uint8), np.flatnonzero(
            (n_bits > 0)[segment_ids]
        )
        for level in range(1, min(len(self._lowest_counts()), 256)):
            if not len(candidates):
                break
            candidates = np.concatenate(
                [filter_members(batch, level) for batch in _pieces(candidates)]
            )
            levels[candidates] = level
        return levels


def _pieces(keys: np.ndarray) -> Iterator[np.ndarray]:
    return (
        keys[start : start + _KEY_BATCH_SIZE]
        for start in range(0, len(keys), _KEY_BATCH_SIZE)
    )
