"""Shingle sets, MinHash signatures and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch is a bitmap in which each of a set's MinHash samples flips one bit. Samples that two sets
share cancel in the XOR of their sketches, so its population count measures only the samples that
differ. Similar sets differ in few samples, so a small bitmap is accurate at high similarity.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix, row_sums
from millrace.llm.words import LOWERCASE_RULE, Words, window_prints


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
    words = Words(texts, LOWERCASE_RULE)
    hashes = np.zeros(len(words), np.uint64)
    is_shingle = np.zeros(len(words), bool)
    for size, starts in words.shingles(shingle_words):
        if size == shingle_words:
            hashes[starts] = window_prints(words.hashes, size)[starts]
        else:
            hashes[starts] = window_prints(
                words.hashes[(starts[:, None] + np.arange(size)).ravel()], size
            )[::size]
        is_shingle[starts] = True
    hashes = hashes[is_shingle]
    offsets = lengths_to_offsets(words.per_text(is_shingle))
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_distinct = np.ones(len(hashes) + 1, bool)
    is_distinct[1:-1] = hashes[1:] != hashes[:-1]
    is_distinct[offsets] = True
    return hashes[is_distinct[:-1]], lengths_to_offsets(
        row_sums(is_distinct[:-1], offsets)
    )


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash LSH parameters: the similarity threshold and the acceptable false negative rate.

    Bands are as wide as possible while a pair exactly at ``threshold`` collides in no band with
    probability at most ``max_miss``. The distance between its sketches may exceed the expected value by
    ``tolerance`` standard deviations. The false negative rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    n_samples: int = 256
    sketch_bits: int = 1024
    max_miss: float = 2e-6
    tolerance: float = 5.0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.sketch_bits % 64
            or self.miss_chance(1) > self.max_miss
        ):
            raise ValueError(
                "Need a threshold in (0, 1], enough samples for it, and sketches of whole 64-bit words"
            )

    def miss_chance(self, band_width: int) -> float:
        """Return the probability that a pair at the threshold collides in no band of this width."""
        return (1 - self.threshold**band_width) ** (self.n_samples // band_width)

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, for comparisons without rounding error."""
        return Fraction(self.threshold).limit_denominator()

    @property
    def band_width(self) -> int:
        """The number of MinHash samples per band."""
        return max(
            width
            for width in range(1, self.n_samples + 1)
            if self.miss_chance(width) <= self.max_miss
        )

    @property
    def min_estimate(self) -> float:
        """The estimated similarity below which a pair is pruned without an exact comparison."""
        n_differing = 2 * self.n_samples * (1 - self.threshold)
        n_bits = self.sketch_bits
        parity_bias = math.exp(-2 * n_differing / n_bits)
        sampling_variance = 2 * n_differing * self.threshold * parity_bias**2
        collision_variance = (
            n_bits / 4 * (1 - parity_bias**2) - n_differing * parity_bias**2
        )
        max_distance = n_bits / 2 * (1 - parity_bias) + self.tolerance * math.sqrt(
            sampling_variance + collision_variance
        )
        return float(self._similarity(np.ceil(max_distance)))

    def _similarity(self, hamming_distance: np.ndarray) -> np.ndarray:
        parity_bias = np.maximum(1 - 2 * hamming_distance / self.sketch_bits, 1e-9)
        return 1 + self.sketch_bits / (4 * self.n_samples) * np.log(parity_bias)

    def estimate(
        self, left_sketches: np.ndarray, right_sketches: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of each pair of sketches."""
        return self._similarity(
            np.bitwise_count(left_sketches ^ right_sketches).sum(
                axis=-1, dtype=np.int64
            )
        )

    def samples(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's MinHash signature: its minimum under each permutation, salted per permutation."""
        seeds = mix(np.arange(1, self.n_samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        values = (shingles ^ (shingles >> 32)).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((self.n_samples, len(offsets) - 1), np.uint64)
        permuted = np.empty_like(values)
        for i, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            min_hashes[i, non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), offsets[non_empty]
            )
        return mix(np.ascontiguousarray(min_hashes.T) + seeds)

    def bands(self, samples: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per set and band."""
        width = self.band_width
        n_bands = self.n_samples // self.band_width
        return (
            samples[:, : n_bands * width]
            .reshape(-1, n_bands, width)
            .sum(axis=2)
            .view(np.int64)
        )

    def sketches(self, samples: np.ndarray) -> np.ndarray:
        """Return one odd sketch per set, packed into 64-bit words."""
        bits = samples % np.uint64(self.sketch_bits)
        sketches = np.zeros((len(samples), self.sketch_bits // 64), np.uint64)
        np.bitwise_xor.at(
            sketches,
            (np.arange(len(samples))[:, None], bits >> 6),
            np.uint64(1) << (bits & 63),
        )
        return sketches
