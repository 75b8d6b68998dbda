"""Vectorized word tokenization for batches of texts, without creating a Python object per word."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from millrace.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    covered,
    list_rows,
    mix,
    pack_rows,
    concat_ranges,
    row_sums,
    unpack_rows,
)
from millrace.llm.text_sql import ALPHANUMERIC, NON_WHITESPACE

SPANS_TYPE = "array<struct<first_word: bigint, n_words: bigint>>"

_LONG_WORD_BYTES = 32
_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class WordRule:
    """Tokenization rule: optionally lowercase ASCII letters, then match runs of a character class."""

    pattern: str
    lower: bool


CASE_SENSITIVE_RULE = WordRule(NON_WHITESPACE, lower=False)
LOWERCASE_RULE = WordRule(NON_WHITESPACE, lower=True)
NORMALISED_RULE = WordRule(ALPHANUMERIC, lower=True)


class Words:
    """A tokenized batch of texts with batch-wide word indices. A *window* is a run of words within one text.

    ``starts`` and ``ends`` are each word's byte offsets in ``data``. ``offsets`` holds the text boundaries
    in bytes, and ``bounds`` holds them as word indices.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, rule: WordRule) -> None:
        self.original, self.offsets = unpack_rows(texts)
        self.data = (
            self.original.tobytes().lower() if rule.lower else self.original.tobytes()
        )
        word_bytes = b"".join(re.findall(rule.pattern.encode(), bytes(range(256))))
        in_word = np.frombuffer(
            self.data.translate(bytes(byte in word_bytes for byte in range(256))), bool
        )
        is_continuation = np.zeros(len(in_word) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[self.offsets] = False
        self.starts = np.flatnonzero(in_word > is_continuation[:-1])
        self.ends = np.flatnonzero(in_word > is_continuation[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once for every word in that text."""
        return np.repeat(values, self.counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return row_sums(values, self.bounds)

    @cached_property
    def room(self) -> np.ndarray:
        """The maximum length of a window starting at each word."""
        return self.per_word(self.bounds[1:]) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte chunks, or with xxHash for long words."""
        uint64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        lengths = self.ends - self.starts
        hashes = mix(uint64_view[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
        for offset in range(8, _LONG_WORD_BYTES, 8):
            active = np.flatnonzero(lengths > offset)
            chunk = (
                uint64_view[self.starts[active] + offset]
                & _PREFIX_MASKS[np.minimum(lengths[active] - offset, 8)]
            )
            hashes[active] = mix(hashes[active] ^ chunk)
        for word_idx in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def phrases(self, window_starts: np.ndarray, length: int) -> pa.Array:
        """Return the text of the windows starting at ``window_starts``, with a space after each word."""
        word_indices = (window_starts[:, None] + np.arange(length)).ravel()
        sizes = self.ends[word_indices] - self.starts[word_indices] + 1
        phrase_bytes = np.frombuffer(self.data + b" ", np.uint8)[
            concat_ranges(self.starts[word_indices], sizes)
        ]
        word_offsets = lengths_to_offsets(sizes)
        phrase_bytes[word_offsets[1:] - 1] = ord(" ")
        return pack_rows(phrase_bytes, word_offsets[::length])

    def shingles(self, length: int) -> list[tuple[int, np.ndarray]]:
        """Return shingle start indices grouped by length. A non-empty text shorter than ``length`` is one shingle."""
        short_lengths = np.unique(
            self.counts[(self.counts > 0) & (self.counts < length)]
        ).tolist()
        short_shingles = [
            (count, self.bounds[:-1][self.counts == count]) for count in short_lengths
        ]
        return [(length, np.flatnonzero(self.room >= length)), *short_shingles]

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_continuation = np.zeros(len(self) + 1, bool)
        is_continuation[1:-1] = mask[1:] & mask[:-1]
        is_continuation[self.bounds] = False
        return np.flatnonzero(mask > is_continuation[:-1]), np.flatnonzero(
            mask > is_continuation[1:]
        )

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's runs of words selected by ``mask``, as ``SPANS_TYPE``."""
        first_idx, last_idx = self._runs(mask)
        bounds = np.searchsorted(first_idx, self.bounds)
        positions = first_idx - np.repeat(self.bounds[:-1], np.diff(bounds))
        return list_rows(
            pa.StructArray.from_arrays(
                [positions, last_idx - first_idx + 1], ["first_word", "n_words"]
            ),
            bounds,
        )

    def marked_by(self, spans: pa.Array) -> np.ndarray:
        """Convert spans back to a per-word mask; the inverse of ``spans``."""
        positions, lengths = (field.to_numpy() for field in spans.flatten().flatten())
        return covered(
            positions + np.repeat(self.bounds[:-1], spans.value_lengths().to_numpy()),
            lengths,
            len(self),
        )

    def without(self, mask: np.ndarray) -> pa.Array:
        """Remove each run of words selected by ``mask`` from the original texts, keeping the separators around it."""
        first_idx, last_idx = self._runs(mask)
        removed_ranges = np.column_stack([self.starts[first_idx], self.ends[last_idx]])
        segment_lengths = np.diff(
            np.concatenate([[0], removed_ranges.ravel(), [len(self.data)]])
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        offset_shifts = lengths_to_offsets(segment_lengths[1::2])[
            np.searchsorted(first_idx, self.bounds)
        ]
        return pack_rows(
            self.original[keep_mask], self.offsets - offset_shifts, pa.large_string()
        )


def window_prints(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Return a 64-bit fingerprint of each sliding window of ``length`` hashes; undefined for incomplete windows.

    Takes O(log ``length``) passes. Different seeds give independent fingerprints.
    """
    fingerprints, width = hashes + np.uint64(seed), 1
    while width < length:
        shift = min(width, length - width)
        combined = mix(fingerprints)
        combined[:-shift] += fingerprints[shift:] * GOLDEN_RATIO_64
        fingerprints, width = combined, width + shift
    return mix(fingerprints + np.uint64(length))
