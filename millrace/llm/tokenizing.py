"""Batch tokenization of texts with a ``tokenizers`` vocabulary file."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from millrace.llm.arrays import (
    lengths_to_offsets,
    pack_rows,
    concat_ranges,
    unpack_rows,
)

WORD_CACHE_BYTES = 32 << 20
_PIECES_PER_CALL = 256


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte positions where a space or newline follows a character that is definitely not whitespace.

    Byte-level BPE never merges across such a boundary. Non-ASCII Unicode whitespace has the UTF-8 lead
    bytes C2 and E1 to E3, so positions after characters with those lead bytes are excluded.
    """
    positions = (
        np.flatnonzero(((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20))
        + 1
    )
    second_last, third_last = (
        data[np.maximum(positions - lookback, 0)] for lookback in (2, 3)
    )
    return positions[
        (second_last != 0xC2) & ((third_last < 0xE1) | (third_last > 0xE3))
    ]


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by id, or None unless the tokenizer is lossless and encodes words independently."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    if not (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
        and not any(
            t.lstrip or t.rstrip or t.single_word or t.content.split() != [t.content]
            for t in added_tokens.values()
        )
    ):
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    sizes[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return sizes


class TextEncoder:
    """Encodes whole texts to the same ids as the tokenizer, without special tokens, padding or truncation.

    Most words are repeats, so for byte-level BPE each distinct word in a batch is encoded only once. The ids
    of the first words seen, which tend to include the frequent ones, are cached up to ``memo_bytes``.
    """

    def __init__(self, tokenizer_json: str, memo_bytes: int = WORD_CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_sizes = _token_sizes(self._tokenizer)
        self._memo_bytes = memo_bytes
        self._memo = (
            pa.array([], pa.large_binary()),
            np.zeros(0, np.uint32),
            np.zeros(1, np.int64),
        )

    def _encode_rows(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        content = data.tobytes()
        encode = self._tokenizer.encode_batch_fast
        rows = [
            np.array(
                encode([content[start:stop].decode()], add_special_tokens=False)[0].ids,
                np.uint32,
            )
            for start, stop in pairwise(offsets.tolist())
        ]
        return np.concatenate([np.zeros(0, np.uint32), *rows]), lengths_to_offsets(
            [len(ids) for ids in rows]
        )

    def _encode_pieces(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Batch pieces that meet at a word boundary into one tokenizer call, then split the ids by token size."""
        call_offsets = np.union1d(
            np.setdiff1d(offsets, _find_word_boundaries(data), assume_unique=True),
            offsets[::_PIECES_PER_CALL],
        )
        ids, _ = self._encode_rows(data, call_offsets)
        return ids, np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), offsets)

    def _look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a lookup table (token ids and offsets) and each distinct piece's row in it, encoding cache misses."""
        cached_pieces, cached_ids, cached_offsets = self._memo
        piece_indices = pc.index_in(cached_pieces, pieces)
        cache_hits = np.flatnonzero(piece_indices.is_valid())
        table_rows = np.full(len(pieces), -1)
        table_rows[piece_indices.drop_null().to_numpy()] = np.arange(len(cache_hits))
        new_pieces = pieces.filter(table_rows < 0)
        table_rows[table_rows < 0] = len(cache_hits) + np.arange(len(new_pieces))
        new_ids, new_offsets = self._encode_pieces(*unpack_rows(new_pieces))

        def append_new(
            ids: np.ndarray, offsets: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return np.concatenate([ids, new_ids]), np.concatenate(
                [offsets, offsets[-1] + new_offsets[1:]]
            )

        if (
            sum(
                array.nbytes
                for array in (*self._memo, new_pieces, new_ids, new_offsets)
            )
            <= self._memo_bytes
        ):
            self._memo = pa.concat_arrays([cached_pieces, new_pieces]), *append_new(
                cached_ids, cached_offsets
            )
        lengths = cached_offsets[cache_hits + 1] - cached_offsets[cache_hits]
        return (
            *append_new(
                cached_ids[concat_ranges(cached_offsets[cache_hits], lengths)],
                lengths_to_offsets(lengths),
            ),
            table_rows,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts to a flat array of token ids with per-text offsets."""
        data, text_offsets = unpack_rows(texts)
        if self._token_sizes is None:
            return self._encode_rows(data, text_offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[_find_word_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pack_rows(data, boundaries).dictionary_encode()
        ids, id_offsets, table_rows = self._look_up(pieces.dictionary)
        piece_rows = table_rows[pieces.indices.to_numpy()]
        lengths = np.diff(id_offsets)[piece_rows]
        return (
            ids[concat_ranges(id_offsets[piece_rows], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )
