"""Substring deduplication by level-wise doubling (after Karp, Miller and Rosenberg, 1972).

A window can occur in two documents only if both of its halves do. Short windows are therefore compared
across the corpus first, and only the repeated ones are extended to twice their length at the next
level. ``longest_repeats`` iterates until no candidates remain.
``remove_repeats`` stops at the target window length, using two overlapping halves for the last step, since
every word of a longer repeat is already covered by its windows.

Intermediate levels shuffle 32-bit fingerprints, since a rare collision only adds a candidate. The final
level compares 64-bit fingerprints within a bounded-size shard chosen by an independent hash, so the
false positive rate is about 1 in 10^13 windows at any corpus size.

Words are split on ASCII whitespace and compared without normalization. Rows with the same doc_id count as one
document and are not deduplicated against each other. Null doc_ids count as one document that sorts last.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.functions.sql import columns
from millrace.llm.arrays import covered, row_sums, unpack_rows
from millrace.llm.blocks import (
    RESPONSE_SCHEMA,
    BLOCK_BYTES,
    BlockedCorpus,
    Groups,
    answer,
    build_shard_requests,
    apply_per_shard,
    shard_count,
    store_blocks,
)
from millrace.llm.frames import select_id_and_text, settle
from millrace.llm.words import CASE_SENSITIVE_RULE, SPANS_TYPE, Words, window_prints
from millrace.runtime import create_small_dataframe

WINDOW_WORDS = 13
INITIAL_WINDOW_WORDS = 4

_REQUEST_SCHEMA = "block bigint, shard int, prints binary, owners binary"
_LEVEL_RESPONSE_SCHEMA = f"{RESPONSE_SCHEMA}, n_repeated bigint"
_REMOVAL_SCHEMA = (
    f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text string"
)
_REPEAT_LENGTH_SCHEMA = "block bigint, row_no bigint, doc_id bigint, length bigint"
_BYTES_PER_WORD = 6
# Window flags: _REPEATED may occur in another document; _COPIED is known to occur in one with a smaller doc_id.
_REPEATED, _COPIED = 1, 2
# Per-block state rows are distributed over negative shard IDs, modulo this prime.
_STATE_SHARDS = 2_147_483_629


@dataclass(frozen=True)
class _Level:
    """A window length, and whether the level determines the result or only filters candidates for the next one."""

    length: int
    decides: bool = False


class _CandidateWindows:
    """A block's candidate windows at one level, grouped by fingerprint."""

    def __init__(
        self, rows: pa.Table, words: Words, level: _Level, candidates: np.ndarray
    ) -> None:
        self.firsts = np.flatnonzero(candidates)
        self.groups = Groups(window_prints(words.hashes, level.length)[self.firsts])
        self.doc_ids = words.per_word(
            rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        )[self.firsts]
        self.owners = self.groups.reduce(np.minimum, self.doc_ids)

    def shared(self) -> np.ndarray:
        """Return a mask of the fingerprints that occur in more than one document of this block."""
        return self.owners != self.groups.reduce(np.maximum, self.doc_ids)


def _decode_window_flags(
    rows: pa.Table, words: Words, level: _Level, answers: pa.Table
) -> np.ndarray:
    """Decode a level's responses into a flag for the window starting at each word: 0, ``_REPEATED`` or ``_COPIED``."""
    window_flags = np.zeros(len(words), np.uint8)
    block_state, shard_flags = (
        answers.filter(compare(answers["shard"], 0))["answer"]
        for compare in (pc.less, pc.greater_equal)
    )
    windows = _CandidateWindows(
        rows, words, level, np.unpackbits(unpack_rows(block_state)[0], count=len(words))
    )
    window_flags[windows.firsts] = windows.groups.expand(
        np.maximum(unpack_rows(shard_flags)[0], windows.shared())
    )
    if level.decides:
        window_flags[
            windows.firsts[windows.groups.expand(windows.owners) < windows.doc_ids]
        ] = _COPIED
    return window_flags


def _build_level_requests(
    below: _Level | None,
    level: _Level,
    n_shards: int,
    rows: pa.Table,
    answers: pa.Table,
) -> list:
    """Extend the repeated windows of the previous level, ``below``, and build shard requests for the longer windows.

    An extra row with a negative shard ID carries the block's state: a bitmap of its candidate windows,
    and the number of their fingerprints already known to be repeated within the block.
    """
    words = Words(rows["text"], CASE_SENSITIVE_RULE)
    candidates = words.room >= level.length
    if below:
        repeated_halves = _decode_window_flags(rows, words, below, answers) >= _REPEATED
        candidates &= repeated_halves & np.roll(
            repeated_halves, below.length - level.length
        )
    windows = _CandidateWindows(rows, words, level, candidates)
    keys = windows.groups.keys
    if level.decides:
        fingerprints = windows.groups.reduce(
            np.minimum,
            window_prints(words.hashes, level.length, seed=1)[windows.firsts],
        )
        blocks, shards, fingerprints, min_doc_ids = build_shard_requests(
            rows, keys, n_shards, fingerprints, windows.owners
        )
    else:
        blocks, shards, fingerprints = build_shard_requests(
            rows, keys, n_shards, keys.astype(np.uint32)
        )
        min_doc_ids = pa.nulls(len(fingerprints), fingerprints.type)
    block = rows["block"][0].as_py()
    block_state = [
        np.packbits(candidates).tobytes(),
        windows.shared().sum(dtype=np.int64).tobytes(),
    ]
    payloads = [
        pa.concat_arrays([column, pa.array([value], column.type)])
        for column, value in zip((fingerprints, min_doc_ids), block_state)
    ]
    return [
        np.append(blocks, block),
        np.append(shards, -1 - block % _STATE_SHARDS),
        *payloads,
    ]


def _build_level_responses(level: _Level, asked: pa.Table) -> list:
    """Flag fingerprints that also occur in another block and, at a deciding level, those in an earlier document."""
    if asked["shard"][0].as_py() < 0:
        return [
            *answer(asked, *unpack_rows(asked["prints"])),
            unpack_rows(asked["owners"], np.int64)[0],
        ]
    fingerprints, offsets = unpack_rows(
        asked["prints"], np.uint64 if level.decides else np.uint32
    )
    groups = Groups(fingerprints)
    repeated = groups.expand(groups.sizes > 1)
    flags = repeated.astype(np.uint8)
    if level.decides:
        min_doc_ids, _ = unpack_rows(asked["owners"], np.int64)
        flags[groups.expand(groups.reduce(np.minimum, min_doc_ids)) < min_doc_ids] = (
            _COPIED
        )
    return [*answer(asked, flags, offsets), row_sums(repeated, offsets)]


class _LevelSearch:
    """State of the level-wise search: the latest level, its materialized responses, and its repeated fingerprint count."""

    def __init__(self, corpus: BlockedCorpus) -> None:
        self.corpus = corpus
        self.level: _Level | None = None
        self.answers = create_small_dataframe(
            corpus.rows.sparkSession, [], _LEVEL_RESPONSE_SCHEMA
        )
        self.n_surviving = corpus.n_bytes // _BYTES_PER_WORD + 1

    def climb(self, level: _Level) -> None:
        """Advance to ``level``, comparing its candidates across the corpus in a single shuffle."""
        n_shards = shard_count(self.n_surviving)
        requests_df = self.corpus.each_with(
            self.answers,
            partial(_build_level_requests, self.level, level, n_shards),
            _REQUEST_SCHEMA,
        )
        responses_df = apply_per_shard(
            requests_df,
            n_shards,
            partial(_build_level_responses, level),
            _LEVEL_RESPONSE_SCHEMA,
        )
        self.level, self.answers = level, settle(
            responses_df, f"repeats-{level.length}"
        )
        self.n_surviving = self.answers.selectExpr(
            "coalesce(sum(n_repeated), 0)"
        ).first()[0]


def _remove_repeated_spans(level: _Level, rows: pa.Table, answers: pa.Table) -> list:
    words = Words(rows["text"], CASE_SENSITIVE_RULE)
    removed = covered(
        np.flatnonzero(_decode_window_flags(rows, words, level, answers) == _COPIED),
        level.length,
        len(words),
    )
    doc_ids = rows["doc_id"].combine_chunks()
    return [
        doc_ids,
        words.counts,
        words.per_text(removed),
        words.spans(removed),
        words.without(removed),
    ]


def remove_repeats(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    first_length: int = INITIAL_WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller doc_id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` and the remaining ``text`` with
    its original spacing. Windows are matched on the input text, before any removal, and repeats within a single
    document are kept. Text shorter than the window is returned unchanged; null text becomes an empty string.
    """
    search = _LevelSearch(store_blocks(select_id_and_text(docs), block_bytes))
    length = first_length
    while search.n_surviving and not (search.level and search.level.decides):
        search.climb(_Level(min(length, window_words), decides=length >= window_words))
        length *= 2
    return search.corpus.each_with(
        search.answers, partial(_remove_repeated_spans, search.level), _REMOVAL_SCHEMA
    )


def _repeat_lengths(level: _Level, rows: pa.Table, answers: pa.Table) -> list:
    words = Words(rows["text"], CASE_SENSITIVE_RULE)
    has_copy = (
        words.per_text(_decode_window_flags(rows, words, level, answers) == _COPIED) > 0
    )
    return [
        *(rows[name].combine_chunks() for name in ("block", "row_no", "doc_id")),
        has_copy * level.length,
    ]


def longest_repeats(
    docs: DataFrame, first_length: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the length of each document's longest window that also occurs in a document with a smaller doc_id.

    The length, ``repeat_words``, is rounded down to ``first_length`` times a power of two, or to zero. Use it to
    distinguish boilerplate from copied articles and to choose the window size for ``remove_repeats``.
    """
    search = _LevelSearch(store_blocks(select_id_and_text(docs), block_bytes))
    length = first_length
    level_dfs = []
    while search.n_surviving:
        search.climb(_Level(length, decides=True))
        level_dfs.append(
            search.corpus.each_with(
                search.answers,
                partial(_repeat_lengths, search.level),
                _REPEAT_LENGTH_SCHEMA,
            )
        )
        length *= 2
    grouped_by_row = reduce(DataFrame.union, level_dfs).groupBy(
        "block", "row_no", "doc_id"
    )
    return grouped_by_row.agg(*columns(repeat_words="max(length)")).select(
        "doc_id", "repeat_words"
    )
