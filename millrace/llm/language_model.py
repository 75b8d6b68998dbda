"""Language-model scoring based on n-gram counts stored in a log-frequency Bloom filter.

The n-grams of all training documents are counted per shard, and each shard builds one segment of the
filter from its counts. The filter is broadcast in parts, and workers probe one part at a time, so worker
memory does not grow with the filter size. A filter that exceeds the broadcast threshold stays sharded
and the lookups are shuffled to its segments instead, which produces the same scores.

Each order is interpolated with the next lower order, using a weight that grows with the context count:

    P(w | h) = t * c(hw) / c(h) + (1 - t) * P(w | shorter h),    t = trust * c(h) / (c(h) + half_trust_count)

The lowest order uses add-one smoothing. Each n-gram's count is capped at the counts of its prefix and
suffix, which removes most false positives.

A text is tokenized into its words, with A to Z lowercased, followed by an end token that also serves as the
context of the first word. A null or empty text yields only the end token. Duplicate rows are counted and
scored individually. With no training documents, every token is unknown and has probability 1.
A text larger than the block size gets its own block, and its task needs about twenty times its size in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from millrace.llm.arrays import lengths_to_offsets, row_sums, unpack_rows
from millrace.llm.blocks import (
    RESPONSE_SCHEMA,
    BLOCK_BYTES,
    BlockedCorpus,
    Groups,
    answer,
    build_shard_requests,
    apply_per_shard,
    shard_count,
    assign_shards,
    repartition_by_shard,
    store_blocks,
)
from millrace.llm.bloom import LogFrequencyFilter
from millrace.llm.frames import to_record_batch, settle, text_slices
from millrace.llm.words import LOWERCASE_RULE, Words, window_prints
from millrace.runtime import arrow_schema

MAX_BROADCAST_FILTER_BYTES = 192 << 20
FILTER_PART_BYTES = 12 << 20

# ``n`` is the order of a row's n-grams. Responses that carry exact token counts use n = 0.
_REQUEST_SCHEMA = "block bigint, shard int, prints binary, n int"
_COUNTS_SCHEMA = "block bigint, shard int, prints binary, counts binary, n int"
_LEVELS_SCHEMA = f"{RESPONSE_SCHEMA}, n int"
_TOTALS_SCHEMA = f"{RESPONSE_SCHEMA}, n_tokens bigint, n_distinct bigint, bits binary"
_SCORES_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint"
_SCORES_SCHEMA += ", unigram_score double, score double"
_END_TOKEN = 0
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class NgramSettings:
    """Model settings: the maximum n-gram order, the interpolation weights and the filter that stores the counts."""

    order: int = 2
    trust: float = 0.4
    half_trust_count: float = 20.0
    store: LogFrequencyFilter = LogFrequencyFilter()


class _BlockTokens:
    """A block's tokens, with each text padded by an end token on both sides. The leading one is context only."""

    def __init__(self, rows: pa.Table) -> None:
        hashes, lengths = [], []
        for row_slice in text_slices(rows["text"]):
            words = Words(rows["text"][row_slice], LOWERCASE_RULE)
            hashes.append(
                np.insert(
                    words.hashes,
                    np.concatenate([words.bounds[:-1], words.bounds[1:]]),
                    _END_TOKEN,
                )
            )
            lengths.append(words.counts + 2)
        self.hashes = np.concatenate(hashes)
        self.bounds = lengths_to_offsets(np.concatenate(lengths))
        self.is_scored = self.reach(2)
        self.trains = (
            np.repeat(~rows["held_out"].to_numpy(), np.diff(self.bounds))
            & self.is_scored
        )

    def reach(self, n: int) -> np.ndarray:
        """Return a boolean mask of the tokens that end an n-gram."""
        end_mask = np.ones(len(self.hashes), bool)
        for offset in range(n - 1):
            end_mask[np.minimum(self.bounds[:-1] + offset, self.bounds[1:] - 1)] = False
        return end_mask

    def ngrams(self, n: int, end_mask: np.ndarray) -> np.ndarray:
        """Return the fingerprints of the n-grams that end at the tokens selected by ``end_mask``."""
        return window_prints(self.hashes, n)[np.roll(end_mask, 1 - n)]

    def distinct(self, n: int) -> Groups:
        """Group all n-grams by fingerprint."""
        return Groups(self.ngrams(n, self.reach(n)))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the scored tokens of each text."""
        return np.add.reduceat(np.where(self.is_scored, values, 0), self.bounds[:-1])


def _stack_orders(columns_by_order: Iterator[list]) -> list:
    """Concatenate the columns of all n-gram orders, starting at 1, and append the order as column ``n``."""
    parts = [
        [*columns, np.full(len(columns[0]), n)]
        for n, columns in enumerate(columns_by_order, 1)
    ]
    return [
        pa.concat_arrays(list(map(pa.array, chunks)))
        for chunks in zip(*parts, strict=True)
    ]


def _split_counts_to_uint8(
    fingerprints: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split the few counts above 255 across repeated fingerprints so that each partial count fits in a byte."""
    repeats = -(-counts // 255)
    partial_counts = np.full(repeats.sum(), 255, np.uint8)
    partial_counts[np.cumsum(repeats) - 1] = counts - 255 * (repeats - 1)
    return np.repeat(fingerprints, repeats), partial_counts


def _count_block(order: int, n_shards: int, rows: pa.Table) -> list:
    """Count a block's n-grams and build the shard requests.

    Every token is sent with its full fingerprint for exact counting. Longer n-grams are sent only for training rows.
    """
    tokens = _BlockTokens(rows)

    def count_by_order() -> Iterator[list]:
        groups = tokens.distinct(1)
        yield build_shard_requests(
            rows,
            groups.keys,
            n_shards,
            groups.keys,
            groups.reduce(np.add, tokens.trains).astype(np.uint32),
        )
        for n in range(2, order + 1):
            train_ngrams = tokens.ngrams(n, tokens.reach(n) & tokens.trains)
            fingerprints, counts = _split_counts_to_uint8(
                *np.unique(train_ngrams, return_counts=True)
            )
            yield build_shard_requests(
                rows, fingerprints, n_shards, fingerprints.astype(np.uint32), counts
            )

    return _stack_orders(count_by_order())


def _aggregate_shard(store: LogFrequencyFilter, counted: pa.Table) -> list:
    """Return exact token counts, after a leading row with the shard's distinct token count and filter segment."""
    unigram_rows, ngram_rows = (
        counted.filter(compare(counted["n"], 1)) for compare in (pc.equal, pc.greater)
    )
    (fingerprints, offsets), (counts, _) = unpack_rows(
        unigram_rows["prints"], np.uint64
    ), unpack_rows(unigram_rows["counts"], np.uint32)
    unigrams = Groups(fingerprints)
    counts = counts.astype(np.int64)
    totals = unigrams.reduce(np.add, counts)
    ngrams = Groups(
        np.concatenate(
            [
                unigrams.keys.astype(np.uint32),
                unpack_rows(ngram_rows["prints"], np.uint32)[0],
            ]
        )
    )
    bits = store.build(
        ngrams.keys,
        ngrams.reduce(
            np.add, np.concatenate([totals, unpack_rows(ngram_rows["counts"])[0]])
        ),
    )
    requests = pa.concat_tables([counted.slice(0, 1), unigram_rows])
    return [
        *answer(requests, unigrams.expand(totals), np.append(0, offsets)),
        np.append(0, row_sums(counts, offsets)),
        [np.count_nonzero(totals), *[0] * len(unigram_rows)],
        [bits, *[None] * len(unigram_rows)],
    ]


def _load_filter_part(part: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Load a filter part from the executor's broadcast file, since ``value`` would cache it in every worker."""
    path = getattr(part, "_path", None)
    return part.load_from_path(path) if path else part.value


@dataclass(frozen=True)
class _Scorer:
    """Scores a block from its rows and shard responses. ``parts`` holds the filter if it was broadcast."""

    settings: NgramSettings
    n_shards: int
    n_tokens: int
    n_distinct: int
    parts: list[Broadcast] | None

    def _add_one(self, counts: np.ndarray) -> np.ndarray:
        return (np.minimum(counts, self.n_tokens) + 1) / (
            self.n_tokens + self.n_distinct + 1
        )

    def _probe(self, fingerprints_by_order: list[np.ndarray]) -> list[np.ndarray]:
        """Look up the filter levels of each order's fingerprints.

        A part returns 0 for segments that belong to other parts, so the results can be summed.
        """
        shards = np.concatenate(
            [
                assign_shards(fingerprints, self.n_shards).astype(np.int32)
                for fingerprints in fingerprints_by_order
            ]
        )
        low_bits = np.concatenate(
            [fingerprints.astype(np.uint32) for fingerprints in fingerprints_by_order]
        )
        levels = sum(
            self.settings.store.probe(*_load_filter_part(part), shards, low_bits)
            for part in self.parts
        )
        return np.split(levels, np.cumsum(list(map(len, fingerprints_by_order)))[:-1])

    def __call__(self, rows: pa.Table, responses: pa.Table) -> list:
        def unpack_responses(n: int, dtype: type) -> np.ndarray:
            return unpack_rows(
                responses.filter(pc.equal(responses["n"], n))["answer"], dtype
            )[0]

        def estimate_counts(n: int) -> np.ndarray:
            return settings.store.expected_counts(levels[n - 1][inverse_indices[n - 1]])

        settings = self.settings
        tokens = _BlockTokens(rows)
        orders = range(1, self.settings.order + 1)
        fingerprints, inverse_indices = zip(
            *(tokens.distinct(n).numbered() for n in orders), strict=True
        )
        levels = (
            self._probe(fingerprints)
            if self.parts
            else [unpack_responses(n, np.uint8) for n in orders]
        )
        exact_counts = unpack_responses(0, np.int64)
        counts = estimate_counts(1)
        probabilities = self._add_one(counts)
        for n in orders[1:]:
            ngram_counts = estimate_counts(n)
            end_mask = tokens.reach(n)
            context_counts = counts[np.roll(end_mask, -1)]
            counts[end_mask] = np.minimum(
                ngram_counts,
                np.minimum(context_counts, counts[end_mask]),
                out=ngram_counts,
            )
            ngram_counts -= context_counts * probabilities[end_mask]
            probabilities[end_mask] += (
                settings.trust
                * ngram_counts
                / (context_counts + settings.half_trust_count)
            )
        return [
            *(rows[name].combine_chunks() for name in ("doc_id", "held_out")),
            np.diff(tokens.bounds) - 1,
            tokens.per_text((exact_counts > 0)[inverse_indices[0]]),
            np.full(len(rows), self.n_tokens),
            tokens.per_text(np.log10(self._add_one(exact_counts))[inverse_indices[0]]),
            tokens.per_text(np.log10(probabilities)),
        ]


def _broadcast_filter(
    segments_df: DataFrame, n_shards: int, max_bytes: int, part_bytes: int
) -> list[Broadcast] | None:
    """Broadcast the filter in parts, or return None if it exceeds ``max_bytes``.

    Each part holds some concatenated segments, plus offsets in which all other shards have empty segments.
    """
    if (
        8 * n_shards
        + segments_df.selectExpr("coalesce(sum(length(bits)), 0)").first()[0]
        > max_bytes
    ):
        return None

    def broadcast_part(segments_by_shard: dict[int, bytes]) -> Broadcast:
        segments = [segments_by_shard.get(shard, b"") for shard in range(n_shards)]
        part = np.frombuffer(b"".join(segments), np.uint8), lengths_to_offsets(
            list(map(len, segments))
        )
        return segments_df.sparkSession.sparkContext.broadcast(part)

    parts, pending = [], {}
    for shard, bits in segments_df.toLocalIterator():
        pending[shard] = bits
        if sum(map(len, pending.values())) >= part_bytes:
            parts.append(broadcast_part(pending))
            pending = {}
    return [*parts, broadcast_part(pending)]


def _probe_sharded_filter(
    corpus: BlockedCorpus,
    segments_df: DataFrame,
    settings: NgramSettings,
    n_shards: int,
) -> DataFrame:
    """Look up the filter levels of each block's n-grams by cogrouping them with the filter segments by shard."""
    schema = arrow_schema(_LEVELS_SCHEMA)

    def build_level_requests(rows):
        tokens = _BlockTokens(rows)
        fingerprints_by_order = (
            tokens.distinct(n).keys for n in range(1, settings.order + 1)
        )
        return _stack_orders(
            build_shard_requests(rows, keys, n_shards, keys.astype(np.uint32))
            for keys in fingerprints_by_order
        )

    def probe_segment(requests, segment):
        (fingerprints, offsets), (bits, _) = unpack_rows(
            requests["prints"], np.uint32
        ), unpack_rows(segment["bits"])
        levels = settings.store.probe(
            bits,
            np.array([0, len(bits)]),
            np.zeros(len(fingerprints), np.uint8),
            fingerprints,
        )
        return pa.table(
            to_record_batch(
                [*answer(requests, levels, offsets), requests["n"].to_numpy()], schema
            )
        )

    grouped_requests, grouped_segments = (
        repartition_by_shard(df, n_shards).groupBy("shard")
        for df in (corpus.each(build_level_requests, _REQUEST_SCHEMA), segments_df)
    )
    return settle(
        grouped_requests.cogroup(grouped_segments).applyInArrow(
            probe_segment, _LEVELS_SCHEMA
        ),
        "levels",
    )


def score_documents(
    docs: DataFrame,
    held_out: str = "FALSE",
    settings: NgramSettings = NgramSettings(),
    max_broadcast_bytes: int = MAX_BROADCAST_FILTER_BYTES,
    block_bytes: int = BLOCK_BYTES,
    part_bytes: int = FILTER_PART_BYTES,
) -> DataFrame:
    """Train on the documents for which the SQL predicate ``held_out`` is not true, then score all documents.

    ``score`` is the model's log10 probability of the whole text. ``unigram_score`` is the same under an add-one
    unigram model with exact counts, so their difference measures the contribution of word order. ``n_known`` is
    how many of the text's ``n_tokens`` occur in the training data, which has ``train_tokens`` tokens in total.
    The three ``*_bytes`` parameters do not affect the result.
    """
    labeled_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"coalesce({held_out}, FALSE) AS held_out",
        "coalesce(string(text), '') AS text",
    )
    corpus = store_blocks(labeled_df, block_bytes)
    n_words = corpus.n_bytes // _BYTES_PER_WORD
    n_shards = shard_count(n_words * (settings.order - 1) + n_words // 4)
    counts_df = corpus.each(
        partial(_count_block, settings.order, n_shards), _COUNTS_SCHEMA
    )
    totals_df = settle(
        apply_per_shard(
            counts_df,
            n_shards,
            partial(_aggregate_shard, settings.store),
            _TOTALS_SCHEMA,
        ),
        "totals",
    )
    n_tokens, n_distinct = totals_df.selectExpr(
        "coalesce(sum(n_tokens), 0)", "coalesce(sum(n_distinct), 0)"
    ).first()
    segments_df = totals_df.filter("bits IS NOT NULL").select("shard", "bits")
    parts = _broadcast_filter(segments_df, n_shards, max_broadcast_bytes, part_bytes)
    responses_df = totals_df.selectExpr("block", "shard", "answer", "0 AS n")
    if parts is None:
        responses_df = responses_df.union(
            _probe_sharded_filter(corpus, segments_df, settings, n_shards)
        )
    scorer = _Scorer(settings, n_shards, n_tokens, n_distinct, parts)
    scores_df = settle(corpus.each_with(responses_df, scorer, _SCORES_SCHEMA), "scores")
    for part in parts or ():
        part.destroy()
    return scores_df
