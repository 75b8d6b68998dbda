"""Benchmark decontamination: find and remove test data from training documents.

The word windows (n-grams) of a benchmark (``item_id``, ``text``) are normalised, hashed and broadcast
as a set. Every document window is looked up in the set, and each hash match is verified against the
benchmark's words to rule out collisions. The corpus is never shuffled. A set too large for one broadcast
is hash-partitioned, at the cost of one pass over the corpus per partition.

Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. An item shorter
than the window size forms a single window, and an item without words matches nothing. Rows with the same
``item_id`` are one item. An item with a null ID still produces matches, but is not listed in ``items``.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import lengths_to_offsets, covered, list_rows, concat_ranges
from millrace.llm.frames import to_record_batch, per_text, settle, text_slices
from millrace.llm.words import NORMALISED_RULE, SPANS_TYPE, Words, window_prints
from millrace.runtime import arrow_schema

WINDOW_WORDS = 10
MAX_SET_BYTES = 128 << 20

_WINDOW_SCHEMA = "print bigint, length int, phrase binary, item_id string"
_OVERLAP_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {SPANS_TYPE}, items array<string>"
)
_SLOTS_PER_WINDOW = 16
_WINDOW_BYTES = f"{_SLOTS_PER_WINDOW} + 24 + octet_length(phrase) + octet_length(array_join(items, '1234'))"


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return a benchmark's distinct windows, each with its fingerprint, length, normalised words and item IDs."""
    pa_schema = arrow_schema(_WINDOW_SCHEMA)

    def extract_windows(batches):
        for batch in batches:
            for items in (batch[row_slice] for row_slice in text_slices(batch["text"])):
                words = Words(items["text"], NORMALISED_RULE)
                for length, starts in words.shingles(window_words):
                    fingerprints = window_prints(words.hashes, length)[starts].view(
                        np.int64
                    )
                    item_ids = items["item_id"].take(
                        np.searchsorted(words.bounds, starts, "right") - 1
                    )
                    phrases = words.phrases(starts, length)
                    yield to_record_batch(
                        [fingerprints, np.full(len(starts), length), phrases, item_ids],
                        pa_schema,
                    )

    windows = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).mapInArrow(extract_windows, _WINDOW_SCHEMA)
    return windows.groupBy("print", "length", "phrase").agg(
        F.collect_set("item_id").alias("items")
    )


def _build_window_index(windows: DataFrame) -> tuple[pa.Table, list[int], np.ndarray]:
    """Return the windows sorted by fingerprint, their distinct lengths, and a hash bitmap that rejects most misses."""
    table = windows.toArrow().sort_by("print").combine_chunks()
    bitmap = np.zeros(max(_SLOTS_PER_WINDOW * len(table), 1 << 20), bool)
    bitmap[table["print"].to_numpy() % len(bitmap)] = True
    return table, pc.unique(table["length"]).to_pylist(), bitmap


def _scan_for_overlap(
    window_set: Broadcast, texts: pa.Array, earlier_spans: pa.Array
) -> list:
    table, lengths, bitmap = window_set.value
    words = Words(texts, NORMALISED_RULE)
    benchmark_fingerprints = table["print"].to_numpy()
    hit_mask = words.marked_by(earlier_spans)
    matches = [np.zeros(0, np.int64)]
    for length in lengths:
        fingerprints = window_prints(words.hashes, length).view(np.int64)
        starts = np.flatnonzero(
            bitmap[fingerprints % len(bitmap)] & (words.room >= length)
        )
        low, high = (
            np.searchsorted(benchmark_fingerprints, fingerprints[starts], side)
            for side in ("left", "right")
        )
        starts, window_indices = np.repeat(starts, high - low), concat_ranges(
            low, high - low
        )
        is_match = pc.equal(
            table["phrase"].take(window_indices), words.phrases(starts, length)
        ).to_numpy()
        hit_mask |= covered(starts[is_match], length, len(words))
        matches.append(
            (np.searchsorted(words.bounds, starts[is_match], "right") - 1) * len(table)
            + window_indices[is_match]
        )
    row_indices, window_indices = np.divmod(
        np.unique(np.concatenate(matches)), max(len(table), 1)
    )
    items = table["items"].take(window_indices).combine_chunks()
    offsets = lengths_to_offsets(items.value_lengths().to_numpy())[
        np.searchsorted(row_indices, np.arange(len(texts) + 1))
    ]
    return [
        words.counts,
        words.per_text(hit_mask),
        words.spans(hit_mask),
        list_rows(items.flatten(), offsets),
    ]


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_set_bytes: int
) -> DataFrame:
    """Return each input row as a ``doc`` struct, along with the ``_OVERLAP_SCHEMA`` columns."""
    windows = settle(benchmark_windows(benchmark, window_words), "benchmark-windows")
    n_partitions = math.ceil(
        windows.selectExpr(f"coalesce(sum({_WINDOW_BYTES}), 1)").first()[0]
        / max_set_bytes
    )
    overlap_df = docs.selectExpr(
        "struct(*) AS doc",
        f"CAST(array() AS {SPANS_TYPE}) AS spans",
        "array() AS items",
    )
    for partition in range(n_partitions):
        overlap_df = settle(overlap_df, "partly-scanned") if partition else overlap_df
        window_set = _build_window_index(
            windows.filter(f"pmod(print, {n_partitions}) = {partition}")
        )
        window_broadcast = docs.sparkSession.sparkContext.broadcast(window_set)
        overlap_col = per_text(
            partial(_scan_for_overlap, window_broadcast), _OVERLAP_SCHEMA
        )(F.expr("string(doc.text)"), F.col("spans"))
        overlap_df = overlap_df.select(
            "doc", "items", overlap_col.alias("new")
        ).selectExpr(
            "doc",
            "new.n_words",
            "new.n_hit",
            "new.spans",
            "sort_array(array_union(items, new.items)) AS items",
        )
    return overlap_df


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_set_bytes: int = MAX_SET_BYTES,
) -> DataFrame:
    """Report each document's ``n_words``, matched word count ``n_hit``, matched ``spans`` and sorted ``items``.

    A null or empty text has no words and no hits. Duplicate rows are reported separately.
    """
    overlap_df = _with_overlap(
        docs.select("doc_id", "text"), benchmark, window_words, max_set_bytes
    )
    return overlap_df.select("doc.doc_id", "n_words", "n_hit", "spans", "items")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_set_bytes: int = MAX_SET_BYTES,
) -> DataFrame:
    """Return the documents that contain no benchmark window."""
    return (
        _with_overlap(docs, benchmark, window_words, max_set_bytes)
        .filter("n_hit = 0")
        .select("doc.*")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    words = Words(texts, NORMALISED_RULE)
    return [words.without(words.marked_by(spans))]


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_set_bytes: int = MAX_SET_BYTES,
) -> DataFrame:
    """Return all documents with matched spans removed from ``text``. Null and unmatched texts are unchanged."""
    overlap_df = _with_overlap(docs, benchmark, window_words, max_set_bytes)
    cleaned_text = per_text(_remove_spans, "text string")(
        F.expr("if(n_hit > 0, string(doc.text), '')"), F.col("spans")
    )["text"]
    text = F.when(F.col("n_hit") > 0, cleaned_text).otherwise(F.col("doc.text"))
    return overlap_df.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )
