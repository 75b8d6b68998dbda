"""Quality filtering based on word statistics and compression ratio.

Zstandard compresses repeated phrases and templates far better than prose, and encoded or random data far
worse. Longer prose also compresses better, so the band of accepted ratios depends on the text length.
The band is applied to both the whole document and its fixed-size chunks, which catches documents
whose repetitive and random parts cancel out. Evaluation takes a single pass with no shuffle.

Each document is evaluated independently. The general bands apply to all texts and are wide enough for technical
prose and any script. Stricter bands apply to two text types: plain ASCII must compress better than random
letters, and symbol-heavy text must not compress better than prose.
``fit_rules`` is a separate, optional step that narrows the bands further for a corpus, or for each of its
languages or sources. The fitted rules can be saved.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.sql import columns
from millrace.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    covered,
    concat_ranges,
    row_sums,
)
from millrace.llm.frames import per_text
from millrace.llm.words import CASE_SENSITIVE_RULE, Words, window_prints
from millrace.sources.store import load_table, save_rows

SYMBOLS = b"#*$%&|<>"

# Each entry is (text length in bytes, min ratio, max ratio), where ratio is compressed / raw size at level 3.
PROSE_BANDS = (
    (64, 0.45, 1.20),
    (256, 0.30, 0.95),
    (512, 0.25, 0.86),
    (1024, 0.21, 0.77),
    (2048, 0.18, 0.72),
    (4096, 0.16, 0.68),
    (16384, 0.13, 0.64),
    (131072, 0.10, 0.62),
)

# Random letters compress to about 0.6 at 2 KB and above; news with many names compresses to about 0.56 at 2 KB.
ASCII_BANDS = (
    (256, 0, 0.95),
    (1024, 0, 0.68),
    (2048, 0, 0.595),
    (4096, 0, 0.565),
    (16384, 0, 0.53),
    (131072, 0, 0.5),
)
# Varied prose stays above these lower bounds. Table separators and spam padding push the ratio below them.
SYMBOL_BANDS = (
    (256, 0.62, 2),
    (1024, 0.52, 2),
    (2048, 0.475, 2),
    (4096, 0.44, 2),
    (16384, 0.4, 2),
    (131072, 0.36, 2),
)
# Max fraction of non-ASCII bytes in plain ASCII text, and min fraction of words with a symbol in symbol-heavy text.
_MAX_NON_ASCII_RATIO = 0.001
_MIN_SCATTERED_RATIO = 1 / 3

MAX_FITTED_GROUPS = 10_000

# Fitting covers lengths from 64 bytes to 2 GB, with each octave (doubling of length) split into narrow bins.
_OCTAVES = range(6, 31)
_BINS_PER_OCTAVE = 16
# The tolerance of an estimated ratio grows by this fraction for each octave from the nearest measured one.
_UNCERTAINTY_PER_OCTAVE = 0.2

_VERDICT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " base_failed boolean, kept boolean, n_bytes bigint, ratio double, odd_chunk_share double, reason string"
)

Bands = Sequence[Sequence[float]]


def _interpolate_limits(
    bands: Bands, n_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lengths, lows, highs = np.array(bands).T
    log_sizes = np.log(np.maximum(n_bytes, 1))
    knots = np.log(lengths)
    return np.interp(log_sizes, knots, lows), np.interp(log_sizes, knots, highs)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Bands are interpolated on log length and are constant beyond their endpoints. A document must satisfy
    ``bands``, the bands for its text type, and any ``group_bands`` entry for its value of the SQL expression ``group``.
    ``max_odd_chunk_share`` is the maximum fraction of a document's bytes allowed in out-of-band chunks.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Bands = PROSE_BANDS
    ascii_bands: Bands = ASCII_BANDS
    symbol_bands: Bands = SYMBOL_BANDS
    group: str = "NULL"
    group_bands: Mapping[str, Bands] = field(default_factory=dict)
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 0.3
    level: int = 3

    def band(self, n_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum ratio that ``bands`` accept for each length."""
        return _interpolate_limits(self.bands, n_bytes)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the rules to ``folder``, overwriting any previous version."""
        save_rows(spark, [(json.dumps(asdict(self)),)], "rules string", folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityRules":
        """Load the most recently saved rules from ``folder``."""
        return cls(**json.loads(load_table(spark, folder).first().rules))


def _find_byte_positions(words: Words, target_bytes: bytes) -> np.ndarray:
    return np.flatnonzero(
        np.frombuffer(
            words.data.translate(bytes(byte in target_bytes for byte in range(256))),
            bool,
        )
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, length: int = 3) -> np.ndarray:
    starts = np.flatnonzero(words.room >= length)
    text_salt = words.per_word(
        np.arange(len(words.counts), dtype=np.uint64) * GOLDEN_RATIO_64
    )
    fingerprints = (window_prints(words.hashes, length) + text_salt)[starts]
    order = np.argsort(fingerprints)
    duplicates = np.flatnonzero(np.diff(fingerprints[order]) == 0)
    return words.per_text(
        covered(
            starts[order[np.concatenate([duplicates, duplicates + 1])]],
            length,
            len(words),
        )
    )


def _compression_ratios(
    data: bytes, starts: np.ndarray, sizes: np.ndarray, level: int
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(level).compress
    view = memoryview(data)
    compressed_sizes = [
        len(compress(view[start : start + size]))
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]
    return np.array(compressed_sizes) / np.maximum(sizes, 1)


def _flag_out_of_band(
    ratios: np.ndarray,
    sizes: np.ndarray,
    text_indices: np.ndarray,
    band_masks: list[tuple[Bands, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the ratios that fall below and above any band that applies to their source text."""
    below, above = np.zeros((2, len(ratios)), bool)
    for bands, applies in band_masks:
        low, high = _interpolate_limits(bands, sizes)
        below |= applies[text_indices] & (ratios < low)
        above |= applies[text_indices] & (ratios > high)
    return below, above


def _anomalous_chunk_fractions(
    words: Words, rules: QualityRules, band_masks: list[tuple[Bands, np.ndarray]]
) -> np.ndarray:
    n_bytes = np.diff(words.offsets)
    n_chunks = -(-n_bytes // rules.chunk_bytes)
    text_indices = np.repeat(np.arange(len(n_bytes)), n_chunks)
    starts = (
        words.offsets[text_indices]
        + concat_ranges(np.zeros_like(n_chunks), n_chunks) * rules.chunk_bytes
    )
    sizes = np.minimum(words.offsets[text_indices + 1] - starts, rules.chunk_bytes)
    below, above = _flag_out_of_band(
        _compression_ratios(words.data, starts, sizes, rules.level),
        sizes,
        text_indices,
        band_masks,
    )
    return row_sums(sizes * (below | above), lengths_to_offsets(n_chunks)) / np.maximum(
        n_bytes, 1
    )


def _evaluate_batch(rules: QualityRules, texts: pa.Array, groups: pa.Array) -> list:
    words = Words(texts, CASE_SENSITIVE_RULE)
    group_names = groups.to_numpy(zero_copy_only=False)
    n_bytes = np.diff(words.offsets)
    n_repeated = _count_repeated_words(words)
    symbol_positions = _find_byte_positions(words, SYMBOLS)
    continuation_bytes = np.diff(
        np.searchsorted(
            _find_byte_positions(words, bytes(range(0x80, 0xC0))), words.offsets
        )
    )
    n_symbol_words = np.diff(
        np.searchsorted(
            np.unique(np.searchsorted(words.ends, symbol_positions, "right")),
            words.bounds,
        )
    )
    band_masks = [
        (rules.bands, np.ones(len(texts), bool)),
        (rules.ascii_bands, continuation_bytes <= _MAX_NON_ASCII_RATIO * n_bytes),
        (
            rules.symbol_bands,
            n_symbol_words >= _MIN_SCATTERED_RATIO * np.maximum(words.counts, 1),
        ),
        *(
            (rules.group_bands[name], group_names == name)
            for name in rules.group_bands.keys() & set(group_names)
        ),
    ]
    ratios = _compression_ratios(words.data, words.offsets[:-1], n_bytes, rules.level)
    below, above = _flag_out_of_band(ratios, n_bytes, np.arange(len(texts)), band_masks)
    anomalous_fractions = _anomalous_chunk_fractions(words, rules, band_masks)
    failures = {
        "too_short": words.counts < rules.min_words,
        "repeated_phrases": 100 * n_repeated > rules.max_repeat_percent * words.counts,
        "repetitive": below,
        "incompressible": above,
        "odd_chunks": anomalous_fractions > rules.max_odd_chunk_share,
    }
    passed = ~np.any(list(failures.values()), axis=0)
    return [
        words.counts,
        words.per_text(words.ends - words.starts) - continuation_bytes,
        np.diff(np.searchsorted(symbol_positions, words.offsets)),
        [
            _count_duplicate_lines(words.data[start:stop])
            for start, stop in pairwise(words.offsets.tolist())
        ],
        n_repeated,
        failures["too_short"] | failures["repeated_phrases"],
        passed,
        n_bytes,
        pa.array(ratios, mask=n_bytes == 0),
        anomalous_fractions,
        pa.array(np.select(list(failures.values()), list(failures), ""), mask=passed),
    ]


def quality_verdict(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct column of the metrics and verdict described in ``evaluate_quality``. Supports streaming."""
    return per_text(partial(_evaluate_batch, rules), _VERDICT_SCHEMA)(
        text.cast("string"), F.expr(f"string({rules.group})")
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a pass/fail verdict for each document.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words, and ``SYMBOLS`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in three-word windows that occur more than once in the text.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``n_bytes``, ``ratio``, ``odd_chunk_share``: size, compression ratio, and fraction of bytes in out-of-band chunks.
    - ``kept``, ``reason``: the verdict and the first rule that failed. A value equal to its threshold passes.

    Null or empty text has zero counts and a null ratio, and is rejected as too short. Rows are evaluated
    independently, so duplicate rows get the same verdict.
    """
    verdict = quality_verdict(docs["text"], rules).alias("verdict")
    return docs.select(*columns(doc_id="bigint(doc_id)"), verdict).select(
        "doc_id", "verdict.*"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass all quality rules."""
    return docs.filter(quality_verdict(docs["text"], rules)["kept"])


def _narrow_bands(
    rules: QualityRules, median_ratios: Mapping[int, float], margin: float
) -> Bands:
    lengths = np.exp2(np.add(_OCTAVES, 0.5))
    ratios = np.array([median_ratios.get(octave, 0) for octave in _OCTAVES])
    lows, highs = rules.band(lengths)
    indices = np.arange(len(ratios))
    measured_indices = np.flatnonzero(ratios)
    midpoints = (lows + highs) / 2
    ratios = midpoints * np.interp(
        indices, measured_indices, (ratios / midpoints)[measured_indices]
    )
    uncertainty = _UNCERTAINTY_PER_OCTAVE * np.abs(
        indices[:, None] - measured_indices
    ).min(axis=1)
    tolerance = (1 + uncertainty) * np.maximum(margin * ratios, 2.5 / np.sqrt(lengths))
    return np.column_stack(
        [
            lengths,
            np.maximum(lows, ratios - tolerance),
            np.minimum(highs, ratios + tolerance),
        ]
    ).tolist()


def fit_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    margin: float = 0.1,
    by: str | None = None,
) -> QualityRules:
    """Narrow the bands to a relative ``margin`` around the corpus's typical compression ratio at each length.

    If ``by`` is given (a SQL expression such as the language), separate bands are fitted for each non-null value.
    The typical ratio is the median of the medians of narrow length bins, over all documents that pass ``rules``,
    so neither junk nor a large group of duplicates can skew it. Short texts vary more and get a wider tolerance.

    For lengths with little data, the typical ratio is estimated from the nearest well-sampled lengths along the
    midpoint of the given bands, with a tolerance that grows with distance. If no length is well sampled, the
    bands in ``rules`` apply unchanged.
    """
    metrics_df = docs.select(
        *columns(name=f"string({by or 0})"),
        quality_verdict(docs["text"], rules).alias("own"),
    )
    length_bin_expr = (
        f"if(own.kept, floor({_BINS_PER_OCTAVE} * log2(own.n_bytes)), NULL)"
    )
    octaves_df = (
        metrics_df.groupBy("name", *columns(length_range=length_bin_expr))
        .agg(*columns(ratio="median(round(own.ratio, 3))"))
        .groupBy("name", *columns(octave=f"length_range DIV {_BINS_PER_OCTAVE}"))
        .agg(
            *columns(
                ratio="median(ratio)",
                n_ranges=f"count_if(length_range >= {_BINS_PER_OCTAVE * _OCTAVES[0]})",
            )
        )
        .filter(f"2 * n_ranges >= {_BINS_PER_OCTAVE} AND name IS NOT NULL")
    )
    groups = (
        octaves_df.groupBy("name")
        .agg(F.expr("collect_list(struct(octave, ratio))"))
        .take(MAX_FITTED_GROUPS + 1)
    )
    if len(groups) > MAX_FITTED_GROUPS:
        raise ValueError(
            f"Rules hold bands for at most {MAX_FITTED_GROUPS:,} groups; fit by a coarser expression"
        )
    fitted_bands = {
        name: _narrow_bands(rules, dict(median_ratios), margin)
        for name, median_ratios in groups
    }
    return (
        replace(rules, group=by, group_bands=fitted_bands)
        if by
        else replace(rules, bands=fitted_bands.get("0", rules.bands))
    )
