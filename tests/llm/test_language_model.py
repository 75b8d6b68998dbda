"""Test the log-frequency Bloom filter and compare n-gram scores with a dictionary-based reference model."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from millrace.llm.bloom import LogFrequencyFilter
from millrace.llm.language_model import NgramSettings, score_documents
from millrace.llm.queries import HELD_OUT_CONDITION
from tests.llm import plain
from tests.support import assert_rows


@pytest.mark.parametrize("base", [1.5, 2.0])
def test_bloom_filter_rarely_overestimates_and_never_underestimates(base):
    bloom = LogFrequencyFilter(base)
    rng = np.random.default_rng(0)
    fingerprints = rng.choice(2**32, 100_000, replace=False).astype(np.uint32)
    counts = np.where(
        np.arange(len(fingerprints)) % 2, rng.zipf(1.8, len(fingerprints)), 0
    )
    segment = np.frombuffer(
        bloom.build(fingerprints[counts > 0], counts[counts > 0]), np.uint8
    )
    bounds = np.array([0, 0, len(segment)])
    levels = bloom.levels(counts)
    errors = (
        bloom.probe(segment, bounds, np.ones(len(fingerprints), int), fingerprints)
        - levels
    )
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.011
        and (errors > 1).mean() < 0.0003
    )
    assert not bloom.probe(
        segment, bounds, np.zeros(len(fingerprints), int), fingerprints
    ).any()
    assert (
        np.abs(np.log(bloom.expected_counts(levels[1::2]) / counts[1::2])).max()
        < math.log(base) / 2
    )


def reference_scores(rows, settings) -> list[float]:
    docs = [
        (doc_id, (None, *plain.split_on_whitespace(plain.ascii_lower(text)), None))
        for doc_id, text, _ in rows
    ]
    counts = Counter(
        tokens[end - n : end]
        for doc_id, tokens in docs
        for end in range(2, len(tokens) + 1)
        for n in range(1, min(settings.order, end) + 1)
        if not plain.is_held_out(doc_id)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def quantized_count(ngram) -> float:
        lower_bound = 2 ** counts[ngram].bit_length() // 2
        return math.sqrt(lower_bound * (2 * lower_bound - 1))

    def probability(ngram) -> float:
        if len(ngram) == 1:
            return (quantized_count(ngram) + 1) / (
                sum(unigram_counts) + len(unigram_counts) + 1
            )
        context_count = quantized_count(ngram[:-1])
        weight = (
            settings.trust * context_count / (context_count + settings.half_trust_count)
        )
        return weight * quantized_count(ngram) / (context_count or 1) + (
            1 - weight
        ) * probability(ngram[1:])

    return [
        sum(
            math.log10(probability(tokens[max(end - settings.order, 0) : end]))
            for end in range(2, len(tokens) + 1)
        )
        for _, tokens in docs
    ]


@pytest.mark.parametrize(
    ("max_broadcast_bytes", "part_bytes"),
    [(1 << 26, 1 << 26), (1 << 26, 1), (0, 1)],
    ids=["whole", "parts", "in place"],
)
def test_scores_match_reference_model_with_quantized_counts(
    spark, max_broadcast_bytes, part_bytes
):
    rows = [
        *plain.EDGE_CASE_DOCS,
        *((doc_id, " ".join(plain.prose(doc_id % 40, 60)), "") for doc_id in range(60)),
    ]
    rows += [
        (60, " ".join(plain.prose("long", 30_000)), ""),
        (61, "again and " * 600, ""),
        (62, "so " * 256, ""),
    ]
    settings = NgramSettings(order=4, store=LogFrequencyFilter(bits_per_insertion=48))
    scores_df = score_documents(
        plain.with_conflicting_columns(plain.create_dataframe(spark, rows)),
        HELD_OUT_CONDITION,
        settings,
        max_broadcast_bytes,
        4000,
        part_bytes,
    )
    assert_rows(scores_df.drop("score"), plain.unigram_scores(rows))
    assert_rows(
        scores_df.select("doc_id", "score"),
        zip((row[0] for row in rows), reference_scores(rows, settings)),
        1e-4,
    )


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(0)
    phrases = [plain.prose(seed, 6) for seed in range(200)]
    texts = [
        [word for phrase in rng.choices(phrases, k=15) for word in phrase]
        for _ in range(320)
    ]
    texts += [rng.sample(words, len(words)) for words in texts[300:]]
    docs_df = plain.create_dataframe(
        spark, [(doc_id, " ".join(words), "") for doc_id, words in enumerate(texts)]
    )
    scores = sorted(score_documents(docs_df, "doc_id >= 300").collect())
    for original, shuffled in zip(scores[300:320], scores[320:]):
        assert (
            original.score
            > original.unigram_score
            == pytest.approx(shuffled.unigram_score)
        )
        assert shuffled.unigram_score > shuffled.score


@pytest.mark.parametrize("rows", [[], [(1, "never seen", "")]])
def test_empty_training_set(spark, rows):
    assert_rows(
        score_documents(plain.create_dataframe(spark, rows), "TRUE"),
        [(1, True, 3, 0, 0, 0.0, 0.0)] * len(rows),
    )
