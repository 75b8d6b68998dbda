"""Tests for quality filtering by compression-ratio bands. The junk texts are synthetic."""

import base64
import math
import random
import string
from collections import defaultdict
from pydoc_data.topics import topics
from statistics import median

import pytest
import zstandard

from millrace.llm.quality import (
    PROSE_BANDS,
    QualityRules,
    fit_rules,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm import plain
from tests.support import assert_rows, stored_rows

WIDE_BAND_RULES = QualityRules(ascii_bands=PROSE_BANDS, symbol_bands=PROSE_BANDS)


def random_base85_text(n_words: int) -> str:
    rng = random.Random(n_words)
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(n_words)
    )


def random_words(alphabet: str, n_words: int) -> str:
    rng = random.Random(n_words)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(n_words)
    )


def template(n_rows: int) -> str:
    return "\n".join(f"{'=' * 60}{i} item{i}" for i in range(n_rows))


def test_reports_rejection_reason_for_each_kind_of_junk(spark):
    prose = " ".join(plain.prose(0, 200_000))
    cases = [(" ".join(plain.prose(n, n)), None) for n in (50, 120, 400, 3000)] + [
        (prose, None),
        (" ".join(plain.prose(1, 49)), "too_short"),
        ("buy it now " * 40, "repeated_phrases"),
        (template(300), "repetitive"),
        (random_base85_text(300), "incompressible"),
        (f"{template(120)} {random_base85_text(400)}", "odd_chunks"),
        (f"{prose} {template(12_000)}", "odd_chunks"),
        (f"{prose} {template(100)}", None),
    ]
    docs = plain.create_dataframe(
        spark, [(doc_id, text, "") for doc_id, (text, _) in enumerate(cases)]
    )
    ratios = [len(zstandard.compress(text.encode())) / len(text) for text, _ in cases]
    expected = [
        (doc_id, reason is None, reason, ratios[doc_id])
        for doc_id, (_, reason) in enumerate(cases)
    ]
    assert_rows(
        evaluate_quality(docs).select("doc_id", "kept", "reason", "ratio"), expected
    )
    assert_rows(
        filter_by_quality(docs).select("doc_id"),
        [row[:1] for row in expected if row[1]],
    )


def test_band_limits_are_interpolated_by_length():
    low, high = QualityRules(bands=[(100, 0.4, 1.0), (10_000, 0.2, 0.6)]).band(
        [0, 1000, 10**9]
    )
    assert (list(low), list(high)) == (
        pytest.approx([0.4, 0.3, 0.2]),
        pytest.approx([1.0, 0.8, 0.6]),
    )


def test_computes_metrics_per_row_for_edge_cases(spark):
    boundary_text = " ".join(plain.prose(1, 20) * 2 + [f"w{i}" for i in range(40)])
    rows = [
        *plain.EDGE_CASE_DOCS,
        (1, "a\n\na\n \n \na\r\n#<a>\na", ""),
        (2, "a a a a", ""),
        (3, boundary_text, ""),
    ]
    results = evaluate_quality(
        plain.with_conflicting_columns(plain.create_dataframe(spark, rows))
    )
    assert plain.quality_counts(boundary_text)[-2:] == (40, False)
    assert_rows(
        results.select(results.columns[:7]),
        [(doc_id, *plain.quality_counts(text)) for doc_id, text, _ in rows],
    )
    assert_rows(
        results.filter("ratio IS NULL").select("doc_id", "reason"),
        [(9001, "too_short"), (9002, "too_short")],
    )
    assert_rows(evaluate_quality(plain.create_dataframe(spark, [])), [])


def test_results_match_brute_force_regardless_of_table_size(spark, data_dir):
    texts = [row["text"] for row in stored_rows(data_dir, "documents")]
    texts += [
        template(300),
        random_base85_text(300),
        f"{template(120)} {random_base85_text(400)}",
        random_words(string.ascii_lowercase, 600),
    ]
    rows = [
        (doc_id, text, "") for doc_id, text in enumerate(texts)
    ] + plain.EDGE_CASE_DOCS
    expected = [
        (doc_id, *plain.quality_verdict(text, QualityRules()))
        for doc_id, text, _ in rows
    ]
    out_of_band = [
        i
        for i, (_, kept, _) in enumerate(expected)
        if not kept and not plain.quality_counts(rows[i][1])[-1]
    ]
    assert len(out_of_band) > 20
    for indices in (range(len(rows)), [*out_of_band[:10], *range(10)], out_of_band[:1]):
        results = evaluate_quality(
            plain.create_dataframe(spark, [rows[i] for i in indices])
        )
        assert_rows(
            results.select("doc_id", "kept", "odd_chunk_share"),
            [expected[i] for i in indices],
        )


def test_default_bands_keep_real_prose_and_reject_most_labelled_junk(spark, data_dir):
    pydoc_results = evaluate_quality(
        plain.create_dataframe(spark, [(0, page, "") for page in topics.values()])
    ).filter("NOT base_failed")
    assert pydoc_results.count() > 70 and pydoc_results.filter("NOT kept").count() <= 1
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    labelled_results = (
        evaluate_quality(docs).filter("NOT base_failed").join(labels, "doc_id")
    )
    pass_rates = dict(
        labelled_results.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] == 1 and pass_rates[0] < 0.25


def test_bands_are_fitted_per_group_and_saved(spark, tmp_path):
    prose = [" ".join(plain.prose(n_words, n_words)) for n_words in range(300, 900, 10)]
    forms = [
        " ".join(f"{word} {'_' * 12}" for word in text.split()[: len(text) // 20])
        for text in prose
    ]
    rows = [
        (0, text, source)
        for source, texts in {"prose": prose, "forms": forms}.items()
        for text in texts
    ]
    fit_rules(
        plain.create_dataframe(spark, rows + plain.EDGE_CASE_DOCS),
        WIDE_BAND_RULES,
        by="source",
    ).save(spark, str(tmp_path))
    rules = QualityRules.load(spark, str(tmp_path))
    assert set(rules.group_bands) == {"prose", "forms"}
    cases = [
        (prose[9], "prose", True),
        (prose[9], "forms", False),
        (forms[9], "forms", True),
    ]
    cases += [
        (forms[9], "prose", False),
        (forms[9], "other", True),
        (forms[9], None, True),
    ]
    docs = plain.create_dataframe(
        spark,
        [(doc_id, text, source) for doc_id, (text, source, _) in enumerate(cases)],
    )
    assert_rows(
        evaluate_quality(docs, rules).select("doc_id", "kept"),
        [(doc_id, case[2]) for doc_id, case in enumerate(cases)],
    )


def test_fitted_limits_are_median_of_medians_plus_or_minus_margin(spark):
    texts = [" ".join(plain.prose(n_words, n_words)) for n_words in range(500, 1500, 5)]
    ratios_by_bucket = defaultdict(list)
    for text in texts:
        ratio = len(zstandard.compress(text.encode())) / len(text)
        ratios_by_bucket[math.floor(16 * math.log2(len(text)))].append(round(ratio, 3))
    median_ratio = median(
        median(ratios)
        for bucket, ratios in ratios_by_bucket.items()
        if bucket // 16 == 12
    )
    rules = fit_rules(
        plain.create_dataframe(spark, [(0, text, "") for text in texts]), margin=0.2
    )
    assert rules.band(2**12.5) == pytest.approx(
        (0.8 * median_ratio, 1.2 * median_ratio)
    )


def test_fitted_bands_keep_good_documents_and_reject_more_junk(spark, data_dir):
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    wide_counts, fitted_counts = (
        dict(
            filter_by_quality(docs, rules)
            .join(labels, "doc_id")
            .groupBy("quality")
            .count()
            .collect()
        )
        for rules in (WIDE_BAND_RULES, fit_rules(docs, WIDE_BAND_RULES))
    )
    assert (
        fitted_counts[1] == wide_counts[1]
        and fitted_counts.get(0, 0) < 0.8 * wide_counts[0]
    )


def test_fitted_bands_reject_random_letters_and_hex_words(spark, data_dir):
    texts = [
        random_words(string.ascii_lowercase, n_words) for n_words in (300, 600, 1500)
    ]
    texts += [random_words(string.hexdigits[:16], n_words) for n_words in (600, 1500)]
    junk = plain.create_dataframe(
        spark, [(doc_id, text, "") for doc_id, text in enumerate(texts)]
    )
    rules = fit_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
    assert [row.reason for row in evaluate_quality(junk, rules).collect()] == [
        "incompressible"
    ] * len(texts)


def test_large_duplicate_group_does_not_skew_fitted_bands(spark):
    rows = [
        (n_words, " ".join(plain.prose(n_words, n_words)), "")
        for n_words in range(300, 900, 10)
    ]
    duplicates = [
        (1, " ".join(plain.prose("copy", 300)) + f" {random_base85_text(50)}", "")
    ] * 500
    default, baseline, with_duplicates = (
        fit_rules(plain.create_dataframe(spark, training_rows)).band([2900, 10**7])[0]
        for training_rows in ([], rows, rows + duplicates + plain.EDGE_CASE_DOCS)
    )
    assert default == pytest.approx(QualityRules().band([2900, 10**7])[0], abs=0.001)
    assert (
        with_duplicates == pytest.approx(baseline, abs=0.005)
        and baseline[0] > default[0] + 0.1
        and baseline[1] > default[1] + 0.1
    )


def test_limits_for_rare_lengths_are_extrapolated_from_common_lengths(spark):
    rows = [
        (n_words, " ".join(plain.prose(n_words, n_words)), "")
        for n_words in range(1500, 5000, 100)
    ]
    cases = [
        (" ".join(plain.prose(n_words, n_words)), None)
        for n_words in (50, 300, 10_000, 200_000)
    ] + [
        (f"{' '.join(plain.prose(0, 8000))} {template(220)}", "repetitive"),
        (random_words(string.ascii_lowercase, 20_000), "incompressible"),
    ]
    docs = plain.create_dataframe(
        spark, [(doc_id, text, "") for doc_id, (text, _) in enumerate(cases)]
    )
    results = evaluate_quality(docs, fit_rules(plain.create_dataframe(spark, rows)))
    assert_rows(
        results.select("doc_id", "reason"),
        [(doc_id, reason) for doc_id, (_, reason) in enumerate(cases)],
    )
