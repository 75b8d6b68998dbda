"""Tests for the corpus pipeline and its individual stages."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

import corpus_pipeline
from millrace.llm.token_files import read_tokens
from millrace.sources.store import load_table
from tests.llm import plain
from tests.support import assert_rows, stored_rows


def test_each_stage_processes_previous_stage_output(
    spark, small_dir, tmp_path, monkeypatch
):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, small_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs[name] = docs.collect()
    filtered, deduplicated, decontaminated, mixed, encoded = (
        [row.doc_id for row in rows] for rows in outputs.values()
    )
    texts = {row["doc_id"]: row["text"] for row in stored_rows(small_dir, "documents")}
    benchmark = [
        (row["item_id"], row["text"]) for row in stored_rows(small_dir, "benchmark")
    ]
    assert (
        len(texts)
        > len(filtered)
        > len(deduplicated)
        > len(decontaminated)
        > len(texts) / 2
    )
    assert not any(plain.quality_counts(texts[doc_id])[-1] for doc_id in filtered)
    assert set(deduplicated) == {
        row[0]
        for row in plain.components([(doc_id, texts[doc_id]) for doc_id in filtered])
        if row[3]
    }
    assert set(decontaminated) == {
        doc_id
        for doc_id in deduplicated
        if not plain.find_benchmark_overlap(texts[doc_id], benchmark)[1]
    }
    assert set(mixed) < set(decontaminated) and 1 < max(Counter(mixed).values()) <= 3
    assert Counter(encoded) == Counter(mixed)
    assert sorted(corpus_pipeline.run(spark, small_dir).collect()) == sorted(
        outputs["token_files"]
    )

    corpus_pipeline.publish_corpus(spark, small_dir, f"{tmp_path}/corpus")
    assert sorted(load_table(spark, f"{tmp_path}/corpus/contents").collect()) == sorted(
        outputs["token_files"]
    )
    stored = read_tokens(spark, f"{tmp_path}/corpus/tokens").selectExpr(
        "doc_id", "start", "size(ids)"
    )
    assert sorted(stored.collect()) == sorted(row[:3] for row in outputs["token_files"])

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert_rows(
        corpus_pipeline.publish_corpus(spark, small_dir, f"{tmp_path}/corpus"),
        outputs["token_files"],
    )


def text(seed, n_words: int) -> str:
    return " ".join(plain.prose(seed, n_words))


LONG_TEXT = text("long", 300_000)


@pytest.fixture
def assert_stage_gives(spark, small_dir):
    """Return a helper that checks a stage's output and that columns with conflicting names pass through unchanged."""

    def check(stage, rows, expected):
        docs = plain.with_conflicting_columns(plain.create_dataframe(spark, rows))
        result = stage(spark, docs, small_dir)
        assert result.columns == docs.columns
        assert_rows(result, [(*plain.CONFLICTING_COLUMNS, 1, *row) for row in expected])

    return check


def test_quality_stage_handles_edge_cases(assert_stage_gives):
    valid = [
        (1, LONG_TEXT, "a"),
        (2, text(2, 50), None),
        *[(None, text(3, 80), "a")] * 2,
    ]
    invalid = [
        (4, text(2, 49), "a"),
        (5, f"{LONG_TEXT} {'over and over ' * 110_000}", "a"),
        *plain.EDGE_CASE_DOCS,
    ]
    assert_stage_gives(corpus_pipeline.filter_quality, valid + invalid, valid)


def test_deduplication_stage_handles_edge_cases(assert_stage_gives):
    originals = [
        (1, f"{LONG_TEXT} and more", "a"),
        (3, text(3, 80), None),
        *set(plain.EDGE_CASE_DOCS),
    ]
    duplicates = [
        (2, LONG_TEXT, "a"),
        (4, text(3, 80), "b"),
        (5, text(3, 80).upper(), "a"),
        originals[1],
    ]
    assert_stage_gives(corpus_pipeline.deduplicate, duplicates + originals, originals)


def test_decontamination_stage_handles_edge_cases(assert_stage_gives, small_dir):
    passage = stored_rows(small_dir, "benchmark")[0]["text"]
    clean = [(1, LONG_TEXT, "a"), *plain.EDGE_CASE_DOCS]
    contaminated = [(2, f"{LONG_TEXT} {passage}", "a"), *[(None, passage, None)] * 2]
    assert_stage_gives(corpus_pipeline.decontaminate, clean + contaminated, clean)


def test_mixing_stage_handles_edge_cases(spark, small_dir, assert_stage_gives):
    # Two sources hit the three-copy cap, so the third has budget for exactly one of its two identical texts.
    capped_rows = [
        *[(1, text(1, 25_000), "a")] * 2,
        (2, text(2, 25_000), "a"),
        (3, None, "a"),
    ]
    capped_rows.append((None, text(3, 75_000), "b"))
    rows = [*capped_rows, (4, LONG_TEXT, None), (5, LONG_TEXT, None), (6, "", None)]
    single_partition_result = corpus_pipeline.mix_sources(
        spark, plain.create_dataframe(spark, rows[::-1], n_parts=1), small_dir
    )
    (sampled,) = single_partition_result.filter("source IS NULL").collect()
    assert_stage_gives(
        corpus_pipeline.mix_sources,
        rows,
        [*capped_rows * 3, (sampled.doc_id, LONG_TEXT, None)],
    )


def test_tokenization_stage_handles_edge_cases(spark, small_dir):
    rows = [
        (-1, None, "a"),
        (1, LONG_TEXT, "a"),
        *[(2, text(2, 80), None)] * 2,
        (3, "", "a"),
        (None, "no id", "a"),
    ]
    token_arrays = [
        np.array([*tokens, 2], "<u4")
        for tokens in plain.token_ids(row[1] for row in rows)
    ]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (row[0], start, len(tokens), zlib.crc32(tokens))
        for row, start, tokens in zip(rows, starts, token_arrays)
    ]
    docs = plain.with_conflicting_columns(plain.create_dataframe(spark, rows[::-1]))
    assert_rows(corpus_pipeline.encode_tokens(spark, docs, small_dir), expected)


def test_stages_handle_empty_input(spark, small_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, plain.create_dataframe(spark, []), small_dir).collect() == []
        )
