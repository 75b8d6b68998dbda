"""Tests for the corpus queries on the sample tables, checked against SQL and brute-force references."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from millrace.llm import queries, queries_sql
from tests.llm import plain
from tests.support import assert_matches_sql, assert_rows, stored_rows

REFERENCE_SQL = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.passage_deduplication: queries_sql.PASSAGE_DEDUPLICATION,
    queries.web_archive_round_trip: queries_sql.ARCHIVE_RECORDS,
}


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def documents(folder):
    return [
        (row["doc_id"], row["text"], row["source"])
        for row in stored_rows(folder, "documents")
    ]


def test_source_mix(spark, folder):
    source_by_doc_id = {doc_id: source for doc_id, _, source in documents(folder)}
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, folder).collect():
        by_source[source_by_doc_id.pop(row.doc_id)].append(row)
    assert not source_by_doc_id
    total_words = sum(
        len(plain.split_on_whitespace(text)) for _, text, _ in documents(folder)
    )
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(
        total_words
    )
    for rows in by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        assert all(
            row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows
        )


def test_token_file_round_trip(spark, folder):
    rows = sorted(documents(folder))
    token_arrays = [
        np.array([*tokens, 2], "<u4")
        for tokens in plain.token_ids(text for _, text, _ in rows)
    ]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (row[0], start, len(tokens), zlib.crc32(tokens))
        for row, start, tokens in zip(rows, starts, token_arrays)
    ]
    assert_rows(queries.token_file_round_trip(spark, folder), expected)


def test_near_duplicate_groups(spark, folder):
    assert_rows(
        queries.near_duplicate_groups(spark, folder),
        plain.components(documents(folder)),
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), REFERENCE_SQL[query], folder)


def test_language_model_scores(spark, folder):
    scores = queries.language_model_scores(spark, folder)
    assert_rows(scores.drop("score"), plain.unigram_scores(documents(folder)))
    totals = scores.groupBy("held_out").sum("score", "base_score").collect()
    assert len(totals) == 2 and all(
        score > base_score for _, score, base_score in totals
    )
    assert scores.filter("NOT score < 0").isEmpty()


def test_language_model_scores_use_context_beyond_bigrams(spark, tmp_path):
    seen_id, unseen_id = [doc_id for doc_id in range(200) if plain.is_held_out(doc_id)][
        :2
    ]
    rows = [
        (doc_id, ("a x b", "c x d")[doc_id % 2], "")
        for doc_id in range(200)
        if not plain.is_held_out(doc_id)
    ]
    rows += [(seen_id, "a x b", ""), (unseen_id, "a x d", "")]
    plain.create_dataframe(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    scores = dict(
        queries.language_model_scores(spark, str(tmp_path))
        .select("doc_id", "score")
        .collect()
    )
    assert scores[seen_id] > scores[unseen_id] + 0.1


def test_quality_verdicts(spark, folder):
    results = queries.quality_verdicts(spark, folder)
    assert_matches_sql(
        results.select(results.columns[:7]), queries_sql.QUALITY_COUNTS, folder
    )
    good_ids = {
        row["doc_id"] for row in stored_rows(folder, "labels") if row["quality"] == 1
    }
    assert all(
        row.kept != row.base_failed
        for row in results.collect()
        if row.doc_id in good_ids or row.base_failed
    )
