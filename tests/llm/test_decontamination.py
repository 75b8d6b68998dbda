"""Test detection and removal of benchmark contamination. The benchmark is synthetic."""

import numpy as np
import pytest

from millrace.llm.decontamination import (
    MAX_SET_BYTES,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm import plain
from tests.support import assert_rows

QUESTION = "Which of the following twelve words is the odd one out here"
ITEMS = [
    (10, QUESTION),
    (9, f"{QUESTION} too"),
    (2, "Short, item!"),
    (2, "again"),
    (None, "nameless"),
    (3, "?!"),
    (4, None),
]
ROWS = [
    (1, f"Intro. {QUESTION.upper().replace(' ', ' -\n')}? Outro", "a"),
    (2, " ".join(QUESTION.split()[:9]), "a"),
    (3, "the odd one out here; a SHORT item again", "a"),
    (4, "filler " * 300_000 + "nameless", "a"),
    (5, "shorté item, short", "a"),
    (6, "item", "a"),
    *plain.EDGE_CASE_DOCS,
]


def benchmark(spark, items=ITEMS):
    return plain.create_dataframe(spark, items, "item_id bigint, text string")


def expected_overlap(rows, items=ITEMS):
    overlaps = [
        (doc_id, *plain.find_benchmark_overlap(text, items)) for doc_id, text, _ in rows
    ]
    return [
        (doc_id, len(words), len(hit_positions), item_ids)
        for doc_id, words, hit_positions, item_ids in overlaps
    ]


@pytest.mark.parametrize(
    "max_set_bytes", [MAX_SET_BYTES, 250], ids=["one broadcast", "in parts"]
)
def test_contamination_matches_brute_force(spark, max_set_bytes):
    result_df = find_contamination(
        plain.with_conflicting_columns(plain.create_dataframe(spark, ROWS)),
        benchmark(spark),
        max_set_bytes=max_set_bytes,
    )
    assert_rows(result_df.drop("spans"), expected_overlap(ROWS))


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(
        "millrace.llm.decontamination.window_prints",
        lambda hashes, length: np.zeros_like(hashes),
    )
    assert_rows(
        find_contamination(
            plain.create_dataframe(spark, ROWS[:3]), benchmark(spark)
        ).drop("spans"),
        expected_overlap(ROWS[:3]),
    )


def test_removes_contaminated_spans_or_documents(spark):
    docs_df = plain.with_conflicting_columns(plain.create_dataframe(spark, ROWS))
    cleaned_texts = {1: "Intro. ? Outro", 3: "the odd one out here; a "}
    cleaned_texts[4] = "filler " * 300_000
    cleaned_df = remove_contaminated_spans(docs_df, benchmark(spark))
    filtered_df = drop_contaminated(docs_df, benchmark(spark))
    assert cleaned_df.dtypes == filtered_df.dtypes == docs_df.dtypes
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        [(doc_id, cleaned_texts.get(doc_id, text)) for doc_id, text, _ in ROWS],
    )
    assert_rows(
        filtered_df.select("doc_id", "text", "source"),
        [row for row in ROWS if row[0] not in cleaned_texts],
    )


def test_empty_inputs(spark):
    assert_rows(
        find_contamination(
            plain.create_dataframe(spark, ROWS), benchmark(spark, [])
        ).drop("spans"),
        expected_overlap(ROWS, []),
    )
    assert_rows(
        find_contamination(plain.create_dataframe(spark, []), benchmark(spark)), []
    )
