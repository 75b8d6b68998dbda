"""Tests for repeated-passage detection by window doubling, checked against a brute-force index of all windows."""

import random

import pytest

from millrace.llm.repeated_passages import longest_repeats, remove_repeats
from tests.llm import plain
from tests.support import assert_rows


def make_repeated_passages() -> list[tuple]:
    """Build documents that mix unique words with variable-length excerpts of one text. About a third share a notice."""
    rng = random.Random(0)
    source = plain.prose("source", 600)
    notice = plain.prose("notice", 14)
    rows = []
    for doc_id in rng.sample(range(1000), 90):
        start = rng.randrange(540)
        words = [
            *plain.prose(doc_id, 20),
            *source[start : start + rng.randrange(60)],
            *notice * (doc_id % 3 == 0),
        ]
        rows.append(
            (
                doc_id,
                rng.choice([" ", "\n", " \t"]).join(words + rng.choices("ab", k=20)),
                "",
            )
        )
    return [
        *rows,
        (1000, "again " * 40, ""),
        (1001, " ".join([*plain.prose("long", 50_000), *source]), ""),
        *plain.EDGE_CASE_DOCS,
    ]


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(13, 1 << 20), (13, 3000), (32, 3000), (3, 20_000)]
)
def test_removed_words_match_brute_force(spark, window, block_bytes):
    rows = make_repeated_passages()
    result = remove_repeats(
        plain.with_conflicting_columns(plain.create_dataframe(spark, rows)),
        window,
        block_bytes=block_bytes,
    ).collect()
    expected = [
        (
            doc_id,
            len(words),
            len(removed),
            sorted(removed),
            [word for i, word in enumerate(words) if i not in removed],
        )
        for (doc_id, text, _), removed in zip(
            rows, plain.find_duplicate_positions(rows, window)
        )
        for words in [plain.split_on_whitespace(text)]
    ]
    actual = [
        (
            *row[:3],
            [start + offset for start, n in row.spans for offset in range(n)],
            plain.split_on_whitespace(row.text),
        )
        for row in result
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_window_doubling_stops_when_no_candidates_remain(spark):
    rows = make_repeated_passages()
    lengths = [13, 26, 52, 104]
    duplicates_by_doc = zip(
        *(plain.find_duplicate_positions(rows, length) for length in lengths)
    )
    expected = [
        (
            row[0],
            max(
                length * bool(positions)
                for length, positions in zip(lengths, duplicates)
            ),
        )
        for row, duplicates in zip(rows, duplicates_by_doc)
    ]
    assert {length for _, length in expected} == {0, 13, 26, 52}
    assert_rows(
        longest_repeats(plain.create_dataframe(spark, rows), block_bytes=10_000),
        expected,
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, ""), (2, " a  b\n" + " ".join(map(str, range(30))), "")]]
)
def test_texts_without_repeats_are_unchanged(spark, rows):
    result = remove_repeats(plain.create_dataframe(spark, rows))
    assert_rows(
        result.select("doc_id", "n_removed", "text"),
        [(doc_id, 0, text or "") for doc_id, text, _ in rows],
    )
