"""Tests for source targets and Pareto sampling, checked against a full sort of each source."""

from collections import Counter, defaultdict

import pytest

from millrace.llm.mixing import MixSettings, cycled_weights, plan_mix
from tests.llm import plain
from tests.support import assert_rows

SOURCES = ["hot"] * 6 + ["Zed", "é", "😀", "\uffff", None]
ROWS = [
    (doc_id, "w " * (1 + doc_id * 7 % 90), SOURCES[doc_id % 11])
    for doc_id in range(900)
]
ROWS += [(900, "w " * 60_000, "hot"), (901, None, "wordless"), *plain.EDGE_CASE_DOCS]


def reference_targets(rows) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(plain.split_on_whitespace(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(uncapped.values())
        over_cap = [
            source
            for source, weight in uncapped.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * scale for source, weight in uncapped.items()
            }
        targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped = {
            source: weight
            for source, weight in uncapped.items()
            if source not in over_cap
        }


@pytest.fixture(scope="module")
def mix(spark):
    docs = plain.with_conflicting_columns(plain.create_dataframe(spark, ROWS))
    return plan_mix(docs, cycled_weights(docs, (5, 2, 1)))


def test_allocates_full_copies_and_samples_remainder_by_odds_ratio(mix):
    inputs = {(row.doc, row.size): row for row in mix.measured.collect()}
    by_source = defaultdict(list)
    for row in mix.allocation().collect():
        key = inputs[row.doc_id, row.size].source_key
        by_source[key[1:] if key[0] == "0" else None].append(row)
    assert {
        source: rows[0].target for source, rows in by_source.items()
    } == pytest.approx(reference_targets(ROWS))
    assert sum(map(len, by_source.values())) == len(ROWS)

    def odds_ratio(row) -> float:
        uniform = inputs[row.doc_id, row.size].chance
        return uniform / (1 - uniform) * (1 - row.inclusion) / row.inclusion

    for rows in by_source.values():
        full_copies, remainder = divmod(rows[0].target, rows[0].source_size or 1)
        sampled, n_words = set(), 0
        ties = Counter(row for row in rows if row.inclusion)
        for row, n_tied in sorted(ties.items(), key=lambda tie: odds_ratio(tie[0])):
            sampled |= {row} if n_words + n_tied * row.size / 2 <= remainder else set()
            n_words += n_tied * row.size
        assert all(
            row.copies == full_copies + (row in sampled) <= 3
            and row.taken == row.copies * row.size
            for row in rows
        )


def test_documents_match_allocation_regardless_of_partitioning(spark, mix):
    copies = Counter(
        row.doc_id for row in mix.allocation().collect() for _ in range(row.copies)
    )
    assert mix.documents().dtypes == mix.docs.dtypes
    assert Counter(row.doc_id for row in mix.documents().collect()) == copies
    docs = plain.create_dataframe(spark, ROWS[::-1], n_parts=7)
    repartitioned_mix = plan_mix(docs, cycled_weights(docs, (5, 2, 1)))
    assert (
        Counter(row.doc_id for row in repartitioned_mix.documents().collect()) == copies
    )


def test_sampling_rate_is_proportional_to_preference(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "'w' AS text",
        "if(id < 16000, 'a', 'unlisted') AS source",
        "array(1D, 4D, double('nan'), NULL)[int(id % 4)] AS size",
    )
    weights = plain.create_dataframe(
        spark,
        [("a", 1.0), ("a", None), ("absent", 9.0)],
        "source string, weight double",
    )
    sampled = plan_mix(
        docs, weights, MixSettings(total_share=0.15, preference="size")
    ).documents()
    counts = Counter((row.source, row.size) for row in sampled.collect())
    assert counts.total() == 3000 and counts == pytest.approx(
        {("a", 1.0): 600, ("a", 4.0): 2400}, abs=70
    )


def test_inclusion_probability_above_one_is_redistributed(spark):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id",
        "'w' AS text",
        "'a' AS source",
        "array(1D, 3D, 40D, 1000D)[int(id % 4)] AS liking",
    )
    mix = plan_mix(
        docs,
        cycled_weights(docs, (1,)),
        MixSettings(total_share=0.75, preference="liking"),
    )
    rows = mix.allocation().collect()
    assert {row.doc_id % 4: row.inclusion for row in rows} == pytest.approx(
        {0: 0.25, 1: 0.75, 2: 1, 3: 1}
    )
    counts = Counter(row.doc_id % 4 for row in rows if row.copies)
    assert counts[0] + counts[1] == counts[2] == counts[3] == 2000 and counts[
        0
    ] == pytest.approx(500, abs=50)


def test_handles_budget_above_all_caps_and_empty_input(spark):
    for rows in (ROWS[:20], []):
        docs = plain.create_dataframe(spark, rows)
        allocation = plan_mix(
            docs, cycled_weights(docs, (1, 7)), MixSettings(total_share=10)
        ).allocation()
        assert_rows(
            allocation.select("doc_id", "copies"), [(row[0], 3) for row in rows]
        )
