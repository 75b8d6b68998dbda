"""Tests for Odd Sketches, connected components and near-duplicate detection, checked against exact similarities."""

import random
from itertools import accumulate, batched, combinations

import numpy as np
import pytest

from millrace.llm import near_duplicates
from millrace.llm.components import connected_components
from millrace.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from millrace.llm.outliers import group_outliers
from millrace.llm.sketches import MinHashScheme
from tests.llm import plain
from tests.support import assert_rows


def make_sketched_pairs(scheme, n_pairs: int, n_shared: int, n_own: int):
    shared, *unique = (
        np.random.default_rng(seed).integers(
            2**64, size=(n_pairs, size), dtype=np.uint64
        )
        for seed, size in enumerate([n_shared, n_own, n_own])
    )
    offsets = np.arange(n_pairs + 1) * (n_shared + n_own)
    return [
        scheme.samples(np.hstack([shared, side]).ravel(), offsets) for side in unique
    ]


@pytest.mark.parametrize(
    ("n_shared", "n_own", "deviation"),
    [(98, 1, 0.012), (90, 5, 0.025), (90, 15, 0.035)],
)
def test_odd_sketches_estimate_high_similarities_accurately(n_shared, n_own, deviation):
    scheme = MinHashScheme()
    estimates = scheme.estimate(
        *map(scheme.sketches, make_sketched_pairs(scheme, 2000, n_shared, n_own))
    )
    assert estimates.mean() == pytest.approx(
        n_shared / (n_shared + 2 * n_own), abs=0.004
    )
    assert estimates.std() < deviation


@pytest.mark.parametrize("n_own", [1, 10])
def test_keeps_pairs_at_threshold_and_filters_dissimilar_pairs(n_own):
    scheme = MinHashScheme()
    left, right = make_sketched_pairs(scheme, 20_000, 6 * n_own, n_own)
    assert (scheme.bands(left) == scheme.bands(right)).any(axis=1).all()
    assert (
        scheme.estimate(scheme.sketches(left), scheme.sketches(right)).min()
        >= scheme.min_estimate
    )
    dissimilar = map(scheme.sketches, make_sketched_pairs(scheme, 2000, n_own, n_own))
    assert scheme.estimate(*dissimilar).max() < scheme.min_estimate


def test_components_of_long_paths_and_hubs_span_many_tasks(spark):
    nodes = random.Random(0).sample(range(-500, 500), 260)
    path, spokes = nodes[:160], nodes[160:]
    edges = [*zip(path, path[1:]), *((max(spokes), spoke) for spoke in spokes)] * 2
    actual = connected_components(
        plain.create_dataframe(spark, edges, "a bigint, b bigint"), edges_per_task=60
    )
    assert_rows(
        actual,
        [
            (node, min(group))
            for group in (path, spokes)
            for node in group
            if node != min(group)
        ],
    )


def make_near_duplicates() -> list[tuple]:
    """Build a large duplicate cluster with outliers, a sliding-window chain, and pairs at and just below the threshold."""
    rng = random.Random(0)
    base = plain.prose("base", 120)
    chain_words = plain.prose("chain", 400)
    texts = [
        [f"x{rng.randrange(9)}" if rng.random() < edit_rate else word for word in base]
        for edit_rate in [0, 0.01, 0.03] * 50
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    texts += [
        [f"{prefix}{i}" for i in range(n_shingles + 4)]
        for prefix, sizes in (("at", (75, 100)), ("below", (74, 99)))
        for n_shingles in sizes
    ]
    texts += [
        ["Two", "Words"],
        ["two\n", "words"],
        ["words", "two"],
        *(plain.prose("long", n) for n in (30_000, 33_000)),
    ]
    rng.shuffle(texts)
    return [
        (doc_id, " ".join(words), "") for doc_id, words in enumerate(texts)
    ] + plain.EDGE_CASE_DOCS


@pytest.mark.parametrize(
    "limits",
    [{}, {"max_screened": 4, "slice_shingles": 2000}],
    ids=["whole clusters", "tiles"],
)
def test_components_match_brute_force(spark, limits):
    rows = make_near_duplicates()
    assert_rows(
        near_duplicate_components(
            plain.with_conflicting_columns(plain.create_dataframe(spark, rows)),
            **limits,
        ),
        plain.components(rows),
    )


def test_keeps_one_row_per_group_including_exact_duplicates(spark):
    docs = plain.with_conflicting_columns(
        plain.create_dataframe(
            spark, [*plain.EDGE_CASE_DOCS, *[(7, "ONE", "a"), (8, "One", "a")] * 50]
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(
        deduplicated.select("doc_id", "text", "source"),
        {*plain.EDGE_CASE_DOCS, (7, "ONE", "a")} - {(9004, "one", "")},
    )


@pytest.fixture
def met_every_slice(monkeypatch) -> list[int]:
    """Record the doc_ids of outliers that are compared against every slice of their cluster."""
    doc_ids = []
    original_link = near_duplicates._link_across_slices

    def record_and_link(sliced, *args):
        doc_ids.extend(
            row.doc_id
            for row in sliced.filter("NOT in_core").select("doc_id").collect()
        )
        return original_link(sliced, *args)

    monkeypatch.setattr(near_duplicates, "_link_across_slices", record_and_link)
    return doc_ids


def test_templated_documents_are_not_compared_across_slices(spark, met_every_slice):
    rows = [
        (doc_id, " ".join(plain.prose("template", 80) + plain.prose(doc_id, 20)), "")
        for doc_id in range(300)
    ]
    rows += [(1000 + doc_id, f"{text} edited", "") for doc_id, text, _ in rows[:5]]
    assert_rows(
        near_duplicate_components(
            plain.create_dataframe(spark, rows), slice_shingles=8000
        ),
        plain.components(rows),
    )
    assert len(met_every_slice) <= 1


def test_duplicate_groups_sharing_boilerplate_are_separated(spark, met_every_slice):
    groups = [*["first", "second", "third"] * 150, *range(100), *range(100)]
    rows = [
        (
            doc_id,
            " ".join(
                [
                    *plain.prose("boilerplate", 80),
                    *plain.prose(group, 25),
                    f"edit{doc_id}",
                ]
            ),
            "",
        )
        for doc_id, group in enumerate(groups)
    ]
    assert_rows(
        near_duplicate_components(
            plain.create_dataframe(spark, rows), slice_shingles=8000
        ),
        plain.components(rows),
    )
    assert len(met_every_slice) <= 1


def make_sliding_window_texts(n_docs: int, stride: int, breaks=()) -> list[tuple]:
    """Build 200-word texts ``stride`` words apart. At ``breaks`` the stride is 30, just too large for a match."""
    starts = accumulate(
        (30 if i in breaks else stride for i in range(1, n_docs)), initial=0
    )
    return [
        (doc_id, " ".join(f"w{word}" for word in range(start, start + 200)), "")
        for doc_id, start in enumerate(starts)
    ]


@pytest.fixture
def texts_sent(monkeypatch) -> list[int]:
    """Record the number of texts that each step assigns to tiles."""
    counts = []
    original_link = near_duplicates._linked

    def count_and_link(tiled, scheme, **kwargs):
        counts.append(tiled.count())
        return original_link(tiled, scheme, **kwargs)

    monkeypatch.setattr(near_duplicates, "_linked", count_and_link)
    return counts


def test_work_scales_linearly_with_chain_length(spark, texts_sent):
    work_per_doc = []
    for n_docs in (2000, 4000):
        texts_sent.clear()
        rows = make_sliding_window_texts(n_docs, 10, breaks=range(0, n_docs, 700))
        actual = near_duplicate_components(
            plain.create_dataframe(spark, rows), slice_shingles=20_000
        )
        assert_rows(
            actual,
            [
                (doc_id, 196, doc_id - doc_id % 700, doc_id % 700 == 0)
                for doc_id in range(n_docs)
            ],
        )
        work_per_doc.append(sum(texts_sent) / n_docs)
    assert work_per_doc[1] < 1.15 * work_per_doc[0] < 9


@pytest.mark.parametrize(
    "shift", [1, 28], ids=["overfull buckets", "links at the threshold"]
)
def test_sliding_window_chains_stay_connected(spark, shift):
    rows = make_sliding_window_texts(900, shift, breaks=(200, 201, 650))
    assert_rows(
        near_duplicate_components(
            plain.create_dataframe(spark, rows), slice_shingles=2400
        ),
        plain.components(rows),
    )


@pytest.mark.parametrize("threshold", [0.5, 0.75, 0.9])
def test_outlier_grouping_never_splits_a_matching_pair(spark, threshold):
    rng = random.Random(threshold)
    scheme = MinHashScheme(shingle_words=1, threshold=threshold)
    rows = []
    for i in range(6000):
        words = rng.sample("abcdefghijklmn", rng.randint(3 + i // 10 % 6, 10))
        rows.append((i // 10, i, i % 10 == 0, len(words), " ".join(words)))
    members = plain.create_dataframe(
        spark,
        rows,
        "cluster bigint, member bigint, in_core boolean, n_shingles bigint, text string",
    )
    group_by_member = {
        row.member: row.family for row in group_outliers(members, scheme).collect()
    }
    assert len(set(group_by_member.values())) > 1
    group_by_member |= {member: None for _, member, in_core, *_ in rows if in_core}
    for cluster in batched(rows, 10):
        for (left, left_words), (right, right_words) in combinations(
            [(row[1], set(row[4].split())) for row in cluster], 2
        ):
            if len(left_words & right_words) >= scheme.exact_threshold * len(
                left_words | right_words
            ):
                assert group_by_member[left] == group_by_member[right]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", None)]], ids=["no rows", "no words"]
)
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert_rows(
        near_duplicate_components(plain.create_dataframe(spark, rows)),
        [(row[0], 0, row[0], True) for row in rows],
    )
