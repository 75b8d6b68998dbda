"""Tests for vector search against a brute-force reference, and for the persisted vector collection."""

import os
import shutil
import time
from datetime import datetime

import numpy as np
import pytest

from millrace.models import stand_ins
from millrace.operators.collection import VectorCollection
from millrace.operators.nearest import (
    find_nearest_rows,
    find_nearest_neighbours,
    nearest_in_cells,
)
from millrace.operators.validation import CheckFailed
from millrace.operators.vector_index import VectorIndex, all_nearest_neighbours
from millrace.plans import retrieval, retrieval_sql
from millrace.runtime import create_small_dataframe
from tests.support import (
    NAN,
    VALID_READING,
    assert_rows,
    run_sql,
    stored_rows,
    make_table_df,
)


def vectors(spark, matrix, key_col="key"):
    return create_small_dataframe(
        spark, enumerate(matrix.tolist()), f"{key_col} bigint, embedding array<float>"
    )


def pairwise_squared_distances(queries, entries):
    return np.square(
        np.asarray(queries, float)[:, None] - np.asarray(entries, float)[None]
    ).sum(axis=2)


def brute_force_knn(queries, entries, k):
    return [
        (query_id, rank + 1, int(key), distances[key])
        for query_id, distances in enumerate(
            pairwise_squared_distances(queries, entries)
        )
        for rank, key in enumerate(np.argsort(distances, kind="stable")[:k])
    ]


def make_clustered_vectors(n, seed):
    centroids = np.random.default_rng(0).normal(size=(12, 8))
    rng = np.random.default_rng(seed)
    return (centroids[rng.integers(12, size=n)] + 0.3 * rng.normal(size=(n, 8))).astype(
        np.float32
    )


@pytest.mark.parametrize("n_entries", [0, 3, 300])
def test_all_exact_search_strategies_match_brute_force(spark, n_entries):
    entries = make_clustered_vectors(n_entries, 1)
    queries = make_clustered_vectors(25, 2)
    entries[::3] = queries[0]
    entries_df = vectors(spark, entries).repartition(3)
    queries_df = vectors(spark, queries, "query")
    expected = brute_force_knn(queries, entries, 5)
    assert_rows(find_nearest_neighbours(entries_df, queries_df, 5), expected)
    assert_rows(
        find_nearest_neighbours(entries_df, queries_df, 5, max_broadcast=10), expected
    )
    single_cell_dfs = entries_df.selectExpr("*", "0 AS cell"), queries_df.selectExpr(
        "*", "array(0) AS cells"
    )
    assert_rows(
        nearest_in_cells(*single_cell_dfs, 5, max_broadcast=10, tile_rows=10), expected
    )
    assert_rows(find_nearest_neighbours(entries_df, queries_df.limit(0), 5), [])


def test_exact_search_merges_top_k_across_arrow_batches(spark):
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    entries = make_clustered_vectors(100, 1).round()
    queries = make_clustered_vectors(9, 2).round()
    result_df = find_nearest_neighbours(
        vectors(small_batch_session, entries).repartition(2),
        vectors(small_batch_session, queries, "query"),
        7,
    )
    assert_rows(result_df, brute_force_knn(queries, entries, 7))


@pytest.mark.parametrize("max_broadcast", [1000, 40], ids=["one level", "two levels"])
def test_index_search_has_high_recall(spark, tmp_path, max_broadcast):
    entries = make_clustered_vectors(2000, 1)
    queries = make_clustered_vectors(40, 2)
    VectorIndex.build(vectors(spark, entries), str(tmp_path), max_broadcast)
    index = VectorIndex.load(spark, str(tmp_path), max_broadcast)
    results = index.search(vectors(spark, queries, "query"), 10).collect()
    true_distances = pairwise_squared_distances(queries, entries)
    assert (
        index.router.n_cells > 40
        and len({(row.query, row.key) for row in results}) == 400
    )
    assert all(
        row.distance == pytest.approx(true_distances[row.query, row.key])
        for row in results
    )
    assert (
        np.mean(
            [
                row.distance <= np.sort(true_distances[row.query])[9] + 1e-9
                for row in results
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize("n_entries", [0, 1, 2, 600])
def test_all_nearest_neighbours_handles_duplicate_vectors(spark, n_entries):
    entries = make_clustered_vectors(n_entries, 1)
    entries[::3] = 1
    results = all_nearest_neighbours(vectors(spark, entries)).collect()
    true_distances = pairwise_squared_distances(entries, entries)
    np.fill_diagonal(true_distances, np.inf)
    assert sorted(row.key for row in results) == list(range(n_entries))
    if n_entries == 1:
        assert results[0][1:] == (None, None)
    if n_entries > 1:
        assert all(
            row.distance == pytest.approx(true_distances[row.key, row.neighbour_key])
            for row in results
        )
        assert (
            np.mean(
                [row.distance <= 1.1 * true_distances[row.key].min() for row in results]
            )
            >= 0.9
        )


@pytest.mark.parametrize("size", ["small_dir", "data_dir"])
def test_approximate_search_has_high_recall_on_stored_vectors(spark, request, size):
    input_dir = request.getfixturevalue(size)
    entries = run_sql(retrieval_sql.VECTOR_COLLECTION_UPSERT, input_dir).to_pydict()
    index_by_key = {key: i for i, key in enumerate(entries["doc_key"])}
    true_distances = {
        row["query_id"]: pairwise_squared_distances(
            [row["embedding"]], entries["embedding"]
        )[0]
        for row in stored_rows(input_dir, "search_queries")
    }
    results = retrieval.vector_nearest_approx(spark, input_dir).collect()
    assert sorted(row[:2] for row in results) == [
        (query_id, rank) for query_id in sorted(true_distances) for rank in range(1, 11)
    ]
    assert all(
        row.distance
        == pytest.approx(true_distances[row.query_id][index_by_key[row.doc_key]])
        for row in results
    )
    assert all(
        row.doc_text == entries["doc_text"][index_by_key[row.doc_key]]
        for row in results
    )
    assert (
        np.mean(
            [
                row.distance <= np.sort(true_distances[row.query_id])[9] + 1e-9
                for row in results
            ]
        )
        >= 0.9
    )

    doc_distances = pairwise_squared_distances(
        entries["embedding"], entries["embedding"]
    ) + np.diag([np.inf] * len(index_by_key))
    pairs = retrieval.vector_all_neighbours_approx(spark, input_dir).collect()
    assert sorted(row.doc_key for row in pairs) == sorted(index_by_key)
    assert all(
        row.distance
        == pytest.approx(
            doc_distances[index_by_key[row.doc_key], index_by_key[row.neighbour_key]]
        )
        for row in pairs
    )
    assert (
        np.mean(
            [
                row.distance <= 1.1 * doc_distances[index_by_key[row.doc_key]].min()
                for row in pairs
            ]
        )
        >= 0.9
    )


def test_upserts_are_idempotent_and_order_independent(spark, tmp_path):
    def make_updates_df(*rows):
        columns = ("doc_key", "update_id", "doc_text", "embedding")
        return make_table_df(
            spark,
            "vector_updates",
            [dict(zip(columns, row, strict=True)) for row in rows],
        )

    collection = VectorCollection(spark, str(tmp_path), dimensions=2)
    newer_df = make_updates_df(
        ("a", 5, None, [5, 5]),
        ("b", 6, "broken", [NAN, 1]),
        (None, 7, "keyless", [1, 1]),
    )
    older_df = make_updates_df(
        ("a", 1, "old", [1, 1]), ("b", 2, "kept", [2, 2]), ("A", 3, "other", [3, 3])
    )
    for updates_df in (newer_df, older_df, newer_df):
        collection.upsert(updates_df)
    expected = [
        ("a", 5, None, [5, 5]),
        ("b", 2, "kept", [2, 2]),
        ("A", 3, "other", [3, 3]),
    ]
    assert_rows(collection.entries(), expected)
    assert (
        "Exchange"
        not in collection.entries()._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows(collection.quarantined().select("update_id"), [(6,), (7,)])


def test_repeated_search_embeds_only_changed_documents(spark, tmp_path):
    def search(rows):
        queries_df = create_small_dataframe(
            spark, [(1, "7 80.0 160.5")], "query_id bigint, query_text string"
        )
        readings_df = make_table_df(spark, "press_readings", rows)
        result_df = retrieval.search_readings(
            readings_df, queries_df, lambda: stand_ins.count_tokens, str(tmp_path)
        )
        return result_df.first().reading_id

    tied_readings = [
        VALID_READING | {"reading_id": 10},
        VALID_READING | {"reading_id": 9, "reading_ts": datetime(2025, 4, 1)},
    ]
    assert search(tied_readings * 2) == 9
    paths_before = set(tmp_path.rglob("*"))
    assert search(tied_readings) == 9 and set(tmp_path.rglob("*")) == paths_before
    assert search([tied_readings[1] | {"temperature": 1.25}]) == 10
    assert_rows(
        VectorCollection(spark, str(tmp_path)).entries().select("doc_key", "update_id"),
        [("10", 1), ("9", 2)],
    )


def test_collection_rejects_encoder_with_wrong_dimensions(spark, tmp_path):
    documents_df = create_small_dataframe(
        spark, [("a", "text")], "doc_key string, doc_text string"
    )
    with pytest.raises(Exception, match="384 finite values"):
        VectorCollection(spark, str(tmp_path)).upsert_documents(
            documents_df, lambda: lambda texts: [[1.0]] * len(texts)
        )


def test_duplicate_vectors_do_not_slow_down_search():
    def timed_search(entries):
        start_time = time.thread_time()
        return (
            find_nearest_rows(queries, entries, 3, np.arange(len(entries))[::-1])[0],
            time.thread_time() - start_time,
        )

    queries, distinct_vectors = (
        np.random.default_rng(n).normal(size=(n, 384)) for n in (400, 10_000)
    )
    (_, baseline_seconds), (neighbours, duplicate_seconds) = timed_search(
        distinct_vectors
    ), timed_search(np.tile(distinct_vectors[0], (10_000, 1)))
    assert (
        neighbours == [9999, 9998, 9997]
    ).all() and duplicate_seconds < 5 * baseline_seconds + 0.5


def make_search_fn(spark, collection_dir):
    readings_df = make_table_df(
        spark,
        "press_readings",
        [VALID_READING | {"reading_id": i, "humidity": i} for i in range(900, 930)],
    )
    queries_df = create_small_dataframe(
        spark, [(1, "917")], "query_id bigint, query_text string"
    )
    return lambda encode, **options: retrieval.search_readings(
        readings_df, queries_df, lambda: encode, str(collection_dir), **options
    )


def test_collection_rejects_different_encoder(spark, tmp_path):
    search = make_search_fn(spark, tmp_path)
    count_tokens = stand_ins.count_tokens
    assert search(count_tokens).first().reading_id == 917
    with pytest.raises(CheckFailed, match="another encoder"):
        search(lambda texts: count_tokens(texts)[:, ::-1])


def test_repeated_index_search_reuses_stored_index(
    spark, tmp_path, small_dir, data_dir
):
    def run_both_searches():
        assert (
            make_search_fn(spark, tmp_path / "a")(
                stand_ins.count_tokens, use_index=True
            )
            .first()
            .reading_id
            == 917
        )
        return sorted(
            retrieval.vector_nearest_approx(spark, small_dir, f"{tmp_path}/b").collect()
        )

    first_results = run_both_searches()
    paths_before = set(tmp_path.rglob("*"))
    assert (
        run_both_searches() == first_results
        and set(tmp_path.rglob("*")) == paths_before
    )
    assert (
        sorted(
            retrieval.vector_nearest_approx(spark, data_dir, f"{tmp_path}/b").collect()
        )
        != first_results
    )


def test_repeated_index_search_does_not_read_updates(spark, tmp_path, small_dir):
    for table_name in ("vector_updates", "search_queries"):
        shutil.copyfile(
            f"{small_dir}/{table_name}.parquet", tmp_path / f"{table_name}.parquet"
        )
    first_results = sorted(
        retrieval.vector_nearest_approx(
            spark, str(tmp_path), f"{tmp_path}/index"
        ).collect()
    )
    # Deliberately zero out the updates file, preserving its size and modification time.
    updates_path = tmp_path / "vector_updates.parquet"
    original_stat = updates_path.stat()
    updates_path.write_bytes(bytes(original_stat.st_size))
    os.utime(updates_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert (
        sorted(
            retrieval.vector_nearest_approx(
                spark, str(tmp_path), f"{tmp_path}/index"
            ).collect()
        )
        == first_results
    )


def test_index_search_reads_only_pages_of_probed_cells(spark, tmp_path):
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    VectorIndex.build(vectors(spark, make_clustered_vectors(20_000, 1)), str(tmp_path))
    result_df = VectorIndex.load(no_aqe_session, str(tmp_path)).search(
        vectors(no_aqe_session, make_clustered_vectors(1, 2), "query"), 1, 15
    )
    assert len(result_df.collect()) == 1
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 4000


def test_reconcile_detects_missing_updates(spark, tmp_path):
    schema = "update_id bigint, doc_key string, doc_text string, embedding array<float>"
    applied = [
        (1, "a", "", [1.0]),
        (2, "a", "", [2.0]),
        (3, "a", "", [NAN]),
        (4, None, "", [1.0]),
    ]
    missing = [(5, "a", "", [1.0]), (6, "b", "", [1.0])]
    collection = VectorCollection(spark, str(tmp_path), dimensions=1)
    collection.upsert(create_small_dataframe(spark, applied, schema))
    expected = [
        (1, "a", "superseded", 2),
        (2, "a", "current", 2),
        (3, "a", "quarantined", 2),
    ]
    expected += [
        (4, None, "quarantined", None),
        (5, "a", "missing", 2),
        (6, "b", "missing", None),
    ]
    assert_rows(
        collection.reconcile(
            create_small_dataframe(spark, (applied + missing) * 2, schema)
        ),
        expected,
    )
