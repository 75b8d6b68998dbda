"""Tests that outputs survive an interruption at any point and that reruns are idempotent."""

import threading
from functools import partial
from hashlib import sha256
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from urllib.request import url2pathname

import pytest

from millrace.runtime import run_concurrently, new_scratch_path, create_small_dataframe
from millrace.sources.snapshots import Snapshot
from millrace.sources.store import FileLoads, Parts, load_table, publish, save_table
from tests.support import assert_rows


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "x")


def test_actions_run_concurrently_up_to_limit(spark):
    barrier = threading.Barrier(2, timeout=30)
    thread_ids = set()

    def action(i):
        barrier.wait()
        thread_ids.add(threading.get_ident())
        return i

    assert run_concurrently(
        spark, [partial(action, i) for i in range(6)], at_most=2
    ) == list(range(6))
    assert len(thread_ids) == 2


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    def write_then_interrupt(path):
        spark.range(5, 9).write.parquet(path)
        raise KeyboardInterrupt

    save_table(spark.range(1), str(tmp_path))
    with pytest.raises(KeyboardInterrupt):
        publish(spark, str(tmp_path), write_then_interrupt)
    assert_rows(load_table(spark, str(tmp_path)), [(0,)])
    save_table(spark.range(3, 4), str(tmp_path))
    assert_rows(load_table(spark, str(tmp_path)), [(3,)])


def test_part_is_written_only_once(spark, tmp_path):
    parts = Parts(spark, str(tmp_path / "with space"))
    assert_rows(parts.read("id bigint"), [])
    for name, value in (("a", 1), ("b", 2), ("a", 3)):
        parts.add(name, spark.range(value, value + 1).write.parquet)
    assert_rows(parts.read("id bigint"), [(1,), (2,)])


KEYED_SCHEMA = "k int, version int, value string"


def local(uri: str) -> Path:
    return Path(url2pathname(urlparse(uri).path))


def upsert(spark, table_dir, rows, **bucket_options) -> Snapshot:
    snapshot = Snapshot(
        spark, str(table_dir), KEYED_SCHEMA, ["k"], "version", **bucket_options
    )
    snapshot.upsert(create_small_dataframe(spark, rows, KEYED_SCHEMA))
    return snapshot


def test_upsert_reads_and_writes_only_changed_buckets(spark, tmp_path):
    rows = {k: (k, 5, "first") for k in (None, *range(200))}
    files_before = set(
        upsert(spark, tmp_path, rows.values(), n_buckets=8).read().inputFiles()
    )
    snapshot = upsert(
        spark,
        tmp_path,
        [(None, 6, None), *((k, 4 + k % 2, "stale") for k in range(50))],
    )
    assert_rows(snapshot.read(), (rows | {None: (None, 6, None)}).values())
    reused_files = files_before & set(snapshot.read().inputFiles())
    assert (
        len(files_before)
        == len(snapshot.read().inputFiles())
        == len(reused_files) + 1
        == 8
    )
    for uri in reused_files:
        local(uri).write_bytes(b"damaged on purpose")
    assert upsert(spark, tmp_path, [(None, 7, "again")]).name() > "0000000002"


def test_replayed_or_empty_batch_writes_nothing(spark, tmp_path):
    assert_rows(upsert(spark, tmp_path, []).read(), [])
    upsert(spark, tmp_path, [(1, 1, "a")])
    paths_before = set(tmp_path.rglob("*"))
    for rows in ([(1, 1, "a")], []):
        assert_rows(upsert(spark, tmp_path, rows).read(), [(1, 1, "a")])
    assert set(tmp_path.rglob("*")) == paths_before


def test_failed_upsert_preserves_rows_and_can_be_retried_with_more_buckets(
    spark, tmp_path, monkeypatch
):
    old_rows, new_rows = (
        [(k, version, "") for k in keys]
        for version, keys in ((1, range(40)), (2, range(35, 45)))
    )
    snapshot = upsert(spark, tmp_path, old_rows, n_buckets=2)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("millrace.sources.store.write_bytes", None)
        upsert(spark, tmp_path, new_rows)
    assert_rows(snapshot.read(), old_rows)
    assert_rows(
        upsert(spark, tmp_path, new_rows, n_buckets=5).read(), old_rows[:35] + new_rows
    )
    assert len(snapshot.read().inputFiles()) == 5


def test_growing_table_is_rebucketed_and_later_upserts_reuse_buckets(spark, tmp_path):
    rows = [(k, 1, sha256(b"%d" % k).hexdigest()) for k in range(3000)]
    upsert(spark, tmp_path, rows, n_buckets=2)
    files_before = set(
        upsert(spark, tmp_path, [(-1, 1, "")], bucket_bytes=40_000).read().inputFiles()
    )
    assert 2 < len(files_before) <= 16 and all(
        local(uri).stat().st_size < 44_000 for uri in files_before
    )
    snapshot = upsert(spark, tmp_path, [(-1, 2, "")], bucket_bytes=40_000)
    assert len(files_before - set(snapshot.read().inputFiles())) == 1
    (superseded_dir,) = set(tmp_path.iterdir()) - set(
        map(Path, snapshot.folders_in_use())
    )
    for path in superseded_dir.rglob("*.parquet"):
        path.write_bytes(b"damaged on purpose")
    assert_rows(snapshot.read(), [*rows, (-1, 2, "")])


def test_bigint_keys_match_int_keys_and_lookup_prunes_buckets(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path), KEYED_SCHEMA, ["k"], "version")
    keys_df = create_small_dataframe(
        spark, [(7, "a"), (7, "b"), (None, "c"), (-5, "d")], "k bigint, value string"
    )
    assert_rows(snapshot.lookup(keys_df), [])
    snapshot.upsert(
        create_small_dataframe(
            spark, [(k, 1, "old") for k in (None, *range(200))], KEYED_SCHEMA
        )
    )
    snapshot.upsert(
        create_small_dataframe(
            spark, [("new", 7, 2)], "value string, k bigint, version bigint"
        )
    )
    result_df = snapshot.lookup(keys_df)
    assert_rows(result_df, [(7, 2, "new"), (None, 1, "old")])
    assert (
        sum("_bucket=" in uri for uri in result_df.inputFiles()) <= 3
        and snapshot.read().count() == 201
    )


def test_reloading_file_replaces_its_rows(spark, tmp_path):
    file_loads = FileLoads(spark, str(tmp_path))

    def load(file_paths, rows):
        file_loads.load(
            create_small_dataframe(spark, zip(file_paths), "file_path string"),
            {"t": create_small_dataframe(spark, rows, "file_path string, v int")},
        )

    load("abc", [("a", 1), ("a", 1), ("b", 2), ("c", 3)])
    load("bcd", [("b", 20), ("d", 40)])
    assert_rows(file_loads.read("t"), [("a", 1), ("a", 1), ("b", 20), ("d", 40)])
    assert_rows(file_loads.read(FileLoads.FILES), zip("abcd"))
