"""Tests that streaming results match batch results regardless of arrival order, restarts and replays."""

import random

import pytest

from millrace import wine
from millrace.operators.training_runs import (
    get_latest_evaluations,
    early_stopping,
    filter_evaluations,
)
from millrace.plans.scoring import load_wine_forest
from millrace.sources.store import Parts
from millrace.sources.tables import SCHEMAS, stream_folder
from millrace.streaming import datasets, monitoring, monitoring_sql
from millrace.streaming.early_stopping import track_run_statuses
from millrace.streaming.job import create_update_job
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    make_stored_file_rows,
    stored_rows,
    write_parquet_rows,
)


def delete_last_checkpoint_commit(output_dir):
    """Simulate a crash after a micro-batch's output is written but before it is committed to the checkpoint."""
    last_commit = max(
        (output_dir / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_stream_in_three_stages(spark, tmp_path, data_dir, table_name, build_job):
    rows = stored_rows(data_dir, table_name)
    random.Random(0).shuffle(rows)
    for stage in range(3):
        write_parquet_rows(
            tmp_path / "in" / f"{stage}.parquet", table_name, rows[stage::3]
        )
        result_df = build_job(
            stream_folder(spark, f"{tmp_path}/in", SCHEMAS[table_name]),
            f"{tmp_path}/out",
        ).catch_up()
        if stage == 1:
            delete_last_checkpoint_commit(tmp_path / "out")
    return result_df


def test_stream_scoring_quarantines_incomplete_samples(spark, tmp_path, data_dir):
    def build_job(samples_stream, output_dir):
        return monitoring.score_sample_stream(
            samples_stream, load_wine_forest(spark, data_dir), wine.FEATURES, output_dir
        )

    output_df = run_stream_in_three_stages(
        spark, tmp_path, data_dir, "wine_samples", build_job
    )
    scored_df = output_df.filter("status = 'scored'").select("sample_id", "prediction")
    assert_matches_sql(scored_df, monitoring_sql.STREAM_WINE_SCORING, data_dir)
    assert (
        output_df.count()
        == len(stored_rows(data_dir, "wine_samples"))
        > scored_df.count()
    )


def test_late_epoch_retracts_early_stop_while_query_is_running(spark, tmp_path):
    def write_log_file(file_name, losses):
        rows = [
            {
                "log_id": epoch_no,
                "run_id": 1,
                "phase": "eval",
                "epoch_no": epoch_no,
                "loss": loss,
            }
            for epoch_no, loss in losses.items()
        ]
        write_parquet_rows(tmp_path / "in" / f"_{file_name}", "training_log", rows)
        (tmp_path / "in" / f"_{file_name}").rename(tmp_path / "in" / file_name)

    write_log_file("first.parquet", {0: 5.0, 1: 6.0, 3: 6.0, 4: 6.0})
    job = monitoring.monitor_runs(
        stream_folder(spark, f"{tmp_path}/in", SCHEMAS["training_log"]),
        f"{tmp_path}/out",
    )
    query = job.follow("100 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows(job.result(), [(1, 4, 0, 5.0)])
        write_log_file("late.parquet", {2: 1.0})
        query.processAllAvailable()
        assert_rows(job.result(), [(1, None, 2, 1.0)])
    finally:
        query.stop()


def test_shards_are_consumed_incrementally_across_restart(spark, tmp_path):
    spark.range(240, numPartitions=24).write.parquet(f"{tmp_path}/shards")

    def build_job():
        return datasets.consume_shards(
            spark,
            f"{tmp_path}/shards",
            "id bigint",
            f"{tmp_path}/out",
            files_per_batch=3,
        )

    assert 0 < build_job().catch_up(stop_after_batches=1).count() < 240
    assert_rows(build_job().catch_up(), zip(range(240)))


def test_pairing_preserves_image_bytes_and_evicts_completed_stems_from_state(
    spark, tmp_path
):
    # Dummy file contents are sufficient because image bytes are not validated.
    first_batch = {
        "images/a.png": b"\x00\xff",
        "labels/b.txt": "7",
        "images/bad.png": "x",
        "images/waits.png": "w",
    }
    second_batch = {"labels/a.txt": " 03", "images/b.png": "", "labels/bad.txt": "cat"}
    for batch_no, files in enumerate([first_batch, second_batch]):
        write_parquet_rows(
            tmp_path / "in" / f"{batch_no}.parquet",
            "stored_files",
            make_stored_file_rows(files),
        )
        files_stream = stream_folder(spark, f"{tmp_path}/in", SCHEMAS["stored_files"])
        samples_df = datasets.pair_image_label_stream(
            files_stream, f"{tmp_path}/out"
        ).catch_up()
    assert_rows(
        samples_df.select("stem", "class_id", "image"),
        [("a", 3, b"\x00\xff"), ("b", 7, b"")],
    )
    assert_rows(
        spark.read.format("statestore")
        .load(f"{tmp_path}/out/checkpoint")
        .select("key.stem"),
        [("waits",)],
    )


def test_late_epoch_retracts_early_stop_after_restart_using_only_state(spark, tmp_path):
    stages = [
        ({0: 5.0, 1: 6.0, 3: 6.0, 4: 6.0, 5: 0.5}, (4, 0, 5.0)),
        ({6: 0.1}, (4, 0, 5.0)),
        ({2: 1.0}, (None, 6, 0.1)),
    ]
    for stage, (losses, expected) in enumerate(stages):
        rows = [
            {
                "log_id": 1,
                "run_id": 1,
                "phase": "eval",
                "epoch_no": epoch_no,
                "loss": loss,
            }
            for epoch_no, loss in losses.items()
        ]
        write_parquet_rows(tmp_path / "in" / f"{stage}.parquet", "training_log", rows)
        log_stream = stream_folder(spark, f"{tmp_path}/in", SCHEMAS["training_log"])
        assert_rows(
            monitoring.monitor_runs(log_stream, f"{tmp_path}/out").catch_up(),
            [(1, *expected)],
        )
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "checkpoint",
        "rows",
    }
    assert Parts(spark, f"{tmp_path}/out/rows").read("run_id bigint").count() == 2


def test_runs_spanning_many_state_blocks_match_batch_result(spark, tmp_path):
    rng = random.Random(0)
    run_ids = [2**63 - 1, *range(30)]
    rows = [
        {
            "log_id": 2**62 + i,
            "run_id": rng.choice(run_ids),
            "phase": "eval",
            "epoch_no": epoch_no,
            "loss": loss,
        }
        for i in range(2500)
        for epoch_no in [rng.randrange(-5, 35)]
        for loss in [rng.choice([None, NAN, INF, -INF, 50.0, *[-epoch_no // 2] * 20])]
    ]
    rows.sort(key=lambda row: row["epoch_no"] + 30 * (row["run_id"] % 2) * rng.random())
    for batch_no in range(4):
        write_parquet_rows(
            tmp_path / "in" / f"{batch_no}.parquet",
            "training_log",
            rows[600 * batch_no :][:700],
        )
    log_stream = stream_folder(
        spark, f"{tmp_path}/in", SCHEMAS["training_log"], files_per_batch=1
    )
    job = create_update_job(
        track_run_statuses(filter_evaluations(log_stream), 4, epochs_per_block=4),
        ["run_id"],
        f"{tmp_path}/out",
        True,
    )
    losses_df = get_latest_evaluations(
        filter_evaluations(spark.read.parquet(f"{tmp_path}/in"))
    )
    assert_rows(job.catch_up(), early_stopping(losses_df, 4).collect())
