"""End-to-end tests for the CLI commands, using real input and output directories."""

import pytest

from millrace import wine
from millrace.cli import main
from millrace.plans.retrieval_sql import VECTOR_COLLECTION_UPSERT
from millrace.sources.store import FileLoads, load_table
from tests.support import (
    PRESS_HEADER,
    assert_rows,
    make_press_csv_line,
    run_sql,
    stored_rows,
    write_tree,
)


@pytest.fixture(scope="module")
def bucket(spark, small_dir, tmp_path_factory):
    """Write the ``stored_files`` table to disk as a directory tree and return its path."""
    files = {
        file["file_path"]: file["payload"]
        for file in stored_rows(small_dir, "stored_files")
    }
    return write_tree(tmp_path_factory.mktemp("bucket"), files)


@pytest.fixture
def run(bucket, small_dir, tmp_path, capsys):
    def run_command(line: str, status: int = 0) -> str:
        assert (
            main(line.format(bucket=bucket, tables=small_dir, out=tmp_path).split())
            == status
        )
        return capsys.readouterr().out

    return run_command


def test_annotated_files_pass_audit(spark, run, tmp_path):
    run("annotate {bucket}/press {out}/labelled")
    assert "n_incorrect" in run("audit {out}/labelled/annotated {out}/wrong --csv")
    run("load-press {bucket}/press {out}/loaded")
    n_records = FileLoads(spark, f"{tmp_path}/labelled/review").read("records").count()
    assert load_table(spark, f"{tmp_path}/wrong").isEmpty()
    assert (
        FileLoads(spark, f"{tmp_path}/loaded").read("readings").count() == n_records > 0
    )


def test_repaired_labels_pass_audit(spark, run, tmp_path):
    run("repair {tables}/reviewed_readings.parquet {out}/repaired")
    run("audit {out}/repaired {out}/wrong")
    assert load_table(spark, f"{tmp_path}/wrong").isEmpty()


def test_watch_press_processes_each_file_once(spark, run, tmp_path):
    write_tree(
        tmp_path / "in",
        {"_c.csv": PRESS_HEADER, ".d.csv": PRESS_HEADER, "empty.csv": ""},
    )
    for name, temperature in (("a 1.csv", 150), ("b.csv", 50)):
        write_tree(
            tmp_path / "in",
            {name: f"{PRESS_HEADER}\n{make_press_csv_line(temperature=temperature)}"},
        )
        run("watch-press {out}/in {out}/watched")
    result_df = spark.read.parquet(f"{tmp_path}/watched/rows").select(
        "file_path", "context"
    )
    assert_rows(result_df, [("a 1.csv", "Overheating"), ("b.csv", "")])
    skipped_df = load_table(spark, f"{tmp_path}/watched/passed-over")
    assert_rows(skipped_df.select("file_path"), zip(["_c.csv", ".d.csv", "empty.csv"]))


def test_manifest_lists_all_files_recursively(spark, run, tmp_path, small_dir):
    run("manifest {bucket}/press {out}/manifest")
    run("manifest {bucket} {out}/manifest")
    expected = [
        (file["file_path"], len(file["payload"]))
        for file in stored_rows(small_dir, "stored_files")
    ]
    assert_rows(
        load_table(spark, f"{tmp_path}/manifest").select("file_path", "size_bytes"),
        expected,
    )
    assert "true" in run("verify {bucket} {out}/manifest {out}/check --strict")
    run("verify {bucket}/press {out}/manifest {out}/check --strict", status=1)


def test_image_export_pack_fetch_and_serve(spark, run, tmp_path):
    run("export-images {bucket} {out}/export")
    run("pack-images {out}/export {out}/shards --samples-per-shard 20 --strict")
    assert "true" in run("fetch-sample {out}/shards 42")
    assert "read_no" in run("serve-shards {out}/shards {out}/served")
    spark.range(3).toDF("sample_no").write.parquet(f"{tmp_path}/requests")
    assert (
        run("fetch-samples {out}/shards {out}/requests {out}/fetched").count("true")
        == 3
    )


def test_table_round_trips_through_single_file(spark, run, tmp_path, small_dir):
    run(
        "save-file {tables}/wine_samples.parquet feather {out}/wine.feather --order-by sample_id"
    )
    run("load-file {out}/wine.feather {out}/loaded")
    ids = sorted(row["sample_id"] for row in stored_rows(small_dir, "wine_samples"))
    assert_rows(
        load_table(spark, f"{tmp_path}/loaded").select("row_no", "sample_id"),
        enumerate(ids),
    )


def test_upserted_vectors_are_fetched_by_key(spark, run, tmp_path, small_dir):
    output = run("upsert-vectors {tables}/vector_updates.parquet {out}/collection")
    assert "current" in output and "missing" not in output
    run("fetch-vectors {out}/collection {tables}/vector_updates.parquet {out}/fetched")
    expected = run_sql(VECTOR_COLLECTION_UPSERT, small_dir).to_pydict()
    assert_rows(load_table(spark, f"{tmp_path}/fetched"), zip(*expected.values()))


def test_forest_tune_predict_and_explain(spark, run, tmp_path):
    (tmp_path / "search.json").write_text(
        '{"n_trees": [2, 4], "max_depth": [3], "max_seconds": 3600}'
    )
    run("tune {bucket}/wine {out}/study --csv --config {out}/search.json")
    run("predict {out}/study/best {tables}/wine_samples.parquet {out}/scored")
    run("explain {out}/study/forest {bucket}/wine {out}/own --csv --n 3")
    run(
        "explain {tables}/forest_trees.parquet {tables}/wine_samples.parquet {out}/saved --n 3"
    )
    assert (
        load_table(spark, f"{tmp_path}/scored")
        .filter("prediction BETWEEN 3 AND 8")
        .count()
        > 100
    )
    assert load_table(spark, f"{tmp_path}/saved/ranking").count() == 66


@pytest.mark.parametrize(
    "line, shown",
    [
        ("load-wine {bucket}/wine {out}", "accepted"),
        ("check-wine {bucket}/wine {out}", "columns_in_order"),
        ("convert {tables}/wine_samples.parquet feather {out}", "alcohol"),
        ("synthesize {tables}/model_replies.parquet {out}", "record_no"),
        (
            "search {tables}/press_readings.parquet {tables}/search_queries.parquet {out} --k 2 --stand-in",
            "distance",
        ),
        (
            "search {tables}/press_readings.parquet {tables}/search_queries.parquet {out} --index --stand-in",
            "distance",
        ),
        ("convert {bucket}/matrix parquet {out} --source-format npy", "col_99"),
        ("convert {bucket}/press jsonl {out} --source-format csv", "timestamp"),
        ("convert-each {bucket}/wine json {out} --separator ;", "column_type"),
        ("decode-images {bucket}/images {out}", "n_channels"),
        ("export-model {tables}/forest_trees.parquet {out}", "subfolder"),
        ("baseline {tables}/wine_samples.parquet {out} --batch-size 7", "prediction"),
        ("train-linear {tables}/wine_samples.parquet {out}", "mean_batch_seconds"),
        ("train-pairs {tables}/sentence_pairs.parquet {out} --stand-in", "f1"),
        ("judge-chat {tables}/chat_calls.parquet {out}", "all_passed"),
    ],
    ids=lambda text: text.split()[0],
)
def test_commands_print_results(run, line, shown):
    assert shown in run(line)


MODEL_COMMANDS = [
    "complete {tables}/chat_calls.parquet {out}",
    "complete {tables}/conversations.parquet {out} --turns",
    "test-chat {tables}/chat_calls.parquet {out}",
    "generate {out} --count 3",
]


@pytest.mark.parametrize("line", MODEL_COMMANDS)
def test_model_commands_resume_from_output_dir(run, tmp_path, line):
    first_output = run(f"{line} --stand-in")
    result_files = set(tmp_path.rglob("[0-9]-*.parquet"))
    assert run(f"{line} --stand-in").count("\n") == first_output.count("\n")
    assert set(tmp_path.rglob("[0-9]-*.parquet")) == result_files != set()


@pytest.mark.parametrize(
    "line", [*MODEL_COMMANDS, "search a b {out}", "train-pairs a {out}"]
)
def test_commands_do_not_fall_back_to_stub_model(run, tmp_path, line):
    run(line, status=1)
    assert not list(tmp_path.iterdir())


def test_failed_quality_gate_sets_exit_status(run):
    run("judge-chat {tables}/chat_calls.parquet {out} --strict", status=1)


def test_experiment_fails_when_label_column_is_missing(run, tmp_path):
    write_tree(
        tmp_path / "in",
        {"lab.csv": ";".join(wine.HEADER[:-1]) + "\n" + ";".join("1" * 11)},
    )
    run("experiment {out}/in {out}/runs --csv", status=1)
