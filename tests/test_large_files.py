"""Tests for parallel reads and writes of single-file NPY and Feather tables."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.feather
import pytest
from pyspark import TaskContext

from millrace.runtime import create_small_dataframe
from millrace.sources import large_files
from millrace.sources.large_files import FILE_FORMATS, load_file, save_file
from tests.support import INF, NAN, assert_rows, to_tuples

MATRIX = np.random.default_rng(0).normal(size=(1000, 3))


def count_read_partitions(df) -> int:
    return df.selectExpr("spark_partition_id()").distinct().count()


@pytest.mark.parametrize("is_mounted", [True, False], ids=["in place", "relayed"])
@pytest.mark.parametrize("kind", FILE_FORMATS)
def test_parallel_write_produces_single_file_readable_by_numpy_or_arrow(
    spark, tmp_path, monkeypatch, kind, is_mounted
):
    monkeypatch.setattr(large_files, "_is_mounted", lambda uri: is_mounted)
    df = create_small_dataframe(spark, MATRIX.tolist(), "a double, b double, c double")
    path = tmp_path / "a ü" / "table"
    save_file(
        df.repartitionByRange(5, "a").sortWithinPartitions("a"),
        str(path),
        kind,
        piece_cells=200,
    )
    actual = (
        pyarrow.feather.read_feather(path).to_numpy()
        if kind == "feather"
        else np.load(path)
    )
    assert actual.tobytes() == MATRIX[MATRIX[:, 0].argsort()].tobytes()
    assert kind == "feather" or np.isfortran(actual) == (kind == "npy_by_column")
    assert list(path.parent.iterdir()) == [path]


def test_feather_preserves_schema_and_missing_values(spark, tmp_path):
    rows = [
        (1, NAN, "é", datetime(2025, 3, 9, 2, 30), [1.5]),
        (None, None, None, None, None),
        (3, -INF, "", None, []),
    ]
    df = create_small_dataframe(
        spark,
        rows,
        "row_no bigint, `x.y` double, text string, at timestamp_ntz, list array<float>",
    )
    save_file(df, f"{tmp_path}/t", "feather")
    loaded_df = load_file(spark, f"{tmp_path}/t")
    assert loaded_df.dtypes == [("_row_no", "bigint"), *df.dtypes]
    assert_rows(loaded_df, [(row_no, *row) for row_no, row in enumerate(rows)])


@pytest.mark.parametrize(
    "matrix",
    [
        MATRIX,
        np.asfortranarray(MATRIX.astype(">f4")),
        MATRIX.astype("f2"),
        np.arange(1000, dtype="u2"),
        MATRIX > 0,
    ],
    ids=["by row", "by column and big-endian", "half floats", "a vector", "booleans"],
)
def test_npy_read_is_split_across_partitions(spark, tmp_path, matrix):
    np.save(tmp_path / "m.npy", matrix)
    loaded_df = load_file(spark, f"{tmp_path}/m.npy", split_bytes=matrix.nbytes // 4)
    assert_rows(loaded_df, enumerate(matrix.reshape(1000, -1).tolist()), tolerance=0)
    assert count_read_partitions(loaded_df) == 4


def test_compressed_feather_with_uneven_batches_is_split_across_partitions(
    spark, tmp_path
):
    table = pa.table(
        {
            "word": pa.array(["a", "b", None, "a"] * 250).dictionary_encode(),
            "x": MATRIX[:, 0],
        }
    )
    with pa.ipc.new_file(
        tmp_path / "t", table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        for start, stop in [(0, 1), (1, 400), (400, 410), (410, 900), (900, 1000)]:
            writer.write_table(table[start:stop])
    loaded_df = load_file(
        spark, f"{tmp_path}/t", split_bytes=(tmp_path / "t").stat().st_size // 3 + 1
    )
    assert_rows(
        loaded_df,
        [(row_no, *row) for row_no, row in enumerate(to_tuples(table))],
        tolerance=0,
    )
    assert count_read_partitions(loaded_df) == 3


@pytest.mark.parametrize("by_column", [False, True])
def test_split_beyond_4gb_offset_reads_only_its_own_range(spark, tmp_path, by_column):
    n_rows = 300_000_000
    path = tmp_path / "sparse.npy"
    matrix = np.lib.format.open_memmap(
        path, "w+", float, (n_rows, 2), fortran_order=by_column
    )
    matrix[-1] = 1.5, 2.5
    matrix.flush()
    reader = large_files._NpyReader(path.as_uri(), 1 << 20)
    *_, last_batch = reader.read(reader.partitions()[-1])
    assert last_batch.to_pylist()[-1] == {"row_no": n_rows - 1, "features": [1.5, 2.5]}


def test_load_file_rejects_invalid_type_shape_or_length(spark, tmp_path):
    for name, values in {
        "sound": MATRIX,
        "cube": np.ones((2, 2, 2)),
        "objects": np.array([[None]]),
    }.items():
        np.save(tmp_path / f"{name}.npy", values)
    pyarrow.feather.write_feather(
        pa.table({"x": MATRIX[:, 0]}), tmp_path / "sound.feather"
    )
    # Intentionally corrupt files.
    npy_bytes, feather_bytes = (
        (tmp_path / name).read_bytes() for name in ("sound.npy", "sound.feather")
    )
    for name, content in {
        "cut": npy_bytes[:-1],
        "long": npy_bytes + b"x",
        "torn": feather_bytes[:-1],
        "empty": b"",
    }.items():
        (tmp_path / name).write_bytes(content)
    expected_errors = {
        "cut": "cut off",
        "long": "goes on",
        "torn": "Arrow file",
        "empty": "neither",
        "cube.npy": "shape",
    }
    for name, message in (
        expected_errors | {"objects.npy": "plain numbers", "sound.npy": "3 columns"}
    ).items():
        with pytest.raises(ValueError, match=message):
            load_file(spark, f"{tmp_path}/{name}", names=["x"])


def inject_task_failure(df, n_failed_attempts: int):
    """Return the same rows, but fail partition 3 mid-task on its first ``n_failed_attempts`` attempts."""

    def yield_then_fail(batches):
        for batch in batches:
            yield batch
            if (
                TaskContext.get().partitionId() == 3
                and TaskContext.get().attemptNumber() < n_failed_attempts
            ):
                raise RuntimeError("broken off on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_write_is_atomic_and_survives_task_retry(spark, tmp_path):
    df = spark.range(400, numPartitions=4)
    path = f"{tmp_path}/t.npy"
    with pytest.raises(Exception, match="on purpose"):
        save_file(inject_task_failure(df, 9), path, "npy_by_row", piece_cells=30)
    assert not Path(path).exists()
    save_file(inject_task_failure(df, 1), path, "npy_by_row", piece_cells=30)
    assert np.load(path).ravel().tolist() == list(range(400))
    with pytest.raises(FileExistsError):
        save_file(df, path, "feather")
