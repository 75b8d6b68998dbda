"""Tests for lossless file format round trips and quarantining of corrupt files."""

import hashlib
import io
import json
import tracemalloc
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.feather
import pytest

from millrace.operators.validation import CheckFailed
from millrace.plans import conversion, ingest, scoring
from millrace.runtime import create_small_dataframe
from millrace.sources.files import (
    decode_files,
    compute_folder_checksums,
    read_files,
    write_files,
)
from millrace.sources.store import load_table
from tests.support import (
    INF,
    NAN,
    assert_rows,
    make_stored_file_rows,
    stored_rows,
    make_table_df,
    write_tree,
)

MIXED_SCHEMA = "no bigint, at timestamp_ntz, x double, `free text` string"
# Synthetic strings that exercise CSV quoting and escaping.
EDGE_CASE_STRINGS = [
    'a,"b"',
    "back\\slash\\",
    '\\"',
    " padded\t",
    "two\nlines",
    "cr\rlf\r\n",
    "\n",
    '"',
    "#1",
    "ü😀",
    "null",
    "\r",
]
MIXED_ROWS = [
    (
        2**63 - 1 - i,
        datetime(2025, 3, 9, 2, 30, 0, 7 * i),
        (0.1 + 0.2) * 10.0 ** (30 * i - 170),
        text,
    )
    for i, text in enumerate(EDGE_CASE_STRINGS)
] + [(1, None, None, None)]


@pytest.mark.parametrize("format_name", ["csv", "parquet", "jsonl", "feather"])
def test_round_trip_preserves_mixed_types(spark, tmp_path, format_name):
    df = create_small_dataframe(spark, MIXED_ROWS, MIXED_SCHEMA)
    for input_df in (df, df.coalesce(1)):
        assert_rows(
            conversion.round_trip(input_df, format_name, str(tmp_path / "a ü")),
            MIXED_ROWS,
            tolerance=0,
        )


@pytest.mark.parametrize(
    "format_name, returned",
    [
        ("feather", (NAN, INF, None)),
        ("csv", (None, INF, None)),
        ("jsonl", (None, None, None)),
    ],
)
def test_round_trip_of_non_finite_values(spark, tmp_path, format_name, returned):
    df = create_small_dataframe(
        spark, [(NAN, INF, None)], "a double, b double, c double"
    )
    assert_rows(conversion.round_trip(df, format_name, str(tmp_path)), [returned])


def _to_npy_bytes(matrix: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, matrix)
    return buffer.getvalue()


def test_matrix_scan_and_inference_match_numpy(spark, data_dir):
    rows = []
    for file in stored_rows(data_dir, "stored_files"):
        if file["file_path"].startswith("matrix/"):
            try:
                matrix = np.load(io.BytesIO(file["payload"]))
            except ValueError:
                continue
            rows += [
                (file["file_path"], row_no, row)
                for row_no, row in enumerate(matrix.tolist())
                if len(row) == 100
            ]
    assert_rows(ingest.npy_matrix_scan(spark, data_dir), rows, tolerance=0)
    scores = [
        (path, row_no, sum(row[::2]) - sum(row[1::2])) for path, row_no, row in rows
    ]
    expected = [
        (
            path,
            row_no,
            *((score, int(score > 0)) if np.isfinite(score) else (None, None)),
        )
        for path, row_no, score in scores
    ]
    assert_rows(scoring.matrix_batch_inference(spark, data_dir), expected)


def test_folder_listing_includes_hidden_and_empty_files(spark, tmp_path):
    files = {
        "empty": b"",
        "_hidden": b"1",
        ".dot": b"2",
        "a b/%20/ü.gz": b"not gzip",
        "a b/crlf.txt": b"x\r\n",
    }
    folder = write_tree(tmp_path / "data set", files)
    (tmp_path / "data set" / "nothing").mkdir()
    expected = [
        (path, len(content), hashlib.md5(content).hexdigest())
        for path, content in files.items()
    ]
    assert_rows(compute_folder_checksums(spark, folder), expected)
    assert_rows(
        read_files(spark, folder).drop("modified_at"),
        [item for item in files.items() if "/" not in item[0]],
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="leads out"):
        write_files(
            make_table_df(
                spark, "stored_files", make_stored_file_rows({"../escape": "x"})
            ),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "escape").exists()


def test_each_file_is_decoded_once(spark, tmp_path):
    log_path = tmp_path / "decoded"

    def decode(payload):
        with open(log_path, "ab") as log_file:
            log_file.write(payload)
        return pyarrow.table({"n": [int(payload)]})

    files_df = make_table_df(
        spark, "stored_files", make_stored_file_rows({name: name for name in "12x"})
    )
    valid_df = ingest.quarantine_unreadable_files(
        decode_files(files_df, decode, "n bigint"), f"{tmp_path}/rejected"
    )
    assert_rows(valid_df, [("1", 1), ("2", 2)])
    assert_rows(load_table(spark, f"{tmp_path}/rejected").select("file_path"), [("x",)])
    assert sorted(log_path.read_text()) == list("12x")


def test_decode_task_memory_is_bounded(spark):
    def measure_peak_memory(payload):
        if payload.startswith(b"0"):
            tracemalloc.start()
        peak = tracemalloc.get_traced_memory()[1]
        if payload.startswith(b"119"):
            tracemalloc.stop()
        return pyarrow.table({"peak": [peak]})

    files_df = spark.range(120, numPartitions=1).selectExpr(
        "string(id) AS file_path", "binary(id || repeat(' ', 1 << 20)) AS payload"
    )
    peaks = [
        row.peak
        for row in decode_files(files_df, measure_peak_memory, "peak bigint")
        .stored()
        .rows.collect()
    ]
    assert len(peaks) == 120 and max(peaks) < 20 << 20


def test_large_table_is_split_into_small_json_files(spark, tmp_path):
    df = spark.range(300_000, numPartitions=1).selectExpr(
        "double(id) AS a", "sqrt(id) AS b"
    )
    result_df = conversion.round_trip(df, "json", str(tmp_path))
    assert max(path.stat().st_size for path in tmp_path.rglob("*.json")) < 8 << 20
    assert_rows(
        result_df.selectExpr("count(*)", "count(DISTINCT a)", "count_if(b = sqrt(a))"),
        [(300_000,) * 3],
    )


def test_cross_format_conversion_preserves_column_statistics(spark, odd_dir):
    rows_by_format = {
        "csv": [row[1:] for row in ingest.wine_csv_ingest(spark, odd_dir).collect()],
        "json": [row[2:] for row in ingest.column_json_scan(spark, odd_dir).collect()],
        "npy": [
            row.features for row in ingest.npy_matrix_scan(spark, odd_dir).collect()
        ],
    }
    expected = [
        (
            source,
            target,
            column_no,
            len(column),
            len(column) - len(finite),
            finite.min(),
            finite.max(),
            finite.sum(),
        )
        for source, rows in rows_by_format.items()
        for column_no, column in enumerate(np.array(rows, float).T)
        for finite in [column[np.isfinite(column)]]
        for target in conversion.NUMERIC_FORMATS
        if target != source
    ]
    assert len(expected) == 488
    assert_rows(conversion.cross_format_conversion_job(spark, odd_dir), expected)


def test_profile_of_empty_table_has_one_row_per_column(spark):
    profile_df = conversion.profile_by_position(
        create_small_dataframe(spark, [], "a double, b double")
    )
    assert_rows(
        profile_df, [(column_no, 0, 0, None, None, None) for column_no in range(2)]
    )


def test_convert_folder_chains_through_source_formats(spark, tmp_path):
    # One line and one file are intentionally malformed.
    files = {
        "a.csv": "x;y z\n0.30000000000000004;\noops;1",
        "_b.csv": "x;y z\n-1e-300;7",
        "c.csv": "y;x\n1;2",
    }
    source = write_tree(tmp_path / "in", files)
    formats = ["csv", "json", "feather", "parquet", "npy", "csv"]
    for step, (source_format, target_format) in enumerate(zip(formats, formats[1:])):
        target = f"{tmp_path}/{step}"
        schema = "x double, `y z` double" if source_format == "csv" else None
        df = conversion.convert_folder(
            spark, source, source_format, target, target_format, ";", schema
        )
        assert df.columns == (
            ["col_0", "col_1"] if source_format == "npy" else ["x", "y z"]
        )
        assert_rows(df, [(0.1 + 0.2, None), (-1e-300, 7.0)], tolerance=0)
        source = target
    assert_rows(
        load_table(spark, f"{tmp_path}/0/rejected").drop("problem"),
        [("a.csv", 2), ("c.csv", None)],
    )
    for format_pair in (("pickle", "csv"), ("csv", "pickle")):
        with pytest.raises(ValueError, match="Unknown.*pickle"):
            conversion.convert_folder(
                spark, source, format_pair[0], f"{tmp_path}/never", format_pair[1]
            )


def test_verify_dataset_reports_differences_from_manifest(spark, tmp_path):
    original_dir = write_tree(
        tmp_path / "data", {"same": "1", "a/_edited": "ab", "moved": "m", "empty": ""}
    )
    ingest.write_manifest(
        compute_folder_checksums(spark, original_dir), f"{tmp_path}/manifest"
    )
    ingest.verify_dataset(
        spark, original_dir, f"{tmp_path}/manifest", f"{tmp_path}/out", strict=True
    )
    assert_rows(load_table(spark, f"{tmp_path}/out/summary"), [(0, 0, 0, 4, True)])
    modified_dir = write_tree(
        tmp_path / "later", {"same": "1", "a/_edited": "ba", ".moved": "m", "empty": ""}
    )
    mtimes = {
        path: path.stat().st_mtime_ns
        for name in ("later", "manifest")
        for path in (tmp_path / name).rglob("*")
    }
    with pytest.raises(CheckFailed):
        ingest.verify_dataset(
            spark, modified_dir, f"{tmp_path}/manifest", f"{tmp_path}/out", strict=True
        )
    differences_df = load_table(spark, f"{tmp_path}/out/differences").select(
        "file_path", "status"
    )
    assert_rows(
        differences_df,
        [("a/_edited", "modified"), ("moved", "removed"), (".moved", "added")],
    )
    assert_rows(load_table(spark, f"{tmp_path}/out/summary"), [(1, 1, 1, 2, False)])
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}
