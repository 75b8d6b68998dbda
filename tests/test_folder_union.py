"""Tests for merging files from other tools: every file and column is either converted or reported as rejected.

Some input files are deliberately corrupt.
"""

import io
from datetime import UTC, date, datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace.plans.conversion import convert_folder, merge_parquet_folder
from millrace.sources.codecs import encode_feather, encode_parquet
from millrace.sources.files import list_files
from millrace.sources.self_describing import read_with_merged_schema
from millrace.sources.store import get_current_version_path, load_table
from millrace.sources.untrusted import open_folder
from tests.support import (
    NAN,
    PRESS_HEADER,
    VALID_READING,
    assert_rows,
    make_press_csv_line,
    write_tree,
)


def parquet(columns: dict, **options) -> bytes:
    sink = io.BytesIO()
    pq.write_table(pa.table(columns), sink, **options)
    return sink.getvalue()


def assert_rejected(rejected_df, expected: dict) -> None:
    """Assert that exactly these paths or ``(path, line_no)`` pairs were rejected, with reasons containing the given text."""
    reasons = {
        (path, line_no) if line_no else path: reason
        for path, line_no, reason in rejected_df.collect()
    }
    assert reasons.keys() == expected.keys()
    assert all(
        substring in reasons[location] for location, substring in expected.items()
    ), reasons


@pytest.mark.parametrize(
    ("format_name", "encode"),
    [("parquet", encode_parquet), ("feather", encode_feather)],
)
def test_no_columns_or_files_are_silently_dropped(spark, tmp_path, format_name, encode):
    tables = {
        "a": {"a": [1, 2]},
        "b": {"b": ["x", ""], "A": [3, None]},
        "_c": {"a": [4]},
        "deep/.d": {"c": [NAN]},
    }
    files = {
        f"{name}.{format_name}": encode(pa.table(columns))
        for name, columns in tables.items()
    }
    files |= {
        "no suffix": files[f"a.{format_name}"],
        "cut": files[f"b.{format_name}"][:200],
        "empty": b"",
    }
    uncommitted_paths = "_temporary/0/attempt", f"_drafts-{'0' * 32}/attempt"
    files |= {"_SUCCESS": b"", ".a.crc": b"crc"} | dict.fromkeys(
        uncommitted_paths, files[f"a.{format_name}"]
    )
    df = convert_folder(
        spark,
        write_tree(tmp_path / "in", files),
        format_name,
        f"{tmp_path}/out",
        "parquet",
    )
    expected = [
        *((a, None, None) for a in (1, 2, 1, 2, 4)),
        (3, "x", None),
        (None, "", None),
        (None, None, NAN),
    ]
    assert df.columns[0] == "a"
    assert_rows(df.select("a", "b", "c"), expected)
    reasons = {"cut": "", "empty": ""} | dict.fromkeys(
        uncommitted_paths, "never committed"
    )
    assert_rejected(load_table(spark, f"{tmp_path}/out/rejected"), reasons)


def test_schema_merge_widens_types_losslessly_or_rejects_file(spark, tmp_path):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 7)
    base_columns = {
        "whole": pa.array([1, 2, 3], pa.int8()),
        "real": [0.1] * 3,
        "money": [Decimal("1.5")] * 3,
        "at": [timestamp] * 3,
        "nested": [{"x": [1]}] * 3,
        "word": pa.array(["w"] * 3).dictionary_encode(),
        "never": pa.nulls(3),
    }
    wider_columns = {
        "whole": pa.array([2**32 - 1], pa.uint32()),
        "real": pa.array([0.1], pa.float32()),
        "money": [Decimal("100.25")],
        "at": pa.array([timestamp], pa.timestamp("ns")),
        "nested": [{"y": True, "x": [0.5]}],
        "word": pa.nulls(1),
    }
    files = {
        "usual": parquet(base_columns),
        "wider": parquet(wider_columns),
        "small integers": parquet({"real": [7]}),
        "huge integers": parquet({"real": [7, 2**53 + 1]}, row_group_size=1),
        "nanoseconds": parquet({"at": pa.array([1], pa.timestamp("ns"))}),
        "text": parquet({"whole": ["7"]}),
        "days": parquet({"whole": [date(2025, 1, 1)]}),
        "rounded money": parquet({"money": [0.1]}),
        "twice": parquet({"word": ["a"], "WORD": ["b"]}),
    }
    df = merge_parquet_folder(
        spark, write_tree(tmp_path / "in", files), f"{tmp_path}/out"
    )
    expected = [
        (int_value, 0.1, Decimal("1.5"), timestamp, {"x": [1], "y": None}, "w", None)
        for int_value in (1, 2, 3)
    ]
    expected += [
        (
            2**32 - 1,
            float(np.float32(0.1)),
            Decimal("100.25"),
            timestamp,
            {"x": [0.5], "y": True},
            None,
            None,
        )
    ]
    assert_rows(df, [*expected, (None, 7.0, *[None] * 5)], tolerance=0)
    reasons = {
        "huge integers": "cannot hold",
        "nanoseconds": "cannot hold",
        "twice": "repeats",
    }
    reasons |= dict.fromkeys(["text", "days", "rounded money"], "cannot be united")
    assert_rejected(load_table(spark, f"{tmp_path}/out/rejected"), reasons)
    output_path = get_current_version_path(spark, f"{tmp_path}/out")
    assert (
        spark.read.option("mergeSchema", True).parquet(output_path).schema == df.schema
    )


def test_large_file_is_split_across_partitions_and_corrupt_pages_reject_entire_file(
    spark, tmp_path
):
    valid_bytes = parquet(
        {"n": range(40_000)}, row_group_size=1000, write_page_checksum=True
    )
    midpoint = len(valid_bytes) // 2
    input_dir = write_tree(
        tmp_path,
        {
            "sound": valid_bytes,
            "damaged": valid_bytes[:midpoint]
            + bytes(40)
            + valid_bytes[midpoint + 40 :],
        },
    )
    df, rejected_df = read_with_merged_schema(
        list_files(spark, input_dir), input_dir, "parquet", piece_bytes=20_000
    )
    assert_rows(df, zip(range(40_000)))
    assert_rows(rejected_df.select("file_path"), [("damaged",)])
    assert df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_spark_partitioned_table_preserves_partition_columns_and_timestamps(
    spark, tmp_path
):
    rows = [
        (datetime(2025, 3, 9, 6, tzinfo=UTC), code) for code in ("007", "a/b", None)
    ]
    spark.createDataFrame(rows, "at timestamp, code string").write.partitionBy(
        "code"
    ).parquet(f"{tmp_path}/in")
    df, rejected_df = open_folder(spark, f"{tmp_path}/in", "parquet")
    assert_rows(df, rows)
    assert_rejected(rejected_df, {})


def test_open_folder_raises_when_no_file_is_readable(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no readable parquet"):
        open_folder(spark, write_tree(tmp_path, {"a.parquet": "text"}), "parquet")


def test_csv_union_by_name_preserves_timestamps_and_strings(spark, tmp_path):
    files = {
        "big.csv": "\n".join(
            [
                PRESS_HEADER,
                *[make_press_csv_line()] * 1000,
                make_press_csv_line(pressure="high"),
                "1,2",
            ]
        ),
        "_other.csv": 'note,PRESS_ID\n"a, b",9223372036854775807',
        "only a header.csv": "note",
        "only that header again.csv": "note",
        "twice.csv": "a,A\n1,2",
        "empty.csv": "",
        "big.CSV": PRESS_HEADER,
        "old/big.csv": PRESS_HEADER,
    }
    df = convert_folder(
        spark, write_tree(tmp_path / "in", files), "csv", f"{tmp_path}/out", "parquet"
    )
    assert {
        ("timestamp", "timestamp_ntz"),
        ("press_id", "bigint"),
        ("pressure", "double"),
    } < set(df.dtypes)
    expected = [(*VALID_READING.values(), None)] * 1000 + [
        (None, 2**63 - 1, *[None] * 17, "a, b")
    ]
    assert_rows(df.select(*PRESS_HEADER.split(","), "note"), expected)
    reasons = {
        ("big.csv", 1001): "does not fit",
        ("big.csv", 1002): "number of fields",
        "twice.csv": "repeats",
    }
    reasons |= {
        "empty.csv": "empty",
        "big.CSV": "not a .csv",
        "old/big.csv": "folder itself",
    }
    assert_rejected(load_table(spark, f"{tmp_path}/out/rejected"), reasons)


def test_npy_column_count_comes_from_schema_or_majority_of_rows(spark, tmp_path):
    for name, shape in {"long": (5, 1), "wide": (1, 2), "wide too": (0, 2)}.items():
        np.save(tmp_path / name, np.ones(shape))
    df, rejected_df = open_folder(spark, str(tmp_path), "npy")
    assert_rows(df, [(1.0,)] * 5)
    assert_rejected(rejected_df, {"wide.npy": "shape", "wide too.npy": "shape"})
    df, rejected_df = open_folder(
        spark, str(tmp_path), "npy", layout="x double, y double"
    )
    assert_rows(df.select("x", "y"), [(1.0, 1.0)])
    assert_rejected(rejected_df, {"long.npy": "shape"})


def test_large_npy_file_is_split_across_partitions(spark, tmp_path):
    np.save(
        tmp_path / "by column", np.arange(1_200_000, dtype=np.float32).reshape(2, -1).T
    )
    df, _ = read_with_merged_schema(
        list_files(spark, str(tmp_path)), str(tmp_path), "npy", piece_bytes=1 << 20
    )
    agg_exprs = (
        "count(DISTINCT col_0)",
        "every(col_1 = col_0 + 600000)",
        "count(DISTINCT task) > 1",
    )
    assert_rows(
        df.selectExpr("*", "spark_partition_id() AS task").selectExpr(*agg_exprs),
        [(600_000, True, True)],
    )
