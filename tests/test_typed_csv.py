"""Tests for CSV conversion with per-file schema inference. Some files and lines are intentionally malformed."""

import json

import pandas as pd
import pyarrow as pa
import pytest

from millrace.plans.conversion import convert_csv_files
from millrace.sources import typed_csv
from millrace.sources.store import load_table
from millrace.sources.typed_csv import TYPED_FORMATS, TypedFiles
from tests.support import INF, assert_rows, write_tree

EDGE_CASE_CSV = "\n".join(
    [
        'when;"a;b";n;N;huge;gaps;odd;blank',
        '2025-03-09 02:30:00;"say ""é""";+007;9223372036854775807;9223372036854775808;1;1e999;',
        "too;short",
        ";Infinity;-0;-9223372036854775808;1;;.5;",
    ]
)
EXPECTED_COLUMN_VALUES = {
    "when": ["2025-03-09 02:30:00", None],
    "a;b": ['say "é"', "Infinity"],
    "n": [7, 0],
    "N": [2**63 - 1, -(2**63)],
    "huge": [2.0**63, 1.0],
    "gaps": [1.0, None],
    "odd": [INF, 0.5],
    "blank": pa.nulls(2, pa.float64()),
}


@pytest.mark.parametrize("format_name", TYPED_FORMATS)
def test_conversion_preserves_per_file_schema_and_values(spark, tmp_path, format_name):
    files = {"_tricky 100%.csv": EDGE_CASE_CSV, "header.csv": "x", "empty.csv": ""}
    files |= {"twice.csv": "a;a\n1;2", "gap.csv": "a;\n1;2"}
    profile = convert_csv_files(
        spark, write_tree(tmp_path / "in", files), f"{tmp_path}/out", ";", format_name
    )
    (output_file,) = (tmp_path / "out").glob(f"0*/_tricky*.{format_name}")
    assert TYPED_FORMATS[format_name].decode(output_file.read_bytes()) == pa.table(
        EXPECTED_COLUMN_VALUES
    )
    expected_profile = [
        ("header.csv", 0, "x", "string", 0, 0, None, None, None),
        ("_tricky 100%.csv", 1, "a;b", "string", 2, 0, None, "Infinity", 'say "é"'),
        ("_tricky 100%.csv", 2, "n", "integer", 2, 0, 7.0, None, None),
        ("_tricky 100%.csv", 7, "blank", "double", 2, 2, None, None, None),
    ]
    assert_rows(
        profile.where("column_name IN ('x', 'a;b', 'n', 'blank')"), expected_profile
    )
    expected_rejected = [
        ("_tricky 100%.csv", 2),
        ("empty.csv", None),
        ("twice.csv", None),
        ("gap.csv", None),
    ]
    assert_rows(
        load_table(spark, f"{tmp_path}/out/rejected").drop("problem"), expected_rejected
    )


def test_rejects_format_without_string_support(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown format 'npy'"):
        convert_csv_files(spark, str(tmp_path), str(tmp_path), ",", "npy")


def test_writer_receives_size_bounded_arrow_batches(spark, tmp_path, monkeypatch):
    batch_sizes = []

    def record_batch_sizes(df, _):
        sizes_df = df.mapInArrow(
            lambda batches: (
                pa.record_batch({"n": [batch.nbytes]}) for batch in batches
            ),
            "n long",
        )
        batch_sizes.extend(row.n for row in sizes_df.collect())

    monkeypatch.setattr(typed_csv, "for_each_partition", record_batch_sizes)
    parts = spark.range(96, numPartitions=8).selectExpr(
        "array(array(id || repeat(' ', 1 << 20))) AS records"
    )
    TypedFiles(parts, parts.limit(0)).write("json", str(tmp_path))
    assert sum(batch_sizes) > 96 << 20 and max(batch_sizes) < 6 << 20
