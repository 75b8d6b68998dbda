"""Test helpers for comparing DataFrames and building small test datasets."""

import math
import struct
import zlib
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from millrace.runtime import arrow_schema, to_struct_type
from millrace.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf

# A synthetic reading that triggers no rules.
VALID_READING = {
    "reading_ts": datetime(2025, 3, 9, 2, 30),
    "press_id": 7,
    "temperature": 80.0,
    "pressure": 160.5,
    "vibration_x": 0.1,
    "vibration_y": 0.05,
    "vibration_z": 0.15,
    "rotation_speed": 1400,
    "motor_current": 11.5,
    "oil_level": 7.0,
    "humidity": 40,
    "ambient_temperature": 20.5,
    "noise_level": 60,
    "tablet_weight": 1.0,
    "tablet_thickness": 3.0,
    "tablet_hardness": 70.25,
    "tooling_wear": 0.04,
    "tablet_output": 140,
    "production_rate": 240,
}


def _sort_key(value):
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if value is None:
        return (0, 0)
    return (2, 0) if value != value else (1, value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return (actual != actual and expected != expected) or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return False


def to_tuples(table: pa.Table) -> list[tuple]:
    """Return the rows of an Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows(df, expected, tolerance: float = 1e-9) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order. NaN equals NaN, but not null."""
    actual, expected = to_tuples(df.toArrow()), list(expected)
    assert len(actual) == len(expected), (actual[:20], expected[:20])
    first_column_is_key = len({repr(row[0]) for row in expected}) == len(
        {repr(row) for row in expected}
    )
    key_fn = (lambda row: _sort_key(row[0])) if first_column_is_key else _sort_key
    for actual_row, expected_row in zip(
        sorted(actual, key=key_fn), sorted(expected, key=key_fn), strict=True
    ):
        assert _values_match(actual_row, expected_row, tolerance), (
            actual_row,
            expected_row,
        )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql: str, data_dir: str, tolerance: float = 1e-9) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_rows(df, to_tuples(expected), tolerance)


def stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of a sample table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_table_df(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame with the named table's schema. Columns omitted from a row are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, arrow_schema(SCHEMAS[table_name])),
        to_struct_type(SCHEMAS[table_name]),
    )


def write_parquet_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(SCHEMAS[table_name])), path)


def create_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table to ``data_dir`` as a Parquet file and return the directory path."""
    for table_name, rows in tables.items():
        write_parquet_rows(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def make_stored_file_rows(files: dict[str, bytes | str]) -> list[dict]:
    """Build ``stored_files`` rows from a mapping of file paths to contents."""
    return [
        {
            "file_path": path,
            "modified_at": datetime(2025, 3, 1),
            "payload": content.encode() if isinstance(content, str) else content,
        }
        for path, content in files.items()
    ]


def write_tree(root_dir: Path, files: dict[str, bytes | str]) -> str:
    """Write the files under ``root_dir`` and return the directory path."""
    for file in make_stored_file_rows(files):
        path = root_dir / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["payload"])
    return str(root_dir)


def make_press_csv_line(**overrides) -> str:
    """Format ``VALID_READING`` as a CSV line, applying any field overrides."""
    return ",".join(str(value) for value in (VALID_READING | overrides).values())


PRESS_HEADER = ",".join(["timestamp", *list(VALID_READING)[1:]])


def _png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def predict_png_filter(filter_type: int, left: int, above: int, upper_left: int) -> int:
    """Return the predicted byte for a filter type, as defined by the PNG specification."""
    paeth = min(
        (left, above, upper_left),
        key=lambda value: abs(left + above - upper_left - value),
    )
    return (0, left, above, (left + above) // 2, paeth)[filter_type]


def _apply_png_filters(image: np.ndarray) -> bytes:
    padded = np.pad(image.astype(int), ((1, 0), (1, 0), (0, 0)))
    scanlines = bytearray()
    for y in range(len(image) if image.size else 0):
        scanlines.append(y % 5)
        for x, channel in np.ndindex(image.shape[1:]):
            predicted = predict_png_filter(
                y % 5,
                padded[y + 1, x, channel],
                padded[y, x + 1, channel],
                padded[y, x, channel],
            )
            scanlines.append((padded[y + 1, x + 1, channel] - predicted) % 256)
    return bytes(scanlines)


def png(
    image: np.ndarray,
    interlaced: bool = False,
    colour_type: int = 2,
    rows: bytes | None = None,
    bits: int = 8,
) -> bytes:
    """Encode a ``[row, column, channel]`` byte array as a PNG, using every filter type and two IDAT chunks."""
    passes = [image]
    if interlaced:
        passes = [
            image[::8, ::8],
            image[::8, 4::8],
            image[4::8, ::4],
            image[::4, 2::4],
            image[2::4, ::2],
        ]
        passes += [image[::2, 1::2], image[1::2]]
    data = zlib.compress(
        b"".join(map(_apply_png_filters, passes)) if rows is None else rows
    )
    header = struct.pack(
        ">IIBBBBB", image.shape[1], image.shape[0], bits, colour_type, 0, 0, interlaced
    )
    chunks = [
        (b"IHDR", header),
        (b"tEXt", b"Title\0test"),
        (b"IDAT", data[:5]),
        (b"IDAT", data[5:]),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        _png_chunk(chunk_type, body) for chunk_type, body in chunks
    )
