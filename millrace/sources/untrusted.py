"""Read folders written by external tools into a table of valid rows and a table of rejected files and lines.

Every file in the folder and its subfolders is either read or reported as rejected, and the table includes every
column of the files that are read. Only marker and checksum files written by Spark and this library are skipped.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.functions.sql import any_of, columns, literal, quoted
from millrace.functions.text import TYPE_PATTERNS, matches
from millrace.runtime import materialize, to_struct_type
from millrace.sources.codecs import parse_json
from millrace.sources.delimited import (
    LINE_PROBLEM,
    fields,
    header_problem,
    parse_lines,
    read_lines,
)
from millrace.sources.files import Decoded, decode_files, fetch_files, list_tree
from millrace.sources.formats import scan_column_json, scan_matrices
from millrace.sources.self_describing import OPENERS, read_with_merged_schema
from millrace.sources.store import get_current_version_path

SOURCE_FORMATS = ("csv", "parquet", "feather", "npy", "json")
MAX_COLUMNS = 10_000

_METADATA_FILE_PATTERN = r"(.*/)?(_SUCCESS|_COMPLETE|_common_metadata|\.[^/]*\.crc)"
_UNCOMMITTED_FILE_PATTERN = "(.*/)?(_temporary|_drafts-[0-9a-f]{32})/.*"


class ReadResult(NamedTuple):
    """Valid rows, and rejections as ``file_path``, ``line_no`` (null for a whole file) and ``problem``."""

    table: DataFrame
    rejected: DataFrame


def numeric_csv(
    lines: DataFrame, types: Mapping[str, str], separator: str
) -> ReadResult:
    """Parse CSV lines as doubles, rejecting files whose header, and lines whose values, do not match ``types``."""
    positional_types = {
        f"_{position}": data_type for position, data_type in enumerate(types.values())
    }
    problem_expr = f"""CASE WHEN header != {literal(list(types))} THEN 'has another header'
        WHEN line_no > 0 AND NOT is_good THEN 'does not fit the columns: ' || line END"""
    candidates_df = lines.filter(f"(line_no = 0) != (header = {literal(list(types))})")
    parsed_df = parse_lines(candidates_df, positional_types, separator).selectExpr(
        "file_path",
        "nullif(line_no, 0) AS line_no",
        f"{problem_expr} AS problem",
        *(f"double({col_name}) AS {col_name}" for col_name in positional_types),
    )
    return _split_valid_and_rejected(parsed_df, list(types))


def _infer_csv_types(records_df: DataFrame) -> dict[str, str]:
    """Infer each column's type from the majority of its non-empty values, ordering columns by average position."""
    cells_df = records_df.selectExpr(
        "header",
        "line_no",
        "posexplode(if(line_no = 0, header, fields)) AS (position, field)",
    )
    count_exprs = {
        data_type: f"count_if(line_no > 0 AND {_typed('field', data_type)} IS NOT NULL)"
        for data_type in TYPE_PATTERNS
    }
    type_expr = """CASE WHEN 2 * timestamp_ntz > n_filled THEN 'timestamp_ntz' WHEN 2 * `double` < n_filled THEN 'string'
        WHEN `bigint` = `double` AND `bigint` > 0 THEN 'bigint' ELSE 'double' END"""
    column_stats_df = (
        cells_df.groupBy(*columns(key="lower(header[position])"))
        .agg(
            *columns(name="mode(header[position], TRUE)", place="avg(position)"),
            *columns(n_filled="count_if(line_no > 0 AND field != '')", **count_exprs),
        )
        .orderBy("place", "key")
    )
    return dict(_collect_columns(column_stats_df.selectExpr("name", type_expr)))


def _typed(field_expr: str, data_type: str) -> str:
    """Return a SQL expression that casts a string field to ``data_type``, or yields null if it is invalid."""
    cast_expr = f"try_cast({field_expr} AS {data_type})"
    return (
        f"if({matches(field_expr, TYPE_PATTERNS[data_type])}, {cast_expr}, NULL)"
        if data_type in TYPE_PATTERNS
        else cast_expr
    )


def _collect_columns(columns_df: DataFrame) -> list:
    rows = columns_df.take(MAX_COLUMNS + 1)
    if not 0 < len(rows) <= MAX_COLUMNS:
        raise ValueError(f"The files have no columns, or more than {MAX_COLUMNS:,}")
    return rows


def union_csv_by_name(
    lines: DataFrame, separator: str, types: Mapping[str, str] | None = None
) -> ReadResult:
    """Union CSV files with differing headers by column name, filling missing columns with nulls.

    Without ``types``, all columns are kept. A column is numeric or a timestamp if most of its values are, and a string
    otherwise. Lines with a value that does not match its type are rejected, as are files with a column not in ``types``.
    """
    split_df = lines.selectExpr(
        "*",
        f"{fields('line', separator)} AS fields",
        "transform(header, x -> lower(x)) AS names",
    )
    records_df = split_df.selectExpr(
        "*",
        f"{header_problem('names')} AS header_problem",
        f"{LINE_PROBLEM} AS line_problem",
    )
    types = types or _infer_csv_types(
        records_df.filter("header_problem IS NULL AND line_problem IS NULL")
    )
    column_keys = literal([name.lower() for name in types])
    aligned_df = records_df.selectExpr(
        "file_path",
        "line_no",
        "line",
        "line_problem",
        f"coalesce(header_problem, 'has the further column ' || get(array_except(names, {column_keys}), 0)) AS file_problem",
        f"transform({column_keys}, key -> nullif(get(fields, int(array_position(names, key)) - 1), '')) AS cells",
    )
    cast_exprs = [
        f"{_typed(f'cells[{i}]', data_type)} AS _{i}"
        for i, data_type in enumerate(types.values())
    ]
    cast_failed = any_of(
        f"_{i} IS NULL AND cells[{i}] IS NOT NULL" for i in range(len(types))
    )
    problem_expr = f"coalesce(file_problem, line_problem, if({cast_failed}, 'does not fit the columns: ' || line, NULL))"
    parsed_df = (
        aligned_df.filter("(line_no = 0) = (file_problem IS NOT NULL)")
        .selectExpr("*", *cast_exprs)
        .selectExpr(
            "file_path",
            "nullif(line_no, 0) AS line_no",
            f"{problem_expr} AS problem",
            *_positional_names(types),
        )
    )
    return _split_valid_and_rejected(parsed_df, list(types))


def _positional_names(names: Sequence[str]) -> list[str]:
    return [f"_{position}" for position in range(len(names))]


def _split_valid_and_rejected(parsed_df: DataFrame, names: Sequence[str]) -> ReadResult:
    materialized_df = materialize(parsed_df, "parsed-lines")
    positional_cols = _positional_names(names)
    valid_df = (
        materialized_df.filter("problem IS NULL").select(*positional_cols).toDF(*names)
    )
    return ReadResult(
        valid_df, materialized_df.filter("problem IS NOT NULL").drop(*positional_cols)
    )


def _as_rejections(files: DataFrame) -> DataFrame:
    return files.selectExpr("file_path", "bigint(NULL) AS line_no", "problem")


def _decoded_to_result(decoded: Decoded, *select_exprs: str) -> ReadResult:
    materialized = decoded.stored()
    return ReadResult(
        materialized.rows.selectExpr(*select_exprs),
        _as_rejections(materialized.rejected),
    )


def json_frames(files: DataFrame, names: Sequence[str]) -> ReadResult:
    """Read the named columns from column-oriented JSON files."""
    return _decoded_to_result(scan_column_json(files, names), *map(quoted, names))


def npy_matrices(files: DataFrame, width: int) -> ReadResult:
    """Read NPY matrices of the given width as columns ``col_0``, ``col_1`` and so on."""
    select_exprs = (f"features[{i}] AS col_{i}" for i in range(width))
    return _decoded_to_result(scan_matrices(files, width), *select_exprs)


def _infer_json_columns(files: DataFrame) -> list[str]:
    """Return the union of the files' column names, ordered by average position."""

    def extract_column_names(payload: bytes) -> pa.Table:
        document = parse_json(payload)
        names = list(document) if isinstance(document, dict) else []
        return pa.table(
            {"name": pa.array(names, pa.string()), "place": pa.arange(0, len(names))}
        )

    positions_df = (
        decode_files(files, extract_column_names, "name string, place bigint")
        .rows.groupBy("name")
        .avg("place")
    )
    return [
        row.name for row in _collect_columns(positions_df.orderBy("avg(place)", "name"))
    ]


def list_source_files(
    spark: SparkSession, source: str, suffix: str | None = None
) -> tuple[str, DataFrame, DataFrame]:
    """Return the source's folder, the listing of files to read, and the rejected files.

    If ``suffix`` is given, only top-level files with that suffix are accepted.
    """
    folder, listing_df = list_tree(spark, source)
    is_unexpected = (
        f"NOT endswith(file_path, {literal(suffix)}) OR contains(file_path, '/')"
        if suffix
        else "FALSE"
    )
    problem_expr = f"""CASE WHEN {matches("file_path", _UNCOMMITTED_FILE_PATTERN)} THEN 'belongs to a write that was never committed'
        WHEN {is_unexpected} THEN {literal(f"is not a {suffix} file of the folder itself")} END"""
    checked_df = listing_df.filter(
        f"NOT {matches('file_path', _METADATA_FILE_PATTERN)}"
    ).selectExpr("*", f"{problem_expr} AS problem")
    return (
        folder,
        checked_df.filter("problem IS NULL").drop("problem"),
        _as_rejections(checked_df.filter("problem IS NOT NULL")),
    )


def open_folder(
    spark: SparkSession,
    folder: str,
    format_name: str,
    separator: str = ",",
    layout: StructType | str | None = None,
) -> ReadResult:
    """Read a folder whose schema need not be known in advance. Except for CSV, the path may also be a single file.

    Parquet, Feather and NPY files are self-describing and may have any name, size and subfolder; see
    ``read_with_merged_schema``. CSV and JSON files must be at the top level and have the format's extension. ``layout``
    declares the schema of CSV files (see ``union_csv_by_name``), the leading columns of JSON files, and the width and
    column names of NPY matrices, whose width otherwise defaults to the most common row width.
    """
    if format_name not in SOURCE_FORMATS:
        raise ValueError(
            f"Unknown source format {format_name!r}; choose from {', '.join(SOURCE_FORMATS)}"
        )
    if layout and format_name in ("parquet", "feather"):
        raise ValueError(f"{format_name} files declare their own layout")
    types = {
        field.name: field.dataType.simpleString()
        for field in to_struct_type(layout or StructType())
    }
    source = get_current_version_path(spark, folder)
    path, listing_df, excluded_df = list_source_files(
        spark, source, None if format_name in OPENERS else f".{format_name}"
    )
    if format_name == "csv":
        valid_df, rejected_df = union_csv_by_name(
            read_lines(spark, source, separator), separator, types
        )
    elif format_name == "json":
        files = fetch_files(listing_df, path)
        valid_df, rejected_df = json_frames(
            files, list(dict.fromkeys([*types, *_infer_json_columns(files)]))
        )
    else:
        valid_df, failed_files_df = read_with_merged_schema(
            listing_df, path, format_name, len(types) or None
        )
        valid_df = valid_df.toDF(*types, *valid_df.columns[len(types) :])
        rejected_df = _as_rejections(failed_files_df)
    return ReadResult(valid_df, rejected_df.union(excluded_df))
