"""Read a directory tree of external Parquet, Feather or NPY files without silently dropping columns or files.

Spark's built-in reader infers the schema from one file, skips names that start with ``_`` and fails on
corrupt files or mismatched types. Here, tasks read every file's footer and the schemas are merged by
case-insensitive column name. Types are widened where that is lossless. Among incompatible types, those with the
most rows take precedence and files with the others are reported as rejected. Hive-style ``column=value``
directories become string columns. Matrices have no column names, so only those of one width are merged, as doubles.

Files are read in splits of whole row groups, so a large file is spread across many tasks. Every split is
validated before any is used, so a file contributes either all of its rows or none.
"""

import base64
import errno
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType, NullType, StringType, StructField, StructType

from millrace.functions.sql import columns, literal
from millrace.runtime import arrow_schema, materialize
from millrace.sources.codecs import NpyFile
from millrace.sources.filesystem import resolve_task_uri

SPLIT_BYTES = 128 << 20
# Only the distinct (column, type) pairs are collected to the driver.
MAX_COLUMN_TYPES = 50_000

_FOOTER_SCHEMA = (
    "file_path string, size_bytes bigint, n_groups int, n_rows bigint, width int,"
    " fields array<struct<name: string, kind: string>>, problem string"
)
_FILE_ERROR_SCHEMA = "file_path string, problem string"
_INVALID_FILE_ERRORS = (
    pa.ArrowNotImplementedError,
    pa.ArrowTypeError,
    OSError,
    PySparkTypeError,
    ValueError,
)
_PARQUET_OPTIONS = {
    "coerce_int96_timestamp_unit": "us",
    "page_checksum_verification": True,
    "buffer_size": 1 << 20,
}
_CELLS_PER_BATCH = 250_000
_NPY_GROUP_BYTES = 1 << 20
_SPLITS_PER_TASK = 1000
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Arrow types that Spark does not support, mapped to the closest type that holds all their values.
_TYPE_PROMOTIONS = {
    pa.uint8(): pa.int16(),
    pa.uint16(): pa.int32(),
    pa.uint32(): pa.int64(),
    pa.uint64(): pa.decimal128(20, 0),
    pa.float16(): pa.float32(),
    pa.date64(): pa.date32(),
    pa.large_string(): pa.string(),
    pa.string_view(): pa.string(),
    pa.large_binary(): pa.binary(),
    pa.binary_view(): pa.binary(),
}


class _OpenedFile(NamedTuple):
    """A file's schema, its row group or record batch count, and functions to estimate its row count and read groups."""

    schema: pa.Schema
    n_groups: int
    count_rows: Callable[[], int]
    read: Callable[[range, int], Iterator[pa.RecordBatch]]


def _open_parquet(file: pa.NativeFile) -> _OpenedFile:
    reader = pq.ParquetFile(file, **_PARQUET_OPTIONS)
    footer = reader.metadata
    if (
        footer.num_row_groups
        and footer.num_columns
        and footer.row_group(0).column(0).file_path
    ):
        raise ValueError("only summarises other files")

    def read(groups: range, batch_size: int) -> Iterator[pa.RecordBatch]:
        return reader.iter_batches(batch_size, groups, use_threads=False)

    # Spark, Hive and Impala store UTC timestamps in the legacy INT96 type, which carries no time zone.
    int96_cols = {
        column.path for column in reader.schema if column.physical_type == "INT96"
    }
    fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if field.name in int96_cols
            else field
        )
        for field in reader.schema_arrow
    ]
    return _OpenedFile(
        pa.schema(fields), footer.num_row_groups, lambda: footer.num_rows, read
    )


def _open_feather(file: pa.NativeFile) -> _OpenedFile:
    reader = pa.ipc.open_file(file)

    def read(groups: range, batch_size: int) -> Iterator[pa.RecordBatch]:
        return (
            batch
            for i in groups
            for batch in pa.table(reader.get_batch(i)).to_batches(batch_size)
        )

    def estimate_rows() -> int:
        return reader.num_record_batches and reader.num_record_batches * len(
            reader.get_batch(0)
        )

    return _OpenedFile(reader.schema, reader.num_record_batches, estimate_rows, read)


def _open_npy(file: pa.NativeFile) -> _OpenedFile:
    matrix = NpyFile(file)
    if matrix.width > MAX_COLUMN_TYPES:
        raise ValueError(f"has more than {MAX_COLUMN_TYPES:,} columns")
    names = [f"col_{i}" for i in range(matrix.width)]
    rows_per_group = max(_NPY_GROUP_BYTES // matrix.row_bytes, 1)

    def read(groups: range, batch_size: int) -> Iterator[pa.RecordBatch]:
        rows = range(matrix.n_rows)[
            groups.start * rows_per_group : groups.stop * rows_per_group
        ]
        return (
            pa.record_batch(list(values.T), names)
            for _, values in matrix.read(rows, batch_size)
        )

    schema = pa.schema(dict.fromkeys(names, pa.float64()))
    return _OpenedFile(
        schema, -(-matrix.n_rows // rows_per_group), lambda: matrix.n_rows, read
    )


OPENERS = {"parquet": _open_parquet, "feather": _open_feather, "npy": _open_npy}


def _to_logical_type(dtype: pa.DataType) -> pa.DataType:
    """Normalize an Arrow type by removing storage details such as dictionary encoding or the time unit."""
    if pa.types.is_dictionary(dtype):
        return _to_logical_type(dtype.value_type)
    if isinstance(dtype, pa.BaseExtensionType):
        return _to_logical_type(dtype.storage_type)
    if pa.types.is_timestamp(dtype):
        return pa.timestamp("us", dtype.tz and "UTC")
    if pa.types.is_map(dtype):
        return pa.map_(
            _to_logical_type(dtype.key_type), _to_logical_type(dtype.item_type)
        )
    if pa.types.is_struct(dtype):
        return pa.struct(
            [(field.name, _to_logical_type(field.type)) for field in dtype]
        )
    return (
        pa.list_(_to_logical_type(dtype.value_type))
        if hasattr(dtype, "value_field")
        else _TYPE_PROMOTIONS.get(dtype, dtype)
    )


def to_spark_type(dtype: pa.DataType) -> DataType:
    """Convert an Arrow type to a Spark type. The null type becomes string, since Parquet needs a concrete type."""
    spark_type = from_arrow_type(_to_logical_type(dtype), prefer_timestamp_ntz=True)
    return StringType() if spark_type == NullType() else spark_type


def _parse_partition_values(path: str) -> dict[str, str | None]:
    pairs = (
        folder.split("=", 1) for folder in path.split("/")[:-1] if "=" in folder[1:]
    )
    return {
        unquote(name): None if value == _NULL_PARTITION else unquote(value)
        for name, value in pairs
    }


def _describe_file_error(error: Exception) -> str:
    """Return the error message for an invalid file. Storage errors are re-raised so that Spark retries the task."""
    if isinstance(error, OSError) and (
        error.errno not in (None, errno.EACCES) or "AWS Error" in str(error)
    ):
        raise error
    return str(error).strip()


def _serialize_type(dtype: pa.DataType) -> str:
    """Serialize an Arrow type to a string that Spark can group by. Raises if it has no Spark equivalent."""
    to_spark_type(dtype)
    return base64.b64encode(pa.schema([("", dtype)]).serialize()).decode()


def _read_footer(path: str, opened_file: _OpenedFile) -> dict:
    dtypes = {field.name: _to_logical_type(field.type) for field in opened_file.schema}
    if len(file_cols := set(map(str.lower, dtypes))) < len(opened_file.schema):
        raise ValueError("repeats a column name")
    dtypes |= {
        name: pa.string()
        for name in _parse_partition_values(path)
        if name.lower() not in file_cols
    }
    serialized_types = {dtype: _serialize_type(dtype) for dtype in set(dtypes.values())}
    fields = [(name, serialized_types[dtype]) for name, dtype in dtypes.items()]
    return {
        "n_groups": opened_file.n_groups,
        "n_rows": opened_file.count_rows(),
        "width": len(file_cols),
        "fields": fields,
    }


def _flag_width_mismatches(footers_df: DataFrame, width: int | None) -> DataFrame:
    """Set ``problem`` for files whose column count is not ``width``, which defaults to the width with the most rows."""
    if width is None:
        width = (
            footers_df.groupBy("width")
            .sum("n_rows")
            .selectExpr("max(struct(`sum(n_rows)`, width)).width")
            .first()[0]
        )
    mismatch_expr = f"if(width = {literal(width)}, NULL, 'has the wrong shape: ' || width || ' columns, not {width}')"
    return footers_df.selectExpr(
        "* EXCEPT (problem)", f"coalesce(problem, {mismatch_expr}) AS problem"
    )


def _find_common_type(
    dtypes: Sequence[pa.DataType],
) -> tuple[pa.DataType, list[pa.DataType]]:
    """Merge types in order of precedence and return the common type and the types incompatible with it."""
    common_type, incompatible_types = pa.null(), []
    for dtype in dtypes:
        try:
            unified_schema = pa.unify_schemas(
                [pa.schema([("", t)]) for t in (common_type, dtype)],
                promote_options="permissive",
            )
            widened_type = unified_schema.field(0).type
            if pa.types.is_floating(widened_type) and any(
                map(pa.types.is_decimal, (common_type, dtype))
            ):
                raise ValueError("a decimal would be rounded")
            to_spark_type(widened_type)
            common_type = widened_type
        except _INVALID_FILE_ERRORS:
            incompatible_types.append(dtype)
    return common_type, incompatible_types


def _merge_schemas(
    footers_df: DataFrame,
) -> tuple[StructType, dict[str, list[pa.DataType]]]:
    """Return the merged schema and each column's incompatible types.

    Columns from the file schema with the most cells come first.
    """
    schemas_df = (
        footers_df.where("problem IS NULL")
        .groupBy("fields")
        .agg(*columns(n_rows="sum(n_rows)"))
    )
    column_types = (
        schemas_df.selectExpr(
            "*", "xxhash64(fields) AS layout", "n_rows * size(fields) AS n_cells"
        )
        .selectExpr("* EXCEPT (fields)", "posexplode(fields) AS (position, field)")
        .groupBy(*columns(key="lower(field.name)", kind="field.kind"))
        .agg(
            *columns(
                n_rows="sum(n_rows)",
                first="min(struct(-n_cells, layout, position, field.name))",
            )
        )
        .take(MAX_COLUMN_TYPES + 1)
    )
    if len(column_types) > MAX_COLUMN_TYPES:
        raise ValueError(
            f"The files have more than {MAX_COLUMN_TYPES:,} different columns"
        )
    fields_by_sort_key, incompatible_types = {}, {}
    for _, rows in groupby(
        sorted(column_types, key=lambda row: (row.key, -row.n_rows, row.kind)),
        attrgetter("key"),
    ):
        type_buffers, sort_keys = zip(
            *((pa.py_buffer(base64.b64decode(row.kind)), row.first) for row in rows),
            strict=True,
        )
        sort_key = min(sort_keys)
        common_type, incompatible_types[sort_key.name] = _find_common_type(
            [pa.ipc.read_schema(buf).field(0).type for buf in type_buffers]
        )
        fields_by_sort_key[tuple(sort_key)] = StructField(
            sort_key.name, to_spark_type(common_type)
        )
    return (
        StructType(
            [fields_by_sort_key[key] for key in sorted(fields_by_sort_key)]
        ).toNullable(),
        incompatible_types,
    )


def _read_conformed_batches(
    path: str,
    opened_file: _OpenedFile,
    groups: range,
    schema: pa.Schema,
    incompatible_types: dict[str, list[pa.DataType]],
) -> Iterator[pa.RecordBatch]:
    """Read the given row groups and cast them to the merged schema. Raises if a cast would change a value."""
    file_fields = {field.name.lower(): field for field in opened_file.schema}
    partition_values = {
        name.lower(): value for name, value in _parse_partition_values(path).items()
    }
    for field in schema:
        if (
            field.name.lower() in file_fields
            and _to_logical_type(dtype := file_fields[field.name.lower()].type)
            in incompatible_types[field.name]
        ):
            raise ValueError(
                f"has {field.name} as {dtype}, which cannot be united with {field.type}"
            )

    def conform_column(batch: pa.RecordBatch, field: pa.Field) -> pa.Array:
        if field.name.lower() not in file_fields:
            return pa.repeat(
                pa.scalar(partition_values.get(field.name.lower()), field.type),
                len(batch),
            )
        try:
            return batch[file_fields[field.name.lower()].name].cast(field.type)
        except pa.ArrowInvalid as error:
            raise ValueError(
                f"has a value of {field.name} that {field.type} cannot hold: {error}"
            ) from error

    for batch in opened_file.read(groups, max(_CELLS_PER_BATCH // len(schema), 1)):
        batch.validate(full=True)
        yield pa.record_batch(
            [conform_column(batch, field) for field in schema], schema=schema
        )


def _pieces(files_df: DataFrame, piece_bytes: int) -> DataFrame:
    """Split the files into ranges of row groups and repartition the splits across tasks."""
    split_counts_df = files_df.selectExpr(
        "*", f"greatest(least(ceil(size_bytes / {piece_bytes}), n_groups), 1) AS n"
    )
    n_splits, n_bytes = split_counts_df.selectExpr(
        "coalesce(sum(n), 0)", "coalesce(sum(size_bytes), 0)"
    ).first()
    n_tasks = max(
        min(n_splits, files_df.sparkSession.sparkContext.defaultParallelism),
        n_splits // _SPLITS_PER_TASK,
        1,
    )
    return (
        split_counts_df.selectExpr(
            "file_path", "n_groups", "n", "explode(sequence(0, n - 1)) AS piece"
        )
        .selectExpr(
            "file_path",
            "piece * n_groups DIV n AS start",
            "(piece + 1) * n_groups DIV n AS stop",
        )
        .repartition(
            max(n_tasks, min(n_splits, n_bytes // piece_bytes)), "file_path", "start"
        )
    )


def read_with_merged_schema(
    listing_df: DataFrame,
    folder: str,
    format_name: str,
    width: int | None = None,
    piece_bytes: int = SPLIT_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of the listed files in ``folder``, and the ``file_path`` and ``problem`` of each rejected file.

    ``width`` is the expected column count of NPY matrices.
    """
    uri = resolve_task_uri(listing_df.sparkSession, folder)
    open_file = OPENERS[format_name]

    def inspect_files(
        df: DataFrame, inspect_fn: Callable[[dict, _OpenedFile], dict], schema: str
    ) -> DataFrame:
        """Apply ``inspect_fn`` to each row's file and add its result to the row, or record the error in ``problem``."""
        result_schema = arrow_schema(schema)

        def inspect_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = FileSystem.from_uri(uri)
            for batch in batches:
                for row in (results := batch.to_pylist()):
                    try:
                        with filesystem.open_input_file(
                            f"{root}/{row['file_path']}"
                        ) as file:
                            row |= inspect_fn(row, open_file(file))
                    except _INVALID_FILE_ERRORS as error:
                        row["problem"] = _describe_file_error(error)
                yield pa.RecordBatch.from_pylist(results, result_schema)

        return materialize(df.mapInArrow(inspect_partition, schema), "visited-files")

    footers_df = inspect_files(
        listing_df,
        lambda row, opened_file: _read_footer(row["file_path"], opened_file),
        _FOOTER_SCHEMA,
    )
    footers_df = (
        _flag_width_mismatches(footers_df, width)
        if format_name == "npy"
        else footers_df
    )
    schema, incompatible_types = _merge_schemas(footers_df)
    if not schema.fields:
        raise FileNotFoundError(f"{folder} has no readable {format_name} file")
    pa_schema = arrow_schema(schema)

    def read_split(split: dict, opened_file: _OpenedFile) -> Iterator[pa.RecordBatch]:
        return _read_conformed_batches(
            split["file_path"],
            opened_file,
            range(split["start"], split["stop"]),
            pa_schema,
            incompatible_types,
        )

    def validate_split(split: dict, opened_file: _OpenedFile) -> dict:
        return {"n_rows": sum(map(len, read_split(split, opened_file)))}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for split in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(f"{root}/{split['file_path']}") as file:
                yield from read_split(split, open_file(file))

    readable_df = footers_df.where("problem IS NULL")
    validation_df = inspect_files(
        _pieces(readable_df, piece_bytes), validate_split, _FILE_ERROR_SCHEMA
    )
    errors_df = validation_df.union(footers_df.select("file_path", "problem")).where(
        "problem IS NOT NULL"
    )
    rejected_df = errors_df.groupBy("file_path").agg(*columns(problem="min(problem)"))
    return (
        _pieces(
            readable_df.join(rejected_df, "file_path", "left_anti"), piece_bytes
        ).mapInArrow(read_partition, schema),
        rejected_df,
    )
