"""Read and write a table as a single NPY or Feather file of any size, for tools that only accept one file.

Reads use a Spark data source whose partitions are ranges of the file: matrix rows, which are at
known byte offsets in both row-major and column-major order, or Feather record batches.

On write, tasks encode their rows as chunks. The chunk sizes determine each chunk's offset in a staging file.
On a mounted file system, all tasks copy their chunks to those offsets in parallel. HDFS and object stores
do not support random writes, so there a single task streams the encoded bytes, one buffer at a time.
The staging file is renamed to the target path only once it is complete.
"""

import io
import json
import math
import struct
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy_format
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import LongType, NumericType, StructField, StructType

from millrace.functions.arrays import rebatch, to_list_array
from millrace.functions.sql import quoted
from millrace.runtime import (
    arrow_schema,
    ensure_source_registered,
    create_small_dataframe,
)
from millrace.sources.codecs import NpyFile
from millrace.sources.files import for_each_partition
from millrace.sources.filesystem import (
    TaskOutput,
    is_file,
    rename_no_overwrite,
    task_output,
    resolve_task_uri,
)
from millrace.sources.self_describing import to_spark_type

SPLIT_BYTES = 128 << 20
CELLS_PER_CHUNK = 4_000_000
# The driver collects one small metadata row per chunk. This limit allows for a file of about 32 TB.
MAX_CHUNKS = 1_000_000

_CHUNK_SCHEMA = (
    "task_no int, piece_no int, name string, n_rows bigint, n_bytes bigint, head binary"
)
_COPY_RANGE_SCHEMA = "name string, source bigint, n_bytes bigint, target bigint"
_BUFFER_BYTES = 8 << 20
_MIN_SPLIT_BYTES = 1 << 20
# A block entry in an Arrow IPC file footer, and the end-of-stream marker between the last batch and the footer.
_FOOTER_BLOCK_FORMAT = "<qi4xq"
_END_OF_STREAM = b"\xff\xff\xff\xff\0\0\0\0"


@contextmanager
def _opened(uri: str) -> Iterator[pa.NativeFile]:
    filesystem, path = FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except ValueError as error:
            raise ValueError(f"Cannot read {path}: {error}") from error


class _NpyReader(DataSourceReader):
    """Read an NPY matrix as ``row_no`` and ``features`` columns. Each split is a range of rows."""

    def __init__(self, uri: str, split_bytes: int) -> None:
        with _opened(uri) as file:
            matrix = NpyFile(file)
        self._uri, self.width = uri, matrix.width
        self._rows = range(matrix.n_rows)
        self._step = max(split_bytes // matrix.row_bytes, 1)
        features_type = to_spark_type(pa.list_(pa.from_numpy_dtype(matrix.dtype)))
        self.schema = StructType(
            [StructField("row_no", LongType()), StructField("features", features_type)]
        )

    def partitions(self) -> list[InputPartition]:
        return [
            InputPartition(self._rows[start:][: self._step])
            for start in self._rows[:: self._step] or [0]
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with _opened(self._uri) as file:
            matrix = NpyFile(file)
            pa_schema = arrow_schema(self.schema)
            for rows, values in matrix.read(
                partition.value, max(_BUFFER_BYTES // matrix.row_bytes, 1)
            ):
                yield pa.record_batch(
                    [pa.arange(rows.start, rows.stop), to_list_array(values)],
                    schema=pa_schema,
                )


class _FeatherReader(DataSourceReader):
    """Read a Feather file as ``row_no`` plus its columns. Each split is (start batch, stop batch, first row number)."""

    def __init__(self, uri: str, splits: Sequence[Sequence[int]]) -> None:
        self._uri, self._splits = uri, splits
        with _opened(uri) as file:
            reader = pa.ipc.open_file(file)
        self.n_batches = reader.num_record_batches
        file_fields = [
            StructField(field.name, to_spark_type(field.type))
            for field in reader.schema
        ]
        row_no_col = "row_no"
        while row_no_col in map(str.lower, reader.schema.names):
            row_no_col = f"_{row_no_col}"
        self.schema = StructType([StructField(row_no_col, LongType()), *file_fields])

    def partitions(self) -> list[InputPartition]:
        return list(map(InputPartition, self._splits or [(0, 0, 0)]))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        (start, stop, row_no), pa_schema = partition.value, arrow_schema(self.schema)
        with _opened(self._uri) as file:
            reader = pa.ipc.open_file(file)
            for source in map(reader.get_batch, range(start, stop)):
                source.validate(full=True)
                for batch in pa.table(source).to_batches(
                    max(len(source) * _BUFFER_BYTES // (source.nbytes or 1), 1)
                ):
                    yield pa.record_batch(
                        [pa.arange(row_no, row_no + len(batch)), *batch.columns],
                        schema=pa_schema,
                    )
                    row_no += len(batch)


class _LargeFileDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "millrace_large_file"

    def reader(self, schema: StructType) -> DataSourceReader:
        if "splits" in self.options:
            return _FeatherReader(
                self.options["uri"], json.loads(self.options["splits"])
            )
        return _NpyReader(self.options["uri"], int(self.options["split_bytes"]))


def _plan_feather_splits(
    spark: SparkSession, uri: str, n_batches: int, n_splits: int
) -> list[tuple[int, int, int]]:
    """Return (start batch, stop batch, first row number) for each split.

    The footer has no per-batch row counts, so tasks count the rows, reading only the first column.
    """

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _opened(uri) as file:
            reader = pa.ipc.open_file(
                file, options=pa.ipc.IpcReadOptions(included_fields=[0])
            )
            for split_no in (
                split_no for batch in batches for split_no in batch["id"].to_pylist()
            ):
                n_rows = sum(
                    len(reader.get_batch(i))
                    for i in range(bounds[split_no], bounds[split_no + 1])
                )
                yield pa.record_batch({"number": [split_no], "n_rows": [n_rows]})

    bounds = [split_no * n_batches // n_splits for split_no in range(n_splits + 1)]
    counts = (
        spark.range(n_splits, numPartitions=n_splits)
        .mapInArrow(count_rows, "number bigint, n_rows bigint")
        .collect()
    )
    return list(
        zip(
            bounds,
            bounds[1:],
            accumulate((n_rows for _, n_rows in sorted(counts)), initial=0),
        )
    )


def load_file(
    spark: SparkSession,
    path: str,
    names: Sequence[str] | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Load an NPY or Feather file from any writer as a DataFrame whose first column is a zero-based ``row_no``.

    A matrix is loaded as a ``features`` array, or as one column per entry in ``names``. A Feather file keeps its
    columns; if it already has ``row_no``, the generated column is prefixed with an underscore. Truncated files and
    other formats are rejected. Splits are at most 128 MB by default, but never smaller than one Feather batch.
    """
    uri = resolve_task_uri(spark, path)
    with _opened(uri) as file:
        magic, size = file.read(6), file.size()
    split_bytes = split_bytes or min(
        max(size // spark.sparkContext.defaultParallelism, _MIN_SPLIT_BYTES),
        SPLIT_BYTES,
    )
    df_reader = spark.read.format(
        ensure_source_registered(spark, _LargeFileDataSource)
    ).option("uri", uri)
    if magic == b"ARROW1":
        feather_reader = _FeatherReader(uri, [])
        n_splits = max(min(math.ceil(size / split_bytes), feather_reader.n_batches), 1)
        splits = _plan_feather_splits(spark, uri, feather_reader.n_batches, n_splits)
        return (
            df_reader.schema(feather_reader.schema)
            .option("splits", json.dumps(splits))
            .load()
        )
    if magic != npy_format.MAGIC_PREFIX:
        raise ValueError(f"{path} is neither an NPY nor a Feather file")
    npy_reader = _NpyReader(uri, split_bytes)
    if names is not None and len(names) != npy_reader.width:
        raise ValueError(f"{path} has {npy_reader.width} columns, not {len(names)}")
    df = df_reader.schema(npy_reader.schema).option("split_bytes", split_bytes).load()
    feature_exprs = (
        f"features[{i}] AS {quoted(name)}" for i, name in enumerate(names or ())
    )
    return df if names is None else df.selectExpr("row_no", *feature_exprs)


class _FileLayout(NamedTuple):
    """A file's header and footer bytes, and the number of ``stripes`` per chunk: one, or one per column."""

    head: bytes
    tail: bytes = b""
    stripes: int = 1


def _to_matrix(table: pa.Table) -> np.ndarray:
    return np.stack([column.cast(pa.float64()).to_numpy() for column in table.columns])


def _build_npy_layout(
    by_column: bool, schema: StructType, pieces: Sequence[Row]
) -> _FileLayout:
    header = io.BytesIO()
    shape = (sum(chunk.n_rows for chunk in pieces), len(schema))
    npy_format.write_array_header_1_0(
        header, {"descr": "<f8", "fortran_order": by_column, "shape": shape}
    )
    return _FileLayout(header.getvalue(), stripes=len(schema) if by_column else 1)


def _build_feather_layout(schema: StructType, pieces: Sequence[Row]) -> _FileLayout:
    """Write a template file with one empty batch per chunk, then patch its footer with the real offsets and sizes."""

    def pack_blocks(start: int, messages: list[tuple[bytes, int]]) -> bytes:
        offsets = accumulate((n_bytes for _, n_bytes in messages), initial=start)
        meta_sizes = (
            8 + struct.unpack_from("<i", prefix, 4)[0] for prefix, _ in messages
        )
        blocks = zip(offsets, meta_sizes, messages)
        return b"".join(
            struct.pack(_FOOTER_BLOCK_FORMAT, offset, meta_size, size - meta_size)
            for offset, meta_size, (_, size) in blocks
        )

    sink = io.BytesIO()
    empty_batch = pa.RecordBatch.from_pylist([], arrow_schema(schema.toNullable()))
    with pa.ipc.new_file(sink, empty_batch.schema) as writer:
        end_offsets = [
            (writer.write_batch(empty_batch), sink.tell())[1] for _ in pieces
        ]
    if not pieces:
        return _FileLayout(sink.getvalue())
    message = empty_batch.serialize().to_pybytes()
    header = sink.getvalue()[: end_offsets[0] - len(message)]
    footer = sink.getvalue()[end_offsets[-1] :]
    placeholders = pack_blocks(len(header), [(message, len(message))] * len(pieces))
    if not footer.startswith(_END_OF_STREAM) or footer.count(placeholders) != 1:
        raise RuntimeError("This version of Arrow lays out its files in an unknown way")
    return _FileLayout(
        header,
        footer.replace(
            placeholders,
            pack_blocks(len(header), [(chunk.head, chunk.n_bytes) for chunk in pieces]),
        ),
    )


class _FileFormat(NamedTuple):
    encode: Callable[[pa.Table], bytes | pa.Buffer]
    lay_out: Callable[[StructType, Sequence[Row]], _FileLayout]


FILE_FORMATS = {
    "npy_by_row": _FileFormat(
        lambda table: _to_matrix(table).tobytes("F"), partial(_build_npy_layout, False)
    ),
    "npy_by_column": _FileFormat(
        lambda table: _to_matrix(table).tobytes(), partial(_build_npy_layout, True)
    ),
    "feather": _FileFormat(
        lambda table: pa.concat_batches(table.to_batches()).serialize(),
        _build_feather_layout,
    ),
}


def _write_chunks(
    table: DataFrame, kind: _FileFormat, output: TaskOutput, piece_cells: int
) -> list[Row]:
    """Write the rows as encoded chunks in the staging directory and return the chunk metadata in order.

    Only chunks reported by task attempts that Spark accepts are ever used.
    """
    pa_schema = arrow_schema(_CHUNK_SCHEMA)
    max_rows = max(piece_cells // len(table.columns), 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = output.open()
        partition_id = TaskContext.get().partitionId()
        for chunk_no, rows in enumerate(
            rebatch(batches, max_rows, 8 * CELLS_PER_CHUNK)
        ):
            name = uuid.uuid4().hex
            content = kind.encode(rows)
            writer.write(f"{output.staging}/{name}", content)
            metadata = (
                partition_id,
                chunk_no,
                name,
                len(rows),
                len(content),
                bytes(content[:8]),
            )
            yield pa.record_batch([[value] for value in metadata], schema=pa_schema)

    positional_df = table.toDF(*(f"_{i}" for i in range(len(table.columns))))
    chunks = (
        positional_df.mapInArrow(write_partition, _CHUNK_SCHEMA)
        .orderBy("task_no", "piece_no")
        .take(MAX_CHUNKS + 1)
    )
    if len(chunks) > MAX_CHUNKS:
        raise ValueError(
            f"The file would have more than {MAX_CHUNKS:,} pieces; make them larger"
        )
    return chunks


def _is_mounted(uri: str) -> bool:
    return uri.startswith("file:")


def _assemble_chunks(
    copy_ranges_df: DataFrame, output: TaskOutput, staging_name: str, n_bytes: int
) -> None:
    """Copy byte ranges of the chunks to their offsets in the staging file. Task retries are idempotent."""
    in_place = _is_mounted(output.uri)

    def copy_ranges(batches: Iterator[pa.RecordBatch]) -> None:
        filesystem, root = FileSystem.from_uri(output.uri)
        staging_dir = f"{root}/{output.staging}"
        target_path = f"{staging_dir}/{staging_name if in_place else uuid.uuid4().hex}"
        with (
            open(target_path, "r+b")
            if in_place
            else filesystem.open_output_stream(target_path)
        ) as target:
            for row in (row for batch in batches for row in batch.to_pylist()):
                if in_place:
                    target.seek(row["target"])
                with filesystem.open_input_file(
                    f"{staging_dir}/{row['name']}"
                ) as chunk:
                    for offset in range(0, row["n_bytes"], _BUFFER_BYTES):
                        target.write(
                            chunk.read_at(
                                min(row["n_bytes"] - offset, _BUFFER_BYTES),
                                row["source"] + offset,
                            )
                        )
        if not in_place:
            filesystem.move(target_path, f"{staging_dir}/{staging_name}")

    if in_place:
        output.open().write(f"{output.staging}/{staging_name}")
    parallelism = copy_ranges_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = (
        max(min(parallelism, n_bytes // _MIN_SPLIT_BYTES), n_bytes // SPLIT_BYTES, 1)
        if in_place
        else 1
    )
    for_each_partition(
        copy_ranges_df.repartition(n_tasks).sortWithinPartitions("target"), copy_ranges
    )


def save_file(
    table: DataFrame, path: str, kind: str, piece_cells: int = CELLS_PER_CHUNK
) -> None:
    """Save ``table`` as a single new file in one of the ``FILE_FORMATS``, preserving row order.

    NPY matrices store 64-bit floats without column names, with nulls as NaN. An existing file is never overwritten.
    """
    if kind not in FILE_FORMATS:
        raise ValueError(
            f"Unknown kind of file {kind!r}; choose from {', '.join(FILE_FORMATS)}"
        )
    non_numeric_cols = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]
    if non_numeric_cols and kind != "feather":
        raise ValueError(
            f"A matrix holds numbers only, unlike {', '.join(non_numeric_cols)}"
        )
    spark = table.sparkSession
    folder = path.rpartition("/")[0] or "."
    staging_name = "whole"
    if is_file(spark, path):
        raise FileExistsError(f"{path} exists already")
    with task_output(spark, folder) as output:
        chunks = _write_chunks(table, FILE_FORMATS[kind], output, piece_cells)
        header, footer, n_stripes = FILE_FORMATS[kind].lay_out(table.schema, chunks)
        offsets = list(
            accumulate((chunk.n_bytes // n_stripes for chunk in chunks), initial=0)
        )
        footer_offset = len(header) + n_stripes * offsets[-1]
        writer = output.open()
        for name, content in (("head", header), ("tail", footer)):
            writer.write(f"{output.staging}/{name}", content)
        first_stripes = [
            (chunk.name, 0, chunk.n_bytes // n_stripes, len(header) + offset)
            for chunk, offset in zip(chunks, offsets)
        ]
        copy_ranges_df = (
            create_small_dataframe(spark, first_stripes, _COPY_RANGE_SCHEMA)
            .selectExpr("*", f"explode(sequence(0L, {n_stripes - 1})) AS stripe")
            .selectExpr(
                "name",
                "stripe * n_bytes AS source",
                "n_bytes",
                f"target + stripe * {offsets[-1]}L AS target",
            )
            .union(
                create_small_dataframe(
                    spark,
                    [
                        ("head", 0, len(header), 0),
                        ("tail", 0, len(footer), footer_offset),
                    ],
                    _COPY_RANGE_SCHEMA,
                )
            )
        )
        _assemble_chunks(copy_ranges_df, output, staging_name, footer_offset)
        rename_no_overwrite(spark, f"{folder}/{output.staging}/{staging_name}", path)
