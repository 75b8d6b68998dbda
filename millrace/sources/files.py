"""Read and write raw files as rows of ``file_path``, ``modified_at`` and ``payload``.

Spark's ``binaryFile`` source skips empty files and names that start with ``_`` or ``.``, and keeps
the entire listing on the driver. Neither is acceptable for a dataset inventory, so this module lists
and reads folders on the executors.
"""

import errno
import hashlib
import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import batched
from stat import S_ISDIR, S_ISREG
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from millrace.functions.sql import columns, literal
from millrace.runtime import (
    arrow_schema,
    materialize,
    create_small_dataframe,
    to_struct_type,
)
from millrace.sources.filesystem import (
    get_folder_size,
    is_file,
    make_folder,
    task_output,
    resolve_task_uri,
)
from millrace.sources.tables import FILES_PER_BATCH, SCHEMAS

_ENTRY_SCHEMA = (
    "file_path string, modified_at timestamp_ntz, size_bytes bigint, is_folder boolean"
)
FILES_PER_TASK = 10_000
IS_HIDDEN = "left(file_path, 1) IN ('_', '.')"
_BYTES_PER_TASK = 256 << 20
_BYTES_PER_BATCH = 4 << 20
# Also cap the number of buffered batches: for small files, Arrow array overhead far exceeds the data size.
_PARTS_PER_BATCH = 256
_BYTES_PER_READ = 1 << 20
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def few_files_at_once(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to a few megabytes for this thread's jobs, unless the session sets its own limit.

    Spark's default batch of 10,000 rows is very large when each row contains a whole file.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_ARROW_BATCH_BYTES)
    sc.setLocalProperty(_ARROW_BATCH_BYTES, str(_BYTES_PER_BATCH))
    try:
        yield
    finally:
        sc.setLocalProperty(_ARROW_BATCH_BYTES, previous_limit)


def filter_folder_files(files_df: DataFrame, folder: str, suffix: str) -> DataFrame:
    """Filter to files directly in ``folder`` that end in ``suffix``, and add a ``stem`` column."""
    prefix = f"{folder}/" if folder else ""
    stem_sql = f"substring(file_path, {len(prefix) + 1}, length(file_path) - {len(prefix + suffix)})"
    return (
        files_df.filter(
            f"startswith(file_path, {literal(prefix)}) AND endswith(file_path, {literal(suffix)})"
        )
        .selectExpr("*", f"{stem_sql} AS stem")
        .filter("NOT contains(stem, '/')")
    )


def relative_path_sql(spark: SparkSession, folder: str) -> str:
    """Return a SQL expression for the path of a row's source file, relative to ``folder``."""
    depth = (
        resolve_task_uri(spark, folder).rstrip("/").replace("///", "/").count("/") + 1
    )
    segments_sql = "split(url_decode(replace(replace(_metadata.file_path, '+', '%2B'), '///', '/')), '/')"
    return f"array_join(slice({segments_sql}, {depth + 1}, 4096), '/')"


def _entries(filesystem: FileSystem, folder: str) -> Iterator[tuple]:
    """Yield ``(name, mtime, size, is_folder)`` for each entry in a folder, skipping broken symlinks.

    Arrow loads a folder's entire listing into memory, so local and mounted folders are scanned lazily instead.
    """
    if filesystem.type_name != "local":
        for entry in filesystem.get_file_info(FileSelector(folder)):
            yield entry.base_name, entry.mtime, entry.size, entry.type == FileType.Directory
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            try:
                entry_stat = entry.stat()
            except OSError as exc:
                if exc.errno not in (errno.ENOENT, errno.ENOTDIR, errno.ELOOP):
                    raise
            else:
                size = entry_stat.st_size if S_ISREG(entry_stat.st_mode) else None
                yield entry.name, entry_stat.st_mtime_ns // 1000, size, S_ISDIR(
                    entry_stat.st_mode
                )


def list_files(
    spark: SparkSession,
    folder: str,
    subfolders: Sequence[str] = ("",),
    recursive: bool = True,
) -> DataFrame:
    """List the relative path, modification time (UTC) and size of every file in ``subfolders`` of ``folder``.

    The tree is traversed breadth-first, one level per Spark job, with each level's folders distributed
    across tasks. The result is repartitioned to balance file reads regardless of the directory layout.
    """
    uri = resolve_task_uri(spark, folder)
    pa_schema = arrow_schema(_ENTRY_SCHEMA)
    parallelism = spark.sparkContext.defaultParallelism

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for batch in batches:
            for parent in batch["file_path"].to_pylist():
                for entries in batched(
                    _entries(filesystem, f"{root}/{parent}"), FILES_PER_TASK
                ):
                    names, *stats = map(list, zip(*entries, strict=True))
                    yield pa.record_batch(
                        [[f"{parent}/{name}".lstrip("/") for name in names], *stats],
                        schema=pa_schema,
                    )

    pending_df = create_small_dataframe(
        spark, [(name,) for name in subfolders], "file_path string"
    )
    level_dfs, total_entries, total_bytes = [], 0, 0
    while pending_df is not None:
        level_df = materialize(
            pending_df.mapInArrow(list_children, _ENTRY_SCHEMA), "listing"
        )
        n_entries, n_bytes, n_folders = level_df.selectExpr(
            "count(*)", "sum(size_bytes)", "count_if(is_folder)"
        ).first()
        level_dfs.append(level_df.filter("size_bytes IS NOT NULL").drop("is_folder"))
        total_entries = total_entries + n_entries
        total_bytes = total_bytes + (n_bytes or 0)
        pending_df = (
            level_df.filter("is_folder").repartition(parallelism, "file_path")
            if recursive and n_folders
            else None
        )
    n_partitions = max(
        parallelism, total_entries // FILES_PER_TASK, total_bytes // _BYTES_PER_TASK
    )
    return reduce(DataFrame.union, level_dfs).repartition(n_partitions, "file_path")


def list_tree(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Return a folder and its recursive listing, or for a file, its parent folder and a single-row listing."""
    if not is_file(spark, path):
        return path, list_files(spark, path)
    folder, _, name = path.rpartition("/")
    entry = name, None, get_folder_size(spark, path), False
    return folder or ".", create_small_dataframe(spark, [entry], _ENTRY_SCHEMA).drop(
        "is_folder"
    )


def read_files(
    spark: SparkSession,
    folder: str,
    suffix: str = "",
    subfolders: Sequence[str] = ("",),
) -> DataFrame:
    """Read the files that end in ``suffix`` from ``subfolders`` of ``folder``, non-recursively.

    Each file is loaded as a single binary value, so it must be under 2 GB.
    """
    return fetch_files(list_by_suffix(spark, folder, suffix, subfolders), folder)


def list_by_suffix(
    spark: SparkSession, folder: str, suffix: str, subfolders: Sequence[str] = ("",)
) -> DataFrame:
    """List the files that ``read_files`` would read, without loading their contents."""
    return list_files(spark, folder, subfolders, recursive=False).filter(
        f"endswith(file_path, {literal(suffix)})"
    )


def fetch_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Load the payload of each file in a listing of ``folder``."""
    uri = resolve_task_uri(listing_df.sparkSession, folder)
    schema = SCHEMAS["stored_files"]
    pa_schema = arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for file in batch.to_pylist():
                with filesystem.open_input_stream(
                    f"{root}/{file['file_path']}", compression=None
                ) as stream:
                    buffer.append(file | {"payload": stream.readall()})
                buffered_bytes += file["size_bytes"]
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, pa_schema)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, pa_schema)

    return listing_df.mapInArrow(fetch_partition, schema)


def list_skipped_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """List the files in ``folder`` that ``stream_files`` skips, with a ``reason`` column."""
    reason_sql = f"CASE WHEN {IS_HIDDEN} THEN 'name starts with _ or .' WHEN size_bytes = 0 THEN 'empty' END"
    listing_df = list_by_suffix(spark, folder, suffix)
    return listing_df.selectExpr(
        "file_path", "size_bytes", f"{reason_sql} AS reason"
    ).filter("reason IS NOT NULL")


def stream_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the non-empty files that arrive under ``folder`` and match a glob such as ``press/*.csv``.

    A name that starts with ``_`` or ``.`` marks an in-progress upload, which is ingested once it is renamed.
    """
    stream_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxFilesPerTrigger", files_per_batch)
        .load(f"{folder}/{pattern}")
    )
    return stream_df.selectExpr(
        f"substring_index(path, '/', -{pattern.count('/') + 1}) AS file_path",
        "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01') AS modified_at",
        "content AS payload",
    )


def write_files(
    files_df: DataFrame, folder: str, subfolders: Sequence[str] = ()
) -> None:
    """Write each ``payload`` to its ``file_path`` under ``folder``, creating ``subfolders`` first."""
    spark = files_df.sparkSession
    for name in subfolders:
        make_folder(spark, f"{folder}/{name}")
    with task_output(spark, folder) as output:

        def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
            writer = output.open()
            for batch in batches:
                for file in batch.to_pylist():
                    writer.write(file["file_path"], file["payload"])

        for_each_partition(files_df.select("file_path", "payload"), write_partition)


def for_each_partition(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Like ``DataFrame.foreachPartition``, but with Arrow batches instead of pickled rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func(batches)
        yield from ()

    df.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def compute_checksums(files_df: DataFrame) -> DataFrame:
    """Return the path, size and MD5 of files whose payloads are already loaded in a DataFrame."""
    return files_df.select(
        "file_path",
        *columns(size_bytes="bigint(length(payload))", content_md5="md5(payload)"),
    )


def compute_path_checksums(paths_df: DataFrame, folder: str) -> DataFrame:
    """Return the path, size and MD5 of each ``file_path`` under ``folder``. Reads are chunked, so any size works."""
    uri = resolve_task_uri(paths_df.sparkSession, folder)
    schema = "file_path string, size_bytes bigint, content_md5 string"
    pa_schema = arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)

        def hash_file(path: str) -> dict:
            md5, size = hashlib.md5(), 0
            with filesystem.open_input_stream(
                f"{root}/{path}", compression=None
            ) as stream:
                while chunk := stream.read(_BYTES_PER_READ):
                    md5.update(chunk)
                    size += len(chunk)
            return {
                "file_path": path,
                "size_bytes": size,
                "content_md5": md5.hexdigest(),
            }

        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [hash_file(path) for path in batch["file_path"].to_pylist()], pa_schema
            )

    return paths_df.select("file_path").mapInArrow(hash_partition, schema)


def compute_folder_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the path, size and MD5 of every file under ``folder``."""
    return compute_path_checksums(list_files(spark, folder), folder)


def compare_checksums(pinned_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Diff two checksum tables, returning each path's ``status`` and its size and MD5 on each side (null if absent)."""
    left_df, right_df = (
        df.selectExpr(
            "file_path", f"size_bytes AS {prefix}_size", f"content_md5 AS {prefix}_md5"
        )
        for prefix, df in (("pinned", pinned_df), ("current", current_df))
    )
    status_sql = """CASE WHEN pinned_md5 IS NULL THEN 'added' WHEN current_md5 IS NULL THEN 'removed'
        WHEN pinned_size = current_size AND pinned_md5 = current_md5 THEN 'unchanged' ELSE 'modified' END"""
    return left_df.join(right_df, "file_path", "full").selectExpr(
        "file_path",
        f"{status_sql} AS status",
        "pinned_size",
        "current_size",
        "pinned_md5",
        "current_md5",
    )


class Decoded(NamedTuple):
    """The result of ``decode_files``: the decoded rows, plus one error row for each rejected file."""

    outcomes: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The rows of the successfully decoded files."""
        return self.outcomes.filter("_problem IS NULL").drop("_problem")

    @property
    def rejected(self) -> DataFrame:
        """The ``file_path`` and ``problem`` of each file that failed to decode."""
        return self.outcomes.filter("_problem IS NOT NULL").selectExpr(
            "file_path", "_problem AS problem"
        )

    def stored(self) -> "Decoded":
        """Materialize the result, so that reading both ``rows`` and ``rejected`` decodes each file only once."""
        with few_files_at_once(self.outcomes.sparkSession):
            return Decoded(materialize(self.outcomes, "decoded"))


def decode_files(
    files_df: DataFrame,
    decoder: Callable[[bytes], pa.Table],
    schema: StructType | str,
    strict: bool = False,
    folder: str | None = None,
) -> Decoded:
    """Decode each file into rows with ``file_path`` and the columns of ``schema``, without a shuffle.

    ``decoder`` raises ``ValueError`` for a file it cannot read. That rejects the file, or fails the
    job if ``strict`` is set. If ``folder`` is given, no ``payload`` column is needed: tasks read each
    ``file_path`` from that folder, keeping one file in memory at a time.
    """
    output_schema = StructType(
        [StructField("file_path", StringType()), *to_struct_type(schema)]
    ).add("_problem", "string")
    pa_schema = arrow_schema(output_schema.toNullable())
    uri = None if folder is None else resolve_task_uri(files_df.sparkSession, folder)
    input_columns, prefix = (
        (["file_path", "payload"], "")
        if folder is None
        else (["file_path"], f"{folder}/")
    )

    def decode_file(path: str, payload: bytes) -> Iterator[pa.RecordBatch]:
        try:
            table = decoder(payload)
        except ValueError as exc:
            if strict:
                raise ValueError(f"Cannot read {prefix}{path}: {exc}") from exc
            yield pa.RecordBatch.from_pylist(
                [{"file_path": path, "_problem": str(exc)}], pa_schema
            )
        else:
            for chunk in table.to_batches(max_chunksize=10_000):
                yield pa.record_batch(
                    [pa.repeat(path, len(chunk)), *chunk.columns, pa.nulls(len(chunk))],
                    schema=pa_schema,
                )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri) if uri else (None, None)

        def read_payload(path: str) -> bytes:
            with filesystem.open_input_file(f"{root}/{path}") as file:
                return file.read()

        for batch in batches:
            buffer = []
            buffered_bytes = 0
            paths = batch["file_path"].to_pylist()
            payloads = (
                map(read_payload, paths)
                if uri
                else (payload.as_py() for payload in batch["payload"])
            )
            for path, payload in zip(paths, payloads, strict=True):
                for chunk in decode_file(path, payload):
                    buffer.append(chunk)
                    buffered_bytes += chunk.nbytes
                    if (
                        buffered_bytes >= _BYTES_PER_BATCH
                        or len(buffer) == _PARTS_PER_BATCH
                    ):
                        yield pa.concat_batches(buffer)
                        buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.concat_batches(buffer)

    return Decoded(
        files_df.select(input_columns).mapInArrow(
            decode_partition, output_schema.toNullable()
        )
    )
