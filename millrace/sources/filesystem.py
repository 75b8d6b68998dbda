"""Shared storage access, using Hadoop's filesystem API on the driver and Arrow's in tasks."""

import uuid
from collections.abc import Buffer, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession

# Maps Hadoop object store URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern. Intended for marker files, not for listing data."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under the paths that match ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = filesystem.globStatus(hadoop_path) or ()
    return sum(
        filesystem.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when a file at or under ``path`` is added, removed or rewritten. Opens no files."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return str(
        files_df.selectExpr(
            "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
        ).first()[0]
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isFile()
    )


def rename_no_overwrite(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a fully written temporary file to ``path``, which must not already exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path) or not filesystem.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"Cannot create {path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file and its parent folders without running a Spark job."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Return the contents of a small file, or ``None`` if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def resolve_task_uri(spark: SparkSession, path: str) -> str:
    """Resolve a Spark path to a fully qualified URI that tasks can pass to ``FileSystem.from_uri``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    scheme, _, rest = (
        filesystem.makeQualified(hadoop_path).toUri().toASCIIString().partition(":")
    )
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def is_task_accessible_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder that tasks can access directly through an Arrow filesystem."""
    try:
        filesystem, root = FileSystem.from_uri(resolve_task_uri(spark, path))
        return filesystem.get_file_info(root).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


class FileWriter:
    """Writes whole files atomically from a task, so task retries are safe."""

    def __init__(self, uri: str, staging_folder: str) -> None:
        self._filesystem, self._root = FileSystem.from_uri(uri)
        self._draft = f"{self._root}/{staging_folder}/{uuid.uuid4().hex}"

    def exists(self, relative_path: str) -> bool:
        """Return whether an earlier attempt has already committed this file."""
        return (
            self._filesystem.get_file_info(f"{self._root}/{relative_path}").type
            == FileType.File
        )

    def write(self, relative_path: str, *chunks: Buffer) -> None:
        """Write the concatenated ``chunks`` to ``relative_path``. The parent folder must already exist."""
        if ".." in relative_path.split("/"):
            raise ValueError(f"The file name {relative_path!r} leads out of its folder")
        with self._filesystem.open_output_stream(
            self._draft, compression=None
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
        self._filesystem.move(self._draft, f"{self._root}/{relative_path}")


@dataclass(frozen=True)
class TaskOutput:
    """A handle to an output folder, lightweight enough to be serialized in a task closure."""

    uri: str
    staging: str

    def open(self) -> FileWriter:
        """Connect to the storage and return a writer. Call once per task."""
        return FileWriter(self.uri, self.staging)


@contextmanager
def task_output(spark: SparkSession, folder: str) -> Iterator[TaskOutput]:
    """Yield a handle for tasks to write to ``folder`` through a new staging folder that is deleted on exit."""
    staging_folder = f"_drafts-{uuid.uuid4().hex}"
    filesystem, staging_path = _resolve_hadoop_path(spark, f"{folder}/{staging_folder}")
    filesystem.mkdirs(staging_path)
    try:
        yield TaskOutput(resolve_task_uri(spark, folder), staging_folder)
    finally:
        filesystem.delete(staging_path, True)
