"""Crash-safe, idempotent output storage.

Spark's overwrite mode deletes the old output before the new one exists, and its append mode duplicates
rows on a rerun. Here every write goes to a new subfolder, which becomes visible to readers only once
its commit marker is written. Nothing is ever deleted: expiring old subfolders is left to the storage's
retention policy. A folder supports only one writing application at a time.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.runtime import to_arrow_table, run_concurrently, create_small_dataframe
from millrace.sources.codecs import encode_parquet
from millrace.sources.filesystem import find_paths, write_bytes

Writer = Callable[[str], object]

_COMMIT_MARKER = "_COMPLETE"


def format_part_name(number: int) -> str:
    """Zero-pad a part number so that part names sort in numeric order."""
    return f"{number:010d}"


class Parts:
    """A folder of named, write-once parts, such as completed trials, batches or table versions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    @classmethod
    def for_work(cls, spark: SparkSession, folder: str, job_spec: object) -> "Parts":
        """Open the parts of the job identified by ``repr(job_spec)``.

        Raises ``ValueError`` if the folder belongs to a different job, since resuming it would mix results.
        """
        job_marker = f"_WORK-{hashlib.sha256(repr(job_spec).encode()).hexdigest()[:16]}"
        existing_markers = [
            path.rpartition("/")[2] for path in find_paths(spark, f"{folder}/_WORK-*")
        ]
        if not existing_markers:
            write_bytes(spark, f"{folder}/{job_marker}", repr(job_spec).encode())
        elif existing_markers != [job_marker]:
            raise ValueError(
                f"{folder} was begun with other data or other settings; use a new folder"
            )
        return cls(spark, folder)

    def is_claimed(self) -> bool:
        """Return whether the parts belong to a single job, rather than being versions of a table."""
        return bool(find_paths(self.spark, f"{self.folder}/_WORK-*"))

    def paths(self, pattern: str = "*") -> dict[str, str]:
        """Return the path of each committed part, keyed and sorted by part name."""
        markers = find_paths(self.spark, f"{self.folder}/{pattern}.*/{_COMMIT_MARKER}")
        folders = sorted(
            marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers
        )
        return {path.rpartition("/")[2].rpartition(".")[0]: path for path in folders}

    def add(self, name: str, writer: Writer) -> str:
        """Write and commit a part with ``writer``, unless it is already committed, and return its path."""
        path = self.paths(name).get(name)
        if path is None:
            path = f"{self.folder}/{name}.{uuid.uuid4().hex[:8]}"
            writer(path)
            write_bytes(self.spark, f"{path}/{_COMMIT_MARKER}", b"")
        return path

    def append(self, writer: Writer) -> str:
        """Add a part with the next sequence number."""
        return self.add(
            format_part_name(max(map(int, self.paths()), default=-1) + 1), writer
        )

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all committed parts as Parquet."""
        return read_paths(self.spark, list(self.paths().values()), schema)


def read_paths(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read the given Parquet folders, returning an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_small_dataframe(spark, [], schema)
    )


def publish(spark: SparkSession, folder: str, writer: Writer) -> str:
    """Write a new version of ``folder`` that supersedes earlier versions for subsequent reads."""
    return Parts(spark, folder).append(writer)


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version, or ``folder`` itself if another tool wrote it."""
    return next(reversed(Parts(spark, folder).paths().values()), folder)


def save_table(frame: DataFrame, folder: str) -> DataFrame:
    """Publish ``frame`` as Parquet and return a DataFrame that reads the written files."""
    spark = frame.sparkSession
    return spark.read.schema(frame.schema).parquet(
        publish(spark, folder, frame.write.parquet)
    )


def make_table_writer(tables: Mapping[str, DataFrame]) -> Writer:
    """Return a writer that writes several Parquet tables concurrently to subfolders of one part."""

    def write_tables(path: str) -> None:
        spark = next(iter(tables.values())).sparkSession
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, f"{path}/{name}")
                for name, df in tables.items()
            ],
        )

    return write_tables


def write_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str, path: str
) -> None:
    """Write a few in-memory rows to a new Parquet folder without running a Spark job."""
    write_bytes(
        spark,
        f"{path}/part-00000.parquet",
        encode_parquet(to_arrow_table(rows, schema)),
    )


def save_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str, folder: str
) -> None:
    """Publish a few in-memory rows, such as fitted parameters, as a Parquet table."""
    publish(spark, folder, partial(write_rows, spark, rows, schema))


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of a Parquet table."""
    return spark.read.parquet(get_current_version_path(spark, folder))


class FileLoads:
    """Tables loaded from source files, where reloading a file replaces all rows that came from it.

    Every table has a ``file_path`` column. The tables of one load are committed atomically.
    """

    FILES = "files"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._loads = Parts(spark, folder)

    def load(self, files_df: DataFrame, tables: Mapping[str, DataFrame]) -> None:
        """Commit a load: ``files_df`` has one row per source file, and ``tables`` hold those files' rows."""
        self._loads.append(make_table_writer({self.FILES: files_df, **tables}))

    def read(self, table_name: str) -> DataFrame:
        """Read a table, keeping only the rows from each file's latest load."""
        load_paths = list(self._loads.paths().values())
        if not load_paths:
            raise FileNotFoundError(
                f"Nothing has been loaded into {self._loads.folder}"
            )
        if len(load_paths) == 1:
            return self._spark.read.parquet(f"{load_paths[0]}/{table_name}")

        def read_all_loads(name: str) -> DataFrame:
            df = self._spark.read.parquet(*(f"{path}/{name}" for path in load_paths))
            return df.selectExpr(
                "*", "split_part(_metadata.file_path, '/', -3) AS _load"
            )

        superseded_df = (
            read_all_loads(self.FILES)
            .selectExpr(
                "file_path",
                "_load",
                "max(_load) OVER (PARTITION BY file_path) AS _latest",
            )
            .filter("_load < _latest")
        )
        return (
            read_all_loads(table_name)
            .join(superseded_df, ["file_path", "_load"], "left_anti")
            .drop("_load")
        )
