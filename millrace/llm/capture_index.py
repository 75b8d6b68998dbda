"""A two-level index of the captures in a web archive.

The lower level is one CDXJ line per capture (URL key, timestamp and record location), sorted and
stored as gzip blocks in ``.cdx.gz`` files. The upper level is a sparse ``directory`` with a prefix
of each block's first line. A lookup binary-searches the directory in memory, fetches the candidate
blocks with range reads, and searches their lines.

Block size grows with the index, so the directory has at most ``MAX_BLOCKS`` entries plus one per
file and can always be broadcast. Sorting on the whole line avoids skew: a URL with many captures is
spread across blocks and tasks like any other key range.
"""

import hashlib
import math
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import batched, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from millrace.runtime import arrow_schema
from millrace.sources.filesystem import FileWriter, task_output, resolve_task_uri

BLOCK_LINES = 1000
MAX_BLOCKS = 200_000
FILE_BYTES = 64 << 20

LOCATION_SCHEMA = "file string, offset bigint, length bigint"
_DIRECTORY_SCHEMA = f"first_line string, {LOCATION_SCHEMA}"
_CAPTURE_SCHEMA = f"url string, record_type string, digest string, {LOCATION_SCHEMA}"
_DIRECTORY_KEY_CHARS = 160
_MIN_TASK_BYTES = 128 << 10
_MAX_TASK_BYTES = 32 << 20
_GZIP_WBITS = 31
# Sorts after every character in an index line.
_PREFIX_END_SENTINEL = "\x7f"


def write_members(
    writer: FileWriter,
    members: Iterable[tuple[bytes, dict]],
    suffix: str,
    file_bytes: int = FILE_BYTES,
) -> Iterator[list[dict]]:
    """Concatenate a task's gzip members into files and add the ``LOCATION_SCHEMA`` fields to each member's row.

    File names include a content hash, so a retried task cannot corrupt a file referenced by another attempt.
    """
    file_counter = count()

    def write_file(content: bytearray, rows: list[dict]) -> list[dict]:
        stem = f"{TaskContext.get().partitionId():06d}-{next(file_counter):04d}"
        name = f"{stem}-{hashlib.sha256(content).hexdigest()[:12]}{suffix}"
        writer.write(name, content)
        return [row | {"file": name} for row in rows]

    content, rows = bytearray(), []
    for member, row in members:
        rows.append(row | {"offset": len(content), "length": len(member)})
        content += member
        if len(content) >= file_bytes:
            yield write_file(content, rows)
            content, rows = bytearray(), []
    if rows:
        yield write_file(content, rows)


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict]:
    """Yield rows as dicts, converting only ``chunk_size`` of them to Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch[start : start + chunk_size].to_pylist()


def read_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the number of tasks to use for range reads of ``n_bytes`` of compressed data.

    Adaptive query execution would only see the size of the pointer rows and coalesce them into one task.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(
        min(cores, n_bytes // _MIN_TASK_BYTES), math.ceil(n_bytes / _MAX_TASK_BYTES), 1
    )


def write_index(
    captures: DataFrame, index_dir: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of stored captures to a new directory. The captures also need ``key`` and ``timestamp``."""
    block_lines, pa_schema = max(
        block_lines, math.ceil(captures.count() / MAX_BLOCKS)
    ), arrow_schema(_DIRECTORY_SCHEMA)
    fields = ", ".join(arrow_schema(_CAPTURE_SCHEMA).names)
    lines = captures.selectExpr(
        f"concat_ws(' ', key, timestamp, to_json(struct({fields}))) AS line"
    ).orderBy("line")

    def compress_block(block: tuple[str, ...]) -> tuple[bytes, dict]:
        content = "".join(f"{line}\n" for line in block).encode()
        return zlib.compress(content, wbits=_GZIP_WBITS), {
            "first_line": block[0][:_DIRECTORY_KEY_CHARS]
        }

    with task_output(captures.sparkSession, index_dir) as output:

        def write_blocks(batches):
            blocks = batched((row["line"] for row in iter_rows(batches)), block_lines)
            for entries in write_members(
                output.open(), map(compress_block, blocks), ".cdx.gz"
            ):
                yield pa.RecordBatch.from_pylist(entries, pa_schema)

        lines.mapInArrow(write_blocks, _DIRECTORY_SCHEMA).write.parquet(
            f"{index_dir}/directory"
        )


def search_index(prefixes: DataFrame, index_dir: str) -> DataFrame:
    """Return the captures whose index lines start with a ``prefix``, once per distinct matching prefix."""
    spark = prefixes.sparkSession
    uri = resolve_task_uri(prefixes.sparkSession, index_dir)
    directory = (
        spark.read.schema(_DIRECTORY_SCHEMA).parquet(f"{index_dir}/directory").toArrow()
    )
    directory_broadcast = spark.sparkContext.broadcast(directory.sort_by("first_line"))
    probe_schema = arrow_schema("block int, prefix string")
    line_schema = arrow_schema("line string")

    def get_block_range(first_lines: list[str], prefix: str) -> range:
        key = prefix[:_DIRECTORY_KEY_CHARS]
        return range(
            max(bisect_left(first_lines, key) - 1, 0),
            bisect_left(first_lines, key + _PREFIX_END_SENTINEL),
        )

    def find_blocks(batches):
        first_lines = directory_broadcast.value["first_line"].to_pylist()
        for batch in batches:
            rows = [
                row | {"block": block}
                for row in batch.to_pylist()
                for block in get_block_range(first_lines, row["prefix"])
            ]
            yield pa.RecordBatch.from_pylist(rows, probe_schema)

    def find_lines(batches):
        filesystem, root = FileSystem.from_uri(uri)
        for block, block_probes in groupby(iter_rows(batches), itemgetter("block")):
            (entry,) = directory_broadcast.value.slice(block, 1).to_pylist()
            with filesystem.open_input_file(f"{root}/{entry['file']}") as file:
                lines = (
                    zlib.decompress(
                        file.read_at(entry["length"], entry["offset"]), _GZIP_WBITS
                    )
                    .decode()
                    .splitlines()
                )
            spans = (
                (
                    bisect_left(lines, row["prefix"]),
                    bisect_left(lines, row["prefix"] + _PREFIX_END_SENTINEL),
                )
                for row in block_probes
            )
            yield pa.record_batch(
                [[line for start, stop in spans for line in lines[start:stop]]],
                line_schema,
            )

    probes = (
        prefixes.select("prefix")
        .distinct()
        .mapInArrow(find_blocks, "block int, prefix string")
    )
    partitioned_probes = probes.repartitionByRange(
        read_task_count(spark, sum(directory["length"].to_pylist())), "block", "prefix"
    )
    lines = partitioned_probes.sortWithinPartitions("block", "prefix").mapInArrow(
        find_lines, "line string"
    )
    return lines.selectExpr(
        f"from_json(split_part(line, ' ', 3), '{_CAPTURE_SCHEMA}') AS capture"
    ).select("capture.*")
