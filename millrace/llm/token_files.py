"""Token files for training: a flat array of token ids, with Elias-Fano encoded document boundaries.

Documents are stored in ascending ``doc_id`` order and split into shards of two files each:

- ``NAME.ids``: the concatenated token ids, little-endian, 16 bits wide if the vocabulary fits and 32 otherwise.
- ``NAME.idx``: a header (magic, bytes per id, minimum doc_id), then two Elias-Fano sequences: the
  document offsets in the token array, and the doc_ids relative to the minimum. This takes about two
  bytes per document, compared with sixteen for plain offset and id tables.

A Parquet ``manifest`` lists the shards with the number of documents and tokens that precede each. Only
listed shards are read, so orphaned files from a failed task are harmless.

A null or empty text is stored as just the end-of-document id. Rows with duplicate doc_ids are all stored,
ordered by a hash of their text, and null doc_ids sort last. Invalid UTF-8 is replaced by U+FFFD.
"""

import hashlib
import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import elias_fano
from millrace.llm.arrays import lengths_to_offsets, list_rows, pack_rows
from millrace.llm.frames import to_record_batch, select_id_and_text, settle, text_slices
from millrace.llm.tokenizing import TextEncoder
from millrace.runtime import arrow_schema
from millrace.sources.filesystem import FileWriter, task_output, resolve_task_uri
from millrace.sources.store import get_current_version_path, publish

SHARD_TOKENS = 16_000_000

_MAGIC = b"EFTOKEN1"
_HEADER = "<8sIq"
_HEADER_BYTES = struct.calcsize(_HEADER)
_SHARD_SCHEMA = "name string, n_docs bigint, n_tokens bigint, index_bytes bigint"
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, first_doc bigint, first_token bigint"
_ENCODE_BATCH_BYTES = 2 << 20
_READ_DOCS, _READ_TOKENS = 4096, 2_000_000


class TokenShard:
    """Random-access reader for the documents of one shard, indexed from 0."""

    def __init__(self, filesystem: FileSystem, path: str) -> None:
        with filesystem.open_input_file(f"{path}.idx") as file:
            index = file.read()
        magic, self._id_bytes, self._smallest_id = struct.unpack_from(_HEADER, index)
        if magic != _MAGIC:
            raise ValueError(f"{path}.idx is not a token index")
        self._boundaries = elias_fano.EliasFano(index, _HEADER_BYTES)
        self._doc_ids = elias_fano.EliasFano(index, self._boundaries.end)
        self._filesystem, self._path = filesystem, path

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def bounds(self, start: int, stop: int) -> np.ndarray:
        """Return the token offset of each document in ``[start, stop)``, followed by the end offset of the last."""
        return self._boundaries.select(np.arange(start, stop + 1)).astype(np.int64)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the doc_ids of the documents in ``[start, stop)``."""
        non_null_ids = (
            self._doc_ids.select(np.arange(start, min(stop, len(self._doc_ids)))).view(
                np.int64
            )
            + self._smallest_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(stop - start - len(non_null_ids), pa.int64()),
            ]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read a slice of the token array with a single range read."""
        with self._filesystem.open_input_file(f"{self._path}.ids") as file:
            content = file.read_at(
                (stop - start) * self._id_bytes, start * self._id_bytes
            )
        return np.frombuffer(content, f"<u{self._id_bytes}", stop - start)


def _write_shard(
    writer: FileWriter,
    prefix: str,
    chunks: list[tuple[pa.Array, np.ndarray, np.ndarray]],
) -> tuple:
    """Write encoded chunks as one shard, with a hash of its index in the name, and return its manifest row."""
    doc_ids, token_ids, lengths = zip(*chunks, strict=True)
    non_null_ids = pa.concat_arrays(doc_ids).drop_null().to_numpy()
    offsets = lengths_to_offsets(np.concatenate(lengths))
    min_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    index = (
        struct.pack(_HEADER, _MAGIC, token_ids[0].itemsize, min_doc_id)
        + elias_fano.encode(offsets)
        + elias_fano.encode((non_null_ids - min_doc_id).view(np.uint64))
    )
    name = f"{prefix}-{hashlib.sha256(index).hexdigest()[:12]}"
    writer.write(f"{name}.ids", *token_ids)
    writer.write(f"{name}.idx", index)
    return name, len(offsets) - 1, int(offsets[-1]), len(index)


def _get_cached_encoder(tokenizer_broadcast: Broadcast) -> TextEncoder:
    """Return the encoder, cached on the broadcast value so that a worker reuses it and its word cache across tasks."""
    cache = tokenizer_broadcast.value
    if "encoder" not in cache:
        cache["encoder"] = TextEncoder(cache["json"])
    return cache["encoder"]


def _encode_shards(
    batches: Iterable[pa.RecordBatch],
    tokenizer_broadcast: Broadcast,
    end_id: int,
    id_dtype: str,
    shard_tokens: int,
) -> Iterator[list]:
    """Tokenize the batches and yield one list of (doc_ids, token ids, lengths) chunks per shard."""
    encoder = _get_cached_encoder(tokenizer_broadcast)
    chunks = []
    for batch in batches:
        for row_slice in text_slices(
            batch["text"], min(_ENCODE_BATCH_BYTES, shard_tokens)
        ):
            token_ids, offsets = encoder.encode(batch["text"][row_slice])
            doc_ids = pa.concat_arrays([batch["doc_id"][row_slice]])
            chunks.append(
                (
                    doc_ids,
                    np.insert(token_ids.astype(id_dtype), offsets[1:], end_id),
                    np.diff(offsets) + 1,
                )
            )
            if sum(len(token_ids) for _, token_ids, _ in chunks) >= shard_tokens:
                yield chunks
                chunks.clear()
    if chunks:
        yield chunks
    # Arrow's memory pool would otherwise retain freed memory, even while the worker is idle.
    pa.default_memory_pool().release_unused()


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, publish the shards and return the manifest.

    ``tokenizer_path`` is a local ``tokenizers`` JSON file, which is broadcast. The texts are range-partitioned
    in one shuffle; token ids are never shuffled. A shard is closed once it reaches ``shard_tokens``.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_dtype = "<u2" if max_token_id < 1 << 16 else "<u4"
    tokenizer_broadcast = spark.sparkContext.broadcast({"json": tokenizer_json})
    output_schema = arrow_schema(_SHARD_SCHEMA)
    sorted_df = select_id_and_text(docs).orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text")
    )
    texts_df = sorted_df.selectExpr("doc_id", "make_valid_utf8(text) AS text")

    def write_version(path: str) -> None:
        with task_output(spark, path) as output:

            def write_partition(batches):
                writer = output.open()
                partition_id = TaskContext.get().partitionId()
                for shard_index, chunks in enumerate(
                    _encode_shards(
                        batches, tokenizer_broadcast, end_id, id_dtype, shard_tokens
                    )
                ):
                    row = _write_shard(
                        writer, f"{partition_id:08d}-{shard_index:06d}", chunks
                    )
                    yield to_record_batch([[value] for value in row], output_schema)

            shards_df = settle(
                texts_df.mapInArrow(write_partition, _SHARD_SCHEMA), "token-shards"
            )
        tokenizer_broadcast.destroy()
        # The unpartitioned window sees only one small row per shard: about three million for 100 TB of text.
        shards_df.selectExpr(
            "*",
            "sum(n_docs) OVER (ORDER BY name) - n_docs AS first_doc",
            "sum(n_tokens) OVER (ORDER BY name) - n_tokens AS first_token",
        ).write.parquet(f"{path}/manifest")

    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{publish(spark, folder, write_version)}/manifest"
    )


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an integer array or, if ``packed``, a binary value of little-endian 32-bit integers.
    """
    path = get_current_version_path(spark, folder)
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    uri = resolve_task_uri(spark, path)
    output_schema = arrow_schema(schema)
    to_rows = pack_rows if packed else list_rows

    def read_shards(batches):
        filesystem, root = FileSystem.from_uri(uri)
        for manifest_row in (row for batch in batches for row in batch.to_pylist()):
            shard = TokenShard(filesystem, f"{root}/{manifest_row['name']}")
            start = 0
            while start < len(shard):
                offsets = shard.bounds(start, min(start + _READ_DOCS, len(shard)))
                offsets = offsets[
                    : np.searchsorted(offsets, offsets[0] + _READ_TOKENS) + 1
                ]
                stop = start + len(offsets) - 1
                token_ids = to_rows(
                    shard.ids(offsets[0], offsets[-1]).astype("<i4"),
                    offsets - offsets[0],
                )
                global_offsets = offsets[:-1] + manifest_row["first_token"]
                yield to_record_batch(
                    [
                        shard.doc_ids(start, stop),
                        global_offsets,
                        np.diff(offsets),
                        token_ids,
                    ],
                    output_schema,
                )
                start = stop

    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    n_shards = manifest_df.count()
    n_tasks = max(
        min(n_shards, spark.sparkContext.defaultParallelism), n_shards // 4, 1
    )
    return manifest_df.repartition(n_tasks).mapInArrow(read_shards, schema)
