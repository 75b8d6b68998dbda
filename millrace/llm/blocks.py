"""Compute corpus-wide word window statistics without shuffling the text or one row per window.

The corpus is stored once as a table bucketed by *block*, a few megabytes of adjacent documents.
Each block sends one *request* entry per distinct fingerprint, so even a very frequent window costs one
entry per block. Entries are partitioned into *shards* by fingerprint and packed into one row per block
and shard. A shard receives all entries for its fingerprints and returns a *response* for each, in the same
order. Responses are joined to the bucketed table without shuffling it and matched to fingerprints by position.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from millrace.llm.arrays import pack_rows, run_offsets, unpack_rows
from millrace.llm.frames import (
    to_record_batch,
    shuffle_partitions,
    store_bucketed,
    text_slices,
)
from millrace.runtime import arrow_schema, repartition_small_scan

BLOCK_BYTES = 6 << 20
RESPONSE_SCHEMA = "block bigint, shard int, answer binary"

_ENTRIES_PER_SHARD = 2_000_000
_MIN_SHARDS = 8
_SHARDS_PER_TASK = 16
_ROW_BYTES = 32


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus persisted by ``store_blocks``. A block's rows are always passed to a function in the same order."""

    rows: DataFrame
    n_bytes: int

    def each(self, func: Callable[[pa.Table], list], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return its output columns as a DataFrame."""
        return _apply_per_group(
            self.rows,
            "block",
            lambda block_rows: func(block_rows.sort_by("row_no")),
            schema,
        )

    def each_with(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], list],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its responses, sorted by shard, and apply ``func`` to the pair."""
        pa_schema = arrow_schema(schema)

        def apply(block_rows, block_responses):
            return pa.table(
                to_record_batch(
                    func(
                        block_rows.sort_by("row_no"), block_responses.sort_by("shard")
                    ),
                    pa_schema,
                )
            )

        cogrouped = self.rows.groupBy("block").cogroup(
            responses.toDF(*responses.columns).groupBy("block")
        )
        return cogrouped.applyInArrow(apply, schema)


def repartition_by_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Repartition by ``shard``. Shards are equal in size, so they are assigned round-robin, a few per task."""
    n_tasks = max(min(n_shards, shuffle_partitions(df)), n_shards // _SHARDS_PER_TASK)
    return df.repartitionById(n_tasks, "shard")


def apply_per_shard(
    requests: DataFrame, n_shards: int, func: Callable[[pa.Table], list], schema: str
) -> DataFrame:
    """Apply ``func`` to each shard and return its output columns as a DataFrame."""
    return _apply_per_group(
        repartition_by_shard(requests, n_shards), "shard", func, schema
    )


def _apply_per_group(
    df: DataFrame, key: str, func: Callable[[pa.Table], list], schema: str
) -> DataFrame:
    pa_schema = arrow_schema(schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(to_record_batch(func(group), pa_schema)), schema
    )


def store_blocks(df: DataFrame, block_bytes: int = BLOCK_BYTES) -> BlockedCorpus:
    """Write rows to shared scratch storage in blocks of about ``block_bytes``. ``text`` must be non-null.

    There are at least as many buckets as input splits, so the data per task does not grow with the corpus.
    """

    def assign_blocks(batches):
        first_block = TaskContext.get().partitionId() << 32
        n_bytes = 0
        n_rows = 0
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            sizes = np.diff(unpack_rows(sub_batch["text"])[1]) + _ROW_BYTES
            block_ids = (
                first_block + (n_bytes + np.cumsum(sizes) - sizes) // block_bytes
            )
            new_columns = {
                "block": block_ids,
                "row_no": n_rows + np.arange(len(sub_batch)),
                "n_bytes": sizes,
            }
            yield pa.record_batch(
                [*sub_batch.columns, *new_columns.values()],
                [*sub_batch.column_names, *new_columns],
            )
            n_bytes = n_bytes + sizes.sum()
            n_rows = n_rows + len(sub_batch)

    df = repartition_small_scan(df)
    blocked_df = df.mapInArrow(
        assign_blocks,
        f"{df.schema.toDDL()}, block bigint, row_no bigint, n_bytes bigint",
    )
    bucketed_df = store_bucketed(
        blocked_df, "block", max(shuffle_partitions(df), df.rdd.getNumPartitions())
    )
    return BlockedCorpus(
        bucketed_df.drop("n_bytes"),
        bucketed_df.selectExpr("coalesce(sum(n_bytes), 0)").first()[0],
    )


def shard_count(n_entries: int) -> int:
    """Return the number of shards needed for each shard's entries to fit in one task."""
    return max(math.ceil(n_entries / _ENTRIES_PER_SHARD), _MIN_SHARDS)


def assign_shards(fingerprints: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each fingerprint's shard ID, which is monotonic in the upper 32 bits and ignores the lower 32."""
    return (((fingerprints >> 32) * np.uint64(n_shards)) >> 32).astype(np.int64)


def build_shard_requests(
    block_rows: pa.Table,
    sorted_fingerprints: np.ndarray,
    n_shards: int,
    *values: np.ndarray,
) -> list:
    """Return the ``block`` and ``shard`` columns, plus one binary column for each array of per-fingerprint values."""
    shard_ids = assign_shards(sorted_fingerprints, n_shards)
    offsets = run_offsets(shard_ids)
    block_ids = np.full(len(offsets) - 1, block_rows["block"][0].as_py())
    return [
        block_ids,
        shard_ids[offsets[:-1]],
        *(pack_rows(column, offsets) for column in values),
    ]


def answer(requests: pa.Table, values: np.ndarray, offsets: np.ndarray) -> list:
    """Build the ``RESPONSE_SCHEMA`` columns from one value per entry in a shard's requests."""
    return [
        requests["block"].to_numpy(),
        requests["shard"].to_numpy(),
        pack_rows(values, offsets),
    ]


class Groups:
    """A sort-based group-by over an array: ``keys`` holds the sorted distinct values and ``sizes`` their counts."""

    def __init__(self, values: np.ndarray) -> None:
        self._order = np.argsort(values)
        sorted_values = values[self._order]
        offsets = run_offsets(sorted_values)
        self._starts = offsets[:-1]
        self.keys = sorted_values[self._starts]
        self.sizes = np.diff(offsets)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-element values into one value per key."""
        return ufunc.reduceat(values[self._order], self._starts)

    def expand(self, values: np.ndarray) -> np.ndarray:
        """Map per-key values back to the elements, in their original order."""
        expanded = np.empty(len(self._order), values.dtype)
        expanded[self._order] = np.repeat(values, self.sizes)
        return expanded

    def numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and each element's index into them, which use less memory than this object."""
        return self.keys, self.expand(np.arange(len(self.keys), dtype=np.int32))
