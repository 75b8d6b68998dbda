"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.runtime import arrow_schema, materialize, new_scratch_path

# NumPy is fastest when the arrays built from a slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 20
MAX_BROADCAST_BYTES = 32 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Spark's default limit on the number of buckets per table.
_MAX_BUCKETS = 100_000


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def settle(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and have Spark clean up its upstream shuffle files.

    Without the cleanup, shuffle files from every step of an operator would accumulate on the executors' disks.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, name)


def store_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Materialize ``df`` like ``settle``, bucketed by ``key`` so that grouping or joining on it needs no shuffle."""
    spark = df.sparkSession
    table_name = f"blocks_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(min(n_buckets, _MAX_BUCKETS), key)
    with _shuffle_cleanup_enabled(spark):
        writer.saveAsTable(
            table_name,
            "parquet",
            path=new_scratch_path(spark, "blocks"),
            compression="zstd",
        )
    bucketed_df = spark.table(table_name)
    # The table is external, so dropping it removes only the catalog entry and keeps the data files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(materialized_df: DataFrame, row_bytes: str = "48") -> DataFrame:
    """Add a broadcast hint if the sum of the SQL expression ``row_bytes`` is at most ``MAX_BROADCAST_BYTES``."""
    estimated_bytes = materialized_df.selectExpr(
        f"coalesce(sum({row_bytes}), 0)"
    ).first()[0]
    return (
        F.broadcast(materialized_df)
        if estimated_bytes <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, which every operator reads, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given ``schema`` from NumPy arrays, lists or Arrow arrays."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with at most ``max_bytes`` of text each. An oversized row gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            int(np.searchsorted(end_offsets, start_offset + max_bytes, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def per_text(func: Callable[..., Sequence], schema_ddl: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that returns a struct with the fields in ``schema_ddl``.

    ``func`` receives a slice of the text column and of any additional columns, and returns one array per field.
    """
    schema = arrow_schema(schema_ddl)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in text_slices(columns[0])
        ]
        return pa.concat_arrays(
            [to_record_batch(result, schema).to_struct_array() for result in results]
        )

    return F.arrow_udf(apply_in_slices, schema_ddl)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by an integer ``key`` so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
