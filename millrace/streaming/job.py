"""Restartable streaming jobs with append, update and ``foreachBatch`` sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.functions.sql import literal
from millrace.operators.ordering import get_latest_records
from millrace.runtime import is_local
from millrace.sources.store import Parts, format_part_name

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamJob:
    """A stream that writes its outputs to ``folder``; ``result`` reads the main output's current contents.

    Progress is checkpointed in ``folder/checkpoint``, so creating the same job on the same folder resumes it.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    needs_rocksdb: bool = False

    def _start(self, **trigger_options: object) -> StreamingQuery:
        """Start the query. It copies the session config, so the state store setting can be restored afterwards."""
        conf = self.spark.conf
        original_provider = self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        # The state never expires, so use RocksDB to keep it on executor disk rather than on the heap.
        if self.needs_rocksdb or not (is_local(self.spark) or original_provider):
            conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return (
                self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger_options)
                .start()
            )
        finally:
            conf.unset(_STATE_STORE_PROVIDER_KEY)
            if original_provider:
                conf.set(_STATE_STORE_PROVIDER_KEY, original_provider)

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Keep processing new input until the returned query is stopped."""
        return self._start(processingTime=interval)

    def catch_up(self, stop_after_batches: int | None = None) -> DataFrame:
        """Process available input and return the result, stopping early after ``stop_after_batches`` micro-batches."""
        query = self._start(availableNow=True)
        try:
            if stop_after_batches is None:
                query.awaitTermination()
            else:
                while (
                    not query.awaitTermination(0.05)
                    and len(query.recentProgress) < stop_after_batches
                ):
                    continue
        finally:
            query.stop()
        return self.result()


def create_append_job(
    stream_df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append each row exactly once to the Parquet table ``folder/rows``."""
    spark = stream_df.sparkSession
    path = f"{folder}/rows"
    writer = (
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
    )
    return StreamJob(
        spark, folder, writer, lambda: spark.read.schema(stream_df.schema).parquet(path)
    )


def create_update_job(
    updates_df: DataFrame, keys: Sequence[str], folder: str, needs_rocksdb: bool = False
) -> StreamJob:
    """Write a stateful stream's updated rows to ``folder/rows``, as one Parquet part per micro-batch.

    Current values are in Spark's state store, so batches never read this table. Readers take the latest row per key.
    """

    def with_batch_no(df: DataFrame, batch_no: int) -> DataFrame:
        return df.selectExpr("*", f"{literal(batch_no)} AS _batch_no")

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        if parts.paths(format_part_name(batch_no)):
            # This replayed batch is already written, but Spark commits its state only if it is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            parts.add(
                format_part_name(batch_no),
                with_batch_no(batch_df, batch_no).write.parquet,
            )

    def read_latest() -> DataFrame:
        return get_latest_records(
            parts.read(with_batch_no(updates_df, 0).schema), keys, "_batch_no"
        ).drop("_batch_no")

    parts = Parts(updates_df.sparkSession, f"{folder}/rows")
    writer = updates_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return StreamJob(
        updates_df.sparkSession, folder, writer, read_latest, needs_rocksdb
    )


def create_foreach_batch_job(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Pass each micro-batch and its number to ``write_batch``, which must be idempotent as batches can be replayed."""
    return StreamJob(
        stream_df.sparkSession,
        folder,
        stream_df.writeStream.foreachBatch(write_batch),
        read_result,
    )
