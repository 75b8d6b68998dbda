"""Streaming ingestion of shards, image samples and vector collection updates."""

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from millrace.operators.collection import DIMENSIONS, VectorCollection
from millrace.operators.image_pairs import image_files, parse_label_files
from millrace.runtime import new_scratch_path, repartition_small_scan
from millrace.sources.tables import SCHEMAS, read_table, stream_folder, stream_table
from millrace.streaming.job import (
    StreamJob,
    create_append_job,
    create_foreach_batch_job,
)

# Timestamps and class ids are serialized as text so pandas cannot apply a time zone or coerce them to floats.
_PENDING_FILE_SCHEMA = "is_image boolean, content binary, arrived_at string"
_PAIR_SCHEMA = (
    "stem string, label binary, label_at string, image binary, image_at string"
)


def consume_shards(
    spark: SparkSession,
    shard_folder: str,
    schema: str,
    folder: str,
    files_per_batch: int,
) -> StreamJob:
    """Copy the rows of a folder of Parquet shards, ``files_per_batch`` shards at a time."""
    return create_append_job(
        stream_folder(spark, shard_folder, schema, files_per_batch), folder
    )


def _pair_files_by_stem(
    key: tuple, arrivals: Iterator[pd.DataFrame], waiting: GroupState
) -> Iterator[pd.DataFrame]:
    """Buffer a stem's first file in state until the second arrives, then emit the pair and clear the state."""
    pending_files = [waiting.get] if waiting.exists else []
    for pdf in arrivals:
        pending_files += zip(
            pdf.is_image.tolist(), pdf.content, pdf.arrived_at, strict=True
        )
    files_by_type = {
        is_image: (bytes(content), arrived_at)
        for is_image, content, arrived_at in pending_files
    }
    if len(files_by_type) == 1:
        waiting.update(pending_files[-1])
    else:
        waiting.remove()
        column_names = ["stem", "label", "label_at", "image", "image_at"]
        yield pd.DataFrame(
            [(*key, *files_by_type[False], *files_by_type[True])], columns=column_names
        )


def pair_image_label_stream(files_df: DataFrame, folder: str) -> StreamJob:
    """Append a sample, with its ``image`` bytes, once its image and label files have both arrived, in either order.

    The state holds only unmatched files. Each path arrives once, so a stem's state is cleared when its
    second file arrives, even if the label contains no class.
    """
    images_df = image_files(files_df).selectExpr(
        "stem",
        "TRUE AS is_image",
        "payload AS content",
        "string(modified_at) AS arrived_at",
    )
    labels_df = parse_label_files(files_df).selectExpr(
        "stem", "FALSE", "binary(coalesce(string(class_id), ''))", "string(modified_at)"
    )
    files_by_stem = (
        images_df.where("content IS NOT NULL").union(labels_df).groupBy("stem")
    )
    pairs_df = files_by_stem.applyInPandasWithState(
        _pair_files_by_stem,
        _PAIR_SCHEMA,
        _PENDING_FILE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    samples_df = pairs_df.where("length(label) > 0").selectExpr(
        "stem",
        "int(string(label)) AS class_id",
        "md5(image) AS image_md5",
        "greatest(CAST(image_at AS timestamp_ntz), CAST(label_at AS timestamp_ntz)) AS ready_at",
        "image",
    )
    return create_append_job(samples_df, folder)


def upsert_vector_stream(
    updates_df: DataFrame, folder: str, dimensions: int = DIMENSIONS
) -> StreamJob:
    """Upsert incoming vector updates into the collection in ``folder``, which is the job's only state."""
    collection = VectorCollection(updates_df.sparkSession, folder, dimensions)
    return create_foreach_batch_job(
        updates_df,
        folder,
        lambda batch_df, _: collection.upsert(batch_df),
        collection.entries,
    )


def stream_shard_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sentence pairs as shards and consume them in two runs, the second resuming from the checkpoint."""
    folder = new_scratch_path(spark, "shard-stream")
    shard_folder = f"{folder}/shards"
    repartition_small_scan(read_table(spark, data_dir, "sentence_pairs")).write.parquet(
        shard_folder, compression="zstd"
    )
    files_per_batch = math.ceil(spark.sparkContext.defaultParallelism / 2)
    job = consume_shards(
        spark,
        shard_folder,
        SCHEMAS["sentence_pairs"],
        f"{folder}/consumed",
        files_per_batch,
    )
    job.catch_up(stop_after_batches=1)
    return job.catch_up()


def stream_image_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored files and return the paired image samples with the time each became complete."""
    files_df = stream_table(spark, data_dir, "stored_files")
    return (
        pair_image_label_stream(files_df, new_scratch_path(spark, "samples"))
        .catch_up()
        .drop("image")
    )


def stream_vector_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the vector updates and return the resulting collection."""
    updates_df = stream_table(spark, data_dir, "vector_updates")
    return upsert_vector_stream(
        updates_df, new_scratch_path(spark, "collection")
    ).catch_up()
