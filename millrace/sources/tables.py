"""Batch and streaming readers for the named Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from millrace import press, wine
from millrace.sources.filesystem import fingerprint_files

# A backlog is processed in micro-batches of up to this many files, each committed as it completes.
FILES_PER_BATCH = 10_000

SCHEMAS = {
    "press_readings": f"reading_id bigint, {press.VALUES_SCHEMA}",
    "reviewed_readings": f"review_id bigint, {press.VALUES_SCHEMA}, context string",
    "stored_files": "file_path string, modified_at timestamp_ntz, payload binary",
    "model_replies": (
        "reply_id bigint, request_id bigint, attempt_no int, http_status int, reply_text string,"
        " replied_at timestamp_ntz"
    ),
    "vector_updates": (
        "update_id bigint, doc_key string, doc_text string, embedding array<float>, sent_at timestamp_ntz"
    ),
    "search_queries": "query_id bigint, query_text string, embedding array<float>",
    "wine_samples": "sample_id bigint, "
    + ", ".join(f"{name} {data_type}" for name, data_type in wine.VALUE_TYPES.items()),
    "forest_trees": (
        "tree_id bigint, scaler_mean array<double>, scaler_scale array<double>, nodes array<struct<"
        "feature_no: int, threshold: double, left_no: int, right_no: int, class_counts: array<bigint>>>"
    ),
    "sentence_pairs": "pair_id bigint, split_name string, sentence1 string, sentence2 string, pair_label int",
    "training_log": (
        "log_id bigint, run_id bigint, phase string, epoch_no int, step_no int, loss double,"
        " n_correct int, n_samples int, batch_seconds double, logged_at timestamp_ntz"
    ),
    "prediction_log": (
        "prediction_id bigint, run_id bigint, task_name string, example_no bigint, true_class int,"
        " predicted_class int, logits array<float>"
    ),
    "chat_calls": (
        "call_id bigint, case_id bigint, check_kind string, topic string,"
        " messages array<struct<role: string, content: string>>, max_tokens int,"
        " temperature double, response string, called_at timestamp_ntz"
    ),
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, as_stored: bool = False
) -> DataFrame:
    """Read ``TABLE_NAME.parquet``, a file or a folder, with its declared schema.

    Missing columns are read as nulls. To detect them, set ``as_stored`` to use the files' own schema instead.
    """
    reader = spark.read if as_stored else spark.read.schema(SCHEMAS[table_name])
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def fingerprint_table(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return a fingerprint of the table's current contents without reading its data."""
    return fingerprint_files(spark, f"{data_dir}/{table_name}.parquet")


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in ``folder`` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``TABLE_NAME.parquet`` as a stream with its declared schema.

    The file stream source requires a folder or a glob. The braces make the path a glob that matches
    the table whether it is a single file or a folder.
    """
    return stream_folder(
        spark, f"{data_dir}/{{{table_name}.parquet}}", SCHEMAS[table_name]
    )
