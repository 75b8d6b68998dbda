"""Streaming model scoring and monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace import wine
from millrace.functions.sql import columns
from millrace.models.forest import Forest, score
from millrace.operators.behaviour import (
    CASE,
    REQUIRES_DISTINCT_RESPONSES,
    RESPONSE_DIGEST,
)
from millrace.operators.training_runs import EARLY_STOPPING_PATIENCE, filter_evaluations
from millrace.plans.scoring import load_wine_forest
from millrace.runtime import new_scratch_path
from millrace.sources.tables import stream_table
from millrace.streaming.early_stopping import track_run_statuses
from millrace.streaming.job import StreamJob, create_append_job, create_update_job


def score_sample_stream(
    samples_df: DataFrame, forest: Forest, features: Sequence[str], folder: str
) -> StreamJob:
    """Append incoming samples with their predictions, partitioned by ``status`` (``scored`` or ``quarantined``)."""
    status_expr = "if(prediction IS NULL, 'quarantined', 'scored')"
    scored_df = score(samples_df, forest, features).selectExpr(
        "*", f"{status_expr} AS status"
    )
    return create_append_job(scored_df, folder, ["status"])


def monitor_runs(
    log_df: DataFrame, folder: str, patience: int = EARLY_STOPPING_PATIENCE
) -> StreamJob:
    """Track each run's best epoch and early stopping signal, regardless of how late an epoch is logged."""
    return create_update_job(
        track_run_statuses(filter_evaluations(log_df), patience),
        ["run_id"],
        folder,
        needs_rocksdb=True,
    )


def monitor_responses(calls_df: DataFrame, folder: str) -> StreamJob:
    """Track whether all calls in each test case returned distinct responses.

    Each distinct response is a separate state row, so no single state row grows with the number of calls.
    """
    eligible_df = calls_df.filter(REQUIRES_DISTINCT_RESPONSES)
    distinct_df = (
        eligible_df.filter("response IS NOT NULL")
        .selectExpr(*CASE, f"{RESPONSE_DIGEST} AS digest")
        .dropDuplicates()
    )
    events_df = eligible_df.selectExpr(*CASE, "TRUE AS is_call").union(
        distinct_df.selectExpr(*CASE, "FALSE")
    )
    counts_df = events_df.groupBy(*CASE).agg(
        *columns(n_calls="count_if(is_call)", n_distinct="count_if(NOT is_call)")
    )
    return create_update_job(
        counts_df.selectExpr("*", "n_calls >= 2 AND n_calls = n_distinct AS success"),
        CASE,
        folder,
    )


def stream_wine_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the wine samples and return the saved forest's prediction for each complete sample."""
    samples_df = stream_table(spark, data_dir, "wine_samples")
    forest = load_wine_forest(spark, data_dir)
    result_df = score_sample_stream(
        samples_df, forest, wine.FEATURES, new_scratch_path(spark, "scores")
    ).catch_up()
    return result_df.filter("status = 'scored'").select(wine.KEY, "prediction")


def stream_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the training log and return each run's stop epoch and best epoch."""
    return monitor_runs(
        stream_table(spark, data_dir, "training_log"), new_scratch_path(spark, "runs")
    ).catch_up()


def stream_responses_differ(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the chat calls and return whether each test case's responses are all distinct."""
    return monitor_responses(
        stream_table(spark, data_dir, "chat_calls"), new_scratch_path(spark, "verdicts")
    ).catch_up()
