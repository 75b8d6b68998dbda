"""Reports built from historical training run logs, using the latest prediction for each example."""

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import columns
from millrace.operators import metrics, training_runs
from millrace.operators.ordering import get_latest_records, rank_by_fraction
from millrace.operators.validation import require
from millrace.runtime import materialize
from millrace.sources.tables import read_table

_EXAMPLE_KEYS = ["run_id", "example_no"]


def evaluate_run_gates(predictions_df: DataFrame, strict: bool = False) -> DataFrame:
    """Compute each run's accuracy and gate results, and check that it predicted every example exactly once."""
    examples_df = predictions_df.groupBy(*_EXAMPLE_KEYS).agg(
        *columns(
            truth="max_by(true_class, prediction_id)",
            guess="max_by(predicted_class, prediction_id)",
            is_single="min(prediction_id) = max(prediction_id)",
        )
    )
    runs_df = examples_df.groupBy("run_id").agg(
        *columns(
            n_examples="count(*)",
            n_labelled="count(truth)",
            accuracy=metrics.accuracy("truth", "guess"),
            one_per_example="bool_and(is_single AND guess IS NOT NULL)",
        )
    )
    gates_df = runs_df.select("*", *columns(**metrics.accuracy_gates("accuracy")))
    return (
        require(gates_df, "one_per_example AND above_50 AND above_60")
        if strict
        else gates_df
    )


def compute_logit_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute each run's accuracy and F1 from binary logits, converting them to classes before any shuffle."""
    class_expr = metrics.class_from_logits("logits")
    classes_df = predictions_df.selectExpr(
        *_EXAMPLE_KEYS, "prediction_id", "true_class", f"{class_expr} AS guess"
    )
    return metrics.binary_metrics(
        get_latest_records(classes_df, _EXAMPLE_KEYS, "prediction_id"),
        "true_class",
        "guess",
        ["run_id"],
    )


def build_leaderboard(
    predictions_df: DataFrame, training_log_df: DataFrame
) -> DataFrame:
    """Rank runs that have scored logits by accuracy and join their training log summaries."""
    metrics_df = compute_logit_metrics(predictions_df).filter("n_scored > 0")
    scores_df = materialize(
        metrics_df.select("run_id", "n_scored", "accuracy"), "scores"
    )
    return rank_by_fraction(scores_df, "accuracy").join(
        training_runs.run_summaries(training_log_df), "run_id", "left"
    )


def _read_predictions(spark: SparkSession, data_dir: str, task_name: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log").filter(
        f"task_name = '{task_name}'"
    )


def run_accuracy_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Evaluate the release gates for each wine run."""
    return evaluate_run_gates(_read_predictions(spark, data_dir, "wine"), strict)


def run_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-class classification report for each wine run."""
    latest_df = get_latest_records(
        _read_predictions(spark, data_dir, "wine"), _EXAMPLE_KEYS, "prediction_id"
    )
    return metrics.classification_report(
        latest_df, "true_class", "predicted_class", ["run_id"]
    )


def run_logit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and F1 for each sentence-pair run."""
    return compute_logit_metrics(_read_predictions(spark, data_dir, "pair"))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sentence-pair runs by descending accuracy."""
    return build_leaderboard(
        _read_predictions(spark, data_dir, "pair"),
        read_table(spark, data_dir, "training_log"),
    )


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, loss and duration per run and epoch."""
    return training_runs.epoch_summaries(read_table(spark, data_dir, "training_log"))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's early stopping epoch and the best epoch, whose model is retained."""
    evaluations_df = training_runs.filter_evaluations(
        read_table(spark, data_dir, "training_log")
    )
    return training_runs.early_stopping(
        training_runs.get_latest_evaluations(evaluations_df)
    )
