"""Train a linear binary classifier for wine quality."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace import wine
from millrace.models.features import Scaler, is_usable
from millrace.models.linear import (
    N_EPOCHS,
    LinearModel,
    evaluate,
    fit_to_convergence,
    gradient_step,
    sgd_epochs,
)
from millrace.operators.sampling import SEED
from millrace.runtime import cached, new_scratch_path, create_small_dataframe
from millrace.sources.store import save_rows
from millrace.sources.tables import read_table

GOOD_QUALITY_THRESHOLD = 6


def prepare_wine_features(samples: DataFrame, folder: str) -> DataFrame:
    """Standardize the usable samples, set ``class_id`` to 1 for good wines, and save the scaler to ``folder/scaler``."""
    usable = samples.filter(is_usable(samples, wine.FEATURES, wine.LABEL))
    scaler = Scaler.fit(usable, wine.FEATURES)
    scaler.save(samples.sparkSession, f"{folder}/scaler")
    is_good = f"int({wine.LABEL} >= {GOOD_QUALITY_THRESHOLD})"
    return scaler.transform(usable).selectExpr(
        wine.KEY, f"{is_good} AS class_id", *wine.FEATURES
    )


def train_by_epochs(
    train_df: DataFrame,
    key: str,
    features: Sequence[str],
    folder: str,
    n_epochs: int = N_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Train with SGD over shuffled epochs, and write each epoch's weights, metrics and timings to ``folder/epochs``.

    ``total_seconds`` and ``mean_batch_seconds`` are cumulative up to and including that epoch.
    """
    spark, history = train_df.sparkSession, []
    total_seconds = 0.0
    batch_seconds = 0.0
    n_batches = 0
    with cached(train_df):
        start_time = time.monotonic()
        for epoch_no, epoch in enumerate(
            sgd_epochs(train_df, key, features, n_epochs, seed=seed)
        ):
            epoch_seconds = time.monotonic() - start_time
            total_seconds += epoch_seconds
            batch_seconds += epoch.batch_seconds
            n_batches += epoch.n_batches
            timings = (
                epoch_seconds,
                total_seconds,
                batch_seconds / n_batches if n_batches else None,
            )
            history.append(
                (
                    epoch_no,
                    epoch.model.weights,
                    *evaluate(train_df, epoch.model),
                    *timings,
                )
            )
            epoch.model.save(spark, f"{folder}/model")
            start_time = time.monotonic()
    schema = (
        "epoch_no int, weights array<double>, n_samples bigint, mean_loss double, accuracy double,"
        " epoch_seconds double, total_seconds double, mean_batch_seconds double"
    )
    save_rows(spark, history, schema, f"{folder}/epochs")
    return create_small_dataframe(spark, history, schema)


def train_by_steps(
    train_df: DataFrame,
    key: str,
    features: Sequence[str],
    folder: str,
    n_epochs: int = N_EPOCHS,
    n_batches: int = 10,
) -> DataFrame:
    """Train on large fixed batches and return the loss curve, which is reproducible on any cluster.

    Rows are assigned to batches by the integer ``key`` and partitioned by batch, so an epoch reads each row once.
    """
    spark = train_df.sparkSession
    model = LinearModel.zero(features)
    loss_curve = []
    batched = train_df.selectExpr("*", f"int(pmod({key}, {n_batches})) AS batch_no")
    path = new_scratch_path(spark, "batches")
    batched.write.partitionBy("batch_no").parquet(path)
    batches = spark.read.schema(batched.schema).parquet(path)
    for epoch_no in range(n_epochs):
        for batch_no in range(n_batches):
            n_samples, loss, model = gradient_step(
                batches.filter(f"batch_no = {batch_no}"), model
            )
            if n_samples:
                loss_curve.append((epoch_no, batch_no, n_samples, loss))
    model.save(spark, f"{folder}/model")
    return create_small_dataframe(
        spark, loss_curve, "epoch_no int, batch_no int, n_samples bigint, loss double"
    )


def train_to_convergence(
    train_df: DataFrame, features: Sequence[str], folder: str
) -> DataFrame:
    """Fit to convergence, save ``folder/model`` and ``folder/losses``, and add each row's ``probability`` of class 1."""
    spark = train_df.sparkSession
    with cached(train_df):
        model, losses = fit_to_convergence(train_df, features)
    model.save(spark, f"{folder}/model")
    save_rows(
        spark, enumerate(losses), "iteration_no int, loss double", f"{folder}/losses"
    )
    return train_df.selectExpr("*", f"{model.probability} AS probability")


def _prepare_training_data(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    folder = new_scratch_path(spark, "linear")
    return (
        prepare_wine_features(
            read_table(spark, data_dir, "wine_samples", as_stored=True), folder
        ),
        folder,
    )


def linear_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights, loss and accuracy after each of three shuffled epochs."""
    train_df, folder = _prepare_training_data(spark, data_dir)
    epochs = train_by_epochs(train_df, wine.KEY, wine.FEATURES, folder)
    return epochs.selectExpr(
        "epoch_no",
        "n_samples",
        "weights",
        "mean_loss",
        "100 * accuracy AS accuracy_pct",
    )


def linear_classifier_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss before each of thirty large-batch gradient steps."""
    train_df, folder = _prepare_training_data(spark, data_dir)
    return train_by_steps(train_df, wine.KEY, wine.FEATURES, folder)


def linear_classifier_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable sample's predicted probability of being a good wine."""
    train_df, folder = _prepare_training_data(spark, data_dir)
    return train_to_convergence(train_df, wine.FEATURES, folder).select(
        wine.KEY, "class_id", "probability"
    )
