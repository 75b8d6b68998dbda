"""A binary linear softmax classifier with three distributed training methods.

Training tables have a unique key, ``class_id`` (0 or 1) and finite feature columns. With two
classes only the difference between their weights matters, and gradient descent from zero keeps them
equal and opposite. The model therefore stores that difference: one coefficient per feature, then the bias.
Only model-sized aggregates are collected from the executors, never training rows.
"""

import math
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.arrays import rebatch
from millrace.functions.keyed_random import random_bits
from millrace.functions.sql import array, literal, quoted
from millrace.operators.sampling import SEED
from millrace.sources.store import load_table, save_rows

LEARNING_RATE = 0.01
N_EPOCHS = 3


@dataclass(frozen=True)
class LinearModel:
    """A binary classifier whose log-odds for class 1 are the dot product of ``coefficients`` and ``[*features, 1]``."""

    features: Sequence[str]
    coefficients: np.ndarray

    @classmethod
    def zero(cls, feature_cols: Sequence[str]) -> "LinearModel":
        """Create a model with all coefficients initialized to zero."""
        return cls(list(feature_cols), np.zeros(len(feature_cols) + 1))

    def moved(self, step: np.ndarray) -> "LinearModel":
        """Return a new model with ``step`` added to the coefficients."""
        return LinearModel(self.features, self.coefficients + step)

    @property
    def weights(self) -> list[float]:
        """The weights and bias of class 0, followed by those of class 1."""
        return np.concatenate([-self.coefficients / 2, self.coefficients / 2]).tolist()

    @property
    def inputs(self) -> list[str]:
        """SQL expressions for the features, followed by a constant 1 for the bias."""
        return [*map(quoted, self.features), "1D"]

    @property
    def margin(self) -> str:
        """SQL expression for the log-odds of class 1."""
        terms = zip(map(literal, self.coefficients), self.inputs, strict=True)
        return (
            f"({' + '.join(f'{coefficient} * {expr}' for coefficient, expr in terms)})"
        )

    @property
    def probability(self) -> str:
        """SQL expression for the probability of class 1."""
        return _sigmoid(self.margin)

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the feature names and the weights of both classes."""
        row = (self.features, self.weights)
        save_rows(
            spark, [row], "features array<string>, weights array<double>", directory
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "LinearModel":
        """Load a model written by ``save``."""
        feature_cols, weights = load_table(spark, directory).first()
        class_0_weights, class_1_weights = np.reshape(weights, (2, -1))
        return cls(feature_cols, class_1_weights - class_0_weights)


def _sigmoid(margin: str) -> str:
    return f"(1 / (1 + exp(-{margin})))"


_MEAN_LOSS = (
    "avg(greatest(_margin, 0D) - class_id * _margin + log1p(exp(-abs(_margin))))"
)


def _with_margin(df: DataFrame, model: LinearModel) -> DataFrame:
    return df.selectExpr(
        "*", f"{model.margin} AS _margin", f"{_sigmoid('_margin')} AS _chance"
    )


def _mean_gradient(model: LinearModel) -> str:
    return array(f"avg((_chance - class_id) * {expr})" for expr in model.inputs)


class Evaluation(NamedTuple):
    """Evaluation metrics for a model. Loss and accuracy are ``None`` for an empty dataset."""

    n_samples: int
    mean_loss: float | None
    accuracy: float | None


def evaluate(df: DataFrame, model: LinearModel) -> Evaluation:
    """Compute mean cross-entropy and accuracy. Ties are predicted as class 0."""
    accuracy_expr = "avg(double(int(_margin > 0) = class_id))"
    return Evaluation(
        *_with_margin(df, model)
        .selectExpr("count(*)", _MEAN_LOSS, accuracy_expr)
        .first()
    )


class StepResult(NamedTuple):
    """The result of one gradient step: the batch size, the loss before the update, and the updated model."""

    n_samples: int
    loss: float | None
    model: LinearModel


def gradient_step(
    batch_df: DataFrame, model: LinearModel, learning_rate: float = LEARNING_RATE
) -> StepResult:
    """Apply one full-batch gradient descent step to both classes' weights, using a single Spark aggregation.

    The result is the same, up to rounding, for any number of workers.
    """
    stats_df = _with_margin(batch_df, model).selectExpr(
        "count(*)", _MEAN_LOSS, _mean_gradient(model)
    )
    n_samples, loss, gradient = stats_df.first()
    return StepResult(
        n_samples,
        loss,
        model.moved(-2 * learning_rate * np.array(gradient)) if n_samples else model,
    )


def _to_design_matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    labels, *features = batch.columns
    return np.column_stack([*features, np.ones(len(batch))]), labels.to_numpy()


def positive_class_probability(margins: np.ndarray) -> np.ndarray:
    """Return the probability of class 1, using a form of the sigmoid that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def shuffled_for_workers(
    df: DataFrame, key_col: str, seed: str, n_rows: int
) -> DataFrame:
    """Randomly repartition rows into one partition per worker, in random order within each partition.

    The partition count is derived from the row count, so results do not depend on the cluster.
    It initially grows with the square root of the row count, so each worker also takes more SGD steps.
    """
    n_partitions = max(2, math.isqrt(n_rows) // 32, n_rows // 1_000_000)
    keyed_df = df.withColumn("_lot", F.expr(random_bits(seed, quoted(key_col))))
    return (
        keyed_df.repartition(n_partitions, "_lot")
        .sortWithinPartitions("_lot", key_col)
        .drop("_lot")
    )


class EpochResult(NamedTuple):
    """The model after one epoch, with the batch count and batch time summed over all workers."""

    model: LinearModel
    n_batches: int
    batch_seconds: float


def sgd_epochs(
    df: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    n_epochs: int = N_EPOCHS,
    learning_rate: float = LEARNING_RATE,
    batch_size: int = 10,
    seed: int = SEED,
) -> Iterator[EpochResult]:
    """Run stochastic gradient descent and yield the result of each epoch, a shuffled pass over all rows.

    Rows are randomly partitioned across workers. Each worker runs mini-batch SGD from the previous
    model, and the local models are averaged, weighted by row count (McDonald, Hall and Mann, 2010).
    Synchronizing after every mini-batch instead would take one Spark job per batch.
    """
    n_rows = df.count()
    result = EpochResult(LinearModel.zero(feature_cols), 0, 0.0)
    for epoch in range(n_epochs):
        if n_rows:
            shuffled_df = shuffled_for_workers(
                df, key_col, f"{seed}/epoch {epoch}", n_rows
            )
            result = _run_averaged_sgd(
                shuffled_df, n_rows, result.model, learning_rate, batch_size
            )
        yield result


def _run_averaged_sgd(
    shuffled_df: DataFrame,
    n_rows: int,
    model: LinearModel,
    learning_rate: float,
    batch_size: int,
) -> EpochResult:
    initial_coefficients = model.coefficients

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coefficients = initial_coefficients.copy()
        n_seen = 0
        n_batches = 0
        seconds = 0.0
        for table in rebatch(batches, 1000 * batch_size):
            inputs, labels = _to_design_matrix(table)
            start_time = time.perf_counter()
            for offset in range(0, len(labels), batch_size):
                x = inputs[offset : offset + batch_size]
                y = labels[offset : offset + batch_size]
                coefficients -= (
                    2
                    * learning_rate
                    / len(y)
                    * ((positive_class_probability(x @ coefficients) - y) @ x)
                )
                n_batches += 1
            n_seen = n_seen + len(labels)
            seconds = seconds + time.perf_counter() - start_time
        weighted_step = (coefficients - initial_coefficients) * n_seen / n_rows
        yield pa.record_batch(
            {"step": [weighted_step], "n": [n_batches], "seconds": [seconds]}
        )

    train_df = shuffled_df.select("class_id", *map(quoted, model.features))
    updates_df = train_df.mapInArrow(
        train_partition, "step array<double>, n bigint, seconds double"
    )
    step, n_batches, seconds = updates_df.selectExpr(
        array(f"sum(step[{i}])" for i in range(len(initial_coefficients))),
        "sum(n)",
        "sum(seconds)",
    ).first()
    return EpochResult(model.moved(np.array(step)), n_batches, seconds)


def _compute_loss_and_derivatives(
    df: DataFrame, model: LinearModel
) -> tuple[float, np.ndarray, np.ndarray] | None:
    """Compute the mean loss, gradient and Hessian in one pass, or return ``None`` if ``df`` is empty."""
    coefficients = model.coefficients

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs, labels = _to_design_matrix(batch)
            margins = inputs @ coefficients
            probs = positive_class_probability(margins)
            loss = np.logaddexp(0, np.where(labels == 1, -margins, margins)).sum()
            hessian = (inputs.T * (probs * (1 - probs))) @ inputs
            terms = np.concatenate(
                [[len(labels), loss], (probs - labels) @ inputs, hessian.ravel()]
            )
            yield pa.record_batch({"term_no": np.arange(len(terms)), "term": terms})

    partials_df = df.select("class_id", *map(quoted, model.features)).mapInArrow(
        compute_partials, "term_no bigint, term double"
    )
    totals = np.array(
        [
            total
            for _, total in sorted(partials_df.groupBy("term_no").sum("term").collect())
        ]
    )
    if not len(totals):
        return None
    (loss,), gradient, hessian = np.split(
        totals[1:] / totals[0], [1, 1 + len(coefficients)]
    )
    return float(loss), gradient, hessian.reshape(len(gradient), -1)


def fit_to_convergence(
    df: DataFrame,
    feature_cols: Sequence[str],
    tolerance: float = 1e-12,
    max_passes: int = 100,
) -> tuple[LinearModel, list[float]]:
    """Minimize mean cross-entropy with Newton's method and return the model and its loss history.

    For a few dozen features this needs about seven passes over the data, whereas quasi-Newton
    methods need several times as many. A step that increases the loss is halved. Training stops once
    the predicted loss reduction is below ``tolerance``, which also happens when the classes are separable.
    """
    model = LinearModel.zero(feature_cols)
    step = 0.0
    losses = []
    for _ in range(max_passes):
        result = _compute_loss_and_derivatives(df, model.moved(step))
        if result is None:
            return model, losses
        loss, gradient, hessian = result
        if losses and loss > losses[-1] + tolerance:
            step /= 2
            continue
        model = model.moved(step)
        step = -np.linalg.lstsq(hessian, gradient)[0]
        losses.append(loss)
        if -gradient @ step < tolerance:
            return model.moved(step), losses
    raise ArithmeticError(f"The fit did not converge in {max_passes} passes")
