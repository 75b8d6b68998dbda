"""Tests for metrics and early stopping on synthetic logs."""

import math
import random

import pytest

from millrace.operators import metrics
from millrace.operators.training_runs import early_stopping
from millrace.operators.validation import CheckFailed
from millrace.plans import runs
from millrace.runtime import create_small_dataframe
from tests.support import INF, NAN, assert_rows, create_data_dir, make_table_df


def test_classification_report_includes_true_and_predicted_classes(spark):
    rows = [(0, 0), (0, 1), (1, 1), (2, 3), (None, 5), (6, None)]
    assert_rows(
        metrics.classification_report(
            create_small_dataframe(spark, rows, "y int, guess int"), "y", "guess"
        ),
        [
            ("0", 1.0, 0.5, 2 / 3, 2),
            ("1", 0.5, 1.0, 2 / 3, 1),
            ("2", 0.0, 0.0, 0.0, 1),
            ("3", 0.0, 0.0, 0.0, 0),
            ("macro avg", 0.375, 0.375, 1 / 3, 4),
            ("weighted avg", 0.625, 0.5, 0.5, 4),
            ("accuracy", None, None, 0.5, 4),
        ],
    )


def reference_early_stopping(epochs, patience):
    best, epochs_since_best = (None, None), 0
    for epoch_no, loss in epochs:
        epochs_since_best += 1
        if (
            loss is not None
            and math.isfinite(loss)
            and (best[1] is None or loss < best[1])
        ):
            best, epochs_since_best = (epoch_no, loss), 0
        if epochs_since_best == patience:
            return (epoch_no, *best)
    return (None, *best)


@pytest.mark.parametrize(
    "patience, epochs_per_block", [(3, 65_536), (3, 2), (3, 16), (1, 7), (5, 20)]
)
def test_early_stopping_matches_reference_implementation(
    spark, patience, epochs_per_block
):
    rng = random.Random(patience)
    logs = {0: list(enumerate([5.0, 4.0, 4.0, 6.0, 7.0, 1.0]))}
    for run_id in range(1, 400):
        epoch_nos = sorted(rng.sample(range(60), rng.randint(1, 50)))
        losses = [
            float(rng.randint(0, run_id % 9) - epoch_no) for epoch_no in epoch_nos
        ]
        logs[run_id] = [
            (epoch_no, rng.choice([loss] * 12 + [None, NAN, INF, -INF]))
            for epoch_no, loss in zip(epoch_nos, losses, strict=True)
        ]
    rows = [(run_id, *epoch) for run_id, epochs in logs.items() for epoch in epochs]
    result_df = early_stopping(
        create_small_dataframe(spark, rows, "run_id bigint, epoch_no int, loss double"),
        patience,
        epochs_per_block,
    )
    assert reference_early_stopping(logs[0], 3) == (4, 1, 4.0)
    assert_rows(
        result_df,
        [
            (run_id, *reference_early_stopping(epochs, patience))
            for run_id, epochs in logs.items()
        ],
    )


def test_epoch_metrics_use_latest_batch_record_even_with_missing_values(
    spark, tmp_path
):
    columns = (
        "log_id",
        "epoch_no",
        "step_no",
        "loss",
        "n_correct",
        "n_samples",
        "batch_seconds",
    )
    entries = [
        (1, 0, 0, 0.9, 1, 4, 1.0),
        (2, 0, 1, 0.8, 4, 4, 9.0),
        (3, 0, 1, NAN, None, 4, INF),
        (4, 1, 0, 0.5, 0, 0, 2.0),
    ]
    log_rows = [
        dict(zip(columns, entry, strict=True), run_id=1, phase="train")
        for entry in entries * 2
    ]
    assert_rows(
        runs.epoch_metrics(spark, create_data_dir(tmp_path, training_log=log_rows)),
        [(1, 0, 2, 25.0, None, 1.0, 3.0, 1.5), (1, 1, 1, None, 0.5, 2.0, 3.0, 1.5)],
    )


def test_run_gates_use_exclusive_thresholds_and_raise_in_strict_mode(spark):
    rows = [
        {
            "prediction_id": i,
            "run_id": 1,
            "example_no": i,
            "true_class": 1,
            "predicted_class": int(i < 3),
        }
        for i in range(5)
    ]
    assert_rows(
        runs.evaluate_run_gates(make_table_df(spark, "prediction_log", rows * 2)),
        [(1, 5, 5, 0.6, True, True, False)],
    )
    runs.evaluate_run_gates(
        make_table_df(spark, "prediction_log", rows[:4]), strict=True
    )
    with pytest.raises(CheckFailed):
        runs.evaluate_run_gates(
            make_table_df(spark, "prediction_log", rows), strict=True
        )
