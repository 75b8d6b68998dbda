"""Classification metrics, computed for a single model or grouped across multiple runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.numeric import argmax, is_finite_vector, ratio_or_zero
from millrace.functions.sql import columns, quoted, rows

_METRIC_COLUMNS = ("precision_score", "recall", "f1")


def class_scores(
    n_true_positives: str, n_predicted: str, n_actual: str
) -> dict[str, str]:
    """Return SQL expressions for one class's precision, recall and F1; each is 0 if its denominator is 0."""
    return {
        "precision_score": ratio_or_zero(n_true_positives, n_predicted),
        "recall": ratio_or_zero(n_true_positives, n_actual),
        "f1": ratio_or_zero(f"2 * ({n_true_positives})", f"{n_predicted} + {n_actual}"),
    }


def accuracy(label: str, prediction: str) -> str:
    """Return a SQL aggregate for accuracy over labelled rows. Null predictions count as incorrect."""
    return f"try_divide(count_if({label} = {prediction}), count({label}))"


def accuracy_gates(accuracy_expr: str) -> dict[str, str]:
    """Return SQL conditions for the two release thresholds. A null accuracy fails both."""
    return {
        f"above_{percent}": f"coalesce({accuracy_expr} > {percent / 100}D, FALSE)"
        for percent in (50, 60)
    }


def class_from_logits(logits: str, n_classes: int = 2) -> str:
    """Return SQL for the argmax class (the first on a tie), or null unless all logits are finite."""
    return f"if({is_finite_vector(logits, n_classes)}, {argmax(logits)}, NULL)"


def binary_metrics(
    predictions_df: DataFrame,
    label_col: str,
    prediction_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute accuracy and positive-class F1 over rows with a 0/1 label and a non-null prediction."""
    is_scored = (
        f"{quoted(label_col)} IN (0, 1) AND {quoted(prediction_col)} IS NOT NULL"
    )
    pairs_df = predictions_df.selectExpr(
        *map(quoted, group_cols),
        f"if({is_scored}, {quoted(label_col)}, NULL) AS _truth",
        f"if({is_scored}, {quoted(prediction_col)}, NULL) AS _guess",
    )
    f1 = class_scores(
        "count_if(_truth = 1 AND _guess = 1)",
        "count_if(_guess = 1)",
        "count_if(_truth = 1)",
    )["f1"]
    return pairs_df.groupBy(*group_cols).agg(
        *columns(
            n_scored="count(_truth)",
            n_skipped="count(*) - count(_truth)",
            accuracy=accuracy("_truth", "_guess"),
            f1=f"if(count(_truth) > 0, {f1}, NULL)",
        )
    )


def classification_report(
    predictions_df: DataFrame,
    label_col: str,
    prediction_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus ``macro avg``, ``weighted avg`` and ``accuracy``.

    Rows with a null label or prediction are excluded. Every report row is a weighted mean over
    classes (accuracy is support-weighted recall), so one additional aggregation computes them all.
    """
    label = quoted(label_col)
    prediction = quoted(prediction_col)
    group_keys = [quoted(name) for name in group_cols]
    unpivot_rows = [
        {"class_name": f"string({label})", "is_true": "TRUE"},
        {"class_name": f"string({prediction})", "is_true": "FALSE"},
    ]
    per_class_df = (
        predictions_df.filter(f"{label} IS NOT NULL AND {prediction} IS NOT NULL")
        .selectExpr(
            *group_keys, f"{label} = {prediction} AS is_hit", rows(unpivot_rows)
        )
        .groupBy(*group_keys, "class_name")
        .agg(
            *columns(
                **class_scores(
                    "count_if(is_true AND is_hit)",
                    "count_if(NOT is_true)",
                    "count_if(is_true)",
                )
            ),
            *columns(support="count_if(is_true)"),
        )
    )
    metric_exprs = {metric: metric for metric in _METRIC_COLUMNS}
    report_rows = [
        {"row_name": "class_name", "is_class": "TRUE", "weight": "1L", **metric_exprs},
        {
            "row_name": "'macro avg'",
            "is_class": "FALSE",
            "weight": "1L",
            **metric_exprs,
        },
        {
            "row_name": "'weighted avg'",
            "is_class": "FALSE",
            "weight": "support",
            **metric_exprs,
        },
        {
            "row_name": "'accuracy'",
            "is_class": "FALSE",
            "weight": "support",
            **dict.fromkeys(metric_exprs, "NULL"),
            "f1": "recall",
        },
    ]
    return (
        per_class_df.selectExpr(*group_keys, "support", rows(report_rows))
        .groupBy(*group_keys, "row_name", "is_class")
        .agg(
            *columns(
                **{
                    metric: f"sum({metric} * weight) / sum(weight)"
                    for metric in _METRIC_COLUMNS
                },
                support="sum(support)",
            )
        )
        .drop("is_class")
    )
