"""Batch scoring with trained models, and feature attributions for forest predictions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace import wine
from millrace.functions.sql import literal, rows
from millrace.models import stand_ins
from millrace.models.baseline import MajorityModel
from millrace.models.features import has_all_features, is_usable
from millrace.models.forest import Forest, score
from millrace.models.forest_pipeline import load_pipeline, save_pipeline
from millrace.models.shapley import attributions, rank_features
from millrace.operators.inference import BATCH_SIZE, Model, predict
from millrace.operators.metrics import classification_report
from millrace.operators.sampling import sample_rows
from millrace.plans.ingest import npy_matrix_scan
from millrace.runtime import materialize, new_scratch_path, repartition_small_scan
from millrace.sources.store import save_table
from millrace.sources.tables import read_table


def score_with_baseline(
    samples_df: DataFrame, label_col: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Fit a majority-class baseline and add a ``prediction`` column, using batches with empty feature arrays."""
    model = MajorityModel.fit(samples_df, label_col)
    return predict(
        samples_df,
        lambda: model,
        MajorityModel.OUTPUTS,
        "CAST(array() AS array<double>)",
        batch_size,
    )


def explain_random_samples(
    samples_df: DataFrame, forest: Forest, output_dir: str, n: int = 100
) -> DataFrame:
    """Compute attributions for ``n`` random wine samples, with one row per draw, feature and class.

    Also writes the features, ranked by mean absolute attribution per class, to ``output_dir``.
    """
    sampled_df = sample_rows(
        samples_df.filter(has_all_features(wine.FEATURES)), wine.KEY, n
    )
    attributions_df = materialize(
        attributions(sampled_df, forest, "draw_no", wine.FEATURES), "attributions"
    )
    save_table(rank_features(attributions_df, wine.FEATURES), output_dir)
    unpivot_expr = rows(
        {
            "feature_name": literal(name),
            "feature_value": f"drawn.{name}",
            "attribution": f"explained.{name}",
        }
        for name in wine.FEATURES
    )
    return (
        attributions_df.alias("explained")
        .join(sampled_df.alias("drawn"), "draw_no")
        .selectExpr("draw_no", "class_id", wine.KEY, unpivot_expr)
        .select(
            "draw_no",
            "feature_name",
            "class_id",
            wine.KEY,
            "feature_value",
            "attribution",
        )
    )


def load_wine_forest(spark: SparkSession, data_dir: str) -> Forest:
    """Load the forest and its scaler from the ``forest_trees`` table in ``data_dir``."""
    return Forest.load(read_table(spark, data_dir, "forest_trees"), wine.CLASSES)


def _read_wine_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_samples")


def majority_inference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the majority-class baseline prediction for each wine sample."""
    return score_with_baseline(_read_wine_samples(spark, data_dir), wine.LABEL).select(
        wine.KEY, "prediction"
    )


def matrix_batch_inference(
    spark: SparkSession,
    data_dir: str,
    model_factory: Callable[[], Model] = lambda: stand_ins.alternating_sum,
) -> DataFrame:
    """Return a model's score and predicted class for each row of the stored feature matrices."""
    return predict(
        npy_matrix_scan(spark, data_dir), model_factory, "score double, prediction int"
    ).drop("features")


def saved_forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved forest's predicted class and its probability for each wine sample."""
    scored_df = score(
        repartition_small_scan(_read_wine_samples(spark, data_dir)),
        load_wine_forest(spark, data_dir),
        wine.FEATURES,
    )
    return scored_df.select(wine.KEY, "prediction", "probability")


def saved_pipeline_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``saved_forest_score``, but save and reload the forest as an MLlib pipeline that scores without Python."""
    model_dir = new_scratch_path(spark, "pipeline-model")
    save_pipeline(spark, load_wine_forest(spark, data_dir), wine.FEATURES, model_dir)
    scored_df = load_pipeline(spark, model_dir).transform(
        repartition_small_scan(_read_wine_samples(spark, data_dir))
    )
    return scored_df.select(wine.KEY, "prediction", "probability")


def saved_forest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the saved forest's per-class classification report on the labelled wine samples."""
    samples_df = _read_wine_samples(spark, data_dir)
    valid_df = repartition_small_scan(
        samples_df.filter(is_usable(samples_df, wine.FEATURES, wine.LABEL))
    )
    scored_df = score(valid_df, load_wine_forest(spark, data_dir), wine.FEATURES)
    return classification_report(scored_df, wine.LABEL, "prediction")


def saved_forest_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved forest's Shapley values per class for each wine sample with no missing features."""
    return attributions(
        repartition_small_scan(_read_wine_samples(spark, data_dir)),
        load_wine_forest(spark, data_dir),
        wine.KEY,
        wine.FEATURES,
    )


def saved_forest_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved forest's features by mean absolute attribution across all wine samples."""
    return rank_features(saved_forest_attributions(spark, data_dir), wine.FEATURES)


def wine_explain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the saved forest's predictions for 100 random wine samples."""
    forest = load_wine_forest(spark, data_dir)
    return explain_random_samples(
        _read_wine_samples(spark, data_dir), forest, new_scratch_path(spark, "ranking")
    )
