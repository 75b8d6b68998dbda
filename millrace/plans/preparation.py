"""Training data preparation: row indexing, splitting, sampling, batching and scaling."""

from pyspark.sql import DataFrame, SparkSession

from millrace import wine
from millrace.functions.sql import literal
from millrace.models.features import Scaler, features_and_label
from millrace.operators import sampling
from millrace.operators.ordering import order_by_key
from millrace.runtime import materialize, new_scratch_path
from millrace.sources.tables import read_table


def scale_splits(
    split_df: DataFrame, features: tuple[str, ...], folder: str
) -> DataFrame:
    """Fit a standard scaler on the training split, save it to ``folder``, and apply it to all splits."""
    scaler = Scaler.fit(split_df.filter("split_name = 'train'"), features)
    scaler.save(split_df.sparkSession, folder)
    return scaler.transform(split_df)


def wine_features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wine sample as a feature vector and a class label."""
    return features_and_label(
        read_table(spark, data_dir, "wine_samples", as_stored=True),
        wine.KEY,
        wine.LABEL,
    )


def press_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a zero-based row index, both as a number and as a string document key."""
    ids = materialize(
        read_table(spark, data_dir, "press_readings").select("reading_id").distinct(),
        "ids",
    )
    return (
        order_by_key(ids, "reading_id")
        .numbered()
        .selectExpr("*", "string(row_no) AS doc_key")
    )


def wine_positional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the wine samples in id order and assign each to a split by its row number."""
    ordering = order_by_key(
        read_table(spark, data_dir, "wine_samples").select(wine.KEY), wine.KEY
    )
    split_name = sampling.split_at_position("row_no", literal(ordering.n_rows))
    return ordering.numbered().selectExpr("*", f"{split_name} AS split_name")


def wine_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the wine samples into exactly 70% train and 30% test."""
    return sampling.train_test_split(
        read_table(spark, data_dir, "wine_samples").select(wine.KEY, wine.LABEL),
        wine.KEY,
    )


def press_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the readings approximately 70/30, keeping existing assignments stable as new readings arrive."""
    return sampling.stable_split(
        read_table(spark, data_dir, "press_readings").select("reading_id"), "reading_id"
    )


def press_sample_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Randomly sample ``n`` readings without replacement."""
    readings = read_table(spark, data_dir, "press_readings").select(
        "reading_id", "press_id", "reading_ts"
    )
    return sampling.sample_rows(readings, "reading_id", n)


def wine_epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the wine samples for each of three epochs and assign them to batches of ten."""
    return sampling.epoch_batches(
        read_table(spark, data_dir, "wine_samples").select(wine.KEY), wine.KEY
    )


def wine_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the wine samples by position and standardize their features using the training split's statistics."""
    split_df = sampling.positional_split(
        order_by_key(read_table(spark, data_dir, "wine_samples"), wine.KEY)
    )
    scaled = scale_splits(split_df, wine.FEATURES, new_scratch_path(spark, "scaler"))
    return scaled.select(wine.KEY, "split_name", *wine.FEATURES)


def random_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reproducible random table for load tests, with the same row count as the readings."""
    return sampling.random_table(
        spark, read_table(spark, data_dir, "press_readings").count()
    )
