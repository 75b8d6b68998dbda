"""Feature and label extraction, and feature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.numeric import finite_or_null, is_finite
from millrace.functions.sql import all_of, array, literal, quoted
from millrace.operators.validation import require_columns
from millrace.sources.store import load_table, save_rows


def feature_vector(feature_cols: Sequence[str]) -> str:
    """Return SQL that assembles the columns into an array of doubles, replacing null with NaN."""
    return array(
        f"coalesce(double({quoted(name)}), double('nan'))" for name in feature_cols
    )


def has_all_features(feature_cols: Sequence[str]) -> str:
    """Return a SQL predicate that checks that all the columns are finite. It never evaluates to null."""
    return all_of(is_finite(quoted(name)) for name in feature_cols)


def is_usable(df: DataFrame, feature_cols: Sequence[str], label_col: str) -> str:
    """Return a SQL predicate for rows with a label and finite features. Raises if a column is missing."""
    require_columns(df, [*feature_cols, label_col])
    return f"({quoted(label_col)} IS NOT NULL AND {has_all_features(feature_cols)})"


def features_and_label(df: DataFrame, key_col: str, label_col: str) -> DataFrame:
    """Select the key, a ``features`` array of all non-key, non-label columns in order, and ``class_id``."""
    require_columns(df, [key_col, label_col])
    feature_cols = [name for name in df.columns if name not in (key_col, label_col)]
    return df.selectExpr(
        quoted(key_col),
        f"{feature_vector(feature_cols)} AS features",
        f"{quoted(label_col)} AS class_id",
    )


@dataclass(frozen=True)
class Scaler:
    """Standardizes each feature as ``(value - mean) / scale``.

    Used instead of MLlib's scaler, which divides by the sample standard deviation and cannot skip missing values.
    """

    features: Sequence[str]
    means: Sequence[float | None]
    scales: Sequence[float]

    @classmethod
    def fit(cls, train_df: DataFrame, feature_cols: Sequence[str]) -> "Scaler":
        """Fit the mean and population standard deviation of each feature's finite values; constants get scale 1."""
        finite_exprs = [
            finite_or_null(f"double({quoted(name)})") for name in feature_cols
        ]
        means, scales = train_df.selectExpr(
            array(
                f"if(min({expr}) = max({expr}), min({expr}), avg({expr}))"
                for expr in finite_exprs
            ),
            array(
                f"if(min({expr}) < max({expr}), stddev_pop({expr}), 1D)"
                for expr in finite_exprs
            ),
        ).first()
        return cls(list(feature_cols), means, [scale or 1.0 for scale in scales])

    @classmethod
    def centring_on_medians(
        cls, train_df: DataFrame, feature_cols: Sequence[str]
    ) -> "Scaler":
        """Fit a scaler that only centers each feature on its approximate median, which is robust to sensor outliers."""
        finite_exprs = (
            finite_or_null(f"double({quoted(name)})") for name in feature_cols
        )
        medians_df = train_df.selectExpr(
            array(
                f"coalesce(approx_percentile({expr}, 0.5, 100), 0D)"
                for expr in finite_exprs
            )
        )
        return cls(list(feature_cols), medians_df.first()[0], [1.0] * len(feature_cols))

    def fill_gaps(self, df: DataFrame) -> DataFrame:
        """Impute null and NaN in raw features with the fitted mean, which scales to 0."""
        return df.fillna(
            {
                name: mean or 0.0
                for name, mean in zip(self.features, self.means, strict=True)
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale the feature columns in place. Missing values, and features with no training data, become null."""
        scaled_exprs = {
            name: f"({finite_or_null(quoted(name))} - double({literal(mean)})) / {literal(scale)}"
            for name, mean, scale in zip(
                self.features, self.means, self.scales, strict=True
            )
        }
        return df.selectExpr(
            *(
                f"{scaled_exprs.get(name, quoted(name))} AS {quoted(name)}"
                for name in df.columns
            )
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the fitted statistics for later scoring."""
        schema = "features array<string>, means array<double>, scales array<double>"
        save_rows(spark, [(self.features, self.means, self.scales)], schema, directory)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Scaler":
        """Load a scaler written by ``save``."""
        return cls(*load_table(spark, directory).first())
