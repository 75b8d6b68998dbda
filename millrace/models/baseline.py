"""Majority-class baseline that any trained model should outperform."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.sql import quoted


@dataclass(frozen=True)
class MajorityModel:
    """Predicts ``majority`` for every row, or null if the training data had no labels."""

    majority: int | None

    OUTPUTS = "prediction bigint"

    @classmethod
    def fit(cls, df: DataFrame, label_col: str) -> "MajorityModel":
        """Find the most frequent label, breaking ties by the smallest label."""
        counts_df = (
            df.selectExpr(f"{quoted(label_col)} AS label")
            .dropna()
            .groupBy("label")
            .count()
        )
        top_row = counts_df.orderBy(F.desc("count"), "label").first()
        return cls(top_row.label if top_row else None)

    def __call__(self, features: np.ndarray) -> dict[str, np.ndarray]:
        predictions = np.full(len(features), self.majority or 0)
        return {
            "prediction": np.ma.masked_array(
                predictions, np.full(len(features), self.majority is None)
            )
        }
