"""Deterministic splits, samples and shuffles, independent of input row order and cluster size."""

import math
from collections.abc import Mapping
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from millrace.functions.keyed_random import random_bits, standard_normal, uniform
from millrace.functions.sql import array, literal, quoted
from millrace.operators.ordering import Ordering, order_randomly
from millrace.runtime import run_concurrently

SEED = 42
TEST_FRACTION = 0.3
# Relative sizes of the positional splits.
SPLIT_WEIGHTS = {"train": 1100, "validation": 200, "test": 200}


def _cumulative_split_fractions(weights: Mapping[str, int]) -> dict[str, Fraction]:
    total = sum(weights.values())
    return {
        name: Fraction(end, total)
        for name, end in zip(weights, accumulate(weights.values()), strict=True)
    }


def _case_when(conditions: Mapping[str, str]) -> str:
    return f"CASE {' '.join(f'WHEN {condition} THEN {literal(name)}' for name, condition in conditions.items())} END"


def split_at_position(
    row_no: str, n_rows: str, weights: Mapping[str, int] = SPLIT_WEIGHTS
) -> str:
    """Return SQL for the split name of zero-based row ``row_no`` out of ``n_rows``. Boundaries are rounded down."""
    boundaries = {
        name: f"{n_rows} * {end.numerator} div {end.denominator}"
        for name, end in _cumulative_split_fractions(weights).items()
    }
    return _case_when(
        {name: f"{row_no} < {boundary}" for name, boundary in boundaries.items()}
    )


def positional_split(
    ordering: Ordering, weights: Mapping[str, int] = SPLIT_WEIGHTS
) -> DataFrame:
    """Add ``split_name`` by splitting ordered rows in the given proportions, without a full shuffle."""
    conditions = ordering.cuts(
        [
            math.floor(ordering.n_rows * end)
            for end in _cumulative_split_fractions(weights).values()
        ]
    )
    return ordering.rows.selectExpr(
        "*", f"{_case_when(dict(zip(weights, conditions, strict=True)))} AS split_name"
    )


def _validate_test_fraction(test_fraction: float) -> None:
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not at {test_fraction}"
        )


def train_test_split(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name``: ``test`` for exactly ``test_fraction`` of the rows (rounded up), otherwise ``train``.

    ``key`` must be unique. Rows are assigned by a threshold on the key's hash, avoiding a full shuffle.
    """
    _validate_test_fraction(test_fraction)
    ordering = order_randomly(df, key, seed)
    [is_test] = ordering.cuts(
        [math.ceil(ordering.n_rows * Fraction(str(test_fraction)))]
    )
    return df.selectExpr("*", f"if({is_test}, 'test', 'train') AS split_name")


def stable_split(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` from the key's hash alone. Split sizes are approximate, but a row's split never changes."""
    _validate_test_fraction(test_fraction)
    is_test = f"{uniform(seed, quoted(key))} < {literal(test_fraction)}"
    return df.selectExpr("*", f"if({is_test}, 'test', 'train') AS split_name")


def sample_rows(df: DataFrame, key: str, n: int, seed: int = SEED) -> DataFrame:
    """Sample ``n`` rows with distinct keys (or all, if there are fewer), numbered by ``draw_no``.

    Rows sharing a key must be exact duplicates and count as one candidate. The sample is the ``n``
    lowest key hashes. Only rows below a hash threshold are considered, and the threshold is raised
    until enough qualify, which avoids a full shuffle. The sample is collected to the driver;
    use ``train_test_split`` for large samples.
    """
    sample_seed = f"{seed}/sample"
    threshold = 4 * (n + 10) / max(df.count(), 1)
    while True:
        candidates_df = df.filter(
            f"{uniform(sample_seed, quoted(key))} < {literal(threshold)}"
        ).dropDuplicates([key])
        sorted_df = candidates_df.selectExpr(
            "*", f"{random_bits(sample_seed, quoted(key))} AS _lot"
        ).orderBy("_lot", key)
        sample = sorted_df.limit(n).drop("_lot").toArrow()
        if len(sample) == n or threshold >= 1:
            break
        threshold *= 16
    numbered_sample = sample.add_column(
        0, "draw_no", pa.array(range(len(sample)), pa.int32())
    )
    schema = StructType([StructField("draw_no", IntegerType()), *df.schema])
    return df.sparkSession.createDataFrame(numbered_sample, schema)


def epoch_batches(
    df: DataFrame, key: str, n_epochs: int = 3, batch_size: int = 10, seed: int = SEED
) -> DataFrame:
    """Return every row once per ``epoch_no``, with its ``row_no`` and ``batch_no`` in that epoch's random order."""
    n_rows = df.count()

    def build_epoch(epoch_no: int) -> DataFrame:
        shuffled_df = order_randomly(
            df, key, f"{seed}/epoch {epoch_no}", n_rows
        ).numbered()
        return shuffled_df.selectExpr(
            f"{epoch_no} AS epoch_no", "*", f"row_no div {batch_size} AS batch_no"
        )

    epoch_dfs = run_concurrently(
        df.sparkSession,
        [partial(build_epoch, epoch_no) for epoch_no in range(n_epochs)],
    )
    return reduce(DataFrame.union, epoch_dfs)


def random_table(
    spark: SparkSession,
    n_rows: int,
    n_columns: int = 10,
    n_features: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Generate rows with uniform ``col_N`` values, standard normal ``features`` and a Bernoulli(0.5) ``class_id``."""
    feature_exprs = (
        f"float({standard_normal(f'{seed}/feature {i}', 'id')})"
        for i in range(n_features)
    )
    return spark.range(n_rows).selectExpr(
        "id AS row_no",
        *(
            f"{uniform(f'{seed}/column {i}', 'id')} AS col_{i}"
            for i in range(n_columns)
        ),
        f"{array(feature_exprs)} AS features",
        f"int({uniform(f'{seed}/class', 'id')} < 0.5D) AS class_id",
    )
