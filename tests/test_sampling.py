"""Tests for row numbering, splits and sampling: exact sizes, lack of bias and independence from partitioning."""

import math
from collections import Counter

import numpy as np
import pytest

from millrace.models.features import Scaler, features_and_label
from millrace.operators import sampling
from millrace.operators.ordering import order_randomly, order_by_key, rank_by_fraction
from millrace.operators.validation import CheckFailed
from millrace.plans import preparation
from millrace.runtime import create_small_dataframe
from tests.support import INF, NAN, assert_rows, stored_rows


@pytest.mark.parametrize("n_rows", [0, 1, 7, 3000])
def test_skewed_keys_are_numbered_and_split_exactly(spark, n_rows):
    keys = sorted(
        [
            -(2**63),
            2**63 - 1,
            *range(1500),
            *(3**30 + 7 * n**3 for n in range(1498)),
        ][:n_rows]
    )
    ordering = order_by_key(
        create_small_dataframe(spark, zip(keys), "k bigint").repartition(5), "k"
    )
    assert_rows(ordering.numbered(), zip(keys, range(n_rows), strict=True))
    positions = [0, n_rows // 3, *ordering.starts, n_rows + 1]
    counts = ordering.rows.selectExpr(
        *(f"count_if({predicate})" for predicate in ordering.cuts(positions))
    ).first()
    assert list(counts) == [min(position, n_rows) for position in positions]
    assert max(np.diff(ordering.starts)) <= max(n_rows / 4, 32)


def test_row_numbering_with_many_buckets(spark):
    ordering = order_by_key(spark.range(0, 120_000, 3), "id", rows_per_bucket=40)
    assert len(ordering.bounds) > 900
    assert ordering.numbered().filter("id = 3 * row_no").count() == 40_000


def test_string_keys_are_sorted_in_byte_order(spark):
    keys = [
        f"{prefix}{number}"
        for prefix in ("", "Z", "a", "é", "\uffee", "😀", "'\\")
        for number in range(90)
    ]
    expected = [
        (key, row_no) for row_no, key in enumerate(sorted(keys, key=str.encode))
    ]
    assert_rows(
        order_by_key(
            create_small_dataframe(spark, zip(keys), "k string"), "k"
        ).numbered(),
        expected,
    )


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: order_randomly(df, "id", 1).numbered(),
        lambda df: sampling.train_test_split(df, "id"),
        lambda df: sampling.stable_split(df, "id"),
        lambda df: sampling.sample_rows(df, "id", 20),
        lambda df: sampling.epoch_batches(df, "id"),
    ],
)
def test_random_operations_are_independent_of_partitioning(spark, operation):
    single_partition_rows = operation(spark.range(500, numPartitions=1)).collect()
    assert_rows(
        operation(spark.range(499, -1, -1).repartition(7)),
        map(tuple, single_partition_rows),
    )


@pytest.mark.parametrize(
    "n_rows, n_test", [(0, 0), (1, 1), (10, 3), (11, 4), (2000, 600)]
)
def test_split_rounds_test_size_up(spark, n_rows, n_test):
    sizes = Counter(
        row.split_name
        for row in sampling.train_test_split(spark.range(n_rows), "id").collect()
    )
    assert (sizes["train"], sizes["test"]) == (n_rows - n_test, n_test)


def test_wine_split_is_unbiased_for_low_ids(spark, data_dir):
    rows = sorted(preparation.wine_train_test_split(spark, data_dir).collect())
    source_rows = sorted(
        (row["sample_id"], row["quality"])
        for row in stored_rows(data_dir, "wine_samples")
    )
    is_test = np.array([row.split_name == "test" for row in rows])
    assert [row[:2] for row in rows] == source_rows and is_test.sum() == -(
        -3 * len(rows) // 10
    )
    assert abs(is_test[: len(rows) // 2].mean() - 0.3) < 3 / math.sqrt(len(rows))


def test_stable_split_approximates_fraction_and_is_independent_of_other_rows(
    spark, data_dir
):
    rows = preparation.press_split_approx(spark, data_dir).collect()
    readings = stored_rows(data_dir, "press_readings")
    split_by_id = dict(rows)
    assert len(rows) == len(readings) and len(split_by_id) == len(set(rows))
    for ids in (
        split_by_id,
        sorted(split_by_id)[: len(split_by_id) // 2],
        {row["reading_id"] for row in readings if row["press_id"] == 17},
    ):
        assert abs(
            sum(split_by_id[key] == "test" for key in ids) - 0.3 * len(ids)
        ) < 5 * math.sqrt(0.21 * len(ids))
    subset_ids = list(split_by_id)[:50]
    assert_rows(
        sampling.stable_split(
            create_small_dataframe(spark, zip(subset_ids), "k bigint"), "k"
        ),
        [(key, split_by_id[key]) for key in subset_ids],
    )


def test_sampling_deduplicates_keys(spark):
    duplicates_df = spark.range(50_000).selectExpr("least(id, 30) AS k")
    assert (
        len({row.k for row in sampling.sample_rows(duplicates_df, "k", 20).collect()})
        == 20
    )
    all_rows = sampling.sample_rows(duplicates_df, "k", 100).collect()
    assert (
        sorted(row.k for row in all_rows)
        == sorted(row.draw_no for row in all_rows)
        == list(range(31))
    )
    assert sampling.sample_rows(spark.range(0), "id", 5).count() == 0


def test_sampled_readings_match_source_and_span_id_range(spark, data_dir):
    sampled_rows = preparation.press_sample_rows(spark, data_dir).collect()
    readings = {
        row["reading_id"]: (row["press_id"], row["reading_ts"])
        for row in stored_rows(data_dir, "press_readings")
    }
    assert (
        sorted(row.draw_no for row in sampled_rows) == list(range(100))
        and len({row.reading_id for row in sampled_rows}) == 100
    )
    assert all(readings[row.reading_id] == row[2:] for row in sampled_rows)
    assert (
        25
        <= sum(row.reading_id < np.median(list(readings)) for row in sampled_rows)
        <= 75
    )


def test_epochs_are_uncorrelated_permutations(spark, data_dir):
    rows = sorted(preparation.wine_epoch_batches(spark, data_dir).collect())
    permutations = np.array([row.row_no for row in rows]).reshape(3, -1)
    n = len(stored_rows(data_dir, "wine_samples"))
    assert (np.sort(permutations) == np.arange(n)).all() and all(
        row.batch_no == row.row_no // 10 for row in rows
    )
    assert np.abs(
        np.corrcoef([*permutations, np.arange(n)]) - np.eye(4)
    ).max() < 5 / math.sqrt(n)


def test_random_table_has_expected_distributions(spark, data_dir):
    rows = sorted(preparation.random_feature_table(spark, data_dir).collect())
    values = np.array([[*row[1:11], *row.features, row.class_id] for row in rows])
    tolerance = 5 / math.sqrt(len(rows))
    means = np.repeat([0.5, 0, 0.5], [10, 10, 1])
    stddevs = np.repeat([12**-0.5, 1, 0.5], [10, 10, 1])
    assert [row.row_no for row in rows] == list(
        range(len(stored_rows(data_dir, "press_readings")))
    )
    assert 0 <= values[:, :10].min() and values[:, :10].max() < 1
    assert (np.abs(values.mean(axis=0) - means) < tolerance * stddevs).all()
    assert (np.abs(values.std(axis=0) / stddevs - 1) < tolerance).all()
    assert np.abs(np.corrcoef(values.T) - np.eye(21)).max() < tolerance
    assert sorted(sampling.random_table(spark, 10).collect()) == rows[:10]


def test_equal_fractions_get_equal_ranks(spark):
    fractions = [1.0, 0.0, 0.5, 0.5, 0.5, 0.50001, 0.25, 1.0]
    expected = [
        (i, fraction, 1 + sum(other > fraction for other in fractions))
        for i, fraction in enumerate(fractions)
    ]
    assert_rows(
        rank_by_fraction(
            create_small_dataframe(spark, enumerate(fractions), "no int, share double"),
            "share",
        ),
        expected,
    )


def test_scaler_ignores_null_and_non_finite_values_and_round_trips(spark, tmp_path):
    rows = [(1.0, 0.1, None), (2.0, 0.1, NAN), (3.0, 0.1, INF), (NAN, None, None)]
    Scaler.fit(
        create_small_dataframe(spark, rows, "a double, b double, c double"), "abc"
    ).save(spark, str(tmp_path))
    new_df = create_small_dataframe(
        spark, [(3.0, 0.1, 1.0), (INF, 1.1, None)], "a double, b double, c double"
    )
    assert_rows(
        Scaler.load(spark, str(tmp_path)).transform(new_df),
        [(1.5**0.5, 0.0, None), (None, 1.0, None)],
    )


def test_features_and_label_requires_label_column(spark):
    with pytest.raises(CheckFailed, match="quality"):
        features_and_label(spark.range(1), "id", "quality")
