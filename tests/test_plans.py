"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from millrace import wine
from millrace.models.shapley import attributions
from millrace.operators.nearest import find_nearest_neighbours
from millrace.operators.ordering import order_by_key
from millrace.plans import (
    chat,
    data_checks,
    images,
    preparation,
    retrieval,
    runs,
    scoring,
    synthetic,
)
from millrace.runtime import repartition_small_scan
from millrace.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        preparation.wine_train_test_split,
        preparation.wine_standard_scale,
        preparation.press_split_approx,
    ],
)
def test_splitting_and_scaling_do_not_shuffle(spark, small_dir, plan_of, query):
    assert "Exchange" not in plan_of(query(spark, small_dir))


def test_payload_join_and_row_numbering_share_one_shuffle(spark, plan_of):
    payload_df = spark.range(1000).selectExpr("id", "string(id) AS payload")
    numbered_df = order_by_key(spark.range(0, 1000, 2), "id").numbered_with(
        payload_df, "id"
    )
    assert plan_of(numbered_df).count("Exchange") == 1
    assert sorted(numbered_df.collect()) == [
        (key, str(key), key // 2) for key in range(0, 1000, 2)
    ]


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(10_000, numPartitions=4 * spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(df) is df


def test_attributions_and_search_do_not_shuffle_input_table(spark, small_dir, plan_of):
    samples_df = read_table(spark, small_dir, "wine_samples")
    forest = scoring.load_wine_forest(spark, small_dir)
    assert "Exchange" not in plan_of(
        attributions(samples_df, forest, wine.KEY, wine.FEATURES)
    )
    queries_df = read_table(spark, small_dir, "search_queries")
    plan = plan_of(
        find_nearest_neighbours(
            queries_df.selectExpr("query_id AS key", "embedding"), queries_df, 3
        )
    )
    assert "MapInArrow" in plan and "Exchange" not in plan.partition("MapInArrow")[2]


def test_index_search_pushes_down_cell_filter(spark, data_dir, plan_of):
    assert "PushedFilters: [In(cell" in plan_of(
        retrieval.vector_nearest_approx(spark, data_dir), "formatted"
    )


def test_model_udf_is_evaluated_once_when_output_is_reused(spark, small_dir, plan_of):
    assert (
        plan_of(scoring.saved_forest_report(spark, small_dir)).count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        preparation.press_row_index,
        preparation.wine_positional_split,
        preparation.wine_epoch_batches,
        data_checks.press_step_check,
        images.image_label_pairs,
        runs.run_leaderboard,
        runs.epoch_metrics,
        runs.best_epoch,
        retrieval.vector_nearest_exact,
        retrieval.vector_all_neighbours_approx,
        chat.prompt_expand,
        chat.response_coverage,
        synthetic.reply_parse_status,
    ],
)
def test_plan_has_no_cross_join_or_single_partition(spark, small_dir, plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", plan_of(query(spark, small_dir))
    )
