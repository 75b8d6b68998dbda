"""Tests for exporting random forests as MLlib pipelines."""

import re

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel

from millrace import wine
from millrace.models.forest import Forest, Tree, score
from millrace.models.forest_pipeline import as_pipeline, save_pipeline
from millrace.plans.scoring import load_wine_forest
from millrace.runtime import create_small_dataframe
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.job import create_append_job
from tests.support import INF, NAN, assert_rows


def test_reloaded_pipeline_matches_forest_in_batch_and_streaming_without_python_udfs(
    spark, tmp_path, small_dir
):
    forest = load_wine_forest(spark, small_dir).pruned(30, 4)
    samples_df = read_table(spark, small_dir, "wine_samples")
    model = PipelineModel.load(
        save_pipeline(spark, forest, wine.FEATURES, f"{tmp_path}/model")
    )
    scored_df = model.transform(samples_df)
    expected = score(samples_df, forest, wine.FEATURES).collect()
    assert_rows(scored_df, expected)
    assert not re.search(
        "Python|Arrow|Pandas", scored_df._jdf.queryExecution().executedPlan().toString()
    )
    scored_stream_df = model.transform(stream_table(spark, small_dir, "wine_samples"))
    assert_rows(
        create_append_job(scored_stream_df, f"{tmp_path}/scores").catch_up(), expected
    )


def test_pipeline_handles_split_thresholds_ties_and_missing_values(spark):
    def make_node(class_counts, *split):
        return dict(
            zip(
                ("class_counts", "feature_no", "threshold", "left_no", "right_no"),
                (class_counts, *split),
            )
        )

    # The children of node 4 have lower indices than their parent.
    nodes = [
        make_node([5, 5], 0, 0.0, 3, 4),
        make_node([0, 2]),
        make_node([2, 2]),
        make_node([3, 1]),
        make_node([2, 4], 0, 1.0, 2, 1),
    ]
    forest = Forest(
        [3, 8], np.array([10.0]), np.array([2.0]), [Tree.from_nodes(pa.array(nodes))]
    )
    expected = [
        (10.0, 3, 0.75),
        (12.0, 3, 0.5),
        (12.5, 8, 1.0),
        *((missing, None, None) for missing in (None, NAN, INF)),
    ]
    features_df = create_small_dataframe(
        spark, [row[:1] for row in expected], "`a.b` double"
    )
    assert_rows(as_pipeline(spark, forest, ["a.b"]).transform(features_df), expected)
    empty_forest_df = as_pipeline(spark, forest.pruned(0, None), ["a.b"]).transform(
        features_df
    )
    assert_rows(empty_forest_df, [(row[0], None, None) for row in expected])
