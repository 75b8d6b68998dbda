"""Tests for random forest scoring, SHAP attributions, training and hyperparameter tuning."""

import math
import threading
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from millrace import wine
from millrace.models import tuning
from millrace.models.forest import FOREST_SCHEMA, Forest, score
from millrace.models.shapley import attributions
from millrace.models.tuning import ForestParams
from millrace.operators.validation import CheckFailed
from millrace.plans import forests, scoring
from millrace.runtime import create_small_dataframe
from millrace.sources.store import load_table
from millrace.sources.tables import read_table
from tests.support import INF, NAN, assert_rows, stored_rows, make_table_df

SMALL_FOREST_SETTING = ForestParams(n_trees=5, max_depth=4)


def leaf(*counts):
    return {"class_counts": counts}


def split_node(feature, threshold, left, right, *counts):
    return {
        "feature_no": feature,
        "threshold": threshold,
        "left_no": left,
        "right_no": right,
        "class_counts": counts,
    }


# One tree that splits on the same feature twice along a path, and one that is a single leaf.
TREES = [
    [
        split_node(0, 0.0, 1, 2, 6, 6),
        leaf(3, 1),
        split_node(1, 1.0, 3, 4, 3, 5),
        split_node(0, 2.0, 5, 6, 3, 2),
        leaf(0, 3),
        leaf(2, 2),
        leaf(1, 0),
    ],
    [leaf(1, 1)],
]


@pytest.fixture
def tiny_table(spark):
    return create_small_dataframe(
        spark,
        [
            (tree_no, [1.0] * 3, [2.0] * 3, nodes, [4, 9])
            for tree_no, nodes in enumerate(TREES)
        ],
        FOREST_SCHEMA,
    )


def make_random_samples(spark, n_samples):
    """Generate synthetic wine samples whose quality is determined by the first three features."""
    points = np.random.default_rng(0).random((n_samples, len(wine.FEATURES))).tolist()
    rows = [
        dict(
            zip(wine.FEATURES, point, strict=True),
            sample_id=i,
            quality=3 + int(2 * sum(point[:3])),
        )
        for i, point in enumerate(points)
    ]
    return make_table_df(spark, "wine_samples", rows)


def brute_force_shapley_values(trees, scaled_features):
    """Compute exact Shapley values, indexed ``[class, feature]``, by evaluating every feature coalition."""
    n = len(scaled_features)
    coalitions = np.array(list(product([False, True], repeat=n)))

    def evaluate_coalitions(nodes, node):
        counts = np.array(node["class_counts"])
        if node.get("left_no") is None:
            return np.tile(counts / counts.sum(), (len(coalitions), 1))
        left = nodes[node["left_no"]]
        right = nodes[node["right_no"]]
        feature = node["feature_no"]
        p_left = np.where(
            coalitions[:, feature],
            scaled_features[feature] <= node["threshold"],
            sum(left["class_counts"]) / counts.sum(),
        )
        return p_left[:, None] * evaluate_coalitions(nodes, left) + (
            1 - p_left[:, None]
        ) * evaluate_coalitions(nodes, right)

    values = np.mean([evaluate_coalitions(nodes, nodes[0]) for nodes in trees], axis=0)
    weights = np.array([1 / (n * math.comb(n - 1, size)) for size in range(n)])
    return np.array(
        [
            weights[coalitions[~mask].sum(axis=1)] @ (values[mask] - values[~mask])
            for mask in coalitions.T
        ]
    ).T


def test_score_handles_thresholds_ties_and_invalid_features(spark, tiny_table):
    rows = [
        (0, 1.0, 0.0, 0.0),
        (1, 5.0, 3.0, 0.0),
        (2, 5.0, 3.1, 0.0),
        (3, 1.0, 0.0, None),
        (4, NAN, 0.0, 0.0),
        (5, INF, 0.0, 0.0),
    ]
    scored_df = score(
        create_small_dataframe(spark, rows, "no int, a double, b double, c double"),
        Forest.load(tiny_table),
        "abc",
    )
    expected = [
        (0, 4, 0.625),
        (1, 4, 0.5),
        (2, 9, 0.75),
        *((i, None, None) for i in (3, 4, 5)),
    ]
    assert_rows(scored_df.select("no", "prediction", "probability"), expected)


def test_load_rejects_forest_exceeding_max_nodes(tiny_table):
    with pytest.raises(ValueError, match="nodes"):
        Forest.load(tiny_table, max_nodes=7)


@pytest.mark.parametrize("n_partitions", [1, 20], ids=["by pattern", "by row"])
def test_attributions_match_brute_force_shapley_values(spark, tiny_table, n_partitions):
    points = list(product([-1.0, 1.0, 2.0, 5.0, 9.0], [0.0, 3.0, 8.0], [0.0]))
    rows = [(i, *point) for i, point in enumerate([*points, (NAN, 0.0, 0.0)])]
    samples_df = create_small_dataframe(
        spark, rows, "no int, a double, b double, c double"
    ).repartition(n_partitions)
    expected = [
        (i, class_id, *values)
        for i, point in enumerate(points)
        for class_id, values in zip(
            [4, 9],
            brute_force_shapley_values(TREES, (np.array(point) - 1) / 2),
            strict=True,
        )
    ]
    assert_rows(
        attributions(samples_df, Forest.load(tiny_table), "no", "abc"), expected
    )


def test_saved_forest_attributions_are_exact(spark, data_dir):
    trees = stored_rows(data_dir, "forest_trees")
    features_by_id = {
        row["sample_id"]: np.array([row[name] for name in wine.FEATURES], float)
        for row in stored_rows(data_dir, "wine_samples")
    }
    ids = sorted(
        key for key, features in features_by_id.items() if np.isfinite(features).all()
    )
    rows = sorted(scoring.saved_forest_attributions(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(product(ids, wine.CLASSES))
    shap_values = np.array([row[2:] for row in rows]).reshape(len(ids), 6, 11)
    for i in (0, 700, -1):
        scaled_features = (features_by_id[ids[i]] - trees[0]["scaler_mean"]) / trees[0][
            "scaler_scale"
        ]
        np.testing.assert_allclose(
            shap_values[i],
            brute_force_shapley_values(
                [tree["nodes"] for tree in trees], scaled_features
            ),
            atol=1e-12,
        )
    root_counts = np.array([tree["nodes"][0]["class_counts"] for tree in trees])
    probabilities = scoring.load_wine_forest(spark, data_dir).probabilities(
        np.array([features_by_id[key] for key in ids])
    )
    np.testing.assert_allclose(
        shap_values.sum(axis=2),
        probabilities - (root_counts.T / root_counts.sum(axis=1)).mean(axis=1),
        atol=1e-12,
    )

    importances = np.abs(shap_values).mean(axis=0)
    expected_ranking = [
        (
            c + 3,
            wine.FEATURES[f],
            len(ids),
            importances[c, f],
            1 + (importances[c] > importances[c, f]).sum(),
        )
        for c, f in np.ndindex(6, 11)
    ]
    assert_rows(scoring.saved_forest_feature_ranking(spark, data_dir), expected_ranking)

    sampled_rows = scoring.wine_explain_job(spark, data_dir).collect()
    assert sorted(row[:3] for row in sampled_rows) == list(
        product(range(100), sorted(wine.FEATURES), wine.CLASSES)
    )
    assert len({row.sample_id for row in sampled_rows}) == 100
    for row in sampled_rows:
        feature = wine.FEATURES.index(row.feature_name)
        assert row.feature_value == features_by_id[row.sample_id][feature]
        assert row.attribution == pytest.approx(
            shap_values[ids.index(row.sample_id), row.class_id - 3, feature], abs=1e-12
        )


def test_experiment_records_five_reproducible_runs(spark, data_dir):
    runs = sorted(forests.wine_experiment_job(spark, data_dir).collect())
    assert [run[:3] for run in runs] == [(run_no, 100, None) for run_no in range(5)]
    assert len({run.accuracy for run in runs}) == 1 and runs[0].accuracy > 0.6


def test_grid_search_runs_twelve_trials_above_accuracy_threshold(spark, data_dir):
    trials = sorted(forests.wine_grid_search_job(spark, data_dir).collect())
    assert [trial[1:3] for trial in trials] == list(
        product([50, 100, 200], [None, 10, 20, 30])
    )
    assert all(trial.accuracy > 0.6 for trial in trials)


def test_budgeted_search_runs_sixteen_trials_and_flags_best(spark, data_dir):
    trials = sorted(forests.wine_budgeted_search_job(spark, data_dir).collect())
    assert [trial[1:3] for trial in trials] == list(
        product([50, 100, 150, 200], [None, 10, 20, 30])
    )
    (best,) = (trial for trial in trials if trial.is_best)
    assert (
        best.setting_no == np.argmax([trial.accuracy for trial in trials])
        and best.accuracy > 0.6
    )


def test_full_forest_passes_model_checks(spark, data_dir):
    (result,) = forests.wine_model_checks_job(spark, data_dir).collect()
    assert (
        result.splits_ok
        and result.n_predictions == result.n_test
        and result.above_50
        and result.above_60
    )


def test_wine_forest_beats_majority_class_baseline(spark, data_dir):
    rows = forests.wine_forest_predictions(spark, data_dir).collect()
    test, train = (
        [row for row in rows if row.split_name == split] for split in ("test", "train")
    )
    majority_class = Counter(row.quality for row in train).most_common(1)[0][0]
    accuracy = np.mean([row.quality == row.prediction for row in test])
    assert len(test) == -(-3 * len(rows) // 10) and accuracy > max(
        0.6, np.mean([row.quality == majority_class for row in test])
    )


@pytest.mark.parametrize(
    "n_samples, n_train, n_test", [(0, 0, 0), (1, 0, 1), (2, 1, 1)]
)
def test_model_checks_fail_with_too_few_samples(
    spark, tmp_path, n_samples, n_train, n_test
):
    rows = [
        dict.fromkeys(wine.FEATURES, 1.0) | {"sample_id": i, "quality": 5 + i}
        for i in range(n_samples)
    ]
    samples_df = make_table_df(
        spark, "wine_samples", [*rows, {"sample_id": 9, "quality": 5}]
    )
    expected = (
        n_train,
        n_test,
        bool(n_train),
        n_train,
        0.0 if n_train else None,
        False,
        False,
    )
    assert_rows(
        forests.check_model(samples_df, str(tmp_path), SMALL_FOREST_SETTING), [expected]
    )
    with pytest.raises(CheckFailed):
        forests.check_model(
            samples_df, str(tmp_path), SMALL_FOREST_SETTING, strict=True
        )


def test_model_checks_pass_accurate_forest_and_jobs_require_label_column(
    spark, data_dir, tmp_path
):
    samples_df = read_table(spark, data_dir, "wine_samples")
    result = forests.check_model(
        samples_df, str(tmp_path), SMALL_FOREST_SETTING, strict=True
    ).first()
    report_df = load_table(spark, f"{tmp_path}/report")
    assert report_df.filter("row_name = 'accuracy'").first().f1 == pytest.approx(
        result.accuracy
    )
    for job in (forests.check_model, forests.run_experiment, forests.run_search):
        with pytest.raises(CheckFailed, match="quality"):
            job(samples_df.drop("quality"), str(tmp_path))


def test_fault_classifier_beats_baseline(spark, data_dir):
    rows = forests.press_fault_classifier(spark, data_dir).collect()
    ground_truth = {
        row["review_id"]: bool((row["context"] or "").replace(";", "").strip())
        for row in stored_rows(data_dir, "reviewed_readings")
    }
    test = [row for row in rows if row.split_name == "test"]
    assert sorted(row[:2] for row in rows) == sorted(ground_truth.items()) and len(
        test
    ) == -(-3 * len(rows) // 10)
    assert all(row.prediction is not None for row in rows)
    assert (
        np.mean([row.faulty == row.prediction for row in test])
        > np.mean([not row.faulty for row in test]) + 0.1
    )


def test_lab_file_pipeline_ranks_features(spark, data_dir):
    ranking = (
        forests.wine_lab_file_feature_ranking(spark, data_dir)
        .filter("class_id = 5")
        .orderBy("rank_no")
        .collect()
    )
    assert [row.rank_no for row in ranking] == list(range(1, 12)) and ranking[
        0
    ].feature_name == "alcohol"
