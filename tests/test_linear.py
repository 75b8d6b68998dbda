"""Tests for the linear trainers against a NumPy softmax reference, and for batch scoring."""

import math

import numpy as np
import pytest

from millrace import wine
from millrace.models.linear import LinearModel, fit_to_convergence, sgd_epochs
from millrace.operators.inference import PairFormat, encoder_inputs, predict
from millrace.plans import linear_models, scoring, sentence_pairs
from millrace.runtime import create_small_dataframe
from millrace.sources.store import load_table
from millrace.sources.tables import read_table
from tests.support import assert_rows, create_data_dir, stored_rows, make_table_df


@pytest.fixture(scope="module")
def wines(data_dir):
    """Return the IDs, z-scored features (plus an intercept column) and labels of the valid samples."""
    rows = np.array(
        [list(row.values()) for row in stored_rows(data_dir, "wine_samples")], float
    )
    rows = rows[np.isfinite(rows).all(axis=1)]
    features = rows[:, 1:-1]
    inputs = np.column_stack(
        [(features - features.mean(axis=0)) / features.std(axis=0), np.ones(len(rows))]
    )
    return rows[:, 0].astype(int), inputs, (rows[:, -1] >= 6).astype(int)


def softmax(weights, inputs):
    scores = np.exp(inputs @ np.reshape(weights, (2, -1)).T)
    return scores / scores.sum(axis=1, keepdims=True)


def cross_entropy(probabilities, labels):
    return -np.log(probabilities[np.arange(len(labels)), labels]).mean()


def test_large_batch_steps_match_reference_gradient_descent(spark, data_dir, wines):
    ids, inputs, labels = wines
    weights, expected = np.zeros((2, 12)), []
    for epoch_no, batch_no in np.ndindex(3, 10):
        x = inputs[ids % 10 == batch_no]
        y = labels[ids % 10 == batch_no]
        expected.append(
            (epoch_no, batch_no, len(y), cross_entropy(softmax(weights, x), y))
        )
        weights -= 0.01 * (softmax(weights, x) - np.eye(2)[y]).T @ x / len(y)
    assert_rows(linear_models.linear_classifier_steps(spark, data_dir), expected)


def test_training_skips_empty_batches_and_handles_negative_ids(spark, tmp_path):
    train_df = create_small_dataframe(
        spark, [(-3, 1, 1.0)], "id bigint, class_id int, x double"
    )
    assert_rows(
        linear_models.train_by_steps(train_df, "id", ["x"], str(tmp_path), n_epochs=1),
        [(0, 7, 1, math.log(2))],
    )
    assert LinearModel.load(spark, f"{tmp_path}/model").weights == [
        -0.005,
        -0.005,
        0.005,
        0.005,
    ]


def test_epoch_metrics_match_epoch_weights(spark, data_dir, wines):
    _, inputs, labels = wines
    epochs = sorted(linear_models.linear_classifier_job(spark, data_dir).collect())
    assert [epoch[:2] for epoch in epochs] == [
        (epoch_no, len(labels)) for epoch_no in range(3)
    ]
    for epoch in epochs:
        probabilities = softmax(epoch.weights, inputs)
        assert epoch.mean_loss == pytest.approx(cross_entropy(probabilities, labels))
        assert epoch.accuracy_pct == pytest.approx(
            100 * np.mean(probabilities.argmax(axis=1) == labels)
        )
    assert math.log(2) > epochs[0].mean_loss > epochs[2].mean_loss
    assert epochs[2].accuracy_pct > 100 * max(labels.mean(), 1 - labels.mean())


def test_epoch_uses_every_row_once(spark):
    one_hot = [f"double(id = {i}) AS x{i}" for i in range(12)]
    train_df = spark.range(12).selectExpr("id", "1 AS class_id", *one_hot)
    [epoch] = sgd_epochs(train_df, "id", train_df.columns[2:], n_epochs=1, batch_size=1)
    assert epoch.n_batches == 12 and (epoch.model.coefficients > 0).all()


def test_converged_model_has_zero_gradient(spark, data_dir, wines):
    ids, inputs, labels = wines
    rows_by_id = {
        row.sample_id: row
        for row in linear_models.linear_classifier_converged(spark, data_dir).collect()
    }
    probabilities = np.array([rows_by_id[key].probability for key in ids])
    assert (
        len(rows_by_id) == len(ids)
        and [rows_by_id[key].class_id for key in ids] == labels.tolist()
    )
    assert np.abs((probabilities - labels) @ inputs).max() / len(ids) < 1e-10
    assert (
        np.linalg.lstsq(inputs, np.log(probabilities / (1 - probabilities)))[1] < 1e-12
    )


@pytest.mark.parametrize(
    "classes", [(0, 0, 1, 1), (1, 1, 1, 1)], ids=["separable", "one class"]
)
def test_fit_classifies_correctly_when_loss_has_no_minimum(spark, classes):
    rows = [(class_id, float(x), float(x), 0.0) for x, class_id in enumerate(classes)]
    train_df = create_small_dataframe(
        spark, rows, "class_id int, x double, twin double, constant double"
    ).coalesce(1)
    model, losses = fit_to_convergence(train_df, train_df.columns[1:])
    assert losses == sorted(losses, reverse=True)
    assert train_df.filter(f"int({model.probability} > 0.5) != class_id").isEmpty()


def test_trainers_accept_table_without_valid_samples(spark, tmp_path):
    input_dir = create_data_dir(
        tmp_path, wine_samples=[{"sample_id": 1}], sentence_pairs=[]
    )
    assert linear_models.linear_classifier_converged(spark, input_dir).isEmpty()
    assert {
        row.n_samples
        for row in linear_models.linear_classifier_job(spark, input_dir).collect()
    } == {0}
    assert sentence_pairs.pair_classifier_job(spark, input_dir).isEmpty()


@pytest.mark.parametrize(
    "qualities, majority",
    [([3, 3, 1, 1, 2, None, None, None], 1), ([None], None), ([], None)],
)
def test_baseline_predicts_smallest_most_frequent_class(spark, qualities, majority):
    samples_df = make_table_df(
        spark,
        "wine_samples",
        [{"sample_id": i, "quality": quality} for i, quality in enumerate(qualities)],
    )
    scored_df = scoring.score_with_baseline(samples_df.repartition(16), wine.LABEL)
    assert_rows(
        scored_df.select("sample_id", "prediction"),
        [(i, majority) for i in range(len(qualities))],
    )


def test_predict_limits_batch_size(spark):
    def make_model():
        return lambda matrix: {
            "seen": matrix[:, 0],
            "batch_rows": [len(matrix)] * len(matrix),
        }

    scored_df = predict(
        spark.range(2049, numPartitions=1),
        make_model,
        "seen bigint, batch_rows int",
        "array(id)",
    )
    assert_rows(scored_df, [(i, i, 2048 if i < 2048 else 1) for i in range(2049)])


@pytest.mark.parametrize(
    "lengths, kept",
    [((100, 100), (63, 62)), ((10, 200), (10, 115)), ((200, 0), (125, 0))],
)
def test_longer_sentence_is_truncated_first(spark, lengths, kept):
    pair_df = create_small_dataframe(
        spark,
        [("x" * lengths[0], "y" * lengths[1] or None)],
        "sentence1 string, sentence2 string",
    )
    row = encoder_inputs(
        pair_df,
        lambda: lambda texts: [list(text.encode()) for text in texts],
        PairFormat(),
    ).first()
    assert row.input_ids == [101, *[120] * kept[0], 102, *[121] * kept[1], 102]
    assert (
        row.token_type_ids == [0] * (kept[0] + 2) + [1] * (kept[1] + 1)
        and row.attention_mask == [1] * 128
    )


def test_pair_classifier_uses_best_epoch_and_beats_baseline(spark, data_dir, tmp_path):
    pairs_df = read_table(spark, data_dir, "sentence_pairs")
    rows = sentence_pairs.train_pair_classifier(
        pairs_df, sentence_pairs.hashed_words, str(tmp_path)
    ).collect()
    expected_df = pairs_df.filter(
        "split_name = 'validation' AND pair_label IN (0, 1)"
    ).select("pair_id", "pair_label")
    assert_rows(expected_df, [row[:2] for row in rows])
    labels = np.array([row.pair_label for row in rows])
    logits = np.array([row.logits for row in rows])
    accuracy = np.mean(logits.argmax(axis=1) == labels)
    assert [row.prediction for row in rows] == logits.argmax(axis=1).tolist()
    assert accuracy > max(labels.mean(), 1 - labels.mean()) + 0.1
    assert load_table(spark, f"{tmp_path}/metrics").first().accuracy == pytest.approx(
        accuracy
    )
    losses = [epoch.loss for epoch in load_table(spark, f"{tmp_path}/epochs").collect()]
    assert len(losses) == 3 and cross_entropy(
        softmax(np.eye(2), logits), labels
    ) == pytest.approx(min(losses))
