"""Tests for pretrained sentence encoder inference and static embedding fine-tuning."""

import numpy as np
import pytest

from millrace.models import pretrained
from millrace.models.pair_encoder import (
    PairEncoder,
    compute_pair_similarity,
    fine_tune_epoch,
)
from millrace.plans import retrieval, sentence_pairs
from millrace.runtime import create_small_dataframe
from millrace.sources.tables import read_table
from tests.support import VALID_READING, assert_rows, create_data_dir

VOCAB = {"[UNK]": 0, "80.0": 1, "120.0": 2}
HIDDEN_STATES = np.random.default_rng(0).normal(size=(3, 384)).astype(np.float32)


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + _encode_varint(number >> 7)
    )


def _encode_protobuf_message(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode ``(field_number, value)`` pairs of integers or bytes as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
    return encoded


@pytest.fixture(scope="module")
def encoder_folder(tmp_path_factory):
    """Write a tokenizer and a stub ONNX model that looks up each token in ``HIDDEN_STATES``."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    model_dir = tmp_path_factory.mktemp("encoder")
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(VOCAB, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(model_dir / "tokenizer.json"))

    def make_value_info(name: bytes, element_type: int) -> bytes:
        return _encode_protobuf_message(
            (1, name),
            (
                2,
                _encode_protobuf_message(
                    (1, _encode_protobuf_message((1, element_type)))
                ),
            ),
        )

    gather_node = _encode_protobuf_message(
        (1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    embedding_table = _encode_protobuf_message(
        (1, 3), (1, 384), (2, 1), (8, b"table"), (9, HIDDEN_STATES.tobytes())
    )
    graph = _encode_protobuf_message(
        (1, gather_node),
        (2, b"lookup"),
        (5, embedding_table),
        (11, make_value_info(b"input_ids", 7)),
        (12, make_value_info(b"states", 1)),
    )
    (model_dir / "model.onnx").write_bytes(
        _encode_protobuf_message(
            (1, 8), (7, graph), (8, _encode_protobuf_message((2, 13)))
        )
    )
    return str(model_dir)


def test_long_texts_are_encoded_without_truncation(spark, encoder_folder):
    encode = pretrained.make_encoder_loader(spark, encoder_folder)()
    state_sums = np.array(
        [
            HIDDEN_STATES[1],
            600 * HIDDEN_STATES[1] + 400 * HIDDEN_STATES[2],
            HIDDEN_STATES[0],
        ]
    )
    embeddings = encode(["80.0", "80.0 " * 600 + "120.0 " * 400, "other", ""])
    np.testing.assert_allclose(
        embeddings[:3],
        state_sums / np.linalg.norm(state_sums, axis=1, keepdims=True),
        atol=1e-5,
    )
    assert not embeddings[3].any()


def test_search_uses_provided_pretrained_encoder(spark, encoder_folder, tmp_path):
    readings = [
        VALID_READING | {"reading_id": 1},
        VALID_READING | {"reading_id": 2, "temperature": 120.0},
    ]
    input_dir = create_data_dir(
        tmp_path,
        press_readings=readings,
        search_queries=[{"query_id": 5, "query_text": "120.0"}],
    )
    encoders = (
        (pretrained.make_encoder_loader(spark, encoder_folder), True),
        (retrieval.token_counts, False),
    )
    for make_encoder, is_unit_length in encoders:
        results_df = retrieval.press_search_job(spark, input_dir, make_encoder)
        assert_rows(
            results_df.selectExpr("query_id", "reading_id", "distance <= 4"),
            [(5, 2, is_unit_length)],
        )


def test_pairs_are_tokenized_with_encoder_vocabulary(spark, encoder_folder, tmp_path):
    input_dir = create_data_dir(
        tmp_path,
        sentence_pairs=[{"pair_id": 1, "sentence1": "120.0 x", "sentence2": "80.0"}],
    )
    tokenized_df = sentence_pairs.pair_tokenize(
        spark, input_dir, pretrained.make_tokenizer_loader(spark, encoder_folder)
    )
    assert tokenized_df.first().input_ids[:6] == [101, 2, 0, 102, 1, 102]


def test_fine_tuning_step_matches_numerical_gradient(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(4, 3)).astype(np.float32)
    pairs = [(0, 1, [0, 1, 1], [2, 1]), (1, 0, [3], [0, 2, 99]), (2, 1, [], [1])]

    def cosine_similarities(embeddings):
        pooled = [
            [
                embeddings[[token_id for token_id in ids if token_id < 4]].sum(axis=0)
                for ids in pair[2:]
            ]
            for pair in pairs
        ]
        return np.array(
            [a @ b / (np.linalg.norm(a) * np.linalg.norm(b) or 1) for a, b in pooled]
        )

    def loss(weights):
        logits = (
            weights[-2] * cosine_similarities(weights[:-2].reshape(4, 3)) + weights[-1]
        )
        return np.logaddexp(0, logits * [1 - 2 * pair[1] for pair in pairs]).mean()

    pairs_df = create_small_dataframe(
        spark,
        pairs,
        "pair_id bigint, class_id int, tokens1 array<int>, tokens2 array<int>",
    )
    base_encoder = PairEncoder.from_table(
        create_small_dataframe(
            spark, enumerate(vectors), "token_id int, vector array<float>"
        )
    )
    assert_rows(
        compute_pair_similarity(pairs_df, base_encoder).drop("class_id"),
        enumerate(cosine_similarities(vectors.astype(float))),
    )
    fine_tune_epoch(pairs_df, base_encoder, "seed", learning_rate=0.1).save(
        spark, str(tmp_path)
    )
    tuned_encoder = PairEncoder.load(spark, str(tmp_path))
    base_weights = np.append(vectors, base_encoder.head.coefficients)
    gradient = [
        (loss(base_weights + delta) - loss(base_weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(base_weights))
    ]
    np.testing.assert_allclose(
        np.append(tuned_encoder.vectors, tuned_encoder.head.coefficients),
        base_weights - 0.1 * np.array(gradient),
        atol=1e-5,
    )


def test_rare_token_update_is_independent_of_worker_count(spark, monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(64, 3)).astype(np.float32)
    base_encoder = PairEncoder.from_table(
        create_small_dataframe(
            spark, enumerate(vectors), "token_id int, vector array<float>"
        )
    )
    pairs_df = spark.range(32).selectExpr(
        "id AS pair_id",
        "1 AS class_id",
        "array(id) AS tokens1",
        "array(id + 32) AS tokens2",
    )

    def compute_update_norm(n_workers):
        monkeypatch.setattr(
            "millrace.models.pair_encoder.shuffled_for_workers",
            lambda df, *_: df.repartition(n_workers),
        )
        return np.linalg.norm(
            fine_tune_epoch(pairs_df, base_encoder, "seed", 0.001, batch_size=1).vectors
            - vectors
        )

    assert compute_update_norm(16) == pytest.approx(compute_update_norm(2), rel=0.02)


def test_fine_tuned_encoder_beats_majority_class_baseline(spark, data_dir, tmp_path):
    # Use random vectors in place of pretrained embeddings.
    vectors = enumerate(
        np.random.default_rng(0).normal(size=(30_000, 64)).astype(np.float32)
    )
    embeddings_df = create_small_dataframe(
        spark, vectors, "token_id int, vector array<float>"
    )
    pairs_df = read_table(spark, data_dir, "sentence_pairs")
    tokenizer = sentence_pairs.hashed_words
    rows = sentence_pairs.fine_tune_encoder(
        pairs_df, tokenizer, f"{tmp_path}/all", embeddings_df
    ).collect()
    labels = np.array([row.pair_label for row in rows])
    assert np.mean([row.prediction for row in rows] == labels) > max(
        labels.mean(), 1 - labels.mean()
    )
    assert sentence_pairs.fine_tune_encoder(
        pairs_df.limit(0), tokenizer, f"{tmp_path}/none", embeddings_df
    ).isEmpty()
