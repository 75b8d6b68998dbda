"""Sentence-pair tokenization and training of paraphrase classifiers."""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.numeric import ratio_or_zero
from millrace.functions.sql import columns
from millrace.models import stand_ins
from millrace.models.features import Scaler
from millrace.models.linear import N_EPOCHS, LinearModel, evaluate, sgd_epochs
from millrace.models.pair_encoder import (
    PairEncoder,
    compute_pair_similarity,
    fine_tune_epoch,
)
from millrace.operators.inference import Tokenizer, encoder_inputs, pair_tokens
from millrace.operators.metrics import binary_metrics, class_from_logits
from millrace.operators.sampling import SEED
from millrace.runtime import materialize, new_scratch_path, repartition_small_scan
from millrace.sources.store import save_rows, save_table
from millrace.sources.tables import read_table

_LEARNING_RATE = 0.05


def _jaccard_sql(left: str, right: str) -> str:
    return ratio_or_zero(
        f"size(array_intersect({left}, {right}))", f"size(array_union({left}, {right}))"
    )


def _bigrams_sql(tokens_col: str) -> str:
    """Build a SQL expression that packs each pair of consecutive token IDs into one bigint."""
    return f"array_compact(transform({tokens_col}, (id, at) -> shiftleft(bigint(id), 32) + get({tokens_col}, at + 1)))"


# Similarity features for two token sequences. None depends on specific tokens, so little training data is needed.
_SIMILARITIES = {
    "word_overlap": _jaccard_sql("tokens1", "tokens2"),
    "phrase_overlap": _jaccard_sql(_bigrams_sql("tokens1"), _bigrams_sql("tokens2")),
    "containment": ratio_or_zero(
        "size(array_intersect(tokens1, tokens2))",
        "least(size(array_distinct(tokens1)), size(array_distinct(tokens2)))",
    ),
    "length_ratio": ratio_or_zero(
        "least(size(tokens1), size(tokens2))", "greatest(size(tokens1), size(tokens2))"
    ),
    "has_blank": "double(size(tokens1) = 0 OR size(tokens2) = 0)",
}


def hashed_words() -> Tokenizer:
    """Return the stub tokenizer, which hashes words to token IDs."""
    return stand_ins.hash_words


def _tokenize_labelled_pairs(
    pairs_df: DataFrame, tokenizer_factory: Callable[[], Tokenizer]
) -> DataFrame:
    labelled_df = repartition_small_scan(
        pairs_df.filter(
            "pair_label IN (0, 1) AND split_name IN ('train', 'validation')"
        )
    )
    tokens_df = pair_tokens(labelled_df, tokenizer_factory)
    return tokens_df.selectExpr(
        "pair_id", "split_name", "pair_label AS class_id", "tokens1", "tokens2"
    )


def _split_train_validation(pairs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return pairs_df.filter("split_name = 'train'"), pairs_df.filter(
        "split_name = 'validation'"
    )


def _predict_with_best_epoch(
    epochs: Iterable[tuple[DataFrame, LinearModel]], output_dir: str
) -> DataFrame:
    """Evaluate each epoch's classifier on its validation set and predict with the one that has the lowest loss."""
    evaluations = [(evaluate(df, model), df, model) for df, model in epochs]
    _, validation_df, best_model = min(
        evaluations, key=lambda evaluation: evaluation[0].mean_loss or 0
    )
    history = [
        (epoch_no, *metrics) for epoch_no, (metrics, _, _) in enumerate(evaluations)
    ]
    schema = "epoch_no int, n_pairs bigint, loss double, accuracy double"
    save_rows(validation_df.sparkSession, history, schema, f"{output_dir}/epochs")
    predictions_df = validation_df.selectExpr(
        "pair_id",
        "class_id AS pair_label",
        f"array(-{best_model.margin} / 2, {best_model.margin} / 2) AS logits",
    ).selectExpr("*", f"{class_from_logits('logits')} AS prediction")
    save_table(
        binary_metrics(predictions_df, "pair_label", "prediction"),
        f"{output_dir}/metrics",
    )
    return predictions_df


def train_pair_classifier(
    pairs_df: DataFrame,
    tokenizer_factory: Callable[[], Tokenizer],
    output_dir: str,
    n_epochs: int = N_EPOCHS,
) -> DataFrame:
    """Fit a linear model on token similarity features and score the labelled validation pairs.

    Predictions use the epoch with the lowest validation loss. Writes the ``scaler``, per-epoch models
    (``models/N``), per-epoch validation metrics (``epochs``) and the best epoch's ``metrics`` to ``output_dir``.
    """
    spark = pairs_df.sparkSession
    feature_cols = list(_SIMILARITIES)
    features_df = _tokenize_labelled_pairs(pairs_df, tokenizer_factory).select(
        "*", *columns(**_SIMILARITIES)
    )
    features_df = materialize(features_df.drop("tokens1", "tokens2"), "pair-features")
    scaler = Scaler.fit(features_df.filter("split_name = 'train'"), feature_cols)
    scaler.save(spark, f"{output_dir}/scaler")
    train_df, validation_df = _split_train_validation(
        scaler.transform(features_df).fillna(0.0, feature_cols)
    )

    def train_epochs() -> Iterator[tuple[DataFrame, LinearModel]]:
        for epoch_no, epoch in enumerate(
            sgd_epochs(train_df, "pair_id", feature_cols, n_epochs, _LEARNING_RATE)
        ):
            epoch.model.save(spark, f"{output_dir}/models/{epoch_no}")
            yield validation_df, epoch.model

    return _predict_with_best_epoch(train_epochs(), output_dir)


def fine_tune_encoder(
    pairs_df: DataFrame,
    tokenizer_factory: Callable[[], Tokenizer],
    output_dir: str,
    pretrained_df: DataFrame,
    n_epochs: int = N_EPOCHS,
) -> DataFrame:
    """Like ``train_pair_classifier``, but also fine-tune all weights of a static text encoder.

    ``pretrained_df`` holds an embedding ``vector`` for each ``token_id`` in the tokenizer's vocabulary.
    """
    train_df, validation_df = _split_train_validation(
        materialize(
            _tokenize_labelled_pairs(pairs_df, tokenizer_factory), "pair-tokens"
        )
    )

    def train_epochs(model: PairEncoder) -> Iterator[tuple[DataFrame, LinearModel]]:
        for epoch_no in range(n_epochs):
            model = fine_tune_epoch(train_df, model, f"{SEED}/epoch {epoch_no}")
            model.save(pairs_df.sparkSession, f"{output_dir}/models/{epoch_no}")
            yield compute_pair_similarity(validation_df, model), model.head

    initial_model = PairEncoder.from_table(pretrained_df)
    return _predict_with_best_epoch(train_epochs(initial_model.whitened()), output_dir)


def pair_tokenize(
    spark: SparkSession,
    data_dir: str,
    tokenizer_factory: Callable[[], Tokenizer] = hashed_words,
) -> DataFrame:
    """Encode each sentence pair as fixed-length input ID, token type ID and attention mask arrays."""
    encoded_df = encoder_inputs(
        repartition_small_scan(read_table(spark, data_dir, "sentence_pairs")),
        tokenizer_factory,
    )
    return encoded_df.selectExpr(
        "pair_id",
        "split_name",
        "input_ids",
        "token_type_ids",
        "attention_mask",
        "pair_label AS labels",
    )


def pair_classifier_job(
    spark: SparkSession,
    data_dir: str,
    tokenizer_factory: Callable[[], Tokenizer] = hashed_words,
) -> DataFrame:
    """Train the pair classifier and return its logits and predicted class for each labelled validation pair."""
    pairs_df = read_table(spark, data_dir, "sentence_pairs")
    return train_pair_classifier(
        pairs_df, tokenizer_factory, new_scratch_path(spark, "pairs")
    )
