"""Batch inference: apply a user-supplied model, encoder or tokenizer to a column.

Each operator takes a factory function and calls it once per task, so weights are loaded on the
executors. None of the operators shuffles, and all support streaming DataFrames.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.arrays import to_list_array, to_matrix
from millrace.runtime import arrow_schema, to_struct_type

# Maps a matrix with one row per sample to one array per output column.
Model = Callable[[np.ndarray], Mapping[str, np.ndarray]]
# Maps texts to a matrix with one row per text.
Encoder = Callable[[list[str]], np.ndarray]
# Maps texts to each text's token IDs, without special tokens.
Tokenizer = Callable[[list[str]], Sequence[Sequence[int]]]

BATCH_SIZE = 2048


def _make_batched_udf(
    make_batch_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type,
    batch_size: int,
) -> Callable:
    """Build an Arrow UDF that applies a per-task function to batches of at most ``batch_size`` values.

    The UDF is marked non-deterministic so the optimizer never duplicates the expensive call in a filter.
    """

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for array in arrays:
            for start in range(0, len(array), batch_size):
                yield batch_fn(array.slice(start, batch_size))

    return F.arrow_udf(apply, return_type).asNondeterministic()


def predict(
    df: DataFrame,
    model_factory: Callable[[], Model],
    output_schema: str,
    features_expr: str = "features",
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Add the columns declared in ``output_schema``, predicted from the array expression ``features_expr``.

    Null features are passed to the model as NaN. The model can return masked arrays to produce nulls.
    """
    schema = to_struct_type(output_schema)
    fields = list(arrow_schema(schema))

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        model = model_factory()

        def predict_batch(vectors: pa.Array) -> pa.Array:
            predictions = model(to_matrix(vectors))
            return pa.StructArray.from_arrays(
                [pa.array(predictions[f.name], f.type) for f in fields], fields=fields
            )

        return predict_batch

    scored_df = df.withColumn(
        "_outputs",
        _make_batched_udf(make_batch_fn, schema, batch_size)(F.expr(features_expr)),
    )
    return scored_df.selectExpr("* EXCEPT (_outputs)", "_outputs.*")


def embed(
    df: DataFrame,
    encoder_factory: Callable[[], Encoder],
    text_col: str,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Add an ``embedding`` of the full text in ``text_col``, treating null as an empty string."""

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        encode = encoder_factory()
        return lambda texts: to_list_array(
            np.asarray(encode(texts.fill_null("").to_pylist()), np.float32)
        )

    return df.withColumn(
        "embedding",
        _make_batched_udf(make_batch_fn, "array<float>", batch_size)(text_col),
    )


@dataclass(frozen=True)
class PairFormat:
    """Encoder input format for a sentence pair: start, first text, separator, second text, separator, padding."""

    length: int = 128
    start_id: int = 101
    separator_id: int = 102
    padding_id: int = 0


def pair_tokens(
    pairs_df: DataFrame,
    tokenizer_factory: Callable[[], Tokenizer],
    pair_format: PairFormat = PairFormat(),
) -> DataFrame:
    """Add each sentence's token IDs as ``tokens1`` and ``tokens2``, truncating longest-first until the pair fits."""

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        tokenize = tokenizer_factory()
        return lambda texts: pa.array(
            tokenize(texts.fill_null("").to_pylist()), pa.list_(pa.int32())
        )

    tokenize_udf = _make_batched_udf(make_batch_fn, "array<int>", BATCH_SIZE)
    max_tokens = pair_format.length - 3
    n_first = f"least(size(_ids1), greatest({max_tokens - max_tokens // 2}, {max_tokens} - size(_ids2)))"
    return pairs_df.withColumns(
        {"_ids1": tokenize_udf("sentence1"), "_ids2": tokenize_udf("sentence2")}
    ).selectExpr(
        "* EXCEPT (_ids1, _ids2)",
        f"slice(_ids1, 1, {n_first}) AS tokens1",
        f"slice(_ids2, 1, {max_tokens} - {n_first}) AS tokens2",
    )


def encoder_inputs(
    pairs_df: DataFrame,
    tokenizer_factory: Callable[[], Tokenizer],
    pair_format: PairFormat = PairFormat(),
) -> DataFrame:
    """Add ``input_ids``, ``token_type_ids`` and ``attention_mask``, each padded to ``pair_format.length``."""
    n_first = "size(tokens1) + 2"
    n_second = "size(tokens2) + 1"
    n_padding = f"{pair_format.length} - ({n_first}) - ({n_second})"
    start = f"array({pair_format.start_id})"
    separator = f"array({pair_format.separator_id})"
    return pair_tokens(pairs_df, tokenizer_factory, pair_format).selectExpr(
        "* EXCEPT (tokens1, tokens2)",
        f"{start} || tokens1 || {separator} || tokens2 || {separator}"
        f" || array_repeat({pair_format.padding_id}, {n_padding}) AS input_ids",
        f"array_repeat(0, {n_first}) || array_repeat(1, {n_second}) || array_repeat(0, {n_padding}) AS token_type_ids",
        f"array_repeat(1, {n_first} + {n_second}) || array_repeat(0, {n_padding}) AS attention_mask",
    )
