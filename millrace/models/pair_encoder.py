"""Fine-tuning a static text encoder and its classification head on sentence pairs.

The encoder is an embedding table of ``token_id`` and ``vector``. A sentence embedding is the L2-normalized
sum of its token embeddings. The head is a linear model on the cosine similarity of two sentences.
Pair tables have the columns ``pair_id``, ``class_id``, ``tokens1`` and ``tokens2``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millrace.functions.arrays import rebatch, to_list_array, to_matrix
from millrace.functions.sql import array, columns
from millrace.models.linear import (
    LinearModel,
    positive_class_probability,
    shuffled_for_workers,
)
from millrace.runtime import broadcast_model
from millrace.sources.store import load_table, save_rows

# Encoder size depends on the vocabulary, not the dataset size. This limit is 200 MB of float32 weights.
MAX_WEIGHTS = 50_000_000
# The head's update is aggregated with the token updates, under a sentinel ID that sorts first.
_HEAD_ID = -1
# Before training, a pair with cosine similarity above 0.5 is classified as a paraphrase.
_INITIAL_HEAD = LinearModel(["similarity"], np.array([8.0, -4.0]))


class _ForwardPass:
    """The encoder's forward pass for one batch. All ``tokens1`` sentences precede the ``tokens2`` sentences."""

    def __init__(self, vectors: np.ndarray, pairs: pa.Table) -> None:
        sentences = pa.concat_arrays(
            [*pairs["tokens1"].chunks, *pairs["tokens2"].chunks]
        )
        token_ids = sentences.flatten().to_numpy()
        sentence_indices = sentences.value_parent_indices().to_numpy()
        in_vocab = token_ids < len(vectors)
        self.tokens, token_indices = np.unique(token_ids[in_vocab], return_inverse=True)
        self.counts = np.zeros((len(sentences), len(self.tokens)))
        np.add.at(self.counts, (sentence_indices[in_vocab], token_indices), 1.0)
        sums = self.counts @ vectors[self.tokens]
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        self.lengths = np.where(norms > 0, norms, 1)
        self.directions = sums / self.lengths
        self.similarity = np.einsum("ij,ij->i", *np.split(self.directions, 2))

    def gradient(self, grad_similarity: np.ndarray) -> np.ndarray:
        """Backpropagate the gradient of each pair's similarity to the embeddings of ``tokens``."""
        paired_directions = np.roll(self.directions, len(grad_similarity), axis=0)
        grad_sums = (
            paired_directions - np.tile(self.similarity, 2)[:, None] * self.directions
        ) / self.lengths
        return self.counts.T @ (np.tile(grad_similarity, 2)[:, None] * grad_sums)


@dataclass(frozen=True)
class PairEncoder:
    """Token embeddings indexed by token ID, with a classification head on the pair's ``similarity``."""

    vectors: np.ndarray
    head: LinearModel

    @classmethod
    def from_table(
        cls, embeddings_df: DataFrame, head: LinearModel = _INITIAL_HEAD
    ) -> "PairEncoder":
        """Load an embedding table after checking that it is small enough to broadcast."""
        shape = embeddings_df.selectExpr(
            "coalesce(max(token_id), 0) + 1", "coalesce(max(size(vector)), 1)"
        ).first()
        if shape[0] * shape[1] > MAX_WEIGHTS:
            raise ValueError(f"The encoder has more than {MAX_WEIGHTS:,} weights")
        table = embeddings_df.dropDuplicates(["token_id"]).toArrow()
        vectors = np.zeros(tuple(shape), np.float32)
        if len(table):
            vectors[table["token_id"].to_numpy()] = to_matrix(table["vector"])
        return cls(vectors, head)

    def whitened(self) -> "PairEncoder":
        """Whiten the embeddings so all directions have equal weight and norms are about 1 (Su et al., 2021).

        Pretrained embeddings share a few dominant directions, which inflate the similarity of any two sentences.
        """
        in_vocab = self.vectors.any(axis=1)
        vectors = self.vectors.copy()
        if in_vocab.any():
            svd = np.linalg.svd(vectors[in_vocab], full_matrices=False)
            vectors[in_vocab] = svd.U @ svd.Vh * np.sqrt(len(svd.U) / len(svd.S))
        return PairEncoder(vectors, self.head)

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the embeddings and the classification head."""
        token_ids = np.flatnonzero(self.vectors.any(axis=1))
        rows = zip(token_ids, self.vectors[token_ids], strict=True)
        save_rows(
            spark, rows, "token_id int, vector array<float>", f"{directory}/vectors"
        )
        self.head.save(spark, f"{directory}/head")

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "PairEncoder":
        """Load an encoder written by ``save``."""
        return cls.from_table(
            load_table(spark, f"{directory}/vectors"),
            LinearModel.load(spark, f"{directory}/head"),
        )


def compute_pair_similarity(pairs_df: DataFrame, model: PairEncoder) -> DataFrame:
    """Return each pair's ID, class and cosine ``similarity``, which is the input to the classification head."""
    get_vectors = broadcast_model(pairs_df.sparkSession, model.vectors)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = get_vectors()
        for batch in filter(len, batches):
            similarity = np.concatenate(
                [
                    _ForwardPass(vectors, chunk).similarity
                    for chunk in rebatch([batch], 32)
                ]
            )
            yield batch.select(["pair_id", "class_id"]).append_column(
                "similarity", pa.array(similarity)
            )

    return pairs_df.mapInArrow(
        score_partition, "pair_id bigint, class_id int, similarity double"
    )


def fine_tune_epoch(
    pairs_df: DataFrame,
    model: PairEncoder,
    seed: str,
    learning_rate: float = 0.5,
    batch_size: int = 16,
) -> PairEncoder:
    """Train the token embeddings and the head for one shuffled epoch.

    Each worker runs SGD on its partition and emits deltas for the weights it updated. Spark averages a
    token's deltas over only the workers that updated it, so updates to rare tokens are not diluted as the
    worker count grows. The data collected to the driver is at most the size of one encoder.
    """
    n_rows = pairs_df.count()
    if not n_rows:
        return model
    get_vectors = broadcast_model(pairs_df.sparkSession, model.vectors)
    initial_head = model.head.coefficients

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_vectors = get_vectors()
        vectors = initial_vectors.copy()
        head = initial_head.copy()
        n_seen = 0
        for batch in rebatch(batches, batch_size):
            forward = _ForwardPass(vectors, batch)
            errors = (
                positive_class_probability(head[0] * forward.similarity + head[1])
                - batch["class_id"].to_numpy()
            ) / len(batch)
            vectors[forward.tokens] -= learning_rate * forward.gradient(
                head[0] * errors
            )
            head -= learning_rate * np.array(
                [errors @ forward.similarity, errors.sum()]
            )
            n_seen += len(batch)
        updated_ids = np.flatnonzero((vectors != initial_vectors).any(axis=1))
        for ids, deltas in (
            (updated_ids, vectors[updated_ids] - initial_vectors[updated_ids]),
            (np.array([_HEAD_ID]), (head - initial_head)[None]),
        ):
            weighted_deltas = to_list_array(deltas.astype(np.float64) * n_seen)
            yield pa.record_batch(
                {
                    "token_id": ids,
                    "n_seen": np.full(len(ids), n_seen),
                    "move": weighted_deltas,
                }
            )

    embedding_dim = model.vectors.shape[1]
    shuffled_df = shuffled_for_workers(pairs_df, "pair_id", seed, n_rows)
    updates_df = shuffled_df.mapInArrow(
        train_partition, "token_id bigint, n_seen bigint, move array<double>"
    )
    mean_expr = array(
        f"sum(get(move, {i})) / sum(n_seen)" for i in range(max(embedding_dim, 2))
    )
    mean_updates = (
        updates_df.groupBy("token_id")
        .agg(*columns(move=mean_expr))
        .toArrow()
        .sort_by("token_id")
    )
    deltas = to_matrix(mean_updates["move"])
    vectors = model.vectors.copy()
    vectors[mean_updates["token_id"].to_numpy()[1:]] += deltas[1:, :embedding_dim]
    return PairEncoder(vectors, model.head.moved(deltas[0, :2]))
