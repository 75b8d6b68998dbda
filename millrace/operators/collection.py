"""A persistent collection of documents and their embeddings, maintained by upserts."""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import is_finite_vector
from millrace.functions.sql import literal
from millrace.operators.inference import Encoder, embed
from millrace.operators.ordering import get_latest_records
from millrace.operators.validation import CheckFailed
from millrace.operators.vector_index import VectorIndex
from millrace.runtime import run_concurrently, materialize
from millrace.sources.snapshots import Snapshot

DIMENSIONS = 384

_SCHEMA = "doc_key string, update_id bigint, doc_text string, embedding array<float>"
_COLUMNS = ("doc_key", "update_id", "doc_text", "embedding")
# Encoders are verified by re-embedding a few stored texts. Hardware differences are far below this relative tolerance.
_N_ENCODER_CHECK_SAMPLES = 8
_ENCODER_TOLERANCE = 1e-2
_N_SALTS = 4096


def _is_valid(dimensions: int) -> str:
    return f"doc_key IS NOT NULL AND {is_finite_vector('embedding', dimensions)}"


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    return get_latest_records(updates, ["doc_key"], "update_id")


def current_entries(updates: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Return the valid update with the highest ``update_id`` for each key."""
    return _get_latest_updates(updates.select(*_COLUMNS).filter(_is_valid(dimensions)))


class VectorCollection:
    """A vector collection stored in ``folder`` and created on the first upsert.

    The highest ``update_id`` per key wins, so upserts are idempotent and batches may arrive out of order.
    A batch rewrites only the buckets containing changed keys; see ``Snapshot`` for ``n_buckets``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dimensions: int = DIMENSIONS,
        n_buckets: int | None = None,
    ) -> None:
        self._spark, self._folder = spark, folder
        self._dimensions = dimensions
        self._is_valid = _is_valid(dimensions)
        self._entries = Snapshot(
            spark, f"{folder}/entries", _SCHEMA, ["doc_key"], "update_id", n_buckets
        )
        self._quarantine = Snapshot(
            spark, f"{folder}/quarantine", _SCHEMA, ["update_id"], "update_id"
        )

    def upsert(self, updates: DataFrame) -> None:
        """Upsert valid updates; quarantine those without a key or a finite embedding of the expected length."""
        invalid_df = (
            updates.select(*_COLUMNS)
            .filter(f"NOT ({self._is_valid})")
            .dropDuplicates(["update_id"])
        )
        run_concurrently(
            self._spark,
            [
                partial(
                    self._entries.upsert, current_entries(updates, self._dimensions)
                ),
                partial(self._quarantine.upsert, invalid_df),
            ],
        )

    def require_encoder(self, make_encoder: Callable[[], Encoder]) -> None:
        """Raise ``CheckFailed`` unless the encoder reproduces a sample of the stored embeddings.

        Embeddings from different encoders are not comparable. Checking embeddings rather than model names
        also detects a model file that was replaced under the same name.
        """
        sample_df = (
            self.entries()
            .selectExpr("doc_text", "embedding AS stored")
            .dropna()
            .limit(_N_ENCODER_CHECK_SAMPLES)
        )
        for _, stored, recomputed in embed(
            materialize(sample_df, "witnesses"), make_encoder, "doc_text"
        ).collect():
            distance = (
                np.linalg.norm(np.subtract(stored, recomputed))
                if len(stored) == len(recomputed)
                else np.inf
            )
            if not distance <= _ENCODER_TOLERANCE * np.linalg.norm(stored):
                raise CheckFailed(
                    "The collection was filled by another encoder; use that one or a new folder"
                )

    def upsert_documents(
        self, documents: DataFrame, make_encoder: Callable[[], Encoder]
    ) -> None:
        """Embed and upsert ``doc_key`` and ``doc_text`` rows. Rows with the same key must be exact duplicates.

        Only new and changed documents are embedded; if there are none, nothing is written. The encoder
        must match the one that populated the collection.
        """
        max_update_id = self.entries().selectExpr("max(update_id)").first()[0]
        changed_df = documents.select("doc_key", "doc_text").distinct()
        if max_update_id is not None:
            self.require_encoder(make_encoder)
            existing_df = self.lookup(documents).select(changed_df.columns)
            changed_df = materialize(
                changed_df.subtract(existing_df), "changed-documents"
            )
            if changed_df.isEmpty():
                return
        updates = changed_df.selectExpr(
            "doc_key", f"{literal((max_update_id or 0) + 1)} AS update_id", "doc_text"
        )
        error_message = literal(
            f"Every document needs a key and an embedding of {self._dimensions} finite values"
        )
        validated_expr = (
            f"if({self._is_valid}, embedding, raise_error({error_message}))"
        )
        embedded_df = embed(updates, make_encoder, "doc_text").withColumn(
            "embedding", F.expr(validated_expr)
        )
        self._entries.upsert(embedded_df)

    def entries(self) -> DataFrame:
        """Return one row per key, with ``doc_key``, ``update_id``, ``doc_text`` and ``embedding``."""
        return self._entries.read()

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the entries whose ``doc_key`` is in ``keys``, reading only the matching buckets."""
        return self._entries.lookup(keys)

    def reconcile(self, updates: DataFrame) -> DataFrame:
        """Return ``update_id``, ``doc_key``, ``status`` and ``stored_update_id`` for each submitted update.

        The status is 'current' if the update is stored, 'superseded' if a newer update is stored for its key,
        'quarantined' if it failed validation, and 'missing' if it must be resubmitted. Input rows are deduplicated.
        Only keys and ids are read, not embeddings.
        """
        submitted_df = updates.select("update_id", "doc_key").distinct()
        stored_df = self.lookup(submitted_df).selectExpr(
            "doc_key", "update_id AS stored_update_id"
        )
        quarantined_df = self._quarantine.lookup(submitted_df).selectExpr(
            "update_id", "TRUE AS is_quarantined"
        )
        status_expr = """CASE WHEN is_quarantined THEN 'quarantined' WHEN stored_update_id = update_id THEN 'current'
            WHEN stored_update_id > update_id THEN 'superseded' ELSE 'missing' END"""
        # Salt the join key to avoid skew from hot keys. Each stored row is replicated once per salt its key uses.
        salted_df = submitted_df.selectExpr(
            "*", f"pmod(xxhash64(update_id), {_N_SALTS}) AS salt"
        )
        salted_stored_df = (
            salted_df.select("doc_key", "salt").distinct().join(stored_df, "doc_key")
        )
        return (
            salted_df.join(quarantined_df, "update_id", "left")
            .join(salted_stored_df, ["doc_key", "salt"], "left")
            .selectExpr(
                "update_id", "doc_key", f"{status_expr} AS status", "stored_update_id"
            )
        )

    def index(
        self,
        view: Callable[[DataFrame], DataFrame] = lambda entries: entries.drop(
            "update_id"
        ),
    ) -> VectorIndex:
        """Return an index over a ``view`` of the entries, persisted alongside them and rebuilt only when they change."""
        view_df = view(self.entries())
        return VectorIndex.kept(
            view_df,
            f"{self._folder}/index",
            f"{self._entries.name()}-{'-'.join(view_df.columns)}",
        )

    def quarantined(self) -> DataFrame:
        """Return the invalid updates, deduplicated by ``update_id``."""
        return self._quarantine.read()
