"""Similarity search over readings: document text, embeddings, vector storage and nearest-neighbour queries."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from millrace import press
from millrace.functions.rendering import row_text
from millrace.functions.sql import literal
from millrace.models import stand_ins
from millrace.operators.collection import DIMENSIONS, VectorCollection, current_entries
from millrace.operators.inference import Encoder, embed
from millrace.operators.nearest import find_nearest_neighbours
from millrace.operators.vector_index import VectorIndex, all_nearest_neighbours
from millrace.runtime import new_scratch_path, repartition_small_scan
from millrace.sources.tables import read_table, fingerprint_table

N_RESULTS = 10

_TEXT_TYPES = {
    name: dtype for name, dtype in press.VALUE_TYPES.items() if name != "reading_ts"
}


def token_counts() -> Encoder:
    """Return the stub token-count encoder."""
    return stand_ins.count_tokens


def build_reading_texts(readings: DataFrame) -> DataFrame:
    """Return each reading's id and ``doc_text``, its space-separated values excluding the timestamp."""
    return readings.selectExpr(
        "reading_id", f"{row_text(_TEXT_TYPES, ' ')} AS doc_text"
    )


def _entries_to_readings(entries: DataFrame) -> DataFrame:
    return entries.selectExpr("bigint(doc_key) AS reading_id", "doc_text", "embedding")


def search_readings(
    readings: DataFrame,
    queries: DataFrame,
    encoder_factory: Callable[[], Encoder],
    folder: str,
    k: int = 1,
    dimensions: int = DIMENSIONS,
    use_index: bool = False,
) -> DataFrame:
    """Upsert the readings into the collection in ``folder`` and return the ``k`` nearest to each ``query_text``.

    The search is exact unless ``use_index`` is set. The index is persisted with the collection and
    rebuilt only after the collection has changed.
    """
    collection = VectorCollection(readings.sparkSession, folder, dimensions)
    documents = build_reading_texts(readings).selectExpr(
        "string(reading_id) AS doc_key", "doc_text"
    )
    collection.upsert_documents(documents, encoder_factory)
    query_embeddings = embed(
        queries.select("query_id", "query_text"), encoder_factory, "query_text"
    )
    if use_index:
        return collection.index(_entries_to_readings).search(query_embeddings, k)
    return find_nearest_neighbours(
        _entries_to_readings(collection.entries()), query_embeddings, k
    )


def upsert_backlog(
    collection: VectorCollection, updates: DataFrame, n_batches: int
) -> None:
    """Upsert a backlog in ``n_batches`` ranges of ``update_id``, committing each batch separately."""
    min_id, max_id = updates.selectExpr("min(update_id)", "max(update_id)").first()
    if min_id is None:
        return
    boundaries = [
        min_id + (max_id + 1 - min_id) * batch_no // n_batches
        for batch_no in range(n_batches + 1)
    ]
    for start, stop in pairwise(boundaries):
        collection.upsert(
            updates.filter(
                f"update_id BETWEEN {literal(start)} AND {literal(stop - 1)}"
            )
        )


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_entries(read_table(spark, data_dir, "vector_updates")).drop(
        "update_id"
    )


def press_row_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searchable document text for each reading."""
    return build_reading_texts(
        repartition_small_scan(read_table(spark, data_dir, "press_readings"))
    )


def press_text_embeddings(
    spark: SparkSession,
    data_dir: str,
    encoder_factory: Callable[[], Encoder] = token_counts,
) -> DataFrame:
    """Return the embedding of each reading's text."""
    return embed(press_row_text(spark, data_dir), encoder_factory, "doc_text").drop(
        "doc_text"
    )


def press_search_job(
    spark: SparkSession,
    data_dir: str,
    encoder_factory: Callable[[], Encoder] = token_counts,
) -> DataFrame:
    """Return the reading nearest to each search query's text."""
    readings = repartition_small_scan(read_table(spark, data_dir, "press_readings"))
    queries = read_table(spark, data_dir, "search_queries")
    return search_readings(
        readings, queries, encoder_factory, new_scratch_path(spark, "collection")
    ).drop("rank_no")


def vector_collection_upsert(
    spark: SparkSession, data_dir: str, n_batches: int = 2
) -> DataFrame:
    """Upsert all vector updates into a collection and return its entries."""
    collection = VectorCollection(spark, new_scratch_path(spark, "collection"))
    upsert_backlog(collection, read_table(spark, data_dir, "vector_updates"), n_batches)
    return collection.entries()


def vector_update_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the vector updates and report whether each is current, superseded or quarantined."""
    collection = VectorCollection(spark, new_scratch_path(spark, "collection"))
    updates = read_table(spark, data_dir, "vector_updates")
    collection.upsert(updates)
    return collection.reconcile(updates)


def vector_nearest_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten exact nearest neighbours of each query vector."""
    return find_nearest_neighbours(
        _entries(spark, data_dir),
        read_table(spark, data_dir, "search_queries"),
        N_RESULTS,
    )


def vector_nearest_approx(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return ten approximate nearest neighbours of each query vector, using an index.

    The index is persisted in ``folder`` and reused as long as the ``vector_updates`` files are unchanged.
    Searches that reuse it read only the cells they probe and do not scan the updates.
    """
    version = fingerprint_table(spark, data_dir, "vector_updates") if folder else 0
    index = VectorIndex.kept(
        _entries(spark, data_dir), folder or new_scratch_path(spark, "index"), version
    )
    return index.search(read_table(spark, data_dir, "search_queries"), N_RESULTS)


def vector_all_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate nearest neighbour of each document, excluding itself."""
    return all_nearest_neighbours(_entries(spark, data_dir))
