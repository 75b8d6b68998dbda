"""Exact k-nearest-neighbour search by squared Euclidean distance.

Entries and queries are DataFrames with a unique key as the first column and an ``embedding``
column of finite floats. Distances are computed as matrix products within tasks, and each task emits
only its top ``k`` entries per query, so the cross join is never materialized or shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import DoubleType, StructField, StructType

from millrace.functions.arrays import to_matrix
from millrace.functions.sql import columns, literal, quoted
from millrace.operators.ordering import order_by_key
from millrace.runtime import run_concurrently, materialize, new_scratch_path

# 25 MB at 384 floats per vector.
MAX_BROADCAST_VECTORS = 16_384
# Number of rows from each side that one task compares at a time.
TILE_ROWS = 16_384
_DISTANCES_PER_BATCH = 4_000_000
_PAIRS_PER_BATCH = 4096


def _drop_excess_duplicates(
    entries: np.ndarray, norms: np.ndarray, k: int, tie_order: np.ndarray
) -> np.ndarray:
    """Return the row indices to keep. Only the first ``k`` copies of a vector can appear in a top-k result."""
    _, norm_ids, counts = np.unique(
        norms.astype(np.float32), return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(counts[norm_ids] > k)
    _, vector_ids = np.unique(
        entries[candidates].view(f"V{entries[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((tie_order[candidates], vector_ids))
    is_excess = vector_ids[order[k:]] == vector_ids[order[:-k]]
    return np.delete(np.arange(len(entries)), candidates[order[k:][is_excess]])


def find_nearest_rows(
    queries: np.ndarray, entries: np.ndarray, k: int, tie_order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distances of each query's ``k`` nearest entries, nearest first.

    A matrix product selects candidates up to the k-th distance, allowing for rounding error. Their
    distances are then recomputed from element-wise differences, so that identical entries tie
    exactly and an entry identical to the query has a distance of exactly 0.
    """
    k = min(k, len(entries))
    entries = entries.astype(np.float64, copy=False)
    norms = np.einsum("ij,ij->i", entries, entries)
    row_indices = _drop_excess_duplicates(entries, norms, k, tie_order)
    if len(row_indices) < len(entries):
        entries = entries[row_indices]
        norms = norms[row_indices]
        tie_order = tie_order[row_indices]
    neighbour_indices, distances = [], []
    n_blocks = math.ceil(len(queries) * len(entries) / _DISTANCES_PER_BATCH)
    for block in np.array_split(queries.astype(np.float64), n_blocks):
        approx_scores = (-2 * block) @ entries.T
        approx_scores += norms
        tolerance = 1e-10 * (norms.max() + np.einsum("ij,ij->i", block, block))
        query_idx, entry_idx = np.nonzero(
            approx_scores
            <= (np.partition(approx_scores, k - 1)[:, k - 1] + tolerance)[:, None]
        )
        exact_distances = np.empty(len(query_idx))
        for start in range(0, len(exact_distances), _PAIRS_PER_BATCH):
            pairs = slice(start, start + _PAIRS_PER_BATCH)
            exact_distances[pairs] = np.square(
                block[query_idx[pairs]] - entries[entry_idx[pairs]]
            ).sum(axis=1)
        order = np.lexsort((tie_order[entry_idx], exact_distances, query_idx))
        top_k = order[
            np.searchsorted(query_idx, np.arange(len(block)))[:, None] + np.arange(k)
        ]
        neighbour_indices.append(row_indices[entry_idx[top_k]])
        distances.append(exact_distances[top_k])
    return np.concatenate(neighbour_indices), np.concatenate(distances)


def _find_top_k_matches(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    tie_order = pc.rank(entries.column(0)).to_numpy()
    indices, distances = find_nearest_rows(
        to_matrix(queries["embedding"]), to_matrix(entries["embedding"]), k, tie_order
    )
    query_keys = queries.column(0).take(
        np.repeat(np.arange(len(queries)), indices.shape[1])
    )
    matches = entries.drop_columns(["embedding", "cell"]).take(indices.ravel())
    return matches.add_column(0, queries.field(0), query_keys).append_column(
        "distance", [distances.ravel()]
    )


def _keep_top_k(matches: pa.Table, k: int) -> pa.Table:
    query_key, entry_key = matches.column_names[:2]
    sorted_matches = matches.sort_by(
        [(name, "ascending") for name in (query_key, "distance", entry_key)]
    )
    query_offsets = pc.rank(sorted_matches[query_key], tiebreaker="min").to_numpy() - 1
    return sorted_matches.filter(np.arange(len(sorted_matches)) < query_offsets + k)


def _match_schema(queries_df: DataFrame, entries_df: DataFrame) -> StructType:
    entry_fields = entries_df.drop("embedding", "cell").schema
    return StructType(
        [queries_df.schema[0], *entry_fields, StructField("distance", DoubleType())]
    ).toNullable()


def _matches_by_broadcast(
    entries_df: DataFrame, queries_df: DataFrame, k: int
) -> DataFrame:
    """Broadcast the queries and scan only the entries in probed cells, without shuffling them."""
    query_table = queries_df.toArrow().combine_chunks()
    broadcast_queries = entries_df.sparkSession.sparkContext.broadcast(query_table)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_cells = pc.list_flatten(broadcast_queries.value["cells"])
        query_indices = pc.list_parent_indices(broadcast_queries.value["cells"])
        top_matches = []
        for batch in filter(len, batches):
            for cell in batch["cell"].unique():
                cell_entries = pa.table(batch).filter(pc.equal(batch["cell"], cell))
                top_matches.append(
                    _find_top_k_matches(
                        broadcast_queries.value.take(
                            query_indices.filter(pc.equal(probe_cells, cell))
                        ),
                        cell_entries,
                        k,
                    )
                )
            top_matches = [_keep_top_k(pa.concat_tables(top_matches), k)]
        for table in top_matches:
            yield from table.to_batches()

    probed_cells_sql = ", ".join(
        map(literal, pc.list_flatten(query_table["cells"]).unique().to_pylist())
    )
    return entries_df.filter(f"cell IN ({probed_cells_sql or 'NULL'})").mapInArrow(
        search_partition, _match_schema(queries_df, entries_df)
    )


def _matches_by_tiles(
    entries_df: DataFrame, queries_df: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Shuffle both sides by cell, salting skewed cells into tiles of about ``tile_rows`` rows per side."""
    probes_df = queries_df.selectExpr("* EXCEPT (cells)", "explode(cells) AS cell")

    def count_slices(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            *columns(**{output_col: f"int(ceil(count(*) / {tile_rows}))"})
        )

    slice_counts_df = count_slices(entries_df, "entry_slices").join(
        count_slices(probes_df, "query_slices"), "cell"
    )
    # Materializing gives Spark this table's size, so it can join without shuffling the vectors.
    skewed_cells_df = materialize(
        slice_counts_df.filter("entry_slices > 1 OR query_slices > 1"), "crowded-cells"
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        salted_df = df.join(skewed_cells_df, "cell", "left").selectExpr(
            *map(quoted, df.columns),
            f"int(pmod(xxhash64({quoted(df.columns[0])}), coalesce({side}_slices, 1))) AS {side}_slice",
            f"explode(sequence(0, coalesce({other_side}_slices, 1) - 1)) AS {other_side}_slice",
        )
        # toDF assigns new attribute IDs, which are required to cogroup a DataFrame with itself.
        return salted_df.toDF(*salted_df.columns).groupBy(
            "cell", "entry_slice", "query_slice"
        )

    def search_tile(tile_queries: pa.Table, tile_entries: pa.Table) -> pa.Table:
        if not (len(tile_queries) and len(tile_entries)):
            return pa.table({})
        return _find_top_k_matches(
            tile_queries, tile_entries.drop_columns(["entry_slice", "query_slice"]), k
        )

    tiles = group_by_tile(probes_df, "query", "entry").cogroup(
        group_by_tile(entries_df, "entry", "query")
    )
    return tiles.applyInArrow(search_tile, _match_schema(queries_df, entries_df))


def nearest_in_cells(
    entries_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    max_broadcast: int = MAX_BROADCAST_VECTORS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Like ``find_nearest_neighbours``, but search only entries whose ``cell`` is in the query's ``cells`` array."""
    if max_broadcast and queries_df.count() <= max_broadcast:
        return _rank_matches(_matches_by_broadcast(entries_df, queries_df, k), k)
    return _rank_matches(_matches_by_tiles(entries_df, queries_df, k, tile_rows), k)


def _rank_matches(matches_df: DataFrame, k: int) -> DataFrame:
    query_key, entry_key, *passthrough_cols, _ = map(quoted, matches_df.columns)
    rank = (
        f"row_number() OVER (PARTITION BY {query_key} ORDER BY distance, {entry_key})"
    )
    ranked_df = matches_df.selectExpr(
        query_key, f"{rank} AS rank_no", entry_key, "distance", *passthrough_cols
    )
    return ranked_df.filter(f"rank_no <= {k}")


def find_nearest_neighbours(
    entries_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    max_broadcast: int = MAX_BROADCAST_VECTORS,
) -> DataFrame:
    """Return each query's ``k`` nearest entries, breaking ties by the lower entry key.

    The output has the query key, ``rank_no``, the entry key, ``distance`` and the other entry columns.
    Queries are broadcast in blocks of ``max_broadcast``, so the entries are scanned once per
    block and never shuffled. With many blocks, a ``VectorIndex`` is much cheaper.
    """
    spark = entries_df.sparkSession
    query_key = queries_df.columns[0]
    cell_entries_df = entries_df.selectExpr("*", "0 AS cell")
    cell_queries_df = queries_df.selectExpr(
        quoted(query_key), "embedding", "array(0) AS cells"
    )
    n_queries = queries_df.count()
    if n_queries <= max_broadcast:
        return _rank_matches(
            _matches_by_broadcast(cell_entries_df, cell_queries_df, k), k
        )
    cell_entries_df, output_dir = materialize(
        cell_entries_df, "entries"
    ), new_scratch_path(spark, "neighbours")
    numbered_df = materialize(
        order_by_key(
            materialize(cell_queries_df, "queries"), query_key, n_queries
        ).numbered("_query_no"),
        "query-blocks",
    )

    def search_block(start: int) -> None:
        block_df = numbered_df.filter(
            f"_query_no BETWEEN {start} AND {start + max_broadcast - 1}"
        ).drop("_query_no")
        _rank_matches(
            _matches_by_broadcast(cell_entries_df, block_df, k), k
        ).write.parquet(f"{output_dir}/{start}")

    run_concurrently(
        spark,
        [partial(search_block, start) for start in range(0, n_queries, max_broadcast)],
        at_most=2,
    )
    return spark.read.parquet(f"{output_dir}/*")
