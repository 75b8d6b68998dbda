"""Approximate nearest neighbour search with an inverted file (IVF) index.

Cell centroids are randomly sampled from the entries, so dense regions get more cells. Each entry
is assigned to its nearest centroid, and a query is compared only with the entries in its nearest
cells. The number of cells grows with the dataset. When there are too many centroids to
broadcast, they are searched through a higher-level index.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.arrays import to_list_array, to_matrix
from millrace.functions.keyed_random import random_bits, uniform
from millrace.functions.sql import columns, literal, quoted
from millrace.operators.nearest import (
    MAX_BROADCAST_VECTORS,
    find_nearest_rows,
    nearest_in_cells,
)
from millrace.runtime import materialize, new_scratch_path
from millrace.sources.store import get_current_version_path, publish

_MAX_MEAN_CELL_SIZE = 4096
# Enough probes for in-distribution queries. Arbitrary queries may be far from every entry and need more.
_PROBES_FROM_INSIDE = 12
_MIN_ROW_GROUP = 64


class _CellRouter:
    """Routes vectors to their nearest cells, given a materialized centroid table of ``cell`` and ``embedding``."""

    def __init__(self, centroids: DataFrame, max_broadcast: int, level: int) -> None:
        spark = centroids.sparkSession
        self.n_cells = centroids.count()
        self._shared, self._upper = None, None
        if self.n_cells <= max_broadcast:
            self._shared = spark.sparkContext.broadcast(centroids.toArrow())
        else:
            centroid_entries = centroids.toDF("centre", "embedding")
            self._upper = VectorIndex.build(
                centroid_entries,
                new_scratch_path(spark, "centres"),
                max_broadcast,
                level + 1,
            )

    def route(self, vectors: DataFrame, n_probes: int) -> DataFrame:
        """Add a ``cells`` column with each vector's ``n_probes`` nearest cells, ordered by distance."""
        key_col = vectors.columns[0]
        broadcast_centroids = self._shared
        if self._upper:
            queries = vectors.selectExpr(f"{quoted(key_col)} AS vector", "embedding")
            matches = self._upper.search(
                queries, n_probes, _PROBES_FROM_INSIDE
            ).groupBy("vector")
            cells = matches.agg(
                F.expr("sort_array(collect_list(struct(rank_no, centre))).centre")
            ).toDF(key_col, "cells")
            return vectors.join(cells, key_col)
        if not self.n_cells:
            return vectors.selectExpr("*", "cast(array() AS array<bigint>) AS cells")

        def find_nearest_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cell_ids = broadcast_centroids.value["cell"].to_numpy()
            centroids = to_matrix(broadcast_centroids.value["embedding"]).astype(
                np.float64
            )
            for batch in batches:
                yield to_list_array(
                    cell_ids[
                        find_nearest_rows(
                            to_matrix(batch), centroids, n_probes, cell_ids
                        )[0]
                    ]
                )

        nearest_cells_udf = F.arrow_udf(
            find_nearest_cells, "array<bigint>"
        ).asNondeterministic()
        return vectors.withColumn("cells", nearest_cells_udf("embedding"))


def _sample_centroids(entries: DataFrame, level: int) -> DataFrame:
    """Sample centroids by vector hash, so duplicates count once, using a different seed for each level."""
    candidates = entries.selectExpr(
        f"{random_bits('cell', 'embedding')} AS cell",
        "embedding",
        f"{uniform(level, 'cell')} AS lot",
    )
    n_vectors, min_fraction = candidates.selectExpr(
        "approx_count_distinct(cell, 0.2)", "coalesce(min(lot), 0D)"
    ).first()
    sample_fraction = max(
        min(2 / math.sqrt(max(n_vectors, 1)), 0.25),
        1 / _MAX_MEAN_CELL_SIZE,
        min_fraction,
    )
    return (
        candidates.filter(f"lot <= {literal(sample_fraction)}")
        .drop("lot")
        .dropDuplicates(["cell"])
    )


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index whose entries are stored sorted by ``cell``. Create one with ``build`` or ``load``."""

    entries: DataFrame
    router: _CellRouter

    @classmethod
    def build(
        cls,
        entries: DataFrame,
        folder: str,
        max_broadcast: int = MAX_BROADCAST_VECTORS,
        level: int = 0,
    ) -> "VectorIndex":
        """Index a table whose first column is a unique key, replacing any existing index in ``folder``."""
        spark = entries.sparkSession
        centroids = materialize(_sample_centroids(entries, level), "centres")
        router = _CellRouter(centroids, max_broadcast, level)
        assigned_entries = router.route(entries, 1).selectExpr(
            "* EXCEPT (cells)", "cells[0] AS cell"
        )

        def write_index(path: str) -> None:
            sorted_entries = assigned_entries.hint(
                "rebalance", "cell"
            ).sortWithinPartitions("cell")
            # Size row groups to about one cell so that Parquet can skip those that contain no probed cell.
            row_group_size = min(
                max(router.n_cells // 4, _MIN_ROW_GROUP), _MAX_MEAN_CELL_SIZE
            )
            sorted_entries.write.option(
                "parquet.block.row.count.limit", row_group_size
            ).parquet(f"{path}/entries")
            centroids.write.parquet(f"{path}/centres")

        path = publish(spark, folder, write_index)
        return cls(
            spark.read.schema(assigned_entries.schema).parquet(f"{path}/entries"),
            router,
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        max_broadcast: int = MAX_BROADCAST_VECTORS,
    ) -> "VectorIndex":
        """Load the most recently built index from ``folder``."""
        path = get_current_version_path(spark, folder)
        router = _CellRouter(spark.read.parquet(f"{path}/centres"), max_broadcast, 0)
        return cls(spark.read.parquet(f"{path}/entries"), router)

    @classmethod
    def kept(cls, entries: DataFrame, folder: str, version: object) -> "VectorIndex":
        """Load the index cached in ``folder`` for this ``version`` of the entries, or build it if it is missing."""
        spark = entries.sparkSession
        version_folder = f"{folder}/version-{version}"
        if get_current_version_path(spark, version_folder) == version_folder:
            return cls.build(materialize(entries, "entries"), version_folder)
        return cls.load(spark, version_folder)

    def search(
        self, queries: DataFrame, k: int, n_probes: int | None = None
    ) -> DataFrame:
        """Return the ``k`` nearest entries within each query's ``n_probes`` nearest cells.

        The output has the same format as ``find_nearest_neighbours``, and distances are exact.
        By default ``n_probes`` grows with the square root of the cell count, which maintains recall
        while the fraction of entries scanned falls. At least ``k`` cells are probed and each contains
        its own centroid, so a query gets fewer than ``k`` results only if the index has fewer than
        ``k`` entries.
        """
        n_probes = max(k, n_probes or math.ceil(3 * math.sqrt(self.router.n_cells)))
        query_vectors = queries.selectExpr(quoted(queries.columns[0]), "embedding")
        return nearest_in_cells(
            self.entries, self.router.route(query_vectors, n_probes), k
        )


def all_nearest_neighbours(
    entries: DataFrame, n_probes: int = _PROBES_FROM_INSIDE
) -> DataFrame:
    """Return the ``neighbour_key`` and ``distance`` of each entry's approximate nearest neighbour, excluding itself.

    Entries with identical vectors are matched with each other and deduplicated before the search, so
    the cost stays linear even for a very large group of duplicates.
    """
    key_col = entries.columns[0]
    fingerprint_expr = f"struct({random_bits(0, 'embedding')} AS high, {random_bits(1, 'embedding')} AS low)"
    members = entries.selectExpr(
        f"{quoted(key_col)} AS member",
        "embedding",
        f"{fingerprint_expr} AS fingerprint",
    )
    members = materialize(members, "vectors")
    router = _CellRouter(
        materialize(_sample_centroids(members, 0), "centres"), MAX_BROADCAST_VECTORS, 0
    )
    groups = members.groupBy("fingerprint").agg(
        *columns(
            lowest="min(member)", highest="max(member)", embedding="first(embedding)"
        )
    )
    groups = materialize(
        router.route(
            groups.selectExpr("lowest", "* EXCEPT (lowest)"), max(2, n_probes)
        ),
        "routed",
    )
    candidates = groups.selectExpr("lowest AS found", "embedding", "cells[0] AS cell")
    singletons = groups.filter("lowest = highest").selectExpr(
        "lowest AS member", "embedding", "cells"
    )
    neighbour_expr = "min(if(found = member, NULL, struct(distance, found)))"
    singleton_neighbours = (
        nearest_in_cells(candidates, singletons, 2, max_broadcast=0)
        .groupBy("member")
        .agg(
            *columns(
                neighbour_key=f"{neighbour_expr}.found",
                distance=f"{neighbour_expr}.distance",
            )
        )
    )
    duplicates = members.drop("embedding").join(
        groups.filter("lowest != highest"), "fingerprint"
    )
    duplicate_neighbours = duplicates.selectExpr(
        "member",
        "if(member = lowest, highest, lowest) AS neighbour_key",
        "0D AS distance",
    )
    return singleton_neighbours.unionByName(duplicate_neighbours).withColumnRenamed(
        "member", key_col
    )
