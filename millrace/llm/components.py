"""Distributed connected components for graphs of any size.

Each task contracts a bounded subset of the edges in memory. Between contractions, the large-star and
small-star steps of Kiveris et al. (2014) propagate labels across tasks, in a number of passes that is
polylogarithmic in the node count. The edges of high-degree nodes are aggregated before the shuffle.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.functions.sql import columns
from millrace.llm.frames import settle

EDGES_PER_TASK = 1_000_000

_EDGE_SCHEMA = "node bigint, parent bigint"


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the component labels after adding these edges. A label is the smallest node in its component."""
    labels = labels.copy()
    while len(unmerged := np.flatnonzero(labels[left] != labels[right])):
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, grandparents := labels[labels]):
            labels = grandparents
    return labels


def star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a star forest that links each ``node`` to ``parent``, the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = nodes[merge_labels(np.arange(len(nodes)), *np.split(node_indices, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
    )


def _contract_edges(materialised_edges: DataFrame, edges_per_task: int) -> DataFrame:
    def contract_partition(batches):
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield star_edges(*map(np.asarray, pa.concat_batches(buffer).columns))
                buffer = []
        if buffer:
            yield star_edges(*map(np.asarray, pa.concat_batches(buffer).columns))

    n_tasks = max(math.ceil(materialised_edges.count() / edges_per_task), 1)
    return materialised_edges.repartition(n_tasks).mapInArrow(
        contract_partition, _EDGE_SCHEMA
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (member, as_child, as_parent)"
    )
    role_counts = roles.groupBy("member").agg(
        *columns(n_roles="sum(as_child) + max(as_parent)")
    )
    return role_counts.filter("n_roles > 1").isEmpty()


def _run_large_small_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours (large-star), then its smaller ones (small-star), to its smallest neighbour."""
    min_parents = (
        edges.groupBy("node")
        .agg(*columns(lowest="min(parent)"))
        .toDF("parent", "lowest")
    )
    large_star = edges.join(min_parents, "parent", "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )
    with_min_parent = large_star.join(
        large_star.groupBy("node").agg(*columns(lowest="min(parent)")), "node"
    )
    return with_min_parent.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to ``parent``, the smallest node in its component, given two columns of non-null integer IDs.

    The smallest node has no row of its own. Self-loops and duplicate edges are allowed.
    """
    edges = edges.toDF("node", "parent")
    while True:
        edges = settle(
            _contract_edges(settle(edges, "edges"), edges_per_task), "contracted-edges"
        )
        if _is_star_forest(edges):
            return edges
        edges = _run_large_small_star(edges)
