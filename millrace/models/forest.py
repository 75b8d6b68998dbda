"""Loading saved random forests and scoring unscaled rows.

A forest is stored as a table with one row per tree: ``tree_id``; ``scaler_mean`` and ``scaler_scale``,
one value per feature; and ``nodes``, each with ``feature_no``, ``threshold``, ``left_no``, ``right_no``
and ``class_counts``. Node 0 is the root, and a row goes left if its scaled feature is at most the
threshold. An optional ``classes`` column gives the class label for each count.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millrace.functions.arrays import to_list_array, to_matrix
from millrace.models.features import feature_vector
from millrace.operators.inference import predict
from millrace.runtime import arrow_schema, broadcast_model
from millrace.sources.codecs import encode_parquet
from millrace.sources.filesystem import write_bytes
from millrace.sources.store import publish
from millrace.sources.tables import SCHEMAS

FOREST_SCHEMA = f"{SCHEMAS['forest_trees']}, classes array<bigint>"
# Each node adds about 100 bytes to the broadcast.
MAX_NODES = 5_000_000
# Probabilities within this tolerance are tied, so that summation order cannot change the predicted class.
TIE_TOLERANCE = 1e-12
_BATCH_ROWS = 10_000
# Traversal drops rows that have reached a leaf once the fraction of active rows falls below this.
_MIN_ACTIVE_FRACTION = 0.6


@dataclass(frozen=True)
class Tree:
    """A decision tree as arrays indexed by node ID. Leaves point to themselves, so extra traversal steps are no-ops.

    ``levels`` lists the split nodes at each depth, and ``sizes`` holds each node's training row count.
    """

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    shares: np.ndarray
    sizes: np.ndarray
    levels: Sequence[np.ndarray]

    @classmethod
    def from_nodes(cls, nodes: pa.StructArray) -> "Tree":
        """Build a tree from the ``nodes`` of one forest table row."""
        node_ids = np.arange(len(nodes))[:, None]
        children = np.column_stack(
            [nodes.field(side).fill_null(-1) for side in ("left_no", "right_no")]
        )
        children = np.where(children < 0, node_ids, children)
        counts = to_matrix(nodes.field("class_counts"))
        sizes = counts.sum(axis=1)
        levels, frontier = [], np.zeros(1, int)
        while len(split_ids := frontier[children[frontier, 0] != frontier]):
            if len(levels) == len(nodes):
                raise ValueError("A tree's nodes form a cycle")
            levels.append(split_ids)
            frontier = np.unique(children[split_ids])
        feature, threshold = (
            nodes.field(name).fill_null(0).to_numpy()
            for name in ("feature_no", "threshold")
        )
        return cls(
            feature,
            threshold,
            children,
            counts / np.maximum(sizes, 1)[:, None],
            sizes,
            levels,
        )

    def to_nodes(self) -> pa.StructArray:
        """Serialize the tree, omitting pruned nodes; the inverse of ``from_nodes``."""
        split_ids = np.concatenate([np.zeros(0, int), *self.levels])
        node_ids = np.union1d([0], self.children[split_ids])
        is_leaf, (left, right) = (
            ~np.isin(node_ids, split_ids),
            np.searchsorted(node_ids, self.children[node_ids]).T,
        )
        split_fields = {
            "feature_no": self.feature[node_ids],
            "threshold": self.threshold[node_ids],
            "left_no": left,
            "right_no": right,
        }
        counts = to_list_array(
            np.rint(self.shares[node_ids] * self.sizes[node_ids, None]).astype(np.int64)
        )
        split_arrays = [
            pa.array(values, mask=is_leaf) for values in split_fields.values()
        ]
        return pa.StructArray.from_arrays(
            [*split_arrays, counts], [*split_fields, "class_counts"]
        )

    def leaves(
        self, scaled_features: np.ndarray, depths: Sequence[int | None]
    ) -> list[np.ndarray]:
        """For each of ``depths``, return each row's leaf ID in the tree pruned to that depth.

        All rows are processed in a single level-by-level traversal.
        """
        values = scaled_features.ravel()
        rows = np.arange(len(scaled_features))
        row_starts = rows * scaled_features.shape[1]
        node_ids = np.zeros_like(rows)
        leaf_ids = np.zeros_like(rows)
        leaf_ids_by_depth = {}
        for depth in range(len(self.levels)):
            if depth in depths:
                leaf_ids[rows] = node_ids
                leaf_ids_by_depth[depth] = leaf_ids.copy()
            goes_right = values.take(
                row_starts + self.feature.take(node_ids)
            ) > self.threshold.take(node_ids)
            parent_ids = node_ids
            node_ids = self.children.take(2 * node_ids + goes_right)
            if np.count_nonzero(
                is_active := node_ids != parent_ids
            ) < _MIN_ACTIVE_FRACTION * len(rows):
                leaf_ids[rows], active = node_ids, np.flatnonzero(is_active)
                rows = rows.take(active)
                row_starts = row_starts.take(active)
                node_ids = node_ids.take(active)
        leaf_ids[rows] = node_ids
        return [leaf_ids_by_depth.get(depth, leaf_ids) for depth in depths]


@dataclass(frozen=True)
class Forest:
    """An in-memory random forest and its scaler. An empty forest predicts null."""

    classes: Sequence[int]
    mean: np.ndarray
    scale: np.ndarray
    trees: Sequence[Tree]

    OUTPUTS = "prediction bigint, probability double"

    @classmethod
    def load(
        cls,
        forest_df: DataFrame,
        classes: Sequence[int] | None = None,
        max_nodes: int = MAX_NODES,
    ) -> "Forest":
        """Load a forest table after checking that it is small enough to broadcast."""
        n_nodes = forest_df.selectExpr("coalesce(sum(size(nodes)), 0)").first()[0]
        if n_nodes > max_nodes:
            raise ValueError(
                f"The forest has {n_nodes:,} nodes, more than the {max_nodes:,} allowed"
            )
        if not n_nodes:
            return cls(classes or [], np.zeros(0), np.ones(0), [])
        rows = forest_df.toArrow().sort_by("tree_id")
        trees = [Tree.from_nodes(nodes.values) for nodes in rows["nodes"]]
        classes = rows["classes"][0].as_py() if classes is None else list(classes)
        if classes != sorted(classes) or {tree.shares.shape[1] for tree in trees} != {
            len(classes)
        }:
            raise ValueError(
                f"The trees' class counts do not match the ascending classes {classes}"
            )
        return cls(
            classes,
            np.array(rows["scaler_mean"][0].as_py()),
            np.array(rows["scaler_scale"][0].as_py()),
            trees,
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Publish the forest and its scaler as a forest table."""
        nodes = [tree.to_nodes() for tree in self.trees]
        table = arrow_schema(FOREST_SCHEMA).empty_table()
        if nodes:
            shared_values = self.mean, self.scale, self.classes
            means, scales, classes = (
                to_list_array(np.tile(row, (len(nodes), 1))) for row in shared_values
            )
            nodes_by_tree = pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, nodes)]), pa.concat_arrays(nodes)
            )
            arrays = [np.arange(len(nodes)), means, scales, nodes_by_tree, classes]
            table = pa.table(arrays, table.column_names).cast(table.schema)
        publish(
            spark,
            directory,
            lambda path: write_bytes(
                spark, f"{path}/part-00000.parquet", encode_parquet(table)
            ),
        )

    def pruned(self, n_trees: int, max_depth: int | None) -> "Forest":
        """Return a forest of the first ``n_trees`` trees, each pruned to ``max_depth``."""
        return replace(
            self,
            trees=[
                replace(tree, levels=tree.levels[:max_depth])
                for tree in self.trees[:n_trees]
            ],
        )

    def scaled(self, features: np.ndarray) -> np.ndarray:
        """Standardize raw feature rows with the forest's scaler."""
        return (features - self.mean) / self.scale

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return class probabilities for raw feature rows by averaging the leaf class distributions over all trees."""
        return self._probabilities_at(features, [None])[0]

    def _probabilities_at(
        self, features: np.ndarray, depths: Sequence[int | None]
    ) -> np.ndarray:
        scaled_features = np.ascontiguousarray(self.scaled(features))
        totals = np.zeros((len(depths), len(features), len(self.classes)))
        for tree in self.trees:
            for total, leaf_ids in zip(
                totals, tree.leaves(scaled_features, depths), strict=True
            ):
                total += tree.shares.take(leaf_ids, axis=0)
        return totals / len(self.trees)

    def __call__(
        self, features: np.ndarray, depths: Sequence[int] = ()
    ) -> dict[str, np.ndarray]:
        prediction_cols = [prediction_at(depth) for depth in (None, *depths)]
        if not self.trees:
            return dict.fromkeys(
                (*prediction_cols, "probability"), np.full(len(features), None)
            )
        probabilities = self._probabilities_at(features, [None, *depths])
        max_probs = probabilities.max(axis=2)
        predictions = np.take(
            self.classes,
            (probabilities >= max_probs[..., None] - TIE_TOLERANCE).argmax(axis=2),
        )
        is_invalid = ~np.isfinite(features).all(axis=1)
        outputs = dict(
            zip(prediction_cols, predictions, strict=True), probability=max_probs[0]
        )
        return {
            name: np.ma.array(values, mask=is_invalid)
            for name, values in outputs.items()
        }


def prediction_at(max_depth: int | None) -> str:
    """Return the name of the ``score`` output column for the forest pruned to ``max_depth``."""
    return "prediction" if max_depth is None else f"prediction_{max_depth}"


def score(
    df: DataFrame, forest: Forest, features: Sequence[str], depths: Sequence[int] = ()
) -> DataFrame:
    """Add the most probable class as ``prediction``, with its ``probability``. Ties resolve to the smallest class.

    For each N in ``depths``, the same traversal also adds ``prediction_N`` for the forest pruned to depth N.
    All outputs are null for rows with a missing or infinite feature.
    """
    get_forest = broadcast_model(df.sparkSession, forest)
    features_expr = feature_vector(features)
    output_schema = ", ".join(
        [Forest.OUTPUTS, *(f"{prediction_at(depth)} bigint" for depth in depths)]
    )
    return predict(
        df,
        lambda: partial(get_forest(), depths=depths),
        output_schema,
        features_expr,
        _BATCH_ROWS,
    )
