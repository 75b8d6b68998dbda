"""Exact per-row Shapley (SHAP) values for a forest's class probabilities.

Uses the path-dependent TreeSHAP value function of Lundberg, Erion and Lee (2018): a split on a feature
outside the coalition averages its children, weighted by training row count. This decomposes into a sum
over leaves. Let ``o_j`` (0 or 1) indicate whether a row satisfies the leaf's split conditions on feature j,
and let ``z_j`` be the fraction of training rows that do. The attribution of feature i is the leaf value times

    (o_i - z_i) * integral over t in [0, 1] of the product over j != i of (z_j + t (o_j - z_j)).

The integrand is a polynomial, so Gauss-Legendre quadrature evaluates the integral exactly.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from millrace.functions.sql import literal, quoted, rows
from millrace.models.features import has_all_features
from millrace.models.forest import Forest, Tree
from millrace.runtime import arrow_schema, broadcast_model

_LEAVES_PER_BLOCK = 32


class _LeafBlock(NamedTuple):
    """Leaves whose decision paths use the same number of distinct features.

    The first four arrays are indexed by ``[leaf, path feature]``.
    """

    feature: np.ndarray
    above: np.ndarray
    at_most: np.ndarray
    passing_share: np.ndarray
    value: np.ndarray


def _compute_leaf_bounds(tree: Tree, n_features: int) -> tuple[np.ndarray, ...]:
    """Return each leaf's per-feature lower bounds, upper bounds and cover fractions, and its class probabilities."""
    shape = (len(tree.sizes), n_features)
    lower = np.full(shape, -np.inf)
    upper = np.full(shape, np.inf)
    cover = np.ones(shape)
    is_leaf = np.arange(len(tree.sizes)) == 0
    for parents in tree.levels:
        feature = tree.feature[parents]
        threshold = tree.threshold[parents]
        left, right = tree.children[parents].T
        is_leaf[parents] = False
        for child in (left, right):
            lower[child], upper[child], cover[child] = (
                lower[parents],
                upper[parents],
                cover[parents],
            )
            cover[child, feature] *= tree.sizes[child] / tree.sizes[parents]
            is_leaf[child] = True
        upper[left, feature] = np.minimum(upper[left, feature], threshold)
        lower[right, feature] = np.maximum(lower[right, feature], threshold)
    return lower[is_leaf], upper[is_leaf], cover[is_leaf], tree.shares[is_leaf]


def _iter_leaf_blocks(forest: Forest) -> Iterator[_LeafBlock]:
    leaf_bounds = (
        _compute_leaf_bounds(tree, len(forest.mean)) for tree in forest.trees
    )
    lower, upper, cover, value = map(np.concatenate, zip(*leaf_bounds, strict=True))
    is_on_path = np.isfinite(lower) | np.isfinite(upper)
    n_path_features = is_on_path.sum(axis=1)
    for width in np.unique(n_path_features[n_path_features > 0]):
        leaf_indices = np.flatnonzero(n_path_features == width)
        for start in range(0, len(leaf_indices), _LEAVES_PER_BLOCK):
            block = leaf_indices[start : start + _LEAVES_PER_BLOCK]
            feature = np.nonzero(is_on_path[block])[1].reshape(-1, width)
            index = (block[:, None], feature)
            yield _LeafBlock(
                feature,
                lower[index],
                upper[index],
                cover[index],
                value[block] / len(forest.trees),
            )


def _compute_unit_attributions(
    in_bounds: np.ndarray, cover_fractions: np.ndarray
) -> np.ndarray:
    """Evaluate the module docstring's formula for a leaf value of 1, indexed by ``[leaf, path feature, row]``."""
    cover = cover_fractions[:, :, None]
    delta = in_bounds - cover
    points, weights = np.polynomial.legendre.leggauss((cover.shape[1] + 1) // 2)
    integral = np.zeros_like(delta)
    for t, weight in zip((points + 1) / 2, weights / 2, strict=True):
        factors = cover + t * delta
        integral += weight * factors.prod(axis=1, keepdims=True) / factors
    return delta * integral


def _add_leaf_attributions(
    totals: np.ndarray, leaves: _LeafBlock, feature_values: np.ndarray
) -> None:
    """Add the leaves' attributions in place to ``totals``, which is indexed by ``[feature, class, row]``.

    A leaf with d path features has only 2^d possible patterns of satisfied conditions. When there are fewer
    patterns than rows, attributions are precomputed per pattern and looked up for each row.
    """
    n_leaves, width = leaves.feature.shape
    n_rows = feature_values.shape[1]
    in_bounds = np.empty((n_leaves, width, n_rows), bool)
    occurrences = [
        (feature, np.nonzero(leaves.feature == feature))
        for feature in np.unique(leaves.feature)
    ]
    for feature, index in occurrences:
        values = feature_values[feature]
        in_bounds[index] = (values > leaves.above[index][:, None]) & (
            values <= leaves.at_most[index][:, None]
        )
    if 2**width < n_rows:
        lookup = _compute_unit_attributions(
            np.arange(2**width) >> np.arange(width)[:, None] & 1, leaves.passing_share
        )
        lookup_index = sum(
            in_bounds[:, bit] * np.min_scalar_type(2**width - 1).type(1 << bit)
            for bit in range(width)
        )
    else:
        lookup = _compute_unit_attributions(in_bounds, leaves.passing_share)
        lookup_index = np.broadcast_to(np.arange(n_rows), (n_leaves, n_rows))
    for feature, (leaf, position) in occurrences:
        offsets = (leaf * width + position) * lookup.shape[2]
        totals[feature] += leaves.value[leaf].T @ lookup.take(
            offsets[:, None] + lookup_index[leaf]
        )


def attributions(
    samples: DataFrame, forest: Forest, key: str, features: Sequence[str]
) -> DataFrame:
    """Return one row per sample and ``class_id``, with a column of Shapley values for each feature.

    Samples with missing features are skipped. Each row sums to the predicted class probability minus the
    base value (the mean class probability at the root nodes). Runs within each partition, without a shuffle.
    """
    schema = StructType(
        [
            samples.schema[key],
            StructField("class_id", IntegerType()),
            *(StructField(name, DoubleType()) for name in features),
        ]
    )
    batch_schema = arrow_schema(schema)
    load_forest = broadcast_model(samples.sparkSession, forest)

    def explain_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = load_forest()
        blocks = list(_iter_leaf_blocks(model))
        for batch in batches:
            feature_values = np.ascontiguousarray(
                model.scaled(np.column_stack(batch.columns[1:])).T
            )
            totals = np.zeros((len(features), len(model.classes), len(batch)))
            for leaves in blocks:
                _add_leaf_attributions(totals, leaves, feature_values)
            for class_index, class_id in enumerate(model.classes):
                values = [
                    batch[key],
                    pa.repeat(class_id, len(batch)),
                    *totals[:, class_index],
                ]
                yield pa.record_batch(values, schema=batch_schema)

    complete_df = samples.filter(
        has_all_features(features) if forest.trees else "FALSE"
    )
    return complete_df.select(*map(quoted, [key, *features])).mapInArrow(
        explain_partition, schema
    )


def rank_features(attributions_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features within each class by mean absolute Shapley value, given the output of ``attributions``."""
    means_expr = rows(
        {
            "feature_name": literal(name),
            "n_samples": "count(*)",
            "mean_abs_attribution": f"avg(abs({quoted(name)}))",
        }
        for name in features
    )
    rank_expr = "row_number() OVER (PARTITION BY class_id ORDER BY mean_abs_attribution DESC, feature_name)"
    return (
        attributions_df.groupBy("class_id")
        .agg(F.expr(means_expr))
        .selectExpr("*", f"{rank_expr} AS rank_no")
    )
