"""Export of a forest and its scaler as a standard MLlib ``PipelineModel``.

Any Spark application, in any language, can load the saved model and score raw rows without this library
or Python workers. The stages are a SQL scaler, a vector assembler, MLlib's random forest model and a SQL
transformer that selects the predicted class. The pipeline adds the same two columns as ``forest.score``.
"""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import SparkSession

from millrace.functions.arrays import to_list_array
from millrace.functions.numeric import finite_or_null
from millrace.functions.sql import literal, quoted
from millrace.models.features import has_all_features
from millrace.models.forest import TIE_TOLERANCE, Forest, Tree
from millrace.runtime import new_scratch_path
from millrace.sources.codecs import encode_parquet
from millrace.sources.filesystem import write_bytes
from millrace.sources.store import get_current_version_path, publish, write_rows

_PACKAGE = "org.apache.spark.ml.classification"


def _to_mllib_nodes(tree_no: int, tree: Tree) -> pa.Table:
    """Convert a tree to MLlib's storage format. Parents must precede children, so nodes are numbered breadth-first."""
    split_ids = np.concatenate([np.zeros(0, int), *tree.levels])
    bfs_order = np.append(0, tree.children[split_ids])
    mllib_ids = np.zeros(len(tree.sizes), np.int32)
    is_split = np.isin(bfs_order, split_ids)
    mllib_ids[bfs_order] = np.arange(len(bfs_order))
    left, right = np.where(is_split, mllib_ids[tree.children[bfs_order]].T, -1)
    split_fields = {
        "featureIndex": np.where(is_split, tree.feature[bfs_order], -1).astype(
            np.int32
        ),
        "leftCategoriesOrThreshold": to_list_array(tree.threshold[bfs_order, None]),
        "numCategories": np.full(len(bfs_order), -1, np.int32),
    }
    node_fields = {
        "id": mllib_ids[bfs_order],
        "prediction": tree.shares[bfs_order].argmax(axis=1).astype(float),
        "impurity": 1 - np.square(tree.shares[bfs_order]).sum(axis=1),
        "impurityStats": to_list_array(
            np.rint(tree.shares[bfs_order] * tree.sizes[bfs_order, None])
        ),
        "rawCount": tree.sizes[bfs_order],
        "gain": np.where(is_split, 0.0, -1.0),
        "leftChild": left,
        "rightChild": right,
        "split": pa.record_batch(split_fields).to_struct_array(),
    }
    tree_ids = np.full(len(bfs_order), tree_no, np.int32)
    return pa.table(
        {"treeID": tree_ids, "nodeData": pa.record_batch(node_fields).to_struct_array()}
    )


def _to_mllib_forest(
    spark: SparkSession, forest: Forest
) -> RandomForestClassificationModel:
    """Write the forest in MLlib's format and load it back, since MLlib models can only be trained or loaded."""

    def build_metadata(class_name: str, params: dict) -> str:
        counts = {
            "numFeatures": len(forest.mean),
            "numClasses": len(forest.classes),
            "numTrees": len(forest.trees),
        }
        header = {
            "class": f"{_PACKAGE}.{class_name}",
            "uid": class_name,
            "sparkVersion": spark.version,
            "timestamp": 0,
        }
        return json.dumps(
            header
            | counts
            | {"paramMap": {"impurity": "gini"} | params, "defaultParamMap": {}}
        )

    path = new_scratch_path(spark, "mllib-forest")
    n_trees = len(forest.trees)
    col_params = {
        "featuresCol": "_features",
        "probabilityCol": "_shares",
        "rawPredictionCol": "",
        "predictionCol": "",
    }
    forest_metadata = build_metadata(
        "RandomForestClassificationModel", col_params | {"numTrees": n_trees}
    )
    write_bytes(spark, f"{path}/metadata/part-00000", forest_metadata.encode())
    tree_rows = [
        (tree_no, build_metadata("DecisionTreeClassificationModel", {}), 1.0)
        for tree_no in range(n_trees)
    ]
    write_rows(
        spark,
        tree_rows,
        "treeID int, metadata string, weights double",
        f"{path}/treesMetadata",
    )
    nodes = pa.concat_tables(map(_to_mllib_nodes, range(n_trees), forest.trees))
    write_bytes(spark, f"{path}/data/part-00000.parquet", encode_parquet(nodes))
    return RandomForestClassificationModel.load(path)


def as_pipeline(
    spark: SparkSession, forest: Forest, feature_cols: Sequence[str]
) -> PipelineModel:
    """Build a batch and streaming pipeline that adds ``prediction`` and ``probability`` from raw feature columns."""
    if not forest.trees:
        null_outputs = "bigint(NULL) AS prediction, double(NULL) AS probability"
        return PipelineModel(
            [SQLTransformer(statement=f"SELECT *, {null_outputs} FROM __THIS__")]
        )
    finite_exprs = (finite_or_null(f"double({quoted(name)})") for name in feature_cols)
    scaled_exprs = {
        f"_scaled_{i}": f"coalesce(({expr} - {literal(mean)}) / {literal(scale)}, 0)"
        for i, (expr, mean, scale) in enumerate(
            zip(finite_exprs, forest.mean, forest.scale, strict=True)
        )
    }
    scaler_sql = f"SELECT *, {', '.join(f'{expr} AS {name}' for name, expr in scaled_exprs.items())} FROM __THIS__"
    argmax_expr = f"array_position(transform(_list, _share -> _share >= array_max(_list) - {literal(TIE_TOLERANCE)}), TRUE)"
    prediction_sql = f"""
        SELECT * EXCEPT ({", ".join(scaled_exprs)}, _features, _shares, _list),
            get({literal(forest.classes)}, int({argmax_expr}) - 1) AS prediction, array_max(_list) AS probability
        FROM (SELECT *, if({has_all_features(feature_cols)}, from_json(string(_shares), 'array<double>'), NULL) AS _list
            FROM __THIS__)"""
    assembler = VectorAssembler(inputCols=list(scaled_exprs), outputCol="_features")
    scaler_stage, prediction_stage = (
        SQLTransformer(statement=statement)
        for statement in (scaler_sql, prediction_sql)
    )
    return PipelineModel(
        [scaler_stage, assembler, _to_mllib_forest(spark, forest), prediction_stage]
    )


def save_pipeline(
    spark: SparkSession, forest: Forest, feature_cols: Sequence[str], directory: str
) -> str:
    """Publish the forest as a pipeline in ``directory`` and return the path to pass to ``PipelineModel.load``."""
    return publish(spark, directory, as_pipeline(spark, forest, feature_cols).save)


def load_pipeline(spark: SparkSession, directory: str) -> PipelineModel:
    """Load the latest pipeline published in ``directory``, or one saved there by another application."""
    return PipelineModel.load(get_current_version_path(spark, directory))
