"""Read and write trees in MLlib's model format, so they can be merged, loaded and scored like native MLlib trees."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pricemend.models.binning import FIRST_BIN
from pricemend.models.growing import Node, Tree
from pricemend.session import run_concurrently
from pricemend.sources.workspace import create_local_df

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def write_trees(
    spark: SparkSession, trees: Sequence[Tree], n_features: int, model_dir: str
) -> None:
    """Save ``trees`` as a block of boosting rounds, numbered from 1. Impurities are not computed and are saved as 0."""
    node_rows, tree_rows = [], []
    for tree_id, tree in enumerate(trees, start=1):
        node_ids = {path: index for index, path in enumerate(sorted(tree))}
        tree_rows.append(
            (tree_id, _build_metadata_json(spark, "DecisionTreeRegressionModel"), 1.0)
        )
        for path, node in tree.items():
            split = (
                node.slot,
                [node.last_left + FIRST_BIN] if node.slot >= 0 else [],
                -1,
            )
            moments = [node.n_rows * node.step**power for power in range(3)]
            child_ids = (node_ids.get(path + side, -1) for side in "LR")
            node_rows.append(
                (
                    tree_id,
                    (
                        node_ids[path],
                        node.step,
                        0.0,
                        moments,
                        node.n_rows,
                        node.gain,
                        *child_ids,
                        split,
                    ),
                )
            )
    model_metadata = _build_metadata_json(
        spark, "GBTRegressionModel", numFeatures=n_features, numTrees=len(trees)
    )
    run_concurrently(
        spark,
        lambda: create_local_df(spark, node_rows, _NODE_SCHEMA)
        .coalesce(1)
        .write.parquet(f"{model_dir}/data"),
        lambda: create_local_df(spark, tree_rows, _TREE_SCHEMA)
        .coalesce(1)
        .write.parquet(f"{model_dir}/treesMetadata"),
        lambda: create_local_df(spark, [(model_metadata,)], "value string").write.text(
            f"{model_dir}/metadata"
        ),
    )


def read_trees(spark: SparkSession, model_dir: str) -> list[Tree]:
    """Read the trees that ``write_trees`` saved to ``model_dir``."""
    trees, paths = defaultdict(dict), {}
    for tree_id, node_data in sorted(spark.read.parquet(f"{model_dir}/data").collect()):
        path = paths.get((tree_id, node_data.id), "")
        node = Node(node_data.prediction, node_data.rawCount)
        if node_data.leftChild >= 0:
            paths |= {
                (tree_id, node_data.leftChild): f"{path}L",
                (tree_id, node_data.rightChild): f"{path}R",
            }
            feature_index, (threshold,), _ = node_data.split
            node = node._replace(
                slot=feature_index,
                last_left=int(threshold) - FIRST_BIN,
                gain=node_data.gain,
            )
        trees[tree_id][path] = node
    return list(trees.values())


def _build_metadata_json(
    spark: SparkSession, class_name: str, **extra_fields: int
) -> str:
    fields = {
        "class": f"org.apache.spark.ml.regression.{class_name}",
        "uid": class_name,
        "sparkVersion": spark.version,
    }
    params = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
    return json.dumps(
        {**fields, "timestamp": 0, **params, **extra_fields}, separators=(",", ":")
    )
