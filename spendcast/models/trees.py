"""Regression trees over binned features, and their conversion to an MLlib model."""

from __future__ import annotations

import json
import math
import sys
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from spendcast.models.base import VECTOR_COL
from spendcast.sources.tables import create_small_table
from spendcast.sources.workspace import new_folder

# Pickle this module by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""

# A (node ID, feature index, split point, left child ID) tuple per split, and each node's margin contribution as a leaf.
SplitRules = tuple[list[tuple[int, int, int, int]], np.ndarray]


@dataclass
class Node:
    """A tree node with its row count (`rows`) and target sum (`total`).

    At a split, rows whose bin for `feature` is at most `cut` (equivalently, whose raw value is at most `threshold`)
    go to node `left`. All other rows go to node `left + 1`.
    """

    rows: float = 0.0
    total: float = 0.0
    depth: int = 0
    left: int | None = None
    feature: int = 0
    cut: int = np.iinfo(np.int32).max
    threshold: float = math.inf
    gain: float = 0.0

    @property
    def value(self) -> float:
        """The mean target."""
        return self.total / max(self.rows, 1)


class Tree(NamedTuple):
    """A tree's nodes, with parents before their children, and its weight in the ensemble."""

    nodes: list[Node]
    weight: float

    def rules(self, binned: bool = True) -> SplitRules:
        """Return the tree as plain values that are cheap to serialize with every job.

        Split points are bin indices if `binned` is true, and raw feature thresholds otherwise.
        """
        splits = [
            (
                node_id,
                node.feature,
                node.cut if binned else float(node.threshold),
                node.left,
            )
            for node_id, node in enumerate(self.nodes)
            if node.left
        ]
        return splits, np.array([self.weight * node.value for node in self.nodes])


def leaves(rules: SplitRules, bins: np.ndarray) -> np.ndarray:
    """Return the leaf node ID for each row, given `bins` of shape (features, rows)."""
    splits, values = rules
    leaf_ids = np.zeros(bins.shape[1], np.min_scalar_type(len(values)))
    for node_id, feature, split_point, left in splits:
        leaf_ids += (leaf_ids == node_id) * (
            (bins[feature] > split_point) + leaf_ids.dtype.type(left - node_id)
        )
    return leaf_ids


def add_tree_margins(
    trees: Sequence[SplitRules], bins: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return `margins` plus the outputs of `trees` for each row."""
    return sum(
        (values.take(leaves((splits, values), bins)) for splits, values in trees),
        margins,
    )


def to_mllib_model(
    spark: SparkSession, trees: Sequence[Tree], num_features: int
) -> GBTClassificationModel:
    """Write the trees in MLlib's storage format and load them as a model. Node variances are unknown and set to NaN."""

    def build_metadata(class_name: str, **extra: int) -> str:
        params = {
            "paramMap": {"featuresCol": VECTOR_COL},
            "defaultParamMap": {"impurity": "variance"},
        }
        header = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": f"trees_{uuid.uuid4().hex[:12]}",
        }
        return json.dumps(
            {"class": f"org.apache.spark.ml.{class_name}", **header, **params, **extra}
        )

    def serialize_node(node_id: int, node: Node) -> tuple:
        common_fields = (
            node_id,
            node.value,
            math.nan,
            [node.rows, node.total, math.nan],
            int(node.rows),
        )
        if node.left is None:
            return *common_fields, -1.0, -1, -1, (-1, [], -1)
        return (
            *common_fields,
            node.gain,
            node.left,
            node.left + 1,
            (node.feature, [node.threshold], -1),
        )

    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        numFeatures=num_features,
        numTrees=len(trees),
    )
    tree_rows = [
        (i, build_metadata("regression.DecisionTreeRegressionModel"), tree.weight)
        for i, tree in enumerate(trees)
    ]
    node_rows = [
        (i, serialize_node(*item))
        for i, tree in enumerate(trees)
        for item in enumerate(tree.nodes)
    ]
    folder = new_folder(spark, "trees")
    tree_schema = "treeID int, metadata string, weights double"
    create_small_table(spark, [(model_metadata,)], "value string").coalesce(
        1
    ).write.text(f"{folder}/metadata")
    create_small_table(spark, tree_rows, tree_schema).coalesce(1).write.parquet(
        f"{folder}/treesMetadata"
    )
    create_small_table(spark, node_rows, _NODE_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/data"
    )
    return GBTClassificationModel.load(folder)
