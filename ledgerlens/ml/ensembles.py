"""Fit MLlib tree ensembles on binned rows.

The trees are written in MLlib's persistence format and loaded as standard MLlib models, so they support
scoring, saving and pipelines as usual.
"""

import json
import time
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from ledgerlens.ml.bins import BinnedRows
from ledgerlens.ml.growing import (
    FIXED_POINT_SCALE,
    Tree,
    train_boosted_trees,
    train_random_forest,
    mean,
)
from ledgerlens.primitives import storage

Classifier = RandomForestClassifier | GBTClassifier
FittedClassifier = RandomForestClassificationModel | GBTClassificationModel

SUPPORTED_PARAMS = {
    "numTrees",
    "maxIter",
    "stepSize",
    "maxDepth",
    "seed",
    "bootstrap",
    "featuresCol",
}
# Each task holds the histograms for an entire tree level in memory, at up to 9 kB per node.
MAX_OPEN_NODES = 16_384

SAVED_TREE_SCHEMA = "treeID int, metadata string, weights double"
SAVED_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def supports_binned_fit(classifier: Classifier) -> bool:
    """Return whether :func:`fit_binned` supports the classifier's params."""
    num_trees = (
        classifier.getNumTrees()
        if isinstance(classifier, RandomForestClassifier)
        else 1
    )
    explicit_params = {
        param.name for param in classifier.params if classifier.isSet(param)
    }
    return (
        explicit_params <= SUPPORTED_PARAMS
        and 1 <= num_trees * 2 ** classifier.getMaxDepth() // 2 <= MAX_OPEN_NODES
    )


def fit_binned(
    classifier: Classifier, binned: BinnedRows, slots: Sequence[int]
) -> FittedClassifier:
    """Fit the classifier on the given slots, which form the model's feature vector in that order."""
    spark = binned.stored.sparkSession
    blocks = binned.blocks(list(slots))
    class_weights = binned.class_weights
    if isinstance(classifier, RandomForestClassifier):
        model_class = RandomForestClassificationModel
        tree_class_name = "classification.DecisionTreeClassificationModel"
        tree_weights = [1.0] * classifier.getNumTrees()
        sampling_args = classifier.getSeed(), classifier.getBootstrap()
        trees = train_random_forest(
            blocks,
            len(slots),
            class_weights,
            len(tree_weights),
            classifier.getMaxDepth(),
            *sampling_args,
        )
    else:
        model_class = GBTClassificationModel
        tree_class_name = "regression.DecisionTreeRegressionModel"
        tree_weights = [1.0] + [classifier.getStepSize()] * (
            classifier.getMaxIter() - 1
        )
        trees = train_boosted_trees(
            blocks, class_weights, tree_weights, classifier.getMaxDepth()
        )

    bin_edges = [binned.cuts[slot] for slot in slots]
    params = {p.name: v for p, v in classifier.extractParamMap().items()}
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _serialize_subtree(tree, bin_edges, class_weights)
    ]
    tree_metadata = _metadata(
        spark,
        tree_class_name,
        classifier.uid,
        {n: params[n] for n in ("impurity", "maxDepth")},
    )
    dimensions = {"numFeatures": len(slots), "numClasses": 2, "numTrees": len(trees)}
    model_metadata = _metadata(
        spark,
        f"classification.{model_class.__name__}",
        classifier.uid,
        params,
        **dimensions,
    )
    with storage.staging(spark, storage.scratch_path(spark, "ensemble")) as staging_dir:
        storage.write_text(
            spark, storage.join(staging_dir, "metadata", "part-00000"), model_metadata
        )
        tree_rows = [
            (tree_id, tree_metadata, weight)
            for tree_id, weight in enumerate(tree_weights)
        ]
        for name, rows, schema in (
            ("treesMetadata", tree_rows, SAVED_TREE_SCHEMA),
            ("data", node_rows, SAVED_NODE_SCHEMA),
        ):
            spark.createDataFrame(rows, schema).write.parquet(
                storage.join(staging_dir, name)
            )
        return model_class.load(staging_dir)


def _serialize_subtree(
    tree: Tree,
    bin_edges: list[np.ndarray],
    class_weights: np.ndarray,
    node: int = 1,
    start_id: int = 0,
) -> list[tuple]:
    """Serialize a subtree in preorder, assigning node IDs from ``start_id``.

    As in MLlib, sibling leaves with the same prediction are merged into their parent.
    """
    sums = tree.sums[node]
    node_mean = float(mean(sums, class_weights))
    is_forest = sums.shape[-1] == 1
    if is_forest:
        prediction = float(node_mean > 0.5)
        impurity = 2 * node_mean * (1 - node_mean)
        impurity_stats = sums[:, 0] * class_weights
    else:
        impurity_stats = (
            class_weights @ sums / (1, FIXED_POINT_SCALE, FIXED_POINT_SCALE)
        )
        prediction = node_mean
        impurity = max(0.0, float(impurity_stats[2] / impurity_stats[0]) - node_mean**2)
    common_fields = (impurity, impurity_stats.tolist(), int(sums[:, 0].sum()))

    if split := tree.splits.get(node):
        left = _serialize_subtree(
            tree, bin_edges, class_weights, 2 * node, start_id + 1
        )
        right = _serialize_subtree(
            tree, bin_edges, class_weights, 2 * node + 1, start_id + 1 + len(left)
        )
        if len(left) + len(right) > 2 or left[0][1] != right[0][1]:
            # Gini impurity is twice the variance of the label.
            gain = split.gain * (2 if is_forest else 1)
            split_data = (split.slot, [float(bin_edges[split.slot][split.cut])], -1)
            return [
                (
                    start_id,
                    prediction,
                    *common_fields,
                    gain,
                    left[0][0],
                    right[0][0],
                    split_data,
                ),
                *left,
                *right,
            ]
    return [(start_id, prediction, *common_fields, -1.0, -1, -1, (-1, [], -1))]


def _metadata(
    spark: SparkSession, kind: str, uid: str, params: dict, **dimensions: int
) -> str:
    metadata = {
        "class": f"org.apache.spark.ml.{kind}",
        "uid": uid,
        "paramMap": params,
        "defaultParamMap": {},
    }
    return json.dumps(
        {
            **metadata,
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            **dimensions,
        }
    )
