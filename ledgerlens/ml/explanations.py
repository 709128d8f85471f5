"""Explain random forest scores with per-feature contributions.

Each split on a row's decision path changes the fraud rate from the parent's to the child's, and the difference
is attributed to the split feature. The root's rate plus the contributions equals the leaf's rate, so averaged
over the trees they sum to the forest's predicted probability. Contributions are precomputed for every node,
so a task only has to find the leaves for its rows.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.features import add_features
from ledgerlens.ml.models import FraudModel, select_feature_slots
from ledgerlens.primitives.shipping import ship_package
from ledgerlens.primitives.storage import join


@dataclass(frozen=True)
class FlattenedForest:
    """The nodes of all trees as flat arrays, bounded in size by tree count and depth. Leaves point to themselves."""

    roots: np.ndarray
    slots: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    credits: np.ndarray
    base_rate: float

    @classmethod
    def read(cls, spark: SparkSession, classifier_path: str, num_slots: int) -> Self:
        """Read a saved MLlib forest, in which each tree's node IDs start at 0 and parents precede their children."""
        node_rows = (
            spark.read.parquet(join(classifier_path, "data"))
            .select("treeID", "nodeData.*")
            .collect()
        )
        nodes = sorted(node_rows, key=lambda node: (node.treeID, node.id))
        fraud_rates = np.array(
            [node.impurityStats[1] / (sum(node.impurityStats) or 1) for node in nodes]
        )
        slots = np.zeros(len(nodes), np.int64)
        thresholds = np.zeros(len(nodes))
        children = np.repeat(np.arange(len(nodes))[:, None], 2, axis=1)
        contributions = np.zeros((len(nodes), num_slots))
        for index, node in enumerate(nodes):
            if node.leftChild >= 0:
                slots[index], (thresholds[index],) = (
                    node.split.featureIndex,
                    node.split.leftCategoriesOrThreshold,
                )
                child_indices = children[index] = (
                    index - node.id + np.array([node.leftChild, node.rightChild])
                )
                contributions[child_indices] = contributions[index]
                contributions[child_indices, slots[index]] += (
                    fraud_rates[child_indices] - fraud_rates[index]
                )
        # Skip trees with an empty bootstrap sample, which do not contribute to the prediction.
        roots = np.flatnonzero(
            [node.id == 0 and any(node.impurityStats) for node in nodes]
        )
        return cls(
            roots,
            slots,
            thresholds,
            children,
            contributions,
            float(fraud_rates[roots].mean()),
        )

    def contributions(self, vectors: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(vectors))
        total = np.zeros(vectors.shape)
        for root in self.roots:
            previous_nodes = None
            nodes = np.full(len(vectors), root)
            while not np.array_equal(previous_nodes, nodes):
                goes_right = ~(
                    vectors[row_indices, self.slots[nodes]] <= self.thresholds[nodes]
                )
                previous_nodes = nodes
                nodes = self.children[nodes, goes_right.view(np.uint8)]
            total += self.credits[nodes]
        return total / len(self.roots)


@dataclass(frozen=True)
class Explainer:
    model: FraudModel
    forest: FlattenedForest

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> Self:
        """Load an explainer for the currently deployed random forest.

        Boosted trees are rejected because they sum margins rather than probabilities.
        """
        model_dir = FraudModel.folder(spark, model_path)
        model = FraudModel.load(spark, model_dir)
        if not isinstance(model.classifier, RandomForestClassificationModel):
            raise ValueError(f"the model at {model_path} is no random forest")
        return cls(
            model,
            FlattenedForest.read(
                spark, join(model_dir, "classifier"), len(model.features)
            ),
        )

    def explain(self, transactions_df: DataFrame, max_reasons: int = 3) -> DataFrame:
        """Score the transactions and add ``base_rate``, per-slot ``contributions`` and ``reasons``.

        ``reasons`` lists the features with the largest positive contributions, descending, with ties broken by slot.
        """
        ship_package(transactions_df.sparkSession)
        forest = self.forest
        feature_names = self.model.features

        @F.arrow_udf("array<double>")
        def contributions(vectors: pa.Array) -> pa.Array:
            values = forest.contributions(
                vectors.flatten().to_numpy().reshape(-1, len(feature_names))
            )
            return pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, len(feature_names), np.int32),
                values.ravel(),
            )

        scored_df = self.model.score_prepared(
            self.model.preparation.apply(add_features(transactions_df))
        )
        explanation_cols = {
            "base_rate": F.lit(forest.base_rate),
            "contributions": contributions(select_feature_slots(feature_names)),
        }
        return (
            scored_df.withColumns(explanation_cols)
            .drop("features")
            .withColumn(
                "reasons", _top_contributing_features(feature_names, max_reasons)
            )
        )


def _top_contributing_features(feature_names: tuple[str, ...], top_n: int) -> Column:
    ranked = F.array_sort(
        F.transform(
            "contributions", lambda value, slot: F.struct(-value, slot.alias("slot"))
        )
    )
    positive_slots = F.filter(
        ranked["slot"], lambda slot: F.get("contributions", slot) > 0
    )
    return F.transform(
        F.slice(positive_slots, 1, top_n),
        lambda slot: F.get(F.lit(list(feature_names)), slot),
    )
