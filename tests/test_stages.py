"""Test feature preprocessing in MLlib pipelines and tuners, and explanations of random forest scores."""

import math

import numpy as np
import pytest

from ledgerlens.functions.features import FEATURES, add_features
from ledgerlens.ml.explanations import Explainer
from ledgerlens.ml.models import TrainingSet, boosted_trees, random_forest
from ledgerlens.ml.split import prepare_labelled_rows, train_and_test
from ledgerlens.queries import models
from ledgerlens.sources.tables import load
from tests.support import (
    assert_same_rows,
    collect_records,
    collect_rows,
    fetch_sql_records,
)


def test_contributions_match_traversal_of_saved_trees(spark, rough_dir, tmp_path):
    training_set = TrainingSet.of(
        prepare_labelled_rows(load(spark, rough_dir, "bank_transactions"))
    )
    selected_features = FEATURES[:1:-1]
    model = training_set.fit(random_forest(4, 5), selected_features)
    feed = load(spark, rough_dir, "transaction_feed").drop("is_fraud")
    nodes_df = spark.read.parquet(f"{model.save(spark, str(tmp_path))}/classifier/data")
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in nodes_df.collect()}

    def compute_contributions(vector: list[float]) -> list[float]:
        contributions = [0.0] * len(selected_features)
        for tree_id in range(4):
            node = nodes[tree_id, 0]
            while node.leftChild >= 0:
                feature_index, (threshold,), _ = node.split
                goes_left = (
                    vector[FEATURES.index(selected_features[feature_index])]
                    <= threshold
                )
                child = nodes[tree_id, node.leftChild if goes_left else node.rightChild]
                child_prob, parent_prob = (
                    n.impurityStats[1] / sum(n.impurityStats) for n in (child, node)
                )
                contributions[feature_index] += (child_prob - parent_prob) / 4
                node = child
        return contributions

    vectors = collect_rows(
        model.preparation.apply(add_features(feed)).select("delivery_id", "features")
    )
    explanations_df = (
        Explainer.load(spark, str(tmp_path))
        .explain(feed)
        .select("delivery_id", "contributions")
    )
    assert_same_rows(
        collect_rows(explanations_df),
        [
            (delivery_id, compute_contributions(vector))
            for delivery_id, vector in vectors
        ],
    )

    training_set.fit(boosted_trees(1, 1)).save(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no random forest"):
        Explainer.load(spark, str(tmp_path))


def test_explanations_sum_to_score_and_list_top_features(spark, sample_dir):
    credit_scores = {
        row["delivery_id"]: row["credit_score"]
        for row in fetch_sql_records("FROM transaction_feed", sample_dir)
    }
    rows = collect_records(models.alert_explanations(spark, sample_dir))
    assert sorted(row["delivery_id"] for row in rows) == sorted(credit_scores)
    for row in rows:
        assert row["base_rate"] + sum(row["contributions"]) == pytest.approx(
            row["fraud_probability"], abs=1e-12
        )
        positive_contributors = sorted(
            (-value, index)
            for index, value in enumerate(row["contributions"])
            if value > 0
        )
        assert row["reasons"] == [
            FEATURES[index] for _, index in positive_contributors[:3]
        ]
    contributions = [
        (credit_scores[row["delivery_id"]] or 600, row["contributions"][2])
        for row in rows
    ]
    assert (
        sum(value for score, value in contributions if score < 500)
        > 0
        > sum(v for score, v in contributions if score > 700)
    )
