"""Tests for histogram subtraction: counting only each split's smaller child still gives exact node counts."""

import numpy as np
import pytest

from ledgerlens.ml import growing
from ledgerlens.ml.bins import BINS, BinnedBlock
from ledgerlens.primitives.shipping import ship_package

SLOTS, TREES, DEPTH, SEED = 6, 2, 10, 42


def get_bootstrap_counts(tree_index: int, block: BinnedBlock) -> np.ndarray:
    draws = np.random.default_rng([SEED, 1, tree_index, block.number]).integers(
        0, 1 << 16, block.codes.shape[1], "u2"
    )
    return growing.BOOTSTRAP_COUNT_LOOKUP[draws]


@pytest.mark.parametrize("bootstrap", [True, False])
def test_counts_at_most_half_of_rows_per_level_below_root(
    spark, monkeypatch, bootstrap
):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, BINS, (SLOTS, 9001))
    labels = (
        rng.random(9001) < 0.3 + 0.7 * (bins[0] > 27) + 0.3 * (bins[1] < 12)
    ).astype(int)
    codes = (2 * bins + labels).astype(np.uint8)
    blocks = [
        BinnedBlock(index, block_codes)
        for index, block_codes in enumerate(np.split(codes, [1, 4003], axis=1))
    ]
    rows_counted = spark.sparkContext.accumulator(0)
    original_count_classes = growing._count_classes

    def count_classes_spy(*args):
        for key, histograms in original_count_classes(*args):
            rows_counted.add(int(histograms[:, 0].sum()))
            yield key, histograms

    monkeypatch.setattr(growing, "_count_classes", count_classes_spy)
    ship_package(spark)
    blocks_rdd = spark.sparkContext.parallelize(blocks, 2)
    forest = growing.train_random_forest(
        blocks_rdd, SLOTS, np.ones(2), TREES, DEPTH, SEED, bootstrap
    )

    for tree_index, tree in enumerate(forest):
        node_weights = {
            1: (
                np.concatenate(
                    [get_bootstrap_counts(tree_index, block) for block in blocks]
                )
                if bootstrap
                else np.ones(9001)
            )
        }
        for node, split in sorted(tree.splits.items()):
            right_mask = bins[split.slot] > split.cut
            node_weights[2 * node], node_weights[2 * node + 1] = (
                node_weights[node] * ~right_mask,
                node_weights[node] * right_mask,
            )
        expected = {
            node: np.bincount(labels, weights).tolist()
            for node, weights in node_weights.items()
        }
        assert {
            node: sums[:, 0].tolist() for node, sums in tree.sums.items()
        } == expected
        assert max(tree.splits).bit_length() == DEPTH
    assert rows_counted.value <= sum(tree.sums[1].sum() for tree in forest) * (
        1 + (DEPTH - 1) / 2
    )
