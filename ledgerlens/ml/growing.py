"""Histogram-based training of random forests and boosted trees, with one Spark job per tree level.

Tasks aggregate their rows by node, feature slot, bin and class. Spark merges these histograms, and each node takes
the split with the highest gain. Every tree is trained over the full dataset. All sums are integers, so the trees do
not depend on how blocks are assigned to tasks or on the order in which tasks finish.

The root is node 1, and node ``n`` has the children ``2n`` and ``2n + 1``.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial, reduce
from typing import NamedTuple, Self

import numpy as np
from pyspark import RDD, StorageLevel

from ledgerlens.ml.bins import BINS, BinnedBlock

# Scale factor for summing residuals as fixed-point integers.
FIXED_POINT_SCALE = 1 << 24
# Maximum number of tasks that send their boosted tree histograms (400 kB at depth 6) directly to the driver.
MERGE_FAN_IN = 64

# Map each 16-bit random number to a row's bootstrap count, following a Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
BOOTSTRAP_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)
OUT_OF_BAG_THRESHOLD = int(np.count_nonzero(BOOTSTRAP_COUNT_LOOKUP == 0))


class Split(NamedTuple):
    """A split that sends bins up to and including ``cut`` left. ``gain`` is the reduction in target variance."""

    slot: int
    cut: int
    gain: float


@dataclass
class Tree:
    """A decision tree's splits and node statistics.

    ``sums`` holds row counts per node and class, plus the sums of residuals and squared residuals for boosted trees.
    """

    splits: dict[int, Split] = field(default_factory=dict)
    sums: dict[int, np.ndarray] = field(default_factory=dict)

    def add(
        self, node: int, split: Split, left: np.ndarray, right: np.ndarray
    ) -> list[int]:
        """Record a node's best split if its gain is positive, and return the new child nodes."""
        self.sums[node] = left + right
        if split.gain <= 0:
            return []
        self.splits[node], self.sums[2 * node], self.sums[2 * node + 1] = (
            split,
            left,
            right,
        )
        return [2 * node, 2 * node + 1]


def train_random_forest(
    blocks: RDD[BinnedBlock],
    num_slots: int,
    class_weights: np.ndarray,
    trees: int,
    depth: int,
    seed: int,
    bootstrap: bool,
) -> list[Tree]:
    """Train a random forest with optional bootstrap sampling per tree and a random feature subset per node."""
    subset_size = math.ceil(math.sqrt(num_slots)) if trees > 1 else num_slots
    forest = [Tree() for _ in range(trees)]
    open_nodes = {tree_id: [1] for tree_id in range(trees)}
    histograms = [{} for _ in forest]
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for level in range(depth):
            plans = {
                n: (forest[n].splits, _select_smaller_siblings(forest[n], nodes))
                for n, nodes in open_nodes.items()
            }
            partial_counts = blocks.mapPartitions(
                partial(_count_classes, plans, seed if bootstrap else None)
            )
            for tree_id, total in partial_counts.reduceByKey(
                np.add, min(len(plans), blocks.getNumPartitions())
            ).collect():
                tree, nodes, (_, aggregated_nodes) = (
                    forest[tree_id],
                    open_nodes.pop(tree_id),
                    plans[tree_id],
                )
                node_histograms = histograms[tree_id] = _derive_sibling_histograms(
                    aggregated_nodes, total, histograms[tree_id]
                )
                slot_subsets = (
                    _make_rng(seed, 0, tree_id, level)
                    .random((len(nodes), num_slots))
                    .argsort(axis=1)[:, :subset_size]
                )
                candidate_histograms = [
                    node_histograms[node][subset]
                    for node, subset in zip(nodes, slot_subsets, strict=True)
                ]
                best_splits = _find_best_splits(
                    class_weights, np.stack(candidate_histograms)
                )
                for node, subset, (split, *child_sums) in zip(
                    nodes, slot_subsets, best_splits, strict=True
                ):
                    for child in tree.add(
                        node, split._replace(slot=int(subset[split.slot])), *child_sums
                    ):
                        if tree.sums[child].all():
                            open_nodes.setdefault(tree_id, []).append(child)
            if not open_nodes:
                break
    finally:
        blocks.unpersist()
    return forest


def train_boosted_trees(
    blocks: RDD[BinnedBlock],
    class_weights: np.ndarray,
    steps: Sequence[float],
    depth: int,
) -> list[Tree]:
    """Train one tree per step size. The first fits labels of -1 and 1; the rest fit the negative log loss gradient."""
    trees = []
    cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        for step_size in steps:
            tree, histograms, nodes = Tree(), {}, [1]
            for _ in range(depth):
                aggregated_nodes = _select_smaller_siblings(tree, nodes)
                partial_sums = cached_rdds[-1].mapPartitions(
                    partial(_sum_residuals, tree.splits, aggregated_nodes)
                )
                reduce_depth = math.ceil(
                    math.log(max(2, blocks.getNumPartitions()), MERGE_FAN_IN)
                )
                total = (
                    partial_sums.treeReduce(np.add, reduce_depth)
                    if reduce_depth > 1
                    else partial_sums.reduce(np.add)
                )
                while len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                histograms = _derive_sibling_histograms(
                    aggregated_nodes, total, histograms
                )
                best_splits = _find_best_splits(
                    class_weights, np.stack([histograms[node] for node in nodes])
                )
                nodes = [
                    child
                    for node, best_split in zip(nodes, best_splits, strict=True)
                    for child in tree.add(node, *best_split)
                ]
                if not nodes:
                    break
            trees.append(tree)
            margin_deltas = {
                n: step_size * mean(sums, class_weights)
                for n, sums in tree.sums.items()
                if n not in tree.splits
            }
            cached_rdds.append(
                cached_rdds[-1]
                .map(partial(_update_margins, tree.splits, margin_deltas))
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def mean(sums: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    """Return the weighted fraud rate (forests) or weighted mean residual (boosting), or 0 if there are no rows."""
    weight = sums[..., 0] @ class_weights
    total = (
        sums[..., 1, 0] * class_weights[1]
        if sums.shape[-1] == 1
        else sums[..., 1] @ class_weights / FIXED_POINT_SCALE
    )
    return total / np.where(weight > 0, weight, 1)


def _find_best_splits(
    class_weights: np.ndarray, histograms: np.ndarray
) -> list[tuple[Split, np.ndarray, np.ndarray]]:
    """Return each node's highest-gain split with its left and right sums. Ties go to the first split."""
    left = histograms.cumsum(axis=2)
    right = left[:, :, -1:] - left
    left_weight = left[..., 0] @ class_weights
    right_weight = right[..., 0] @ class_weights
    left_fraction = left_weight / np.where(
        left_weight > 0, left_weight + right_weight, 1
    )
    gains = (
        left_fraction
        * (1 - left_fraction)
        * (mean(left, class_weights) - mean(right, class_weights)) ** 2
    )
    best_indices = [
        (node, *divmod(int(gain.argmax()), BINS)) for node, gain in enumerate(gains)
    ]
    return [
        (Split(*index[1:], float(gains[index])), left[index], right[index])
        for index in best_indices
    ]


def _select_smaller_siblings(tree: Tree, nodes: Sequence[int]) -> list[int]:
    """Select the smaller node of each sibling pair to aggregate; the other is derived by histogram subtraction."""
    return sorted(
        {
            1 if node == 1 else min(node, node ^ 1, key=partial(_node_size_key, tree))
            for node in nodes
        }
    )


def _derive_sibling_histograms(
    aggregated_nodes: Sequence[int],
    total: np.ndarray,
    parents: Mapping[int, np.ndarray],
) -> dict:
    histograms = dict(zip(aggregated_nodes, total, strict=True))
    return histograms | {
        node ^ 1: parents[node // 2] - histogram
        for node, histogram in histograms.items()
        if node > 1
    }


def _count_classes(
    plans: Mapping[int, tuple], seed: int | None, blocks: Iterable[BinnedBlock]
) -> Iterator[tuple]:
    """Compute each tree's class histograms for one partition.

    Bootstrap samples are seeded by tree ID and block number, so they are identical at every level.
    """
    totals = {}
    for block in blocks:
        row_count = block.codes.shape[1]
        get_right_mask = cache(partial(_right_split_mask, block.codes))
        for tree_id, (splits, nodes) in plans.items():
            row_mask, node_ids = _route_rows(get_right_mask, row_count, splits, nodes)
            if seed is None:
                row_indices = np.flatnonzero(row_mask)
                sample_counts = None
            else:
                row_indices, sample_counts = _bootstrap_sample(
                    _make_rng(seed, 1, tree_id, block.number), row_mask
                )
            counts = _class_histograms(
                block.codes,
                nodes,
                row_indices,
                node_ids.take(row_indices),
                sample_counts,
            )
            totals[tree_id] = np.add(counts, totals.get(tree_id, 0), out=counts)
    return iter(totals.items())


def _bootstrap_sample(
    rng: np.random.Generator, row_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bootstrap all rows, then return the indices and sample counts of the in-bag rows within ``row_mask``."""
    random_words = rng.bit_generator.random_raw(math.ceil(len(row_mask) / 4))
    draws = random_words.astype("<u8", copy=False).view("<u2")[: len(row_mask)]
    row_indices = np.flatnonzero(row_mask & (draws >= OUT_OF_BAG_THRESHOLD))
    return row_indices, BOOTSTRAP_COUNT_LOOKUP.take(draws.take(row_indices)).astype(
        float
    )


def _class_histograms(
    codes: np.ndarray,
    nodes: Sequence[int],
    row_indices: np.ndarray,
    node_ids: np.ndarray,
    sample_counts: np.ndarray | None,
) -> np.ndarray:
    """Count the selected rows by node, slot, bin and class, using one pass per slot for any number of nodes."""
    node_offsets = np.zeros(max(nodes) + 1, np.intp)
    node_offsets[nodes] = np.arange(len(nodes)) * 2 * BINS
    row_offsets = node_offsets.take(node_ids)
    counts = np.empty((len(nodes), len(codes), BINS, 2, 1), np.int64)
    for slot, column in enumerate(codes):
        flat_counts = np.bincount(
            row_offsets + column.take(row_indices), sample_counts, len(nodes) * 2 * BINS
        )
        counts[:, slot] = flat_counts.reshape(-1, BINS, 2, 1)
    return counts


def _right_split_mask(codes: np.ndarray, slot: int, cut: int) -> np.ndarray:
    return np.packbits(codes[slot] > 2 * cut + 1)


def _route_rows(
    get_right_mask: Callable[[int, int], np.ndarray],
    rows: int,
    splits: Mapping[int, Split],
    nodes: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the rows that reach one of ``nodes``, and the node ID that each of those rows reaches.

    All ``nodes`` must be on the same level. Rows are routed as packed bitmasks, and each branch taken
    appends one bit to the row's node ID.
    """
    path_nodes = {node >> shift for node in nodes for shift in range(node.bit_length())}
    level_masks = {1: np.packbits(np.ones(rows, bool))}
    node_ids = np.ones(rows, np.min_scalar_type(max(nodes)))
    for _ in range(nodes[0].bit_length() - 1):
        child_masks, branch_bits = {}, np.zeros(math.ceil(rows / 8), np.uint8)
        for node, row_mask in level_masks.items():
            right_mask = row_mask & get_right_mask(splits[node].slot, splits[node].cut)
            child_masks[2 * node], child_masks[2 * node + 1] = (
                row_mask ^ right_mask,
                right_mask,
            )
            branch_bits |= right_mask
        level_masks = {
            node: row_mask
            for node, row_mask in child_masks.items()
            if node in path_nodes
        }
        node_ids += node_ids
        node_ids += np.unpackbits(branch_bits, count=rows)
    return (
        np.unpackbits(reduce(np.bitwise_or, level_masks.values()), count=rows).view(
            bool
        ),
        node_ids,
    )


def _sum_residuals(
    splits: Mapping[int, Split], nodes: Sequence[int], blocks: Iterable[BinnedBlock]
) -> Iterator[np.ndarray]:
    total = 0
    for block in blocks:
        sums = np.zeros((len(nodes), len(block.codes), 3, 2 * BINS), np.int64)
        for node_index, row_indices in _iter_node_rows(block.codes, splits, nodes):
            codes = block.codes.take(row_indices, axis=1) if splits else block.codes
            residuals = 2.0 * (codes[0] & 1) - 1
            if block.margins is not None:
                residuals *= 4 / (
                    1 + np.exp(2 * residuals * block.margins.take(row_indices))
                )
            summands = (
                None,
                np.rint(residuals * FIXED_POINT_SCALE),
                np.rint(residuals * residuals * FIXED_POINT_SCALE),
            )
            for slot, column in enumerate(codes):
                slot_codes = column.astype(np.intp)
                sums[node_index, slot] = [
                    np.bincount(slot_codes, summand, 2 * BINS) for summand in summands
                ]
        total = total + sums
    if np.ndim(total):
        yield total.swapaxes(2, 3).reshape(len(nodes), -1, BINS, 2, 3)


def _update_margins(
    splits: Mapping[int, Split], moves: Mapping[int, float], block: BinnedBlock
) -> BinnedBlock:
    """Return a copy of the block with each row's margin incremented by its leaf's delta in ``moves``."""
    margins = (
        np.zeros(block.codes.shape[1])
        if block.margins is None
        else block.margins.copy()
    )
    leaves = list(moves)
    for leaf_index, row_indices in _iter_node_rows(block.codes, splits, leaves):
        margins[row_indices] += moves[leaves[leaf_index]]
    return block._replace(margins=margins)


def _iter_node_rows(
    codes: np.ndarray,
    splits: Mapping[int, Split],
    nodes: Sequence[int],
    root_mask: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each node's index in ``nodes`` with the indices of the rows that reach it."""
    node_indices = {node: index for index, node in enumerate(nodes)}
    path_nodes = {node >> shift for node in nodes for shift in range(node.bit_length())}
    stack = [(1, np.ones(codes.shape[1], bool) if root_mask is None else root_mask)]
    while stack:
        node, row_mask = stack.pop()
        if node in node_indices:
            yield node_indices[node], np.flatnonzero(row_mask)
        elif node in path_nodes:
            right_mask = codes[splits[node].slot] > 2 * splits[node].cut + 1
            right_mask &= row_mask
            stack += [(2 * node, row_mask ^ right_mask), (2 * node + 1, right_mask)]


def _node_size_key(tree: Tree, node: int) -> tuple[int, int]:
    return int(tree.sums[node][:, 0].sum()), node


def _make_rng(seed: int, *stream_keys: int) -> np.random.Generator:
    return np.random.default_rng([seed % (1 << 64), *stream_keys])
