"""Hash-consed segment trees over the term counts of several groups."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

# Computes each term's cost from its counts in the two groups being compared.
LeafCostFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Sentinel count for leaves that pad a tree to a power of two. Padding has zero cost.
_PADDING = -1


@dataclass(frozen=True)
class CountTrees:
    """One segment tree per group, with identical subtrees shared within and across trees.

    Nodes are identified by an index within their level. Level 0 nodes index ``leaves``, the distinct counts.
    At higher levels, ``children[level - 1][node]`` holds a node's left and right children.
    """

    leaves: np.ndarray
    children: list[np.ndarray]
    roots: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Self:
        """Build the trees from ``counts`` of shape ``(n_groups, n_terms)``. Requires at least one term."""
        n_groups, n_terms = counts.shape
        padded = np.full(
            (n_groups, 1 << (n_terms - 1).bit_length()), _PADDING, np.int64
        )
        padded[:, :n_terms] = counts
        leaves, nodes = np.unique(padded.ravel(), return_inverse=True)
        children = []
        while len(nodes) > n_groups:
            left, right, nodes = _intern_pairs(nodes[0::2], nodes[1::2])
            children.append(np.column_stack([left, right]))
        return cls(leaves, children, nodes)

    @property
    def n_nodes(self) -> int:
        return len(self.leaves) + sum(map(len, self.children))

    def total(self, group_a: int, group_b: int, cost_fn: LeafCostFn) -> int:
        """Sum ``cost_fn`` over all terms by traversing both trees, visiting each distinct node pair once."""
        return int(
            self._priced(
                len(self.children),
                self.roots[[group_a]],
                self.roots[[group_b]],
                cost_fn,
            )[0]
        )

    def _priced(
        self, level: int, nodes_a: np.ndarray, nodes_b: np.ndarray, cost_fn: LeafCostFn
    ) -> np.ndarray:
        """Compute the costs of all node pairs at one level, evaluating each distinct pair only once."""
        nodes_a, nodes_b, inverse = _intern_pairs(nodes_a, nodes_b)
        if level:
            children = self.children[level - 1]
            child_costs = self._priced(
                level - 1, children[nodes_a].ravel(), children[nodes_b].ravel(), cost_fn
            )
            return (child_costs[0::2] + child_costs[1::2])[inverse]
        is_term = self.leaves[nodes_a] != _PADDING
        costs = np.zeros(len(nodes_a), np.int64)
        costs[is_term] = cost_fn(
            self.leaves[nodes_a[is_term]], self.leaves[nodes_b[is_term]]
        )
        return costs[inverse]


def _intern_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate node pairs, returning the distinct pairs' left ids, right ids and the inverse indices."""
    pairs, inverse = np.unique(left << 32 | right, return_inverse=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, inverse
