"""Balanced k-means clustering of a sample, and a proximity graph for approximate nearest-centroid search."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from ledgerlens.llm.arrays import RaggedArray, changes, positions_within_runs

_BRANCHING_FACTOR = 32
_KMEANS_ITERATIONS = 8
_GRAPH_BLOCK_SIZE = 512
# Limits the (vector, centroid) pairs a search tracks at once and the array elements it gathers per batch.
_SEARCH_CELLS = 1 << 20


def fit_balanced_centroids(
    sample: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids of equal-sized clusters with hierarchical balanced k-means. Sibling clusters are adjacent."""
    n_clusters = min(n_clusters, len(sample))
    if n_clusters == 1:
        return sample.mean(axis=0, keepdims=True)
    n_branches = (
        n_clusters
        if n_clusters <= _BRANCHING_FACTOR
        else min(_BRANCHING_FACTOR, math.isqrt(n_clusters))
    )
    bounds = np.arange(n_branches + 1) * n_clusters // n_branches
    quotas = np.diff(bounds * len(sample) // n_clusters)
    # Centre the sample so that distances within a dense cluster are not lost to floating-point error.
    centred = sample - sample.mean(axis=0)
    centroids = centred[rng.choice(len(sample), n_branches, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _assign_with_quotas(_squared_distances(centred, centroids), quotas)
        centroids = np.stack(
            [centred[labels == branch].mean(axis=0) for branch in range(n_branches)]
        )
    n_leaves = np.diff(bounds).tolist()
    return np.concatenate(
        [
            fit_balanced_centroids(sample[labels == i], n_leaves[i], rng)
            for i in range(n_branches)
        ]
    )


@dataclass(frozen=True)
class CentroidGraph:
    """Undirected k-nearest-neighbour graph over centroids, searched from the entry points in ``entries``.

    Each centroid also has an edge to its nearest entry point. Without it, a dense group of centroids
    would only neighbour each other and could be unreachable.
    """

    centroids: np.ndarray
    entries: np.ndarray
    edges: RaggedArray

    @classmethod
    def of(cls, centroids: np.ndarray, degree: int = 12) -> Self:
        n_nodes = len(centroids)
        k = min(degree + 1, len(centroids))
        entries = np.arange(0, n_nodes, max(1, math.isqrt(n_nodes) // 2))
        neighbour_blocks = []
        for start in range(0, n_nodes, _GRAPH_BLOCK_SIZE):
            distances = _squared_distances(
                centroids[start : start + _GRAPH_BLOCK_SIZE], centroids
            )
            nearest = np.argpartition(distances, k - 1)[:, :k]
            neighbour_blocks.append(
                np.column_stack(
                    [nearest, entries[distances[:, entries].argmin(axis=1)]]
                )
            )
        src = np.repeat(np.arange(n_nodes), k + 1)
        dst = np.vstack(neighbour_blocks).ravel()
        src, dst = np.divmod(
            np.unique([src * n_nodes + dst, dst * n_nodes + src]), n_nodes
        )
        return cls(
            centroids,
            entries,
            RaggedArray.from_lengths(dst, np.bincount(src, minlength=n_nodes)),
        )

    def near(
        self, vectors: np.ndarray, ratio: float, k: int = 1, beam_width: int = 12
    ) -> RaggedArray:
        """Find centroids within ``ratio`` times the distance to each vector's ``k``-th nearest, sorted by distance.

        The beam search starts at the entry points and expands every centroid that is among the ``beam_width``
        nearest so far or within the ratio. It stops when none of these has an unvisited neighbour. An infinite
        ratio returns all centroids.
        """
        batch_size = max(1, _SEARCH_CELLS // len(self.centroids))
        results = [
            self._walk(vectors[i : i + batch_size], ratio, k, beam_width)
            for i in range(0, len(vectors), batch_size)
        ]
        return RaggedArray.from_lengths(
            *map(np.concatenate, zip(*results, strict=True))
        )

    def _walk(
        self, vectors: np.ndarray, ratio: float, k: int, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one batch. A cell is the flat index ``vector_index * n_nodes + centroid_index``."""
        n_nodes = len(self.centroids)
        frontier = (np.arange(len(vectors))[:, None] * n_nodes + self.entries).ravel()
        visited = np.zeros(len(vectors) * n_nodes, bool)
        search_radius = np.full(len(vectors), np.inf)
        cells = np.empty(0, np.int64)
        distances = np.empty(0)
        while len(frontier):
            visited[frontier] = True
            new_distances = self._distances(vectors, *np.divmod(frontier, n_nodes))
            accepted = new_distances <= search_radius[frontier // n_nodes]
            n_previous = len(cells)
            cells = np.append(cells, frontier[accepted])
            distances = np.append(distances, new_distances[accepted])
            order = np.lexsort([distances, cells // n_nodes])
            cells, distances = cells[order], distances[order]
            by_vector = RaggedArray.from_lengths(
                distances, np.bincount(cells // n_nodes)
            )
            result_radius = (
                np.full(len(vectors), np.inf)
                if math.isinf(ratio)
                else ratio * _nth_smallest(by_vector, k)
            )
            search_radius = np.maximum(
                result_radius, _nth_smallest(by_vector, beam_width)
            )
            in_radius = distances <= search_radius[cells // n_nodes]
            frontier = self._unseen_neighbours(
                cells[in_radius & (order >= n_previous)], visited
            )
            cells = cells[in_radius]
            distances = distances[in_radius]
        rows, nodes = np.divmod(
            cells[distances <= result_radius[cells // n_nodes]], n_nodes
        )
        return nodes, np.bincount(rows)

    def _unseen_neighbours(self, cells: np.ndarray, visited: np.ndarray) -> np.ndarray:
        results = [np.empty(0, np.int64)]
        batch_size = max(1, _SEARCH_CELLS // int(self.edges.lengths.max()))
        for start in range(0, len(cells), batch_size):
            nodes = cells[start : start + batch_size] % len(self.centroids)
            neighbours = self.edges.take(nodes)
            next_cells = (
                np.repeat(cells[start : start + batch_size] - nodes, neighbours.lengths)
                + neighbours.values
            )
            next_cells = np.sort(next_cells[~visited[next_cells]])
            visited[next_cells] = True
            results.append(next_cells[changes(next_cells)])
        return np.concatenate(results)

    def _distances(
        self, vectors: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        squared_distances = np.empty(len(rows))
        batch_size = max(1, _SEARCH_CELLS // 16 // vectors.shape[1])
        for start in range(0, len(rows), batch_size):
            diffs = (
                vectors[rows[start : start + batch_size]]
                - self.centroids[nodes[start : start + batch_size]]
            )
            squared_distances[start : start + batch_size] = np.einsum(
                "ij,ij->i", diffs, diffs
            )
        return np.sqrt(squared_distances)


def _nth_smallest(sorted_rows: RaggedArray, n: int) -> np.ndarray:
    """Return the ``n``-th value (1-based) of each sorted row, or infinity if the row is too short."""
    values = sorted_rows.values.take(sorted_rows.offsets[:-1] + n - 1, mode="clip")
    return np.where(sorted_rows.lengths >= n, values, np.inf)


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (vectors * vectors).sum(axis=1)[:, None]
        - 2 * vectors @ centroids.T
        + (centroids * centroids).sum(axis=1)
    )


def _assign_with_quotas(distances: np.ndarray, quotas: np.ndarray) -> np.ndarray:
    """Greedily assign each vector to the nearest cluster with spare capacity, giving closer vectors priority."""
    labels = np.empty(len(distances), np.int64)
    capacity = quotas.copy()
    unassigned = np.arange(len(distances))
    while len(unassigned):
        nearest = np.where(capacity > 0, distances[unassigned], np.inf).argmin(axis=1)
        order = np.lexsort([distances[unassigned, nearest], nearest])
        unassigned = unassigned[order]
        nearest = nearest[order]
        accepted = positions_within_runs(nearest) < capacity[nearest]
        labels[unassigned[accepted]] = nearest[accepted]
        capacity -= np.bincount(nearest[accepted], minlength=len(capacity))
        unassigned = unassigned[~accepted]
    return labels
