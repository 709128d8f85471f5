"""Distributed approximate nearest neighbour search using a forest of random projection trees.

Each tree recursively splits the space at the median of a random projection (Dasgupta and Freund,
STOC 2008). While a cell is too large for one task, executors fit its next levels on a sample of its
points. Each task then keeps splitting its own cell and runs an exact search within each leaf.
Neighbours separated in one tree can still be found in another. Complexity is ``O(n log n)``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.primitives.joins import lookup_join
from ledgerlens.primitives.layout import cores, get_shuffle_partitions
from ledgerlens.primitives.shipping import ship_package
from ledgerlens.primitives.storage import materialize

TREES = 12
LEAF_POINTS = 512
CELL_POINTS = 32_768
LEVELS_PER_ROUND = 6
SAMPLE_POINTS_PER_CELL = 32

_CELL_POINT_SCHEMA = "cell bigint, id bigint, features array<double>"


def nearest_neighbours(
    points: DataFrame,
    point_count: int,
    k: int,
    seed: int,
    num_trees: int = TREES,
    leaf_points: int = LEAF_POINTS,
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Return ``id``, ``neighbour_id`` and ``distance`` for each point's ``k`` nearest neighbours, excluding itself.

    ``points`` must have ``point_count`` rows with a unique ``id`` and distinct ``features``. Increasing
    ``num_trees`` improves recall at linear cost. No task searches more than ``cell_points`` points at once.
    """
    spark = points.sparkSession
    ship_package(spark)
    roots = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_trees - 1))).alias(
        "cell"
    )
    assigned_df = points.select(roots, "id", "features").withColumn(
        "size", F.lit(point_count)
    )
    max_size = point_count
    while max_size > cell_points:
        assigned_df = materialize(_split_large_cells(assigned_df, cell_points, seed))
        sizes_df = materialize(
            assigned_df.groupBy("cell").agg(F.count("*").alias("size"))
        )
        assigned_df = lookup_join(assigned_df, sizes_df, ["cell"], "inner")
        max_size = sizes_df.agg(F.max("size")).first()[0]

    def search_cell(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).sort_by("id")
        ids = table["id"].to_numpy()
        vectors = _to_matrix(table["features"].combine_chunks())
        for leaf in _leaves(
            vectors, np.arange(len(ids)), leaf_points, _make_rng(seed, key[0])
        ):
            yield _nearest_in_leaf(ids[leaf], vectors[leaf], k)

    # An explicit partition count stops AQE from coalescing cells that are small but expensive to search.
    by_cell = (
        assigned_df.drop("size")
        .repartition(max(get_shuffle_partitions(spark), 2 * cores(spark)), "cell")
        .groupBy("cell")
    )
    candidates_df = by_cell.applyInArrow(
        search_cell, "id bigint, neighbour_id bigint, distance double"
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    pairs_df = (
        candidates_df.repartition("id")
        .groupBy("id", "neighbour_id")
        .agg(F.min("distance").alias("distance"))
    )
    return pairs_df.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def _split_large_cells(
    assigned_df: DataFrame, cell_points: int, seed: int
) -> DataFrame:
    """Split oversized cells in shards. Each shard gets its cell's full sample, so all fit the same hyperplanes."""
    oversized_df = assigned_df.where(F.col("size") > cell_points)
    num_shards = F.ceil(F.col("size") / cell_points)
    # Use one more level than needed on average, so sampling noise rarely forces another iteration.
    levels = F.least(F.ceil(F.log2(num_shards)) + 1, F.lit(LEVELS_PER_ROUND)).cast(
        "int"
    )
    row_hash = F.xxhash64("id", "cell", F.lit(seed))
    sharded_df = oversized_df.withColumns(
        {"share": F.pmod(row_hash, num_shards), "is_sample": F.lit(False)}
    )
    sample_df = oversized_df.where(
        F.pmod(F.xxhash64(row_hash), "size")
        < SAMPLE_POINTS_PER_CELL * F.pow(F.lit(2), levels)
    )
    replicated_df = sample_df.withColumn(
        "share", F.explode(F.sequence(F.lit(0), num_shards - 1))
    ).withColumn("is_sample", F.lit(True))

    def route_points(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        vectors = _to_matrix(table["features"].chunk(0))
        is_sample = table["is_sample"].to_numpy()
        depth = min(
            table["levels"][0].as_py(), max(int(is_sample.sum()).bit_length() - 1, 0)
        )
        planes = _fit_splits(vectors[is_sample], depth, _make_rng(seed, key[0]))
        shard_points = table.filter(pa.array(~is_sample)).select(
            ["cell", "id", "features"]
        )
        return shard_points.append_column(
            "node", pa.array(_assign_leaves(vectors[~is_sample], planes, depth))
        )

    by_shard = (
        sharded_df.unionByName(replicated_df)
        .withColumn("levels", levels)
        .groupBy("cell", "share")
    )
    routed_df = by_shard.applyInArrow(
        route_points, f"{_CELL_POINT_SCHEMA}, node bigint"
    )
    children_df = routed_df.select(
        F.xxhash64("cell", "node").alias("cell"), "id", "features"
    )
    return children_df.unionByName(
        assigned_df.where(F.col("size") <= cell_points).drop("size")
    )


def _make_rng(seed: int, cell: pa.Scalar) -> np.random.Generator:
    return np.random.default_rng([seed, cell.as_py() % (1 << 64)])


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _bisect_points(vectors: np.ndarray, indices: np.ndarray, rng: np.random.Generator):
    """Split ``indices`` at the median projection. Return both halves and the hyperplane (direction and offset).

    The direction is the difference of two random points, so it adapts to the data. A little noise breaks ties.
    """
    first, second = vectors[rng.choice(indices, 2, replace=False)]
    direction = first - second
    direction += rng.normal(scale=0.01 * np.abs(direction).max(), size=direction.shape)
    projections = vectors[indices] @ direction
    order = np.argsort(projections)
    middle = len(indices) // 2
    return (
        indices[order[:middle]],
        indices[order[middle:]],
        np.append(direction, projections[order[middle]]),
    )


def _fit_splits(
    sample: np.ndarray, levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a full tree's hyperplanes in level order; node ``n`` has children ``2n + 1`` and ``2n + 2``."""
    nodes, planes = [np.arange(len(sample))], []
    for node in range((1 << levels) - 1):
        left, right, plane = _bisect_points(sample, nodes[node], rng)
        nodes += [left, right]
        planes.append(plane)
    return np.array(planes)


def _assign_leaves(vectors: np.ndarray, planes: np.ndarray, levels: int) -> np.ndarray:
    nodes = np.zeros(len(vectors), dtype=np.int64)
    for _ in range(levels):
        plane = planes[nodes]
        nodes = (
            2 * nodes
            + 1
            + (np.einsum("ij,ij->i", vectors, plane[:, :-1]) >= plane[:, -1])
        )
    return nodes


def _leaves(
    vectors: np.ndarray, indices: np.ndarray, max_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    if len(indices) <= max_size:
        yield indices
        return
    for half in _bisect_points(vectors, indices, rng)[:2]:
        yield from _leaves(vectors, half, max_size, rng)


def _nearest_in_leaf(ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    k = min(k, len(ids) - 1)
    centred = vectors - vectors.mean(axis=0)
    # Squared distances up to a per-row constant, which does not affect the ranking.
    shifted_sq_distances = (centred * centred).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(shifted_sq_distances, np.inf)
    nearest = np.argpartition(shifted_sq_distances, k, axis=1)[:, :k]
    distances = np.linalg.norm(vectors[nearest] - vectors[:, None, :], axis=2)
    return pa.record_batch(
        {
            "id": ids.repeat(k),
            "neighbour_id": ids[nearest].ravel(),
            "distance": distances.ravel(),
        }
    )
