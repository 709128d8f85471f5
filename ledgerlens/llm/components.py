"""Distributed connected components for graphs too large for a single machine.

Each iteration links every node to its parent's smallest parent, then contracts the edges within each
partition in bounded chunks. These are the large-star and small-star steps of Kiveris et al. (SoCC
2014). The second step uses union-find, so most components converge in one or two iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import tasks
from ledgerlens.primitives.joins import lookup_join
from ledgerlens.primitives.storage import materialize

CHUNK_EDGES = 1 << 20


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_EDGES) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` must have two non-null bigint columns. Direction, self-loops and duplicate edges are ignored.
    """
    src_col, dst_col = edges.columns
    parent_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    forest = _merge_edges_by_node(
        _contract_partitions(parent_edges, chunk_size), chunk_size
    )
    while not _is_star_forest(forest):
        parents = forest.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        relinked = lookup_join(forest, parents, ["root"]).select(
            "node", F.coalesce("above", "root").alias("root")
        )
        forest = _merge_edges_by_node(relinked, chunk_size)
    return forest


def with_component_ids(members: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id`` and ``kept`` to rows with a unique ``address``, an id and the ``root`` of their component.

    ``kept`` marks the row with the component's smallest id. Nulls sort last, and the lowest address breaks ties.
    """
    sort_key = F.struct(
        F.col(id_column).isNull().alias("nameless"),
        F.col(id_column).alias("id"),
        "address",
    )
    members = materialize(members)
    components = members.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("size")
    )
    representative = F.coalesce("first", sort_key)
    return lookup_join(
        members, materialize(components.where(F.col("size") > 1).drop("size")), ["root"]
    ).select(
        *[name for name in members.columns if name != "root"],
        representative["id"].alias("component_id"),
        (representative["address"] == F.col("address")).alias("kept"),
    )


def _merge_edges_by_node(edges: DataFrame, chunk_size: int) -> DataFrame:
    return materialize(
        _contract_partitions(
            edges.repartition("node").sortWithinPartitions("node"), chunk_size
        )
    )


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a parent."""
    roles = forest.select(
        "node", F.lit(1).alias("roots"), F.lit(0).alias("members")
    ).union(forest.select("root", F.lit(0), F.lit(1)))
    role_counts = roles.groupBy("node").agg(
        (F.sum("roots") + F.max("members")).alias("roles")
    )
    return role_counts.where(F.col("roles") > 1).isEmpty()


def _contract_partitions(edges: DataFrame, chunk_size: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tasks.Columns]:
        pending = np.empty((2, 0), np.int64)
        for batch in batches:
            pending = np.concatenate(
                [pending, [batch["node"].to_numpy(), batch["root"].to_numpy()]], axis=1
            )
            while pending.shape[1] > chunk_size:
                star_edges = compute_star_edges(pending[:, : chunk_size + 1])
                # The last node's edges may span the chunk boundary, so carry it over and merge it again.
                carry_over = star_edges[0] == pending[0, chunk_size]
                yield {
                    "node": star_edges[0, ~carry_over],
                    "root": star_edges[1, ~carry_over],
                }
                pending = np.concatenate(
                    [star_edges[:, carry_over], pending[:, chunk_size + 1 :]], axis=1
                )
        yield dict(zip(("node", "root"), compute_star_edges(pending), strict=True))

    return tasks.map_partitions(edges, contract_partition, "node bigint, root bigint")


def compute_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return edges that link each non-root node directly to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return np.stack([nodes[has_parent], nodes[roots[has_parent]]])
