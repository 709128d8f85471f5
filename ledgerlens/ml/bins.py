"""Binned training data for tree learning: one byte per feature slot, in column-oriented NumPy blocks.

A tree only needs to know which side of a bin edge a value falls on. Each value is encoded as
``2 * bin_index + label``, so counting the codes of one slot gives the row count per bin for both classes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.primitives import storage
from ledgerlens.primitives.layout import cores
from ledgerlens.primitives.shipping import ship_package

# Match MLlib's bin count and the sample size it uses to compute bin edges.
BINS, SAMPLED_ROWS = 32, 10_000
HASH_RANGE = 1 << 40
# Limits each task to about 100 MB of blocks, with one block in memory at a time.
ROWS_PER_TASK = 4_000_000


class BinnedBlock(NamedTuple):
    """One partition's ``codes``, indexed by slot and row, plus each row's current margin during boosting."""

    number: int
    codes: np.ndarray
    margins: np.ndarray | None = None


@dataclass(frozen=True)
class BinnedRows:
    cuts: list[np.ndarray]
    class_weights: np.ndarray
    stored: DataFrame
    rows: int

    @classmethod
    def of(
        cls,
        bin_edges: list[np.ndarray],
        class_weights: np.ndarray,
        binned_df: DataFrame,
        row_count: int,
    ) -> Self:
        """Checkpoint each partition of the :func:`bin_features` output as one block, preserving row order."""

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if chunks := [
                batch["codes"].cast(pa.binary(len(bin_edges)))
                for batch in batches
                if len(batch)
            ]:
                combined = pa.concat_arrays(chunks)
                codes = np.frombuffer(
                    combined.buffers()[1], np.uint8, len(combined) * len(bin_edges)
                ).reshape(-1, len(bin_edges))
                yield pa.record_batch(
                    {
                        "number": [TaskContext.get().partitionId()],
                        "codes": [codes.T.tobytes()],
                    }
                )

        blocks_df = storage.checkpoint(
            binned_df.mapInArrow(pack_partition, "number bigint, codes binary")
        )
        return cls(bin_edges, class_weights, blocks_df, row_count)

    def blocks(self, slots: Sequence[int]) -> RDD[BinnedBlock]:
        """Return the blocks restricted to the given slots.

        Partitions are coalesced into a few full waves of tasks, because every tree level relaunches all of them.
        """
        num_slots = len(self.cuts)
        num_cores = cores(self.stored.sparkSession)
        coalesced_rdd = self.stored.coalesce(
            num_cores * math.ceil(self.rows / (num_cores * ROWS_PER_TASK))
        ).rdd
        return coalesced_rdd.map(
            lambda row: BinnedBlock(
                row.number,
                np.frombuffer(row.codes, np.uint8).reshape(num_slots, -1)[slots],
            )
        )


def fit_bin_edges(
    prepared_df: DataFrame, row_count: int, class_weights: np.ndarray
) -> list[np.ndarray]:
    """Compute each slot's bin edges so that its bins have roughly equal weight.

    Rows are sampled by a hash of their features, independent of partitioning. Duplicate rows are therefore sampled
    together, so the sampling fraction is increased until the sample has enough distinct rows.
    """
    sample_key = F.pmod(F.xxhash64("features"), F.lit(HASH_RANGE)) / HASH_RANGE
    fraction = 2 * SAMPLED_ROWS / row_count
    while True:
        # A filter would inline all preprocessing into one generated method, too large for the JVM to compile.
        sampled_df = prepared_df.select(
            "label",
            F.explode(F.when(sample_key < fraction, F.array("features"))).alias(
                "features"
            ),
        )
        sample = sampled_df.groupBy("label", "features").count().toArrow()
        if fraction >= 1 or len(sample) >= SAMPLED_ROWS:
            break
        fraction *= 2 * SAMPLED_ROWS / max(len(sample), math.isqrt(SAMPLED_ROWS))
    labels = sample["label"].to_numpy()
    counts = sample["count"].to_numpy()

    def compute_slot_edges(values: np.ndarray) -> np.ndarray:
        distinct, inverse = np.unique(values, return_inverse=True)
        class_counts = np.bincount(
            2 * inverse + labels.astype(np.intp), counts, 2 * len(distinct)
        ).reshape(-1, 2)
        return _equal_weight_bin_edges(distinct, class_counts @ class_weights)

    return [
        compute_slot_edges(values)
        for values in _to_feature_major(sample["features"].combine_chunks())
    ]


def bin_features(prepared_df: DataFrame, bin_edges: list[np.ndarray]) -> DataFrame:
    """Encode each row as a binary ``codes`` value with one byte per slot."""
    ship_package(prepared_df.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bins = np.stack(
                list(
                    map(
                        np.searchsorted, bin_edges, _to_feature_major(batch["features"])
                    )
                ),
                axis=1,
            )
            codes = (
                2 * bins.astype(np.uint8)
                + batch["label"].to_numpy().astype(np.uint8)[:, None]
            )
            packed = pa.Array.from_buffers(
                pa.binary(len(bin_edges)), len(codes), [None, pa.py_buffer(codes)]
            )
            yield pa.record_batch({"codes": packed.cast(pa.binary())})

    return prepared_df.select("label", "features").mapInArrow(encode, "codes binary")


def _to_feature_major(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).T


def _equal_weight_bin_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Choose bin edges from the midpoints between the sorted values.

    Use every midpoint for up to ``BINS`` values, otherwise those closest to the weighted quantiles.
    """
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= BINS:
        return midpoints
    cum_weights = np.cumsum(weights).tolist()
    bin_weight = weights.sum() / BINS
    edge_indices = []
    for index, (cum_weight, next_cum_weight) in enumerate(
        zip(cum_weights, cum_weights[1:], strict=False)
    ):
        target_weight = bin_weight * (len(edge_indices) + 1)
        if abs(cum_weight - target_weight) < abs(next_cum_weight - target_weight):
            edge_indices.append(index)
    return midpoints[edge_indices]
