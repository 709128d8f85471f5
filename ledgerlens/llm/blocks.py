"""Block-based corpus storage for operators that make multiple passes over all texts.

A block is the unit a task holds in memory, and each group of consecutive blocks (``shelf``) forms one file.
The texts are written once, without a shuffle, to a table bucketed by ``shelf``. Later passes shuffle
only the previous pass's small per-block results as a side input, never the texts themselves.
Because the table is materialized, a row's position is a stable address that survives executor loss and
distinguishes rows with null or duplicate ids.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm import columns, tasks
from ledgerlens.llm.arrays import RaggedArray, find_word_bounds
from ledgerlens.primitives.layout import source_bytes, split_bytes
from ledgerlens.primitives.storage import MAX_BUCKETS_SETTING, materialize_by

BLOCK_BYTES = 4 << 20
ROW_BITS = 13
_BLOCKS_PER_PARTITION_BITS = 18


@dataclass(frozen=True)
class Block:
    """A task's in-memory view of one block, with its side-input rows in ``notes``."""

    id: int
    rows: pa.Table
    notes: pa.Table | None = None

    @cached_property
    def texts(self) -> RaggedArray:
        return RaggedArray.from_binary(self.rows["text"])

    @property
    def doc_ids(self) -> pa.ChunkedArray:
        return self.rows["doc_id"]

    @property
    def addresses(self) -> np.ndarray:
        return (self.id << ROW_BITS) + np.arange(len(self.rows))


class BlockPartitioning(NamedTuple):
    """The number of ``blocks`` per block group (``shelf``) and of ``buckets``, each processed by one task."""

    blocks: int
    buckets: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int) -> Self:
        """Scale block groups with the corpus up to one file split, then add buckets. This does not affect results."""
        corpus_bytes = source_bytes(docs)
        file_split_bytes = split_bytes(docs.sparkSession)
        n_buckets = min(
            tasks.choose_task_count(docs, corpus_bytes // file_split_bytes),
            int(docs.sparkSession.conf.get(MAX_BUCKETS_SETTING)),
        )
        group_bytes = min(
            file_split_bytes, corpus_bytes // (n_buckets * tasks.GROUPS_PER_TASK)
        )
        return cls(max(1, round(group_bytes / block_bytes)), n_buckets)

    @property
    def shelf(self) -> Column:
        return F.call_function("div", F.col("block"), F.lit(self.blocks)).alias("shelf")


@dataclass(frozen=True)
class BlockedCorpus:
    """A materialized corpus. ``table`` has ``shelf``, ``block``, ``row``, ``doc_id``, ``text``, text sizes and optionally ``record``."""

    table: DataFrame
    shelving: BlockPartitioning
    n_rows: int
    n_words: int
    n_bytes: int

    @classmethod
    def store(
        cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES, with_records: bool = False
    ) -> Self:
        """Materialize documents in blocks of at most 8,192 rows. A block may exceed ``block_bytes`` by less than its last text."""
        record_columns = (
            [columns.pack_record_without_text(docs)] if with_records else []
        )
        input_df = docs.select(
            columns.doc_id().alias("doc_id"),
            columns.text().alias("text"),
            *record_columns,
        )

        def split_into_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tasks.Columns]:
            block_id = TaskContext.get().partitionId() << _BLOCKS_PER_PARTITION_BITS
            for batch in batches:
                for chunk in tasks.split_batch_by_bytes(batch, "text", block_bytes):
                    for offset in range(0, len(chunk), 1 << ROW_BITS):
                        yield _build_block_columns(
                            chunk.slice(offset, 1 << ROW_BITS), block_id
                        )
                        block_id += 1

        metadata_schema = StructType.fromDDL(
            "block bigint, row int, n_words bigint, n_bytes bigint"
        )
        blocks_df = tasks.map_partitions(
            input_df,
            split_into_blocks,
            StructType([*metadata_schema, *input_df.schema]),
        )
        partitioning = BlockPartitioning.of(docs, block_bytes)
        bucketed_df = materialize_by(
            blocks_df.select(partitioning.shelf, "*"),
            "shelf",
            partitioning.buckets,
            "zstd",
        )
        n_rows, n_words, n_bytes = bucketed_df.agg(
            F.count("*"), F.sum("n_words"), F.sum("n_bytes")
        ).first()
        return cls(bucketed_df, partitioning, n_rows, n_words or 0, n_bytes or 0)

    def map(
        self,
        func: Callable[[Block], tasks.Columns],
        schema: str,
        side_input_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to every block, together with the rows of ``side_input_df`` that match on ``block``."""
        doc_columns = ["row", "doc_id", "text"]
        side_columns_by_alias = (
            {}
            if side_input_df is None
            else {
                f"note_{name}": name
                for name in side_input_df.columns
                if name != "block"
            }
        )

        def process_block(group: pa.Table) -> tasks.Columns:
            doc_rows = (
                group.select(doc_columns).filter(group["row"].is_valid()).sort_by("row")
            )
            side_rows = (
                group.select(["block", *side_columns_by_alias])
                .filter(group["row"].is_null())
                .rename_columns(side_columns_by_alias)
            )
            return func(Block(group["block"][0].as_py(), doc_rows, side_rows))

        # A union of co-partitioned inputs preserves their partitioning, whereas a cogroup by block would shuffle the texts.
        # Spark detects the co-partitioning only once the key is aliased and no longer qualified by its table.
        combined_df = self.table.select(
            F.col("shelf").alias("place"), "block", *doc_columns
        )
        if side_input_df is not None:
            aliased_columns = [
                F.col(name).alias(alias)
                for alias, name in side_columns_by_alias.items()
            ]
            keyed_side_df = side_input_df.select(
                self.shelving.shelf.alias("place"), "block", *aliased_columns
            )
            combined_df = combined_df.unionByName(
                keyed_side_df.repartition(self.shelving.buckets, "place"),
                allowMissingColumns=True,
            )
        return tasks.map_prepartitioned_groups(
            combined_df, ["place", "block"], process_block, schema
        )

    def without(self, dropped_df: DataFrame) -> DataFrame:
        """Return the original rows, excluding those whose ``address`` is in ``dropped_df``."""
        block_id = F.shiftright("address", ROW_BITS)
        row_index = F.col("address") % (1 << ROW_BITS)
        dropped_by_block_df = dropped_df.groupBy(block_id.alias("block")).agg(
            F.collect_list(row_index.cast("int")).alias("dropped")
        )
        dropped_rows_map = F.map_from_entries(
            F.collect_list(F.struct("block", "dropped"))
        )
        dropped_by_group_df = dropped_by_block_df.groupBy(self.shelving.shelf).agg(
            dropped_rows_map.alias("dropped")
        )
        is_dropped = F.coalesce(
            F.array_contains(F.try_element_at("dropped", "block"), F.col("row")),
            F.lit(False),
        )
        return columns.unpack_records_with_text(
            self.table.join(dropped_by_group_df, "shelf", "left").where(~is_dropped)
        )


def _build_block_columns(batch: pa.RecordBatch, block_id: int) -> tasks.Columns:
    texts = RaggedArray.from_binary(batch["text"])
    _, word_starts, _ = find_word_bounds(texts)
    return {
        "block": np.full(len(batch), block_id),
        "row": np.arange(len(batch), dtype=np.int32),
        "n_words": np.diff(np.searchsorted(word_starts, texts.offsets)),
        "n_bytes": texts.lengths,
        **dict(zip(batch.schema.names, batch.columns, strict=True)),
    }
