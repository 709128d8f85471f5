"""Pack documents into fixed-length sequences by concatenating and chunking.

Documents are grouped into parts, each contiguous in document order: a range partition or a file split.
The first pass tokenizes and materializes each document with its token offset within its part. Prefix sums
over the per-part token counts then give each document its offset in a global token stream, and the second
pass chunks that stream into sequences. Tokens are never shuffled, and only the last sequence needs padding.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.values import ColumnOrName, as_column
from ledgerlens.llm import columns, tasks
from ledgerlens.llm.tokenizing import ID_TYPE, TextEncoder
from ledgerlens.primitives.small import create_local_df
from ledgerlens.primitives.storage import materialize

_TOKENIZED_SCHEMA = (
    "part string, before bigint, doc_id bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    sequence_length: int = 1024,
    order_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per segment (the slice of a document in one sequence).

    Output columns:

    - ``doc_id``: the document's id.
    - ``start``, ``length``: the segment's token offset within the document, and its token count.
    - ``ids``: the segment's token ids as little-endian 32-bit integers.
    - ``doc_tokens``: the document's token count, including the EOS token.
    - ``sequence_id``: the sequence number, consecutive from 0.
    - ``offset``: the segment's offset within the sequence.
    - ``doc_position``: the document's offset in the global stream. This distinguishes rows with duplicate
      or null ids, which are each packed separately.

    A null or empty text produces only the EOS token. Each text must fit in a task's memory, where it takes
    roughly 40 times its own size.

    Documents are sorted by ``order_by``, then by id and text hash, so the output is independent of the input
    layout. If ``order_by`` is empty, the sort is skipped and storage order is used: by file name and row
    position, or by partition if the rows are not read directly from files.
    """
    if sequence_length < 1:
        raise ValueError("sequences must hold at least one token")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        token_counts: Counter[str] = Counter()
        for part, batch in _split_batches_by_part(batches):
            for doc_ids, token_ids in encoder.encode_batches([batch]):
                yield {
                    "part": pa.repeat(part, len(token_ids)),
                    "before": token_counts[part] + token_ids.offsets[:-1],
                    "doc_id": doc_ids,
                    "doc_tokens": token_ids.lengths,
                    "ids": token_ids,
                }
                token_counts[part] += len(token_ids.values)

    texts_df = (
        _partition_by_range(docs, order_by)
        if order_by
        else _partition_by_input_split(docs)
    )
    tokenized_df = materialize(
        tasks.map_partitions(texts_df, tokenize, _TOKENIZED_SCHEMA), "zstd"
    )

    # Safe to collect: one total per range partition or split is less than the scheduler already tracks for each.
    part_totals = sorted(
        tokenized_df.groupBy("part").agg(F.sum("doc_tokens")).collect(),
        key=lambda row: _natural_sort_key(row.part),
    )
    part_offsets = zip(
        [part for part, _ in part_totals],
        accumulate([total for _, total in part_totals], initial=0),
        strict=False,
    )
    offsets_df = create_local_df(
        docs.sparkSession, part_offsets, {"part": "string", "base": "bigint"}
    )
    positioned_df = tokenized_df.join(F.broadcast(offsets_df), "part").withColumn(
        "doc_position", F.col("base") + F.col("before")
    )

    doc_start = F.col("doc_position")
    doc_end = F.col("doc_position") + F.col("doc_tokens")
    chunk_size = F.lit(sequence_length)
    sequence_ids = F.sequence(
        F.call_function("div", doc_start, chunk_size),
        F.call_function("div", doc_end - 1, chunk_size),
    )
    sequence_start = F.col("sequence_id") * chunk_size
    start = F.greatest(doc_start, sequence_start) - doc_start
    length = F.least(doc_end, sequence_start + chunk_size) - doc_start - start
    return positioned_df.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        F.substr("ids", start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize).alias(
            "ids"
        ),
        "doc_tokens",
        "sequence_id",
        (doc_start + start - sequence_start).alias("offset"),
        "doc_position",
    )


def assemble_sequences(segments_df: DataFrame) -> DataFrame:
    """Concatenate segments into one row per ``sequence_id``, with unpadded ``ids`` and ordered ``boundaries``."""
    sorted_segments = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, segment: F.concat(acc, segment["ids"])
    )
    boundaries = F.transform("pieces", lambda segment: segment.dropFields("ids"))
    sequences_df = segments_df.groupBy("sequence_id").agg(sorted_segments)
    return sequences_df.select(
        "sequence_id", token_ids.alias("ids"), boundaries.alias("boundaries")
    )


def _partition_by_range(docs: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort the documents, using the resulting partition id as ``part``.

    Rows that also tie on text are interchangeable, so the input partition id is the final sort key.
    This lets a large group of duplicates be split across partitions.
    """
    order_cols = [as_column(value).alias(f"by_{i}") for i, value in enumerate(order_by)]
    tiebreakers = F.xxhash64(columns.text()).alias(
        "text_hash"
    ), F.spark_partition_id().alias("partition")
    keyed_df = docs.select(
        *order_cols,
        columns.doc_id().alias("doc_id"),
        *tiebreakers,
        columns.text().alias("text"),
    )
    sort_keys = keyed_df.columns[:-1]
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.select(
        F.spark_partition_id().cast("string").alias("part"), "doc_id", "text"
    )


def _partition_by_input_split(docs: DataFrame) -> DataFrame:
    texts_df = docs.select(
        columns.doc_id().alias("doc_id"), columns.text().alias("text")
    )
    partition_id = F.spark_partition_id().cast("string")
    try:
        return texts_df.withColumn(
            "part",
            F.concat_ws(
                " ", F.input_file_name(), F.input_file_block_start(), partition_id
            ),
        )
    except AnalysisException:
        # Rows derived from multiple tables have no single input file, so fall back to the partition id.
        return texts_df.withColumn("part", partition_id)


def _split_batches_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        part_runs = pc.run_end_encode(batch["part"])
        run_ends = part_runs.run_ends.to_pylist()
        for part, start, end in zip(
            part_runs.values.to_pylist(), [0, *run_ends], run_ends, strict=False
        ):
            yield part, batch.slice(start, end - start)


def _natural_sort_key(name: str) -> list[str | int]:
    """Return a sort key that compares runs of digits numerically, so that 100000 sorts after 99999."""
    return [
        int(chunk) if i % 2 else chunk
        for i, chunk in enumerate(re.split("([0-9]+)", name))
    ]
