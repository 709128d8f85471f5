"""Pack token ids into matrices using best-fit decreasing bin packing.

Unlike concatenate-and-chunk, this only splits documents longer than the sequence length (Ding et al.,
"Fewer Truncations Improve Language Modeling", ICML 2024). Each task packs its own partition in pools of a
few million tokens, so no shuffle is needed. At that pool size, padding is well under 1%.

Each row of the output table holds one matrix. Its ``input_ids``, ``position_ids`` and ``cu_seqlens`` are
serialized in ``.npy`` format and can be read with :func:`load_array` or ``numpy.load``.
"""

import io
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerlens.llm import columns, tasks
from ledgerlens.llm.arrays import RaggedArray, concat_ranges
from ledgerlens.llm.tokenizing import ID_TYPE, TextEncoder

POOL_TOKENS = 1 << 22
MATRIX_ROWS = 256

MATRICES_SCHEMA = (
    "matrix_id bigint, n_rows int, n_tokens bigint, input_ids binary, position_ids binary, cu_seqlens binary, "
    "segments array<struct<doc_id:bigint,start:bigint,length:bigint,doc_tokens:bigint,row:bigint,offset:bigint>>"
)
_MATRICES_PER_PARTITION_BITS = 24


def write_matrices(
    docs: DataFrame,
    encoder: TextEncoder,
    path: str,
    sequence_length: int = 1024,
    pad_id: int = 0,
    pool_tokens: int = POOL_TOKENS,
    matrix_rows: int = MATRIX_ROWS,
) -> DataFrame:
    """Tokenize and pack the documents, write a new Parquet directory at ``path``, and return it as a DataFrame.

    ``input_ids`` has up to ``matrix_rows`` rows of ``sequence_length`` ids, stored as uint16 if the vocabulary
    fits. ``position_ids`` restart at 0 for each segment. ``cu_seqlens`` holds the cumulative segment lengths
    over the flattened matrix, as expected by variable-length attention, with each row's padding counted as
    a separate segment. ``segments`` maps each document span to its location in the matrix.

    Every token of every input row is written exactly once, including duplicate rows and rows with null ids. Null or
    empty text produces only the end-of-document token, and empty input produces no matrices. Adjacent documents in
    a partition are pooled together. Each text must fit in task memory, where it needs about 40 times its size.
    """
    if min(sequence_length, pool_tokens, matrix_rows) < 1:
        raise ValueError("rows, pools and matrices must hold at least one token")
    id_type = "<u2" if max(encoder.id_limit - 1, pad_id) < 1 << 16 else "<u4"
    spec = _MatrixSpec(sequence_length, matrix_rows, pad_id, id_type)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        matrix_id = TaskContext.get().partitionId() << _MATRICES_PER_PARTITION_BITS
        for doc_ids, token_ids in _iter_token_pools(
            encoder.encode_batches(batches), pool_tokens
        ):
            for matrix in _build_matrices(doc_ids, token_ids, spec):
                yield {"matrix_id": [matrix_id], **matrix}
                matrix_id += 1

    texts = docs.select(columns.doc_id().alias("doc_id"), columns.text().alias("text"))
    matrices = tasks.map_partitions(texts, pack_partition, MATRICES_SCHEMA)
    # Keep row groups small: readers load a whole row group at once, and each row is about 1 MB.
    options = {
        "parquet.block.size": 32 << 20,
        "parquet.page.size.row.check.min": 1,
        "parquet.enable.dictionary": False,
    }
    matrices.write.options(**options).parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(MATRICES_SCHEMA).parquet(path)


def read_segments(matrices: DataFrame) -> DataFrame:
    """Unpack matrices into one row per segment, with ``ids`` encoded as little-endian uint32."""

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in batches:
            for matrix_id, npy_bytes, segment_list in zip(*batch.columns, strict=True):
                matrix, segments = load_array(
                    npy_bytes.as_py()
                ), pa.RecordBatch.from_struct_array(segment_list.values)
                row, offset, length = (
                    segments[name].to_numpy() for name in ("row", "offset", "length")
                )
                token_ids = matrix.ravel()[
                    concat_ranges(row * matrix.shape[1] + offset, length)
                ].astype(ID_TYPE)
                yield {
                    "matrix_id": np.full(len(segments), matrix_id.as_py()),
                    "ids": RaggedArray.from_lengths(token_ids, length),
                    **dict(zip(segments.schema.names, segments.columns, strict=True)),
                }

    schema = (
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
        "matrix_id bigint, row bigint, offset bigint"
    )
    return tasks.map_partitions(
        matrices.select("matrix_id", "input_ids", "segments"), unpack_partition, schema
    )


def load_array(npy_bytes: bytes) -> np.ndarray:
    return np.load(io.BytesIO(npy_bytes))


class CapacityTree:
    """A segment tree that indexes partially filled rows by remaining capacity, for logarithmic-time best-fit lookup."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, row: int, remaining: int) -> None:
        if remaining:
            self._rows[remaining].append(row)
            self._update(remaining)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit row for ``size`` and return it with its remaining capacity, or None if no row fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < size)
        remaining = node - self._leaves
        row = self._rows[remaining].pop()
        self._update(remaining)
        return row, remaining

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        tree = self._most_room
        tree[node] = remaining if self._rows[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's row and offset, assigning items longest first to the row with the tightest fit."""
    rows = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    tree, n_rows = CapacityTree(capacity), 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        row, remaining = tree.take(size) or (n_rows, capacity)
        n_rows = max(n_rows, row + 1)
        rows[item], offsets[item] = row, capacity - remaining
        tree.add(row, remaining - size)
    return rows, offsets


class _MatrixSpec(NamedTuple):
    width: int
    max_rows: int
    pad_id: int
    id_type: str


def _iter_token_pools(
    encoded_batches: Iterable[tuple[pa.Array, RaggedArray]], pool_tokens: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    def concat_batches(
        batches: list[tuple[pa.Array, RaggedArray]],
    ) -> tuple[pa.Array, RaggedArray]:
        values, lengths = zip(
            *[(token_ids.values, token_ids.lengths) for _, token_ids in batches],
            strict=True,
        )
        token_ids = RaggedArray.from_lengths(
            np.concatenate(values), np.concatenate(lengths)
        )
        return pa.concat_arrays([doc_ids for doc_ids, _ in batches]), token_ids

    pool = []
    for batch in encoded_batches:
        pool.append(batch)
        if sum(len(token_ids.values) for _, token_ids in pool) >= pool_tokens:
            yield concat_batches(pool)
            pool = []
    if pool:
        yield concat_batches(pool)


def _build_matrices(
    doc_ids: pa.Array, token_ids: RaggedArray, spec: _MatrixSpec
) -> Iterator[tasks.Columns]:
    segment_counts = -(-token_ids.lengths // spec.width)
    doc_index = np.repeat(np.arange(len(token_ids)), segment_counts)
    start = concat_ranges(np.zeros_like(segment_counts), segment_counts) * spec.width
    doc_tokens = token_ids.lengths[doc_index]
    length = np.minimum(doc_tokens - start, spec.width)
    row, offset = best_fit_decreasing(length, spec.width)

    order = np.lexsort([offset, row])
    for indices in np.split(
        order, np.flatnonzero(np.diff(row[order] // spec.max_rows)) + 1
    ):
        local_rows = row[indices] % spec.max_rows
        size = (local_rows[-1] + 1) * spec.width
        flat_starts = local_rows * spec.width + offset[indices]
        matrix = np.full(size, spec.pad_id, spec.id_type)
        source_indices = concat_ranges(
            token_ids.offsets[doc_index[indices]] + start[indices], length[indices]
        )
        matrix[concat_ranges(flat_starts, length[indices])] = token_ids.values[
            source_indices
        ]
        cu_seqlens = np.unique(
            np.concatenate([flat_starts, flat_starts + length[indices], [size]])
        )
        positions = concat_ranges(
            np.zeros(len(cu_seqlens) - 1, np.int64), np.diff(cu_seqlens)
        )
        segments = pa.StructArray.from_arrays(
            [
                doc_ids.take(doc_index[indices]),
                start[indices],
                length[indices],
                doc_tokens[indices],
                local_rows,
                offset[indices],
            ],
            ["doc_id", "start", "length", "doc_tokens", "row", "offset"],
        )
        yield {
            "n_rows": [local_rows[-1] + 1],
            "n_tokens": [length[indices].sum()],
            "input_ids": [_to_npy_bytes(matrix.reshape(-1, spec.width))],
            "position_ids": [
                _to_npy_bytes(
                    positions.astype(np.min_scalar_type(spec.width)).reshape(
                        -1, spec.width
                    )
                )
            ],
            "cu_seqlens": [_to_npy_bytes(cu_seqlens.astype("<i4"))],
            "segments": RaggedArray(segments, np.array([0, len(indices)])),
        }


def _to_npy_bytes(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()
