"""NumPy views of Arrow columns, and the word splitting and hashing that tasks do on them."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_binary(cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> Self:
        """A string or binary column without nulls, with each row's bytes read as ``dtype``."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def sums(self) -> np.ndarray:
        totals = np.zeros(
            (len(self), *self.values.shape[1:]), np.result_type(self.values, np.int64)
        )
        filled = self.lengths > 0
        totals[filled] = np.add.reduceat(
            self.values, self.offsets[:-1][filled], dtype=totals.dtype
        )
        return totals

    def take(self, rows: np.ndarray) -> Self:
        return self.from_binary(self.to_binary().take(rows), self.values.dtype)

    def distinct(self) -> tuple[Self, np.ndarray]:
        """The distinct rows in order of appearance, and for every row which of them it is."""
        encoded = self.to_binary().dictionary_encode()
        return (
            self.from_binary(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def to_binary(self) -> pa.Array:
        offsets = pa.py_buffer((self.offsets * self.values.itemsize).astype(np.int64))
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )

    def to_bytes(self) -> list[bytes]:
        return self.to_binary().to_numpy(zero_copy_only=False).tolist()

    def to_list(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts: runs of anything but ASCII white space.

    ``starts`` has a row of byte positions for each text. ``vocabulary[codes[i]]`` spells word ``i``.
    """

    starts: RaggedArray
    vocabulary: RaggedArray
    codes: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> Self:
        solid, starts, ends = find_word_bounds(texts)
        vocabulary, codes = RaggedArray.from_lengths(
            texts.values[solid], ends - starts
        ).distinct()
        return cls(
            RaggedArray(starts, np.searchsorted(starts, texts.offsets)),
            vocabulary,
            codes,
        )

    def hashes(self, lane: int = 0) -> np.ndarray:
        """64 bits for each word. Different lanes are independent."""
        return hash_rows(self.vocabulary, lane)[self.codes]

    def windows(self, width: int) -> np.ndarray:
        """The words that begin ``width`` consecutive words of one text."""
        return concat_ranges(
            self.starts.offsets[:-1], np.maximum(self.starts.lengths - width + 1, 0)
        )


def find_word_bounds(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes belong to words, and where each word starts and ends."""
    solid = (texts.values != 0x20) & (texts.values - np.uint8(0x09) > 0x0D - 0x09)
    return solid, *find_run_bounds(solid, texts.offsets)


def find_run_bounds(
    solid: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of true values starts and ends. No run crosses an offset."""
    gap = np.ones(len(solid) + 1, bool)
    gap[1:-1] = ~(solid[1:] & solid[:-1])
    gap[offsets] = True
    return np.flatnonzero(gap[:-1] & solid), np.flatnonzero(gap[1:] & solid) + 1


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    capital = texts.values - np.uint8(ord("A")) < 26
    return RaggedArray(texts.values | (capital.view(np.uint8) << 5), texts.offsets)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def positions_within_runs(groups: np.ndarray) -> np.ndarray:
    """Each value's place, from 0, in its run of equal values."""
    positions = np.arange(len(groups))
    return positions - np.maximum.accumulate(np.where(changes(groups), positions, 0))


def hash_rows(rows: RaggedArray, seed: int = 0) -> np.ndarray:
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(row, seed) for row in rows.to_bytes()),
        np.uint64,
        len(rows),
    )


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of an ordered pair of 64-bit values."""
    mixed = first * _MULTIPLIER
    mixed += second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _SCRAMBLER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def reduce_sliding_windows(values: np.ndarray, width: int, merge=combine) -> np.ndarray:
    """Merge every ``width`` consecutive values, in a number of sweeps that grows with its logarithm."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = merge(values[:-step], values[step:])
        span += step
    return values


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """For each position, and one past the end, the next eight bytes as a little-endian number, padded with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def remove_spans(
    texts: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> tuple[RaggedArray, pa.Array]:
    """The texts without the byte ranges, and each text's maximal removed ranges as ``start`` and ``end``.

    Ranges are positions in the flat bytes. They may overlap, and each must lie within one text.
    """
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    rows = texts.row_at(starts)
    opens = changes(rows)
    opens[1:] |= starts[1:] > reach[:-1]
    starts, ends, rows = starts[opens], reach[np.roll(opens, -1)], rows[opens]

    bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.values)]]
    )
    kept = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    removed = RaggedArray(
        ends - starts, np.searchsorted(rows, np.arange(len(texts) + 1))
    )
    within = [
        pa.array(bound - texts.offsets[rows], pa.int64()) for bound in (starts, ends)
    ]
    spans = RaggedArray(
        pa.StructArray.from_arrays(within, ["start", "end"]), removed.offsets
    ).to_list()
    return (
        RaggedArray.from_lengths(texts.values[kept], texts.lengths - removed.sums()),
        spans,
    )
