"""Count hashed keys across a corpus and return the global counts to each block.

A corpus has roughly as many shingles, windows or anchors as words, so shuffling one row per key would move
many times the size of the text. Instead, each block pre-aggregates its keys and sends one sorted, delta-encoded
run to each shard of the key space. The shard sums the runs and returns the totals in the same order, so the
keys are not shuffled back. A hot key costs only one entry per block, and the shard count scales with the
corpus, so nothing is broadcast and the work per task stays bounded.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import tasks
from ledgerlens.llm.arrays import RaggedArray, changes
from ledgerlens.llm.blocks import Block, BlockedCorpus
from ledgerlens.primitives.storage import materialize

SHARD_KEYS = 1 << 20

_RUNS_SCHEMA = "shard bigint, block bigint, gaps binary, counts binary, checks binary, values binary"
_TOTALS_SCHEMA = "shard bigint, block bigint, counts binary, values binary"


class KeyOccurrences(NamedTuple):
    """The keys in a block, with one entry per occurrence.

    Occurrences are grouped by ``key`` and, if provided, ``check`` (both uint64). The counter computes
    the minimum ``value`` (int64) for each group.
    """

    key: np.ndarray
    check: np.ndarray | None = None
    value: np.ndarray | None = None


class KeyTotals(NamedTuple):
    """The corpus-wide count and minimum value for each occurrence's key."""

    count: np.ndarray
    least: np.ndarray | None


@dataclass(frozen=True)
class DistributedCounter:
    """A sharded key counter whose results are tagged with ``name``. Assumes keys are uniform in ``[0, space)``."""

    name: str
    expected_keys: int
    space: int = 1 << 64

    @property
    def shards(self) -> int:
        return max(2, math.ceil(self.expected_keys / SHARD_KEYS))

    def take(
        self,
        corpus: BlockedCorpus,
        key_func: Callable[[Block], KeyOccurrences],
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Count the keys ``key_func`` extracts from each block. Materialize the totals as side input for later passes."""
        runs = corpus.map(
            lambda block: self._runs(block.id, key_func(block)),
            _RUNS_SCHEMA,
            side_input,
        )
        totals = materialize(
            tasks.map_groups(
                runs, "shard", _aggregate_shard, _TOTALS_SCHEMA, self.shards
            ),
            "zstd",
        )
        return totals.withColumn("tally", F.lit(self.name))

    def totals(self, block: Block, keys: KeyOccurrences) -> KeyTotals:
        """Read the totals from ``block.notes``. ``keys`` must match the keys counted for this block by :meth:`take`."""
        shard_totals = block.notes.filter(pc.field("tally") == self.name).sort_by(
            "shard"
        )
        groups = _KeyGroups(keys)
        counts = _decode_varints(
            RaggedArray.from_binary(shard_totals["counts"])
        ).values.astype(np.int64)
        if len(counts) != len(groups.firsts):
            raise RuntimeError(
                f"block {block.id} asks the tally '{self.name}' for other keys than it sent"
            )
        group_ids = groups.of_each()
        if keys.value is None:
            return KeyTotals(counts[group_ids], None)
        min_values = RaggedArray.from_binary(shard_totals["values"], np.int64).values
        return KeyTotals(
            counts[group_ids],
            np.where(counts[group_ids] > 1, min_values[group_ids], keys.value),
        )

    def _runs(self, block_id: int, keys: KeyOccurrences) -> tasks.Columns:
        groups = _KeyGroups(keys)
        shard_width = -(-self.space // self.shards)
        shard_ids, local_keys = np.divmod(
            groups.first(keys.key), np.uint64(shard_width)
        )
        is_shard_start = changes(shard_ids)
        offsets = np.append(np.flatnonzero(is_shard_start), len(shard_ids))
        deltas = np.where(
            is_shard_start, local_keys, local_keys - np.roll(local_keys, 1)
        )
        return {
            "shard": shard_ids[is_shard_start].astype(np.int64),
            "block": np.full(len(offsets) - 1, block_id),
            "gaps": _encode_varints(RaggedArray(deltas, offsets)),
            "counts": _encode_varints(
                RaggedArray(groups.sizes().astype(np.uint64), offsets)
            ),
            "checks": _ragged_or_empty(
                None if keys.check is None else groups.first(keys.check), offsets
            ),
            "values": _ragged_or_empty(
                None if keys.value is None else groups.reduce(np.minimum, keys.value),
                offsets,
            ),
        }


class _KeyGroups:
    """Occurrences grouped and sorted by key, then check."""

    def __init__(self, keys: KeyOccurrences) -> None:
        self.order = np.argsort(keys.key)
        self.opens = changes(keys.key[self.order])
        if (
            keys.check is not None
            and (changes(keys.check[self.order]) > self.opens).any()
        ):
            self.order = np.lexsort([keys.check, keys.key])
            self.opens = changes(keys.key[self.order], keys.check[self.order])
        self.firsts = np.flatnonzero(self.opens)

    def sizes(self) -> np.ndarray:
        return np.diff(self.firsts, append=len(self.order))

    def first(self, values: np.ndarray) -> np.ndarray:
        return values[self.order[self.firsts]]

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        return operation.reduceat(values[self.order], self.firsts)

    def of_each(self) -> np.ndarray:
        group_ids = np.empty(len(self.order), np.int32)
        group_ids[self.order] = np.cumsum(self.opens, dtype=np.int32) - 1
        return group_ids


def _aggregate_shard(runs: pa.Table) -> tasks.Columns:
    deltas = _decode_varints(RaggedArray.from_binary(runs["gaps"]))
    # Overflow is safe: the cumulative sum and the subtraction of earlier runs both wrap at 64 bits.
    prefix_sums = np.cumsum(deltas.values)
    run_starts = deltas.offsets[:-1]
    local_keys = prefix_sums - np.repeat(
        prefix_sums[run_starts] - deltas.values[run_starts], deltas.lengths
    )
    checks = RaggedArray.from_binary(runs["checks"], np.uint64).values
    values = RaggedArray.from_binary(runs["values"], np.int64).values

    groups = _KeyGroups(KeyOccurrences(local_keys, checks if len(checks) else None))
    group_ids = groups.of_each()
    counts = groups.reduce(
        np.add, _decode_varints(RaggedArray.from_binary(runs["counts"])).values
    )[group_ids]
    # Return zero for keys that occur once: the block already has the value, and zeros compress well.
    min_values = (
        np.where(counts > 1, groups.reduce(np.minimum, values)[group_ids], 0)
        if len(values)
        else None
    )
    return {
        "shard": runs["shard"],
        "block": runs["block"],
        "counts": _encode_varints(RaggedArray(counts, deltas.offsets)),
        "values": _ragged_or_empty(min_values, deltas.offsets),
    }


def _ragged_or_empty(values: np.ndarray | None, offsets: np.ndarray) -> RaggedArray:
    return (
        RaggedArray(np.empty(0, np.uint8), np.zeros_like(offsets))
        if values is None
        else RaggedArray(values, offsets)
    )


def _encode_varints(numbers: RaggedArray) -> RaggedArray:
    """Encode unsigned integers as LEB128 varints: seven bits per byte, low bits first, with a high continuation bit."""
    sizes = np.ones(len(numbers.values), np.int64)
    for bits in range(7, int(numbers.values.max(initial=0)).bit_length(), 7):
        sizes += numbers.values >= np.uint64(1 << bits)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    encoded = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    remaining = numbers.values
    while len(remaining):
        has_more = remaining > 0x7F
        encoded[positions] = (
            remaining.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        )
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> np.uint64(7)
    return RaggedArray(encoded, offsets[numbers.offsets])


def _decode_varints(encoded: RaggedArray) -> RaggedArray:
    last_positions = np.flatnonzero(encoded.values < 0x80)
    sizes = np.diff(last_positions, prepend=-1)
    numbers = encoded.values[last_positions].astype(np.uint64)
    for offset_from_end in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > offset_from_end)
        numbers[pending] = (
            numbers[pending] << np.uint64(7)
            | encoded.values[last_positions[pending] - offset_from_end] & 0x7F
        )
    return RaggedArray(numbers, np.searchsorted(last_positions, encoded.offsets))
