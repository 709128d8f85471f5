"""Exact substring deduplication using run-length compressed indexes.

The corpus is too large to index in one task, so the text is partitioned such that all occurrences of a substring
land in the same shard, and each shard builds its own :class:`~ledgerlens.llm.run_index.RunIndex`.

1. Select an anchor (a half-length substring chosen by minimizer) for every window of ``length`` bytes.
   Identical windows have identical anchors, and adjacent windows usually share an anchor.
2. Count the anchors. A window with a unique anchor cannot be a duplicate. Route the others to the shard for
   the region where their anchor first occurs, so a copied passage is co-located with its original as one segment.
3. Hot anchors would skew that shard, so partition their windows by window hash instead. This spreads
   distinct windows across shards and lets identical ones deduplicate to a single segment.
4. Index each shard's distinct segments with their occurrence counts, and stream the matching statistics.
   Join matches of at least ``length`` bytes back to their source blocks and remove them.

Hashes are used only for partitioning. The index verifies matches byte by byte.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import tasks
from ledgerlens.llm.arrays import (
    RaggedArray,
    changes,
    combine,
    sliding_uint64_view,
    concat_ranges,
    remove_spans,
    reduce_sliding_windows,
)
from ledgerlens.llm.blocks import Block, BlockedCorpus
from ledgerlens.llm.run_index import RunIndex
from ledgerlens.llm.tally import KeyOccurrences, DistributedCounter
from ledgerlens.primitives.joins import lookup_join
from ledgerlens.primitives.storage import materialize

RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"

BLOCK_BYTES = 2 << 20
SHARD_BYTES = 1 << 19
HOT_ANCHOR_COUNT = 128

# Duplicates of a 2 ** 11 byte region are routed to one shard. Segments are capped at roughly that many windows.
_REGION_BITS = 11
_REGIONS_PER_BLOCK_BITS = 31 - _REGION_BITS
_SWEEP_WINDOWS = 1 << 15

_SEGMENTS_SCHEMA = "region bigint, text binary, block bigint, starts array<bigint>"
_MATCHES_SCHEMA = (
    "region bigint, digest string, match_starts array<int>, match_ends array<int>"
)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    hot_count: int = HOT_ANCHOR_COUNT,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id``, ``n_bytes``, maximal removed ``spans`` and ``kept`` per row.

    A byte of the UTF-8 text is removed if it falls in a window of ``length`` bytes that also occurs at another
    position in any row, including overlapping positions in the same row. All occurrences are removed, so duplicate
    rows are all emptied regardless of their ids. Matches never span rows. ``kept`` is binary because a span may
    split a multi-byte character. Null text is treated as empty, and text shorter than ``length`` is unchanged.

    The remaining parameters limit the work per task and do not affect the result. Each text must fit in task
    memory, where it needs about 40 times its size.
    """
    if not 1 <= length <= _SWEEP_WINDOWS:
        raise ValueError(f"the length must be from 1 to {_SWEEP_WINDOWS}")
    corpus = BlockedCorpus.store(docs, block_bytes)
    expected_anchors = 4 * corpus.n_bytes // length
    router = _SegmentRouter(
        length,
        hot_count,
        DistributedCounter("anchors", expected_anchors),
        DistributedCounter("hot windows", corpus.n_bytes // 4),
    )

    anchor_counts = router.anchors.take(corpus, lambda block: router.anchored(block)[1])
    hot_window_counts = router.hot.take(
        corpus, lambda block: router.split(block)[2], anchor_counts
    )
    segments = corpus.map(
        router.stretches, _SEGMENTS_SCHEMA, anchor_counts.unionByName(hot_window_counts)
    )
    segments = materialize(
        segments.withColumns({"digest": F.md5("text"), "n_bytes": F.length("text")}),
        "zstd",
    )

    n_shards = max(
        1, math.ceil((segments.agg(F.sum("n_bytes")).first()[0] or 0) / shard_bytes)
    )
    distinct_segments = segments.groupBy("region", "digest", "text").agg(
        F.sum(F.size("starts")).alias("copies")
    )
    sharded = distinct_segments.withColumn(
        "shard", F.pmod(F.xxhash64("region"), F.lit(n_shards))
    )
    matches = materialize(
        tasks.map_groups(
            sharded,
            "shard",
            lambda shard: _find_long_matches(shard, length),
            _MATCHES_SCHEMA,
            n_shards,
        )
    )

    block_matches = lookup_join(
        segments.select("region", "digest", "block", "starts"),
        matches,
        ["region", "digest"],
        "inner",
    )
    return corpus.map(
        _remove_duplicate_spans, RESULT_SCHEMA, block_matches.drop("region", "digest")
    )


class _Runs(NamedTuple):
    """Runs of consecutive windows in a block, each with a start offset, window count and anchor hash."""

    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray

    def where(self, mask: np.ndarray) -> "_Runs":
        return _Runs(*(column[mask] for column in self))


@dataclass(frozen=True)
class _SegmentRouter:
    length: int
    hot_count: int
    anchors: DistributedCounter
    hot: DistributedCounter

    def anchored(self, block: Block) -> tuple[_Runs, KeyOccurrences]:
        """Group the block's windows into runs that share an anchor position, and return them with their anchor keys."""
        texts = block.texts
        anchor_bytes = (self.length + 1) // 2
        chunks = sliding_uint64_view(texts.values)
        run_starts, anchor_positions = _find_minimizers(
            chunks, self.length, anchor_bytes
        )
        # Also split runs at document boundaries, and drop those whose windows extend into the next document.
        limits = texts.offsets[1:] - self.length + 1
        bounds = np.unique(
            np.concatenate(
                [run_starts, texts.offsets, np.maximum(limits, texts.offsets[:-1])]
            )
        )
        starts, counts = bounds[:-1], np.diff(bounds)
        within_doc = starts < limits[texts.row_at(starts)]
        starts = starts[within_doc]
        counts = counts[within_doc]
        anchor_hashes = _hashes_at(
            chunks,
            anchor_positions[np.searchsorted(run_starts, starts, "right") - 1],
            anchor_bytes,
        )
        return _Runs(starts, counts, anchor_hashes), KeyOccurrences(
            anchor_hashes, value=_region_ids(block, starts)
        )

    def split(
        self, block: Block
    ) -> tuple[tuple[_Runs, np.ndarray], _Runs, KeyOccurrences]:
        """Return runs with repeated non-hot anchors and their regions, plus individual hot windows and their keys."""
        runs, keys = self.anchored(block)
        counts, regions = self.anchors.totals(block, keys)
        is_regular = (counts > 1) & (counts <= self.hot_count)
        hot_runs = runs.where(counts > max(self.hot_count, 1))
        window_starts = concat_ranges(hot_runs.first, hot_runs.count)
        hot_windows = _Runs(
            window_starts,
            np.ones_like(window_starts),
            np.repeat(hot_runs.anchor, hot_runs.count),
        )
        hashes = _hashes_at(
            sliding_uint64_view(block.texts.values), window_starts, self.length
        )
        return (
            (runs.where(is_regular), regions[is_regular]),
            hot_windows,
            KeyOccurrences(hashes, value=_region_ids(block, window_starts)),
        )

    def stretches(self, block: Block) -> tasks.Columns:
        """Return the block's distinct text segments per region, with their start offsets in the block."""
        (runs, regions), hot_windows, keys = self.split(block)
        counts, hot_regions = self.hot.totals(block, keys)
        hot_windows = hot_windows.where(counts > 1)
        hot_regions = hot_regions[counts > 1]
        # Also split hot segments where the anchor changes, so near-duplicate texts produce the same few segments.
        hot_segments = _merge_adjacent_runs(
            hot_windows, hot_regions, changes(hot_regions, hot_windows.anchor)
        )
        parts = zip(
            _merge_adjacent_runs(runs, regions, changes(regions)),
            hot_segments,
            strict=True,
        )
        starts, ends, regions = (np.concatenate(part).tolist() for part in parts)

        data = block.texts.values.tobytes()
        starts_by_segment = {}
        for start, end, region in zip(starts, ends, regions, strict=True):
            starts_by_segment.setdefault(
                (region, data[start : end + self.length - 1]), []
            ).append(start)
        return {
            "region": [region for region, _ in starts_by_segment],
            "text": [text for _, text in starts_by_segment],
            "block": [block.id] * len(starts_by_segment),
            "starts": list(starts_by_segment.values()),
        }


def _find_minimizers(
    chunks: np.ndarray, length: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the minimizer position changes, and the new minimizer positions.

    A window's minimizer is the leftmost position with the smallest 16-bit hash. Positions are packed in the low 16 bits.
    """
    n_candidates = length - anchor_bytes + 1
    n_windows = len(chunks) - length
    run_starts = [np.empty(0, np.int64)]
    positions = [np.empty(0, np.int64)]
    for batch_start in range(0, n_windows, _SWEEP_WINDOWS):
        candidates = chunks[
            batch_start : min(batch_start + _SWEEP_WINDOWS, n_windows)
            + n_candidates
            - 1
        ]
        hashes = combine(
            _keep_leading_bytes(candidates, anchor_bytes), np.uint64(1)
        ).astype(np.uint32)
        minimizers = reduce_sliding_windows(
            hashes << 16 | np.arange(len(candidates), dtype=np.uint32),
            n_candidates,
            np.minimum,
        )
        change_indices = np.flatnonzero(changes(minimizers))
        run_starts.append(change_indices + batch_start)
        positions.append(
            (minimizers[change_indices] & 0xFFFF).astype(np.int64) + batch_start
        )
    run_starts = np.concatenate(run_starts)
    positions = np.concatenate(positions)
    return run_starts[changes(positions)], positions[changes(positions)]


def _keep_leading_bytes(chunks: np.ndarray, n_bytes: int) -> np.ndarray:
    return chunks if n_bytes >= 8 else chunks & np.uint64((1 << 8 * n_bytes) - 1)


def _hashes_at(chunks: np.ndarray, starts: np.ndarray, n_bytes: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, n_bytes, 8):
        hashes = combine(
            hashes, _keep_leading_bytes(chunks[starts + offset], n_bytes - offset)
        )
    return hashes


def _region_ids(block: Block, positions: np.ndarray) -> np.ndarray:
    return (block.id << _REGIONS_PER_BLOCK_BITS) + (positions >> _REGION_BITS)


def _merge_adjacent_runs(
    runs: _Runs, regions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent runs into segments, splitting at ``is_start``. Return the window starts, ends and regions."""
    ends = runs.first + runs.count
    is_start = is_start | (runs.first != np.roll(ends, 1))
    offset_in_segment = runs.first - np.maximum.accumulate(
        np.where(is_start, runs.first, 0)
    )
    is_start |= changes(offset_in_segment >> _REGION_BITS + 1)
    return runs.first[is_start], ends[np.roll(is_start, -1)], regions[is_start]


def _find_long_matches(shard: pa.Table, length: int) -> tasks.Columns:
    index = RunIndex.build(
        RaggedArray.from_binary(shard["text"]), shard["copies"].to_numpy()
    )
    statistics = index.matching_statistics()
    # Each segment ends with a terminator that never matches, so runs of long matches cannot cross segments.
    edges = np.flatnonzero(np.diff(statistics.values >= length, prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    segment_indices = statistics.row_at(starts)
    is_first_match = changes(segment_indices)
    offsets = np.append(np.flatnonzero(is_first_match), len(starts))
    segment_starts = statistics.offsets[segment_indices]
    return {
        "region": shard["region"].take(segment_indices[is_first_match]),
        "digest": shard["digest"].take(segment_indices[is_first_match]),
        "match_starts": RaggedArray(starts - segment_starts, offsets),
        "match_ends": RaggedArray(ends - segment_starts + length - 1, offsets),
    }


def _remove_duplicate_spans(block: Block) -> tasks.Columns:
    matches = block.notes.combine_chunks()
    exploded = matches.select(["match_starts", "match_ends"]).take(
        pc.list_parent_indices(matches["starts"])
    )
    segment_starts = (
        pc.list_flatten(matches["starts"])
        .take(pc.list_parent_indices(exploded["match_starts"]))
        .to_numpy()
    )
    starts, ends = (
        segment_starts + pc.list_flatten(column).to_numpy()
        for column in exploded.columns
    )
    deduplicated, spans = remove_spans(block.texts, starts, ends)
    return {
        "doc_id": block.doc_ids,
        "n_bytes": block.texts.lengths,
        "spans": spans,
        "kept": deduplicated,
    }
