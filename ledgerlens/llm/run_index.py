"""A run-length Burrows-Wheeler transform (BWT) index over a multiset of byte strings, built per task.

The index stores only the BWT runs, each with the suffix array samples of its first and last row
(the r-index of Gagie, Navarro and Prezza, JACM 2020). Its size scales with the number of runs, and
duplicate strings only lengthen existing runs.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from ledgerlens.llm.arrays import RaggedArray, changes, sliding_uint64_view

# BWT symbol for the terminator that precedes a string. Every terminator is treated as distinct.
TERMINATOR = 256

_PREFIX_BYTES = 7


@dataclass(frozen=True)
class RunIndex:
    """Run-length BWT index. ``text`` holds each distinct string once, followed by a placeholder terminator byte."""

    text: RaggedArray
    heads: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, strings: RaggedArray, counts: np.ndarray) -> Self:
        """Build the index from distinct ``strings``, where string ``i`` occurs ``counts[i]`` times.

        Duplicate suffixes are adjacent in sorted order, so each is sorted once and weighted by its count.
        """
        text = RaggedArray(
            np.insert(strings.values, strings.offsets[1:], 0),
            strings.offsets + np.arange(len(strings) + 1),
        )
        suffixes = _build_suffix_array(text)
        preceding = np.roll(text.values, 1).astype(np.int16)
        preceding[text.offsets[:-1]] = TERMINATOR
        bwt = preceding[suffixes]
        is_run_start = changes(bwt) | (bwt == TERMINATOR)
        run_starts = np.flatnonzero(is_run_start)
        lengths = np.add.reduceat(counts[text.rows()[suffixes]], run_starts)
        return cls(
            text,
            bwt[run_starts],
            lengths,
            suffixes[run_starts],
            suffixes[np.roll(is_run_start, -1)],
        )

    def matching_statistics(self) -> RaggedArray:
        """Return the length of the longest repeated substring starting at each position of ``text``.

        A suffix's longest match is adjacent to it in sorted order. Within a run, both adjacent matches extend
        one byte to the left, so a left-maximal match starts at a run boundary, where both suffixes are sampled.
        One scan over the text propagates these matches forward, one byte shorter at each position.
        """
        remaining = _bytes_to_terminator(self.text)
        prev_suffixes = self.last_samples[:-1]
        next_suffixes = self.first_samples[1:]
        lcp = _common_prefix_lengths(
            self.text.values,
            prev_suffixes,
            next_suffixes,
            np.minimum(remaining[prev_suffixes], remaining[next_suffixes]),
        )
        positions = np.arange(len(remaining), dtype=np.int32)
        match_ends = positions.copy()
        match_ends[prev_suffixes] = prev_suffixes + lcp
        match_ends[next_suffixes] = np.maximum(
            match_ends[next_suffixes], next_suffixes + lcp
        )
        # A terminator run longer than 1 marks the start of a fully duplicated string.
        duplicate_starts = self.first_samples[
            (self.heads == TERMINATOR) & (self.lengths > 1)
        ]
        match_ends[duplicate_starts] = duplicate_starts + remaining[duplicate_starts]
        return RaggedArray(
            np.maximum.accumulate(match_ends) - positions, self.text.offsets
        )


def _bytes_to_terminator(text: RaggedArray) -> np.ndarray:
    """Return the distance in bytes from each position to its string's terminator."""
    return (
        np.repeat(text.offsets[1:] - 1, text.lengths) - np.arange(len(text.values))
    ).astype(np.int32)


def _build_suffix_array(text: RaggedArray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. Terminators sort by position."""
    size = len(text.values)
    remaining = _bytes_to_terminator(text)
    prefix_lengths = np.minimum(remaining, _PREFIX_BYTES).astype(np.uint64)
    prefixes = sliding_uint64_view(text.values)[:size] & (
        np.uint64(1) << prefix_lengths * np.uint64(8)
    ) - np.uint64(1)
    keys = prefixes.byteswap() | prefix_lengths

    suffixes = np.arange(size, dtype=np.int32)
    rank = np.empty(size, np.int32)
    rows, span = suffixes.copy(), _PREFIX_BYTES
    while len(rows):
        order = np.argsort(keys)
        tied = suffixes[rows] = suffixes[rows][order]
        is_group_start = changes(keys[order])
        rank[tied] = np.maximum.accumulate(np.where(is_group_start, rows, 0))
        still_tied = ~(is_group_start & np.roll(is_group_start, -1))
        rows, tied = rows[still_tied], tied[still_tied]
        secondary_keys = np.where(
            remaining[tied] >= span,
            size + rank[np.minimum(tied + span, size - 1)],
            tied,
        )
        keys = rank[tied].astype(np.int64) * (2 * size) + secondary_keys
        span = 2 * span
    return suffixes


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    chunks = sliding_uint64_view(data)
    lcp = np.zeros(len(left), np.int32)
    active_pairs, offset = np.arange(len(left)), 0
    while len(active_pairs):
        diff_bits = (
            chunks[left[active_pairs] + offset] ^ chunks[right[active_pairs] + offset]
        )
        lcp[active_pairs] += (
            np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3
        )
        offset += 8
        active_pairs = active_pairs[(diff_bits == 0) & (limits[active_pairs] > offset)]
    return np.minimum(lcp, limits)
