"""Cross-document passage deduplication with a count-min sketch prefilter.

1. Build a sketch of each block's word windows and merge the sketches. A window's minimum counter is
   an upper bound on its frequency, so a window whose minimum is 1 is guaranteed to be unique.
2. Group the remaining candidate windows by 128-bit fingerprint to find the first document containing each.
3. In each block, remove the windows that also occur in an earlier document.

The sketch has a fixed number of counters per corpus word, so its false positive rate is independent of corpus
size. It is never collected on one node: block sketches are sparse and are merged shard by shard.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ledgerlens.llm import tasks
from ledgerlens.llm.arrays import (
    RaggedArray,
    TokenizedTexts,
    combine,
    remove_spans,
    reduce_sliding_windows,
)
from ledgerlens.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from ledgerlens.llm.tally import KeyOccurrences, DistributedCounter

RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, text string"

_MAX_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    depth: int = 2,
    counters_per_word: float = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate passages. Return ``doc_id``, ``n_words``, ``n_removed`` words, removed byte ``spans`` and remaining ``text``.

    A word and its trailing whitespace are removed if it falls within ``window`` consecutive words that also occur
    in a document with a smaller id. Windows are matched by 128-bit fingerprint against the original input.
    Repeats within one document, or between rows with the same id, are kept. Null ids sort last, null texts
    are treated as empty, and texts shorter than the window are unchanged. Each input row yields one output row.

    The sketch has ``depth`` rows of ``counters_per_word`` counters per word. With the defaults, about 5% of
    unique windows reach the second pass. These settings do not affect the result. Each text must fit in
    task memory at about 40 times its size.
    """
    if window < 1 or depth < 1:
        raise ValueError("the window and the depth must be at least 1")
    blocks = BlockedCorpus.store(docs, block_bytes)
    width = max(1, int(blocks.n_words * counters_per_word))
    sketch = DistributedCounter("sketch", depth * blocks.n_words, space=depth * width)
    passes = _DedupPasses(
        window, depth, width, sketch, DistributedCounter("windows", blocks.n_words)
    )

    sketch_counts_df = sketch.take(
        blocks, lambda block: passes.cells(_Windows.of(block, window))
    )
    first_docs_df = passes.exact.take(
        blocks,
        lambda block: passes.suspects(block, _Windows.of(block, window))[1],
        sketch_counts_df,
    )
    return blocks.map(
        passes.cut, RESULT_SCHEMA, sketch_counts_df.unionByName(first_docs_df)
    )


@dataclass(frozen=True)
class _Windows:
    words: TokenizedTexts
    starts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, block: Block, window: int) -> "_Windows":
        words = TokenizedTexts.of(block.texts)
        starts = words.windows(window)
        return cls(
            words, starts, reduce_sliding_windows(words.hashes(), window)[starts]
        )


@dataclass(frozen=True)
class _DedupPasses:
    window: int
    depth: int
    width: int
    sketch: DistributedCounter
    exact: DistributedCounter

    def cells(self, windows: _Windows) -> KeyOccurrences:
        """Return each window's counter index in every sketch row, in row-major order."""
        width = np.uint64(self.width)
        rows = np.arange(self.depth, dtype=np.uint64)
        return KeyOccurrences(
            np.concatenate(
                [combine(windows.hashes, row) % width + row * width for row in rows]
            )
        )

    def suspects(
        self, block: Block, windows: _Windows
    ) -> tuple[np.ndarray, KeyOccurrences]:
        """Return the start word indices, fingerprints and document ids of the sketch's candidate duplicate windows."""
        estimates = (
            self.sketch.totals(block, self.cells(windows))
            .count.reshape(self.depth, -1)
            .min(axis=0)
        )
        is_candidate = estimates > 1
        starts = windows.starts[is_candidate]
        secondary_hashes = reduce_sliding_windows(
            windows.words.hashes(lane=1), self.window
        )[starts]
        doc_ids = block.doc_ids.fill_null(_MAX_ID).to_numpy()[
            windows.words.starts.row_at(starts)
        ]
        return starts, KeyOccurrences(
            windows.hashes[is_candidate], secondary_hashes, doc_ids
        )

    def cut(self, block: Block) -> tasks.Columns:
        windows = _Windows.of(block, self.window)
        starts, keys = self.suspects(block, windows)
        duplicate_starts = starts[self.exact.totals(block, keys).least < keys.value]

        word_starts = windows.words.starts
        coverage_deltas = np.zeros(len(word_starts.values) + 1, np.int32)
        coverage_deltas[duplicate_starts] += 1
        coverage_deltas[duplicate_starts + self.window] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0
        removed_indices = np.flatnonzero(is_removed)
        next_word_starts = np.append(word_starts.values, len(block.texts.values))[
            removed_indices + 1
        ]
        ends = np.minimum(
            next_word_starts,
            block.texts.offsets[word_starts.row_at(removed_indices) + 1],
        )
        deduped_texts, spans = remove_spans(
            block.texts, word_starts.values[removed_indices], ends
        )
        return {
            "doc_id": block.doc_ids,
            "n_words": word_starts.lengths,
            "n_removed": RaggedArray(is_removed, word_starts.offsets).sums(),
            "spans": spans,
            "text": deduped_texts,
        }
