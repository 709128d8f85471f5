"""Exact grouping of documents by the Jaccard similarity of their word shingles, with prefix filtering.

Uses the PPJoin+ filters (Xiao, Wang, Lin and Yu, WWW 2008). With shingles sorted by ascending frequency,
two similar sets must share a prefix token, so only prefixes are joined. Length, position and suffix
bitmap filters prune matches within the join, before any full set is shuffled. The full suffix filter then
prunes the candidate pairs, and each remaining pair is verified once.

Three optimizations keep the cost proportional to the corpus size without affecting recall:

- Identical texts are deduplicated before shingles are counted.
- A shingle that occurs once cannot match. Most documents have only such shingles in their prefix, and
  are pruned locally within their block.
- The join runs in two passes. The first compares each prefix shingle's documents with a single leader.
  The second compares them with each other, unless both are already in the shingle's largest component,
  so a large cluster of near-duplicates is never expanded into all of its pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import tasks
from ledgerlens.llm.arrays import (
    RaggedArray,
    TokenizedTexts,
    changes,
    combine,
    lower_ascii,
    concat_ranges,
    hash_rows,
    reduce_sliding_windows,
)
from ledgerlens.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from ledgerlens.llm.components import connected_components, with_component_ids
from ledgerlens.llm.tally import KeyOccurrences, DistributedCounter
from ledgerlens.primitives.joins import lookup_join
from ledgerlens.primitives.storage import materialize

# A token packs a shingle's hash into the low bits and its rarity, ceil(2 * log2(document frequency)), above it.
_HASH_BITS = 57
_MAX_RARITY = 63
# Hash buckets per word for counting shingles. A collision only slightly overestimates a shingle's frequency.
_CELLS_PER_WORD = 32
_POSTINGS_PER_TASK = 1024
_SUFFIX_PARTS = 16
# Width of the summary bitmap: one parity bit per hash bucket, set if the bucket holds an odd number of tokens.
_SUMMARY_BITS = 512

_SETS_SCHEMA = (
    "address bigint, doc_id bigint, original bigint, size bigint, shared bigint, tokens binary, "
    "prefix array<bigint>, summary array<bigint>"
)
_POSTING_COLUMNS = ("node", "size", "rest", "shared", "summary")


def find_similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group similar documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Each document is represented by its distinct shingles of ``shingle_words`` words, with A-Z lowercased; a
    shorter text forms one shingle. Two documents are linked if their Jaccard similarity is at least ``percent``.
    ``component_id`` is the smallest id in the connected component, and exactly one row per component is ``kept``.

    Null or blank text has an empty set and matches nothing. Duplicate rows are linked like any identical texts.
    ``component_id`` is null only if all ids in the component are null. Shingles are compared by 57-bit hashes.
    Each text must fit in a task's memory, where it takes about 40 times its size.
    """
    grouped = _group_similar_documents(
        BlockedCorpus.store(docs, block_bytes), shingle_words, percent
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows that :func:`find_similarity_groups` marks as ``kept``, with all their columns."""
    corpus = BlockedCorpus.store(docs, block_bytes, with_records=True)
    return corpus.without(
        _group_similar_documents(corpus, shingle_words, percent).where(~F.col("kept"))
    )


def _group_similar_documents(
    corpus: BlockedCorpus, shingle_words: int, percent: int
) -> DataFrame:
    if shingle_words < 1 or not 1 <= percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the percentage must be from 1 to 100"
        )
    shingle_counter = DistributedCounter(
        "shingles", corpus.n_words, space=max(2, corpus.n_words * _CELLS_PER_WORD)
    )
    shingler = _Shingler(
        shingle_words,
        percent,
        DistributedCounter("texts", corpus.n_rows),
        shingle_counter,
    )
    text_counts = shingler.texts.take(corpus, _text_keys)
    shingle_counts = shingle_counter.take(corpus, shingler.counted, text_counts)
    sets = materialize(
        corpus.map(
            shingler.ordered, _SETS_SCHEMA, text_counts.unionByName(shingle_counts)
        )
    )

    components = _find_similar_components(
        sets.where(F.size("prefix") > 0), percent
    ).withColumnRenamed("node", "original")
    rows = sets.select(
        "address", "doc_id", F.col("size").alias("n_shingles"), "original"
    )
    members = lookup_join(rows, components, ["original"])
    return with_component_ids(
        members.withColumn("root", F.coalesce("root", "original")).drop("original"),
        "doc_id",
    )


def _find_similar_components(sets: DataFrame, percent: int) -> DataFrame:
    """Return the components of the similarity graph, in the format of :func:`connected_components`."""
    prefixes = sets.select(
        F.col("address").alias("node"), "size", "shared", "prefix", "summary"
    )
    leader_pairs = materialize(_find_leader_candidates(prefixes, percent))
    components = connected_components(_verified(leader_pairs, sets, percent))

    prefixes_with_roots = prefixes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    remaining_pairs = materialize(
        _find_cross_component_candidates(
            materialize(prefixes_with_roots), percent
        ).join(leader_pairs, ["a", "b"], "anti")
    )
    if remaining_pairs.isEmpty():
        return components
    return connected_components(
        components.union(_verified(remaining_pairs, sets, percent))
    )


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Explode prefixes into one row per token. ``rest`` counts the set's remaining tokens, including that one."""
    exploded = prefixes.select("*", F.posexplode("prefix").alias("place", "token"))
    return exploded.withColumn("rest", F.col("shared") - F.col("place")).drop(
        "prefix", "place"
    )


def _is_in_index_prefix(percent: int) -> Column:
    """Test for the shorter index prefix, where the smaller set of a similar pair has their first common token."""
    return _can_reach_threshold(F.col("size"), F.col("size"), F.col("rest"), percent)


def _find_leader_candidates(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pair each posting with its token's leader: the set with the token earliest, and so the likeliest match."""
    postings = _build_postings(prefixes).withColumn("own", F.struct(*_POSTING_COLUMNS))
    leader = F.min_by("own", F.struct(-F.col("rest") / F.col("size"), "node")).alias(
        "leader"
    )
    leaders = postings.where(_is_in_index_prefix(percent)).groupBy("token").agg(leader)
    matches = _salted_token_join(postings, leaders, _posting_count_bound())
    return _filter_candidate_pairs(matches, F.col("own"), F.col("leader"), percent)


def _find_cross_component_candidates(prefixes: DataFrame, percent: int) -> DataFrame:
    """Find all candidate pairs that span two components, without self-joining a token's largest component."""
    postings = _build_postings(prefixes).withColumn(
        "indexed", _is_in_index_prefix(percent)
    )
    component_stats = postings.groupBy("token", "root").agg(
        F.count("*").alias("members"), F.max("indexed").alias("indexed")
    )
    token_stats = component_stats.groupBy("token").agg(
        F.max(F.struct("members", "root"))["root"].alias("largest"),
        F.sum("members").alias("postings"),
        ((F.count("*") > 1) & F.max("indexed")).alias("contested"),
    )
    candidate_postings = _salted_token_join(
        postings, token_stats.where("contested"), _posting_count_bound()
    )
    posting = F.struct(*_POSTING_COLUMNS, "root")
    is_outside_largest = (F.col("root") != F.col("largest")).alias("outside")
    candidate_postings = materialize(
        candidate_postings.select(
            "token",
            "postings",
            "indexed",
            "node",
            posting.alias("one"),
            is_outside_largest,
        )
    )

    # A posting outside the largest component probes its token's indexed postings, or all of them if it is indexed too.
    probe_key = F.explode(
        F.array_distinct(F.array(F.lit(True), ~F.col("indexed")))
    ).alias("indexed")
    probes = candidate_postings.where("outside").select(
        "token", "postings", F.col("one").alias("other"), probe_key
    )
    matches = _salted_token_join(
        candidate_postings, probes, F.col("postings"), ["token", "indexed"]
    )
    left, right = F.col("one"), F.col("other")
    return _filter_candidate_pairs(
        matches.where(left["root"] != right["root"]), left, right, percent
    )


def _posting_count_bound() -> Column:
    """Return an upper bound on a token's posting count, decoded from its rarity bits."""
    return F.pow(F.lit(2.0), F.shiftright("token", _HASH_BITS) / 2)


def _salted_token_join(
    postings: DataFrame,
    small_df: DataFrame,
    posting_count: Column,
    join_keys: Sequence[str] = ("token",),
) -> DataFrame:
    """Join on the token, salting skewed tokens by ``posting_count`` and replicating ``small_df`` for each salt."""
    n_salts = F.ceil(posting_count / _POSTINGS_PER_TASK)
    salted = postings.withColumn("salt", F.pmod(F.xxhash64("node"), n_salts))
    replicated = small_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("bigint"), n_salts - 1))
    )
    return salted.join(replicated, [*join_keys, "salt"])


def _can_reach_threshold(
    size: Column, other_size: Column, overlap: Column, percent: int
) -> Column:
    return overlap * (100 + percent) >= (size + other_size) * percent


def _filter_candidate_pairs(
    matches: DataFrame, left: Column, right: Column, percent: int
) -> DataFrame:
    """Return the distinct pairs among token matches that pass the length, position and bitmap filters."""
    passes_length = 100 * F.least(left["size"], right["size"]) >= percent * F.greatest(
        left["size"], right["size"]
    )
    passes_position = _can_reach_threshold(
        left["size"], right["size"], F.least(left["rest"], right["rest"]), percent
    )
    # Each bit that differs between the bitmaps implies a token present in only one of the sets.
    xor_words = [
        left["summary"][word].bitwiseXOR(right["summary"][word])
        for word in range(_SUMMARY_BITS // 64)
    ]
    max_overlap = F.shiftright(
        left["shared"] + right["shared"] - sum(map(F.bit_count, xor_words)), 1
    )
    passes_bitmap = _can_reach_threshold(
        left["size"], right["size"], max_overlap, percent
    )
    pair = F.least(left["node"], right["node"]).alias("a"), F.greatest(
        left["node"], right["node"]
    ).alias("b")
    return (
        matches.where(
            (left["node"] != right["node"])
            & passes_length
            & passes_position
            & passes_bitmap
        )
        .select(*pair)
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    def select_tokens(side: str) -> DataFrame:
        return sets.select(
            F.col("address").alias(side), F.col("tokens").alias(f"{side}_tokens")
        )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in batches:
            a, b = (
                RaggedArray.from_binary(batch[name], np.int64)
                for name in ("a_tokens", "b_tokens")
            )
            similar = pa.array(
                [is_similar(a[i], b[i], percent) for i in range(len(batch))], pa.bool_()
            )
            yield {"a": batch["a"].filter(similar), "b": batch["b"].filter(similar)}

    pairs_with_tokens = lookup_join(
        lookup_join(pairs, select_tokens("a"), ["a"], "inner"),
        select_tokens("b"),
        ["b"],
        "inner",
        sample_from=pairs,
    )
    # Materialize, because a task with two Python steps needs two workers, and both stay alive indefinitely.
    return materialize(
        tasks.map_partitions(pairs_with_tokens, verify, "a bigint, b bigint")
    )


def is_similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Return whether two sorted sets have a Jaccard similarity of at least ``percent``.

    The prefixes are intersected first. The suffix filter then splits both suffixes at the same pivot tokens;
    each segment's overlap is bounded by its shorter side. The suffixes are intersected only if the pair can
    still reach the threshold.
    """
    required_overlap = -(-percent * (len(x) + len(y)) // (100 + percent))
    if required_overlap > min(len(x), len(y)):
        return False
    pivot = min(x[len(x) - required_overlap], y[len(y) - required_overlap])
    x_split = x.searchsorted(pivot, "right")
    y_split = y.searchsorted(pivot, "right")
    required_overlap -= _intersection_size(x[:x_split], y[:y_split])
    x, y = x[x_split:], y[y_split:]
    y_bounds = np.arange(_SUFFIX_PARTS + 1) * len(y) // _SUFFIX_PARTS
    if len(y):
        x_bounds = np.append(x.searchsorted(y[y_bounds[:-1]]), len(x))
        if np.minimum(np.diff(x_bounds), np.diff(y_bounds)).sum() < required_overlap:
            return False
    return _intersection_size(x, y) >= required_overlap


def _intersection_size(x: np.ndarray, y: np.ndarray) -> int:
    return int((y.take(y.searchsorted(x), mode="clip") == x).sum()) if len(y) else 0


def _text_keys(block: Block) -> KeyOccurrences:
    return KeyOccurrences(
        hash_rows(block.texts), hash_rows(block.texts, seed=1), block.addresses
    )


@dataclass(frozen=True)
class _Shingler:
    width: int
    percent: int
    texts: DistributedCounter
    frequencies: DistributedCounter

    def shingles(self, block: Block) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct shingle hashes and the address of the first row with the same text."""
        words = TokenizedTexts.of(lower_ascii(block.texts))
        hashes = words.hashes()
        lengths = words.starts.lengths
        # Zero-pad short texts so that they produce exactly one shingle.
        padding = np.where(lengths > 0, np.maximum(self.width - lengths, 0), 0)
        hashes = np.insert(hashes, np.repeat(words.starts.offsets[1:], padding), 0)
        padded = RaggedArray.from_lengths(hashes, lengths + padding)
        windows = combine(
            reduce_sliding_windows(hashes, self.width), np.uint64(0)
        ) >> np.uint64(64 - _HASH_BITS)
        counts = np.maximum(padded.lengths - self.width + 1, 0)
        sets = RaggedArray.from_lengths(
            windows[concat_ranges(padded.offsets[:-1], counts)], counts
        )
        for row in np.flatnonzero(counts > 1):
            sets[row].sort()
        is_first = changes(sets.rows(), sets.values)
        distinct = RaggedArray.from_lengths(
            sets.values[is_first], RaggedArray(is_first, sets.offsets).sums()
        )
        return distinct, self.texts.totals(block, _text_keys(block)).least

    def counted(self, block: Block) -> KeyOccurrences:
        sets, canonical_addresses = self.shingles(block)
        return self._cells(
            sets.take(np.flatnonzero(canonical_addresses == block.addresses))
        )

    def ordered(self, block: Block) -> tasks.Columns:
        """Return each row's set size, plus the sorted tokens and shared prefix tokens of rows that may have a match."""
        sets, canonical_addresses = self.shingles(block)
        canonical_rows = np.flatnonzero(canonical_addresses == block.addresses)
        canonical_sets = sets.take(canonical_rows)
        doc_freq = self.frequencies.totals(block, self._cells(canonical_sets)).count
        rarity = np.minimum(np.ceil(2 * np.log2(doc_freq)), _MAX_RARITY).astype(
            np.int64
        )
        tokens = RaggedArray(
            rarity << _HASH_BITS | canonical_sets.values.astype(np.int64),
            canonical_sets.offsets,
        )

        sizes = canonical_sets.lengths
        n_singletons = RaggedArray(doc_freq == 1, canonical_sets.offsets).sums()
        prefix_sizes = sizes + (-self.percent * sizes // 100) + 1
        token_bytes, prefixes, summaries = ([None] * len(sets) for _ in range(3))
        n_shared = np.zeros(len(sets), np.int64)
        n_shared[canonical_rows] = sizes - n_singletons
        for i in np.flatnonzero((n_singletons < prefix_sizes) & (sizes > 0)):
            sorted_tokens = np.sort(tokens[i])
            token_bytes[canonical_rows[i]], prefixes[canonical_rows[i]] = (
                sorted_tokens.tobytes(),
                sorted_tokens[n_singletons[i] : prefix_sizes[i]],
            )
            bucket_counts = np.bincount(
                sorted_tokens[n_singletons[i] :] % _SUMMARY_BITS,
                minlength=_SUMMARY_BITS,
            )
            summaries[canonical_rows[i]] = np.packbits(bucket_counts % 2).view(np.int64)
        return {
            "address": block.addresses,
            "doc_id": block.doc_ids,
            "original": np.where(
                sets.lengths > 0, canonical_addresses, block.addresses
            ),
            "size": sets.lengths,
            "shared": n_shared,
            "tokens": token_bytes,
            "prefix": prefixes,
            "summary": summaries,
        }

    def _cells(self, sets: RaggedArray) -> KeyOccurrences:
        return KeyOccurrences(sets.values % np.uint64(self.frequencies.space))
