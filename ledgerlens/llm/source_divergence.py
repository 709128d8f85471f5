"""Term distribution divergence between the sources of a language, and each source's most distinctive terms.

The metric is the triangular discrimination of two smoothed distributions, in integer arithmetic. Term counts
are pre-aggregated in each task before the shuffle. Each language's vocabulary is then split into shards and its
sources into tiles, which bounds the terms and sources per task. A task builds hash-consed segment trees for
one shard of a tile pair; Spark sums the partial divergences across shards for each source pair.

Term ids within a shard are ordered by frequency. The long tail of rare terms, whose counts are mostly 0 or 1
in any one source, is therefore contiguous and compresses to a few nodes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm import columns, tasks
from ledgerlens.llm.arrays import RaggedArray, changes, lower_ascii, find_run_bounds
from ledgerlens.llm.count_trees import CountTrees
from ledgerlens.primitives.joins import lookup_join
from ledgerlens.primitives.ordered import with_row_number
from ledgerlens.primitives.storage import materialize

# Fixed-point scale for probabilities, and the additive smoothing pseudocount for every term.
SCALE = 1_000_000_000
SMOOTHING = 2

SHARD_TERMS = 15_000
TILE_SOURCES = 32

_SLICE_BYTES = 4 << 20
_COUNTS_SCHEMA = "lang string, source string, term string, count bigint, docs bigint"
_PAIRS_SCHEMA = "lang string, source string, item string, value bigint"


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare sources within each language. Return ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Rows with ``part`` set to ``pair`` come from :meth:`TermCounts.divergences`, and ``term`` rows from
    :meth:`TermCounts.telling_terms`. Ranks start at 1, ordered by descending value and then the item's UTF-8 bytes.
    See :meth:`TermCounts.of` for the handling of nulls and duplicate rows.
    """
    counts = TermCounts.of(docs, min_docs)
    parts = {"pair": counts.divergences(), "term": counts.telling_terms(top)}
    pairs_df, terms_df = (
        df.withColumn("part", F.lit(part)) for part, df in parts.items()
    )
    return pairs_df.unionByName(terms_df).select(
        "lang", "source", "part", "item", "value", "rank"
    )


@dataclass(frozen=True)
class TermCounts:
    """Materialized term counts for each language's vocabulary.

    ``terms`` has ``lang``, ``source``, ``term``, its nonzero ``count`` in that source, and its ``lang_count``.
    ``groups`` has one row per ``lang`` and ``source`` with its ``total`` count. ``langs`` has one row per ``lang``
    with its ``lang_total``, ``vocabulary`` size and number of ``sources``.
    """

    terms: DataFrame
    groups: DataFrame
    langs: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, min_docs: int = 10) -> Self:
        """Count the terms that occur in at least ``min_docs`` documents of their language.

        A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A null ``text``, ``lang``
        or ``source`` is treated as an empty string. Ids are ignored, so duplicate rows count as separate documents.
        A source with no terms still forms a group, and an empty table has no groups. Each text must fit in task
        memory at about 20 times its size.
        """
        group_cols = [
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("lang", "source")
        ]
        partial_df = tasks.map_partitions(
            docs.select(*group_cols, columns.text().alias("text")),
            _count_terms,
            _COUNTS_SCHEMA,
        )
        sum_aggs = F.sum("count").alias("count"), F.sum("docs").alias("docs")
        counts_df = materialize(
            partial_df.groupBy("lang", "source", "term").agg(*sum_aggs), "zstd"
        )

        term_totals_df = counts_df.groupBy("lang", "term").agg(
            F.sum("count").alias("lang_count"), F.sum("docs").alias("docs")
        )
        vocab_df = materialize(
            term_totals_df.where(F.col("docs") >= min_docs).drop("docs"), "zstd"
        )
        # Each join key has at most one row per source, so this join is not skewed.
        terms_df = materialize(
            counts_df.drop("docs").join(vocab_df, ["lang", "term"]), "zstd"
        )

        source_counts_df = docs.select(
            *group_cols, F.lit(0).alias("count")
        ).unionByName(terms_df.select("lang", "source", "count"))
        groups_df = materialize(
            source_counts_df.groupBy("lang", "source").agg(
                F.sum("count").alias("total")
            )
        )
        combined_df = groups_df.select("lang", "total").unionByName(
            vocab_df.select("lang", "term"), allowMissingColumns=True
        )
        size_aggs = F.count("term").alias("vocabulary"), F.count("total").alias(
            "sources"
        )
        return cls(
            terms_df,
            groups_df,
            materialize(
                combined_df.groupBy("lang").agg(
                    F.sum("total").alias("lang_total"), *size_aggs
                )
            ),
        )

    def telling_terms(self, top: int = 10) -> DataFrame:
        """Return each source's ``top`` overrepresented terms relative to its language, as ``item``, ``value`` and ``rank``."""
        joined_df = lookup_join(
            self.terms,
            materialize(self._groups_with_langs()),
            ["lang", "source"],
            "inner",
        )
        probs_df = joined_df.withColumns(
            {
                "p": _scaled_ratio("count", "total"),
                "q": _scaled_ratio("lang_count", "lang_total"),
            }
        )
        value = F.expr("(p - q) * (p - q) div (p + q)").alias("value")
        overrepresented_df = probs_df.where("p > q").select(
            "lang", "source", F.col("term").alias("item"), value
        )
        # Spark applies the per-group limit within each task, before the shuffle.
        return _with_rank(overrepresented_df).where(F.col("rank") <= top)

    def divergences(
        self, shard_terms: int = SHARD_TERMS, tile_sources: int = TILE_SOURCES
    ) -> DataFrame:
        """Return each source's divergence (``value``) from every other source (``item``) in its language, with ``rank``.

        A term's probability in a group is ``p = 1 + SCALE * (count + SMOOTHING) div (total + SMOOTHING * vocabulary)``.
        The divergence sums ``(p - q)^2 div (p + q)`` over the vocabulary. It ranges from 0 to about twice ``SCALE``
        and is 0 for an empty vocabulary. The parameters bound the work per task and do not affect the result.
        """
        num_shards = F.greatest(F.ceil(F.col("vocabulary") / shard_terms), F.lit(1))
        tile = F.floor((F.col("number") - 1) / tile_sources)
        num_tiles = F.ceil(F.col("sources") / tile_sources)
        groups_df = with_row_number(
            self._groups_with_langs(), ["lang"], ["source"], "number"
        )
        smoothed_total = F.col("total") + SMOOTHING * F.col("vocabulary")
        groups_df = groups_df.withColumns(
            {
                "shards": num_shards,
                "tile": tile,
                "tiles": num_tiles,
                "mass": smoothed_total,
            }
        )
        groups_df = materialize(
            groups_df.select(
                "lang", "source", "number", "shards", "tile", "tiles", "mass"
            )
        )

        sharded_terms_df = lookup_join(
            self.terms, groups_df.drop("mass"), ["lang", "source"], "inner"
        )
        sharded_terms_df = sharded_terms_df.withColumn(
            "shard", F.pmod(F.xxhash64("term"), "shards")
        )
        shard_sizes_df = sharded_terms_df.groupBy("lang", "shard").agg(
            F.count_distinct("term").alias("width")
        )
        # Replicate each group to every shard, since smoothing gives even its absent terms a nonzero probability.
        group_shards_df = groups_df.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        )
        group_shards_df = group_shards_df.join(
            shard_sizes_df, ["lang", "shard"], "left"
        ).fillna(0, "width")
        cogroup_inputs = (
            _replicate_to_tile_pairs(
                group_shards_df, "lang", "source", "number", "tile", "mass", "width"
            ),
            _replicate_to_tile_pairs(
                sharded_terms_df.withColumnRenamed("number", "user"),
                "user",
                "term",
                "count",
                "lang_count",
            ),
        )
        partial_df = tasks.map_cogroups(
            *cogroup_inputs, "meeting", _compute_partial_divergences, _PAIRS_SCHEMA
        )
        return _with_rank(
            partial_df.groupBy("lang", "source", "item").agg(
                F.sum("value").alias("value")
            )
        )

    def _groups_with_langs(self) -> DataFrame:
        return lookup_join(self.groups, self.langs, ["lang"], "inner")


def _with_rank(rows: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(rank_window))


def _scaled_ratio(count_col: str, total_col: str) -> Column:
    """Return the smoothed fixed-point probability. Decimals avoid 64-bit overflow above about nine billion occurrences."""
    numerator = (F.col(count_col) + SMOOTHING).cast("decimal(19,0)") * SCALE
    return 1 + F.call_function(
        "div", numerator, F.col(total_col) + SMOOTHING * F.col("vocabulary")
    )


def _smoothed_probabilities(counts: np.ndarray, smoothed_total: int) -> np.ndarray:
    unique_counts, inverse = np.unique(counts, return_inverse=True)
    return np.array(
        [
            1 + SCALE * (count + SMOOTHING) // smoothed_total
            for count in unique_counts.tolist()
        ],
        np.int64,
    )[inverse]


def _replicate_to_tile_pairs(rows: DataFrame, *output_cols: str) -> DataFrame:
    """Replicate each row to every tile pair in its language that includes its tile, including the self-pair."""
    replicated_df = rows.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    cogroup_key = F.concat_ws(
        ":", "shard", F.least("tile", "other"), F.greatest("tile", "other"), "lang"
    )
    return replicated_df.select(cogroup_key.alias("meeting"), *output_cols).repartition(
        tasks.choose_task_count(rows), "meeting"
    )


def _compute_partial_divergences(roster: pa.Table, entries: pa.Table) -> tasks.Columns:
    """Compute one shard's partial divergences within a tile or between two tiles, emitting both directions."""
    roster = roster.sort_by("number")
    tiles = roster["tile"].to_numpy()
    smoothed_totals = roster["mass"].to_pylist()
    num_terms = roster["width"][0].as_py()
    left_groups = np.flatnonzero(tiles == tiles[0])
    right_groups = np.flatnonzero(tiles != tiles[0])
    pairs = np.array(
        list(
            product(left_groups, right_groups)
            if len(right_groups)
            else combinations(left_groups, 2)
        ),
        np.int64,
    ).reshape(-1, 2)

    def compute_divergence(trees: CountTrees, left: int, right: int) -> int:
        def score_terms(
            left_counts: np.ndarray, right_counts: np.ndarray
        ) -> np.ndarray:
            p = _smoothed_probabilities(left_counts, smoothed_totals[left])
            q = _smoothed_probabilities(right_counts, smoothed_totals[right])
            return (p - q) ** 2 // (p + q)

        return trees.total(left, right, score_terms)

    values = [0] * len(pairs)
    if num_terms and len(pairs):
        counts = np.zeros((len(roster), num_terms), np.int64)
        rows = np.searchsorted(roster["number"].to_numpy(), entries["user"].to_numpy())
        counts[rows, _assign_term_ids(entries)] = entries["count"].to_numpy()
        trees = CountTrees.of(counts)
        values = [compute_divergence(trees, *pair) for pair in pairs]
    return {
        "lang": pa.repeat(roster["lang"][0], 2 * len(pairs)),
        "source": roster["source"].take(pairs.T.ravel()),
        "item": roster["source"].take(pairs.T[::-1].ravel()),
        "value": values * 2,
    }


def _assign_term_ids(entries: pa.Table) -> np.ndarray:
    """Assign ids from 0 by descending frequency. Shard terms absent from these groups take the remaining ids."""
    terms, codes = RaggedArray.from_binary(entries["term"]).distinct()
    frequency = np.zeros(len(terms), np.int64)
    frequency[codes] = entries["lang_count"].to_numpy()
    return np.argsort(np.argsort(-frequency))[codes]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    for batch in batches:
        # Sort by group so that most terms repeat within a slice, which makes pre-aggregation effective.
        sorted_batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
        yield from map(
            _count_terms_in_batch,
            tasks.split_batch_by_bytes(sorted_batch, "text", _SLICE_BYTES),
        )


def _count_terms_in_batch(rows: pa.RecordBatch) -> tasks.Columns:
    """Compute term and document frequencies per group. ``rows`` must be sorted by group."""
    texts = lower_ascii(RaggedArray.from_binary(rows["text"]))
    is_letter = (texts.values - np.uint8(ord("a")) < 26) | (texts.values >= 0x80)
    starts, ends = find_run_bounds(is_letter, texts.offsets)
    terms, codes = RaggedArray.from_lengths(
        texts.values[is_letter], ends - starts
    ).distinct()
    codes_by_text = RaggedArray(codes, np.searchsorted(starts, texts.offsets))
    term_ids, row_ids = np.divmod(
        np.sort(codes.astype(np.int64) * len(rows) + codes_by_text.rows()), len(rows)
    )

    group_ids = np.cumsum(
        changes(
            *(
                pc.dictionary_encode(rows[name]).indices.to_numpy()
                for name in ("lang", "source")
            )
        )
    )
    run_starts = np.flatnonzero(changes(term_ids, group_ids[row_ids]))
    is_first_in_doc = RaggedArray(
        changes(term_ids, row_ids), np.append(run_starts, len(term_ids))
    )
    return {
        **{name: rows[name].take(row_ids[run_starts]) for name in ("lang", "source")},
        "term": terms.take(term_ids[run_starts]),
        "count": is_first_in_doc.lengths,
        "docs": is_first_in_doc.sums(),
    }
