"""Report how many documents each filter removes, for every possible filter order.

A single scan computes a bitmask of the filters each document fails, and an aggregation counts documents
per mask. All metrics are derived from this small histogram. Filter subsets are enumerated in Gray-code
order, toggling one filter at a time: each mask tracks how many active filters it fails, and is subtracted
from or added back to the survivor count as that number leaves or reaches zero. Survivor counts are stored
for all subsets, so any step of any order is the difference between two of them.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import columns, tasks
from ledgerlens.primitives.joins import lookup_join
from ledgerlens.primitives.storage import materialize

# Predicate over a document's text and word array; true if the document fails the filter.
FilterRule = Callable[[Column, Column], Column]

# The output has one row per step of each filter order: 322,560 rows per group at this limit.
MAX_FILTERS = 8


def fewer_words_than(min_words: int) -> FilterRule:
    return lambda text, words: F.size(words) < min_words


def distinct_words_under(percent: int) -> FilterRule:
    return lambda text, words: _multiply_as_bigint(
        100, F.size(F.array_distinct(words))
    ) < _multiply_as_bigint(percent, F.size(words))


def capitals_over(percent: int) -> FilterRule:
    """Build a rule that rejects texts in which more than ``percent`` of the code points are A-Z."""
    return lambda text, words: _multiply_as_bigint(
        100, F.regexp_count(text, F.lit("[A-Z]"))
    ) > _multiply_as_bigint(percent, F.length(text))


def matches_pattern(pattern: str) -> FilterRule:
    return lambda text, words: text.rlike(pattern)


def audit_filters(
    docs: DataFrame,
    rules: Mapping[str, FilterRule],
    dedup_name: str | None = None,
    labels: DataFrame | None = None,
    by: str = "lang",
) -> DataFrame:
    """Return one row per group (``part``), ``filter_order`` and 1-based ``step``, including zero counts.

    Each filter has a single-character name. In addition to ``rules``, ``dedup_name`` enables an exact-duplicate
    filter, which rejects a row if one with a smaller id has the same text, in any group and even if that row
    is itself removed. The metrics are ``kept`` (remaining after the step), ``removed`` (dropped by the step),
    ``redundant`` (failing the filter but dropped earlier), ``unique_fails`` (failing only this filter) and
    ``shapley`` (the filter's removals summed over all orders). ``labels`` has ``doc_id`` and boolean columns;
    ``<label>_lost`` counts the documents with that label that the step removes.

    Null text is treated as empty, and a null in the ``by`` column maps to the group ''. Every row is counted,
    and rows sharing an id are not duplicates of each other. Null ids sort last and have no labels. An id has a
    label if it is true in any of its rows in ``labels``. Texts are compared by SHA-256. Empty input gives no rows.
    """
    filter_names = [*rules, *([dedup_name] if dedup_name else [])]
    if (
        not 1 <= len(filter_names) <= MAX_FILTERS
        or len(set(filter_names)) < len(filter_names)
        or any(len(name) != 1 for name in filter_names)
    ):
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, each named by a character of its own"
        )
    doc_masks = compute_failure_masks(
        docs, list(rules.values()), dedup_name is not None, by
    )

    label_names = (
        [] if labels is None else [name for name in labels.columns if name != "doc_id"]
    )
    flag_cols = [f"mark_{i}" for i in range(len(label_names))]
    if flag_cols:
        label_aggs = [
            F.max(name).alias(flag_col)
            for name, flag_col in zip(label_names, flag_cols, strict=True)
        ]
        doc_masks = lookup_join(
            doc_masks,
            labels.groupBy(columns.doc_id().alias("doc_id")).agg(*label_aggs),
            ["doc_id"],
        )
    mask_counts = doc_masks.groupBy("part", "mask").agg(
        F.array(F.count("*"), *map(F.count_if, flag_cols)).alias("counts")
    )

    def build_group_report(rows: pa.Table) -> tasks.Columns:
        histogram = np.zeros((1 << len(filter_names), 1 + len(label_names)), np.int64)
        histogram[rows["mask"].to_numpy()] = rows["counts"].to_pylist()
        steps = _build_step_columns(
            count_survivors_by_subset(histogram), filter_names, label_names
        )
        return {"part": pa.repeat(rows["part"][0], len(steps["step"])), **steps}

    metric_cols = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *(f"{name}_lost" for name in label_names),
        "shapley",
    ]
    schema = ", ".join(
        [
            "part string, filter_order string, step int",
            *(f"`{name}` bigint" for name in metric_cols),
        ]
    )
    return tasks.map_groups(mask_counts, "part", build_group_report, schema)


def compute_failure_masks(
    docs: DataFrame,
    rules: Sequence[FilterRule],
    flag_duplicates: bool = False,
    by: str = "lang",
) -> DataFrame:
    """Return ``doc_id``, ``part`` and ``mask`` per row. Bit ``i`` means rule ``i`` failed; the next bit flags duplicates."""
    group_col = F.coalesce(F.col(by).cast("string"), F.lit("")).alias("part")
    texts = docs.select(
        columns.doc_id().alias("doc_id"), group_col, columns.text().alias("text")
    )
    tokenized = texts.withColumn(
        "words", F.regexp_extract_all("text", F.lit(columns.WORD_PATTERN), 0)
    )
    mask = sum(
        (
            _bit_flag(rule(F.col("text"), F.col("words")), i)
            for i, rule in enumerate(rules)
        ),
        F.lit(0),
    )
    if not flag_duplicates:
        return tokenized.select("doc_id", "part", mask.alias("mask"))

    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    doc_masks = materialize(
        tokenized.select("doc_id", "part", mask.alias("mask"), digest)
    )
    digest_stats = doc_masks.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("rows")
    )
    duplicate_digests = materialize(digest_stats.where(F.col("rows") > 1).drop("rows"))
    is_duplicate = F.coalesce(
        F.col("first") < F.col("doc_id"), F.col("first").isNotNull()
    )
    combined_mask = (F.col("mask") + _bit_flag(is_duplicate, len(rules))).alias("mask")
    return lookup_join(doc_masks, duplicate_digests, ["digest"]).select(
        "doc_id", "part", combined_mask
    )


def count_survivors_by_subset(histogram: np.ndarray) -> np.ndarray:
    """Count the documents that pass each subset of filters, given the counts per failure mask."""
    masks = np.arange(len(histogram))
    failures = np.zeros(len(histogram), np.int8)
    survivors = histogram.sum(axis=0)
    survivors_by_subset = np.empty_like(histogram)
    active_filters = 0
    survivors_by_subset[active_filters] = survivors
    for i in range(1, len(histogram)):
        # The reflected Gray code toggles the lowest set bit of the iteration index.
        toggled_bit = i & -i
        active_filters ^= toggled_bit
        affected = masks & toggled_bit > 0
        if active_filters & toggled_bit:
            survivors -= histogram[affected & (failures == 0)].sum(axis=0)
            failures += affected
        else:
            failures -= affected
            survivors += histogram[affected & (failures == 0)].sum(axis=0)
        survivors_by_subset[active_filters] = survivors
    return survivors_by_subset


def _build_step_columns(
    survivors_by_subset: np.ndarray,
    filter_names: Sequence[str],
    label_names: Sequence[str],
) -> dict:
    orders = np.array(list(permutations(range(len(filter_names)))))
    filter_indices = orders.ravel()
    filter_bit = 1 << filter_indices
    applied_mask = np.cumsum(1 << orders, axis=1).ravel()
    lost = (
        survivors_by_subset[applied_mask - filter_bit]
        - survivors_by_subset[applied_mask]
    )
    doc_counts = survivors_by_subset[:, 0]
    removed = lost[:, 0]
    full_mask = len(survivors_by_subset) - 1
    total_removed = np.array(
        [removed[filter_indices == i].sum() for i in range(len(filter_names))]
    )
    return {
        "filter_order": [
            "".join(order) for order in permutations(filter_names) for _ in filter_names
        ],
        "step": np.tile(
            np.arange(1, len(filter_names) + 1, dtype=np.int32),
            math.factorial(len(filter_names)),
        ),
        "kept": doc_counts[applied_mask],
        "removed": removed,
        "redundant": doc_counts[0] - doc_counts[filter_bit] - removed,
        "unique_fails": doc_counts[full_mask - filter_bit] - doc_counts[full_mask],
        **{f"{name}_lost": lost[:, i] for i, name in enumerate(label_names, 1)},
        "shapley": total_removed[filter_indices],
    }


def _bit_flag(condition: Column, bit_index: int) -> Column:
    return F.when(condition, 1 << bit_index).otherwise(0)


def _multiply_as_bigint(factor: int, count: Column) -> Column:
    return factor * count.cast("bigint")
