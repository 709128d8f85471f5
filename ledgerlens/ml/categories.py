"""Frequency-ordered indexing of categorical features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.features import CATEGORICAL_FEATURES
from ledgerlens.functions.values import array_literal
from ledgerlens.operators.profile import compare_value_counts
from ledgerlens.primitives.joins import lookup_join
from ledgerlens.primitives.ordered import unpivot_features, running_sums
from ledgerlens.primitives.storage import materialize

# Features up to this cardinality are indexed with an inline expression; larger ones use a lookup join.
MAX_INLINE_VALUES = 256

INDEX_COLUMNS = {"feature": "string", "value": "string", "category_index": "int"}


def index_by_frequency(counts_df: DataFrame, count_col: str) -> DataFrame:
    """Add ``category_index`` and the feature's cardinality, ``categories``, to counts per ``feature`` and ``value``.

    The most frequent value gets index 0, with ties broken by code point order. Nulls and values with
    no occurrences in ``count_col`` share the first unused index.
    """
    flagged_df = counts_df.withColumn(
        "seen", (F.col("value").isNotNull() & (F.col(count_col) > 0)).cast("int")
    )
    ranked_df = running_sums(
        flagged_df, ["feature"], [-F.col(count_col), "value"], ["seen"]
    )
    index = F.when(F.col("seen") == 1, F.col("seen_so_far") - 1).otherwise(
        F.col("seen_in_all")
    )
    return ranked_df.select(
        *counts_df.columns,
        index.cast("int").alias("category_index"),
        F.col("seen_in_all").alias("categories"),
    )


def index_report(
    history_df: DataFrame,
    recent_df: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Return every value in either table, with its index fitted on the history and its row count in each table."""
    feature_cols = {name: name for name in features}
    counts_df = compare_value_counts(
        unpivot_features(history_df, feature_cols),
        unpivot_features(recent_df, feature_cols),
    )
    return index_by_frequency(counts_df, "history_rows").select(
        *INDEX_COLUMNS, "history_rows", "recent_rows"
    )


@dataclass(frozen=True)
class CategoryIndex:
    """A fitted category index. Small vocabularies are collected into lists; large ones stay in a DataFrame."""

    sizes: dict[str, int]
    inline: dict[str, list[str]]
    table: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] = CATEGORICAL_FEATURES,
        max_inline: int = MAX_INLINE_VALUES,
    ) -> Self:
        values_df = unpivot_features(df, {name: name for name in features}).where(
            F.col("value").isNotNull()
        )
        index_df = index_by_frequency(
            values_df.groupBy("feature", "value").count(), "count"
        )
        is_inline = F.col("categories") <= max_inline
        # For a large vocabulary, collect only the first row to get its size.
        index_rows = index_df.where(
            is_inline | (F.col("category_index") == 0)
        ).collect()
        index_rows.sort(key=lambda row: row.category_index)
        sizes = dict.fromkeys(features, 0) | {
            row.feature: row.categories for row in index_rows
        }
        inline = {
            name: [row.value for row in index_rows if row.feature == name]
            for name in features
            if sizes[name] <= max_inline
        }
        lookup_df = (
            None
            if len(inline) == len(sizes)
            else materialize(index_df.where(~is_inline).select(*INDEX_COLUMNS))
        )
        return cls(sizes, inline, lookup_df)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_idx`` for each feature, keeping rows with null or unseen values."""
        for name in self.sizes:
            if name not in self.inline:
                lookup_df = self.table.where(F.col("feature") == name)
                lookup_df = lookup_df.select(
                    F.col("value").alias(name),
                    F.col("category_index").alias(f"{name}_idx"),
                )
                df = lookup_join(df, lookup_df, [name]).select(
                    *df.columns, f"{name}_idx"
                )
        return df.withColumns(self._indexes)

    @cached_property
    def _indexes(self) -> dict[str, Column]:
        def build_index_expr(name: str, size: int) -> Column:
            if name not in self.inline:
                return F.coalesce(f"{name}_idx", F.lit(size))
            position = F.array_position(
                array_literal(self.inline[name], "string"), F.col(name)
            )
            # array_position is 1-based and returns 0 for a missing value, which wraps to the first unused index.
            return F.pmod(F.coalesce(position, F.lit(0)) - 1, F.lit(size + 1))

        return {
            f"{name}_idx": build_index_expr(name, size).cast("int")
            for name, size in self.sizes.items()
        }
