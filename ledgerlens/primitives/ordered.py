"""Running totals, row numbers and latest records for groups of any size.

A window partitioned by model name or user sends an entire group to one task. To avoid that skew, rows are
range-partitioned on the group and sort keys together, so a large group spans many ranges. Range bounds are
sampled up front, so the rows are shuffled only once: each range evaluates its own window and then applies the
offset from the preceding ranges. Sort order is ascending, nulls first; negate a number to sort descending.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.values import ColumnOrName, as_column
from ledgerlens.primitives.counts import write_with_counts
from ledgerlens.primitives.layout import get_shuffle_partitions
from ledgerlens.primitives.storage import materialize

# Ranges are hash-partitioned across tasks, so several ranges per task help balance the load.
RANGES_PER_TASK = 4
MIN_RANGE_ROWS = 20_000
SAMPLES_PER_RANGE = 16


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Add the running sum ``<column>_so_far`` (current row included) and the group total ``<column>_in_all``.

    ``order_by`` should be unique within each group, and ``columns`` must not contain nulls.
    """
    return _accumulate(
        df,
        keys,
        order_by,
        columns,
        F.sum,
        lambda offset, local: F.coalesce(offset + local, local),
    )


def running_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], column: str
) -> DataFrame:
    """Add the running maximum ``<column>_so_far`` (current row included), ignoring nulls."""
    return _accumulate(df, keys, order_by, [column], F.max, F.greatest).drop(
        f"{column}_in_all"
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group."""
    numbered_df = running_sums(
        df.withColumn("_row", F.lit(1)), keys, order_by, ["_row"]
    )
    return numbered_df.select(*df.columns, F.col("_row_so_far").alias(output_col))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, using partial aggregation before the shuffle."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max_by(F.struct(*order_by, *other_cols), F.struct(*order_by)).alias(
        "_winner"
    )
    return df.groupBy(*keys).agg(latest).select(*keys, "_winner.*").select(*df.columns)


def unpivot_features(
    df: DataFrame, features: Mapping[str, ColumnOrName], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named expressions into ``feature`` and ``value`` rows, so a single scan covers all of them."""
    wide_df = df.select(
        *keep, *[as_column(expr).alias(name) for name, expr in features.items()]
    )
    return wide_df.unpivot(list(keep), list(features), "feature", "value")


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    materialized_df, counts = write_with_counts(df, materialize)
    ranged_df, has_multiple_ranges = _assign_ranges(
        materialized_df, counts["rows"], [*keys, *order_by]
    )
    # Wrap the keys in a struct to make the join null-safe.
    ranged_df = ranged_df.withColumn(
        "_group", F.struct(*keys) if keys else F.col("_range").isNotNull()
    )
    range_window = Window.partitionBy("_range", "_group")
    running_window = range_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_df = ranged_df.withColumns(
        {f"{name}_so_far": aggregate(name).over(running_window) for name in columns}
    )

    if not has_multiple_ranges:
        totals = {
            f"{name}_in_all": aggregate(name).over(range_window) for name in columns
        }
        return partial_df.withColumns(totals).drop("_range", "_group")

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_totals_df = ranged_df.groupBy("_range", "_group").agg(
        *[aggregate(name).alias(name) for name in columns]
    )
    offsets_df = range_totals_df.select(
        "_range",
        "_group",
        *[
            aggregate(name).over(preceding_window).alias(f"_{name}_carried")
            for name in columns
        ],
        *[
            aggregate(name).over(group_window).alias(f"{name}_in_all")
            for name in columns
        ],
    )
    return partial_df.join(offsets_df, ["_range", "_group"]).select(
        *df.columns,
        *[
            combine(F.col(f"_{name}_carried"), F.col(f"{name}_so_far")).alias(
                f"{name}_so_far"
            )
            for name in columns
        ],
        *[f"{name}_in_all" for name in columns],
    )


def _assign_ranges(
    df: DataFrame, row_count: int, order_by: Sequence[ColumnOrName]
) -> tuple[DataFrame, bool]:
    """Add a ``_range`` ID that is non-decreasing in sort order, and return whether there are multiple ranges."""
    spark = df.sparkSession
    coalesce_enabled = (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    )
    num_ranges = min(
        RANGES_PER_TASK * get_shuffle_partitions(spark),
        math.ceil(row_count / (MIN_RANGE_ROWS if coalesce_enabled else 1)),
    )
    if num_ranges <= 1:
        # The input is small enough to evaluate the window in one partition, without a shuffle.
        return df.coalesce(1).withColumn("_range", F.lit(0)), False

    sort_key = F.struct(
        *[as_column(expr).alias(f"by_{index}") for index, expr in enumerate(order_by)]
    )
    sample_df = df.sample(min(1.0, SAMPLES_PER_RANGE * num_ranges / row_count), seed=0)
    sorted_keys = F.array_sort(F.collect_list(sort_key))
    bounds_df = sample_df.agg(
        F.filter(
            sorted_keys, lambda _, i: i % SAMPLES_PER_RANGE == SAMPLES_PER_RANGE - 1
        )
    )
    local_bounds_df = spark.createDataFrame(bounds_df.toArrow(), bounds_df.schema)

    # Binary search over the bounds, with one step per bit of the range ID.
    ranged_df = df.withColumns({"_position": sort_key, "_range": F.lit(0)})
    for step in (1 << bit for bit in reversed(range(num_ranges.bit_length()))):
        exceeds_bound = F.get(
            local_bounds_df.scalar(), F.col("_range") + step - 1
        ) < F.col("_position")
        ranged_df = ranged_df.withColumn(
            "_range", F.col("_range") + F.when(exceeds_bound, step).otherwise(0)
        )
    return ranged_df.drop("_position"), True
