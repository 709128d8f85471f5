"""Detect bursts of events using gap-based sessionization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import seconds_to_interval, epoch_seconds
from ledgerlens.primitives.joins import lookup_join
from ledgerlens.primitives.storage import materialize


def detect_bursts(
    events: DataFrame,
    key_col: str,
    time_col: str,
    item_col: str,
    gap_seconds: int,
    min_events: int = 1,
) -> DataFrame:
    """Return one row per burst: consecutive events with the same key, at most ``gap_seconds`` apart.

    The output columns are the key, ``started_at``, ``ended_at``, ``events`` and ``items``, the number of
    distinct non-null values of ``item_col``. Events with a null key or timestamp are dropped.

    Events are grouped into time buckets of ``gap_seconds``, so all events in a bucket belong to the same
    burst. The window that links buckets processes one row per bucket, regardless of key skew.
    """
    valid_events = events.where(
        F.col(key_col).isNotNull() & F.col(time_col).isNotNull()
    )
    bucketed_events = valid_events.select(
        key_col,
        time_col,
        item_col,
        F.floor(epoch_seconds(time_col) / gap_seconds).alias("slot"),
    )
    item_stats = materialize(
        bucketed_events.groupBy(key_col, "slot", item_col).agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            F.count("*").alias("events"),
        )
    )
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    bucket_stats = item_stats.groupBy(key_col, "slot").agg(
        *time_bounds, F.sum("events").alias("events")
    )

    bucket_window = Window.partitionBy(key_col).orderBy("slot")
    is_within_gap = F.col("started_at") <= F.lag("ended_at").over(
        bucket_window
    ) + seconds_to_interval(gap_seconds)
    with_burst_start = bucket_stats.withColumn(
        "opens", F.when(is_within_gap, None).otherwise(F.col("slot"))
    )
    with_burst_id = with_burst_start.withColumn(
        "burst", F.max("opens").over(bucket_window)
    )
    with_burst_size = with_burst_id.withColumn(
        "size", F.sum("events").over(Window.partitionBy(key_col, "burst"))
    )
    burst_buckets = with_burst_size.where(F.col("size") >= min_events).select(
        key_col, "slot", "burst"
    )

    return (
        lookup_join(item_stats, burst_buckets, [key_col, "slot"], "inner")
        .groupBy(key_col, "burst")
        .agg(
            *time_bounds,
            F.sum("events").alias("events"),
            F.count_distinct(item_col).alias("items")
        )
        .drop("burst")
    )
