"""Customer-level transaction analytics. The data may be heavily skewed towards a single customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import (
    SECONDS_PER_DAY,
    timestamp_at_second,
    parse_date,
    parse_second_of_day,
)
from ledgerlens.functions.features import is_off_peak
from ledgerlens.functions.values import present, sum_or_zero
from ledgerlens.primitives.joins import lookup_join
from ledgerlens.primitives.storage import materialize

# 2^15 HyperLogLog registers estimate a distinct count with a standard error of about 0.6%.
SKETCH_REGISTERS_LOG2 = 15
SKETCH_MERGE_BUCKETS = 256


def fraud_profiles(transactions: DataFrame) -> DataFrame:
    """Summarise each customer's activity, confirmed fraud, active date range and most used channel."""
    is_fraud = F.col("is_fraud") == 1
    parsed_df = transactions.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "channel",
        parse_date().alias("day"),
        is_fraud.cast("int").alias("fraud"),
        is_off_peak().alias("off_peak"),
        F.when(is_fraud, F.abs(present("transaction_amount"))).alias("fraud_amount"),
    )
    sum_cols = ("fraud", "off_peak", "fraud_amount")
    grouping_sets = [["customer_id", "day"], ["customer_id", "channel"]]
    subtotals_df = parsed_df.groupingSets(
        grouping_sets, "customer_id", "day", "channel"
    ).agg(
        (F.grouping("day") == 1).alias("by_channel"),
        F.count("*").alias("total"),
        *[F.sum(name).alias(name) for name in sum_cols],
    )
    channel_sort_key = F.when(
        F.col("channel").isNotNull(), F.struct(-F.col("total"), "channel")
    )
    return subtotals_df.groupBy("customer_id").agg(
        *[
            sum_or_zero(F.when(F.col("by_channel"), F.col(name))).alias(name)
            for name in ("total", *sum_cols)
        ],
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count("day").alias("active_days"),
        F.min(channel_sort_key)["channel"].alias("main_channel"),
    )


def velocity(transactions: DataFrame) -> DataFrame:
    """Compute the customer's activity in the 24 hours strictly before each transaction.

    Rows without a customer or a valid date and time are dropped.
    """
    # Three branches read these columns. Materialize them to avoid reparsing in each branch and its filter.
    parsed_df = materialize(
        transactions.where(F.col("customer_id").isNotNull()).select(
            "transaction_id",
            "customer_id",
            parse_date().alias("day"),
            parse_second_of_day().alias("second"),
            present("transaction_amount").alias("amount"),
        )
    )
    valid_df = parsed_df.where(F.col("day").isNotNull() & F.col("second").isNotNull())
    join_keys = ["customer_id", "day", "second"]
    per_second_df = valid_df.groupBy(*join_keys).agg(
        F.count("*").alias("count"), F.max("amount").alias("amount")
    )
    activity_df = _rolling_24h_activity(per_second_df).join(
        _previous_active_day(per_second_df), ["customer_id", "day"]
    )
    seconds_since_previous = F.col("second") - F.coalesce(
        "previous_today", "previous_before_today"
    )
    return lookup_join(valid_df.drop("amount"), activity_df, join_keys, "inner").select(
        "transaction_id",
        "customer_id",
        timestamp_at_second("day", "second").alias("moment"),
        "count_24h",
        "max_amount_24h",
        seconds_since_previous.alias("seconds_since_previous"),
    )


def active_customers(transactions: DataFrame) -> DataFrame:
    """Estimate distinct active and defrauded customers per month and channel, with monthly totals.

    Monthly totals union the per-channel HLL sketches to avoid double counting. Sketches are merged
    in two stages, because a single task could not handle a sketch from every partition of a large table.
    """
    customer_hash = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    sketch_inputs = {
        "customers": customer_hash,
        "defrauded_customers": F.when(F.col("is_fraud") == 1, customer_hash),
    }
    month_start = F.trunc(parse_date(), "month").alias("month_start")
    merge_bucket = (F.spark_partition_id() % SKETCH_MERGE_BUCKETS).alias("share")
    sketches_df = (
        transactions.select("*", merge_bucket)
        .groupBy(month_start, "channel", "share")
        .agg(
            F.count("*").alias("total"),
            *[
                F.hll_sketch_agg(value, SKETCH_REGISTERS_LOG2).alias(name)
                for name, value in sketch_inputs.items()
            ],
        )
    )
    return (
        sketches_df.where(F.col("month_start").isNotNull())
        .groupingSets(
            [["month_start", "channel"], ["month_start"]], "month_start", "channel"
        )
        .agg(
            (F.grouping("channel") == 1).alias("all_channels"),
            F.sum("total").alias("total"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ],
        )
        .select("month_start", "all_channels", "channel", "total", *sketch_inputs)
    )


def _rolling_24h_activity(per_second_df: DataFrame) -> DataFrame:
    """Compute trailing 24-hour aggregates by combining today before each second with yesterday from that second on.

    Each row is replicated into the next day's window partition, which then holds at most two days
    of seconds. Two running aggregates replace a sliding window frame that would take quadratic time.
    """
    replicated_df = per_second_df.withColumn("days_ago", F.explode(F.lit([0, 1])))
    shifted_df = replicated_df.withColumn("day", F.date_add("day", "days_ago"))
    day_window = Window.partitionBy("customer_id", "day")
    earlier_window = day_window.orderBy("second").rangeBetween(
        Window.unboundedPreceding, -1
    )
    later_window = day_window.orderBy(F.desc("second")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def agg_today(agg_fn, name):
        return agg_fn(F.when(F.col("days_ago") == 0, F.col(name))).over(earlier_window)

    def agg_yesterday(agg_fn, name):
        return agg_fn(F.when(F.col("days_ago") == 1, F.col(name))).over(later_window)

    count_24h = F.coalesce(agg_today(F.sum, "count"), F.lit(0)) + F.coalesce(
        agg_yesterday(F.sum, "count"), F.lit(0)
    )
    windowed_df = shifted_df.select(
        "customer_id",
        "day",
        "second",
        "days_ago",
        count_24h.alias("count_24h"),
        F.greatest(agg_today(F.max, "amount"), agg_yesterday(F.max, "amount")).alias(
            "max_amount_24h"
        ),
        agg_today(F.max, "second").alias("previous_today"),
    )
    return windowed_df.where(F.col("days_ago") == 0).drop("days_ago")


def _previous_active_day(per_second_df: DataFrame) -> DataFrame:
    """Return each customer's last activity before each active day, as an offset in seconds from that day's start."""
    daily_df = per_second_df.groupBy("customer_id", "day").agg(
        F.max("second").alias("last_second")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    gap_days = F.datediff("day", F.lag("day").over(customer_window)).cast("bigint")
    previous_offset = (
        F.lag("last_second").over(customer_window) - gap_days * SECONDS_PER_DAY
    )
    return daily_df.select(
        "customer_id", "day", previous_offset.alias("previous_before_today")
    )
