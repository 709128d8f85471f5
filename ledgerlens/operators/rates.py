"""Fraud rate aggregations over transactions.

``total`` counts all rows, while rates are computed over labelled rows only. Null keys form their
own group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import parse_date
from ledgerlens.functions.features import hour_band
from ledgerlens.functions.values import (
    ColumnOrName,
    matching_condition_names,
    present,
    sum_or_zero,
)
from ledgerlens.primitives.layout import coalesce_for_sketch
from ledgerlens.primitives.ordered import unpivot_features, with_row_number
from ledgerlens.primitives.quantiles import (
    DECILES,
    RANK_ERROR,
    bin_number,
    exact_quantiles,
)
from ledgerlens.primitives.small import create_local_df

COUNTS = ("total", "fraud", "labelled")
RATE = "fraud_rate_pct"


def fraud_counts(label_col: ColumnOrName = "is_fraud") -> list[Column]:
    """Return the count aggregates used to compute fraud rates. Unlike rates, they are additive across groups."""
    return [
        F.count("*").alias("total"),
        sum_or_zero(label_col).alias("fraud"),
        F.count(label_col).alias("labelled"),
    ]


def rate_pct(
    fraud_count: ColumnOrName = "fraud", labelled_count: ColumnOrName = "labelled"
) -> Column:
    return F.try_divide(F.try_multiply(fraud_count, F.lit(100.0)), labelled_count)


def fraud_rates(transactions: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute ``total``, ``fraud``, ``labelled`` and ``fraud_rate_pct`` for each group."""
    return transactions.groupBy(*keys).agg(*fraud_counts()).withColumn(RATE, rate_pct())


def fraud_summary(transactions: DataFrame) -> DataFrame:
    """Return a single-row summary of the table. Unlabelled rows count as ``normal``."""
    return fraud_rates(transactions).select("total", "fraud", _normal_count(), RATE)


def ranked_fraud_rates(
    transactions: DataFrame, keys: Sequence[str] = ("channel",)
) -> DataFrame:
    """Rank all groups by fraud rate, with ``risk_rank`` 1 for the highest."""
    rates_df = fraud_rates(transactions, *keys).select(*keys, "total", RATE)
    ranked_df = with_row_number(rates_df, [], _risk_sort_order(keys), "risk_rank")
    return ranked_df.withColumn("risk_rank", F.col("risk_rank").cast("int"))


def top_risk_groups(
    transactions: DataFrame,
    keys: Sequence[str],
    top_n: int = 20,
    min_labelled: int = 20,
) -> DataFrame:
    """Return the ``top_n`` groups by fraud rate, requiring ``min_labelled`` labelled rows for a reliable rate."""
    sort_order = _risk_sort_order(keys)
    top_df = (
        fraud_rates(transactions, *keys)
        .where(F.col("labelled") >= min_labelled)
        .orderBy(*sort_order)
        .limit(top_n)
    )
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return top_df.select(
        rank.alias("risk_rank"), *keys, "total", "labelled", "fraud", RATE
    )


def analysis_report(transactions: DataFrame) -> DataFrame:
    """Build a fraud report with overall, channel and time-of-day sections in a single scan."""
    counts_df = transactions.groupBy("channel", hour_band().alias("hour_band")).agg(
        *fraud_counts()
    )
    buckets = {
        "overall": F.lit(None).cast("string"),
        "channel": "channel",
        "hour_band": "hour_band",
    }
    placeholder_df = create_local_df(
        transactions.sparkSession, [("overall",)], {"feature": "string"}
    )
    sections_df = unpivot_features(counts_df, buckets, keep=COUNTS).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    totals_df = sections_df.groupBy(
        F.col("feature").alias("section"), F.col("value").alias("bucket")
    ).agg(*_sum_counts())
    return totals_df.select(
        "section", "bucket", "total", "fraud", _normal_count(), rate_pct().alias(RATE)
    )


def rate_cube(
    transactions: DataFrame,
    keys: Sequence[str] = ("channel", "account_type", "kyc_status"),
) -> DataFrame:
    """Compute fraud rates for every subset of the keys. ``grouped_by`` distinguishes subtotals from null keys."""
    counts_df = transactions.groupBy(*keys).agg(*fraud_counts())
    grouped_by = F.array_join(
        matching_condition_names({key: F.grouping(key) == 0 for key in keys}), ","
    )
    cube_df = counts_df.cube(*keys).agg(grouped_by.alias("grouped_by"), *_sum_counts())
    return cube_df.select("grouped_by", *keys, "total", "fraud", rate_pct().alias(RATE))


def weekday_hour_grid(transactions: DataFrame) -> DataFrame:
    """Compute fraud rates for all 168 hours of the week, including empty ones. Weekdays start at Sunday = 1."""
    key_schema = {"day_of_week": "int", "transaction_hour": "int"}
    grid_df = create_local_df(
        transactions.sparkSession,
        [(day, hour) for day in range(1, 8) for hour in range(24)],
        key_schema,
    )
    counts_df = (
        transactions.where(F.col("transaction_hour").between(0, 23))
        .groupBy(F.dayofweek(parse_date()).alias("day_of_week"), "transaction_hour")
        .agg(*fraud_counts())
    )
    filled_df = grid_df.join(counts_df, list(key_schema), "left").fillna(
        0, list(COUNTS)
    )
    return filled_df.select(*key_schema, "total", "fraud", rate_pct().alias(RATE))


def daily_counts(transactions: DataFrame, key: str = "channel") -> DataFrame:
    return transactions.groupBy(parse_date().alias("transaction_date"), key).agg(
        *fraud_counts()
    )


def daily_trend(
    transactions: DataFrame, key: str = "channel", baseline_days: int = 28
) -> DataFrame:
    """Compute each day's fraud rate and the pooled rate over the preceding ``baseline_days`` calendar days.

    The window runs on pre-aggregated data, with one row per key and day.
    """
    daily_df = daily_counts(transactions, key).where(
        F.col("transaction_date").isNotNull()
    )
    baseline_window = (
        Window.partitionBy(key)
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline = rate_pct(
        F.sum("fraud").over(baseline_window), F.sum("labelled").over(baseline_window)
    )
    return daily_df.select(
        key,
        "transaction_date",
        "total",
        "fraud",
        rate_pct().alias(RATE),
        baseline.alias("baseline_rate_pct"),
    )


def rates_by_decile(transactions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute fraud rates by exact decile of each numeric feature. Ties share a decile; missing values get null."""
    feature_exprs = {name: present(F.col(name).cast("double")) for name in features}
    bin_edges = exact_quantiles(transactions, feature_exprs, DECILES)
    binned_exprs = {
        name: F.struct(
            value.alias("number"),
            (bin_number(value, bin_edges[name]) + 1).alias("decile"),
        )
        for name, value in feature_exprs.items()
    }
    return (
        unpivot_features(transactions, binned_exprs, keep=["is_fraud"])
        .groupBy("feature", F.col("value.decile").alias("decile"))
        .agg(
            F.min("value.number").alias("low"),
            F.max("value.number").alias("high"),
            *fraud_counts()
        )
        .select(
            "feature", "decile", "low", "high", "total", "fraud", rate_pct().alias(RATE)
        )
    )


def amount_quantiles(
    transactions: DataFrame, keys: Sequence[str] = ("channel", "is_fraud")
) -> DataFrame:
    """Approximate each group's p50, p90 and p99 amounts using sketches merged across partitions."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    approx_quantiles = F.percentile_approx(
        "transaction_amount", list(percentiles.values()), round(1 / RANK_ERROR)
    )
    quantiles_df = (
        coalesce_for_sketch(
            transactions.where(
                F.col("transaction_amount").isNotNull() & ~F.isnan("transaction_amount")
            )
        )
        .groupBy(*keys)
        .agg(F.count("*").alias("amounts"), approx_quantiles.alias("found"))
    )
    return quantiles_df.select(
        *keys,
        "amounts",
        *[F.col("found")[index].alias(name) for index, name in enumerate(percentiles)]
    )


def _risk_sort_order(keys: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions that put the highest rate first, break ties by key and put nulls last."""
    return [
        expr
        for value in (-F.col(RATE), *map(F.col, keys))
        for expr in (value.isNull(), value)
    ]


def _sum_counts() -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in COUNTS]


def _normal_count() -> Column:
    return (F.col("total") - F.col("fraud")).alias("normal")
