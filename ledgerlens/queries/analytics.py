"""Fraud analytics by segment, time and customer."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.features import hour_band
from ledgerlens.operators import customers, rates
from ledgerlens.plans import monitoring, upkeep
from ledgerlens.primitives.storage import scratch_path
from ledgerlens.schema import TRANSACTION_SCHEMA
from ledgerlens.sources.tables import load


def fraud_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment channels by fraud rate."""
    return rates.ranked_fraud_rates(load(spark, data_dir, "bank_transactions"))


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and fraudulent transactions."""
    return rates.fraud_summary(load(spark, data_dir, "bank_transactions"))


def fraud_rate_by_hour_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per hour band: night, day and late (the last hour of the day)."""
    return rates.fraud_rates(
        load(spark, data_dir, "bank_transactions"), hour_band().alias("hour_band")
    )


def fraud_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of overall totals and fraud rates by channel and by hour band."""
    return monitoring.publish_analysis(
        load(spark, data_dir, "bank_transactions"), scratch_path(spark, "analysis")
    )


def riskiest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 combinations of channel, merchant category and state by fraud rate."""
    return rates.top_risk_groups(
        load(spark, data_dir, "bank_transactions"),
        ["channel", "merchant_category", "state"],
    )


def fraud_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rates by channel, account type and KYC status, with all subtotals for drill-down."""
    return rates.rate_cube(load(spark, data_dir, "bank_transactions"))


def fraud_rate_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by day of week and hour."""
    return rates.weekday_hour_grid(load(spark, data_dir, "bank_transactions"))


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's daily fraud rate with its baseline over the preceding four weeks."""
    return rates.daily_trend(load(spark, data_dir, "bank_transactions"))


def fraud_rate_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per decile of amount, balance and credit score."""
    features = ["transaction_amount", "account_balance", "credit_score"]
    return rates.rates_by_decile(load(spark, data_dir, "bank_transactions"), features)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount quantiles for fraudulent and normal transactions in each channel."""
    return rates.amount_quantiles(load(spark, data_dir, "bank_transactions"))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active and defrauded customers per month and channel."""
    return customers.active_customers(load(spark, data_dir, "bank_transactions"))


def customer_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's activity and confirmed fraud for investigators."""
    return customers.fraud_profiles(load(spark, data_dir, "bank_transactions"))


def customer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the customer's activity in the preceding 24 hours, to detect rapid spending."""
    return customers.velocity(load(spark, data_dir, "bank_transactions"))


def feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected transactions into the stored transaction table and return it."""
    history = load(spark, data_dir, "bank_transactions")
    feed = load(spark, data_dir, "transaction_feed")
    return upkeep.merge_feed(history, feed, scratch_path(spark, "transactions")).select(
        *TRANSACTION_SCHEMA, "delivery_id"
    )


def incremental_channel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table of daily fraud rates per channel from history, then update it incrementally from the feed."""
    history = load(spark, data_dir, "bank_transactions")
    feed = load(spark, data_dir, "transaction_feed")
    return upkeep.update_channel_rates(
        history, feed, scratch_path(spark, "transactions"), scratch_path(spark, "rates")
    )
