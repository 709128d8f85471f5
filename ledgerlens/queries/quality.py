"""Data quality checks for the transaction table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.calendar import parse_date
from ledgerlens.operators import profile, quality
from ledgerlens.plans import monitoring
from ledgerlens.primitives.storage import join, scratch_path
from ledgerlens.sources.tables import load


def quality_rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the six standard rules and the number that passed."""
    return quality.suite_report(load(spark, data_dir, "bank_transactions"))


def quality_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the six standard rules per day, to identify when a data quality issue began."""
    transactions_df = load(spark, data_dir, "bank_transactions").withColumn(
        "transaction_date", parse_date()
    )
    return quality.check(transactions_df, by=["transaction_date"])


def quality_rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules in the ``quality_rules`` table, where rules can be added without code changes."""
    return quality.check_catalog(
        load(spark, data_dir, "bank_transactions"),
        load(spark, data_dir, "quality_rules"),
    )


def quarantine_invalid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate valid from invalid rows and return the invalid rows with their failed rules."""
    output_dir = scratch_path(spark, "quarantine")
    transactions_df = load(spark, data_dir, "bank_transactions")
    invalid_df = monitoring.quarantine(
        transactions_df, join(output_dir, "clean"), join(output_dir, "invalid")
    )
    checked_columns = (
        "transaction_amount",
        "credit_score",
        "channel",
        "transaction_hour",
    )
    return invalid_df.select(
        "transaction_id", "customer_id", *checked_columns, "failed_rules"
    )


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transaction IDs, distinguishing exact duplicates from conflicting rows."""
    return quality.explain_duplicates(load(spark, data_dir, "bank_transactions"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's missing and distinct counts, numeric range and maximum string length."""
    return profile.profile_columns(load(spark, data_dir, "bank_transactions"))
