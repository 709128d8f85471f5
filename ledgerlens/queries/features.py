"""Feature engineering queries that turn transactions into training vectors."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    add_features,
)
from ledgerlens.ml import balance, preparation, split
from ledgerlens.ml.categories import CategoryIndex, index_report
from ledgerlens.operators import profile, rates
from ledgerlens.plans import modelling
from ledgerlens.primitives.storage import scratch_path
from ledgerlens.sources.tables import load

log = logging.getLogger(__name__)


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the calendar, ratio, log and off-peak features for each transaction."""
    return add_features(load(spark, data_dir, "bank_transactions")).select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "day_of_week",
        "month",
        "amount_balance_ratio",
        "log_amount",
        "is_off_peak",
        "label",
    )


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's per-class means and its correlation with the label."""
    return profile.label_correlation(
        split.prepare_labelled_rows(load(spark, data_dir, "bank_transactions")),
        NUMERIC_FEATURES,
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift from the training history to the live feed using the population stability index (PSI)."""
    history_df = load(spark, data_dir, "bank_transactions")
    feed_df = load(spark, data_dir, "transaction_feed")
    numeric_columns = ["transaction_amount", "account_balance", "credit_score"]
    return profile.population_stability(
        history_df, feed_df, CATEGORICAL_FEATURES, numeric_columns
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction to the training or test set using a deterministic 80/20 split."""
    split_df = split.with_split(load(spark, data_dir, "bank_transactions"))
    log.info(
        "%(train)d training rows, %(test)d test rows", split.count_split_rows(split_df)
    )
    return split_df.select("transaction_id", "customer_id", "is_fraud", "split")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and fraud rates per split, to check that unstratified splitting preserves the class ratio."""
    return rates.fraud_rates(
        split.with_split(load(spark, data_dir, "bank_transactions")), "split"
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's index as fitted on historical data, including values seen only in the feed."""
    history_df = load(spark, data_dir, "bank_transactions")
    feed_df = load(spark, data_dir, "transaction_feed")
    return index_report(history_df, feed_df).withColumnRenamed(
        "recent_rows", "feed_rows"
    )


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features with the approximate medians of the training set."""
    df = add_features(load(spark, data_dir, "bank_transactions")).select(
        "transaction_id", *NUMERIC_FEATURES
    )
    train_df, _ = split.train_and_test(df)
    return preparation.fill_missing(
        df,
        preparation.fit_medians(
            train_df, preparation.clean_numeric_columns(NUMERIC_FEATURES)
        ),
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble an unscaled feature vector per delivery, using category indexes fitted on historical data."""
    categories = CategoryIndex.fit(load(spark, data_dir, "bank_transactions"))
    feed_df = add_features(load(spark, data_dir, "transaction_feed"))
    return preparation.assemble(feed_df, categories).select(
        "delivery_id", "features_raw"
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the feed's numeric columns using the historical mean and standard deviation."""
    columns = [
        "transaction_amount",
        "account_balance",
        "credit_score",
        "emi_amount",
        "transaction_hour",
        "has_loan",
    ]
    scales = preparation.fit_scales(
        load(spark, data_dir, "bank_transactions"),
        preparation.clean_numeric_columns(columns),
    )
    return preparation.standardise(
        load(spark, data_dir, "transaction_feed"), scales
    ).select("delivery_id", *columns)


def prepared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feature vector for each labelled transaction, preprocessed with training set statistics."""
    return modelling.prepare_features(
        load(spark, data_dir, "bank_transactions"), scratch_path(spark, "preparation")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows with weights that balance the fraud and normal classes."""
    train_df, _ = split.train_and_test(
        split.prepare_labelled_rows(load(spark, data_dir, "bank_transactions"))
    )
    return balance.with_class_weights(
        train_df, *balance.count_rows_by_class(train_df)
    ).select("transaction_id", "label", "weight")


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SMOTE-balanced training set and return the synthetic fraud samples with their source rows."""
    balanced_df = modelling.write_balanced_set(
        load(spark, data_dir, "bank_transactions"), scratch_path(spark, "balanced")
    )
    return balanced_df.where(F.col("sample_no").isNotNull())
