"""Risk features derived from a single transaction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import parse_date
from ledgerlens.functions.values import ColumnOrName, as_column

# Model inputs in feature vector order: numeric features first, then categorical.
NUMERIC_FEATURES = (
    "transaction_amount",
    "account_balance",
    "credit_score",
    "emi_amount",
    "transaction_hour",
    "has_loan",
    "amount_balance_ratio",
    "log_amount",
    "is_off_peak",
    "day_of_week",
    "month",
)
CATEGORICAL_FEATURES = (
    "account_type",
    "transaction_type",
    "merchant_category",
    "state",
    "channel",
    "kyc_status",
)
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Off-peak hours run from 23:00 through 05:59.
LAST_NIGHT_HOUR = 5
FIRST_LATE_HOUR = 23


def amount_balance_ratio(
    amount: ColumnOrName = "transaction_amount",
    balance: ColumnOrName = "account_balance",
) -> Column:
    """Return ``amount / (balance + 1)``, so the ratio is defined for a zero balance. Null if the balance is -1."""
    return F.try_divide(amount, as_column(balance) + 1)


def log_amount(amount: ColumnOrName = "transaction_amount") -> Column:
    """Return ``ln(1 + amount)`` to compress the long tail. Null for amounts of -1 or less."""
    return F.log1p(amount)


def is_off_peak(
    hour: ColumnOrName = "transaction_hour",
    last_night_hour: int = LAST_NIGHT_HOUR,
    first_late_hour: int = FIRST_LATE_HOUR,
) -> Column:
    """Return 1 outside daytime hours, else 0. A null hour is not off-peak."""
    is_daytime = as_column(hour).between(last_night_hour + 1, first_late_hour - 1)
    return F.coalesce(~is_daytime, F.lit(False)).cast("int")


def hour_band(hour: ColumnOrName = "transaction_hour") -> Column:
    """Bucket the hour into ``night``, ``day`` or ``late``. Return null for a null or out-of-range hour."""
    hour = as_column(hour)
    return (
        F.when(hour.between(0, LAST_NIGHT_HOUR), "night")
        .when(hour.between(LAST_NIGHT_HOUR + 1, FIRST_LATE_HOUR - 1), "day")
        .when(hour.between(FIRST_LATE_HOUR, 23), "late")
    )


def label(outcome: ColumnOrName = "is_fraud") -> Column:
    return as_column(outcome).cast("double")


def add_features(transactions_df: DataFrame) -> DataFrame:
    """Parse the transaction date and add the derived feature columns. Weekdays start at Sunday = 1.

    ``label`` is added only if ``is_fraud`` exists, so that column is not required for scoring.
    """
    derived_columns = {
        "day_of_week": F.dayofweek("transaction_date"),
        "month": F.month("transaction_date"),
        "amount_balance_ratio": amount_balance_ratio(),
        "log_amount": log_amount(),
        "is_off_peak": is_off_peak(),
    }
    if "is_fraud" in transactions_df.columns:
        derived_columns["label"] = label()
    return transactions_df.withColumn("transaction_date", parse_date()).withColumns(
        derived_columns
    )
