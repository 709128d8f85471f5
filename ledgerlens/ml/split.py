"""Train/test splits and cross-validation folds for transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.features import add_features

SEED = 42
SPLIT_BUCKETS = 10_000


def prepare_labelled_rows(transactions: DataFrame) -> DataFrame:
    """Filter to transactions with a known outcome and add the feature columns and ``label``."""
    return add_features(transactions.where(F.col("is_fraud").isin(0, 1)))


def is_test_row(
    key: str = "transaction_id", test_fraction: float = 0.2, seed: int = SEED
) -> Column:
    """Return whether a row is in the test set, based only on a hash of its key. Null keys go to the training set.

    Unlike a random split, this does not depend on partitioning or retries, and duplicate
    transactions cannot leak between the training and test sets.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % SPLIT_BUCKETS
    return F.coalesce(
        bucket >= round(SPLIT_BUCKETS * (1 - test_fraction)), F.lit(False)
    )


def with_split(
    df: DataFrame,
    key: str = "transaction_id",
    test_fraction: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    return df.withColumn(
        "split",
        F.when(is_test_row(key, test_fraction, seed), "test").otherwise("train"),
    )


def train_and_test(
    df: DataFrame,
    key: str | None = "transaction_id",
    test_fraction: float = 0.2,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return (train, test). Without a ``key`` the split is random, and reproducible only with the same partitioning."""
    if key is None:
        train_df, test_df = df.randomSplit([1 - test_fraction, test_fraction], seed)
        return train_df, test_df
    is_test = is_test_row(key, test_fraction, seed)
    return df.where(~is_test), df.where(is_test)


def count_split_rows(split_df: DataFrame) -> dict[str, int]:
    """Count the rows in the ``train`` and ``test`` splits."""
    count_exprs = [
        F.count_if(F.col("split") == split).alias(split) for split in ("train", "test")
    ]
    return split_df.agg(*count_exprs).first().asDict()


def assign_fold(
    num_folds: int, key: str = "transaction_id", seed: int = SEED
) -> Column:
    """Return a fold index from 0 to ``num_folds - 1``. Rows with the same key get the same fold."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(num_folds))
