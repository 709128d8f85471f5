"""Tests that models train sequentially on large datasets, so only one training set is in memory at a time."""

import pytest
from pyspark.ml.classification import RandomForestClassifier

from ledgerlens.ml import experiments, models
from ledgerlens.ml.split import prepare_labelled_rows
from ledgerlens.primitives.small import create_local_df
from ledgerlens.schema import TRANSACTION_SCHEMA


@pytest.fixture
def transactions(spark, monkeypatch):
    """Return 60 synthetic transactions, with PARTITION_ROWS lowered so they exceed one partition per core."""
    monkeypatch.setattr(models, "PARTITION_ROWS", 4)
    rows = [
        {
            "transaction_id": str(n),
            "transaction_date": f"2024-{1 + n % 3 * 3}",
            "is_fraud": n % 2,
            "has_loan": n % 2,
        }
        for n in range(60)
    ]
    return create_local_df(spark, rows, TRANSACTION_SCHEMA)


@pytest.fixture
def others_running(monkeypatch):
    """Record the number of other fits in progress when each random forest fit starts."""
    active_fits = []
    concurrent_counts = []
    original_fit = RandomForestClassifier._fit

    def fit_spy(classifier, df):
        concurrent_counts.append(len(active_fits))
        active_fits.append(classifier)
        try:
            return original_fit(classifier, df)
        finally:
            active_fits.pop()

    monkeypatch.setattr(RandomForestClassifier, "_fit", fit_spy)
    return concurrent_counts


def test_tuning_fits_sequentially_on_large_datasets(transactions, others_running):
    experiments.tune_forest(
        prepare_labelled_rows(transactions),
        prepare_labelled_rows(transactions),
        trees=(2, 3),
        depths=(2,),
        folds=2,
    )
    assert others_running == [0] * 5


def test_quarterly_backtest_fits_sequentially_on_large_datasets(
    transactions, others_running
):
    experiments.backtest_by_quarter(prepare_labelled_rows(transactions))
    assert others_running == [0, 0]
