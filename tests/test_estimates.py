"""Tests that approximate queries stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.features import NUMERIC_FEATURES
from ledgerlens.operators import metrics
from ledgerlens.operators.customers import active_customers
from ledgerlens.primitives.small import create_local_df
from ledgerlens.queries import analytics, features, scores, scores_sql
from ledgerlens.queries.common_sql import ROW_DATE, with_features
from tests.support import (
    assert_same_rows,
    is_held_out,
    pairwise_auc,
    collect_records,
    collect_rows,
    fetch_sql_records,
)

SCORE_SCHEMA = {"score": "double", "is_fraud": "int"}


@pytest.fixture(params=["sample_dir", "rough_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_missing(value):
    return value is None or math.isnan(value)


def is_within_quantile_tolerance(value, sorted_values, probability):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.001 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= probability * len(sorted_values)
        <= max_rank + tolerance
    )


def test_approx_amount_quantiles_are_within_tolerance(spark, data_dir):
    groups = fetch_sql_records(
        """SELECT channel, is_fraud, list(transaction_amount) AS amounts FROM bank_transactions
           WHERE NOT isnan(transaction_amount) GROUP BY 1, 2""",
        data_dir,
    )
    actual = {
        (row["channel"], row["is_fraud"]): row
        for row in collect_records(analytics.approx_amount_quantiles(spark, data_dir))
    }
    assert len(actual) == len(groups)
    for group in groups:
        row, amounts = actual[group["channel"], group["is_fraud"]], sorted(
            group["amounts"]
        )
        assert row["amounts"] == len(amounts)
        assert all(
            is_within_quantile_tolerance(row[f"p{pct}"], amounts, pct / 100)
            for pct in (50, 90, 99)
        )


def test_approx_distinct_customers_are_within_tolerance(spark, data_dir):
    counts_sql = """count(*) AS total, count(DISTINCT customer_id) AS customers,
                count(DISTINCT customer_id) FILTER (WHERE is_fraud = 1) AS defrauded_customers"""
    expected = fetch_sql_records(
        f"""WITH t AS (SELECT *, CAST(date_trunc('month', {ROW_DATE}) AS DATE) AS month_start FROM bank_transactions)
            SELECT month_start, false AS all_channels, channel, {counts_sql}
            FROM t WHERE month_start IS NOT NULL GROUP BY 1, 3
            UNION ALL SELECT month_start, true, NULL, {counts_sql} FROM t WHERE month_start IS NOT NULL GROUP BY 1""",
        data_dir,
    )
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(analytics.approx_distinct_customers(spark, data_dir))
    }
    assert len(actual) == len(expected)
    for row in expected:
        total, *estimates = actual[
            row["month_start"], row["all_channels"], row["channel"]
        ]
        assert total == row["total"]
        for estimate, exact_count in zip(
            estimates, (row["customers"], row["defrauded_customers"]), strict=True
        ):
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_approx_distinct_customers_at_high_cardinality(spark):
    df = spark.range(600_000).select(
        (F.col("id") % 400_000).cast("string").alias("customer_id"),
        F.lit("2024-05-05").alias("transaction_date"),
        (F.col("id") % 3).cast("string").alias("channel"),
        F.lit(0).alias("is_fraud"),
    )
    (month,) = collect_records(active_customers(df).where("all_channels"))
    assert (month["customers"], month["defrauded_customers"]) == (
        pytest.approx(400_000, rel=0.03),
        0,
    )


def test_binned_auc_is_within_tolerance(spark, data_dir):
    expected = {
        row["model_name"]: row
        for row in fetch_sql_records(scores_sql.EXACT_AUC, data_dir)
    }
    actual = {
        row["model_name"]: row
        for row in collect_records(scores.roc_auc_binned(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    for name, row in actual.items():
        assert row == pytest.approx(expected[name], abs=0.0012)


def test_binned_auc_with_skewed_and_tied_scores(spark):
    is_fraud = F.col("id") % 50 == 0
    score = F.when(F.col("id") % 3 == 0, 0.0).otherwise(
        F.pow(F.rand(1), F.when(is_fraud, 20).otherwise(60))
    )
    df = spark.range(400_000).select(
        score.alias("score"), is_fraud.cast("int").alias("is_fraud")
    )
    assert metrics.binned_auc(df, []).first().auc == pytest.approx(
        metrics.evaluate(df, []).first().auc, abs=0.0012
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)],
        [(0.3, 0), (0.3, 1), (0.3, 0)],
        [(0.9, 0), (0.2, 1), (0.9, 1)],
    ],
)
def test_exact_auc_matches_pairwise_auc(spark, rows):
    assert metrics.evaluate(
        create_local_df(spark, rows, SCORE_SCHEMA), []
    ).first().auc == pairwise_auc(*zip(*rows, strict=True))


def test_median_imputation(spark, data_dir):
    columns_sql = ", ".join(NUMERIC_FEATURES)
    rows = fetch_sql_records(
        f"SELECT transaction_id, {columns_sql} FROM {with_features('bank_transactions')}",
        data_dir,
    )
    actual = collect_records(features.median_impute(spark, data_dir))

    fill_values = {}
    for name in NUMERIC_FEATURES:
        imputed_values = {row[name] for row in actual if name in row["filled_columns"]}
        assert len(imputed_values) <= 1
        train_values = sorted(
            row[name]
            for row in rows
            if not is_held_out(row["transaction_id"]) and not is_missing(row[name])
        )
        for fill_value in imputed_values:
            closest = min(
                train_values, key=lambda value: abs(value - fill_value), default=0
            )
            assert fill_value == pytest.approx(closest) and (
                not train_values
                or is_within_quantile_tolerance(closest, train_values, 0.5)
            )
            fill_values[name] = fill_value

    def impute_row(row):
        missing_columns = [name for name in NUMERIC_FEATURES if is_missing(row[name])]
        return (
            *(row | {name: fill_values[name] for name in missing_columns}).values(),
            missing_columns,
        )

    assert_same_rows([tuple(row.values()) for row in actual], map(impute_row, rows))
