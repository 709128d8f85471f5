"""Tests against hand-computed results, to catch errors shared by the Spark code and the reference SQL."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import metrics, quality
from ledgerlens.operators.model_comparison import auc_differences, erfc
from ledgerlens.primitives.small import create_local_df
from ledgerlens.queries import access, analytics, features, models, scores
from ledgerlens.schema import (
    LANDED_RECORD_SCHEMA,
    SCORE_LOG_SCHEMA,
    QUALITY_RULE_SCHEMA,
)
from ledgerlens.streaming.ingest import summarize_ingestion
from tests.support import (
    assert_same_rows,
    evaluate_expression,
    is_held_out,
    collect_records,
    collect_rows,
    fetch_sql_records,
    write_tables,
)


def test_fraud_value_counts_each_transaction_once_at_max_finite_absolute_amount(
    spark, tmp_path
):
    amounts = [
        ("a", 10.0),
        ("a", -70.0),
        ("a", math.inf),
        ("b", 30.0),
        ("b", 30.0),
        ("c", math.nan),
        ("n", 500.0),
    ]
    score_entries = [
        # Transaction a uses its latest valid score; b's timestamp tie is broken by the higher score_id.
        *(
            ("m", 1, "a", 0.1, 1),
            ("m", 2, "a", 0.9, 1),
            ("m", 3, "a", 1.5, 1),
            ("m", 1, "b", 0.8, 1),
        ),
        *(
            ("m", 1, "b", 0.5, 1),
            ("m", 1, "c", 0.7, 1),
            ("m", 1, None, 0.7, 1),
            ("m", 1, "n", 0.9, 0),
        ),
        ("no fraud", 1, "n", 0.9, 0),
    ]
    columns = "model_name", "scored_at", "transaction_id", "score", "is_fraud"
    rows = [dict(zip(columns, row, strict=True)) for row in score_entries]
    data_dir = write_tables(
        tmp_path,
        bank_transactions=[
            {"transaction_id": txn_id, "transaction_amount": amount}
            for txn_id, amount in amounts
        ],
        score_log=[
            r | {"score_id": n, "scored_at": datetime(2024, 1, r["scored_at"])}
            for n, r in enumerate(rows)
        ],
    )
    assert sorted(collect_rows(scores.fraud_value_detected(spark, data_dir))) == [
        ("m", 3, 2, 2, 100.0, 70.0, 0.7),
        ("no fraud", 0, 0, 0, 0.0, 0.0, None),
    ]


def test_velocity_uses_trailing_24_hour_window(spark, tmp_path):
    event_times = [
        ("2024-03-01", "10:00:00"),
        ("2024-03-01", "10:00:30"),
        ("2024-03-02", "10:00:10"),
    ]
    rows = [
        {
            "transaction_id": f"T{n}",
            "customer_id": "c",
            "transaction_date": day,
            "transaction_time": time,
            "transaction_amount": 10.0**n,
        }
        for n, (day, time) in enumerate(event_times)
    ]
    result_df = analytics.customer_velocity(
        spark, write_tables(tmp_path, bank_transactions=rows)
    )
    assert sorted(collect_rows(result_df.drop("customer_id", "moment"))) == [
        ("T0", 0, None, None),
        ("T1", 1, 1.0, 30),
        ("T2", 1, 10.0, 86_380),
    ]


def test_population_stability_index(spark, tmp_path):
    history = [{"channel": channel} for channel in ("atm", "atm", "atm", "online")]
    feed = [
        {"delivery_id": n, "channel": channel}
        for n, channel in enumerate(("atm", None))
    ]
    result_df = features.feature_drift(
        spark, write_tables(tmp_path, bank_transactions=history, transaction_feed=feed)
    )
    psi = (
        -0.25 * math.log(0.5 / 0.75)
        - 0.2499 * math.log(0.0001 / 0.25)
        + 0.4999 * math.log(0.5 / 0.0001)
    )
    assert_same_rows(
        collect_rows(result_df.where("feature = 'channel'")), [("channel", 3, psi)]
    )


def test_deciles_have_equal_row_counts(spark, tmp_path):
    rows = [
        {"transaction_amount": float(n), "is_fraud": int(n > 17)} for n in range(1, 21)
    ]
    result_df = analytics.fraud_rate_by_decile(
        spark, write_tables(tmp_path, bank_transactions=rows)
    )
    deciles = sorted(
        collect_rows(result_df.where("feature = 'transaction_amount'").drop("feature"))
    )
    assert deciles[0] == (1, 1.0, 2.0, 2, 0, 0.0)
    assert deciles[-2:] == [(9, 17.0, 18.0, 2, 1, 50.0), (10, 19.0, 20.0, 2, 2, 100.0)]


def test_delong_auc_confidence_interval(spark):
    # DeLong placement values: the positives outrank 1/3 and all of the negatives; the negatives outrank 0, 1/2 and 1/2.
    rows = [("m", 0.3, 1), ("m", 0.9, 1), ("m", 0.1, 0), ("m", 0.4, 0), ("m", 0.5, 0)]
    scores_df = create_local_df(
        spark, rows, {"model_name": "string", "score": "double", "is_fraud": "int"}
    )
    margin = 1.96 * math.sqrt((2 / 9) / 2 + (1 / 12) / 3)
    assert_same_rows(
        collect_rows(metrics.auc_interval(scores_df)),
        [("m", 2, 3, 2 / 3, max(0, 2 / 3 - margin), 1.0)],
    )


def test_paired_delong_matches_brute_force_pairwise_computation(spark, sample_dir):
    latest_scores = fetch_sql_records(
        """SELECT * FROM score_log WHERE transaction_id IS NOT NULL AND score BETWEEN 0 AND 1 AND is_fraud IN (0, 1)
           QUALIFY 1 = row_number() OVER (
               PARTITION BY model_name, transaction_id ORDER BY scored_at DESC, score_id DESC)""",
        sample_dir,
    )
    score_lookup = {
        (row["model_name"], row["transaction_id"], row["is_fraud"]): row["score"]
        for row in latest_scores
    }
    comparisons = [
        row
        for row in collect_records(scores.auc_difference(spark, sample_dir))
        if row["fraud"] > 1
    ]
    assert comparisons
    for row in comparisons:
        shared_keys = [
            key[1:]
            for key in score_lookup
            if key[0] == row["model_a"] and (row["model_b"], *key[1:]) in score_lookup
        ]
        is_fraud = np.array([label == 1 for _, label in shared_keys])
        concordance = []
        for model_name in (row["model_a"], row["model_b"]):
            model_scores = np.array(
                [score_lookup[model_name, *key] for key in shared_keys]
            )
            concordance.append(
                (np.sign(model_scores[is_fraud, None] - model_scores[~is_fraud]) + 1)
                / 2
            )
        diff = concordance[0] - concordance[1]
        std_error = math.sqrt(
            sum(diff.mean(axis).var(ddof=1) / diff.shape[1 - axis] for axis in (0, 1))
        )
        p_value = math.erfc(abs(diff.mean()) / std_error / math.sqrt(2))
        assert list(row.values())[2:] == pytest.approx(
            [
                *diff.shape,
                concordance[0].mean(),
                concordance[1].mean(),
                diff.mean(),
                std_error,
                p_value,
            ]
        )


def test_p_value_is_null_for_identical_rankings(spark):
    scored_at = datetime(2025, 1, 1)
    labels = [0, 1, 0, 1]
    rows = [
        (10 * m + n, model_name, scored_at, f"T{n}", None, (n + m) / 10, label)
        for m, model_name in enumerate("ab")
        for n, label in enumerate(labels)
    ]
    assert collect_rows(
        auc_differences(create_local_df(spark, rows, SCORE_LOG_SCHEMA))
    ) == [("a", "b", 2, 2, 0.75, 0.75, 0.0, 0.0, None)]


def test_erfc_matches_standard_library(spark):
    points = [0.0, 0.5, 1.999, 2.0, 5.0, 26.0]
    assert evaluate_expression(
        spark, "double", points, erfc(F.col("v"))
    ) == pytest.approx(list(map(math.erfc, points)), rel=1e-11, abs=0)


def test_role_is_resolved_as_of_request_time(spark, tmp_path):
    assignments = [(1, "admin", 1), (2, "viewer", 5), (3, None, 9)]
    data_dir = write_tables(
        tmp_path,
        role_grants=[
            {"role_name": "admin", "permissions": ["export"]},
            {"role_name": "viewer", "permissions": []},
        ],
        role_assignments=[
            {
                "assignment_id": n,
                "user_id": 7,
                "role_name": role,
                "valid_from": datetime(2025, 1, 1, hour),
            }
            for n, role, hour in assignments
        ],
        access_requests=[
            {
                "request_id": hour,
                "user_id": 7,
                "role_name": "admin",
                "operation": "export",
                "requested_at": datetime(2025, 1, 1, hour),
            }
            for hour in (0, 1, 4, 5, 9)
        ],
    )
    result_df = access.role_at_request_time(spark, data_dir).select(
        "request_id", "held_role", "allowed"
    )
    assert sorted(collect_rows(result_df)) == [
        (0, None, False),
        (1, "admin", True),
        (4, "admin", True),
        (5, "viewer", False),
        (9, None, False),
    ]


def test_ingestion_control_totals_per_file(spark):
    transactions = [
        ("T1", -2.5, 1),
        ("T1", 4.0, 0),
        (None, math.nan, None),
        ("T2", None, 1),
    ]
    rows = [
        {
            "file_name": "a.csv",
            "transaction_id": i,
            "transaction_amount": a,
            "is_fraud": f,
        }
        for i, a, f in transactions
    ]
    assert collect_rows(
        summarize_ingestion(create_local_df(spark, rows, LANDED_RECORD_SCHEMA))
    ) == [("a.csv", 4, 2, 2, 2, 6.5)]


def test_standard_scale_returns_nan_when_history_has_infinite_amount(spark, tmp_path):
    history = [
        {"transaction_amount": amount, "credit_score": 700}
        for amount in (1.0, 2.0, math.inf)
    ]
    feed = [{"delivery_id": 1, "transaction_amount": 5.0, "credit_score": 650}]
    (row,) = collect_records(
        features.standard_scale(
            spark,
            write_tables(tmp_path, bank_transactions=history, transaction_feed=feed),
        )
    )
    assert math.isnan(row["transaction_amount"]) and row["credit_score"] == 0


def test_holdout_rows_with_empty_training_set(spark, tmp_path):
    holdout_id = next(txn_id for txn_id in map(str, range(99)) if is_held_out(txn_id))
    data_dir = write_tables(
        tmp_path, bank_transactions=[{"transaction_id": holdout_id, "is_fraud": 1}]
    )
    assert collect_rows(models.boosting_round_curve(spark, data_dir)) == [
        (n, 0, 1, None, None, n == 1) for n in range(1, 31)
    ]
    with pytest.raises(ValueError, match="no labelled transactions"):
        models.random_forest_scores(spark, data_dir)


def test_rule_catalog_is_evaluated_in_chunks(spark):
    rules = [
        {"rule_id": f"R{n}", "kind": "in_range", "column_name": "id", "high": float(n)}
        for n in range(5)
    ]
    report_df = quality.check_catalog(
        spark.range(5),
        create_local_df(spark, rules, QUALITY_RULE_SCHEMA),
        rules_per_chunk=2,
    )
    assert sorted(collect_rows(report_df.select("rule_id", "failed"))) == [
        (f"R{n}", 4 - n) for n in range(5)
    ]
