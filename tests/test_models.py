"""Tests for model accuracy on holdout data and for training and scoring invariants."""

import logging
import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.features import FEATURES
from ledgerlens.ml import experiments
from ledgerlens.ml.models import (
    FraudModel,
    TrainingSet,
    boosted_trees,
    checkpoint_deterministically,
    random_forest,
)
from ledgerlens.ml.split import is_test_row, prepare_labelled_rows, train_and_test
from ledgerlens.plans import end_to_end, modelling
from ledgerlens.primitives import layout
from ledgerlens.primitives.small import create_local_df
from ledgerlens.queries import analytics_sql, deliveries_sql, models, streams
from ledgerlens.queries.common_sql import IS_TEST_ROW, ROW_DATE
from ledgerlens.schema import SENSITIVE_COLUMNS, TRANSACTION_SCHEMA
from ledgerlens.sources.tables import load
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    collect_records,
    collect_rows,
    run_sql,
    fetch_sql_records,
    write_csv_files,
)

MIN_AUC = 0.75


def get_holdout_rows(table: str, data_dir: str, extra_columns: str = "") -> list[tuple]:
    columns_sql = (
        f"transaction_id, customer_id, CAST(is_fraud AS DOUBLE) {extra_columns}"
    )
    return run_sql(
        f"SELECT {columns_sql} FROM {table} WHERE is_fraud IN (0, 1) AND {IS_TEST_ROW}",
        data_dir,
    )[1]


def assert_valid_probabilities(rows: list[dict]) -> None:
    assert all(0 <= row["fraud_probability"] <= 1 for row in rows)
    assert all(row["prediction"] == (row["fraud_probability"] > 0.5) for row in rows)


def compute_auc(rows: list[dict]) -> float:
    return pairwise_auc(
        [row["fraud_probability"] for row in rows], [row["label"] for row in rows]
    )


@pytest.fixture
def rough_sides(spark, rough_dir):
    return train_and_test(
        prepare_labelled_rows(load(spark, rough_dir, "bank_transactions"))
    )


@pytest.fixture
def small_classifiers(monkeypatch):
    """Use small ensembles for tests that check job flow rather than model accuracy."""
    for module in (modelling, end_to_end):
        monkeypatch.setattr(
            module,
            "standard_classifiers",
            lambda: {"random_forest": random_forest(5, 4), "gbt": boosted_trees(3, 3)},
        )


@pytest.mark.parametrize(
    ("query", "least_detected"),
    [
        (models.random_forest_scores, 0),
        (models.boosted_tree_scores, 0),
        (models.class_weighted_scores, 0.3),
        (models.smote_trained_scores, 0.3),
    ],
    ids=["forest", "boosted", "weighted", "smote"],
)
def test_holdout_scores_meet_quality_thresholds(
    spark, sample_dir, query, least_detected
):
    rows = collect_records(query(spark, sample_dir))
    assert_same_rows(
        [tuple(row.values())[:3] for row in rows],
        get_holdout_rows("bank_transactions", sample_dir),
    )
    assert_valid_probabilities(rows)
    assert compute_auc(rows) >= MIN_AUC
    assert (
        np.mean([row["prediction"] for row in rows if row["label"] == 1])
        >= least_detected
    )
    assert np.mean([row["prediction"] for row in rows if row["label"] == 0]) <= 0.25


@pytest.mark.parametrize(
    "query",
    [models.saved_model_batch_scoring, streams.stream_fraud_scoring],
    ids=["batch", "stream"],
)
def test_scores_all_feed_records(spark, sample_dir, query):
    labels_by_id = dict(
        run_sql("SELECT delivery_id, is_fraud FROM transaction_feed", sample_dir)[1]
    )
    rows = [
        row | {"label": labels_by_id[row["delivery_id"]]}
        for row in collect_records(query(spark, sample_dir))
    ]
    assert sorted(row["delivery_id"] for row in rows) == sorted(labels_by_id)
    assert_valid_probabilities(rows)
    assert compute_auc([row for row in rows if row["label"] is not None]) >= MIN_AUC


def test_model_refresh_meets_min_auc_and_selects_better_model(spark, sample_dir):
    rows = collect_records(models.model_refresh_job(spark, sample_dir))
    expected = get_holdout_rows(
        f"({analytics_sql.MERGED_TRANSACTIONS})", sample_dir, ", delivery_id"
    )
    assert_same_rows(
        [
            (r["transaction_id"], r["customer_id"], r["label"], r["delivery_id"])
            for r in rows
        ],
        expected,
    )
    labels = [row["label"] for row in rows]
    current_auc, candidate_auc = (
        pairwise_auc([row[f"{n}_probability"] for row in rows], labels)
        for n in ("current", "candidate")
    )
    assert min(current_auc, candidate_auc) >= MIN_AUC and {
        row["promoted"] for row in rows
    } == {candidate_auc > current_auc}


def test_holdout_labels_do_not_leak_into_scores(spark, rough_dir):
    transactions_df = load(spark, rough_dir, "bank_transactions")
    flipped_df = transactions_df.withColumn(
        "is_fraud",
        F.when(is_test_row(), 1 - F.col("is_fraud")).otherwise(F.col("is_fraud")),
    )

    def train_and_score(df):
        train_df, test_df = train_and_test(prepare_labelled_rows(df))
        return collect_rows(
            TrainingSet.of(train_df)
            .fit(random_forest(5, 4))
            .score(test_df)
            .select("transaction_id", "fraud_probability")
        )

    assert_same_rows(train_and_score(flipped_df), train_and_score(transactions_df))


@pytest.mark.parametrize(
    "classifier",
    [lambda: random_forest(4, 3), lambda: boosted_trees(2, 2)],
    ids=["forest", "boosted"],
)
def test_reloaded_model_scores_match_original(spark, rough_dir, tmp_path, classifier):
    model_path = str(tmp_path / "model")
    feed_df = load(spark, rough_dir, "transaction_feed").drop("is_fraud")
    assert not FraudModel.is_saved(spark, model_path)
    model = modelling.train_model(
        load(spark, rough_dir, "bank_transactions"), model_path, classifier()
    )
    scored_df = modelling.score_transactions(
        feed_df, model_path, str(tmp_path / "predictions"), ["delivery_id"]
    )
    assert sorted(collect_rows(scored_df)) == sorted(
        collect_rows(model.score(feed_df).select(*scored_df.columns))
    )


@pytest.mark.parametrize("outcome", [0, 1])
def test_single_class_training_succeeds_with_null_auc(spark, outcome):
    df = prepare_labelled_rows(
        create_local_df(
            spark,
            [{"is_fraud": outcome, "credit_score": n} for n in range(9)],
            TRANSACTION_SCHEMA,
        )
    )
    _, comparison_df = experiments.compare_models(
        df, df, {"forest": random_forest(3, 2), "boosted": boosted_trees(2, 2)}
    )
    assert (
        collect_rows(comparison_df.select("test_fraud", "auc", "detected"))
        == [(9 * outcome, None, 9 * outcome)] * 2
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert not collect_rows(models.random_forest_scores(spark, empty_dir))
    assert not collect_rows(models.model_refresh_job(spark, empty_dir))


def test_model_is_deterministic_across_core_and_file_counts(
    spark, rough_dir, tmp_path, monkeypatch
):
    transactions_df = load(spark, rough_dir, "bank_transactions")
    results = []
    for num_cores, num_files in ((4, 1), (8, 7)):
        monkeypatch.setattr(layout, "cores", lambda _, num_cores=num_cores: num_cores)
        transactions_df.repartition(num_files).write.parquet(
            str(tmp_path / str(num_files))
        )
        train_df, test_df = train_and_test(
            prepare_labelled_rows(spark.read.parquet(str(tmp_path / str(num_files))))
        )
        scored_df = TrainingSet.of(train_df).fit(random_forest(5, 4)).score(test_df)
        results.append(
            Counter(
                collect_rows(scored_df.select("transaction_id", "fraud_probability"))
            )
        )
    assert results[0] == results[1]


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    single_row_df = prepare_labelled_rows(
        create_local_df(
            spark, [{"is_fraud": 0, "transaction_id": "same"}], TRANSACTION_SCHEMA
        )
    )
    training_set = TrainingSet.of(
        single_row_df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(50_000))))
    )
    partition_sizes = [
        row["count"]
        for row in training_set.prepared.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 50_000 and max(partition_sizes) < 50_000 / 4


@pytest.mark.parametrize("count", [2_400_000, 4_800_000])
def test_partition_size_stays_bounded_as_training_data_grows(spark, count):
    checkpointed_df = checkpoint_deterministically(
        spark.range(count).select((F.col("id") % 5000).alias("value")), count
    )
    partition_sizes = [
        row["count"]
        for row in checkpointed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == count and max(partition_sizes) < 260_000


def test_accuracy_on_large_holdout_set(spark, large_sample_dir):
    train_df, test_df = train_and_test(
        prepare_labelled_rows(load(spark, large_sample_dir, "bank_transactions"))
    )
    training_set = TrainingSet.of(train_df)
    fitted_models = [
        dataset.fit(random_forest())
        for dataset in (
            training_set,
            training_set.weighted(),
            training_set.oversampled(),
        )
    ]
    baseline, weighted, oversampled = results = experiments.evaluate_models(
        fitted_models, training_set.prepare(test_df)
    )
    assert baseline.fraud >= 500 and min(result.auc for result in results) >= 0.85
    assert (
        weighted.detected >= 0.55 * baseline.fraud
        and oversampled.detected >= 0.5 * baseline.fraud
    )
    assert (
        max(weighted.false_alarms, oversampled.false_alarms) <= 0.25 * baseline.normal
    )
    top_features = {name for name, _ in fitted_models[0].importances()[:5]}
    assert "credit_score" in top_features and not top_features & {
        "day_of_week",
        "month",
    }


def test_comparison_metrics_match_model_predictions(rough_sides):
    train_df, test_df = rough_sides
    fitted_models, comparison_df = experiments.compare_models(
        train_df,
        test_df,
        {"forest": random_forest(5, 4), "boosted": boosted_trees(3, 3)},
    )
    for result in collect_records(comparison_df):
        rows = collect_records(
            fitted_models[result["model_name"]]
            .score(test_df)
            .select("label", "prediction", "fraud_probability")
        )
        alert_labels = [row["label"] for row in rows if row["prediction"]]
        assert result.pop("train_ms") > 0
        assert list(result.values())[1:] == pytest.approx(
            [
                train_df.count(),
                len(rows),
                sum(row["label"] for row in rows),
                compute_auc(rows),
                sum(alert_labels),
                len(alert_labels) - sum(alert_labels),
            ]
        )


def test_standard_models_meet_min_auc(spark, sample_dir):
    aucs = dict(
        collect_rows(
            models.model_comparison(spark, sample_dir).select("model_name", "auc")
        )
    )
    assert aucs.keys() == {"random_forest", "gbt"} and min(aucs.values()) >= MIN_AUC


def test_predictive_feature_has_highest_importance(spark, rough_dir):
    ranks, names, importances = zip(
        *collect_rows(models.top_features(spark, rough_dir)), strict=True
    )
    assert (
        ranks == tuple(range(1, 11))
        and names[0] == "credit_score"
        and len(set(names) & set(FEATURES)) == 10
    )
    assert (
        list(importances) == sorted(importances, reverse=True)
        and 58 <= sum(importances) <= 100 + 1e-9
    )


def test_tuning_refits_hyperparameters_with_best_mean_auc(spark, sample_dir):
    rows = collect_records(models.cross_validated_tuning(spark, sample_dir))
    assert [(row["trees"], row["depth"]) for row in rows] == [
        (20, 4),
        (20, 8),
        (50, 4),
        (50, 8),
    ]
    assert all(
        len(row["fold_aucs"]) == 3
        and row["mean_auc"] == pytest.approx(np.mean(row["fold_aucs"]))
        for row in rows
    )
    (best,) = [row for row in rows if row["is_best"]]
    assert (
        best["mean_auc"] == max(row["mean_auc"] for row in rows)
        and best["test_auc"] >= MIN_AUC
    )
    assert all(row["test_auc"] is None for row in rows if not row["is_best"])


def test_tuning_selects_smallest_forest_when_all_aucs_are_null(spark):
    df = prepare_labelled_rows(
        create_local_df(
            spark, [{"is_fraud": 0, "transaction_id": "only"}] * 3, TRANSACTION_SCHEMA
        )
    )
    result_df = experiments.tune_forest(df, df, trees=(3, 2), depths=(2,)).select(
        "trees", "fold_aucs", "is_best"
    )
    assert collect_rows(result_df) == [(2, [None] * 3, True), (3, [None] * 3, False)]


def test_final_boosting_round_matches_full_model_log_loss(rough_sides):
    train_df, test_df = rough_sides
    curve = collect_records(
        experiments.compute_boosting_curve(train_df, test_df, rounds=4)
    )
    model = TrainingSet.of(train_df).fit(boosted_trees(4))
    for split, df in (("train", train_df), ("test", test_df)):
        scored = collect_rows(model.score(df).select("label", "fraud_probability"))
        assert curve[-1][f"{split}_rows"] == len(scored)
        assert curve[-1][f"{split}_loss"] == pytest.approx(
            np.mean([-math.log(p if y else 1 - p) for y, p in scored])
        )
    assert [row for row in curve if row["is_best"]] == [
        min(curve, key=lambda row: row["test_loss"])
    ]


def test_boosting_reduces_train_and_test_loss(spark, sample_dir):
    curve = collect_records(models.boosting_round_curve(spark, sample_dir))
    assert [row["round_no"] for row in curve] == list(range(1, 31))
    assert curve[-1]["train_loss"] < curve[0]["train_loss"]
    assert curve[-1]["test_loss"] < min(0.15, curve[0]["test_loss"])


def test_backtest_trains_on_all_preceding_quarters(spark, rough_dir):
    quarters = fetch_sql_records(
        f"""SELECT CAST(date_trunc('quarter', day) AS DATE) AS start, count(*) AS size, sum(is_fraud) AS fraud
            FROM (SELECT {ROW_DATE} AS day, is_fraud FROM bank_transactions)
            WHERE day IS NOT NULL AND is_fraud IN (0, 1) GROUP BY 1 ORDER BY 1""",
        rough_dir,
    )
    expected = [
        (
            q["start"],
            sum(prior["size"] for prior in quarters[:n]),
            q["size"],
            q["fraud"],
        )
        for n, q in enumerate(quarters)
    ][1:]
    actual = collect_rows(models.quarterly_backtest(spark, rough_dir))
    assert [row[:4] for row in actual] == expected
    assert all(row[4] >= MIN_AUC for row in actual if row[0] > date(2024, 1, 1))


def test_feature_elimination_drops_three_least_important_per_step(spark, rough_dir):
    steps = collect_records(models.feature_elimination(spark, rough_dir))
    assert [step["feature_count"] for step in steps] == [17, 14, 11, 8, 5]
    assert sorted(steps[0]["features"]) == sorted(FEATURES)
    for previous, current in zip(steps, steps[1:], strict=False):
        assert sorted(current["features"]) == sorted(previous["features"][:-3])
    assert all(
        step["features"][0] == "credit_score" and step["auc"] >= MIN_AUC
        for step in steps
    )


def test_fraud_model_job_scores_sample_deliveries(spark, sample_dir):
    rows = collect_records(models.fraud_model_job(spark, sample_dir))
    assert_same_rows(
        [tuple(row.values())[:3] for row in rows],
        get_holdout_rows(f"({deliveries_sql.TYPED_RECORDS})", sample_dir),
    )
    assert all(sum(row["probability"]) == pytest.approx(1) for row in rows)
    scored = [row | {"fraud_probability": row["probability"][1]} for row in rows]
    assert_valid_probabilities(scored)
    assert compute_auc(scored) >= 0.7


def test_fraud_model_job_reports_metrics_for_csv_input(
    spark, rough_tables, rough_dir, small_classifiers, tmp_path, caplog
):
    source_path = write_csv_files(rough_tables["export_lines"], tmp_path / "landing")
    with caplog.at_level(logging.INFO, "ledgerlens"):
        run = modelling.run_fraud_model(spark, source_path, str(tmp_path / "output"))
    records_sql = f"({deliveries_sql.TYPED_RECORDS})"
    _, expected_rates = run_sql(
        f"SELECT channel, count(*), 100 * avg(is_fraud) FROM {records_sql} GROUP BY 1",
        rough_dir,
    )
    assert run.input_rows == sum(row[1] for row in expected_rates)
    assert_same_rows(collect_rows(run.channel_rates.drop("risk_rank")), expected_rates)
    assert_same_rows(
        [row[:3] for row in collect_rows(run.predictions)],
        get_holdout_rows(records_sql, rough_dir),
    )
    assert {row.test_rows for row in run.comparison.collect()} == {
        run.predictions.count()
    }
    assert all(
        text in caplog.text
        for text in ("records", "channel", "random_forest: trained", "gbt: trained")
    )
