"""Queries that train, compare and apply the fraud models."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.ml import experiments
from ledgerlens.ml.models import (
    FraudModel,
    NothingToTrainOn,
    TrainingSet,
    boosted_trees,
    random_forest,
    standard_classifiers,
)
from ledgerlens.ml.split import prepare_labelled_rows, train_and_test
from ledgerlens.ml.stages import chain
from ledgerlens.plans import chains, encryption, landing, modelling, upkeep
from ledgerlens.plans.end_to_end import run_end_to_end
from ledgerlens.plans.trail import Refused
from ledgerlens.primitives.layout import repartition_small_input
from ledgerlens.primitives.small import create_local_df
from ledgerlens.primitives.storage import exists, join, scratch_path
from ledgerlens.queries.protection import (
    create_audit_trail,
    sample_archive_keys,
    sample_key,
)
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.tables import load, table_path

SCORED_SCHEMA = {
    "transaction_id": "string",
    "customer_id": "string",
    "label": "double",
    "prediction": "double",
    "fraud_probability": "double",
}


def fraud_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main batch job on the delivered CSV files and return the boosted model's saved test predictions."""
    source = table_path(data_dir, "export_lines")
    return modelling.run_fraud_model(
        spark, source, scratch_path(spark, "model-run")
    ).predictions


def end_to_end_fraud_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw CSV and return published test scores with encrypted values and rule failures."""
    return run_end_to_end(
        spark,
        table_path(data_dir, "export_lines"),
        scratch_path(spark, "run"),
        sample_key(1),
    )


def saved_model_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted model on historical data, save it, and score the feed with the reloaded model."""
    model_path = scratch_path(spark, "model")
    id_columns = ("delivery_id", "transaction_id", "customer_id")
    modelling.train_model(load(spark, data_dir, "bank_transactions"), model_path)
    feed_df = load(spark, data_dir, "transaction_feed")
    return modelling.score_transactions(
        feed_df, model_path, scratch_path(spark, "predictions"), id_columns
    )


def model_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a champion trained on historical data, then evaluate a challenger that also uses the feed's labels."""
    train_df, test_df = _load_train_test(spark, data_dir)
    if (
        train_df.isEmpty()
        and test_df.isEmpty()
        and prepare_labelled_rows(load(spark, data_dir, "transaction_feed")).isEmpty()
    ):
        return create_local_df(spark, [], modelling.REFRESH_SCORES_SCHEMA)
    model_path = scratch_path(spark, "model")
    output_dir = scratch_path(spark, "refresh")
    TrainingSet.of(train_df).fit(boosted_trees()).save(spark, model_path)
    sources = table_path(data_dir, "bank_transactions"), table_path(
        data_dir, "transaction_feed"
    )
    return modelling.refresh_model(
        spark, *sources, model_path, output_dir, create_audit_trail(spark)
    )


def job_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of seven job runs.

    The runs are: encrypt, rotate keys, decrypt (denied), decrypt (allowed), score before a model exists, train, score.
    """
    audit_trail = replace(
        create_audit_trail(spark), grants=load(spark, data_dir, "role_grants")
    )
    history_path = table_path(data_dir, "bank_transactions")
    archive_path = table_path(data_dir, "encrypted_archive")
    feed_path = table_path(data_dir, "transaction_feed")
    id_columns = ("delivery_id", "transaction_id", "customer_id")
    output_dir = scratch_path(spark, "jobs")
    keys = sample_archive_keys()
    model_path = join(output_dir, "model")
    predictions_path = join(output_dir, "predictions")

    encryption.encrypt_table(
        spark,
        history_path,
        join(output_dir, "protected"),
        1,
        sample_key(1),
        audit_trail,
    )
    encryption.rotate_archive(
        spark,
        archive_path,
        join(output_dir, "rotated"),
        keys,
        3,
        sample_key(3),
        audit_trail,
    )
    for role_name in ("viewer", "analyst"):
        role_trail = replace(audit_trail, role_name=role_name)
        with suppress(Refused):
            encryption.decrypt_table(
                spark, archive_path, join(output_dir, role_name), keys, role_trail
            )

    def try_score_feed() -> None:
        with suppress(FileNotFoundError):
            modelling.score_job(
                spark, feed_path, model_path, predictions_path, audit_trail, id_columns
            )

    try_score_feed()
    with suppress(NothingToTrainOn):
        modelling.train_job(spark, history_path, model_path, audit_trail)
    try_score_feed()
    return audit_trail.read().drop("detail", "verdict", "rows_stored")


def write_permission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six write jobs, each with five concurrent callers, and return the outcomes from their shared audit trail."""
    audit_trail = replace(
        create_audit_trail(spark), grants=load(spark, data_dir, "role_grants")
    )
    tables = (
        "export_lines",
        "bank_transactions",
        "transaction_feed",
        "encrypted_archive",
    )
    lines_path, history_path, feed_path, archive_path = (
        table_path(data_dir, name) for name in tables
    )
    output_dir = scratch_path(spark, "attempts")
    roles = ("admin", "analyst", "viewer", "Admin", None)
    rotation_args = (sample_archive_keys(), 3, sample_key(3))
    id_columns = ("delivery_id", "transaction_id", "customer_id")

    def get_output_path(job: str, role_name: str | None) -> str:
        return join(output_dir, f"{job}-{roles.index(role_name)}")

    jobs = {
        "land": lambda path, trail: landing.ingest_job(spark, lines_path, path, trail),
        "merge": lambda path, trail: upkeep.merge_job(
            spark, history_path, feed_path, path, trail, rewrite=True
        ),
        "encrypt": lambda path, trail: encryption.encrypt_table(
            spark, history_path, path, 1, sample_key(1), trail
        ),
        "rotate": lambda path, trail: encryption.rotate_archive(
            spark, archive_path, path, *rotation_args, trail
        ),
        "train": lambda path, trail: modelling.train_job(
            spark, history_path, path, trail
        ),
        "score": lambda path, trail: modelling.score_job(
            spark, feed_path, get_output_path("train", "admin"), path, trail, id_columns
        ),
    }

    def attempt_job(job: str, role_name: str | None) -> tuple:
        with suppress(Refused, NothingToTrainOn, FileNotFoundError):
            jobs[job](
                get_output_path(job, role_name),
                replace(audit_trail, role_name=role_name),
            )
        return job, role_name, exists(spark, get_output_path(job, role_name))

    attempts = [
        row
        for job in jobs
        for row in run_in_parallel(
            spark, [partial(attempt_job, job, r) for r in roles], len(roles)
        )
    ]
    outputs_df = create_local_df(
        spark,
        attempts,
        {"tried": "string", "caller": "string", "output_exists": "boolean"},
    )
    audit_df = audit_trail.read()
    join_condition = (audit_df.job == outputs_df.tried) & audit_df.role_name.eqNullSafe(
        outputs_df.caller
    )
    columns = "job", "role_name", "verdict", "outcome", "output_exists", "rows_stored"
    return audit_df.join(outputs_df, join_condition).select(*columns)


def staged_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload both ensembles as MLlib pipelines, and return the test set with every stage's output."""
    source = table_path(data_dir, "bank_transactions")
    output_dir = scratch_path(spark, "chains")
    pipelines = {
        name: chain(classifier) for name, classifier in standard_classifiers().items()
    }
    return chains.fit_chains(
        spark, source, output_dir, pipelines, create_audit_trail(spark)
    )


def alert_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on historical data and return feature contributions and three reasons per delivery."""
    history_path = table_path(data_dir, "bank_transactions")
    feed_path = table_path(data_dir, "transaction_feed")
    model_path = scratch_path(spark, "model")
    audit_trail = create_audit_trail(spark)
    id_columns = ("delivery_id", "transaction_id")
    modelling.train_job(spark, history_path, model_path, audit_trail, random_forest())
    return modelling.explain_job(
        spark,
        feed_path,
        model_path,
        scratch_path(spark, "explanations"),
        audit_trail,
        id_columns,
    )


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a random forest."""
    return _scores(
        spark, data_dir, lambda training_set: training_set.fit(random_forest())
    )


def boosted_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with gradient-boosted trees."""
    return _scores(
        spark, data_dir, lambda training_set: training_set.fit(boosted_trees())
    )


def class_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a random forest trained with balanced class weights."""
    return _scores(
        spark,
        data_dir,
        lambda training_set: training_set.weighted().fit(random_forest()),
    )


def smote_trained_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a random forest trained on SMOTE-balanced data."""
    return _scores(
        spark,
        data_dir,
        lambda training_set: training_set.oversampled().fit(random_forest()),
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest and boosted trees on one split by AUC, true and false positives, and training time."""
    _, comparison_df = experiments.compare_models(
        *_load_train_test(spark, data_dir), standard_classifiers()
    )
    return comparison_df


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten features by random forest feature importance."""
    train_df, _ = _load_train_test(spark, data_dir)
    return experiments.get_top_features(train_df)


def cross_validated_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four random forest sizes with three-fold cross-validation and report the best model's test AUC."""
    return experiments.tune_forest(*_load_train_test(spark, data_dir))


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and test loss by boosting round, to help choose the number of trees."""
    return experiments.compute_boosting_curve(*_load_train_test(spark, data_dir))


def quarterly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a random forest by retraining at the start of each quarter and evaluating on that quarter."""
    return experiments.backtest_by_quarter(
        prepare_labelled_rows(load(spark, data_dir, "bank_transactions"))
    )


def feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's test AUC as its least important features are eliminated, three at a time."""
    return experiments.eliminate_features(*_load_train_test(spark, data_dir))


def _load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return train_and_test(
        prepare_labelled_rows(load(spark, data_dir, "bank_transactions"))
    )


def _scores(
    spark: SparkSession, data_dir: str, fit: Callable[[TrainingSet], FraudModel]
) -> DataFrame:
    train_df, test_df = _load_train_test(spark, data_dir)
    training_set = TrainingSet.of(train_df)
    if not training_set.rows and test_df.isEmpty():
        return create_local_df(spark, [], SCORED_SCHEMA)
    return (
        fit(training_set).score(repartition_small_input(test_df)).select(*SCORED_SCHEMA)
    )
