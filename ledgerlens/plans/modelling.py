"""Train fraud models and score transactions."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.features import FEATURES, add_features
from ledgerlens.ml.balance import build_balanced_dataset, generate_smote_samples
from ledgerlens.ml.experiments import compare_models
from ledgerlens.ml.explanations import Explainer
from ledgerlens.ml.models import (
    Classifier,
    FraudModel,
    TrainingSet,
    as_predictions,
    boosted_trees,
    promote_version,
    standard_classifiers,
)
from ledgerlens.ml.preparation import Preparation
from ledgerlens.ml.split import prepare_labelled_rows, train_and_test, with_split
from ledgerlens.operators.metrics import evaluate
from ledgerlens.operators.profile import table_size
from ledgerlens.operators.rates import ranked_fraud_rates
from ledgerlens.operators.score_log import current_predictions
from ledgerlens.plans.trail import AuditTrail
from ledgerlens.plans.upkeep import merge_feed
from ledgerlens.primitives import storage
from ledgerlens.primitives.counts import write_with_counts
from ledgerlens.primitives.layout import repartition_small_input
from ledgerlens.schema import DELIVERY_SCHEMA, TRANSACTION_SCHEMA
from ledgerlens.session import run_in_parallel
from ledgerlens.sources import csv
from ledgerlens.sources.tables import publish, read_validated_table

log = logging.getLogger(__name__)

MODEL_INPUT_SCHEMA = {
    name: data_type
    for name, data_type in TRANSACTION_SCHEMA.items()
    if name != "is_fraud"
}
UNUSED_BY_MODELS = (
    "file_name",
    "transaction_time",
    "transaction_direction",
    "loan_type",
    "transaction_status",
)

REFRESH_SCORES_SCHEMA = {
    "transaction_id": "string",
    "customer_id": "string",
    "delivery_id": "bigint",
    "label": "double",
    "current_probability": "double",
    "candidate_probability": "double",
    "promoted": "boolean",
}


@dataclass(frozen=True)
class ModelRun:
    """Results of :func:`run_fraud_model`. The DataFrames are read back from its output directory."""

    input_rows: int
    channel_rates: DataFrame
    comparison: DataFrame
    predictions: DataFrame


def run_fraud_model(spark: SparkSession, source: str, output_dir: str) -> ModelRun:
    """Read CSV files, compute channel fraud rates, compare both ensembles, and score the test set.

    Overwrites ``channel_rates``, ``comparison`` and ``predictions`` in ``output_dir``. Predictions come from
    the gradient-boosted model. The CSV input is parsed once, regardless of the number of training passes.
    """
    records = storage.materialize(
        csv.read_transactions(spark, source).drop(*UNUSED_BY_MODELS)
    )
    train_df, test_df = train_and_test(prepare_labelled_rows(records))
    (models, comparison), input_size, channel_rates = run_in_parallel(
        spark,
        [
            lambda: compare_models(train_df, test_df, standard_classifiers()),
            table_size(records).first,
            lambda: publish(
                ranked_fraud_rates(records), storage.join(output_dir, "channel_rates")
            ),
        ],
    )
    comparison, predictions = run_in_parallel(
        spark,
        [
            lambda: publish(
                comparison, storage.join(output_dir, "comparison"), max_files=1
            ),
            lambda: publish(
                as_predictions(models["gbt"].score(test_df)),
                storage.join(output_dir, "predictions"),
            ),
        ],
    )

    log.info("read %d records in %d partitions", input_size.rows, input_size.partitions)
    for row in channel_rates.orderBy("risk_rank").toLocalIterator():
        rate = "unknown" if row.fraud_rate_pct is None else f"{row.fraud_rate_pct:.3f}%"
        log.info("channel %r: %d rows, fraud rate %s", row.channel, row.total, rate)
    log_comparison(comparison)
    log.info("channel rates, comparison and predictions are in %s", output_dir)
    return ModelRun(input_size.rows, channel_rates, comparison, predictions)


def log_comparison(comparison: DataFrame) -> None:
    for row in comparison.collect():
        log.info(
            "%s: trained on %d rows in %d ms, AUC %s on %d test rows",
            *(row.model_name, row.train_rows, row.train_ms, row.auc, row.test_rows),
        )


def train_model(
    history: DataFrame, model_path: str, classifier: Classifier | None = None
) -> FraudModel:
    """Train on all labelled history and save the model with its preprocessor. Defaults to gradient-boosted trees."""
    model = TrainingSet.of(prepare_labelled_rows(history)).fit(
        classifier or boosted_trees()
    )
    model.save(history.sparkSession, model_path)
    return model


def score_transactions(
    transactions: DataFrame,
    model_path: str,
    predictions_path: str,
    ids: Sequence[str] = ("transaction_id", "customer_id"),
) -> DataFrame:
    """Score every transaction with a saved model and overwrite the predictions table."""
    return publish(_scored(transactions, model_path, ids), predictions_path)


def train_job(
    spark: SparkSession,
    source: str,
    model_path: str,
    trail: AuditTrail,
    classifier: Classifier | None = None,
) -> None:
    """Like :func:`train_model`, for a stored table. Requires write permission and adds an audit trail entry."""
    with trail.run("train") as progress:
        training_set = TrainingSet.of(
            add_features(read_validated_table(spark, source, TRANSACTION_SCHEMA))
        )
        training_set.fit(classifier or boosted_trees()).save(spark, model_path)
        progress.rows_read, progress.rows_done, progress.rows_stored = (
            training_set.offered,
            training_set.rows,
            training_set.rows,
        )


def score_job(
    spark: SparkSession,
    source: str,
    model_path: str,
    predictions_path: str,
    trail: AuditTrail,
    ids: Sequence[str] = ("transaction_id", "customer_id"),
) -> DataFrame:
    """Like :func:`score_transactions`, for a stored table. Requires write permission and adds an audit trail entry."""
    with trail.run("score") as progress:
        scored_df = _scored(
            read_validated_table(spark, source, MODEL_INPUT_SCHEMA), model_path, ids
        )
        predictions, counts = write_with_counts(
            scored_df, partial(publish, path=predictions_path)
        )
        progress.rows_read = progress.rows_done = progress.rows_stored = counts["rows"]
    return predictions


def explain_job(
    spark: SparkSession,
    source: str,
    model_path: str,
    explanations_path: str,
    trail: AuditTrail,
    ids: Sequence[str] = ("transaction_id", "customer_id"),
) -> DataFrame:
    """Overwrite the explanations table with per-transaction feature contributions from a saved random forest."""
    with trail.run("explain") as progress:
        explained_df = Explainer.load(spark, model_path).explain(
            repartition_small_input(
                read_validated_table(spark, source, MODEL_INPUT_SCHEMA)
            )
        )
        output_df = explained_df.select(
            *ids, "fraud_probability", "base_rate", "contributions", "reasons"
        )
        explanations, counts = write_with_counts(
            output_df, partial(publish, path=explanations_path)
        )
        progress.rows_read = progress.rows_done = progress.rows_stored = counts["rows"]
    return explanations


def refresh_model(
    spark: SparkSession,
    history_path: str,
    feed_path: str,
    model_path: str,
    output_dir: str,
    trail: AuditTrail,
) -> DataFrame:
    """Merge the feed into the history, retrain, and promote the candidate model if its test AUC is higher.

    The candidate is always saved as a new version, and the previously active model is retained.
    Writes the merged ``transactions`` and the ``scores`` to ``output_dir``. Returns the scores: both models'
    probabilities on the merged table's test split, and whether the candidate was ``promoted``.
    """
    with trail.run("refresh") as progress:
        current_model = FraudModel.load(spark, model_path)
        history = read_validated_table(spark, history_path, TRANSACTION_SCHEMA)
        feed = read_validated_table(spark, feed_path, DELIVERY_SCHEMA)
        merged_df = merge_feed(history, feed, storage.join(output_dir, "transactions"))
        train_df, test_df = train_and_test(prepare_labelled_rows(merged_df))
        training_set = TrainingSet.of(train_df)
        candidate_model = training_set.fit(boosted_trees())
        version = candidate_model.save(spark, model_path, in_service=False)

        models, scored_df = {
            "current_probability": current_model,
            "candidate_probability": candidate_model,
        }, test_df
        for name, model in models.items():
            scored_df = model.score_prepared(model.preparation.apply(scored_df))
            scored_df = scored_df.withColumnRenamed("fraud_probability", name).drop(
                "features", "prediction"
            )
        scored_df = storage.materialize(
            scored_df.select(
                "transaction_id", "customer_id", "delivery_id", "label", *models
            )
        )
        unpivoted_df = scored_df.unpivot(
            F.col("label").alias("is_fraud"), list(models), "model_name", "score"
        )
        auc_by_model = dict(
            evaluate(unpivoted_df).select("model_name", "auc").collect()
        )
        current_auc, candidate_auc = (auc_by_model.get(name) for name in models)
        should_promote = current_auc is not None and candidate_auc > current_auc

        scores = publish(
            scored_df.withColumn("promoted", F.lit(should_promote)),
            storage.join(output_dir, "scores"),
        )
        if should_promote:
            promote_version(spark, version)
        progress.rows_read, progress.rows_done = merged_df.count(), training_set.rows
        decision = "promoted" if should_promote else "not promoted"
        progress.detail = f"test AUC {current_auc} in service, {candidate_auc} as candidate: {decision}"
    return scores


def publish_predictions(
    scores: DataFrame, path: str, max_files: int | None = None
) -> DataFrame:
    """Overwrite the predictions table with each model's latest logged score per transaction."""
    return publish(current_predictions(scores), path, max_files)


def prepare_features(transactions: DataFrame, preprocessor_path: str) -> DataFrame:
    """Fit the preprocessor on the training split, save it, and apply it to both splits."""
    features_df = with_split(
        prepare_labelled_rows(repartition_small_input(transactions))
    ).select("transaction_id", "split", "label", *FEATURES)
    train_df = (
        features_df.where(features_df.split == "train").select(*FEATURES).persist()
    )
    try:
        preprocessor = Preparation.fit(train_df)
    finally:
        train_df.unpersist()
    preprocessor.save(transactions.sparkSession, preprocessor_path)
    return preprocessor.apply(features_df).drop(*FEATURES)


def write_balanced_set(transactions: DataFrame, path: str) -> DataFrame:
    """Overwrite the table with the preprocessed training rows plus SMOTE fraud samples that balance the classes."""
    train_df, _ = train_and_test(prepare_labelled_rows(transactions))
    training_set = TrainingSet.of(train_df)
    synthetic_df = generate_smote_samples(
        training_set.prepared,
        training_set.fraud,
        training_set.normal - training_set.fraud,
    )
    return publish(build_balanced_dataset(training_set.prepared, synthetic_df), path)


def _scored(transactions: DataFrame, model_path: str, ids: Sequence[str]) -> DataFrame:
    scored_df = FraudModel.load(transactions.sparkSession, model_path).score(
        repartition_small_input(transactions)
    )
    return scored_df.select(*ids, "prediction", "fraud_probability")
