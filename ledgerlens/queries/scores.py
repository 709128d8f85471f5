"""Queries that evaluate the fraud screening models from their logged scores."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import metrics, model_comparison, score_log
from ledgerlens.plans import modelling
from ledgerlens.primitives.storage import scratch_path
from ledgerlens.sources.tables import load


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return metrics.evaluate(_load_evaluable_scores(spark, data_dir)).select(
        "model_name", "fraud", "normal", "auc"
    )


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC with 1,000 bins, for routine use."""
    return metrics.binned_auc(_load_evaluable_scores(spark, data_dir))


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC with a 95% confidence interval, to assess whether models differ significantly."""
    return metrics.auc_interval(_load_evaluable_scores(spark, data_dir))


def auc_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired AUC test for each pair of models on the transactions that both scored."""
    return model_comparison.auc_differences(load(spark, data_dir, "score_log"))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's area under the precision-recall curve, more informative than ROC AUC when fraud is rare."""
    return metrics.average_precision(_load_evaluable_scores(spark, data_dir))


def detection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's detection rate (recall), precision and confusion matrix."""
    return metrics.confusion_matrix(_load_evaluable_scores(spark, data_dir))


def fraud_value_detected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's detection rate weighted by transaction amount."""
    return score_log.value_detected(
        load(spark, data_dir, "score_log"), load(spark, data_dir, "bank_transactions")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision curves over alert thresholds from 0 to 1."""
    return metrics.threshold_sweep(_load_evaluable_scores(spark, data_dir))


def threshold_for_target_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest threshold at which each model reaches 94% recall, and the resulting alert count."""
    return metrics.threshold_for_recall(_load_evaluable_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted fraud probabilities with observed fraud rates."""
    return metrics.calibration(_load_evaluable_scores(spark, data_dir))


def model_quality_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC and detection rate per payment channel, to find where it underperforms."""
    return score_log.model_metrics_by(
        load(spark, data_dir, "score_log"), load(spark, data_dir, "bank_transactions")
    )


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring transactions per model and day for analyst review."""
    return score_log.review_queue(load(spark, data_dir, "score_log"))


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alert agreements and disagreements for each pair of models."""
    return score_log.disagreement(load(spark, data_dir, "score_log"))


def scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored and unscored transactions per model and day."""
    return score_log.coverage(
        load(spark, data_dir, "score_log"), load(spark, data_dir, "bank_transactions")
    )


def prediction_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each model's latest prediction per transaction and return the table read back from storage."""
    return modelling.publish_predictions(
        load(spark, data_dir, "score_log"), scratch_path(spark, "predictions")
    )


def _load_evaluable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_evaluable(load(spark, data_dir, "score_log"))
