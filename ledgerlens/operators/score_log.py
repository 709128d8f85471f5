"""Transformations and reports on the log of transaction scores produced by screening models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import truncate_to_date, parse_date
from ledgerlens.functions.features import label
from ledgerlens.functions.values import finite_or_default, sum_or_zero
from ledgerlens.operators.metrics import (
    filter_evaluable,
    evaluate,
    is_alert,
    is_usable_score,
)
from ledgerlens.primitives.joins import lookup_join
from ledgerlens.primitives.ordered import get_latest_records
from ledgerlens.primitives.storage import materialize


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Filter to rows with a valid score and a non-null transaction ID, whether labelled or not."""
    return scores.where(is_usable_score() & F.col("transaction_id").isNotNull())


def latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest valid score for each model and transaction."""
    return get_latest_records(
        filter_valid_scores(scores),
        ["model_name", "transaction_id"],
        ["scored_at", "score_id"],
    )


def current_predictions(scores: DataFrame) -> DataFrame:
    """Return the latest scores in the prediction table schema."""
    return latest_scores(scores).select(
        "model_name",
        "transaction_id",
        "customer_id",
        label().alias("label"),
        is_alert().cast("double").alias("prediction"),
        F.array(1 - F.col("score"), "score").alias("probability"),
    )


def review_queue(scores: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` highest-scoring transactions for each model and day.

    Spark applies the rank limit within each partition before the shuffle, so even a high-volume
    day sends only a few rows per partition to the window.
    """
    daily_df = filter_valid_scores(scores).select(
        "model_name",
        truncate_to_date("scored_at").alias("score_date"),
        "transaction_id",
        "customer_id",
        "score_id",
        "score",
    )
    max_scores_df = get_latest_records(
        daily_df, ["model_name", "score_date", "transaction_id"], ["score", "score_id"]
    )
    rank_window = Window.partitionBy("model_name", "score_date").orderBy(
        F.desc("score"), "transaction_id"
    )
    return max_scores_df.select(
        "model_name",
        "score_date",
        F.row_number().over(rank_window).alias("queue_rank"),
        "transaction_id",
        "customer_id",
        "score_id",
        "score",
    ).where(F.col("queue_rank") <= top_n)


def model_pairs(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys`` and the (model, score) structs ``a`` and ``b`` for each model pair with matching keys.

    ``scores`` must be deduplicated to the latest scores, so each transaction has at most one entry per model.
    """
    grouped_df = scores.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("model_name", "score"))).alias("panel")
    )
    remaining_models = F.slice("panel", F.col("index") + 2, F.size("panel"))
    exploded_df = grouped_df.select("*", F.posexplode("panel").alias("index", "a"))
    return exploded_df.select(*keys, "a", F.explode(remaining_models).alias("b"))


def disagreement(scores: DataFrame) -> DataFrame:
    """Compare the alerts of each model pair on the transactions that both scored."""
    latest_df = latest_scores(
        scores.select("model_name", "transaction_id", "scored_at", "score_id", "score")
    )
    pairs_df = model_pairs(latest_df, ["transaction_id"])
    is_alert_a = is_alert("a.score")
    is_alert_b = is_alert("b.score")
    return pairs_df.groupBy(
        F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b")
    ).agg(
        F.count("*").alias("shared"),
        F.count_if(is_alert_a & is_alert_b).alias("both_flag"),
        F.count_if(is_alert_a & ~is_alert_b).alias("only_a"),
        F.count_if(~is_alert_a & is_alert_b).alias("only_b"),
        F.count_if(~is_alert_a & ~is_alert_b).alias("neither"),
        F.avg(F.abs(F.col("a.score") - F.col("b.score"))).alias("mean_score_gap"),
    )


def model_metrics_by(
    scores: DataFrame, transactions: DataFrame, attribute: str = "channel"
) -> DataFrame:
    """Compute each model's AUC and detection rate, grouped by a transaction attribute.

    If rows with the same transaction ID have different attribute values, the minimum is used.
    """
    attributes_df = _min_per_transaction(transactions, F.col(attribute), attribute)
    evaluable_df = filter_evaluable(scores).select(
        "model_name", "transaction_id", "score", "is_fraud"
    )
    metrics_df = evaluate(
        lookup_join(evaluable_df, attributes_df, ["transaction_id"]),
        ["model_name", attribute],
    )
    detection_rate = F.try_divide("detected", "fraud").alias("detection_rate")
    return metrics_df.select(
        "model_name", attribute, "fraud", "normal", "auc", detection_rate
    )


def value_detected(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the fraction of the total fraud amount detected by each model's latest scores.

    Each transaction ID uses its largest finite absolute amount, so duplicates are not double-counted.
    """
    by_transaction = transactions.where(F.col("transaction_id").isNotNull()).groupBy(
        "transaction_id"
    )
    amounts_df = by_transaction.agg(
        F.max(F.abs(finite_or_default("transaction_amount"))).alias("value")
    )
    is_fraud = F.col("is_fraud") == 1
    # Deduplicate to one row per model and transaction first, so rescored IDs cannot skew the join.
    joined_df = latest_scores(filter_evaluable(scores)).join(
        amounts_df, "transaction_id", "left"
    )
    fraud_amount = F.when(is_fraud, F.col("value"))
    detected_amount = F.when(is_fraud & is_alert(), F.col("value"))
    return joined_df.groupBy("model_name").agg(
        F.count_if(is_fraud).alias("fraud"),
        F.count_if(is_fraud & is_alert()).alias("detected"),
        F.count(fraud_amount).alias("valued"),
        sum_or_zero(fraud_amount).alias("fraud_amount"),
        sum_or_zero(detected_amount).alias("detected_amount"),
        F.try_divide(sum_or_zero(detected_amount), F.sum(fraud_amount)).alias(
            "value_detection_rate"
        ),
    )


def coverage(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count the distinct scored and unscored transactions for each model and transaction date."""
    dates_df = _min_per_transaction(transactions, parse_date(), "transaction_date")
    scored_df = (
        filter_valid_scores(scores).select("transaction_id", "model_name").distinct()
    )
    # Get total and scored counts in one pass: emit each transaction once with a null model, then once per model.
    models_df = scored_df.groupBy("transaction_id").agg(
        F.collect_list("model_name").alias("models")
    )
    models_with_null = F.array_prepend(
        F.coalesce("models", F.array().cast("array<string>")),
        F.lit(None).cast("string"),
    )
    counts_df = materialize(
        dates_df.join(models_df, "transaction_id", "left")
        .select("transaction_date", F.explode(models_with_null).alias("model_name"))
        .groupBy("model_name", "transaction_date")
        .count()
    )

    # The collected list stays small because it has one entry per date.
    daily_totals_df = counts_df.where(F.col("model_name").isNull()).agg(
        F.collect_list(
            F.struct("transaction_date", F.col("count").alias("transactions"))
        )
    )
    model_dates_df = (
        scores.select("model_name")
        .distinct()
        .withColumn("days", daily_totals_df.scalar())
    )
    expected_df = model_dates_df.select("model_name", F.inline("days"))
    actual_df = counts_df.where(F.col("model_name").isNotNull()).withColumnRenamed(
        "count", "scored"
    )
    totals_df = (
        expected_df.unionByName(actual_df, allowMissingColumns=True)
        .groupBy("model_name", "transaction_date")
        .agg(
            F.max("transactions").alias("transactions"),
            F.coalesce(F.max("scored"), F.lit(0)).alias("scored"),
        )
    )
    return totals_df.withColumns(
        {
            "unscored": F.col("transactions") - F.col("scored"),
            "coverage_pct": F.col("scored") * 100.0 / F.col("transactions"),
        }
    )


def _min_per_transaction(
    transactions: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Return the minimum value per non-null transaction ID, so duplicate IDs cannot cause join fan-out."""
    valid_df = transactions.where(F.col("transaction_id").isNotNull())
    return valid_df.groupBy("transaction_id").agg(F.min(value).alias(output_col))
