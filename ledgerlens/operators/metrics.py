"""Binary classification metrics for fraud scores.

Functions expect a ``score`` in [0, 1] and a binary ``is_fraud`` label, and compute metrics grouped
by ``keys``. Exact metrics count rows per distinct score and then compute range-partitioned
cumulative sums, which avoids sending all of a model's scores to a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.values import array_literal, sum_or_zero
from ledgerlens.primitives.joins import lookup_join
from ledgerlens.primitives.layout import coalesce_for_sketch
from ledgerlens.primitives.ordered import running_sums

BY_MODEL = ("model_name",)
ALERT_THRESHOLD = 0.5
NORMAL_QUANTILE_95 = 1.96
SKETCH_ACCURACY = 10_000


def is_usable_score() -> Column:
    """Check that the score is in [0, 1]. This also excludes NaN, which Spark sorts above every number."""
    return F.col("score").between(0, 1)


def filter_evaluable(scores: DataFrame) -> DataFrame:
    """Filter a raw score log to rows with a valid score and a known label."""
    return scores.where(is_usable_score() & F.col("is_fraud").isin(0, 1))


def is_alert(
    score: Column | str = "score", threshold: float = ALERT_THRESHOLD
) -> Column:
    return (F.col(score) if isinstance(score, str) else score) > threshold


def confusion_matrix(
    scores: DataFrame,
    keys: Sequence[str] = BY_MODEL,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix counts, recall (``detection_rate``) and precision."""
    is_fraud = F.col("is_fraud") == 1
    is_flagged = is_alert(threshold=threshold)
    tp = F.count_if(is_fraud & is_flagged)
    fp = F.count_if(~is_fraud & is_flagged)
    fn = F.count_if(is_fraud & ~is_flagged)
    return scores.groupBy(*keys).agg(
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        fn.alias("false_negatives"),
        F.count_if(~is_fraud & ~is_flagged).alias("true_negatives"),
        F.try_divide(tp, tp + fn).alias("detection_rate"),
        F.try_divide(tp, tp + fp).alias("alert_precision"),
    )


def evaluate(scores: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute class counts, exact ``auc``, true positives (``detected``) and false positives (``false_alarms``).

    AUC is the fraction of (fraud, normal) pairs in which the fraud row scores higher, with ties
    weighted 0.5. It is null if either class is absent.
    """
    return (
        _cumulative_class_counts(scores, keys)
        .groupBy(*keys)
        .agg(
            *_class_sizes(),
            _auc().alias("auc"),
            sum_or_zero(F.when(is_alert(), F.col("fraud"))).alias("detected"),
            sum_or_zero(F.when(is_alert(), F.col("normal"))).alias("false_alarms"),
        )
    )


def auc_interval(scores: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the exact AUC and its 95% confidence interval (DeLong et al., Biometrics 44, 1988)."""

    def variance_component(class_col: str, other_class_col: str) -> Column:
        placement = F.try_divide(
            _count_below(other_class_col), F.col(f"{other_class_col}_in_all")
        )
        n = F.sum(class_col)
        sum_sq_dev = F.sum(F.col(class_col) * placement * placement) - F.try_divide(
            F.sum(F.col(class_col) * placement) ** 2, n
        )
        return F.try_divide(F.abs(sum_sq_dev), n.cast("double") * (n - 1))

    margin = NORMAL_QUANTILE_95 * F.sqrt(
        variance_component("fraud", "normal") + variance_component("normal", "fraud")
    )
    auc_df = (
        _cumulative_class_counts(scores, keys)
        .groupBy(*keys)
        .agg(*_class_sizes(), _auc().alias("auc"), margin.alias("margin"))
    )
    low = F.col("auc") - F.col("margin")
    high = F.col("auc") + F.col("margin")
    return auc_df.select(
        *keys,
        "fraud",
        "normal",
        "auc",
        F.when(low < 0, 0.0).otherwise(low).alias("low"),
        F.when(high > 1, 1.0).otherwise(high).alias("high"),
    )


def with_placements(
    df: DataFrame, keys: Sequence[str], score_cols: Mapping[str, str]
) -> DataFrame:
    """For each score column, add the count of opposite-class rows with a lower score.

    ``score_cols`` maps output names to score columns. Ties are weighted 0.5. Keys must not be null.
    """
    result_df = df
    for output_col, score_col in score_cols.items():
        counts_df = _cumulative_class_counts(
            df.withColumn("score", F.col(score_col)), keys
        )
        placements_by_label = F.array(_count_below("fraud"), _count_below("normal"))
        placements_df = counts_df.select(
            *keys,
            F.col("score").alias(score_col),
            placements_by_label.alias(output_col),
        )
        result_df = lookup_join(
            result_df, placements_df, [*keys, score_col], "inner", sample_from=df
        )
        result_df = result_df.withColumn(
            output_col, F.get(output_col, F.col("is_fraud").cast("int"))
        )
    return result_df


def binned_auc(
    scores: DataFrame, keys: Sequence[str] = BY_MODEL, bins: int = 1000
) -> DataFrame:
    """Approximate the AUC to within ``1 / bins + 0.0002`` in one scan, shuffling only quantile sketches.

    Each class is summarized by the midpoint quantiles of equal-frequency bins, so the error bound
    holds for any score distribution.
    """
    midpoints = array_literal([(index + 0.5) / bins for index in range(bins)], "double")
    quantiles_df = (
        coalesce_for_sketch(scores)
        .groupBy(*keys, "is_fraud")
        .agg(
            F.count("*").alias("rows"),
            F.percentile_approx("score", midpoints, SKETCH_ACCURACY).alias("points"),
        )
    )
    exploded_df = quantiles_df.select(
        *keys, "is_fraud", "rows", F.explode("points").alias("score")
    )
    is_fraud = F.col("is_fraud") == 1
    window = Window.partitionBy(*keys).orderBy("score")
    normal_below = (
        F.count_if(~is_fraud).over(window)
        - F.count_if(~is_fraud).over(window.rangeBetween(0, 0)) / 2
    )
    fraud_count = F.max(F.when(is_fraud, F.col("rows")))
    normal_count = F.max(F.when(~is_fraud, F.col("rows")))
    return (
        exploded_df.withColumn("wins", normal_below)
        .groupBy(*keys)
        .agg(
            F.coalesce(fraud_count, F.lit(0)).alias("fraud"),
            F.coalesce(normal_count, F.lit(0)).alias("normal"),
            F.when(
                normal_count > 0, F.sum(F.when(is_fraud, F.col("wins"))) / (bins * bins)
            ).alias("auc"),
        )
    )


def average_precision(scores: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the area under the precision-recall curve as the mean precision at each fraud row's score."""
    precision = F.col("fraud_so_far") / (F.col("fraud_so_far") + F.col("normal_so_far"))
    return (
        _cumulative_class_counts(scores, keys, descending=True)
        .groupBy(*keys)
        .agg(
            F.sum(F.col("fraud") + F.col("normal")).alias("total"),
            F.sum("fraud").alias("fraud"),
            F.try_divide(F.sum(F.col("fraud") * precision), F.sum("fraud")).alias(
                "average_precision"
            ),
        )
    )


def threshold_for_recall(
    scores: DataFrame, keys: Sequence[str] = BY_MODEL, target_pct: int = 94
) -> DataFrame:
    """Return the highest inclusive threshold that reaches ``target_pct`` percent recall, with its alert metrics."""
    tp = F.col("fraud_so_far")
    scaled_target = F.col("fraud_in_all") * target_pct
    alert_count = tp + F.col("normal_so_far")
    reaches_target = (tp * 100 >= scaled_target) & (
        (tp - F.col("fraud")) * 100 < scaled_target
    )
    return (
        _cumulative_class_counts(scores, keys, descending=True)
        .where(reaches_target)
        .select(
            *keys,
            F.col("fraud_in_all").alias("fraud"),
            F.col("score").alias("threshold"),
            alert_count.alias("flagged"),
            tp.alias("detected"),
            (tp / F.col("fraud_in_all")).alias("detection_rate"),
            (tp / alert_count).alias("alert_precision"),
        )
    )


def threshold_sweep(scores: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute alert metrics for ``score > threshold`` at thresholds from 0% to 100% in steps of 1%."""
    nearest_pct = F.rint(F.col("score") * 100)
    max_exceeded_pct = (
        F.when(F.col("score") > nearest_pct / 100, nearest_pct)
        .otherwise(nearest_pct - 1)
        .cast("int")
    )
    step_counts_df = _class_counts(
        scores.withColumn("step", max_exceeded_pct), [*keys, "step"]
    )
    histograms_df = step_counts_df.groupBy(*keys).agg(
        *_class_sizes(),
        F.collect_list(F.struct("step", "fraud", "normal")).alias("steps"),
    )

    def count_alerts(class_col: str) -> Column:
        alert_steps = F.filter(
            "steps", lambda step: step["step"] >= F.col("threshold_pct")
        )
        return F.aggregate(
            alert_steps,
            F.lit(0).cast("bigint"),
            lambda acc, step: acc + step[class_col],
        )

    tp = F.col("true_positives")
    fp = F.col("false_positives")
    return (
        histograms_df.withColumn(
            "threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100)))
        )
        .withColumns(
            {
                "true_positives": count_alerts("fraud"),
                "false_positives": count_alerts("normal"),
            }
        )
        .select(
            *keys,
            "threshold_pct",
            tp,
            fp,
            F.try_divide(tp, "fraud").alias("detection_rate"),
            F.try_divide(fp, "normal").alias("false_alarm_rate"),
            F.try_divide(tp, tp + fp).alias("alert_precision"),
        )
    )


def calibration(
    scores: DataFrame, keys: Sequence[str] = BY_MODEL, bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed fraud rate and Brier score for each equal-width score bin."""
    score_bin = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    error = F.col("score") - F.col("is_fraud")
    return scores.groupBy(*keys, score_bin.alias("score_band")).agg(
        F.count("*").alias("total"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud"),
        F.avg("score").alias("mean_score"),
        F.avg("is_fraud").alias("fraud_share"),
        F.avg(error * error).alias("brier_score"),
    )


def _class_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_fraud = F.col("is_fraud") == 1
    return scores.groupBy(*keys).agg(
        F.count_if(is_fraud).alias("fraud"), F.count_if(~is_fraud).alias("normal")
    )


def _cumulative_class_counts(
    scores: DataFrame, keys: Sequence[str], descending: bool = False
) -> DataFrame:
    sort_key = -F.col("score") if descending else F.col("score")
    return running_sums(
        _class_counts(scores, [*keys, "score"]), keys, [sort_key], ["fraud", "normal"]
    )


def _class_sizes() -> list[Column]:
    return [sum_or_zero("fraud").alias("fraud"), sum_or_zero("normal").alias("normal")]


def _count_below(class_col: str) -> Column:
    """Count the rows of a class with a lower score, weighting ties 0.5."""
    return F.col(f"{class_col}_so_far") - F.col(class_col) / 2


def _auc() -> Column:
    return F.try_divide(
        F.sum(F.col("fraud") * _count_below("normal")),
        F.sum("fraud").cast("double") * F.sum("normal"),
    )
